"""Write-ahead journals for recovering from interrupted partition overwrites.

Spark overwrites a partition by deleting its directory and moving the new one into place. A crash
between the two steps loses the existing rows that should have been preserved. Each run therefore
first writes a backup of those rows, or a record of what to rebuild, and deletes it on success.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from broadsheet.sources import files

# Backups are stored under the table path. Spark readers skip directories that start with an underscore.
COPIES_FOLDER = "_safety_copies"
ENTRY_KEY = "copy"

# An entry is pending if it has the NEEDED marker but not the RESTORED marker.
NEEDED, RESTORED = "_needed", "_restored"


@dataclass(frozen=True)
class Journal:
    """A single-writer journal with one directory under ``path`` per in-progress operation."""

    spark: SparkSession
    path: str

    @contextmanager
    def entry(self, write_fn: Callable[[str], object]) -> Iterator[str]:
        """Create an entry with ``write_fn`` and yield its path. The entry is kept only if the block fails."""
        entry_path = self._folder(uuid.uuid4().hex)
        write_fn(entry_path)
        files.make_folder(self.spark, f"{entry_path}/{NEEDED}")
        yield entry_path
        self._discard(entry_path)

    def entries(self) -> dict[str, str]:
        """Return the path of each entry, keyed by entry name."""
        return {
            name: self._folder(name)
            for name in files.list_partition_values(self.spark, self.path, ENTRY_KEY)
        }

    def finish(self, replay_fn: Callable[[str], object]) -> None:
        """Call ``replay_fn`` on each pending entry from an interrupted run, marking it restored on success."""
        for entry_path in self.entries().values():
            is_needed, is_restored = (
                files.exists(self.spark, f"{entry_path}/{marker}")
                for marker in (NEEDED, RESTORED)
            )
            if is_needed and not is_restored:
                replay_fn(entry_path)
                files.make_folder(self.spark, f"{entry_path}/{RESTORED}")

    def _folder(self, name: str) -> str:
        return f"{self.path}/{ENTRY_KEY}={name}"

    def _discard(self, entry_path: str) -> None:
        """Delete this run's entry. The marker is deleted first so a partially deleted entry is never replayed."""
        for path in (f"{entry_path}/{NEEDED}", entry_path):
            file_system, hadoop_path = files.resolve_hadoop_path(self.spark, path)
            file_system.delete(hadoop_path, True)


@dataclass(frozen=True)
class BackupJournal:
    """A journal of row backups for the table at ``table_path``."""

    spark: SparkSession
    table_path: str
    schema: StructType

    @contextmanager
    def of(self, df: DataFrame) -> Iterator[DataFrame]:
        """Back up ``df`` and yield the rows read from the backup. The backup is kept only if the block fails."""
        with self._journal.entry(
            lambda path: files.create(df.select(self.schema.names), f"{path}/rows")
        ) as entry_path:
            yield self._rows(entry_path)

    def restore(self, restore_fn: Callable[[DataFrame], None]) -> None:
        """Call ``restore_fn`` on each pending backup from an interrupted run, marking it restored on success."""
        self._journal.finish(lambda entry_path: restore_fn(self._rows(entry_path)))

    def left_behind(self) -> dict[str, DataFrame]:
        """Return the rows of every backup left by an interrupted run, keyed by backup name."""
        entry_paths = self._journal.entries()
        return {
            name: files.read_parquet_recursive(self.spark, [path], self.schema)
            for name, path in entry_paths.items()
        }

    def revise(self, name: str, df: DataFrame) -> None:
        """Overwrite the rows of a backup that is no longer needed for recovery."""
        backup_df = df.withColumn(ENTRY_KEY, F.lit(name))
        files.replace_single_key_partitions(
            backup_df, self._journal.path, ENTRY_KEY, [name]
        )

    def roots(self) -> list[str]:
        """Return the root paths that backups are written to."""
        return [
            self._journal.path,
            *(f"{entry_path}/rows" for entry_path in self._journal.entries().values()),
        ]

    @property
    def _journal(self) -> Journal:
        return Journal(self.spark, f"{self.table_path}/{COPIES_FOLDER}")

    def _rows(self, entry_path: str) -> DataFrame:
        return files.read_parquet(self.spark, f"{entry_path}/rows", self.schema)
