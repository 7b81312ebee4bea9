"""The raw zone: every enriched batch of one table, partitioned by batch date.

It is the source of truth from which the clean table can always be rebuilt. Each date partition is
divided into buckets, which are split as they fill. Replacing a batch rewrites one bucket, so it
costs about ``bucket_bytes`` at most, regardless of partition size. ``batch_date`` is also stored in
the files, so scans need no partition discovery. Concurrent writers are not supported.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from broadsheet.operators.batches import (
    get_batch_keys,
    filter_to_batches,
    exclude_batches,
)
from broadsheet.operators.projection import conform_to_schema
from broadsheet.schemas import BATCH_KEY, RAW_ROW_SCHEMA
from broadsheet.session import temporary_settings
from broadsheet.sources import files
from broadsheet.sources.buckets import (
    PARTITION_KEYS,
    Directory,
    get_bucket_and_ancestors,
    batch_hash,
    estimate_row_bytes,
)
from broadsheet.sources.files import PartitionValues
from broadsheet.sources.safety_copies import BackupJournal

BUCKET_BYTES = 256 << 20
DATE_KEY, BUCKET_KEY = PARTITION_KEYS

# Keep input splits small: a task that exceeds its concurrent writer limit sorts its rows, including the digests.
SMALL_SPLIT_CONF = {"spark.sql.files.maxPartitionBytes": str(16 << 20)}


@dataclass(frozen=True)
class RawZone:
    """Bucketed batch storage. A new date starts with ``buckets`` buckets, or more if its first load needs them.

    Date partitions before ``since`` are excluded from the zone, and their files are never listed.
    """

    spark: SparkSession
    path: str
    buckets: int | None = None
    bucket_bytes: int = BUCKET_BYTES
    schema: StructType = RAW_ROW_SCHEMA
    since: date | None = None

    @property
    def copies(self) -> BackupJournal:
        """The backup journal that protects retained rows during a rewrite."""
        return BackupJournal(self.spark, self.path, self.schema)

    def exists(self) -> bool:
        """Return whether anything was ever loaded."""
        return files.exists(self.spark, self.path)

    def roots(self) -> list[str]:
        """Return the root paths of the zone's data and backups."""
        return [self.path, *self.copies.roots()]

    def dates(self) -> set[str]:
        """Return the batch dates that have rows."""
        return {
            day
            for day in self._named_dates()
            if files.has_data_files(self.spark, self._path_of(day))
        }

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read all rows recursively, regardless of directory names."""
        paths = [self.path] if self.exists() else []
        if self.since:
            paths = [self._path_of(day) for day in sorted(self._named_dates())]
        return files.read_parquet_recursive(self.spark, paths, schema or self.schema)

    def read_dates(self, dates: Iterable[str]) -> DataFrame:
        """Read the given batch dates without listing the files of other partitions."""
        paths = [self._path_of(day) for day in sorted(self._named_dates() & set(dates))]
        return files.read_parquet_recursive(self.spark, paths, self.schema)

    def read_batches(self, batch_keys: DataFrame) -> DataFrame:
        """Read the batches in ``batch_keys``, scanning only their buckets."""
        directory = self.directory_of(batch_keys)
        return filter_to_batches(
            self.read_buckets(directory, self._folders_of(directory, batch_keys)),
            batch_keys,
        )

    def read_buckets(
        self, directory: Directory, partitions: Iterable[PartitionValues]
    ) -> DataFrame:
        """Read the given (date, bucket) partitions of a bucket directory."""
        return files.read_parquet_recursive(
            self.spark,
            sorted(self._stored(directory, partitions).values()),
            self.schema,
        )

    def directory_of(self, rows: DataFrame) -> Directory:
        """Return the current bucket directory for the batch dates in ``rows``."""
        existing_dates = self._named_dates()
        return self._directory(
            existing_dates
            and existing_dates & files.collect_partition_values(rows, "batch_date")
        )

    def make_room(self, articles: DataFrame) -> Directory:
        """Split the buckets that ``articles`` would overflow, and return the updated bucket directory.

        Call this before a load, so that only those buckets' existing rows are moved. A batch is
        never split: one that exceeds the bucket size ends up in a bucket of its own.
        """
        self.recover()
        directory = self.directory_of(articles)
        existing_dates = self._named_dates()
        sizes = directory.measure(articles, F.sum(estimate_row_bytes()))
        for partition, path in self._stored(directory, sizes).items():
            sizes[partition] += files.get_size_bytes(self.spark, path)
        split_counts = {
            (day, bucket): self.buckets or 1
            for day, bucket in sizes
            if day not in existing_dates
        }
        if oversized := [
            partition for partition, size in sizes.items() if size > self.bucket_bytes
        ]:
            batch_keys = articles.select(*BATCH_KEY).unionByName(
                self.read_buckets(directory, oversized).select(*BATCH_KEY)
            )
            batch_counts = directory.measure(batch_keys, F.count_distinct(batch_hash()))
            for partition in oversized:
                required_buckets = min(
                    math.ceil(sizes[partition] / self.bucket_bytes),
                    batch_counts[partition],
                )
                split_counts[partition] = max(
                    required_buckets, split_counts.get(partition, 1)
                )
        split_counts = {
            partition: count for partition, count in split_counts.items() if count > 1
        }
        new_directory = directory.split(split_counts)
        self._divide(directory, set(split_counts), new_directory)
        return new_directory

    def replace_batches(
        self, rows: DataFrame, batches: DataFrame, *, from_here: bool = False
    ) -> None:
        """Replace the contents of ``batches`` with ``rows``; a batch with no new rows is emptied.

        Only their buckets are rewritten. Other batches in those buckets are retained without a shuffle,
        and are backed up first so that a failure at any point cannot lose them. Set ``from_here`` if
        ``rows`` were read from this zone, so that they are staged in the backup too. Nothing is deduplicated.
        """
        self.recover()
        rows = conform_to_schema(rows, self.schema)
        directory = Directory()
        touched = set()
        if self._named_dates():
            batch_keys = get_batch_keys(batches)
            directory = self.directory_of(batch_keys)
            touched = set(
                self._stored(directory, self._folders_of(directory, batch_keys))
            )
        if not touched:
            self._write(rows, directory, touched)
            return
        retained_df = exclude_batches(self.read_buckets(directory, touched), batch_keys)
        with self.copies.of(
            rows.unionByName(retained_df) if from_here else retained_df
        ) as backup_df:
            with temporary_settings(self.spark, SMALL_SPLIT_CONF if from_here else {}):
                self._write(
                    backup_df if from_here else rows.unionByName(backup_df),
                    directory,
                    touched,
                )

    def recover(self) -> None:
        """Restore the batches backed up by an interrupted load or split. The load's own batches require a rerun."""

        def restore_batches(backup_df: DataFrame) -> None:
            batch_keys = get_batch_keys(backup_df)
            directory = replace(self, since=None).directory_of(batch_keys)
            # After an interrupted split, a batch can be in its new bucket, its previous bucket, or both.
            candidates = {
                bucket
                for p in self._folders_of(directory, batch_keys)
                for bucket in get_bucket_and_ancestors(p)
            }
            touched = set(self._stored(directory, candidates))
            with self.copies.of(
                backup_df.unionByName(
                    exclude_batches(self.read_buckets(directory, touched), batch_keys)
                )
            ) as merged_df:
                self._write(merged_df, directory, touched)

        self.copies.restore(restore_batches)

    def _named_dates(self) -> set[str]:
        return {
            day
            for day in files.list_partition_values(self.spark, self.path, DATE_KEY)
            if day >= str(self.since or "")
        }

    def _path_of(self, *partition_values: str) -> str:
        return files.get_partition_path(
            self.path, PARTITION_KEYS[: len(partition_values)], partition_values
        )

    def _directory(self, dates: set[str]) -> Directory:
        entries = {
            day: [
                n.partition("=")
                for n in files.list_visible_names(self.spark, self._path_of(day))
            ]
            for day in dates
        }
        unbucketed = frozenset(
            day for day in dates if any(key != BUCKET_KEY for key, *_ in entries[day])
        )
        return Directory(
            {
                day: frozenset(int(n) for *_, n in entries[day])
                for day in dates - unbucketed
            },
            unbucketed,
        )

    def _folders_of(
        self, directory: Directory, batch_keys: DataFrame
    ) -> set[PartitionValues]:
        return files.collect_partitions(
            batch_keys.withColumns(directory.columns()), PARTITION_KEYS
        )

    def _stored(
        self, directory: Directory, partitions: Iterable[PartitionValues]
    ) -> dict[PartitionValues, str]:
        """Map each non-empty partition in ``partitions`` to its path."""
        paths = {
            partition: self._path_of(*partition) for partition in directory.folders()
        }
        paths |= {(day, "0"): self._path_of(day) for day in directory.undivided}
        return {
            p: paths[p]
            for p in partitions
            if p in paths and files.has_data_files(self.spark, paths[p])
        }

    def _divide(
        self,
        directory: Directory,
        partitions: set[PartitionValues],
        new_directory: Directory,
    ) -> None:
        """Redistribute the rows of ``partitions`` to their child buckets in ``new_directory``."""

        def create_child_buckets() -> None:
            for partition in sorted(new_directory.folders() - directory.folders()):
                files.make_folder(self.spark, self._path_of(*partition))

        touched = set(self._stored(directory, partitions))
        if not touched:
            create_child_buckets()
            return
        with self.copies.of(self.read_buckets(directory, touched)) as backup_df:
            self._write(backup_df, new_directory, touched)
            create_child_buckets()

    def _write(
        self, rows: DataFrame, directory: Directory, touched: set[PartitionValues]
    ) -> None:
        # An unbucketed date is replaced in full: the input includes all its rows, which are now written to buckets.
        unbucketed = [(day,) for day, _ in touched if day in directory.undivided]
        files.truncate_partitions(self.spark, self.path, [DATE_KEY], unbucketed)
        files.replace_touched_partitions(
            rows.withColumns(directory.columns()), self.path, PARTITION_KEYS, touched
        )
