"""A copy of the published table, optimized for data skipping in lookups by source, time and URL.

Each month's files are tiled by source id and time, or Z-ordered by arbitrary columns, so min/max
statistics prune most files for a filter on any of those columns. URLs are not sorted, so URL lookups
rely on a Bloom filter in each row group instead.

The copy tracks which of the table's files each month was built from. For months that have changed since,
lookups fall back to the table, so they are slower there until a ``refresh``, but never stale.
"""

from collections.abc import Iterable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from broadsheet.arguments import JobRejectedError
from broadsheet.operators.digest_transport import filled_digests
from broadsheet.operators.tiles import in_tiles
from broadsheet.operators.z_order import MAX_COLUMNS, in_z_order
from broadsheet.plans.store import ArticleStore
from broadsheet.schemas import BATCH_KEY, DIGEST_COLUMNS, MONTH_SCHEMA
from broadsheet.sources import files
from broadsheet.sources.clean_table import (
    Month,
    folder_of,
    month_partition_filter,
    list_stored_partitions,
)
from broadsheet.sources.state import JsonStateStore

MAX_FILES = 60
DAY_AND_BATCH_ORDER = ("date_col", *BATCH_KEY, "published_at")

# Each Bloom filter is sized adaptively for the URLs in its row group.
URL_BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.enabled#url": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
}


class LookupCopy:
    """A lookup-optimized copy of the table. Its files are updated by ``write`` and ``refresh``, not by loads."""

    def __init__(self, store: ArticleStore):
        self.store = store
        self.spark = store.spark
        self.path = store.folder("lookups")
        self._state = JsonStateStore(self.spark, f"{self.path}/_state")

    def exists(self) -> bool:
        """Return whether the copy has been written."""
        return files.exists(self.spark, self.path)

    def write(
        self,
        max_files: int | None = None,
        months: Iterable[Month] | None = None,
        z_order: Sequence[str] | None = None,
    ) -> None:
        """Overwrite the copy's ``months`` (default: all) from the table, with up to ``max_files`` files per month.

        Files are clustered by the ``z_order`` columns, or tiled if the list is empty.
        Both settings persist as the defaults for later writes.
        """
        prev_state = self._state.read()
        max_files = (
            prev_state.get("max_files", MAX_FILES) if max_files is None else max_files
        )
        z_order = list(prev_state.get("z_order", []) if z_order is None else z_order)
        if max_files < 1:
            raise JobRejectedError("bad_file_count", max_files)
        if len(z_order) > MAX_COLUMNS or not self._key_types().keys() >= set(z_order):
            raise JobRejectedError("bad_columns", z_order)
        table_df = self.store.clean.open()
        table_versions = self.store.clean.versions()
        months = (
            table_versions.keys() | self._filled_months()
            if months is None
            else set(months)
        )
        clustered_df = _cluster_for_lookups(
            table_df.filter(month_partition_filter(months)), max_files, z_order
        )

        # Mark these months stale until the write completes, so lookups never read a partially written month.
        retained_versions = {
            month: version
            for month, version in self._versions().items()
            if month not in months
        }
        self._state.update(
            max_files=max_files,
            z_order=z_order,
            versions=list(retained_versions.items()),
        )
        files.overwrite_partitions(
            clustered_df,
            self.path,
            MONTH_SCHEMA.names,
            URL_BLOOM_FILTER_OPTIONS | files.LONG_PAGES,
        )
        files.truncate_partitions(
            self.spark,
            self.path,
            MONTH_SCHEMA.names,
            map(folder_of, months - table_versions.keys()),
        )
        self._state.update(
            versions=[
                *retained_versions.items(),
                *(item for item in table_versions.items() if item[0] in months),
            ]
        )

    def stale_months(self) -> set[Month]:
        """Return the months added, removed or rewritten in the table since the last copy. Reads only metadata."""
        fresh_months, changed_months = self._split_months()
        return changed_months | (self._filled_months() - fresh_months)

    def refresh(self) -> set[Month]:
        """Rewrite only the stale months and return them."""
        stale_months = self.stale_months()
        if stale_months:
            self.write(months=stale_months)
        return stale_months

    def read(self) -> DataFrame:
        """Read all copied rows with the table's schema. Raises ``JobRejectedError`` if the copy does not exist."""
        if not self.exists():
            raise JobRejectedError("no_lookup_copy", self.path)
        return files.read_parquet(self.spark, self.path, self.store.clean.schema())

    def current(self) -> DataFrame:
        """Read up-to-date months from the copy, falling back to the table for the rest."""
        copy_df = self.read()
        fresh_months, changed_months = self._split_months()
        return copy_df.filter(month_partition_filter(fresh_months)).unionByName(
            self.store.clean.read().filter(month_partition_filter(changed_months))
        )

    def by_value(self, column: str, value: object) -> DataFrame:
        """Return rows where ``column`` equals ``value``, cast to the column's type. ``None`` matches nulls."""
        data_type = self._key_types().get(column)
        if data_type is None:
            raise JobRejectedError("bad_columns", column)
        return self.current().filter(
            F.isnull(column)
            if value is None
            else F.col(column) == F.lit(value).cast(data_type)
        )

    def by_source(self, source_id: str | None) -> DataFrame:
        """Return rows with the given source id. ``None`` matches rows without one."""
        return self.by_value("source_id", source_id)

    def by_time(self, start: datetime, end: datetime) -> DataFrame:
        """Return rows published from ``start`` (inclusive) to ``end`` (exclusive). Naive datetimes are treated as UTC."""
        start, end = (
            ts.astimezone(UTC) if ts.tzinfo else ts.replace(tzinfo=UTC)
            for ts in (start, end)
        )
        partition_filter = F.concat(*MONTH_SCHEMA.names).between(
            *(f"{ts.year:04}{ts.month:02}" for ts in (start, end))
        )
        return self.current().filter(
            partition_filter
            & (F.col("published_at") >= start)
            & (F.col("published_at") < end)
        )

    def by_url(self, url: str) -> DataFrame:
        """Return rows with the given URL."""
        return self.by_value("url", url)

    def _key_types(self) -> dict[str, AtomicType]:
        """Map each column usable as a clustering or lookup key to its data type."""
        fields = (
            field
            for field in self.store.clean.schema()
            if field.name not in DIGEST_COLUMNS
        )
        return {
            field.name: field.dataType
            for field in fields
            if isinstance(field.dataType, AtomicType)
        }

    def _versions(self) -> dict[Month, int]:
        return {
            tuple(month): version
            for month, version in self._state.read().get("versions", [])
        }

    def _split_months(self) -> tuple[set[Month], set[Month]]:
        """Split the table's months into those that are up to date in the copy and those that are not."""
        self.store.clean.open()
        table_versions = self.store.clean.versions()
        fresh_months = {
            month for month, _ in table_versions.items() & self._versions().items()
        }
        return fresh_months, table_versions.keys() - fresh_months

    def _filled_months(self) -> set[Month]:
        stored_months = list_stored_partitions(
            self.spark, self.path, MONTH_SCHEMA.names
        )
        partition_paths = {
            month: files.get_partition_path(
                self.path, MONTH_SCHEMA.names, folder_of(month)
            )
            for month in stored_months
        }
        return {
            month
            for month, path in partition_paths.items()
            if files.has_data_files(self.spark, path)
        }


def _cluster_for_lookups(
    df: DataFrame, max_files: int, z_order: Sequence[str]
) -> DataFrame:
    sampling_hash = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    if z_order:
        return in_z_order(df, MONTH_SCHEMA.names, z_order, sampling_hash, max_files)
    # In a large file, the default tile order lets readers skip row groups and pages. But digests dominate row size and
    # compress only next to the digests they extend, so sort those rows by day and batch. Readers can still skip other days.
    digests = filled_digests(df)
    sort_cols = (
        [name for name in DAY_AND_BATCH_ORDER if name in df.columns] if digests else []
    )
    return in_tiles(
        df,
        MONTH_SCHEMA.names,
        "source_id",
        "published_at",
        sampling_hash,
        max_files,
        sort_cols,
        digests,
    )
