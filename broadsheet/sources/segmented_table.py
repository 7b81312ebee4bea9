"""A clean table for nightly loads, where load cost scales with the loaded batches rather than whole months.

Each month is split into size-bounded segments, which form a third partition level. An index maps
each batch and month to its segment. New batches are appended to new segments. A replaced batch
keeps its segment assignment, so only the segments containing it are rewritten, and each segment
is replaced atomically for readers.

Index entries are immutable and written before their rows. An entry whose rows were never written or
were deleted costs at most an unnecessary read, so the index needs no repair after an interrupted run.
"""

from dataclasses import dataclass, fields
from typing import ClassVar

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from broadsheet.operators.batches import filter_to_batches
from broadsheet.operators.joins import join_null_safe, broadcast_if_small
from broadsheet.schemas import BATCH_SCHEMA, BATCH_KEY, MONTH_SCHEMA, TEXT, build_schema
from broadsheet.session import checkpoint
from broadsheet.sources import files
from broadsheet.sources.buckets import bucket_sort_key, estimate_row_bytes
from broadsheet.sources.clean_table import (
    CleanTable,
    Month,
    Partition,
    month_partition_filter,
)

SEGMENT_BYTES = 1 << 30

# The index is partitioned by the month of the batch date. Segment names sort in load order.
LOCATION_COLUMNS = (*BATCH_KEY, *MONTH_SCHEMA.names)
INDEX_ENTRY_SCHEMA = build_schema(
    BATCH_SCHEMA, MONTH_SCHEMA, segment=TEXT, batch_month=TEXT
)


def _batch_month() -> Column:
    return F.substring(F.col("batch_date").cast("string"), 1, 7)


@dataclass(frozen=True, kw_only=True)
class SegmentedTable(CleanTable):
    """A clean table with a segment index at ``index_path`` and a target segment size of ``segment_bytes``."""

    KEYS: ClassVar[tuple[str, ...]] = (*MONTH_SCHEMA.names, "segment")

    index_path: str
    segment_bytes: int = SEGMENT_BYTES

    def register(self) -> None:
        """Register the table. The index directory is created first, as later runs use it to detect a segmented table."""
        files.make_folder(self.spark, self.index_path)
        super().register()

    def entries(self, batches_df: DataFrame) -> DataFrame:
        """Return the current ``segment`` per batch and month, for all batches whose date appears in ``batches_df``."""
        batch_dates = sorted(files.collect_partition_values(batches_df, "batch_date"))
        index_df = files.read_parquet(self.spark, self.index_path, INDEX_ENTRY_SCHEMA)
        entries_df = index_df.filter(
            F.col("batch_month").isin([day[:7] for day in batch_dates])
            & F.col("batch_date").isin(batch_dates)
        )
        return entries_df.groupBy(*LOCATION_COLUMNS).agg(
            F.max("segment").alias("segment")
        )

    def rows_of_batches(self, keys_df: DataFrame) -> DataFrame:
        """Read the rows of the given batches without listing or scanning files in other segments."""
        return filter_to_batches(
            self.read().filter(
                self._within(
                    self._partitions_of(
                        filter_to_batches(self.entries(keys_df), keys_df)
                    )
                )
            ),
            keys_df,
        )

    def repack(self, months: set[Month]) -> None:
        """Compact the small segments left in ``months`` by repeated loads into full-size segments."""
        segmented_df = self._placed(
            self.read().filter(month_partition_filter(months)), afresh=True
        )
        self._replace(
            files.rebalance_by_partition(segmented_df, *self.KEYS),
            {p for p in self._listed() if p[:2] in months},
        )

    def fill(self, df: DataFrame, months: set[Month]) -> None:
        """Overwrite ``months`` in place with ``df``, which need not be sorted. The table must not have readers yet."""
        # Sorting places each digest next to the one it extends, which improves compression.
        segmented_df = files.rebalance_by_partition(self._placed(df), *self.KEYS)
        sorted_df = segmented_df.sortWithinPartitions(
            *self.KEYS, *BATCH_KEY, "published_at"
        )
        self._replace(
            sorted_df, {p for p in self._listed() if p[:2] in months}, in_place=True
        )

    def _placed(self, df: DataFrame, afresh: bool = False) -> DataFrame:
        sizes_df = checkpoint(
            df.groupBy(*LOCATION_COLUMNS).agg(
                F.sum(estimate_row_bytes()).alias("bytes")
            )
        )
        unassigned_df = (
            sizes_df
            if afresh
            else join_null_safe(
                sizes_df, self.entries(sizes_df), LOCATION_COLUMNS, "left_anti"
            )
        )
        if not unassigned_df.isEmpty():
            load_id = self._state.read().get("loads", 0) + 1
            self._state.update(loads=load_id)
            entries_df = (
                self._packed(unassigned_df, load_id)
                .withColumn("batch_month", _batch_month())
                .select(INDEX_ENTRY_SCHEMA.names)
            )
            files.append(
                files.rebalance_by_partition(entries_df, "batch_month"),
                self.index_path,
                ["batch_month"],
            )
        return self._stored(
            join_null_safe(
                df.drop("segment"),
                broadcast_if_small(self.entries(sizes_df)),
                LOCATION_COLUMNS,
            )
        )

    def _packed(self, sizes_df: DataFrame, load_id: int) -> DataFrame:
        """Assign each month's batches to segments in raw zone order, so each task writes to few segments.

        The running total is computed over hash slots rather than batches, as each date has a fixed number of slots.
        """
        slot_keys = [*MONTH_SCHEMA.names, "batch_date", "slot"]
        slotted_df = sizes_df.withColumn("slot", bucket_sort_key())
        byte_offset = F.sum("bytes").over(
            Window.partitionBy(slot_keys[:2]).orderBy(slot_keys[2:])
        ) - F.col("bytes")
        segment = F.format_string(
            f"{load_id:08}_%d", F.floor(byte_offset / self.segment_bytes)
        )
        slot_segments_df = (
            slotted_df.groupBy(slot_keys)
            .agg(F.sum("bytes").alias("bytes"))
            .select(*slot_keys, segment.alias("segment"))
        )
        return join_null_safe(slotted_df, slot_segments_df, slot_keys)

    def _within(self, partitions: set[Partition]) -> Column:
        partition_names = sorted(
            "/".join(filter(None, partition)) for partition in partitions
        )
        return month_partition_filter(
            {partition[:2] for partition in partitions}
        ) & F.concat_ws("/", *self.KEYS).isin(partition_names)


@dataclass(frozen=True, kw_only=True)
class ConvertedTable(SegmentedTable):
    """A segmented table that replaces the month-partitioned table at ``former_path`` in the catalog."""

    former_path: str

    @property
    def draft(self) -> SegmentedTable:
        """A staging table over the same files, used to load them while the old table is still in use."""
        table_kwargs = {
            field.name: getattr(self, field.name) for field in fields(SegmentedTable)
        }
        return SegmentedTable(**table_kwargs | {"table": f"{self.table}_converting"})

    def register(self) -> None:
        """Swap in the fully registered staging table by renaming it, since a catalog cannot alter partition columns.

        Readers find no table between the drop and the rename, but never see a partial one.
        """
        if not self.spark.catalog.tableExists(self.name) or self._is_registered_at(
            self.former_path
        ):
            self.draft.register()
            self.unregister()
            self.spark.sql(f"ALTER TABLE {self.draft.name} RENAME TO {self.name}")
        super().register()
