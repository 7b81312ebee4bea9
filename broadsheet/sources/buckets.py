"""Assign each date's batches to buckets using extendible hashing (Fagin et al., 1979).

A batch belongs to the bucket whose ID, in binary, is the longest suffix of the batch's hash.
Bucket 0 is the fallback. A new bucket therefore takes batches from only one existing bucket, so a
full bucket can be split without rewriting others. Any set of IDs is a valid layout, so partition paths
serve as the hash directory: there is no separate metadata that an interrupted run could leave out of sync.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.text import TEXT_FIELDS
from broadsheet.sources.files import PartitionValues

# Partition paths have the form batch=<date>/bucket=<number>.
PARTITION_KEYS = ("batch", "bucket")

# Maximum number of hash bits used, which bounds the size of each date's hash directory.
MAX_SPLIT_DEPTH = 16

ROW_OVERHEAD_BYTES = 100


def batch_hash() -> Column:
    """Return the hash that assigns a batch to a bucket within its date."""
    return F.xxhash64("phrase", F.col("page").cast("int")).bitwiseAND(
        2**MAX_SPLIT_DEPTH - 1
    )


def bucket_sort_key() -> Column:
    """Return the bit-reversed hash, a sort key that keeps each bucket's batches contiguous at any split depth."""
    return F.reverse(F.bin(batch_hash() + 2**MAX_SPLIT_DEPTH))


def estimate_row_bytes() -> Column:
    """Estimate a row's stored size, excluding cleaned text and digests, which repeat its text and compress well."""
    return sum(
        (F.coalesce(F.octet_length(name), F.lit(0)) for name in TEXT_FIELDS),
        F.lit(ROW_OVERHEAD_BYTES),
    )


def get_bucket_and_ancestors(partition: PartitionValues) -> set[PartitionValues]:
    """Return a bucket's partition and all ancestors that may have held its batches before a split."""
    day, bucket = partition
    return {(day, str(int(bucket) % 2**depth)) for depth in range(MAX_SPLIT_DEPTH + 1)}


@dataclass(frozen=True)
class Directory:
    """Extendible hash directory. ``buckets`` maps dates to bucket IDs; unlisted dates have only bucket 0.

    Dates in ``undivided`` use the legacy layout, where rows can be anywhere in the date partition.
    """

    buckets: Mapping[str, frozenset[int]] = field(default_factory=dict)
    undivided: frozenset[str] = frozenset()

    def slots(self, day: str) -> list[int]:
        """Return the bucket lookup table for ``day``, indexed by hash modulo table size."""
        bucket_ids, slots = self.buckets.get(day, ()), [0]
        for _ in range(max(bucket_ids, default=0).bit_length()):
            slots += [
                slot if slot in bucket_ids else bucket
                for slot, bucket in enumerate(slots, len(slots))
            ]
        return slots

    def folders(self) -> set[PartitionValues]:
        """Return the partition values of all listed buckets."""
        return {
            (day, str(bucket))
            for day, bucket_ids in self.buckets.items()
            for bucket in bucket_ids
        }

    def columns(self, hash_col: Column | None = None) -> dict[str, Column]:
        """Return partition column expressions by name, derived from ``batch_date`` and the batch hash."""
        slots_by_date = {
            day: self.slots(day)
            for day, bucket_ids in self.buckets.items()
            if any(bucket_ids)
        }
        slots_map = F.from_json(
            F.lit(json.dumps(slots_by_date)), "map<string, array<int>>"
        )
        slots = F.coalesce(slots_map[F.col("batch_date").cast("string")], F.lit([0]))
        slot_index = F.pmod(
            batch_hash() if hash_col is None else hash_col, F.array_size(slots)
        )
        return dict(
            zip(
                PARTITION_KEYS,
                (F.col("batch_date"), F.get(slots, slot_index.cast("int"))),
            )
        )

    def measure(self, df: DataFrame, agg_expr: Column) -> dict[PartitionValues, int]:
        """Group ``df`` by target partition and collect ``agg_expr`` for each."""
        aggregated = (
            df.withColumns(self.columns()).groupBy(*PARTITION_KEYS).agg(agg_expr)
        )
        return {
            (str(day), str(bucket)): value
            for day, bucket, value in aggregated.collect()
        }

    def split(self, split_counts: Mapping[PartitionValues, int]) -> "Directory":
        """Return a directory with buckets split according to ``split_counts``, each rounded up to a power of two."""
        new_buckets = {day: set(bucket_ids) for day, bucket_ids in self.buckets.items()}
        slots_by_date = {
            day: self.slots(day) for day in {day for day, _ in split_counts}
        }
        for (day, bucket_str), num_splits in split_counts.items():
            slots, bucket = slots_by_date[day], int(bucket_str)
            candidates = range(bucket, 2**MAX_SPLIT_DEPTH, 2 ** bucket.bit_length())
            bucket_slots = (
                slot for slot in candidates if slots[slot % len(slots)] == bucket
            )
            new_buckets.setdefault(day, set()).update(
                slot
                for slot, _ in zip(
                    bucket_slots, range(2 ** (num_splits - 1).bit_length())
                )
            )
        return replace(
            self,
            buckets={
                day: frozenset(bucket_ids) for day, bucket_ids in new_buckets.items()
            },
        )
