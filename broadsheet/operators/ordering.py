"""Skew-resistant sorting, row numbering and ranking.

A window partitioned by day, source or phrase sends all rows for a key to a single task. These
functions either pre-aggregate each key before the shuffle or range-partition it across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from broadsheet.operators.joins import join_null_safe, broadcast_if_small
from broadsheet.session import checkpoint

SLICE_COLUMN = "_slice"

# Up to this limit, Spark pushes a rank filter down into each map task, before the shuffle.
MAX_PUSHDOWN_LIMIT = 1_000

SortOrder = Sequence[Column | str]


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order: SortOrder
) -> DataFrame:
    """Return the latest row per key by ``order``. Each task keeps only one candidate per key."""
    value_columns = [name for name in df.columns if name not in keys]
    latest_row = F.max_by(F.struct(*value_columns), F.struct(*order))
    return df.groupBy(*keys).agg(latest_row.alias("_row")).select(*keys, "_row.*")


def repartition_by_range(
    df: DataFrame, order: SortOrder, num_partitions: int | None = None
) -> DataFrame:
    """Range-partition by ``order`` into partitions of roughly equal size.

    The source partition ID is used as a salt so that large runs of tied rows are still split.
    Unlike a random salt, it is deterministic across task retries.
    """
    partition_args = [num_partitions] if num_partitions else []
    salted_df = df.withColumn("_origin", F.spark_partition_id())
    return salted_df.repartitionByRange(*partition_args, *order, "_origin").drop(
        "_origin"
    )


def sort_into_slices(df: DataFrame, order: SortOrder) -> DataFrame:
    """Sort ``df`` into numbered range partitions (slices), with consecutive ``_seq`` values in each.

    A window over (slice, group) is then bounded by the partition size, and the state needed from
    preceding slices fits in one row per group. Range boundaries are sampled, so the result is
    checkpointed to ensure every subsequent read sees the same slices.
    """
    sliced_df = repartition_by_range(df, order).sortWithinPartitions(*order)
    slice_columns = {
        SLICE_COLUMN: F.spark_partition_id(),
        "_seq": F.monotonically_increasing_id(),
    }
    return checkpoint(sliced_df.withColumns(slice_columns))


def with_positions(
    df: DataFrame,
    order: SortOrder,
    group: Sequence[str] = (),
    output_col: str = "position",
) -> DataFrame:
    """Add a 1-based row number within each group by ``order``. Scales to groups of any size."""
    sliced_df = sort_into_slices(df, [*group, *order])
    slice_stats = sliced_df.groupBy(SLICE_COLUMN, *group).agg(
        F.count("*").alias("_rows"), F.min("_seq").alias("_first")
    )
    preceding_count = F.sum("_rows").over(
        Window.partitionBy(*group).orderBy(SLICE_COLUMN)
    ) - F.col("_rows")
    offsets = slice_stats.select(
        SLICE_COLUMN, *group, (preceding_count - F.col("_first") + 1).alias("_shift")
    )
    joined_df = join_null_safe(
        sliced_df, broadcast_if_small(offsets), [SLICE_COLUMN, *group]
    )
    return joined_df.select(
        *df.columns, (F.col("_seq") + F.col("_shift")).alias(output_col)
    )


def top_n_per_group(
    df: DataFrame, order: SortOrder, limit: int, group: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``limit`` rows of each group by ``order``, with their ``position``."""
    if limit > MAX_PUSHDOWN_LIMIT:
        numbered_df = with_positions(df, order, group)
    else:
        row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
        numbered_df = df.withColumn("position", row_number)
    top_df = numbered_df.filter(F.col("position") <= limit)
    return top_df.withColumn("position", F.col("position").cast("long"))


def page_number(position: Column | str, page_size: Column | int) -> Column:
    """Return the 1-based page number for a position."""
    position = F.col(position) if isinstance(position, str) else position
    return F.call_function("div", position - 1, F.lit(page_size)) + 1


def top_with_ties(
    counts: DataFrame, group: Sequence[str], measure: str, max_rank: int = 1
) -> DataFrame:
    """Add ``rnk`` by descending ``measure`` within each group and keep rows up to ``max_rank``, including ties."""
    rank = F.rank().over(Window.partitionBy(*group).orderBy(F.desc(measure)))
    return counts.withColumn("rnk", rank).filter(F.col("rnk") <= max_rank)


def with_rank_and_total(
    counts: DataFrame, group: Sequence[str], measure: str
) -> DataFrame:
    """Add ``rnk`` (descending) and ``group_total`` for the count column ``measure`` within each group.

    The window runs over a group's distinct counts rather than its rows. Counts that sum to n have
    at most sqrt(2n) distinct values, so the window stays small even for very large groups.
    """
    histogram = counts.groupBy(*group, measure).agg(F.count("*").alias("_members"))
    group_window = Window.partitionBy(*group)
    preceding_count = F.sum("_members").over(
        group_window.orderBy(F.desc(measure))
    ) - F.col("_members")
    ranks = histogram.select(
        *group,
        measure,
        (preceding_count + 1).cast("int").alias("rnk"),
        F.sum(F.col(measure) * F.col("_members"))
        .over(group_window)
        .alias("group_total"),
    )
    return join_null_safe(counts, ranks, [*group, measure])


def repartition_by_time(
    df: DataFrame,
    partition_columns: Sequence[str] = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """Repartition and sort for a write partitioned by ``partition_columns``, so each file covers its own time range."""
    partitioned_df = repartition_by_range(df, ["published_at"], num_partitions)
    return partitioned_df.sortWithinPartitions(*partition_columns, "published_at")
