"""Running aggregates over groups of any size."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from broadsheet.operators.joins import join_null_safe, broadcast_if_small
from broadsheet.operators.ordering import SLICE_COLUMN, SortOrder, sort_into_slices


class RunningAggregate(NamedTuple):
    """An aggregate over ``column``, with a ``merge`` function that combines two partial results."""

    column: str
    aggregate: Callable[[str], Column]
    merge: Callable[[Column, Column], Column]


def total(column: str) -> RunningAggregate:
    """Define a running sum of ``column``, which is 0 for an empty frame."""
    return RunningAggregate(
        column, F.sum, lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
    )


def running_max(column: str) -> RunningAggregate:
    """Define a running maximum of ``column``, which is null if the frame has no values."""
    return RunningAggregate(column, F.max, F.greatest)


def running_min(column: str) -> RunningAggregate:
    """Define a running minimum of ``column``, which is null if the frame has no values."""
    return RunningAggregate(column, F.min, F.least)


def with_preceding_aggregates(
    df: DataFrame,
    group: Sequence[str],
    order: SortOrder,
    /,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates within each ``group`` by ``order``, excluding the current row.

    Rows are range-partitioned into sorted, evenly sized slices, so a large group spans many tasks.
    Each slice is scanned independently, then merged with one row per group that summarizes the
    preceding slices. ``df`` is read twice, once to sample the range boundaries.
    """
    sliced_df = sort_into_slices(df, [*group, *order])
    preceding_frame = (Window.unboundedPreceding, -1)
    within_slice_window = (
        Window.partitionBy(SLICE_COLUMN, *group)
        .orderBy("_seq")
        .rowsBetween(*preceding_frame)
    )
    cross_slice_window = (
        Window.partitionBy(*group).orderBy(SLICE_COLUMN).rowsBetween(*preceding_frame)
    )
    slice_aggregates = sliced_df.groupBy(SLICE_COLUMN, *group).agg(
        *(spec.aggregate(spec.column).alias(name) for name, spec in aggregates.items())
    )
    prefix_aggregates = slice_aggregates.select(
        SLICE_COLUMN,
        *group,
        *(
            spec.aggregate(name).over(cross_slice_window).alias(f"_carried_{name}")
            for name, spec in aggregates.items()
        ),
    )
    partial_df = sliced_df.withColumns(
        {
            name: spec.aggregate(spec.column).over(within_slice_window)
            for name, spec in aggregates.items()
        }
    )
    return join_null_safe(
        partial_df, broadcast_if_small(prefix_aggregates), [SLICE_COLUMN, *group]
    ).select(
        *df.columns,
        *(
            spec.merge(F.col(name), F.col(f"_carried_{name}")).alias(name)
            for name, spec in aggregates.items()
        ),
    )
