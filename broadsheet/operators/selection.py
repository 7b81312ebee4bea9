"""Select rows by rank without sorting the full dataset (Floyd and Rivest, 1975).

Each group has a bracket, a lower and an upper key bound known to contain the requested positions.
Pivots sampled from the bracket propose a much narrower one, which is verified by counting the rows
on either side. Only samples and counts are shuffled. Sampling affects convergence speed, never the result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from broadsheet.operators.joins import join_null_safe, broadcast_if_small
from broadsheet.operators.ordering import with_positions
from broadsheet.session import checkpoint, scratch_space

MAX_SAMPLE_SIZE = 40_000

# A bracket with at most this many rows outside the requested range is sorted directly.
MAX_SURPLUS_ROWS = 2_000


def select_rows_between(
    df: DataFrame,
    key: Column,
    first: Column,
    last: Column,
    group_cols: Sequence[str] = (),
    max_surplus: int = MAX_SURPLUS_ROWS,
) -> DataFrame:
    """Return each group's rows ranked ``first`` to ``last`` by ascending ``key``, with a ``position`` column.

    ``key`` must not be null. The bounds may differ between groups, but must be constant within a group.
    """
    candidates_df = select_candidate_rows(df, key, first, last, group_cols, max_surplus)
    numbered_df = with_positions(
        checkpoint(candidates_df), ["_key"], ["_group"], "_place"
    )
    ranked_df = numbered_df.withColumn("position", F.col("_before") + F.col("_place"))
    return ranked_df.filter(F.col("position").between(first, last)).select(
        *df.drop("position").columns, "position"
    )


def select_candidate_rows(
    df: DataFrame,
    key: Column,
    first: Column,
    last: Column,
    group_cols: Sequence[str] = (),
    max_surplus: int = MAX_SURPLUS_ROWS,
) -> DataFrame:
    """Return a small superset of the requested rows, with ``_key`` and the bracket's row offset in ``_before``."""
    # A literal would be constant-folded, leaving the joins without a join key.
    group_key = F.struct(*group_cols) if group_cols else F.hash(key) % 1
    keyed_df = df.withColumns({"_group": group_key, "_key": key})
    with scratch_space(df.sparkSession) as materialize:
        key_bounds_df = materialize(
            keyed_df.select(
                "_group", "_key", first.alias("_first"), last.alias("_last")
            )
        )
        keys = key_bounds_df.select("_group", "_key")
        unbounded = dict.fromkeys(
            ["_low", "_high"],
            F.lit(None).cast(keys.schema["_key"].dataType.simpleString()),
        )
        group_sizes = key_bounds_df.groupBy("_group", "_first", "_last").agg(
            F.count("*").alias("_through")
        )
        eligible_groups = group_sizes.filter(F.col("_through") >= F.col("_first"))
        brackets = broadcast_if_small(
            eligible_groups.withColumns(unbounded | {"_before": F.lit(0).cast("long")})
        )
        surplus, prev_surplus = _count_max_surplus(brackets), None
        # Tied keys cannot be split, so a bracket may stop shrinking. Sorting it is safe at any size.
        while surplus > max_surplus and (
            prev_surplus is None or 2 * surplus < prev_surplus
        ):
            if prev_surplus is not None:
                keys = materialize(
                    _filter_to_brackets(keys, brackets).select(keys.columns)
                )
            brackets = broadcast_if_small(_narrow_brackets(keys, brackets))
            surplus, prev_surplus = _count_max_surplus(brackets), surplus
    return _filter_to_brackets(keyed_df, brackets).select(*keyed_df.columns, "_before")


def _filter_to_brackets(keyed_df: DataFrame, brackets: DataFrame) -> DataFrame:
    key = F.col("_key")
    low = F.col("_low")
    high = F.col("_high")
    return join_null_safe(keyed_df, brackets, ["_group"]).filter(
        (low.isNull() | (key >= low)) & (high.isNull() | (key <= high))
    )


def _count_max_surplus(brackets: DataFrame) -> int:
    """Return the largest number of rows outside the requested range in any bracket."""
    surplus = (
        F.col("_first")
        - 1
        - F.col("_before")
        + F.greatest(F.col("_through") - F.col("_last"), F.lit(0))
    )
    return brackets.agg(F.max(surplus)).first()[0] or 0


def _sample_pivots(keys: DataFrame, brackets: DataFrame) -> DataFrame:
    """Sample pivot keys estimated to lie four standard deviations below and above the requested range."""
    bracket_size = F.col("_through") - F.col("_before")
    group_window = Window.partitionBy("_group")
    sample_df = join_null_safe(keys, brackets, ["_group"]).filter(
        F.rand() * bracket_size
        < F.least(bracket_size ** (2 / 3), F.lit(MAX_SAMPLE_SIZE))
    )
    sample_size = F.count("*").over(group_window)
    sample_rank = F.row_number().over(group_window.orderBy("_key"))
    estimates = sample_df.withColumns(
        {
            "_position": F.col("_before") + bracket_size * (sample_rank / sample_size),
            "_margin": 2 * bracket_size / F.sqrt(sample_size),
        }
    )
    position = F.col("_position")
    margin = F.col("_margin")
    return estimates.groupBy("_group").agg(
        F.max(F.when(position + margin < F.col("_first"), F.col("_key"))).alias(
            "_new_low"
        ),
        F.min(F.when(position - margin > F.col("_last"), F.col("_key"))).alias(
            "_new_high"
        ),
    )


def _narrow_brackets(keys: DataFrame, brackets: DataFrame) -> DataFrame:
    """Tighten each bound to its sampled pivot if exact counts confirm the requested range stays inside."""
    pivots = broadcast_if_small(_sample_pivots(keys, brackets))
    key = F.col("_key")
    counts = (
        join_null_safe(keys, pivots, ["_group"])
        .groupBy("_group")
        .agg(
            F.count_if(key < F.col("_new_low")).alias("_below"),
            F.count_if(key > F.col("_new_high")).alias("_above"),
        )
    )
    new_before = F.col("_before") + F.col("_below")
    new_through = F.col("_through") - F.col("_above")
    is_valid_low = F.col("_new_low").isNotNull() & (new_before < F.col("_first"))
    is_valid_high = F.col("_new_high").isNotNull() & (new_through >= F.col("_last"))
    updates = {
        "_low": F.when(is_valid_low, F.col("_new_low")),
        "_before": F.when(is_valid_low, new_before),
        "_high": F.when(is_valid_high, F.col("_new_high")),
        "_through": F.when(is_valid_high, new_through),
    }
    joined_df = join_null_safe(
        join_null_safe(brackets, pivots, ["_group"], "left"), counts, ["_group"], "left"
    )
    updated_df = joined_df.withColumns(
        {name: expr.otherwise(F.col(name)) for name, expr in updates.items()}
    )
    return updated_df.select(brackets.columns)
