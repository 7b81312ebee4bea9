"""Join and split helpers for data with skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.session import checkpoint_with_metrics

MAX_BROADCAST_BYTES = 32 << 20
ROW_OVERHEAD_BYTES = 64


def join_null_safe(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one row per join key, using null-safe equality.

    ``lookup_df`` is usually an aggregate over the same keys. A plain equi-join would reuse that
    aggregate's shuffle, and Spark cannot split a skewed partition of such a join. Null-safe keys
    force a separate shuffle on each side, so adaptive execution can spread a hot key across tasks.
    """
    key_aliases = {key: f"_fact_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(lookup_key))
        for key, lookup_key in key_aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if its estimated size is at most ``max_bytes``.

    Larger DataFrames use a regular shuffle join. Deciding up front avoids shuffling the other side,
    which adaptive execution would already have started by the time it found ``df`` to be small.
    """
    return _materialize_and_measure(df, max_bytes)[0]


def split_hot_keys(
    df: DataFrame, keys: Sequence[str], max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into rows with regular keys and rows with hot keys (more than ``max_rows`` rows).

    The second result is None if there are no hot keys. The first is safe to use in a plain window,
    which is much cheaper than skew handling. Rows are counted by key hash, so a collision can at
    worst classify a regular key as hot.
    """
    hashed_df = df.withColumn("_key", F.xxhash64(*keys))
    key_counts = hashed_df.groupBy("_key").count()
    hot_keys, size_bytes = _materialize_and_measure(
        key_counts.filter(F.col("count") > max_rows).select("_key"), MAX_BROADCAST_BYTES
    )
    if not size_bytes:
        return df, None
    regular_df, skewed_df = (
        join_null_safe(hashed_df, hot_keys, ["_key"], how)
        for how in ("left_anti", "left_semi")
    )
    return regular_df.drop("_key"), skewed_df.drop("_key")


def _materialize_and_measure(df: DataFrame, max_bytes: int) -> tuple[DataFrame, int]:
    row_bytes = F.octet_length(F.to_json(F.struct(*df.columns))) + ROW_OVERHEAD_BYTES
    checkpointed_df, metrics = checkpoint_with_metrics(df, bytes=F.sum(row_bytes))
    size_bytes = metrics["bytes"] or 0
    return (
        F.broadcast(checkpointed_df) if size_bytes <= max_bytes else checkpointed_df
    ), size_bytes
