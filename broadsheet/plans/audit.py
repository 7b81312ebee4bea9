"""Reconcile the clean table with the raw zone, rewriting only the months that differ.

The zones drift when a run stops between loading and publishing, or when the table's files are modified
externally. Detecting drift takes one scan of each zone and shuffles one row per task and month.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.arguments import JobRejectedError
from broadsheet.plans.store import ArticleStore
from broadsheet.schemas import DIGEST_COLUMNS, MONTH_SCHEMA
from broadsheet.session import checkpoint
from broadsheet.sources.clean_table import collect_months


def compare_zones(store: ArticleStore) -> DataFrame:
    """Return both row counts for each month in either zone, and whether the rows match, ignoring order.

    A missing raw zone is rejected, because treating it as empty would let a repair truncate the table.
    """
    if not store.raw.exists():
        raise JobRejectedError("no_raw_zone", store.raw.path)
    store.clean.register()
    # Skip the digests: they are derived from the other columns and account for most of the bytes.
    common_cols = set(store.raw.schema.names) & set(store.clean.read().columns)
    comparison_df = compare_months(
        store.raw.read(), store.clean.read(), common_cols - set(DIGEST_COLUMNS)
    )
    return comparison_df.withColumnsRenamed(
        {"original_rows": "raw_rows", "copied_rows": "clean_rows"}
    )


def compare_months(
    source_df: DataFrame, target_df: DataFrame, columns: Iterable[str]
) -> DataFrame:
    """Return both row counts for each month on either side, and whether ``columns`` match, ignoring row order."""
    col_names = sorted(set(columns) - set(MONTH_SCHEMA.names))
    dtypes = dict(source_df.dtypes)
    hash_cols = [
        F.to_json(name) if "map<" in dtypes[name] else F.col(name) for name in col_names
    ]
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = F.xxhash64(*hash_cols, *map(F.isnull, hash_cols)).cast("decimal(38, 0)")
    source_hashes, target_hashes = (
        df.select(
            *MONTH_SCHEMA.names, row_hash.alias("hash"), F.lit(sign).alias("sign")
        )
        for df, sign in ((source_df, 1), (target_df, -1))
    )
    sign = F.col("sign")
    by_month = source_hashes.unionByName(target_hashes).groupBy(MONTH_SCHEMA.names)
    return by_month.agg(
        F.count_if(sign > 0).alias("original_rows"),
        F.count_if(sign < 0).alias("copied_rows"),
        ((F.sum(sign) == 0) & (F.sum(sign * F.col("hash")) == 0)).alias("in_sync"),
    )


def repair(store: ArticleStore) -> DataFrame:
    """Rewrite out-of-sync months from the raw zone and return the pre-repair comparison."""
    store.raw.recover()
    comparison_df = checkpoint(compare_zones(store))
    if stale_months := collect_months(comparison_df.filter(~F.col("in_sync"))):
        store.publish_months(stale_months)
    return comparison_df
