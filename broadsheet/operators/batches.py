"""Operators for reloads: later fetches that overwrite an entire stored batch or insert a new one."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.identity import RELOAD, entry_id
from broadsheet.functions.text import TEXT_FIELDS, fingerprint
from broadsheet.operators import report
from broadsheet.operators.enrich import flatten_source
from broadsheet.operators.joins import join_null_safe, broadcast_if_small
from broadsheet.operators.ordering import get_latest_per_key
from broadsheet.schemas import BATCH_KEY, REQUEST_ID, get_batch_key_columns
from broadsheet.session import checkpoint

RELOAD_ORDER = ("fetched_at", "reload_id")


def get_latest_reloads(reloads: DataFrame) -> DataFrame:
    """Return the latest reload of each batch, ignoring failed fetches (null ``article_list``)."""
    successful = reloads.filter(F.col("article_list").isNotNull())
    return get_latest_per_key(
        successful.select(*BATCH_KEY, *RELOAD_ORDER, "article_list"),
        BATCH_KEY,
        RELOAD_ORDER,
    )


def explode_reload_articles(reloads: DataFrame) -> DataFrame:
    """Return one row per ``article_list`` entry with its id, batch key, fetch metadata and 1-based ``position``."""
    entries = reloads.select(
        *BATCH_KEY, *RELOAD_ORDER, F.posexplode("article_list").alias("index", "entry")
    )
    fetch_id = F.col("reload_id")
    position = F.col("index") + 1
    return entries.select(
        entry_id(RELOAD, fetch_id, position).alias("article_id"),
        *BATCH_KEY,
        "fetched_at",
        fetch_id.alias("fetch_id"),
        position.alias("position"),
        "entry.*",
    )


def get_batch_keys(batches: DataFrame) -> DataFrame:
    """Return the distinct keys of ``batches``, materialized once and broadcast if small."""
    return broadcast_if_small(
        batches.select(get_batch_key_columns(batches.columns)).distinct()
    )


def filter_to_batches(df: DataFrame, batch_keys: DataFrame) -> DataFrame:
    """Keep the rows whose batch is in ``batch_keys``."""
    return _join_on_batch_key(df, batch_keys, "left_semi")


def exclude_batches(df: DataFrame, batch_keys: DataFrame) -> DataFrame:
    """Drop the rows whose batch is in ``batch_keys``."""
    return _join_on_batch_key(df, batch_keys, "left_anti")


def _join_on_batch_key(df: DataFrame, batch_keys: DataFrame, how: str) -> DataFrame:
    if REQUEST_ID in df.columns and REQUEST_ID not in batch_keys.columns:
        batch_keys = batch_keys.withColumn(REQUEST_ID, F.lit(None).cast("long"))
    return join_null_safe(df, batch_keys, get_batch_key_columns(df.columns), how)


def compute_reload_differences(articles: DataFrame, reloads: DataFrame) -> DataFrame:
    """Count the URLs that each batch's latest reload would add, remove, edit or leave unchanged.

    A URL is unchanged if both sides have the same set of (title, description, content) values for it.
    """
    latest_reloads = checkpoint(get_latest_reloads(reloads))

    def select_fingerprints(df: DataFrame, is_new: bool) -> DataFrame:
        return df.filter(F.col("url").isNotNull()).select(
            *BATCH_KEY,
            "url",
            fingerprint(*TEXT_FIELDS).alias("text"),
            F.lit(is_new).alias("is_new"),
        )

    stored_versions = select_fingerprints(
        filter_to_batches(articles, get_batch_keys(latest_reloads)), False
    )
    all_versions = stored_versions.unionByName(
        select_fingerprints(explode_reload_articles(latest_reloads), True)
    )
    in_old = F.col("old")
    in_new = F.col("new")
    is_unchanged = F.col("same")
    counts = (
        all_versions.groupBy(*BATCH_KEY, "url", "text")
        .agg(F.bool_or(~F.col("is_new")).alias("old"), F.bool_or("is_new").alias("new"))
        .groupBy(*BATCH_KEY, "url")
        .agg(
            F.bool_or(in_old).alias("old"),
            F.bool_or(in_new).alias("new"),
            F.every(in_old & in_new).alias("same"),
        )
        .groupBy(*BATCH_KEY)
        .agg(
            F.count_if(~in_old).alias("added"),
            F.count_if(~in_new).alias("removed"),
            F.count_if(in_old & in_new & ~is_unchanged).alias("edited"),
            F.count_if(is_unchanged).alias("unchanged"),
        )
    )
    batches = latest_reloads.select(*BATCH_KEY, "reload_id").join(
        counts, list(BATCH_KEY), "left"
    )
    count_cols = ["added", "removed", "edited", "unchanged"]
    return batches.select(
        "phrase", "batch_date", "page", "reload_id", *count_cols
    ).fillna(0, count_cols)


def compute_report_restatements(articles: DataFrame, reloads: DataFrame) -> DataFrame:
    """Return before and after metrics for days whose total, top sources or peak the reloads would change."""
    latest_reloads = checkpoint(get_latest_reloads(reloads))
    columns = ["published_at", "source_id"]
    unaffected_articles = exclude_batches(
        articles, get_batch_keys(latest_reloads)
    ).select(columns)
    updated_articles = unaffected_articles.unionByName(
        flatten_source(explode_reload_articles(latest_reloads)).select(columns)
    )

    def compute_daily_metrics(df: DataFrame, suffix: str) -> DataFrame:
        renames = {"articles": "articles", "sources": "sources", "peak_at": "peak"}
        summaries = report.summarize_days(df)
        return summaries.withColumnsRenamed(
            {old: f"{new}_{suffix}" for old, new in renames.items()}
        )

    joined = compute_daily_metrics(articles, "before").join(
        compute_daily_metrics(updated_articles, "after"), "date_col", "full"
    )
    suffixes = ("before", "after")
    filled = joined.select(
        "date_col",
        *(
            F.coalesce(f"articles_{suffix}", F.lit(0)).alias(f"articles_{suffix}")
            for suffix in suffixes
        ),
        *(
            F.coalesce(f"sources_{suffix}", F.array()).alias(f"sources_{suffix}")
            for suffix in suffixes
        ),
        *(f"peak_{suffix}" for suffix in suffixes),
    )
    is_unchanged = [
        F.col(f"{metric}_before").eqNullSafe(F.col(f"{metric}_after"))
        for metric in ("articles", "sources", "peak")
    ]
    return filled.filter(~(is_unchanged[0] & is_unchanged[1] & is_unchanged[2]))
