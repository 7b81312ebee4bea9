"""Approximate aggregations using fixed-size sketches, built per task and merged by Spark."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.analytics.volume import ALL_TIME_PERIOD, period_level
from broadsheet.functions.text import clean_text, extract_words
from broadsheet.functions.times import date_key, seconds_between
from broadsheet.operators.report import filter_dated

# 2^14 registers give a standard error of 0.8% in at most 8 KB.
HLL_BITS = 14
DISTINCT_COUNT_COLUMNS = {"urls": "url", "authors": "author"}

# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
LAG_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The term sketch has COUNTERS_PER_TERM / min_share counters, which keeps its error under a fifth of
# min_share. Per-task sketches are merged into MERGE_GROUPS groups before the final merge.
COUNTERS_PER_TERM = 20
MERGE_GROUPS = 256


def build_daily_sketches(articles: DataFrame) -> DataFrame:
    """Build daily article counts and HyperLogLog sketches of URLs and authors."""

    def build_sketch(column: str) -> Column:
        # Hash first so that empty strings are counted; the sketch would otherwise skip them.
        return F.hll_sketch_agg(
            F.when(F.isnotnull(column), F.xxhash64(column)), HLL_BITS
        )

    by_day = filter_dated(articles).groupBy(date_key("published_at").alias("date_col"))
    sketches = [
        build_sketch(column).alias(name)
        for name, column in DISTINCT_COUNT_COLUMNS.items()
    ]
    return by_day.agg(F.count("*").alias("articles"), *sketches)


def estimate_distinct_counts(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct URLs and authors per day, month and overall, using only the daily sketches.

    Multiple sketches for the same day, such as one per load, are merged.
    """
    measures = [
        F.coalesce(F.sum("articles"), F.lit(0)).alias("articles"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name, True)).alias(name)
            for name in DISTINCT_COUNT_COLUMNS
        ),
    ]
    period = F.explode(F.array("date_col", F.substring("date_col", 1, 7)))
    period_counts = (
        daily_sketches.withColumn("period", period).groupBy("period").agg(*measures)
    )
    overall_counts = daily_sketches.agg(
        F.lit(ALL_TIME_PERIOD).alias("period"), *measures
    )
    return period_counts.unionByName(overall_counts).select(period_level(), "*")


def compute_fetch_lag_quantiles(articles: DataFrame) -> DataFrame:
    """Estimate quantiles of publish-to-fetch lag in seconds per source. Each quantile is an observed value."""
    lag = seconds_between("published_at", "fetched_at")
    quantiles = F.percentile_approx(
        lag, list(LAG_QUANTILES.values()), QUANTILE_ACCURACY
    )
    by_source = filter_dated(articles).groupBy("source_id")
    return by_source.agg(
        F.count("*").alias("articles"), quantiles.alias("lags")
    ).select(
        "source_id",
        "articles",
        *(F.col("lags")[i].alias(q) for i, q in enumerate(LAG_QUANTILES)),
    )


def find_frequent_terms(articles: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find the terms that make up at least ``min_share`` of all cleaned text, with estimated counts.

    A frequent-items sketch never underestimates, so there are no false negatives. Only sketches are
    shuffled, never the vocabulary.
    """
    max_items_tracked = F.lit(int(COUNTERS_PER_TERM / min_share))
    top_k = F.lit(int(2 / min_share))
    text = F.lower(clean_text("content"))
    terms = articles.select(F.explode(extract_words(text, "[a-z]")).alias("term"))
    partial_sketches = terms.groupBy(
        F.pmod(F.spark_partition_id(), F.lit(MERGE_GROUPS))
    ).agg(
        F.call_function("approx_top_k_accumulate", "term", max_items_tracked).alias(
            "sketch"
        ),
        F.count("*").alias("total"),
    )
    # Without a grouping key, tasks with no input would emit an empty sketch, which Spark cannot serialize.
    merged = partial_sketches.groupBy(F.lit(ALL_TIME_PERIOD)).agg(
        F.call_function("approx_top_k_combine", "sketch", max_items_tracked).alias(
            "sketch"
        ),
        F.sum("total").alias("total"),
    )
    estimates = F.inline(F.call_function("approx_top_k_estimate", "sketch", top_k))
    top_terms = merged.select(estimates.alias("term", "occurrences"), "total")
    return top_terms.filter(F.col("occurrences") / F.col("total") >= min_share)
