"""Article volume analytics: rollups by period and deduplication by URL."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.times import date_key
from broadsheet.operators.ordering import get_latest_per_key
from broadsheet.operators.report import filter_dated

ALL_TIME_PERIOD = "all"
DISTINCT_COUNT_COLUMNS = {"urls": "url", "sources": "source_id", "phrases": "phrase"}


def deduplicate_by_url(articles: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from the latest fetched row per URL. Rows without a URL are deduplicated by id."""
    fallback_key = F.when(F.col("url").isNull(), F.col("article_id")).alias(
        "unlinked_id"
    )
    sort_keys = ["fetched_at", "article_id"]
    candidates = articles.select("url", fallback_key, *sort_keys, *columns)
    return get_latest_per_key(candidates, ["url", "unlinked_id"], sort_keys).select(
        *columns
    )


def period_level(period: str = "period") -> Column:
    """Infer the granularity (``day``, ``month``, ``year`` or ``all``) from the length of the period key."""
    length = F.length(period)
    level = (
        F.when(length == 10, "day").when(length == 7, "month").when(length == 4, "year")
    )
    return level.otherwise(ALL_TIME_PERIOD).alias("level")


def _period_keys(day: Column) -> Column:
    return F.array(
        day, F.substring(day, 1, 7), F.substring(day, 1, 4), F.lit(ALL_TIME_PERIOD)
    )


def rollup_by_period(articles: DataFrame) -> DataFrame:
    """Count articles and exact distinct URLs, sources and phrases by day, month, year and overall.

    Each value is shuffled once with the set of days on which it occurs, then counted once in every
    period containing any of those days. A rollup with distinct counts would shuffle it once per level.
    """
    dated_articles = filter_dated(articles).withColumn("day", date_key("published_at"))
    values = dated_articles.select(
        "day",
        *(F.col(c).alias(measure) for measure, c in DISTINCT_COUNT_COLUMNS.items()),
    )
    days_per_value = (
        values.unpivot("day", list(DISTINCT_COUNT_COLUMNS), "kind", "value")
        .filter(F.col("value").isNotNull())
        .groupBy("kind", "value")
        .agg(F.collect_set("day").alias("days"))
    )
    distinct_indicators = days_per_value.select(
        F.explode(F.array_distinct(F.flatten(F.transform("days", _period_keys)))).alias(
            "period"
        ),
        *(
            (F.col("kind") == measure).cast("long").alias(measure)
            for measure in DISTINCT_COUNT_COLUMNS
        ),
    )
    daily_counts = dated_articles.groupBy("day").agg(
        F.count("*").alias("articles"),
        F.count_if(F.isnull("source_id")).alias("without_source_id"),
    )
    totals = daily_counts.select(
        F.explode(_period_keys(F.col("day"))).alias("period"), *daily_counts.columns[1:]
    )
    all_time_placeholder = articles.sparkSession.range(1).select(
        F.lit(ALL_TIME_PERIOD).alias("period")
    )
    partial_counts = distinct_indicators.unionByName(totals, True).unionByName(
        all_time_placeholder, True
    )
    measures = ["articles", *DISTINCT_COUNT_COLUMNS, "without_source_id"]
    sums = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in measures]
    return (
        partial_counts.groupBy("period")
        .agg(*sums)
        .select(period_level(), "period", *measures)
    )
