"""Daily report of each day's top source, article total and peak hour.

Articles are pre-aggregated map-side into counts per source and per publication timestamp, and all
windows run over those counts. A day has at most 86,400 whole-second timestamps regardless of article
volume. Days skewed by many sub-second timestamps are range-partitioned across tasks, even within an
hour. When selecting top sources, each task emits only its local top sources.

``by`` lists additional grouping columns, such as the phrase. Each group gets its own report.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from broadsheet.functions.text import source_label
from broadsheet.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    add_seconds,
    date_key,
    timeframe_label,
    utc_day,
)
from broadsheet.operators.joins import join_null_safe
from broadsheet.operators.ordering import (
    top_n_per_group,
    top_with_ties,
    with_rank_and_total,
)
from broadsheet.operators.scans import with_preceding_aggregates, total
from broadsheet.session import checkpoint

# A day with more distinct sub-second timestamps than this is too large for a single task.
MAX_SUBSECOND_TIMESTAMPS = 500_000

PREVIEW_LINES = 20
REPORT_ORDER = ("date_col", "source")

GroupColumns = Sequence[str]
PeakLabelMode = Literal["following", "counted"]


def filter_dated(articles: DataFrame) -> DataFrame:
    """Keep articles with a non-null ``published_at``."""
    return articles.filter(F.col("published_at").isNotNull())


def count_by_day(articles: DataFrame, *keys: str) -> DataFrame:
    """Compute ``num_articles`` per UTC ``day`` (a date column) and ``keys``."""
    grouped = filter_dated(articles).groupBy(
        utc_day("published_at").alias("day"), *keys
    )
    return grouped.agg(F.count("*").alias("num_articles"))


def count_by_day_source(articles: DataFrame, by: GroupColumns = ()) -> DataFrame:
    """Compute ``num_articles`` per day and source ID. Null IDs form a single group."""
    counts = count_by_day(articles, *by, "source_id")
    date_col = F.col("day").cast("string").alias("date_col")
    return counts.select(*by, date_col, "source_id", "num_articles")


def count_by_time(articles: DataFrame, by: GroupColumns = ()) -> DataFrame:
    """Compute ``num_articles`` per publication timestamp and add its ``date_col``."""
    counts = (
        filter_dated(articles)
        .groupBy(*by, "published_at")
        .agg(F.count("*").alias("num_articles"))
    )
    date_col = date_key("published_at").alias("date_col")
    return counts.select(*by, date_col, "published_at", "num_articles")


def compute_report_counts(articles: DataFrame, by: GroupColumns = ()) -> DataFrame:
    """Return per-source and per-timestamp counts in one table. Results from separate batches can be unioned."""
    return count_by_day_source(articles, by).unionByName(
        count_by_time(articles, by), allowMissingColumns=True
    )


def _with_daily_rank_and_total(source_counts: DataFrame) -> DataFrame:
    return with_rank_and_total(
        source_counts, ["date_col"], "num_articles"
    ).withColumnRenamed("group_total", "articles")


def with_day_total(source_counts: DataFrame) -> DataFrame:
    """Add ``articles``, the daily total across all sources, to each row."""
    return _with_daily_rank_and_total(source_counts).drop("rnk")


def with_source_rank(source_counts: DataFrame) -> DataFrame:
    """Add ``rnk`` by descending count within the day. Ties share a rank and leave gaps."""
    return _with_daily_rank_and_total(source_counts).drop("articles")


def rank_daily_sources(articles: DataFrame) -> DataFrame:
    """Return one row per day and source with its count, its rank and the daily total."""
    source = source_label("source_id").alias("source")
    ranked_df = _with_daily_rank_and_total(count_by_day_source(articles))
    return ranked_df.select(
        "date_col", "source_id", source, "num_articles", "rnk", "articles"
    )


def get_top_sources(source_counts: DataFrame, by: GroupColumns = ()) -> DataFrame:
    """Return the labels of each day's most frequent sources, including ties."""
    top_sources = top_with_ties(source_counts, [*by, "date_col"], "num_articles")
    return top_sources.select(
        *by, "date_col", source_label("source_id").alias("source")
    )


def get_top_sources_with_total(source_counts: DataFrame) -> DataFrame:
    """Return each day's top sources with ``articles``, the daily total across all sources."""
    totals = source_counts.groupBy("date_col").agg(
        F.sum("num_articles").alias("articles")
    )
    return get_top_sources(source_counts).join(totals, "date_col")


def _split_skewed_days(
    time_counts: DataFrame, skew_threshold: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split counts into regular days and skewed days (None if there are none).

    The skew check filters out whole-second timestamps at the scan.
    """
    subsecond_counts = (
        time_counts.filter(F.unix_micros("published_at") % MICROS_PER_SECOND != 0)
        .groupBy("date_col")
        .count()
    )
    skewed_days = [
        day
        for day, num_timestamps in subsecond_counts.collect()
        if num_timestamps > skew_threshold
    ]
    if not skewed_days:
        return time_counts, None
    is_skewed = F.col("date_col").isin(skewed_days)
    return time_counts.filter(~is_skewed), checkpoint(time_counts.filter(is_skewed))


def _with_windowed_hour_count(time_counts: DataFrame, by: GroupColumns) -> DataFrame:
    day_window = Window.partitionBy(*by, "date_col").orderBy("_micros")
    before_hour_window = day_window.rangeBetween(
        Window.unboundedPreceding, -HOUR * MICROS_PER_SECOND - 1
    )
    article_sum = F.sum("num_articles")
    hour_count = article_sum.over(day_window) - F.coalesce(
        article_sum.over(before_hour_window), F.lit(0)
    )
    micros_df = time_counts.withColumn("_micros", F.unix_micros("published_at"))
    return micros_df.select(*time_counts.columns, hour_count.alias("hour_count"))


def _with_sliced_hour_count(time_counts: DataFrame, by: GroupColumns) -> DataFrame:
    """Add ``hour_count`` for skewed days using a range-partitioned running total.

    Each timestamp is exploded into two boundary rows for its trailing hour: an unweighted start row
    and an end row weighted by the article count.
    """
    is_end = F.col("_is_end")
    num_articles = F.col("num_articles")
    boundaries = time_counts.withColumn(
        "_is_end", F.explode(F.lit([False, True]))
    ).withColumns(
        {
            "_micros": F.unix_micros("published_at")
            - F.when(is_end, 0).otherwise(HOUR * MICROS_PER_SECOND),
            "_weight": F.when(is_end, num_articles),
        }
    )
    running_totals = with_preceding_aggregates(
        boundaries, [*by, "date_col"], ["_micros", "_is_end"], _before=total("_weight")
    )
    signed_total = F.when(is_end, F.col("_before") + num_articles).otherwise(
        -F.col("_before")
    )
    return running_totals.groupBy(time_counts.columns).agg(
        F.sum(signed_total).alias("hour_count")
    )


def with_hour_count(
    time_counts: DataFrame,
    by: GroupColumns = (),
    skew_threshold: int = MAX_SUBSECOND_TIMESTAMPS,
) -> DataFrame:
    """Add ``hour_count``, the number of same-day articles in each timestamp's trailing hour (bounds inclusive).

    The count is the difference between two running totals, computed in a single pass. A sliding
    window frame would re-aggregate the whole hour for every row.
    """
    regular_df, skewed_df = _split_skewed_days(time_counts, skew_threshold)
    hour_counts = _with_windowed_hour_count(regular_df, by)
    return (
        hour_counts
        if skewed_df is None
        else hour_counts.unionByName(_with_sliced_hour_count(skewed_df, by))
    )


def rank_times(
    time_counts: DataFrame, skew_threshold: int = MAX_SUBSECOND_TIMESTAMPS
) -> DataFrame:
    """Add ``hour_count`` and rank each day's timestamps by descending ``hour_count``, earliest first on ties.

    ``rnk`` is 1 plus the number of articles at higher-ranked timestamps.
    """
    regular_df, skewed_df = _split_skewed_days(time_counts, skew_threshold)
    rank_order = [F.desc("hour_count"), "published_at"]
    running_total = F.sum("num_articles").over(
        Window.partitionBy("date_col").orderBy(rank_order)
    )
    ranked_df = _with_windowed_hour_count(regular_df, ()).withColumn(
        "rnk", running_total - F.col("num_articles") + 1
    )
    if skewed_df is None:
        return ranked_df
    hour_counts = checkpoint(_with_sliced_hour_count(skewed_df, ()))
    preceding_totals = with_preceding_aggregates(
        hour_counts, ["date_col"], rank_order, rnk=total("num_articles")
    )
    return ranked_df.unionByName(preceding_totals.withColumn("rnk", F.col("rnk") + 1))


def with_trailing_hour(articles: DataFrame) -> DataFrame:
    """Join each dated article to the ``date_col``, ``hour_count`` and ``rnk`` of its timestamp."""
    ranked_times = rank_times(count_by_time(articles)).drop("num_articles")
    return join_null_safe(
        filter_dated(articles).drop("date_col"), ranked_times, ["published_at"]
    )


def find_peak_hours(time_counts: DataFrame, by: GroupColumns = ()) -> DataFrame:
    """Return each day's ``articles`` total and ``peak_at``, the earliest timestamp with the highest ``hour_count``."""
    peak_sort_key = F.struct(-F.col("hour_count"), "published_at")
    grouped = with_hour_count(time_counts, by).groupBy(*by, "date_col")
    return grouped.agg(
        F.sum("num_articles").alias("articles"),
        F.min_by("published_at", peak_sort_key).alias("peak_at"),
        F.max("hour_count").alias("hour_count"),
    )


def peak_label(label: PeakLabelMode = "following") -> Column:
    """Return the timeframe label for ``peak_at``.

    Articles are counted in the hour that ends at the peak, but the report's established label is
    the hour ``following`` it. Pass ``counted`` to show the hour that was actually counted.
    """
    if label == "following":
        return timeframe_label("peak_at", add_seconds("peak_at", HOUR))
    if label == "counted":
        return timeframe_label(add_seconds("peak_at", -HOUR), "peak_at")
    raise ValueError(f"label must be 'following' or 'counted', not {label!r}")


def join_daily(
    source_counts: DataFrame,
    time_counts: DataFrame,
    by: GroupColumns = (),
    label: PeakLabelMode = "following",
) -> DataFrame:
    """Build unsorted report rows from per-source and per-timestamp counts.

    Both sides end up partitioned by day, so the join adds no shuffle.
    """
    daily_df = get_top_sources(source_counts, by).join(
        find_peak_hours(time_counts, by), [*by, "date_col"]
    )
    return daily_df.select(
        *by, "date_col", "source", "articles", peak_label(label).alias("timeframe")
    )


def report_rows(
    articles: DataFrame, by: GroupColumns = (), label: PeakLabelMode = "following"
) -> DataFrame:
    """Return one row per UTC day and top source, in no particular order."""
    return join_daily(
        count_by_day_source(articles, by), count_by_time(articles, by), by, label
    )


def build_report_from_counts(
    counts: DataFrame, label: PeakLabelMode = "following"
) -> DataFrame:
    """Build the same output as ``report_rows`` from a union of ``compute_report_counts`` results."""
    is_time_count = F.col("published_at").isNotNull()
    article_sum = F.sum("num_articles").alias("num_articles")
    source_counts = (
        counts.filter(~is_time_count).groupBy("date_col", "source_id").agg(article_sum)
    )
    return join_daily(
        source_counts,
        counts.filter(is_time_count)
        .groupBy("date_col", "published_at")
        .agg(article_sum),
        label=label,
    )


def sort_report(report: DataFrame) -> DataFrame:
    """Order report rows by day, then source."""
    return report.orderBy(*REPORT_ORDER)


def daily_report(articles: DataFrame, label: PeakLabelMode = "following") -> DataFrame:
    """Build the report for all ``articles``, sorted by day."""
    return sort_report(report_rows(articles, label=label))


def to_json_lines(df: DataFrame) -> DataFrame:
    """Serialize each row as a compact JSON object in ``value``, with keys in column order."""
    return df.select(F.to_json(F.struct(*df.columns)).alias("value"))


def preview(report: DataFrame, limit: int = PREVIEW_LINES) -> DataFrame:
    """Return the first ``limit`` report rows as numbered, untruncated JSON lines."""
    return top_n_per_group(report, REPORT_ORDER, limit).select(
        F.col("position").cast("int"),
        F.to_json(F.struct(*report.columns)).alias("value"),
    )


def summarize_days(articles: DataFrame) -> DataFrame:
    """Return one row per day with its article total, sorted top ``sources`` and ``peak_at``."""
    grouped = get_top_sources(count_by_day_source(articles)).groupBy("date_col")
    sources = grouped.agg(F.sort_array(F.collect_list("source")).alias("sources"))
    return sources.join(
        find_peak_hours(count_by_time(articles)).drop("hour_count"), "date_col"
    )
