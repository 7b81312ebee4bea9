"""Queries for the daily report, its variants and its intermediate steps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.analytics.volume import deduplicate_by_url
from broadsheet.functions import times
from broadsheet.functions.text import source_label
from broadsheet.operators import ordering, report
from broadsheet.queries import shared_sql as sql
from broadsheet.sources.tables import read_articles

_LEAGUE = sql.source_ranking_sql(sql.ARCHIVE)
_PEAKS = sql.daily_peaks_sql(sql.ARCHIVE)
_REPORT = sql.report(sql.ARCHIVE)


def _source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.count_by_day_source(read_articles(spark, data_dir))


def _time_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.count_by_time(read_articles(spark, data_dir))


def daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top sources, total article count and peak hour, sorted by date."""
    return report.daily_report(read_articles(spark, data_dir))


DAILY_REPORT_SQL = _REPORT


def daily_report_by_phrase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily report for each tracked phrase."""
    return report.report_rows(read_articles(spark, data_dir), by=["phrase"])


DAILY_REPORT_BY_PHRASE_SQL = sql.report(sql.ARCHIVE, "phrase,")


def daily_report_distinct_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily report after deduplicating by URL, keeping the most recently fetched record."""
    return report.daily_report(
        deduplicate_by_url(read_articles(spark, data_dir), "published_at", "source_id")
    )


DAILY_REPORT_DISTINCT_URLS_SQL = sql.report(f"""(
    SELECT * FROM {sql.ARCHIVE}
    QUALIFY row_number() OVER (PARTITION BY url, CASE WHEN url IS NULL THEN article_id END
                               ORDER BY fetched_at DESC, article_id DESC) = 1)""")


def preview_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 rows of the daily report as JSON lines."""
    return report.preview(report.report_rows(read_articles(spark, data_dir)))


PREVIEW_REPORT_SQL = f"""
    SELECT row_number() OVER (ORDER BY date_col, source)::INT AS position, {sql.REPORT_LINE} AS value
    FROM ({_REPORT}) QUALIFY position <= 20"""


def to_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the full daily report as JSON lines."""
    return report.to_json_lines(daily_report(spark, data_dir))


TO_JSON_LINES_SQL = f"SELECT {sql.REPORT_LINE} AS value FROM ({_REPORT})"


def join_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each day's top sources to its peak hour. The result is unsorted."""
    return report.join_daily(
        _source_counts(spark, data_dir), _time_counts(spark, data_dir)
    )


JOIN_DAILY_SQL = _REPORT


def sort_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the daily report by date and source, and add each row's position."""
    return ordering.with_positions(
        join_daily(spark, data_dir), report.REPORT_ORDER
    ).orderBy("position")


SORT_REPORT_SQL = f"""
    SELECT *, row_number() OVER (ORDER BY date_col, source) AS position FROM ({_REPORT})"""


def rank_sources_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranking used by the report: each source's daily count and rank, plus the daily total."""
    return report.rank_daily_sources(read_articles(spark, data_dir))


RANK_SOURCES_PER_DAY_SQL = f"SELECT * FROM {_LEAGUE}"


def count_by_day_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count articles per day and source ID."""
    return _source_counts(spark, data_dir)


COUNT_BY_DAY_SOURCE_SQL = f"SELECT date_col, source_id, num_articles FROM {_LEAGUE}"


def rank_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sources by article count within each day."""
    return report.with_source_rank(_source_counts(spark, data_dir))


RANK_SOURCES_SQL = f"SELECT date_col, source_id, num_articles, rnk FROM {_LEAGUE}"


def day_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return article counts per day and source, with the daily total on each row."""
    return report.with_day_total(_source_counts(spark, data_dir))


DAY_TOTAL_SQL = f"SELECT date_col, source_id, num_articles, articles FROM {_LEAGUE}"


def top_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top source IDs and their article counts, including ties."""
    return ordering.top_with_ties(
        _source_counts(spark, data_dir), ["date_col"], "num_articles"
    )


TOP_WITH_TIES_SQL = f"{RANK_SOURCES_SQL} WHERE rnk = 1"


def default_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count articles per source ID and add the source label used in reports."""
    counts = (
        read_articles(spark, data_dir)
        .groupBy("source_id")
        .agg(F.count("*").alias("articles"))
    )
    return counts.withColumn("source", source_label("source_id"))


DEFAULT_SOURCE_SQL = f"""
    SELECT source_id, count(*) AS articles, coalesce(source_id, 'N/A') AS source
    FROM {sql.ARCHIVE} GROUP BY source_id"""


def top_source_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top sources with the daily article total."""
    return report.get_top_sources_with_total(_source_counts(spark, data_dir))


TOP_SOURCE_PER_DAY_SQL = (
    f"SELECT date_col, source, articles FROM {_LEAGUE} WHERE rnk = 1"
)


def trailing_hour_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each article, count same-day articles in the trailing one-hour window and rank by that count."""
    trailing_counts = report.with_trailing_hour(read_articles(spark, data_dir))
    return trailing_counts.select(
        "article_id", "date_col", "published_at", "hour_count", "rnk"
    )


TRAILING_HOUR_COUNT_SQL = f"""
    SELECT article_id, date_col, published_at, hour_count,
           rank() OVER (PARTITION BY date_col ORDER BY hour_count DESC, published_at) AS rnk
    FROM {sql.trailing_hour_counts_sql(sql.ARCHIVE)}"""


def rank_timeframes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's distinct publication timestamps by their trailing one-hour article count."""
    return report.rank_times(_time_counts(spark, data_dir))


RANK_TIMEFRAMES_SQL = f"""
    SELECT date_col, published_at, count(*) AS num_articles, hour_count, rnk
    FROM ({TRAILING_HOUR_COUNT_SQL}) GROUP BY ALL"""


def peak_hour_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's peak hour with its article count, its report label and the window actually counted."""
    labels = {
        "timeframe": report.peak_label(),
        "counted_timeframe": report.peak_label("counted"),
    }
    return (
        report.find_peak_hours(_time_counts(spark, data_dir))
        .drop("articles")
        .withColumns(labels)
    )


PEAK_HOUR_PER_DAY_SQL = f"""
    SELECT *, {sql.timeframe("peak_at - INTERVAL 1 HOUR", "peak_at")} AS counted_timeframe
    FROM {_PEAKS}"""


def distinct_timeframes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reported hour's bounds, one row per day even if several articles share the peak timestamp."""
    return report.find_peak_hours(_time_counts(spark, data_dir)).select(
        "date_col",
        F.col("peak_at").alias("timeframe_from"),
        times.add_seconds("peak_at", times.HOUR).alias("timeframe_to"),
    )


DISTINCT_TIMEFRAMES_SQL = f"""
    SELECT DISTINCT date_col, published_at AS timeframe_from,
           date_trunc('second', published_at) + INTERVAL 1 HOUR AS timeframe_to
    FROM ({TRAILING_HOUR_COUNT_SQL}) WHERE rnk = 1"""


def add_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's publication timestamp and the timestamp one hour later."""
    window_end = times.add_seconds("published_at", times.HOUR).alias("timeframe_to")
    return read_articles(spark, data_dir).select(
        "article_id", "published_at", window_end
    )


ADD_HOUR_SQL = f"""
    SELECT article_id, published_at,
           date_trunc('second', published_at) + INTERVAL 1 HOUR AS timeframe_to
    FROM {sql.ARCHIVE}"""


def timeframe_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format a label for the one-hour window starting at each article's publication timestamp."""
    label = times.timeframe_label("published_at", "timeframe_to").alias("timeframe")
    return add_hour(spark, data_dir).select("article_id", label)


TIMEFRAME_LABEL_SQL = f"""
    SELECT article_id, {sql.timeframe("published_at", "timeframe_to")} AS timeframe
    FROM ({ADD_HOUR_SQL})"""
