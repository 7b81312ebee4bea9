"""Queries for article volume, phrase and term trends over time."""

from pyspark.sql import DataFrame, SparkSession

from broadsheet.analytics import phrases, sketches, volume
from broadsheet.queries import shared_sql as sql
from broadsheet.session import new_temp_path
from broadsheet.sources import files
from broadsheet.sources.tables import read_articles


def volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count articles and exact distinct URLs, sources and phrases by day, month, year and overall."""
    return volume.rollup_by_period(read_articles(spark, data_dir))


VOLUME_ROLLUP_SQL = f"""
    SELECT ['day', 'month', NULL, 'year', NULL, NULL, NULL, 'all'][
               grouping(year, year_month, date_col) + 1] AS level,
           coalesce(date_col, year_month, year, 'all') AS period, count(*) AS articles,
           count(DISTINCT url) AS urls, count(DISTINCT source_id) AS sources,
           count(DISTINCT phrase) AS phrases, count(*) - count(source_id) AS without_source_id
    FROM (SELECT *, date_col[:7] AS year_month FROM {sql.DATED_ARTICLES})
    GROUP BY ROLLUP (year, year_month, date_col)"""


def approx_distinct_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct URLs and authors by day, month and overall from stored daily sketches."""
    daily_sketches = sketches.build_daily_sketches(read_articles(spark, data_dir))
    return sketches.estimate_distinct_counts(
        files.create(daily_sketches, new_temp_path(spark, "daily-summaries"))
    )


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terms that make up at least 0.1% of all cleaned text, with approximate counts."""
    return sketches.find_frequent_terms(read_articles(spark, data_dir))


def phrase_volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a phrase's volume is at least three times its mean over the previous seven days."""
    return phrases.detect_volume_spikes(read_articles(spark, data_dir))


PHRASE_VOLUME_SPIKES_SQL = f"""
    WITH days AS (SELECT phrase, date_col, count(*) AS n FROM {sql.DATED_ARTICLES} GROUP BY ALL)
    SELECT d.phrase, d.date_col, d.n AS articles, sum(b.n)::BIGINT AS previous_week,
           7 * d.n / previous_week AS ratio
    FROM days d JOIN days b
    ON d.phrase = b.phrase AND d.date_col::DATE - b.date_col::DATE BETWEEN 1 AND 7
    GROUP BY 1, 2, 3 HAVING d.n >= 10 AND 7 * d.n >= 3 * previous_week"""


def weekly_share_of_voice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each phrase's weekly share of URLs, rank and week-over-week change."""
    return phrases.compute_share_of_voice(read_articles(spark, data_dir))


WEEKLY_SHARE_OF_VOICE_SQL = f"""
    WITH weeks AS (
        SELECT phrase, date_trunc('week', published_at)::DATE AS week_start,
               count(DISTINCT url) AS urls
        FROM {sql.DATED_ARTICLES} WHERE url IS NOT NULL GROUP BY ALL)
    SELECT w.*, w.urls / sum(w.urls) OVER (PARTITION BY w.week_start) AS share,
           rank() OVER (PARTITION BY w.week_start ORDER BY w.urls DESC)::INT AS rnk,
           w.urls - coalesce(b.urls, 0) AS change
    FROM weeks w LEFT JOIN weeks b ON w.phrase = b.phrase AND b.week_start = w.week_start - 7"""


def phrase_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of tracked phrases that share URLs, with their Jaccard similarity."""
    return phrases.compute_phrase_overlap(read_articles(spark, data_dir))


PHRASE_OVERLAP_SQL = """
    WITH links AS (
        SELECT *, count(*) OVER (PARTITION BY phrase) AS urls
        FROM (SELECT DISTINCT phrase, url FROM articles WHERE url IS NOT NULL))
    SELECT a.phrase AS phrase_a, b.phrase AS phrase_b, count(*) AS shared, a.urls AS urls_a,
           b.urls AS urls_b, count(*) / (a.urls + b.urls - count(*)) AS jaccard
    FROM links a JOIN links b ON a.url = b.url AND a.phrase < b.phrase GROUP BY 1, 2, 4, 5"""


def trending_title_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten title terms by day-over-day growth."""
    return phrases.find_trending_terms(read_articles(spark, data_dir))


TRENDING_TITLE_TERMS_SQL = f"""
    WITH days AS (
        SELECT date_col, term, count(DISTINCT article_id) AS n
        FROM (SELECT article_id, date_col, lower(unnest(regexp_extract_all(title, '\\pL+'))) AS term
              FROM {sql.DATED_ARTICLES})
        GROUP BY ALL),
    rising AS (
        SELECT d.date_col, d.term, d.n AS articles, coalesce(b.n, 0) AS previous,
               (d.n + 1) / (coalesce(b.n, 0) + 1) AS rise
        FROM days d LEFT JOIN days b ON d.term = b.term AND b.date_col::DATE = d.date_col::DATE - 1
        WHERE d.n >= 3 AND d.n > coalesce(b.n, 0))
    SELECT date_col,
           row_number() OVER (PARTITION BY date_col ORDER BY rise DESC, articles DESC, term)::INT
               AS position,
           term, articles, previous, rise
    FROM rising QUALIFY position <= 10"""
