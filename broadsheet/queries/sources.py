"""Queries about publishers and authors."""

from pyspark.sql import DataFrame, SparkSession

from broadsheet.analytics import publishers
from broadsheet.queries import shared_sql as sql
from broadsheet.sources.tables import read_articles, read_table


def source_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source ID's name history, with first and last seen timestamps and a current-name flag."""
    return publishers.build_source_name_history(read_articles(spark, data_dir))


SOURCE_NAME_HISTORY_SQL = f"""
    SELECT *, row_number() OVER (
               PARTITION BY source_id ORDER BY last_seen DESC, source_name) = 1 AS is_current
    FROM (SELECT source_id, trim(source.name, ' ') AS source_name, min(published_at) AS first_seen,
                 max(published_at) AS last_seen, count(*) AS articles
          FROM {sql.DATED_ARTICLES} WHERE source_id IS NOT NULL AND trim(source.name, ' ') <> ''
          GROUP BY 1, 2)"""


def backfill_source_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up missing source IDs by matching URL hosts to publisher domains. Unmatched articles keep a null ID."""
    publisher_lookup = read_table(spark, data_dir, "publishers")
    return publishers.match_sources_by_host(
        read_articles(spark, data_dir), publisher_lookup
    )


BACKFILL_SOURCE_IDS_SQL = """
    SELECT article_id, host,
           (SELECT min(source_id) FROM publishers WHERE lower(domain) = host) AS source_id
    FROM (SELECT DISTINCT article_id, CASE WHEN contains(url, '://') THEN nullif(lower(
              regexp_split_to_array(url[strpos(url, '://') + 3:], '[/?#:]')[1]), '') END AS host
          FROM articles WHERE source.id IS NULL)"""


def top_publisher_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top publishers and their article counts, using the source name when the ID is null."""
    return publishers.find_top_publishers(read_articles(spark, data_dir))


TOP_PUBLISHER_PER_DAY_SQL = f"""
    SELECT date_col, coalesce(source_id, source_name, 'N/A') AS publisher, count(*) AS num_articles,
           sum(count(*)) OVER same_day::BIGINT AS articles, count(*) OVER same_day AS publishers
    FROM {sql.DATED_ARTICLES} GROUP BY 1, 2 WINDOW same_day AS (PARTITION BY date_col)
    QUALIFY num_articles = max(num_articles) OVER same_day"""


def top_source_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaks of consecutive days on which each source ranked first in the report."""
    return publishers.find_top_source_streaks(read_articles(spark, data_dir))


TOP_SOURCE_STREAKS_SQL = f"""
    WITH leads AS (
        SELECT source_id, date_col::DATE AS led, num_articles,
               lag(date_col::DATE) OVER (PARTITION BY source_id ORDER BY date_col) AS led_before
        FROM {sql.source_ranking_sql(sql.ARCHIVE)} WHERE rnk = 1)
    SELECT source_id, first_day, max(led) AS last_day, count(*)::INT AS days,
           sum(num_articles)::BIGINT AS num_articles
    FROM (SELECT *, max(led) FILTER (led_before IS DISTINCT FROM led - 1)
                        OVER (PARTITION BY source_id ORDER BY led) AS first_day FROM leads)
    GROUP BY ALL"""


def hour_of_week_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of each source's articles by weekday and hour."""
    return publishers.compute_hour_of_week_profile(read_articles(spark, data_dir))


HOUR_OF_WEEK_PROFILE_SQL = f"""
    SELECT source_id, isodow(published_at)::INT AS weekday, hour(published_at)::INT AS hour,
           count(*) AS articles, count(*) / sum(count(*)) OVER (PARTITION BY source_id) AS share
    FROM {sql.DATED_ARTICLES} GROUP BY 1, 2, 3"""


def coverage_by_country_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count articles per month by publisher country, category and language."""
    publisher_lookup = read_table(spark, data_dir, "publishers")
    return publishers.compute_monthly_coverage(
        read_articles(spark, data_dir), publisher_lookup
    )


COVERAGE_BY_COUNTRY_CATEGORY_SQL = f"""
    SELECT *, articles / sum(articles) OVER (PARTITION BY year_month) AS share
    FROM (SELECT date_col[:7] AS year_month, p.source_id IS NOT NULL AS listed, country, category,
                 language, count(*) AS articles, count(DISTINCT a.source_id) AS sources
          FROM {sql.DATED_ARTICLES} a LEFT JOIN publishers p ON a.source_id = p.source_id GROUP BY ALL)"""


def top_authors_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top ten authors by distinct URL count, including ties."""
    return publishers.find_top_authors(read_articles(spark, data_dir))


TOP_AUTHORS_PER_MONTH_SQL = f"""
    SELECT year_month, author, count(DISTINCT url) AS urls,
           rank() OVER (PARTITION BY year_month ORDER BY count(DISTINCT url) DESC)::INT AS rnk
    FROM (SELECT date_col[:7] AS year_month, url,
                 lower(trim(unnest(string_split(author, ',')), ' ')) AS author
          FROM {sql.DATED_ARTICLES} WHERE url IS NOT NULL)
    WHERE author <> '' AND author NOT LIKE 'http://%' AND author NOT LIKE 'https://%'
    GROUP BY 1, 2 QUALIFY rnk <= 10"""
