"""Queries that track article revisions and syndication."""

from pyspark.sql import DataFrame, SparkSession

from broadsheet.analytics import revisions, stories
from broadsheet.queries import shared_sql as sql
from broadsheet.session import new_temp_path
from broadsheet.sources import files
from broadsheet.sources.tables import read_articles


def article_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the revision history of each URL, with a validity interval per version."""
    history = revisions.revision_history(read_articles(spark, data_dir))
    return files.create(history, new_temp_path(spark, "revisions"))


ARTICLE_REVISION_HISTORY_SQL = f"""
    WITH sightings AS (
        SELECT url, fetched_at, article_id, title, to_json([title, description, content])::VARCHAR AS text,
               text IS DISTINCT FROM lag(text) OVER (PARTITION BY url ORDER BY fetched_at, article_id)
                   AS starts
        FROM (SELECT DISTINCT * FROM {sql.ARCHIVE} WHERE url IS NOT NULL)),
    versions AS (
        SELECT url, version, title, min(fetched_at) AS valid_from, count(*) AS sightings
        FROM (SELECT *, sum(starts::INT) OVER (
                  PARTITION BY url ORDER BY fetched_at, article_id)::INT AS version FROM sightings)
        GROUP BY ALL)
    SELECT url, version, title, valid_from,
           lead(valid_from) OVER (PARTITION BY url ORDER BY version) AS valid_to, sightings
    FROM versions"""


def syndicated_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The texts that several publishers ran, who had each first, and until when it spread."""
    return stories.syndicated_stories(read_articles(spark, data_dir))


SYNDICATED_STORIES_SQL = f"""
    SELECT first(article_id ORDER BY published_at, article_id) AS first_article_id,
           first(publisher ORDER BY published_at, article_id) AS first_publisher,
           min(published_at) AS first_published_at, max(published_at) AS last_published_at,
           count(*) AS articles, count(DISTINCT publisher) AS publishers
    FROM (SELECT DISTINCT article_id, published_at, trim(source_name, ' ') AS publisher,
                 trim(article_clean, ' ') AS text
          FROM {sql.DATED_ARTICLES} WHERE source_name IS NOT NULL)
    WHERE length(text) >= 50 GROUP BY text HAVING publishers > 1"""


def story_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster articles into stories: connected components over shared URLs, titles or content."""
    return stories.story_clusters(read_articles(spark, data_dir))


STORY_CLUSTERS_SQL = """
    WITH RECURSIVE ties AS (
        SELECT article_id, 'link ' || url AS tie FROM articles WHERE url IS NOT NULL
        UNION SELECT article_id, 'title ' || lower(trim(title, ' ')) FROM articles
              WHERE length(trim(title, ' ')) >= 20
        UNION SELECT article_id, 'text ' || content FROM articles WHERE length(content) >= 20),
    neighbours AS (
        SELECT DISTINCT a.article_id, b.article_id AS other FROM ties a JOIN ties b USING (tie)),
    reached(article_id, origin) AS (
        SELECT article_id, article_id FROM articles
        UNION SELECT other, origin FROM reached JOIN neighbours USING (article_id)
              WHERE origin < other)
    SELECT *, count(*) OVER (PARTITION BY story_id) AS story_size
    FROM (SELECT article_id, min(origin) AS story_id FROM reached GROUP BY article_id)"""


def source_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sources by how often others reuse their headlines, giving influential sources more weight."""
    return stories.source_influence(read_articles(spark, data_dir))
