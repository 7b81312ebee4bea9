"""Queries that maintain, bulk load and analyse published tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.analytics.revisions import stored_versions
from broadsheet.analytics.stories import story_clusters
from broadsheet.operators.search import SORT_KEYS
from broadsheet.plans import compaction, export, ingest, purge, replay
from broadsheet.plans.store import ArticleStore
from broadsheet.queries import fetching, searching
from broadsheet.queries import shared_sql as sql
from broadsheet.queries.scratch import (
    create_published_store,
    create_scratch_database,
    create_scratch_store,
)
from broadsheet.schemas import BATCH_KEY, MONTH_SCHEMA, API_FIELD_NAMES
from broadsheet.session import new_temp_path, temporary_settings
from broadsheet.sources.tables import read_table

EXPORTED = (
    "article_id",
    "date_col",
    "source_id",
    "author",
    "title",
    "published_at",
    "url_to_image",
    "content",
)
EXPORT_NAMES = {"date_col": "date", "source_id": "source", **API_FIELD_NAMES}


def compact_published_table(
    spark: SparkSession, data_dir: str, max_files: int = 60
) -> DataFrame:
    """Compact a table with one file per batch date and return each row's file and position within it."""
    task_per_file_conf = {
        "spark.sql.files.openCostInBytes": spark.conf.get(
            "spark.sql.files.maxPartitionBytes"
        )
    }
    with temporary_settings(spark, task_per_file_conf):
        store = create_published_store(spark, data_dir)
    compaction.compact_table(store, max_files=max_files)
    return store.clean.read().select(
        "article_id",
        "url",
        "published_at",
        *MONTH_SCHEMA.names,
        F.col("_metadata.file_path").alias("file_name"),
        (F.col("_metadata.row_index") + 1).alias("file_position"),
    )


def export_articles(
    spark: SparkSession,
    data_dir: str,
    keep: Sequence[str] = EXPORTED,
    renames: Mapping[str, str] = EXPORT_NAMES,
) -> DataFrame:
    """Export the published table as JSON Lines and read it back."""
    return export.export_table(
        create_published_store(spark, data_dir), "articles", keep, renames
    )


EXPORT_ARTICLES_SQL = f"""
    SELECT article_id, date_col AS date, source_id AS source, author, title, published_at AS publishedAt,
           url_to_image AS urlToImage, content
    FROM {sql.ARCHIVE}"""


def purge_publisher(
    spark: SparkSession, data_dir: str, source_id: str = "velquor-wire"
) -> DataFrame:
    """Purge one source from the published table and return the remaining rows with their daily digest."""
    store = create_published_store(spark, data_dir)
    purge.purge_source(store, source_id)
    return store.clean.read().select("article_id", "source_id", "articles_by_date")


PURGE_PUBLISHER_SQL = f"""
    WITH archive AS (SELECT * FROM {sql.ARCHIVE} WHERE source_id IS DISTINCT FROM 'velquor-wire')
    SELECT article_id, source_id, {sql.DAY_DIGEST} AS articles_by_date FROM archive a"""


def ingest_and_analyse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest responses and return each entry's stable ID, story and version from the published table."""
    store = create_scratch_store(spark)
    ingest.load_responses(store, read_table(spark, data_dir, "responses"))
    store.publish()
    articles = store.clean.read()
    entries = articles.select(
        F.col("fetch_id").alias("response_id"),
        F.col("position").cast("int"),
        "article_id",
    )
    enriched = entries.join(story_clusters(articles), "article_id").join(
        stored_versions(articles), "article_id", "left"
    )
    return enriched.select(
        "response_id", "position", "article_id", "story_id", "story_size", "version"
    )


def load_saved_searches(
    spark: SparkSession, data_dir: str, day: str = "2024-03-04"
) -> DataFrame:
    """Load saved search results into one table per sort order (recency, relevance) and join on search and position."""
    archive, searches = (
        read_table(spark, data_dir, name) for name in ("articles", "saved_searches")
    )
    database_args = create_scratch_database(spark)
    tables = []
    for sort_by in SORT_KEYS:
        store = ArticleStore(spark, *database_args, f"by_{sort_by}")
        ingest.load_saved_searches(store, archive, searches, day, sort_by)
        store.publish()
        tables.append(store.clean.read().withColumnRenamed("fetch_id", "search_id"))
    join_keys = ["search_id", "position"]
    by_recency = tables[0].select(
        *join_keys,
        F.col("article_id").alias("newest_id"),
        F.col("date_col").alias("newest_date"),
    )
    return by_recency.join(
        tables[1].select(*join_keys, F.col("article_id").alias("relevant_id")),
        join_keys,
    )


LOAD_SAVED_SEARCHES_SQL = f"""
    SELECT search_id, position, n.article_id AS newest_id, date_col AS newest_date, r.article_id AS relevant_id
    FROM ({searching.RUN_SAVED_SEARCHES_SQL}) n
    JOIN ({searching.SEARCH_BY_RELEVANCE_SQL}) r USING (search_id, position)
    JOIN (SELECT DISTINCT article_id, date_col FROM {sql.ARCHIVE}) a ON a.article_id = n.article_id"""


def replay_job_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all logged job runs and count rows, batches and distinct URLs per table and month."""
    output_dir = new_temp_path(spark, "replayed")
    replay.replay_runs(
        read_table(spark, data_dir, "job_runs"),
        read_table(spark, data_dir, "responses"),
        output_dir,
    )
    return (
        replay.read_replayed(spark, output_dir)
        .groupBy(*replay.TABLE_KEY, *MONTH_SCHEMA.names)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(*BATCH_KEY).alias("batches"),
            F.count_distinct("url").alias("urls"),
        )
    )


REPLAY_JOB_RUNS_SQL = f"""
    WITH loaded AS (
        SELECT c.*, lower(j.database_name) AS database_name, lower(j.table_name) AS table_name
        FROM {sql.SUCCESSFUL_CALLS} c JOIN job_runs j USING (run_id) JOIN ({fetching.RUN_OUTCOMES_SQL}) o USING (run_id)
        WHERE outcome = 'SUCCESS'
        QUALIFY row_number() OVER (
            PARTITION BY lower(j.database_name), lower(j.table_name), c.phrase, batch_date, page
            ORDER BY fetched_at DESC, response_id DESC) = 1)
    SELECT database_name, table_name, year, month, count(*) AS row_count,
           count(DISTINCT (e.phrase, e.batch_date, e.page)) AS batches, count(DISTINCT url) AS urls
    FROM {sql.entries("loaded")} e JOIN loaded USING (response_id) WHERE NOT rejected GROUP BY ALL"""
