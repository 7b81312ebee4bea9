"""Queries that ingest articles, publish them to a table and read back the results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.arguments import check_date
from broadsheet.functions.times import start_of_day
from broadsheet.operators.enrich import enrich
from broadsheet.operators.report import daily_report
from broadsheet.plans import compaction, ingest, reloads
from broadsheet.plans.store import ArticleStore
from broadsheet.queries import shared_sql as sql
from broadsheet.queries.scratch import (
    TABLE,
    create_published_store,
    create_scratch_database,
    create_scratch_store,
)
from broadsheet.schemas import (
    BATCH_SCHEMA,
    MONTH_SCHEMA,
    PUBLISHED_SCHEMA,
    REPORT_SCHEMA,
)
from broadsheet.session import new_temp_path
from broadsheet.sources import files
from broadsheet.sources.buckets import estimate_row_bytes
from broadsheet.sources.tables import read_table


def _count_rows_per_month(rows: DataFrame) -> DataFrame:
    return rows.groupBy(MONTH_SCHEMA.names).agg(F.count("*").alias("row_count"))


def ingest_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full ingestion pipeline on the response log and return the daily report as JSON lines."""
    responses = read_table(spark, data_dir, "responses")
    return ingest.run_ingest(
        responses, *create_scratch_database(spark), TABLE
    ).lines_or_raise()


INGEST_AND_REPORT_SQL = f"""
    SELECT {sql.REPORT_LINE} AS value FROM ({sql.report(sql.entries(sql.LOADED_CALLS))})"""


def ingest_incrementally(
    spark: SparkSession, data_dir: str, last_run: str = "2024-02-20"
) -> DataFrame:
    """Return the report after an initial load and an incremental load of responses fetched since ``last_run``."""
    responses = read_table(spark, data_dir, "responses")
    is_new = F.col("fetched_at") >= start_of_day(check_date(last_run))
    store = create_scratch_store(spark, segmented=True)
    ingest.load_responses(store, responses.filter(~is_new))
    store.publish()
    return ingest.ingest_and_report(store, responses.filter(is_new), incremental=True)


INGEST_INCREMENTALLY_SQL = INGEST_AND_REPORT_SQL


def ingest_raw_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the response log into the raw zone and return the stored articles."""
    store = create_scratch_store(spark)
    ingest.load_responses(store, read_table(spark, data_dir, "responses"))
    columns = [
        "url",
        "source_id",
        "published_at",
        "date_col",
        "custom_field",
        "article_clean",
    ]
    return store.raw.read().select(*BATCH_SCHEMA.names, *columns)


INGEST_RAW_BATCHES_SQL = f"""
    SELECT phrase, batch_date, page, url, source_id, published_at, date_col, custom_field,
           article_clean
    FROM {sql.entries(sql.LOADED_CALLS)} WHERE NOT rejected"""


def search_and_report(
    spark: SparkSession,
    data_dir: str,
    phrase: str = "zorvanex",
    first_day: str = "2024-01-01",
    last_day: str = "2024-02-29",
    page_size: int = 100,
    page: int = 1,
    sort_by: str = "published_at",
) -> DataFrame:
    """Load one page of search results per day (the 100 newest by default) and return the daily report."""
    store = create_scratch_store(spark)
    archive = read_table(spark, data_dir, "articles")
    json_lines = ingest.search_and_report(
        store, archive, phrase, first_day, last_day, page_size, page, sort_by
    )
    return json_lines.select(F.inline(F.array(F.from_json("value", REPORT_SCHEMA))))


SEARCH_AND_REPORT_SQL = sql.report(
    f"""(
    SELECT * FROM {sql.ARCHIVE}
    WHERE date_col BETWEEN '2024-01-01' AND '2024-02-29' AND {sql.contains_phrase("'zorvanex'")}
    QUALIFY row_number() OVER (PARTITION BY date_col ORDER BY {sql.RESULT_ORDER}) <= 100)"""
)


def load_all_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each search's pages as a single result list, flagging duplicate URLs after their first occurrence."""
    responses = read_table(spark, data_dir, "responses")
    searches = ingest.load_all_pages(responses, new_temp_path(spark, "searches"))
    return searches.select(
        "phrase", "batch_date", "position", "page", "url", "title", "repeated"
    )


LOAD_ALL_PAGES_SQL = f"""
    SELECT phrase, batch_date,
           row_number() OVER (PARTITION BY phrase, batch_date ORDER BY page, e.position) AS position,
           page, url, title,
           url IS NOT NULL AND row_number() OVER (
               PARTITION BY phrase, batch_date, url ORDER BY page, e.position) > 1 AS repeated
    FROM {sql.entries(sql.LOADED_CALLS)} e"""


def publish_clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich, store and publish the full archive, then read the registered table."""
    return (
        create_published_store(spark, data_dir)
        .clean.read()
        .select(*PUBLISHED_SCHEMA.names, *MONTH_SCHEMA.names)
    )


PUBLISH_CLEAN_TABLE_SQL = f"""
    WITH archive AS {sql.ARCHIVE}
    SELECT title, NULL::VARCHAR AS id, NULL::VARCHAR AS name, author, description, published_at, url,
           url_to_image, content, date_col, custom_field, article_clean, source_id, source_name,
           {sql.DAY_DIGEST} AS articles_by_date, {sql.SOURCE_DIGEST} AS articles_by_source,
           year, month
    FROM archive a"""


def publish_tables_side_by_side(
    spark: SparkSession, data_dir: str, tracked_phrase: str = "zorvanex"
) -> DataFrame:
    """Count rows per month in two tables sharing a root path, after rebuilding one and re-registering the other."""
    articles = read_table(spark, data_dir, "articles")
    is_tracked = F.col("phrase") == tracked_phrase
    scratch_db = create_scratch_database(spark)
    tracked_store, others_store = (
        ArticleStore(spark, *scratch_db, t, digests=False)
        for t in ("tracked", "others")
    )
    for store, predicate in ((tracked_store, is_tracked), (others_store, ~is_tracked)):
        store.load(articles.filter(predicate))
        store.publish()
    tracked_store.publish()
    others_store.clean.unregister()
    others_store.clean.register()
    tracked_df, others_df = (
        s.clean.read().withColumn("table_name", F.lit(s.table))
        for s in (tracked_store, others_store)
    )
    by_table_month = tracked_df.unionByName(others_df).groupBy(
        "table_name", *MONTH_SCHEMA.names
    )
    return by_table_month.agg(
        F.count("*").alias("row_count"), F.count_distinct("url").alias("urls")
    )


PUBLISH_TABLES_SIDE_BY_SIDE_SQL = f"""
    SELECT CASE phrase WHEN 'zorvanex' THEN 'tracked' ELSE 'others' END AS table_name, year, month,
           count(*) AS row_count, count(DISTINCT url) AS urls
    FROM {sql.ARCHIVE} GROUP BY ALL"""


def month_report_from_table(
    spark: SparkSession, data_dir: str, year: str = "2024", month: str = "02"
) -> DataFrame:
    """Build the daily report for one month, reading only that month's partition."""
    clean_table = create_scratch_store(spark).clean
    clean_table.rebuild(enrich(read_table(spark, data_dir, "articles")))
    return daily_report(clean_table.read_month(year, month))


MONTH_REPORT_FROM_TABLE_SQL = sql.report(
    f"(SELECT * FROM {sql.ARCHIVE} WHERE year = '2024' AND month = '02')"
)


def compact_in_time_order(
    spark: SparkSession, data_dir: str, partitions: int | None = None
) -> DataFrame:
    """Compact the archive into time-ordered files and return each file's month, size and time range."""
    output_path = new_temp_path(spark, "compacted")
    compaction.compact(read_table(spark, data_dir, "articles"), output_path, partitions)
    return compaction.file_ranges(spark, output_path)


def layout_for_write(
    spark: SparkSession, data_dir: str, partitions: int = 60
) -> DataFrame:
    """Return monthly row counts and time ranges after compacting into at most ``partitions`` time-ordered files."""
    store = create_published_store(spark, data_dir)
    compaction.compact_table(store, max_files=partitions)
    file_ranges = compaction.file_ranges(spark, store.clean.path)
    return file_ranges.groupBy(MONTH_SCHEMA.names).agg(
        F.sum("row_count").alias("row_count"),
        F.min("first_published_at").alias("first_published_at"),
        F.max("last_published_at").alias("last_published_at"),
    )


LAYOUT_FOR_WRITE_SQL = f"""
    SELECT year, month, count(*) AS row_count, min(published_at) AS first_published_at,
           max(published_at) AS last_published_at
    FROM {sql.ARCHIVE} GROUP BY ALL"""


def write_raw_batch(
    spark: SparkSession, data_dir: str, rerun_date: str = "2024-01-24"
) -> DataFrame:
    """Count rows per batch in the raw zone after loading the archive and rerunning one batch date."""
    articles = read_table(spark, data_dir, "articles")
    store = create_scratch_store(spark)
    store.load(articles)
    store.load(articles.filter(F.col("batch_date") == rerun_date))
    return (
        store.raw.read()
        .groupBy(BATCH_SCHEMA.names)
        .agg(F.count("*").alias("row_count"))
    )


WRITE_RAW_BATCH_SQL = """
    SELECT phrase, batch_date, page, count(*) AS row_count FROM articles GROUP BY ALL"""


def split_raw_buckets(
    spark: SparkSession, data_dir: str, largest_date_buckets: int = 8
) -> DataFrame:
    """Count rows per batch after loading first pages, later pages and reloads in order, splitting full buckets.

    Buckets are sized so that the largest batch date needs about ``largest_date_buckets`` buckets.
    """
    articles = read_table(spark, data_dir, "articles")
    max_date_bytes = (
        articles.groupBy("batch_date")
        .agg(F.sum(estimate_row_bytes()).alias("bytes"))
        .agg(F.max("bytes"))
        .first()[0]
    )
    store = create_scratch_store(
        spark,
        digests=False,
        bucket_bytes=(max_date_bytes or 0) // largest_date_buckets + 1,
    )
    store.load(articles.filter(F.col("page") == 1))
    store.load(articles.filter(F.col("page") != 1))
    reloads.load_reloads(store, read_table(spark, data_dir, "reloads"))
    return (
        store.raw.read()
        .groupBy(BATCH_SCHEMA.names)
        .agg(F.count("*").alias("row_count"))
    )


SPLIT_RAW_BUCKETS_SQL = f"SELECT phrase, batch_date, page, count(*) AS row_count FROM {sql.ARCHIVE_WITH_RELOADS} GROUP BY ALL"


def write_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the enriched archive to an empty clean table and count rows per month."""
    store = create_scratch_store(spark)
    store.clean.append(store.enriched(read_table(spark, data_dir, "articles")))
    return _count_rows_per_month(store.clean.read())


WRITE_PARTITIONED_SQL = sql.ROWS_PER_MONTH


def rebuild_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per month after rebuilding the clean table from the raw zone twice. Rebuilds are idempotent."""
    store = create_published_store(spark, data_dir)
    store.publish()
    return _count_rows_per_month(store.clean.read())


REBUILD_CLEAN_SQL = sql.ROWS_PER_MONTH


def register_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a table over existing partitioned files and count rows per month."""
    clean_table = create_scratch_store(spark).clean
    files.create(
        enrich(read_table(spark, data_dir, "articles")),
        clean_table.path,
        MONTH_SCHEMA.names,
    )
    clean_table.register()
    return _count_rows_per_month(clean_table.read())


REGISTER_TABLE_SQL = sql.ROWS_PER_MONTH


def recover_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the catalog with files written after table registration and return the recovered partitions."""
    clean_table = create_scratch_store(spark).clean
    clean_table.register()
    files.append(
        enrich(read_table(spark, data_dir, "articles")),
        clean_table.path,
        MONTH_SCHEMA.names,
    )
    clean_table.sync_partitions()
    return clean_table.partitions()


RECOVER_PARTITIONS_SQL = f"SELECT DISTINCT year, month FROM {sql.ARCHIVE}"


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open a table not registered in the session and read its 18 published columns, resolved by name."""
    clean_table = create_published_store(spark, data_dir).clean
    clean_table.unregister()
    return clean_table.open().select(*PUBLISHED_SCHEMA.names, *MONTH_SCHEMA.names)


SCAN_TABLE_SQL = PUBLISH_CLEAN_TABLE_SQL
