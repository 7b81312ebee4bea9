"""Queries that preview or apply reloads of previously ingested batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.operators import batches
from broadsheet.operators.joins import join_null_safe
from broadsheet.plans import audit, conversion, reloads
from broadsheet.plans.current_articles import (
    CurrentArticles,
    article_sightings,
    reload_sightings,
)
from broadsheet.queries import shared_sql as sql
from broadsheet.queries.scratch import create_published_store, create_scratch_store
from broadsheet.schemas import BATCH_SCHEMA, MONTH_SCHEMA
from broadsheet.session import checkpoint, new_temp_path
from broadsheet.sources.buckets import estimate_row_bytes
from broadsheet.sources.clean_table import month_partition_filter
from broadsheet.sources.segmented_table import SEGMENT_BYTES
from broadsheet.sources.tables import read_articles, read_table


def reload_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the reloaded batches in the raw zone and return the updated clean table."""
    store = create_scratch_store(spark, digests=False)
    store.load(read_table(spark, data_dir, "articles"))
    reloads.apply_reloads(store, read_table(spark, data_dir, "reloads"))
    columns = ["url", "title", "source_id", "published_at", "content"]
    return store.clean.read().select(*BATCH_SCHEMA.names, *columns)


RELOAD_BATCHES_SQL = f"""
    SELECT phrase, batch_date, page, url, title, source_id, published_at, content
    FROM {sql.ARCHIVE_WITH_RELOADS}"""


def _compute_segment_bytes(spark: SparkSession, data_dir: str, segments: int) -> int:
    total_bytes = (
        read_table(spark, data_dir, "articles")
        .agg(F.sum(estimate_row_bytes()))
        .first()[0]
        or 0
    )
    return min(total_bytes // segments + 1, SEGMENT_BYTES)


def replace_indexed_batches(
    spark: SparkSession, data_dir: str, segments: int = 16
) -> DataFrame:
    """Apply reloads to a table of about ``segments`` segments, rewriting only those containing reloaded batches."""
    segment_bytes = _compute_segment_bytes(spark, data_dir, segments)
    store = create_published_store(
        spark, data_dir, digests=False, segmented=True, segment_bytes=segment_bytes
    )
    reloads.apply_reloads_incrementally(store, read_table(spark, data_dir, "reloads"))
    return store.clean.read().select(
        *BATCH_SCHEMA.names, "url", "title", "source_id", "published_at", "content"
    )


REPLACE_INDEXED_BATCHES_SQL = RELOAD_BATCHES_SQL


def convert_published_table(
    spark: SparkSession, data_dir: str, segments: int = 16
) -> DataFrame:
    """Convert a month-partitioned table to about ``segments`` segments, apply reloads and return its rows."""
    store = create_published_store(
        spark,
        data_dir,
        digests=False,
        segment_bytes=_compute_segment_bytes(spark, data_dir, segments),
    )
    conversion.convert_to_segments(store)
    reloads.apply_reloads_incrementally(store, read_table(spark, data_dir, "reloads"))
    return store.clean.read().select(
        *BATCH_SCHEMA.names, "url", "title", "source_id", "published_at", "content"
    )


CONVERT_PUBLISHED_TABLE_SQL = RELOAD_BATCHES_SQL


def refresh_changed_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly row counts before and after reloads, flagging the partitions that were rewritten."""
    store = create_published_store(spark, data_dir, digests=False)

    def count_rows_per_month(count_col: str) -> DataFrame:
        return (
            store.clean.read()
            .groupBy(MONTH_SCHEMA.names)
            .agg(F.count("*").alias(count_col))
        )

    counts_before = checkpoint(count_rows_per_month("rows_before"))
    rewritten_months = reloads.apply_reloads_incrementally(
        store, read_table(spark, data_dir, "reloads")
    )
    is_rewritten = F.coalesce(month_partition_filter(rewritten_months), F.lit(False))
    combined_counts = counts_before.unionByName(
        count_rows_per_month("rows_after"), allowMissingColumns=True
    ).fillna(0)
    monthly_counts = combined_counts.groupBy(MONTH_SCHEMA.names).agg(
        *(F.sum(c).alias(c) for c in ("rows_before", "rows_after"))
    )
    return monthly_counts.withColumn("touched", is_rewritten)


REFRESH_CHANGED_MONTHS_SQL = f"""
    SELECT year, month, count(*) FILTER (NOT is_after) AS rows_before,
           count(*) FILTER (is_after) AS rows_after, count(w.reload_id) > 0 AS touched
    FROM (SELECT phrase, batch_date, page, year, month, false AS is_after FROM {sql.ARCHIVE}
          UNION ALL SELECT phrase, batch_date, page, year, month, true FROM {sql.ARCHIVE_WITH_RELOADS})
    LEFT JOIN {sql.LATEST_RELOADS} w USING (phrase, batch_date, page)
    GROUP BY year, month"""


def repair_stale_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair partitions left stale by unpublished reloads and return the audit results with the new row counts."""
    store = create_published_store(spark, data_dir, digests=False)
    reloads.load_reloads(store, read_table(spark, data_dir, "reloads"))
    audit_results = audit.repair(store)
    repaired_counts = (
        store.clean.read()
        .groupBy(MONTH_SCHEMA.names)
        .agg(F.count("*").alias("rows_after"))
    )
    return join_null_safe(
        audit_results, repaired_counts, MONTH_SCHEMA.names, "left"
    ).fillna(0)


REPAIR_STALE_MONTHS_SQL = f"""
    SELECT year, month, rows_after AS raw_rows, rows_before AS clean_rows, NOT touched AS in_sync,
           rows_after
    FROM ({REFRESH_CHANGED_MONTHS_SQL})"""


def refresh_report_after_reloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored daily report after refreshing only the days affected by reloads."""
    store = create_published_store(spark, data_dir, digests=False)
    store.store_report()
    reloads.apply_reloads_incrementally(store, read_table(spark, data_dir, "reloads"))
    return store.report.read()


REFRESH_REPORT_AFTER_RELOADS_SQL = sql.report(sql.ARCHIVE_WITH_RELOADS)


def reload_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the URLs that each pending reload would add, remove, edit or leave unchanged in its batch."""
    articles, pending_reloads = (
        read_table(spark, data_dir, name) for name in ("articles", "reloads")
    )
    return batches.compute_reload_differences(articles, pending_reloads)


def _texts_per_url_sql(rows: str) -> str:
    return f"""(
        SELECT phrase, batch_date, page, url,
               list_sort(list(DISTINCT to_json([title, description, content])::VARCHAR)) AS texts
        FROM {rows} WHERE url IS NOT NULL GROUP BY ALL)"""


RELOAD_DIFFERENCES_SQL = f"""
    WITH links AS (
        SELECT phrase, batch_date, page, o.texts AS old_texts, n.texts AS new_texts
        FROM {_texts_per_url_sql("articles")} o
        FULL JOIN {_texts_per_url_sql(sql.reload_articles_sql(sql.LATEST_RELOADS))} n
        USING (phrase, batch_date, page, url))
    SELECT phrase, batch_date, page, reload_id,
           count(new_texts) FILTER (old_texts IS NULL) AS added,
           count(old_texts) FILTER (new_texts IS NULL) AS removed,
           count(*) FILTER (old_texts <> new_texts) AS edited,
           count(*) FILTER (old_texts = new_texts) AS unchanged
    FROM {sql.LATEST_RELOADS} LEFT JOIN links USING (phrase, batch_date, page) GROUP BY ALL"""


def report_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new report values for each day that pending reloads would change."""
    pending_reloads = read_table(spark, data_dir, "reloads")
    return batches.compute_report_restatements(
        read_articles(spark, data_dir), pending_reloads
    )


def _day_summaries_sql(rows: str) -> str:
    return f"""(
        SELECT date_col, articles, peak_at, list(source ORDER BY source) AS sources
        FROM {sql.source_ranking_sql(rows)} JOIN {sql.daily_peaks_sql(rows)} USING (date_col) WHERE rnk = 1 GROUP BY ALL)"""


REPORT_RESTATEMENTS_SQL = f"""
    SELECT date_col, coalesce(b.articles, 0) AS articles_before,
           coalesce(a.articles, 0) AS articles_after, coalesce(b.sources, []) AS sources_before,
           coalesce(a.sources, []) AS sources_after, b.peak_at AS peak_before, a.peak_at AS peak_after
    FROM {_day_summaries_sql(sql.ARCHIVE)} b FULL JOIN {_day_summaries_sql(sql.ARCHIVE_WITH_RELOADS)} a USING (date_col)
    WHERE b.articles IS DISTINCT FROM a.articles OR b.sources <> a.sources OR b.peak_at <> a.peak_at"""


def upsert_articles_by_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert reloads into a table built from the archive and return the latest record for each URL."""
    table = CurrentArticles(spark, new_temp_path(spark, "current"))
    table.build(article_sightings(read_table(spark, data_dir, "articles")))
    table.merge(reload_sightings(read_table(spark, data_dir, "reloads")))
    return table.read()


UPSERT_ARTICLES_BY_URL_SQL = f"""
    SELECT url, title, source_id, published_at, content,
           min(fetched_at) OVER (PARTITION BY url) AS first_fetched_at, fetched_at AS last_fetched_at
    FROM (SELECT * FROM {sql.ARCHIVE} UNION ALL BY NAME SELECT * FROM {sql.reload_articles_sql("reloads")})
    WHERE url IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, reload_id DESC NULLS LAST,
                               article_id DESC, place DESC) = 1"""
