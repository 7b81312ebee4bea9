"""Queries that maintain secondary article stores: the search index, lookup copy, compact digests and archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.operators.digest_offsets import OFFSET_COLUMNS
from broadsheet.plans import archiving, reloads
from broadsheet.plans.lookups import MAX_FILES, LookupCopy
from broadsheet.queries import shared_sql as sql
from broadsheet.queries.scratch import create_published_store, create_scratch_store
from broadsheet.schemas import BATCH_SCHEMA, MONTH_SCHEMA
from broadsheet.session import new_temp_path
from broadsheet.sources.digest_store import DigestStore
from broadsheet.sources.tables import read_table


def maintain_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the search index, apply reloads and use the updated index to match all saved searches."""
    store = create_scratch_store(spark, digests=False)
    store.load(read_table(spark, data_dir, "articles"))
    store.search_index.build()
    reloads.load_reloads(store, read_table(spark, data_dir, "reloads"))
    matches = store.search_index.search(read_table(spark, data_dir, "saved_searches"))
    return matches.select(
        "search_id", *BATCH_SCHEMA.names, "url", "title", "published_at"
    )


MAINTAIN_SEARCH_INDEX_SQL = f"""
    SELECT search_id, a.phrase, batch_date, a.page, url, title, published_at
    FROM saved_searches s JOIN {sql.ARCHIVE_WITH_RELOADS} a
    ON trim(s.phrase, ' ') <> '' AND {sql.contains_phrase("s.phrase")}
       AND (s.from_date IS NULL OR a.published_at::DATE >= s.from_date)
       AND (s.to_date IS NULL OR a.published_at::DATE <= s.to_date)"""


def lay_out_for_lookups(
    spark: SparkSession, data_dir: str, max_files: int = MAX_FILES
) -> DataFrame:
    """Copy the published table, clustered by source and time, and return each row with its file path."""
    lookup_copy = LookupCopy(create_published_store(spark, data_dir))
    lookup_copy.write(max_files)
    file_name = F.col("_metadata.file_path").alias("file_name")
    return lookup_copy.read().select(
        "article_id", "source_id", "url", "published_at", *MONTH_SCHEMA.names, file_name
    )


def lay_out_in_z_order(
    spark: SparkSession, data_dir: str, max_files: int = MAX_FILES
) -> DataFrame:
    """Copy the published table, Z-ordered by source, time and phrase, and return each row with its file path."""
    columns = ["source_id", "published_at", "phrase"]
    lookup_copy = LookupCopy(create_published_store(spark, data_dir, digests=False))
    lookup_copy.write(max_files, z_order=columns)
    return lookup_copy.read().select(
        "article_id",
        *columns,
        *MONTH_SCHEMA.names,
        F.col("_metadata.file_path").alias("file_name"),
    )


def refresh_lookup_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply reloads, rewrite only the changed months of the lookup copy and return all its rows."""
    lookup_copy = LookupCopy(create_published_store(spark, data_dir, digests=False))
    lookup_copy.write()
    reloads.apply_reloads_incrementally(
        lookup_copy.store, read_table(spark, data_dir, "reloads")
    )
    lookup_copy.refresh()
    return lookup_copy.read().select(
        *BATCH_SCHEMA.names, "url", "title", "source_id", "published_at"
    )


REFRESH_LOOKUP_COPY_SQL = f"SELECT phrase, batch_date, page, url, title, source_id, published_at FROM {sql.ARCHIVE_WITH_RELOADS}"


def _build_digest_store(spark: SparkSession, data_dir: str) -> DigestStore:
    digest_store = DigestStore(spark, new_temp_path(spark, "digests"))
    digest_store.write(read_table(spark, data_dir, "articles"))
    return digest_store


def store_digests_compactly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's text, its start offsets in the day and source digests, and its running digests' end offsets."""
    offset_cols = [
        name for offset_pair in OFFSET_COLUMNS.values() for name in offset_pair
    ]
    return (
        _build_digest_store(spark, data_dir)
        .read()
        .select("article_id", "article_clean", *offset_cols)
    )


def _offsets_sql(name: str, group: str, separator_length: int) -> str:
    length_sum = f"sum(length(article_clean) + {separator_length})"
    window_spec = f"PARTITION BY phrase, batch_date, page, {group} ORDER BY published_at NULLS FIRST"
    return f"""
        CASE WHEN article_clean IS NOT NULL THEN coalesce({length_sum} OVER (
            {window_spec}, url NULLS FIRST, article_clean NULLS FIRST, article_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::BIGINT END AS {name}_start,
        coalesce({length_sum} OVER ({window_spec}) - {separator_length}, 0)::BIGINT AS {name}_end"""


STORE_DIGESTS_COMPACTLY_SQL = f"""
    SELECT article_id, article_clean, min(date_start) AS date_start, date_end,
           min(source_start) AS source_start, source_end
    FROM (SELECT article_id, article_clean, {_offsets_sql("date", "date_col", 3)}, {_offsets_sql("source", "source_id", 5)}
          FROM {sql.ARCHIVE})
    GROUP BY ALL"""


def rebuild_stored_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct both running digests for each article using only the compact digest store."""
    digest_store = _build_digest_store(spark, data_dir)
    return digest_store.digests(digest_store.read())


REBUILD_STORED_DIGESTS_SQL = f"""
    WITH archive AS {sql.ARCHIVE}
    SELECT DISTINCT article_id, {sql.DAY_DIGEST} AS articles_by_date, {sql.SOURCE_DIGEST} AS articles_by_source
    FROM archive a"""


def archive_old_batches(
    spark: SparkSession, data_dir: str, before: str = "2024-01-15"
) -> DataFrame:
    """Archive batches older than ``before`` and return the full daily report with table and archive row counts."""
    store = create_published_store(spark, data_dir, digests=False)
    archiving.archive_batches(store, before)
    return store.report_rows(store.clean.read()).join(
        archiving.count_rows_by_location(store), "date_col"
    )


ARCHIVE_OLD_BATCHES_SQL = f"""
    SELECT * FROM ({sql.report(sql.ARCHIVE)}) JOIN (
        SELECT date_col, count(*) FILTER (batch_date >= '2024-01-15') AS in_table,
               count(*) FILTER (batch_date < '2024-01-15') AS in_archive
        FROM {sql.ARCHIVE} GROUP BY ALL) USING (date_col)"""
