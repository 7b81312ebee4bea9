"""Queries for derived columns, digests and data quality, including text lost to cleaning and truncation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from broadsheet.analytics import quality
from broadsheet.operators import digests
from broadsheet.operators.enrich import enrich
from broadsheet.operators.projection import project
from broadsheet.queries import shared_sql as sql
from broadsheet.schemas import DIGEST_COLUMNS, API_FIELD_NAMES
from broadsheet.sources.tables import read_articles, read_table

DERIVED = [
    "date_col",
    "year",
    "month",
    "custom_field",
    "article_clean",
    "source_id",
    "source_name",
]


def _read_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich(read_table(spark, data_dir, "articles"))


def _compute_digests(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    return digests.with_running_digests(_read_enriched(spark, data_dir), names).select(
        "article_id", *names
    )


def _columns_sql(*columns: str) -> str:
    return f"WITH archive AS {sql.ARCHIVE} SELECT article_id, {', '.join(columns)} FROM archive a"


def enrich_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's date keys, label, cleaned text and flattened source columns."""
    return _read_enriched(spark, data_dir).select("article_id", *DERIVED)


ENRICH_ARTICLES_SQL = _columns_sql(*DERIVED)


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's UTC date, year and month as strings."""
    return _read_enriched(spark, data_dir).select(
        "article_id", "date_col", "year", "month"
    )


DATE_PARTS_SQL = _columns_sql("date_col", "year", "month")


def custom_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's label, built from its author, title and date."""
    return _read_enriched(spark, data_dir).select("article_id", "custom_field")


CUSTOM_FIELD_SQL = _columns_sql("custom_field")


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's content with disallowed characters removed."""
    return _read_enriched(spark, data_dir).select("article_id", "article_clean")


CLEAN_TEXT_SQL = _columns_sql("article_clean")


def flatten_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's source ID and name as top-level columns."""
    return read_articles(spark, data_dir).select(
        "article_id", "source_id", "source_name"
    )


FLATTEN_SOURCE_SQL = _columns_sql("source_id", "source_name")


def project_columns(
    spark: SparkSession,
    data_dir: str,
    keep: Sequence[str] = ("article_id", "date_col", "source_id", "published_at"),
    renames: Mapping[str, str] = API_FIELD_NAMES,
) -> DataFrame:
    """Select the columns in ``keep`` and apply ``renames``. Unneeded columns are pruned from the scan."""
    return project(
        _read_enriched(spark, data_dir),
        keep,
        {name: renames[name] for name in keep if name in renames},
    )


PROJECT_COLUMNS_SQL = _columns_sql(
    "date_col", "source_id", "published_at AS publishedAt"
)


def running_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's running digests within its batch, by day and by source."""
    return _compute_digests(spark, data_dir, *DIGEST_COLUMNS)


RUNNING_DIGESTS_SQL = _columns_sql(
    f"{sql.DAY_DIGEST} AS articles_by_date",
    f"{sql.SOURCE_DIGEST} AS articles_by_source",
)


def digest_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's running digest, partitioned by batch and day."""
    return _compute_digests(spark, data_dir, "articles_by_date")


DIGEST_BY_DATE_SQL = _columns_sql(f"{sql.DAY_DIGEST} AS articles_by_date")


def digest_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's running digest, partitioned by batch and source."""
    return _compute_digests(spark, data_dir, "articles_by_source")


DIGEST_BY_SOURCE_SQL = _columns_sql(f"{sql.SOURCE_DIGEST} AS articles_by_source")


def _digest_chunks_sql(rows: str, group: str, separator: str) -> str:
    return f"""
        SELECT {group}, (place + 99) // 100 AS piece, count(*) AS texts,
               string_agg(article_clean, chr(10) || '{separator}' || chr(10) ORDER BY place) AS digest
        FROM (SELECT *, row_number() OVER (PARTITION BY {group}
                  ORDER BY published_at NULLS FIRST, url NULLS FIRST, article_clean) AS place
              FROM {rows} WHERE content IS NOT NULL)
        GROUP BY ALL"""


def full_day_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each day's cleaned text across batches, in chunks of 100 articles."""
    return digests.build_day_digests(_read_enriched(spark, data_dir))


FULL_DAY_DIGESTS_SQL = _digest_chunks_sql(sql.DATED_ARTICLES, "date_col", "~")


def full_source_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each source's cleaned text over its full history, in chunks of 100 articles."""
    return digests.build_source_digests(_read_enriched(spark, data_dir))


FULL_SOURCE_DIGESTS_SQL = _digest_chunks_sql(sql.ARCHIVE, "source_id", "===")


def article_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows, missing fields and implausible timestamps per batch date."""
    return quality.quality_profile(read_articles(spark, data_dir))


ARTICLE_QUALITY_PROFILE_SQL = f"""
    SELECT batch_date, count(*) AS row_count, count(*) - count(DISTINCT article_id) AS repeated_rows,
           count(*) - count(source_id) AS no_source_id, count(*) - count(author) AS no_author,
           count(*) - count(title) AS no_title, count(*) - count(url) AS no_url,
           count(*) - count(content) AS no_content, count(*) - count(published_at) AS no_time,
           count(*) - count(custom_field) AS no_label,
           count(*) FILTER (published_at::DATE <> batch_date) AS off_date,
           count(*) FILTER (published_at > fetched_at) AS from_future
    FROM {sql.ARCHIVE} GROUP BY batch_date"""


def cleaning_loss_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much text is removed by cleaning for each source."""
    return quality.compute_cleaning_loss(read_articles(spark, data_dir))


CLEANING_LOSS_BY_SOURCE_SQL = f"""
    SELECT source_id, count(*) AS texts, sum(length(content))::BIGINT AS chars_before,
           sum(length(article_clean))::BIGINT AS chars_after,
           count(*) FILTER (length(article_clean) < length(content) / 2) AS mostly_lost,
           (chars_before - chars_after) / nullif(chars_before, 0) AS loss
    FROM {sql.ARCHIVE} WHERE content IS NOT NULL GROUP BY source_id"""


def article_length_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-source statistics on article length before truncation by the API."""
    return quality.compute_original_length_stats(read_articles(spark, data_dir))


ARTICLE_LENGTH_BY_SOURCE_SQL = """
    SELECT source_id, count(*) AS texts, count(digits) AS shortened, avg(size) AS mean_length,
           median(size)::DOUBLE AS median_length, max(size) AS max_length
    FROM (SELECT source.id AS source_id,
                 nullif(regexp_extract(content, '… \\[\\+([0-9]{1,9}) chars\\]\\z', 1), '') AS digits,
                 length(content) + coalesce(digits::BIGINT - length('… [+' || digits || ' chars]'), 0)
                     AS size
          FROM articles WHERE content IS NOT NULL)
    GROUP BY source_id"""
