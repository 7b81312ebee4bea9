"""Derived columns added to each article before it is stored."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.text import braced_label, clean_text
from broadsheet.functions.times import date_key
from broadsheet.operators.digests import with_running_digests
from broadsheet.schemas import DIGEST_COLUMNS, ORIGIN_SCHEMA


def flatten_source(articles: DataFrame) -> DataFrame:
    """Add ``source_id`` and ``source_name``, keeping the ``source`` struct."""
    return articles.withColumns(
        {"source_id": F.col("source.id"), "source_name": F.col("source.name")}
    )


def with_date_parts(articles: DataFrame) -> DataFrame:
    """Add ``date_col``, ``year`` and ``month`` as zero-padded strings, null if ``published_at`` is null."""
    dated_df = articles.withColumn("date_col", date_key("published_at"))
    return dated_df.withColumns(
        {"year": F.substring("date_col", 1, 4), "month": F.substring("date_col", 6, 2)}
    )


def enrich(articles: DataFrame, *, digests: bool = False) -> DataFrame:
    """Add date keys, a label, cleaned text, flattened source columns and the two digest columns.

    If ``digests`` is false, the digest columns are null, no shuffle occurs and the output size is
    linear in the input. Origin columns missing from the input are added as nulls.
    """
    origin_columns = {
        field.name: (
            F.col(field.name) if field.name in articles.columns else F.lit(None)
        ).cast(field.dataType)
        for field in ORIGIN_SCHEMA
    }
    enriched_df = flatten_source(with_date_parts(articles)).withColumns(
        {
            **origin_columns,
            "custom_field": braced_label("author", "title", "date_col"),
            "article_clean": clean_text("content"),
            **dict.fromkeys(DIGEST_COLUMNS, F.lit(None).cast("string")),
        }
    )
    return with_running_digests(enriched_df) if digests else enriched_df
