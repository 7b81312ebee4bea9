"""Data quality metrics for articles: missing fields and text lost to truncation and cleaning."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from broadsheet.functions.identity import require_article_ids
from broadsheet.functions.text import (
    characters_left_out,
    clean_text,
    strip_truncation_marker,
)
from broadsheet.functions.times import utc_day

MISSING_FIELDS = {
    "no_source_id": "source_id",
    "no_author": "author",
    "no_title": "title",
    "no_url": "url",
    "no_content": "content",
    "no_time": "published_at",
}


def quality_profile(articles: DataFrame) -> DataFrame:
    """Count duplicate rows, missing fields and inconsistent publication times per batch date."""
    violations = {name: F.col(field).isNull() for name, field in MISSING_FIELDS.items()}
    violations["no_label"] = (
        violations["no_author"] | violations["no_title"] | violations["no_time"]
    )
    violations["off_date"] = utc_day("published_at") != F.col("batch_date")
    violations["from_future"] = F.col("published_at") > F.col("fetched_at")
    return (
        require_article_ids(articles)
        .groupBy("batch_date")
        .agg(
            F.count("*").alias("row_count"),
            (F.count("*") - F.count_distinct("article_id")).alias("repeated_rows"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in violations.items()
            ),
        )
    )


def compute_cleaning_loss(articles: DataFrame) -> DataFrame:
    """Measure the characters removed by cleaning per source, and count texts that lose more than half."""
    lengths = articles.filter(F.col("content").isNotNull()).select(
        "source_id",
        F.length("content").cast("long").alias("before"),
        F.length(clean_text("content")).cast("long").alias("after"),
    )
    chars_before = F.sum("before")
    chars_after = F.sum("after")
    return lengths.groupBy("source_id").agg(
        F.count("*").alias("texts"),
        chars_before.alias("chars_before"),
        chars_after.alias("chars_after"),
        F.count_if(2 * F.col("after") < F.col("before")).alias("mostly_lost"),
        F.try_divide(chars_before - chars_after, chars_before).alias("loss"),
    )


def compute_original_length_stats(articles: DataFrame) -> DataFrame:
    """Compute each source's mean, exact median and maximum article length before truncation.

    The median is derived from a length histogram, which avoids holding all of a source's rows in one task.
    """
    lengths = articles.filter(F.col("content").isNotNull()).select(
        "source_id",
        characters_left_out("content").alias("left_out"),
        F.length(strip_truncation_marker("content")).alias("shown"),
    )
    original_length = F.col("shown") + F.coalesce("left_out", F.lit(0))
    histogram = lengths.groupBy("source_id", original_length.alias("length")).agg(
        F.count("*").alias("texts"), F.count("left_out").alias("shortened")
    )
    source_window = Window.partitionBy("source_id")
    cumulative_histogram = histogram.withColumns(
        {
            "reached": F.sum("texts").over(source_window.orderBy("length")),
            "total": F.sum("texts").over(source_window),
        }
    )
    twice_cumulative_count = 2 * F.col("reached")
    total = F.col("total")
    lower_median = F.min(F.when(twice_cumulative_count >= total, F.col("length")))
    upper_median = F.min(F.when(twice_cumulative_count > total, F.col("length")))
    return cumulative_histogram.groupBy("source_id").agg(
        F.sum("texts").alias("texts"),
        F.sum("shortened").alias("shortened"),
        (F.sum(F.col("length").cast("double") * F.col("texts")) / F.sum("texts")).alias(
            "mean_length"
        ),
        ((lower_median + upper_median) / 2).alias("median_length"),
        F.max("length").alias("max_length"),
    )
