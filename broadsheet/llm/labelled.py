"""Helpers for labelled documents: holdout split, label cleaning and bounded stratified sampling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_FOLDS = 5


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return whether a document is in the 20% held out for model evaluation."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % NUM_FOLDS == 0


def select_training_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Select ``doc_id``, and ``label_col`` as ``label``, for the documents that are not held out."""
    return labels.filter(~is_held_out()).select(
        "doc_id", F.col(label_col).alias("label")
    )


def clean_labels(labels: DataFrame) -> DataFrame:
    """Deduplicate to one ``label``, 0 or 1, per labelled ``doc_id``.

    Other label values, null labels and null IDs are dropped. If a document has both labels, 1 takes precedence.
    """
    valid_labels = labels.filter(
        F.col("label").isin(0, 1) & F.col("doc_id").isNotNull()
    )
    return valid_labels.groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))


def sample_labels(
    labels: DataFrame, documents: DataFrame, max_per_class: int
) -> DataFrame:
    """Sample up to ``max_per_class`` of the ``documents`` for each valid ``label``, by a hash of the ID."""
    matched_labels = clean_labels(labels).join(
        documents.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    negatives, positives = (
        matched_labels.filter(F.col("label") == label)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_per_class)
        for label in (0, 1)
    )
    return negatives.union(positives)
