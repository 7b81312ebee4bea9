"""Queries that train a model on the archive and apply it."""

import logging

from pyspark.sql import DataFrame, SparkSession

from broadsheet.models import forecast, sections, topics
from broadsheet.session import new_temp_path
from broadsheet.sources.tables import read_articles, read_table

log = logging.getLogger(__name__)


def classify_sections(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Predict each article's section with a classifier trained on editors' labels.

    The model is saved to ``model_path``, which defaults to a new temporary directory. The path is logged.
    """
    model_path = model_path or new_temp_path(spark, "model")
    log.info("saving the section model at %s", model_path)
    return sections.classify(
        read_articles(spark, data_dir),
        read_table(spark, data_dir, "section_labels"),
        model_path,
    )


def discover_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each article a topic with an unsupervised text model and join its editor's label, if any."""
    article_topics = topics.discover_topics(read_articles(spark, data_dir))
    labelled = article_topics.join(
        read_table(spark, data_dir, "section_labels"), "article_id", "left"
    )
    return labelled.select("article_id", "topic", "topic_terms", "section")


def forecast_source_volume(
    spark: SparkSession,
    data_dir: str,
    first_day: str = "2023-12-18",
    last_day: str = "2024-02-25",
) -> DataFrame:
    """Return each source's forecast and actual article volume for the week after ``last_day``."""
    return forecast.forecast_week(read_articles(spark, data_dir), first_day, last_day)
