"""Temporary databases and stores for queries that write data, keeping runs isolated from each other."""

import uuid

from pyspark.sql import SparkSession

from broadsheet.plans.store import ArticleStore
from broadsheet.session import new_temp_path
from broadsheet.sources.tables import read_table

TABLE = "news"


def create_scratch_database(spark: SparkSession) -> tuple[str, str]:
    """Return a new temporary root path and a unique database name."""
    return new_temp_path(spark, "store"), f"scratch_{uuid.uuid4().hex}"


def create_scratch_store(spark: SparkSession, **store_options) -> ArticleStore:
    """Create an empty store in a new scratch database."""
    return ArticleStore(spark, *create_scratch_database(spark), TABLE, **store_options)


def create_published_store(
    spark: SparkSession, data_dir: str, **store_options
) -> ArticleStore:
    """Create a scratch store with the full archive enriched, loaded and published."""
    store = create_scratch_store(spark, **store_options)
    store.load(read_table(spark, data_dir, "articles"))
    store.publish()
    return store
