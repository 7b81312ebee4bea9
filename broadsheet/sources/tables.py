"""Readers for the feed's input tables, each stored as a ``<name>.parquet`` file or directory under a data directory."""

from pyspark.sql import DataFrame, SparkSession

from broadsheet.operators.enrich import flatten_source
from broadsheet.schemas import FEED_TABLE_SCHEMAS


def read_with_table_schema(
    spark: SparkSession, path: str, table_name: str
) -> DataFrame:
    """Read the Parquet file or directory at ``path`` using the declared schema for ``table_name``."""
    return spark.read.schema(FEED_TABLE_SCHEMAS[table_name]).parquet(path)


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of ``table_name`` under ``data_dir``."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a feed table by name."""
    return read_with_table_schema(spark, table_path(data_dir, table_name), table_name)


def read_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of decoded articles and add flattened ``source_id`` and ``source_name`` columns."""
    return flatten_source(read_table(spark, data_dir, "articles"))
