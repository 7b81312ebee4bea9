"""Predefined queries over a directory of feed tables, each a function of ``(spark, data_dir)``.

Queries that write data use a new path under ``spark.checkpoint.dir``. Where a query can be
expressed in SQL, the adjacent ``<NAME>_SQL`` constant holds the DuckDB equivalent, and the tests
compare the two results.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from broadsheet.queries import (
    enrichment,
    fetching,
    indexing,
    learning,
    loading,
    reloading,
    reporting,
    searching,
    sources,
    stories,
    trends,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    loading,
    reloading,
    upkeep,
    indexing,
    fetching,
    searching,
    enrichment,
    reporting,
    sources,
    trends,
    stories,
    learning,
)


def get_all_queries() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
        and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the DuckDB reference SQL for a query, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
