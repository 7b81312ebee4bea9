"""Helpers that prevent Spark from re-evaluating an expression."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Evaluate an expensive expression once per row. Add the result as a column, then reference that column.

    Predicate pushdown moves a downstream filter below a plain projection by inlining the expression
    into the filter. Spark does not do this for generators, so this explodes a single-element array.
    """
    return F.explode(F.array(expr))
