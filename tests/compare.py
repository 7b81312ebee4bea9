"""Helpers for comparing a DataFrame with a DuckDB query over the same Parquet files."""

from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from broadsheet.schemas import FEED_TABLE_SCHEMAS


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each feed table in ``data_dir``."""
    connection = duckdb.connect()
    for name in FEED_TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.sql(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    if isinstance(value, dict):
        return tuple(_normalize_value(item) for item in value.values())
    if isinstance(value, list):
        return [_normalize_value(item) for item in value]
    return value


def _to_tuples(table: pa.Table) -> list[tuple]:
    return [_normalize_value(row) for row in table.to_pylist()]


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, preserving order and converting timestamps to naive UTC."""
    return _to_tuples(df.toArrow())


def _sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def sorted_rows(rows: DataFrame | list[tuple]) -> list[tuple]:
    """Sort rows for order-insensitive comparison."""
    return sorted(
        collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
    )


def _normalize_type(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list of {_normalize_type(data_type.value_type)}"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` matches the SQL result in column names, types and rows, ignoring row order."""
    actual = df.toArrow()
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert [(f.name, _normalize_type(f.type)) for f in actual.schema] == [
        (f.name, _normalize_type(f.type)) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        sorted_rows(_to_tuples(actual)), sorted_rows(_to_tuples(expected))
    ):
        approx_row = [
            pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
            for v in expected_row
        ]
        assert list(actual_row) == approx_row, f"{actual_row} != {expected_row}"
