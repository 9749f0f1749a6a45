"""Helpers for comparing Spark results with DuckDB results and plain Python rows."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from slotsync.schema import TABLE_SCHEMAS

SPARK_TYPES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""

    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=sort_key) for rows in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(values_match, left, right)
        ), f"{len(actual_rows)} rows found, {len(expected_rows)} wanted; first difference:\n{left}\n{right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows found, {len(expected_rows)} wanted"


def assert_matches_sql(
    result_df: DataFrame, sql: str, data_dir: str, collected_rows: list | None = None
) -> None:
    """Assert that the schema and rows match the result of ``sql`` in DuckDB over ``data_dir``."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        types = [SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in expected.types]
        assert result_df.dtypes == list(
            zip(expected.columns, types)
        ), f"{result_df.dtypes} is not {list(zip(expected.columns, types))}"
        assert_same_rows(
            result_df.collect() if collected_rows is None else collected_rows,
            expected.fetchall(),
        )
