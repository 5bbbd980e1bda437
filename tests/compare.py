"""Helpers for comparing Spark and DuckDB results by schema and rows, ignoring row order."""

import math

import duckdb
from pyspark.sql import DataFrame

from feedloom import schemas
from feedloom.plans import (
    accounts_sql,
    hashtags_sql,
    ingest_sql,
    places_sql,
    runner_sql,
    streams_sql,
    text_sql,
)

SQL = {
    name.removesuffix("_SQL").lower(): statement
    for module in (
        accounts_sql,
        hashtags_sql,
        ingest_sql,
        places_sql,
        runner_sql,
        streams_sql,
        text_sql,
    )
    for name, statement in vars(module).items()
    if name.endswith("_SQL")
}

SPARK_TYPES = {
    "BIGINT": "bigint",
    "BIGINT[]": "array<bigint>",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
}


def connect(data_dir) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for table in schemas.TABLE_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection


def query(data_dir, statement: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.sql(statement).fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def assert_matches_sql(actual_df: DataFrame, data_dir, statement: str) -> None:
    with connect(data_dir) as connection:
        expected = connection.sql(statement)
        expected_types = [SPARK_TYPES[str(dtype)] for dtype in expected.types]
        assert actual_df.dtypes == list(zip(expected.columns, expected_types))
        assert_same_rows(collect_rows(actual_df), expected.fetchall())


def assert_same_rows(
    actual: list[tuple], expected: list[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that the rows match in any order, comparing floats within ``tolerance``."""
    assert len(actual) == len(expected)
    for row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert all(
            _is_close(a, b, tolerance) for a, b in zip(row, expected_row, strict=True)
        ), (row, expected_row)


def _row_sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [value for value in row if isinstance(value, float)]


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance / 1000
        )
    return actual == expected
