"""Helpers for comparing Spark results against DuckDB reference queries."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from termgrid import schemas


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in schemas.TABLES:
        path = Path(data_dir, f"{name}.parquet")
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def _sorted_rows(table: pa.Table) -> list[tuple]:
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows,
        key=lambda row: [
            f"{value:.5g}" if isinstance(value, float) else str(value) for value in row
        ],
    )


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_matches_sql(actual_df: DataFrame, data_dir: str | Path, sql: str) -> None:
    """Assert that `actual_df` has the same column names, types and rows as the DuckDB result, ignoring row order."""
    expected = connect(data_dir).sql(sql).to_arrow_table()
    actual_schema = actual_df.schema.simpleString()
    expected_schema = from_arrow_schema(expected.schema).simpleString()
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    actual_rows = _sorted_rows(actual_df.toArrow())
    expected_rows = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row} in {data_dir}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} != {len(expected_rows)} rows in {data_dir}"
