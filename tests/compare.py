"""Helpers for comparing a DataFrame with DuckDB reference results over the same tables."""

from __future__ import annotations

import math
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from orderloom.schema import SCHEMAS


def query_duckdb_table(query: str, data_dir: str) -> pa.Table:
    """Run `query` in DuckDB over the tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.sql(
                    f"CREATE VIEW {name} AS FROM read_parquet('{file_pattern}')"
                )
        return connection.sql(query).to_arrow_table()


def query_duckdb_rows(query: str, data_dir: str) -> list[dict]:
    return query_duckdb_table(query, data_dir).to_pylist()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, without converting timestamps to the local time zone."""
    return _to_sorted_tuples((df.select(*columns) if columns else df).toArrow())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. Once `df` has been collected, this is the final executed plan."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue().split("== Initial Plan ==")[0]


def _to_sorted_tuples(table: pa.Table) -> list[tuple]:
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_matches(actual: DataFrame, expected: pa.Table, tolerance: float = 0) -> None:
    """Assert that rows and types match on the columns of `expected`. Doubles may differ by a relative `tolerance`."""
    # Sort by double columns last so that a difference within the tolerance cannot change the row order.
    columns = sorted(
        expected.column_names,
        key=lambda name: pa.types.is_floating(expected[name].type),
    )
    actual_table = actual.select(*columns).toArrow()
    expected_table = expected.select(columns)
    assert dict(zip(columns, actual_table.schema.types)) == dict(
        zip(columns, expected_table.schema.types)
    )
    assert actual_table.num_rows == expected_table.num_rows
    for actual_row, expected_row in zip(
        _to_sorted_tuples(actual_table), _to_sorted_tuples(expected_table)
    ):
        if actual_row != expected_row:
            differences = {
                name: pair
                for name, *pair in zip(columns, actual_row, expected_row)
                if not _is_close(*pair, tolerance=tolerance)
            }
            assert not differences, f"{differences} in {dict(zip(columns, actual_row))}"


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
