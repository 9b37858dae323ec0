"""Compare each query that has DuckDB reference SQL against it, on sample, edge-case and empty tables."""

import os
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from orderloom.session import changed_settings
from tests.compare import assert_matches, query_duckdb_table
from tests.odd_tables import CLUSTER_LIKE_CONF

# Least squares is the only computation whose floating-point rounding depends on row order.
TOLERANCE = {"ingest": 0, "analysis": 0, "warehouse": 0, "reports": 0, "models": 1e-7}


def find_cases():
    for package, tolerance in TOLERANCE.items():
        queries = import_module(f"orderloom.{package}.queries")
        for name, reference_sql in vars(
            import_module(f"orderloom.{package}.duckdb_sql")
        ).items():
            if (
                name.isupper()
                and not name.startswith("_")
                and hasattr(queries, name.lower())
            ):
                yield name.lower(), (
                    getattr(queries, name.lower()),
                    reference_sql,
                    tolerance,
                )


CASES = dict(find_cases())


def compare(session, name, tables, folder):
    query, reference_sql, tolerance = CASES[name]
    expected = query_duckdb_table(reference_sql, folder)
    assert expected.num_rows > 0 or tables != "sample"
    with changed_settings(session, CLUSTER_LIKE_CONF if tables == "odd" else {}):
        assert_matches(query(session, folder), expected, tolerance)


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently in separate sessions, since each mostly waits on Spark."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            compare,
            spark.newSession(),
            **case,
            folder=request.getfixturevalue(f"{case['tables']}_dir"),
        )
        for case in selected_cases
        if case["tables"] != "sample" or "TEST_DATA_DIR" in os.environ
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_query_matches_reference_sql(request, comparisons, tables, name):
    request.getfixturevalue(f"{tables}_dir")
    comparisons[name, tables].result()
