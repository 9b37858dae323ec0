"""The approximate queries stay within their stated error of the exact answers."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from orderloom.analysis.queries import approx_heavy_keys, approx_key_counts
from orderloom.operators.sketches import approx_distinct_keys, find_heavy_hitters
from orderloom.reports.duckdb_sql import SOLD_LINES_CTE
from orderloom.reports.queries import approx_customer_reach, approx_measure_quantiles
from orderloom.schema import (
    BUSINESS_IDS,
    FEED_COLUMNS,
    LINE_KEY,
    ORDER_KEY,
    PRODUCT_KEY,
)
from tests.compare import query_duckdb_rows, collect_sorted_rows


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def approx_count(exact_count):
    return pytest.approx(exact_count, rel=0.05, abs=2 if exact_count else 0)


def test_key_counts(spark, data_dir):
    staged_rows = query_duckdb_rows("FROM stg_orders", data_dir)
    keys = {name: [name] for name in FEED_COLUMNS} | {
        "order_key": ORDER_KEY,
        "product_key": PRODUCT_KEY,
    }
    expected = []
    for name, columns in sorted((keys | {"line_key": LINE_KEY}).items()):
        non_null_keys = [
            key
            for key in (tuple(row[column] for column in columns) for row in staged_rows)
            if None not in key
        ]
        expected.append(
            (name, len(non_null_keys), approx_count(len(set(non_null_keys))))
        )
    assert collect_sorted_rows(approx_key_counts(spark, data_dir)) == expected


def test_heavy_keys(spark, data_dir):
    staged_rows = query_duckdb_rows("FROM stg_orders", data_dir)
    heavy_hitters = approx_heavy_keys(spark, data_dir).collect()
    for column in BUSINESS_IDS:
        counts = Counter(row[column] for row in staged_rows if row[column] is not None)
        column_hitters, non_null_count = [
            row for row in heavy_hitters if row.column_name == column
        ], counts.total()
        assert {row.key_value for row in column_hitters} >= {
            key for key, count in counts.items() if count >= 0.01 * non_null_count
        }
        for row in column_hitters:
            assert (
                row.filled_rows == non_null_count
                and counts[row.key_value] >= 0.005 * non_null_count
            )
            assert row.approx_rows == pytest.approx(
                counts[row.key_value], abs=0.005 * non_null_count
            )


def test_sketches_stay_accurate_when_cardinality_exceeds_capacity(spark):
    key = F.expr(
        "CASE WHEN id % 100 = 0 THEN '' WHEN id % 250 = 1 THEN 'light' ELSE string(id) END"
    )
    df = spark.range(1_000_000).select(key.alias("k"))
    assert collect_sorted_rows(find_heavy_hitters(df, ["k"], 0.01)) == [
        ("k", "", pytest.approx(10_000, abs=500), 1_000_000)
    ]
    assert collect_sorted_rows(approx_distinct_keys(df, {"k": ["k"]})) == [
        ("k", 1_000_000, approx_count(986_002))
    ]


def test_customer_reach(spark, data_dir):
    customers_by_period = defaultdict(list)
    for line in query_duckdb_rows(f"WITH {SOLD_LINES_CTE} FROM sold", data_dir):
        market = line["market"]
        year = line["order_year"]
        month = line["order_month"]
        for period in (
            ("month", market, year, month),
            ("year", market, year, None),
            ("all", market, None, None),
        ):
            customers_by_period[period].append(line["customer_id"])
    actual = {
        row[:4]: row[4:] for row in approx_customer_reach(spark, data_dir).collect()
    }
    assert actual == {
        period: (len(ids), approx_count(len(set(ids))))
        for period, ids in customers_by_period.items()
    }


def test_quantiles(spark, data_dir):
    values = defaultdict(list)
    for line in query_duckdb_rows(f"WITH {SOLD_LINES_CTE} FROM sold", data_dir):
        for measure in ("sale_amt", "profit", "discount", "ship_cost"):
            if line[measure] is not None:
                values[line["category"], measure].append(line[measure])
    actual = approx_measure_quantiles(spark, data_dir).collect()
    assert Counter(row[:3] for row in actual) == Counter(
        (*group, p) for group in values for p in (1, 25, 50, 75, 99)
    )
    for category, measure, percentile, count, value in actual:
        sorted_values = sorted(values[category, measure])
        assert count == len(sorted_values) and value in sorted_values
        assert (
            bisect_left(sorted_values, value) <= (percentile / 100 + 0.005) * count + 1
        )
        assert (
            bisect_right(sorted_values, value) >= (percentile / 100 - 0.005) * count - 1
        )
