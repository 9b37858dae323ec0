from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql.functions import broadcast

from orderloom.analysis import queries as analysis
from orderloom.errors import TableExists
from orderloom.reports import queries
from orderloom.reports.refresh import STORED_MARKET_MONTHS
from orderloom.reports.views import market_months, sold_lines
from orderloom.sources.tables import read_table
from orderloom.streaming.job import cached
from tests.builders import write_tables
from tests.compare import get_physical_plan, collect_sorted_rows

INPUT_TABLES = {
    "dw_customers": [("C1", "Ann", "Trade", "US")],
    "dw_orders": [
        (number, "O1", "C1", datetime(2014, 3, number)) for number in (1, 2, 3)
    ],
    "dw_products": [(1, "P1", "Desk"), (7, "P1", "Never sold")],
    "dw_order_lines": [
        (line_id, line_id, 1, 1, 10.0, 0.0, profit)
        for line_id, profit in ((1, 0.1), (2, 0.2), (3, -0.3))
    ],
}


def test_offsetting_profits_sum_to_exactly_zero(spark, tmp_path):
    assert collect_sorted_rows(
        queries.profit_scenarios(spark, write_tables(tmp_path, **INPUT_TABLES))
    ) == [(2014, False, 0.0)]


def test_building_view_preserves_cached_input(spark, tmp_path):
    with cached(
        queries.full_dataset_view(spark, write_tables(tmp_path, **INPUT_TABLES))
    ) as sold_df:
        assert "InMemoryTableScan" in get_physical_plan(market_months(sold_df))


def test_market_table_matches_view_after_repeated_refreshes(
    spark, sample_dir, tmp_path
):
    view_rows = collect_sorted_rows(queries.market_month_view(spark, sample_dir))
    for _ in range(2):
        assert (
            0
            < queries.refresh_market_months(spark, sample_dir, str(tmp_path)).count()
            < len(view_rows)
        )
        assert (
            collect_sorted_rows(read_table(spark, str(tmp_path), STORED_MARKET_MONTHS))
            == view_rows
        )


def test_incremental_refresh_processes_all_files_since_last_refresh(spark, tmp_path):
    orders = [(month, "O1", "C1", datetime(2014, month, 1)) for month in (1, 2, 3)]
    lines = [
        {"id": month, "der_order_id": month, "der_product_id": 1, "file_id": month}
        for month in (1, 2, 3)
    ]

    def refresh_months(loaded_lines):
        input_dir = write_tables(
            tmp_path / "in",
            **INPUT_TABLES | {"dw_orders": orders, "dw_order_lines": loaded_lines}
        )
        return collect_sorted_rows(
            queries.refresh_market_months(spark, input_dir, str(tmp_path / "out")),
            "order_month",
        )

    assert refresh_months(lines[:1]) == [(1,)]
    assert refresh_months(lines) == [(2,), (3,)]


def test_product_name_lookup_is_never_overwritten(spark, tmp_path):
    input_dir = write_tables(tmp_path / "in", **INPUT_TABLES)
    output_dir = str(tmp_path / "out")
    assert collect_sorted_rows(
        queries.canonical_product_names(spark, input_dir, output_dir)
    ) == [("P1", "Desk", 1)]
    with pytest.raises(TableExists):
        queries.canonical_product_names(spark, input_dir, output_dir)


@pytest.mark.parametrize(
    "query, columns",
    [
        (queries.monthly_sales, "order_year order_month"),
        (
            analysis.duplicate_line_rows,
            "order_id customer_id order_date product_id row_id",
        ),
        (analysis.product_name_conflict_rows, "product_id product_name"),
        (analysis.order_country_conflict_rows, "order_id country"),
    ],
)
def test_rows_are_sorted_with_nulls_last(
    spark, like_a_cluster, odd_dir, query, columns
):
    rows = query(spark, odd_dir).toArrow().to_pylist()
    sort_keys = [
        [(row[column] is None, row[column]) for column in columns.split()]
        for row in rows
    ]
    assert sort_keys == sorted(sort_keys) != []
