"""Tests for jobs run in sequence against the same directory. All rows are synthetic."""

from datetime import datetime

import pytest
from orderloom.ingest.queries import quarantine_null_ids
from orderloom.reports import queries as reports
from orderloom.reports.refresh import STORED_MARKET_MONTHS
from orderloom.sources.store import Draft
from orderloom.sources.tables import read_table
from orderloom.warehouse import queries as warehouse
from tests.builders import make_staged_row, write_tables
from tests.compare import collect_sorted_rows


@pytest.fixture
def tables(tmp_path_factory):
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("tables"), **rows_by_table
    )


@pytest.fixture(params=["rewritten", "upserted"])
def either_layout(request, monkeypatch):
    """Cover both merge layouts: small tables are fully rewritten, while large ones only add a delta directory."""
    if request.param == "upserted":
        monkeypatch.setattr(Draft, "compact", lambda draft, name: None)


def test_market_view_refresh_applies_updates_and_deletes_and_preserves_other_groups(
    spark, store, tables, either_layout
):
    def refresh_and_verify():
        reports.refresh_market_months(spark, store.root, store.root)
        materialized_df = store.read(STORED_MARKET_MONTHS)
        assert collect_sorted_rows(
            materialized_df.filter("market != 'marker'")
        ) == collect_sorted_rows(reports.market_month_view(spark, store.root))
        return collect_sorted_rows(materialized_df, "market", "region", "total_sales")

    def merge_row(record_id, **overrides):
        warehouse.merge_into_warehouse(
            spark,
            tables(
                stg_orders=[make_staged_row(record_id, file_id=record_id, **overrides)]
            ),
            store.root,
        )

    merge_row(1, sales=10.0)
    assert refresh_and_verify() == [("US", "East", 10)]
    # Add a sentinel group that recomputation cannot produce, to verify that unaffected groups are preserved.
    with store.change() as draft:
        draft.append(
            STORED_MARKET_MONTHS,
            draft.read(STORED_MARKET_MONTHS).replace("US", "marker"),
        )
    merge_row(
        2, sales=5.0, market="EU", order_date=datetime(2014, 5, 1), product_id="P2"
    )
    assert refresh_and_verify() == [
        ("EU", "East", 5),
        ("EU", "East", 10),
        ("marker", "East", 10),
    ]
    merge_row(3, sales=1.0, market="EU", region="West", product_id="P3")
    assert refresh_and_verify()[:-1] == [("EU", "East", 5), ("EU", "West", 11)]
    warehouse.cascade_delete(
        spark, tables(delete_requests=[(1, None, None, 2)]), store.root
    )
    assert refresh_and_verify()[:-1] == [("EU", "West", 11)]
