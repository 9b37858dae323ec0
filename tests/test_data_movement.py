"""Test the shuffle and write volume of jobs when no table is small enough to broadcast."""

import base64
import random
from datetime import datetime

import pytest

from orderloom.analysis import queries as analysis
from orderloom.operators.constraints import find_duplicate_keys
from orderloom.reports import queries as reports
from orderloom.reports.refresh import refresh_stored_view
from orderloom.schema import WAREHOUSE_TABLES
from orderloom.sources.tables import branch_store, open_tables
from orderloom.warehouse import queries as warehouse
from tests.builders import make_df, make_staged_row, write_tables
from tests.compare import collect_sorted_rows
from tests.costs import measured

pytestmark = pytest.mark.usefixtures("like_a_cluster")

ROWS, BALLAST = 500, 4000
FULL_SCAN_BYTES = ROWS * BALLAST
DAY = datetime(2013, 1, 5)


def make_large_rows(column="ship_mode"):
    """Build one line per order, padding `column` with incompressible text so each pass shows in the byte metrics."""
    payloads = (
        base64.b64encode(random.Random(id).randbytes(BALLAST * 3 // 4)).decode()
        for id in range(ROWS)
    )
    return [
        make_staged_row(id, order_id=f"O{id}", **{column: payload})
        for id, payload in enumerate(payloads)
    ]


def write_tables_with_one_stored_line(folder, *extra_products):
    """Write `make_large_rows()` to staging and an earlier version of the first row to the warehouse."""
    return write_tables(
        folder,
        stg_orders=make_large_rows(),
        dw_customers=[("C1", "Ann", "Trade", "US")],
        dw_orders=[(1, "O0", "C1", DAY)],
        dw_products=[(1, "P1", "Desk"), *extra_products],
        dw_order_lines=[(7, 1, 1, 1, 5.0)],
    )


def write_tables_with_large_stored_values(folder):
    """Write normal-sized staging rows, and matching warehouse orders and lines with large synthetic payloads."""
    payloads = [row["ship_mode"] for row in make_large_rows()]
    return write_tables(
        folder,
        stg_orders=[make_staged_row(id, order_id=f"O{id}") for id in range(ROWS)],
        dw_orders=[
            (id, f"O{id}", "C1", DAY, "Low", payload)
            for id, payload in enumerate(payloads)
        ],
        dw_products=[(1, "P1", "Desk")],
        dw_order_lines=[
            (id, id, 1, 1, id / 2, 0.0, 0.0, DAY, payload)
            for id, payload in enumerate(payloads)
        ],
    )


def test_published_warehouse_reflects_merge_with_at_most_two_full_shuffles(
    spark, tmp_path
):
    with measured(spark) as metrics:
        summary_df = reports.publish_to_catalog(
            spark, write_tables_with_one_stored_line(tmp_path)
        )
    assert (
        collect_sorted_rows(summary_df, "rows_before", "sales_before", "sales_after")
        == [(1, 5.0, 100.0 * ROWS)] * 4
    )
    assert metrics.shuffled_bytes < 2.5 * FULL_SCAN_BYTES


def test_refresh_finds_orders_of_updated_customer_without_shuffling_them(
    spark, tmp_path
):
    folder = write_tables(
        tmp_path,
        dw_customers=[("C0", "Ann", "Trade", "US"), ("C1", "Bo", "Trade", "US")],
        dw_products=[(1, "P1", "Desk")],
        dw_orders=[
            (key, str(key), f"C{min(key, 1)}", DAY.replace(month=2 if key else 1))
            for key in range(ROWS)
        ],
        dw_order_lines=[(key, key, 1, 1, 1.0) for key in range(ROWS)],
    )
    with branch_store(
        open_tables(spark, folder), None, *WAREHOUSE_TABLES
    ).change() as txn:
        refresh_stored_view(txn, txn)
        updated_customer_df = (
            txn.read("dw_customers")
            .filter("customer_id = 'C0'")
            .replace("US", "EU", "market")
        )
        txn.upsert("dw_customers", updated_customer_df, ["customer_id"])
        with measured(spark) as metrics:
            view_df = refresh_stored_view(txn, txn)
    assert collect_sorted_rows(view_df, "market", "order_month", "total_orders") == [
        ("EU", 1, 1),
        ("US", 2, ROWS - 1),
    ]
    assert metrics.shuffled_rows < 4 * ROWS


def test_large_merge_writes_lines_once_to_scratch_and_once_to_target(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    with measured(spark) as metrics:
        warehouse.merge_into_warehouse(
            spark, write_tables_with_one_stored_line(tmp_path / "in"), output_dir
        )
    lines_df = (
        open_tables(spark, output_dir)
        .read("dw_order_lines")
        .selectExpr("id", "update_job IS NOT NULL AS updated")
    )
    assert collect_sorted_rows(lines_df) == [(id, id == 7) for id in range(7, 7 + ROWS)]
    assert metrics.written_bytes < 2.5 * FULL_SCAN_BYTES


def test_upsert_assigns_contiguous_line_ids_across_new_and_existing_parents(
    spark, tmp_path
):
    folder = write_tables(
        tmp_path,
        stg_orders=make_large_rows(),
        dw_orders=[(1, "O0", "C1", DAY), (2, "O1", "C1", DAY)],
        dw_products=[(1, "P1", "Desk")],
        dw_order_lines=[(7, 1, 1, 1, 5.0), (8, 3, 1, 1, 6.0)],
    )
    with measured(spark) as metrics:
        changes_df = warehouse.upsert_order_lines(spark, folder)
    assert collect_sorted_rows(changes_df, "id", "stored_sale_amt") == [
        (7, 5.0),
        *((id, None) for id in range(9, 8 + ROWS)),
    ]
    assert collect_sorted_rows(changes_df, "record_id", "order_id", "product_name") == [
        (id, f"O{id}", "Desk") for id in range(ROWS)
    ]
    assert max(metrics.shuffled_bytes, metrics.written_bytes) < 2.5 * FULL_SCAN_BYTES


def test_duplicate_detection_does_not_shuffle_unique_rows(spark, tmp_path):
    folder = write_tables(
        tmp_path, stg_orders=[*make_large_rows("city"), make_staged_row(ROWS, row_id=0)]
    )
    with measured(spark) as metrics:
        duplicates = analysis.duplicate_line_rows(spark, folder).collect()
    assert [(row.id, row.group_rows) for row in duplicates] == [(ROWS, 2), (1, 2)]
    assert metrics.shuffled_bytes < FULL_SCAN_BYTES / 10


def test_merge_checks_string_keys_without_shuffling_them(spark, tmp_path):
    orders = [(row["id"], row["city"], "C1", DAY) for row in make_large_rows("city")]
    folder = write_tables(tmp_path, stg_orders=[make_staged_row(1)], dw_orders=orders)
    with measured(spark) as metrics:
        summary_df = warehouse.merge_into_warehouse(spark, folder)
    assert ("orders", ROWS, 0, 1, ROWS + 1) in collect_sorted_rows(summary_df)
    assert metrics.shuffled_bytes < FULL_SCAN_BYTES / 10


def test_finds_duplicates_in_dense_id_range_without_shuffling_every_id(spark):
    min_long, max_long = -(2**63), 2**63 - 1
    extra_rows = [
        (id,) for id in (-1, 63, 63, 64, min_long, min_long, max_long, None, None)
    ]
    ids_df = spark.range(-10_000, 10_000).union(make_df(spark, extra_rows, "id bigint"))
    with measured(spark) as metrics:
        duplicates = sorted(map(tuple, find_duplicate_keys(ids_df, ["id"]).collect()))
    assert duplicates == [(min_long, 2), (-1, 2), (63, 3), (64, 2)]
    assert metrics.shuffled_rows < 1000


def test_upsert_retains_only_id_and_amount_of_replaced_lines(spark, tmp_path):
    with measured(spark) as metrics:
        changes_df = warehouse.upsert_order_lines(
            spark, write_tables_with_large_stored_values(tmp_path)
        )
    expected = [(id, id, id / 2, "Ground") for id in range(ROWS)]
    assert (
        collect_sorted_rows(
            changes_df, "id", "stored_id", "stored_sale_amt", "ship_mode"
        )
        == expected
    )
    assert metrics.written_bytes < FULL_SCAN_BYTES / 2
    assert metrics.shuffled_bytes < 2.5 * FULL_SCAN_BYTES


def test_duplicate_lines_are_counted_and_sorted_in_one_shuffle(spark, tmp_path):
    paired_rows = [
        row | {"order_id": f"O{row['id'] // 2:03}", "row_id": row["id"] % 2 or None}
        for row in make_large_rows()
    ]
    with measured(spark) as metrics:
        duplicates = analysis.duplicate_line_rows(
            spark, write_tables(tmp_path, files=3, stg_orders=paired_rows)
        ).collect()
    assert [(row.id, row.group_rows) for row in duplicates] == [
        (id ^ 1, 2) for id in range(ROWS)
    ]
    assert metrics.shuffled_bytes < 1.5 * FULL_SCAN_BYTES


def test_skewed_line_key_is_sorted_across_multiple_partitions(spark, tmp_path):
    hot_key_rows = [
        make_staged_row(id, row_id=-id if id > 1 else None) for id in range(4000)
    ]
    other_rows = [
        make_staged_row(4000 + i, order_id=order_id)
        for i, order_id in enumerate(["O0", "O0", "O2", "O2", "O3"])
    ]
    duplicates_df = analysis.duplicate_line_rows(
        spark, write_tables(tmp_path, files=3, stg_orders=hot_key_rows + other_rows)
    )
    ids, group_sizes, partition_ids = zip(
        *duplicates_df.selectExpr("id", "group_rows", "spark_partition_id()").collect()
    )
    assert ids == (4000, 4001, *range(3999, 1, -1), 0, 1, 4002, 4003)
    assert group_sizes == (2, 2, *[4000] * 4000, 2, 2)
    assert max(map(partition_ids.count, set(partition_ids))) < 2000
