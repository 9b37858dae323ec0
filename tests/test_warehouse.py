from datetime import datetime

import pytest
from pyspark.sql import functions as F

from orderloom.errors import ConstraintViolation
from orderloom.run import Run
from orderloom.schema import CUSTOMERS, ENTITIES, NULL_KEY_ROWS, ORDER_LINES
from orderloom.sources.store import TableStore
from orderloom.sources.tables import read_table
from orderloom.warehouse import queries
from orderloom.warehouse.tables import Warehouse, with_natural_keys
from tests.builders import make_staged_row, write_tables
from tests.compare import collect_sorted_rows

LATER_DATE = datetime(2014, 2, 1)
STAGED_ROWS = [
    make_staged_row(1, row_id=20, priority="High", sales=100.0),
    make_staged_row(2, row_id=10, sales=90.0),
    make_staged_row(3, row_id=11, product_name="Table", sales=50.0),
    make_staged_row(4, row_id=None, customer_id="C2", sales=40.0),
    make_staged_row(5, row_id=99, customer_id="C2", customer_name=None, sales=41.0),
    make_staged_row(6, row_id=5, order_date=LATER_DATE, sales=60.0),
    make_staged_row(
        7, row_id=5, order_date=LATER_DATE, customer_name="Anne", sales=61.0
    ),
    make_staged_row(8, product_name=None, customer_name="Unusable"),
]


def test_merge_preserves_existing_keys_leaves_orphans_unlinked_and_is_idempotent(
    spark, like_a_cluster, odd_dir, tmp_path
):
    output_dir = str(tmp_path)
    queries.merge_into_warehouse(spark, odd_dir, output_dir)
    original = Warehouse.open(spark, odd_dir)
    merged = Warehouse.open(spark, output_dir)
    for entity in ENTITIES:
        assert set(collect_sorted_rows(original[entity], *entity.key_columns)) < set(
            collect_sorted_rows(merged[entity], *entity.key_columns)
        )

    def get_line_fk_violations(data_dir):
        return collect_sorted_rows(
            queries.check_foreign_keys(spark, data_dir).filter(
                "constraint_name LIKE 'line%'"
            )
        )

    assert get_line_fk_violations(output_dir) == get_line_fk_violations(odd_dir) != []
    lines_df = with_natural_keys(
        merged.order_lines, merged.orders, merged.products
    ).withColumn("id", F.col("record_id"))
    upserted_df = lines_df.filter("coalesce(insert_job, update_job) IS NOT NULL")
    lineage_columns = "id", *ORDER_LINES.natural_key
    assert set(collect_sorted_rows(upserted_df, *lineage_columns)) < set(
        collect_sorted_rows(read_table(spark, odd_dir, "stg_orders"), *lineage_columns)
    )

    rejected_count = read_table(spark, output_dir, NULL_KEY_ROWS).count()
    assert (
        collect_sorted_rows(
            queries.merge_into_warehouse(spark, odd_dir, output_dir), "inserted"
        )
        == [(0,)] * 4
    )
    assert read_table(spark, output_dir, NULL_KEY_ROWS).count() == rejected_count > 0
    for entity in ENTITIES:
        stable_columns = *entity.columns, "insert_job"
        assert collect_sorted_rows(
            read_table(spark, output_dir, entity.table), *stable_columns
        ) == collect_sorted_rows(merged[entity], *stable_columns)


def test_merge_into_table_with_duplicate_key_commits_nothing(spark, tmp_path):
    products = [(1, "P9", "Twice"), (2, "P9", "Twice")]
    input_dir = write_tables(
        tmp_path / "in", stg_orders=STAGED_ROWS, dw_products=products
    )
    with pytest.raises(ConstraintViolation, match="products unique"):
        queries.merge_into_warehouse(spark, input_dir, str(tmp_path / "out"))
    assert read_table(spark, str(tmp_path / "out"), CUSTOMERS.table).isEmpty()


def test_later_upsert_preserves_insert_audit_columns(spark, tmp_path):
    input_dir = write_tables(tmp_path / "in", stg_orders=STAGED_ROWS[:1])
    output_dir = str(tmp_path / "out")
    first_run = Run("first", datetime(2015, 1, 1))
    second_run = Run("second", datetime(2015, 1, 2))
    queries.upsert_orders(spark, input_dir, output_dir, first_run)
    merged_df = queries.upsert_orders(spark, input_dir, output_dir, second_run)
    audit_columns = (
        "der_order_id",
        "stored_key",
        "action",
        "insert_date",
        "insert_job",
        "update_date",
        "update_job",
    )
    assert collect_sorted_rows(merged_df, *audit_columns) == [
        (1, 1, "updated", first_run.time, "first", second_run.time, "second")
    ]


def test_cascade_delete_removes_only_reported_rows_and_is_idempotent(
    spark, odd_dir, tmp_path
):
    deleted_keys = set(
        collect_sorted_rows(
            queries.cascade_delete(spark, odd_dir, str(tmp_path)),
            "table_name",
            "row_key",
        )
    )

    def get_primary_keys(data_dir):
        warehouse = Warehouse.open(spark, data_dir)
        return {
            (entity.name, str(key))
            for entity in ENTITIES
            for (key,) in collect_sorted_rows(warehouse[entity], entity.primary_key)
        }

    assert {table for table, _ in deleted_keys} == {entity.name for entity in ENTITIES}
    assert get_primary_keys(str(tmp_path)) == get_primary_keys(odd_dir) - deleted_keys
    assert queries.cascade_delete(spark, odd_dir, str(tmp_path)).isEmpty()


def test_surrogate_key_of_deleted_order_is_not_reused(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "in", stg_orders=STAGED_ROWS[:1], delete_requests=[(1, None, 1)]
    )
    output_dir = str(tmp_path / "out")
    queries.upsert_orders(spark, input_dir, output_dir)
    assert collect_sorted_rows(
        queries.cascade_delete(spark, input_dir, output_dir)
    ) == [("orders", "1", "requested")]
    assert collect_sorted_rows(
        queries.upsert_orders(spark, input_dir, output_dir), "der_order_id"
    ) == [(2,)]


def test_shipment_line_counts_match_linked_lines(
    spark, like_a_cluster, odd_dir, tmp_path
):
    shipments_df = queries.load_shipments(spark, odd_dir, str(tmp_path))
    links_df = TableStore(spark, str(tmp_path)).read("dw_line_shipments")
    line_counts_df = links_df.groupBy("shipment_id").agg(F.count_distinct("line_id"))
    assert collect_sorted_rows(line_counts_df) == collect_sorted_rows(
        shipments_df, "shipment_id", "line_count"
    )
