"""Warehouse jobs over a table directory. Jobs that write take an output directory, defaulting to a temporary one."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators.joins import union_by_name
from orderloom.run import Run
from orderloom.schema import (
    CUSTOMERS,
    DELETE_REQUESTS,
    ENTITIES,
    FILE_REGISTRY,
    LINE_KEY,
    ORDER_LINES,
    ORDERS,
    PRODUCTS,
    STAGED_ROW_TABLES,
    STAGING,
    WAREHOUSE_TABLES,
    WITHDRAWN_ROWS,
    Entity,
)
from orderloom.session import run_concurrently
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import branch_store, open_tables, output_store, read_table
from orderloom.warehouse import integrity, preview
from orderloom.warehouse.deletion import delete_requested, purge_requested
from orderloom.warehouse.merge import (
    AUDIT_COLUMNS,
    apply_changes,
    find_changes,
    merge_staged_rows,
)
from orderloom.warehouse.shipments import (
    cost_overcount,
    build_shipment_links,
    build_shipments,
    shipped_lines,
)
from orderloom.warehouse.tables import Warehouse, with_natural_keys

# Fixed audit metadata for single-table upserts without an output directory, so that dry runs are comparable.
TRIAL_RUN = Run("job-1", datetime(2015, 3, 1))


def merge_into_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run: Run | None = None,
) -> DataFrame:
    """Merge staging into a copy of all four tables and return the updated and inserted row counts per table."""
    tables = open_tables(spark, data_dir)
    with branch_store(tables, output_dir, *WAREHOUSE_TABLES).change() as draft:
        return merge_staged_rows(tables.read(STAGING), draft, run or Run())


def _upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    entity: Entity,
    run: Run | None,
) -> DataFrame:
    """Upsert into a copy of one table and return it with each row's `action` and previous surrogate key, if any."""
    tables = open_tables(spark, data_dir)
    run = run or (Run() if output_dir else TRIAL_RUN)
    # Orphaned lines may reference surrogate keys that must not be reused for new orders and products.
    line_tables = (
        [ORDER_LINES.table]
        if entity.has_surrogate and ORDER_LINES.table in tables
        else []
    )
    with branch_store(tables, output_dir, entity.table, *line_tables).change() as draft:
        changes_df = find_changes(
            tables.read(STAGING), draft, [entity], run, old_values=()
        )[entity]
        merged_df = apply_changes(draft, entity, changes_df)
    key, *columns = entity.columns
    stored_key_exprs = (
        [f"IF(action <=> 'inserted', NULL, {key}) AS stored_key"]
        if entity.has_surrogate
        else []
    )
    return merged_df.join(changes_df.select(key, "action"), key, "left").selectExpr(
        key,
        *stored_key_exprs,
        *columns,
        "coalesce(action, 'kept') AS action",
        *AUDIT_COLUMNS,
    )


def upsert_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run: Run | None = None,
) -> DataFrame:
    """Upsert staged customers into a copy of the table, maintaining the insert and update audit columns."""
    return _upsert(spark, data_dir, output_dir, CUSTOMERS, run)


def upsert_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run: Run | None = None,
) -> DataFrame:
    """Upsert staged orders into a copy of the table. Existing orders keep their surrogate key."""
    return _upsert(spark, data_dir, output_dir, ORDERS, run)


def upsert_products(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run: Run | None = None,
) -> DataFrame:
    """Upsert staged products into a copy of the table. A new product name is inserted as a new product."""
    return _upsert(spark, data_dir, output_dir, PRODUCTS, run)


def upsert_order_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run: Run | None = None,
) -> DataFrame:
    """Upsert order lines and their orders and products into a copy of the tables, and return the changed lines."""
    tables = open_tables(spark, data_dir)
    entities = (ORDERS, PRODUCTS, ORDER_LINES)
    with branch_store(
        tables, output_dir, *(entity.table for entity in entities)
    ).change() as draft:
        changes = find_changes(
            tables.read(STAGING), draft, entities, run or Run(), old_values=["sale_amt"]
        )
        run_concurrently(
            spark,
            *(
                partial(apply_changes, draft, entity, changes[entity])
                for entity in entities
            ),
        )
    return changes[ORDER_LINES].select(
        "id",
        "stored_id",
        *LINE_KEY,
        "action",
        "stored_sale_amt",
        *ORDER_LINES.attributes,
        "file_id",
        "record_id",
    )


def cascade_delete(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the delete requests to a copy of the warehouse and return each deleted row with the reason."""
    tables = open_tables(spark, data_dir)
    return delete_requested(
        tables.read(DELETE_REQUESTS),
        branch_store(tables, output_dir, *WAREHOUSE_TABLES),
    )


def purge_deleted_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the delete requests to a copy of the warehouse and staging, and return the purged staging rows.

    Use this instead of `cascade_delete` when a later full load must not restore the deleted rows.
    """
    tables = open_tables(spark, data_dir)
    store = branch_store(
        tables,
        output_dir,
        *WAREHOUSE_TABLES,
        *(name for name in STAGED_ROW_TABLES if name in tables),
    )
    return purge_requested(tables.read(DELETE_REQUESTS), store)


def audit_merge_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Dry-run a merge: write and return every existing value that staging would overwrite."""
    tables = open_tables(spark, data_dir)
    changes = find_changes(
        tables.read(STAGING),
        branch_store(tables, None, *WAREHOUSE_TABLES).current(),
        ENTITIES,
        Run(),
    )
    with output_store(spark, output_dir).change() as draft:
        return draft.replace(
            preview.MERGE_AUDIT, preview.find_overwritten_values(changes)
        )


def check_target_widths(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile staged string lengths against the warehouse column widths and write the values that exceed them."""
    staged_df = read_table(spark, data_dir, STAGING)
    with output_store(spark, output_dir).change() as draft:
        draft.replace(preview.TOO_LONG_VALUES, preview.find_too_long_values(staged_df))
    return preview.profile_text_widths(staged_df)


def _read_shipped_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = open_tables(spark, data_dir)
    return shipped_lines(tables.read(ORDER_LINES.table), tables.read(ORDERS.table))


def load_shipments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Normalize shipments into their own table, linked to order lines, so that a shared cost is stored once."""
    shipped_df = materialize(_read_shipped_lines(spark, data_dir), "shipped")
    with output_store(spark, output_dir).change() as draft:
        shipments_df, _ = run_concurrently(
            spark,
            lambda: draft.replace("dw_shipments", build_shipments(shipped_df)),
            lambda: draft.replace(
                "dw_line_shipments", build_shipment_links(shipped_df)
            ),
        )
    return shipments_df


def shipping_cost_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shipping cost overcounted by summing over lines instead of shipments, per year and ship mode."""
    return cost_overcount(_read_shipped_lines(spark, data_dir))


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged nulls that would violate a NOT NULL constraint on a warehouse table."""
    return integrity.find_missing_required_values(read_table(spark, data_dir, STAGING))


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the natural keys that would be duplicated by appending staging directly to the warehouse."""
    tables = open_tables(spark, data_dir)
    return integrity.find_append_key_conflicts(
        tables.read(STAGING), Warehouse.of(tables.read)
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that reference a missing customer and lines that reference a missing order or product."""
    return integrity.find_foreign_key_violations(Warehouse.open(spark, data_dir))


def file_lineage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the current staging and warehouse rows that originate from each loaded file."""
    tables = open_tables(spark, data_dir)
    return integrity.count_rows_by_file(
        tables.read(FILE_REGISTRY), tables.read(STAGING), Warehouse.of(tables.read)
    )
