"""Warehouse constraint checks and row count reconciliation, used for reports and for validation before publishing."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.errors import ReconciliationError
from orderloom.functions.amounts import exact_sum_sql
from orderloom.operators.constraints import (
    filter_complete_rows,
    find_duplicate_keys,
    find_incomplete_rows,
    find_orphan_rows,
)
from orderloom.operators.joins import union_by_name
from orderloom.operators.profiling import key_counts
from orderloom.schema import (
    CUSTOMERS,
    ENTITIES,
    FOREIGN_KEYS,
    LINE_KEY,
    ORDER_LINES,
    ORDERS,
    PRODUCTS,
    Entity,
)
from orderloom.warehouse.tables import (
    Warehouse,
    filter_loadable_rows,
    with_natural_keys,
)

JOIN_CHECK = f"""
SELECT count(*) AS line_rows,
       count_if(o.der_order_id IS NOT NULL AND p.der_product_id IS NOT NULL) AS joined_rows,
       line_rows - joined_rows AS lost_rows,
       lost_rows = 0 AS ok
FROM {ORDER_LINES.table} l
LEFT JOIN {ORDERS.table} o ON o.der_order_id = l.der_order_id
LEFT JOIN {PRODUCTS.table} p ON p.der_product_id = l.der_product_id
"""


def key_checks(tables: Mapping[Entity, DataFrame]) -> dict[str, DataFrame]:
    """Return each table's not-null and unique constraint violations, keyed by constraint name."""
    checks = {}
    for entity, df in tables.items():
        checks[f"{entity.name} not null"] = find_incomplete_rows(df, entity.key_columns)
        for key in {(entity.primary_key,), entity.unique_key}:
            checks[f"{entity.name} unique ({', '.join(key)})"] = find_duplicate_keys(
                df, key
            )
    return checks


def foreign_key_checks(tables: Mapping[Entity, DataFrame]) -> dict[str, DataFrame]:
    """Return the orphan child rows, keyed by foreign key name."""
    return {
        fk.name: find_orphan_rows(tables[fk.child], tables[fk.parent], fk.column)
        for fk in FOREIGN_KEYS
    }


def find_foreign_key_violations(warehouse: Warehouse) -> DataFrame:
    """Return constraint_name, child_id and missing_key for each foreign key violation."""
    return union_by_name(
        find_orphan_rows(
            warehouse[fk.child], warehouse[fk.parent], fk.column
        ).selectExpr(
            f"'{fk.name}' AS constraint_name",
            f"{fk.child.primary_key} AS child_id",
            f"string({fk.column}) AS missing_key",
        )
        for fk in FOREIGN_KEYS
    )


def find_missing_required_values(staged: DataFrame) -> DataFrame:
    """Report nulls in required columns, with one row per staged row, target table and column."""
    required_columns = [
        (entity.name, column)
        for entity in (CUSTOMERS, ORDERS, PRODUCTS)
        for column in entity.natural_key
    ]
    stack_args = ", ".join(
        f"'{table}', '{column}', {column} IS NULL" for table, column in required_columns
    )
    return (
        find_incomplete_rows(staged, LINE_KEY)
        .selectExpr(
            "id",
            f"stack({len(required_columns)}, {stack_args}) AS (table_name, column_name, missing)",
            "file_id",
        )
        .filter("missing")
        .drop("missing")
    )


def find_append_key_conflicts(staged: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the natural keys that appending `staged` would duplicate, with staged_rows and stored_rows counts."""
    stored = {entity: warehouse[entity] for entity in ENTITIES}
    stored[ORDER_LINES] = with_natural_keys(
        warehouse.order_lines, warehouse.orders, warehouse.products
    )

    def find_conflicts(entity: Entity) -> DataFrame:
        key = entity.natural_key
        return (
            filter_complete_rows(staged, key)
            .selectExpr(*key, "true AS staged")
            .union(filter_complete_rows(stored[entity], key).selectExpr(*key, "false"))
            .groupBy(*key)
            .agg(
                F.expr("count_if(staged) AS staged_rows"),
                F.expr("count_if(NOT staged) AS stored_rows"),
            )
            .filter("staged_rows + stored_rows > 1")
            .withColumn("table_name", F.lit(entity.name))
        )

    return union_by_name(map(find_conflicts, ENTITIES)).select(
        "table_name", *LINE_KEY, "staged_rows", "stored_rows"
    )


class ExpectedCounts(NamedTuple):
    """A table's expected distinct key count and the number of loadable staged rows."""

    keys: int
    usable_rows: int


def expected_counts(
    staged: DataFrame, entities: Sequence[Entity]
) -> dict[Entity, ExpectedCounts]:
    """Count each table's distinct keys in staging, independently of the code that builds the table."""
    counts = key_counts(
        filter_loadable_rows(staged),
        {entity.name: entity.natural_key for entity in entities},
    )
    counts_by_name = {
        row.key_name: ExpectedCounts(row.complete_keys, row.row_count)
        for row in counts.collect()
    }
    return {entity: counts_by_name[entity.name] for entity in entities}


def reconcile_row_counts(
    expected: Mapping[Entity, ExpectedCounts], written: Mapping[Entity, DataFrame]
) -> DataFrame:
    """Compare each written table's row count with the expected count.

    If order lines are included, an extra 'joined' check verifies that joining them to orders and products preserves
    the row count. dropped_rows is the number of loadable rows superseded by a newer version.
    """

    def build_check(name: str, entity: Entity, df: DataFrame) -> DataFrame:
        expected_count, loadable_count = expected[entity]
        return df.selectExpr(
            f"'{name}' AS check_name",
            f"{expected_count}L AS expected_rows",
            "count(*) AS actual_rows",
            f"count(*) = {expected_count} AS ok",
            f"{loadable_count} - count(*) AS dropped_rows",
            f"{exact_sum_sql('sale_amt') if entity is ORDER_LINES else 'double(NULL)'} AS total_sales",
        )

    checks = [build_check(entity.name, entity, df) for entity, df in written.items()]
    if ORDER_LINES in written:
        joined = with_natural_keys(
            written[ORDER_LINES], written[ORDERS], written[PRODUCTS]
        )
        checks.append(build_check("joined", ORDER_LINES, joined))
    return union_by_name(checks)


def require_reconciled(checks: DataFrame) -> None:
    """Raise `ReconciliationError` if any check from `reconcile_row_counts` failed."""
    failed = checks.filter("NOT ok").collect()
    if failed:
        raise ReconciliationError(
            "; ".join(
                f"{row.check_name}: {row.actual_rows} rows, expected {row.expected_rows}"
                for row in failed
            )
        )


def count_rows_by_file(
    registry: DataFrame, staged: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Return each source file's registry entry and current row count per table, including unregistered file ids."""
    tables = {
        "staged_rows": staged,
        "customer_rows": warehouse.customers,
        "order_rows": warehouse.orders,
        "product_rows": warehouse.products,
        "line_rows": warehouse.order_lines,
    }
    entries = registry.selectExpr(
        "file_id", "true AS registered", "file_name", "load_date"
    )
    counts = (
        df.groupBy("file_id").agg(F.count("*").alias(name))
        for name, df in tables.items()
    )
    return (
        union_by_name([entries, *counts])
        .groupBy("file_id")
        .agg(
            F.expr("count(registered) > 0 AS registered"),
            F.expr("max(file_name) AS file_name"),
            F.expr("max(load_date) AS load_date"),
            *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in tables),
        )
    )
