"""Incremental refresh of the materialized market view.

The view records the warehouse version it was computed from as its baseline. A refresh diffs the baseline against the
current version to capture all changes: inserted and updated lines, customers and orders that changed group, and deletes.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.periods import with_order_period
from orderloom.operators.joins import join_null_safe, make_key_filter, union_by_name
from orderloom.operators.key_filter import KeyBloomFilter
from orderloom.reports.views import market_months, sold_lines
from orderloom.schema import CUSTOMERS, ENTITIES, ORDER_LINES, ORDERS, PRODUCTS, Entity
from orderloom.session import run_concurrently
from orderloom.sources.filesystem import FileSystem
from orderloom.sources.scratch import materialize
from orderloom.sources.store import Draft, RowFilter, Snapshot, TableStore, every_row
from orderloom.sources.tables import Tables
from orderloom.warehouse.tables import Warehouse

STORED_MARKET_MONTHS = "market_months"

_LAST_REFRESHED_FILE_MARKER = f"last file in {STORED_MARKET_MONTHS}"
_ORDER_GROUP_KEYS = ("region", "country", "order_year", "order_month")
_GROUP_KEYS = ("market", *_ORDER_GROUP_KEYS)

# Columns the view depends on. Changes to other columns do not affect any group.
_TRACKED_COLUMNS = {
    CUSTOMERS: ("customer_id", "market"),
    ORDERS: ("der_order_id", "customer_id", "order_date", "region", "country"),
    PRODUCTS: ("der_product_id",),
    ORDER_LINES: ("der_order_id", "der_product_id", "sale_amt"),
}


def refresh_stored_view(tables: Tables, draft: Draft) -> DataFrame:
    """Refresh the materialized view from `tables` and return it.

    Does a full rebuild on the first run and whenever no baseline is available: plain directories are unversioned,
    and a store's baseline files may have been cleaned up.
    """
    warehouse = Warehouse.of(tables.read)
    if isinstance(tables, Snapshot) and _has_baseline(draft):
        parent_entities = CUSTOMERS, ORDERS, PRODUCTS
        diff_steps = (
            partial(_changed_rows, tables, draft, entity) for entity in parent_entities
        )
        changes = dict(zip(parent_entities, run_concurrently(draft.spark, *diff_steps)))
        # Orders that match the Bloom filter are recomputed anyway, so skip diffing their lines.
        exclude_changed_orders = KeyBloomFilter(
            changes[ORDERS], ["der_order_id"]
        ).others
        changes[ORDER_LINES] = _changed_rows(
            tables, draft, ORDER_LINES, exclude_changed_orders
        )
        versions = (
            Warehouse.of(lambda table: draft.read(_baseline_table_name(table))),
            warehouse,
        )
        if not all(df.isEmpty() for df in changes.values()):
            affected_groups_df = union_by_name(
                _find_affected_groups(version, changes) for version in versions
            ).distinct()
            _recompute_groups(
                warehouse, materialize(affected_groups_df, "touched"), draft
            )
    else:
        draft.replace(STORED_MARKET_MONTHS, market_months(sold_lines(warehouse)))
    _save_baseline(tables, draft)
    return draft.read(STORED_MARKET_MONTHS)


def refresh_for_new_files(tables: Tables, store: TableStore) -> DataFrame:
    """Refresh the materialized view and return the groups with lines from new files, counted in `new_lines`.

    New files are the latest file and any others loaded since the last refresh. If the view does not exist yet, it
    is first built from all files before the latest.
    """
    warehouse = Warehouse.of(tables.read)
    lines_df = warehouse.order_lines
    latest_file_id = lines_df.agg(F.max("file_id")).first()[0] or 0
    with store.change() as draft:
        first_new_file_id = min(
            latest_file_id,
            draft.marks.get(_LAST_REFRESHED_FILE_MARKER, latest_file_id) + 1,
        )
        is_new = F.col("file_id").isNotNull() & (F.col("file_id") >= first_new_file_id)
        new_lines_df, old_lines_df = (
            sold_lines(replace(warehouse, order_lines=lines_df.filter(predicate)))
            for predicate in (is_new, ~is_new)
        )
        new_line_counts_df = materialize(
            with_order_period(new_lines_df)
            .groupBy(*_GROUP_KEYS)
            .agg(F.expr("count(*) AS new_lines")),
            "grown",
        )
        if STORED_MARKET_MONTHS in draft:
            refresh_stored_view(tables, draft)
        else:
            draft.replace(STORED_MARKET_MONTHS, market_months(old_lines_df))
            _recompute_groups(warehouse, new_line_counts_df, draft)
            _save_baseline(tables, draft)
        draft.marks[_LAST_REFRESHED_FILE_MARKER] = latest_file_id
        return join_null_safe(
            draft.read(STORED_MARKET_MONTHS), new_line_counts_df, _GROUP_KEYS
        )


def classify_group_changes(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Label each group in two versions of the view as 'added', 'emptied' or 'remains', with its updated measures."""
    previous_groups_df = before_df.select(
        *_GROUP_KEYS, F.lit("remains").alias("status")
    )
    current_df = join_null_safe(
        after_df, previous_groups_df, _GROUP_KEYS, "left"
    ).fillna({"status": "added"})
    emptied_df = join_null_safe(
        previous_groups_df, after_df.select(*_GROUP_KEYS), _GROUP_KEYS, "left_anti"
    ).withColumn("status", F.lit("emptied"))
    return union_by_name([emptied_df, current_df])


def _recompute_groups(
    warehouse: Warehouse, affected_groups_df: DataFrame, draft: Draft
) -> None:
    """Recompute and replace the affected groups, dropping any that no longer have lines.

    Distinct counts are not additive, so each group is recomputed from all its lines, however old its month.
    Only orders in the affected regions, countries and months are joined.
    """
    orders_df = join_null_safe(
        with_order_period(warehouse.orders),
        affected_groups_df,
        _ORDER_GROUP_KEYS,
        "left_semi",
    )
    recomputed_df = market_months(sold_lines(replace(warehouse, orders=orders_df)))
    unaffected_df = join_null_safe(
        draft.read(STORED_MARKET_MONTHS), affected_groups_df, _GROUP_KEYS, "left_anti"
    )
    draft.replace(
        STORED_MARKET_MONTHS,
        unaffected_df.unionByName(
            join_null_safe(recomputed_df, affected_groups_df, _GROUP_KEYS, "left_semi")
        ),
    )


def _changed_rows(
    tables: Snapshot, draft: Draft, entity: Entity, among: RowFilter = every_row
) -> DataFrame:
    """Diff the tracked columns against the baseline. If only upserts occurred, compare just the upserted keys."""
    upserted_df = tables.added_since(
        entity.table, draft.describe(_baseline_table_name(entity.table))
    )
    key_filter = (
        every_row
        if upserted_df is None
        else make_key_filter(upserted_df, [entity.primary_key])
    )
    versions = among(draft.read(_baseline_table_name(entity.table), key_filter)), among(
        tables.read(entity.table, key_filter)
    )
    signed_df = union_by_name(
        df.select(*_TRACKED_COLUMNS[entity], F.lit(sign).alias("sign"))
        for df, sign in zip(versions, (-1, 1))
    )
    return materialize(
        signed_df.groupBy(*_TRACKED_COLUMNS[entity])
        .agg(F.sum("sign").alias("sign"))
        .filter("sign != 0"),
        "changed",
    )


def _find_affected_groups(
    warehouse: Warehouse, changes: Mapping[Entity, DataFrame]
) -> DataFrame:
    """Return the group keys, in this warehouse version, of the orders affected by any changed row.

    Orders are selected with Bloom filters rather than joins. A large change can produce a few false positives,
    which are harmless: their groups are recomputed to the same values.
    """
    product_lines_df = KeyBloomFilter(changes[PRODUCTS], ["der_product_id"]).candidates(
        warehouse.order_lines
    )
    key_sources = changes[ORDERS], changes[ORDER_LINES], product_lines_df
    order_filter = KeyBloomFilter(
        union_by_name(df.select("der_order_id") for df in key_sources), ["der_order_id"]
    )
    customer_orders_df = KeyBloomFilter(changes[CUSTOMERS], ["customer_id"]).candidates(
        order_filter.others(warehouse.orders)
    )
    affected_orders_df = order_filter.candidates(warehouse.orders).union(
        customer_orders_df
    )
    return (
        with_order_period(affected_orders_df)
        .join(warehouse.customers, "customer_id")
        .select(*_GROUP_KEYS)
    )


def _save_baseline(tables: Tables, draft: Draft) -> None:
    """Record `tables` as the baseline for the next refresh, or clear the baseline if they are unversioned.

    Store files are immutable, so the baseline references their folders instead of copying the data.
    """
    for entity in ENTITIES:
        if isinstance(tables, Snapshot):
            draft.tables[_baseline_table_name(entity.table)] = tables.describe(
                entity.table
            )
        elif _baseline_table_name(entity.table) in draft:
            draft.forget(_baseline_table_name(entity.table))


def _has_baseline(draft: Draft) -> bool:
    baseline_tables = [_baseline_table_name(entity.table) for entity in ENTITIES]
    folders = (
        folder for table in baseline_tables for folder in draft.describe(table).folders
    )
    return baseline_tables[0] in draft and all(
        FileSystem(draft.spark, folder).exists(folder) for folder in folders
    )


def _baseline_table_name(table: str) -> str:
    return f"_{STORED_MARKET_MONTHS}_{table}"
