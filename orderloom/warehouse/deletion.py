"""Cascading deletes for customers, orders and products."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.ingest.staging import LAST_PURGED_ID
from orderloom.operators.constraints import filter_complete_rows, enforce_constraints
from orderloom.operators.joins import (
    broadcast_if_small,
    join_with_skew_salting,
    union_by_name,
)
from orderloom.schema import (
    CUSTOMERS,
    ENTITIES,
    FOREIGN_KEYS,
    ORDER_LINES,
    ORDERS,
    PRODUCTS,
    STAGED_ROW_TABLES,
    STAGING,
    Entity,
)
from orderloom.session import run_concurrently
from orderloom.sources.scratch import materialize
from orderloom.sources.store import Draft, Snapshot, TableStore
from orderloom.warehouse.keys import record_key_high_water_mark
from orderloom.warehouse.renames import apply_product_renames
from orderloom.warehouse.tables import Warehouse

_DELETE_REQUEST_ENTITIES = (CUSTOMERS, ORDERS, PRODUCTS)
_CASCADE_ORDER = ((CUSTOMERS, PRODUCTS), (ORDERS,), (ORDER_LINES,))


def delete_requested(requests: DataFrame, store: TableStore) -> DataFrame:
    """Delete rows matching `requests` on customer_id, der_order_id or der_product_id, cascading to child rows.

    A key that is missing from its table deletes nothing, even if orphan rows reference it. All four tables are
    rewritten, so the deleted rows are physically absent from their files, and published atomically.

    Returns table_name, row_key and cause ('requested' or 'cascade') for each deleted row.
    """
    with store.change() as draft:
        removed = _delete_with_cascade(requests, draft)
    return union_by_name(
        keys.selectExpr(
            f"'{entity.name}' AS table_name",
            f"string({entity.primary_key}) AS row_key",
            "cause",
        )
        for entity, keys in removed.items()
    )


def purge_requested(requests: DataFrame, store: TableStore) -> DataFrame:
    """Delete as in `delete_requested` and, in the same commit, purge the staged rows that would reload the data.

    Run this instead of a plain delete, not after one: orders and products are requested by surrogate keys that only
    the warehouse can resolve. A customer's rows are purged even if none has been loaded yet, and products also match
    on their retired names. Quarantined and withdrawn rows are purged too; malformed lines have no fields and remain.

    Returns table_name, id, file_id and cause ('customers', else 'orders', else 'products') for each purged row.
    """
    with store.change() as draft:
        tasks = (
            partial(_requested_natural_keys, requests, draft, entity)
            for entity in _DELETE_REQUEST_ENTITIES
        )
        requested_keys = dict(
            zip(_DELETE_REQUEST_ENTITIES, run_concurrently(store.spark, *tasks))
        )
        tables = [
            table for table in STAGED_ROW_TABLES if table == STAGING or table in draft
        ]
        purged = union_by_name(
            run_concurrently(
                store.spark,
                *(
                    partial(_purge_staged_rows, draft, table, requested_keys)
                    for table in tables
                ),
            )
        )
        last_id = F.greatest(F.max("id"), F.lit(draft.marks.get(LAST_PURGED_ID)))
        draft.marks[LAST_PURGED_ID] = purged.agg(last_id).first()[0]
        _delete_with_cascade(requests, draft)
    return purged


def _requested_natural_keys(
    requests: DataFrame, tables: Snapshot, entity: Entity
) -> DataFrame:
    """Resolve the delete requests to distinct natural keys."""
    keys = (
        filter_complete_rows(requests, [entity.primary_key])
        .select(entity.primary_key)
        .distinct()
    )
    if entity.has_surrogate:
        keys = tables.read(entity.table).join(keys, entity.primary_key, "left_semi")
    return materialize(keys.select(*entity.natural_key), "requested")


def _purge_staged_rows(
    draft: Draft, table: str, named: Mapping[Entity, DataFrame]
) -> DataFrame:
    """Purge matching rows. Only keys are joined to the requests; full rows are anti-joined on id, which has no skew."""
    rows = draft.read(table)

    def match_requests(entity: Entity) -> DataFrame:
        keys = rows.select("id", "file_id", *entity.natural_key)
        keys = apply_product_renames(keys, draft) if entity is PRODUCTS else keys
        return join_with_skew_salting(
            keys, named[entity], entity.natural_key, ["id"]
        ).withColumn("cause", F.lit(entity.name))

    purged = (
        union_by_name(map(match_requests, named))
        .groupBy("id", "file_id")
        .agg(F.min("cause").alias("cause"))
    )
    purged = materialize(purged, "purged")
    if purged_count := purged.count():
        draft.replace(
            table,
            rows.join(
                broadcast_if_small(purged.select("id"), purged_count), "id", "left_anti"
            ),
        )
    return purged.select(F.lit(table).alias("table_name"), "*")


def _delete_with_cascade(requests: DataFrame, draft: Draft) -> dict[Entity, DataFrame]:
    """Rewrite the four tables without the deleted rows and return the `_removed_keys` result for each."""
    before = Warehouse.of(draft.read)
    removed: dict[Entity, DataFrame] = {}
    for level in _CASCADE_ORDER:
        tasks = (
            partial(_removed_keys, before[entity], entity, requests, removed)
            for entity in level
        )
        removed |= zip(level, run_concurrently(draft.spark, *tasks))

    def rewrite_table(entity: Entity) -> None:
        record_key_high_water_mark(draft, entity)
        draft.replace(
            entity.table,
            before[entity].join(removed[entity], entity.primary_key, "left_anti"),
        )

    run_concurrently(
        draft.spark, *(partial(rewrite_table, entity) for entity in ENTITIES)
    )
    after = Warehouse.of(draft.read)
    enforce_constraints(
        {
            fk.name: after[fk.child].join(removed[fk.parent], fk.column, "left_semi")
            for fk in FOREIGN_KEYS
        }
    )
    return removed


def _removed_keys(
    rows: DataFrame,
    entity: Entity,
    requests: DataFrame,
    removed: Mapping[Entity, DataFrame],
) -> DataFrame:
    """Return the primary key and cause of each row to delete, deduplicated across requests and cascade paths."""
    primary_key = entity.primary_key
    matches = [
        rows.join(removed[fk.parent], fk.column, "left_semi").selectExpr(
            primary_key, "false AS named"
        )
        for fk in FOREIGN_KEYS
        if fk.child is entity
    ]
    if entity in _DELETE_REQUEST_ENTITIES:
        requested_keys = (
            filter_complete_rows(requests, [primary_key]).select(primary_key).distinct()
        )
        matches.append(
            rows.join(requested_keys, primary_key, "left_semi").selectExpr(
                primary_key, "true AS named"
            )
        )
    cause = F.expr("IF(bool_or(named), 'requested', 'cascade') AS cause")
    return materialize(
        union_by_name(matches).groupBy(primary_key).agg(cause), "removed"
    )
