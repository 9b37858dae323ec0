"""Incremental load: upsert staged rows into the warehouse."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.constraints import enforce_constraints, find_incomplete_rows
from orderloom.operators.joins import create_literal_df, union_by_name
from orderloom.operators.key_filter import KeyBloomFilter, bloom_anti_join
from orderloom.operators.numbering import number_rows
from orderloom.run import Run
from orderloom.schema import (
    ENTITIES,
    LINE_KEY,
    NULL_KEY_ROWS,
    ORDER_LINES,
    ORDERS,
    PRODUCTS,
    Entity,
)
from orderloom.session import run_concurrently
from orderloom.sources.scratch import materialize
from orderloom.sources.store import REWRITE_RATIO, Draft, Snapshot
from orderloom.warehouse.integrity import key_checks
from orderloom.warehouse.keys import (
    TableStats,
    get_validated_stats,
    last_key,
    record_validated_stats,
)
from orderloom.warehouse.renames import apply_product_renames
from orderloom.warehouse.tables import latest_lines, get_latest_versions

AUDIT_COLUMNS = {
    "insert_date": "timestamp_ntz",
    "insert_job": "string",
    "update_date": "timestamp_ntz",
    "update_job": "string",
}

_ALL_ATTRIBUTES = frozenset(
    column for entity in ENTITIES for column in entity.attributes
)
_MERGE_COUNTS_SCHEMA = "table_name string, rows_before bigint, updated bigint, inserted bigint, rows_after bigint"


def find_changes(
    staged: DataFrame,
    tables: Snapshot,
    entities: Sequence[Entity],
    run: Run,
    natural_line_key: bool = True,
    old_values: Collection[str] = _ALL_ATTRIBUTES,
) -> dict[Entity, DataFrame]:
    """Return the rows that `staged` updates or inserts, per table. Order lines also require orders and products.

    Each change row has the table's post-merge values, including audit columns, and an `action`. Previous values are
    in `stored_<column>` for the primary key and the attributes in `old_values`; other attributes are not read.
    An existing key is 'updated' even if no value differs, and keeps its surrogate key and insert audit columns.
    Retired product names are mapped to the surviving product.
    If `natural_line_key` is false, lines reference orders and products by surrogate key only, which halves their size.
    """
    renamed = apply_product_renames(staged, tables) if PRODUCTS in entities else staged

    def find_entity_changes(entity: Entity) -> DataFrame:
        source = renamed if entity is PRODUCTS else staged
        return _match_stored_rows(
            get_latest_versions(source, entity),
            source,
            tables,
            entity,
            last_keys.get(entity, 0),
            old_values,
        )

    surrogate_entities = [entity for entity in entities if entity.has_surrogate]
    last_keys = dict(
        zip(
            surrogate_entities,
            run_concurrently(
                tables.spark,
                *(partial(last_key, tables, e) for e in surrogate_entities),
            ),
        )
    )
    parents = [entity for entity in entities if entity is not ORDER_LINES]
    changes = dict(
        zip(
            parents,
            run_concurrently(
                tables.spark,
                *(partial(find_entity_changes, entity) for entity in parents),
            ),
        )
    )
    if ORDER_LINES in entities:
        lines = latest_lines(
            renamed, changes[ORDERS], changes[PRODUCTS], natural_line_key
        )
        is_new_order, is_new_product = (
            F.col(parent.primary_key) > last_keys[parent]
            for parent in (ORDERS, PRODUCTS)
        )
        changes[ORDER_LINES] = _match_lines(
            lines,
            is_new_order | is_new_product,
            tables,
            last_keys[ORDER_LINES],
            old_values,
        )
    return {
        entity: _set_audit_values(matched, entity, run)
        for entity, matched in changes.items()
    }


def _match_lines(
    lines: DataFrame,
    has_new_parent: Column,
    tables: Snapshot,
    max_key: int,
    old_values: Collection[str],
) -> DataFrame:
    """Match incoming lines to stored lines. Lines of a new order or product are always inserts and skip the join."""
    numbered = number_rows(
        lines, ORDER_LINES.primary_key, start=max_key + 1, where=has_new_parent
    )
    new_lines = numbered.filter(has_new_parent)
    lines_to_match = numbered.filter(~has_new_parent).drop(ORDER_LINES.primary_key)
    return union_by_name(
        [
            _match_stored_rows(
                lines_to_match,
                lines_to_match,
                tables,
                ORDER_LINES,
                max_key + new_lines.count(),
                old_values,
            ),
            new_lines,
        ]
    )


def _match_stored_rows(
    incoming: DataFrame,
    keys: DataFrame,
    tables: Snapshot,
    entity: Entity,
    max_key: int,
    old_values: Collection[str],
) -> DataFrame:
    """Left-join incoming rows to the stored table, assigning surrogate keys to new rows if the entity has them.

    The stored table is pruned first with a Bloom filter on `keys`, so a small batch does not shuffle a large table.
    """
    prefilter = KeyBloomFilter(keys, entity.unique_key).candidates
    old_value_columns = (
        entity.primary_key,
        *(column for column in entity.attributes if column in old_values),
    )
    stored = _ensure_audit_columns(tables.read(entity.table, prefilter)).selectExpr(
        *entity.unique_key,
        *(f"{column} AS stored_{column}" for column in old_value_columns),
        "insert_date",
        "insert_job",
    )
    matched = incoming.join(stored, list(entity.unique_key), "left")
    if not entity.has_surrogate:
        return materialize(matched, "changes")
    stored_key = F.col(f"stored_{entity.primary_key}")
    order_by = entity.natural_key if entity is PRODUCTS else ()
    matched = number_rows(
        matched, "new_key", order_by, max_key + 1, where=stored_key.isNull()
    )
    return matched.withColumn(
        entity.primary_key, F.coalesce(stored_key, "new_key")
    ).drop("new_key")


def _set_audit_values(matched: DataFrame, entity: Entity, run: Run) -> DataFrame:
    is_update = F.col(f"stored_{entity.primary_key}").isNotNull()
    job_id = F.lit(run.job_id)
    return matched.withColumns(
        {
            "action": F.when(is_update, "updated").otherwise("inserted"),
            "insert_date": F.when(is_update, F.col("insert_date")).otherwise(
                run.timestamp
            ),
            "insert_job": F.when(is_update, F.col("insert_job")).otherwise(job_id),
            "update_date": F.when(is_update, run.timestamp),
            "update_job": F.when(is_update, job_id),
        }
    )


def _ensure_audit_columns(stored: DataFrame) -> DataFrame:
    """Add any missing audit columns as nulls. A full load writes only insert_date."""
    missing_columns = {
        name: F.lit(None).cast(data_type)
        for name, data_type in AUDIT_COLUMNS.items()
        if name not in stored.columns
    }
    return stored.withColumns(missing_columns)


def apply_changes(draft: Draft, entity: Entity, changes: DataFrame) -> DataFrame:
    """Upsert the changes and return the updated table. A small batch does not rewrite a large table.

    A batch large enough to trigger immediate compaction rewrites the table directly, to avoid being written twice.
    """
    draft.add_columns(entity.table, AUDIT_COLUMNS)
    if draft.stored_versions(entity.table) <= REWRITE_RATIO * changes.count():
        stored = draft.read(entity.table)
        unchanged = bloom_anti_join(
            stored, changes.filter("action = 'updated'"), [entity.primary_key]
        )
        return draft.replace(
            entity.table,
            unchanged.union(changes.select(*stored.columns).to(stored.schema)),
        )
    draft.upsert(entity.table, changes, [entity.primary_key])
    draft.compact(entity.table)
    return draft.read(entity.table)


def merge_staged_rows(staged: DataFrame, draft: Draft, run: Run) -> DataFrame:
    """Merge `staged` into all four tables of the draft and validate their key constraints. No rows are deleted.

    A table is fully validated only if another type of job has written it. After that, validating the changes is
    enough: each one either replaces the row with the same key or inserts unused natural and surrogate keys.

    Rows with a null key go to the error table. Returns rows_before, updated, inserted and rows_after per table.
    """
    changes, *table_stats = run_concurrently(
        draft.spark,
        partial(
            find_changes,
            staged,
            draft,
            ENTITIES,
            run,
            natural_line_key=False,
            old_values=(),
        ),
        *(partial(_get_table_stats, draft, entity) for entity in ENTITIES),
    )
    *merge_counts, _, _ = run_concurrently(
        draft.spark,
        *(
            partial(_merge_table, draft, entity, changes[entity], stats)
            for entity, stats in zip(ENTITIES, table_stats)
        ),
        lambda: draft.upsert(
            NULL_KEY_ROWS, find_incomplete_rows(staged, LINE_KEY), ["id"]
        ),
        lambda: enforce_constraints(key_checks(changes)),
    )
    return create_literal_df(draft.spark, merge_counts, _MERGE_COUNTS_SCHEMA)


def _get_table_stats(tables: Snapshot, entity: Entity) -> TableStats:
    stored = tables.read(entity.table)
    cached_stats = get_validated_stats(tables, entity)
    if not cached_stats:
        enforce_constraints(key_checks({entity: stored}))
    return TableStats(
        cached_stats.rows if cached_stats else stored.count(),
        last_key(tables, entity) if entity.has_surrogate else 0,
    )


def _merge_table(
    draft: Draft, entity: Entity, changes: DataFrame, before: TableStats
) -> tuple[str, int, int, int, int]:
    apply_changes(draft, entity, changes)
    updated, inserted = changes.selectExpr(
        "count_if(action = 'updated')", "count_if(action = 'inserted')"
    ).first()
    record_validated_stats(
        draft, entity, TableStats(before.rows + inserted, before.last_key + inserted)
    )
    return entity.name, before.rows, updated, inserted, before.rows + inserted
