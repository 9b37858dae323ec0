"""Surrogate key high-water marks and cached results of key constraint validation.

Merges never reuse a key, so a stale request or orphan row cannot match a new row. A full load rebuilds the
warehouse and restarts its keys from 1.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import functions as F

from orderloom.operators.joins import union_by_name
from orderloom.schema import FOREIGN_KEYS, Entity
from orderloom.sources.store import Draft, Snapshot


class TableStats(NamedTuple):
    """A table's row count and surrogate key high-water mark (see `last_key`)."""

    rows: int
    last_key: int


def last_key(tables: Snapshot, entity: Entity) -> int:
    """Return the highest surrogate key across current rows, orphan line references and deleted rows, or 0 if none."""
    if stats := get_validated_stats(tables, entity):
        max_key = stats.last_key
    else:
        entities_with_key = [
            entity,
            *(
                fk.child
                for fk in FOREIGN_KEYS
                if fk.parent is entity and fk.child.table in tables
            ),
        ]
        keys = union_by_name(
            tables.read(e.table).select(entity.primary_key) for e in entities_with_key
        )
        max_key = keys.agg(F.max(entity.primary_key)).first()[0] or 0
    return max(max_key, tables.marks.get(_last_key_marker(entity), 0))


def record_key_high_water_mark(draft: Draft, entity: Entity) -> None:
    """Record the highest surrogate key. Call this before deleting rows so that their keys are not reused."""
    if entity.has_surrogate:
        draft.marks[_last_key_marker(entity)] = last_key(draft, entity)


def record_validated_stats(draft: Draft, entity: Entity, stats: TableStats) -> None:
    """Save `stats` and mark this table version as satisfying its key constraints, so the next merge can skip a scan."""
    draft.marks[_validation_marker(entity)] = {
        "version": _version(draft, entity),
        "extent": list(stats),
    }


def get_validated_stats(tables: Snapshot, entity: Entity) -> TableStats | None:
    """Return the stats saved by `record_validated_stats`, or None if they are missing or the table has changed."""
    validation = tables.marks.get(_validation_marker(entity))
    return (
        TableStats(*validation["extent"])
        if validation and validation["version"] == _version(tables, entity)
        else None
    )


def _version(tables: Snapshot, entity: Entity) -> list[str]:
    return [
        folder.rpartition("/")[2] for folder in tables.describe(entity.table).folders
    ]


def _last_key_marker(entity: Entity) -> str:
    return f"last key of {entity.table}"


def _validation_marker(entity: Entity) -> str:
    return f"last check of {entity.table}"
