"""Register store tables as SQL views that are refreshed on each new version, keeping dependent views up to date."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import TYPE_CHECKING
from weakref import WeakKeyDictionary

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from orderloom.schema import SCHEMAS

if TYPE_CHECKING:
    from orderloom.sources.store import Draft, Snapshot, StoredTable

_CATALOG_DATABASES_MARKER = "catalog databases"

# Per session, maps each temporary view name to the root directory it was last registered from.
_registered: WeakKeyDictionary[SparkSession, dict[str, str]] = WeakKeyDictionary()

log = logging.getLogger(__name__)


def quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def record_registration(spark: SparkSession, name: str, root: str) -> None:
    _registered.setdefault(spark, {})[name] = root


def get_registrations(root: str) -> list[tuple[SparkSession, str]]:
    """Return (session, view name) for each temporary view registered from `root` in this process's active sessions."""
    active_sessions = [
        (spark, views)
        for spark, views in list(_registered.items())
        if spark.sparkContext._jsc
    ]
    return [
        (spark, name)
        for spark, views in active_sessions
        for name, path in list(views.items())
        if path == root
    ]


def register_catalog_tables(draft: Draft, database: str, names: Sequence[str]) -> None:
    """Create persistent views in `database` and record them in the store, so any job writing to it refreshes them."""
    draft.spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)}")
    draft.marks[_CATALOG_DATABASES_MARKER] = draft.marks.get(
        _CATALOG_DATABASES_MARKER, {}
    ) | {database: {"root": draft.root, "tables": list(names)}}
    sync_catalog(draft)


def sync_catalog(snapshot: Snapshot) -> None:
    """Point the persistent views at this snapshot. A copied store does not update the original store's views."""
    for database, entry in snapshot.marks.get(_CATALOG_DATABASES_MARKER, {}).items():
        if entry["root"] != snapshot.root or not snapshot.spark.catalog.databaseExists(
            quote_identifier(database)
        ):
            log.warning(
                "database %s does not follow %s here; share the warehouse again",
                database,
                snapshot.root,
            )
            continue
        for name in entry["tables"]:
            select_sql = _table_select_sql(
                snapshot.describe(name), StructType.fromDDL(SCHEMAS[name])
            )
            snapshot.spark.sql(
                f"CREATE OR REPLACE VIEW {quote_identifier(database)}.{name} AS {select_sql}"
            )


def _table_select_sql(table: StoredTable, schema: StructType) -> str:
    """Build a SQL query for a table's current rows, selecting the columns common to all of its directories."""
    if not table.folders:
        null_columns = (
            f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
            for field in schema
        )
        return f"SELECT {', '.join(null_columns)} WHERE false"
    columns = ", ".join(schema.names)
    key = ", ".join(table.key)
    base, *deltas = (
        f"SELECT {columns} FROM parquet.{quote_identifier(folder)}"
        for folder in table.folders
    )
    if not key or not deltas:
        return " UNION ALL ".join([base, *deltas])
    upserts = " UNION ALL ".join(
        f"SELECT *, {age} AS age FROM ({query})"
        for age, query in enumerate(reversed(deltas))
    )
    latest = f"SELECT newest.* FROM (SELECT min_by(struct({columns}), age) AS newest FROM ({upserts}) GROUP BY {key})"
    return f"{base} ANTI JOIN ({upserts}) USING ({key}) UNION ALL {latest if len(deltas) > 1 else deltas[0]}"
