"""A directory of Parquet tables with atomic multi-table commits.

Every write goes to a new directory. A small versioned manifest lists the directories of each table, and a change
becomes visible when its manifest is committed. Readers never see partial writes, a failed job leaves the tables
unchanged, and a job can read the table it is replacing. Files are never overwritten or deleted.

A commit is a rename. On storage that cannot reject a rename onto an existing path, such as local disks and
most object stores, only one application at a time should write to a store.
"""

from __future__ import annotations

import json
import logging
import threading
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.errors import ConcurrentChange, TableExists, TableNotFound
from orderloom.operators.joins import join_null_safe, union_by_name
from orderloom.operators.latest import latest_per_key
from orderloom.sources.filesystem import FileSystem
from orderloom.sources.names import record_registration, sync_catalog, get_registrations

MANIFESTS = "_manifests"
MAX_UPSERT_FOLDERS = 8
MAX_APPEND_FOLDERS = 16

# Compaction rewrites a table when its base data is at most this many times the size of its upserts.
REWRITE_RATIO = 4

_UPSERTED_AT = "_upserted_at"
_publishing = threading.Lock()

log = logging.getLogger(__name__)

RowFilter = Callable[[DataFrame], DataFrame]


def every_row(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class StoredTable:
    """Table metadata: DDL schema and data directories, oldest first. With a `key`, later directories hold upserts."""

    schema: str
    folders: list[str] = field(default_factory=list)
    key: list[str] = field(default_factory=list)
    partition_by: str | None = None


@dataclass
class Snapshot:
    """The tables of a store at one version. `marks` holds the metadata that jobs use to track their progress."""

    spark: SparkSession
    root: str
    version: int
    tables: dict[str, StoredTable]
    marks: dict[str, Any]

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def names(self) -> list[str]:
        """Return the public table names. A leading underscore marks a job's internal working table."""
        return sorted(name for name in self.tables if not name.startswith("_"))

    def describe(self, name: str) -> StoredTable:
        if name not in self.tables:
            raise TableNotFound(f"{self.root} has no table {name}")
        return self.tables[name]

    def read(self, name: str, row_filter: RowFilter = every_row) -> DataFrame:
        """Read a table, merging any upserts.

        `row_filter` is applied to each scan before the merge, so it must only use columns that upserts never change.
        """
        table = self.describe(name)
        if not table.key or len(table.folders) < 2:
            return row_filter(self._scan(table, table.folders))
        base_df, upserts_df = (
            row_filter(self._scan(table, paths))
            for paths in (table.folders[:1], table.folders[1:])
        )
        unchanged_df = join_null_safe(
            base_df, upserts_df.select(*table.key), table.key, "left_anti"
        )
        return unchanged_df.unionByName(self._upserted_rows(table, row_filter))

    def stored_versions(self, name: str) -> int:
        """Count the physical rows in a table, including those superseded by upserts. This requires no join."""
        table = self.describe(name)
        return self._scan(table, table.folders).count()

    def added_since(self, name: str, previous: StoredTable) -> DataFrame | None:
        """Return the rows appended or upserted since the `previous` version, or None if the table was rewritten."""
        table = self.describe(name)
        offset = len(previous.folders)
        return (
            self._scan(table, table.folders[offset:])
            if table.folders[:offset] == previous.folders
            else None
        )

    def register(self, name: str) -> None:
        """Register the table as a temporary view that is refreshed when this application commits changes to it."""
        self.read(name).createOrReplaceTempView(name)
        record_registration(self.spark, name, self.root)

    def _upserted_rows(
        self, table: StoredTable, row_filter: RowFilter = every_row
    ) -> DataFrame:
        if len(table.folders) == 2:
            return row_filter(self._scan(table, table.folders[1:]))
        versions_df = self._scan(
            replace(table, schema=f"{table.schema}, {_UPSERTED_AT} bigint"),
            table.folders[1:],
        )
        return latest_per_key(row_filter(versions_df), table.key, _UPSERTED_AT)

    def _scan(self, table: StoredTable, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], table.schema).limit(0)
        reader = self.spark.read.schema(table.schema)
        return (
            union_by_name(map(reader.parquet, paths))
            if table.partition_by
            else reader.parquet(*paths)
        )


class Draft(Snapshot):
    """An open transaction on a snapshot. It reads its own writes, which are invisible to others until commit."""

    def declare(
        self, name: str, schema: str, partition_by: str | None = None
    ) -> DataFrame:
        """Create an empty table if it does not exist, and return the table."""
        self.tables.setdefault(name, StoredTable(schema, partition_by=partition_by))
        return self.read(name)

    def create(self, name: str, rows: DataFrame) -> DataFrame:
        """Save `rows` as a new table and return it. Raises `TableExists` if the table already exists."""
        if name in self:
            raise TableExists(f"{self.root} already has a table {name}")
        return self.replace(name, rows)

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Replace a table's contents with `rows` and return the written rows."""
        self.tables[name] = StoredTable(
            _schema_ddl(rows), [self._write(name, rows)], [], self._partitioning(name)
        )
        return self.read(name)

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append `rows` to a table, matching columns by name, and return the written rows."""
        table = self.tables.get(name) or StoredTable(_schema_ddl(rows))
        if _schema_ddl(rows) != table.schema:
            schema = StructType.fromDDL(table.schema)
            rows = rows.select(*schema.names).to(schema)
        if table.key:
            rows = rows.withColumn(
                _UPSERTED_AT, F.lit(len(table.folders)).cast("bigint")
            )
        path = self._write(name, rows)
        self.tables[name] = replace(table, folders=[*table.folders, path])
        if not table.key and len(table.folders) >= MAX_APPEND_FOLDERS:
            self._combine_appends(name)
        return self._scan(table, [path])

    def upsert(self, name: str, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Upsert `rows`, which must be unique on `key`, and return the written rows.

        Only `rows` are written, so the cost scales with the size of the change rather than the size of the table.
        """
        table = self.tables.get(name) or StoredTable(_schema_ddl(rows))
        if table.key != list(key) and len(table.folders) > 1:
            table = replace(table, folders=[self._write(name, self.read(name))])
        self.tables[name] = replace(table, key=list(key))
        written_df = self.append(name, rows)
        if len(self.tables[name].folders) > MAX_UPSERT_FOLDERS:
            self.compact(name)
        return written_df

    def compact(self, name: str) -> None:
        """Compact an upserted table to keep reads cheap.

        The table is fully rewritten once its upserts reach a quarter of the base size. Below that threshold, only
        the upsert directories are merged, and only when there are too many.
        """
        table = self.describe(name)
        if not table.key or len(table.folders) < 2:
            return
        base_size, *upsert_sizes = (
            FileSystem(self.spark, path).size(path) for path in table.folders
        )
        if REWRITE_RATIO * sum(upsert_sizes) >= base_size:
            self.tables[name] = replace(
                table, folders=[self._write(name, self.read(name))]
            )
        elif len(table.folders) > MAX_UPSERT_FOLDERS:
            compacted_df = self._upserted_rows(table).withColumn(
                _UPSERTED_AT, F.lit(1).cast("bigint")
            )
            self.tables[name] = replace(
                table, folders=[table.folders[0], self._write(name, compacted_df)]
            )

    def add_columns(self, name: str, column_types: Mapping[str, str]) -> None:
        """Add any missing columns to a table's schema. They are null in existing rows."""
        table = self.describe(name)
        existing = StructType.fromDDL(table.schema).names
        added_ddl = "".join(
            f", `{column}` {dtype}"
            for column, dtype in column_types.items()
            if column not in existing
        )
        self.tables[name] = replace(table, schema=table.schema + added_ddl)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a table, replacing any existing table named `new_name`."""
        self.tables[new_name] = self.tables.pop(name)

    def forget(self, name: str) -> None:
        """Drop a table from the store. Its files are retained for active readers."""
        del self.tables[name]

    def _combine_appends(self, name: str) -> None:
        """Compact the most recently appended directories into one.

        Older directories that are larger than all later ones combined are skipped to limit write amplification.
        """
        table = self.describe(name)
        sizes = [FileSystem(self.spark, path).size(path) for path in table.folders]
        offset = next(
            (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
            len(sizes) - 2,
        )
        compacted_path = self._write(name, self._scan(table, table.folders[offset:]))
        self.tables[name] = replace(
            table, folders=[*table.folders[:offset], compacted_path]
        )

    def _partitioning(self, name: str) -> str | None:
        return self.tables[name].partition_by if name in self else None

    def _write(self, name: str, rows: DataFrame) -> str:
        path = f"{self.root}/{name.lstrip('_')}/{uuid.uuid4().hex}"
        column = self._partitioning(name)
        (
            rows.hint("rebalance", column).write.partitionBy(column)
            if column
            else rows.write
        ).parquet(path)
        return path


def _schema_ddl(rows: DataFrame) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in rows.dtypes)


class TableStore:
    """A versioned table store in the directory `root`, which need not exist yet."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._files = FileSystem(spark, root)
        self.root = self._files.qualified(root)

    def current(self) -> Snapshot:
        """Return the latest committed snapshot."""
        version = self._last_version()
        if version == 0:
            return Snapshot(self.spark, self.root, 0, {}, {})
        manifest = json.loads(self._files.read_text(self._manifest(version)))
        tables = {
            name: self._from_manifest(entry)
            for name, entry in manifest["tables"].items()
        }
        return Snapshot(self.spark, self.root, version, tables, manifest["marks"])

    def read(self, name: str) -> DataFrame:
        return self.current().read(name)

    @contextmanager
    def change(self) -> Iterator[Draft]:
        """Yield a draft and commit its changes atomically, unless the block raises."""
        base = self.current()
        draft = Draft(
            self.spark, self.root, base.version, dict(base.tables), dict(base.marks)
        )
        yield draft
        if (draft.tables, draft.marks) != (base.tables, base.marks):
            self._publish(base, draft)

    def _publish(self, base: Snapshot, draft: Draft) -> None:
        with _publishing:
            latest = self.current()
            tables = _rebase(base.tables, draft.tables, latest.tables)
            manifest = {
                "tables": {
                    name: self._to_manifest(table) for name, table in tables.items()
                },
                "marks": _rebase(base.marks, draft.marks, latest.marks),
            }
            manifest_dir, _, filename = self._manifest(latest.version + 1).rpartition(
                "/"
            )
            if not self._files.write_new_text(
                manifest_dir, filename, json.dumps(manifest, indent=1)
            ):
                raise ConcurrentChange(
                    f"another job published to {self.root} at the same moment"
                )
            changed_tables = [
                name
                for name in draft.tables
                if draft.tables[name] != base.tables.get(name)
            ]
            _refresh_registered_views(
                Snapshot(
                    self.spark, self.root, latest.version + 1, tables, manifest["marks"]
                ),
                changed_tables,
            )
        log.info(
            "published version %d of %s: %s",
            latest.version + 1,
            self.root,
            ", ".join(changed_tables),
        )

    def _to_manifest(self, table: StoredTable) -> dict[str, Any]:
        """Serialize table metadata. Paths inside the store are relative to its root, so the store can be relocated."""
        return asdict(table) | {
            "folders": [path.removeprefix(f"{self.root}/") for path in table.folders]
        }

    def _from_manifest(self, entry: dict[str, Any]) -> StoredTable:
        paths = [
            path if ":/" in path else f"{self.root}/{path}" for path in entry["folders"]
        ]
        return StoredTable(**entry | {"folders": paths})

    def _manifest(self, version: int) -> str:
        return f"{self.root}/{MANIFESTS}/{version:010d}.json"

    def _last_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no directory listing is needed."""

        def is_missing(version: int) -> bool:
            return not self._files.exists(self._manifest(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )


def _refresh_registered_views(
    snapshot: Snapshot, changed_tables: Sequence[str]
) -> None:
    for spark, name in get_registrations(snapshot.root):
        if name in changed_tables:
            replace(snapshot, spark=spark).register(name)
    sync_catalog(snapshot)


def _rebase(base: dict, edited: dict, latest: dict) -> dict:
    """Apply the changes between `base` and `edited` to `latest`. Raises `ConcurrentChange` on a write conflict."""
    modified_keys = {
        name
        for name in base.keys() | edited.keys()
        if base.get(name) != edited.get(name)
    }
    conflicts = sorted(
        name for name in modified_keys if base.get(name) != latest.get(name)
    )
    if conflicts:
        raise ConcurrentChange(
            f"another job changed {', '.join(conflicts)} in the meantime"
        )
    unmodified_entries = {
        name: entry for name, entry in latest.items() if name not in modified_keys
    }
    return unmodified_entries | {
        name: entry for name, entry in edited.items() if name in modified_keys
    }
