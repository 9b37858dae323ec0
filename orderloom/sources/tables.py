"""Helpers for opening a job's input tables and output store."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from orderloom.errors import TableNotFound
from orderloom.schema import COMPANION_TABLES, SCHEMAS
from orderloom.sources.filesystem import FileSystem
from orderloom.sources.names import record_registration, quote_identifier
from orderloom.sources.scratch import scratch_folder
from orderloom.sources.store import MANIFESTS, Snapshot, StoredTable, TableStore


@dataclass(frozen=True)
class ParquetFolder:
    """A read-only directory that holds each table as `<name>.parquet`, either a file or a directory of files."""

    spark: SparkSession
    root: str

    def __contains__(self, name: str) -> bool:
        return name in SCHEMAS and FileSystem(self.spark, self.root).exists(
            self._path(name)
        )

    def names(self) -> list[str]:
        return sorted(name for name in SCHEMAS if name in self)

    def describe(self, name: str) -> StoredTable:
        if name not in self:
            raise TableNotFound(f"{self.root} has no table {name}")
        return StoredTable(SCHEMAS[name], [self._path(name)])

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))

    def register(self, name: str) -> None:
        """Register the table as a temporary view. Each query reads the files present at query time."""
        self.spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW {name} AS SELECT * FROM parquet.{quote_identifier(self._path(name))}"
        )
        record_registration(self.spark, name, self.root)

    def _path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"


Tables = ParquetFolder | Snapshot


def open_tables(spark: SparkSession, folder: str) -> Tables:
    """Open the tables in `folder`, which holds either plain Parquet or a table store written by another job."""
    fs = FileSystem(spark, folder)
    if fs.exists(f"{folder}/{MANIFESTS}"):
        return TableStore(spark, folder).current()
    return ParquetFolder(spark, fs.qualified(folder))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return open_tables(spark, folder).read(name)


def output_store(spark: SparkSession, folder: str | None) -> TableStore:
    """Return the store in `folder`, or a new scratch store for a dry run if no folder is given."""
    return TableStore(spark, folder or scratch_folder(spark, "output"))


def branch_store(source: Tables, folder: str | None, *names: str) -> TableStore:
    """Return an output store with shallow clones of any named tables it lacks, plus their companion tables.

    A shallow clone references the source's files, so no data is copied. Changes are written to new files in the
    store and leave the source unmodified; the source must stay in place for as long as the clone references it.
    """
    store = output_store(source.spark, folder)
    with store.change() as draft:
        to_clone = [name for name in names if name not in draft]
        to_clone += [
            name
            for name, parent in COMPANION_TABLES.items()
            if parent in to_clone and name in source
        ]
        draft.tables.update({name: source.describe(name) for name in to_clone})
    return store
