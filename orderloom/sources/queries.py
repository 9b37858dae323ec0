"""Jobs that extract tables from external sources or expose them to SQL queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.schema import STAGING
from orderloom.sources.database import Database, read_database_table
from orderloom.sources.tables import open_tables, output_store


def extract_from_database(
    spark: SparkSession,
    output_dir: str | None = None,
    table: str = STAGING,
    key: str = "id",
    slices: int = 8,
) -> DataFrame:
    """Extract a table from the database configured in the session, using parallel connections."""
    with output_store(spark, output_dir).change() as draft:
        return draft.replace(
            table,
            read_database_table(
                spark, Database.from_settings(spark), table, key, slices
            ),
        )
