"""Ingestion jobs over a directory of tables. Jobs that write take an output directory (scratch space by default)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.errors import OrderloomError
from orderloom.ingest.inspection import build_file_reports
from orderloom.ingest.layout import infer_layout
from orderloom.operators.constraints import (
    any_null,
    filter_complete_rows,
    find_incomplete_rows,
)
from orderloom.run import Run
from orderloom.schema import (
    BUSINESS_IDS,
    FEED_COLUMNS,
    FEED_SCHEMA,
    FILE_REGISTRY,
    INBOX,
    MALFORMED_LINES,
    NULL_KEY_ROWS,
    STAGING,
)
from orderloom.session import run_concurrently
from orderloom.sources.scratch import scratch_folder
from orderloom.sources.tables import branch_store, open_tables, output_store, read_table

RAW_ORDERS_TABLE = "raw_orders"


def quarantine_null_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Move staged rows with a null order, customer or product id to the error table and return all its null-id rows."""
    staged = read_table(spark, data_dir, STAGING)
    with output_store(spark, output_dir).change() as txn:
        run_concurrently(
            spark,
            lambda: txn.upsert(
                NULL_KEY_ROWS, find_incomplete_rows(staged, BUSINESS_IDS), ["id"]
            ),
            lambda: txn.replace(STAGING, filter_complete_rows(staged, BUSINESS_IDS)),
        )
        return txn.read(NULL_KEY_ROWS).filter(any_null(BUSINESS_IDS))
