"""Streaming jobs that load raw feed lines into staging, and staged rows into the customer and order line tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.ingest.lines import malformed_lines, well_formed_rows
from orderloom.ingest.staging import delivered_files, unregistered_lines
from orderloom.operators.constraints import find_incomplete_rows
from orderloom.operators.joins import union_by_name
from orderloom.schema import CUSTOMER_KEY, CUSTOMERS, LINE_KEY, ORDER_LINES
from orderloom.session import run_concurrently
from orderloom.sources.store import Draft, TableStore
from orderloom.streaming.job import StreamJob, cached
from orderloom.warehouse.tables import get_latest_versions

LIVE_STAGING = "live_staging"
LIVE_MALFORMED_LINES = "live_malformed_lines"
LIVE_CUSTOMERS = "live_customers"
LIVE_LINES = "live_order_lines"
LIVE_NULL_KEY_ROWS = "live_null_keys"


def feed_to_staging(
    lines_df: DataFrame, registry_df: DataFrame, store: TableStore
) -> StreamJob:
    """Append well-formed lines from unregistered files to `live_staging` and malformed ones to an error table."""

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        new_lines_df = unregistered_lines(
            batch_df, delivered_files(batch_df, registry_df)
        )
        run_concurrently(
            draft.spark,
            lambda: draft.append(LIVE_STAGING, well_formed_rows(new_lines_df)),
            lambda: draft.append(LIVE_MALFORMED_LINES, malformed_lines(new_lines_df)),
        )

    return StreamJob(LIVE_STAGING, lines_df, store, process_batch)


def customer_upsert(
    staged_df: DataFrame, customers_df: DataFrame, store: TableStore
) -> StreamJob:
    """Upsert staged rows into `live_customers`, which is initialized from `customers_df`.

    The state holds each customer's staged row with the highest id, so a late-arriving row with a lower id has no
    effect. The `from_stream` column distinguishes streamed rows from the initial load.
    """
    with store.change() as draft:
        if LIVE_CUSTOMERS not in draft:
            draft.create(
                LIVE_CUSTOMERS,
                customers_df.select(
                    *CUSTOMERS.columns, F.lit(False).alias("from_stream")
                ),
            )
    updates_df = get_latest_versions(staged_df, CUSTOMERS).withColumn(
        "from_stream", F.lit(True)
    )
    return StreamJob(
        LIVE_CUSTOMERS,
        updates_df,
        store,
        lambda batch_df, draft: draft.upsert(LIVE_CUSTOMERS, batch_df, CUSTOMER_KEY),
    )


def order_line_upsert(staged_df: DataFrame, store: TableStore) -> StreamJob:
    """Upsert the latest version of each order line, with its `version_count`, into `live_order_lines`.

    Rows with a null key go to an error table. They are unioned into the same stream, so both tables are updated
    atomically.
    """
    updates_df = get_latest_versions(
        staged_df, ORDER_LINES, F.count("*").alias("version_count")
    )
    rejected_df = find_incomplete_rows(staged_df, LINE_KEY).select(
        F.struct("*").alias("rejected")
    )

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        with cached(batch_df):
            draft.upsert(
                LIVE_LINES,
                batch_df.filter("rejected IS NULL").drop("rejected"),
                LINE_KEY,
            )
            draft.append(
                LIVE_NULL_KEY_ROWS,
                batch_df.filter("rejected IS NOT NULL").select("rejected.*"),
            )

    return StreamJob(
        LIVE_LINES, union_by_name([updates_df, rejected_df]), store, process_batch
    )
