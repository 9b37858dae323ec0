"""Streaming data quality monitors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.constraints import any_null, filter_complete_rows
from orderloom.operators.joins import make_key_filter
from orderloom.operators.numbering import top_k_per_group
from orderloom.schema import BUSINESS_IDS, PRODUCT_KEY
from orderloom.sources.store import Draft, TableStore
from orderloom.streaming.job import StreamJob

LIVE_FILE_QUALITY = "live_file_quality"
LIVE_NAME_ALERTS = "live_name_alerts"

_SEEN_NAMES_TABLE = "_seen_names"


def file_quality(staged_df: DataFrame, store: TableStore) -> StreamJob:
    """Maintain per-file data quality metrics in `live_file_quality`.

    The metrics are the row count, rows with null ids, rows shipped before their order date, and the order date range.
    """
    metrics_df = staged_df.groupBy("file_id").agg(
        F.count("*").alias("row_count"),
        F.count_if(any_null(BUSINESS_IDS)).alias("null_id_rows"),
        F.expr("count_if(date(ship_date) < date(order_date))").alias("early_ship_rows"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    return StreamJob(
        LIVE_FILE_QUALITY,
        metrics_df,
        store,
        lambda df, draft: draft.upsert(LIVE_FILE_QUALITY, df, ["file_id"]),
    )


def name_alerts(staged_df: DataFrame, store: TableStore) -> StreamJob:
    """Maintain an alert in `live_name_alerts` for each product id seen with more than one name.

    An alert holds the `name_count`, the `first_name` in load order, and the first row with a conflicting name. The
    state is one staging id per (product id, name) pair, so entries stay small even for an id with very many names.
    """
    updates_df = (
        filter_complete_rows(staged_df, PRODUCT_KEY)
        .groupBy(*PRODUCT_KEY)
        .agg(F.min("id").alias("first_id"))
    )

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        upserted_df = draft.upsert(_SEEN_NAMES_TABLE, batch_df, PRODUCT_KEY)
        names_df = draft.read(
            _SEEN_NAMES_TABLE, make_key_filter(upserted_df, ["product_id"])
        )
        draft.upsert(LIVE_NAME_ALERTS, _build_name_alerts(names_df), ["product_id"])

    return StreamJob(LIVE_NAME_ALERTS, updates_df, store, process_batch)


def _build_name_alerts(names_df: DataFrame) -> DataFrame:
    summary_df = names_df.groupBy("product_id").agg(
        F.count("*").alias("name_count"),
        F.min_by("product_name", "first_id").alias("first_name"),
    )
    first_conflict_df = (
        top_k_per_group(names_df, ["product_id"], ["first_id"], 2, "place")
        .filter("place = 2")
        .selectExpr(
            "product_id", "first_id AS conflict_id", "product_name AS conflict_name"
        )
    )
    return summary_df.join(first_conflict_df, "product_id")
