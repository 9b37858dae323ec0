"""Incremental aggregates. Each micro-batch computes additions and retractions and applies them to the stored totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.amounts import exact_part_sql, overflow_part_sql
from orderloom.functions.periods import ORDER_PERIOD
from orderloom.operators.joins import SALT, look_up, make_key_filter, with_salt
from orderloom.operators.latest import latest_per_key
from orderloom.schema import FEED_FIELDS, LINE_KEY, ORDER_LINES
from orderloom.session import run_concurrently
from orderloom.sources.scratch import materialize
from orderloom.sources.store import Draft, TableStore
from orderloom.streaming.job import StreamJob
from orderloom.warehouse.tables import filter_loadable_rows

LIVE_MONTHLY_SALES = "live_monthly_sales"
LIVE_DAILY_INTAKE = "live_daily_intake"

# Aggregation state stored between batches. The count distinguishes a total of 0 from one with no non-null amounts.
RUNNING_TOTAL_COLUMNS = ("exact_sales", "excess_sales", "amount_count")

_COUNTED_LINES = "_counted_lines"
_MARKET_MONTH = ("market", "order_year", "order_month")


def monthly_sales(
    staged_df: DataFrame, customers_df: DataFrame, store: TableStore
) -> StreamJob:
    """Maintain `line_count` and `total_sales` per market and month in `live_monthly_sales`.

    Only the latest version of an order line counts: a correction retracts the previous version from whichever market
    it was counted in. The market comes from `customers_df`, falling back to the row's own for an unknown customer.

    A streaming aggregate does not expose the value it replaces, so each line's contribution is stored in a table
    partitioned by month. Each batch looks up only its own lines there and scans only the affected partitions.
    """
    customer_markets_df = customers_df.selectExpr(
        "customer_id", "struct(market) AS customer"
    )

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        updates_df = _find_newer_entries(
            _latest_line_entries(batch_df, customer_markets_df), draft
        )
        run_concurrently(
            draft.spark,
            lambda: draft.upsert(
                _COUNTED_LINES, updates_df.drop("previous"), [*LINE_KEY, "month"]
            ),
            lambda: _apply_deltas(
                draft,
                LIVE_MONTHLY_SALES,
                _to_signed_deltas(updates_df),
                _MARKET_MONTH,
                "line_count",
            ),
        )

    return StreamJob(
        LIVE_MONTHLY_SALES, filter_loadable_rows(staged_df), store, process_batch
    )


def _latest_line_entries(
    batch_df: DataFrame, customer_markets_df: DataFrame
) -> DataFrame:
    """Return the latest `entry` (version, market and sales) and the month for each order line in the batch."""
    version = ORDER_LINES.latest.value
    candidates_df = batch_df.selectExpr(
        *LINE_KEY, "market", "sales", f"{version} AS version", f"{version} AS ranking"
    )
    latest_df = materialize(
        latest_per_key(candidates_df, LINE_KEY, "ranking"), "batch-lines"
    )
    entries_df = look_up(
        latest_df, customer_markets_df, ["customer_id"], LINE_KEY, "left"
    ).selectExpr(
        *LINE_KEY,
        "struct(version, IF(customer IS NULL, market, customer.market) AS market, sales) AS entry",
        "year(order_date) * 100 + month(order_date) AS month",
    )
    return materialize(entries_df, "entries")


def _find_newer_entries(entries_df: DataFrame, draft: Draft) -> DataFrame:
    """Return the entries that are new or supersede the stored version, with the stored entry as `previous`."""
    if _COUNTED_LINES not in draft:
        draft.declare(_COUNTED_LINES, entries_df.schema.toDDL(), partition_by="month")
        return entries_df.withColumn("previous", F.when(F.lit(False), F.col("entry")))
    months = [month for month, in entries_df.select("month").distinct().collect()]
    key_filter = make_key_filter(entries_df, LINE_KEY)
    stored_df = draft.read(
        _COUNTED_LINES, lambda df: key_filter(df.filter(F.col("month").isin(months)))
    )
    joined_df = entries_df.join(
        stored_df.selectExpr(*LINE_KEY, "entry AS previous"), list(LINE_KEY), "left"
    )
    return materialize(
        joined_df.filter("previous IS NULL OR entry.version > previous.version"),
        "advances",
    )


def _to_signed_deltas(updates_df: DataFrame) -> DataFrame:
    """Emit each entry as an addition (sign 1) and the entry it replaces as a retraction (sign -1)."""
    deltas_expr = (
        "inline(array(struct(1 AS sign, entry), struct(-1 AS sign, previous AS entry)))"
    )
    return (
        updates_df.selectExpr("order_date", deltas_expr)
        .filter("entry IS NOT NULL")
        .selectExpr("entry.market", *ORDER_PERIOD, "sign", "entry.sales")
    )


def daily_intake(staged_df: DataFrame, store: TableStore) -> StreamJob:
    """Maintain `row_count` and `total_sales` per order day in `live_daily_intake`, deduplicating redelivered rows.

    The deduplication state is keyed by a SHA-256 digest of each row's feed fields. Duplicates are dropped first within
    each salt bucket and then across buckets, so a heavily duplicated row is spread over many tasks.
    """
    # Adding zero normalizes -0.0 to 0.0, so both serialize identically.
    fields = [
        f"{f.name} + 0 AS {f.name}" if f.type == "double" else f.name
        for f in FEED_FIELDS
    ]
    row_json = F.to_json(
        F.expr(f"struct({', '.join(fields)})"),
        {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"},
    )
    deduplicated_df = (
        with_salt(staged_df.filter("order_date IS NOT NULL"), ["id"])
        .select(
            F.unhex(F.sha2(row_json, 256)).alias("digest"),
            F.col("order_date").cast("date").cast("timestamp_ntz").alias("day_start"),
            "sales",
            SALT,
        )
        .dropDuplicates(["digest", SALT])
        .dropDuplicates(["digest"])
        .selectExpr("day_start", "1 AS sign", "sales")
    )
    return StreamJob(
        LIVE_DAILY_INTAKE,
        deduplicated_df,
        store,
        lambda batch_df, draft: _apply_deltas(
            draft, LIVE_DAILY_INTAKE, batch_df, ["day_start"], "row_count"
        ),
    )


def _apply_deltas(
    draft: Draft, table: str, deltas_df: DataFrame, keys: Sequence[str], count_col: str
) -> None:
    """Apply signed deltas (`keys`, sign and sales) to an aggregate table, dropping groups with no remaining rows."""
    partials_df = deltas_df.selectExpr(
        *keys,
        f"bigint(sign) AS {count_col}",
        f"{exact_part_sql('sign * sales')} AS exact_sales",
        f"{overflow_part_sql('sign * sales')} AS excess_sales",
        "bigint(IF(sales IS NULL, 0, sign)) AS amount_count",
    )
    if table in draft:
        partials_df = partials_df.unionByName(draft.read(table).drop("total_sales"))
    totals_df = partials_df.groupBy(*keys).agg(
        *(F.sum(col).alias(col) for col in (count_col, *RUNNING_TOTAL_COLUMNS))
    )
    total_sales = F.expr(
        "IF(amount_count > 0, double(exact_sales) + excess_sales, NULL)"
    )
    draft.replace(
        table,
        totals_df.filter(f"{count_col} > 0").withColumn("total_sales", total_sales),
    )
