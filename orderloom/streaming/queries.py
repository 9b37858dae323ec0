"""Streaming jobs over a landing directory of Parquet files. Each job resumes from its checkpoint.

`input_dir` receives inbox lines for `stream_feed_to_staging` and staged rows for the other jobs. `data_dir` holds
any static tables a job needs, and `output_dir` holds the store with its tables and checkpoint.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from orderloom.schema import CUSTOMERS, FILE_REGISTRY, INBOX, SCHEMAS, STAGING
from orderloom.sources.store import TableStore
from orderloom.sources.tables import read_table
from orderloom.streaming import loading, monitors, totals
from orderloom.streaming.job import StreamJob


@dataclass(frozen=True)
class StreamOptions:
    """Streaming options: the maximum files per micro-batch, the number of state partitions, and whether to keep
    polling for new files or stop once all available data is processed.
    """

    files_per_batch: int = 1000
    state_partitions: int | None = None
    follow: bool = False


def _read_stream(
    spark: SparkSession, folder: str, pace: StreamOptions, table: str = STAGING
) -> DataFrame:
    # By default Spark would ignore a file that arrives with a modification time of more than a week ago.
    options = {
        "recursiveFileLookup": True,
        "maxFilesPerTrigger": pace.files_per_batch,
        "maxFileAge": "36500d",
    }
    return spark.readStream.schema(SCHEMAS[table]).options(**options).parquet(folder)


def _run(job: StreamJob, pace: StreamOptions) -> DataFrame:
    trigger = {} if pace.follow else {"availableNow": True}
    job.start(pace.state_partitions, **trigger).awaitTermination()
    return job.read().drop(*totals.RUNNING_TOTAL_COLUMNS)


def stream_feed_to_staging(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    data_dir: str,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Load feed lines into staging as they arrive, skipping registered files and quarantining malformed lines."""
    lines_df = _read_stream(spark, input_dir, pace, INBOX)
    registry_df = read_table(spark, data_dir, FILE_REGISTRY)
    return _run(
        loading.feed_to_staging(lines_df, registry_df, TableStore(spark, output_dir)),
        pace,
    )


def stream_customer_upsert(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    data_dir: str,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Upsert incoming staged rows into a copy of the customer table."""
    staged_df = _read_stream(spark, input_dir, pace)
    customers_df = read_table(spark, data_dir, CUSTOMERS.table)
    return _run(
        loading.customer_upsert(staged_df, customers_df, TableStore(spark, output_dir)),
        pace,
    )


def stream_order_line_upsert(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Upsert the latest version of each order line from new, corrected and redelivered rows."""
    return _run(
        loading.order_line_upsert(
            _read_stream(spark, input_dir, pace), TableStore(spark, output_dir)
        ),
        pace,
    )


def stream_monthly_sales(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    data_dir: str,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain monthly sales per market, with a corrected order line replacing its previous amount."""
    staged_df = _read_stream(spark, input_dir, pace)
    customers_df = read_table(spark, data_dir, CUSTOMERS.table)
    return _run(
        totals.monthly_sales(staged_df, customers_df, TableStore(spark, output_dir)),
        pace,
    )


def stream_daily_intake(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Aggregate row counts and sales per order day, deduplicating redelivered rows."""
    return _run(
        totals.daily_intake(
            _read_stream(spark, input_dir, pace), TableStore(spark, output_dir)
        ),
        pace,
    )


def stream_file_quality(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Track null ids, invalid ship dates and the order date range for each incoming file."""
    return _run(
        monitors.file_quality(
            _read_stream(spark, input_dir, pace), TableStore(spark, output_dir)
        ),
        pace,
    )


def stream_product_name_conflicts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Record an alert when a product id appears with more than one name."""
    return _run(
        monitors.name_alerts(
            _read_stream(spark, input_dir, pace), TableStore(spark, output_dir)
        ),
        pace,
    )
