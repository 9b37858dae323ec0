"""Test each streaming job with late, corrected and duplicate rows, stopping it after every input file."""

import os
import re
import shutil
from contextlib import ExitStack
from datetime import datetime
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from orderloom.errors import OrderloomError
from orderloom.schema import INBOX, SCHEMAS, STAGING
from orderloom.sources.tables import read_table
from orderloom.streaming import loading, monitors, queries, totals
from orderloom.streaming.job import StreamJob
from tests.builders import (
    HEADER,
    make_arrow_table,
    make_feed_line,
    make_staged_row,
    write_tables,
)
from tests.compare import collect_sorted_rows
from tests.costs import measured

DAY = datetime(2013, 1, 5)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes a source file, runs a job on all available data and returns its output table."""
    file_numbers = count()
    (tmp_path / "arrivals").mkdir()

    def write_and_run(job, rows, table=STAGING, **job_kwargs):
        pq.write_table(
            make_arrow_table(rows, SCHEMAS[table]),
            tmp_path / "arrivals" / f"{next(file_numbers)}.parquet",
        )
        return job(
            spark, str(tmp_path / "arrivals"), str(tmp_path / "out"), **job_kwargs
        )

    return write_and_run


@pytest.fixture
def static_dir(tmp_path):
    customers = [
        ("C1", "Stored", "Trade", None, 1, 999),
        ("idle", "Idle", "Trade", "EU", 1, 5),
    ]
    return write_tables(
        tmp_path / "static",
        dw_customers=customers,
        load_files=[(1, "known"), (2, None)],
    )


def test_feed_to_staging(spark, deliver, static_dir, tmp_path):
    # Line 3 is corrupted on purpose.
    first_batch = [
        ("new", 4, make_feed_line()),
        ("new", 3, "cut off"),
        ("known", 2, make_feed_line()),
        ("known", 3, ""),
    ]
    deliver(queries.stream_feed_to_staging, first_batch, INBOX, data_dir=static_dir)
    second_batch = [("new", 1, HEADER), ("new", 2, make_feed_line())]
    staged_df = deliver(
        queries.stream_feed_to_staging, second_batch, INBOX, data_dir=static_dir
    )
    assert collect_sorted_rows(staged_df, "file_name", "line_no", "order_date") == [
        ("new", 2, DAY),
        ("new", 4, DAY),
    ]
    errors_df = read_table(spark, str(tmp_path / "out"), loading.LIVE_MALFORMED_LINES)
    assert collect_sorted_rows(errors_df, "file_name", "line_no", "reason") == [
        ("new", 3, "shape")
    ]


def test_late_row_does_not_overwrite_customer(deliver, static_dir):
    deliver(
        queries.stream_customer_upsert,
        [make_staged_row(5, customer_name=None)],
        data_dir=static_dir,
    )
    late_rows = [
        make_staged_row(4),
        make_staged_row(9, order_id=None),
        make_staged_row(1, customer_id="C2"),
    ]
    customers_df = deliver(
        queries.stream_customer_upsert, late_rows, data_dir=static_dir
    )
    assert collect_sorted_rows(
        customers_df, "customer_id", "customer_name", "record_id", "from_stream"
    ) == [
        ("C1", None, 5, True),
        ("C2", "Ann", 1, True),
        ("idle", "Idle", 5, False),
    ]


def test_order_line_upsert_keeps_latest_version_and_counts_all_versions(
    spark, deliver, tmp_path
):
    def process_batch(*rows):
        return collect_sorted_rows(
            deliver(queries.stream_order_line_upsert, list(rows)),
            "record_id",
            "version_count",
        )

    assert process_batch(
        make_staged_row(5, row_id=2),
        make_staged_row(6, row_id=1),
        make_staged_row(7, order_date=None),
    ) == [(5, 2)]
    assert process_batch(
        make_staged_row(1, row_id=None), make_staged_row(8, row_id=9)
    ) == [(1, 4)]
    errors_df = read_table(spark, str(tmp_path / "out"), loading.LIVE_NULL_KEY_ROWS)
    assert collect_sorted_rows(errors_df, "id", "reason") == [(7, "order_date")]


def test_correction_retracts_previous_version_from_totals(deliver, static_dir):
    def process_batch(*rows):
        monthly_sales_df = deliver(
            queries.stream_monthly_sales, list(rows), data_dir=static_dir
        )
        return collect_sorted_rows(
            monthly_sales_df, "market", "line_count", "total_sales"
        )

    assert process_batch(
        make_staged_row(3, sales=0.1), make_staged_row(4, customer_id="new")
    ) == [(None, 1, 0.1), ("US", 1, 100)]
    market_change_row = make_staged_row(6, customer_id="new", market="EU", sales=7.0)
    assert process_batch(make_staged_row(5, sales=None), market_change_row) == [
        (None, 1, None),
        ("EU", 1, 7),
    ]
    assert process_batch(make_staged_row(1, sales=9.0)) == [
        (None, 1, None),
        ("EU", 1, 7),
    ]
    assert process_batch(make_staged_row(9, order_id=None)) == [
        (None, 1, None),
        ("EU", 1, 7),
    ]


def test_daily_intake_deduplicates_resent_rows_but_counts_corrections(deliver):
    deliver(
        queries.stream_daily_intake,
        [make_staged_row(1, profit=0.0), make_staged_row(2, profit=0.0)],
    )
    second_batch = [
        make_staged_row(3, profit=-0.0, file_id=2),
        make_staged_row(4, profit=0.0, order_date=DAY.replace(microsecond=1)),
        make_staged_row(5, order_date=None),
    ]
    assert collect_sorted_rows(deliver(queries.stream_daily_intake, second_batch)) == [
        (DAY, 2, 200)
    ]


def test_large_amount_is_added_and_retracted_without_precision_loss(
    deliver, static_dir
):
    def process_batch(*rows):
        return collect_sorted_rows(
            deliver(queries.stream_monthly_sales, list(rows), data_dir=static_dir),
            "total_sales",
        )

    assert process_batch(
        make_staged_row(1, sales=1e33), make_staged_row(2, order_id="O2", sales=0.1)
    ) == [(1e33,)]
    assert process_batch(make_staged_row(3, sales=0.2)) == [(0.3,)]


def test_single_month_batch_prunes_other_months_and_salts_customer_join(
    spark, deliver, static_dir, written_plans
):
    history = [
        make_staged_row(
            record_id,
            order_id=f"O{record_id}",
            order_date=datetime(2013, record_id % 12 + 1, 1),
        )
        for record_id in range(6000)
    ]
    deliver(queries.stream_monthly_sales, history, data_dir=static_dir)
    with measured(spark) as metrics:
        deliver(
            queries.stream_monthly_sales, [make_staged_row(9000)], data_dir=static_dir
        )
    assert metrics.rows_read < 2 * len(history) / 12
    assert any(
        re.search(r"Join \[.*customer_id.*_salt", plan) for plan in written_plans
    )


def test_streamed_lines_are_not_shuffled_by_file(
    like_a_cluster, deliver, static_dir, written_plans
):
    deliver(
        queries.stream_feed_to_staging,
        [("new", 2, make_feed_line())],
        INBOX,
        data_dir=static_dir,
    )
    parsing_plans = [plan for plan in written_plans if "RLIKE" in plan]
    assert parsing_plans and not any(
        "hashpartitioning" in plan for plan in parsing_plans
    )


def test_file_quality_metrics_accumulate_across_batches(deliver):
    noon = DAY.replace(hour=12)
    deliver(
        queries.stream_file_quality,
        [make_staged_row(1, order_date=noon, ship_date=DAY, order_id="")],
    )
    second_batch = [
        make_staged_row(
            2, ship_date=datetime(2013, 1, 4, 23), order_id=None, product_id=None
        )
    ]
    assert collect_sorted_rows(deliver(queries.stream_file_quality, second_batch)) == [
        (1, 2, 1, 1, DAY, noon)
    ]


def test_name_conflict_alert_is_raised_then_updated_by_late_row(deliver):
    def process_row(record_id, name):
        return collect_sorted_rows(
            deliver(
                queries.stream_product_name_conflicts,
                [make_staged_row(record_id, product_name=name)],
            )
        )

    assert process_row(5, "Desk") == []
    assert process_row(7, "desk") == [("P1", 2, "Desk", 7, "desk")]
    assert process_row(2, "Table") == [("P1", 3, "Table", 5, "Desk")]


def test_file_with_old_modification_time_is_processed(deliver, tmp_path):
    deliver(queries.stream_file_quality, [make_staged_row(1)])
    restored_path = tmp_path / "arrivals" / "restored.parquet"
    pq.write_table(
        make_arrow_table([make_staged_row(2)], SCHEMAS[STAGING]), restored_path
    )
    os.utime(restored_path, (DAY.timestamp(), DAY.timestamp()))
    assert collect_sorted_rows(
        deliver(queries.stream_file_quality, [make_staged_row(3)]), "row_count"
    ) == [(3,)]


def test_stream_can_start_with_empty_source_directory(spark, deliver, tmp_path):
    assert queries.stream_daily_intake(
        spark, str(tmp_path / "arrivals"), str(tmp_path / "out")
    ).isEmpty()
    assert collect_sorted_rows(
        deliver(queries.stream_daily_intake, [make_staged_row(1)])
    ) == [(DAY, 1, 100)]


def test_concurrent_jobs_share_source_directory_and_store(spark, store, tmp_path):
    (tmp_path / "arrivals").mkdir()
    staged_df = spark.readStream.schema(SCHEMAS[STAGING]).parquet(
        str(tmp_path / "arrivals")
    )
    jobs = monitors.file_quality(staged_df, store), totals.daily_intake(
        staged_df, store
    )
    with ExitStack() as stack:
        active_queries = [job.start(state_partitions=2) for job in jobs]
        for query in active_queries:
            stack.callback(query.stop)
        for record_id in (1, 2):
            pq.write_table(
                make_arrow_table(
                    [make_staged_row(record_id, row_id=record_id)], SCHEMAS[STAGING]
                ),
                tmp_path / "upload",
            )
            (tmp_path / "upload").rename(tmp_path / "arrivals" / f"{record_id}.parquet")
            for job, query in zip(jobs, active_queries):
                query.processAllAvailable()
                assert collect_sorted_rows(job.read(), "row_count") == [(record_id,)]


def test_stream_cannot_resume_without_checkpoint(spark, deliver, tmp_path):
    deliver(queries.stream_file_quality, [make_staged_row(1)])
    copied_dir = shutil.copytree(
        tmp_path / "out", tmp_path / "copy", ignore=shutil.ignore_patterns("_streams")
    )
    with pytest.raises(OrderloomError, match="cannot be resumed"):
        queries.stream_file_quality(spark, str(tmp_path / "arrivals"), str(copied_dir))


@pytest.mark.parametrize("published", [False, True])
def test_batch_replayed_after_crash_is_applied_exactly_once(
    deliver, monkeypatch, published
):
    original_publish = StreamJob._publish_once

    def simulate_crash(job, batch_df, batch_id):
        if published:
            original_publish(job, batch_df, batch_id)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(StreamJob, "_publish_once", simulate_crash)
        deliver(queries.stream_daily_intake, [make_staged_row(1)])
    assert collect_sorted_rows(
        deliver(
            queries.stream_daily_intake,
            [make_staged_row(2), make_staged_row(3, sales=1.0)],
        )
    ) == [(DAY, 2, 101)]
