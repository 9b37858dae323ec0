"""Collect Spark shuffle, input and output metrics for a block of test code from the session's event log."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class Cost:
    shuffled_bytes: int = 0
    shuffled_rows: int = 0
    rows_read: int = 0
    written_bytes: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[Cost]:
    """Yield a `Cost` that is populated from task metrics when the block exits."""
    log_path = next(
        Path(spark.sparkContext.getConf().get("spark.eventLog.dir")).glob("[!.]*")
    )
    cost = Cost()
    _await_events(spark)
    start_offset = log_path.stat().st_size
    yield cost
    _await_events(spark)
    with log_path.open("rb") as log_file:
        log_file.seek(start_offset)
        for event in (
            json.loads(line)
            for line in log_file
            if line.startswith(b'{"Event":"SparkListenerTaskEnd"')
        ):
            if metrics := event.get("Task Metrics"):
                cost.shuffled_bytes += metrics["Shuffle Write Metrics"][
                    "Shuffle Bytes Written"
                ]
                cost.shuffled_rows += metrics["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
                cost.rows_read += metrics["Input Metrics"]["Records Read"]
                cost.written_bytes += metrics["Output Metrics"]["Bytes Written"]


def _await_events(spark: SparkSession) -> None:
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
