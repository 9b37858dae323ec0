"""Helpers for running NumPy and Arrow code inside Spark tasks on bounded-size batches."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 << 20

Batches = Iterator[pa.RecordBatch]


def prepare_workers(spark: SparkSession) -> None:
    """Add this package to the Python workers' PYTHONPATH and cap the Arrow batch size unless already configured.

    Splitting a batch into words or tokens takes about 20x its size in memory, so Spark's default is too large.
    Workers look for the package at the same path as the driver; on a cluster, ship it with `--py-files`.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    worker_env = spark.sparkContext.environment
    import_root = str(Path(__file__).resolve().parents[2])
    paths = [
        path for path in worker_env.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if import_root not in paths:
        worker_env["PYTHONPATH"] = os.pathsep.join([*paths, import_root])


def make_arrow_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from `func`, which maps Arrow arrays to an Arrow array of `return_type`."""
    prepare_workers(spark)
    return F.arrow_udf(func, return_type)


def map_batches(
    df: DataFrame, transform: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `transform` to each partition as an iterator of Arrow record batches."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(transform, schema)


def map_groups(
    df: DataFrame,
    keys: list[str],
    transform: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `transform` to each group as a single Arrow table. The caller must ensure group sizes are bounded."""
    prepare_workers(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(lambda group: transform(group), schema)
