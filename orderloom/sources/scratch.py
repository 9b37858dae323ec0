"""Materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from orderloom.errors import OrderloomError

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the cluster's checkpoint directory, grouped by application."""
    return f"{_get_checkpoint_root(spark)}/orderloom-{spark.conf.get('spark.app.id')}/{label}-{uuid.uuid4().hex}"


def _get_checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint directory. In local mode, fall back to a path under the Spark warehouse directory."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise OrderloomError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/scratch"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to a scratch Parquet table and read it back, so that it is computed only once.

    Unlike `checkpoint()`, this allows column pruning downstream and gives Spark accurate size statistics
    when it decides whether to broadcast.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
