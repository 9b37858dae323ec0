"""Deduplication to the latest version of each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import find_skewed_buckets, key_bucket


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_column: str, *aggs: Column
) -> DataFrame:
    """Return the latest row per key, without `version_column`, plus any `aggs` computed over all of the key's rows.

    Uses an aggregation instead of a window, so each task shuffles one row per key regardless of how many versions
    it read, and streaming input is supported. `version_column` must be unique within a key.
    """
    output_columns = [column for column in df.columns if column != version_column]
    value_columns = [column for column in output_columns if column not in keys]
    latest_df = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_columns), version_column).alias("_newest"), *aggs
    )
    select_exprs = [
        f"`{column}`" if column in keys else f"_newest.`{column}`"
        for column in output_columns
    ]
    return latest_df.selectExpr(*select_exprs, *latest_df.columns[len(keys) + 1 :])


def deduplicate_hot_keys(
    df: DataFrame, keys: Sequence[str], version_column: str
) -> DataFrame:
    """Deduplicate keys in skewed buckets to their latest version, passing other rows through without a shuffle.

    Use this ahead of a join that runs before `latest_per_key`, as the join would send a hot key to a single task.
    """
    skewed_buckets = F.broadcast(find_skewed_buckets(df, keys))
    if skewed_buckets.isEmpty():
        return df
    hot_df, other_df = (
        df.join(skewed_buckets, key_bucket(keys) == F.col("_bucket"), how)
        for how in ("left_semi", "left_anti")
    )
    return other_df.unionByName(
        latest_per_key(
            hot_df.withColumn("_version", F.col(version_column)), keys, "_version"
        )
    )
