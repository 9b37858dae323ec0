"""Consecutive row numbers, running totals and ranks without a single-partition sort.

Each operator splits the sorted rows into slices, one per range partition, computes a result within each slice and
then adds the offset from preceding slices. Slices are materialized first: range boundaries are sampled, so
recomputing them after an executor failure could produce different boundaries.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.operators.joins import join_null_safe
from orderloom.sources.scratch import materialize

SLICE_COLUMN = "_slice"

SortOrder = Sequence[Column | str]


def with_range_slices(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Range-partition by `order_by` into roughly equal slices and materialize them with their ID in `SLICE_COLUMN`."""
    return materialize(
        df.repartitionByRange(*order_by).withColumn(
            SLICE_COLUMN, F.spark_partition_id()
        ),
        "slices",
    )


def number_rows(
    df: DataFrame,
    output_column: str,
    order_by: SortOrder = (),
    start: int = 1,
    where: Column | None = None,
) -> DataFrame:
    """Assign consecutive row numbers from `start`. If `where` is given, non-matching rows get null.

    If `order_by` has no ties, the numbering is deterministic across runs and clusters. If it is omitted, rows
    are numbered in their existing partitions, which avoids a shuffle.
    """
    is_included = F.lit(True) if where is None else F.coalesce(where, F.lit(False))
    slice_order = [*([] if where is None else [is_included.desc()]), *order_by]
    partitioned_df = df.repartitionByRange(*order_by) if order_by else df
    if slice_order:
        partitioned_df = partitioned_df.sortWithinPartitions(*slice_order)
    # The low 33 bits of this ID are the zero-based row index within the partition.
    row_index = F.monotonically_increasing_id().bitwiseAND(2**33 - 1)
    indexed_df = materialize(
        partitioned_df.withColumns(
            {SLICE_COLUMN: F.spark_partition_id(), "_place": row_index}
        ),
        "numbered",
    )
    (offset,) = _compute_slice_offsets(indexed_df, [is_included.cast("bigint")])
    return indexed_df.withColumn(
        output_column, F.when(is_included, offset + F.col("_place") + start)
    ).drop(SLICE_COLUMN, "_place")


def running_totals(
    df: DataFrame, order_by: SortOrder, weights: Mapping[str, Column]
) -> DataFrame:
    """Add the cumulative sum of each integer weight, ordered by `order_by` and including the current row."""
    sliced_df = with_range_slices(df, order_by)
    running_window = (
        Window.partitionBy(SLICE_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets = _compute_slice_offsets(sliced_df, list(weights.values()))
    totals = {
        name: offset + F.coalesce(F.sum(weight).over(running_window), F.lit(0))
        for (name, weight), offset in zip(weights.items(), offsets)
    }
    return sliced_df.withColumns(totals).drop(SLICE_COLUMN)


def _compute_slice_offsets(
    sliced_df: DataFrame, weights: Sequence[Column]
) -> list[Column]:
    """Return a column per weight with its sum over all preceding slices. Collects one row per slice to the driver."""
    sums = {
        row[0]: row[1:]
        for row in sliced_df.groupBy(SLICE_COLUMN).agg(*map(F.sum, weights)).collect()
    }
    offset_columns = []
    for index in range(len(weights)):
        slice_totals = [
            sums[slice_id][index] or 0 if slice_id in sums else 0
            for slice_id in range(max(sums, default=0))
        ]
        offsets = F.from_json(
            F.lit(json.dumps(list(accumulate(slice_totals, initial=0)))),
            "array<bigint>",
        )
        offset_columns.append(offsets[F.col(SLICE_COLUMN)])
    return offset_columns


def rank_within(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, rank_column: str
) -> DataFrame:
    """Compute `row_number` per key, ordered by `order_by`, distributing large groups across multiple tasks.

    Only the first key of a slice can have rows in preceding slices, so there is at most one offset row per
    slice, which makes the offsets safe to broadcast.
    """
    sliced_df = with_range_slices(df, [*keys, *order_by])
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        sliced_df.groupBy(*keys, SLICE_COLUMN)
        .agg(F.count("*").alias("_rows"))
        .select(
            *keys, SLICE_COLUMN, F.sum("_rows").over(preceding_window).alias("_carried")
        )
        .filter("_carried > 0")
    )
    ranked_df = sliced_df.withColumn(
        rank_column,
        F.row_number().over(Window.partitionBy(*keys, SLICE_COLUMN).orderBy(*order_by)),
    )
    return (
        join_null_safe(
            ranked_df, F.broadcast(offsets_df), [*keys, SLICE_COLUMN], "left"
        )
        .withColumn(rank_column, F.col(rank_column) + F.coalesce("_carried", F.lit(0)))
        .drop(SLICE_COLUMN, "_carried")
    )


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, k: int, rank_column: str
) -> DataFrame:
    """Return the top `k` rows per key, ordered by `order_by`, with a one-based rank in `rank_column`.

    For small `k`, Spark applies the rank limit before the shuffle, so each task emits at most `k` rows per key.
    Above its window group limit threshold it would shuffle whole groups, so `rank_within` is used instead.
    """
    if k <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked_df = df.withColumn(
            rank_column,
            F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)),
        )
    else:
        ranked_df = rank_within(df, keys, order_by, rank_column)
    return ranked_df.filter(F.col(rank_column) <= k).withColumn(
        rank_column, F.col(rank_column).cast("int")
    )
