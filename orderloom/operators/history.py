"""Build a version history (SCD Type 2) from a sequence of observations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.operators.joins import join_null_safe
from orderloom.operators.numbering import SLICE_COLUMN, with_range_slices


def build_value_history(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Collapse each run of a key's consecutive rows with equal `value_cols` (null-safe) into one version.

    `order_col` orders the rows and must be unique within a key. Each version has a 1-based version_no, its start
    position (valid_from), the next version's start position (valid_to, null for the latest) and a row_count.

    Runs are detected within range slices of the sorted rows, so no task holds all rows of a hot key. A run that
    crosses a slice boundary gets the same version number on both sides and is merged in the final aggregation.
    """
    observations = df.select(
        *keys, F.col(order_col).alias("_at"), F.struct(*value_cols).alias("_value")
    )
    sliced = with_range_slices(observations, [*keys, "_at"])
    slice_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy("_at")
    with_run_ids = sliced.withColumns(
        {
            "_starts": ~F.lag("_value").over(slice_window).eqNullSafe(F.col("_value")),
            "_next": F.lead("_at").over(slice_window),
        }
    ).withColumn(
        "_run",
        F.count_if("_starts").over(
            slice_window.rowsBetween(Window.unboundedPreceding, 0)
        ),
    )
    runs = with_run_ids.groupBy(*keys, SLICE_COLUMN, "_run", "_value").agg(
        F.min("_at").alias("_from"),
        F.max_by("_next", "_at").alias("_to"),
        F.count("*").alias("_rows"),
    )
    version_no = F.col("_run") + F.coalesce("_earlier_runs", F.lit(0))
    return (
        join_null_safe(
            runs,
            F.broadcast(_slice_boundaries(runs, keys)),
            [*keys, SLICE_COLUMN],
            "left",
        )
        .groupBy(*keys, version_no.alias("version_no"), "_value")
        .agg(
            F.min("_from").alias("valid_from"),
            F.max_by(F.coalesce("_to", "_next_slice_from"), "_from").alias("valid_to"),
            F.sum("_rows").alias("row_count"),
        )
        .select(*keys, "version_no", "_value.*", "valid_from", "valid_to", "row_count")
    )


def _slice_boundaries(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the version offset and next slice's start for keys that span slices (at most two rows per slice)."""
    slice_stats = runs.groupBy(*keys, SLICE_COLUMN).agg(
        F.max("_run").alias("_runs"),
        F.min("_from").alias("_from"),
        F.min_by("_value", "_run").alias("_first"),
        F.max_by("_value", "_run").alias("_last"),
    )
    key_window = Window.partitionBy(*keys).orderBy(SLICE_COLUMN)
    continues_previous_run = (
        F.lag("_last").over(key_window).eqNullSafe(F.col("_first")).cast("bigint")
    )
    return (
        slice_stats.withColumn("_new_runs", F.col("_runs") - continues_previous_run)
        .select(
            *keys,
            SLICE_COLUMN,
            (F.sum("_new_runs").over(key_window) - F.col("_runs")).alias(
                "_earlier_runs"
            ),
            F.lead("_from").over(key_window).alias("_next_slice_from"),
        )
        .filter("_earlier_runs > 0 OR _next_slice_from IS NOT NULL")
    )
