"""Approximate aggregations using fixed-size sketches: one scan, and a shuffle that does not grow with the data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2^14 registers give a standard error of 0.8%, so a 5% error is six standard deviations.
HLL_PRECISION = 14
QUANTILE_ACCURACY = 2000


def _all_not_null_sql(columns: Sequence[str]) -> str:
    return " AND ".join(f"`{column}` IS NOT NULL" for column in columns)


def distinct_sketch(columns: Sequence[str]) -> Column:
    """Build a mergeable HyperLogLog sketch of the combinations of `columns`, ignoring rows where any is null.

    Hashing first adds support for any data type, multiple columns and empty strings, which the sketch would skip.
    """
    hash_sql = f"xxhash64({', '.join(f'`{column}`' for column in columns)})"
    return F.expr(
        f"hll_sketch_agg(IF({_all_not_null_sql(columns)}, {hash_sql}, NULL), {HLL_PRECISION})"
    )


def approx_distinct_keys(df: DataFrame, keys: Mapping[str, Sequence[str]]) -> DataFrame:
    """Return each named key's exact count of fully non-null values (filled_rows) and their approx_distinct count."""
    sketches_df = df.agg(
        F.expr(
            f"array({', '.join(f'count_if({_all_not_null_sql(key)})' for key in keys.values())})"
        ).alias("filled"),
        F.array(*map(distinct_sketch, keys.values())).alias("sketch"),
    ).withColumn("key_name", F.lit(list(keys)))
    return sketches_df.selectExpr(
        "inline(arrays_zip(key_name, filled, sketch))"
    ).selectExpr(
        "key_name",
        "filled AS filled_rows",
        "hll_sketch_estimate(sketch) AS approx_distinct",
    )


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    percentiles: Sequence[int],
) -> DataFrame:
    """Return value_count and percentiles per group and measure, within 0.05% rank error. Omits all-null measures."""
    probabilities = F.lit([percentile / 100 for percentile in percentiles])
    summaries = [
        F.struct(
            F.lit(measure).alias("measure_name"),
            F.count(measure).alias("value_count"),
            F.percentile_approx(measure, probabilities, QUANTILE_ACCURACY).alias(
                "_values"
            ),
        )
        for measure in measures
    ]
    return (
        df.groupBy(*keys)
        .agg(F.array(*summaries).alias("_summaries"))
        .select(*keys, F.inline("_summaries"))
        .select("*", F.posexplode("_values").alias("_index", "approx_value"))
        .withColumn("percentile", F.lit(list(percentiles))[F.col("_index")])
        .select(*keys, "measure_name", "percentile", "value_count", "approx_value")
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_support: float
) -> DataFrame:
    """Find every value in at least `min_support` of a column's non-null rows, and none below half that fraction.

    Returns column_name, key_value, approx_rows and the exact filled_rows. A frequent-items sketch with m counters
    has an error of at most 3.5/m of its input rows, here `min_support` / 20. Nulls are filtered out first so that
    the bound also holds for sparse columns.
    """
    top_k = ceil(2 / min_support)
    num_counters = ceil(70 / min_support)
    return (
        df.select(*(F.col(column).cast("string") for column in columns))
        .unpivot([], list(columns), "column_name", "value")
        .filter("value IS NOT NULL")
        .groupBy("column_name")
        .agg(
            F.count("*").alias("filled_rows"),
            F.expr(f"approx_top_k(value, {top_k}, {num_counters})").alias("top"),
        )
        .selectExpr(
            "column_name", "inline(top) AS (key_value, approx_rows)", "filled_rows"
        )
        .filter(F.col("approx_rows") >= F.col("filled_rows") * (0.75 * min_support))
    )
