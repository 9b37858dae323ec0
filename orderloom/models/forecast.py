"""Monthly sales forecasting with a linear trend and a seasonal intercept for each calendar month."""

from __future__ import annotations

from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.reports.markets import sales_by
from orderloom.sources.scratch import materialize

SEASONS = 12
MIN_HISTORY_MONTHS = 2 * SEASONS

_SCHEMA = "market string, order_year int, order_month int, forecast_sales double, monthly_trend double"


def forecast_sales(sales: DataFrame, horizon: int = 12) -> DataFrame:
    """Return each market's least-squares forecast and monthly_trend for the `horizon` months after the history.

    The history covers every month from the first to the last sale across all markets. The result is empty if that is
    less than two years. Months without sales count as 0.

    With an intercept per calendar month, the slope is sum((t - c) * y) / sum((t - c)^2), where c is the mean time of
    t's calendar month, and the forecast is that month's mean plus slope * (t - c). Only the numerators depend on the
    market and zero-sales months add nothing to them, so all markets are fitted in one aggregation, without a solver.
    """
    series = materialize(
        sales_by(sales, "market", "order_year", "order_month").selectExpr(
            "market",
            f"order_year * {SEASONS} + order_month - 1 AS t",
            "coalesce(total_sales, 0) AS y",
        ),
        "series",
    )
    first_month, last_month = series.agg(F.min("t"), F.max("t")).first()
    history = range(0) if first_month is None else range(first_month, last_month + 1)
    if len(history) < MIN_HISTORY_MONTHS:
        return sales.sparkSession.createDataFrame([], _SCHEMA).limit(0)

    months_by_season = [
        [t for t in history if t % SEASONS == season] for season in range(SEASONS)
    ]
    mean_times = [fmean(months) for months in months_by_season]
    sum_of_squares = sum((t - mean_times[t % SEASONS]) ** 2 for t in history)
    season = F.pmod("t", F.lit(SEASONS))
    centered_time = F.col("t") - F.lit(mean_times)[season]
    mean_exprs = (
        f"sum(IF(pmod(t, {SEASONS}) = {i}, y, 0)) / {len(months)}"
        for i, months in enumerate(months_by_season)
    )
    return (
        series.groupBy("market")
        .agg(
            (F.sum(centered_time * F.col("y")) / sum_of_squares).alias("monthly_trend"),
            F.expr(f"array({', '.join(mean_exprs)})").alias("means"),
        )
        .withColumn(
            "t",
            F.explode(
                F.sequence(F.lit(last_month + 1), F.lit(last_month + horizon), F.lit(1))
            ),
        )
        .select(
            "market",
            F.floor(F.col("t") / SEASONS).cast("int").alias("order_year"),
            (season + 1).alias("order_month"),
            (F.col("means")[season] + F.col("monthly_trend") * centered_time).alias(
                "forecast_sales"
            ),
            "monthly_trend",
        )
    )
