"""Linear regression of profit margin on discount."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A slope flatter than this is treated as having no break-even point.
MIN_MARGIN_DECLINE = 1e-6


def fit_margin_regression(
    lines: DataFrame, group_col: str = "subcategory"
) -> DataFrame:
    """Fit a least-squares regression of margin on discount per group, and compute the break-even discount.

    Margin is profit divided by sale amount. Refunds and lines with a null profit or discount are excluded. A group
    with only one distinct discount gets null coefficients. Spark's regression aggregates merge central moments, so
    they remain numerically stable for any number of rows.
    """
    has_multiple_discounts = F.min("discount") < F.max("discount")
    return (
        lines.filter("sale_amt > 0 AND profit IS NOT NULL AND discount IS NOT NULL")
        .withColumn("margin", F.col("profit") / F.col("sale_amt"))
        .groupBy(group_col)
        .agg(
            F.count("*").alias("line_count"),
            F.when(has_multiple_discounts, F.regr_slope("margin", "discount")).alias(
                "slope"
            ),
            F.when(
                has_multiple_discounts, F.regr_intercept("margin", "discount")
            ).alias("intercept"),
        )
        .withColumn(
            "break_even_discount",
            F.when(
                F.col("slope") < -MIN_MARGIN_DECLINE,
                -F.col("intercept") / F.col("slope"),
            ),
        )
    )
