"""Sales reports by period, market and geography.

`sales` is the market view, or any finer-grained DataFrame with its columns, such as the output of `to_line_sales`.
Window functions here run over aggregates with one row per market and period, never over order lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.amounts import exact_sum
from orderloom.functions.periods import filter_by_years, month_name, with_order_period
from orderloom.operators.sketches import distinct_sketch

GEO_COLUMNS = ("market", "region", "country")
GEO_LEVELS = ["world", *GEO_COLUMNS]


def to_line_sales(sold_lines: DataFrame) -> DataFrame:
    """Map sold lines to the monthly views' column names, so a single report can run without building a view."""
    return with_order_period(sold_lines).withColumnRenamed("sale_amt", "total_sales")


def sales_by(sales: DataFrame, *keys: str) -> DataFrame:
    """Sum total_sales grouped by `keys`."""
    return sales.groupBy(*keys).agg(exact_sum("total_sales").alias("total_sales"))


def _monthly_sales_by(sales: DataFrame, *keys: str) -> DataFrame:
    """Return `sales_by` sorted by `keys`, with month_name inserted after order_month."""
    columns = [*keys, "total_sales"]
    columns.insert(
        keys.index("order_month") + 1, month_name("order_month").alias("month_name")
    )
    return sales_by(sales, *keys).select(*columns).orderBy(*map(F.asc_nulls_last, keys))


def monthly(sales: DataFrame) -> DataFrame:
    """Return sales per month, in calendar order."""
    return _monthly_sales_by(sales, "order_year", "order_month")


def monthly_sales_by_market(sales: DataFrame, year: int) -> DataFrame:
    """Return monthly sales per market for `year`, in calendar order."""
    return _monthly_sales_by(filter_by_years(sales, [year]), "order_month", "market")


def compare_years(sales: DataFrame, market: str, years: Sequence[int]) -> DataFrame:
    """Return one market's monthly sales for the given years, in calendar order."""
    return monthly(filter_by_years(sales, years).filter(F.col("market") == market))


def yearly_sales_by_region(sales: DataFrame, market: str) -> DataFrame:
    """Return one market's sales per year and region. Regions with the same name are combined across countries."""
    return sales_by(sales.filter(F.col("market") == market), "order_year", "region")


def year_over_year_growth(sales: DataFrame) -> DataFrame:
    """Return each market's yearly sales, growth over the previous calendar year and share of the year's total."""
    previous_year_window = (
        Window.partitionBy("market").orderBy("order_year").rangeBetween(-1, -1)
    )
    total_sales = F.col("total_sales")
    return (
        sales_by(sales, "market", "order_year")
        .withColumn("previous_sales", F.max(total_sales).over(previous_year_window))
        .withColumn("growth_factor", F.try_divide(total_sales, F.col("previous_sales")))
        .withColumn(
            "year_share",
            F.try_divide(
                total_sales, exact_sum("total_sales", "PARTITION BY order_year")
            ),
        )
    )


def second_half_ranking(sales: DataFrame, year: int) -> DataFrame:
    """Rank markets by sales for each month from July to December and for the half-year. Ties share a rank."""
    monthly_sales = sales_by(
        filter_by_years(sales, [year], from_month=7),
        "order_year",
        "order_month",
        "market",
    )
    month_window = Window.partitionBy("order_month").orderBy(
        F.desc_nulls_last("total_sales")
    )
    # Each market has one row per month. Rank only its first row, then propagate that rank to the others.
    market_window = Window.partitionBy("market")
    half_year_window = Window.partitionBy("is_first").orderBy(
        F.desc_nulls_last("half_year_sales")
    )
    return (
        monthly_sales.withColumn("month_rank", F.rank().over(month_window))
        .withColumn("half_year_sales", exact_sum("total_sales", "PARTITION BY market"))
        .withColumn(
            "is_first", F.col("order_month") == F.min("order_month").over(market_window)
        )
        .withColumn(
            "half_year_rank", F.when(F.col("is_first"), F.rank().over(half_year_window))
        )
        .withColumn("half_year_rank", F.max("half_year_rank").over(market_window))
        .drop("order_year", "is_first")
    )


def geography_totals(sold_lines: DataFrame) -> DataFrame:
    """Roll up yearly sales, order counts and exact distinct customers to country, region, market and world level.

    An order belongs to one location and year, so order counts are additive. Distinct customer counts are not, so
    they are computed at each level from one row per customer and location, far fewer rows than the order lines.
    """
    # Wrap the key in a struct: the bare key would reuse the join's partitioning and keep a huge order in one task.
    order_count = F.count_distinct(F.struct("der_order_id"))
    customer_totals = (
        with_order_period(sold_lines)
        .groupBy("order_year", *GEO_COLUMNS, "customer_id")
        .agg(exact_sum("sale_amt").alias("total_sales"), order_count.alias("orders"))
    )
    grouping_sets = [
        ["order_year", *GEO_COLUMNS[:depth]] for depth in range(len(GEO_LEVELS))
    ]
    depth = len(GEO_COLUMNS) - F.bit_count(F.grouping_id())
    return (
        customer_totals.groupingSets(grouping_sets, "order_year", *GEO_COLUMNS)
        .agg(
            F.lit(GEO_LEVELS)[depth].alias("geo_level"),
            exact_sum("total_sales").alias("total_sales"),
            F.sum("orders").alias("total_orders"),
            F.count_distinct("customer_id").alias("total_customers"),
        )
        .selectExpr("geo_level", "* EXCEPT (geo_level)")
    )


def build_customer_sketches(sold_lines: DataFrame) -> DataFrame:
    """Return the line count and a HyperLogLog sketch of customers (at most 16 KB) per market and month."""
    return (
        with_order_period(sold_lines)
        .groupBy("market", "order_year", "order_month")
        .agg(
            F.count("*").alias("line_count"),
            distinct_sketch(["customer_id"]).alias("customers"),
        )
    )


def estimate_customer_reach(sketches_df: DataFrame) -> DataFrame:
    """Merge the monthly sketches to estimate distinct customers per market by 'month', 'year' and 'all' time."""
    keys = ["market", "order_year", "order_month"]
    return (
        sketches_df.groupingSets([keys, keys[:2], keys[:1]], *keys)
        .agg(
            F.lit(["month", "year", "all"])[F.bit_count(F.grouping_id())].alias(
                "period_kind"
            ),
            F.sum("line_count").alias("line_count"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "approx_customers"
            ),
        )
        .selectExpr("period_kind", "* EXCEPT (period_kind)")
    )
