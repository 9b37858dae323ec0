"""Product profitability reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.amounts import exact_sum
from orderloom.functions.periods import with_order_period
from orderloom.operators.latest import latest_per_key
from orderloom.operators.numbering import top_k_per_group

PRODUCT_YEAR = ("order_year", "product_id", "product_name")


def canonical_names(sold_lines: DataFrame) -> DataFrame:
    """Return one name per product ID: of the names it was sold under, the one with the highest surrogate key."""
    product_names = sold_lines.selectExpr(
        "product_id", "product_name", "der_product_id", "der_product_id AS version"
    )
    return latest_per_key(product_names, ["product_id"], "version")


def find_varying_discounts(sold_lines: DataFrame) -> DataFrame:
    """Return the products, by surrogate key, that were sold at more than one distinct discount."""
    discount_counts = sold_lines.groupBy("der_product_id").agg(
        F.count_distinct("discount").alias("distinct_discounts")
    )
    return discount_counts.filter("distinct_discounts > 1")


def monthly_profit(sold_lines: DataFrame) -> DataFrame:
    """Aggregate only profit at the grain of the product view, for reports that do not need product names."""
    grouped = with_order_period(sold_lines).groupBy(
        "product_id", "category", "subcategory", "order_year", "order_month"
    )
    return grouped.agg(exact_sum("profit").alias("total_profit"))


def yearly_profit(product_months: DataFrame) -> DataFrame:
    """Sum profit per year and product ID, across categories."""
    return product_months.groupBy(*PRODUCT_YEAR).agg(
        exact_sum("total_profit").alias("total_profit")
    )


def rank_by_profit(product_years: DataFrame, k: int, descending: bool) -> DataFrame:
    """Return the top or bottom `k` products by profit per year. Null totals sort last; ties are broken by lowest ID.

    name_profit sums the profit of the returned products that share a name, as a chart grouped by name would.
    """
    direction = F.desc_nulls_last if descending else F.asc_nulls_last
    ranked_df = top_k_per_group(
        product_years,
        ["order_year"],
        [direction("total_profit"), "product_id"],
        k,
        "profit_rank",
    )
    name_profit = exact_sum("total_profit", "PARTITION BY order_year, product_name")
    return ranked_df.select(
        "order_year",
        "profit_rank",
        "product_id",
        "product_name",
        "total_profit",
        name_profit.alias("name_profit"),
    )


def profit_by_year(product_months: DataFrame) -> DataFrame:
    """Return yearly total_profit, split into total_gain and total_loss, and the number of loss_months.

    Gains and losses are classified by the sign of a product's monthly total, not of individual order lines.
    """
    return product_months.groupBy("order_year").agg(
        exact_sum("total_profit").alias("total_profit"),
        exact_sum("IF(total_profit > 0, total_profit, NULL)").alias("total_gain"),
        exact_sum("IF(total_profit < 0, total_profit, NULL)").alias("total_loss"),
        F.expr("count_if(total_profit < 0) AS loss_months"),
    )


def losses(profit_df: DataFrame) -> DataFrame:
    """Filter the output of `profit_by_year` to years with losses."""
    return profit_df.filter("loss_months > 0").select(
        "order_year", "total_loss", "loss_months"
    )


def gains(profit_df: DataFrame) -> DataFrame:
    """Filter the output of `profit_by_year` to years with gains."""
    return profit_df.filter("total_gain IS NOT NULL").select("order_year", "total_gain")


def build_profit_scenarios(profit_df: DataFrame) -> DataFrame:
    """Unpivot the output of `profit_by_year` into actual profit and profit excluding loss-making product-months."""
    return profit_df.selectExpr(
        "order_year",
        "stack(2, false, total_profit, true, total_gain) AS (positive_profit_only, total_profit)",
    ).filter("NOT positive_profit_only OR total_profit IS NOT NULL")


def find_loss_making_products(product_years: DataFrame) -> DataFrame:
    """Return products whose yearly totals sum to a net loss, with their number of loss years and mean discount."""
    return (
        product_years.groupBy("product_id", "product_name")
        .agg(
            exact_sum("total_profit").alias("total_profit"),
            exact_sum("total_sales").alias("total_sales"),
            F.expr("count(*) AS years_sold"),
            F.expr("count_if(total_profit < 0) AS loss_years"),
            F.try_divide(exact_sum("discounts"), F.sum("discounted_lines")).alias(
                "avg_discount"
            ),
        )
        .filter("total_profit < 0")
    )
