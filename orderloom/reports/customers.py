"""Customer sales reports. `sales` is the customer view, or any finer-grained DataFrame with its columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.amounts import exact_mean
from orderloom.operators.joins import with_group_aggregates
from orderloom.operators.numbering import number_rows, top_k_per_group
from orderloom.reports.markets import sales_by
from orderloom.sources.scratch import materialize


def rank_countries_by_customer_months(customer_months: DataFrame) -> DataFrame:
    """Rank countries by row count in the customer view. This counts active customer-months, not distinct customers."""
    counts_df = (
        customer_months.filter("country IS NOT NULL")
        .groupBy("country")
        .agg(F.expr("count(*) AS customer_months"))
    )
    ranked_df = number_rows(
        counts_df, "country_rank", [F.desc("customer_months"), "country"]
    )
    return ranked_df.withColumn("country_rank", F.col("country_rank").cast("int"))


def yearly_sales_in_country(sales: DataFrame, country: str) -> DataFrame:
    """Return yearly sales per customer for orders shipped to `country`, regardless of the customer's market."""
    return sales_by(
        sales.filter(F.col("country") == country),
        "order_year",
        "customer_id",
        "customer_name",
    )


def get_top_customers(yearly_sales: DataFrame, k: int) -> DataFrame:
    """Return the top `k` customers by sales per year. Null totals sort last and ties are broken by lowest ID."""
    order_by = [F.desc_nulls_last("total_sales"), "customer_id"]
    return top_k_per_group(
        yearly_sales, ["order_year"], order_by, k, "sales_rank"
    ).select("order_year", "sales_rank", "customer_id", "customer_name", "total_sales")


def find_top_customer_namesakes(yearly_sales: DataFrame, k: int) -> DataFrame:
    """Return all customers whose name is in the year's top `k`, with the mean sales a chart by name would show.

    Null names never match. Each collected ID list holds at most `k` customers.
    """
    yearly_sales = materialize(yearly_sales, "customer-years")
    name_keys = ["order_year", "customer_name"]
    top_names = (
        get_top_customers(yearly_sales, k)
        .groupBy(*name_keys)
        .agg(F.collect_list("customer_id").alias("best_ids"))
    )
    matched_df = yearly_sales.join(top_names, name_keys).selectExpr(
        "order_year",
        "customer_id",
        "customer_name",
        "total_sales",
        "array_contains(best_ids, customer_id) AS is_top",
    )
    return with_group_aggregates(
        matched_df,
        name_keys,
        {"name_mean_sales": exact_mean("total_sales")},
        ["customer_id"],
    )
