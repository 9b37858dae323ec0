"""Views and reports over the warehouse tables in a data directory.

All queries use sold lines: order lines with a matching order, product and customer. Market comes from the customer;
region and country come from the order. Null grouping keys form their own group, and sums ignore nulls.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators.sketches import approx_quantiles
from orderloom.reports import customers, markets, products, views
from orderloom.reports.refresh import (
    classify_group_changes,
    refresh_stored_view,
    refresh_for_new_files,
)
from orderloom.run import Run
from orderloom.schema import STAGING, WAREHOUSE_TABLES
from orderloom.sources.scratch import scratch_folder
from orderloom.sources.store import TableStore
from orderloom.sources.tables import branch_store, open_tables, output_store
from orderloom.warehouse.merge import merge_staged_rows
from orderloom.warehouse.tables import Warehouse

PRODUCT_NAMES = "product_names"
REACH_SUMMARIES = "customer_reach_summaries"


def _read_sold_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.sold_lines(Warehouse.open(spark, data_dir))


def _read_line_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return markets.to_line_sales(_read_sold_lines(spark, data_dir))


def _read_product_years(spark: SparkSession, data_dir: str) -> DataFrame:
    warehouse = Warehouse.open(spark, data_dir)
    return views.product_years(views.sold_lines(warehouse), warehouse.products)


def _read_yearly_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.profit_by_year(
        products.monthly_profit(_read_sold_lines(spark, data_dir))
    )


def full_dataset_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wide view: every order line joined to its order, product and customer."""
    return _read_sold_lines(spark, data_dir)


def market_month_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market view: orders, sales, average sale and customers per market, region, country and month."""
    return views.market_months(_read_sold_lines(spark, data_dir))


def customer_month_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer view: sales per customer, country and month."""
    return views.customer_months(_read_sold_lines(spark, data_dir))


def product_month_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product view: monthly discount, profit, quantity and sales per product, with canonical names."""
    warehouse = Warehouse.open(spark, data_dir)
    return views.product_months(views.sold_lines(warehouse), warehouse.products)


def register_warehouse_in_catalog(
    spark: SparkSession, data_dir: str, database: str
) -> DataFrame:
    """Register an output directory's warehouse tables and the four views in a catalog database.

    No data is copied, and later jobs that modify the warehouse update the catalog entries. Returns the row count
    and total sales of each view.
    """
    views.register_catalog_views(TableStore(spark, data_dir), database)
    return views.view_totals(spark, database)


def publish_to_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish a copy of the warehouse to the catalog, merge staging into it, and compare totals before and after.

    Returns each view's yearly row count and sales, as read from a separate session. If `database` is omitted, a
    trial database name is generated.
    """
    tables, database = (
        open_tables(spark, data_dir),
        database or f"orderloom_trial_{uuid.uuid4().hex[:12]}",
    )
    store = branch_store(tables, output_dir, *WAREHOUSE_TABLES)
    reader_session = spark.newSession()

    def snapshot_totals(suffix: str) -> DataFrame:
        folder = scratch_folder(spark, "figures")
        views.view_totals(reader_session, database, by=["order_year"]).write.parquet(
            folder
        )
        return spark.read.parquet(folder).toDF(
            "view_name", "order_year", f"rows_{suffix}", f"sales_{suffix}"
        )

    views.register_catalog_views(store, database)
    before_df = snapshot_totals("before")
    with store.change() as draft:
        merge_staged_rows(tables.read(STAGING), draft, Run())
    comparison_df = before_df.join(
        snapshot_totals("after"), ["view_name", "order_year"], "full"
    )
    count_cols = ["rows_before", "rows_after"]
    return comparison_df.fillna(0, count_cols).select(
        "view_name", "order_year", *count_cols, "sales_before", "sales_after"
    )


def copy_to_catalog(
    spark: SparkSession, data_dir: str, database: str, buckets: int = 64
) -> DataFrame:
    """Copy the current warehouse into a new catalog database, bucketed by join key, and create the four views.

    Aim for about 1 GB of order lines per bucket. Returns the row count and total sales of each view.
    """
    spark.sql("CREATE DATABASE IDENTIFIER(:name)", {"name": database})
    Warehouse.open(spark, data_dir).save_bucketed(database, buckets)
    views.create_views(spark, database=database)
    return views.view_totals(spark, database)


def refresh_market_months(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the materialized market view and return the groups that contain lines from new files."""
    return refresh_for_new_files(
        open_tables(spark, data_dir), output_store(spark, output_dir)
    )


def refresh_after_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run: Run | None = None,
) -> DataFrame:
    """Merge staging into a copy of the warehouse and refresh its materialized market view in one atomic commit.

    Returns every group labeled 'added', 'emptied' or 'remains', with its post-merge measures.
    """
    tables = open_tables(spark, data_dir)
    with branch_store(tables, output_dir, *WAREHOUSE_TABLES).change() as draft:
        before_df = refresh_stored_view(draft, draft)
        merge_staged_rows(tables.read(STAGING), draft, run or Run())
        return classify_group_changes(before_df, refresh_stored_view(draft, draft))


def canonical_product_names(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create a lookup table with one canonical name per product id, failing if the table already exists."""
    with output_store(spark, output_dir).change() as draft:
        return draft.create(
            PRODUCT_NAMES, products.canonical_names(_read_sold_lines(spark, data_dir))
        )


def product_line_lookup(
    spark: SparkSession, data_dir: str, der_product_id: int = 55, rows: int = 20
) -> DataFrame:
    """Return one product's first order lines, sorted by order key, to spot-check the wide view."""
    lines_df = _read_sold_lines(spark, data_dir).filter(
        F.col("der_product_id") == der_product_id
    )
    return lines_df.orderBy("der_order_id").limit(rows)


def discount_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum discount."""
    return _read_sold_lines(spark, data_dir).selectExpr(
        "min(discount) AS min_discount", "max(discount) AS max_discount"
    )


def products_with_varying_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products sold at more than one discount, which shows that discount is a line-level attribute."""
    return products.find_varying_discounts(_read_sold_lines(spark, data_dir))


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of sales, profit, discount and shipping cost per product category."""
    measures = ["sale_amt", "profit", "discount", "ship_cost"]
    return approx_quantiles(
        _read_sold_lines(spark, data_dir), ["category"], measures, [1, 25, 50, 75, 99]
    )


def yearly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales per year."""
    return markets.sales_by(_read_line_sales(spark, data_dir), "order_year")


def yearly_sales_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main report: total sales per year and market."""
    return markets.sales_by(_read_line_sales(spark, data_dir), "order_year", "market")


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales per month in calendar order, to compare the same month across years."""
    return markets.monthly(_read_line_sales(spark, data_dir))


def market_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's year-over-year growth and share of annual sales."""
    return markets.year_over_year_growth(_read_line_sales(spark, data_dir))


def sales_geography_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up yearly sales, orders and exact customer counts at every level from country to global."""
    return markets.geography_totals(_read_sold_lines(spark, data_dir))


def approx_customer_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store customer sketches per market and month, and use them to estimate distinct customers for longer periods."""
    with output_store(spark, output_dir).change() as draft:
        sketches_df = draft.replace(
            REACH_SUMMARIES,
            markets.build_customer_sketches(_read_sold_lines(spark, data_dir)),
        )
    return markets.estimate_customer_reach(sketches_df)


def customer_months_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by their number of active customer-months."""
    return customers.rank_countries_by_customer_months(
        views.customer_months(_read_sold_lines(spark, data_dir))
    )


def product_yearly_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profit per product id and year."""
    return _read_product_years(spark, data_dir).select(
        *products.PRODUCT_YEAR, "total_profit"
    )


def yearly_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per year with net profit and its breakdown into gains and losses."""
    return _read_yearly_profit(spark, data_dir)


def yearly_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's total loss from loss-making product-months."""
    return products.losses(_read_yearly_profit(spark, data_dir))


def profit_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare yearly profit with and without the loss-making product-months."""
    return products.build_profit_scenarios(_read_yearly_profit(spark, data_dir))


def loss_making_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with a net loss, along with their loss frequency and discount."""
    return products.find_loss_making_products(_read_product_years(spark, data_dir))
