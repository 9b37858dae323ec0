"""The wide view and the monthly market, customer and product views.

Each view is defined once, in SQL, because only SQL-defined views re-resolve their tables on every query. The same
definitions produce the DataFrames used by reports. Totals are exact and rows are unsorted.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.amounts import exact_mean_sql, exact_sum_sql
from orderloom.functions.periods import ORDER_PERIOD
from orderloom.operators.joins import union_by_name
from orderloom.schema import (
    CUSTOMERS,
    ENTITIES,
    ORDER_LINES,
    ORDERS,
    PRODUCTS,
    WAREHOUSE_TABLES,
)
from orderloom.session import run_concurrently
from orderloom.sources.names import quote_identifier, register_catalog_tables
from orderloom.sources.store import TableStore
from orderloom.warehouse.tables import Warehouse

FULL_VIEW = "agg_full_dataset"
MARKET_VIEW = "agg_market_sales"
CUSTOMER_VIEW = "agg_customers"
PRODUCT_VIEW = "agg_products"
MONTHLY_VIEWS = (MARKET_VIEW, CUSTOMER_VIEW, PRODUCT_VIEW)

_PERIOD = ", ".join(ORDER_PERIOD)
_WIDE_COLUMNS = (
    *ORDERS.key_columns,
    *ORDERS.attributes,
    *ORDER_LINES.attributes,
    *PRODUCTS.key_columns,
    *PRODUCTS.attributes,
    *CUSTOMERS.attributes,
)


def _wide_view_sql(columns: Sequence[str]) -> str:
    """Build the SQL template that joins the four warehouse tables and selects `columns`.

    All four tables grow with the business, so there are no broadcast hints; Spark decides based on table size.

    Lines and orders are each joined to their dimension first. This shuffles the lines twice instead of three times
    and leaves them partitioned by order, so they are aggregated before the next shuffle. Both dimension joins are
    followed by a shuffle, so adaptive execution can split skewed product or customer partitions.
    """
    return f"""
        SELECT {", ".join(columns)}
        FROM ({{order_lines}} JOIN {{products}} USING (der_product_id))
        JOIN ({{orders}} JOIN {{customers}} USING (customer_id)) USING (der_order_id)
    """


def _canonical_product_totals_sql(group_keys: str, aggregates: str) -> str:
    """Build the SQL template that aggregates by product id and `group_keys` and adds the canonical product name.

    The name comes from the id's highest surrogate key across all its sold lines. That key is selected after
    aggregation, when even the best-selling id has just one row per period, and the name is joined last.
    """
    return f"""
        WITH totals AS (
            SELECT product_id, {group_keys}, {aggregates}, max(max(der_product_id)) OVER (PARTITION BY product_id) AS newest
            FROM (SELECT *, {_PERIOD} FROM {{sold}})
            GROUP BY product_id, {group_keys}
        )
        SELECT totals.product_id, product_name, totals.* EXCEPT (product_id, newest)
        FROM totals JOIN {{products}} ON der_product_id = newest
    """


_VIEW_DEFINITIONS = {
    FULL_VIEW: _wide_view_sql(_WIDE_COLUMNS),
    MARKET_VIEW: f"""
        SELECT market, region, country, order_year, order_month,
               count(*) AS total_orders,
               {exact_sum_sql("sales")} AS total_sales,
               try_divide({exact_sum_sql("sales")}, sum(amounts)) AS average_sale,
               count(DISTINCT customer_id) AS total_customers
        FROM (
            SELECT der_order_id, customer_id, market, region, country, {_PERIOD},
                   {exact_sum_sql("sale_amt")} AS sales, count(sale_amt) AS amounts
            FROM {{sold}}
            GROUP BY ALL
        )
        GROUP BY ALL
    """,
    CUSTOMER_VIEW: f"""
        SELECT customer_id, customer_name, market, country, {_PERIOD},
               {exact_sum_sql("sale_amt")} AS total_sales
        FROM {{sold}}
        GROUP BY ALL
    """,
    PRODUCT_VIEW: _canonical_product_totals_sql(
        "category, subcategory, order_year, order_month",
        f"""{exact_mean_sql("discount")} AS avg_discount, {exact_sum_sql("profit")} AS total_profit,
            sum(quantity) AS total_quantity, {exact_sum_sql("sale_amt")} AS total_sales""",
    ),
}
# Per-view join order for the sold lines. Joining the grouping dimension last keeps its string columns out of the
# earlier join shuffles and leaves each group's lines co-located for aggregation.
_SOLD_LINES_SQL_BY_VIEW = {
    CUSTOMER_VIEW: """{order_lines} JOIN {products} USING (der_product_id)
        JOIN {orders} USING (der_order_id) JOIN {customers} USING (customer_id)""",
    PRODUCT_VIEW: """{orders} JOIN {customers} USING (customer_id)
        JOIN {order_lines} USING (der_order_id) JOIN {products} USING (der_product_id)""",
}
_PRODUCT_YEARS_SQL = _canonical_product_totals_sql(
    "order_year",
    f"""{exact_sum_sql("profit")} AS total_profit, {exact_sum_sql("sale_amt")} AS total_sales,
        {exact_sum_sql("discount")} AS discounts, count(discount) AS discounted_lines""",
)


def _run_view_sql(view_sql: str, **tables: DataFrame) -> DataFrame:
    # Spark uncaches DataFrames passed to spark.sql(), so wrap each in a no-op filter to preserve the caller's cache.
    spark = next(iter(tables.values())).sparkSession
    return spark.sql(
        view_sql, **{name: df.filter("true") for name, df in tables.items()}
    )


def sold_lines(warehouse: Warehouse, with_line_id: bool = False) -> DataFrame:
    """Build the wide view by joining each line to its order, product and customer. Unmatched lines are dropped."""
    view_sql = _wide_view_sql(("id", *_WIDE_COLUMNS) if with_line_id else _WIDE_COLUMNS)
    return _run_view_sql(view_sql, **vars(warehouse))


def market_months(sold_lines_df: DataFrame) -> DataFrame:
    """Aggregate orders, sales, average sale per line and customers by customer market, order location and month."""
    return _run_view_sql(_VIEW_DEFINITIONS[MARKET_VIEW], sold=sold_lines_df)


def customer_months(sold_lines_df: DataFrame) -> DataFrame:
    """Aggregate sales by customer, order country and month."""
    return _run_view_sql(_VIEW_DEFINITIONS[CUSTOMER_VIEW], sold=sold_lines_df)


def product_months(sold_lines_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Aggregate discount, profit, quantity and sales by product id, category and month, with canonical names."""
    return _run_view_sql(
        _VIEW_DEFINITIONS[PRODUCT_VIEW], sold=sold_lines_df, products=products_df
    )


def product_years(sold_lines_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Compute additive totals by product id and year, with canonical names, skipping the monthly aggregation."""
    return _run_view_sql(_PRODUCT_YEARS_SQL, sold=sold_lines_df, products=products_df)


def _qualified_name(name: str, database: str | None) -> str:
    return f"{quote_identifier(database)}.{name}" if database else name


def create_views(
    spark: SparkSession,
    monthly_views: Sequence[str] = MONTHLY_VIEWS,
    database: str | None = None,
) -> None:
    """Create or replace the wide and monthly views over the registered warehouse tables.

    Creates permanent views in `database` if given, otherwise temporary views over the session's tables.
    """
    tables = {entity.name: entity.table for entity in ENTITIES} | {"sold": FULL_VIEW}
    table_names = {
        placeholder: _qualified_name(table, database)
        for placeholder, table in tables.items()
    }
    view_type = "VIEW" if database else "TEMPORARY VIEW"

    def create_view(view: str) -> None:
        view_sql = _VIEW_DEFINITIONS[view].format(
            **table_names
            | {
                "sold": _SOLD_LINES_SQL_BY_VIEW.get(view, "{sold}").format(
                    **table_names
                )
            }
        )
        spark.sql(
            f"CREATE OR REPLACE {view_type} {_qualified_name(view, database)} AS {view_sql}"
        )

    create_view(FULL_VIEW)
    run_concurrently(spark, *(partial(create_view, view) for view in monthly_views))


def view_totals(
    spark: SparkSession, database: str | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Query each registered view's row count and total sales, overall or `by` period. Sales must match across views."""

    def query_totals(view: str) -> DataFrame:
        source = _qualified_name(view, database)
        if view == FULL_VIEW:
            source = f"(SELECT {_PERIOD}, sale_amt AS total_sales FROM {source})"
        aggregates = (
            f"count(*) AS row_count, {exact_sum_sql('total_sales')} AS total_sales"
        )
        group_by_clause = f"GROUP BY {', '.join(by)}" if by else ""
        return spark.sql(
            f"SELECT '{view}' AS view_name, {', '.join([*by, aggregates])} FROM {source} {group_by_clause}"
        )

    return union_by_name(
        run_concurrently(
            spark,
            *(partial(query_totals, view) for view in (FULL_VIEW, *MONTHLY_VIEWS)),
        )
    )


def register_catalog_views(store: TableStore, database: str) -> None:
    """Register the store's warehouse tables and the four views in a catalog database. They reflect later commits."""
    with store.change() as draft:
        register_catalog_tables(draft, database, WAREHOUSE_TABLES)
    create_views(store.spark, database=database)
