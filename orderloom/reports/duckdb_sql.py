"""The views and reports stated a second time, in DuckDB SQL. The tests compare each query with its statement."""

from orderloom.warehouse.duckdb_sql import LATEST_ROWS_CTES, LINE_KEY

SOLD_LINES_CTE = """
sold AS (
    SELECT l.* EXCLUDE (record_id, insert_date),
           o.* EXCLUDE (der_order_id, file_id, record_id, insert_date),
           p.* EXCLUDE (der_product_id, file_id, record_id, insert_date),
           c.* EXCLUDE (customer_id, file_id, record_id, insert_date),
           year(order_date)::INTEGER AS order_year, month(order_date)::INTEGER AS order_month,
           strftime(order_date, '%b') AS month_name, sale_amt::DECIMAL(38,6) AS sales,
           profit::DECIMAL(38,6) AS earned, discount::DECIMAL(38,6) AS off,
           arg_max(product_name, p.der_product_id) OVER (PARTITION BY product_id) AS chosen_name
    FROM dw_order_lines l JOIN dw_orders o USING (der_order_id)
    JOIN dw_products p USING (der_product_id) JOIN dw_customers c USING (customer_id)
)"""

_TOTAL_SALES_EXPR = "sum(sales)::DOUBLE AS total_sales"
_WIDE_COLUMNS = """der_order_id, order_id, customer_id, order_date, priority, city, state, country, region,
       quantity, sale_amt, discount, profit, ship_date, ship_mode, ship_cost,
       der_product_id, product_id, product_name, category, subcategory, customer_name, segment, market"""
_MARKET_MONTH_COLUMNS = f"""market, region, country, order_year, order_month, count(DISTINCT der_order_id) AS total_orders,
       {_TOTAL_SALES_EXPR}, sum(sales)::DOUBLE / count(sales) AS average_sale, count(DISTINCT customer_id) AS total_customers"""
_PRODUCT_MONTHS_CTE = """
product_months AS (
    SELECT order_year, sum(earned) AS earned, sum(sales) AS sales
    FROM sold GROUP BY product_id, category, subcategory, order_year, order_month
)"""
_RANKED_CUSTOMERS_CTE = """
ranked_customers AS (
    SELECT order_year, customer_id, customer_name, sum(sales) AS sales,
           row_number() OVER (PARTITION BY order_year ORDER BY sum(sales) DESC NULLS LAST, customer_id) AS place
    FROM sold WHERE country = 'United States' GROUP BY order_year, customer_id, customer_name
)"""
_RANKED_PRODUCTS_CTE = """
ranked_products AS (
    SELECT order_year, product_id, chosen_name, sum(earned) AS earned,
           row_number() OVER (PARTITION BY order_year ORDER BY sum(earned) DESC NULLS LAST, product_id) AS from_top,
           row_number() OVER (PARTITION BY order_year ORDER BY sum(earned) NULLS LAST, product_id) AS from_bottom
    FROM sold GROUP BY order_year, product_id, chosen_name
)"""


def _five_ranked_products_sql(place: str) -> str:
    return f"""
        WITH {SOLD_LINES_CTE}, {_RANKED_PRODUCTS_CTE}
        SELECT order_year, {place}::INTEGER AS profit_rank, product_id, chosen_name AS product_name,
               earned::DOUBLE AS total_profit,
               (sum(earned) OVER (PARTITION BY order_year, chosen_name))::DOUBLE AS name_profit
        FROM ranked_products WHERE {place} <= 5
    """


def _summaries(label: str, total: str, amounts: dict[str, str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{name}' AS {label}, count(*) AS row_count, sum(amount)::DOUBLE AS {total} FROM ({rows}) t (amount)"
        for name, rows in amounts.items()
    )


FULL_DATASET_VIEW = f"WITH {SOLD_LINES_CTE} SELECT {_WIDE_COLUMNS} FROM sold"

MARKET_MONTH_VIEW = (
    f"WITH {SOLD_LINES_CTE} SELECT {_MARKET_MONTH_COLUMNS} FROM sold GROUP BY ALL"
)

CUSTOMER_MONTH_VIEW = f"""
WITH {SOLD_LINES_CTE}
SELECT customer_id, customer_name, market, country, order_year, order_month, {_TOTAL_SALES_EXPR} FROM sold GROUP BY ALL
"""

PRODUCT_MONTH_VIEW = f"""
WITH {SOLD_LINES_CTE}
SELECT product_id, chosen_name AS product_name, category, subcategory, order_year, order_month,
       sum(off)::DOUBLE / count(off) AS avg_discount, sum(earned)::DOUBLE AS total_profit,
       sum(quantity)::BIGINT AS total_quantity, {_TOTAL_SALES_EXPR}
FROM sold GROUP BY ALL
"""

PUBLISH_VIEWS = f"WITH {SOLD_LINES_CTE}, {_PRODUCT_MONTHS_CTE} " + _summaries(
    "view_name",
    "total_sales",
    {
        "agg_full_dataset": "SELECT sales FROM sold",
        "agg_market_sales": "SELECT sum(sales) FROM sold GROUP BY market, region, country, order_year, order_month",
        "agg_customers": "SELECT sum(sales) FROM sold GROUP BY customer_id, country, order_year, order_month",
        "agg_products": "SELECT sales FROM product_months",
    },
)

PUBLISH_REPORT_TABLES = (
    f"WITH {SOLD_LINES_CTE}, {_PRODUCT_MONTHS_CTE}, {_RANKED_CUSTOMERS_CTE}, {_RANKED_PRODUCTS_CTE} "
    + _summaries(
        "report_name",
        "grand_total",
        {
            "yearly": "SELECT sum(sales) FROM sold GROUP BY order_year",
            "by_market": "SELECT sum(sales) FROM sold GROUP BY order_year, market",
            "monthly": "SELECT sum(sales) FROM sold GROUP BY order_year, order_month",
            "markets_2014": "SELECT sum(sales) FROM sold WHERE order_year = 2014 GROUP BY order_month, market",
            "us_months": """SELECT sum(sales) FROM sold WHERE market = 'US' AND order_year IN (2013, 2014)
                        GROUP BY order_year, order_month""",
            "us_regions": "SELECT sum(sales) FROM sold WHERE market = 'US' GROUP BY order_year, region",
            "top_customers": "SELECT sales FROM ranked_customers WHERE place <= 5",
            "top_products": "SELECT earned FROM ranked_products WHERE from_top <= 5",
            "bottom_products": "SELECT earned FROM ranked_products WHERE from_bottom <= 5",
            "profit": "SELECT sum(earned) FROM sold GROUP BY order_year",
            "losses": "SELECT sum(earned) FROM product_months WHERE earned < 0 GROUP BY order_year",
            "gains": "SELECT sum(earned) FROM product_months WHERE earned > 0 GROUP BY order_year",
        },
    )
)

REFRESH_MARKET_MONTHS = f"""
WITH {SOLD_LINES_CTE}
SELECT {_MARKET_MONTH_COLUMNS}, count(*) FILTER (file_id = (SELECT max(file_id) FROM dw_order_lines)) AS new_lines
FROM sold GROUP BY ALL HAVING new_lines > 0
"""

CANONICAL_PRODUCT_NAMES = f"""
WITH {SOLD_LINES_CTE} SELECT product_id, chosen_name AS product_name, max(der_product_id) AS der_product_id FROM sold GROUP BY ALL
"""

PRODUCT_LINE_LOOKUP = f"WITH {SOLD_LINES_CTE} SELECT {_WIDE_COLUMNS} FROM sold WHERE der_product_id = 55 ORDER BY der_order_id LIMIT 20"

DISCOUNT_RANGE = f"WITH {SOLD_LINES_CTE} SELECT min(discount) AS min_discount, max(discount) AS max_discount FROM sold"

PRODUCTS_WITH_VARYING_DISCOUNT = f"""
WITH {SOLD_LINES_CTE}
SELECT der_product_id, count(DISTINCT discount) AS distinct_discounts
FROM sold GROUP BY ALL HAVING distinct_discounts > 1
"""

YEARLY_SALES = f"WITH {SOLD_LINES_CTE} SELECT order_year, {_TOTAL_SALES_EXPR} FROM sold GROUP BY ALL"

YEARLY_SALES_BY_MARKET = f"WITH {SOLD_LINES_CTE} SELECT order_year, market, {_TOTAL_SALES_EXPR} FROM sold GROUP BY ALL"

MONTHLY_SALES = f"WITH {SOLD_LINES_CTE} SELECT order_year, order_month, month_name, {_TOTAL_SALES_EXPR} FROM sold GROUP BY ALL"

MONTHLY_SALES_BY_MARKET = f"""
WITH {SOLD_LINES_CTE} SELECT order_month, month_name, market, {_TOTAL_SALES_EXPR} FROM sold WHERE order_year = 2014 GROUP BY ALL
"""

COMPARE_MARKET_YEARS = f"""
WITH {SOLD_LINES_CTE}
SELECT order_year, order_month, month_name, {_TOTAL_SALES_EXPR}
FROM sold WHERE market = 'US' AND order_year IN (2013, 2014) GROUP BY ALL
"""

YEARLY_SALES_BY_REGION = f"WITH {SOLD_LINES_CTE} SELECT order_year, region, {_TOTAL_SALES_EXPR} FROM sold WHERE market = 'US' GROUP BY ALL"

MARKET_GROWTH = f"""
WITH {SOLD_LINES_CTE}, years AS (SELECT market, order_year, sum(sales) AS sales FROM sold GROUP BY ALL)
SELECT y.market, y.order_year, y.sales::DOUBLE AS total_sales, b.sales::DOUBLE AS previous_sales,
       total_sales / nullif(previous_sales, 0) AS growth_factor,
       total_sales / nullif((sum(y.sales) OVER (PARTITION BY y.order_year))::DOUBLE, 0) AS year_share
FROM years y LEFT JOIN years b ON b.market IS NOT DISTINCT FROM y.market AND b.order_year = y.order_year - 1
"""

SECOND_HALF_MARKET_RANKING = f"""
WITH {SOLD_LINES_CTE}, half AS (FROM sold WHERE order_year = 2014 AND order_month >= 7),
months AS (
    SELECT order_month, market, {_TOTAL_SALES_EXPR},
           (rank() OVER (PARTITION BY order_month ORDER BY sum(sales) DESC NULLS LAST))::INTEGER AS month_rank
    FROM half GROUP BY order_month, market
),
overall AS (
    SELECT market, sum(sales)::DOUBLE AS half_year_sales,
           (rank() OVER (ORDER BY sum(sales) DESC NULLS LAST))::INTEGER AS half_year_rank
    FROM half GROUP BY market
)
SELECT months.*, half_year_sales, half_year_rank
FROM months JOIN overall ON months.market IS NOT DISTINCT FROM overall.market
"""

SALES_GEOGRAPHY_TOTALS = f"""
WITH {SOLD_LINES_CTE}
SELECT CASE GROUPING(market, region, country) WHEN 0 THEN 'country' WHEN 1 THEN 'region' WHEN 3 THEN 'market'
            ELSE 'world' END AS geo_level,
       order_year, market, region, country, {_TOTAL_SALES_EXPR},
       count(DISTINCT der_order_id) AS total_orders, count(DISTINCT customer_id) AS total_customers
FROM sold GROUP BY order_year, ROLLUP (market, region, country)
"""

CUSTOMER_MONTHS_BY_COUNTRY = f"""
WITH {SOLD_LINES_CTE}
SELECT country, count(*) AS customer_months,
       (row_number() OVER (ORDER BY count(*) DESC, country))::INTEGER AS country_rank
FROM (SELECT DISTINCT country, customer_id, order_year, order_month FROM sold WHERE country IS NOT NULL)
GROUP BY country
"""

CUSTOMER_YEARLY_SALES = f"""
WITH {SOLD_LINES_CTE}, {_RANKED_CUSTOMERS_CTE}
SELECT order_year, customer_id, customer_name, sales::DOUBLE AS total_sales FROM ranked_customers
"""

TOP_CUSTOMERS = f"""
WITH {SOLD_LINES_CTE}, {_RANKED_CUSTOMERS_CTE}
SELECT order_year, place::INTEGER AS sales_rank, customer_id, customer_name, sales::DOUBLE AS total_sales
FROM ranked_customers WHERE place <= 5
"""

TOP_CUSTOMER_NAMESAKES = f"""
WITH {SOLD_LINES_CTE}, {_RANKED_CUSTOMERS_CTE}
SELECT order_year, customer_id, customer_name, sales::DOUBLE AS total_sales, place <= 5 AS is_top,
       (sum(sales) OVER namesakes)::DOUBLE / count(sales) OVER namesakes AS name_mean_sales
FROM ranked_customers WHERE customer_name IS NOT NULL
WINDOW namesakes AS (PARTITION BY order_year, customer_name)
QUALIFY min(place) OVER namesakes <= 5
"""

PRODUCT_YEARLY_PROFIT = f"""
WITH {SOLD_LINES_CTE}, {_RANKED_PRODUCTS_CTE}
SELECT order_year, product_id, chosen_name AS product_name, earned::DOUBLE AS total_profit FROM ranked_products
"""

TOP_PRODUCTS = _five_ranked_products_sql("from_top")

BOTTOM_PRODUCTS = _five_ranked_products_sql("from_bottom")

YEARLY_PROFIT = f"""
WITH {SOLD_LINES_CTE}, {_PRODUCT_MONTHS_CTE}
SELECT order_year, sum(earned)::DOUBLE AS total_profit, nullif(sum(greatest(earned, 0)), 0)::DOUBLE AS total_gain,
       nullif(sum(least(earned, 0)), 0)::DOUBLE AS total_loss, count(*) FILTER (earned < 0) AS loss_months
FROM product_months GROUP BY ALL
"""

YEARLY_LOSSES = f"""
WITH {SOLD_LINES_CTE}, {_PRODUCT_MONTHS_CTE}
SELECT order_year, sum(earned)::DOUBLE AS total_loss, count(*) AS loss_months
FROM product_months WHERE earned < 0 GROUP BY ALL
"""

PROFIT_SCENARIOS = f"""
WITH {SOLD_LINES_CTE}, {_PRODUCT_MONTHS_CTE}
SELECT order_year, false AS positive_profit_only, sum(earned)::DOUBLE AS total_profit FROM sold GROUP BY order_year
UNION ALL SELECT order_year, true, sum(earned)::DOUBLE FROM product_months WHERE earned > 0 GROUP BY order_year
"""

LOSS_MAKING_PRODUCTS = f"""
WITH {SOLD_LINES_CTE}
SELECT product_id, chosen_name AS product_name, sum(earned)::DOUBLE AS total_profit, {_TOTAL_SALES_EXPR},
       count(DISTINCT order_year) AS years_sold, count(DISTINCT order_year) FILTER (that_year < 0) AS loss_years,
       sum(off)::DOUBLE / count(off) AS avg_discount
FROM (SELECT *, sum(earned) OVER (PARTITION BY product_id, order_year) AS that_year FROM sold)
GROUP BY ALL HAVING sum(earned) < 0
"""


def _merged_table_sql(key: str, columns: str, latest: str, stored: str) -> str:
    selected = f"SELECT {key}, {columns} FROM"
    return f"({selected} {latest} UNION ALL {selected} {stored} ANTI JOIN {latest} USING ({key}))"


_ORDER_KEY = "order_id, customer_id, order_date"
_PRODUCT_KEY = "product_id, product_name"
_LINES_WITH_NATURAL_KEYS = "(FROM dw_order_lines JOIN dw_orders USING (der_order_id) JOIN dw_products USING (der_product_id))"

# The sold lines before and after staging is merged into the warehouse.
_BEFORE_AFTER_MERGE_CTES = f"""{SOLD_LINES_CTE}, {LATEST_ROWS_CTES},
moments AS (
    SELECT *, false AS after FROM sold
    UNION ALL BY NAME
    SELECT *, year(order_date)::INTEGER AS order_year, month(order_date)::INTEGER AS order_month,
           sale_amt::DECIMAL(38,6) AS sales, true AS after
    FROM {_merged_table_sql(LINE_KEY, "sale_amt", "latest_lines", _LINES_WITH_NATURAL_KEYS)}
    JOIN {_merged_table_sql(_ORDER_KEY, "region, country", "latest_orders", "dw_orders")} USING ({_ORDER_KEY})
    JOIN {_merged_table_sql(_PRODUCT_KEY, "category, subcategory", "latest_products", "dw_products")} USING ({_PRODUCT_KEY})
    JOIN {_merged_table_sql("customer_id", "market", "latest_customers", "dw_customers")} USING (customer_id)
)"""

REFRESH_AFTER_MERGE = f"""
WITH {_BEFORE_AFTER_MERGE_CTES}
SELECT market, region, country, order_year, order_month,
       CASE WHEN bool_and(after) THEN 'added' WHEN bool_or(after) THEN 'remains' ELSE 'emptied' END AS status,
       nullif(count(DISTINCT ({_ORDER_KEY})) FILTER (after), 0) AS total_orders,
       (sum(sales) FILTER (after))::DOUBLE AS total_sales, total_sales / count(sales) FILTER (after) AS average_sale,
       nullif(count(DISTINCT customer_id) FILTER (after), 0) AS total_customers
FROM moments GROUP BY market, region, country, order_year, order_month
"""

_VIEW_ROWS = " UNION ALL ".join(
    f"SELECT '{view}', order_year, after, sum(sales) FROM moments GROUP BY {keys}, order_year, order_month, after"
    for view, keys in {
        "agg_market_sales": "market, region, country",
        "agg_customers": "customer_id, country",
        "agg_products": "product_id, category, subcategory",
    }.items()
)

PUBLISH_TO_CATALOG = f"""
WITH {_BEFORE_AFTER_MERGE_CTES}
SELECT view_name, order_year, count(*) FILTER (NOT after) AS rows_before, count(*) FILTER (after) AS rows_after,
       (sum(sales) FILTER (NOT after))::DOUBLE AS sales_before, (sum(sales) FILTER (after))::DOUBLE AS sales_after
FROM (SELECT 'agg_full_dataset' AS view_name, order_year, after, sales FROM moments UNION ALL {_VIEW_ROWS})
GROUP BY ALL
"""
