"""The warehouse queries stated a second time, in DuckDB SQL. The tests compare each query with its statement.

A statement leaves out the columns that a job is free to choose: the load time, and surrogate keys in no order.
"""

LINE_KEY = "order_id, customer_id, order_date, product_id, product_name"
ORDER_BY_LATEST_ROW = "row_id DESC NULLS FIRST, id DESC"
LINE_VALUES = """quantity, sales AS sale_amt, discount::DOUBLE AS discount, profit, ship_date, ship_mode, ship_cost,
       file_id, id AS record_id"""


def filled(columns: str) -> str:
    """The condition that none of the comma-separated columns is null."""
    return " AND ".join(f"{column} IS NOT NULL" for column in columns.split(","))


LATEST_ROWS_CTES = f"""
usable AS (FROM stg_orders WHERE {filled(LINE_KEY)}),
latest_customers AS (
    SELECT DISTINCT ON (customer_id) customer_id, customer_name, segment, market, file_id, id AS record_id
    FROM usable ORDER BY id DESC
),
latest_orders AS (
    SELECT DISTINCT ON (order_id, customer_id, order_date)
           order_id, customer_id, order_date, priority, city, state, country, region, file_id, id AS record_id
    FROM usable ORDER BY {ORDER_BY_LATEST_ROW}
),
latest_products AS (
    SELECT DISTINCT ON (product_id, product_name)
           product_id, product_name, category, subcategory, file_id, id AS record_id
    FROM usable ORDER BY id DESC
),
winning_rows AS (SELECT DISTINCT ON ({LINE_KEY}) * FROM usable ORDER BY {ORDER_BY_LATEST_ROW}),
latest_lines AS (SELECT {LINE_KEY}, {LINE_VALUES} FROM winning_rows)"""

_STORED_LINES_CTE = f"""
stored_lines AS (
    SELECT {LINE_KEY}, id AS stored_id, sale_amt AS stored_sale_amt
    FROM dw_order_lines JOIN dw_orders USING (der_order_id) JOIN dw_products USING (der_product_id)
)"""

# Each table's name, key, latest staged rows and stored rows.
_TABLES = (
    ("customers", "customer_id", "latest_customers", "dw_customers"),
    ("orders", "order_id, customer_id, order_date", "latest_orders", "dw_orders"),
    ("products", "product_id, product_name", "latest_products", "dw_products"),
    ("order_lines", LINE_KEY, "latest_lines", "stored_lines"),
)


def _union_per_table_sql(statement: str) -> str:
    parts = (
        statement.format(
            name=name, key=key, filled=filled(key), latest=latest, stored=stored
        )
        for name, key, latest, stored in _TABLES
    )
    return " UNION ALL BY NAME ".join(f"({part})" for part in parts)


def _upsert_sql(key: str, latest: str, stored: str, stored_key: str = "") -> str:
    run = "TIMESTAMP '2015-03-01' AS {0}_date, 'job-1' AS {0}_job"
    old_key = f"s.{stored_key} AS stored_key," if stored_key else ""
    return f"""
        SELECT {old_key} n.*, 'updated' AS action, s.insert_date, NULL::VARCHAR AS insert_job, {run.format("update")}
        FROM {latest} n JOIN {stored} s USING ({key})
        UNION ALL BY NAME
        SELECT *, 'inserted' AS action, {run.format("insert")} FROM {latest} ANTI JOIN {stored} USING ({key})
        UNION ALL BY NAME
        SELECT * {f"RENAME ({stored_key} AS stored_key)" if stored_key else ""}, 'kept' AS action
        FROM {stored} ANTI JOIN {latest} USING ({key})
    """


LOAD_CUSTOMERS = f"WITH {LATEST_ROWS_CTES} FROM latest_customers"

LOAD_ORDERS = f"WITH {LATEST_ROWS_CTES} FROM latest_orders"

LOAD_PRODUCTS = f"""
WITH {LATEST_ROWS_CTES}
SELECT row_number() OVER (ORDER BY product_id, product_name) AS der_product_id, * FROM latest_products
"""

LOAD_ORDER_LINES = f"WITH {LATEST_ROWS_CTES} FROM latest_lines"

LOAD_WAREHOUSE = f"""
WITH {LATEST_ROWS_CTES},
counts AS (
    {_union_per_table_sql("SELECT '{name}' AS check_name, count(*) AS n FROM {latest}")}
    UNION ALL SELECT 'joined', count(*) FROM latest_lines
)
SELECT check_name, n AS expected_rows, n AS actual_rows, true AS ok, (SELECT count(*) FROM usable) - n AS dropped_rows,
       CASE WHEN check_name IN ('order_lines', 'joined')
            THEN (SELECT sum(sale_amt::DECIMAL(38,6))::DOUBLE FROM latest_lines) END AS total_sales
FROM counts
"""

RESUME_WAREHOUSE_LOAD = f"""
WITH {LATEST_ROWS_CTES}
SELECT table_name, file_id, count(*) AS row_count, min(record_id) AS min_record_id, max(record_id) AS max_record_id
FROM ({_union_per_table_sql("SELECT '{name}' AS table_name, file_id, record_id FROM {latest}")})
GROUP BY ALL
"""

_MERGE_COUNTS = """
    SELECT '{name}' AS table_name, (SELECT count(*) FROM dw_{name}) AS rows_before,
           (SELECT count(*) FROM {latest} SEMI JOIN {stored} USING ({key})) AS updated,
           (SELECT count(*) FROM {latest} ANTI JOIN {stored} USING ({key})) AS inserted
"""

MERGE_INTO_WAREHOUSE = f"""
WITH {LATEST_ROWS_CTES}, {_STORED_LINES_CTE}
SELECT *, rows_before + inserted AS rows_after FROM ({_union_per_table_sql(_MERGE_COUNTS)})
"""

UPSERT_CUSTOMERS = f"WITH {LATEST_ROWS_CTES} {_upsert_sql(*_TABLES[0][1:])}"

UPSERT_ORDERS = (
    f"WITH {LATEST_ROWS_CTES} {_upsert_sql(*_TABLES[1][1:], 'der_order_id')}"
)

UPSERT_PRODUCTS = f"""
WITH {LATEST_ROWS_CTES},
keys_in_use AS (SELECT der_product_id FROM dw_products UNION SELECT der_product_id FROM dw_order_lines)
SELECT coalesce(stored_key, (SELECT coalesce(max(der_product_id), 0) FROM keys_in_use)
                            + row_number() OVER (PARTITION BY action ORDER BY product_id, product_name)
       ) AS der_product_id, *
FROM ({_upsert_sql(*_TABLES[2][1:], "der_product_id")})
"""

UPSERT_ORDER_LINES = f"""
WITH {LATEST_ROWS_CTES}, {_STORED_LINES_CTE}
SELECT *, CASE WHEN stored_id IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM latest_lines LEFT JOIN stored_lines USING ({LINE_KEY})
"""

CASCADE_DELETE = """
WITH customers AS (
    SELECT customer_id AS k FROM dw_customers WHERE customer_id IN (SELECT customer_id FROM delete_requests)
),
products AS (
    SELECT der_product_id AS k FROM dw_products WHERE der_product_id IN (SELECT der_product_id FROM delete_requests)
),
orders AS (
    SELECT der_order_id AS k, der_order_id IN (SELECT der_order_id FROM delete_requests) AS named
    FROM dw_orders WHERE named OR customer_id IN (FROM customers)
)
SELECT 'customers' AS table_name, k AS row_key, 'requested' AS cause FROM customers
UNION ALL SELECT 'products', k::VARCHAR, 'requested' FROM products
UNION ALL SELECT 'orders', k::VARCHAR, CASE WHEN named THEN 'requested' ELSE 'cascade' END FROM orders
UNION ALL SELECT 'order_lines', id::VARCHAR, 'cascade' FROM dw_order_lines
WHERE der_order_id IN (SELECT k FROM orders) OR der_product_id IN (FROM products)
"""

PURGE_DELETED_ROWS = """
WITH orders AS (FROM dw_orders SEMI JOIN delete_requests USING (der_order_id)),
products AS (FROM dw_products SEMI JOIN delete_requests USING (der_product_id))
SELECT 'stg_orders' AS table_name, id, s.file_id,
       CASE WHEN s.customer_id IN (SELECT customer_id FROM delete_requests) THEN 'customers'
            WHEN der_order_id IS NOT NULL THEN 'orders'
            WHEN der_product_id IS NOT NULL THEN 'products' END AS cause
FROM stg_orders s
LEFT JOIN orders USING (order_id, customer_id, order_date)
LEFT JOIN products USING (product_id, product_name)
WHERE cause IS NOT NULL
"""

LOAD_SHIPMENTS = """
SELECT min(id) AS shipment_id, order_id, ship_date, ship_mode, ship_cost,
       count(*) AS line_count, sum(quantity)::BIGINT AS total_quantity
FROM dw_order_lines JOIN dw_orders USING (der_order_id)
GROUP BY ALL
"""

SHIPPING_COST_OVERCOUNT = """
WITH lines AS (
    SELECT year(ship_date)::INTEGER AS ship_year, ship_mode, ship_cost::DECIMAL(38,6) AS amount,
           row_number() OVER (PARTITION BY order_id, ship_date, ship_mode, ship_cost) = 1 AS is_first
    FROM dw_order_lines JOIN dw_orders USING (der_order_id)
    WHERE ship_date IS NOT NULL AND ship_mode IS NOT NULL AND ship_cost IS NOT NULL
)
SELECT ship_year, ship_mode, count(*) AS line_count, count(*) FILTER (is_first) AS shipment_count,
       sum(amount)::DOUBLE AS line_cost, (sum(amount) FILTER (is_first))::DOUBLE AS shipment_cost,
       coalesce(sum(amount) FILTER (NOT is_first), 0)::DOUBLE AS overcount
FROM lines GROUP BY ALL
"""

CHECK_REQUIRED_COLUMNS = " UNION ALL ".join(
    f"SELECT id, '{name}' AS table_name, '{column}' AS column_name, file_id FROM stg_orders WHERE {column} IS NULL"
    for name, key, _, _ in _TABLES[:3]
    for column in key.split(", ")
)

_KEY_COUNTS = """
    SELECT '{name}' AS table_name, {key}, coalesce(staged, 0) AS staged_rows, coalesce(stored, 0) AS stored_rows
    FROM (SELECT {key}, count(*) AS staged FROM stg_orders WHERE {filled} GROUP BY ALL)
    FULL JOIN (SELECT {key}, count(*) AS stored FROM {stored} GROUP BY ALL) USING ({key})
"""

CHECK_UNIQUE_KEYS = f"""
WITH {_STORED_LINES_CTE}
SELECT table_name, {LINE_KEY}, staged_rows, stored_rows
FROM ({_union_per_table_sql(_KEY_COUNTS)})
WHERE staged_rows + stored_rows > 1
"""

CHECK_FOREIGN_KEYS = """
SELECT 'order_customer' AS constraint_name, der_order_id AS child_id, customer_id AS missing_key
FROM dw_orders WHERE customer_id NOT IN (SELECT customer_id FROM dw_customers)
UNION ALL SELECT 'line_order', id, der_order_id::VARCHAR
FROM dw_order_lines WHERE der_order_id NOT IN (SELECT der_order_id FROM dw_orders)
UNION ALL SELECT 'line_product', id, der_product_id::VARCHAR
FROM dw_order_lines WHERE der_product_id NOT IN (SELECT der_product_id FROM dw_products)
"""

RUN_SQL_JOIN_CHECK = """
SELECT *, line_rows - joined_rows AS lost_rows, line_rows = joined_rows AS ok
FROM (
    SELECT (SELECT count(*) FROM dw_order_lines) AS line_rows, count(*) AS joined_rows
    FROM dw_order_lines JOIN dw_orders USING (der_order_id) JOIN dw_products USING (der_product_id)
)
"""

FILE_LINEAGE_AUDIT = """
WITH mentions AS (
    SELECT file_id, 'registry' AS place FROM load_files
    UNION ALL SELECT file_id, 'staging' FROM stg_orders
    UNION ALL SELECT file_id, 'customers' FROM dw_customers
    UNION ALL SELECT file_id, 'orders' FROM dw_orders
    UNION ALL SELECT file_id, 'products' FROM dw_products
    UNION ALL SELECT file_id, 'lines' FROM dw_order_lines
)
SELECT file_id, bool_or(place = 'registry') AS registered, file_name, load_date,
       count(*) FILTER (place = 'staging') AS staged_rows, count(*) FILTER (place = 'customers') AS customer_rows,
       count(*) FILTER (place = 'orders') AS order_rows, count(*) FILTER (place = 'products') AS product_rows,
       count(*) FILTER (place = 'lines') AS line_rows
FROM mentions LEFT JOIN load_files USING (file_id)
GROUP BY ALL
"""


def _rollback_sql(name: str, key: str, newest_first: str) -> str:
    winners = f"SELECT DISTINCT ON ({key}) {key}, id, file_id FROM usable {{}} ORDER BY {newest_first}"
    return f"""(
        SELECT '{name}' AS table_name, {key}, if(n.id IS NULL, 'removed', 'restored') AS action,
               o.id AS old_record_id, n.id AS record_id, n.file_id
        FROM ({winners.format("")}) o LEFT JOIN ({winners.format("WHERE file_id != (FROM withdrawn)")}) n USING ({key})
        WHERE o.file_id = (FROM withdrawn)
    )"""


_ROLLED_BACK_ROWS = " UNION ALL BY NAME ".join(
    _rollback_sql(
        name, key, ORDER_BY_LATEST_ROW if name.startswith("order") else "id DESC"
    )
    for name, key, _, _ in _TABLES
)

ROLL_BACK_FILE = f"""
WITH {LATEST_ROWS_CTES}, withdrawn AS (SELECT DISTINCT file_id FROM stg_orders ORDER BY file_id DESC LIMIT 1 OFFSET 1)
SELECT table_name, {LINE_KEY}, action, old_record_id, record_id, file_id FROM ({_ROLLED_BACK_ROWS})
"""

_SURVIVORS_CTES = """
sold AS (
    SELECT der_product_id FROM dw_order_lines JOIN dw_orders USING (der_order_id) JOIN dw_customers USING (customer_id)
), survivors AS (
    SELECT DISTINCT ON (product_id) product_id, der_product_id, product_name
    FROM dw_products ORDER BY der_product_id IN (FROM sold) DESC, der_product_id DESC
)"""

CONSOLIDATE_PRODUCTS = f"""
WITH {_SURVIVORS_CTES}, lines AS (
    SELECT id, der_order_id, l.der_product_id AS old_product_key, s.der_product_id, s.product_name, sale_amt,
           max(id) OVER (PARTITION BY der_order_id, s.der_product_id) AS kept_id
    FROM dw_order_lines l JOIN dw_products p USING (der_product_id) JOIN survivors s ON s.product_id = p.product_id
)
SELECT * EXCLUDE (kept_id), if(id = kept_id, 'moved', 'set_aside') AS action, kept_id
FROM lines WHERE id != kept_id OR old_product_key != der_product_id
"""

_MERGE_OF_RENAMED_ROWS = (
    MERGE_INTO_WAREHOUSE.replace("stg_orders", "renamed")
    .replace("dw_products", "survivors")
    .replace("dw_order_lines", "kept_lines")
)

MERGE_AFTER_CONSOLIDATION = f"""
WITH {_SURVIVORS_CTES}, successors AS (
    SELECT p.der_product_id, product_id, p.product_name, s.der_product_id AS new_key, s.product_name AS new_name
    FROM dw_products p JOIN survivors s USING (product_id)
), kept_lines AS (
    SELECT der_order_id, coalesce(new_key, l.der_product_id) AS der_product_id,
           max(id) AS id, arg_max_null(sale_amt, id) AS sale_amt
    FROM dw_order_lines l LEFT JOIN successors USING (der_product_id) GROUP BY 1, 2
), renamed AS (
    SELECT s.* REPLACE (coalesce(new_name, s.product_name) AS product_name)
    FROM stg_orders s LEFT JOIN successors USING (product_id, product_name)
)
FROM ({_MERGE_OF_RENAMED_ROWS})
"""

# Each table's key as stored, and its compared columns.
_AUDITED_COLUMNS = {
    "customers": ("s.customer_id", "customer_name segment market"),
    "orders": ("der_order_id", "priority city state country region"),
    "products": ("der_product_id", "category subcategory"),
    "order_lines": (
        "id",
        "quantity sale_amt discount profit ship_date ship_mode ship_cost",
    ),
}


def _overwritten_values_sql(
    name: str, key: str, latest: str, stored: str, column: str
) -> str:
    kind = (
        "number"
        if name == "order_lines" and column not in ("ship_date", "ship_mode")
        else "text"
    )
    as_text = "strftime({}, '%Y-%m-%d %H:%M:%S.%f')" if column == "ship_date" else "{}"
    shown = as_text if kind == "text" else "{}::DOUBLE"
    return f"""(
        SELECT '{name}' AS table_name, {_AUDITED_COLUMNS[name][0]}::VARCHAR AS row_key, '{column}' AS column_name,
               if(s.{column} IS NULL, 'filled', if(n.{column} IS NULL, 'erased', 'changed')) AS change,
               {shown.format(f"s.{column}")} AS old_{kind}, {shown.format(f"n.{column}")} AS new_{kind},
               n.record_id, n.file_id
        FROM {latest} n JOIN {stored} s USING ({key}) WHERE s.{column} IS DISTINCT FROM n.{column}
    )"""


_OVERWRITTEN_VALUES = " UNION ALL BY NAME ".join(
    _overwritten_values_sql(*table, column)
    for table in _TABLES
    for column in _AUDITED_COLUMNS[table[0]][1].split()
)

AUDIT_MERGE_CHANGES = f"""
WITH {LATEST_ROWS_CTES},
stored_lines AS (FROM dw_order_lines JOIN dw_orders USING (der_order_id) JOIN dw_products USING (der_product_id))
SELECT table_name, row_key, column_name, change, old_text, new_text, old_number, new_number, record_id, file_id
FROM ({_OVERWRITTEN_VALUES})
"""

_TEXT_COLUMNS = {
    "customers": "customer_id customer_name segment market",
    "orders": "order_id customer_id priority city state country region",
    "products": "product_id product_name category subcategory",
    "order_lines": "ship_mode",
}
_WIDTH_OVERRIDES = {
    "customer_name": 75,
    "city": 75,
    "state": 100,
    "country": 100,
    "product_name": 200,
}

CHECK_TARGET_WIDTHS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {width} AS max_width, count(n) AS checked_values,
           max(n)::INTEGER AS longest, count(*) FILTER (n > {width}) AS too_long,
           min(id) FILTER (n > {width}) AS first_id
    FROM (SELECT id, length(rtrim({column}, ' ')) AS n FROM stg_orders)
    """
    for table, columns in _TEXT_COLUMNS.items()
    for column in columns.split()
    for width in [_WIDTH_OVERRIDES.get(column, 50)]
)
