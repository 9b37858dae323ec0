"""The analysis queries stated a second time, in DuckDB SQL. The tests compare each query with its statement."""

from orderloom.schema import FEED_FIELDS
from orderloom.warehouse.duckdb_sql import (
    ORDER_BY_LATEST_ROW,
    LATEST_ROWS_CTES,
    LINE_KEY,
    filled,
)

_CANDIDATE_DEPENDENCIES = {
    "product_id": "product_name",
    "product_id,product_name": "category subcategory",
    "customer_id": "customer_name segment market country",
    "order_id": "country",
    "order_id,customer_id": "country priority city state region order_date",
    "order_id,customer_id,order_date": "ship_date ship_mode ship_cost product_id",
}
_TYPE_CATEGORIES = {"string": "string", "int": "integer", "bigint": "integer"}


def _conflicts_sql(key: str) -> str:
    return " UNION ALL ".join(
        f"""SELECT {key}, '{column}' AS column_name, count(DISTINCT {column}) AS distinct_values
            FROM stg_orders GROUP BY {key} HAVING distinct_values > 1"""
        for column in _CANDIDATE_DEPENDENCIES[key].split()
    )


def _duplicate_rows_sql(key: str) -> str:
    return f"""
        SELECT *, count(*) OVER (PARTITION BY {key}) AS group_rows
        FROM stg_orders WHERE {filled(key)} QUALIFY group_rows > 1
    """


def _column_profile_sql(column: str, kind: str) -> str:
    return f"""
        SELECT '{column}' AS column_name, '{kind}' AS kind, count(*) AS row_count,
               count(*) FILTER ({column} IS NULL) AS null_count,
               {f"max(length({column}))" if kind == "string" else "NULL"}::INTEGER AS max_length,
               {f"max({column})" if kind == "integer" else "NULL"}::BIGINT AS max_integer
        FROM stg_orders
    """


STAGING_COLUMN_PROFILE = "UNION ALL".join(
    _column_profile_sql(field.name, _TYPE_CATEGORIES.get(field.type, "other"))
    for field in FEED_FIELDS
)

STAGING_VALUE_COUNTS = """
SELECT column_name, column_value, count(*) AS row_count,
       (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, column_value))::INTEGER AS frequency_rank
FROM (
    SELECT 'category' AS column_name, category AS column_value FROM stg_orders
    UNION ALL SELECT 'market2', market2 FROM stg_orders
)
WHERE column_value IS NOT NULL
GROUP BY column_name, column_value
"""

STAGING_KEY_COUNTS = " UNION ALL ".join(
    f"""SELECT '{name}' AS key_name, count(*) AS row_count,
               count(*) FILTER (n = 1 AND {filled(key)}) AS complete_keys,
               count(*) FILTER (n = 1) - complete_keys AS incomplete_keys,
               count(*) FILTER (n = 2) AS repeated_keys, coalesce(max(n), 0) AS largest_group
        FROM (SELECT {key}, row_number() OVER (PARTITION BY {key}) AS n FROM stg_orders)"""
    for name, key in (
        ("customers", "customer_id"),
        ("orders", "order_id, customer_id, order_date"),
        ("products", "product_id, product_name"),
        ("order_lines", LINE_KEY),
    )
)

FIRST_ROWS_BY_ORDER_KEY = """
SELECT (row_number() OVER (ORDER BY order_id NULLS LAST, customer_id NULLS LAST, order_date NULLS LAST, id))::INTEGER
       AS row_position, *
FROM stg_orders QUALIFY row_position <= 100
"""

ANALYZE_GRAIN = " UNION ALL ".join(
    f"""SELECT '{key}' AS determinant, '{column}' AS dependent, count(*) AS key_groups,
               count(*) FILTER (n > 1) AS violating_groups, coalesce(max(n), 0) AS max_values,
               violating_groups = 0 AS holds
        FROM (SELECT count(DISTINCT {column}) AS n FROM stg_orders GROUP BY {key})"""
    for key, columns in _CANDIDATE_DEPENDENCIES.items()
    for column in columns.split()
)

DISCOVER_MINIMAL_DETERMINANTS = f"""
WITH {LATEST_ROWS_CTES},
cells AS (
    UNPIVOT (
        SELECT {LINE_KEY}, customer_name, segment, market, category, subcategory, priority, city, state, country,
               region, ship_date::VARCHAR AS ship_date, ship_mode, (ship_cost + 0.0::DOUBLE)::VARCHAR AS ship_cost
        FROM usable
    ) ON COLUMNS(* EXCLUDE ({LINE_KEY})) INTO NAME dependent VALUE v
),
frequencies AS (
    SELECT dependent, 31 - GROUPING({LINE_KEY}) AS mask, {LINE_KEY}, count(*) AS n
    FROM cells GROUP BY dependent, v, CUBE ({LINE_KEY})
),
measured AS (
    SELECT dependent, mask, sum(size)::BIGINT AS tested_rows, sum(size - mode)::BIGINT AS exception_rows
    FROM (SELECT dependent, mask, sum(n) AS size, max(n) AS mode FROM frequencies GROUP BY dependent, mask, {LINE_KEY})
    GROUP BY ALL
),
candidates AS (
    SELECT mask, unnest(['customer_name', 'segment', 'market', 'category', 'subcategory', 'priority', 'city', 'state',
                         'country', 'region', 'ship_date', 'ship_mode', 'ship_cost']) AS dependent
    FROM range(1, 32) masks (mask)
),
qualifying AS (
    SELECT dependent, mask, coalesce(tested_rows, 0) AS tested, coalesce(exception_rows, 0) AS exceptions
    FROM candidates LEFT JOIN measured USING (dependent, mask) WHERE 50 * exceptions <= tested
)
SELECT dependent,
       array_to_string([c FOR c, i IN string_split('{LINE_KEY}', ', ') IF (mask >> (5 - i)) & 1 = 1], ',')
       AS determinant, tested AS tested_rows, exceptions AS exception_rows
FROM qualifying q
WHERE NOT EXISTS (FROM qualifying s WHERE s.dependent = q.dependent AND s.mask < q.mask AND s.mask & q.mask = s.mask)
"""

PRODUCT_ATTRIBUTE_CONFLICTS = _conflicts_sql("product_id,product_name")

CUSTOMER_ATTRIBUTE_CONFLICTS = _conflicts_sql("customer_id")

ORDER_CUSTOMER_CONFLICTS = _conflicts_sql("order_id,customer_id")

ORDER_KEY_CONFLICTS = _conflicts_sql("order_id,customer_id,order_date")

PRODUCT_NAME_CONFLICT_ROWS = """
SELECT *, count(DISTINCT product_name) OVER (PARTITION BY product_id) AS name_count
FROM stg_orders WHERE product_id IS NOT NULL QUALIFY name_count > 1
"""

ORDER_COUNTRY_CONFLICT_ROWS = """
FROM stg_orders WHERE order_id IS NOT NULL QUALIFY count(DISTINCT country) OVER (PARTITION BY order_id) > 1
"""

PRIORITY_CONFLICT_ROWS = """
SELECT * EXCLUDE (on_the_date), max(on_the_date) OVER pair <= 1 AS explained_by_date
FROM (
    SELECT *, count(DISTINCT priority) OVER (PARTITION BY order_id, customer_id, order_date) AS on_the_date
    FROM stg_orders WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
)
WINDOW pair AS (PARTITION BY order_id, customer_id)
QUALIFY count(DISTINCT priority) OVER pair > 1
"""

DUPLICATE_LINE_ROWS = _duplicate_rows_sql(
    "order_id, customer_id, order_date, product_id"
)

SHARED_SHIPMENT_ROWS = _duplicate_rows_sql("order_id, ship_date, ship_mode, ship_cost")

SUPERSEDED_LINES = f"""
WITH {LATEST_ROWS_CTES}
SELECT id, {LINE_KEY}, row_id, sales, (row_number() OVER line)::INTEGER AS version_rank,
       first_value(id) OVER line AS kept_id, first_value(sales) OVER line AS kept_sales
FROM usable
WINDOW line AS (PARTITION BY {LINE_KEY} ORDER BY {ORDER_BY_LATEST_ROW})
QUALIFY version_rank > 1
"""

LATEST_RULE_DISAGREEMENTS = f"""
WITH {LATEST_ROWS_CTES}
SELECT {LINE_KEY}, l.id AS load_order_winner, w.id AS row_number_winner,
       l.sales AS load_order_sales, w.sales AS row_number_sales
FROM (SELECT DISTINCT ON ({LINE_KEY}) * FROM usable ORDER BY id DESC) l JOIN winning_rows w USING ({LINE_KEY})
WHERE l.id != w.id
"""

CUSTOMER_CHANGE_HISTORY = """
WITH runs AS (
    SELECT customer_id, customer_name, segment, market, min(id) AS from_id, count(*) AS row_count
    FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY id)
                  - row_number() OVER (PARTITION BY customer_id, customer_name, segment, market ORDER BY id) AS island
        FROM stg_orders WHERE customer_id IS NOT NULL
    )
    GROUP BY customer_id, customer_name, segment, market, island
)
SELECT customer_id, row_number() OVER customer AS version_no, customer_name, segment, market, from_id,
       lead(from_id) OVER customer AS to_id, row_count, to_id IS NULL AS is_current
FROM runs WINDOW customer AS (PARTITION BY customer_id ORDER BY from_id)
"""

REPRODUCIBLE_ORDER_KEYS = """
SELECT row_number() OVER (ORDER BY order_id, customer_id, order_date) AS der_order_id, *
FROM (SELECT DISTINCT order_id, customer_id, order_date FROM stg_orders) WHERE COLUMNS(*) IS NOT NULL
"""

DERIVED_COLUMN_AUDIT = """
WITH expected AS (
    SELECT *, CASE WHEN market IS NOT NULL THEN mode(market2) OVER (PARTITION BY market) END AS usual FROM stg_orders
)
""" + " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, count({column} != {derived}) AS compared_rows,
               count(*) FILTER ({column} != {derived}) AS mismatches, count(*) - compared_rows AS skipped_rows,
               mismatches = 0 AS derivable
        FROM expected"""
    for column, derived in (
        ("record_count", "1"),
        ("year", "year(order_date)"),
        ("weeknum", "week(order_date)"),
        ("market2", "usual"),
    )
)

PRODUCT_IDENTITY_GROUPS = """
WITH RECURSIVE pairs AS (
    SELECT DISTINCT product_id, product_name FROM stg_orders WHERE product_id IS NOT NULL AND product_name IS NOT NULL
),
links AS (SELECT DISTINCT a.product_id AS here, b.product_id AS there FROM pairs a JOIN pairs b USING (product_name)),
reached AS (
    SELECT here AS product_id, there FROM links
    UNION SELECT product_id, links.there FROM reached JOIN links ON links.here = reached.there
)
SELECT product_id, product_name, group_id,
       count(DISTINCT product_id) OVER (PARTITION BY group_id) AS group_ids,
       count(DISTINCT product_name) OVER (PARTITION BY group_id) AS group_names
FROM pairs JOIN (SELECT product_id, min(there) AS group_id FROM reached GROUP BY ALL) USING (product_id)
"""

ORDER_ROWS = """
FROM stg_orders SEMI JOIN (
    SELECT order_id, customer_id FROM stg_orders WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
    GROUP BY ALL ORDER BY count(DISTINCT priority) DESC, count(*) DESC, order_id, customer_id LIMIT 1
) USING (order_id, customer_id)
"""
