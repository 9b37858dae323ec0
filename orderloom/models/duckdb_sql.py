"""The closed-form models stated a second time, in DuckDB SQL. The tests compare each query with its statement."""

from orderloom.reports.duckdb_sql import SOLD_LINES_CTE

FORECAST_MARKET_SALES = f"""
WITH {SOLD_LINES_CTE},
totals AS (SELECT market, order_year * 12 + order_month - 1 AS t, sum(sales)::DOUBLE AS y FROM sold GROUP BY ALL),
spans AS (SELECT DISTINCT market, min(t) OVER () AS first_t, max(t) OVER () AS last_t FROM totals),
history AS (
    SELECT m.market, m.t, last_t, coalesce(y, 0) AS y,
           avg(m.t) OVER season AS season_t, avg(coalesce(y, 0)) OVER season AS season_y
    FROM (SELECT market, last_t, unnest(generate_series(first_t, last_t)) AS t
          FROM spans WHERE last_t - first_t >= 23) m
    LEFT JOIN totals ON totals.market IS NOT DISTINCT FROM m.market AND totals.t = m.t
    WINDOW season AS (PARTITION BY m.market, m.t % 12)
),
fitted AS (SELECT *, regr_slope(y - season_y, t - season_t) OVER (PARTITION BY market) AS slope FROM history)
SELECT market, (t // 12 + 1)::INTEGER AS order_year, (t % 12 + 1)::INTEGER AS order_month,
       season_y + slope * (t + 12 - season_t) AS forecast_sales, slope AS monthly_trend
FROM fitted WHERE t > last_t - 12
"""

FIT_DISCOUNT_MARGIN = f"""
WITH {SOLD_LINES_CTE}
SELECT subcategory, count(*) AS line_count,
       CASE WHEN count(DISTINCT discount) > 1
            THEN covar_pop(profit / sale_amt, discount) / var_pop(discount) END AS slope,
       avg(profit / sale_amt) - slope * avg(discount) AS intercept,
       CASE WHEN slope < -0.000001 THEN -intercept / slope END AS break_even_discount
FROM sold WHERE sale_amt > 0 AND profit IS NOT NULL AND discount IS NOT NULL
GROUP BY subcategory
"""
