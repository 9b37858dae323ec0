"""Calendar period helpers for grouping and filtering reports."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER_PERIOD = ("year(order_date) AS order_year", "month(order_date) AS order_month")


def with_order_period(df: DataFrame) -> DataFrame:
    """Add order_year and order_month (1 to 12), derived from order_date."""
    return df.selectExpr("*", *ORDER_PERIOD)


def month_name(month_col: str) -> Column:
    """Convert a month number to its English abbreviation ('Jan' to 'Dec'), regardless of locale."""
    return F.monthname(F.make_date(F.lit(2000), F.col(month_col), F.lit(1)))


def month_start(year: int, month: int = 1) -> Column:
    """Return the month's start as an order_date bound. Unlike filtering on year(), this allows predicate pushdown."""
    return F.make_date(F.lit(year), F.lit(month), F.lit(1)).cast("timestamp_ntz")


def filter_by_years(
    df: DataFrame, years: Sequence[int], from_month: int = 1
) -> DataFrame:
    """Filter to `from_month` onward in each given year, using order_date if present or else the period columns."""

    def build_year_predicate(year: int) -> Column:
        if "order_date" not in df.columns:
            return (F.col("order_year") == year) & (F.col("order_month") >= from_month)
        return (F.col("order_date") >= month_start(year, from_month)) & (
            F.col("order_date") < month_start(year + 1)
        )

    return df.filter(reduce(or_, map(build_year_predicate, years), F.lit(False)))
