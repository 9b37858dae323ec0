"""Monetary arithmetic that is deterministic regardless of partitioning.

Floating-point sums depend on the order of their terms, which is enough to flip a ranking or the sign of a total
near zero. Amounts are therefore rounded to six places and summed as decimals; only the total is cast back to double.
Amounts too large for the decimal sum go into a separate floating-point sum, so any finite amount is supported.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Up to 1e14 amounts below this limit can be summed without overflowing decimal(38,6).
MAX_EXACT_AMOUNT = 1e18


def exact_part_sql(amount: str) -> str:
    """Return SQL that casts the amount to decimal(38,6), using 0 if it is null or too large."""
    return f"CAST(IF(abs({amount}) < {MAX_EXACT_AMOUNT}, {amount}, 0) AS decimal(38,6))"


def overflow_part_sql(amount: str) -> str:
    """Return SQL for the part `exact_part_sql` excludes: the full amount if too large, null if null, otherwise 0."""
    return f"IF(abs({amount}) < {MAX_EXACT_AMOUNT}, 0D, {amount})"


def exact_sum_sql(amount: str, window: str = "") -> str:
    """Return `exact_sum` as a SQL string for use in view definitions."""
    over_clause = f" OVER ({window})" if window else ""
    return f"(double(sum({exact_part_sql(amount)}){over_clause}) + sum({overflow_part_sql(amount)}){over_clause})"


def exact_mean_sql(amount: str) -> str:
    """Return `exact_mean` as a SQL string for use in view definitions."""
    return f"try_divide({exact_sum_sql(amount)}, count({amount}))"


def round_amount(amount: str) -> Column:
    """Round the amount the same way `exact_sum` rounds its inputs."""
    return F.expr(f"double({exact_part_sql(amount)}) + {overflow_part_sql(amount)}")


def exact_sum(amount: str, window: str = "") -> Column:
    """Return the exact sum of non-null amounts, or null if none. `window` is SQL such as 'PARTITION BY market'."""
    return F.expr(exact_sum_sql(amount, window))


def exact_mean(amount: str) -> Column:
    """Return the exact sum of non-null amounts divided by their count, or null if there are none."""
    return F.expr(exact_mean_sql(amount))
