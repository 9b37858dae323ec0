"""Constraint checks. Parquet does not enforce constraints, so each check is a query that returns the violations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.errors import ConstraintViolation
from orderloom.functions.feed_text import width_sql
from orderloom.operators.joins import union_by_name
from orderloom.operators.key_filter import find_duplicate_candidates


def any_null(columns: Sequence[str]) -> Column:
    """Return a predicate that is true if any of the columns is null."""
    return F.expr(" OR ".join(f"`{column}` IS NULL" for column in columns))


def filter_complete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return rows with no nulls in `columns`. Unlike `dropna`, this filter is pushed down to the Parquet scan."""
    return df.filter(~any_null(columns))


def find_incomplete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return rows with a null in `columns`, adding a comma-separated list of the null columns as `reason`."""
    null_names_sql = ", ".join(
        f"IF(`{column}` IS NULL, '{column}', NULL)" for column in columns
    )
    return df.filter(any_null(columns)).withColumn(
        "reason", F.expr(f"concat_ws(',', {null_names_sql})")
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their `row_count`. Keys containing a null are ignored."""
    candidates = find_duplicate_candidates(filter_complete_rows(df, keys), keys)
    return (
        candidates.groupBy(*keys)
        .agg(F.count("*").alias("row_count"))
        .filter("row_count > 1")
    )


def find_orphan_rows(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return child rows whose foreign key has no matching parent. Null keys are ignored."""
    return filter_complete_rows(child_df, [key]).join(
        parent_df.select(key), key, "left_anti"
    )


def find_oversized_values(
    df: DataFrame, id_cols: Sequence[str], widths: Mapping[str, int]
) -> DataFrame:
    """Return (`id_cols`, field_name, max_width, actual_length, value) for each value exceeding its column's width."""
    stack_args = ", ".join(
        f"'{name}', {width}, {width_sql(f'`{name}`')}, `{name}`"
        for name, width in widths.items()
    )
    return df.selectExpr(
        *id_cols,
        f"stack({len(widths)}, {stack_args}) AS (field_name, max_width, actual_length, value)",
    ).filter("actual_length > max_width")


def enforce_constraints(checks: Mapping[str, DataFrame]) -> None:
    """Run the named checks as one query, and raise `ConstraintViolation` if any of them returns rows."""
    violations = union_by_name(
        df.select(F.lit(name).alias("check")) for name, df in checks.items()
    )
    failed_checks = sorted(violations.groupBy("check").count().collect())
    if failed_checks:
        raise ConstraintViolation(
            "; ".join(f"{name}: {count} offending" for name, count in failed_checks)
        )
