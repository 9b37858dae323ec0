"""Functional dependency checks: test whether a key determines a column and report the violations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.operators.constraints import filter_complete_rows
from orderloom.operators.joins import (
    KEY_BUCKETS,
    LEAST_PIECE_ROWS,
    create_literal_df,
    union_by_name,
    with_group_aggregates,
)
from orderloom.operators.key_filter import find_duplicate_candidates


def _value_slots(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Build one SQL CASE expression per data type in `columns`, selecting the column at index `_column`.

    This lets columns of different types share an aggregation without being cast to string.
    """
    dtypes = dict(df.dtypes)
    cases: dict[str, str] = {}
    for index, column in enumerate(columns):
        cases[dtypes[column]] = (
            f"{cases.get(dtypes[column], '')} WHEN {index} THEN `{column}`"
        )
    return {
        f"_value_{slot}": f"CASE _column{when_clauses} END"
        for slot, when_clauses in enumerate(cases.values())
    }


def distinct_value_counts(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Count distinct non-null values per key and column, returning (`keys`, column_name, distinct_values).

    Null keys are grouped like any other value.
    """
    slots = _value_slots(df, columns)
    has_value_sql = " OR ".join(f"{slot} IS NOT NULL" for slot in slots)
    return (
        df.withColumn("_column", F.explode(F.lit(list(range(len(columns))))))
        .selectExpr(
            *keys, "_column", *(f"{sql} AS {slot}" for slot, sql in slots.items())
        )
        .distinct()
        .groupBy(*keys, "_column")
        .agg(F.expr(f"count_if({has_value_sql})").alias("distinct_values"))
        .select(
            *keys,
            F.lit(list(columns))[F.col("_column")].alias("column_name"),
            "distinct_values",
        )
    )


def find_conflicts(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the key groups that violate a dependency by having multiple distinct values in a column."""
    return distinct_value_counts(df, keys, columns).filter("distinct_values > 1")


def find_conflict_rows(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    row_id: str,
    count_col: str = "distinct_values",
) -> DataFrame:
    """Return all rows whose non-null key has multiple values in `column`, with the distinct count as `count_col`."""
    aggs = {count_col: F.count_distinct(column)}
    return with_group_aggregates(
        filter_complete_rows(df, keys),
        keys,
        aggs,
        [row_id],
        having=F.col(count_col) > 1,
    )


def find_duplicate_rows(
    df: DataFrame,
    keys: Sequence[str],
    row_id: str,
    then_by: Sequence[str] | None = None,
) -> DataFrame:
    """Return all rows with a duplicate non-null key, adding the key's row count as group_rows.

    If `then_by` is given, rows are sorted by `keys`, then by those columns with nulls last, then by `row_id`. The
    shuffle for the sort also colocates each group for counting. Hot keys, of which there are fewer than
    `KEY_BUCKETS`, are counted up front instead, so their rows can be spread across tasks.
    """
    candidates = find_duplicate_candidates(filter_complete_rows(df, keys), keys)
    key_counts = candidates.groupBy(*keys).agg(F.count("*").alias("_large"))
    hot_keys = key_counts.filter(
        F.col("_large") > max(LEAST_PIECE_ROWS, df.count() / KEY_BUCKETS)
    )
    sort_key = F.struct(
        *(field for name in then_by or () for field in (F.isnull(name), name)), row_id
    )
    keyed_df = candidates.join(F.broadcast(hot_keys), list(keys), "left").withColumns(
        {"_place": sort_key, "_piece": F.when(F.col("_large").isNotNull(), sort_key)}
    )
    partition_cols = [*keys, "_piece"]
    if then_by is not None:
        keyed_df = keyed_df.repartitionByRange(*partition_cols).sortWithinPartitions(
            *partition_cols, "_place"
        )
    group_size = F.coalesce(
        "_large", F.count("*").over(Window.partitionBy(*partition_cols))
    )
    duplicates = keyed_df.withColumn("group_rows", group_size).filter("group_rows > 1")
    return (
        duplicates if then_by is None else duplicates.orderBy(*partition_cols, "_place")
    ).select(*df.columns, "group_rows")


def dependency_summary(
    df: DataFrame, dependencies: Mapping[tuple[str, ...], Sequence[str]]
) -> DataFrame:
    """Return the total and violating key group counts for each determinant and dependent column."""
    counts = union_by_name(
        distinct_value_counts(df, keys, columns).select(
            F.lit(",".join(keys)).alias("determinant"),
            F.col("column_name").alias("dependent"),
            "distinct_values",
        )
        for keys, columns in dependencies.items()
    )
    # Add a placeholder row with a null count per dependency, so all are reported even for empty input.
    placeholders = [
        (",".join(keys), column)
        for keys, columns in dependencies.items()
        for column in columns
    ]
    return (
        union_by_name(
            [
                counts,
                create_literal_df(
                    df.sparkSession,
                    placeholders,
                    "determinant string, dependent string",
                ),
            ]
        )
        .groupBy("determinant", "dependent")
        .agg(
            F.count("distinct_values").alias("key_groups"),
            F.expr("count_if(distinct_values > 1)").alias("violating_groups"),
            F.expr("coalesce(max(distinct_values), 0)").alias("max_values"),
        )
        .withColumn("holds", F.col("violating_groups") == 0)
    )
