"""Dry-run reports for a load: stored values it would overwrite and text that exceeds the target column widths."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.feed_text import width_sql
from orderloom.operators.joins import union_by_name
from orderloom.schema import ENTITIES, TARGET_WIDTHS, Entity

MERGE_AUDIT = "merge_audit"
TOO_LONG_VALUES = "err_too_long"

_TEXT_COLUMNS = [
    (entity.name, column)
    for entity in ENTITIES
    for column in entity.columns
    if column in TARGET_WIDTHS
]

# Avoid `date_format`: it converts through the session time zone, where the local time may not exist.
_TIMESTAMP_TEXT = "split_part(string({0}), '.', 1) || '.' || rpad(split_part(string({0}), '.', 2), 6, '0')"
_DISPLAY_EXPRS_BY_TYPE = {
    "string": ("{0}", "double(NULL)"),
    "timestamp_ntz": (_TIMESTAMP_TEXT, "double(NULL)"),
}


def find_overwritten_values(changes: Mapping[Entity, DataFrame]) -> DataFrame:
    """Return one row per stored row and column that a merge would change, with a reference to the staged source row.

    The change is 'filled' if the stored value is null, 'erased' if the staged value is null, and 'changed' otherwise.
    Numeric values are reported in old_number and new_number, and all others in old_text and new_text.
    """
    return union_by_name(
        _compare_attributes(df.filter("action = 'updated'"), entity)
        for entity, df in changes.items()
    ).selectExpr(
        "table_name",
        "row_key",
        "column_name",
        """CASE WHEN old_text IS NULL AND old_number IS NULL THEN 'filled'
                WHEN new_text IS NULL AND new_number IS NULL THEN 'erased' ELSE 'changed' END AS change""",
        "* EXCEPT (table_name, row_key, column_name)",
    )


def _compare_attributes(updates: DataFrame, entity: Entity) -> DataFrame:
    column_types = dict(updates.dtypes)

    def build_stack_row(column: str) -> str:
        text_template, number_template = _DISPLAY_EXPRS_BY_TYPE.get(
            column_types[column], ("string(NULL)", "double({0})")
        )
        value_exprs = (
            template.format(name)
            for template in (text_template, number_template)
            for name in (f"stored_{column}", column)
        )
        return f"'{column}', {', '.join(value_exprs)}"

    stack_args = ", ".join(map(build_stack_row, entity.attributes))
    return updates.selectExpr(
        f"'{entity.name}' AS table_name",
        f"string({entity.primary_key}) AS row_key",
        f"stack({len(entity.attributes)}, {stack_args}) AS (column_name, old_text, new_text, old_number, new_number)",
        "record_id",
        "file_id",
    ).filter("NOT (old_text <=> new_text AND old_number <=> new_number)")


def profile_text_widths(staged: DataFrame) -> DataFrame:
    """Profile value lengths per table and text column: max_width, checked_values, longest, too_long and first_id."""
    metric_exprs = [
        f"""struct({width} AS max_width, count({column}) AS checked_values, max({width_sql(column)}) AS longest,
                   count_if({width_sql(column)} > {width}) AS too_long,
                   min(IF({width_sql(column)} > {width}, id, NULL)) AS first_id) AS {column}"""
        for column, width in TARGET_WIDTHS.items()
    ]
    stack_args = ", ".join(
        f"'{table}', '{column}', {column}" for table, column in _TEXT_COLUMNS
    )
    unpivot_expr = f"stack({len(_TEXT_COLUMNS)}, {stack_args}) AS (table_name, column_name, measures)"
    return (
        staged.selectExpr(*metric_exprs)
        .selectExpr(unpivot_expr)
        .select("table_name", "column_name", "measures.*")
    )


def find_too_long_values(staged: DataFrame) -> DataFrame:
    """Return id, table_name, column_name, max_width and the untruncated value per oversized value and target table."""
    exceeds_any_width = " OR ".join(
        f"{width_sql(column)} > {width}" for column, width in TARGET_WIDTHS.items()
    )
    stack_args = ", ".join(
        f"'{table}', '{column}', {TARGET_WIDTHS[column]}, {column}"
        for table, column in _TEXT_COLUMNS
    )
    unpivot_expr = f"stack({len(_TEXT_COLUMNS)}, {stack_args}) AS (table_name, column_name, max_width, value)"
    return (
        staged.filter(exceeds_any_width)
        .selectExpr("id", unpivot_expr)
        .filter(F.expr(width_sql("value")) > F.col("max_width"))
    )
