"""Schema inference for incoming files that have no target table yet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.feed_text import has_type_sql, tidy_name
from orderloom.ingest.lines import data_lines, with_fields
from orderloom.schema import HEADER_LINE

# Ordered from narrowest to widest. A column is widened to the type that fits all of its values.
_TYPES = ["empty", "integer", "float", "text"]
_INFERRED_TYPE_SQL = (
    f"CASE WHEN value IS NULL THEN 0 WHEN {has_type_sql('value', 'bigint')} THEN 1"
    f" WHEN {has_type_sql('value', 'double')} THEN 2 ELSE 3 END"
)


def infer_layout(lines: DataFrame) -> DataFrame:
    """Return the normalized column name, inferred type and size statistics for each file and field position.

    Uses every data line whose field count matches its file's header. Lines are aggregated by file and field
    count before joining to the headers, so even a very large file contributes only a few rows to the join.
    """
    header_columns = (
        with_fields(lines.filter(F.col("line_no") == HEADER_LINE))
        .select("file_name", F.transform("fields", tidy_name).alias("names"))
        .selectExpr(
            "*",
            "array_size(names) AS field_count",
            "posexplode(names) AS (position, column_name)",
        )
        .withColumn(
            "name_clash",
            F.expr("array_size(filter(names, name -> name = column_name)) > 1"),
        )
    )
    column_stats = (
        with_fields(data_lines(lines))
        .selectExpr(
            "file_name",
            "array_size(fields) AS field_count",
            "posexplode(fields) AS (position, value)",
        )
        .withColumn("needed", F.expr(_INFERRED_TYPE_SQL))
        .groupBy("file_name", "field_count", "position")
        .agg(
            F.max("needed").alias("needed"),
            F.expr("count_if(value IS NULL)").alias("nulls"),
            F.expr("max(length(value))").alias("longest"),
            F.expr("max(IF(needed = 1, try_cast(value AS bigint), NULL))").alias(
                "greatest"
            ),
        )
    )
    return (
        header_columns.join(
            column_stats, ["file_name", "field_count", "position"], "left"
        )
        .withColumn("inferred_type", F.lit(_TYPES)[F.coalesce("needed", F.lit(0))])
        .selectExpr(
            "file_name",
            "position + 1 AS field_position",
            "column_name",
            "name_clash",
            "inferred_type",
            "coalesce(nulls, 0) AS null_count",
            "IF(inferred_type = 'text', longest, NULL) AS max_length",
            "IF(inferred_type = 'integer', greatest, NULL) AS max_integer",
        )
    )
