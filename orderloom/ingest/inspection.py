"""Pre-load validation reports for incoming files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.feed_text import tidy_name
from orderloom.ingest.lines import well_formed_rows, with_fields
from orderloom.operators.constraints import any_null
from orderloom.operators.joins import union_by_name
from orderloom.schema import HEADER_LINE, HEADER_NAMES, LINE_KEY

_LINE_STATUSES = ("bad_shape", "bad_type", "bad_width", "null_key", "usable")


def build_file_reports(
    files: DataFrame, lines: DataFrame, malformed_lines: DataFrame
) -> DataFrame:
    """Report header validity and line counts by status for each file_name in `files`.

    `malformed_lines` is the malformed subset of `lines`. Each data line is counted once: under its error type, as
    null_key if any line key column is null, or as usable. The order date range covers usable lines only.
    """
    headers = with_fields(lines.filter(F.col("line_no") == HEADER_LINE))
    is_valid_header = F.transform("fields", tidy_name) == F.lit(list(HEADER_NAMES))
    line_status = F.when(any_null(LINE_KEY), "null_key").otherwise("usable")
    validation_results = union_by_name(
        [
            files,
            headers.select("file_name", is_valid_header.alias("header_ok")),
            malformed_lines.selectExpr("file_name", "'bad_' || reason AS verdict"),
            well_formed_rows(lines).select(
                "file_name", line_status.alias("verdict"), "order_date"
            ),
        ]
    )
    return validation_results.groupBy("file_name").agg(
        F.expr("count_if(header_ok) > 0 AS header_ok"),
        F.expr("count(verdict) AS data_lines"),
        *(
            F.expr(f"count_if(verdict = '{status}') AS {status}")
            for status in _LINE_STATUSES
        ),
        F.expr("min(order_date) FILTER (WHERE verdict = 'usable') AS first_order_date"),
        F.expr("max(order_date) FILTER (WHERE verdict = 'usable') AS last_order_date"),
    )
