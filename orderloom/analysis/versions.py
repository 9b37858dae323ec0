"""Analysis of the record versions lost when staged rows are deduplicated to the latest one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.constraints import filter_complete_rows
from orderloom.operators.history import build_value_history
from orderloom.operators.joins import with_group_aggregates
from orderloom.operators.numbering import rank_within
from orderloom.schema import (
    CUSTOMER_KEY,
    CUSTOMERS,
    LINE_KEY,
    ORDER_LINES,
    VersionOrder,
)
from orderloom.warehouse.tables import filter_loadable_rows


def _latest_version(version_order: VersionOrder) -> Column:
    return F.expr(f"max_by(struct(id, sales), {version_order.value})")


def find_superseded_versions(staging_df: DataFrame) -> DataFrame:
    """Return the line versions that the load drops, with their version_rank and the latest version's id and sales."""
    versions_df = filter_loadable_rows(staging_df).select(
        "id", *LINE_KEY, "row_id", "sales"
    )
    aggregates = {"versions": F.count("*"), "kept": _latest_version(ORDER_LINES.latest)}
    duplicates_df = with_group_aggregates(
        versions_df, LINE_KEY, aggregates, ["id"], having=F.col("versions") > 1
    )
    return (
        rank_within(
            duplicates_df,
            LINE_KEY,
            [F.expr(ORDER_LINES.latest.value).desc()],
            "version_rank",
        )
        .filter("version_rank > 1")
        .selectExpr(
            *versions_df.columns,
            "int(version_rank) AS version_rank",
            "kept.id AS kept_id",
            "kept.sales AS kept_sales",
        )
    )


def find_rule_disagreements(staging_df: DataFrame) -> DataFrame:
    """Return order lines whose latest row by load order differs from their latest row by source row number."""
    return (
        filter_loadable_rows(staging_df)
        .groupBy(*LINE_KEY)
        .agg(
            _latest_version(VersionOrder.LOAD_ORDER).alias("loaded"),
            _latest_version(VersionOrder.ROW_NUMBER).alias("numbered"),
        )
        .filter("loaded.id != numbered.id")
        .selectExpr(
            *LINE_KEY,
            "loaded.id AS load_order_winner",
            "numbered.id AS row_number_winner",
            "loaded.sales AS load_order_sales",
            "numbered.sales AS row_number_sales",
        )
    )


def build_customer_history(staging_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of customer name, segment and market, with staging ids as validity bounds."""
    history_df = build_value_history(
        filter_complete_rows(staging_df, CUSTOMER_KEY),
        CUSTOMER_KEY,
        CUSTOMERS.attributes,
        "id",
    )
    return history_df.withColumnsRenamed(
        {"valid_from": "from_id", "valid_to": "to_id"}
    ).withColumn("is_current", F.col("to_id").isNull())
