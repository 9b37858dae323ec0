"""Shipments: groups of order lines with the same order id, ship date, ship mode and shipping cost.

The feed repeats a shipment's cost on each of its lines, so summing over lines overcounts it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.amounts import exact_sum, round_amount
from orderloom.operators.constraints import filter_complete_rows
from orderloom.operators.joins import with_group_aggregates
from orderloom.schema import SHIPMENT_KEY


def shipped_lines(lines_df: DataFrame, orders_df: DataFrame) -> DataFrame:
    """Return the id, quantity and shipment key of each line that has a matching order."""
    return lines_df.join(
        orders_df.select("der_order_id", "order_id"), "der_order_id"
    ).select("id", "quantity", *SHIPMENT_KEY)


def build_shipments(shipped_df: DataFrame) -> DataFrame:
    """Return one row per shipment, keyed by its minimum line id: unique and deterministic without row numbering."""
    aggregates = F.count("*").alias("line_count"), F.sum("quantity").alias(
        "total_quantity"
    )
    return (
        shipped_df.groupBy(*SHIPMENT_KEY)
        .agg(F.min("id").alias("shipment_id"), *aggregates)
        .select("shipment_id", *SHIPMENT_KEY, "line_count", "total_quantity")
    )


def build_shipment_links(shipped_df: DataFrame) -> DataFrame:
    """Map each line_id to its shipment_id."""
    linked_df = with_group_aggregates(
        shipped_df, SHIPMENT_KEY, {"shipment_id": F.min("id")}, ["id"]
    )
    return linked_df.selectExpr("id AS line_id", "shipment_id")


def cost_overcount(shipped_df: DataFrame) -> DataFrame:
    """Return the line-level and shipment-level cost totals and their difference, per ship year and mode."""
    return (
        filter_complete_rows(shipped_df, ["ship_date", "ship_mode", "ship_cost"])
        .groupBy(*SHIPMENT_KEY)
        .agg(F.count("*").alias("lines"), exact_sum("ship_cost").alias("all_lines"))
        .withColumn("further_lines", F.col("all_lines") - round_amount("ship_cost"))
        .groupBy(F.year("ship_date").alias("ship_year"), "ship_mode")
        .agg(
            F.sum("lines").alias("line_count"),
            F.count("*").alias("shipment_count"),
            exact_sum("all_lines").alias("line_cost"),
            exact_sum("ship_cost").alias("shipment_cost"),
            exact_sum("further_lines").alias("overcount"),
        )
    )
