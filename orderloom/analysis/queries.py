"""Profiling queries on the staging table in a data directory. Strings are compared exactly, by code point."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.analysis import products, versions
from orderloom.operators import dependencies, sketches
from orderloom.operators.constraints import filter_complete_rows
from orderloom.operators.numbering import number_rows
from orderloom.schema import (
    BUSINESS_IDS,
    CUSTOMER_KEY,
    ENTITIES,
    FEED_COLUMNS,
    LINE_KEY,
    ORDER_KEY,
    PRODUCT_KEY,
    PRODUCTS,
    SHIPMENT_KEY,
    STAGING,
)
from orderloom.sources.tables import open_tables, read_table


def _ascending_sort_keys(*columns: str) -> list[Column]:
    """Return ascending, nulls-last sort keys with load order as the tiebreaker."""
    return [F.asc_nulls_last(column) for column in (*columns, "id")]


def product_name_conflict_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all staged rows whose product id has more than one name, sorted by id and name."""
    staging_df = read_table(spark, data_dir, STAGING)
    conflicts_df = dependencies.find_conflict_rows(
        staging_df, ["product_id"], "product_name", "id", "name_count"
    )
    return conflicts_df.orderBy(_ascending_sort_keys(*PRODUCT_KEY))


def order_country_conflict_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all staged rows whose order id has more than one country, sorted by order id and country."""
    conflicts_df = dependencies.find_conflict_rows(
        read_table(spark, data_dir, STAGING), ["order_id"], "country", "id"
    )
    return conflicts_df.drop("distinct_values").orderBy(
        _ascending_sort_keys("order_id", "country")
    )


def duplicate_line_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the lowest grain: return all staged rows with a duplicate order key and product id, listed together."""
    key = (*ORDER_KEY, "product_id")
    return dependencies.find_duplicate_rows(
        read_table(spark, data_dir, STAGING), key, "id", then_by=["row_id"]
    )


def superseded_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the order line versions that the load drops, each with the version that supersedes it."""
    return versions.find_superseded_versions(read_table(spark, data_dir, STAGING))


def latest_rule_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order lines where load order and source row number disagree on the latest version."""
    return versions.find_rule_disagreements(read_table(spark, data_dir, STAGING))


def customer_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's name, segment and market history, which is lost when only the latest row is kept."""
    return versions.build_customer_history(read_table(spark, data_dir, STAGING))


def reproducible_order_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign orders consecutive surrogate keys in business key order, so they match across runs and clusters."""
    keys_df = (
        filter_complete_rows(read_table(spark, data_dir, STAGING), ORDER_KEY)
        .select(*ORDER_KEY)
        .distinct()
    )
    return number_rows(keys_df, "der_order_id", ORDER_KEY).select(
        "der_order_id", *ORDER_KEY
    )


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group likely duplicate products that are transitively linked by shared ids or names."""
    return products.build_identity_groups(read_table(spark, data_dir, STAGING))


def match_product_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match all staged and stored product names to separate spelling variants from distinct articles."""
    tables = open_tables(spark, data_dir)
    return products.match_spellings(tables.read(STAGING), tables.read(PRODUCTS.table))


def approx_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of orders, products, order lines and each feed column in a single scan."""
    keys = {column: [column] for column in FEED_COLUMNS}
    keys |= {"order_key": ORDER_KEY, "product_key": PRODUCT_KEY, "line_key": LINE_KEY}
    return sketches.approx_distinct_keys(read_table(spark, data_dir, STAGING), keys)


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find customer, product and order ids that occur in at least `share` of the rows, without counting every key."""
    return sketches.find_heavy_hitters(
        read_table(spark, data_dir, STAGING), BUSINESS_IDS, share
    )
