"""A container for the four warehouse tables, and helpers that prepare staged rows for loading."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from orderloom.operators.constraints import filter_complete_rows
from orderloom.operators.latest import latest_per_key, deduplicate_hot_keys
from orderloom.schema import (
    ENTITIES,
    LINE_KEY,
    ORDER_KEY,
    ORDER_LINES,
    ORDERS,
    PRODUCT_KEY,
    PRODUCTS,
    Entity,
)
from orderloom.sources.tables import open_tables

# Source expressions for warehouse columns that are not a direct copy of the staging column of the same name.
_STAGING_COLUMN_EXPRS = {
    "sale_amt": "sales",
    "discount": "CAST(discount AS double)",
    "record_id": "id",
}


@dataclass(frozen=True)
class Warehouse:
    customers: DataFrame
    orders: DataFrame
    products: DataFrame
    order_lines: DataFrame

    @classmethod
    def of(cls, reader: Callable[[str], DataFrame]) -> Warehouse:
        """Build a Warehouse by calling `reader` with each table name."""
        return cls(**{entity.name: reader(entity.table) for entity in ENTITIES})

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Warehouse:
        return cls.of(open_tables(spark, folder).read)

    def __getitem__(self, entity: Entity) -> DataFrame:
        return getattr(self, entity.name)

    def save_bucketed(self, database: str, num_buckets: int) -> None:
        """Save the tables as new tables in a catalog database, bucketed by their join keys.

        Joins then never shuffle customers or products. As long as those are small enough to broadcast, orders and
        lines are not shuffled either.
        """
        for entity in ENTITIES:
            join_key = (ORDERS if entity is ORDER_LINES else entity).primary_key
            bucketed_writer = (
                self[entity]
                .repartition(num_buckets, join_key)
                .write.bucketBy(num_buckets, join_key)
                .sortBy(join_key)
            )
            bucketed_writer.saveAsTable(f"{database}.{entity.table}", format="parquet")


def filter_loadable_rows(staged_df: DataFrame) -> DataFrame:
    """Return the staged rows that have both a complete order key and a complete product key."""
    return filter_complete_rows(staged_df, LINE_KEY)


def get_latest_versions(
    staged_df: DataFrame, entity: Entity, *aggregates: Column
) -> DataFrame:
    """Return the latest loadable row for each natural key of `entity`. Nulls are not filled from older rows.

    Each row has the key, the entity's attributes, and file_id and record_id for lineage back to staging.
    """
    return latest_per_key(
        _select_versions(staged_df, entity), entity.natural_key, "version", *aggregates
    )


def latest_lines(
    staged_df: DataFrame,
    orders_df: DataFrame,
    products_df: DataFrame,
    include_natural_key: bool = False,
) -> DataFrame:
    """Return the latest version of each order line with its parent keys and, optionally, its natural key.

    Parent keys are joined first. This co-locates each order's rows, so deduplication needs no extra shuffle.
    """
    versions_df = deduplicate_hot_keys(
        _select_versions(staged_df, ORDER_LINES), LINE_KEY, "version"
    )
    # The version is derived from row_id and the staging id, so drop it here and recompute it after the two shuffles.
    projected_df = versions_df.selectExpr(
        "* EXCEPT (record_id, version)", "record_id AS id", "version.row_id"
    )
    keyed_df = with_parent_keys(projected_df, orders_df, products_df).selectExpr(
        "* EXCEPT (id, row_id)",
        "id AS record_id",
        f"{ORDER_LINES.latest.value} AS version",
    )
    dedup_key = (*ORDER_LINES.unique_key, *ORDER_KEY)
    if include_natural_key:
        return latest_per_key(keyed_df, dedup_key, "version")
    return latest_per_key(keyed_df.drop(*PRODUCT_KEY), dedup_key, "version").drop(
        *ORDER_KEY
    )


def _select_versions(staged_df: DataFrame, entity: Entity) -> DataFrame:
    columns = (*entity.natural_key, *entity.attributes, "file_id", "record_id")
    return filter_loadable_rows(staged_df).selectExpr(
        *(
            f"{_STAGING_COLUMN_EXPRS.get(column, column)} AS {column}"
            for column in columns
        ),
        f"{entity.latest.value} AS version",
    )


def _select_key_mapping(parent_df: DataFrame, entity: Entity) -> DataFrame:
    """Select a parent table's natural and surrogate keys, with a shuffle hash join hint to avoid sorting the lines."""
    return parent_df.select(*entity.key_columns).hint("shuffle_hash")


def with_parent_keys(
    lines_df: DataFrame, orders_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Look up der_order_id and der_product_id for each line by its natural key."""
    with_product_key_df = lines_df.join(
        _select_key_mapping(products_df, PRODUCTS), list(PRODUCT_KEY)
    )
    return with_product_key_df.join(
        _select_key_mapping(orders_df, ORDERS), list(ORDER_KEY)
    )


def with_natural_keys(
    lines_df: DataFrame, orders_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Look up the natural key of each stored line. Lines without a matching order or product are dropped."""
    return lines_df.join(_select_key_mapping(orders_df, ORDERS), "der_order_id").join(
        _select_key_mapping(products_df, PRODUCTS), "der_product_id"
    )
