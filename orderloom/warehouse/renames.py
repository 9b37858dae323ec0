"""Remap product names retired by consolidation. Source feeds still use them and must not reintroduce them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import join_with_skew_salting
from orderloom.operators.key_filter import KeyBloomFilter
from orderloom.schema import PRODUCT_KEY, RETIRED_PRODUCTS
from orderloom.sources.store import Draft, Snapshot


def apply_product_renames(staged_df: DataFrame, tables: Snapshot) -> DataFrame:
    """Replace retired product names in the staged rows with the current name for the same product id."""
    if RETIRED_PRODUCTS not in tables:
        return staged_df
    name_mapping_df = tables.read(RETIRED_PRODUCTS).selectExpr(
        "product_id", "old_product_name AS product_name", "product_name AS current_name"
    )
    bloom_filter = KeyBloomFilter(name_mapping_df, PRODUCT_KEY)
    joined_df = join_with_skew_salting(
        bloom_filter.candidates(staged_df), name_mapping_df, PRODUCT_KEY, ["id"], "left"
    )
    renamed_df = joined_df.withColumn(
        "product_name", F.coalesce("current_name", "product_name")
    )
    return bloom_filter.others(staged_df).union(renamed_df.select(*staged_df.columns))


def clear_retired_products(draft: Draft) -> None:
    """Drop the retired products table for a product rebuild, which reloads every staged name under a new key."""
    if RETIRED_PRODUCTS in draft:
        draft.forget(RETIRED_PRODUCTS)
