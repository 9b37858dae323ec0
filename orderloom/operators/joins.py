"""Join and union helpers that Spark does not provide out of the box."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from orderloom.operators.key_filter import KeyBloomFilter
from orderloom.sources.scratch import materialize

SALT, SALT_MASK = "_salt", "_salts"
NUM_SALT_BUCKETS = 64
MAX_BROADCAST_ROWS = 1_000_000

# A hash bucket is skewed when its row count exceeds both CROWDING times the average and LEAST_PIECE_ROWS.
KEY_BUCKETS = 1 << 16
CROWDING = 4
LEAST_PIECE_ROWS = 1000


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def inline_literal_rows(rows: Iterable[Sequence], schema: str) -> Column:
    """Return a generator column that expands each input row into one row per entry of a small literal list."""
    struct = StructType.fromDDL(schema)
    rows_json = json.dumps([dict(zip(struct.names, row)) for row in rows])
    return F.inline(F.from_json(F.lit(rows_json), ArrayType(struct)))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few literal rows. Unlike `createDataFrame`, this starts no Python workers."""
    return spark.range(1, numPartitions=1).select(inline_literal_rows(rows, schema))


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if it has at most `MAX_BROADCAST_ROWS` rows.

    Spark's own threshold is too conservative for file lists: exceeding it would shuffle the files' entire contents.
    """
    return F.broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df


def make_key_filter(
    keys_df: DataFrame, keys: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Build a semi-join filter on the `keys` of the stored table `keys_df`, broadcast if small to avoid a shuffle."""
    lookup_df = broadcast_if_small(keys_df.select(*keys), keys_df.count())
    return lambda df: df.join(lookup_df, list(keys), "left_semi").select(*df.columns)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the key columns from `left`.

    Also use this to join a DataFrame to its own aggregate. A plain join would reuse the aggregate's partitioning,
    and adaptive query execution (AQE) splits a hot key only if both sides come directly from a shuffle, as here.
    """
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggs: Mapping[str, Column],
    salt_columns: Sequence[str],
    having: Column | None = None,
) -> DataFrame:
    """Add group-level aggregates to each row, keeping only the groups that satisfy `having`.

    A window function would process each group in a single task. Instead, each row gets one of 64 salts by hashing
    `salt_columns`, which should vary within a group. The aggregation records each group's salts in a bitmask, and
    its results are replicated to those salts only. A skewed group is joined in 64 splits, which AQE can split
    further, while a group of two rows needs at most two copies.

    Null is treated as a regular key value.
    """
    salted_df = with_salt(df, salt_columns)
    agg_df = explode_salts(
        salted_df.groupBy(*keys).agg(
            *(agg.alias(name) for name, agg in aggs.items()), salt_bitmask()
        )
    )
    if having is not None:
        # Materializing exposes the filtered size, so Spark can broadcast a small result and avoid a shuffle.
        # For a larger result, the Bloom filter still drops rows of excluded groups before the shuffle.
        agg_df = materialize(agg_df.filter(having), "groups")
        salted_df = KeyBloomFilter(agg_df, keys).candidates(salted_df)
    return join_null_safe(salted_df, agg_df, [*keys, SALT]).drop(SALT)


def look_up(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join `df` to a lookup table with unique keys, salted as in `with_group_aggregates`. Scans `df` twice.

    This handles key skew without relying on AQE, which may not apply to cached or streaming plans.
    """
    salted_df = with_salt(df, salt_columns)
    replicated_df = explode_salts(
        salted_df.groupBy(*keys).agg(salt_bitmask()).join(lookup_df, list(keys))
    )
    return join_null_safe(salted_df, replicated_df, [*keys, SALT], how).drop(SALT)


def join_with_skew_salting(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left join, salting only the hot keys of `left`. Scans `left` twice. Null keys never match.

    When most keys are rare, this shuffles less than `look_up`, which aggregates every distinct key. Rows are
    counted in `KEY_BUCKETS` hash buckets, which bounds the size of the counts and their broadcast. A skewed bucket
    gets salts in proportion to its row count and its rows in `right` are replicated to each salt, so `right` grows
    by about 25% at most. The join keys must have the same types on both sides.
    """
    bucket = key_bucket(keys)
    skewed_buckets = find_skewed_buckets(left, keys)
    num_salts = F.coalesce("_pieces", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        bucketed_df = df.withColumn("_bucket", bucket).join(
            F.broadcast(skewed_buckets), "_bucket", "left"
        )
        return bucketed_df.withColumn(SALT, salt).drop("_bucket", "_pieces")

    salted_df = add_salt(left, F.pmod(F.hash(*salt_columns), num_salts))
    replicated_df = add_salt(right, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return salted_df.join(replicated_df, [*keys, SALT], how).drop(SALT)


def key_bucket(keys: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(KEY_BUCKETS))


def find_skewed_buckets(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each skewed `key_bucket` as `_bucket`, with the number of splits it needs as `_pieces`."""
    bucket_counts = materialize(
        df.groupBy(key_bucket(keys).alias("_bucket")).count(), "key-loads"
    )
    rows_per_split = max(
        LEAST_PIECE_ROWS,
        CROWDING * (bucket_counts.agg(F.sum("count")).first()[0] or 0) / KEY_BUCKETS,
    )
    return bucket_counts.select(
        "_bucket", F.ceil(F.col("count") / rows_per_split).alias("_pieces")
    ).filter("_pieces > 1")


def with_salt(df: DataFrame, salt_columns: Sequence[str]) -> DataFrame:
    return df.withColumn(SALT, F.pmod(F.hash(*salt_columns), F.lit(NUM_SALT_BUCKETS)))


def salt_bitmask() -> Column:
    """Return an aggregate expression that encodes the salts present in a group as a bitmask."""
    return F.expr(f"bit_or(shiftleft(1L, {SALT}))").alias(SALT_MASK)


def explode_salts(groups_df: DataFrame) -> DataFrame:
    """Explode each group into one row per salt set in its `salt_bitmask`."""
    salt = F.expr(
        f"explode(filter(sequence(0, {NUM_SALT_BUCKETS - 1}), salt -> getbit({SALT_MASK}, salt) = 1))"
    )
    return groups_df.withColumn(SALT, salt).drop(SALT_MASK)
