"""Bloom filtering that keeps non-matching rows out of a join's shuffle, for key sets of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTER_WORDS = 1 << 20


class KeyBloomFilter:
    """A Bloom filter over the `keys` in `keys_df`, stored as a broadcast table of at most `FILTER_WORDS` longs.

    It splits a DataFrame without a shuffle, and rows with the same key always land on the same side. Null is treated
    as a regular key value. The false positive rate is about 1% at 5 million keys and 50% at 35 million, so an exact
    check must follow.
    """

    def __init__(self, keys_df: DataFrame, keys: Sequence[str]):
        dtypes = dict(keys_df.dtypes)
        hash_sql = (
            "xxhash64("
            + ", ".join(f"try_cast(`{key}` AS {dtypes[key]})" for key in keys)
            + ")"
        )
        mask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
            for shift in (40, 46, 52)
        )
        self._word = F.expr(f"pmod({hash_sql}, {FILTER_WORDS})")
        self._bits = F.expr(mask_sql)
        self._words = F.broadcast(
            keys_df.groupBy(self._word.alias("_word")).agg(
                F.bit_or(self._bits).alias("_bits")
            )
        )

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter, including false positives."""
        return df.join(self._words, self._passes(), "left_semi")

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter (the complement of `candidates`)."""
        return df.join(self._words, self._passes(), "left_anti")

    def _passes(self) -> Column:
        return (F.col("_word") == self._word) & (
            F.col("_bits").bitwiseAND(self._bits) == self._bits
        )


def bloom_anti_join(
    df: DataFrame, exclude_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Anti join using a Bloom filter so that most retained rows skip the shuffle. Scans both sides twice."""
    bloom_filter = KeyBloomFilter(exclude_df, keys)
    false_positives = bloom_filter.candidates(df).join(
        exclude_df.select(*keys), list(keys), "left_anti"
    )
    return bloom_filter.others(df).unionByName(false_positives)


def find_duplicate_candidates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows with duplicate `keys`, plus false positives. Scans `df` twice without shuffling full rows.

    Keys containing strings are counted by hash. A single bigint key uses one bitmask per range of 64 values; a range
    contains duplicates if it has fewer set bits than rows. Other keys are about as small as a hash, so `df` is
    returned unfiltered.
    """
    key_types = [dtype for _, dtype in df.select(*keys).dtypes]
    if "string" in key_types:
        group_id = F.xxhash64(*keys)
        distinct_count = F.lit(1)
    elif key_types == ["bigint"]:
        group_id = F.shiftright(keys[0], 6)
        distinct_count = F.expr(
            f"bit_count(bit_or(shiftleft(1L, int(`{keys[0]}` & 63))))"
        )
    else:
        return df
    tagged_df = df.withColumn("_group", group_id)
    duplicate_groups = (
        tagged_df.groupBy("_group")
        .agg((F.count("*") > distinct_count).alias("_repeats"))
        .filter("_repeats")
    )
    return (
        KeyBloomFilter(duplicate_groups, ["_group"])
        .candidates(tagged_df)
        .drop("_group")
    )
