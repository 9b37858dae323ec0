"""Tokenization, hashing and counting of words, which are delimited by ASCII whitespace."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.ragged import list_sums, lengths_to_offsets
from orderloom.llm.tasks import Batches, map_batches
from orderloom.sources.scratch import materialize

# Two large odd constants: the polynomial hash base, and a multiplier that mixes the hash into the high bits.
HASH_BASE = 0x9E3779B97F4A7C15
HASH_MIXER = 0xBF58476D1CE4E5B9


class Words(NamedTuple):
    """Dictionary-encoded words for a batch of texts. Text i is `distinct[index[offsets[i]:offsets[i + 1]]]`."""

    distinct: pa.Array
    index: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Tokenize and dictionary-encode texts so each word is processed once per batch. Null texts have no words."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten()
    is_nonempty = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_nonempty).dictionary_encode()
    lengths = list_sums(is_nonempty, token_lists.offsets.to_numpy())
    return Words(
        encoded.dictionary, encoded.indices.to_numpy(), lengths_to_offsets(lengths)
    )


class SubstringHasher:
    """Hashes any substring of a byte array in constant time. Equal substrings get the same hash in any array."""

    def __init__(self, data: np.ndarray):
        powers = np.cumprod(np.full(len(data), HASH_BASE, np.uint64))
        self._sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(powers * data + powers)]
        )
        self._inverse_powers = np.cumprod(
            np.full(len(data) + 1, pow(HASH_BASE, -1, 2**64), np.uint64)
        )

    def buckets(
        self, starts: np.ndarray, ends: np.ndarray, num_bits: int
    ) -> np.ndarray:
        """Return a hash bucket in `[0, 2 ** num_bits)` for each substring."""
        hashes = (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]
        hashes ^= hashes >> 29
        hashes *= np.uint64(HASH_MIXER)
        return (hashes >> (64 - num_bits)).astype(np.int32)


def count_words(
    texts: DataFrame, preprocess: Callable[[pa.Array], pa.Array]
) -> DataFrame:
    """Return a (word, count) scratch table for the preprocessed `text` column, pre-aggregating before the shuffle."""

    def count_per_batch(batches: Batches) -> Batches:
        for batch in batches:
            words = split_words(preprocess(batch["text"]))
            yield pa.record_batch(
                {"word": words.distinct, "count": np.bincount(words.index)}
            )

    partial_counts = map_batches(
        texts.select("text"), count_per_batch, "word string, count bigint"
    )
    return materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")), "word-counts"
    )


def get_top_words(counts: DataFrame, limit: int) -> pa.Table:
    """Return the top `limit` rows of `count_words`, ordered by descending count and then by word.

    A power-of-two histogram is used to filter out the long tail of rare words before sorting.
    """
    histogram = (
        counts.groupBy((F.length(F.bin("count")) - 1).alias("power")).count().collect()
    )
    min_count = num_candidates = 0
    for power, num_words in sorted(histogram, reverse=True):
        if num_candidates < limit:
            min_count = 2**power
            num_candidates = num_candidates + num_words
    return (
        counts.filter(F.col("count") >= min_count)
        .orderBy(F.desc("count"), "word")
        .limit(limit)
        .toArrow()
    )
