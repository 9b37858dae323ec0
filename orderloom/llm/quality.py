"""Document quality classification by similarity-weighted k-nearest neighbours in a latent semantic (LSA) space.

The space is the truncated SVD of the TF-IDF matrix of a bounded labelled sample. Features include both words and word
forms, since word shape and repetition signal quality at least as much as vocabulary does. The sample's vectors are
broadcast, and each full text is compared with all of them by exact search, one block at a time, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.documents import labelled_sample
from orderloom.llm.ragged import (
    to_binary_array,
    to_byte_buffers,
    list_sums,
    parent_indices,
)
from orderloom.llm.tasks import make_arrow_udf
from orderloom.llm.words import SubstringHasher, Words, split_words

WORD_HASH_BITS = 10
LENGTH_BUCKET_BOUNDS = (2, 4, 7, 16)
CASES, SYMBOL_LEVELS, RECURRENCES = 3, 4, 4
NUM_WORD_FORMS = (len(LENGTH_BUCKET_BOUNDS) + 1) * CASES * SYMBOL_LEVELS * RECURRENCES
NUM_TERMS = NUM_WORD_FORMS + (1 << WORD_HASH_BITS)
TEXTS_AT_ONCE, COSINE_ROWS_AT_ONCE = 1024, 64

# Votes are weighted by cosine similarity raised to this power, so a few close neighbours outweigh many distant ones.
VOTE_SHARPNESS = 16

_IS_SYMBOL = np.array([byte < 128 and not chr(byte).isalpha() for byte in range(256)])


@dataclass(frozen=True)
class QualityModel:
    """A fitted k-NN model: IDF weights, SVD components, and the labelled examples as unit vectors."""

    idf: np.ndarray
    axes: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Return each text's unit vector in the latent space, or a zero vector if it has no words."""
        return np.concatenate(
            [
                _normalize_rows(_tf_idf(block, self.idf) @ self.axes)
                for block in _frequency_blocks(texts)
            ]
        )

    def score(self, texts: pa.Array) -> np.ndarray:
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        return np.concatenate(
            [
                self._vote(block)
                for block in _row_blocks(self.embed(texts), COSINE_ROWS_AT_ONCE)
            ]
        )

    def _vote(self, vectors: np.ndarray) -> np.ndarray:
        similarities = vectors @ self.examples.T
        k = min(self.neighbours, len(self.labels))
        cutoffs = np.maximum(
            np.partition(similarities, -k, axis=1)[:, -k], np.finfo(np.float32).tiny
        )
        rows, cols = np.divmod(
            np.flatnonzero(similarities >= cutoffs[:, None]), len(self.labels)
        )
        weights = similarities[rows, cols].astype(np.float64) ** VOTE_SHARPNESS
        positive, total = (
            np.bincount(rows, votes, len(vectors))
            for votes in (weights * self.labels[cols], weights)
        )
        return positive / np.where(total > 0, total, 1)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 16_000,
    dimensions: int = 64,
    neighbours: int = 9,
) -> QualityModel:
    """Train the model on at most `max_examples` full texts chosen by `labelled_sample`. Label 1 means high quality.

    `max_examples` also limits how much data is collected and broadcast, regardless of text length.
    """

    def featurize(texts: pa.Array) -> pa.Array:
        rows = np.concatenate(list(_frequency_blocks(texts)))
        return to_binary_array(
            rows.ravel().view(np.uint8),
            np.arange(len(rows) + 1) * NUM_TERMS * rows.itemsize,
        ).cast("binary")

    terms = make_arrow_udf(docs.sparkSession, featurize, "binary")(
        F.make_valid_utf8("text")
    ).alias("terms")
    sample = (
        labelled_sample(docs, labels, max_examples)
        .select("doc_id", "label", terms)
        .toArrow()
        .sort_by("doc_id")
    )
    frequencies = (
        to_byte_buffers(sample["terms"].combine_chunks())[0]
        .view(np.float16)
        .reshape(-1, NUM_TERMS)
    )
    return _fit(frequencies, sample["label"].to_numpy(), dimensions, neighbours)


def score_quality(
    docs: DataFrame, model: QualityModel, into: str = "score"
) -> DataFrame:
    """Add a score from 0 to 1: the similarity-weighted fraction of each text's nearest neighbours with label 1.

    All neighbours tied at rank k are included, and only positive cosine similarities count. Null, empty and blank
    texts have no neighbours and score 0; a model without examples scores every text 0.5. Identical texts get the same
    score. Returns one row per input row, overwriting the `into` column if it exists.
    """
    spark = docs.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    score_udf = make_arrow_udf(
        spark, lambda texts: pa.array(broadcast_model.value.score(texts)), "double"
    )
    return docs.withColumn(into, score_udf(F.make_valid_utf8("text")))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Return the rows that score at least `threshold`, with all columns unchanged."""
    scored = score_quality(docs.select("text", F.struct("*").alias("row")), model)
    return scored.filter(F.col("score") >= threshold).select("row.*")


def _fit(
    frequencies: np.ndarray, labels: np.ndarray, dimensions: int, neighbours: int
) -> QualityModel:
    blocks = _row_blocks(frequencies, TEXTS_AT_ONCE)
    doc_frequencies = sum(np.count_nonzero(block, axis=0) for block in blocks)
    idf = (1 + np.log((1 + len(labels)) / (1 + doc_frequencies))).astype(np.float32)
    gram = np.zeros((NUM_TERMS, NUM_TERMS))
    for block in blocks:
        weighted = _tf_idf(block, idf)
        gram += weighted.T @ weighted
    axes = (
        np.linalg.eigh(gram)
        .eigenvectors[:, ::-1][:, : min(dimensions, len(labels))]
        .astype(np.float32)
    )
    examples = np.concatenate(
        [_normalize_rows(_tf_idf(block, idf) @ axes) for block in blocks]
    )
    return QualityModel(idf, axes, examples, labels.astype(np.float32), neighbours)


def _frequency_blocks(texts: pa.Array) -> Iterator[np.ndarray]:
    return (
        _term_frequencies(texts.slice(start, TEXTS_AT_ONCE))
        for start in range(0, len(texts) or 1, TEXTS_AT_ONCE)
    )


def _term_frequencies(texts: pa.Array) -> np.ndarray:
    """Return sqrt(term count / word count) for each text. Every word contributes one form and one hashed term."""
    words = split_words(texts)
    text_idx = parent_indices(words.offsets).astype(np.int64)
    data, offsets = to_byte_buffers(pc.utf8_lower(words.distinct))
    hashed = (
        NUM_WORD_FORMS
        + SubstringHasher(data).buckets(offsets[:-1], offsets[1:], WORD_HASH_BITS)[
            words.index
        ]
    )
    forms = _encode_word_shapes(words.distinct)[
        words.index
    ] * RECURRENCES + _classify_repetitions(words, text_idx)
    counts = sum(
        np.bincount(text_idx * NUM_TERMS + term, minlength=len(texts) * NUM_TERMS)
        for term in (forms, hashed)
    )
    return np.sqrt(
        counts.reshape(-1, NUM_TERMS) / np.maximum(np.diff(words.offsets), 1)[:, None]
    ).astype(np.float16)


def _encode_word_shapes(words: pa.Array) -> np.ndarray:
    """Encode each word's length bucket, case and digit/punctuation count (none, one, several, all) as an integer."""
    data, offsets = to_byte_buffers(words)
    length = np.digitize(pc.utf8_length(words).to_numpy(), LENGTH_BUCKET_BOUNDS)
    case = np.asarray(pc.utf8_is_lower(words)) + 2 * np.asarray(pc.utf8_is_upper(words))
    symbols = list_sums(_IS_SYMBOL[data], offsets)
    return (length * CASES + case) * SYMBOL_LEVELS + np.where(
        symbols == np.diff(offsets), 3, np.minimum(symbols, 2)
    )


def _classify_repetitions(words: Words, text_idx: np.ndarray) -> np.ndarray:
    """Classify how each word repeats within its text.

    0 = first occurrence, 1 = seen before, 2 = continues a repeated passage, 3 = same as the previous word.
    """
    positions = np.arange(len(text_idx))
    by_word = np.sort(words.index.astype(np.int64) << 32 | positions) & 0xFFFFFFFF
    curr, prev = by_word[1:], by_word[:-1]
    gap = np.zeros(len(text_idx), np.int64)
    gap[curr] = (curr - prev) * (
        (words.index[curr] == words.index[prev]) & (text_idx[curr] == text_idx[prev])
    )
    return np.select([gap == 0, gap == 1, gap == np.roll(gap, 1)], [0, 3, 2], 1)


def _tf_idf(frequencies: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Compute TF-IDF, normalizing form and word features separately so they weigh equally in cosine similarity."""
    return np.hstack(
        [
            _normalize_rows(part)
            for part in np.hsplit(frequencies * idf, [NUM_WORD_FORMS])
        ]
    )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def _row_blocks(matrix: np.ndarray, block_size: int) -> list[np.ndarray]:
    return np.split(matrix, range(block_size, len(matrix), block_size))
