"""Toxicity classifier: averaged subword embeddings followed by a linear softmax (Joulin et al., EACL 2017).

Each text is represented as a bag of words and their character n-grams, so an unseen misspelling still shares most of
its embeddings with the intended word. The embeddings and the softmax are trained jointly on a bounded sample.
Scoring uses the full text and requires no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.documents import labelled_sample
from orderloom.llm.ragged import (
    to_byte_buffers,
    list_sums,
    lengths_to_offsets,
    parent_indices,
)
from orderloom.llm.tasks import make_arrow_udf
from orderloom.llm.words import SubstringHasher, split_words
from orderloom.operators.joins import create_literal_df
from orderloom.sources.scratch import materialize

BUCKET_BITS = 20
NGRAM_SIZES = (3, 4, 5)
WORD_BATCH_SIZE = 4096

# A subword's gradient is divided by its frequency plus this pseudocount, and must then exceed SHRINKAGE.
PRIOR_OCCURRENCES = 10
SHRINKAGE = 0.3

# Gradients are normalized by the remaining error, floored at this value so that training converges.
MIN_TOTAL_ERROR = 0.03
EMBEDDING_RATE, SOFTMAX_RATE = 100.0, 0.05


class SubwordBags:
    """Bag-of-subwords features for a batch of texts, stored as words per text and hashed n-grams per distinct word."""

    def __init__(self, texts: pa.Array):
        self._words = split_words(pc.utf8_lower(texts))
        vocabulary = self._words.distinct.cast(pa.string())
        starts = range(0, len(vocabulary) + 1, WORD_BATCH_SIZE)
        self._blocks = [
            _hash_subwords(vocabulary.slice(start, WORD_BATCH_SIZE)) for start in starts
        ]
        subword_counts = np.concatenate(
            [np.diff(offsets) for _, offsets in self._blocks]
        )
        self.sizes = np.maximum(
            list_sums(subword_counts[self._words.index], self._words.offsets), 1
        )

    def means(self, bucket_values: np.ndarray) -> np.ndarray:
        """Return the mean bucket value over each text's subwords, or 0 for a text without subwords."""
        word_sums = np.concatenate(
            [
                list_sums(bucket_values[buckets], offsets)
                for buckets, offsets in self._blocks
            ]
        )
        return list_sums(word_sums[self._words.index], self._words.offsets) / self.sizes

    def spread(self, text_values: np.ndarray) -> np.ndarray:
        """Apply the transpose of `means`: distribute each text's value across its subword buckets."""
        word_sums = np.zeros(len(self._words.distinct), np.float32)
        contributions = (text_values / self.sizes).astype(np.float32)
        np.add.at(
            word_sums,
            self._words.index,
            np.repeat(contributions, np.diff(self._words.offsets)),
        )
        bucket_values = np.zeros(1 << BUCKET_BITS, np.float32)
        for block_index, (buckets, offsets) in enumerate(self._blocks):
            block = word_sums[
                block_index * WORD_BATCH_SIZE : (block_index + 1) * WORD_BATCH_SIZE
            ]
            np.add.at(bucket_values, buckets, np.repeat(block, np.diff(offsets)))
        return bucket_values


def _hash_subwords(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of each `<word>` and its shorter character n-grams, along with per-word offsets."""
    data, byte_offsets = to_byte_buffers(
        pc.binary_join_element_wise("<", words, ">", "")
    )
    char_starts = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    offsets = np.searchsorted(char_starts, byte_offsets)
    word_index = parent_indices(offsets)
    start = np.arange(offsets[-1])
    word_end = offsets[word_index + 1]
    is_word_start = start == offsets[word_index]
    ends = np.column_stack([word_end, *(start + size for size in NGRAM_SIZES)])
    valid = ends <= (word_end - is_word_start)[:, None]
    valid[:, 0] = is_word_start
    counts = valid.sum(axis=1)
    starts = np.repeat(char_starts[:-1], counts)
    return (
        SubstringHasher(data).buckets(starts, char_starts[ends[valid]], BUCKET_BITS),
        lengths_to_offsets(counts)[offsets],
    )


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse embeddings (zero outside `buckets`) and a softmax layer over labels 0 and 1."""

    buckets: np.ndarray
    embeddings: np.ndarray
    softmax: np.ndarray
    bias: float = 0.0

    @property
    def contrast(self) -> np.ndarray:
        """The weight vector that projects an embedding to the log-odds of label 1."""
        return self.softmax[:, 1] - self.softmax[:, 0]

    def log_odds(self, bags: SubwordBags) -> np.ndarray:
        """Return each text's log-odds. Both layers are linear, so embeddings are projected before averaging."""
        projected = np.zeros(1 << BUCKET_BITS, np.float32)
        projected[self.buckets] = self.embeddings @ self.contrast
        return bags.means(projected) + self.bias

    def score(self, texts: pa.Array) -> np.ndarray:
        return _probability(self.log_odds(SubwordBags(texts)))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    max_bytes: int = 32 << 20,
    dimensions: int = 8,
    steps: int = 50,
) -> ToxicityModel:
    """Train on untruncated texts from `labelled_sample`, limited to `max_examples` texts and `max_bytes` in total.

    Label 1 means toxic. Each class gets half of each limit and half of the total weight, so scores assume balanced
    classes. If only one class has examples, every text gets that label. With no examples, every text scores 0.5.
    """
    sample = materialize(labelled_sample(docs, labels, max_examples), "examples")
    remaining_bytes = [max_bytes // 2] * 2
    doc_ids = []
    for _, doc_id, label, size in sorted(
        sample.select("draw", "doc_id", "label", F.octet_length("text")).collect()
    ):
        if size <= remaining_bytes[label]:
            remaining_bytes[label] -= size
            doc_ids.append((doc_id,))
    train_df = sample.join(
        F.broadcast(create_literal_df(docs.sparkSession, doc_ids, "doc_id bigint")),
        "doc_id",
    )
    examples = (
        train_df.select("doc_id", "label", F.make_valid_utf8("text").alias("text"))
        .toArrow()
        .sort_by("doc_id")
    )
    return _fit(
        SubwordBags(examples["text"].combine_chunks()),
        examples["label"].to_numpy(),
        dimensions,
        steps,
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, into: str = "score"
) -> DataFrame:
    """Add a column with the probability of label 1 (toxic) for each text. Texts are never truncated.

    A null, empty or blank text has no subwords and is scored from the bias alone. Identical texts get the same score.
    The row count is preserved and an existing `into` column is replaced. The model has at most one vector per bucket.
    """
    spark = docs.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    score_udf = make_arrow_udf(
        spark, lambda texts: pa.array(broadcast_model.value.score(texts)), "double"
    )
    return docs.withColumn(into, score_udf(F.make_valid_utf8("text")))


def _fit(
    bags: SubwordBags, labels: np.ndarray, dimensions: int, steps: int
) -> ToxicityModel:
    """Minimize cross-entropy with proximal gradient descent, updating both layers in every step.

    An insult is only a few subwords among thousands, and plain gradient descent would overfit to the rest. Each step
    therefore also shrinks the embeddings, so only those with a consistent signal stay nonzero. A step that increases
    the loss is rejected and the step size is halved.
    """
    direction = np.random.default_rng(0).normal(size=dimensions)
    softmax = np.outer(direction / np.linalg.norm(direction), [-0.5, 0.5])
    model = ToxicityModel(np.zeros(0, np.int64), np.zeros((0, dimensions)), softmax)
    class_counts = np.bincount(labels, minlength=2)
    if not class_counts.all():
        return replace(
            model, bias=float(np.log((class_counts[1] + 0.5) / (class_counts[0] + 0.5)))
        )

    weights = 0.5 / class_counts[labels]
    frequency = bags.spread(weights) + PRIOR_OCCURRENCES * np.median(
        (weights / bags.sizes)[labels == 1]
    )
    logits, step_size = np.zeros(len(labels)), 1.0

    def compute_loss(
        candidate: ToxicityModel, log_odds: np.ndarray, penalty: float
    ) -> float:
        norms = np.linalg.norm(candidate.embeddings, axis=1)
        return weights @ np.logaddexp(0, log_odds * (1 - 2 * labels)) + penalty * (
            frequency[candidate.buckets] @ norms
        )

    for _ in range(steps):
        errors = weights * (_probability(logits) - labels)
        total_error = max(np.abs(errors).sum(), MIN_TOTAL_ERROR)
        trial = _step(model, bags.spread(errors / total_error), frequency, step_size)
        new_logits = trial.log_odds(bags)
        shift = _find_bias_shift(new_logits, weights)
        penalty = SHRINKAGE * total_error * np.linalg.norm(model.contrast)
        if compute_loss(trial, new_logits + shift, penalty) <= compute_loss(
            model, logits, penalty
        ):
            model = replace(trial, bias=trial.bias + shift)
            logits = new_logits + shift
            step_size = min(1.0, step_size * 1.25)
        else:
            step_size /= 2
    return model


def _step(
    model: ToxicityModel, gradient: np.ndarray, frequency: np.ndarray, step_size: float
) -> ToxicityModel:
    """Take one descent step on both layers. `gradient` is with respect to each bucket's projected embedding."""
    scaled_grad = gradient / frequency
    buckets = np.union1d(model.buckets, np.flatnonzero(np.abs(scaled_grad) > SHRINKAGE))
    embeddings = np.outer(
        -step_size * EMBEDDING_RATE * scaled_grad[buckets],
        model.contrast / np.linalg.norm(model.contrast),
    )
    embeddings[np.searchsorted(buckets, model.buckets)] += model.embeddings
    norms = np.linalg.norm(embeddings, axis=1)
    threshold = step_size * EMBEDDING_RATE * SHRINKAGE
    active = norms > threshold
    softmax = model.softmax - step_size * SOFTMAX_RATE * np.outer(
        gradient[model.buckets] @ model.embeddings, [-1, 1]
    )
    return ToxicityModel(
        buckets[active],
        embeddings[active] * (1 - threshold / norms[active, None]),
        softmax,
        model.bias,
    )


def _find_bias_shift(log_odds: np.ndarray, weights: np.ndarray) -> float:
    """Find the optimal bias shift by bisection: the one that makes the weighted mean probability 0.5."""
    low, high = -log_odds.max(), -log_odds.min()
    for _ in range(40):
        mid = (low + high) / 2
        low, high = (
            (mid, high) if weights @ _probability(log_odds + mid) < 0.5 else (low, mid)
        )
    return float(low)


def _probability(log_odds: np.ndarray) -> np.ndarray:
    """Return the sigmoid of `log_odds`, i.e. a two-class softmax computed from the logit difference."""
    return np.exp(-np.logaddexp(0, -log_odds))
