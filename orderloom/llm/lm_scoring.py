"""Text scoring with a log-bilinear language model trained on the full corpus, plus a unigram baseline.

Texts are tokenized into ASCII-lowercased words followed by one end token. Each frequent word has its own symbol in
the neural model. Other words are hashed by suffix into shared symbols, whose probability is split using exact word
counts. The count table grows with the corpus, so only the most frequent words are broadcast and the rest are looked
up with a join, once per document. This keeps hot keys out of the shuffle. The join is salted to handle the remaining
skew, which comes from very long words and words that are frequent only in the texts being scored.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.documents import select_texts
from orderloom.llm.log_bilinear import Learner, LogBilinear
from orderloom.llm.ragged import (
    to_list_array,
    to_byte_buffers,
    list_sums,
    lengths_to_offsets,
    parent_indices,
)
from orderloom.llm.tasks import Batches, make_arrow_udf, map_batches, map_groups
from orderloom.llm.words import (
    SubstringHasher,
    Words,
    count_words,
    get_top_words,
    split_words,
)
from orderloom.operators.joins import join_with_skew_salting
from orderloom.sources.scratch import materialize

END_WORD, END_SYMBOL = "", 0
ENDING_BYTES, ENDING_BITS = 3, 10
MIN_SYMBOL_COUNT = 5
TOKENS_PER_LEARNER = 1_000_000
WEIGHT_BLOCKS, LEARNERS_PER_SUM = 64, 1024

# Longer words go through the rare-word join, which bounds the broadcast size in bytes as well as in words.
MAX_VOCABULARY_WORD_BYTES = 128

WEIGHT_SUMS_SCHEMA = "block int, learner int, tokens bigint, weights array<float>"
PARTIAL_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double,"
    " rare array<struct<word: string, repeats: int>>"
)


@dataclass(frozen=True)
class Vocabulary:
    """The end token and the most frequent words, with counts. The first `own_symbols` have dedicated symbols."""

    words: pa.Array
    counts: np.ndarray
    own_symbols: int

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's symbol ID and count (0 if out of vocabulary). `words` must be distinct.

        The vocabulary is looked up in `words`, not the reverse, because each call rehashes the side being searched.
        """
        word_indices = pc.index_in(self.words, words.cast(self.words.type))
        rank = np.full(len(words), len(self.words))
        rank[word_indices.drop_null().to_numpy()] = np.flatnonzero(
            word_indices.is_valid()
        )
        data, offsets = to_byte_buffers(
            pc.binary_replace_slice(words.cast(pa.binary()), 0, -ENDING_BYTES, b"")
        )
        suffix_symbols = self.own_symbols + SubstringHasher(data).buckets(
            offsets[:-1], offsets[1:], ENDING_BITS
        )
        return (
            np.where(rank < self.own_symbols, rank, suffix_symbols),
            np.append(self.counts, 0)[rank],
        )


@dataclass(frozen=True)
class Scorer:
    """The broadcast part of a language model. `masses` holds symbol counts, smoothed by adding 0.5 per word."""

    vocabulary: Vocabulary
    network: LogBilinear
    masses: np.ndarray
    base_total: float

    def score(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Score a batch, treating out-of-vocabulary words as unseen and returning them for a later count lookup."""
        tokens = _tokenize(batch["text"])
        symbols, counts = self.vocabulary.look_up(tokens.distinct)
        symbol_log_probs = self.network.log_probabilities(
            *_build_symbol_stream(tokens, symbols, self.network.context)
        ) / math.log(10)
        word_log_probs = np.log10((counts + 0.5) / self.masses[symbols])
        in_vocab = (counts > 0)[tokens.index]
        doc_word_keys = (
            parent_indices(tokens.offsets)[~in_vocab].astype(np.int64) << 32
            | tokens.index[~in_vocab]
        )
        doc_word_keys, term_freqs = np.unique(doc_word_keys, return_counts=True)
        words = tokens.distinct.take(doc_word_keys & 0xFFFFFFFF)
        rare_words = pa.StructArray.from_arrays(
            [words, term_freqs.astype(np.int32)], ["word", "repeats"]
        )
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(tokens.offsets),
                "n_known": list_sums(in_vocab, tokens.offsets),
                "base_score": list_sums(
                    np.log10((counts + 0.5) / self.base_total)[tokens.index],
                    tokens.offsets,
                ),
                "score": list_sums(
                    symbol_log_probs + word_log_probs[tokens.index], tokens.offsets
                ),
                "rare": to_list_array(
                    rare_words,
                    np.searchsorted(doc_word_keys >> 32, np.arange(len(batch) + 1)),
                ),
            }
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: the full word count table, the number of training tokens, and the bounded-size scorer."""

    counts: DataFrame
    train_tokens: int
    scorer: Scorer


def train_language_model(
    docs: DataFrame,
    max_symbols: int = 15_360,
    listed_words: int = 250_000,
    context: int = 4,
    embedding_dim: int = 16,
    num_rounds: int = 2,
) -> LanguageModel:
    """Train for one epoch on every token of `docs`. The parameters limit model size, never the training data.

    Documents are split by hash into `num_rounds` subsets. Each round trains model replicas on one subset, one per
    `TOKENS_PER_LEARNER` tokens (at least one), and averages their weights. The result does not depend on how `docs`
    is partitioned or ordered. Empty input produces a model in which every word is unseen.
    """
    texts = select_texts(docs)
    counts = count_words(texts, pc.ascii_lower)
    num_docs = texts.count()
    top_words = get_top_words(
        counts.filter(F.octet_length("word") <= MAX_VOCABULARY_WORD_BYTES), listed_words
    )
    top_counts = top_words["count"].to_numpy()
    vocabulary = Vocabulary(
        pa.concat_arrays(
            [pa.array([END_WORD]), top_words["word"].combine_chunks().cast(pa.string())]
        ),
        np.append(num_docs, top_counts),
        own_symbols=min(
            max_symbols, 1 + int(np.count_nonzero(top_counts >= MIN_SYMBOL_COUNT))
        ),
    )
    token_counts, distinct_counts = _symbol_totals(counts, vocabulary)
    train_tokens = int(token_counts.sum())
    # Each suffix bucket reserves mass for one unknown word, making it less likely than any known word in the bucket.
    masses = token_counts + 0.5 * np.where(
        np.arange(len(token_counts)) < vocabulary.own_symbols, 1, distinct_counts + 1
    )

    network = LogBilinear.untrained(masses, embedding_dim, context, seed=0)
    num_learners = max(1, train_tokens // (num_rounds * TOKENS_PER_LEARNER))
    for round_idx in range(num_rounds):
        round_texts = texts.filter(
            F.pmod(F.xxhash64("doc_id"), F.lit(num_rounds)) == round_idx
        )
        network = _train_and_average(
            _partition_by_learner(round_texts, num_learners),
            vocabulary,
            network,
            round_idx,
        )
    base_total = train_tokens + 0.5 * (int(distinct_counts.sum()) + 1)
    return LanguageModel(
        counts, train_tokens, Scorer(vocabulary, network, masses, base_total)
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each row's full text and return (doc_id, n_tokens, n_known, train_tokens, base_score, score).

    `score` is the text's log10 probability under the model. `base_score` is the same under a unigram model with
    add-0.5 smoothing and one unknown word. A null, empty or blank text contains only the end token. Rows with a null
    or duplicate doc_id are scored independently. Other columns are ignored, and empty input gives an empty result.
    """
    scorer_bc = docs.sparkSession.sparkContext.broadcast(model.scorer)
    partial_scores = map_batches(
        select_texts(docs),
        lambda batches: map(scorer_bc.value.score, batches),
        PARTIAL_SCORES_SCHEMA,
    )
    partial_scores = materialize(
        partial_scores.withColumn("row", F.monotonically_increasing_id()),
        "partial-scores",
    )
    corrections = (
        join_with_skew_salting(
            partial_scores.select("row", F.inline("rare")),
            model.counts,
            ["word"],
            ["row"],
        )
        .groupBy("row")
        .agg(
            F.sum("repeats").alias("found"),
            F.expr("sum(repeats * log10(2 * count + 1)) AS gain"),
        )
    )
    return partial_scores.join(corrections, "row", "left").selectExpr(
        "doc_id",
        "n_tokens",
        "n_known + coalesce(found, 0) AS n_known",
        f"{model.train_tokens}L AS train_tokens",
        "base_score + coalesce(gain, 0) AS base_score",
        "score + coalesce(gain, 0) AS score",
    )


def _tokenize(texts: pa.Array) -> Words:
    words = split_words(pc.ascii_lower(texts))
    return Words(
        pa.concat_arrays([words.distinct, pa.array([END_WORD], words.distinct.type)]),
        np.insert(words.index, words.offsets[1:], len(words.distinct)),
        words.offsets + np.arange(len(words.offsets)),
    )


def _build_symbol_stream(
    tokens: Words, symbols: np.ndarray, context: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated symbols and the token positions, left-padding each text with `context` end symbols."""
    positions = np.arange(len(tokens.index)) + context * (
        parent_indices(tokens.offsets) + 1
    )
    stream = np.full(len(positions) + context * len(tokens.offsets), END_SYMBOL)
    stream[positions] = symbols[tokens.index]
    return stream, positions


def _symbol_totals(counts: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Return the token count and distinct word count for each symbol."""
    spark = counts.sparkSession
    vocabulary_bc = spark.sparkContext.broadcast(vocabulary)
    symbol_udf = make_arrow_udf(
        spark,
        lambda words: pa.array(vocabulary_bc.value.look_up(words)[0], pa.int32()),
        "int",
    )
    grouped = counts.groupBy(symbol_udf("word")).agg(F.sum("count"), F.count("*"))
    symbols, *columns = (column.to_numpy() for column in grouped.toArrow().columns)
    totals = np.zeros((2, vocabulary.own_symbols + (1 << ENDING_BITS)), np.int64)
    totals[:, symbols] = columns
    totals[:, END_SYMBOL] = (
        vocabulary.counts[END_SYMBOL],
        vocabulary.counts[END_SYMBOL] > 0,
    )
    return totals


def _partition_by_learner(texts: DataFrame, num_learners: int) -> DataFrame:
    """Repartition texts into one partition per learner. A row hash determines both the partition and the order."""
    hashed = texts.select("text", F.xxhash64("doc_id", "text").alias("draw"))
    learner_id = F.pmod("draw", F.lit(num_learners)).cast("int")
    return (
        hashed.repartitionById(num_learners, learner_id)
        .sortWithinPartitions("draw")
        .select("text")
    )


def _train_and_average(
    texts: DataFrame, vocabulary: Vocabulary, start: LogBilinear, seed: int
) -> LogBilinear:
    """Train a replica of `start` per partition and return their token-weighted mean, aggregated in two stages."""
    state_bc = texts.sparkSession.sparkContext.broadcast((vocabulary, start))
    replicas = map_batches(
        texts,
        lambda batches: _train_replica(batches, *state_bc.value, seed),
        WEIGHT_SUMS_SCHEMA,
    )
    bucketed = replicas.withColumn("team", F.expr(f"learner DIV {LEARNERS_PER_SUM}"))
    partial_sums = map_groups(
        bucketed, ["block", "team"], _merge_weight_sums, WEIGHT_SUMS_SCHEMA
    )
    total = (
        map_groups(partial_sums, ["block"], _merge_weight_sums, WEIGHT_SUMS_SCHEMA)
        .toArrow()
        .sort_by("block")
    )
    if not len(total):
        return start
    return start.with_weights(
        pc.list_flatten(total["weights"]).to_numpy() / total["tokens"][0].as_py()
    )


def _train_replica(
    batches: Batches, vocabulary: Vocabulary, start: LogBilinear, seed: int
) -> Batches:
    partition_id = TaskContext.get().partitionId()
    learner = Learner(start, [seed, partition_id])
    for batch in batches:
        tokens = _tokenize(batch["text"])
        learner.learn(
            *_build_symbol_stream(
                tokens, vocabulary.look_up(tokens.distinct)[0], start.context
            )
        )
    if learner.symbols_seen:
        scaled_weights = learner.model.weights.ravel() * learner.symbols_seen
        for block_id, weights in enumerate(
            np.array_split(scaled_weights, WEIGHT_BLOCKS)
        ):
            yield _build_weight_sum_batch(
                block_id, partition_id, learner.symbols_seen, weights
            )


def _merge_weight_sums(sums: pa.Table) -> pa.Table:
    sums = sums.sort_by("learner")
    weights = (
        pc.list_flatten(sums["weights"])
        .to_numpy()
        .reshape(len(sums), -1)
        .sum(axis=0, dtype=np.float64)
    )
    block_id = sums["block"][0].as_py()
    learner_id = sums["learner"][0].as_py()
    num_tokens = pc.sum(sums["tokens"]).as_py()
    return pa.table(
        _build_weight_sum_batch(
            block_id, learner_id, num_tokens, weights.astype(np.float32)
        )
    )


def _build_weight_sum_batch(
    block_id: int, learner_id: int, num_tokens: int, weights: np.ndarray
) -> pa.RecordBatch:
    columns = [
        np.int32([block_id]),
        np.int32([learner_id]),
        [num_tokens],
        to_list_array(weights, lengths_to_offsets([len(weights)])),
    ]
    return pa.record_batch(columns, ["block", "learner", "tokens", "weights"])
