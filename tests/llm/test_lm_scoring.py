import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from orderloom.llm import duckdb_sql, lm_scoring, queries
from orderloom.llm.log_bilinear import CLASS_SIZE, Learner, LogBilinear
from orderloom.operators.joins import SALT
from tests.compare import assert_matches, get_physical_plan, collect_sorted_rows
from tests.llm.corpus import (
    VOCABULARY,
    documents,
    make_edge_case_rows,
    make_text,
    read_sample_table,
    run_reference_sql,
)


def make_predictable_text(seed):
    """Generate synthetic text in which each word determines the next."""
    return " ".join(VOCABULARY[(seed + step) % 40] for step in range(100))


def reference_tokenize(text):
    return [*(text or "").encode().lower().split(), b" end"]


@pytest.mark.parametrize("dimensions", [15, 16])
def test_contrastive_learning_recovers_normalized_probabilities(dimensions):
    rng = np.random.default_rng(0)
    stream = np.cumsum(rng.choice([1, 2], 150_000, p=[0.8, 0.2])) % 6 * 50
    learner = Learner(
        LogBilinear.untrained(np.bincount(stream) + 0.5, dimensions, context=2, seed=0),
        [0],
    )
    learner.learn(stream, np.arange(2, len(stream)))
    continuations = np.array([[0, 50, symbol] for symbol in range(251)]).ravel()
    probs = np.exp(
        learner.model.log_probabilities(
            continuations, np.arange(2, len(continuations), 3)
        )
    )
    assert probs.sum() == pytest.approx(1, abs=1e-5)
    assert probs[[100, 150]] == pytest.approx([0.8, 0.2], abs=0.06)


@pytest.mark.parametrize("scale", [0.3, 4])
def test_log_probabilities_match_two_level_softmax_even_with_large_logits(scale):
    rng = np.random.default_rng(0)
    model = LogBilinear.untrained(rng.random(3 * CLASS_SIZE), 5, context=2, seed=0)
    model = model.with_weights(rng.normal(0, scale, model.weights.shape))
    stream = rng.integers(3 * CLASS_SIZE, size=300)
    positions = np.arange(2, 300)
    unigram_by_class = model.unigram.reshape(3, -1)
    expected = []
    for symbol, predicted in zip(
        stream[positions], model.predict(stream, positions)[2].astype(np.float64)
    ):
        logits = model.outcomes @ predicted + np.log(
            np.append(unigram_by_class, unigram_by_class.sum(axis=1))
        )
        class_id, member_id = divmod(symbol, CLASS_SIZE)
        levels = (logits[-3:], class_id), (
            logits[class_id * CLASS_SIZE :][:CLASS_SIZE],
            member_id,
        )
        expected.append(
            sum(
                scores[target] - np.logaddexp.reduce(scores)
                for scores, target in levels
            )
        )
    assert model.log_probabilities(stream, positions) == pytest.approx(
        expected, rel=1e-4, abs=1e-3
    )


def test_oov_words_share_symbol_by_three_byte_suffix():
    vocabulary = lm_scoring.Vocabulary(
        pa.array([lm_scoring.END_WORD]), np.array([1]), own_symbols=1
    )
    symbols = vocabulary.look_up(pa.array(["walking", "ing", "café", "fé", "ng", "g"]))[
        0
    ].tolist()
    assert [symbols.index(symbol) for symbol in symbols] == [0, 0, 2, 2, 4, 5]


def test_averaged_model_prefers_training_word_order(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "TOKENS_PER_LEARNER", 10_000)
    monkeypatch.setattr(lm_scoring, "LEARNERS_PER_SUM", 2)
    model = lm_scoring.train_language_model(
        documents(
            spark, [(doc_id, make_predictable_text(doc_id)) for doc_id in range(800)]
        )
    )
    shuffled = " ".join(random.Random(0).sample(make_predictable_text(7).split(), 100))
    scores_df = lm_scoring.score_texts(
        documents(spark, [(1, make_predictable_text(7)), (2, shuffled)]), model
    )
    (_, base_score, ordered_score), (_, shuffled_base_score, shuffled_score) = (
        collect_sorted_rows(scores_df, "doc_id", "base_score", "score")
    )
    assert base_score == pytest.approx(shuffled_base_score)
    assert shuffled_score < base_score < 4 * ordered_score


@pytest.mark.parametrize("tokens_per_learner", [5_000, lm_scoring.TOKENS_PER_LEARNER])
def test_training_is_independent_of_partitioning(
    spark, monkeypatch, tokens_per_learner
):
    monkeypatch.setattr(lm_scoring, "TOKENS_PER_LEARNER", tokens_per_learner)
    docs_df = documents(
        spark, [(doc_id, make_predictable_text(doc_id)) for doc_id in range(400)]
    )
    coalesced_model, repartitioned_model = (
        lm_scoring.train_language_model(df)
        for df in (docs_df.coalesce(1), docs_df.repartition(7))
    )
    assert np.array_equal(
        coalesced_model.scorer.network.weights,
        repartitioned_model.scorer.network.weights,
    )


def test_first_word_probabilities_sum_to_one(spark):
    texts = [make_text(doc_id, 5) + f" rare{doc_id}" for doc_id in range(300)]
    scorer = lm_scoring.train_language_model(
        documents(spark, list(enumerate(texts)))
    ).scorer
    symbols, counts = scorer.vocabulary.look_up(scorer.vocabulary.words)
    stream = np.array(
        [[0, 0, 0, 0, symbol] for symbol in range(len(scorer.masses))]
    ).ravel()
    prob_per_count = (
        np.exp(scorer.network.log_probabilities(stream, np.arange(4, len(stream), 5)))
        / scorer.masses
    )
    oov_prob = 0.5 * prob_per_count[scorer.vocabulary.own_symbols :].sum()
    assert prob_per_count[symbols] @ (counts + 0.5) + oov_prob == pytest.approx(
        1, abs=1e-5
    )
    rare_score, oov_score = scorer.score(
        pa.record_batch({"doc_id": [1, 2], "text": ["rare7", "qxzre7"]})
    )["score"]
    assert oov_score.as_py() == pytest.approx(rare_score.as_py() - math.log10(3))


def test_broadcast_and_join_scoring_agree_on_edge_cases(
    spark, odd_docs, like_a_cluster
):
    train_rows = make_edge_case_rows()[:8] + make_edge_case_rows()[-2:-1]
    train_df = documents(spark, train_rows)
    broadcast_rows, joined_rows = (
        collect_sorted_rows(
            lm_scoring.score_texts(
                odd_docs,
                lm_scoring.train_language_model(train_df, 2, max_broadcast_words),
            )
        )
        for max_broadcast_words in (1000, 1)
    )
    counts = Counter(
        token for _, text in train_rows for token in reference_tokenize(text)
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    text_by_id = dict(make_edge_case_rows())
    assert Counter(row[0] for row in joined_rows) == Counter(
        doc_id for doc_id, _ in make_edge_case_rows()
    )
    for row, joined_row in zip(broadcast_rows, joined_rows, strict=True):
        tokens = reference_tokenize(text_by_id[row[0]])
        base_score = sum(
            math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens
        )
        assert row[1:5] == (
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            pytest.approx(base_score),
        )
        assert row == pytest.approx(joined_row) and -math.inf < row[5] < 0


def test_salts_join_when_rare_training_word_is_skewed_in_scoring(
    spark, like_a_cluster, written_plans
):
    model = lm_scoring.train_language_model(
        documents(spark, [(1, "common common seldom")]), listed_words=1
    )
    scores_df = lm_scoring.score_texts(
        documents(spark, [(doc_id, "seldom unseen") for doc_id in range(5000)]), model
    )
    base_score = math.log10(1.5 / 6 * 0.5 / 6 * 1.5 / 6)
    assert collect_sorted_rows(scores_df.groupBy("n_known", "base_score").count()) == [
        (2, pytest.approx(base_score), 5000)
    ]
    assert re.search(
        rf"hashpartitioning\(word#\d+, {SALT}#", get_physical_plan(scores_df)
    )


def test_model_trained_on_empty_corpus_has_no_known_words(odd_docs, no_docs):
    model = lm_scoring.train_language_model(no_docs)
    scores = lm_scoring.score_texts(odd_docs, model).collect()
    assert {(row.n_known, row.train_tokens, row.base_score) for row in scores} == {
        (0, 0, 0.0)
    }
    assert all(-math.inf < row.score < 0 for row in scores)
    assert lm_scoring.score_texts(no_docs, model).collect() == []


def test_job_baseline_matches_reference_and_model_beats_it_on_held_out_documents(
    spark, sample_dir
):
    docs = read_sample_table(sample_dir, "documents")
    scores_df = queries.language_model_scores(spark, sample_dir)
    train_ids = [
        doc_id
        for doc_id in docs["doc_id"].to_pylist()
        if zlib.crc32(b"%d" % doc_id) % 5 != 1
    ]
    expected = run_reference_sql(
        duckdb_sql.UNIGRAM_SCORES,
        documents=docs,
        training=pa.table({"doc_id": train_ids}),
    )
    assert_matches(scores_df, expected, tolerance=1e-10)
    base_score, score = (
        scores_df.filter("held_out").groupBy().sum("base_score", "score").first()
    )
    assert score > 0.95 * base_score
