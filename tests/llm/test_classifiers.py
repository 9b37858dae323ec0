import zlib

import numpy as np
import pyarrow as pa
import pytest

from orderloom.llm import quality, queries, toxicity
from orderloom.llm.documents import labelled_sample
from tests.compare import get_physical_plan, collect_sorted_rows
from tests.llm.corpus import (
    documents,
    held_out_positive_rates,
    labels,
    make_edge_case_rows,
    make_text,
)


def make_toxic_text(seed, insult):
    """Generate synthetic text containing the given mild insult twice."""
    return f"{make_text(seed, 30)} {insult} {make_text(-seed, 30)} {insult}"


def make_low_quality_text(seed):
    """Generate synthetic low-quality text: all caps with exclamation marks, or runs of repeated words."""
    words = make_text(seed, 12).split()
    return (
        " ".join(f"{word.upper()}!!" for word in words * 5)
        if seed % 2
        else " ".join(sorted(words * 5))
    )


@pytest.fixture(scope="module")
def toxicity_model(spark):
    rows = [
        (
            doc_id,
            (
                make_toxic_text(doc_id, "nincompoop")
                if doc_id % 4 == 0
                else make_text(doc_id)
            ),
        )
        for doc_id in range(1, 400)
    ]
    return toxicity.train_toxicity_model(
        documents(spark, rows),
        labels(spark, [(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in rows]),
    )


@pytest.fixture(scope="module")
def quality_model(spark):
    rows = [
        (doc_id, make_text(doc_id) if doc_id % 3 else make_low_quality_text(doc_id))
        for doc_id in range(150)
    ]
    return quality.train_quality_model(
        documents(spark, rows),
        labels(spark, [(doc_id, int(doc_id % 3 > 0)) for doc_id, _ in rows]),
    )


def test_labelled_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    docs_df = documents(spark, [(doc_id, "text") for doc_id in range(1000)])
    labels_df = labels(
        spark,
        [(doc_id, int(doc_id < 30)) for doc_id in range(2000)]
        + [(None, 1), (40, None), (41, 7), (0, 0)],
    )
    first_sample, second_sample = (
        collect_sorted_rows(
            labelled_sample(docs_df.repartition(n), labels_df, 100), "doc_id", "label"
        )
        for n in (1, 5)
    )
    assert first_sample == second_sample
    assert np.bincount([label for _, label in first_sample]).tolist() == [50, 30]


def test_subword_bags_include_words_and_ngrams_and_spread_is_transpose_of_means():
    bags = toxicity.SubwordBags(
        pa.array(
            [
                "a",
                "éb",
                "ABC abc",
                None,
                make_text(1, 9000, list(map(str, range(6000)))),
            ]
        )
    )
    assert bags.sizes[:3].tolist() == [1, 3, 12]
    rng = np.random.default_rng(0)
    bucket_values = rng.random(1 << toxicity.BUCKET_BITS)
    text_values = rng.random(5)
    assert bags.means(bucket_values) @ text_values == pytest.approx(
        bags.spread(text_values) @ bucket_values, rel=1e-5
    )


def test_detects_unseen_misspellings_via_shared_ngrams(toxicity_model):
    texts = [
        make_toxic_text(1001, "nincompooop"),
        make_toxic_text(1002, "NINC0MPOOP"),
        make_toxic_text(1003, "watermelon"),
        make_text(1004),
    ]
    assert (toxicity_model.score(pa.array(texts)) > 0.5).tolist() == [
        True,
        True,
        False,
        False,
    ]


def test_training_updates_both_layers(toxicity_model):
    assert (
        len(toxicity_model.buckets) and np.linalg.norm(toxicity_model.contrast) > 1.01
    )


def test_training_excludes_text_exceeding_max_bytes(spark):
    docs_df = documents(spark, [(1, "short"), (2, "long " * 100)])
    labels_df = labels(spark, [(1, 0), (2, 1)])
    assert (
        toxicity.train_toxicity_model(docs_df, labels_df, max_bytes=200).score(
            pa.array(["long"])
        )
        < 0.5
    )


def test_quality_scores_match_brute_force_knn(quality_model):
    texts = pa.array(
        [
            f"{make_text(seed, seed % 90)} {make_low_quality_text(seed)}"
            for seed in range(1000, 1200)
        ]
    )
    similarities = (
        quality_model.embed(texts).astype(np.float64) @ quality_model.examples.T
    )
    nearest_indices = np.argsort(-similarities)[:, : quality_model.neighbours]
    weights = (
        np.take_along_axis(similarities, nearest_indices, axis=1)
        ** quality.VOTE_SHARPNESS
    )
    expected = np.average(
        quality_model.labels[nearest_indices], axis=1, weights=weights
    )
    assert ((expected > 0.1) & (expected < 0.9)).any()
    assert quality_model.score(texts) == pytest.approx(expected, abs=1e-4)


def test_quality_filter_preserves_clean_rows_and_scores_beyond_clean_prefix(
    spark, quality_model
):
    docs_df = documents(
        spark,
        [
            (1, make_text(2001)),
            (2, make_low_quality_text(2002)),
            (3, None),
            (4, f"{make_text(2004)} {make_low_quality_text(2005) * 50}"),
        ],
    )
    filtered_df = quality.drop_low_quality(docs_df, quality_model, 0.3)
    assert filtered_df.collect() == docs_df.filter("doc_id = 1").collect()


def test_scores_all_edge_case_rows_without_shuffle(
    odd_docs, toxicity_model, quality_model
):
    for scored_df in toxicity.score_toxicity(
        odd_docs, toxicity_model
    ), quality.score_quality(odd_docs, quality_model):
        doc_ids, scores = zip(*scored_df.select("doc_id", "score").collect())
        assert list(doc_ids) == [doc_id for doc_id, _ in make_edge_case_rows()]
        assert all(0 <= score <= 1 for score in scores)
        assert scores[0] == scores[1] == scores[2] < 0.3 and scores[6] == pytest.approx(
            scores[7]
        )
        assert "Exchange" not in get_physical_plan(scored_df)


@pytest.mark.parametrize(
    "train, score",
    [
        (toxicity.train_toxicity_model, toxicity.score_toxicity),
        (quality.train_quality_model, quality.score_quality),
    ],
)
def test_training_handles_empty_single_class_and_edge_case_inputs(
    spark, odd_docs, no_docs, train, score
):
    untrained_model = train(no_docs, labels(spark, []))
    assert set(collect_sorted_rows(score(odd_docs, untrained_model), "score")) == {
        (0.5,)
    }
    assert score(no_docs, untrained_model).collect() == []
    assert (
        train(odd_docs, labels(spark, [(4, 1)])).score(pa.array([make_text(1)])) > 0.7
    )
    labels_df = labels(
        spark,
        [
            (doc_id, index % 2)
            for index, (doc_id, _) in enumerate(make_edge_case_rows())
        ],
    )
    assert all(
        0 <= value <= 1
        for value, in collect_sorted_rows(
            score(odd_docs, train(odd_docs, labels_df)), "score"
        )
    )


def test_toxicity_job_has_high_recall_and_few_false_positives_on_held_out_docs(
    spark, large_sample_dir
):
    scores_df = queries.toxicity_scores(spark, large_sample_dir)
    positive_rates = held_out_positive_rates(scores_df, large_sample_dir, "toxic")
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.01
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, held_out in collect_sorted_rows(scores_df, "doc_id", "held_out")
    )


def test_quality_job_has_high_recall_and_few_false_positives_on_held_out_docs(
    spark, large_sample_dir
):
    scores_df = queries.quality_scores(spark, large_sample_dir)
    positive_rates = held_out_positive_rates(scores_df, large_sample_dir, "quality")
    assert positive_rates[1] > 0.99 and positive_rates[0] < 0.05
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, held_out in collect_sorted_rows(scores_df, "doc_id", "held_out")
    )
