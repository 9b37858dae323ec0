import math

import numpy as np
import pyarrow as pa
import pytest

from orderloom.llm import neighbours, queries
from tests.compare import get_physical_plan, collect_sorted_rows
from tests.llm.corpus import read_sample_table


def embeddings(spark, rows):
    return spark.createDataFrame(
        [(*row, "x") for row in rows],
        "vec_id long, embedding array<double>, score string",
    )


def compute_recall(result_df, ids, vectors, query_ids, k):
    """Return recall@k, asserting that ranks are ordered and scores are exact."""
    index_by_id = {vec_id: i for i, vec_id in enumerate(ids)}
    hits = collect_sorted_rows(result_df)
    assert [hit[:2] for hit in hits] == [
        (query_id, rank + 1) for query_id in sorted(query_ids) for rank in range(k)
    ]
    assert hits == sorted(hits, key=lambda hit: (hit[0], -hit[3], hit[2]))
    exact_scores = [
        vectors[index_by_id[query_id]] @ vectors[index_by_id[vec_id]]
        for query_id, _, vec_id, _ in hits
    ]
    assert [hit[3] for hit in hits] == pytest.approx(exact_scores, rel=1e-12)
    ground_truth = set()
    for query_id in query_ids:
        nearest_ids = [
            ids[i]
            for i in np.lexsort((ids, -vectors @ vectors[index_by_id[query_id]]))
            if ids[i] != query_id
        ]
        ground_truth |= {(query_id, vec_id) for vec_id in nearest_ids[:k]}
    return len(
        ground_truth & {(query_id, vec_id) for query_id, _, vec_id, _ in hits}
    ) / len(ground_truth)


def test_job_has_high_recall_against_brute_force(spark, large_sample_dir):
    table = read_sample_table(large_sample_dir, "embeddings")
    ids = table["vec_id"].to_pylist()
    vectors = np.array(table["embedding"].to_pylist())
    result_df = queries.nearest_embeddings(spark, large_sample_dir)
    assert (
        compute_recall(
            result_df, ids, vectors, [vec_id for vec_id in ids if vec_id % 20 == 0], 20
        )
        >= 0.99
    )
    assert not any(
        operator in get_physical_plan(result_df)
        for operator in ("Cartesian", "Broadcast")
    )


def test_recall_across_tiles_with_uncentred_vectors_of_varying_norm(
    spark, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(neighbours, "VALUES_PER_SHARD", 5000 * 24)
    monkeypatch.setattr(neighbours, "VALUES_PER_QUERY_BLOCK", 500)
    rng = np.random.default_rng(0)
    vectors = (rng.normal(size=(10_000, 24)) + 1) * rng.lognormal(0, 0.5, (10_000, 1))
    df = embeddings(spark, enumerate(vectors.tolist()))
    result_df = neighbours.search(
        neighbours.build_index(df), df.filter("vec_id % 100 = 0"), 10
    )
    assert (
        compute_recall(result_df, range(10_000), vectors, range(0, 10_000, 100), 10)
        >= 0.98
    )


def test_estimates_are_unbiased_mostly_within_error_bound_and_prune_most_vectors(spark):
    vectors = np.random.default_rng(1).normal(size=(3000, 64))
    quantizer = neighbours.build_index(
        embeddings(spark, enumerate(vectors.tolist()))
    ).quantizer
    codes = pa.table(quantizer.encode(pa.record_batch({"vector": vectors.tolist()})))
    assert {len(code) for code in codes["code"].to_pylist()} == {32}
    query_terms = quantizer.query_terms(vectors[:50], confidence=2.5)
    code_terms = quantizer.code_terms(codes)
    estimates = query_terms[:, :-1] @ code_terms[:, :-1].T
    error_bounds = np.outer(query_terms[:, -1], code_terms[:, -1])
    exact_scores = vectors[:50] @ vectors.T
    assert np.polyfit(exact_scores.ravel(), estimates.ravel(), 1) == pytest.approx(
        [1, 0], abs=0.03
    )
    assert (np.abs(estimates - exact_scores) <= error_bounds).mean() > 0.98
    assert (estimates + error_bounds >= np.sort(exact_scores)[:, [-10]]).mean() < 0.05


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (5, [1.0, 0.0]),
        (3, [1.0]),
        (3, [1.0]),
        (0, [2.0, 1.0]),
        (-4, [-1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    df = embeddings(
        spark, [*valid_rows, *enumerate(invalid_vectors, start=10), (None, [9.0, 9.0])]
    )
    result_df = neighbours.search(
        neighbours.build_index(df), df.filter("vec_id = 0 OR vec_id >= 10"), 20
    )
    assert collect_sorted_rows(result_df) == [
        (0, 1, 3, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 5, 2.0),
        (0, 4, -4, -2.0),
    ]


def test_identical_high_dimensional_vectors_tie_across_tiles(spark, like_a_cluster):
    vector, query = np.random.default_rng(2).normal(size=(2, 301)).tolist()
    index = neighbours.build_index(
        embeddings(spark, [(vec_id, vector) for vec_id in range(1, 500)])
    )
    hits = collect_sorted_rows(
        neighbours.search(index, embeddings(spark, [(0, query)]), 499), "rank", "vec_id"
    )
    assert hits == [(vec_id, vec_id) for vec_id in range(1, 500)]


def test_duplicate_ids_do_not_skew_shards(spark, monkeypatch):
    def report_shard_size(block, shard, *args):
        return pa.table({"query_id": [0], "vec_id": [len(shard)], "score": [0.0]})

    monkeypatch.setattr(neighbours, "VALUES_PER_SHARD", 400)
    monkeypatch.setattr(neighbours, "_search_tile", report_shard_size)
    df = embeddings(spark, [(7 if i % 3 == 0 else i, [1.0, 2.0]) for i in range(3000)])
    shard_sizes = [
        size
        for size, in collect_sorted_rows(
            neighbours.search(neighbours.build_index(df), df.limit(1), 999), "vec_id"
        )
    ]
    assert sum(shard_sizes) == 3000 and max(shard_sizes) < 300


@pytest.mark.parametrize("count", [0, 1, 50])
def test_handles_empty_input_and_identical_vectors(spark, count):
    df = embeddings(spark, [(vec_id, [0.1, 0.7]) for vec_id in range(count)])
    hits = collect_sorted_rows(
        neighbours.search(neighbours.build_index(df), df, 2), "query_id", "vec_id"
    )
    assert hits == [
        (query_id, vec_id)
        for query_id in range(count)
        for vec_id in sorted(set(range(count)) - {query_id})[:2]
    ]
