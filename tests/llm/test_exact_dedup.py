import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderloom.llm import duckdb_sql, exact_dedup, queries
from orderloom.llm.documents import select_texts
from tests.compare import assert_matches, collect_sorted_rows
from tests.costs import measured
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    make_text,
    read_sample_table,
    run_reference_sql,
)


def brute_force_dedup(rows):
    for doc_id, text in rows:
        matching_ids = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        keep_id = max(
            (other_id for other_id in matching_ids if other_id is not None),
            default=None,
        )
        yield doc_id, keep_id, len(matching_ids), doc_id == keep_id, hashlib.sha256(
            (text or "").encode()
        ).hexdigest()


@pytest.mark.parametrize(
    "digest", [F.xxhash64, lambda text: F.length(text) % 2], ids=["strong", "colliding"]
)
def test_groups_edge_case_rows_by_content_regardless_of_hash_collisions(
    odd_docs, digest
):
    result_df = exact_dedup.find_exact_duplicates(odd_docs, digest=digest)
    assert Counter(collect_sorted_rows(result_df)) == Counter(
        brute_force_dedup(make_edge_case_rows())
    )


def test_skewed_text_is_salted_and_remains_one_group(spark, like_a_cluster, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 20})
    docs_df = spark.range(2700, numPartitions=6).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'same', string(id)) AS text"
    )
    duplicate_counts_df = exact_dedup._count_duplicate_digests(
        select_texts(docs_df), F.xxhash64
    )
    assert collect_sorted_rows(
        exact_dedup._salt_counts(duplicate_counts_df, 2700), "salts"
    ) == [(30,)]
    result = collect_sorted_rows(
        exact_dedup.find_exact_duplicates(docs_df), "doc_id", "keep_id", "group_size"
    )
    assert result == [
        (doc_id, 2697, 900) if doc_id % 3 == 0 else (doc_id, doc_id, 1)
        for doc_id in range(2700)
    ]


def test_salt_is_independent_of_row_order_within_partition(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    texts_df = spark.range(600, numPartitions=12).selectExpr(
        "id AS doc_id", "'same' AS text"
    )
    first_run, second_run = (
        collect_sorted_rows(
            exact_dedup._salted_groups(input_df, F.xxhash64, 1).select(
                F.explode("members"), "salt"
            )
        )
        for input_df in (texts_df, texts_df.sortWithinPartitions(F.hash("doc_id")))
    )
    assert first_run == second_run
    assert max(Counter(salt for _, salt in first_run).values()) <= 150


def test_unique_texts_skip_shuffle_and_saturated_filter_preserves_results(
    spark, like_a_cluster
):
    rows = [
        (doc_id, make_text(doc_id % 300 if doc_id < 600 else doc_id, 500))
        for doc_id in range(3000)
    ]
    docs_df = documents(spark, rows)
    results = []
    shuffled_bytes = []
    for filter_words in (exact_dedup.FILTER_WORDS, 1):
        with measured(spark) as cost:
            results.append(
                collect_sorted_rows(
                    exact_dedup.find_exact_duplicates(
                        docs_df, filter_words=filter_words
                    )
                )
            )
        shuffled_bytes.append(cost.shuffled_bytes)
    assert results[0] == results[1] == list(brute_force_dedup(rows))
    assert shuffled_bytes[0] < shuffled_bytes[1] / 2


def test_matching_is_exact_unless_normaliser_is_given(spark):
    docs_df = documents(spark, [(1, "Same"), (2, "same"), (3, "same ")])
    assert collect_sorted_rows(
        exact_dedup.find_exact_duplicates(docs_df), "keep_id"
    ) == [(1,), (2,), (3,)]
    assert collect_sorted_rows(
        exact_dedup.find_exact_duplicates(docs_df, normalise=F.lower), "keep_id"
    ) == [(2,), (2,), (3,)]


def test_drop_exact_duplicates_keeps_one_row_per_text_with_all_columns(
    odd_docs, no_docs
):
    deduplicated_df = exact_dedup.drop_exact_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert [doc_id for doc_id, in collect_sorted_rows(deduplicated_df, "doc_id")] == [
        None,
        -1,
        0,
        1,
        2,
        3,
        5,
        6,
        20,
        21,
    ]
    assert exact_dedup.drop_exact_duplicates(no_docs).collect() == []


def test_exact_duplicate_groups_match_reference_sql(spark, sample_dir):
    expected = run_reference_sql(
        duckdb_sql.EXACT_DUPLICATE_GROUPS,
        documents=read_sample_table(sample_dir, "documents"),
    )
    assert_matches(queries.exact_duplicate_groups(spark, sample_dir), expected)
