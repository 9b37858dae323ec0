import random
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from orderloom.llm import bpe, packing, queries
from orderloom.llm.bins import best_fit_decreasing, lower_bound
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    make_text,
    read_sample_table,
)


def brute_force_min_bins(lengths, capacity, loads=()):
    if not lengths:
        return len(loads)
    first, *rest = lengths
    placements = [
        loads[:i] + (load + first,) + loads[i + 1 :]
        for i, load in enumerate(loads)
        if load + first <= capacity
    ]
    return min(
        brute_force_min_bins(rest, capacity, placement)
        for placement in [*placements, (*loads, first)]
    )


def get_sequence_lengths(packed_df, capacity):
    """Return the sequence lengths, asserting that chunks are contiguous from offset 0 and fit within `capacity`."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length or 0
    assert max(sequence_lengths.values()) <= capacity
    return list(sequence_lengths.values())


def reference_token_chunks(rows):
    tokenizer = Tokenizer.from_file(bpe.vocabulary_path(queries.BYTE_VOCABULARY))
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for chunk_index, end in enumerate(range(len(token_ids), 0, -1024)[::-1]):
            chunk = token_ids[max(0, end - 1024) : end]
            yield doc_id, chunk_index, end - len(chunk), len(chunk), zlib.crc32(
                struct.pack(f"<{len(chunk)}I", *chunk)
            )


@settings(deadline=None, max_examples=300)
@given(
    st.integers(1, 30).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity), max_size=7)
        )
    )
)
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(case):
    capacity = case[0]
    lengths = np.array(case[1], np.int64)
    bins = best_fit_decreasing(lengths, capacity)
    assert np.bincount(bins, lengths).max(initial=0) <= capacity
    assert (
        lower_bound(lengths, capacity)
        <= brute_force_min_bins(case[1], capacity)
        <= len(set(bins))
    )


def test_best_fit_prefers_fullest_bin_over_first_bin():
    assert best_fit_decreasing(np.array([7, 5, 4, 1]), 10).tolist() == [0, 1, 1, 1]


@pytest.mark.parametrize(
    "lengths, bound", [([34] * 10, 5), ([51] * 10, 10), ([70] * 4 + [31] * 6, 6)]
)
def test_lower_bound_is_tighter_than_total_length_bound(lengths, bound):
    assert lower_bound(np.array(lengths), 100) == bound > -(-sum(lengths) // 100)


def test_exchanges_reduce_sequence_count_for_partitions_with_optimality_gap(
    spark, like_a_cluster
):
    lengths = random.Random(0).choices(range(15, 45), k=3000)
    chunks_df = spark.createDataFrame(list(enumerate(lengths)), "item int, length int")
    baseline, exchanged = (
        packing.pack_pieces(chunks_df, 100, partition_size=100, exchanges=count)
        for count in (0, 2)
    )
    assert collect_sorted_rows(exchanged.pieces, "item", "length") == list(
        enumerate(lengths)
    )
    assert len(get_sequence_lengths(exchanged.pieces, 100)) < len(
        get_sequence_lengths(baseline.pieces, 100)
    )
    certificates = exchanged.certificates.collect()
    assert all(row.sequences >= row.lower_bound for row in certificates)
    assert {row.exchange for row in certificates} == {0, 1, 2}


def test_certified_partitions_are_not_repacked_even_with_identical_rows(spark):
    packed = packing.pack_pieces(
        spark.range(900).selectExpr("60 AS length"), 100, partition_size=100
    )
    assert (
        collect_sorted_rows(packed.certificates, "exchange", "certified")
        == [(0, True)] * 9
    )


def test_treats_null_length_as_zero_and_rejects_oversized_chunks(spark):
    chunks_df = spark.createDataFrame([(None,), (10,)], "length int")
    assert get_sequence_lengths(packing.pack_pieces(chunks_df, 10).pieces, 10) == [10]
    with pytest.raises(ValueError, match="1 pieces"):
        packing.pack_pieces(chunks_df, 9)


def test_packs_edge_cases_and_boundary_length_documents(spark, no_docs):
    rows = make_edge_case_rows() + [
        (100 + extra, " a" * (1023 + extra)) for extra in (-1, 0, 1, 1024)
    ]
    packed_df = queries.pack_documents(documents(spark, rows))
    assert Counter(
        collect_sorted_rows(packed_df.drop("sequence_id", "offset"))
    ) == Counter(reference_token_chunks(rows))
    get_sequence_lengths(packed_df, 1024)
    assert queries.pack_documents(no_docs).collect() == []


def test_assembled_sequences_contain_each_chunk_at_its_offset(spark):
    vocabulary_path = bpe.vocabulary_path(queries.BYTE_VOCABULARY)
    chunks_df = packing.split_into_pieces(
        documents(spark, [(i, make_text(i, i)) for i in range(30)]),
        vocabulary_path,
        32,
        2,
    )
    packed_df = packing.pack_pieces(chunks_df, 32).pieces
    sequences = dict(
        collect_sorted_rows(packing.assemble_sequences(packed_df), "sequence_id", "ids")
    )
    for sequence_id, offset, token_bytes in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "ids"
    ):
        assert sequences[sequence_id][4 * offset :].startswith(token_bytes)


def test_job_packs_all_tokens_within_one_percent_of_lower_bound(spark, sample_dir):
    docs = read_sample_table(sample_dir, "documents")
    expected = sorted(
        reference_token_chunks(
            zip(docs["doc_id"].to_pylist(), docs["text"].to_pylist())
        )
    )
    packed_df = queries.packed_sequences(spark, sample_dir)
    assert collect_sorted_rows(packed_df.drop("sequence_id", "offset")) == expected
    assert len(get_sequence_lengths(packed_df, 1024)) <= 1.01 * lower_bound(
        np.array([row[3] for row in expected]), 1024
    )
