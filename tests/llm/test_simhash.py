import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from orderloom.llm import queries, simhash
from orderloom.llm.gray_index import GrayIndex, gray_rank
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    make_text,
    read_sample_table,
)


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_components(fingerprints, max_distance):
    """Return the smallest doc_id in the connected component of each (doc_id, unsigned fingerprint) pair."""
    components = {code: {code} for _, code in fingerprints}
    for a, b in combinations(components, 2):
        if (a ^ b).bit_count() <= max_distance and components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    rows_with_id = [
        (doc_id, code) for doc_id, code in fingerprints if doc_id is not None
    ]
    return [
        min(
            (doc_id for doc_id, other in rows_with_id if other in components[code]),
            default=None,
        )
        for _, code in fingerprints
    ]


def make_near_duplicate_fingerprints(seed, count, bits=range(64)):
    """Generate fingerprints by flipping 1-3 bits of earlier ones, producing chains, dense clusters and near misses."""
    rng = random.Random(seed)
    codes = [rng.getrandbits(64) for _ in range(3)]
    while len(codes) < count:
        codes.append(
            rng.choice(codes)
            ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(1, 3)))
        )
    return codes[:count]


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def test_adjacent_gray_codes_differ_by_one_bit():
    codes = np.arange(256, dtype=np.uint64) << 56
    sorted_codes = codes[np.argsort(gray_rank(codes))]
    assert set(np.bitwise_count(sorted_codes[1:] ^ sorted_codes[:-1])) == {1}


@settings(deadline=None, max_examples=60)
@given(
    st.integers(),
    st.integers(0, 150),
    st.integers(0, 5),
    st.sampled_from([0, 0xFFFF, 0x9249249249249249]),
)
def test_index_finds_exactly_the_pairs_within_hamming_distance(
    seed, count, max_distance, prefix_mask
):
    codes = sorted(set(make_near_duplicate_fingerprints(seed, count)))
    index = GrayIndex(np.array(codes, np.uint64), prefix_mask)
    actual = [
        sorted(index.codes[list(pair)].tolist())
        for block in index.close_pairs(max_distance)
        for pair in zip(*block)
    ]
    pairs = combinations(codes, 2)
    assert sorted(actual) == [
        [a, b]
        for a, b in pairs
        if (a ^ b).bit_count() <= max_distance and not (a ^ b) & prefix_mask
    ]


@pytest.mark.parametrize("distance, shard_size", [(2, 40), (3, 1000)])
def test_splitting_oversized_shards_preserves_components(
    spark, like_a_cluster, distance, shard_size
):
    codes = make_near_duplicate_fingerprints(1, 300) + make_near_duplicate_fingerprints(
        2, 300, bits=range(0, 64, 3)
    )
    fingerprints = list(enumerate(codes + codes[:1] * 300))
    df = spark.createDataFrame(
        [(doc_id, to_signed_int64(code)) for doc_id, code in fingerprints],
        "doc_id long, fingerprint long",
    )
    actual = collect_sorted_rows(
        simhash.group_fingerprints(df, distance, shard_size), "doc_id", "component_id"
    )
    assert actual == list(enumerate(brute_force_components(fingerprints, distance)))


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    fingerprints = [
        (doc_id, reference_simhash(text)) for doc_id, text in make_edge_case_rows()
    ]
    expected = [
        (doc_id, to_signed_int64(code), component_id)
        for (doc_id, code), component_id in zip(
            fingerprints, brute_force_components(fingerprints, 2)
        )
    ]
    assert expected[:3] == [(-2, 0, -2), (-1, 0, -2), (0, 0, -2)]
    assert Counter(
        collect_sorted_rows(simhash.find_near_duplicates(odd_docs))
    ) == Counter(expected)
    assert simhash.find_near_duplicates(no_docs).collect() == []


def test_deduplication_keeps_smallest_id_per_group(spark):
    text = make_text(5, 3000)
    docs_df = documents(
        spark,
        [
            (3, text),
            (1, text.upper() + " more"),
            (2, make_text(6, 3000)),
            (2, make_text(6, 3000)),
        ],
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert (
        deduplicated_df.columns,
        collect_sorted_rows(deduplicated_df, "doc_id"),
    ) == (docs_df.columns, [(1,), (2,)])


def test_job_matches_brute_force(spark, sample_dir):
    fingerprints = [
        (doc["doc_id"], reference_simhash(doc["text"]))
        for doc in read_sample_table(sample_dir, "documents").to_pylist()
    ]
    expected = [
        (doc_id, f"{code:016x}", component_id)
        for (doc_id, code), component_id in zip(
            fingerprints, brute_force_components(fingerprints, 2)
        )
    ]
    assert collect_sorted_rows(
        queries.near_duplicate_groups(spark, sample_dir)
    ) == sorted(expected)
