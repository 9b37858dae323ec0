import hashlib
import json
import struct
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from orderloom.errors import OrderloomError
from orderloom.llm import bpe, queries
from orderloom.llm.automaton import MIN_VECTORIZED_WORDS, TokenAutomaton
from orderloom.llm.ragged import to_list_array, lengths_to_offsets
from tests.compare import get_physical_plan, collect_sorted_rows
from tests.llm.corpus import make_edge_case_rows, read_sample_table

FRAGMENTS = [*"ab sStrevmld'1٣!\n\t\x1c\x85\xa0\u2003\u3000éÉİΣ\u0301中😀"]
FRAGMENTS += ["'ll", "'re", "<|endoftext|>", "<|startoftext|>"]


@pytest.fixture(
    scope="module", params=[queries.WORD_VOCABULARY, queries.BYTE_VOCABULARY]
)
def vocabulary(request):
    return bpe.vocabulary_path(request.param)


@pytest.fixture(scope="module")
def library(vocabulary):
    return Tokenizer.from_file(vocabulary)


def reference_bpe_encode(word, merges):
    tokens = list(word)
    for left, right, merged in merges:
        index = 0
        while index < len(tokens):
            if tokens[index : index + 2] == [left, right]:
                tokens[index : index + 2] = [merged]
            index += 1
    return tokens


@st.composite
def merge_lists(draw):
    token_strings, merges = ["a", "b"], []
    for _ in range(draw(st.integers(0, 14))):
        left, right = (draw(st.integers(0, len(token_strings) - 1)) for _ in range(2))
        if token_strings[left] + token_strings[right] not in token_strings:
            merges.append((left, right, len(token_strings)))
            token_strings.append(token_strings[left] + token_strings[right])
    return merges


@settings(deadline=None, max_examples=150)
@given(merge_lists())
def test_automaton_matches_reference_bpe_for_any_merge_list(merges):
    words = [word for length in range(9) for word in product((0, 1), repeat=length)]
    automaton = TokenAutomaton.compile([0, 1], merges)
    for batch in words, words[5 :: len(words) // MIN_VECTORIZED_WORDS + 1]:
        symbols = np.array([symbol for word in batch for symbol in word])
        offsets = lengths_to_offsets(list(map(len, batch)))
        encoded = to_list_array(*automaton.encode(symbols, offsets))
        assert encoded.to_pylist() == [
            reference_bpe_encode(word, merges) for word in batch
        ]


def test_merge_removes_only_invalid_automaton_arcs():
    a, b, aa = 0, 1, 2
    prev_tokens, next_tokens = np.array(list(product((a, b, aa), repeat=2))).T
    is_missing = ~TokenAutomaton.compile([a, b], [(a, a, aa)]).has_arc(
        prev_tokens, next_tokens
    )
    assert list(zip(prev_tokens[is_missing], next_tokens[is_missing])) == [
        (a, a),
        (a, aa),
    ]


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=12)
)
def test_encode_matches_reference_tokenizer(vocabulary, library, texts):
    expected = [
        encoding.ids
        for encoding in library.encode_batch(texts, add_special_tokens=False)
    ]
    assert (
        bpe.load_codec(vocabulary).encode(pa.array(texts, pa.string())).to_pylist()
        == expected
    )


def test_encode_matches_reference_tokenizer_for_common_unicode_scripts(
    vocabulary, library
):
    texts = [f"a{chr(code_point)}1 {chr(code_point)}" for code_point in range(0x3100)]
    expected = [
        encoding.ids
        for encoding in library.encode_batch(texts, add_special_tokens=False)
    ]
    assert bpe.load_codec(vocabulary).encode(pa.array(texts)).to_pylist() == expected


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 300) | st.integers(49_000, 51_000))))
def test_decode_matches_reference_tokenizer(vocabulary, library, id_lists):
    decoded = bpe.load_codec(vocabulary).labels.emit(
        pa.array(id_lists, pa.list_(pa.int32()))
    )
    assert decoded.to_pylist() == library.decode_batch(
        id_lists, skip_special_tokens=False
    )


def test_edge_case_rows_round_trip_without_shuffle(odd_docs, no_docs):
    vocabulary = bpe.vocabulary_path(queries.BYTE_VOCABULARY)
    result_df = bpe.decode_ids(bpe.encode_texts(odd_docs, vocabulary), vocabulary)
    assert [(row.doc_id, row.decoded) for row in result_df.collect()] == [
        (doc_id, text or "") for doc_id, text in make_edge_case_rows()
    ]
    assert "Exchange" not in get_physical_plan(result_df)
    assert (
        bpe.decode_ids(bpe.encode_texts(no_docs, vocabulary), vocabulary).collect()
        == []
    )


def test_skips_null_ids_and_replaces_invalid_utf8(spark):
    vocabulary = bpe.vocabulary_path(queries.BYTE_VOCABULARY)
    ids_df = spark.createDataFrame([(None,), ([64, None, -1, 65],)], "ids array<int>")
    assert collect_sorted_rows(bpe.decode_ids(ids_df, vocabulary), "decoded") == [
        ("",),
        ("ab",),
    ]
    invalid_utf8_df = bpe.encode_texts(
        spark.sql("SELECT string(X'61FF') AS text"), vocabulary
    )
    assert collect_sorted_rows(
        bpe.decode_ids(invalid_utf8_df, vocabulary), "decoded"
    ) == [("a\ufffd",)]


def test_rejects_vocabulary_with_unsupported_normalizer(tmp_path):
    spec = json.loads(
        Path(bpe.vocabulary_path(queries.BYTE_VOCABULARY)).read_text()
    ) | {"normalizer": {"type": "NFKC"}}
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(OrderloomError, match="normalizer"):
        bpe.load_codec(str(tmp_path / "other.json"))


def test_round_trip_job_digests_match_reference_tokenizer(spark, sample_dir):
    tokenizer = Tokenizer.from_file(bpe.vocabulary_path(queries.WORD_VOCABULARY))
    expected = []
    for doc in read_sample_table(sample_dir, "documents").to_pylist():
        ids = tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc["doc_id"],
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    result_df = queries.bpe_round_trip(spark, sample_dir)
    assert collect_sorted_rows(result_df) == sorted(expected)
    assert (
        get_physical_plan(result_df).count("makeValid") == 1
    ), "each text is encoded once"
