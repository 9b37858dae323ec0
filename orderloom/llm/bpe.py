"""Automaton-based BPE encoding and decoding that matches the output of the `tokenizers` library.

A vocabulary file is compiled once and broadcast; the broadcast size depends only on the file. No shuffle is needed.
"""

from __future__ import annotations

import json
import os
import re
from dataclasses import dataclass
from functools import lru_cache
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import normalizers

from orderloom.errors import OrderloomError
from orderloom.llm.automaton import TokenAutomaton
from orderloom.llm.presplit import BARE_WORDS, SPACED_WORDS, presplit
from orderloom.llm.ragged import (
    to_list_array,
    to_byte_buffers,
    list_sums,
    lengths_to_offsets,
)
from orderloom.llm.tasks import make_arrow_udf

# Pre-tokenizer and normalizer configs, as serialized in vocabulary files.
_BYTE_LEVEL_PRETOKENIZER = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
    "use_regex": True,
}
_BARE_WORD_SPLITTER = {
    "type": "Split",
    "pattern": {"Regex": BARE_WORDS},
    "behavior": "Removed",
    "invert": True,
}
_WORD_LEVEL_PRETOKENIZER = {
    "type": "Sequence",
    "pretokenizers": [
        _BARE_WORD_SPLITTER,
        _BYTE_LEVEL_PRETOKENIZER | {"use_regex": False},
    ],
}
_WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
_LOWERCASE_NORMALIZER = {
    "type": "Sequence",
    "normalizers": [{"type": "NFC"}, _WHITESPACE_NORMALIZER, {"type": "Lowercase"}],
}

# Latin letters and common punctuation are already in NFC and lowercase identically in every Unicode version.
_NON_LATIN_PATTERN = re.compile("[^\x00-ſ‐-‧]")


def vocabulary_path(file_name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise OrderloomError(
            f"pass the folder that holds {file_name}, or name it in TOKENIZER_DIR"
        )
    return os.path.join(folder, file_name)


def encode_texts(
    docs: DataFrame, vocab_path: str, text_col: str = "text", output_col: str = "ids"
) -> DataFrame:
    """Add an integer array column of token ids for each text, without truncating or adding special tokens.

    Null or empty text yields an empty array. Special tokens in the text map to their ids, and invalid UTF-8 is read
    as U+FFFD. All rows are preserved, including duplicates; an existing `output_col` is overwritten.
    """
    spark = docs.sparkSession
    codec = spark.sparkContext.broadcast(load_codec(vocab_path))
    encode_udf = make_arrow_udf(
        spark, lambda texts: codec.value.encode(texts), "array<int>"
    )
    # Spark inlines a deterministic UDF into every expression that uses its column, which would repeat the encoding.
    return docs.withColumn(
        output_col, encode_udf.asNondeterministic()(F.make_valid_utf8(text_col))
    )


def decode_ids(
    df: DataFrame, vocab_path: str, ids_col: str = "ids", output_col: str = "decoded"
) -> DataFrame:
    """Add a column with the decoded text of each token id array, including special tokens.

    A null or empty array yields an empty string; null and unknown ids are skipped. If the vocabulary has no decoder,
    tokens are joined with spaces. All rows are preserved; an existing `output_col` is overwritten.
    """
    spark = df.sparkSession
    labels = spark.sparkContext.broadcast(load_codec(vocab_path).labels)
    return df.withColumn(
        output_col,
        make_arrow_udf(spark, lambda id_lists: labels.value.emit(id_lists), "string")(
            ids_col
        ),
    )


@dataclass(frozen=True)
class ArcLabels:
    """Decoding table holding the bytes for each token id and the separator between tokens."""

    by_id: pa.Array
    separator: bytes

    def emit(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        in_vocab = (ids >= 0) & (ids < len(self.by_id))
        lengths = list_sums(
            in_vocab,
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy()),
        )
        joined = pc.binary_join(
            to_list_array(self.by_id.take(ids[in_vocab]), lengths_to_offsets(lengths)),
            self.separator,
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )


@dataclass(frozen=True)
class Codec:
    """A compiled vocabulary file."""

    automaton: TokenAutomaton
    labels: ArcLabels
    special_ids: dict[str, int]
    split_pattern: str
    folds_case: bool
    marks_word_ends: bool

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        special_pattern = re.compile(
            f"({'|'.join(map(re.escape, sorted(self.special_ids, key=len)[::-1])) or '(?!)'})"
        )
        segments, segment_offsets, special_tokens, segments_after_special = (
            [],
            [0],
            [],
            [],
        )
        for text in texts.fill_null("").to_pylist():
            parts = special_pattern.split(text)
            special_tokens += [self.special_ids[part] for part in parts[1::2]]
            segments += parts[::2]
            segments_after_special += range(segment_offsets[-1] + 1, len(segments))
            segment_offsets.append(len(segments))
        ids, offsets = self._encode_plain(
            [_normalize_text(part) for part in segments]
            if self.folds_case
            else segments
        )
        special_offsets = np.array(segment_offsets) - np.arange(len(segment_offsets))
        return to_list_array(
            np.insert(ids, offsets[segments_after_special], special_tokens),
            offsets[segment_offsets] + special_offsets,
        )

    def _encode_plain(self, segments: list[str]) -> tuple[np.ndarray, np.ndarray]:
        words = presplit(pa.array(segments, pa.large_string()), self.split_pattern)
        data, word_offsets = to_byte_buffers(words.distinct)
        symbols = data.astype(np.int16)
        if self.marks_word_ends:
            symbols *= 2
            symbols[word_offsets[1:] - 1] += 1
        word_tokens = to_list_array(*self.automaton.encode(symbols, word_offsets)).take(
            words.index
        )
        return (
            word_tokens.values.to_numpy(),
            word_tokens.offsets.to_numpy()[words.offsets],
        )


def _normalize_text(text: str) -> str:
    if not _NON_LATIN_PATTERN.search(text):
        return text.lower()
    return normalizers.Lowercase().normalize_str(normalizers.NFC().normalize_str(text))


@lru_cache(maxsize=2)
def load_codec(path: str) -> Codec:
    """Compile a `tokenizers` JSON file. Only byte-level BPE, with an optional end-of-word suffix, is accepted."""
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    _check_supported(spec, path)
    model = spec["model"]
    characters = _byte_characters()
    ids = model["vocab"]
    suffix = model.get("end_of_word_suffix")
    alphabet = [
        ids[character + end]
        for character in characters
        for end in (["", suffix] if suffix else [""])
    ]
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    automaton = TokenAutomaton.compile(
        alphabet, [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
    )

    special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
    labels = {
        token_id: token.encode() for token, token_id in (ids | special_ids).items()
    }
    if spec["decoder"]:
        char_to_byte = {character: byte for byte, character in enumerate(characters)}
        labels |= {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in ids.items()
            if token not in special_ids
        }
    by_id = pa.array(
        [labels.get(token_id, b"") for token_id in range(max(labels) + 1)], pa.binary()
    )
    return Codec(
        automaton,
        ArcLabels(by_id, b"" if spec["decoder"] else b" "),
        special_ids,
        split_pattern=(
            BARE_WORDS
            if spec["pre_tokenizer"] == _WORD_LEVEL_PRETOKENIZER
            else SPACED_WORDS
        ),
        folds_case=spec["normalizer"] == _LOWERCASE_NORMALIZER,
        marks_word_ends=bool(suffix),
    )


def _check_supported(spec: dict, path: str) -> None:
    model = spec["model"]
    steps = (spec["normalizer"], spec["pre_tokenizer"])
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    supported = {
        "model": model["type"] == "BPE"
        and not any(model.get(option) for option in model_options),
        "normalizer or pre-tokenizer": steps
        in [
            (None, _BYTE_LEVEL_PRETOKENIZER),
            (None, _WORD_LEVEL_PRETOKENIZER),
            (_LOWERCASE_NORMALIZER, _WORD_LEVEL_PRETOKENIZER),
        ],
        "decoder": (spec["decoder"] or _BYTE_LEVEL_PRETOKENIZER)["type"] == "ByteLevel",
        "added token": not any(
            token[option] for token in spec["added_tokens"] for option in token_options
        ),
    }
    for component, is_supported in supported.items():
        if not is_supported:
            raise OrderloomError(
                f"{path} has a kind of {component} that is not supported"
            )


def _byte_characters() -> list[str]:
    """Return the byte-to-Unicode mapping: visible Latin-1 characters map to themselves, the rest to U+0100 and up."""
    extra_code_points = count(0x100)
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != ord(" ")
            else next(extra_code_points)
        )
        for byte in range(256)
    ]
