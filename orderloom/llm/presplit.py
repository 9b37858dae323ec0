"""Vectorized BPE pre-tokenization: split a batch of texts into words whose boundaries merges cannot cross.

The two standard split patterns only distinguish letters, numbers, whitespace and other characters, so word boundaries
can be found by comparing the classes of adjacent characters.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from orderloom.llm.ragged import to_binary_array, to_byte_buffers
from orderloom.llm.words import Words

# Split patterns for byte-level vocabularies (whitespace kept) and word-level vocabularies (whitespace dropped).
SPACED_WORDS = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
BARE_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")

OTHER, LETTER, NUMBER, SPACE = range(4)
_CLASS_PATTERNS = {LETTER: r"\p{L}", NUMBER: r"\p{N}", SPACE: r"\s"}
_REMOVERS = {
    char_class: Split(Regex(pattern), "removed")
    for char_class, pattern in _CLASS_PATTERNS.items()
}


def presplit(texts: pa.Array, pattern: str) -> Words:
    """Split each text into the UTF-8 words matched by `pattern`, either `SPACED_WORDS` or `BARE_WORDS`."""
    data, offsets = to_byte_buffers(texts)
    char_classes = _classify_bytes(data)
    is_lead_byte = (data & 0xC0) != 0x80
    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[offsets] = True
    is_boundary = is_text_boundary.copy()
    is_boundary[1:-1] |= char_classes[1:] != char_classes[:-1]
    if pattern == BARE_WORDS:
        is_boundary[:-1] |= (char_classes == NUMBER) & is_lead_byte
    else:
        after_space = (
            np.flatnonzero(
                (char_classes[:-1] == SPACE)
                & is_boundary[1:-1]
                & ~is_text_boundary[1:-1]
            )
            + 1
        )
        last_space = after_space - 1
        while (is_continuation := ~is_lead_byte[last_space]).any():
            last_space -= is_continuation
        is_boundary[last_space] = True
        is_boundary[after_space] = data[last_space] != ord(" ")
    _split_contractions(data, is_boundary, is_text_boundary)

    word_offsets = np.flatnonzero(is_boundary)
    words = to_binary_array(data, word_offsets)
    starts = word_offsets[:-1]
    if pattern == BARE_WORDS:
        is_non_space = char_classes[starts] != SPACE
        words = words.filter(is_non_space)
        starts = starts[is_non_space]
    encoded = words.dictionary_encode()
    return Words(
        encoded.dictionary, encoded.indices.to_numpy(), np.searchsorted(starts, offsets)
    )


def _split_contractions(
    data: np.ndarray, is_boundary: np.ndarray, is_text_boundary: np.ndarray
) -> None:
    """Update `is_boundary` in place so that each contraction starting at a word boundary becomes its own word."""
    apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
    for contraction in CONTRACTIONS:
        matches = apostrophes
        for offset in range(1, len(contraction)):
            matches = matches[~is_text_boundary[matches + offset]]
            matches = matches[data[matches + offset] == contraction[offset]]
        is_boundary[matches + 1], is_boundary[matches + len(contraction)] = False, True


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return the character class of each byte. `data` must be valid UTF-8."""
    ascii_table = bytes(_classify_code_point(point) for point in range(128)).ljust(256)
    char_classes = np.frombuffer(bytearray(data).translate(ascii_table), np.uint8)
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    distinct = np.unique(code_points)
    lookup = np.array(
        [_classify_code_point(point) for point in distinct.tolist()], np.uint8
    )
    char_classes[non_ascii] = lookup[np.searchsorted(distinct, code_points)][
        np.cumsum(data[non_ascii] >= 0xC0) - 1
    ]
    return char_classes


@cache
def _classify_code_point(point: int) -> int:
    """Classify a code point with the `tokenizers` regex engine, whose Unicode version may differ from Python's."""
    return next(
        (
            kind
            for kind, remover in _REMOVERS.items()
            if not remover.pre_tokenize_str(chr(point))
        ),
        OTHER,
    )
