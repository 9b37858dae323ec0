"""Format-preserving pseudonymisation of personally identifiable information (PII).

Card, account, social security and phone numbers, IP and MAC addresses, and dates are validated and then permuted
within their format by a keyed Feistel network. Email addresses and secrets are permuted likewise, character for
character. Equal values get equal pseudonyms across documents without a lookup table, so no shuffle is needed. Anyone
with the key can reverse the mapping: this is pseudonymisation, not anonymisation.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.feistel import KeyedPermutation
from orderloom.llm.pii_formats import FORMATS, PREFILTER_PATTERN
from orderloom.llm.tasks import make_arrow_udf

RESULT_SCHEMA = (
    "struct<text: string, spans: array<struct<kind: string, start: int, end: int>>>"
)
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)
_PREFILTER_REGEX = re.compile(PREFILTER_PATTERN)

Span = tuple[str, int, int]


def pseudonymise(
    docs: DataFrame, key: str | bytes, spans_col: str | None = "spans"
) -> DataFrame:
    """Replace all PII in each text, writing each pseudonym's (kind, start, end) to `spans_col` unless it is None.

    Offsets are zero-based code point positions in the output text. Texts without valid PII, including null and empty
    ones, are unchanged and have no spans. Overlaps resolve to the leftmost match, then the longest. Each input row,
    including duplicates, gives one output row. Other columns are preserved, but an existing `spans_col` is replaced.
    """
    return _rewrite_documents(docs, KeyedPermutation(key), spans_col)


def restore(docs: DataFrame, key: str | bytes) -> DataFrame:
    """Undo `pseudonymise` with the same key."""
    return _rewrite_documents(docs, KeyedPermutation(key, undo=True), None)


def rewrite_text(text: str, permutation: KeyedPermutation) -> tuple[str, list[Span]]:
    """Return the text with its PII values permuted, and their spans in the rewritten text."""
    parts, spans, output_length = [], [], 0
    for line in text.splitlines(keepends=True):
        cursor = 0
        for start, end, kind, pseudonym in sorted(
            _values(line, permutation), key=lambda match: (match[0], -match[1])
        ):
            if start >= cursor:
                parts += [line[cursor:start], pseudonym]
                output_length += start - cursor + len(pseudonym)
                spans.append((kind, output_length - len(pseudonym), output_length))
                cursor = end
        parts.append(line[cursor:])
        output_length += len(line) - cursor
    return "".join(parts), spans


def _values(
    line: str, permutation: KeyedPermutation
) -> Iterator[tuple[int, int, str, str]]:
    """Yield (start, end, kind, pseudonym) for each valid match. After an invalid match, the search resumes inside it."""
    for kind, pattern, make_pseudonym in (
        FORMATS if _PREFILTER_REGEX.search(line) else ()
    ):
        position = 0
        while match := pattern.search(line, position):
            pseudonym = make_pseudonym(match["value"], permutation)
            position = match.end() if pseudonym else match.start() + 1
            if pseudonym:
                yield *match.span("value"), kind, pseudonym


def _rewrite_documents(
    docs: DataFrame, permutation: KeyedPermutation, spans_col: str | None
) -> DataFrame:
    def rewrite_batch(texts: pa.Array) -> pa.Array:
        """Rewrite a batch, returning null for unchanged texts to avoid sending them back to the JVM."""
        rewritten = [None] * len(texts)
        spans = [[]] * len(texts)
        for row_idx in pc.indices_nonzero(
            pc.match_substring_regex(texts, PREFILTER_PATTERN)
        ).to_pylist():
            text, spans[row_idx] = rewrite_text(texts[row_idx].as_py(), permutation)
            rewritten[row_idx] = text if spans[row_idx] else None
        return pa.StructArray.from_arrays(
            [pa.array(rewritten, pa.string()), pa.array(spans, _SPANS_TYPE)],
            ["text", "spans"],
        )

    result = make_arrow_udf(docs.sparkSession, rewrite_batch, RESULT_SCHEMA)(
        F.make_valid_utf8("text")
    )
    return docs.withColumns(
        {"text": F.coalesce(result["text"], "text")}
        | ({spans_col: result["spans"]} if spans_col else {})
    )
