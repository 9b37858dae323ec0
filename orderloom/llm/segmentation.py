"""Word segmentation of concatenated names, using Viterbi search over a unigram language model.

The model covers the whole corpus vocabulary, so it is kept as a DataFrame. Each distinct name is joined to only the
words it contains and then segmented independently.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.tasks import make_arrow_udf
from orderloom.llm.words import count_words
from orderloom.operators.joins import create_literal_df, look_up, union_by_name

# Maximum length of a DNS label in a host name.
MAX_HOST_LABEL_LENGTH = 63
EXTRA_WORD_PROBABILITY = 1e-4


class UnigramModel(NamedTuple):
    """A (word, cost) table of negative log-probabilities, plus an unknown word's cost before the length penalty."""

    costs: DataFrame
    unknown_cost: float


def train_unigram(texts: DataFrame, extra_words: Sequence[str] = ()) -> UnigramModel:
    """Train a unigram model on the full lowercased `text` column, which may be HTML. `extra_words` count as common."""
    counts = count_words(
        texts.select(F.make_valid_utf8("text").alias("text")), _normalize_to_letters
    )
    total = 1 / EXTRA_WORD_PROBABILITY + (counts.agg(F.sum("count")).first()[0] or 0)
    extra = [(word, -math.log(EXTRA_WORD_PROBABILITY)) for word in extra_words]
    costs = counts.select("word", F.log(total / F.col("count")).alias("cost"))
    return UnigramModel(
        costs.union(
            create_literal_df(texts.sparkSession, extra, "word string, cost double")
        ),
        math.log(total),
    )


def extract_names(text: Column) -> Column:
    """Extract lowercased runs of letters from `text`, splitting any longer than `MAX_HOST_LABEL_LENGTH`."""
    return F.regexp_extract_all(
        F.lower(text), F.lit(rf"\p{{L}}{{1,{MAX_HOST_LABEL_LENGTH}}}"), 0
    )


def segment_names(names: DataFrame, unigram: UnigramModel) -> DataFrame:
    """Segment a materialized table of distinct names from `extract_names`, returning (name, words)."""
    positions = "sequence(1, length(name))"
    substrings = f"transform({positions}, start -> transform({positions}, size -> substr(name, start, size)))"
    candidates = names.selectExpr(
        "name", f"explode(array_distinct(flatten({substrings}))) AS word"
    )
    matches = look_up(candidates, unigram.costs, ["word"], ["name"]).selectExpr(
        "name", "struct(word, cost) AS known"
    )
    unknown_cost = unigram.unknown_cost

    def segment_batch(batch_names: pa.Array, word_costs: pa.Array) -> pa.Array:
        costs = (
            {entry["word"]: entry["cost"] for entry in entries}
            for entries in word_costs.to_pylist()
        )
        segmentations = [
            viterbi_segment(*pair, unknown_cost)
            for pair in zip(batch_names.to_pylist(), costs)
        ]
        return pa.array(segmentations, pa.list_(pa.string()))

    # Sort descending so that if a word has two costs, the lower one comes last and overwrites the other in the dict.
    sorted_costs = F.sort_array(F.collect_list("known"), asc=False).alias("found")
    costs_by_name = (
        union_by_name([names.select("name"), matches]).groupBy("name").agg(sorted_costs)
    )
    segment_udf = make_arrow_udf(names.sparkSession, segment_batch, "array<string>")
    return costs_by_name.select("name", segment_udf("name", "found").alias("words"))


def viterbi_segment(
    text: str, costs: Mapping[str, float], unknown_cost: float
) -> list[str]:
    """Return the most likely segmentation of `text` into words. Ties go to the one with the longer last word.

    An out-of-vocabulary word is penalized by a factor of ten in probability per letter.
    """

    def get_cost(word: str) -> float:
        return costs.get(word, unknown_cost + len(word) * math.log(10))

    best = [(0.0, 0)]
    for end in range(1, len(text) + 1):
        best.append(
            min(
                (best[start][0] + get_cost(text[start:end]), start)
                for start in range(end)
            )
        )
    words, end = [], len(text)
    while end:
        words.append(text[best[end][1] : end])
        end = best[end][1]
    return words[::-1]


def _normalize_to_letters(texts: pa.Array) -> pa.Array:
    return pc.utf8_lower(pc.replace_substring_regex(texts, r"<[^<>]*>|[^\pL\s]", " "))
