"""URL filtering with host and path rules, falling back to a naive Bayes classifier over the words in the URL.

Host names concatenate words, so they are first segmented with a unigram Viterbi search. This lets `freecasinobets`
count as evidence even if it never appeared in training. Both models are stored as tables with the full vocabulary.
Each distinct name is segmented and scored once, then joined back to the URLs with salting, so even a host with a
third of all URLs does not cause skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.segmentation import UnigramModel, extract_names, segment_names
from orderloom.operators.joins import join_with_skew_salting, create_literal_df, look_up
from orderloom.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Keywords that indicate gambling, adult, drug-selling and advertising sites.
UNWANTED_WORDS = (
    "bets betting casino gambling jackpot lottery poker roulette slots"
    " adult escort nude porn sex xxx"
    " cialis pills viagra"
    " ads adserver clickbait spam warez"
).split()

# Probability mass that each class assigns to the unwanted words.
UNWANTED_SHARE = {ALLOW: 0.00005, BLOCK: 0.5}

# Smoothing weight of the pooled distribution for all other words. With equally sized classes, a word seen in only one
# class triples the odds, so it takes more than two such words to exceed a probability of 0.9.
POOLED_SHARE = 0.5


class Rule(NamedTuple):
    """Matches URLs on `host` or any of its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str


Rules = Sequence[Rule] | DataFrame


class UrlClassifier(NamedTuple):
    """Multinomial naive Bayes model: a prior and a (word, evidence) table, both as log-odds of blocking."""

    unigram: UnigramModel
    prior: float
    evidence: DataFrame


def apply_rules(pages: DataFrame, rules: Rules) -> DataFrame:
    """Add host and path columns, plus rule and verdict from the longest matching rule (null if none matches).

    The host runs from the first `://` to `/`, `?` or `#`, with A-Z lowercased, and the path from there to `?` or
    `#`. Both are empty if the url is null or has no `://`. Ties on rule length prefer the longer host, then block.
    The row count is preserved, and existing columns with these names are replaced.

    A list of rules is compiled into one expression, which suits up to a few hundred rules. For a blocklist of any
    size, pass a DataFrame with the columns of `Rule`; it is joined, and its rows containing nulls are ignored.
    """
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    parsed = pages.withColumns(
        {"host": F.translate(host, ascii_uppercase, ascii_lowercase), "path": path}
    )
    if isinstance(rules, DataFrame):
        return _join_rules(parsed.drop("rule", "verdict"), rules)
    ranked = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
        reverse=True,
    )

    def select_first_match(values: Iterable[str]) -> Column:
        return F.coalesce(
            *map(F.when, map(_matches_rule, ranked), values), F.lit(None).cast("string")
        )

    rule_names = [rule.host + rule.path for rule in ranked]
    verdicts = [rule.verdict for rule in ranked]
    return parsed.withColumns(
        {
            "rule": select_first_match(rule_names),
            "verdict": select_first_match(verdicts),
        }
    )


def train_url_classifier(
    examples: DataFrame,
    unigram: UnigramModel,
    unwanted_words: Sequence[str] = UNWANTED_WORDS,
) -> UrlClassifier:
    """Train on the word counts of (host, path, verdict) rows that have a verdict, such as `apply_rules` output.

    Each class assigns a fixed probability mass to `unwanted_words`, so these are strong evidence even if absent from
    the examples. The remaining mass follows the class's word frequencies, smoothed with the pooled frequencies. Other
    unseen words contribute no evidence. Only proportions matter, so duplicating the examples has no effect. The prior
    is uniform unless both classes have examples.
    """
    classes = (ALLOW, BLOCK)
    unwanted = sorted(set(unwanted_words))
    totals = [
        F.coalesce(F.sum(verdict), F.lit(0)).alias(verdict) for verdict in classes
    ]
    indicators = (
        (F.col("verdict") == verdict).cast("int").alias(verdict) for verdict in classes
    )
    labelled = examples.filter(F.col("verdict").isin(*classes)).select(
        _extract_url_names().alias("names"), *indicators
    )
    names = materialize(
        labelled.withColumn("name", F.explode("names")).groupBy("name").agg(*totals),
        "url-names",
    )
    words = names.join(segment_names(names, unigram), "name").withColumn(
        "word", F.explode("words")
    )
    counts = materialize(
        words.filter(~F.col("word").isin(unwanted)).groupBy("word").agg(*totals),
        "url-words",
    )
    url_totals = labelled.agg(*totals).first()
    word_totals = counts.agg(*totals).first()
    pooled_freq = (F.col(ALLOW) + F.col(BLOCK)) / max(
        1, word_totals[ALLOW] + word_totals[BLOCK]
    )

    def likelihood(verdict: str) -> Column:
        learned_share = 1 - UNWANTED_SHARE[verdict] if unwanted else 1
        class_freq = (
            F.col(verdict) / word_totals[verdict]
            if word_totals[verdict]
            else pooled_freq
        )
        return learned_share * (
            (1 - POOLED_SHARE) * class_freq + POOLED_SHARE * pooled_freq
        )

    learned_df = counts.select(
        "word", F.log(likelihood(BLOCK) / likelihood(ALLOW)).alias("evidence")
    )
    unwanted_rows = [
        (word, math.log(UNWANTED_SHARE[BLOCK] / UNWANTED_SHARE[ALLOW]))
        for word in unwanted
    ]
    evidence = learned_df.union(
        create_literal_df(
            examples.sparkSession, unwanted_rows, "word string, evidence double"
        )
    )
    return UrlClassifier(
        unigram,
        math.log(url_totals[BLOCK] / url_totals[ALLOW]) if all(url_totals) else 0.0,
        evidence,
    )


def classify_urls(
    pages: DataFrame, rules: Rules, classifier: UrlClassifier, threshold: float = 0.9
) -> DataFrame:
    """Classify URLs with `apply_rules`, falling back to the classifier where no rule matches.

    Returns (page_id, host, path, rule, verdict, block_probability). The classifier blocks a URL only if its
    probability is strictly above `threshold`. The default is high so that sharing a suffix and a directory name with
    blocked sites is not enough. URLs with no known words, including null and empty ones, are allowed. URLs are never
    truncated, and rows with a null or duplicate page_id are classified independently. Other columns are ignored.
    """
    urls = apply_rules(pages.select("page_id", "url"), rules).drop("url")
    urls = materialize(urls.withColumn("row", F.monotonically_increasing_id()), "urls")
    url_names = urls.select("row", F.explode(_extract_url_names()).alias("name"))
    segmented = segment_names(
        materialize(url_names.select("name").distinct(), "url-names"),
        classifier.unigram,
    )
    words = materialize(
        segmented.select("name", F.explode("words").alias("word")), "url-words"
    )

    def sum_evidence(
        df: DataFrame, evidence: DataFrame, join_key: str, group_key: str
    ) -> DataFrame:
        return (
            look_up(df, evidence, [join_key], [group_key])
            .groupBy(group_key)
            .agg(F.sum("evidence").alias("evidence"))
        )

    url_evidence = sum_evidence(
        url_names,
        sum_evidence(words, classifier.evidence, "word", "name"),
        "name",
        "row",
    )
    probability = 1 / (1 + F.exp(-classifier.prior - F.coalesce("evidence", F.lit(0))))
    is_blocked = F.col("evidence").isNotNull() & (probability > threshold)
    verdict = F.coalesce("verdict", F.when(is_blocked, BLOCK).otherwise(ALLOW))
    scored = urls.join(url_evidence, "row", "left").withColumns(
        {"verdict": verdict, "block_probability": probability}
    )
    return scored.drop("row", "evidence")


def _join_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Match rules by fetching the rule path lengths for each host suffix, then joining on prefixes of those lengths.

    This avoids comparing a URL with every rule for its host, however many there are.
    """
    rules = (
        rules.select(*Rule._fields)
        .dropna()
        .groupBy("host", "path")
        .agg(F.max("verdict").alias("verdict"))
    )
    rules = materialize(rules, "url-rules")
    depth_sql = "size(split(host, '[.]'))"
    max_depth = rules.selectExpr(f"coalesce(max({depth_sql}), 1)").first()[0]
    urls = pages.select(
        F.monotonically_increasing_id().alias("row"),
        "host",
        "path",
        F.struct("*").alias("page"),
    )
    urls = materialize(urls, "urls")

    domains = urls.selectExpr(
        "row",
        "host",
        "path",
        f"explode(sequence(1, least({depth_sql}, {max_depth}))) AS labels",
    )
    domains = domains.selectExpr(
        "row", "substring_index(host, '.', -labels) AS host", "path"
    )
    lengths = rules.groupBy("host").agg(
        F.collect_set(F.length("path")).alias("lengths")
    )
    prefixes = join_with_skew_salting(domains, lengths, ["host"], ["row"]).withColumn(
        "length", F.explode("lengths")
    )
    prefixes = prefixes.filter("length <= length(path)").selectExpr(
        "row", "host", "left(path, length) AS path"
    )
    matches = join_with_skew_salting(
        materialize(prefixes, "url-prefixes"), rules, ["host", "path"], ["row"]
    )
    longest = F.expr(
        "max(struct(length(host || path), length(host), verdict, host || path AS rule)) AS best"
    )
    return urls.join(matches.groupBy("row").agg(longest), "row", "left").select(
        "page.*", "best.rule", "best.verdict"
    )


def _matches_rule(rule: Rule) -> Column:
    return F.concat(F.lit("."), "host").endswith(f".{rule.host}") & F.col(
        "path"
    ).startswith(rule.path)


def _extract_url_names() -> Column:
    return extract_names(
        F.concat_ws("", "host", F.coalesce(F.try_url_decode("path"), "path"))
    )
