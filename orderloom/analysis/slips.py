"""Typo detection that distinguishes misspelled product names from distinct articles with similar names.

Each name is paired with all similar, higher-ranked candidate corrections, and each pair is scored on a log10 scale:

- Row counts: the score rises with the ratio of the candidate's rows to the name's.
- Word usage: it rises when the candidate's words are more common in the catalogue than the suspected typos, and
  falls when other names use the suspected typos just as often.
- Edit distance: it falls with the distance between the differing words, with a larger penalty for shorter words.

All terms are relative, so the results do not depend on the size of the catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.spelling import (
    figures,
    edit_distance_sql,
    deletion_variants_sql,
)
from orderloom.operators.joins import (
    join_with_skew_salting,
    look_up,
    with_group_aggregates,
)
from orderloom.sources.scratch import materialize

# The same typo rarely recurs. These are the maximum repeats of a typo per row of the correct name.
REPEATS_UNDER_ONE_ID = 0.1
REPEATS_ACROSS_IDS = 0.01
# Across product ids, the correct word must also be this many times more common than the typo.
COMMON_WORD_FACTOR = 10
KEYSTROKE_COST = 4
MIN_SCORE = 0.35
# Caps on the score contributions from the candidate's row count and word usage.
MOST_FOR_ROWS, MOST_FOR_USAGE = 2.5, 1


def find_spelling_corrections(catalogue_df: DataFrame) -> DataFrame:
    """Return (spelling, corrected) for each typo, given rows of product_id, spelling, words and support.

    Within a product id, names with the same words in a different order also match. A name with more than a small
    fraction of the candidate's row count is never treated as a typo. Each spelling gets at most one correction, so
    it cannot merge two articles.
    """
    names = materialize(_build_name_features(catalogue_df), "names")
    pairs_df = _pairs_under_one_id(catalogue_df, names).unionByName(
        _candidate_pairs_across_ids(names)
    )
    pair_features_df = look_up(
        materialize(pairs_df, "similar-names").join(
            names.selectExpr("spelling", "struct(*) AS own"), "spelling"
        ),
        names.selectExpr("spelling AS corrected", "struct(*) AS other"),
        ["corrected"],
        ["spelling"],
    )
    scaled_distance_sql = f"pow({edit_distance_sql('word', 'proper')}, 2) / greatest(length(word), length(proper))"
    word_costs_sql = f"transform(doubtful, word -> array_min(transform(meant, proper -> {KEYSTROKE_COST} * {scaled_distance_sql})))"
    correction_usage_sql = "array_min(transform(meant, word -> other.usage[word]))"
    typo_usage_sql = "array_max(transform(doubtful, word -> own.usage[word]))"
    score_features = {
        "repeats": "greatest(local_repeats, (own.support - 1) / other.support)",
        "rarity": f"least({MOST_FOR_ROWS}, log10(other.support / (own.support - 0.9)))",
        "commoner": f"{correction_usage_sql} / {typo_usage_sql}",
        "established": f"least(1, ({typo_usage_sql} - own.weight) / {correction_usage_sql})",
        "distance": f"aggregate({word_costs_sql}, 0D, (total, cost) -> total + cost)",
    }
    is_typo_sql = f"""
        IF(same_id, repeats <= {REPEATS_UNDER_ONE_ID},
                    repeats <= {REPEATS_ACROSS_IDS} AND commoner >= {COMMON_WORD_FACTOR})
        AND rarity + least({MOST_FOR_USAGE}, log10(commoner)) - 2 * established - distance >= {MIN_SCORE}"""
    return (
        pair_features_df.filter(
            "own.figures = other.figures AND size(own.words) = size(other.words)"
        )
        .withColumn("doubtful", F.array_except("own.words", "other.words"))
        .withColumn("meant", F.array_except("other.words", "own.words"))
        .filter("size(doubtful) = size(meant)")
        .withColumns({name: F.expr(sql) for name, sql in score_features.items()})
        .filter(
            f"{is_typo_sql} OR same_id AND sort_array(own.words) = sort_array(other.words)"
        )
        .groupBy("spelling")
        .agg(
            F.expr("max_by(corrected, struct(-distance, other.standing)) AS corrected")
        )
    )


def _build_name_features(catalogue_df: DataFrame) -> DataFrame:
    """Return one row per spelling with its words, support, figures, usage, standing and pull.

    `usage` maps each word to the total weight of the names containing it, where weight is the digit count of support.
    `standing` is a unique sort key. Corrections always point to a higher one, so they cannot form cycles.
    `pull` is support times the maximum boost from word usage, which is small if any word is unique to the name.
    """
    most_frequent_words = F.expr("max(struct(support, words)).words AS words")
    spellings_df = catalogue_df.groupBy("spelling").agg(
        F.sum("support").alias("support"), most_frequent_words
    )
    spellings_df = spellings_df.withColumn("weight", F.floor(F.log10("support")) + 1)
    words_df = spellings_df.select(
        "spelling", "weight", F.explode(F.array_distinct("words")).alias("word")
    )
    usage_df = (
        with_group_aggregates(
            words_df, ["word"], {"uses": F.sum("weight")}, ["spelling"]
        )
        .groupBy("spelling")
        .agg(
            F.expr("map_from_entries(collect_list(struct(word, uses))) AS usage"),
            F.sum("uses").alias("usual"),
        )
    )
    sort_key = F.struct("support", "usual", "spelling").alias("standing")
    boosted_support = F.expr(
        f"support * IF(array_contains(map_values(usage), weight), weight, {10**MOST_FOR_USAGE}) AS pull"
    )
    return spellings_df.join(usage_df, "spelling").select(
        "*", figures("words").alias("figures"), sort_key, boosted_support
    )


def _pairs_under_one_id(catalogue_df: DataFrame, names: DataFrame) -> DataFrame:
    """Pair names within a product id that have the same numbers and symbols and any words at most one edit apart."""
    counts_df = catalogue_df.groupBy("product_id", "spelling").agg(
        F.sum("support").alias("rows")
    )
    shared_ids_df = with_group_aggregates(
        counts_df,
        ["product_id"],
        {"names": F.count("*")},
        ["spelling"],
        having=F.col("names") > 1,
    )
    features_df = look_up(
        materialize(shared_ids_df, "shared-ids"), names, ["spelling"], ["product_id"]
    )
    features_df = materialize(
        features_df.select(
            "product_id", "standing", "rows", "pull", "words", "figures"
        ),
        "names-of-ids",
    )
    sorted_letters_sql = "array_join(array_sort(split(word, '')), '')"
    variants_df = features_df.withColumn(
        "word", F.explode(F.array_distinct("words"))
    ).withColumn(
        "form",
        F.expr(
            f"explode(array_union({deletion_variants_sql('word')}, array({sorted_letters_sql})))"
        ),
    )
    members = _build_candidate_blocks(
        variants_df, ["product_id", "form"], kept=["product_id", "words", "word"]
    )
    typo_pairs_df = _join_correction_candidates(
        _with_min_distance(members), members, REPEATS_UNDER_ONE_ID
    )
    return typo_pairs_df.unionByName(_match_reordered_names(features_df)).withColumn(
        "same_id", F.lit(True)
    )


def _candidate_pairs_across_ids(names: DataFrame) -> DataFrame:
    """Pair names that have the same numbers and symbols and are one edit apart, regardless of product id."""
    variants_df = names.selectExpr(
        "*",
        "support AS rows",
        f"explode(array_distinct({deletion_variants_sql('spelling')})) AS form",
    )
    members = _build_candidate_blocks(variants_df, ["form"], kept=[])
    probes_df = members.withColumn("least_distance", F.lit(0.0))
    return _join_correction_candidates(
        probes_df, members, REPEATS_ACROSS_IDS
    ).withColumn("same_id", F.lit(False))


def _match_reordered_names(features_df: DataFrame) -> DataFrame:
    """Pair each name with its top-ranked word reordering within a product id. One pair suffices, as all are one article."""
    keys = ["product_id", "figures", "words"]
    aggregates = {"other": F.expr("max(struct(standing, rows))")}
    return _aggregate_candidate_pairs(
        with_group_aggregates(
            features_df.withColumn("words", F.sort_array("words")),
            keys,
            aggregates,
            ["standing"],
        )
    )


def _build_candidate_blocks(
    variants_df: DataFrame, blocking_keys: list[str], kept: list[str]
) -> DataFrame:
    """Block rows on `blocking_keys`, figures and word count, adding block aggregates and dropping single-row blocks.

    Names are bucketed into tiers by the bit length of `pull`. `tiers` is a bitmask of the tiers present in a block.
    """
    block = F.xxhash64(*blocking_keys, "figures", F.size("words"))
    tier = F.length(F.bin("pull"))
    members = variants_df.select(
        *kept, "standing", "rows", "pull", block.alias("block"), tier.alias("tier")
    )
    aggregates = {
        "members": F.count("*"),
        "tiers": F.expr("bit_or(shiftleft(1L, tier))"),
    }
    return materialize(
        with_group_aggregates(
            members, ["block"], aggregates, ["standing"], having=F.col("members") > 1
        ),
        "blocks",
    )


def _with_min_distance(members: DataFrame) -> DataFrame:
    """Add a lower bound on the distance to any candidate that matches on this word but on no rarer word.

    Each rarer word must then be at least two edits from all of the candidate's words. The bound quickly rules out a
    typo, so a word shared by thousands of names, such as a brand, need not cause an all-pairs comparison.
    """
    word_cost_sql = f"{KEYSTROKE_COST} * pow(2, 2) / (length(word) + 2)"
    total_cost = F.expr(
        f"aggregate(array_distinct(words), 0D, (total, word) -> total + {word_cost_sql})"
    )
    frequency_window = Window.partitionBy("product_id", "standing").orderBy(
        F.desc("crowd"), "word"
    )
    return (
        members.groupBy("product_id", "standing", "rows", "words", "word")
        .agg(
            F.max("members").alias("crowd"),
            F.collect_list(F.struct("block", "tiers")).alias("blocks"),
        )
        .withColumn(
            "least_distance",
            total_cost - F.sum(F.expr(word_cost_sql)).over(frequency_window),
        )
        .select("standing", "rows", "least_distance", F.inline("blocks"))
    )


def _join_correction_candidates(
    probes_df: DataFrame, members: DataFrame, max_repeat_ratio: float
) -> DataFrame:
    """Join each probe row to the members of its block whose `pull` is high enough to be its correction.

    The threshold is a best-case bound derived from the typo rules, so no pair that could qualify is pruned.
    Tiers below the threshold are skipped, and skewed blocks are salted for the join.
    """
    required_score_sql = f"least_distance + {MIN_SCORE}"
    support_col = "standing.support"
    threshold_sql = f"greatest({support_col}, ({support_col} - 1) / {max_repeat_ratio}, ({support_col} - 0.9) * pow(10, {required_score_sql}))"
    tier_probes_df = (
        probes_df.filter(
            f"round({required_score_sql}, 6) <= {MOST_FOR_ROWS + MOST_FOR_USAGE}"
        )
        .withColumn("needed", F.expr(f"ceil(round({threshold_sql}, 3))"))
        .withColumn(
            "tier",
            F.expr(
                "explode(filter(sequence(length(bin(needed)), 63), at -> getbit(tiers, at) = 1))"
            ),
        )
        .select("block", "tier", "standing", "rows", "needed")
    )
    candidates_df = members.selectExpr(
        "block", "tier", "struct(standing, rows, pull) AS other"
    )
    pairs_df = join_with_skew_salting(
        materialize(tier_probes_df, "visits"),
        candidates_df,
        ["block", "tier"],
        ["standing"],
    )
    return _aggregate_candidate_pairs(
        pairs_df.filter(
            f"other.pull >= needed AND ({support_col} - 1) / other.{support_col} <= {max_repeat_ratio}"
        )
    )


def _aggregate_candidate_pairs(pairs_df: DataFrame) -> DataFrame:
    return (
        pairs_df.filter("other.standing > standing")
        .groupBy(
            F.expr("standing.spelling AS spelling"),
            F.expr("other.standing.spelling AS corrected"),
        )
        .agg(F.expr("min((rows - 1) / other.rows) AS local_repeats"))
    )
