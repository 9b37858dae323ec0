import math
from functools import partial
from itertools import combinations, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from orderloom.llm import duckdb_sql, queries, url_filter
from orderloom.llm.segmentation import viterbi_segment, segment_names, train_unigram
from orderloom.llm.url_filter import ALLOW, BLOCK, UNWANTED_WORDS, Rule
from tests.compare import assert_matches, collect_sorted_rows
from tests.costs import measured
from tests.llm.corpus import documents, read_sample_table, run_reference_sql

# All URLs are synthetic.
URL_RULE_CASES = {
    "https://A.Example.ORG/es/x?q=/de/#f": (
        "a.example.org",
        "/es/x",
        "example.org/es/",
        BLOCK,
    ),
    "http://example.org/en/17": ("example.org", "/en/17", "example.org/en/1", BLOCK),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", ALLOW),
    "://com/fr/http://org/": ("com", "/fr/http://org/", "com/fr/", ALLOW),
    "http://example.org?/es/": ("example.org", "", None, None),
    "http://example.org:80/es/": ("example.org:80", "/es/", None, None),
    "http://É.telecom/de/\nx": ("É.telecom", "/de/\nx", None, None),
    "example.org/es/": ("", "", None, None),
    "": ("", "", None, None),
    None: ("", "", None, None),
}


def pages(spark, urls):
    rows = [(i // 2 or None, url, 1, 2, 3) for i, url in enumerate(urls)]
    return spark.createDataFrame(
        rows, "page_id long, url string, host int, rule int, row int"
    )


def rule_table(spark, rules):
    return spark.createDataFrame(
        list(rules), "verdict string, host string, path string"
    )


@pytest.fixture(params=["list", "table"])
def given_as(request, spark):
    return list if request.param == "list" else partial(rule_table, spark)


@pytest.fixture(scope="module")
def unigram(spark):
    text = "<p class='zzz'>Free garden tools, best prize draw; win a net.</p> " * 20
    return train_unigram(
        documents(spark, [(1, text), (2, None), (3, "kumquat")]), UNWANTED_WORDS
    )


@given(
    st.dictionaries(st.text("ab", min_size=1, max_size=4), st.floats(1, 9)),
    st.text("ab", min_size=1, max_size=8),
)
def test_viterbi_finds_minimum_cost_segmentation(costs, text):
    def get_cost(word):
        return costs.get(word, 5 + len(word) * math.log(10))

    splits = (
        split
        for count in range(len(text))
        for split in combinations(range(1, len(text)), count)
    )
    min_cost = min(
        sum(get_cost(text[a:b]) for a, b in pairwise((0, *split, len(text))))
        for split in splits
    )
    words = viterbi_segment(text, costs, unknown_cost=5)
    assert ("".join(words), sum(map(get_cost, words))) == (
        text,
        pytest.approx(min_cost),
    )


def test_segments_names_into_corpus_words_including_rare_ones(spark, unigram):
    segmentations = [
        ["classzzz"],
        ["free", "casino", "qzq", "garden"],
        ["kumquat", "tools"],
        ["q"],
    ]
    names_df = spark.createDataFrame(
        [("".join(words),) for words in segmentations], "name string"
    )
    assert collect_sorted_rows(segment_names(names_df, unigram), "words") == [
        (words,) for words in segmentations
    ]


def test_longest_matching_rule_takes_precedence(spark, given_as):
    result_df = url_filter.apply_rules(
        pages(spark, URL_RULE_CASES), given_as(queries.URL_RULES)
    )
    assert {
        row[0]: row[1:]
        for row in collect_sorted_rows(
            result_df, "url", "host", "path", "rule", "verdict"
        )
    } == URL_RULE_CASES


def test_block_wins_ties_and_empty_rules_give_null_verdict(spark, given_as):
    for rules, verdict in ([Rule(ALLOW, "net", "/"), Rule(BLOCK, "net", "/")], BLOCK), (
        [],
        None,
    ):
        assert collect_sorted_rows(
            url_filter.apply_rules(pages(spark, ["x://a.net/"]), given_as(rules)),
            "verdict",
        ) == [(verdict,)]


def test_rule_matching_avoids_per_host_cross_join(spark, like_a_cluster):
    rules_df = spark.range(0, 40_000, 2).selectExpr(
        "'block' AS verdict", "'hot.net' AS host", "'/' || id || '/' AS path"
    )
    urls_df = spark.range(10_000).selectExpr(
        "id", "'x://www.hot.net/' || id || '/page' AS url"
    )
    with measured(spark) as metrics:
        result_df = url_filter.apply_rules(
            urls_df,
            rules_df.union(
                rule_table(spark, [(ALLOW, "net", None), (None, "net", "/")])
            ),
        )
        assert collect_sorted_rows(result_df, "id", "rule") == [
            (i, None if i % 2 else f"hot.net/{i}/") for i in range(10_000)
        ]
    assert metrics.shuffled_rows < 300_000


def test_classifier_matches_naive_bayes_over_segmented_words(spark, unigram):
    rows = [
        ("winprize", "/prize", BLOCK),
        ("gardentools", "", ALLOW),
        ("gardenwin", None, ALLOW),
        ("draw", "", None),
    ]
    train_df = spark.createDataFrame(rows, "host string, path string, verdict string")
    classifier = url_filter.train_url_classifier(train_df, unigram, unwanted_words=[])
    classified_df = url_filter.classify_urls(
        pages(spark, ["http://prizewin/%70rize-draw"]), [], classifier, threshold=0.5
    )
    block_score = 1 / 3 * ((2 / 3 + 2 / 7) / 2) ** 2 * (1 / 3 + 2 / 7) / 2
    allow_score = 2 / 3 * ((0 / 4 + 2 / 7) / 2) ** 2 * (1 / 4 + 2 / 7) / 2
    assert collect_sorted_rows(classified_df, "verdict", "block_probability") == [
        (BLOCK, pytest.approx(block_score / (block_score + allow_score)))
    ]


@pytest.mark.parametrize("classes", [(ALLOW, BLOCK), (ALLOW,), (BLOCK,)])
def test_replicating_training_data_does_not_change_predictions(spark, unigram, classes):
    rows = [("garden.com", "/fr/", ALLOW)] * 30 + [("garden.com", "/es/", BLOCK)] * 10
    rows = [row for row in rows if row[2] in classes]
    train_df = spark.createDataFrame(rows, "host string, path string, verdict string")
    urls_df = pages(spark, ["x://adult.net/fr/", "x://garden.net/es/"])

    def train_and_classify(num_copies):
        classifier = url_filter.train_url_classifier(
            train_df.crossJoin(spark.range(num_copies)), unigram
        )
        return collect_sorted_rows(
            url_filter.classify_urls(urls_df, [], classifier),
            "host",
            "verdict",
            "block_probability",
        )

    baseline = train_and_classify(1)
    replicated = train_and_classify(100)
    assert [row[:2] for row in replicated] == [
        ("adult.net", BLOCK),
        ("garden.net", ALLOW),
    ]
    assert replicated == [
        (host, verdict, pytest.approx(probability))
        for host, verdict, probability in baseline
    ]


def test_blocklisted_words_block_unseen_hosts_unless_allowed_by_rule(spark, no_docs):
    empty_df = url_filter.apply_rules(pages(spark, []), queries.URL_RULES)
    classifier = url_filter.train_url_classifier(
        empty_df, train_unigram(no_docs, UNWANTED_WORDS)
    )
    urls = ["x://mycasinobets.net/"] * 2 + [
        "x://mycasinobets.org/",
        "x://garden.net/",
        None,
        "",
    ]
    urls.append("x://garden.net/" + "a" * 20_000 + "/%zz/poker")
    classified_df = url_filter.classify_urls(
        pages(spark, urls), queries.URL_RULES, classifier
    )
    assert [
        verdict
        for _, verdict in collect_sorted_rows(classified_df, "page_id", "verdict")
    ] == [BLOCK] * 2 + [ALLOW] * 4 + [BLOCK]
    assert (
        url_filter.classify_urls(empty_df, queries.URL_RULES, classifier).collect()
        == []
    )


def test_job_applies_rules_and_classifies_unmatched_urls(spark, large_sample_dir):
    classified_df = queries.url_verdicts(spark, large_sample_dir)
    rule_verdicts_df = classified_df.selectExpr(
        "page_id", "host", "path", "rule", "if(rule IS NULL, NULL, verdict) AS verdict"
    )
    assert_matches(
        rule_verdicts_df,
        run_reference_sql(
            duckdb_sql.URL_RULE_MATCHES,
            pages=read_sample_table(large_sample_dir, "pages"),
        ),
    )
    unmatched_df = classified_df.filter("rule IS NULL").selectExpr(
        "host RLIKE 'casino|bets|adult|pills|spam|ads' AS bad", "verdict"
    )
    block_rates = dict(
        unmatched_df.selectExpr("bad", "int(verdict = 'block') AS blocked")
        .groupBy("bad")
        .avg("blocked")
        .collect()
    )
    assert block_rates[True] > 0.9 and block_rates[False] < 0.1


def test_job_loads_rules_from_stored_table(spark, tmp_path):
    rows = [
        (1, "x://www.garden.net/a", None),
        (2, "x://example.org/es/", "<p>text</p>"),
    ]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    rule_table(spark, [Rule(BLOCK, "garden.net", "")]).write.parquet(
        f"{tmp_path}/rules"
    )
    classified_df = queries.url_verdicts(spark, str(tmp_path), f"{tmp_path}/rules")
    assert collect_sorted_rows(classified_df, "page_id", "rule", "verdict") == [
        (1, "garden.net", BLOCK),
        (2, None, ALLOW),
    ]
