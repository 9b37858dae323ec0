"""Tests for fuzzy matching of product names. The names are synthetic and the misspellings are intentional."""

import random
from string import ascii_lowercase

import pytest

from orderloom.analysis import slips
from orderloom.analysis.products import match_spellings
from orderloom.schema import PRODUCTS, SCHEMAS, STAGING
from orderloom.sources.tables import read_table
from tests.builders import make_df
from tests.compare import collect_sorted_rows
from tests.costs import measured

PRODUCT_SCHEMA = "product_id string, product_name string"
BASE_NAME = 'Høvilt 12" Heavy-Duty Décor Clamps 894'

# Other names sharing the product ID of BASE_NAME, mapped to their expected match rule and relation.
SAME_ID_VARIANTS = {
    'HØVILT 12" HEAVY-DUTY DÉCOR CLAMPS 894': ("formatting", "same"),
    " Hovilt\u00a012” Heavy Duty\tDe\u0301cor  Clamps 894 ": ("formatting", "same"),
    "Høvilt 12 inch HeavyDuty Decor Clamps ８９４.": ("formatting", "same"),
    'Høvilt 12" Heavy-Duty Décor Clmaps 894': ("typo", "same"),
    'Høvilt 12" Heavy-Duty Décor Clams 894': ("typo", "same"),
    'Høvillt 12" Heavy-Duty Décor Clamps 894': ("typo", "same"),
    'Høvilt 12" Heavy-Duty Décor Clanps 894': ("typo", "same"),
    f"{BASE_NAME} Mk 2": ("canonical", "variant"),
    f"{BASE_NAME}, 2-Pack": ("canonical", "variant"),
    f"{BASE_NAME} \U0001f33f": ("canonical", "variant"),
    'Høvilt 12" Heavy-Duty Décor Clamps 895': ("canonical", "unrelated"),
    'Høvilt 1/2" Heavy-Duty Décor Clamps 894': ("canonical", "unrelated"),
    "Høvilt 12' Heavy-Duty Décor Clamps 894": ("canonical", "unrelated"),
    "": ("canonical", "unrelated"),
    "?": ("canonical", "unrelated"),
}


@pytest.fixture
def no_products(spark):
    return make_df(spark, [], SCHEMAS[PRODUCTS.table])


def test_merges_spellings_and_keeps_product_variants_separate(spark, like_a_cluster):
    staged_df = make_df(
        spark,
        [("P1", name) for name in [BASE_NAME, BASE_NAME, *SAME_ID_VARIANTS, None]],
        PRODUCT_SCHEMA,
    )
    products_df = make_df(
        spark,
        [(5, "P1", BASE_NAME), (6, "P2", BASE_NAME.lower())],
        SCHEMAS[PRODUCTS.table],
    )
    matched_df = match_spellings(staged_df, products_df)
    matches_by_name = {
        row[0]: row[1:]
        for row in collect_sorted_rows(
            matched_df, "product_name", "match_rule", "relation"
        )
    }
    assert matches_by_name == SAME_ID_VARIANTS | {
        BASE_NAME: ("canonical", "same"),
        BASE_NAME.lower(): ("formatting", "same"),
    }
    consolidated_df = matched_df.filter("der_product_id IS NOT NULL")
    assert collect_sorted_rows(
        consolidated_df, "der_product_id", "staged_rows", "article_name"
    ) == [(5, 2, BASE_NAME), (6, 0, BASE_NAME)]


def test_only_rare_words_count_as_typos_across_product_ids(spark, no_products):
    names = [
        f"{brand} Drills {model}" for brand in ("Tunax", "Tuzax") for model in range(12)
    ] + ["Tunax Drils 3"]
    matched_df = match_spellings(
        make_df(
            spark, [(f"P{n}", name) for n, name in enumerate(names)], PRODUCT_SCHEMA
        ),
        no_products,
    )
    merged_df = matched_df.filter("product_name != article_name")
    assert collect_sorted_rows(merged_df, "product_name", "article_name") == [
        ("Tunax Drils 3", "Tunax Drills 3")
    ]


def test_detects_typos_injected_into_sample_without_false_positives(
    spark, sample_dir, no_products
):
    staged_df = read_table(spark, sample_dir, STAGING).select(
        "product_id", "product_name"
    )
    rng = random.Random(3)
    injected_typos = {}
    repeated_df = (
        staged_df.dropna().groupBy(*staged_df.columns).count().filter("count > 1")
    )
    for product_id, name in rng.sample(
        collect_sorted_rows(repeated_df, *staged_df.columns), 100
    ):
        index = rng.randrange(1, 4)
        injected_typos[
            product_id,
            name[:index] + rng.choice(["q", name[index] * 2]) + name[index + 1 :],
        ] = name
    matched_df = match_spellings(
        staged_df.union(make_df(spark, list(injected_typos), PRODUCT_SCHEMA)),
        no_products,
    )
    canonical_names = dict(
        collect_sorted_rows(matched_df, "product_name", "article_name")
    )
    assert (
        sum(
            canonical_names[typo] == canonical_names[name]
            for (_, typo), name in injected_typos.items()
        )
        >= 97
    )
    detected_typos = set(
        collect_sorted_rows(
            matched_df.filter("match_rule = 'typo'"), "product_id", "product_name"
        )
    )
    assert detected_typos <= set(injected_typos)


def get_merged_names(spark, no_products, catalogue):
    """Return {name: canonical name} for names merged into another, given (product_id, name, row count) tuples."""
    staged_df = make_df(spark, catalogue, f"{PRODUCT_SCHEMA}, rows int").selectExpr(
        "*", "explode(sequence(1, rows))"
    )
    merged_df = match_spellings(staged_df, no_products).filter(
        "product_name != article_name"
    )
    return dict(collect_sorted_rows(merged_df, "product_name", "article_name"))


def test_matching_combines_support_edit_distance_and_tokens(spark, no_products):
    catalogue = [
        ("T", "Acme Table 200", 500),
        ("C", "Acme Cable 200", 400),
        ("C", "Acme Table 200", 1),
        ("G", "Acme Gable 200", 20),
        ("G", "Acme Table 200", 1),
        ("D", "Oak Desk 5", 50),
        ("D", "Oak Dsek 5", 1),
        ("D", "Desk, Oak 5", 20),
        ("D", "Ash Desk 5", 1),
        ("D", "Oak Shelf 5", 30),
        ("D", "Oak Shlef 5", 2),
        ("S", "Deluxe Stapler 9", 10),
        ("S", "Delxue Stpaler 9", 1),
        ("V", "Vest Size M", 900),
        ("V", "Vest Size S", 1),
        ("B", "Board 2 x 4", 90),
        ("B", "Board 4 x 2", 1),
    ]
    assert get_merged_names(spark, no_products, catalogue) == {
        "Oak Dsek 5": "Oak Desk 5",
        "Desk, Oak 5": "Oak Desk 5",
        "Oak Shlef 5": "Oak Shelf 5",
        "Delxue Stpaler 9": "Deluxe Stapler 9",
    }


def test_more_frequent_similar_names_do_not_mask_correct_match(spark, no_products):
    catalogue = [
        ("D", "Oak Desk 5 Black", 80),
        ("D", "Oak Desk 5", 50),
        ("D", "Desk, Oak 5", 20),
        ("S", "Deluxe Stapler 9 Boxed", 13),
        ("S", "Deluxe Stapler 9", 10),
        ("S", "Delxue Stpaler 9", 1),
        *(
            ("C", f"Walnut Cabinet 7 {colour}", 90)
            for colour in ("Black", "White", "Green", "Mauve", "Ivory")
        ),
        ("C", "Walnut Wardrobe 7 Red", 90),
        ("C", "Walnut Cabinet 7 Red", 30),
        ("C", "Walunt Cabniet 7 Red", 1),
        ("L1", "Brass Lanterns 3", 200),
        *((f"M{model}", f"Brass Lanterns {model}", 10) for model in range(10, 16)),
        ("L2", "Brass Lantern X 3", 300),
        ("L3", "Brass Lanternz 3", 1),
    ]
    assert get_merged_names(spark, no_products, catalogue) == {
        "Desk, Oak 5": "Oak Desk 5",
        "Delxue Stpaler 9": "Deluxe Stapler 9",
        "Walunt Cabniet 7 Red": "Walnut Cabinet 7 Red",
        "Brass Lanternz 3": "Brass Lanterns 3",
    }


def test_corrections_within_product_id_match_brute_force_scoring(spark, monkeypatch):
    rng, catalogue = random.Random(1), {}
    word_options = [
        ("oak", "maple", "mahogany"),
        ("desk", "disk", "cabinet", "refrigerator"),
        ("red", "transparent"),
    ]
    for _ in range(500):
        words, typo_count = [
            rng.choice(options) for options in word_options
        ], rng.randrange(4)
        for word_index in rng.choices(range(3), k=typo_count):
            letters = list(words[word_index])
            i, j = rng.choices(range(len(letters)), k=2)
            letters[i], letters[j] = rng.choice(
                [(letters[j], letters[i]), ("q", letters[j]), ("", "xq")]
            )
            words[word_index] = "".join(letters)
        words = [*rng.choice([words, words, words[::-1]]), "5"]
        catalogue["".join(words)] = words, rng.choice(
            [1, 1, 2, 3] if typo_count else [1, 10, 20, 32, 400]
        )
    rows = [
        ("P", spelling, words, support)
        for spelling, (words, support) in catalogue.items()
    ]
    spellings_df = spark.createDataFrame(
        rows, "product_id string, spelling string, words array<string>, support bigint"
    )
    corrections = collect_sorted_rows(slips.find_spelling_corrections(spellings_df))

    def generate_all_pairs(_, names_df):
        pairs_df = (
            names_df.alias("a")
            .crossJoin(names_df.alias("b"))
            .filter("a.standing < b.standing")
        )
        return pairs_df.selectExpr(
            "a.spelling",
            "b.spelling AS corrected",
            "0D AS local_repeats",
            "true AS same_id",
        )

    monkeypatch.setattr(slips, "_pairs_under_one_id", generate_all_pairs)
    assert (
        corrections
        == collect_sorted_rows(slips.find_spelling_corrections(spellings_df))
        and len(corrections) > 100
    )


def test_avoids_all_pairs_comparison_for_names_sharing_only_id_and_brand(
    spark, no_products
):
    rng = random.Random(2)
    unrelated_products = [
        ("P", "Acme " + "".join(rng.choices(ascii_lowercase, k=7 + n % 8)), 1)
        for n in range(3000)
    ]
    catalogue = [
        *unrelated_products,
        ("P", "Acme Stapler Boxed", 90),
        ("P", "Acme Stapler", 40),
        ("P", "Acme Stpaler", 1),
    ]
    with measured(spark) as metrics:
        assert get_merged_names(spark, no_products, catalogue) == {
            "Acme Stpaler": "Acme Stapler"
        }
    assert metrics.shuffled_rows < 500_000


@pytest.mark.parametrize("articles", [300, 3000])
def test_precision_and_recall_hold_as_the_catalogue_grows(spark, no_products, articles):
    """Each product has one typo, plus a distinct product at edit distance 1 that often shares its ID."""
    similar_word_pairs = [
        ("Table", "Cable"),
        ("Binder", "Finder"),
        ("Clock", "Block"),
        ("Stapler", "Staples"),
        ("Pen", "Pin"),
    ]
    rng = random.Random(articles)
    catalogue = []
    injected_typos = {}
    for model in range(articles):
        brand = rng.choice(["Norvik", "Maple", "Quill"])
        product_type, similar_type = rng.sample(rng.choice(similar_word_pairs), 2)
        name = f"{brand} {product_type} {model}"
        row_count = rng.randint(5, 80)
        index = rng.randrange(1, 3)
        typo = (
            brand[:index]
            + rng.choice(["", "q", brand[index] * 2])
            + brand[index + 1 :]
            + f" {product_type} {model}"
        )
        injected_typos[typo] = name
        catalogue += [
            (f"P{model}", name, row_count),
            (rng.choice("PPPX") + str(model), typo, 1),
            (f"N{model}", name, 1),
        ]
        catalogue.append(
            (
                rng.choice("PN") + str(model),
                f"{brand} {similar_type} {model}",
                rng.randint(2, 80),
            )
        )
    merged_names = get_merged_names(spark, no_products, catalogue)
    true_positives = len(merged_names.items() & injected_typos.items())
    precision = true_positives / len(merged_names)
    recall = true_positives / len(injected_typos)
    print(f"{articles} articles: precision {precision:.3f}, recall {recall:.3f}")
    assert precision >= 0.99 and recall >= 0.99


def test_empty_input_returns_no_matches(spark, no_products):
    assert match_spellings(make_df(spark, [], PRODUCT_SCHEMA), no_products).isEmpty()
