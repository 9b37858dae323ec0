"""Entity resolution for product ids and names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.analysis.slips import find_spelling_corrections
from orderloom.functions.spelling import tokenize_name, spelling_key
from orderloom.operators.components import connected_components
from orderloom.operators.constraints import filter_complete_rows
from orderloom.operators.joins import look_up, union_by_name, with_group_aggregates
from orderloom.schema import PRODUCT_KEY
from orderloom.sources.scratch import materialize

# Formatting score from 0 to 2: one point for having no irregular whitespace and one for mixed case.
_FORMATTING_SCORE_SQL = (
    r"int(product_name NOT RLIKE r'\A | \z|  |[\p{Cc}\p{Z}&&[^ ]]')"
    r" + int(product_name RLIKE r'\p{Lu}' AND product_name RLIKE r'\p{Ll}')"
)


def build_identity_groups(staging_df: DataFrame) -> DataFrame:
    """Group (product_id, product_name) pairs into connected components linked by shared ids or names.

    group_id is the group's minimum product id; group_ids and group_names count its distinct ids and names. Ids that
    share a name are linked to their minimum id rather than pairwise, so a name with n ids produces only n edges.
    """
    pairs_df = (
        filter_complete_rows(staging_df, PRODUCT_KEY).select(*PRODUCT_KEY).distinct()
    )
    pairs_df = materialize(
        with_group_aggregates(
            pairs_df,
            ["product_name"],
            {"least_id": F.min("product_id")},
            ["product_id"],
        ),
        "pairs",
    )
    components_df = connected_components(
        pairs_df.select("product_id", "least_id")
    ).toDF("product_id", "component")
    labelled_df = look_up(
        pairs_df, components_df, ["product_id"], ["product_name"], "left"
    ).withColumn("component", F.coalesce("component", "product_id"))
    aggregates = {
        "group_id": F.min("product_id"),
        "group_ids": F.count_distinct("product_id"),
        "group_names": F.expr("count_if(product_id = least_id)"),
    }
    return with_group_aggregates(
        labelled_df, ["component"], aggregates, PRODUCT_KEY
    ).select(*PRODUCT_KEY, *aggregates)


def match_spellings(staging_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Resolve every staged or stored (product_id, product_name) to an article (a canonical product).

    Names belong to the same article if they differ only in formatting (case, spacing, punctuation, accents, Unicode
    form), or if `find_spelling_corrections` maps one to the other. A different number or an extra word always means
    a different article: 'Mk 2', a colour or a pack size is not a spelling difference.

    article_name is the canonical spelling that identifies the article. match_rule records how this name matched it:
    'canonical', 'formatting', 'reordered' or 'typo'. main_article is the article that the product id is mostly used
    for, and relation is 'same', 'variant' (one name's words are a prefix of the other's) or 'unrelated' (the id is
    reused for different products). Stored products with the same article_name can be consolidated.
    """
    catalogue_df = _distinct_products(staging_df, products_df)
    corrections_df = materialize(find_spelling_corrections(catalogue_df), "typos")
    articles_df = (
        connected_components(corrections_df)
        .toDF("spelling", "article")
        .join(
            corrections_df.selectExpr("spelling", "true AS mistyped"),
            "spelling",
            "left",
        )
    )
    labelled_df = look_up(
        catalogue_df, articles_df, ["spelling"], PRODUCT_KEY, "left"
    ).withColumn("article", F.coalesce("article", "spelling"))
    canonical_sql = f"max(struct(mistyped IS NULL, {_FORMATTING_SCORE_SQL}, support, product_name AS name, spelling, words))"
    resolved_df = materialize(
        with_group_aggregates(
            labelled_df, ["article"], {"best": F.expr(canonical_sql)}, PRODUCT_KEY
        ),
        "articles",
    )
    main_article_sql = (
        "max_by(best, struct(support, -length(product_name), product_name))"
    )
    prefix_len_sql = "least(size(best.words), size(main.words))"
    return with_group_aggregates(
        resolved_df,
        ["product_id"],
        {"main": F.expr(main_article_sql)},
        ["product_name"],
    ).selectExpr(
        *PRODUCT_KEY,
        "der_product_id",
        "staged_rows",
        "best.name AS article_name",
        """CASE WHEN product_name = best.name THEN 'canonical' WHEN spelling = best.spelling THEN 'formatting'
                WHEN sort_array(words) = sort_array(best.words) THEN 'reordered' ELSE 'typo' END AS match_rule""",
        "main.name AS main_article",
        f"""CASE WHEN best.name = main.name THEN 'same'
                 WHEN {prefix_len_sql} > 0 AND slice(best.words, 1, {prefix_len_sql}) = slice(main.words, 1, {prefix_len_sql})
                 THEN 'variant' ELSE 'unrelated' END AS relation""",
    )


def _distinct_products(staging_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Return each distinct id and name with its row count (`support`), normalised tokens and spelling key."""
    combined_df = union_by_name(
        [
            staging_df.select(*PRODUCT_KEY),
            products_df.select(*PRODUCT_KEY, "der_product_id"),
        ]
    )
    catalogue_df = (
        filter_complete_rows(combined_df, PRODUCT_KEY)
        .groupBy(*PRODUCT_KEY)
        .agg(
            F.expr("max(der_product_id) AS der_product_id"),
            F.expr("count_if(der_product_id IS NULL) AS staged_rows"),
            F.expr("count(*) AS support"),
        )
        .withColumn("words", tokenize_name(F.col("product_name")))
        .withColumn(
            "spelling",
            F.coalesce(
                F.nullif(spelling_key(F.col("words")), F.lit("")), "product_name"
            ),
        )
    )
    return materialize(catalogue_df, "spellings")
