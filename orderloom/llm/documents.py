"""Shared helpers for document tables: text selection, labelled sampling and filtering by keep/drop decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import broadcast_if_small, join_null_safe, union_by_name
from orderloom.sources.scratch import materialize


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only (doc_id, text) to avoid column name conflicts, replacing null text with an empty string."""
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.coalesce("text", F.lit("")).alias("text"),
    )


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Return a stratified sample of (doc_id, label, draw, text), with at most `max_rows // 2` documents per label.

    `labels` has doc_id and label columns. Labels other than 0 and 1, or with no matching document, are ignored. If
    an id has multiple labels or texts, the maximum is used. The documents with the lowest `draw`, a hash of the id,
    are selected, so the sample is independent of partitioning.
    """
    valid_labels = labels.filter(F.col("label").isin(0, 1)).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    candidates = valid_labels.groupBy("doc_id").agg(
        F.max("label").cast("int").alias("label")
    )
    candidates = materialize(
        candidates.withColumn("draw", F.xxhash64("doc_id") / 2.0**64 + 0.5), "labels"
    )
    label_counts = dict(candidates.groupBy("label").count().collect())
    quota = max_rows // 2
    # `draw` is uniform, so a conservative threshold filters out nearly all unneeded rows before the sort.
    sampled = union_by_name(
        candidates.filter(
            (F.col("label") == label)
            & (F.col("draw") * label_counts.get(label, 0) <= 2 * quota + 100)
        )
        .orderBy("draw", "doc_id")
        .limit(quota)
        for label in (0, 1)
    )
    examples = select_texts(docs).join(F.broadcast(sampled), "doc_id")
    return examples.groupBy("doc_id", "label", "draw").agg(F.max("text").alias("text"))


def filter_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the rows of `docs` marked as kept in `decisions`, which has one (doc_id, kept) row per input row.

    Rows that share a doc_id, including null, are retained if any of them is kept, then deduplicated by text.
    Only dropped or duplicate ids are joined, so the texts are not shuffled if those ids are few enough to broadcast.
    """
    decisions_by_id = decisions.groupBy("doc_id").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("rows")
    )
    flagged_ids = materialize(
        decisions_by_id.filter("NOT kept OR rows > 1"), "exceptions"
    )
    flagged_count, duplicate_id_count = flagged_ids.agg(
        F.count("*"), F.count_if("kept")
    ).first()
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    retained = join_null_safe(
        rows,
        broadcast_if_small(flagged_ids.select("doc_id"), flagged_count),
        ["doc_id"],
        "left_anti",
    )
    if duplicate_id_count:
        duplicate_ids = broadcast_if_small(
            flagged_ids.filter("kept").select("doc_id"), duplicate_id_count
        )
        duplicates = join_null_safe(rows, duplicate_ids, ["doc_id"], "left_semi")
        deduplicated = duplicates.withColumn(
            "text", F.coalesce("row.text", F.lit(""))
        ).dropDuplicates(["doc_id", "text"])
        retained = retained.unionByName(deduplicated.drop("text"))
    return retained.select("row.*")
