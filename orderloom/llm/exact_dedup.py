"""Exact deduplication with skew-resistant aggregation: per batch, per salted digest group, then across salts.

Digests only determine where a text is shuffled. All three stages compare full texts, so a hash collision cannot
merge different texts. A text with a unique digest needs no comparison and is excluded from the shuffle.
The remaining texts are shuffled once; only the representatives of salted groups are shuffled again.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm.documents import filter_kept_documents, select_texts
from orderloom.llm.ragged import to_list_array, lengths_to_offsets
from orderloom.llm.tasks import Batches, map_batches
from orderloom.sources.scratch import materialize

MAX_SALTED_DIGESTS = 50_000
FILTER_WORDS = 1 << 21

TextFunction = Callable[[Column], Column]


def find_exact_duplicates(
    docs: DataFrame,
    normalise: TextFunction | None = None,
    digest: TextFunction = F.xxhash64,
    filter_words: int = FILTER_WORDS,
) -> DataFrame:
    """Return (doc_id, keep_id, group_size, kept, text_sha256) per row, marking each text's largest doc_id as kept.

    Full texts are compared, after applying `normalise` if given; null text is treated as empty. Duplicate rows are
    all counted and returned. A null doc_id ranks lowest. Other columns are ignored, and empty input yields an empty
    result. `filter_words` caps the size of the broadcast Bloom filter and only affects shuffle volume.
    """
    texts = select_texts(docs)
    if normalise:
        texts = select_texts(texts.withColumn("text", normalise(F.col("text"))))
    partial_aggs = materialize(
        _aggregate_within_salts(_salted_groups(texts, digest, filter_words)), "copies"
    )
    keep_id = F.coalesce("overall_winner", "salt_winner")
    return (
        partial_aggs.drop("text")
        .join(
            _aggregate_across_salts(partial_aggs), ["digest", "salt", "variant"], "left"
        )
        .withColumn("doc_id", F.explode("members"))
        .select(
            "doc_id",
            keep_id.alias("keep_id"),
            F.coalesce("overall_size", "salt_size").alias("group_size"),
            F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
            "text_sha256",
        )
    )


def drop_exact_duplicates(
    docs: DataFrame,
    normalise: TextFunction | None = None,
    filter_words: int = FILTER_WORDS,
) -> DataFrame:
    """Return the rows kept by `find_exact_duplicates`, with all their columns. Duplicate rows are returned once."""
    return filter_kept_documents(
        docs, find_exact_duplicates(docs, normalise, filter_words=filter_words)
    )


def _salted_groups(
    texts: DataFrame, digest: TextFunction, filter_words: int
) -> DataFrame:
    """Return each batch's distinct texts with their member ids and (digest, salt) shuffle key.

    The salt is derived from the partition id, not the group's members. A task retried after executor loss may batch
    its rows differently, but must send each row to the same shuffle partition as before, or ids would be lost.
    """
    duplicate_digests = _count_duplicate_digests(texts, digest)
    batch_groups = map_batches(
        texts, _aggregate_within_batches, "text string, members array<bigint>"
    ).withColumns(
        {
            "digest": digest(F.col("text")),
            "winner": F.array_max("members"),
            "text_sha256": F.sha2("text", 256),
        }
    )
    return (
        _nullify_unique_texts(batch_groups, duplicate_digests, filter_words)
        .join(
            F.broadcast(_salt_counts(duplicate_digests, texts.count())),
            "digest",
            "left",
        )
        .withColumn(
            "salt",
            F.pmod(F.hash(F.spark_partition_id()), F.coalesce("salts", F.lit(1))),
        )
    )


def _count_duplicate_digests(texts: DataFrame, digest: TextFunction) -> DataFrame:
    """Return (digest, count) for each digest that occurs more than once."""
    counts = texts.groupBy(digest(F.col("text")).alias("digest")).count()
    return materialize(counts.filter("count > 1"), "repeated-digests")


def _nullify_unique_texts(
    df: DataFrame, duplicate_digests: DataFrame, filter_words: int
) -> DataFrame:
    """Set text to null where a Bloom filter of at most `filter_words` longs shows that the digest is unique.

    Each duplicate digest sets one bit. A false positive is shuffled unnecessarily but still identified as unique.
    The false positive rate is about 1/8 at 8 duplicate digests per word, and nearly 100% at 200.
    """
    word = F.pmod(F.shiftright(F.xxhash64("digest"), 6), F.lit(filter_words))
    bit = "int(xxhash64(digest) & 63)"
    bloom_filter = duplicate_digests.groupBy(word.alias("word")).agg(
        F.expr(f"bit_or(shiftleft(1L, {bit})) AS marks")
    )
    joined = df.withColumn("word", word).join(F.broadcast(bloom_filter), "word", "left")
    return joined.withColumn(
        "text", F.expr(f"if(getbit(marks, {bit}) = 1, text, NULL)")
    ).drop("word", "marks")


def _salt_counts(duplicate_digests: DataFrame, row_count: int) -> DataFrame:
    """Return (digest, salts) for digests in more than 1/`MAX_SALTED_DIGESTS` of rows, which bounds the result size.

    Using sqrt(group size) salts balances the work per salt against the final aggregation across salts.
    """
    frequent_digests = duplicate_digests.filter(
        F.col("count") > row_count / MAX_SALTED_DIGESTS
    )
    return frequent_digests.select("digest", F.ceil(F.sqrt("count")).alias("salts"))


def _aggregate_within_batches(batches: Batches) -> Batches:
    """Group each batch by text and collect the doc_ids of each group."""
    for batch in batches:
        encoded = batch["text"].dictionary_encode()
        group_ids = encoded.indices.to_numpy()
        members = to_list_array(
            batch["doc_id"].take(np.argsort(group_ids, kind="stable")),
            lengths_to_offsets(np.bincount(group_ids)),
        )
        yield pa.record_batch({"text": encoded.dictionary, "members": members})


def _aggregate_within_salts(salted: DataFrame) -> DataFrame:
    """Add the max doc_id and size of each row's (digest, salt, text) group. `variant` separates hash collisions.

    The text is retained on only one row of each group that still needs aggregating across salts.
    """
    salt_window = Window.partitionBy("digest", "salt").orderBy("text")
    text_window = salt_window.rangeBetween(Window.currentRow, Window.currentRow)
    is_representative = F.col("salts").isNotNull() & (
        F.row_number().over(salt_window) == F.rank().over(salt_window)
    )
    return salted.select(
        "digest",
        "salt",
        "members",
        "text_sha256",
        F.rank().over(salt_window).alias("variant"),
        F.max("winner").over(text_window).alias("salt_winner"),
        F.sum(F.size("members")).over(text_window).alias("salt_size"),
        F.when(is_representative, F.col("text")).alias("text"),
    )


def _aggregate_across_salts(partial_aggs: DataFrame) -> DataFrame:
    text_window = Window.partitionBy("digest", "text")
    return partial_aggs.filter("text IS NOT NULL").select(
        "digest",
        "salt",
        "variant",
        F.max("salt_winner").over(text_window).alias("overall_winner"),
        F.sum("salt_size").over(text_window).alias("overall_size"),
    )
