"""Near-duplicate detection using SimHash fingerprints and a Gray-order index, with no missed matches.

Only distinct fingerprints are indexed, so any number of copies costs one entry. Fingerprints are partitioned into
bounded-size shards such that every close pair shares at least one shard. Each shard self-joins its index and emits
one edge per fingerprint rather than every pair; connected components then merges the results across shards.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from orderloom.llm.documents import filter_kept_documents, select_texts
from orderloom.llm.gray_index import GrayIndex
from orderloom.llm.tasks import make_arrow_udf, map_groups
from orderloom.operators.components import connected_components
from orderloom.operators.joins import (
    SALT,
    broadcast_if_small,
    explode_salts,
    salt_bitmask,
    union_by_name,
    with_group_aggregates,
    with_salt,
)
from orderloom.sources.scratch import materialize

SEED = 42


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return (doc_id, fingerprint) for every row, with the 64-bit SimHash stored as a signed long.

    ASCII letters are lowercased and the text is split on ASCII whitespace. A bit is set if it is set in the XXH64 of
    more than half the shingles, duplicates included. A text with fewer than `shingle_words` words forms a single
    shingle; a text with no words has fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(text, shingle_words) for text in texts.to_pylist()],
            pa.int64(),
        )

    fingerprint_udf = make_arrow_udf(docs.sparkSession, fingerprint_batch, "bigint")
    return select_texts(docs).select(
        "doc_id", fingerprint_udf(F.col("text").cast("binary")).alias("fingerprint")
    )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "little", signed=True
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) per row, where component_id is the component's smallest doc_id.

    Fingerprints are connected if their Hamming distance is at most `max_distance`. Null, empty and blank texts have
    fingerprint 0, which is matched like any other. Texts are never truncated. Duplicate rows are preserved, and
    component_id is null only if all doc_ids in the component are. Other columns are ignored, and empty input produces
    empty output.
    """
    return group_fingerprints(
        materialize(fingerprints(docs, shingle_words), "fingerprints"), max_distance
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the smallest doc_id in each component, with all its columns. Duplicate rows are kept once."""
    groups = find_near_duplicates(docs, shingle_words, max_distance)
    return filter_kept_documents(
        docs, groups.withColumn("kept", F.expr("doc_id <=> component_id"))
    )


def group_fingerprints(
    doc_fingerprints: DataFrame, max_distance: int, shard_size: int = 100_000
) -> DataFrame:
    """Add component_id to a materialized (doc_id, fingerprint) table. `shard_size` affects only the query plan."""
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be between 0 and 63")
    salted = with_salt(doc_fingerprints, ["doc_id"])
    distinct = salted.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id"), salt_bitmask()
    )
    distinct = materialize(distinct, "distinct-fingerprints")
    shards = _assign_shards(distinct.select("fingerprint"), max_distance, shard_size)
    edges = map_groups(
        shards,
        ["mask", "shard"],
        partial(_shard_links, max_distance=max_distance),
        "a long, b long",
    )

    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    components = materialize(
        components.join(distinct.select("fingerprint", "first_id"), "fingerprint"),
        "components",
    )
    min_ids = with_group_aggregates(
        components, ["component"], {"least_id": F.min("first_id")}, ["fingerprint"]
    )
    component_lookup = explode_salts(
        distinct.join(min_ids.select("fingerprint", "least_id"), "fingerprint", "left")
    )
    return salted.join(component_lookup, ["fingerprint", SALT]).select(
        "doc_id",
        "fingerprint",
        F.coalesce("least_id", "first_id").alias("component_id"),
    )


def _assign_shards(
    distinct: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Return (fingerprint, mask, shard) so that any two close fingerprints share a shard and match on its masked bits.

    If the unmasked bits are split into `max_distance + 1` blocks, two close fingerprints must match on a whole block
    (pigeonhole principle), so each is replicated once per block. Hot keys are split again on their remaining bits in
    the same way. This terminates because the number of unmasked bits limits the distinct fingerprints per key.
    """
    pending, n_rows, masks, assigned = (
        distinct.withColumn("mask", F.lit(0).cast("bigint")),
        distinct.count(),
        {0},
        [],
    )
    while n_rows or not assigned:
        extended = {mask: _extend_masks(mask, max_distance + 1) for mask in masks}
        lookup = F.map_from_arrays(
            F.lit(list(extended)), F.lit(list(extended.values()))
        ).cast("map<bigint, array<bigint>>")
        exploded = pending.select(
            "fingerprint", F.explode(lookup[F.col("mask")]).alias("mask")
        )
        exploded = (exploded.distinct() if assigned else exploded).withColumn(
            "pattern", F.expr("fingerprint & mask")
        )
        key_counts = exploded.groupBy("mask", "pattern").count()
        hot_keys = materialize(
            key_counts.filter(F.col("count") > max(shard_size, 2**max_distance)),
            "crowded-patterns",
        )
        shard = F.pmod(
            F.xxhash64("pattern"), F.lit(math.ceil(n_rows / shard_size) + 1)
        ).alias("shard")
        n_hot_keys, n_rows = hot_keys.agg(F.count("*"), F.sum("count")).first()
        hot_keys = broadcast_if_small(hot_keys, n_hot_keys)
        assigned.append(
            exploded.join(hot_keys, ["mask", "pattern"], "left_anti").select(
                "fingerprint", "mask", shard
            )
        )
        if n_rows:
            pending = materialize(
                exploded.join(hot_keys, ["mask", "pattern"], "left_semi"), "crowded"
            )
            masks = {mask for child_masks in extended.values() for mask in child_masks}
    return union_by_name(assigned)


def _extend_masks(mask: int, n_blocks: int) -> list[int]:
    """Split the unset bits of `mask` evenly into `n_blocks` blocks and return `mask` ORed with each as signed longs."""
    unset_bits = [bit for bit in range(64) if not mask >> bit & 1]
    extended = (
        mask | sum(1 << bit for bit in unset_bits[block::n_blocks])
        for block in range(n_blocks)
    )
    return [(value + 2**63) % 2**64 - 2**63 for value in extended]


def _shard_links(shard: pa.Table, max_distance: int) -> pa.Table:
    index = GrayIndex(
        np.unique(shard["fingerprint"].to_numpy()).view(np.uint64),
        shard["mask"][0].as_py() % 2**64,
    )
    roots = index.group_roots(max_distance)
    is_non_root = roots != index.codes
    return pa.table(
        {
            "a": index.codes[is_non_root].view(np.int64),
            "b": roots[is_non_root].view(np.int64),
        }
    )
