"""Packing documents into training sequences with best-fit decreasing and lower-bound optimality checks.

Pieces are hashed into partitions of bounded size, each packed independently. A partition whose sequence count meets
its lower bound is certified optimal and is final. Otherwise it keeps its full sequences, and the rest are reshuffled
intact to new partitions, which rerun best-fit decreasing and accept the result only if it is better. Packing uses
lengths only; tokens and other columns are joined to the placements once, at the end.
"""

from __future__ import annotations

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.bins import best_fit_decreasing, lower_bound
from orderloom.llm.bpe import load_codec
from orderloom.llm.documents import select_texts
from orderloom.llm.ragged import to_binary_array, lengths_to_offsets, parent_indices
from orderloom.llm.tasks import Batches, map_batches, map_groups
from orderloom.operators.joins import union_by_name
from orderloom.sources.scratch import materialize

PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
PLACEMENTS_SCHEMA = (
    "item bigint, length bigint, sequence_id bigint, offset bigint, full boolean,"
    " partition bigint, sequences bigint, lower_bound bigint"
)


class Packing(NamedTuple):
    """The packed pieces, and (exchange, partition, sequences, lower_bound, certified) for each packing attempt."""

    pieces: DataFrame
    certificates: DataFrame


def split_into_pieces(
    docs: DataFrame, vocabulary: str, capacity: int, eos_token_id: int
) -> DataFrame:
    """Tokenize each text, append `eos_token_id` and split it into (doc_id, piece, start, length, ids) rows.

    Only documents longer than `capacity` are split; the first piece holds the remainder and the others are full.
    `ids` are little-endian uint32 values, the format trainers read. A null or empty text gives only `eos_token_id`.
    Rows with a null or duplicate doc_id are processed normally, and other columns are ignored.
    """
    codec_bc = docs.sparkSession.sparkContext.broadcast(load_codec(vocabulary))

    def tokenize_and_split(batches: Batches) -> Batches:
        for batch in batches:
            tokens = codec_bc.value.encode(batch["text"])
            token_offsets = tokens.offsets.to_numpy()
            ids = np.insert(
                tokens.values.to_numpy(), token_offsets[1:], eos_token_id
            ).astype("<u4")
            doc_lengths = np.diff(token_offsets).astype(np.int64) + 1
            piece_offsets = lengths_to_offsets(-(-doc_lengths // capacity))
            doc_idx = parent_indices(piece_offsets)
            piece_idx = np.arange(len(doc_idx)) - piece_offsets[doc_idx]
            end = (doc_lengths[doc_idx] - 1) % capacity + 1 + piece_idx * capacity
            length = np.minimum(end, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": end - length,
                    "length": length,
                    "ids": to_binary_array(
                        ids.view(np.uint8), lengths_to_offsets(length * ids.itemsize)
                    ).cast(pa.binary()),
                }
            )

    return map_batches(
        select_texts(docs).withColumn("text", F.make_valid_utf8("text")),
        tokenize_and_split,
        PIECES_SCHEMA,
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, partition_size: int = 100_000, exchanges: int = 3
) -> Packing:
    """Bin-pack rows by `length`, adding sequence_id and offset so that each sequence is contiguous from offset 0.

    Every row, including duplicates, is assigned once. A null length counts as 0, and one outside 0 to `capacity`
    raises ValueError. Equal lengths are packed in input order. Other columns are preserved, but existing sequence_id
    and offset columns are overwritten. Empty input gives an empty result. `exchanges` limits the repacking rounds.
    """
    length = F.coalesce(F.col("length").cast("bigint"), F.lit(0)).alias("length")
    indexed = pieces.select(
        F.monotonically_increasing_id().alias("item"),
        length,
        F.struct("*").alias("row"),
    )
    indexed = materialize(indexed, "pieces")
    num_pending, num_invalid = indexed.agg(
        F.count("*"), F.count_if(~F.col("length").between(0, capacity))
    ).first()
    if num_invalid:
        raise ValueError(f"{num_invalid} pieces have a length outside 0 to {capacity}")

    is_final = F.expr("full OR sequences = lower_bound")
    pending = indexed.selectExpr("item", "length", "item AS sequence_id")
    completed = []
    attempts = []
    for round_idx in range(exchanges + 1):
        num_partitions = max(1, math.ceil(num_pending / partition_size))
        partitioned = pending.withColumn(
            "partition",
            F.pmod(F.xxhash64("sequence_id", F.lit(round_idx)), F.lit(num_partitions)),
        )
        packed = materialize(
            map_groups(
                partitioned,
                ["partition"],
                partial(_repack, capacity=capacity),
                PLACEMENTS_SCHEMA,
            ),
            "places",
        )
        attempts.append(packed.withColumn("exchange", F.lit(round_idx)))
        completed.append(packed.filter(is_final))
        pending = packed.filter(~is_final).select(
            "item", "length", "sequence_id", "offset"
        )
        if num_partitions == 1 or not (num_pending := pending.count()):
            break

    placements = union_by_name([*completed, pending]).select(
        "item", "sequence_id", "offset"
    )
    passthrough_cols = [
        F.col("row")[name].alias(name)
        for name in pieces.drop("sequence_id", "offset").columns
    ]
    certificates = (
        union_by_name(attempts)
        .select("exchange", "partition", "sequences", "lower_bound")
        .distinct()
    )
    return Packing(
        indexed.join(placements, "item").select(
            *passthrough_cols, "sequence_id", "offset"
        ),
        certificates.withColumn("certified", F.expr("sequences = lower_bound")),
    )


def _repack(partition: pa.Table, capacity: int) -> pa.Table:
    """Repack a partition if that uses fewer sequences. Each sequence takes the ID of its first item."""
    partition = partition.sort_by([("length", "descending"), ("item", "ascending")])
    items = partition["item"].to_numpy()
    lengths = partition["length"].to_numpy()
    current_bins = np.unique(partition["sequence_id"].to_numpy(), return_inverse=True)[
        1
    ]
    bins = min(current_bins, best_fit_decreasing(lengths, capacity), key=np.max)
    order = np.argsort(bins, kind="stable")
    items = items[order]
    lengths = lengths[order]
    bins = bins[order]
    bin_offsets = lengths_to_offsets(np.bincount(bins))
    token_offsets = lengths_to_offsets(lengths)
    return pa.table(
        {
            "item": items,
            "length": lengths,
            "sequence_id": items[bin_offsets[bins]],
            "offset": token_offsets[:-1] - token_offsets[bin_offsets[bins]],
            "full": (np.diff(token_offsets[bin_offsets]) == capacity)[bins],
            "partition": partition["partition"],
            "sequences": np.full(len(items), len(bin_offsets) - 1),
            "lower_bound": np.full(len(items), lower_bound(lengths, capacity)),
        }
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into unpadded training rows of (sequence_id, doc_ids, offsets, ids)."""
    sorted_pieces = F.expr(
        "array_sort(collect_list(struct(offset, doc_id, ids))) AS pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
            "aggregate(pieces.ids, X'', (joined, part) -> concat(joined, part)) AS ids",
        )
    )
