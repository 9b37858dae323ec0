"""Inner-product nearest neighbour search using randomly rotated one-bit codes (Gao and Long, SIGMOD 2024).

Each vector is mean-centered, rotated and quantized to its sign bits. With a few scalars, this code gives an unbiased
estimate of any inner product and an error bound. Only vectors whose upper bound reaches the k-th best score are
reranked exactly. The search is partitioned into tiles, each pairing a query block with an index shard, so neither
side is broadcast and no task holds more than one tile in memory.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.ragged import to_binary_array, to_byte_buffers
from orderloom.llm.tasks import map_batches
from orderloom.operators.numbering import top_k_per_group
from orderloom.sources.scratch import materialize

VALUES_PER_SHARD = 1 << 22
VALUES_PER_QUERY_BLOCK = 1 << 21
CODES_AT_ONCE = 1024
QUERIES_AT_ONCE = 1024
VALUES_AT_ONCE = 1 << 15
ROUNDING_TOLERANCE = 1e-9

CODES_SCHEMA = "code binary, scale double, error double, shift double"
HITS_SCHEMA = "query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class Quantizer:
    """A binary quantizer: the indexed vectors' mean and a row-orthonormal rotation into one dimension per bit."""

    center: np.ndarray
    rotation: np.ndarray

    def encode(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Append columns with each vector's packed sign bits and the scalars that `code_terms` needs."""
        vectors = _to_padded_matrix(batch["vector"], len(self.center))
        num_bits = self.rotation.shape[1]
        rotated = (vectors - self.center) @ self.rotation
        squared_norms = np.square(rotated).sum(axis=1)
        l1_norms = np.abs(rotated).sum(axis=1)
        scale = squared_norms / np.where(l1_norms > 0, l1_norms, 1)
        error = np.sqrt(
            np.maximum(num_bits * scale**2 - squared_norms, 0) / (num_bits - 1)
        )
        codes = to_binary_array(
            np.packbits(rotated > 0), np.arange(len(vectors) + 1) * (num_bits // 8)
        ).cast(pa.binary())
        columns = [*batch.columns, codes, scale, error, vectors @ self.center]
        return pa.record_batch(
            columns, [*batch.column_names, "code", "scale", "error", "shift"]
        )

    def query_terms(self, queries: np.ndarray, confidence: float) -> np.ndarray:
        """Return one row per query, whose dot product with a `code_terms` row is an upper bound on their score.

        The last term of the dot product is the probabilistic error margin, and the others sum to the estimate.
        """
        centered = queries - self.center
        margin_scale = confidence * np.linalg.norm(centered, axis=1)
        return np.column_stack(
            [centered, np.ones(len(queries)), centered @ self.center, margin_scale]
        )

    def code_terms(self, codes: pa.Table) -> np.ndarray:
        """Return one row per code, computed only from its bits and scalars.

        The inverse rotation is applied once for all queries, so the cost per pair does not grow with code length.
        """
        bits = np.unpackbits(
            to_byte_buffers(codes["code"].combine_chunks())[0]
        ).reshape(len(codes), -1)
        scale, shift, error = (
            codes[name].to_numpy() for name in ("scale", "shift", "error")
        )
        return np.column_stack(
            [
                (2.0 * bits - 1) @ self.rotation.T * scale[:, None],
                shift,
                np.ones(len(codes)),
                error,
            ]
        )


class BitIndex(NamedTuple):
    """A materialized table (vec_id, vector, `CODES_SCHEMA` columns, unique slot), its row count and its quantizer."""

    codes: DataFrame
    size: int
    quantizer: Quantizer


class _VectorBatch(NamedTuple):
    """A batch of queries or shard rows, unpacked into NumPy arrays."""

    ids: np.ndarray
    originals: np.ndarray
    terms: np.ndarray


class _Hits(NamedTuple):
    query: np.ndarray
    vec_id: np.ndarray
    score: np.ndarray


def build_index(embeddings: DataFrame, code_bits: int = 256, seed: int = 0) -> BitIndex:
    """Quantize each valid (vec_id, embedding) row to `code_bits` bits, or one bit per dimension if that is more.

    Rows are dropped if the id is null or the vector is null, empty, zero or has a null or non-finite component.
    Shorter vectors are treated as zero-padded to the longest length. Other columns are ignored.
    """
    vectors = _filter_valid_embeddings(embeddings)
    totals = (
        vectors.select(F.posexplode("vector"))
        .groupBy("pos")
        .agg(F.sum("col"), F.count("*"))
        .collect()
    )
    size = max((count for _, _, count in totals), default=0)
    center = np.array([total / size for _, total, _ in sorted(totals)] or [0.0])
    num_bits = 8 * math.ceil(max(code_bits, len(center)) / 8)
    quantizer = Quantizer(
        center,
        np.linalg.qr(
            np.random.default_rng(seed).normal(size=(num_bits, len(center)))
        ).Q.T,
    )
    codes = map_batches(
        vectors,
        lambda batches: map(quantizer.encode, batches),
        f"{vectors.schema.toDDL()}, {CODES_SCHEMA}",
    )
    return BitIndex(
        materialize(codes.withColumn("slot", F.monotonically_increasing_id()), "codes"),
        size,
        quantizer,
    )


def search(
    index: BitIndex, queries: DataFrame, k: int, confidence: float = 2.5
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for up to `k` nearest neighbours per valid query, excluding its own id.

    The score is the exact inner product in double precision, with ties broken by the smaller vec_id. `confidence` is
    the width of the error bound in standard deviations. Duplicate index rows are separate candidates; queries are
    deduplicated by id, keeping the greatest vector. An empty index or query set gives an empty result.
    """
    spark = queries.sparkSession
    quantizer = index.quantizer
    unique_queries = materialize(
        _filter_valid_embeddings(queries)
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector")),
        "queries",
    )
    num_blocks = max(
        1,
        math.ceil(
            unique_queries.count()
            * (len(quantizer.center) + k)
            / VALUES_PER_QUERY_BLOCK
        ),
    )
    # Each extra query block replicates the whole index, so add shards instead to use idle cores.
    num_shards = math.ceil(index.size * len(quantizer.center) / VALUES_PER_SHARD)
    num_shards = max(
        num_shards, math.ceil(spark.sparkContext.defaultParallelism / num_blocks)
    )

    def assign_tiles(
        df: DataFrame,
        id_col: str,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ) -> DataFrame:
        bucketed = df.withColumn(bucket_col, F.pmod(F.hash(id_col), F.lit(num_buckets)))
        return bucketed.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        )

    query_tiles = assign_tiles(
        unique_queries, "vec_id", "block", num_blocks, "shard", num_shards
    ).groupBy("block", "shard")
    code_tiles = assign_tiles(
        index.codes, "slot", "shard", num_shards, "block", num_blocks
    ).groupBy("block", "shard")
    hits = query_tiles.cogroup(code_tiles).applyInArrow(
        lambda block, shard: _search_tile(block, shard, quantizer, k, confidence),
        HITS_SCHEMA,
    )
    ranked = top_k_per_group(hits, ["query_id"], [F.desc("score"), "vec_id"], k, "rank")
    return ranked.select("query_id", "rank", "vec_id", "score")


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    """Drop invalid rows. Single-precision vectors are stored and shuffled as is, and upcast only inside a task."""
    precision = (
        "float"
        if embeddings.select("embedding").dtypes[0][1] == "array<float>"
        else "double"
    )
    vectors = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id", f"cast(embedding AS array<{precision}>) AS vector"
    )
    is_finite = "forall(vector, x -> abs(x) < double('inf'))"
    return vectors.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
    )


def _search_tile(
    block: pa.Table, shard: pa.Table, quantizer: Quantizer, k: int, confidence: float
) -> pa.Table:
    dim = len(quantizer.center)
    pages = []
    results = []
    for start in range(0, len(shard), CODES_AT_ONCE):
        codes = shard.slice(start, CODES_AT_ONCE)
        pages.append(
            _VectorBatch(
                codes["vec_id"].to_numpy(),
                _to_padded_matrix(codes["vector"], dim),
                quantizer.code_terms(codes),
            )
        )
    for start in range(0, max(len(block), 1), QUERIES_AT_ONCE):
        queries = block.slice(start, QUERIES_AT_ONCE)
        vectors = _to_padded_matrix(queries["vector"], dim)
        top_k = _scan(
            _VectorBatch(
                queries["vec_id"].to_numpy(),
                vectors,
                quantizer.query_terms(vectors, confidence),
            ),
            pages,
            k,
        )
        results.append(
            pa.table(
                [queries["vec_id"].take(top_k.query), *top_k[1:]],
                ["query_id", "vec_id", "score"],
            )
        )
    return pa.concat_tables(results)


def _scan(queries: _VectorBatch, pages: list[_VectorBatch], k: int) -> _Hits:
    """Scan a shard for the top-k hits, raising each query's pruning threshold to its k-th best exact score so far.

    The initial threshold comes from the first page's codes with the highest upper bounds.
    """
    query_ids, query_vectors, query_terms = queries
    top_k = _Hits(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
    threshold = np.full(len(query_vectors), -np.inf)
    for page_idx, (ids, vectors, code_terms) in enumerate(pages):
        upper_bounds = query_terms @ code_terms.T
        if page_idx == 0 and len(ids) > 2 * k:
            query_idx = np.repeat(np.arange(len(query_vectors)), 2 * k)
            row_idx = np.argpartition(upper_bounds, -2 * k)[:, -2 * k :]
            scores = _inner_products(
                query_vectors, query_idx, vectors, row_idx.ravel()
            ).reshape(row_idx.shape)
            threshold = np.sort(
                np.where(query_ids[:, None] != ids[row_idx], scores, -np.inf)
            )[:, -k]
            upper_bounds[query_idx, row_idx.ravel()] = np.inf
        query_idx, row_idx = np.divmod(
            np.flatnonzero(
                upper_bounds
                >= (threshold - ROUNDING_TOLERANCE * np.abs(threshold))[:, None]
            ),
            len(ids),
        )
        scores = _inner_products(query_vectors, query_idx, vectors, row_idx)
        is_hit = (query_ids[query_idx] != ids[row_idx]) & (
            scores >= threshold[query_idx]
        )
        merged = _Hits(
            *map(
                np.concatenate,
                zip(top_k, (query_idx[is_hit], ids[row_idx[is_hit]], scores[is_hit])),
            )
        )
        order = np.lexsort((merged.vec_id, -merged.score, merged.query))
        rank = np.arange(len(order)) - np.searchsorted(
            merged.query[order], merged.query[order]
        )
        top_k = _Hits(*(column[order[rank < k]] for column in merged))
        kth_idx = order[rank == k - 1]
        threshold[merged.query[kth_idx]] = merged.score[kth_idx]
    return top_k


def _inner_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute inner products of row pairs. Unlike matmul, the summation order is fixed, so equal vectors tie exactly."""
    scores = np.empty(len(left_rows))
    batch_size = max(1, VALUES_AT_ONCE // left.shape[1])
    for start in range(0, len(scores), batch_size):
        batch = slice(start, start + batch_size)
        scores[batch] = (
            left.take(left_rows[batch], axis=0) * right.take(right_rows[batch], axis=0)
        ).sum(axis=1)
    return scores


def _to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Stack vectors as rows, zero-padded or truncated to `dim`. Extra components would only be multiplied by zero."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=dim)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :dim]
