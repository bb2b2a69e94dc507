"""Approximate cosine search with randomly rotated one-bit codes (RaBitQ: Gao and Long, 2024).

Each vector is normalised, centred, randomly rotated and quantised to one sign bit per dimension.
Two scalars turn the dot product of those signs with a query into an unbiased estimate of the cosine
similarity and an error bound. A vector is scored exactly only if its upper bound reaches the
query's kth best score, so there is no candidate count to tune.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, arrow_udf, avg, col, lit, posexplode, sqrt

from ebbwatch.llm.batches import split_bytes, flatten_bytes
from ebbwatch.llm.columns import with_struct_fields
from ebbwatch.llm.vector_blocks import (
    BlockSizes,
    TopK,
    as_matrix,
    count_and_width,
    search_in_blocks,
    get_valid_vectors,
)
from ebbwatch.sources.scratch import materialize

_CODE_FIELDS = ("code", "gain", "deviation")
_ROWS_AT_ONCE, _QUERIES_AT_ONCE = 2048, 512
_MAX_BATCH_ELEMENTS = 1 << 18


def nearest_by_cosine(
    table: DataFrame,
    queries: DataFrame,
    k: int,
    confidence: float = 2.5,
    seed: int = 0,
    blocking: BlockSizes = BlockSizes(),
) -> DataFrame:
    """Return up to k nearest neighbours per query as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding` columns. Every row is indexed, and `score` is the
    exact cosine similarity in double precision. The error bound spans `confidence` standard
    deviations; at 2.5, fewer than 1% of true neighbours are missed. Ties go to the smaller id, and
    a query never matches its own id.

    Rows are dropped if the id or vector is null, the vector is empty or zero, or a component is
    null or not finite. Rows are deduplicated by id, keeping the smallest vector. Short vectors are
    zero-padded. The result is empty if either input is empty. Other columns are ignored.
    """

    def has_valid_norm(vector: Column) -> Column:
        return (_l2_norm(vector) > 0) & (_l2_norm(vector) < math.inf)

    vectors_df, queries_df = (
        materialize(get_valid_vectors(df, has_valid_norm)) for df in (table, queries)
    )
    coder = BitCoder.fit(
        vectors_df, count_and_width(vectors_df.unionByName(queries_df))[1], seed
    )

    @arrow_udf("code binary, gain float, deviation float")
    def encode_vectors(vectors: pa.Array) -> pa.Array:
        return coder.encode(as_matrix(vectors, len(coder.centre)))

    def search_block(block: pa.Table, query_vectors: np.ndarray, top_k: TopK) -> None:
        for tile in (
            block.combine_chunks().to_batches(_ROWS_AT_ONCE) if len(block) else ()
        ):
            _search_tile(coder, tile, query_vectors, confidence, top_k)

    index_df = with_struct_fields(vectors_df, encode_vectors("vector"), _CODE_FIELDS)
    return search_in_blocks(
        index_df, queries_df, k, search_block, np.float64(-np.inf), blocking
    )


@dataclass(frozen=True)
class BitCoder:
    """One-bit quantiser: the mean unit vector and a rotation into a multiple of 64 dimensions."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def fit(cls, vectors_df: DataFrame, dim: int, seed: int) -> "BitCoder":
        norms_df = vectors_df.select(_l2_norm(col("vector")).alias("length"), "vector")
        components_df = norms_df.select(
            "length", posexplode("vector").alias("axis", "x")
        )
        # Decimal sums are order-independent, which keeps reruns deterministic.
        mean = avg((col("x") / col("length")).cast("decimal(7,6)"))
        centre = np.zeros(dim)
        for axis, value in components_df.groupBy("axis").agg(mean).collect():
            centre[axis] = value
        gaussian = np.random.default_rng(seed).standard_normal(
            (64 * math.ceil(dim / 64), dim)
        )
        return cls(centre, np.linalg.qr(gaussian).Q.T)

    def encode(self, vectors: np.ndarray) -> pa.StructArray:
        """Return each vector's packed sign bits, scale factor (`gain`) and standard error."""
        rotated = (_l2_normalize(vectors) - self.centre) @ self.rotation
        num_bits = rotated.shape[1]
        squared_norms = (rotated**2).sum(axis=1)
        l1_norms = np.abs(rotated).sum(axis=1)
        gain = squared_norms / np.maximum(l1_norms, np.finfo(float).tiny)
        deviation = np.sqrt(
            np.maximum(gain**2 * num_bits - squared_norms, 0) / (num_bits - 1)
        )
        codes = split_bytes(
            np.packbits(rotated > 0), np.arange(len(vectors) + 1) * (num_bits // 8)
        )
        fields = [
            codes.cast(pa.binary()),
            gain.astype(np.float32),
            deviation.astype(np.float32),
        ]
        return pa.StructArray.from_arrays(fields, _CODE_FIELDS)

    def estimate(
        self, queries: np.ndarray, codes: pa.Array, gains: np.ndarray
    ) -> np.ndarray:
        """Estimate the cosine similarity between every query and every encoded vector."""
        signs = (
            np.unpackbits(flatten_bytes(codes)[0]).reshape(len(codes), -1)
            * np.float32(2)
            - 1
        )
        unit_queries = _l2_normalize(queries)
        dot_products = (unit_queries @ self.rotation).astype(np.float32) @ signs.T
        return (
            dot_products * gains
            + (unit_queries @ self.centre).astype(np.float32)[:, None]
        )


def _search_tile(
    coder: BitCoder,
    tile: pa.RecordBatch,
    queries: np.ndarray,
    confidence: float,
    top_k: TopK,
) -> None:
    ids = tile["vec_id"].to_numpy()
    vectors = as_matrix(tile["vector"], queries.shape[1])
    # The epsilon allows for rounding error in the single-precision estimates.
    margins = confidence * tile["deviation"].to_numpy() + np.float32(1e-5)

    def rerank(query_idx: np.ndarray, row_idx: np.ndarray) -> None:
        top_k.offer(
            query_idx,
            ids[row_idx],
            _cosine_similarities(queries, query_idx, vectors, row_idx),
        )

    for start in range(0, len(queries), _QUERIES_AT_ONCE):
        batch = np.arange(start, min(start + _QUERIES_AT_ONCE, len(queries)))
        upper_bounds = (
            coder.estimate(queries[batch], tile["code"], tile["gain"].to_numpy())
            + margins
        )

        # Seed queries that have no kth score from their top candidates, allowing for a self-match.
        unseeded = np.flatnonzero(top_k.kth(batch) == top_k.lowest)
        count = min(top_k.k + 1, len(ids))
        candidates = np.argpartition(upper_bounds[unseeded], -count, axis=1)[:, -count:]
        rerank(np.repeat(batch[unseeded], count), candidates.ravel())
        upper_bounds[unseeded[:, None], candidates] = -np.inf

        batch_idx, candidate_idx = np.nonzero(upper_bounds > top_k.kth(batch)[:, None])
        rerank(batch[batch_idx], candidate_idx)


def _cosine_similarities(
    left: np.ndarray, left_idx: np.ndarray, right: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Score each pair separately so equal vectors get identical scores regardless of position."""
    scores = np.empty(len(left_idx))
    step = max(1, _MAX_BATCH_ELEMENTS // left.shape[1])
    for start in range(0, len(scores), step):
        a = left[left_idx[start : start + step]]
        b = right[right_idx[start : start + step]]
        scores[start : start + step] = (a * b).sum(axis=1) / (_lengths(a) * _lengths(b))
    return scores


def _l2_norm(vector: Column) -> Column:
    return sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x * x))


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / _lengths(vectors)[:, None]
