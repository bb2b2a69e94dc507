"""Exact maximum inner product search with one KD-tree per shard (Friedman et al., 1977).

Each query expands the node whose bounding box has the highest upper bound, and stops when no box
can reach its kth best score. That threshold carries over between shards and between waves of tasks.
On unstructured high-dimensional data, few nodes are pruned and the search degrades to a blocked
scan.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, forall, size, transform

from ebbwatch.llm.vector_blocks import (
    BlockSizes,
    TopK,
    as_matrix,
    search_in_blocks,
    get_valid_vectors,
)
from ebbwatch.sources.scratch import materialize

MIN_SCORE = np.int64(-(2**63) + 1)
_QUERY_BATCH_SIZE = 2048


def largest_inner_products(
    table: DataFrame,
    queries: DataFrame,
    k: int,
    scale: float = 64,
    shard_rows: int = 4096,
    leaf_rows: int = 256,
    blocking: BlockSizes = BlockSizes(),
) -> DataFrame:
    """Return up to k top-scoring rows per query as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding` columns. Each component x is quantised to
    floor(`scale` * x), so scores are exact integers. Ties go to the smaller id, and a query never
    matches its own id.

    Rows are dropped if the id or vector is null, a component is null or not finite, or their scores
    could overflow 64 bits. Rows are deduplicated by id, keeping the smallest vector. Short or empty
    vectors are zero-padded. The result is empty if either input is empty. Other columns are
    ignored.
    """
    if leaf_rows < 2 or shard_rows < 1:
        raise ValueError("a leaf must hold two rows or more, and a shard at least one")

    def scores_fit_int64(vector: Column) -> Column:
        return forall(
            vector, lambda x: F.pow(F.abs(x * scale) + 1, 2) * size(vector) < 2.0**63
        )

    def quantise(df: DataFrame) -> DataFrame:
        int_vector = transform("vector", lambda x: floor(x * scale))
        return materialize(
            get_valid_vectors(df, scores_fit_int64).withColumn("vector", int_vector)
        )

    def search_block(block: pa.Table, query_vectors: np.ndarray, top_k: TopK) -> None:
        for start in range(0, len(block), shard_rows):
            shard = block[start : start + shard_rows]
            points = as_matrix(shard["vector"], query_vectors.shape[1])
            KdTree(shard["vec_id"].to_numpy(), points, leaf_rows).search(
                query_vectors, top_k
            )

    return search_in_blocks(
        quantise(table), quantise(queries), k, search_block, MIN_SCORE, blocking
    )


class KdTree:
    """A balanced KD-tree over integer points, where node i has children 2i + 1 and 2i + 2.

    Each node splits at the median of its widest axis and stores its points' minimum bounding box.
    """

    def __init__(self, ids: np.ndarray, points: np.ndarray, leaf_rows: int) -> None:
        self._first_leaf = 2 ** max(0, math.ceil(math.log2(len(ids) / leaf_rows))) - 1
        self._low, self._high = np.empty(
            (2, 2 * self._first_leaf + 1, points.shape[1]), np.int64
        )
        node_rows = [np.arange(len(ids))]
        for node, rows in enumerate(node_rows):
            self._low[node], self._high[node] = points[rows].min(axis=0), points[
                rows
            ].max(axis=0)
            if node < self._first_leaf:
                axis = np.argmax(self._high[node] - self._low[node])
                mid = len(rows) // 2
                node_rows += np.split(
                    rows[np.argpartition(points[rows, axis], mid)], [mid]
                )
        self._leaves = [
            (ids[rows], points[rows].T) for rows in node_rows[self._first_leaf :]
        ]

    def search(self, vectors: np.ndarray, top_k: TopK) -> int:
        """Update `top_k` with all qualifying points and return the number of leaves visited."""
        query_idx = np.arange(len(vectors))
        batches = (
            query_idx[i : i + _QUERY_BATCH_SIZE] for i in query_idx[::_QUERY_BATCH_SIZE]
        )
        return sum(self._best_first(vectors, queries, top_k) for queries in batches)

    def _best_first(self, vectors: np.ndarray, queries: np.ndarray, top_k: TopK) -> int:
        """Run a batched best-first search. Each row of `frontier` is one query's priority queue."""
        frontier = np.full((len(queries), len(self._low)), MIN_SCORE)
        frontier[:, 0] = self._bound(vectors[queries], 0)
        leaf_visits = 0
        while len(queries):
            upper_bounds = frontier.max(axis=1)
            # A node whose bound equals the kth score may still hold a tied point with a smaller id.
            is_active = (upper_bounds > MIN_SCORE) & (
                upper_bounds >= top_k.kth(queries)
            )
            queries = queries[is_active]
            frontier = frontier[is_active]
            nodes = frontier.argmax(axis=1)
            frontier[np.arange(len(queries)), nodes] = MIN_SCORE

            is_leaf = nodes >= self._first_leaf
            internal = np.flatnonzero(~is_leaf)
            for children in (2 * nodes[internal] + 1, 2 * nodes[internal] + 2):
                frontier[internal, children] = self._bound(
                    vectors[queries[internal]], children
                )
            for node in np.unique(nodes[is_leaf]):
                self._scan(
                    node - self._first_leaf, vectors, queries[nodes == node], top_k
                )
            leaf_visits += int(is_leaf.sum())
        return leaf_visits

    def _bound(self, vectors: np.ndarray, nodes: np.ndarray | int) -> np.ndarray:
        """Return the maximum inner product over each bounding box, attained at a corner."""
        return (
            vectors * np.where(vectors > 0, self._high[nodes], self._low[nodes])
        ).sum(axis=1)

    def _scan(
        self, leaf: int, vectors: np.ndarray, queries: np.ndarray, top_k: TopK
    ) -> None:
        ids, points = self._leaves[leaf]
        scores = _exact_matmul(vectors[queries], points)
        query_idx, point_idx = np.nonzero(scores >= top_k.kth(queries)[:, None])
        top_k.offer(queries[query_idx], ids[point_idx], scores[query_idx, point_idx])


def _exact_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Multiply integer matrices, using the much faster floating-point routine when it is exact."""
    if float(np.abs(left).max()) * float(np.abs(right).max()) * len(right) < 2**53:
        return (left.astype(np.float64) @ right.astype(np.float64)).astype(np.int64)
    return left @ right
