"""Block nested loop top-k search, shared by both vector search implementations.

Queries and corpus rows both grow with the data, so neither side is broadcast. Each is
hash-partitioned into blocks of bounded size. Every pair of query block and row block is searched by
one task, which emits only its top k results per query.

Row blocks are searched in waves. The first wave is just large enough to use all cores, and each
later wave covers several times the rows searched so far. Each query's kth score from earlier waves
is passed to every task as a threshold, so rows that cannot reach the top k are pruned from the start.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from ebbwatch.llm.arrays import positions_in_runs, is_run_start
from ebbwatch.llm.columns import shuffle_partitions
from ebbwatch.sources.scratch import materialize

_WAVE_GROWTH = 8


@dataclass(frozen=True)
class BlockSizes:
    """Average size in bytes of a task's row block and query block, assuming 64-bit elements."""

    row_bytes: int = 32 << 20
    query_bytes: int = 16 << 20


class TopK:
    """Tracks the top k rows for each query, ordered by score descending, then ID ascending.

    `floors` holds each query's kth score from other blocks. Lower-scoring candidates are discarded.
    """

    def __init__(
        self,
        query_ids: np.ndarray,
        k: int,
        sentinel: np.number,
        floors: np.ndarray | None = None,
    ) -> None:
        self.query_ids = query_ids
        self.k = k
        self.lowest = sentinel
        self._floors = np.full(len(query_ids), sentinel) if floors is None else floors
        self._scores = np.full((len(query_ids), k), sentinel)
        self._ids = np.zeros((len(query_ids), k), np.int64)

    def kth(self, query_idx: np.ndarray) -> np.ndarray:
        """Return the score needed to enter each query's top k, or `self.lowest` until k are found."""
        return np.maximum(self._scores[query_idx, -1], self._floors[query_idx])

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge scored pairs into the top k, ignoring self-matches. Offer each pair only once."""
        kth_scores = self._scores[query_idx, -1]
        qualifies = (scores > kth_scores) | (
            (scores == kth_scores) & (ids < self._ids[query_idx, -1])
        )
        qualifies &= (scores >= self._floors[query_idx]) & (
            ids != self.query_ids[query_idx]
        )
        updated_idx = np.sort(query_idx[qualifies])
        updated_idx = updated_idx[is_run_start(updated_idx)]
        query_idx = np.append(np.repeat(updated_idx, self.k), query_idx[qualifies])
        scores = np.append(self._scores[updated_idx], scores[qualifies])
        ids = np.append(self._ids[updated_idx], ids[qualifies])
        order = np.lexsort((ids, -scores, query_idx))
        top_idx = order[positions_in_runs(query_idx[order]) < self.k].reshape(
            -1, self.k
        )
        self._scores[updated_idx], self._ids[updated_idx] = (
            scores[top_idx],
            ids[top_idx],
        )

    def table(self) -> pa.Table:
        is_filled = self._scores > self.lowest
        query_ids = np.repeat(self.query_ids, is_filled.sum(axis=1))
        columns = [query_ids, self._ids[is_filled], self._scores[is_filled]]
        return pa.table(columns, ["query_id", "vec_id", "score"])


def get_valid_vectors(df: DataFrame, is_valid: Callable[[Column], Column]) -> DataFrame:
    """Return one `vector` of finite doubles per `vec_id`, keeping its minimum valid `embedding`."""
    vector = col("vector")
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    return (
        df.select(col("vec_id").cast("long"), col("embedding").cast("array<double>"))
        .toDF("vec_id", "vector")
        .filter(col("vec_id").isNotNull() & is_finite & is_valid(vector))
        .groupBy("vec_id")
        .agg(F.min(vector).alias("vector"))
    )


def count_and_width(vectors: DataFrame) -> tuple[int, int]:
    count, dim = vectors.agg(F.count("*"), F.max(size("vector"))).first()
    return count, dim or 1


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded to `dim` columns."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), dim), values.dtype)
    matrix[np.arange(dim) < vectors.value_lengths().to_numpy()[:, None]] = values
    return matrix


def search_in_blocks(
    corpus_df: DataFrame,
    queries_df: DataFrame,
    k: int,
    search_fn: Callable[[pa.Table, np.ndarray, TopK], None],
    sentinel: np.number,
    block_sizes: BlockSizes,
) -> DataFrame:
    """Return each query's top k rows. Scores have the same type as `sentinel` and must exceed it.

    `search_fn` receives a row block, a query matrix and a `TopK` to offer its candidates to.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    (n_rows, row_dim), (n_queries, query_dim) = map(
        count_and_width, (corpus_df, queries_df)
    )
    dim = max(row_dim, query_dim)
    n_query_blocks = max(1, math.ceil(8 * dim * n_queries / block_sizes.query_bytes))
    min_row_blocks = math.ceil(
        corpus_df.sparkSession.sparkContext.defaultParallelism / n_query_blocks
    )
    n_row_blocks = max(
        min_row_blocks, math.ceil(8 * dim * n_rows / block_sizes.row_bytes)
    )
    first_wave, *later_waves = _waves(min_row_blocks, n_row_blocks)

    candidates_df = _cap_duplicate_vectors(corpus_df, k).withColumn(
        "row_block", _block_id(n_row_blocks)
    )
    if later_waves:
        candidates_df = materialize(candidates_df)
    queries_df = queries_df.withColumn("query_block", _block_id(n_query_blocks))
    score_type = "long" if isinstance(sentinel, np.integer) else "double"

    def search_block_pair(row_block: pa.Table, query_block: pa.Table) -> pa.Table:
        floors = query_block["floor"].fill_null(sentinel).to_numpy()
        top_k = TopK(query_block["vec_id"].to_numpy(), k, sentinel, floors)
        search_fn(row_block, as_matrix(query_block["vector"], dim), top_k)
        return top_k.table()

    def search_wave(wave: range, wave_queries_df: DataFrame) -> DataFrame:
        wave_rows_df = candidates_df.filter(col("row_block").between(wave[0], wave[-1]))
        pairs = _replicate_across_blocks(
            wave_rows_df, "query_block", range(n_query_blocks)
        ).cogroup(_replicate_across_blocks(wave_queries_df, "row_block", wave))
        return pairs.applyInArrow(
            search_block_pair, f"query_id long, vec_id long, score {score_type}"
        )

    initial_queries_df = queries_df.withColumn("floor", lit(None).cast(score_type))
    ranked_df = _top_k_per_query(search_wave(first_wave, initial_queries_df), k)
    for wave in later_waves:
        previous_df = materialize(ranked_df)
        floors_df = previous_df.filter(col("rank") == k).selectExpr(
            "query_id AS vec_id", "score AS floor"
        )
        matches_df = search_wave(wave, queries_df.join(floors_df, "vec_id", "left"))
        ranked_df = _top_k_per_query(
            matches_df.unionByName(previous_df.drop("rank")), k
        )
    return ranked_df


def _waves(first_wave_size: int, n_blocks: int) -> Iterator[range]:
    start, end = 0, first_wave_size
    while start < n_blocks:
        yield range(start, min(end, n_blocks))
        start, end = end, end * _WAVE_GROWTH


def _block_id(n_blocks: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(n_blocks)).cast("int")


def _cap_duplicate_vectors(df: DataFrame, k: int) -> DataFrame:
    """Keep the k + 1 smallest IDs for each distinct vector.

    Identical vectors tie, so only k can be returned; the extra ID allows for an excluded
    self-match. Spark applies this limit in each task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    return df.withColumn("copy", row_number).filter(col("copy") <= k + 1).drop("copy")


def _replicate_across_blocks(
    df: DataFrame, block_col: str, block_ids: range
) -> GroupedData:
    """Replicate `df` for each of the other side's `block_ids` and group by block pair."""
    replicated_df = df.withColumn(
        block_col, explode(sequence(lit(block_ids[0]), lit(block_ids[-1])))
    )
    group_keys = ("row_block", "query_block")
    return replicated_df.repartition(shuffle_partitions(df), *group_keys).groupBy(
        *group_keys
    )


def _top_k_per_query(matches_df: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )
