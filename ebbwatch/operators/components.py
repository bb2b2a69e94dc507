"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into the first member of its neighbourhood under a random
ordering. This shrinks the graph by a constant factor regardless of topology, so a path of n nodes
takes about log n iterations, and the total cost is a small multiple of the first iteration's.

Two modifications speed up star graphs, which converge slowly if the ordering changes every time:
the first iteration orders nodes by ID, and each later random ordering is used for two iterations.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from ebbwatch.functions.joins import fits_broadcast, skew_aware_join
from ebbwatch.sources.scratch import Scratch, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the edges (`a`, `b`) with a `component`, the ID of one member node.

    Adjacency lists are never collected: parents are chosen by partial aggregation, and the joins
    distribute a high-degree node's edges across many tasks.
    """
    with Scratch(edges.sparkSession) as scratch:
        edges = scratch.materialize(edges.select("a", "b"))
        parent_maps = []
        while not parent_maps or not edges.isEmpty():
            parent_maps.append(
                scratch.materialize(
                    _choose_parents(edges, order=(len(parent_maps) + 1) // 2)
                )
            )
            edges = scratch.materialize(_contract_edges(edges, parent_maps[-1]))

        # Resolve in reverse iteration order so each large parent mapping is joined only once.
        later_maps = []
        for parents in reversed(parent_maps[1:]):
            if fits_broadcast(parents):
                later_maps.insert(0, parents)
            else:
                later_maps = [scratch.materialize(_resolve_roots(parents, later_maps))]
        return materialize(
            _resolve_roots(parent_maps[0], later_maps).withColumnRenamed(
                "host", "component"
            )
        )


def _choose_parents(edges: DataFrame, order: int) -> DataFrame:
    def sort_key(node_col: str) -> Column:
        return xxhash64(lit(order), node_col) if order else col(node_col)

    min_endpoint = when(sort_key("a") <= sort_key("b"), col("a")).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("host")
    )
    return candidates.groupBy("node").agg(
        min_by("host", sort_key("host")).alias("host")
    )


def _contract_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    relabelled = _relabel_nodes(edges, ["a", "b"], parents).filter(col("a") != col("b"))
    return relabelled.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _resolve_roots(parents: DataFrame, later_maps: Sequence[DataFrame]) -> DataFrame:
    for parent_map in later_maps:
        parents = _relabel_nodes(parents, ["host"], parent_map)
    return parents


def _relabel_nodes(
    df: DataFrame, columns: Sequence[str], parents: DataFrame
) -> DataFrame:
    """Replace the nodes in `columns` with their parents. Unmatched nodes are already final."""
    relabelled = df
    for column in columns:
        mapping = parents.select(col("node").alias(column), col("host").alias("new"))
        relabelled = skew_aware_join(
            relabelled, mapping, [column], "left", keyed_like=df
        )
        relabelled = relabelled.withColumn(column, coalesce("new", column)).select(
            *df.columns
        )
    return relabelled
