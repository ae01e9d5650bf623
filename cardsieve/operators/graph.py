"""Connected components of large undirected graphs.

A graph is an edge list: a DataFrame of two BIGINT endpoint columns. Every pass is checkpointed.
High-degree nodes are handled with aggregations and skew joins, never by collecting a node's
neighbours. Each task first contracts its local edges; the graph is never collected into one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.operators.arrow_rows import rows_to_batches, batches_to_rows
from cardsieve.operators.skew import prepare_for_skewed_join
from cardsieve.session import checkpoint_reliably

MAX_TASK_EDGES = 500_000


def _compute_local_components(edges: Iterable[tuple]) -> list[tuple]:
    """Return an edge from each non-root node to the smallest node in its component."""
    parent: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent_node := parent.get(node, node)) != node:
            parent[node] = parent.get(parent_node, parent_node)
            node = parent_node
        return node

    for src, dst in edges:
        min_root, max_root = sorted((find_root(src), find_root(dst)))
        if min_root != max_root:
            parent[max_root] = min_root
    return [(node, find_root(node)) for node in parent]


def _union_find(
    batches: Iterable[pa.RecordBatch], max_edges: int
) -> Iterator[pa.RecordBatch]:
    """Contract a task's edges into stars, ``max_edges`` at a time. Assumes no self-loops."""
    edges = batches_to_rows(batches)
    while star_edges := _compute_local_components(islice(edges, max_edges)):
        yield from rows_to_batches(star_edges, ["node", "smaller"])


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    directed_edges = edges.toDF("node", "neighbour")
    return directed_edges.union(directed_edges.select("neighbour", "node"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = prepare_for_skewed_join(
        edges.groupBy(F.col("node").alias("smaller")).agg(
            F.min("smaller").alias("lowest")
        )
    )
    joined = edges.join(min_neighbours, "smaller", "left")
    return joined.select("node", F.coalesce("lowest", "smaller").alias("smaller"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = prepare_for_skewed_join(
        edges.groupBy("node").agg(F.min("smaller").alias("lowest"))
    )
    source_node = F.when(F.col("smaller") == F.col("lowest"), F.col("node")).otherwise(
        F.col("smaller")
    )
    return (
        edges.join(min_neighbours, "node")
        .select(source_node, "lowest")
        .toDF("node", "smaller")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    edges_by_node = _symmetrize_edges(edges).groupBy("node")
    degrees = edges_by_node.agg(
        F.count("*").alias("edges"), F.min("neighbour").alias("lowest")
    )
    return degrees.filter(
        (F.col("edges") > 1) & (F.col("lowest") < F.col("node"))
    ).isEmpty()


def find_component_roots(
    edges: DataFrame, max_task_edges: int = MAX_TASK_EDGES
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots have no row.

    Large-star and small-star passes (Kiveris et al., "Connected Components in MapReduce and
    Beyond", 2014) never add edges and flatten chains of any length in polylogarithmic time.
    ``max_task_edges`` caps the batch size of the initial per-task contraction; 0 skips that step.
    """
    endpoint_cols = edges.columns
    oriented_edges = edges.select(
        F.greatest(*endpoint_cols).alias("node"),
        F.least(*endpoint_cols).alias("smaller"),
    )
    oriented_edges = oriented_edges.filter(F.col("node") != F.col("smaller"))
    if max_task_edges > 0:
        contract_edges = partial(_union_find, max_edges=max_task_edges)
        oriented_edges = oriented_edges.mapInArrow(
            contract_edges, "node BIGINT, smaller BIGINT"
        )
    oriented_edges = checkpoint_reliably(oriented_edges.distinct())
    while not _is_star_forest(oriented_edges):
        oriented_edges = checkpoint_reliably(_large_star(oriented_edges).distinct())
        oriented_edges = checkpoint_reliably(_small_star(oriented_edges).distinct())
    return prepare_for_skewed_join(oriented_edges.toDF("node", "root"))


def with_component(
    nodes: DataFrame,
    node_col: str,
    edges: DataFrame,
    name: str,
    max_task_edges: int = MAX_TASK_EDGES,
) -> DataFrame:
    """Add column ``name`` holding the smallest node in the connected component of ``node_col``."""
    roots = find_component_roots(edges, max_task_edges).toDF(node_col, name)
    return nodes.join(roots, node_col, "left").withColumn(
        name, F.coalesce(name, node_col)
    )
