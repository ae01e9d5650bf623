"""Distributed union-find on DataFrames, using only joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.llm.scratch import ScratchDir


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from ``high`` to ``low``, dropping duplicates and self-loops."""
    node_cols = edges.columns
    oriented = edges.select(
        F.greatest(*node_cols).alias("high"), F.least(*node_cols).alias("low")
    )
    return oriented.filter("high != low").distinct()


def with_root(
    df: DataFrame, node_col: str, roots: DataFrame, output_col: str
) -> DataFrame:
    """Set ``output_col`` to the root of ``node_col``, or to the node itself if not in ``roots``."""
    joined = df.join(roots.toDF(node_col, "_root"), node_col, "left")
    return joined.withColumn(output_col, F.coalesce("_root", node_col)).drop("_root")


def _compress_paths(forest: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Point every node directly at its root. Each pointer-jumping pass halves all path lengths."""
    while True:
        grandparents = scratch.store_state(with_root(forest, "root", forest, "above"))
        forest = grandparents.select("node", F.col("above").alias("root"))
        if grandparents.filter("above != root").isEmpty():
            return forest


def find_roots(edges: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` has two BIGINT columns. Each iteration hooks every tree under its smallest neighbour,
    compresses paths and drops edges within a tree. Two iterations at least halve a component's
    trees. High-degree nodes only go through a min aggregation or a skewed join Spark can split.
    """
    active_edges = scratch.store_state(_canonicalize_edges(edges))
    forest = active_edges.toDF("node", "root").limit(0)
    while not active_edges.isEmpty():
        parents = active_edges.groupBy("high").agg(F.min("low"))
        forest = _compress_paths(scratch.store_state(forest.union(parents)), scratch)
        root_edges = with_root(
            with_root(active_edges, "high", forest, "high"), "low", forest, "low"
        )
        active_edges = scratch.store_state(_canonicalize_edges(root_edges))
    return forest
