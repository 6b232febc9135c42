"""Connected components by repeated hooking and shortcutting.

Each node takes its smallest neighbour as its parent. Each iteration points every node at its
grandparent and moves every other edge to the parents of its endpoints, following Liu and Tarjan,
"Simple Concurrent Labeling Algorithms for Connected Components" (2019). The length of a chain
halves in each iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.workspace import IterationCheckpointer


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Return (node, root) for each non-root node, where root is its component's smallest node.

    `input_edges` has two columns of the same type, the endpoints of an undirected edge. Both
    sides of each join are materialized, so adaptive query execution can split the skewed
    partition at the root of a giant component.
    """
    edge_checkpointer = IterationCheckpointer(input_edges.sparkSession)
    parent_checkpointer = IterationCheckpointer(input_edges.sparkSession)
    edges = edge_checkpointer.advance(_canonicalize_edges(input_edges))
    while not (
        parents := parent_checkpointer.advance(_find_non_star_nodes(edges))
    ).isEmpty():
        edges = edge_checkpointer.advance(
            _canonicalize_edges(_shortcut_edges(edges, parents))
        )
    parent_checkpointer.discard()
    return edges


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.toDF("a", "b").filter("a != b")
    return non_loop_edges.selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    ).distinct()


def _find_non_star_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes that are neither a star's centre nor a leaf, with their smallest neighbours."""
    endpoints = edges.selectExpr("stack(2, node, root, root, NULL) AS (name, parent)")
    node_degrees = endpoints.groupBy("name").agg(
        F.min("parent").alias("parent"), F.count("*").alias("uses")
    )
    return node_degrees.filter("parent IS NOT NULL AND uses > 1").drop("uses")


def _shortcut_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    joined = edges.join(parents.toDF("node", "parent"), "node", "left").join(
        parents.toDF("root", "grandparent"), "root", "left"
    )
    return joined.selectExpr(
        "IF(parent != root, parent, node)", "coalesce(grandparent, root)"
    )
