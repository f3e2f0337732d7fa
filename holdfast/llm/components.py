"""Distributed connected components, computed without collecting the graph to the driver."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.frames import join_group_aggregates
from holdfast.session import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node of the undirected `edges` (`node`, `root`) to the smallest node in its component.

    The smallest node itself has no output row. Each iteration hooks every node to its smallest neighbour,
    moves its other edges to that neighbour and halves all paths (Liu and Tarjan, 2019), until every
    component is a star. The iteration count is polylogarithmic, and the edge count never increases.
    """
    while True:
        edges = edges.select(
            F.greatest("node", "root").alias("node"),
            F.least("node", "root").alias("root"),
        )
        edges = edges.filter(F.col("node") != F.col("root")).distinct()
        with_parent_df = checkpoint(
            join_group_aggregates(
                edges, ["node"], {"parent": F.min("root")}, salt_by=["root"]
            )
        )
        is_parent_edge = F.col("root") == F.col("parent")
        # Both join sides are plain scans, so Spark can split the skewed partition of a high-degree root.
        two_hop_df = with_parent_df.join(
            with_parent_df.filter(is_parent_edge).selectExpr(
                "node AS root", "parent AS beyond"
            ),
            "root",
            "left",
        )
        if not two_hop_df.filter(~is_parent_edge | F.col("beyond").isNotNull()).count():
            return with_parent_df.select("node", "root")
        node = F.when(is_parent_edge, F.col("node")).otherwise(F.col("parent"))
        edges = two_hop_df.select(
            node.alias("node"), F.coalesce("beyond", "root").alias("root")
        )


def local_connected_components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Find components within one task using union-find, so that `connected_components` needs fewer iterations."""
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while node in parents:
            parents[node] = parents.get(parents[node], parents[node])
            node = parents[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        if min_root != max_root:
            parents[max_root] = min_root
    return {node: find_root(node) for node in parents}
