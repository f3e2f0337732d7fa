"""Score rows with a forest stored as a node table.

The schema is (tree_no, node_no, is_leaf, feature_no, threshold, left_no, right_no, churn_share).
The table's size depends on the number and depth of the trees, not on the data volume, so it is broadcast
and each task traverses the trees for one batch of customers at a time. Spark ML saves forest and
boosting models as equivalent tables with different column names.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.literals import collection_literal
from holdfast.session import checkpoint
from holdfast.sources.tables import collect_small_table
from holdfast.storage import Folder

MAX_BROADCAST_NODES = 1_000_000
_MAX_TREES = 100_000


def with_forest_proba(
    df: DataFrame, nodes: DataFrame, broadcast_nodes: int = MAX_BROADCAST_NODES
) -> DataFrame:
    """Add `churn_proba`, the mean of the trees' predictions for the `features` array column.

    A forest with more than `broadcast_nodes` nodes is applied in several passes over `df`.
    """
    tree_sizes = dict(
        sorted(
            collect_small_table(nodes.groupBy("tree_no").count(), _MAX_TREES, "trees")
        )
    )
    if not tree_sizes:
        raise ValueError("the forest has no trees")
    for pass_no, (first_tree, last_tree) in enumerate(
        _tree_ranges(tree_sizes, broadcast_nodes)
    ):
        pass_nodes = nodes.filter(F.col("tree_no").between(first_tree, last_tree))
        leaf_sum = _sum_leaf_values(pass_nodes, F.col("features"), ["churn_share"])[
            "churn_share"
        ]
        if pass_no:
            df = checkpoint(df)
            leaf_sum = F.col("answer_sum") + leaf_sum
        df = df.withColumn("answer_sum", leaf_sum)
    return df.withColumn("churn_proba", F.col("answer_sum") / len(tree_sizes)).drop(
        "answer_sum"
    )


def saved_forest_proba(model_path: Folder, features: Column) -> Column:
    """Return a saved forest's churn probability for the `features` array, matching Spark ML exactly.

    Spark ML evaluates all trees for each row, but the full forest doesn't fit in the CPU cache.
    Evaluating one tree at a time over a batch of rows is several times as fast.
    """
    total = "impurityStats[0] + impurityStats[1]"
    nodes = _load_tree_nodes(
        model_path,
        F.expr(f"coalesce(try_divide(impurityStats[0], {total}), 0D) AS stay_share"),
        F.expr(f"coalesce(try_divide(impurityStats[1], {total}), 0D) AS churn_share"),
    )
    votes = _sum_leaf_values(nodes, features, ["stay_share", "churn_share"])
    # Dividing by the number of trees instead would differ from Spark ML in the last digit.
    return votes["churn_share"] / (votes["stay_share"] + votes["churn_share"])


def saved_boosting_proba(
    model_path: Folder, tree_weights: Sequence[float], features: Column
) -> Column:
    """Like `saved_forest_proba`, for boosted trees. The last digits can differ from Spark ML due to summation order."""
    weight = F.get(collection_literal(tree_weights, "array<double>"), "treeID")
    nodes = _load_tree_nodes(model_path, (F.col("prediction") * weight).alias("margin"))
    return 1 - 1 / (
        1 + F.exp(2 * _sum_leaf_values(nodes, features, ["margin"])["margin"])
    )


def _load_tree_nodes(model_path: Folder, *value_exprs: Column) -> DataFrame:
    """Load the node table of a saved Spark ML model, adding `value_exprs` computed from its original columns."""
    return (
        (model_path / "data")
        .read_table()
        .select("treeID", "nodeData.*")
        .select(
            F.expr("bigint(treeID) AS tree_no"),
            F.expr("bigint(id) AS node_no"),
            F.expr("leftChild < 0 AS is_leaf"),
            F.expr("bigint(split.featureIndex) AS feature_no"),
            F.expr(
                "coalesce(get(split.leftCategoriesOrThreshold, 0), 0D) AS threshold"
            ),
            F.expr("bigint(leftChild) AS left_no"),
            F.expr("bigint(rightChild) AS right_no"),
            *value_exprs,
        )
    )


def _tree_ranges(
    tree_sizes: dict[int, int], max_nodes: int
) -> Iterator[tuple[int, int]]:
    """Yield the first and last tree number of each scoring pass."""
    trees, n_nodes = [], 0
    for tree_no, size in tree_sizes.items():
        if trees and n_nodes + size > max_nodes:
            yield trees[0], trees[-1]
            trees, n_nodes = [], 0
        trees.append(tree_no)
        n_nodes += size
    yield trees[0], trees[-1]


def _sum_leaf_values(
    nodes: DataFrame, features: Column, value_cols: Sequence[str]
) -> Column:
    """Return a struct with each of `value_cols` summed over the leaves reached by a row's `features`."""
    forest_broadcast = nodes.sparkSession.sparkContext.broadcast(
        _nodes_to_arrays(nodes.toArrow(), value_cols)
    )

    @F.arrow_udf(", ".join(f"{name} double" for name in value_cols))
    def traverse_trees(batch: pa.Array) -> pa.Array:
        roots, depth, feature_no, threshold, children, leaf_values = (
            forest_broadcast.value
        )
        feature_values = batch.values.to_numpy()
        row_offsets = batch.offsets.to_numpy()[:-1].astype(np.intp)
        sums = np.zeros((len(value_cols), len(batch)))
        # Node indices are always in range; "wrap" is used only because it is NumPy's fastest lookup mode.
        gather = partial(np.ndarray.take, mode="wrap")
        for root in roots:
            node = root
            for _ in range(depth):
                goes_right = feature_values.take(
                    row_offsets + gather(feature_no, node)
                ) > gather(threshold, node)
                node = gather(children, 2 * node + goes_right)
            for total, values in zip(sums, leaf_values):
                total += gather(values, node)
        return pa.StructArray.from_arrays(list(sums), value_cols)

    return traverse_trees(features)


def _nodes_to_arrays(table: pa.Table, value_cols: Sequence[str]) -> tuple:
    """Flatten nodes into arrays indexed by position. Leaves point to themselves, so traversal depth is fixed."""
    table = table.sort_by([("tree_no", "ascending"), ("node_no", "ascending")])
    nodes = {name: table[name].to_numpy() for name in table.column_names}
    is_leaf = nodes["is_leaf"]
    positions = np.arange(len(table))
    tree_offsets = nodes["tree_no"] * (nodes["node_no"].max() + 1)
    left, right = (
        np.where(
            is_leaf,
            positions,
            np.searchsorted(
                tree_offsets + nodes["node_no"], tree_offsets + nodes[side]
            ),
        )
        for side in ("left_no", "right_no")
    )
    roots = positions[nodes["node_no"] == 0]

    level, depth = roots, 0
    while len(level := level[~is_leaf[level]]):
        if depth > len(table):
            raise ValueError("the forest's nodes form a cycle")
        level = np.union1d(left[level], right[level])
        depth = depth + 1

    children = np.column_stack([left, right]).ravel()
    leaf_values = np.stack([nodes[name] for name in value_cols])
    return (
        roots,
        depth,
        np.maximum(nodes["feature_no"], 0),
        nodes["threshold"],
        children,
        leaf_values,
    )
