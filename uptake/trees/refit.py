"""Refit a model's leaf values on new labels while keeping its splits fixed."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from uptake.functions.cleaning import is_binary_label
from uptake.functions.scores import margin_to_probability
from uptake.functions.sql import double_array_literal_sql
from uptake.sources.storage import cached, stored
from uptake.trees.forest import FeatureBatch, Forest, Tree
from uptake.trees.growth import newton_step
from uptake.trees.model import PropensityModel
from uptake.trees.settings import BoostingSettings

# Route rows through this many trees at a time to bound both the row width and the work per pass.
ROUTING_TREE_BATCH_SIZE = 25


@dataclass(frozen=True)
class RefitResult:
    """The refitted model and, for each tree, the number of rows that reached each node."""

    model: PropensityModel
    rows: list[np.ndarray]


def refit_leaves(
    model: PropensityModel, df: DataFrame, label_col: str, settings: BoostingSettings
) -> RefitResult:
    """Refit each tree on rows labelled 0 or 1, taking a Newton step from the margins of the trees refitted so far.

    Leaf indices are precomputed as one column per tree, so each tree needs a single aggregation. Node covers are
    left unchanged so that a leaf with no new rows can still be explained.
    """
    labelled_df = df.filter(is_binary_label(label_col))
    refitted_trees: list[Tree] = []
    row_counts: list[np.ndarray] = []
    for trees in batched(model.forest.trees, ROUTING_TREE_BATCH_SIZE):
        with stored(
            _route_rows_to_leaves(
                model, labelled_df, label_col, Forest(tuple(refitted_trees)), trees
            )
        ) as routed_df, cached(routed_df):
            margin = col("margin")
            for tree_idx, tree in enumerate(trees):
                leaf = col(f"leaf_{tree_idx}")
                node_stats = _aggregate_subtree_stats(
                    tree,
                    _aggregate_leaf_stats(routed_df, leaf, margin, len(tree.nodes)),
                )
                values = newton_step(node_stats[:, :2], settings) + 0.0
                margin += expr(double_array_literal_sql(values))[leaf]
                refitted_trees.append(_with_node_values(tree, values))
                row_counts.append(node_stats[:, 2].astype(np.int64))
    return RefitResult(replace(model, forest=Forest(tuple(refitted_trees))), row_counts)


def _route_rows_to_leaves(
    model: PropensityModel,
    df: DataFrame,
    label_col: str,
    refitted_forest: Forest,
    trees: Sequence[Tree],
) -> DataFrame:
    """Return each row's label, its margin from `refitted_forest`, and its leaf index in each of `trees`."""
    leaf_cols = [f"leaf_{tree_idx}" for tree_idx in range(len(trees))]

    def route_batch(batch: FeatureBatch, passthrough: pa.RecordBatch) -> dict:
        leaves = {
            name: tree.leaves(batch).astype(np.int32)
            for name, tree in zip(leaf_cols, trees, strict=True)
        }
        return {
            "label": passthrough[label_col].cast(pa.int32()),
            "margin": refitted_forest.margins(batch),
            **leaves,
        }

    schema = ", ".join(
        ["label int", "margin double", *(f"{name} int" for name in leaf_cols)]
    )
    return model.map_batches(df, route_batch, schema, [label_col])


def _aggregate_leaf_stats(
    routed_df: DataFrame, leaf: Column, margin: Column, n_nodes: int
) -> np.ndarray:
    """Return each leaf's gradient and Hessian sums at `margin` and its row count, indexed by node."""
    probability = col("chance")
    scored_df = routed_df.select(
        leaf, "label", margin_to_probability(margin).alias("chance")
    )
    leaf_stats_df = scored_df.groupBy(leaf).agg(
        F.sum(probability - col("label")),
        F.sum(probability * (1 - probability)),
        count("*"),
    )
    leaf_stats = np.zeros((n_nodes, 3))
    for leaf_idx, *totals in leaf_stats_df.collect():
        leaf_stats[leaf_idx] = totals
    return leaf_stats


def _aggregate_subtree_stats(tree: Tree, leaf_stats: np.ndarray) -> np.ndarray:
    node_stats = leaf_stats.copy()
    for leaf_idx, path in tree.paths():
        node_stats[[step.parent_no for step in path]] += leaf_stats[leaf_idx]
    return node_stats


def _with_node_values(tree: Tree, values: np.ndarray) -> Tree:
    nodes = (
        node._replace(node_value=value)
        for node, value in zip(tree.nodes, values.tolist(), strict=True)
    )
    return replace(tree, nodes=tuple(nodes))
