"""Exact Shapley values for the features of a forest.

The value of a feature coalition is the margin obtained when splits on those features follow the row and all other
splits take the cover-weighted average of their children. This is a sum over leaves, and each leaf's contribution
depends only on which features on its path have their split conditions met by the row, so it can be precomputed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cache, cached_property, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptake.trees.forest import FeatureBatch, Forest, Tree
from uptake.trees.model import PropensityModel

# Each task caches the lookup tables of up to this many leaves; the rest are rebuilt for every batch.
KEPT_LEAF_TABLES = 2_000


def compute_shapley_importance(model: PropensityModel, df: DataFrame) -> DataFrame:
    """Return the ``mean_abs`` and ``max_abs`` Shapley value over all rows for each ``feature`` used in a split."""
    explainer = ShapleyExplainer(model.forest)

    def aggregate_batch(batch: FeatureBatch, _: pa.RecordBatch) -> dict:
        abs_values = {
            feature: np.abs(values)
            for feature, values in explainer.values(batch).items()
        }
        return {
            "feature": pa.array(list(abs_values), pa.string()),
            "rows": np.full(len(abs_values), len(batch)),
            "total": np.array([values.sum() for values in abs_values.values()]),
            "largest": np.array([values.max() for values in abs_values.values()]),
        }

    return (
        model.map_batches(
            df,
            aggregate_batch,
            "feature string, rows bigint, total double, largest double",
        )
        .groupBy("feature")
        .agg(
            (F.sum("total") / F.sum("rows")).alias("mean_abs"),
            F.max("largest").alias("max_abs"),
        )
    )


class _LeafShapleyLookup(NamedTuple):
    """The child nodes on a leaf's path, grouped by their parent's split feature, and the leaf's Shapley values.

    `table` has one row per feature and one column per bit pattern of features whose split conditions are met.
    """

    nodes_by_feature: dict[str, list[int]]
    table: np.ndarray


class ShapleyExplainer:
    """Computes each feature's Shapley value for every row, one batch at a time."""

    def __init__(self, forest: Forest):
        self._forest = forest

    def values(self, batch: FeatureBatch) -> dict[str, np.ndarray]:
        shapley_values = {
            feature: np.zeros(len(batch)) for feature in self._forest.features
        }
        for tree, cached_lookups in zip(
            self._forest.trees, self._kept_games, strict=True
        ):
            split_masks = _compute_split_masks(tree, batch)
            for nodes_by_feature, table in cached_lookups or _build_leaf_lookups(tree):
                pattern = np.zeros(len(batch), dtype=np.uint16)
                for bit, node_indices in enumerate(nodes_by_feature.values()):
                    pattern |= reduce(
                        np.bitwise_and,
                        (split_masks[idx] for idx in node_indices),
                        np.uint16(1 << bit),
                    )
                pattern = pattern.astype(np.intp)
                for feature, values_by_pattern in zip(
                    nodes_by_feature, table, strict=True
                ):
                    shapley_values[feature] += values_by_pattern[pattern]
        return shapley_values

    @cached_property
    def _kept_games(self) -> list[list[_LeafShapleyLookup]]:
        cumulative_leaf_counts = np.cumsum(
            [(len(tree.nodes) + 1) // 2 for tree in self._forest.trees]
        )
        return [
            list(_build_leaf_lookups(tree)) if n_leaves <= KEPT_LEAF_TABLES else []
            for tree, n_leaves in zip(
                self._forest.trees, cumulative_leaf_counts, strict=True
            )
        ]


def _compute_split_masks(tree: Tree, batch: FeatureBatch) -> dict[int, np.ndarray]:
    """Return per-row bitmasks for each non-root node: all bits set if the parent's split selects the node, else 0."""
    masks = {}
    for node in tree.nodes:
        if not node.is_leaf:
            masks[node.left_no] = node.goes_left(batch) * np.uint16(0xFFFF)
            masks[node.right_no] = ~masks[node.left_no]
    return masks


def _build_leaf_lookups(tree: Tree) -> Iterator[_LeafShapleyLookup]:
    for leaf_idx, path in tree.paths():
        nodes_by_feature = defaultdict(list)
        cover_fractions = defaultdict(lambda: 1.0)
        for step in path:
            parent = tree.nodes[step.parent_no]
            nodes_by_feature[parent.feature].append(step.child_no)
            cover_fractions[parent.feature] *= (
                tree.nodes[step.child_no].cover / parent.cover
            )
        if path:
            table = _compute_leaf_shapley_table(
                np.array(list(cover_fractions.values()))
            )
            yield _LeafShapleyLookup(
                nodes_by_feature, tree.nodes[leaf_idx].node_value * table
            )


@cache
def _build_patterns_and_quadrature(
    size: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return all `size`-bit patterns and a Gauss-Legendre rule on [0, 1], exact for polynomials of degree < `size`."""
    points, weights = np.polynomial.legendre.leggauss((size + 1) // 2)
    return (
        (np.arange(2**size) >> np.arange(size)[:, None]) & 1,
        (points + 1) / 2,
        weights / 2,
    )


def _compute_leaf_shapley_table(cover_fractions: np.ndarray) -> np.ndarray:
    """Compute the Shapley value of each feature on the path to a leaf of value 1, for each pattern of conditions met.

    A leaf's weight is a product with one factor per feature: 0 or 1 if the feature is in the coalition, otherwise its
    cover fraction. For such a game the Shapley value is the integral of the partial derivative along the diagonal
    (Owen, 1972).
    """
    patterns, points, weights = _build_patterns_and_quadrature(len(cover_fractions))
    deltas = patterns - cover_fractions[:, None]
    factors = cover_fractions[:, None, None] + deltas[:, :, None] * points
    return deltas * ((factors.prod(axis=0) / factors) @ weights)
