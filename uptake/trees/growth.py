"""Level-wise growth of a single tree."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from uptake.functions.cleaning import BRAND
from uptake.trees.binning import Bins, SlotLayout
from uptake.trees.forest import VALUE_STEP, Node, Tree
from uptake.trees.settings import BoostingSettings

_BIN_RANGE = np.iinfo(np.int16)

# Up to this depth, evaluating every split for every row is faster than per-row traversal.
_TOP_LEVELS = 5


def quantize(values: np.ndarray) -> np.ndarray:
    """Round each value to the nearest multiple of `VALUE_STEP`."""
    return np.rint(values / VALUE_STEP) * VALUE_STEP


def newton_step(derivatives: np.ndarray, settings: BoostingSettings) -> np.ndarray:
    """Compute each node's output from its gradient and Hessian sums."""
    gradients, hessians = derivatives.T
    return (
        -settings.learning_rate
        * gradients
        / np.maximum(hessians + settings.l2, VALUE_STEP)
    )


class BinnedTree(NamedTuple):
    """A tree that splits on bin indices, stored as per-node arrays.

    A row goes to `left` if its bin for `feature` is below `first_right`, or if ``left_brands[brand_set]`` includes its
    brand; otherwise it goes to ``left + 1``. Leaves point to themselves. `open_nodes` are the leaves of the deepest
    level that may still be split. Rows with a gradient below `small_gradient` are downsampled by gradient-based
    one-side sampling (GOSS).
    """

    slots: SlotLayout
    round_no: int
    small_gradient: float
    depth: int
    open_nodes: np.ndarray
    left_brands: np.ndarray
    feature: np.ndarray
    first_right: np.ndarray
    brand_set: np.ndarray
    left: np.ndarray
    value: np.ndarray
    gain: np.ndarray

    @classmethod
    def seedling(
        cls, round_no: int, gradient_threshold: float, bins: Bins
    ) -> BinnedTree:
        """Create a tree containing only an open root node."""
        root = np.zeros(1, np.intp)
        zeros = np.zeros(1)
        no_brands = np.zeros((1, len(bins.brands)), bool)
        always_left = np.full(1, _BIN_RANGE.max, np.int16)
        node_arrays = root, always_left, root, root, zeros, zeros
        return cls(
            bins.slots, round_no, gradient_threshold, 0, root, no_brands, *node_arrays
        )

    @property
    def size(self) -> int:
        return len(self.left)

    def route(self, row_bins: np.ndarray) -> np.ndarray:
        """Return the leaf index for each row. `row_bins` has shape (features, rows)."""
        n_rows = row_bins.shape[1]
        nodes = np.full(n_rows, self._reached(row_bins, 0, _TOP_LEVELS), np.intp)
        if self.depth > _TOP_LEVELS:
            flat_bins = row_bins.ravel()
            is_right_brand = ~self.left_brands.ravel()
            rows = np.arange(n_rows)
            feature_offsets = self.feature * n_rows
            set_offsets = self.brand_set * self.left_brands.shape[1]
            for _ in range(_TOP_LEVELS, self.depth):
                bins = flat_bins.take(feature_offsets.take(nodes) + rows)
                first_right = self.first_right.take(nodes)
                goes_right = bins >= first_right
                brand_rows = np.flatnonzero(first_right == _BIN_RANGE.min)
                goes_right[brand_rows] = is_right_brand.take(
                    set_offsets.take(nodes.take(brand_rows)) + bins.take(brand_rows)
                )
                nodes = self.left.take(nodes) + goes_right
        return nodes

    def _reached(
        self, row_bins: np.ndarray, node: int, levels: int
    ) -> np.ndarray | np.int8:
        """Return each row's node index after descending up to `levels` levels from `node`.

        Nodes are numbered breadth-first, so indices in the top levels fit in an int8.
        """
        left = int(self.left[node])
        if left == node or not levels:
            return np.int8(node)
        bins = row_bins[self.feature[node]]
        brand_set = self.brand_set[node]
        goes_right = (
            ~self.left_brands[brand_set].take(bins)
            if brand_set
            else bins >= self.first_right[node]
        )
        left_nodes = self._reached(row_bins, left, levels - 1)
        right_nodes = self._reached(row_bins, left + 1, levels - 1)
        return left_nodes + goes_right.view(np.int8) * (right_nodes - left_nodes)

    def deepened(
        self, candidates: pa.Table, bins: Bins, settings: BoostingSettings
    ) -> BinnedTree:
        """Return the tree with the splits from `find_best_splits` applied. Unsplit open nodes become final leaves."""
        leaf_budget = (settings.max_leaves or 2**settings.max_depth) - (
            self.size + 1
        ) // 2
        splits = candidates.filter(candidates["split"].is_valid()).flatten()
        splits = (
            splits.sort_by([("split.gain", "descending"), ("node", "ascending")])
            .slice(0, leaf_budget)
            .sort_by("node")
        )
        if not len(splits):
            return self._replace(open_nodes=self.open_nodes[:0])

        parents, feature, bin_no = (
            splits[name].to_numpy() for name in ("node", "split.feature", "split.bin")
        )
        totals = _stack_columns(splits, "first", "second")
        side_sums = _stack_columns(splits, "split.side_first", "split.side_second")
        is_brand = feature == bins.brand_feature
        left_sums = np.where(
            (is_brand | (bin_no < 0))[:, None], side_sums, totals - side_sums
        )
        derivatives = np.stack([left_sums, totals - left_sums], axis=1).reshape(-1, 2)
        children = np.arange(self.size, self.size + len(derivatives))
        can_grow = self.depth + 1 < settings.max_depth and len(parents) < leaf_budget
        first_right = np.where(is_brand, _BIN_RANGE.min, bin_no + (bin_no < 0))
        brand_sets = splits["side_brands"].filter(is_brand).to_pylist()

        def extend_array(
            node_array: np.ndarray,
            parent_values: np.ndarray,
            child_values: np.ndarray | int,
        ) -> np.ndarray:
            extended = np.pad(node_array, (0, len(children)))
            extended[parents], extended[children] = parent_values, child_values
            return extended

        return self._replace(
            depth=self.depth + 1,
            open_nodes=children[
                can_grow & (derivatives[:, 1] >= 2 * settings.min_child_weight)
            ],
            left_brands=np.vstack(
                [
                    self.left_brands,
                    *(np.isin(range(len(bins.brands)), ids) for ids in brand_sets),
                ]
            ),
            feature=extend_array(self.feature, feature, 0),
            first_right=extend_array(self.first_right, first_right, _BIN_RANGE.max),
            brand_set=extend_array(
                self.brand_set,
                is_brand * (len(self.left_brands) - 1 + np.cumsum(is_brand)),
                0,
            ),
            left=extend_array(self.left, children[::2], children),
            value=np.append(self.value, quantize(newton_step(derivatives, settings))),
            gain=extend_array(self.gain, splits["split.gain"].to_numpy(), 0),
        )

    def subtree_sums(self, leaf_stats: pa.Table, *column_names: str) -> np.ndarray:
        """Sum the given columns of `leaf_stats`, keyed by leaf ``node``, over every node's subtree."""
        sums = np.zeros((self.size, len(column_names)))
        sums[leaf_stats["node"].to_numpy()] = _stack_columns(leaf_stats, *column_names)
        parents = np.flatnonzero(self.left > np.arange(self.size))
        for _ in range(self.depth):
            sums[parents] = sums[self.left[parents]] + sums[self.left[parents] + 1]
        return sums

    def exported(self, bins: Bins, covers: np.ndarray, offset: float) -> Tree:
        """Convert to a `Tree` that splits on feature values and brand names, adding `offset` to its outputs."""

        def build_node(
            node_no: int,
            value: float,
            cover: int,
            feature: int,
            bin_no: int,
            left: int,
            gain: float,
        ) -> Node:
            if left == node_no:
                return Node(value, cover)
            split = {"left_no": left, "right_no": left + 1, "gain": gain}
            if feature == bins.brand_feature:
                left_brand_ids = np.flatnonzero(
                    self.left_brands[self.brand_set[node_no]]
                )
                return Node(
                    value,
                    cover,
                    BRAND,
                    left_brands=frozenset(bins.brands[i] for i in left_brand_ids),
                    **split,
                )
            return Node(
                value,
                cover,
                bins.features[feature],
                bins.lower_edge(feature, bin_no),
                **split,
            )

        columns = (
            self.value + offset,
            covers.astype(np.int64),
            self.feature,
            self.first_right,
            self.left,
            self.gain,
        )
        return Tree(
            self.round_no,
            tuple(
                map(
                    build_node,
                    range(self.size),
                    *(column.tolist() for column in columns),
                )
            ),
        )


def _stack_columns(table: pa.Table, *column_names: str) -> np.ndarray:
    return np.column_stack([table[name].to_numpy() for name in column_names])
