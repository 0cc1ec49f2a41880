"""Data structures for boosted trees, with vectorized evaluation on Arrow batches."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from uptake.functions.arrays import to_zero_filled_columns
from uptake.functions.cleaning import BRAND

# Trained values are multiples of this step, which makes their sums exact in any order.
VALUE_STEP = 2.0**-20

# Up to this many nodes, evaluating every split for every row is faster than per-row traversal.
_SMALL_TREE_MAX_NODES = 127


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert margins to class 1 probabilities."""
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-margins))


@dataclass(frozen=True)
class FeatureBatch:
    """A columnar batch of rows for tree evaluation, with one contiguous array per feature.

    The `BRAND` column is dictionary-encoded as indices into `brand_names`.
    """

    columns: dict[str, np.ndarray]
    brand_names: Sequence[str]

    @classmethod
    def from_arrow(
        cls,
        features: Sequence[str],
        brand_names: Sequence[str],
        values: pa.ListArray,
        brands: pa.Array,
    ) -> FeatureBatch:
        """Build a batch from Arrow arrays of feature vectors and brands, filling null and NaN features with 0."""
        columns = dict(zip(features, to_zero_filled_columns(values), strict=True))
        columns[BRAND] = (
            pc.index_in(brands, pa.array(brand_names, brands.type))
            .to_numpy()
            .astype(np.intp)
        )
        return cls(columns, brand_names)

    def __len__(self) -> int:
        return len(self.columns[BRAND])

    @cached_property
    def stacked(self) -> np.ndarray:
        """All `columns` concatenated in order into one flat array."""
        return np.concatenate(list(self.columns.values()), dtype=float)

    def take(self, indices: np.ndarray) -> FeatureBatch:
        return replace(
            self,
            columns={name: column[indices] for name, column in self.columns.items()},
        )

    def with_feature(
        self, feature: str, values: Sequence, indices: np.ndarray
    ) -> FeatureBatch:
        """Return a new batch with `feature` set to ``values[indices[row]]``."""
        if feature == BRAND:
            return FeatureBatch(self.columns | {BRAND: indices}, values)
        return replace(
            self,
            columns=self.columns | {feature: np.asarray(values, dtype=float)[indices]},
        )


class Node(NamedTuple):
    """A split node, or a leaf if it has no children. `node_value` is the output the node would have as a leaf."""

    node_value: float
    cover: int
    feature: str = ""
    threshold: float = 0.0
    left_brands: frozenset[str] = frozenset()
    left_no: int = -1
    right_no: int = -1
    gain: float = 0.0

    @property
    def is_leaf(self) -> bool:
        return self.left_no < 0

    def goes_left(self, batch: FeatureBatch) -> np.ndarray:
        if self.feature == BRAND:
            is_left_brand = np.array(
                [name in self.left_brands for name in batch.brand_names], dtype=bool
            )
            return is_left_brand[batch.columns[BRAND]]
        return batch.columns[self.feature] < self.threshold


class PathStep(NamedTuple):
    """A parent-to-child edge on a decision path."""

    parent_no: int
    child_no: int


@dataclass(frozen=True)
class Tree:
    """The tree from one boosting round. Nodes are identified by their index in `nodes`, with the root at 0."""

    round_no: int
    nodes: tuple[Node, ...]

    @cached_property
    def features(self) -> set[str]:
        return {node.feature for node in self.nodes if not node.is_leaf}

    def paths(self) -> Iterator[tuple[int, tuple[PathStep, ...]]]:
        """Yield each leaf's index and its decision path from the root."""
        stack: list[tuple[int, tuple[PathStep, ...]]] = [(0, ())]
        while stack:
            node_no, steps = stack.pop()
            node = self.nodes[node_no]
            if node.is_leaf:
                yield node_no, steps
            else:
                stack += [
                    (child, (*steps, PathStep(node_no, child)))
                    for child in (node.left_no, node.right_no)
                ]

    def leaves(self, batch: FeatureBatch) -> np.ndarray:
        """Return the leaf index for each row."""
        if len(self.nodes) <= _SMALL_TREE_MAX_NODES:
            return np.full(len(batch), self._leaves_by_test(batch, 0), dtype=np.intp)
        layout = (tuple(batch.columns), tuple(batch.brand_names))
        if layout not in self._arrays_by_layout:
            self._arrays_by_layout[layout] = _TreeArrays(self.nodes, *layout)
        return self._arrays_by_layout[layout].leaves(batch)

    def outputs(self, batch: FeatureBatch) -> np.ndarray:
        return self._node_values[self.leaves(batch)]

    @cached_property
    def _node_values(self) -> np.ndarray:
        return np.array([node.node_value for node in self.nodes])

    @cached_property
    def _arrays_by_layout(self) -> dict[tuple, _TreeArrays]:
        return {}

    def _leaves_by_test(
        self, batch: FeatureBatch, node_no: int
    ) -> np.ndarray | np.int8:
        # Select the child arithmetically so that every step is a sequential, branch-free pass over the batch.
        node = self.nodes[node_no]
        if node.is_leaf:
            return np.int8(node_no)
        right = self._leaves_by_test(batch, node.right_no)
        return right + node.goes_left(batch).view(np.int8) * (
            self._leaves_by_test(batch, node.left_no) - right
        )


class _TreeArrays:
    """A large tree stored as per-node arrays for vectorized, level-by-level traversal."""

    def __init__(
        self, nodes: Sequence[Node], columns: Sequence[str], brand_names: Sequence[str]
    ):
        fields = Node(*zip(*nodes, strict=True))
        column_indices = {name: i for i, name in enumerate(columns)}
        self._column = np.array(
            [column_indices[feature or BRAND] for feature in fields.feature]
        )

        # Leaves point to themselves, so further steps are no-ops for rows that have reached one.
        children = np.column_stack([fields.right_no, fields.left_no])
        self._children = np.where(
            children < 0, np.arange(len(nodes))[:, None], children
        ).ravel()

        # Every node has both a numeric and a categorical condition; the one that does not apply is always false.
        self._threshold = np.where(
            self._column == column_indices[BRAND], -np.inf, fields.threshold
        )
        self._is_listed = np.zeros((len(brand_names), len(nodes)), dtype=bool)
        for node_no, node in enumerate(nodes):
            if node.feature == BRAND:
                self._is_listed[:, node_no] = [
                    name in node.left_brands for name in brand_names
                ]

    def leaves(self, batch: FeatureBatch) -> np.ndarray:
        rows = np.arange(len(batch))
        column_offsets = self._column * len(batch)
        is_left_brand = self._is_listed.ravel()
        brand_offsets = batch.columns[BRAND] * len(self._column)
        current_nodes = np.zeros(1, dtype=np.intp)
        while True:
            goes_left = (
                batch.stacked[column_offsets[current_nodes] + rows]
                < self._threshold[current_nodes]
            )
            goes_left |= is_left_brand[brand_offsets + current_nodes]
            next_nodes = self._children[2 * current_nodes + goes_left]
            if (next_nodes == current_nodes).all():
                return next_nodes
            current_nodes = next_nodes


@dataclass(frozen=True)
class Forest:
    """An ensemble of trees ordered by boosting round. A row's margin is the sum of their outputs."""

    trees: tuple[Tree, ...] = ()

    @property
    def features(self) -> list[str]:
        """All features used in splits, sorted by code point."""
        return sorted(set().union(*(tree.features for tree in self.trees)))

    @property
    def numeric_features(self) -> list[str]:
        return [feature for feature in self.features if feature != BRAND]

    @property
    def last_round(self) -> int:
        return self.trees[-1].round_no if self.trees else 0

    def total_gains(self) -> Counter[str]:
        """Return the total split gain for each feature."""
        gains = Counter()
        for tree in self.trees:
            for node in tree.nodes:
                if not node.is_leaf:
                    gains[node.feature] += node.gain
        return gains

    def splitting_on(self, feature: str) -> Forest:
        """Return a forest containing only the trees that split on `feature`."""
        return Forest(tuple(tree for tree in self.trees if feature in tree.features))

    def margins(self, batch: FeatureBatch) -> np.ndarray:
        margins = np.zeros(len(batch))
        for tree in self.trees:
            margins += tree.outputs(batch)
        return margins
