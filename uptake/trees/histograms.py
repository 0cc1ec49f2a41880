"""Per-task partial histograms: gradient and Hessian sums by node, feature and bin."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from uptake.trees.growth import BinnedTree

ENTRY_TYPE = pa.struct(
    {"model": pa.int32()}
    | dict.fromkeys(["tree", "node", "feature", "bin"], pa.int16())
    | {"first": pa.float64(), "second": pa.float64(), "n_rows": pa.int64()}
)

# Accumulating in chunks of this many rows keeps their keys and values in the CPU cache.
ROWS_PER_STRIP = 1024


class FeatureSlots(NamedTuple):
    """The histogram `slots` of one numeric `feature` for the given `rows` of a batch (all rows if None)."""

    feature: int
    rows: np.ndarray | None
    slots: np.ndarray


class Histogram:
    """Accumulates gradient and Hessian sums for a tree's open nodes, over the brand and the features in `feature_mask`.

    A tree without open nodes needs only leaf totals, so it uses only the brand slots.

    The gradient and Hessian are packed into one complex number, so a single addition updates both. A dense buffer
    covering every node and bin is preallocated if it fits within `max_dense_size`. Otherwise, sparse sums are buffered
    per batch, and `backlog` reports how many are held.
    """

    def __init__(
        self, tree: BinnedTree, feature_mask: Sequence[bool], max_dense_size: int
    ):
        self._drawn = feature_mask
        self._features, self._bins, _ = tree.slots
        self._is_wanted = np.append(np.array(feature_mask[:-1], bool), [True, False])[
            self._features
        ]
        if len(tree.open_nodes):
            self._nodes, self._width = tree.open_nodes, len(self._features)
        else:
            self._nodes, self._width = np.arange(tree.size), np.count_nonzero(
                self._is_wanted
            )
        self._places = np.zeros(tree.size, np.intp)
        self._places[self._nodes] = np.arange(len(self._nodes))
        dense_size = len(self._nodes) * self._width
        self._reserved = np.zeros(
            dense_size if dense_size <= max_dense_size else 0, complex
        )
        self._listed: list[tuple[np.ndarray, np.ndarray]] = []
        self._rows = np.zeros(len(self._nodes), np.int64)

    @property
    def reserved(self) -> int:
        return len(self._reserved)

    @property
    def backlog(self) -> int:
        return sum(len(keys) for keys, _ in self._listed)

    def add(
        self,
        nodes: np.ndarray,
        derivatives: np.ndarray,
        slots: np.ndarray,
        lengths: np.ndarray | int,
    ) -> None:
        """Add each row's `derivatives` to its node's histogram, using the next ``lengths[row]`` columns of `slots`."""
        positions = self._places[nodes]
        self._rows += np.bincount(positions, minlength=len(self._rows))
        lengths = np.broadcast_to(lengths, len(nodes))
        # Sparse sums are only combined within a chunk, so sparse mode processes the batch as a single chunk.
        chunk_size = ROWS_PER_STRIP if self.reserved else max(len(nodes), 1)
        end = 0
        for first_row in range(0, len(nodes), chunk_size):
            chunk = slice(first_row, first_row + chunk_size)
            start, end = end, end + lengths[chunk].sum()
            self._add_strip(
                positions[chunk],
                derivatives[chunk],
                slots[:, start:end],
                lengths[chunk],
            )

    def add_by_feature(
        self,
        nodes: np.ndarray,
        derivatives: np.ndarray,
        brands: np.ndarray,
        feature_slots: Iterable[FeatureSlots],
    ) -> None:
        """Add a full batch to the dense buffer, one feature at a time. Excluded rows must have `derivatives` of 0.

        One feature's sums fit in the CPU cache, unlike those of a whole level, and unsampled features are skipped.
        """
        positions = self._places.take(nodes)
        self._rows += np.bincount(
            positions[derivatives.imag > 0], minlength=len(self._rows)
        )
        offsets = positions * self._width
        np.add.at(self._reserved, offsets + brands, derivatives)
        for _, rows, slots in (
            entry for entry in feature_slots if self._drawn[entry.feature]
        ):
            if rows is None:
                np.add.at(self._reserved, offsets + slots, derivatives)
            else:
                np.add.at(
                    self._reserved, offsets.take(rows) + slots, derivatives.take(rows)
                )

    def _add_strip(
        self,
        positions: np.ndarray,
        derivatives: np.ndarray,
        slots: np.ndarray,
        lengths: np.ndarray,
    ) -> None:
        offsets = np.repeat(positions * self._width, lengths)
        values = np.repeat(derivatives, lengths)
        sums = self._reserved
        key_arrays = (offsets + slot_row for slot_row in slots)
        if not len(sums):
            unique_keys, key_arrays = np.unique_inverse(offsets + slots)
            sums = np.zeros(len(unique_keys), complex)
            self._listed.append((unique_keys, sums))
        for keys in key_arrays:
            np.add.at(sums, keys, values)

    def entries(self, model: int, tree: int) -> pa.StructArray:
        """Return the non-empty bins as `ENTRY_TYPE`. Each node's ``n_rows`` is stored on one of its brand entries."""
        dense_keys = np.flatnonzero(self._reserved.imag > 0)
        keys, sums = map(
            np.concatenate,
            zip((dense_keys, self._reserved[dense_keys]), *self._listed, strict=True),
        )
        positions, slots = np.divmod(keys, self._width)
        is_selected = self._is_wanted[slots]
        positions = positions[is_selected]
        slots = slots[is_selected]
        sums = sums[is_selected]
        unique_positions, first_indices = np.unique(positions, return_index=True)
        row_counts = np.zeros(len(sums), np.int64)
        row_counts[first_indices] = self._rows[unique_positions]
        tree_keys = np.full(len(sums), model, np.int32), np.full(
            len(sums), tree, np.int16
        )
        bin_keys = (
            self._nodes.astype(np.int16)[positions],
            self._features.astype(np.int16)[slots],
            self._bins[slots],
        )
        return pa.StructArray.from_arrays(
            [*tree_keys, *bin_keys, sums.real, sums.imag, row_counts],
            fields=list(ENTRY_TYPE),
        )
