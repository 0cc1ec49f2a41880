"""Set similarity join of two bounded collections, using a dual-tree traversal of their signature trees."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from uptake.llm.kernels import lengths_to_segment_ids

_BRANCHING_FACTOR = 16


class _TreeLevel(NamedTuple):
    """One level of a tree. Each node stores the OR of the bitmaps in its subtree, and the min and max set size."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def parents(self) -> _TreeLevel:
        offsets = np.arange(0, len(self.smallest), _BRANCHING_FACTOR)
        combiners = (np.bitwise_or, np.minimum, np.maximum)
        return _TreeLevel(
            *(
                combine.reduceat(values, offsets)
                for combine, values in zip(combiners, self, strict=True)
            )
        )

    def children_of(self, parent: int) -> np.ndarray:
        return np.arange(
            parent * _BRANCHING_FACTOR,
            min((parent + 1) * _BRANCHING_FACTOR, len(self.smallest)),
        )


def find_similar_pairs(
    tokens: np.ndarray,
    lengths: np.ndarray,
    sizes: np.ndarray,
    split: int,
    min_percent: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the set indices of each distinct pair whose Jaccard similarity is at least `min_percent` percent.

    Set i consists of the next ``lengths[i]`` entries of `tokens`; ``sizes[i]`` is its full size, including tokens
    unique to it. Sets before `split` are joined with the remaining sets, or self-joined if there are none. Similar sets
    should be adjacent in the input, which keeps the bitmaps of the upper nodes sparse.
    """
    is_self_join = split == len(sizes)
    bitmaps = _build_bitmaps(tokens, lengths_to_segment_ids(lengths), len(sizes), split)
    offset = 0 if is_self_join else split
    left_tree, right_tree = (
        [_TreeLevel(bitmaps[side], sizes[side], sizes[side])]
        for side in (slice(split), slice(offset, None))
    )
    while (
        max(len(left_tree[-1].smallest), len(right_tree[-1].smallest))
        > _BRANCHING_FACTOR
    ):
        left_tree.append(left_tree[-1].parents())
        right_tree.append(right_tree[-1].parents())

    matches = [np.zeros((2, 0), np.int64)]
    # Each step compares the children of two nodes, using only the bitmap words in which those nodes share bits.
    stack = [(len(left_tree) - 1, 0, 0, np.arange(bitmaps.shape[1]))]
    while stack:
        level, left_parent, right_parent, words = stack.pop()
        left, right = left_tree[level], right_tree[level]
        left_nodes, right_nodes = left.children_of(left_parent), right.children_of(
            right_parent
        )
        common_bits = (
            left.bitmaps[np.ix_(left_nodes, words)][:, None]
            & right.bitmaps[np.ix_(right_nodes, words)]
        )

        # Upper bound on the overlap and lower bound on the union of sets under a node pair. Both are exact for leaves.
        overlap = np.bitwise_count(common_bits).sum(axis=2, dtype=np.int64)
        overlap = np.minimum(
            overlap,
            np.minimum.outer(left.largest[left_nodes], right.largest[right_nodes]),
        )
        union = (
            np.maximum(left.smallest[left_nodes, None], overlap)
            + np.maximum(right.smallest[right_nodes], overlap)
            - overlap
        )
        is_candidate = 100 * overlap >= min_percent * union
        if is_self_join:
            is_candidate &= left_nodes[:, None] <= right_nodes - (level == 0)

        rows, columns = np.nonzero(is_candidate)
        if level == 0:
            matches.append(np.stack([left_nodes[rows], offset + right_nodes[columns]]))
        else:
            pairs = zip(rows, columns, strict=True)
            stack += [
                (
                    level - 1,
                    left_nodes[i],
                    right_nodes[j],
                    words[common_bits[i, j] != 0],
                )
                for i, j in pairs
            ]
    return tuple(np.concatenate(matches, axis=1))


def _build_bitmaps(
    tokens: np.ndarray, set_ids: np.ndarray, n_sets: int, split: int
) -> np.ndarray:
    """Build one row of 64-bit words per set, with a dedicated bit for every token that a pair can share."""
    _, token_ids, token_counts = np.unique(
        tokens, return_inverse=True, return_counts=True
    )
    left_counts = np.bincount(token_ids[set_ids < split], minlength=len(token_counts))
    has_bit = (
        token_counts > 1
        if split == n_sets
        else (left_counts > 0) & (left_counts < token_counts)
    )
    n_words = -(-int(has_bit.sum()) // 64)
    bit_indices = (
        set_ids.astype(np.int64) * (64 * n_words) + (np.cumsum(has_bit) - 1)[token_ids]
    )[has_bit[token_ids]]
    bitmaps = np.zeros(n_sets * n_words, np.uint64)
    np.bitwise_or.at(
        bitmaps, bit_indices >> 6, np.uint64(1) << (bit_indices & 63).astype(np.uint64)
    )
    return bitmaps.reshape(n_sets, n_words)
