"""Near-duplicate clustering with an exact Jaccard similarity join over word shingles, using signature trees.

1. Compute each shingle's document frequency. A shingle found in only one document cannot contribute to an overlap,
   so each set is reduced to its size and its shared shingles. Documents that match on both get the same
   ``twin_key`` and are joined as a single row of the deduplicated `twins` DataFrame.
2. Sort the sets so that similar ones are adjacent, and partition them into trees of bounded weight.
3. Join each tree with itself and with every tree it shares a rare shingle with. Two sufficiently similar sets always
   share one of their rarest few shingles (the prefix filter of Chaudhuri et al.).
4. Traverse each tree pair (`signature_trees`), pruning node pairs by an upper bound on their overlap. This emits each
   set's match count and a spanning forest instead of the pairs. The forests are then merged into connected components.

A cluster that spans many trees would require comparing all of those trees pairwise. Such clusters are first connected
using only within-tree joins, so that comparisons between trees entirely in the same component can be skipped.

Nothing is capped or sampled. Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    md5,
    posexplode,
    shiftrightunsigned,
    size,
    sort_array,
    substring,
    when,
    xxhash64,
    zeroifnull,
)

from uptake.functions.arrays import (
    encode_binary_column,
    decode_binary_column,
    to_list_column,
    run_starts,
)
from uptake.llm.components import connected_components, local_connected_components
from uptake.llm.documents import (
    DOC_KEY,
    DOC_KEY_TYPE,
    exclude_and_deduplicate,
    document_key,
)
from uptake.llm.joins import salted_join
from uptake.llm.kernels import extend_hashes, lengths_to_segment_ids, lengths_to_offsets
from uptake.llm.signature_trees import find_similar_pairs
from uptake.llm.word_blocks import (
    Block,
    BlockSettings,
    KeyCounts,
    map_blocks,
    checkpoint_and_release_shuffles,
    with_corpus_counts,
    build_word_blocks,
)
from uptake.operators.ordering import with_running_totals
from uptake.sources.storage import truncate_lineage

_HASH_BYTES = 8


@dataclass(frozen=True)
class SimilaritySettings:
    """Documents match if their `shingle_words`-word shingles have a Jaccard similarity of at least `min_percent`."""

    shingle_words: int = 5
    min_percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError("shingle_words must be positive, and min_percent 1 to 100")


class TreeLimits(NamedTuple):
    """Approximate maximum number of shingles and sets per tree. An oversized set gets its own tree."""

    shingles: int = 2**18
    sets: int = 2**10


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    blocking: BlockSettings = BlockSettings(),
    tree_size: TreeLimits = TreeLimits(),
) -> DataFrame:
    """Assign each row to a connected component of near duplicates.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the component. `DOC_KEY` is the row's
    document key, and ``component`` is the key of the component's first document.

    Only ASCII letters are lowercased. A text shorter than one shingle is treated as a single shingle; a null, empty or
    blank text has no shingles and matches nothing. Texts are never truncated, and the threshold is inclusive.
    Duplicate rows match each other. ``component_id`` is null only if the component has no non-null id. Other columns
    are ignored, and empty input produces empty output.
    """
    members, unique_sets = _group_identical_sets(
        _build_shared_shingle_sets(docs, similarity, blocking)
    )

    def find_edges(meetings: DataFrame) -> DataFrame:
        return _walk_trees(unique_sets, meetings, similarity).select("first", "root")

    seed_components = connected_components(
        find_edges(_assign_skewed_sets(unique_sets, tree_size))
    ).toDF("first", "component")
    remaining_edges = find_edges(
        _assign_candidate_tree_pairs(
            unique_sets,
            _summarize_sets(unique_sets).join(seed_components, "first", "left"),
            tree_size,
        )
    )
    set_components = (
        unique_sets.join(
            connected_components(seed_components.union(remaining_edges)).toDF(
                "first", "component"
            ),
            "first",
            "left",
        )
        .filter(isnotnull("component") | _is_group_self_similar(similarity))
        .select("twin_key", coalesce("component", "first").alias("component"))
    )
    return (
        salted_join(members, set_components, "twin_key", DOC_KEY, "left")
        .withColumn("component", coalesce("component", DOC_KEY))
        .select(
            f"{DOC_KEY}.doc_id",
            "n_shingles",
            col("component.doc_id").alias("component_id"),
            DOC_KEY,
            "component",
        )
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep the row with the smallest id in each `cluster_near_duplicates` component, preserving all columns."""
    return exclude_and_deduplicate(
        docs,
        cluster_near_duplicates(docs, similarity).filter(
            col(DOC_KEY) != col("component")
        ),
    )


def count_near_duplicates(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    blocking: BlockSettings = BlockSettings(),
    tree_size: TreeLimits = TreeLimits(),
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``n_links``, the number of other matching rows, for each row.

    Input is handled as in `cluster_near_duplicates`. Unlike clustering, counting must find every matching pair, so
    its cost is quadratic in the number of distinct ``twin_key`` values in the largest cluster.
    """
    members, unique_sets = _group_identical_sets(
        _build_shared_shingle_sets(docs, similarity, blocking)
    )
    assignments = _assign_candidate_tree_pairs(
        unique_sets,
        _summarize_sets(unique_sets).withColumn(
            "component", lit(None).cast(DOC_KEY_TYPE)
        ),
        tree_size,
    )
    cross_group_counts = (
        _walk_trees(unique_sets, assignments, similarity)
        .groupBy("first")
        .agg(F.sum("n_links").alias("outside"))
    )
    n_links = zeroifnull("outside") + when(
        _is_group_self_similar(similarity), col("n_rows") - 1
    ).otherwise(0)
    counts = unique_sets.join(cross_group_counts, "first", "left").select(
        "twin_key", n_links.alias("n_links")
    )
    doc_counts = salted_join(members, counts, "twin_key", DOC_KEY, "left")
    return doc_counts.select(
        f"{DOC_KEY}.doc_id", "n_shingles", zeroifnull("n_links").alias("n_links")
    )


class _Shingles(NamedTuple):
    """A block's sorted distinct shingle `hashes`, with each document's shingles as sorted indices in `numbers`."""

    hashes: np.ndarray
    owners: np.ndarray
    numbers: np.ndarray


def _extract_shingles(block: Block, width: int) -> _Shingles:
    doc_indices = lengths_to_segment_ids(block.lengths)
    words_left = np.cumsum(block.lengths)[doc_indices] - np.arange(len(doc_indices))
    word_hashes = np.pad(block.word_hashes[block.ids], (0, width))
    hashes = word_hashes[: len(doc_indices)]
    for offset in range(1, width):
        hashes = np.where(
            words_left > offset,
            extend_hashes(hashes, word_hashes[offset : offset + len(doc_indices)]),
            hashes,
        )
    is_complete = words_left >= np.minimum(block.lengths, width)[doc_indices]

    unique_hashes, shingle_ids = np.unique(hashes[is_complete], return_inverse=True)
    packed_pairs = np.sort(
        doc_indices[is_complete].astype(np.int64) << 32 | shingle_ids
    )
    packed_pairs = packed_pairs[run_starts(packed_pairs)]
    return _Shingles(unique_hashes, packed_pairs >> 32, packed_pairs & 0xFFFFFFFF)


def _build_shared_shingle_sets(
    docs: DataFrame, similarity: SimilaritySettings, blocking: BlockSettings
) -> DataFrame:
    """Return each row's `DOC_KEY`, ``n_shingles`` and, if there are enough for a match, sorted ``shared`` shingles.

    ``rarest`` is the set's prefix for prefix filtering: it overlaps the prefix of every similar set. ``crowd`` is the
    highest document frequency in the prefix.
    """

    def count_shingles(block: Block) -> KeyCounts:
        shingles = _extract_shingles(block, similarity.shingle_words)
        return KeyCounts(shingles.hashes, np.bincount(shingles.numbers))

    def build_sets(block: Block) -> dict:
        hashes, doc_indices, shingle_ids = _extract_shingles(
            block, similarity.shingle_words
        )
        doc_freqs = block.corpus_counts[shingle_ids]
        sizes = np.bincount(doc_indices, minlength=len(block.lengths))
        min_overlap = -(-sizes * similarity.min_percent // 100)
        n_shared = np.bincount(doc_indices[doc_freqs > 1], minlength=len(sizes))
        n_shared[n_shared < min_overlap] = 0

        keep_mask = (doc_freqs > 1) & (n_shared > 0)[doc_indices]
        doc_indices = doc_indices[keep_mask]
        doc_freqs = doc_freqs[keep_mask]
        shared = hashes[shingle_ids[keep_mask]].view(np.int64)
        prefix_lengths = np.where(n_shared > 0, n_shared - min_overlap + 1, 0)
        prefix_indices = np.lexsort((doc_freqs, doc_indices))[
            np.arange(len(doc_indices)) - lengths_to_offsets(n_shared)[doc_indices]
            < prefix_lengths[doc_indices]
        ]
        max_prefix_freqs = np.zeros_like(sizes)
        np.maximum.at(
            max_prefix_freqs, doc_indices[prefix_indices], doc_freqs[prefix_indices]
        )
        return {
            DOC_KEY: block.tags,
            "n_shingles": sizes,
            "n_shared": n_shared,
            "shared": encode_binary_column(shared.astype(">i8"), n_shared),
            "rarest": to_list_column(shared[prefix_indices], prefix_lengths),
            "crowd": max_prefix_freqs,
        }

    blocks = with_corpus_counts(
        build_word_blocks(docs, document_key(), blocking), [count_shingles], blocking
    )
    schema = f"{DOC_KEY} {DOC_KEY_TYPE}, n_shingles bigint, n_shared bigint, shared binary, rarest array<bigint>, crowd bigint"
    set_key = when(col("n_shared") > 0, concat(md5("shared"), col("n_shingles")))
    return checkpoint_and_release_shuffles(
        map_blocks(blocks, build_sets, schema).withColumn("twin_key", set_key)
    )


def _group_identical_sets(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate shingle sets by ``twin_key``.

    Returns the document-to-key mapping and the unique sets, each with its ``first`` document and ``n_rows``.
    """
    set_columns = [
        any_value(name).alias(name)
        for name in ("n_shingles", "n_shared", "shared", "rarest", "crowd")
    ]
    unique_sets = sets.dropna(subset="twin_key").groupBy("twin_key")
    unique_sets = unique_sets.agg(
        F.min(DOC_KEY).alias("first"), count("*").alias("n_rows"), *set_columns
    )
    return sets.select(DOC_KEY, "n_shingles", "twin_key"), truncate_lineage(unique_sets)


def _is_group_self_similar(similarity: SimilaritySettings) -> Column:
    """Return whether documents with the same ``twin_key`` meet the similarity threshold with each other."""
    return 100 * col("n_shared") >= similarity.min_percent * (
        2 * col("n_shingles") - col("n_shared")
    )


def _walk_trees(
    twins: DataFrame, meetings: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Run the similarity join on the unique sets in `twins`, using the tree pair assignments in `meetings`.

    Returns one row per matched set and tree pair, with its ``first`` document, ``n_links`` and spanning forest ``root``.
    """

    def join_tree_pair(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        tree_ids, sizes, n_rows = (
            table[name].to_numpy() for name in ("tree", "n_shingles", "n_rows")
        )
        tokens, lengths = decode_binary_column(
            table["shared"].combine_chunks(), np.uint64
        )
        left, right = find_similar_pairs(
            tokens,
            lengths,
            sizes,
            int((tree_ids == tree_ids[0]).sum()),
            similarity.min_percent,
        )

        n_links = np.zeros(len(table), np.int64)
        np.add.at(n_links, left, n_rows[right])
        np.add.at(n_links, right, n_rows[left])
        keys = pa.Table.from_struct_array(table["first"])
        key_order = pc.sort_indices(
            keys, [(name, "ascending") for name in keys.column_names]
        ).to_numpy()
        rank = np.argsort(key_order)
        roots = key_order[
            local_connected_components(len(table), rank[left], rank[right])[rank]
        ]
        forest = pa.table(
            {
                "first": table["first"],
                "root": table["first"].take(roots),
                "n_links": n_links,
            }
        )
        return forest.filter(n_links > 0)

    return (
        twins.select("twin_key", "first", "n_rows", "n_shingles", "shared")
        .join(meetings, "twin_key")
        .withColumns(
            {"low": least("tree", "partner"), "high": greatest("tree", "partner")}
        )
        .groupBy("low", "high")
        .applyInArrow(
            join_tree_pair, f"first {DOC_KEY_TYPE}, root {DOC_KEY_TYPE}, n_links bigint"
        )
    )


def _summarize_sets(twins: DataFrame) -> DataFrame:
    """Replace each set's shingles with their minimum and maximum hash, which similar sets usually share."""
    min_hash, max_hash = (
        substring("shared", start, _HASH_BYTES) for start in (1, -_HASH_BYTES)
    )
    return twins.withColumns(
        {"smallest_hash": min_hash, "largest_hash": max_hash}
    ).drop("shared", "rarest")


def _set_weight(tree_size: TreeLimits) -> Column:
    return greatest("n_shared", lit(tree_size.shingles // tree_size.sets))


def _assign_trees(
    summaries: DataFrame, order: Sequence[str], tree_size: TreeLimits
) -> DataFrame:
    """Add each set's cumulative weight in `order` as ``place``, and the ``tree`` that contains its midpoint."""
    totals = with_running_totals(
        summaries.withColumn("weight", _set_weight(tree_size)),
        [],
        [*order, "twin_key"],
        ["weight"],
    )
    position = col("weight_through")
    return totals.withColumns(
        {
            "place": position,
            "tree": floor((position - col("weight") / 2) / tree_size.shingles),
        }
    )


def _assign_skewed_sets(twins: DataFrame, tree_size: TreeLimits) -> DataFrame:
    """Assign each set whose candidates would overflow one tree to two trees, each with itself as ``partner``.

    The two assignments are randomized independently among likely duplicates, so a cluster of any size is connected
    within a few hops between trees.
    """
    skewed_sets = (
        _summarize_sets(twins)
        .filter(col("crowd") * _set_weight(tree_size) > tree_size.shingles)
        .select(
            "twin_key",
            "n_shared",
            posexplode(array("smallest_hash", "largest_hash")).alias("end", "hash"),
        )
        .withColumn("draw", xxhash64("end", "twin_key"))
    )
    assigned_sets = _assign_trees(skewed_sets, ["end", "hash", "draw"], tree_size)
    return assigned_sets.select(
        "twin_key", "place", "tree", col("tree").alias("partner")
    )


def _assign_candidate_tree_pairs(
    twins: DataFrame, summaries: DataFrame, tree_size: TreeLimits
) -> DataFrame:
    """Return each set's ``place`` and ``tree``, once per ``partner`` tree that has a set with an overlapping prefix.

    Trees entirely within the same known ``component`` share a negative group id (``camp``) and are not compared with
    each other. Every other tree forms its own group.
    """
    component_hash = xxhash64(coalesce("component", "first"))
    tree_window = Window.partitionBy("tree")
    is_single_component = F.min(component_hash).over(tree_window) == F.max(
        component_hash
    ).over(tree_window)
    group_id = when(
        is_single_component, -1 - shiftrightunsigned(component_hash, 1)
    ).otherwise(col("tree"))
    assigned_sets = _assign_trees(
        summaries, ["component", "smallest_hash", "n_shingles"], tree_size
    )
    assignments = truncate_lineage(
        assigned_sets.select("twin_key", "place", "tree", group_id.alias("camp"))
    )

    postings = truncate_lineage(
        twins.join(assignments, "twin_key")
        .select("camp", "tree", "place", explode("rarest").alias("shingle"))
        .groupBy("shingle", "camp", "tree")
        .agg(sort_array(collect_list("place")).alias("places"))
    )
    partners = postings.select(
        "shingle", col("camp").alias("partner_camp"), col("tree").alias("partner")
    )
    within_tree = postings.filter((col("camp") >= 0) & (size("places") > 1)).withColumn(
        "partner", col("tree")
    )
    cross_tree = (
        postings.join(partners.drop("partner").distinct(), "shingle")
        .filter(col("camp") != col("partner_camp"))
        .join(partners, ["shingle", "partner_camp"])
    )
    return (
        within_tree.unionByName(cross_tree.drop("partner_camp"))
        .groupBy("tree", "partner")
        .agg(array_distinct(flatten(collect_set("places"))).alias("places"))
        .select("partner", explode("places").alias("place"))
        .join(assignments.drop("camp"), "place")
    )
