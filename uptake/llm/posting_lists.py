"""Approximate maximum inner product search with balanced posting lists (Chen et al., 2021).

Each vector is assigned to the posting list of its nearest centroid, and boundary vectors are replicated to a few more.
A query traverses a centroid graph and probes the lists within a distance ratio of its nearest centroid. The required
ratio depends on the data, so it is calibrated by measuring recall against brute force on a sample of the queries.

Vectors are scaled into the unit ball and augmented with one coordinate that puts them on the unit sphere, where the
largest inner product corresponds to the smallest distance. Scores are always computed from the original vectors.
"""

from __future__ import annotations

import logging
import math
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_prepend,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    exists,
    explode,
    flatten,
    floor,
    forall,
    get,
    isnotnull,
    isnull,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    spark_partition_id,
    sqrt,
    struct,
    xxhash64,
    zip_with,
)

from uptake.functions.arrays import to_list_column, to_matrix, run_starts
from uptake.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    assign_posting_lists,
    l2_normalize,
)
from uptake.llm.joins import lookup_join
from uptake.llm.kernels import lengths_to_offsets
from uptake.llm.samples import hash_sample
from uptake.llm.text import let
from uptake.operators.batches import map_batches
from uptake.operators.ordering import get_top_rows
from uptake.sources.storage import truncate_lineage

logger = logging.getLogger(__name__)

# Scores are negated so that an ascending sort puts the nearest hits first and breaks ties by id.
_HITS_SCHEMA = (
    "query_id bigint, hits array<struct<negated_score: double, vec_id: bigint>>"
)
_SAMPLED_VECTORS_PER_LIST = 8
_SCORES_PER_CHUNK = 2**20
_RATIOS = [*(1 + 2 ** (power / 8) for power in range(-160, 33)), math.inf]


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building and searching a posting list index.

    Centroids are fitted on a sample of at most `sample_values` scalar values, which bounds per-task memory.

    An index of N vectors has about sqrt(N) lists, limited by the sample size. A vector belongs to at most `max_lists`.
    A task holds about `tile_rows` queries and as many vectors at a time. Shorter lists share a tile with neighbouring
    lists, so a query is shuffled to them only once, and longer lists are split across several tiles.
    """

    sample_values: int = 2**23
    max_lists: int = 4
    boundary_ratio: float = 1.1
    tile_rows: int = 8192
    calibration_queries: int = 256
    seed: int = 0


@dataclass(frozen=True)
class PostingIndex:
    """An inverted index of vectors.

    `entries` has the ``vec_id``, ``vector`` and posting ``lists`` of each vector. `graph` is None for an empty index.
    """

    entries: DataFrame
    graph: CentroidGraph | None
    settings: IndexSettings

    def search(
        self, queries: DataFrame, count: int, target_recall: float = 0.96
    ) -> DataFrame:
        """Return the `count` approximate nearest neighbours of each query.

        The result has ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact ``score``.

        `queries` is filtered and deduplicated as in `build_index`. A query never matches its own id, and matches all
        other vectors if there are at most `count`. Ties go to the smaller id. The result is empty if there are no
        queries or no vectors.
        """
        if self.graph is None:
            return _ranked(
                self.entries.sparkSession.createDataFrame([], _HITS_SCHEMA), count, 1
            )
        queries = truncate_lineage(
            _get_distinct_valid_vectors(queries, self.graph.centroids.shape[1] - 1)
        )
        ratio, recall = self.calibrate(queries, count, target_recall)
        logger.info(
            "a distance ratio of %.4f finds %.3f of the sampled queries' nearest vectors",
            ratio,
            recall,
        )
        graph_bc = queries.sparkSession.sparkContext.broadcast(self.graph)

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                lists = [
                    graph_bc.value.lists_for(point, ratio, count + 1)
                    for point in _augment_query_vectors(_to_vector_matrix(batch))
                ]
                yield batch.append_column(
                    "lists", pa.array(lists, pa.list_(pa.int64()))
                )

        def search_tile(query_tile: pa.Table, entry_tile: pa.Table) -> pa.Table:
            query_rows = _group_rows_by_list(query_tile)
            entry_rows = _group_rows_by_list(entry_tile)
            blocks = [
                (query_rows[list_id], entry_rows[list_id])
                for list_id in query_rows
                if list_id in entry_rows
            ]
            return _build_hits_table(
                query_tile, _find_top_k_matches(query_tile, entry_tile, blocks, count)
            )

        entries = drop_excess_duplicates(self.entries, count)
        tile_rows = self.settings.tile_rows
        n_postings = entries.agg(F.sum(F.size("lists"))).first()[0]
        lists_per_shard = max(tile_rows * len(self.graph.centroids) // n_postings, 1)
        query_tiles, entry_tiles = _group_by_tile(
            truncate_lineage(_with_posting_lists(queries, route_queries)),
            entries,
            lists_per_shard,
            tile_rows,
        )
        return _ranked(
            query_tiles.cogroup(entry_tiles).applyInArrow(search_tile, _HITS_SCHEMA),
            count,
            self.settings.max_lists,
        )

    def calibrate(
        self, queries: DataFrame, count: int, target_recall: float
    ) -> tuple[float, float]:
        """Return the smallest distance ratio reaching `target_recall` on a sample of valid queries, and its recall."""
        sample = _drawn(queries, self.settings.calibration_queries, self.settings.seed)
        # At most `count` rows per sampled query are broadcast and collected.
        exact_neighbours = broadcast(exact_knn_search(sample, self.entries, count))
        ground_truth = (
            self.entries.join(exact_neighbours, "vec_id")
            .select("query_id", "lists")
            .collect()
        )
        if not ground_truth:
            return _RATIOS[0], 1.0
        points = dict(
            zip(
                sample["vec_id"].to_pylist(),
                _augment_query_vectors(_to_vector_matrix(sample)),
                strict=True,
            )
        )

        def compute_recall(ratio: float) -> float:
            probed = {
                query_id: set(self.graph.lists_for(point, ratio, count + 1))
                for query_id, point in points.items()
            }
            return sum(
                not probed[row.query_id].isdisjoint(row.lists) for row in ground_truth
            ) / len(ground_truth)

        ratio = _RATIOS[
            bisect_left(_RATIOS, target_recall, hi=len(_RATIOS) - 1, key=compute_recall)
        ]
        return ratio, compute_recall(ratio)


def build_index(
    embeddings: DataFrame, settings: IndexSettings = IndexSettings()
) -> PostingIndex:
    """Index every valid ``embedding`` by its ``vec_id``.

    Rows are skipped if the id is null, or if the vector is null, empty, all zeros, not of the most common dimension, or
    contains a null or non-finite value. Rows are deduplicated by id, keeping the first vector in sort order. Other
    columns are ignored.
    """
    length_counts = (
        _filter_valid_vectors(embeddings)
        .groupBy(F.size("vector").alias("length"))
        .count()
    )
    most_common = length_counts.orderBy(desc("count"), "length").first()
    if most_common is None:
        return PostingIndex(_filter_valid_vectors(embeddings), None, settings)
    vectors = truncate_lineage(
        _get_distinct_valid_vectors(embeddings, most_common.length)
    )
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, value: acc + F.pow(value, 2)
    )
    n_vectors, max_norm = vectors.agg(F.count("*"), sqrt(F.max(squared_norm))).first()

    sample_size = max(settings.sample_values // most_common.length, 1)
    points = np.unique(
        _augment_index_vectors(
            _to_vector_matrix(_drawn(vectors, sample_size, settings.seed)), max_norm
        ),
        axis=0,
    )
    n_lists = max(
        min(math.isqrt(n_vectors), len(points) // _SAMPLED_VECTORS_PER_LIST), 1
    )
    centroids = fit_balanced_centroids(points, n_lists, settings.seed)
    centroids_bc = vectors.sparkSession.sparkContext.broadcast(centroids)

    def assign_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            augmented = _augment_index_vectors(_to_vector_matrix(batch), max_norm)
            lists = assign_posting_lists(
                augmented,
                centroids_bc.value,
                settings.max_lists,
                settings.boundary_ratio,
            )
            yield batch.append_column(
                "lists", to_list_column(lists[lists >= 0], (lists >= 0).sum(axis=1))
            )

    entries = truncate_lineage(_with_posting_lists(vectors, assign_lists))
    counts_by_list = dict(entries.groupBy(col("lists")[0]).count().collect())
    primary_counts = np.array(
        [counts_by_list.get(list_id, 0) for list_id in range(n_lists)]
    )
    return PostingIndex(entries, CentroidGraph.of(centroids, primary_counts), settings)


def exact_knn_search(queries: pa.Table, vectors: DataFrame, count: int) -> DataFrame:
    """Run a brute-force search for `queries` that fit in memory, returning the same columns as `PostingIndex.search`.

    Each task keeps a running top-k and emits one row per query, regardless of how many vectors it reads.
    """
    queries_bc = vectors.sparkSession.sparkContext.broadcast(queries)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_k = _merge_top_k([], count)
        for batch in batches:
            full_block = np.arange(len(queries_bc.value)), np.arange(len(batch))
            top_k = _merge_top_k(
                [
                    top_k,
                    _find_top_k_matches(
                        queries_bc.value, pa.table(batch), [full_block], count
                    ),
                ],
                count,
            )
        yield from _build_hits_table(queries_bc.value, top_k).to_batches()

    return _ranked(
        map_batches(vectors.select("vec_id", "vector"), search_partition, _HITS_SCHEMA),
        count,
        1,
    )


def drop_excess_duplicates(entries: DataFrame, count: int) -> DataFrame:
    """Drop duplicate vectors that cannot be among the `count` nearest neighbours of any query.

    Duplicates tie for every query, and ties go to the smaller id. One of them may be the query itself, so only the
    first ``count + 1`` can ever be returned. Dropping the rest leaves results unchanged and avoids all-pairs comparison
    within a large group of duplicates. Vectors are identified by a 128-bit hash.
    """
    hashes = [xxhash64(lit(seed), "vector").alias(f"hash_{seed}") for seed in range(2)]
    keyed = entries.withColumn("copy_of", struct(*hashes))
    top_rows = get_top_rows(
        keyed.select("copy_of", "vec_id"), ["copy_of"], ["vec_id"], count + 1
    )
    cutoffs = top_rows.filter(col("rank") == count + 1).select(
        "copy_of", col("vec_id").alias("last_id")
    )
    within_cutoff = isnull("last_id") | (col("vec_id") <= col("last_id"))
    return (
        lookup_join(keyed, cutoffs, "copy_of", "vec_id")
        .filter(within_cutoff)
        .select(entries.columns)
    )


def _filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    vector = col("vector")
    is_finite = forall(
        vector, lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    rows = embeddings.select(
        col("vec_id").cast("bigint").alias("vec_id"), col("embedding").alias("vector")
    )
    return rows.filter(
        isnotnull("vec_id") & is_finite & exists(vector, lambda value: value != 0)
    )


def _get_distinct_valid_vectors(embeddings: DataFrame, dimension: int) -> DataFrame:
    rows = _filter_valid_vectors(embeddings).filter(F.size("vector") == dimension)
    return rows.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _drawn(vectors: DataFrame, size: int, seed: int) -> pa.Table:
    return hash_sample(vectors, xxhash64(lit(seed), "vec_id"), size).toArrow()


def _with_posting_lists(vectors: DataFrame, assign_lists: Callable) -> DataFrame:
    return map_batches(
        vectors,
        assign_lists,
        vectors.withColumn("lists", lit(None).cast("array<bigint>")).schema,
    )


def _group_by_tile(
    queries: DataFrame, entries: DataFrame, lists_per_shard: int, tile_rows: int
) -> tuple[GroupedData, GroupedData]:
    """Group both sides by shard and tile, so that each query-vector pair in a shard appears in exactly one cogroup."""

    def count_parts(df: DataFrame, part_col: str) -> DataFrame:
        return (
            _explode_by_shard(df, lists_per_shard)
            .groupBy("shard")
            .agg(ceil(F.count("*") / tile_rows).alias(part_col))
        )

    # Safe to broadcast: there is at most one row per list, and the sample size bounds the number of lists.
    grid = broadcast(
        truncate_lineage(
            count_parts(queries, "query_part").join(
                count_parts(entries, "entry_part"), "shard"
            )
        )
    )

    def assign_tiles(df: DataFrame, salt_col: str, replica_col: str) -> GroupedData:
        return (
            _explode_by_shard(df, lists_per_shard)
            .join(grid, "shard")
            .withColumn(salt_col, pmod(xxhash64("vec_id"), salt_col))
            .withColumn(replica_col, explode(sequence(lit(0), col(replica_col) - 1)))
            .groupBy("shard", "query_part", "entry_part")
        )

    return assign_tiles(queries, "query_part", "entry_part"), assign_tiles(
        entries, "entry_part", "query_part"
    )


def _explode_by_shard(vectors: DataFrame, lists_per_shard: int) -> DataFrame:
    """Return one row per vector and ``shard`` (a range of consecutive lists), with its ``lists`` in that shard."""

    def get_shard(list_id: Column) -> Column:
        return floor(list_id / lists_per_shard)

    def split_by_shard(lists: Column) -> Column:
        def split_at(stops: Column) -> Column:
            starts = F.slice(array_prepend(stops, 0), 1, F.size(stops))
            return zip_with(
                starts,
                stops,
                lambda start, stop: F.slice(lists, start + 1, stop - start),
            )

        def is_shard_boundary(stop: Column) -> Column:
            return ~get_shard(lists[stop - 1]).eqNullSafe(get_shard(get(lists, stop)))

        return let(
            F.filter(sequence(lit(1), F.size(lists)), is_shard_boundary), split_at
        )

    rows = vectors.select(
        "vec_id",
        "vector",
        explode(let(sort_array("lists"), split_by_shard)).alias("lists"),
    )
    return rows.withColumn("shard", get_shard(col("lists")[0]))


def _group_rows_by_list(rows: pa.Table) -> dict[int, np.ndarray]:
    lists = rows["lists"].combine_chunks()
    list_ids = lists.flatten().to_numpy()
    row_indices = lists.value_parent_indices().to_numpy()
    order = np.argsort(list_ids, kind="stable")
    starts = run_starts(list_ids[order])
    return dict(
        zip(
            list_ids[order[starts]].tolist(),
            np.split(row_indices[order], starts)[1:],
            strict=True,
        )
    )


class _Matches(NamedTuple):
    """Parallel arrays of query row indices, matched vector ids and scores."""

    rows: np.ndarray
    ids: np.ndarray
    scores: np.ndarray

    def take(self, indexer: np.ndarray) -> _Matches:
        return _Matches(*(values[indexer] for values in self))

    def best(self, count: int) -> _Matches:
        """Return the top `count` distinct matches per query, sorted by query and then by rank."""
        ordered = self.take(np.lexsort((self.ids, -self.scores, self.rows)))
        distinct = ordered.take(
            np.union1d(run_starts(ordered.rows), run_starts(ordered.ids))
        )
        ranks = (
            np.arange(len(distinct.rows))
            - lengths_to_offsets(np.bincount(distinct.rows))[distinct.rows]
        )
        return distinct.take(ranks < count)


def _merge_top_k(parts: Iterable[_Matches], count: int) -> _Matches:
    empty = _Matches(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
    return _Matches(*map(np.concatenate, zip(empty, *parts, strict=True))).best(count)


def _find_top_k_matches(
    queries: pa.Table,
    candidates: pa.Table,
    blocks: Iterable[tuple[np.ndarray, np.ndarray]],
    count: int,
) -> _Matches:
    """Return the top `count` candidates per query. Each block holds the query and candidate row indices to compare."""
    query_ids = queries["vec_id"].to_numpy()
    candidate_ids = candidates["vec_id"].to_numpy()
    query_matrix = _to_vector_matrix(queries)
    candidate_matrix = _to_vector_matrix(candidates)
    matches = []
    for query_rows, candidate_rows in blocks:
        chunk_size = max(_SCORES_PER_CHUNK // len(candidate_rows), 1)
        for start in range(0, len(query_rows), chunk_size):
            chunk = query_rows[start : start + chunk_size]
            non_self_mask = query_ids[chunk, None] != candidate_ids[candidate_rows]
            rows, columns, scores = _find_top_k_candidates(
                query_matrix[chunk],
                candidate_matrix[candidate_rows],
                non_self_mask,
                count,
            )
            matches.append(
                _Matches(
                    chunk[rows], candidate_ids[candidate_rows[columns]], scores
                ).best(count)
            )
    return _merge_top_k(matches, count)


def _build_hits_table(queries: pa.Table, top_k: _Matches) -> pa.Table:
    query_ids = queries["vec_id"].to_numpy()
    hits = pa.StructArray.from_arrays(
        [0.0 - top_k.scores, top_k.ids], names=["negated_score", "vec_id"]
    )
    offsets = lengths_to_offsets(
        np.bincount(top_k.rows, minlength=len(query_ids))
    ).astype(np.int32)
    return pa.table(
        {"query_id": query_ids, "hits": pa.ListArray.from_arrays(offsets, hits)}
    )


def _find_top_k_candidates(
    queries: np.ndarray, candidates: np.ndarray, non_self_mask: np.ndarray, count: int
) -> tuple[np.ndarray, ...]:
    """Return the row, column and exact score of every pair that may be in the top `count` of its row."""
    approx_scores = np.where(non_self_mask, queries @ candidates.T, -np.inf)
    # Rounding in a matrix product varies by position, so it is only used to shortlist candidates. Their scores are
    # then recomputed by summing in coordinate order, so that identical vectors tie exactly regardless of position.
    kth_score = np.partition(
        approx_scores, kth := max(len(candidates) - count, 0), axis=1
    )[:, kth]
    tolerance = (
        1e-11
        * np.linalg.norm(queries, axis=1)
        * np.linalg.norm(candidates, axis=1).max()
    )
    rows, columns = np.nonzero(
        non_self_mask & (approx_scores >= (kth_score - tolerance)[:, None])
    )
    return (
        rows,
        columns,
        sum(q[rows] * c[columns] for q, c in zip(queries.T, candidates.T, strict=True)),
    )


def _ranked(hits: DataFrame, count: int, max_occurrences: int) -> DataFrame:
    """Merge and rank hits in two bounded aggregation stages. A vector may appear `max_occurrences` times per query."""

    def merge_hits(hit_lists: Column) -> Column:
        top_hits = F.slice(
            sort_array(flatten(collect_list(hit_lists))), 1, count * max_occurrences
        )
        return F.slice(array_distinct(top_hits), 1, count).alias("hits")

    n_buckets = math.isqrt(
        int(hits.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return (
        hits.groupBy("query_id", spark_partition_id() % n_buckets)
        .agg(merge_hits(col("hits")))
        .groupBy("query_id")
        .agg(merge_hits(col("hits")))
        .select("query_id", posexplode("hits").alias("place", "hit"))
        .select(
            "query_id",
            (col("place") + 1).alias("rank"),
            "hit.vec_id",
            (0.0 - col("hit.negated_score")).alias("score"),
        )
    )


def _to_vector_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return to_matrix(pa.table(rows)["vector"].combine_chunks()).astype(np.float64)


def _augment_index_vectors(vectors: np.ndarray, max_norm: float) -> np.ndarray:
    scaled = vectors / max_norm
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )


def _augment_query_vectors(vectors: np.ndarray) -> np.ndarray:
    return np.pad(l2_normalize(vectors), [(0, 0), (0, 1)])
