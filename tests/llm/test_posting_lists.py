"""Tests for the approximate nearest neighbour index against brute-force search."""

import math
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tests.support import configured
from uptake.llm import jobs, joins, posting_lists
from uptake.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    assign_posting_lists,
    l2_normalize,
)
from uptake.llm.posting_lists import (
    IndexSettings,
    build_index,
    exact_knn_search,
    drop_excess_duplicates,
)
from uptake.sources.tables import create_local_table

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<float>"


def compute_recall(rows: list, vectors: np.ndarray, query_ids: range, k: int) -> float:
    """Return recall@k, also checking result order, ranks and scores. A vector's ID is its index in `vectors`."""
    neighbours_by_query = defaultdict(list)
    for row in sorted(rows):
        neighbours_by_query[row.query_id].append(row)
    assert list(neighbours_by_query) == list(query_ids)
    hits = 0
    for query_id, neighbours in neighbours_by_query.items():
        scores = (vectors.astype(np.float64) * vectors[query_id]).sum(axis=1)
        assert [row.rank for row in neighbours] == list(range(1, k + 1))
        assert [(-row.score, row.vec_id) for row in neighbours] == sorted(
            {(-row.score, row.vec_id) for row in neighbours}
        )
        assert [row.score for row in neighbours] == pytest.approx(
            scores[[row.vec_id for row in neighbours]], rel=1e-12
        )
        scores[query_id] = -np.inf
        hits += len(
            set(np.argsort(-scores, kind="stable")[:k])
            & {row.vec_id for row in neighbours}
        )
    return hits / (k * len(query_ids))


def make_clustered_vectors(size: int, dimensions: int = 12) -> np.ndarray:
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(30, dimensions))
    return centres[rng.zipf(1.5, size) % 30] + 0.3 * rng.normal(size=(size, dimensions))


def test_posting_lists_are_balanced_and_only_boundary_vectors_are_replicated():
    points = l2_normalize(make_clustered_vectors(6000))
    centroids = fit_balanced_centroids(points, 60, seed=0)
    assignments = assign_posting_lists(
        points, centroids, max_lists=4, boundary_ratio=1.1
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert (assignments[:, 0] == distances.argmin(axis=1)).all() and np.bincount(
        assignments[:, 0]
    ).max() < 2.5 * 100
    rows, cols = np.nonzero(assignments[:, 1:] >= 0)
    assert (
        len(rows)
        and (
            distances[rows, assignments[rows, cols + 1]]
            <= 1.1 * distances.min(axis=1)[rows] + 1e-9
        ).all()
    )


def test_centroid_graph_finds_posting_lists_within_distance_ratio():
    points = l2_normalize(np.random.default_rng(0).normal(size=(3050, 10)))
    graph = CentroidGraph.of(points[50:], np.ones(3000))
    for point in points[:50]:
        distances = np.linalg.norm(graph.centroids - point, axis=1)
        assert list(graph.lists_for(point, 1.3, 1)) == list(
            np.flatnonzero(distances <= 1.3 * distances.min())
        )
    probed_lists = [
        graph.lists_for(points[0], *limits)
        for limits in [(1, 7), (math.inf, 1), (1, 10**6)]
    ]
    assert list(map(len, probed_lists)) == [7, 3000, 3000]


def test_recall_with_varying_norms_many_duplicates_and_small_tiles(spark):
    vectors = (
        make_clustered_vectors(3000)
        * np.random.default_rng(1).lognormal(0, 0.5, (3000, 1))
    ).astype(np.float32)
    vectors[::3] = 3 * vectors[0]
    embeddings = create_local_table(
        spark, enumerate(vectors.tolist()), EMBEDDING_SCHEMA
    )
    index = build_index(
        embeddings,
        IndexSettings(sample_values=12_000, tile_rows=40, calibration_queries=100),
    )
    assert index.entries.count() == len(vectors)
    rows = index.search(embeddings.filter("vec_id % 10 = 0"), 10).collect()
    assert compute_recall(rows, vectors, range(0, 3000, 10), 10) >= 0.9


@pytest.mark.parametrize("max_broadcast_rows", [0, 100])
def test_dropping_excess_duplicates_does_not_change_results(
    spark, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    vectors = make_clustered_vectors(300)
    vectors[::3] = 3 * vectors[0]
    entries = create_local_table(
        spark, enumerate(vectors.tolist()), EMBEDDING_SCHEMA
    ).toDF("vec_id", "vector")
    pruned_entries = drop_excess_duplicates(entries, 5)
    queries = entries.toArrow()
    assert {row.vec_id for row in pruned_entries.collect()} == set(range(300)) - set(
        range(18, 300, 3)
    )
    assert sorted(exact_knn_search(queries, pruned_entries, 5).collect()) == sorted(
        exact_knn_search(queries, entries, 5).collect()
    )


def test_exact_search_emits_one_row_per_query_and_task_across_arrow_batches(
    spark, monkeypatch
):
    vectors = make_clustered_vectors(300).astype(np.float32)
    entries = (
        create_local_table(spark, enumerate(vectors.tolist()), EMBEDDING_SCHEMA)
        .toDF("vec_id", "vector")
        .repartition(2)
    )
    queries = pa.table({"vec_id": range(7), "vector": vectors[:7].tolist()})
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "11"}):
        assert (
            compute_recall(
                exact_knn_search(queries, entries, 5).collect(), vectors, range(7), 5
            )
            == 1
        )
        monkeypatch.setattr(posting_lists, "_ranked", lambda hits, *_: hits)
        assert exact_knn_search(queries, entries, 5).count() == 2 * 7


def test_results_are_independent_of_tile_size(spark):
    embeddings = create_local_table(
        spark, enumerate(make_clustered_vectors(900).tolist()), EMBEDDING_SCHEMA
    )
    index = build_index(embeddings)
    queries = embeddings.filter("vec_id % 10 = 0")
    split_list_hits, sharded_hits, single_tile_hits = (
        sorted(
            replace(index, settings=IndexSettings(tile_rows=tile_rows))
            .search(queries, 10)
            .collect()
        )
        for tile_rows in (16, 300, 10_000)
    )
    assert (
        len(split_list_hits) == 900
        and split_list_hits == sharded_hits == single_tile_hits
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [math.nan, 1],
        [-math.inf, 1],
        [1, 1, 1],
    ]
    rows = [
        (0, [1, 0]),
        (3, [2, 5]),
        (2, [2, 1]),
        (2, [2, 1]),
        (1, [-1, 0]),
        (1, [9, 9]),
        (None, [5, 5]),
    ]
    conflicting_columns = dict.fromkeys(["vector", "lists", "score"], lit("extra"))
    embeddings = create_local_table(
        spark, [*rows, *enumerate(invalid_vectors, 4)], EMBEDDING_SCHEMA
    ).withColumns(conflicting_columns)
    result = build_index(embeddings).search(
        embeddings.filter("vec_id = 0 or vec_id > 3"), 20
    )
    assert sorted(map(tuple, result.collect())) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 1, -1.0),
    ]
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]


def test_job_meets_recall_target(spark, large_dir):
    vectors = np.stack(
        pq.read_table(f"{large_dir}/embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_numpy()
    )
    rows = jobs.nearest_embeddings(spark, large_dir).collect()
    assert compute_recall(rows, vectors, range(0, len(vectors), 20), 20) >= 0.95


def test_empty_index_empty_queries_or_self_match_only_returns_no_rows(spark):
    empty_df = create_local_table(spark, [], EMBEDDING_SCHEMA)
    single_vector_df = create_local_table(spark, [(0, [1.0])], EMBEDDING_SCHEMA)
    single_vector_index = build_index(single_vector_df)
    assert (
        build_index(empty_df).search(single_vector_df, 5).collect()
        == single_vector_index.search(empty_df, 5).collect()
        == []
    )
    assert single_vector_index.search(single_vector_df, 5).collect() == []
