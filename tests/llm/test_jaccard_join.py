"""Test the Jaccard join, signature trees and connected components against brute-force pairwise comparison."""

import random
from itertools import combinations

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    Doc,
    document_order,
    to_sorted_tuples,
    split_lowercase_words,
    generate_text,
    load_docs,
    table,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows
from uptake.llm import jaccard_join, jobs
from uptake.llm.components import connected_components, local_connected_components
from uptake.llm.jaccard_join import (
    SimilaritySettings,
    TreeLimits,
    count_near_duplicates,
    cluster_near_duplicates,
)
from uptake.llm.jobs_sql import NEAR_DUPLICATE_GROUPS
from uptake.llm.signature_trees import find_similar_pairs
from uptake.llm.word_blocks import BlockSettings
from uptake.sources.tables import create_local_table


def are_similar(left: set, right: set, min_percent: int) -> bool:
    overlap = len(left & right)
    return overlap > 0 and 100 * overlap >= min_percent * (
        len(left) + len(right) - overlap
    )


def reference_components(n_nodes: int, edges: list[tuple[int, int]]) -> list[int]:
    labels = list(range(n_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = [low if label == high else label for label in labels]
    return labels


def reference_jaccard_join(
    docs: list[Doc], similarity: SimilaritySettings
) -> list[tuple]:
    docs, shingle_size, min_percent = (
        sorted(docs, key=document_order),
        similarity.shingle_words,
        similarity.min_percent,
    )
    shingle_sets = [
        {
            tuple(tokens[start : start + shingle_size])
            for start in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        }
        for tokens in (split_lowercase_words(doc.text) for doc in docs)
    ]
    pairs = [
        (i, j)
        for i, j in combinations(range(len(docs)), 2)
        if are_similar(shingle_sets[i], shingle_sets[j], min_percent)
    ]
    degrees = np.bincount(np.ravel(pairs), minlength=len(docs)).tolist()
    roots = reference_components(len(docs), pairs)
    return [
        (doc.doc_id, len(shingle_sets[i]), docs[roots[i]].doc_id, degrees[i])
        for i, doc in enumerate(docs)
    ]


def make_near_duplicate_docs() -> list[Doc]:
    rng = random.Random(0)
    base_words = words(generate_text(1, 120))
    long_text = words(generate_text(2, 400))
    texts = [" ".join(long_text[start : start + 100]) for start in range(0, 200, 7)]
    texts += [
        " ".join(
            rng.choice("xy") if rng.random() < 0.012 else word for word in base_words
        )
        for _ in range(90)
    ]
    # Texts with identical shared shingles that match directly, only through a third text, or not at all.
    texts += [f"{generate_text(3, 80)} own{i}" for i in range(4)]
    texts += [
        generate_text(4, 84),
        *(f"{generate_text(4, 84)} {generate_text(40 + i, 13)}" for i in range(3)),
    ]
    texts += [f"{generate_text(5, 84)} {generate_text(50 + i, 13)}" for i in range(3)]
    # Pairs exactly at each similarity threshold, and just below it.
    texts += [
        generate_text(seed, size)
        for seed, sizes in {6: (20, 23), 7: (20, 24), 8: (20, 25)}.items()
        for size in sizes
    ]
    rng.shuffle(texts)
    return [Doc(*id_and_text) for id_and_text in enumerate(texts)]


@settings(deadline=None, max_examples=40)
@given(
    st.integers(0, 10**6),
    st.integers(1, 300),
    st.sampled_from([30, 80, 100]),
    st.booleans(),
)
def test_tree_traversal_finds_exactly_the_similar_pairs(
    seed, n_sets, min_percent, is_self_join
):
    rng = random.Random(seed)
    sets = [
        {i // 9 * 3 + offset for offset in rng.sample(range(7), rng.randint(1, 7))}
        for i in range(n_sets)
    ]
    split = n_sets if is_self_join else rng.randint(1, n_sets)
    sizes = np.array(list(map(len, sets)))
    result = find_similar_pairs(
        np.array([token for tokens in sets for token in tokens]),
        sizes,
        sizes,
        split,
        min_percent,
    )
    pairs = [
        (i, j)
        for i, j in combinations(range(n_sets), 2)
        if split == n_sets or i < split <= j
    ]
    assert sorted(zip(*result, strict=True)) == [
        (i, j) for i, j in pairs if are_similar(sets[i], sets[j], min_percent)
    ]


@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29))))
def test_local_connected_components_match_reference(edges):
    assert local_connected_components(
        30, *np.array(edges, int).reshape(-1, 2).T
    ).tolist() == reference_components(30, edges)


def test_connected_components_on_long_paths_and_star_graph(spark):
    shuffled = random.Random(1).sample(range(20, 40), 20)
    edges = (
        [(node, node + 1) for node in range(12)]
        + list(zip(shuffled, shuffled[1:]))
        + [(99, node) for node in range(50, 100)]
    )
    result = connected_components(
        create_local_table(spark, edges, "a int, b int")
    ).collect()
    roots = reference_components(100, edges)
    assert dict(result) == {node: roots[node] for edge in edges for node in edge}


@pytest.mark.parametrize(
    ("similarity", "blocking", "tree_size"),
    [
        (SimilaritySettings(), BlockSettings(), TreeLimits()),
        (
            SimilaritySettings(4, 85),
            BlockSettings(20_000, 2),
            TreeLimits(shingles=900, sets=20),
        ),
    ],
    ids=["one tree", "many trees"],
)
def test_clusters_match_reference_on_edge_case_inputs(
    spark, similarity, blocking, tree_size
):
    docs = [
        *make_near_duplicate_docs(),
        *EDGE_CASE_DOCS,
        Doc(910, generate_text(904, 59_000)),
    ]
    result = cluster_near_duplicates(
        with_conflicting_columns(table(spark, docs)), similarity, blocking, tree_size
    )
    expected = to_sorted_tuples(
        row[:3] for row in reference_jaccard_join(docs, similarity)
    )
    assert to_sorted_tuples(row[:3] for row in result.collect()) == expected


def test_near_duplicate_counts_match_reference(spark):
    docs = [*make_near_duplicate_docs(), *EDGE_CASE_DOCS]
    result = count_near_duplicates(
        table(spark, docs), tree_size=TreeLimits(shingles=900, sets=20)
    ).collect()
    assert to_sorted_tuples(result) == to_sorted_tuples(
        (*row[:2], row[3]) for row in reference_jaccard_join(docs, SimilaritySettings())
    )


def test_finds_large_cluster_without_comparing_all_tree_pairs(spark, monkeypatch):
    def walk_trees_spy(
        shingle_sets, tree_pair_members, similarity, walk_trees=jaccard_join._walk_trees
    ):
        shuffled_set_counts.append(tree_pair_members.count())
        return walk_trees(shingle_sets, tree_pair_members, similarity)

    shuffled_set_counts = []
    base_words = words(generate_text(1, 300))
    monkeypatch.setattr(jaccard_join, "_walk_trees", walk_trees_spy)
    docs = [
        Doc(
            doc_id,
            " ".join(
                np.delete(base_words, random.Random(doc_id).sample(range(300), 2))
            ),
        )
        for doc_id in range(3000)
    ]
    result = cluster_near_duplicates(
        table(spark, docs), tree_size=TreeLimits(shingles=9000, sets=100)
    ).collect()
    assert [row.component_id for row in result] == [0] * len(docs)
    assert sum(shuffled_set_counts) < 10 * len(docs)


def test_job_matches_brute_force_reference(spark, tiny_dir):
    expected = to_sorted_tuples(
        row[:3]
        for row in reference_jaccard_join(
            load_docs(tiny_dir), SimilaritySettings(4, 85)
        )
    )
    assert (
        to_sorted_tuples(jobs.near_copy_groups(spark, tiny_dir).collect()) == expected
    )


def test_job_matches_reference_sql(spark, data_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(NEAR_DUPLICATE_GROUPS).to_arrow_table()
    assert_same_rows(jobs.near_copy_groups(spark, data_dir), expected)


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(table(spark, [])).collect() == []
