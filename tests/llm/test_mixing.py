"""Tests for source mixing: targets against a reference allocation, and sampling invariants."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    Doc,
    to_sorted_tuples,
    has_python_operator,
    load_docs,
    table,
    with_conflicting_columns,
    words,
)
from tests.support import to_pandas
from uptake.llm import jobs, joins
from uptake.llm.mixing import MixSettings, mix_documents, plan_mix, weights_by_name

SOURCES = ["Z", "a", "b", "é", "～", "😀", "", None]
DOCS = [
    *(
        Doc(i, "w " * random.Random(i).randint(0, 60), source=SOURCES[min(i % 11, 7)])
        for i in range(300)
    ),
    Doc(300, "", source="wordless"),
    *EDGE_CASE_DOCS,
]


def compute_expected_targets(docs: list[Doc]) -> dict[str | None, tuple[int, float]]:
    sizes = Counter()
    for doc in docs:
        sizes[doc.source] += len(words(doc.text))
    weights = {
        source: (5, 2, 1)[i % 3]
        for i, source in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))
    }
    capped = {}
    while True:
        remaining_budget, uncapped_weight = 1.5 * sizes.total() - sum(
            capped.values()
        ), sum(weights[s] for s in sizes if s not in capped)
        allocations = {
            source: remaining_budget * weights[source] / uncapped_weight
            for source in sizes
            if source not in capped
        }
        if not (
            newly_capped := {
                source: 2 * sizes[source]
                for source, allocation in allocations.items()
                if allocation > 2 * sizes[source]
            }
        ):
            return {
                source: (sizes[source], target)
                for source, target in (capped | allocations).items()
            }
        capped |= newly_capped


def assert_meets_targets(rows: list, docs: list[Doc]) -> None:
    assert to_sorted_tuples(row[:2] for row in rows) == to_sorted_tuples(
        (doc.doc_id, len(words(doc.text))) for doc in docs
    )
    for source, (size, target) in compute_expected_targets(docs).items():
        source_rows = [row for row in rows if row.source == source]
        assert all(
            (row.source_size, row.target) == (size, pytest.approx(target))
            for row in source_rows
        )
        assert all(
            row.taken == row.copies * row.size and 0 <= row.copies <= 2
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )


@pytest.fixture(scope="module")
def plan(spark):
    return plan_mix(
        with_conflicting_columns(table(spark, DOCS)), jobs.TRAINING_MIX
    ).collect()


def test_sources_meet_targets_with_edge_cases_and_conflicting_columns(plan):
    assert_meets_targets(plan, DOCS)


def test_mix_matches_plan_when_repartitioned_and_broadcast_is_disabled(
    spark, plan, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    docs_df = with_conflicting_columns(table(spark, DOCS[::-1])).repartition(5)
    mixed_df = mix_documents(docs_df, jobs.TRAINING_MIX)
    assert mixed_df.columns == docs_df.columns and not has_python_operator(mixed_df)
    expected = [(row.doc_id, row.size) for row in plan for _ in range(row.copies)]
    assert to_sorted_tuples(
        (row.doc_id, len(words(row.text))) for row in mixed_df.collect()
    ) == to_sorted_tuples(expected)


def test_sample_has_fixed_size_and_matches_inclusion_probabilities(spark):
    docs_df = spark.range(9000).selectExpr(
        "id as doc_id", "'a b' as text", "if(id < 6000, 'a', 'unnamed') as source"
    )
    docs_df = docs_df.withColumn(
        "liked", lit([0.0, float("nan"), 7.0])[(col("doc_id") % 3).cast("int")]
    )
    result = to_pandas(
        plan_mix(
            docs_df,
            MixSettings(weights_by_name({"a": 1}), volume=1.0, preference="liked"),
        )
    )
    assert dict(result.groupby("source").copies.sum()) == {"a": 9000, "unnamed": 0}
    observed_rates = (
        result[result.source == "a"].groupby("inclusion").copies.mean() - 1
    ).to_dict()
    assert observed_rates == pytest.approx(
        {0.375: 0.375, 0.5: 0.5, 0.625: 0.625}, abs=0.035
    )


def test_job_meets_targets(spark, data_dir):
    assert_meets_targets(
        jobs.source_mix(spark, data_dir).collect(), load_docs(data_dir)
    )


def test_empty_input_returns_no_rows(spark):
    assert plan_mix(table(spark, []), jobs.TRAINING_MIX).collect() == []
