"""Tests for running totals, ranking and per-group row selection."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, spark_partition_id

from uptake.operators.ordering import (
    SLICE,
    get_latest_rows,
    with_rank,
    with_running_totals,
    assign_slices,
    task_per_slice,
    get_top_rows,
)
from uptake.sources.tables import create_local_table

GROUPS = ["hot", "other", None]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    return [
        (
            rng.choices(GROUPS, [8, 1, 1])[0],
            rng.choice([0, 0, 0, 1, 2]),
            i,
            rng.randrange(9),
        )
        for i in range(900)
    ]


@pytest.fixture(scope="module")
def table(spark, rows):
    return create_local_table(spark, rows, "grp string, score int, id int, amount int")


def sort_group_rows(rows, group):
    return sorted(
        (row for row in rows if row[0] == group), key=lambda row: (-row[1], row[2])
    )


def test_skewed_group_is_split_across_slices(table):
    sizes = (
        assign_slices(table, ["grp"], ["score", "id"])
        .filter("grp = 'hot'")
        .groupBy(SLICE)
        .count()
        .collect()
    )
    assert max(row["count"] for row in sizes) < 200


def test_each_slice_gets_its_own_partition(table):
    assignments = (
        task_per_slice(assign_slices(table, [], ["id"]))
        .select(SLICE, spark_partition_id())
        .collect()
    )
    assert (
        len({slice_id for slice_id, _ in assignments})
        == len({partition_id for _, partition_id in assignments})
        == 8
    )


def test_running_totals_match_sequential_sum(table, rows):
    result = {
        row.id: row
        for row in with_running_totals(
            table, ["grp"], [desc("score"), "id"], ["amount"]
        ).collect()
    }
    assert len(result) == len(rows)
    for group in GROUPS:
        ordered = sort_group_rows(rows, group)
        sums = list(accumulate(row[3] for row in ordered))
        assert [
            (result[row[2]].amount_through, result[row[2]].amount_total)
            for row in ordered
        ] == [(running_total, sums[-1]) for running_total in sums]


def test_global_ranks_have_no_gaps(table, rows):
    result = sorted(
        with_rank(table, [], [desc("score"), "id"]).collect(),
        key=lambda row: (-row.score, row.id),
    )
    assert [(row.rank, row.group_size) for row in result] == [
        (i + 1, len(rows)) for i in range(len(rows))
    ]


def test_ranking_empty_input_returns_no_rows(table):
    assert with_rank(table.filter("id < 0"), ["grp"], ["id"]).collect() == []


@pytest.mark.parametrize("count", [3, 5000])
def test_top_rows_with_small_and_large_limits(table, rows, count):
    result = get_top_rows(table, ["grp"], [desc("score"), "id"], count).collect()
    expected = {
        (row[2], i + 1)
        for group in GROUPS
        for i, row in enumerate(sort_group_rows(rows, group)[:count])
    }
    assert {(row.id, row.rank) for row in result} == expected


def test_latest_rows_with_extra_aggregate(table, rows):
    latest_df = get_latest_rows(
        table, ["grp"], ["score", "id"], F.sum("amount").alias("amount")
    )
    result = {row.grp: row for row in latest_df.collect()}
    for group in GROUPS:
        group_rows = sort_group_rows(rows, group)
        assert (result[group].score, result[group].id) == max(
            row[1:3] for row in group_rows
        )
        assert result[group].amount == sum(row[3] for row in group_rows)
