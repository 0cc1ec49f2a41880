"""Tests for feature encoders, covering Spark ML indexing conventions and unseen values."""

import random
from collections import Counter

import pytest

from uptake.functions.sql import nonzero_positions
from uptake.operators.dictionaries import encode_by_frequency
from uptake.operators.encoding import FeatureEncoder, find_low_cardinality_features
from uptake.plans import features
from uptake.sources.tables import create_local_table

SCHEMA = "code int, amount double, term_brand string"


@pytest.fixture(scope="module")
def encoder(spark):
    rows = [(5, 1.5, "b"), (-1, 2.5, "a"), (2, 3.5, "c"), (2, None, "c")]
    return FeatureEncoder(["code", "amount"], ["a", "b", "c", "d"]).fit(
        create_local_table(spark, rows, SCHEMA), 3
    )


def test_brands_are_indexed_by_frequency_then_name(encoder):
    assert encoder.brands == ["c", "a", "b"]


def test_cardinality_limit_is_inclusive_and_zero_sorts_first(spark):
    df = create_local_table(
        spark, [(-1, 1), (None, 2), (2, 3), (0, 4)], "three int, four int"
    )
    assert find_low_cardinality_features(df, df.columns, 3) == {
        "three": [0.0, -1.0, 2.0]
    }


def test_cardinality_includes_values_from_later_rows(spark):
    tail_expr = "greatest(id - 25000, 0)"
    df = spark.range(0, 30_000, numPartitions=2)
    df = df.selectExpr(
        "id as many_at_once",
        f"{tail_expr} as many_later",
        f"{tail_expr} % 3 as few_later",
    )
    assert find_low_cardinality_features(df, df.columns, 3) == {
        "few_later": [0.0, 1.0, 2.0]
    }
    assert find_low_cardinality_features(df, ["many_at_once"], 3) == {}


def test_unseen_values_including_zero_get_next_index(spark, encoder):
    new_df = create_local_table(
        spark, [(None, float("nan"), "d"), (5, 7.0, "a")], SCHEMA
    )
    vectors_df = new_df.select(encoder.indexed_vector(new_df).alias("vector"))
    encoded = vectors_df.withColumn("unseen", encoder.unseen_count("vector")).collect()
    assert list(map(tuple, encoded)) == [([3.0, 0.0, 3.0], 2), ([2.0, 7.0, 1.0], 0)]


@pytest.mark.parametrize(
    ("vector", "size", "positions"),
    [
        ([-1.0, 0.0, -0.0, None, float("nan"), 2.5], 6, [0, 4, 5]),
        ([0.0, 0.0], 2, []),
        (None, 2, []),
        ([], 0, []),
    ],
)
def test_nonzero_positions_excludes_zeros_and_nulls_across_duplicate_rows(
    spark, vector, size, positions
):
    df = create_local_table(spark, [(vector,)] * 2, "`a.b` array<double>")
    result = df.select(nonzero_positions("a.b", size).alias("positions"))
    assert result.dtypes == [("positions", "array<int>")]
    assert [row.positions for row in result.collect()] == [positions] * 2


def test_check_reports_missing_columns(spark, encoder):
    with pytest.raises(ValueError, match="lacks columns: amount, term_brand"):
        encoder.check(create_local_table(spark, [], "code int"))


@pytest.mark.parametrize("inlined", [3, 1000])
def test_frequency_encoding_matches_with_and_without_join(spark, inlined):
    rng = random.Random(3)
    rows = [
        (
            i % 250,
            rng.choice([None, 0, rng.randrange(-40, 40)]),
            rng.randrange(2),
            rng.random(),
        )
        for i in range(300)
    ]

    def compute_expected_indexes(column):
        counts = Counter(row[column] or 0 for row in rows)
        ranked_values = sorted(counts, key=lambda value: (-counts[value], value))
        return [float(ranked_values.index(row[column] or 0)) for row in rows]

    df = create_local_table(spark, rows, "id int, many int, few int, unique double")
    encoded_df = encode_by_frequency(df, ["many", "few", "unique"], "id", inlined)
    assert encoded_df.columns == ["id", "many_index", "few_index", "unique_index"]
    assert sorted(map(tuple, encoded_df.collect())) == sorted(
        zip([row[0] for row in rows], *map(compute_expected_indexes, (1, 2, 3)))
    )
