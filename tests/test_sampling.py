"""Tests for train/test splits, class rebalancing and gradient-based one-side sampling (GOSS)."""

import hashlib
from collections import Counter

import numpy as np
import pytest

from tests.support import (
    assert_binomial,
    sigmoid,
    to_pandas,
    predict_margins,
    saved_trees,
    query_pandas,
    query_arrow,
)
from uptake.functions.hashing import hash_bucket, uniform_draws
from uptake.operators.sampling import SamplingSettings
from uptake.plans import splits
from uptake.plans.shared_sql import FLAGGED, LABELED
from uptake.sources.tables import create_local_table


def count_flagged_rows(input_dir):
    rows = query_arrow(input_dir, f"SELECT mbl_no, newflag FROM {FLAGGED}").to_pylist()
    return Counter(tuple(row.values()) for row in rows)


def test_bucket_is_reproducible_outside_spark(spark):
    keys = [42, -7, 2**63 - 1]
    buckets = (
        create_local_table(spark, [(key,) for key in keys], "id bigint")
        .select(hash_bucket("id", "salt"))
        .collect()
    )
    assert [row[0] for row in buckets] == [
        int(hashlib.md5(f"salt|{key}".encode()).hexdigest()[:8], 16) % 1_000_000
        for key in keys
    ]


def test_holdout_downsampling_and_validation_draws_are_independent(spark):
    subset = SamplingSettings({0: 0.3}, fit_share=0.3).subset("id", "label")
    counts = dict(
        spark.range(40_000)
        .selectExpr("id", "0 as label")
        .groupBy(subset)
        .count()
        .collect()
    )
    for name, probability in {
        "test": 0.2,
        "unused": 0.56,
        "fit": 0.072,
        "validation": 0.168,
    }.items():
        assert_binomial(counts[name], 40_000, probability)


def test_rows_without_valid_label_are_held_out_or_unused(spark):
    df = spark.range(300).selectExpr("id", "if(id % 2 = 0, null, 2) as label")
    assert {
        row[0] for row in df.select(SamplingSettings().subset("id", "label")).collect()
    } == {"test", "unused"}


def test_out_of_range_sampling_fraction_is_rejected():
    with pytest.raises(ValueError, match="between 0 and 1"):
        SamplingSettings({0: 30})


def test_uniform_draws_are_uniform_and_uncorrelated_across_streams():
    first, second = (uniform_draws(np.arange(50_000), stream) for stream in (0, 1))
    for count in np.bincount((first * 10).astype(int)):
        assert_binomial(count, 50_000, 0.1)
    assert abs(np.corrcoef(first, second)[0, 1]) < 0.02


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_random_split_keeps_every_row_and_is_deterministic(spark, request, folder):
    input_dir = request.getfixturevalue(folder)
    rows = splits.random_split(spark, input_dir).collect()
    assert Counter(row[:2] for row in rows) == count_flagged_rows(input_dir)
    assert Counter(rows) == Counter(splits.random_split(spark, input_dir).collect())
    for newflag in (0, 1, None):
        subsets = [row.subset for row in rows if row.newflag == newflag]
        assert_binomial(subsets.count("test"), len(subsets), 0.2)


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_only_row_level_split_leaks_subscribers(spark, request, folder):
    input_dir = request.getfixturevalue(folder)
    rows = to_pandas(splits.random_split(spark, input_dir))
    is_leaked = rows.mbl_no[rows.subset == "test"].isin(
        rows.mbl_no[rows.subset == "train"]
    )
    holdout_count = (
        splits.keyed_split(spark, input_dir).where("subset = 'test'").count()
    )
    assert is_leaked.any()
    assert sorted(splits.split_leakage_audit(spark, input_dir).collect()) == [
        ("by_row", len(is_leaked), is_leaked.sum(), is_leaked.mean()),
        ("by_subscriber", holdout_count, 0, 0.0),
    ]


@pytest.mark.parametrize("folder", ["large_dir", "awkward_dir"])
def test_downsampling_reduces_only_majority_class(spark, request, folder):
    input_dir = request.getfixturevalue(folder)
    source_counts = count_flagged_rows(input_dir)
    sampled_counts = Counter(
        map(tuple, splits.majority_downsample(spark, input_dir).collect())
    )
    before, after = (
        Counter(newflag for _, newflag in counts.elements())
        for counts in (source_counts, sampled_counts)
    )
    assert sampled_counts <= source_counts
    assert (after[0], after[None]) == (before[0], 0)
    assert_binomial(after[1], before[1], 0.02)
    assert sampled_counts == Counter(
        map(tuple, splits.majority_downsample(spark, input_dir).collect())
    )


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_goss_keeps_top_fifth_by_gradient_and_samples_one_eighth_of_rest(
    spark, request, folder
):
    input_dir = request.getfixturevalue(folder)
    rows = query_pandas(
        input_dir, f"SELECT * FROM {LABELED} WHERE label IN (0, 1) ORDER BY mbl_no"
    )
    margins = predict_margins(saved_trees(input_dir), rows)
    top_gradient_keys = rows.mbl_no[
        np.argsort(margins * (2 * rows.label.to_numpy() - 1), kind="stable")[
            : len(rows) // 5
        ]
    ]

    sample = to_pandas(
        splits.gradient_one_side_sample(spark, input_dir).orderBy("mbl_no")
    )
    np.testing.assert_allclose(sample.gradient, abs(rows.label - sigmoid(margins)))
    assert set(sample.mbl_no[sample.is_top]) == set(top_gradient_keys)
    assert set(sample.weight[sample.is_top]) == {1.0}
    for _, low_gradient_rows in sample[~sample.is_top].groupby("label"):
        assert set(low_gradient_rows.weight) <= {0.0, 8.0}
        assert_binomial(
            (low_gradient_rows.weight == 8).sum(), len(low_gradient_rows), 0.125
        )
