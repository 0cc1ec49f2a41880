"""Tests comparing sketch and bootstrap estimates with exact values."""

import numpy as np
import pytest
from pyspark.sql.functions import col, rand, when

from tests.support import to_pandas, pairwise_auc, query_pandas
from uptake.operators import metrics, sketches
from uptake.operators.bootstrap import PoissonResampler
from uptake.plans import audits, evaluation
from uptake.plans.shared_sql import LABELED_SCORES, LABEL_FEATURES, VALID_SCORES, auc
from uptake.sources.schemas import MODEL_COLUMNS


@pytest.fixture(params=["large_dir", "awkward_dir"])
def tables(request, monkeypatch):
    # The edge-case tables have three files, so their summaries are only fully combined in the second merge stage.
    monkeypatch.setattr(sketches, "TASKS_PER_MERGE", 2)
    return request.getfixturevalue(request.param)


def assert_near_rank(values: np.ndarray, estimate: float, quantile: float) -> None:
    assert estimate in values
    assert (values < estimate).sum() <= (quantile + 0.002) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - 0.002) * len(values) - 1


def test_approx_cardinality_is_within_tolerance_and_exact_at_thresholds(spark, tables):
    exact = (
        query_pandas(tables, "SELECT * FROM vip_flagged")[list(MODEL_COLUMNS)]
        .fillna(0)
        .nunique()
    )
    result = (
        to_pandas(audits.approx_feature_cardinality(spark, tables))
        .set_index("feature")
        .loc[exact.index]
    )
    assert (abs(result.n_distinct - exact) <= 0.05 * exact).all()
    assert (result.at_most_10 == (exact <= 10)).all()
    assert (result.at_most_100 == (exact <= 100)).all()


def test_approx_cardinality_is_invariant_to_duplicates_and_partitioning(spark):
    df = spark.range(0, 100_000, numPartitions=1).selectExpr(
        "id as many", "id % 100 as hundred", "id % 101 as more"
    )
    baseline = dict(sketches.estimate_distinct_counts(df, df.columns).collect())
    assert (baseline["hundred"], baseline["more"]) == (100, 101)
    assert baseline["many"] == pytest.approx(100_000, rel=0.05)
    assert (
        dict(
            sketches.estimate_distinct_counts(
                df.union(df).repartition(7), df.columns
            ).collect()
        )
        == baseline
    )


def test_approx_quantiles_are_within_rank_tolerance(spark, tables):
    features_df = query_pandas(tables, "SELECT * FROM vip_labeled")[
        LABEL_FEATURES
    ].fillna(0)
    result = to_pandas(audits.approx_feature_quantiles(spark, tables)).sort_values(
        "cut_no"
    )
    assert set(result.feature) == set(LABEL_FEATURES)
    for feature, cuts in result.groupby("feature"):
        assert list(cuts.cut_no) == list(range(1, 32))
        assert cuts.cut_value.is_monotonic_increasing
        for cut_no, value in zip(cuts.cut_no, cuts.cut_value, strict=True):
            assert_near_rank(features_df[feature].to_numpy(), value, cut_no / 32)


def test_score_cutoffs_select_target_percentage(spark, tables):
    group_cols = ["model_name", "city_cd"]
    scores = dict(
        list(
            query_pandas(tables, f"SELECT * FROM {VALID_SCORES}")
            .fillna(-1)
            .groupby(group_cols)
            .probability
        )
    )
    result = to_pandas(evaluation.approx_score_cutoffs(spark, tables)).fillna(-1)
    assert len(result) == 4 * len(scores)
    for row in result.itertuples():
        group_scores = scores[row.model_name, row.city_cd].to_numpy()
        assert row.n_rows == len(group_scores)
        assert_near_rank(-group_scores, -row.cutoff, row.top_percent / 100)


def test_approx_auc_is_close_to_exact_auc(spark, tables):
    periods_sql = f"(SELECT *, unnest([strftime(scored_at, '%Y-%m'), 'all']) AS period FROM {LABELED_SCORES})"
    query = f"""SELECT * FROM (SELECT model_name, period, count(*) AS n_rows FROM {periods_sql} GROUP BY ALL)
        JOIN {auc(periods_sql, "model_name, period", "probability", "label")} USING (model_name, period) ORDER BY ALL"""
    exact = query_pandas(tables, query)
    result = to_pandas(
        evaluation.approx_auc(spark, tables).orderBy("model_name", "period")
    )
    assert result.drop(columns="auc").equals(exact.drop(columns="auc"))
    np.testing.assert_allclose(result.auc, exact.auc, atol=0.0012)


def test_approx_auc_handles_narrow_score_range(spark):
    score = (
        0.5 + when(rand(1) < 0.3, 0.7).otherwise(rand(2) + 0.4 * col("label")) * 1e-9
    )
    df = (
        spark.range(60_000)
        .selectExpr("id % 7 as part", "int(id % 3 = 0) as label")
        .withColumn("p", score)
    )
    estimate = sketches.auc_from_summaries(
        sketches.summarize_scores(df, ["part"], "p", "label"), []
    ).first()
    assert estimate.n_rows == 60_000
    assert estimate.auc == pytest.approx(
        metrics.auc(df, [], "p", "label").first().auc, abs=0.0012
    )


@pytest.mark.parametrize("mean", [0, 1, 3, 100_000])
def test_resampled_counts_have_poisson_moments(mean):
    counts = np.tile([mean, 2], 20_000)
    resampled = PoissonResampler(counts, np.arange(len(counts))).draw(5)[::2]
    assert resampled.mean() == pytest.approx(mean, rel=0.03)
    assert resampled.var() == pytest.approx(mean, rel=0.06)


def test_bootstrap_matches_analytic_standard_error_and_is_deterministic(
    spark, data_dir
):
    result = (
        to_pandas(evaluation.auc_bootstrap_interval(spark, data_dir))
        .set_index("model_name")
        .sort_index()
    )
    scores_df = query_pandas(data_dir, f"SELECT * FROM {LABELED_SCORES}")
    assert set(result.index) == set(scores_df.model_name)
    for model, group_df in scores_df.groupby("model_name"):
        positives, negatives = (
            group_df.probability[group_df.label == value].to_numpy() for value in (1, 0)
        )
        concordance = (np.sign(positives[:, None] - negatives) + 1) / 2
        row = result.loc[model]
        std_error = np.sqrt(
            concordance.mean(axis=1).var() / len(positives)
            + concordance.mean(axis=0).var() / len(negatives)
        )
        assert row.auc == pytest.approx(
            pairwise_auc(group_df.probability, group_df.label)
        )
        if min(len(positives), len(negatives)) >= 100:
            assert row.std_error == pytest.approx(std_error, rel=0.3)
            assert row.auc_low == pytest.approx(
                row.auc - 1.96 * std_error, abs=std_error
            )
            assert row.auc_high == pytest.approx(
                row.auc + 1.96 * std_error, abs=std_error
            )
    rerun_result = (
        to_pandas(evaluation.auc_bootstrap_interval(spark, data_dir))
        .set_index("model_name")
        .sort_index()
    )
    np.testing.assert_allclose(rerun_result, result, rtol=1e-12)


def test_bootstrap_excludes_models_without_both_classes(spark, awkward_dir):
    result = to_pandas(evaluation.auc_bootstrap_interval(spark, awkward_dir)).set_index(
        "model_name"
    )
    assert not {"only_ones", "only_zeros", "invalid"} & set(result.index)
    assert list(result.loc["constant"]) == [0.5, 0.0, 0.5, 0.5]
