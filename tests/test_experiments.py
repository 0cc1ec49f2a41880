"""Tests for experiment jobs, covering holdout metrics and output invariants."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.support import (
    assert_binomial,
    sigmoid,
    to_pandas,
    pairwise_auc,
    run_jobs,
    query_pandas,
)
from uptake.operators.sampling import assign_fold
from uptake.plans import experiments, features
from uptake.plans.inputs import Inputs
from uptake.plans.presets import QUICK_BOOSTING
from uptake.plans.shared_sql import FLAGGED, LABEL_FEATURES, LABELED, bucket
from uptake.sources.versions import VersionedFolder
from uptake.trees import selection
from uptake.trees.model import PropensityModel
from uptake.trees.progress import Fit

pytestmark = pytest.mark.usefixtures("few_partitions")

FAST_SETTINGS = replace(QUICK_BOOSTING, rounds=3, max_depth=2)


@pytest.fixture(scope="module")
def labeled(data_dir):
    return query_pandas(
        data_dir, f"SELECT *, {bucket('888888')} >= 800000 AS is_test FROM {LABELED}"
    )


@pytest.fixture(scope="module")
def classed(labeled):
    return labeled[labeled.label.isin([0, 1])]


@pytest.fixture(scope="module")
def rarer_class(classed):
    """Return the minority-class training row count per city tier, in ascending order."""
    return (
        classed[~classed.is_test]
        .groupby(["city_level", "label"])
        .size()
        .groupby("city_level")
        .min()
        .sort_values()
    )


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("experiments")


@pytest.fixture(scope="module")
def result_of(spark, few_partitions, data_dir, large_dir, folder, rarer_class):
    futures = run_jobs(
        spark,
        {
            experiments.cross_validated_scores: (data_dir,),
            experiments.boosting_parameter_search: (data_dir, f"{folder}/search"),
            experiments.downsample_rate_search: (data_dir,),
            experiments.feature_elimination: (data_dir,),
            experiments.segment_models: (data_dir, int(rarer_class.iloc[1])),
            experiments.one_side_boosting_comparison: (large_dir,),
            experiments.learning_curve: (data_dir,),
            experiments.spark_ml_baseline: (data_dir, f"{folder}/stock", 10),
        },
    )
    return lambda job: to_pandas(futures[job].result())


def test_cross_validation_scores_each_row_once(result_of, classed):
    result = result_of(experiments.cross_validated_scores)
    assert sorted(zip(result.mbl_no, result.label)) == sorted(
        zip(classed.mbl_no, classed.label)
    )
    assert set(result.fold) == set(range(5))
    for _, fold_df in result.groupby("fold"):
        assert_binomial(fold_df.label.sum(), result.label.sum(), 0.2)
        np.testing.assert_allclose(
            fold_df.fold_auc, pairwise_auc(fold_df.probability, fold_df.label)
        )
    assert result.fold_auc.min() > 0.85


def test_out_of_fold_scores_have_no_label_leakage(spark, tiny_dir):
    inputs = Inputs(spark, tiny_dir)
    label = col("label")
    in_fold = assign_fold("mbl_no", 5, FAST_SETTINGS.seed) == 2
    corrupted_df = inputs.labeled.withColumn(
        "label", when(~in_fold, label).when(col("mbl_no") % 3 > 0, 1 - label)
    )
    before, after = (
        to_pandas(
            selection.compute_out_of_fold_scores(
                inputs.label_trainer, df, FAST_SETTINGS, 5
            ).select("mbl_no", "fold", "margin")
        )
        for df in (inputs.labeled, corrupted_df)
    )
    joined_df = before.merge(after, on=["mbl_no", "fold"])
    assert set(joined_df.fold[joined_df.margin_x != joined_df.margin_y]) == {0, 1, 3, 4}


def test_parameter_search_flags_and_saves_best_model(
    spark, data_dir, result_of, classed, folder
):
    result = result_of(experiments.boosting_parameter_search)
    by_setting = result.groupby(["max_depth", "rate_percent"])
    assert (
        len(by_setting)
        == 6
        == VersionedFolder(spark, f"{folder}/search/reports/settings")
        .read_table()
        .count()
    )
    for _, group_df in by_setting:
        assert sorted(group_df.mbl_no) == sorted(classed.mbl_no[classed.is_test])
        np.testing.assert_allclose(
            group_df.setting_auc, pairwise_auc(group_df.probability, group_df.label)
        )
    assert result.setting_auc.min() > 0.85

    depth, rate = by_setting.setting_auc.first().idxmax()
    best_df = result[result.is_best]
    version = VersionedFolder(spark, f"{folder}/search/model").current()
    assert set(zip(best_df.max_depth, best_df.rate_percent)) == {(depth, rate)}
    assert (
        version.notes["settings"]["max_depth"],
        version.notes["settings"]["learning_rate"],
    ) == (depth, rate / 100)
    rescored_df = PropensityModel.load_version(version).transform(
        Inputs(spark, data_dir).labeled
    )
    assert set(zip(best_df.mbl_no, best_df.probability)) <= set(
        rescored_df.select("mbl_no", "probability").collect()
    )


def test_downsampling_majority_class_increases_minority_predictions(
    result_of, data_dir
):
    result = (
        result_of(experiments.downsample_rate_search)
        .set_index("keep_percent")
        .sort_index()
    )
    query = f"""SELECT newflag, {bucket("888888")} >= 800000 AS is_test, {bucket("keep-888888")} AS draw
        FROM {FLAGGED}"""
    df = query_pandas(data_dir, query)
    train_df = df[~df.is_test]
    test_df = df[df.is_test]
    assert list(result.index) == [1, 2, 10, 30, 100]
    for percent, row in result.iterrows():
        assert row.n_train_0 == (train_df.newflag == 0).sum()
        assert (
            row.n_train_1
            == ((train_df.newflag == 1) & (train_df.draw < 10_000 * percent)).sum()
        )
        assert row.tp + row.fn == row.n_test_1 == (test_df.newflag == 1).sum()
        assert row.tn + row.fp == row.n_test_0 == (test_df.newflag == 0).sum()
    predicted_negatives = result.tn + result.fn
    assert predicted_negatives[1] > predicted_negatives[10] > predicted_negatives[100]
    assert result.auc.min() > 0.7


def test_feature_elimination_keeps_top_half_with_small_auc_loss(result_of):
    result = result_of(experiments.feature_elimination).sort_values("gain_rank")
    remaining_features = [*LABEL_FEATURES, "brand"]
    for size, (_, step) in zip(
        [178, 89, 45, 23, 12], result.groupby("step_no"), strict=True
    ):
        assert set(step.feature) == set(remaining_features[:size])
        assert list(step.gain_rank) == list(range(1, size + 1))
        assert list(zip(-step.gain_share, step.feature)) == sorted(
            zip(-step.gain_share, step.feature)
        )
        assert step.gain_share.sum() == pytest.approx(1)
        remaining_features = list(step.feature)
    aucs = result.groupby("step_no").step_auc.first()
    assert aucs.min() > 0.85 and aucs[5] > aucs[1] - 0.03


def test_feature_elimination_models_match_retraining_on_same_features(spark, tiny_dir):
    inputs = Inputs(spark, tiny_dir)
    steps = list(
        selection.eliminate_features(
            inputs.label_trainer, inputs.labeled, FAST_SETTINGS, steps=8
        )
    )
    specs = [Fit(FAST_SETTINGS, features=dict(step.gain_shares)) for step in steps]
    retrained = [
        training.model
        for training in inputs.label_trainer.train_together(inputs.labeled, specs)
    ]
    assert [step.model for step in steps] == retrained
    assert retrained[0] == retrained[1] != retrained[-1]


def test_segment_models_require_min_rows_per_class(result_of, labeled, rarer_class):
    min_rows = rarer_class.iloc[1]
    result = result_of(experiments.segment_models)
    assert sorted(result.mbl_no) == sorted(labeled.mbl_no[labeled.is_test])
    assert (
        result.own_model
        == result.city_level.isin(rarer_class.index[rarer_class >= min_rows])
    ).all()
    assert pairwise_auc(result.probability, result.label) > 0.85


def test_segment_model_trains_on_and_scores_only_its_segment(spark, tiny_dir):
    inputs = Inputs(spark, tiny_dir)
    df = inputs.labeled.where("label in (0, 1)")
    segmented = selection.train_segments(
        inputs.label_trainer, df, FAST_SETTINGS, "city_level", min_rows_per_class=5
    )
    assert segmented.shared.forest.trees[0].nodes[0].cover == df.count()
    for tier, model in {"T4": segmented.own["T4"], None: segmented.shared}.items():
        tier_df = df.where(col("city_level").eqNullSafe(tier))
        assert tier is None or model.forest.trees[0].nodes[0].cover == tier_df.count()
        assert (
            segmented.transform(tier_df).select("margin").collect()
            == model.transform(tier_df).select("margin").collect()
        )


def test_one_side_sampling_auc_is_close_to_full_data_auc(result_of):
    result = result_of(experiments.one_side_boosting_comparison).set_index("method")
    assert dict(result.row_share) == {
        "all_rows": 1.0,
        "one_side": pytest.approx(0.3, abs=0.02),
    }
    assert dict(result.n_sampled_rounds) == {"all_rows": 0, "one_side": 25}
    assert result.test_auc.min() > 0.8
    assert 0 < abs(result.test_auc.one_side - result.test_auc.all_rows) < 0.02
    assert (result.training_seconds > 0).all()


def test_learning_curve_improves_with_training_size(result_of, classed):
    result = (
        result_of(experiments.learning_curve).set_index("train_percent").sort_index()
    )
    for percent, row in result.iterrows():
        assert_binomial(row.n_train, (~classed.is_test).sum(), percent / 100)
    assert set(result.n_test) == {classed.is_test.sum()}
    assert result.test_auc[100] > 0.85 > result.test_auc[3]
    assert result.test_log_loss[100] < result.test_log_loss[3]


def test_logistic_baseline_converges_to_minimum_loss(spark, awkward_dir):
    df = query_pandas(awkward_dir, f"SELECT * FROM {LABELED} WHERE label IN (0, 1)")
    values = df[LABEL_FEATURES].fillna(0)
    result = to_pandas(experiments.logistic_baseline(spark, awkward_dir)).set_index(
        "feature"
    )
    fitted = result.loc[LABEL_FEATURES]
    is_constant = values.nunique() == 1
    assert (
        len(result) == 178
        and result.loc["(intercept)", ["center", "spread"]].isna().all()
    )
    assert is_constant.any() and (
        fitted.loc[is_constant, ["spread", "weight"]] == 0
    ).all(axis=None)
    np.testing.assert_allclose(
        fitted[["center", "spread"]],
        np.stack([values.mean(), values.std()], 1),
        atol=1e-9,
    )

    design_matrix = np.column_stack(
        [(values - fitted.center) / fitted.spread.replace(0, np.inf), np.ones(len(df))]
    )
    weights = np.append(fitted.weight, result.weight["(intercept)"])
    penalties = np.append(np.full(177, 0.01), 0)
    probs = sigmoid(design_matrix @ weights)
    gradient = design_matrix.T @ (probs - df.label) / len(df) + penalties * weights
    hessian = design_matrix.T * (probs * (1 - probs)) @ design_matrix / len(
        df
    ) + np.diag(penalties)
    assert gradient @ np.linalg.solve(hessian, gradient) < 1e-6
