"""Tests for the boosting trainer on synthetic tables small enough to verify by exhaustive split search."""

from dataclasses import replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from tests.support import (
    sigmoid,
    configured,
    to_pandas,
    predict_margins,
    mean_log_loss,
    pairwise_auc,
    run_concurrently,
    query_pandas,
    walk,
)
from uptake.operators.encoding import FeatureEncoder
from uptake.plans.inputs import Inputs
from uptake.plans.shared_sql import LABELED
from uptake.trees import progress
from uptake.trees.boosting import Trainer
from uptake.trees.forest import Forest
from uptake.trees.progress import Fit
from uptake.trees.settings import BoostingSettings

FEATURES = ["signed", "sparse", "amount", "noise", "empty"]
BRANDS = ["a", "b", "c", "d"]
TRAINER = Trainer(FeatureEncoder(FEATURES, BRANDS), "label", "id")
SMALL_SETTINGS = BoostingSettings(rounds=5, max_depth=3, learning_rate=0.3)
MANY_TASKS_CONF = {
    "spark.sql.shuffle.partitions": "7",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "100",
}

pytestmark = pytest.mark.usefixtures("few_partitions")


@pytest.fixture(scope="module")
def rows() -> pd.DataFrame:
    rng, size = np.random.default_rng(5), 1500
    rows = pd.DataFrame(
        {
            "id": np.arange(size),
            "signed": rng.integers(-4, 5, size),
            "sparse": np.where(
                rng.random(size) < 0.8, np.nan, rng.integers(1, 9, size)
            ),
            "amount": rng.integers(1, 25, size) * 2.5,
            "noise": rng.integers(0, 20, size),
            "empty": np.nan,
            "brand": rng.choice(BRANDS, size),
        }
    )
    margins = 2 * (rows.signed < -1) + 0.5 * rows["sparse"].fillna(0) + rows.amount / 25
    margins += 2 * rows.brand.isin(["a", "c"]) - 4
    return rows.assign(
        term_brand=rows.brand,
        label=(rng.random(size) < sigmoid(margins)).astype(np.int32),
    )


@pytest.fixture(scope="module")
def table(spark, rows):
    return spark.createDataFrame(pa.Table.from_pandas(rows.drop(columns="brand")))


def predict_margins_by_id(model, df) -> np.ndarray:
    return (
        to_pandas(model.transform(df).select("id", "margin"))
        .sort_values("id")
        .margin.to_numpy()
    )


def exact_greedy_tree_outputs(
    features, gradients, hessians, settings, depth=0
) -> np.ndarray:
    """Fit one tree by trying every threshold of every feature and return its output for each row."""

    def score_node(mask):
        return gradients[mask].sum() ** 2 / (hessians[mask].sum() + settings.l2)

    splits = [
        column < threshold
        for column in features.T
        for threshold in np.unique(column)[1:]
    ]
    splits = [
        left
        for left in splits
        if min(hessians[left].sum(), hessians[~left].sum()) >= settings.min_child_weight
    ]
    best_split = max(
        splits, key=lambda left: score_node(left) + score_node(~left), default=None
    )
    outputs = np.full(
        len(gradients),
        -settings.learning_rate * gradients.sum() / (hessians.sum() + settings.l2),
    )
    if (
        depth < settings.max_depth
        and best_split is not None
        and score_node(best_split) + score_node(~best_split) > score_node(slice(None))
    ):
        for mask in (best_split, ~best_split):
            outputs[mask] = exact_greedy_tree_outputs(
                features[mask], gradients[mask], hessians[mask], settings, depth + 1
            )
    return outputs


def test_sequential_training_matches_exact_greedy_boosting(rows, table):
    settings = replace(
        SMALL_SETTINGS, rounds=3, trees_in_flight=1, l2=4.0, min_child_weight=3.0
    )
    labels = rows.label.to_numpy()
    features = rows[FEATURES].fillna(0).to_numpy()
    margins = np.full(
        len(rows), np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 0.5))
    )
    for _ in range(settings.rounds):
        probs = sigmoid(margins)
        margins += exact_greedy_tree_outputs(
            features, probs - labels, probs * (1 - probs), settings
        )

    (result,) = TRAINER.train_together(table, [Fit(settings, features=FEATURES)])
    np.testing.assert_allclose(
        predict_margins_by_id(result.model, table), margins, atol=1e-4
    )


def test_pipelined_trees_have_exact_leaf_values_and_covers(rows, table):
    labels = rows.label.to_numpy()
    base_margin = np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 0.5))
    margins = np.full(len(rows), base_margin)
    for tree in TRAINER.train(table, SMALL_SETTINGS).forest.trees:
        leaf_ids = walk([node._asdict() for node in tree.nodes], rows)
        probs = sigmoid(margins)
        for leaf_id, path in tree.paths():
            in_leaf = leaf_ids == leaf_id
            leaf = tree.nodes[leaf_id]
            leaf_weight = (
                0.3
                * (labels - probs)[in_leaf].sum()
                / ((probs * (1 - probs))[in_leaf].sum() + 1)
            )
            assert leaf.node_value == pytest.approx(
                leaf_weight + (base_margin if tree.round_no == 1 else 0), abs=1e-4
            )
            assert leaf.cover == in_leaf.sum() > 0
            assert len(path) <= SMALL_SETTINGS.max_depth
            margins[in_leaf] += leaf_weight


def test_pipelining_and_sampling_keep_holdout_loss_within_tolerance(rows, table):
    base = replace(SMALL_SETTINGS, rounds=12)
    variants = [
        replace(base, trees_in_flight=1),
        base,
        replace(base, one_side=True),
        replace(base, row_share=0.5),
    ]
    models = run_concurrently(
        *(
            partial(TRAINER.train, table.where("id < 1000"), settings)
            for settings in variants
        )
    )
    sequential_loss, *other_losses = (
        mean_log_loss(predict_margins_by_id(model, table)[1000:], rows.label[1000:])
        for model in models
    )
    assert sequential_loss < 0.52
    assert max(other_losses) < 1.05 * sequential_loss
    assert len({model.forest for model in models}) == len(variants)


def test_trees_are_independent_of_partitioning_rewrite_interval_and_joint_training(
    spark, table, monkeypatch
):
    settings = replace(SMALL_SETTINGS, rounds=9, one_side=True, feature_share=0.6)
    baseline = TRAINER.train(table, settings)

    monkeypatch.setattr(progress, "TREES_PER_REWRITE", 2)
    specs = [Fit(SMALL_SETTINGS, rows=col("noise") > 5), Fit(settings)]
    with configured(spark, MANY_TASKS_CONF):
        assert (
            TRAINER.train_together(table.repartition(5, "noise"), specs)[1].model.forest
            == baseline.forest
        )


def test_deep_trees_are_unchanged_when_nodes_are_distributed_across_tasks(
    spark, data_dir
):
    inputs = Inputs(spark, data_dir)
    settings = BoostingSettings(rounds=2, max_depth=8, min_child_weight=0.5)
    model = inputs.label_trainer.train(inputs.labeled, settings)
    with configured(spark, MANY_TASKS_CONF):
        assert inputs.label_trainer.train(inputs.labeled, settings) == model

    trees = [[node._asdict() for node in tree.nodes] for tree in model.forest.trees]
    scored = to_pandas(
        model.transform(inputs.labeled).select("mbl_no", "margin")
    ).sort_values("mbl_no")
    assert min(map(len, trees)) > 200
    assert list(scored.margin) == list(
        predict_margins(
            trees, query_pandas(data_dir, f"FROM {LABELED} ORDER BY mbl_no")
        )
    )


def test_clearing_cache_during_training_does_not_change_model(spark, table):
    (result,) = TRAINER.train_together(
        table, [Fit(SMALL_SETTINGS, on_round=lambda _: spark.catalog.clearCache())]
    )
    assert result.model == TRAINER.train(table, SMALL_SETTINGS)


@pytest.mark.parametrize("metric", ["auc", "log_loss"])
def test_early_stopping_keeps_the_best_round(rows, table, metric):
    settings = BoostingSettings(
        rounds=60, max_depth=5, learning_rate=0.7, patience=3, stop_metric=metric
    )
    (result,) = TRAINER.train_together(
        table, [Fit(settings, validation=col("id") >= 500)]
    )
    history = pd.DataFrame(result.history).set_index("round_no")
    best_round = history.auc.idxmax() if metric == "auc" else history.log_loss.idxmin()
    assert (len(result.model.forest.trees), len(history)) == (
        best_round,
        best_round + 3,
    )
    assert result.model.forest.trees[0].nodes[0].cover == 500

    margins = predict_margins_by_id(result.model, table)[500:]
    labels = rows.label[500:]
    expected_metrics = [pairwise_auc(margins, labels), mean_log_loss(margins, labels)]
    assert list(history.loc[best_round]) == pytest.approx(expected_metrics, abs=1e-12)


def test_validation_history_is_independent_of_update_frequency(table, monkeypatch):
    settings = replace(SMALL_SETTINGS, rounds=10, learning_rate=0.9)
    specs = [
        Fit(replace(settings, patience=patience), validation=col("id") >= 500)
        for patience in (2, None)
    ]
    early_stopped_run, full_run = TRAINER.train_together(table, specs)
    assert len(early_stopped_run.history) < len(full_run.history) == 10
    assert (
        early_stopped_run.history == full_run.history[: len(early_stopped_run.history)]
    )

    monkeypatch.setattr(progress, "TREES_PER_REWRITE", 3)
    assert TRAINER.train_together(table, specs) == [early_stopped_run, full_run]


def test_brand_feature_uses_categorical_splits(table):
    (result,) = TRAINER.train_together(
        table, [Fit(replace(SMALL_SETTINGS, rounds=1, max_depth=1), features=["brand"])]
    )
    assert result.model.forest.trees[0].nodes[0].left_brands & set(BRANDS) == {"a", "c"}


def test_every_tree_respects_leaf_and_feature_limits(table):
    leaf_limited, feature_limited = TRAINER.train_together(
        table,
        [
            Fit(replace(SMALL_SETTINGS, max_leaves=5, growth="gain")),
            Fit(replace(SMALL_SETTINGS, feature_share=0.34)),
        ],
    )
    assert {len(list(tree.paths())) for tree in leaf_limited.model.forest.trees} == {5}
    assert max(len(tree.features) for tree in feature_limited.model.forest.trees) == 2
    assert len(feature_limited.model.forest.features) > 2
    assert (list(leaf_limited.not_honoured), feature_limited.not_honoured) == (
        ["growth"],
        {},
    )


def test_resumed_training_matches_uninterrupted_training(table):
    settings = replace(
        SMALL_SETTINGS, rounds=2, max_depth=2, trees_in_flight=1, feature_share=0.7
    )
    full_forest = TRAINER.train(table, replace(settings, rounds=4)).forest
    (resumed_run,) = TRAINER.train_together(
        table, [Fit(settings, start=Forest(full_forest.trees[:2]))]
    )
    assert resumed_run.model.forest == full_forest


def test_pipelined_training_resumes_exactly_when_no_trees_are_in_flight(table):
    settings = replace(
        SMALL_SETTINGS, rounds=3, max_depth=2, learning_rate=0.5, one_side=True
    )
    (full_run,) = TRAINER.train_together(
        table, [Fit(replace(settings, rounds=6), finish_every=3)]
    )
    (resumed_run,) = TRAINER.train_together(
        table, [Fit(settings, start=Forest(full_run.model.forest.trees[:3]))]
    )
    assert resumed_run.model == full_run.model


def test_one_side_sampling_starts_after_warmup_and_reports_row_counts(rows, table):
    (result,) = TRAINER.train_together(
        table,
        [Fit(replace(SMALL_SETTINGS, max_depth=4, learning_rate=0.5, one_side=True))],
    )
    sample_fractions = [size / len(rows) for size in result.searched_rows.values()]
    assert sample_fractions[:2] == [1, 1]
    assert sample_fractions[2:] == pytest.approx([0.3] * 3, abs=0.05)


def test_rows_excluded_by_training_filter_do_not_affect_model(table):
    specs = [
        Fit(replace(SMALL_SETTINGS, rounds=2, max_bins=4), rows=col("id") < limit)
        for limit in (700, 1500)
    ]
    modified_df = table.withColumn(
        "amount", col("amount") * when(col("id") < 700, 1).otherwise(7.3)
    )
    results = run_concurrently(
        *(partial(TRAINER.train_together, df, specs) for df in (table, modified_df))
    )
    (subset_before, full_before), (subset_after, full_after) = results
    assert subset_before.model == subset_after.model
    assert full_before.model != full_after.model


def test_supports_high_cardinality_brands_and_bins(spark):
    brands = [f"brand {i}" for i in range(300)]
    df = spark.range(6000, numPartitions=1).selectExpr(
        "id",
        "concat('brand ', id % 300) as term_brand",
        "id % 601 as amount",
        "int(id % 3 = 0 or id % 601 = 600) as label",
    )
    settings = BoostingSettings(rounds=1, max_depth=2, max_bins=600)
    model = Trainer(FeatureEncoder(["amount"], brands), "label", "id").train(
        df, settings
    )
    root, *descendants = model.forest.trees[0].nodes
    assert root.left_brands == set(brands[::3])
    assert [
        (node.feature, node.threshold) for node in descendants if not node.is_leaf
    ] == [("amount", 600.0)]


def test_settings_accept_xgboost_aliases():
    xgboost_params = {
        "eta": 0.3,
        "subsample": 0.9,
        "colsample_bytree": 0.7,
        "lambda": 2,
        "grow_policy": "lossguide",
    }
    settings = BoostingSettings().updated(
        xgboost_params | {"objective": "binary:logistic", "booster": "dart"}
    )
    native_params = {
        "learning_rate": 0.3,
        "row_share": 0.9,
        "feature_share": 0.7,
        "l2": 2,
        "growth": "gain",
    }
    assert settings == BoostingSettings(**native_params, unknown={"booster": "dart"})


def test_single_class_or_empty_input_returns_model_and_reports_ignored_settings(table):
    settings = SMALL_SETTINGS.updated({"patience": 2, "external_memory": True})
    specs = [Fit(settings, rows=col("label") == 1), Fit(SMALL_SETTINGS, rows=False)]
    single_class_run, empty_run = TRAINER.train_together(table, specs)
    assert predict_margins_by_id(single_class_run.model, table).min() > 5
    assert set(single_class_run.not_honoured) == {"patience", "external_memory"}
    assert set(predict_margins_by_id(empty_run.model, table)) == {0.0}
    assert set(empty_run.not_honoured) == {"rounds"}


def test_ignores_rows_with_null_or_non_binary_labels(table):
    invalid_labels_df = table.withColumn("label", when(col("noise") > 9, 2))
    mixed_model, baseline = run_concurrently(
        *(
            partial(TRAINER.train, df, SMALL_SETTINGS)
            for df in (table.union(invalid_labels_df), table)
        )
    )
    assert mixed_model.forest == baseline.forest


def test_rejects_invalid_settings():
    with pytest.raises(ValueError, match="max_depth.*feature_share"):
        BoostingSettings(max_depth=40, feature_share=0)
