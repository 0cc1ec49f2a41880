"""Tests for model persistence, continued training, promotion and export, including interrupted runs."""

from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.support import (
    sigmoid,
    to_pandas,
    predict_margins,
    mean_log_loss,
    pairwise_auc,
    run_jobs,
    saved_trees,
    query_pandas,
    walk,
)
from uptake.plans import model_upkeep
from uptake.plans.inputs import LABEL_MODEL, Inputs
from uptake.plans.shared_sql import FEED_RECORDS, LABELED, bucket
from uptake.sources.storage import Location
from uptake.sources.versions import VersionedFolder
from uptake.trees.forest import Forest
from uptake.trees.lifecycle import continue_boosting, export_nodes, promote_if_better
from uptake.trees.model import PropensityModel
from uptake.trees.settings import BoostingSettings

pytestmark = pytest.mark.usefixtures("few_partitions")


@pytest.fixture(scope="module")
def classed(data_dir):
    query = f"""SELECT *, {bucket("888888")} >= 800000 AS is_test
        FROM {LABELED} WHERE label IN (0, 1) ORDER BY mbl_no"""
    return query_pandas(data_dir, query)


@pytest.fixture(scope="module")
def inputs(spark, tiny_dir):
    return Inputs(spark, tiny_dir)


@pytest.fixture(scope="module")
def strong(inputs):
    return inputs.saved_model(LABEL_MODEL)


@pytest.fixture(scope="module")
def weak(strong):
    return replace(strong, forest=Forest(strong.forest.trees[:1]))


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("upkeep")


@pytest.fixture(scope="module")
def runs(spark, few_partitions, data_dir, folder):
    jobs = {
        model_upkeep.model_save_reload_scoring: (data_dir,),
        model_upkeep.resume_boosting: (data_dir, f"{folder}/continued"),
        model_upkeep.retrain_and_promote: (data_dir, f"{folder}/promotion"),
        model_upkeep.trained_tree_export: (data_dir,),
    }
    return run_jobs(spark, jobs)


def test_reloaded_model_produces_identical_feed_scores(runs, data_dir):
    result = to_pandas(
        runs[model_upkeep.model_save_reload_scoring].result().orderBy("feed_id")
    )
    records = query_pandas(data_dir, f"SELECT * FROM {FEED_RECORDS} ORDER BY feed_id")
    assert result[["feed_id", "mbl_no"]].equals(records[["feed_id", "mbl_no"]])
    assert result.probability_trained.equals(result.probability_loaded)
    assert (result.prediction == (result.probability_loaded > 0.5)).all()
    ranks = result.assign(saved=predict_margins(saved_trees(data_dir), records)).rank()
    assert np.corrcoef(ranks.probability_loaded, ranks.saved)[0, 1] > 0.8


def test_transform_reports_missing_feature_column(inputs, strong):
    with pytest.raises(ValueError, match="lacks columns: app5$"):
        strong.transform(inputs.feed.drop("app5"))


def test_interrupted_save_preserves_previous_model(
    spark, strong, weak, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    weak.save(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "write", raise_interrupted)
        strong.save(spark, str(tmp_path))
    assert PropensityModel.load(spark, str(tmp_path)).forest == weak.forest
    strong.save(spark, str(tmp_path))
    assert PropensityModel.load(spark, str(tmp_path)).forest == strong.forest


def test_resume_boosting_improves_model_and_recovers_from_interruption(
    spark, data_dir, runs, classed, folder, tmp_path
):
    result = to_pandas(runs[model_upkeep.resume_boosting].result().orderBy("mbl_no"))
    initial_margins = predict_margins(saved_trees(data_dir), classed)
    final_margins = result.start_margin + result.added_margin
    assert list(result.start_margin) == list(initial_margins)
    np.testing.assert_allclose(result.probability, sigmoid(final_margins))
    assert mean_log_loss(final_margins, result.label) < 0.9 * mean_log_loss(
        initial_margins, result.label
    )
    assert pairwise_auc(final_margins, result.label) > pairwise_auc(
        initial_margins, result.label
    )

    trees = PropensityModel.load(spark, f"{folder}/continued").forest.trees
    assert trees[:100] == Inputs(spark, data_dir).saved_model(LABEL_MODEL).forest.trees
    assert [tree.round_no for tree in trees] == list(range(1, 121))

    checkpoint = list(VersionedFolder(spark, f"{folder}/continued").history())[-1]
    PropensityModel.load_version(checkpoint).save(spark, f"{tmp_path}/stopped")
    model_upkeep.resume_boosting(spark, data_dir, f"{tmp_path}/stopped")
    assert PropensityModel.load(spark, f"{tmp_path}/stopped").forest.trees == trees


def test_interrupted_boosting_resumes_from_last_checkpoint(
    spark, inputs, weak, tmp_path, monkeypatch
):
    def run(initial_forest=weak.forest, folder=str(tmp_path)):
        settings = BoostingSettings(rounds=5, max_depth=2)
        return continue_boosting(
            inputs.label_trainer,
            inputs.labeled,
            initial_forest,
            settings,
            folder,
            save_every=2,
        )

    def save_then_interrupt(model, *args, original_save=PropensityModel.save, **kwargs):
        original_save(model, *args, **kwargs)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PropensityModel, "save", save_then_interrupt)
        run()
    partial_forest = PropensityModel.load(spark, str(tmp_path)).forest
    final_forest = run().forest
    assert (
        len(partial_forest.trees),
        len(final_forest.trees),
        final_forest.trees[:3],
    ) == (3, 6, partial_forest.trees)
    assert run().forest == final_forest == run(folder=f"{tmp_path}/unbroken").forest
    assert VersionedFolder(spark, str(tmp_path)).current().number == 3
    with pytest.raises(ValueError, match="does not begin with"):
        run(Forest(final_forest.trees[1:]))


def test_promotion_is_based_on_holdout_auc(spark, data_dir, runs, classed, folder):
    result = to_pandas(
        runs[model_upkeep.retrain_and_promote].result().orderBy("mbl_no")
    )
    holdout = classed[classed.is_test]
    np.testing.assert_allclose(
        result.old_probability, sigmoid(predict_margins(saved_trees(data_dir), holdout))
    )
    old_auc, new_auc = (
        pairwise_auc(result[column], holdout.label)
        for column in ("old_probability", "new_probability")
    )
    assert new_auc > 0.85 and set(result.promoted) == {new_auc > old_auc}
    decision = (
        VersionedFolder(spark, f"{folder}/promotion/decisions").read_table().first()
    )
    assert tuple(decision) == (
        pytest.approx(old_auc),
        pytest.approx(new_auc),
        new_auc > old_auc,
    )


def test_promotes_only_strictly_better_model(spark, inputs, strong, weak, tmp_path):
    serving_dir = f"{tmp_path}/service"

    def attempt_promotion(model, df=inputs.labeled):
        outcome = promote_if_better(
            model, df, "mbl_no", "label", serving_dir, f"{tmp_path}/decisions"
        )
        return outcome.promoted, VersionedFolder(spark, serving_dir).current().number

    weak.save(spark, serving_dir)
    assert attempt_promotion(strong, inputs.labeled.where("label = 1")) == (False, 1)
    assert [attempt_promotion(model) for model in (strong, strong, weak)] == [
        (True, 2),
        (False, 2),
        (False, 2),
    ]
    assert PropensityModel.load(spark, serving_dir).forest == strong.forest


def test_exported_trees_can_be_traversed_without_library(runs, classed):
    nodes = to_pandas(
        runs[model_upkeep.trained_tree_export].result().orderBy("round_no", "node_no")
    )
    trees = [tree.to_dict("records") for _, tree in nodes.groupby("round_no")]
    assert set(nodes.round_no) == set(range(1, 21))
    assert ((nodes.feature == "") == nodes.leaf_value.notna()).all()
    for tree in trees:
        splits = [node for node in tree if node["left_no"] >= 0]
        assert sorted(
            node[side] for node in splits for side in ("left_no", "right_no")
        ) == list(range(1, len(tree)))
        covers = np.bincount(walk(tree, classed), minlength=len(tree))
        for node in reversed(splits):
            covers[node["node_no"]] = covers[node["left_no"]] + covers[node["right_no"]]
        assert [node["cover"] for node in tree] == list(covers)

    margins = predict_margins(trees, classed, "leaf_value")
    positive_rate = classed.label.mean()
    assert pairwise_auc(margins, classed.label) > 0.9
    assert mean_log_loss(margins, classed.label) < mean_log_loss(
        np.log(positive_rate / (1 - positive_rate)), classed.label
    )


def test_export_is_not_committed_on_score_mismatch(spark, inputs, strong, tmp_path):
    index_encoded_model = replace(
        strong,
        encoder=replace(strong.encoder, known_values={"usr_star_cd": [7.0, 1.0]}),
    )
    with pytest.raises(ValueError, match="differently"):
        export_nodes(index_encoded_model, inputs.labeled, str(tmp_path))
    assert not list(tmp_path.rglob("*.parquet"))


def test_export_rerun_overwrites_node_table(spark, inputs, strong, weak, tmp_path):
    for model in (strong, weak):
        export_nodes(model, inputs.labeled, str(tmp_path))
    assert (
        spark.read.parquet(str(tmp_path)).count()
        == len(pq.read_table(tmp_path))
        == len(weak.forest.trees[0].nodes)
    )
