"""Tests comparing model explanations and leaf refitting with brute-force reference implementations."""

import math
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.support import (
    sigmoid,
    to_pandas,
    goes_left,
    predict_margins,
    saved_trees,
    query_pandas,
    walk,
    override_tables,
)
from uptake.plans import model_upkeep, saved_models
from uptake.plans.inputs import LABEL_MODEL, Inputs
from uptake.plans.shared_sql import LABELED
from uptake.trees import explain, shapley
from uptake.trees.forest import FeatureBatch, Forest, Node, Tree
from uptake.trees.model import PropensityModel


def coalition_value(nodes, left_masks, coalition, node_no=0):
    node = nodes[node_no]
    if node["left_no"] < 0:
        return node["node_value"]
    left, right = (
        coalition_value(nodes, left_masks, coalition, node[side])
        for side in ("left_no", "right_no")
    )
    left_weight = (
        left_masks[node_no]
        if node["feature"] in coalition
        else nodes[node["left_no"]]["cover"] / node["cover"]
    )
    return left_weight * left + (1 - left_weight) * right


def brute_force_shapley(nodes, df):
    left_masks = {
        node["node_no"]: goes_left(node, df) for node in nodes if node["left_no"] >= 0
    }
    features = {nodes[node_no]["feature"] for node_no in left_masks}
    subsets = [
        frozenset(subset)
        for size in range(len(features) + 1)
        for subset in combinations(features, size)
    ]
    values = {subset: coalition_value(nodes, left_masks, subset) for subset in subsets}
    return {
        feature: sum(
            (values[subset | {feature}] - values[subset])
            / len(features)
            / math.comb(len(features) - 1, len(subset))
            for subset in subsets
            if feature not in subset
        )
        for feature in features
    }


def features_of(nodes):
    return {node["feature"] for node in nodes if node["left_no"] >= 0}


def test_shapley_importance_matches_brute_force(spark, awkward_dir, tmp_path):
    trees = pq.read_table(f"{awkward_dir}/saved_trees.parquet")
    small_trees = trees.filter(
        [len(features_of(nodes)) <= 9 for nodes in trees["nodes"].to_pylist()]
    )
    input_dir = override_tables(awkward_dir, tmp_path, saved_trees=small_trees)
    df = query_pandas(input_dir, f"SELECT * FROM {LABELED}")
    expected = {}
    for nodes in saved_trees(input_dir):
        for feature, values in brute_force_shapley(nodes, df).items():
            expected[feature] = expected.get(feature, 0) + values

    result = saved_models.shapley_importance(spark, input_dir).collect()
    assert len(result) == len(expected) > 20
    for feature, mean_abs, max_abs in result:
        abs_values = abs(expected[feature])
        assert (mean_abs, max_abs) == pytest.approx(
            (abs_values.mean(), abs_values.max()), rel=1e-9
        )


@pytest.mark.parametrize("kept_tables", [0, 500, 100_000])
def test_shapley_values_and_mean_margin_sum_to_row_margin(
    spark, tiny_dir, monkeypatch, kept_tables
):
    monkeypatch.setattr(shapley, "KEPT_LEAF_TABLES", kept_tables)
    trees = saved_trees(tiny_dir)
    df = query_pandas(tiny_dir, f"SELECT * FROM {LABELED}")
    forest = Inputs(spark, tiny_dir).saved_model(LABEL_MODEL).forest
    brand_codes, brand_names = df.brand.factorize()
    columns = {
        feature: df[feature].fillna(0).to_numpy(float)
        for feature in forest.numeric_features
    }

    values = shapley.ShapleyExplainer(forest).values(
        FeatureBatch(columns | {"brand": brand_codes}, list(brand_names))
    )
    mean_margin = sum(coalition_value(nodes, {}, set()) for nodes in trees)
    np.testing.assert_allclose(
        mean_margin + sum(values.values()), predict_margins(trees, df), atol=1e-12
    )


def test_contributions_and_root_values_sum_to_margin(spark, tiny_dir):
    inputs = Inputs(spark, tiny_dir)
    trees = saved_trees(tiny_dir)
    reasons_df = to_pandas(
        explain.top_reasons(
            inputs.saved_model(LABEL_MODEL), inputs.labeled, "mbl_no", count=1000
        )
    )
    margins = predict_margins(
        trees, query_pandas(tiny_dir, f"SELECT * FROM {LABELED} ORDER BY mbl_no")
    )
    base_margin = sum(nodes[0]["node_value"] for nodes in trees)
    assert list(reasons_df.groupby("mbl_no").contribution.sum() + base_margin) == list(
        margins
    )


def test_model_without_splits_returns_scores_and_empty_explanations(spark, tiny_dir):
    df = Inputs(spark, tiny_dir).labeled
    model = PropensityModel.on_raw_values(
        Forest((Tree(1, (Node(0.25, cover=1),)),)), []
    )
    assert {row.margin for row in model.transform(df).select("margin").collect()} == {
        0.25
    }
    assert explain.top_reasons(model, df, "mbl_no", 3).collect() == []
    assert shapley.compute_shapley_importance(model, df).collect() == []
    assert (
        explain.permutation_importance(
            model, df.where("label = 1"), "mbl_no", "label", 1
        ).collect()
        == []
    )


def test_permutation_importance_is_close_to_monte_carlo_mean(spark, data_dir):
    trees = saved_trees(data_dir)
    df = query_pandas(data_dir, f"SELECT * FROM {LABELED} WHERE label IN (0, 1)")
    margins = predict_margins(trees, df)
    rng = np.random.default_rng(0)
    losses = (sigmoid(margins) - df.label) ** 2
    result = (
        to_pandas(saved_models.permutation_importance(spark, data_dir))
        .set_index("feature")
        .sort_index()
    )
    assert set(result.index) == set().union(*map(features_of, trees))
    np.testing.assert_allclose(result.base_loss, losses.mean())

    for feature in ("brand", "app5", "usr_star_cd", "last3_mon_avg_arpu", "is_owe"):
        affected_trees = [nodes for nodes in trees if feature in features_of(nodes)]
        unaffected_margins = margins - predict_margins(affected_trees, df)
        resamples = (
            df.assign(**{feature: rng.choice(df[feature], len(df))}) for _ in range(8)
        )
        probs = [
            sigmoid(unaffected_margins + predict_margins(affected_trees, sample_df))
            for sample_df in resamples
        ]
        loss_deltas = np.array([(prob - df.label) ** 2 - losses for prob in probs])
        std_error = loss_deltas.std() / math.sqrt(len(df))
        assert result.loss_increase[feature] == pytest.approx(
            loss_deltas.mean(), abs=4 * std_error
        )

    rerun_result = (
        to_pandas(saved_models.permutation_importance(spark, data_dir))
        .set_index("feature")
        .sort_index()
    )
    np.testing.assert_allclose(rerun_result, result, atol=1e-12)


def test_leaf_refit_matches_sequential_refit_and_saves_model(
    spark, awkward_dir, tmp_path
):
    df = query_pandas(
        awkward_dir, f"SELECT * FROM {LABELED} WHERE label IN (0, 1) ORDER BY mbl_no"
    )
    margins, expected = np.zeros(len(df)), []
    for round_no, nodes in enumerate(saved_trees(awkward_dir), start=1):
        leaf_ids = walk(nodes, df)
        probs = sigmoid(margins)
        for leaf in (node for node in nodes if node["left_no"] < 0):
            in_leaf = leaf_ids == leaf["node_no"]
            value = (
                0.1
                * (df.label - probs)[in_leaf].sum()
                / ((probs * (1 - probs))[in_leaf].sum() + 1)
            )
            expected.append(
                (round_no, leaf["node_no"], in_leaf.sum(), leaf["node_value"], value)
            )
            margins[in_leaf] += value

    result = model_upkeep.leaf_refit(spark, awkward_dir, str(tmp_path))
    np.testing.assert_allclose(sorted(result.collect()), expected, atol=1e-12)
    scored_df = PropensityModel.load(spark, str(tmp_path)).transform(
        Inputs(spark, awkward_dir).labeled
    )
    saved_margins = to_pandas(
        scored_df.where("label in (0, 1)").orderBy("mbl_no").select("margin")
    ).margin
    np.testing.assert_allclose(saved_margins, margins)
