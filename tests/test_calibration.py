"""Tests that isotonic regression and Platt scaling satisfy their optimality conditions."""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import to_pandas, mean_log_loss, query_pandas
from uptake.operators import calibration
from uptake.operators.calibration import pool_violators, fit_platt_scaling
from uptake.plans import evaluation
from uptake.plans.shared_sql import LABELED_SCORES
from uptake.sources.tables import create_local_table


@pytest.fixture(params=["data_dir", "awkward_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def reference_isotonic_blocks(points):
    """Pool sorted (score, n_rows, n_positives) points into (min_score, max_score, n_rows, n_positives) blocks."""
    blocks = []
    for score, n_rows, n_positives in points:
        min_score = score
        while blocks and Fraction(blocks[-1][3], blocks[-1][2]) >= Fraction(
            n_positives, n_rows
        ):
            min_score, _, prev_rows, prev_positives = blocks.pop()
            n_rows = n_rows + prev_rows
            n_positives = n_positives + prev_positives
        blocks.append((min_score, score, n_rows, n_positives))
    return blocks


def assert_best_fit(fit, probabilities, labels):
    clipped = np.clip(probabilities, 1e-6, 1 - 1e-6)
    design = np.stack([np.log(clipped / (1 - clipped)), np.ones(len(clipped))], axis=1)
    margins = design @ [fit.slope, fit.intercept]
    calibrated_probs = np.exp(-np.logaddexp(0, -margins))
    gradient = design.T @ (calibrated_probs - labels)
    hessian = design.T * (calibrated_probs * (1 - calibrated_probs)) @ design
    assert gradient @ np.linalg.solve(hessian, gradient) / len(labels) < 1e-10
    assert fit.log_loss == pytest.approx(mean_log_loss(margins, labels), abs=1e-10)


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 4), st.integers(0, 4)).filter(sum), min_size=1),
    st.sampled_from([1, 10**12]),
)
def test_pool_violators_matches_sequential_reference(counts, scale):
    points = [
        (float(i), (n_positives + n_negatives) * scale, n_positives * scale)
        for i, (n_positives, n_negatives) in enumerate(counts)
    ]
    scores, row_counts, positive_counts = zip(*reversed(points), strict=True)
    pooled = pool_violators(
        pa.table(
            {
                "min_score": scores,
                "max_score": scores,
                "n_rows": row_counts,
                "ones": positive_counts,
            }
        )
    )
    assert list(zip(*pooled.values(), strict=True)) == reference_isotonic_blocks(points)


def test_isotonic_blocks_match_sequential_reference(spark, tables):
    query = f"""SELECT model_name, probability, count(*) AS n, sum(label)::BIGINT AS ones
        FROM {LABELED_SCORES} GROUP BY ALL ORDER BY ALL"""
    expected = [
        (model, block_no, min_score, max_score, n_rows, n_positives / n_rows)
        for model, points in query_pandas(tables, query).groupby("model_name")
        for block_no, (min_score, max_score, n_rows, n_positives) in enumerate(
            reference_isotonic_blocks(points.iloc[:, 1:].itertuples(index=False)), 1
        )
    ]
    assert (
        sorted(map(tuple, evaluation.isotonic_calibration(spark, tables).collect()))
        == expected
    )


def test_sigmoid_fit_minimises_log_loss_or_is_null_without_class_overlap(spark, tables):
    fits = to_pandas(evaluation.sigmoid_calibration(spark, tables)).set_index(
        "model_name"
    )
    labeled_scores = query_pandas(tables, f"SELECT * FROM {LABELED_SCORES}")
    assert set(fits.index) == set(labeled_scores.model_name)
    for model, model_rows in labeled_scores.groupby("model_name"):
        positive_scores, negative_scores = (
            model_rows.probability[model_rows.label == label] for label in (1, 0)
        )
        assert fits.n_rows[model] == len(model_rows)
        if (
            positive_scores.min() < negative_scores.max()
            and negative_scores.min() < positive_scores.max()
        ):
            assert_best_fit(
                fits.loc[model],
                model_rows.probability.to_numpy(),
                model_rows.label.to_numpy(),
            )
        else:
            assert fits.loc[model, ["slope", "intercept", "log_loss"]].isna().all()


def test_sigmoid_fit_converges_on_nearly_separable_classes(spark):
    points = [
        (0.0, 0),
        (0.3, 0),
        (0.8999, 0),
        (0.9, 1),
        (0.9001, 0),
        (0.9002, 1),
        (1.0, 1),
    ] + [(0.01, 0)] * 500
    df = create_local_table(
        spark, [(None, *point) for point in points], "model string, p double, y int"
    )
    assert_best_fit(
        fit_platt_scaling(df, "model", "p", "y").first(), *np.array(points).T
    )


def test_multi_stage_pooling_matches_sequential_reference(spark, monkeypatch):
    monkeypatch.setattr(calibration, "STRETCHES_POOLED", 2)
    scores = np.arange(500) / 500
    labels = (np.random.default_rng(0).random(500) < scores).astype(int)
    blocks = calibration.fit_isotonic_regression(
        spark.createDataFrame(pa.table({"x": scores, "y": labels})), [], "x", "y"
    )
    expected = reference_isotonic_blocks(
        (score, 1, label) for score, label in zip(scores, labels.tolist(), strict=True)
    )
    assert [row[1:4] for row in sorted(blocks.collect())] == [
        block[:3] for block in expected
    ]
