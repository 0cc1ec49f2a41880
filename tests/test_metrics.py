"""Tests for evaluation metrics, covering overflow and precision with large counts, and for early stopping."""

import numpy as np
import pyarrow as pa
import pytest

from tests.support import (
    configured,
    to_pandas,
    mean_log_loss,
    pairwise_auc,
    saved_trees,
    query_pandas,
    walk,
)
from uptake.operators import metrics, ordering
from uptake.plans.inputs import LABEL_MODEL, Inputs
from uptake.plans.shared_sql import LABELED
from uptake.sources.tables import create_local_table
from uptake.trees.staging import find_early_stopping_rounds, validation_curve

TRILLION = 10**12
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "13"}


def test_auc_does_not_overflow_with_trillions_of_rows(spark):
    counts = [(0.1, TRILLION, 3 * TRILLION), (0.9, 3 * TRILLION, TRILLION)]
    df = create_local_table(spark, counts, "score double, ones bigint, zeros bigint")
    assert metrics.auc_from_counts(df, []).first().auc == pytest.approx(0.75)


def test_auc_is_exact_across_slices_with_ties_and_null_group(spark, monkeypatch):
    rng = np.random.default_rng(0)
    arrow_table = pa.table(
        {
            "model": rng.choice(np.array(["hot", "hot", "other", None]), 900).tolist(),
            "day": pa.array(rng.integers(0, 4, 900, np.int32)).cast(pa.date32()),
            "score": rng.integers(0, 150, 900) / 150,
            "label": rng.integers(0, 2, 900),
        }
    )
    spark_df = spark.createDataFrame(arrow_table)
    pandas_df = arrow_table.to_pandas().fillna("none")
    monkeypatch.setattr(ordering, "ROWS_PER_SLICE", 20)
    with configured(spark, SMALL_BATCH_CONF):
        overall_aucs = metrics.auc(spark_df, ["model"], "score", "label").collect()
        rolling_aucs = metrics.rolling_auc(
            spark_df, ["model"], "day", "score", "label", days=4
        ).collect()
    assert (len(overall_aucs), len(rolling_aucs)) == (3, 12)
    for row in overall_aucs + rolling_aucs:
        last_day = row.asDict().get("end_day", pandas_df.day.max())
        group_df = pandas_df[
            (pandas_df.model == (row.model or "none")) & (pandas_df.day <= last_day)
        ]
        assert row.auc == pytest.approx(
            pairwise_auc(group_df.score, group_df.label), abs=1e-12
        )


def test_validation_curve_is_exact_across_batches_and_slices(spark, tiny_dir):
    inputs = Inputs(spark, tiny_dir)
    df = query_pandas(tiny_dir, f"FROM {LABELED} WHERE label IN (0, 1)")
    with configured(spark, SMALL_BATCH_CONF):
        curve_df = to_pandas(
            validation_curve(
                inputs.saved_model(LABEL_MODEL), inputs.labeled, "label", lanes=3
            )
        )
    tree_outputs = [
        np.array([node["node_value"] for node in tree])[walk(tree, df)]
        for tree in saved_trees(tiny_dir)
    ]
    staged_margins = np.cumsum(tree_outputs, axis=0)
    expected = [
        (pairwise_auc(margins, df.label), mean_log_loss(margins, df.label))
        for margins in staged_margins
    ]
    np.testing.assert_allclose(
        curve_df.sort_values("round_no")[["auc", "log_loss"]], expected, rtol=1e-12
    )


def test_best_threshold_distinguishes_metrics_equal_in_double_precision(spark):
    rows = [
        (0.9, TRILLION - 1, 0, TRILLION, TRILLION),
        (0.1, TRILLION, 1, TRILLION, TRILLION),
    ]
    assert (
        len({2 * tp / (tp + fp + positives) for _, tp, fp, positives, _ in rows}) == 1
    )
    df = create_local_table(
        spark,
        rows,
        "threshold double, tp bigint, fp bigint, ones_total bigint, zeros_total bigint",
    )
    best_thresholds = {
        row.criterion: row.threshold
        for row in metrics.find_best_thresholds(df, []).collect()
    }
    assert best_thresholds == {"f1": 0.1, "separation": 0.9}


@pytest.mark.parametrize(
    ("aucs", "expected"),
    [
        ([0.6, 0.7, 0.7, 0.65, 0.9], (2, 4, 0.7, True)),
        ([0.6, 0.7, 0.65, 0.8, 0.7], (4, 5, 0.8, False)),
        ([0.6, 0.7, 0.6, 0.6], (2, 4, 0.7, False)),
        ([None, None, None, None], (None, None, None, None)),
    ],
)
def test_early_stopping_requires_strict_improvement_to_reset_patience(
    spark, aucs, expected
):
    curve_df = create_local_table(
        spark, enumerate(aucs, start=1), "round_no int, auc double"
    )
    assert (
        tuple(find_early_stopping_rounds(curve_df, [], patience=2).first()) == expected
    )
