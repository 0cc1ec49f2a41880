"""Tests for the physical plan properties the jobs need to scale, independent of test data size."""

import re

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, explode, lit, sequence

from tests.support import configured
from uptake.operators import metrics, ordering
from uptake.plans import evaluation, features, scoring, splits
from uptake.plans.inputs import LABEL_MODEL, Inputs
from uptake.trees.growth import BinnedTree
from uptake.trees.passes import ModelState, find_node_splits
from uptake.trees.progress import Fit
from uptake.trees.selection import score_with_models
from uptake.trees.settings import BoostingSettings
from uptake.trees.staging import DEFAULT_NUM_SHARDS, compute_staged_margin_chunks


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df: DataFrame) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture(scope="module")
def inputs(spark, tiny_dir):
    return Inputs(spark, tiny_dir)


def steps(plan: str) -> list[str]:
    """Return the plan's operator names in execution order."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def get_scanned_columns(plan: str) -> set[str]:
    return set(
        re.findall(
            r"(\w+)#",
            "".join(re.findall(r"Scan parquet.*\nOutput \[\d+\]: (.*)", plan)),
        )
    )


@pytest.mark.parametrize(
    "job",
    [
        features.label_model_table,
        splits.random_split,
        splits.keyed_split,
        splits.majority_downsample,
    ],
    ids=lambda job: job.__name__,
)
def test_preparation_and_sampling_use_one_scan_and_no_shuffle_or_python(
    spark, tiny_dir, plan_of, job
):
    operators = steps(plan_of(job(spark, tiny_dir)))
    assert operators.count("Scan") == 1
    assert set(operators) <= {"Scan", "ColumnarToRow", "Filter", "Project"}


def test_sparse_vector_codegen_stays_within_jit_method_size_limit(
    spark, tiny_dir, capsys
):
    # Use Spark's default limit, which applies to sessions not created by `build_session`.
    with configured(spark, {"spark.sql.codegen.hugeMethodLimit": "65535"}):
        features.flag_sparse_vectors(spark, tiny_dir).explain("codegen")
    code = capsys.readouterr().out
    assert "WholeStageCodegen subtrees" in code
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code)), default=0) <= 8000
    )


def test_scoring_prunes_unused_columns_and_avoids_shuffle(inputs, plan_of):
    model = inputs.saved_model(LABEL_MODEL)
    plan = plan_of(
        model.transform(inputs.feed).select("feed_id", "probability", "prediction")
    )
    assert get_scanned_columns(plan) == {
        "feed_id",
        "term_brand",
        *model.forest.numeric_features,
    }
    assert "Exchange" not in steps(plan)
    assert steps(plan).count("ArrowEvalPython") == 1


def test_multiple_models_are_scored_in_one_python_udf_pass(inputs, plan_of):
    scored_df = score_with_models(
        list(inputs.saved_models().values()), inputs.feed, ["feed_id"]
    )
    assert steps(plan_of(scored_df)).count("ArrowEvalPython") == 1


def test_score_log_filters_are_pushed_down(spark, tiny_dir, plan_of):
    plan = plan_of(evaluation.calibration_table(spark, tiny_dir))
    assert get_scanned_columns(plan) == {"model_name", "probability", "label"}
    assert re.search(
        r"PushedFilters: .*LessThanOrEqual\(probability,1.0\).*In\(label", plan
    )


def test_auc_aggregates_ties_before_shuffle_and_sorts_only_within_slices(
    inputs, plan_of
):
    operators = steps(
        plan_of(
            metrics.auc(inputs.judged_scores, ["model_name"], "probability", "label")
        )
    )
    assert operators.index("HashAggregate") < operators.index("Exchange")
    assert operators[: operators.index("MapInArrow")].count("Exchange") == 2


def test_rolling_auc_adds_no_extra_shuffle_of_counts(spark, tiny_dir, plan_of):
    operators = steps(plan_of(evaluation.rolling_auc(spark, tiny_dir)))
    assert operators[: operators.index("MapInArrow")].count("Exchange") == 2


def test_partial_and_final_histogram_aggregation_and_split_selection_run_in_spark(
    inputs, plan_of
):
    settings = BoostingSettings()
    with inputs.label_trainer.prepared(inputs.labeled, [Fit(settings)]) as training_set:
        (bins,) = training_set.bins
        state = ModelState(
            settings,
            np.ones(bins.brand_feature + 1),
            0.0,
            (),
            (BinnedTree.seedling(1, 0.0, bins),),
            0,
        )
        splits_df = find_node_splits(training_set.fit_rows, {0: state})
        operators = [
            op
            for op in steps(plan_of(splits_df))
            if re.search("Python|Arrow|Aggregate|Exchange|Window", op)
        ]
        assert operators[:6] == [
            "ArrowEvalPython",
            "HashAggregate",
            "Exchange",
            "HashAggregate",
            "Exchange",
            "Window",
        ]
        assert not {"ArrowEvalPython", "Exchange"} & set(operators[6:])
        assert "binary" not in dict(training_set.fit_rows.dtypes).values()
        assert splits_df.count() == 1


def test_training_reads_source_once(spark, inputs):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    source_df = inputs.labeled.mapInArrow(count_rows, inputs.labeled.schema)
    spec = Fit(
        BoostingSettings(rounds=1, max_depth=1), validation=col("mbl_no") % 2 == 0
    )
    inputs.label_trainer.train_together(source_df, [spec])
    assert rows_read.value == inputs.labeled.count()


def test_staged_margin_chunks_per_batch_do_not_grow_with_input_size(inputs):
    model = inputs.saved_model(LABEL_MODEL)
    small_df = inputs.labeled.filter("label in (0, 1)").coalesce(1)
    large_df = small_df.withColumn("copy", explode(sequence(lit(1), lit(20))))
    chunk_counts = [
        compute_staged_margin_chunks(model, df, "label", DEFAULT_NUM_SHARDS).count()
        for df in (small_df, large_df)
    ]
    assert (
        chunk_counts[0]
        == chunk_counts[1]
        <= DEFAULT_NUM_SHARDS * len(model.forest.trees)
    )


def test_top_rows_are_pruned_before_shuffle(inputs, plan_of):
    operators = steps(
        plan_of(
            ordering.get_top_rows(
                inputs.valid_scores, ["city_cd"], [desc("probability")], 20
            )
        )
    )
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


@pytest.mark.parametrize(
    "job",
    [evaluation.submission_evaluation, scoring.top_prospects_per_city],
    ids=lambda job: job.__name__,
)
def test_unbounded_tables_are_not_broadcast(spark, tiny_dir, plan_of, job):
    assert "Broadcast" not in plan_of(job(spark, tiny_dir))
