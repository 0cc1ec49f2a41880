"""End-to-end tests for both propensity jobs with their full settings."""

import pytest
from pyspark.sql.functions import col, lit, when

from tests.support import (
    assert_binomial,
    assert_same_rows,
    to_pandas,
    pairwise_auc,
    run_jobs,
    query_arrow,
)
from uptake.plans import propensity_jobs
from uptake.plans.inputs import Inputs
from uptake.plans.presets import FLAG_JOB, LABEL_JOB
from uptake.plans.shared_sql import FLAG_FEATURES, FLAGGED, LABELED
from uptake.sources.versions import VersionedFolder
from uptake.trees.model import PropensityModel

pytestmark = pytest.mark.usefixtures("few_partitions")

FAST_SETTINGS = {"rounds": 3, "max_depth": 2}


def read_report(spark, output_dir, name):
    return to_pandas(
        VersionedFolder(spark, f"{output_dir}/reports/{name}").read_table()
    )


def validate_and_get_test_rows(rows):
    is_test = rows.subset == "test"
    assert (rows.probability.notna() == is_test).all() and (
        rows.prediction.notna() == is_test
    ).all()
    assert (rows.prediction[is_test] == (rows.probability[is_test] > 0.5)).all()
    assert_binomial(is_test.sum(), len(rows), 0.2)
    return rows[is_test]


@pytest.fixture(scope="module")
def outputs(tmp_path_factory):
    return tmp_path_factory.mktemp("jobs")


@pytest.fixture(scope="module")
def runs(spark, few_partitions, data_dir, large_dir, outputs):
    jobs = {
        propensity_jobs.label_propensity_job: (data_dir, f"{outputs}/label"),
        propensity_jobs.flag_propensity_job: (large_dir, f"{outputs}/flag"),
    }
    return run_jobs(spark, jobs)


def test_label_job_trains_saves_model_and_writes_reports(
    spark, data_dir, runs, outputs
):
    result_df = runs[propensity_jobs.label_propensity_job].result()
    output_dir = outputs / "label"
    assert_same_rows(
        result_df.select("mbl_no", "label"),
        query_arrow(data_dir, f"SELECT mbl_no, label FROM {LABELED}"),
    )
    rows = to_pandas(result_df)
    test = validate_and_get_test_rows(rows)
    non_test = rows[rows.subset != "test"]
    sampled = non_test[non_test.subset != "unused"]
    assert pairwise_auc(test.probability, test.label) > 0.82
    assert (
        set(sampled.label) == {0, 1}
        and (sampled.label == 1).sum() == (non_test.label == 1).sum()
    )
    assert_binomial((sampled.label == 0).sum(), (non_test.label == 0).sum(), 0.3)
    assert_binomial((sampled.subset == "fit").sum(), len(sampled), 0.3)

    model = PropensityModel.load(spark, f"{output_dir}/model")
    rescored = dict(
        model.transform(Inputs(spark, data_dir).labeled)
        .select("mbl_no", "probability")
        .collect()
    )
    assert list(test.probability) == [rescored[mbl_no] for mbl_no in test.mbl_no]
    assert model.forest.trees[0].nodes[0].cover == (sampled.subset == "fit").sum()

    assert dict(read_report(spark, output_dir, "training_rows").to_numpy()) == dict(
        sampled.label.value_counts()
    )
    assert set(read_report(spark, output_dir, "settings_not_honoured").setting) == {
        "growth",
        "trees_in_flight",
    }
    assert (
        len(read_report(spark, output_dir, "validation_curve"))
        == len(model.forest.trees) + 20
    )
    split_count = sum(len(tree.nodes) // 2 for tree in model.forest.trees)
    assert (
        read_report(spark, output_dir, "feature_importance").split_count.sum()
        == split_count
    )
    confusion = read_report(spark, output_dir, "confusion")
    assert confusion.label.isna().any()
    assert (confusion.pred_0.sum(), confusion.pred_1.sum()) == (
        (test.prediction == 0).sum(),
        test.prediction.sum(),
    )


def test_flag_job_trains_and_writes_reports(spark, large_dir, runs, outputs):
    result_df = runs[propensity_jobs.flag_propensity_job].result()
    output_dir = outputs / "flag"
    source_query = f"SELECT mbl_no, newflag, coalesce(is_fins_face_rec, 0) AS is_fins_face_rec FROM {FLAGGED}"
    assert_same_rows(
        result_df.select("mbl_no", "newflag", "is_fins_face_rec"),
        query_arrow(large_dir, source_query),
    )
    rows = to_pandas(result_df)
    test = validate_and_get_test_rows(rows)
    non_test = rows[rows.subset != "test"]
    train = rows[rows.subset == "train"]
    assert pairwise_auc(test.probability, test.newflag) > 0.8
    assert (
        set(rows.subset) == {"train", "test", "unused"}
        and rows.groupby("mbl_no")
        .subset.apply(lambda subsets: (subsets == "test").nunique())
        .max()
        == 1
    )
    assert (
        set(train.newflag) == {0, 1}
        and (train.newflag == 0).sum() == (non_test.newflag == 0).sum()
    )
    assert_binomial((train.newflag == 1).sum(), (non_test.newflag == 1).sum(), 0.02)

    assert set(read_report(spark, output_dir, "feature_importance").feature) == {
        *FLAG_FEATURES,
        "brand",
    }
    confusion = test.groupby(["is_fins_face_rec", "prediction"]).size()
    tp = confusion[1, 1]
    fp = confusion[0, 1]
    tn = confusion[0, 0]
    fn = confusion[1, 0]
    assert list(read_report(spark, output_dir, "precision_recall").iloc[0]) == [
        tp,
        fp,
        tn,
        fn,
        tp / (tp + fp),
        tp / (tp + fn),
    ]


def test_holdout_labels_do_not_leak_into_model(spark, awkward_dir, tmp_path):
    inputs = Inputs(spark, awkward_dir)
    settings = LABEL_JOB.updated(FAST_SETTINGS)
    source_df = inputs.table("vip_labeled")
    relabeled_df = source_df.withColumn(
        "label", when(settings.sampling.is_test("mbl_no"), "1").otherwise(col("label"))
    )
    first, second = (
        propensity_jobs.run_label_job(df, inputs.kept_brands, str(tmp_path), settings)
        for df in (source_df, relabeled_df)
    )
    assert first.model.forest.features and first.model == second.model


def test_flag_job_can_evaluate_on_own_label_and_fit_encoders_on_training_rows(
    spark, awkward_dir
):
    inputs = Inputs(spark, awkward_dir)
    settings = FLAG_JOB.updated(
        FAST_SETTINGS | {"fit_encoders_on_test_rows": False, "workers": 10}
    )
    source_df = inputs.table("vip_flagged").withColumn(
        "is_owe", settings.sampling.is_test("mbl_no").cast("int")
    )
    result = propensity_jobs.run_flag_job(
        source_df, inputs.kept_brands, "newflag", settings
    )
    assert result.rows.count() == source_df.count()
    assert (
        sum(result.reports["precision_recall"].first()[:4])
        == result.test_rows.dropna(subset="newflag").count()
    )
    assert result.model.encoder.known_values["is_owe"] == [0.0]
    assert "workers" in dict(result.reports["settings_not_honoured"].collect())


def test_string_feature_fails_job_before_any_write(spark, tiny_dir, tmp_path):
    source_df = (
        Inputs(spark, tiny_dir).table("vip_labeled").withColumn("remark", lit("x"))
    )
    with pytest.raises(ValueError, match="not numeric: remark"):
        propensity_jobs.run_label_job(source_df, [], str(tmp_path))
    assert list(tmp_path.iterdir()) == []
