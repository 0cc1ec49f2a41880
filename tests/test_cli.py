"""CLI tests covering model training through scoring."""

import logging

import pytest

from uptake.cli import discover_jobs, main
from uptake.sources.versions import VersionedFolder
from uptake.streaming.feed import read_model_swap_scores
from uptake.trees.model import PropensityModel

FAST_TRAINING_ARGS = "--set rounds=2 --set max_depth=2 --set patience=None"


@pytest.fixture(autouse=True)
def restored_log_level():
    yield
    logging.getLogger("uptake").setLevel(logging.NOTSET)


def test_list_describes_every_job(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(discover_jobs())
    assert all(line.endswith(".") for line in lines)


def test_run_passes_arguments_and_writes_result(spark, tiny_dir, tmp_path):
    main(
        f"run top_prospects_per_city --data {tiny_dir} --set count=1 --result {tmp_path}".split()
    )
    assert {row.city_rank for row in spark.read.parquet(str(tmp_path)).collect()} == {1}


def test_run_logs_job_report(spark, tiny_dir, caplog):
    main(f"run label_feature_vectors --data {tiny_dir}".split())
    assert ["177", "brand_index"] in [line.split() for line in caplog.text.splitlines()]


def test_trained_model_supports_batch_and_stream_scoring(
    spark, tiny_dir, tmp_path, capsys
):
    model_args = f"--model-folder {tmp_path}/model"
    feed_args = f"--source {tiny_dir}/subscriber_feed.parquet"
    table_args = f"--source {tiny_dir}/vip_labeled.parquet --kept-brands {tiny_dir}/kept_brands.parquet"
    main(
        f"label-job {table_args} {model_args} {FAST_TRAINING_ARGS} --set sampling.fit_share=1 --set threads=4".split()
    )
    stdout = capsys.readouterr().out
    assert all(
        word in stdout for word in ("training_rows", "split_count", "pred_1", "threads")
    )
    assert len(PropensityModel.load(spark, f"{tmp_path}/model").forest.trees) == 2

    main(
        f"score {feed_args} {model_args} --output {tmp_path}/batch --keep feed_id".split()
    )
    main(f"stream scores {feed_args} {model_args} --output {tmp_path}/stream".split())
    batch_scores = (
        spark.read.parquet(f"{tmp_path}/batch")
        .select("feed_id", "probability")
        .collect()
    )
    stream_scores = (
        read_model_swap_scores(spark, f"{tmp_path}/stream")
        .select("feed_id", "probability")
        .collect()
    )
    assert stream_scores and set(stream_scores) <= set(batch_scores)


def test_flag_job_writes_rows_and_reports(spark, tiny_dir, tmp_path):
    table_args = f"--source {tiny_dir}/vip_flagged.parquet --kept-brands {tiny_dir}/kept_brands.parquet"
    main(
        f"flag-job {table_args} --truth-column is_owe --output {tmp_path} {FAST_TRAINING_ARGS}".split()
    )
    assert "is_owe" in spark.read.parquet(f"{tmp_path}/rows").columns
    importance_df = VersionedFolder(
        spark, f"{tmp_path}/reports/feature_importance"
    ).read_table()
    assert "is_owe" not in {row.feature for row in importance_df.collect()}


def test_rejects_malformed_setting(capsys):
    with pytest.raises(SystemExit):
        main(["run", "label_audit", "--data", "anywhere", "--set", "rounds"])
    assert "NAME=VALUE" in capsys.readouterr().err
