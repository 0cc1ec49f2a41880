"""Tests for streaming jobs with out-of-order data, multiple micro-batches, restarts and batch replay."""

import re
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows, to_pandas, query_pandas, query_arrow
from uptake.plans.inputs import LABEL_MODEL, Inputs
from uptake.sources.schemas import FEED_SCHEMA
from uptake.sources.tables import read_parquet_stream
from uptake.streaming import feed, feed_sql, score_log, score_log_sql
from uptake.streaming.running import deduplicate_stream
from uptake.trees.forest import Forest

STREAMS = {
    feed.stream_feed_scoring: ("subscriber_feed", feed_sql.FEED_SCORING),
    feed.stream_feed_health: ("subscriber_feed", feed_sql.FEED_HEALTH),
    score_log.stream_daily_confusion: ("score_log", score_log_sql.DAILY_CONFUSION),
    score_log.stream_prospect_state: ("score_log", score_log_sql.PROSPECT_STATE),
    score_log.stream_model_disagreement: (
        "score_log",
        score_log_sql.MODEL_DISAGREEMENT,
    ),
}
NULL_MOBILE_NUMBER_QUERY = (
    "SELECT DISTINCT feed_id, imei FROM subscriber_feed WHERE mbl_no IS NULL"
)


def prepare_stream_source(table: str, source_dir: str, input_dir: Path) -> Path:
    """Create and return an empty landing directory for `table` in `input_dir`, symlinking the other tables."""
    landing_dir = input_dir / f"{table}.parquet"
    landing_dir.mkdir(parents=True)
    for path in Path(source_dir).iterdir():
        if path.name != landing_dir.name:
            (input_dir / path.name).symlink_to(path)
    return landing_dir


def add_source_file(source_dir: str, landing_dir: Path, part: int) -> None:
    (landing_dir / f"part-{part}.parquet").hardlink_to(
        Path(source_dir) / landing_dir.name / f"part-{part}.parquet"
    )


def delete_last_commit(output_dir: Path) -> None:
    """Delete each checkpoint's latest commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in output_dir.glob("checkpoints/*/commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("stream", STREAMS, ids=lambda stream: stream.__name__)
def test_stream_matches_batch_query_after_every_restart(
    spark, awkward_dir, tmp_path, stream
):
    table, reference_query = STREAMS[stream]
    input_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    landing_dir = prepare_stream_source(table, awkward_dir, input_dir)
    for part in range(3):
        add_source_file(awkward_dir, landing_dir, part)
        assert_same_rows(
            stream(spark, str(input_dir), str(output_dir)),
            query_arrow(str(input_dir), reference_query),
        )
        if part == 1:
            delete_last_commit(output_dir)
    assert_same_rows(
        stream(spark, str(input_dir), str(output_dir)),
        query_arrow(awkward_dir, reference_query),
    )
    if stream is feed.stream_feed_scoring:
        quarantined_df = spark.read.parquet(f"{output_dir}/quarantine").select(
            "feed_id", "imei"
        )
        assert_same_rows(
            quarantined_df, query_arrow(awkward_dir, NULL_MOBILE_NUMBER_QUERY)
        )


def test_running_stream_switches_to_newly_saved_model(spark, awkward_dir, tmp_path):
    inputs = Inputs(spark, awkward_dir)
    models_dir = str(tmp_path / "models")
    output_dir = str(tmp_path / "output")
    old_model = inputs.saved_model(LABEL_MODEL)
    new_model = replace(old_model, forest=Forest(old_model.forest.trees[:5]))
    landing_dir = prepare_stream_source(
        "subscriber_feed", awkward_dir, tmp_path / "data"
    )
    old_model.save(spark, models_dir)
    writers = feed.model_swap_writers(
        read_parquet_stream(spark, str(landing_dir), FEED_SCHEMA),
        models_dir,
        output_dir,
    )
    queries = [writer.start() for writer in writers]

    def process_file(part: int) -> None:
        add_source_file(awkward_dir, landing_dir, part)
        for query in queries:
            query.processAllAvailable()

    try:
        process_file(0)
        # Simulate an incomplete model save.
        (Path(models_dir) / "v000002" / "trees").mkdir(parents=True)
        process_file(1)
        new_model.save(spark, models_dir)
        process_file(2)
    finally:
        for query in queries:
            query.stop()

    scores = to_pandas(feed.read_model_swap_scores(spark, output_dir))
    records = query_pandas(
        awkward_dir,
        "SELECT DISTINCT feed_id FROM subscriber_feed WHERE mbl_no IS NOT NULL",
    )
    pre_swap_ids = pq.read_table(
        [landing_dir / "part-0.parquet", landing_dir / "part-1.parquet"]
    )["feed_id"].to_pylist()
    assert sorted(scores.feed_id) == sorted(records.feed_id)
    assert list(scores.model_version) == [
        1 if feed_id in pre_swap_ids else 3 for feed_id in scores.feed_id
    ]
    for version, model in {1: old_model, 3: new_model}.items():
        expected = dict(
            model.transform(inputs.feed).select("feed_id", "probability").collect()
        )
        version_scores = scores[scores.model_version == version]
        assert len(version_scores) and list(version_scores.probability) == [
            expected[feed_id] for feed_id in version_scores.feed_id
        ]


def test_deduplicates_without_sending_payload_columns_to_python(spark, capsys):
    source_df = spark.range(60, numPartitions=2).selectExpr(
        "nullif(id % 4, 3) as record_id", "id % 4 * 10 as amount"
    )
    deduplicated_df = deduplicate_stream(source_df.localCheckpoint(), "record_id")
    deduplicated_df.explain()
    (python_operator,) = re.findall(
        r"(?:MapInArrow|ArrowEvalPython) .*", capsys.readouterr().out
    )
    assert "record_id" in python_operator and "amount" not in python_operator
    assert deduplicated_df.orderBy("amount").collect() == [
        (0, 0),
        (1, 10),
        (2, 20),
        (None, 30),
    ]
