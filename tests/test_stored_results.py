"""Tests for reruns, replays and interruptions of jobs that write output."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, raise_error

from tests.support import assert_same_rows, to_pandas, query_arrow
from uptake.plans import scoring, scoring_sql, splits
from uptake.plans.inputs import FLAG_MODEL, LABEL_MODEL, Inputs
from uptake.plans.shared_sql import FLAG_FEATURES, LABEL_FEATURES
from uptake.sources.exports import export_table
from uptake.sources.storage import (
    Location,
    ManagedFolder,
    scratch_folder,
    get_shared_folder,
)
from uptake.sources.stored_tables import AppendedTable, MergedTable, PartitionedTable
from uptake.sources.tables import collect_bounded, read_source, create_local_table
from uptake.sources.versions import VersionedFolder


@pytest.fixture
def stop_at_commit(monkeypatch):
    """Return a helper that injects a one-time failure just before committing the version with a given path suffix."""

    def inject_failure(path_suffix: str) -> None:
        original_write = Location.write

        def write_or_fail(location, content):
            if location.path.endswith(f"{path_suffix}/_COMMITTED"):
                monkeypatch.setattr(Location, "write", original_write)
                raise InterruptedError
            original_write(location, content)

        monkeypatch.setattr(Location, "write", write_or_fail)

    return inject_failure


def get_parquet_mtimes(folder: Path) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in folder.rglob("*.parquet")}


def test_failed_write_preserves_previous_version(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        folder.read_table()
    folder.write_table(spark.range(3))
    with pytest.raises(InterruptedError), folder.new_table(spark.range(5)):
        raise InterruptedError
    assert folder.read_table().count() == 3
    assert (
        folder.write_table(spark.range(0).withColumn("part", lit("a")), ["part"])
        .read_table()
        .count()
        == 0
    )


def test_cleanup_only_removes_versions_created_by_current_run(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    VersionedFolder(spark, str(tmp_path)).write_table(spark.range(1))
    later_run = VersionedFolder(spark, str(tmp_path))
    for size in (2, 3):
        later_run.write_table(spark.range(size))
    later_run.release_before(3)
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "notes.txt",
        "v000001",
        "v000003",
    ]
    with pytest.raises(FileExistsError):
        ManagedFolder(Location(spark, str(tmp_path)))


def test_scratch_folder_is_created_in_shared_folder_and_cleaned_up(spark):
    with scratch_folder(spark, "trial") as folder:
        assert (
            spark.conf.get("spark.checkpoint.dir") in folder
            and Location(spark, folder).exists()
        )
    assert not Location(spark, folder).exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "things")) == 3
    with pytest.raises(ValueError, match="at most 3 things"):
        collect_bounded(spark.range(4), 3, "things")


def test_read_source_accepts_path_or_catalog_table(spark, tiny_dir):
    read_source(spark, f"{tiny_dir}/kept_brands.parquet").write.saveAsTable(
        "default.brands"
    )
    assert read_source(spark, "default.brands").count() == 50


@pytest.mark.parametrize("max_parts", [1, 3])
def test_merged_table_is_correct_after_every_merge(spark, tmp_path, max_parts):
    def get_max_per_key(df):
        return df.groupBy("key").agg(F.max("value").alias("value"))

    table = MergedTable(spark, str(tmp_path), get_max_per_key, max_parts)
    expected = {}
    for key, value in [(1, 5), (2, 1), (1, 3), (2, 4), (2, 4), (3, 0), (1, 9), (4, 4)]:
        table.merge(create_local_table(spark, [(key, value)], "key int, value int"))
        expected[key] = max(value, expected.get(key, value))
        assert sorted(map(tuple, table.read().collect())) == sorted(expected.items())
    assert len(list(tmp_path.iterdir())) <= 2 * max_parts


def test_replayed_batch_is_appended_once(spark, tmp_path):
    for batch_id in (0, 1, 1, 2):
        AppendedTable(spark, str(tmp_path)).append(
            spark.range(batch_id, batch_id + 1), batch_id
        )
    assert sorted(
        row.id for row in AppendedTable(spark, str(tmp_path)).read().collect()
    ) == [0, 1, 2]


def test_appended_batches_are_compacted(spark, tmp_path):
    table = AppendedTable(spark, str(tmp_path), parts_per_merge=3)
    for batch_id in range(10):
        table.append(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
        assert sorted(row.id for row in table.read().collect()) == list(
            range(batch_id + 1)
        )
    assert sorted(path.name for path in tmp_path.iterdir()) == ["v000009", "v000010"]


@pytest.mark.parametrize(
    "job",
    [
        scoring.scored_rows_export,
        scoring.submission_extract,
        splits.training_set_export,
    ],
)
def test_rerun_replaces_export(spark, tiny_dir, awkward_dir, tmp_path, job):
    job(spark, awkward_dir, str(tmp_path))
    expected = job(spark, tiny_dir).toArrow()
    assert_same_rows(job(spark, tiny_dir, str(tmp_path)), expected)
    assert_same_rows(
        spark.read.parquet(str(tmp_path)).select(expected.column_names), expected
    )
    assert pq.read_table(tmp_path).num_rows == expected.num_rows


def test_export_archives_replaced_files_and_survives_failed_rerun(spark, tmp_path):
    export_table(spark.range(3), str(tmp_path))
    original_files = {path.name for path in get_parquet_mtimes(tmp_path)}
    with pytest.raises(Exception, match="made to fail"):
        export_table(
            spark.range(5).select(raise_error("made to fail").cast("int").alias("id")),
            str(tmp_path),
        )
    assert pq.read_table(tmp_path).num_rows == 3
    assert export_table(spark.range(2), str(tmp_path)).count() == 2
    assert {
        path.name for path in get_parquet_mtimes(tmp_path / "_replaced")
    } == original_files


def test_export_rejects_folder_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    with pytest.raises(FileExistsError):
        export_table(spark.range(1), str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def test_exported_features_have_no_missing_values(spark, awkward_dir, tmp_path):
    all_features = {*LABEL_FEATURES, *FLAG_FEATURES, "brand"}
    for job, features in {
        splits.training_set_export: LABEL_FEATURES,
        scoring.scored_rows_export: all_features,
    }.items():
        job(spark, awkward_dir, str(tmp_path))
        assert (
            to_pandas(spark.read.parquet(str(tmp_path)))[list(features)]
            .notna()
            .all(axis=None)
        )


def test_upsert_handles_interrupted_out_of_order_and_replayed_loads(
    spark, awkward_dir, tmp_path, stop_at_commit
):
    inputs = Inputs(spark, awkward_dir)
    model = inputs.saved_model(LABEL_MODEL)
    month = F.month("loaded_at")
    initial_scores = scoring.upsert_monthly_loads(
        inputs.feed.where(month.between(5, 9)), model, str(tmp_path)
    ).toArrow()

    stop_at_commit(
        f"current/v{VersionedFolder(spark, f'{tmp_path}/current').current().number + 1:06d}"
    )
    with pytest.raises(InterruptedError):
        scoring.upsert_monthly_loads(
            inputs.feed.where(month == 1), model, str(tmp_path)
        )
    assert_same_rows(
        scoring.current_scores(spark, str(tmp_path)).read(), initial_scores
    )

    final_df = scoring.upsert_monthly_loads(
        inputs.feed.where(month != 6), model, str(tmp_path)
    )
    assert_same_rows(
        final_df, query_arrow(awkward_dir, scoring_sql.CURRENT_SCORE_UPSERT)
    )
    quarantined_df = (
        PartitionedTable(spark, f"{tmp_path}/quarantine", "load_month")
        .read()
        .select("feed_id", "imei")
    )
    null_mobile_number_query = (
        "SELECT feed_id, imei FROM subscriber_feed WHERE mbl_no IS NULL"
    )
    assert_same_rows(quarantined_df, query_arrow(awkward_dir, null_mobile_number_query))


def test_incremental_merge_writes_only_new_load(spark, tiny_dir, tmp_path):
    inputs = Inputs(spark, tiny_dir)
    month = F.month("loaded_at")
    merged_df = scoring.upsert_monthly_loads(
        inputs.feed.where(month <= 3), inputs.saved_model(LABEL_MODEL), str(tmp_path)
    )
    last_load_df = inputs.feed.where(month == 3).select("mbl_no").dropna().distinct()
    assert (
        VersionedFolder(spark, f"{tmp_path}/current").read_table().count()
        == last_load_df.count()
        < merged_df.count()
    )


def test_backfill_resumes_and_reprocesses_individual_months(
    spark, awkward_dir, tmp_path, stop_at_commit
):
    expected = query_arrow(awkward_dir, scoring_sql.MONTHLY_SCORE_BACKFILL)
    output_dir = str(tmp_path)
    stop_at_commit("v000002")
    with pytest.raises(InterruptedError):
        scoring.monthly_score_backfill(spark, awkward_dir, output_dir)
    completed_months = PartitionedTable(
        spark, output_dir, "month_start"
    ).complete_partitions()
    assert completed_months == {"2023-12-01", "2024-01-01", "2024-02-01"}

    initial_mtimes = get_parquet_mtimes(tmp_path)
    assert_same_rows(
        scoring.monthly_score_backfill(spark, awkward_dir, output_dir), expected
    )
    resumed_mtimes = get_parquet_mtimes(tmp_path)
    assert (
        not {
            path.parent.name.split("=")[1]
            for path in resumed_mtimes.keys() - initial_mtimes.keys()
        }
        & completed_months
    )

    inputs = Inputs(spark, awkward_dir)
    scoring.backfill_scores(
        inputs.feed, inputs.saved_model(FLAG_MODEL), output_dir, redo=[date(2024, 2, 1)]
    )
    assert_same_rows(
        scoring.monthly_score_backfill(spark, awkward_dir, output_dir), expected
    )
    assert resumed_mtimes.items() <= get_parquet_mtimes(tmp_path).items()
    assert {
        path.parent.name
        for path in get_parquet_mtimes(tmp_path).keys() - resumed_mtimes.keys()
    } == {"month_start=2024-02-01"}
