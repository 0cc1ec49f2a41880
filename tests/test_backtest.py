import random

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tests.support import to_pandas, pairwise_auc
from uptake.operators.as_of import join_as_of
from uptake.plans.backtest import saved_model_backtest
from uptake.sources.versions import VersionedFolder

REQUEST_SCHEMA = "request int, key int, time int"
VERSION_SCHEMA = "key int, known int, taken int, version int"


def run_as_of_join(spark, requests, versions):
    tables = spark.createDataFrame(requests, REQUEST_SCHEMA), spark.createDataFrame(
        versions, VERSION_SCHEMA
    )
    return join_as_of(*tables, "key", col("time"), col("known"), ["taken", "version"])


def get_version_as_of(versions, key, time):
    candidates = [
        row
        for row in versions
        if None not in (key, time, row[1]) and row[0] == key and row[1] <= time
    ]
    return (
        max(candidates, key=lambda row: row[2:])[1:]
        if candidates
        else (None, None, None)
    )


def test_joins_latest_version_available_at_request_time(spark):
    rng = random.Random(3)
    keys = [None, *range(30), *[7] * 40]
    times = [None, *range(25)]
    requests = [(i, rng.choice(keys), rng.choice(times)) for i in range(900)] + [
        (900, 7, 12)
    ] * 3
    versions = [
        (rng.choice(keys), rng.choice(times), rng.randrange(50), i) for i in range(150)
    ] * 2
    expected = [
        (*request, *get_version_as_of(versions, *request[1:])) for request in requests
    ]
    assert (
        sorted(map(tuple, run_as_of_join(spark, requests, versions).collect()))
        == expected
    )


def test_skewed_key_and_timestamp_are_spread_across_partitions(spark):
    result = run_as_of_join(
        spark,
        [(i, 1, 5) for i in range(4000)],
        [(1, 5, 2, 10), (1, 6, 3, 11), (1, 4, 1, 12)],
    )
    partition_counts = result.groupBy(spark_partition_id(), "version").count().collect()
    assert {row.version for row in partition_counts} == {10}
    assert max(row["count"] for row in partition_counts) < 1000


def test_handles_empty_input_on_either_side(spark):
    assert run_as_of_join(spark, [], [(1, 1, 1, 1)]).collect() == []
    assert run_as_of_join(spark, [(0, 1, 1)], []).collect() == [
        (0, 1, 1, None, None, None)
    ]


def test_rejects_conflicting_column_names(spark):
    requests = spark.createDataFrame([], REQUEST_SCHEMA)
    with pytest.raises(ValueError, match="request, time"):
        join_as_of(requests, requests, "key", col("time"), col("time"), ["time"])


def test_coverage_and_auc_reports_match_replayed_rows(spark, data_dir, tmp_path):
    rows = to_pandas(saved_model_backtest(spark, data_dir, str(tmp_path)))
    coverage, aucs = (
        to_pandas(VersionedFolder(spark, f"{tmp_path}/reports/{name}").read_table())
        for name in ("snapshot_coverage", "monthly_auc")
    )
    rows["month_start"] = rows["scored_at"].dt.to_period("M").dt.start_time.dt.date
    expected_coverage = (
        rows["feed_id"].notna().groupby(rows["month_start"]).mean().to_dict()
    )
    assert dict(
        zip(coverage["month_start"], coverage["replayed_share"])
    ) == pytest.approx(expected_coverage)

    expected_aucs = {
        (month, name): pairwise_auc(month_rows[name], month_rows["label"])
        for month, month_rows in rows.dropna(subset="feed_id").groupby("month_start")
        for name in ("logged_probability", "replay_probability")
    }
    assert aucs.set_index(["month_start", "scored_by"])[
        "auc"
    ].to_dict() == pytest.approx(expected_aucs)
