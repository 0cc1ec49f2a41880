"""Tests that every job succeeds on empty input tables."""

import pyarrow.parquet as pq
import pytest

from tests.support import override_tables
from uptake.cli import discover_jobs


@pytest.fixture(scope="module")
def empty_dir(tiny_dir, tmp_path_factory):
    table_names = ("vip_labeled", "vip_flagged", "subscriber_feed", "score_log")
    tables = {
        name: pq.read_schema(f"{tiny_dir}/{name}.parquet").empty_table()
        for name in table_names
    }
    return override_tables(tiny_dir, tmp_path_factory.mktemp("empty"), **tables)


@pytest.mark.parametrize("name", discover_jobs())
def test_job_runs_on_empty_tables(spark, empty_dir, name):
    result = discover_jobs()[name](spark, empty_dir)
    rows = result.collect()
    if {"mbl_no", "feed_id", "request_id"} & set(result.columns):
        assert rows == []
