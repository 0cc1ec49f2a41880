"""Test helpers for reading tables without Spark, computing naive reference results and comparing outputs."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "vip_labeled",
    "vip_flagged",
    "subscriber_feed",
    "score_log",
    "saved_trees",
    "kept_brands",
)


def query_arrow(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(query).to_arrow_table()


def query_pandas(data_dir: str, query: str) -> pd.DataFrame:
    return query_arrow(data_dir, query).to_pandas()


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.unset(name)
            if value is not None:
                spark.conf.set(name, value)


def run_concurrently(*funcs: Callable) -> list:
    """Run callables concurrently and return their results. Training on a small table uses only one core."""
    with ThreadPoolExecutor(len(funcs)) as pool:
        return list(pool.map(lambda func: func(), funcs))


def run_jobs(
    spark: SparkSession, jobs: Mapping[Callable, tuple]
) -> dict[Callable, Future]:
    """Run each `job(spark, *args)` concurrently and wait for all. A failure affects only that job's future."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        return {job: pool.submit(job, spark, *args) for job, args in jobs.items()}


def override_tables(data_dir: str, folder: Path, **overrides: pa.Table) -> str:
    """Copy the tables in `data_dir` to `folder`, replacing those in `overrides`, and return the new path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        table = (
            overrides[name]
            if name in overrides
            else pq.read_table(Path(data_dir) / f"{name}.parquet")
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_values = [
            repr(value)
            for value, field in zip(row, table.schema)
            if not pa.types.is_floating(field.type)
        ]
        return non_float_values, [
            round(value, 7) for value in row if isinstance(value, float)
        ]

    return sorted(
        zip(*(column.to_pylist() for column in table.columns), strict=True),
        key=sort_key,
    )


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding."""
    actual_table = actual.toArrow()
    assert [(field.name, field.type.id) for field in actual_table.schema] == [
        (field.name, field.type.id) for field in expected.schema
    ]
    assert actual_table.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual_table), _sorted_rows(expected), strict=True
    ):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def assert_binomial(successes: int, trials: int, probability: float) -> None:
    assert (
        abs(successes - trials * probability)
        <= 5 * math.sqrt(trials * probability * (1 - probability)) + 1
    )


def pairwise_auc(scores, labels) -> float:
    """Compute AUC by comparing the scores of every positive-negative pair."""
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    return float(
        (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2
    )


def mean_log_loss(margins, labels) -> float:
    return float(
        np.logaddexp(0, np.asarray(margins) * (1 - 2 * np.asarray(labels))).mean()
    )


def sigmoid(margins):
    return 1 / (1 + np.exp(-margins))


def goes_left(node: dict, rows: pd.DataFrame) -> np.ndarray:
    if node["feature"] == "brand":
        return rows["brand"].isin(list(node["left_brands"])).to_numpy()
    return (
        np.nan_to_num(rows[node["feature"]].to_numpy(dtype=float)) < node["threshold"]
    )


def walk(nodes: list[dict], rows: pd.DataFrame) -> np.ndarray:
    """Return the leaf index for each row. Parents must precede their children in `nodes`."""
    node_ids = np.zeros(len(rows), dtype=int)
    for node_id, node in enumerate(nodes):
        if node["left_no"] >= 0:
            child_ids = np.where(
                goes_left(node, rows), node["left_no"], node["right_no"]
            )
            node_ids = np.where(node_ids == node_id, child_ids, node_ids)
    return node_ids


def predict_margins(
    trees: list[list[dict]], rows: pd.DataFrame, value_field: str = "node_value"
) -> np.ndarray:
    return sum(
        np.array([node[value_field] for node in nodes], dtype=float)[walk(nodes, rows)]
        for nodes in trees
    )


def saved_trees(data_dir: str, model_name: str = "label_model") -> list[list[dict]]:
    query = f"SELECT nodes FROM saved_trees WHERE model_name = '{model_name}' ORDER BY round_no"
    return query_arrow(data_dir, query)["nodes"].to_pylist()
