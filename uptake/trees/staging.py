"""Staged evaluation: validation metrics per boosting round and early stopping."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, min_by, struct, when

from uptake.functions.arrays import (
    encode_binary_column,
    decode_binary_column,
    run_starts,
)
from uptake.functions.cleaning import is_binary_label
from uptake.operators.metrics import auc_from_slices, merge_ties
from uptake.operators.ordering import SLICE
from uptake.sources.tables import create_local_table
from uptake.trees.forest import FeatureBatch
from uptake.trees.model import PropensityModel

# Margins are grouped into narrow buckets, assigned round-robin to a fixed number of shards (``lane``) per round.
# This keeps shards roughly balanced even when margins are skewed, without an extra pass to compute quantiles.
MARGIN_BUCKET_WIDTH = 2.0**-5
DEFAULT_NUM_SHARDS = 16

# Element dtype of each binary-encoded array column in a margin chunk.
_CHUNK_ARRAY_DTYPES = {"margins": np.float64, "ones": np.int32, "zeros": np.int32}
MARGIN_CHUNK_SCHEMA = (
    "round_no int, lane int, margins binary, ones binary, zeros binary"
)
_BUCKET_STATS_SCHEMA = (
    f"round_no int, {SLICE} bigint, ones bigint, zeros bigint, wins double, loss double"
)


def validation_curve(
    model: PropensityModel,
    df: DataFrame,
    label_col: str,
    lanes: int = DEFAULT_NUM_SHARDS,
) -> DataFrame:
    """Compute the model's exact ``auc`` and ``log_loss`` after each ``round_no``, using rows labelled 0 or 1.

    `lanes` is the number of shards per round, so up to rounds * `lanes` tasks can run in parallel. Each task merges
    equal margins incrementally. Tree outputs are integer multiples of `VALUE_STEP`, so the number of distinct margins
    held in memory is bounded regardless of the row count.
    """
    bucket_stats_df = aggregate_bucket_stats(
        compute_staged_margin_chunks(
            model, df.filter(is_binary_label(label_col)), label_col, lanes
        )
    )
    log_loss = col("loss") / (col("ones") + col("zeros"))
    return (
        create_local_table(
            df.sparkSession,
            [(tree.round_no,) for tree in model.forest.trees],
            "round_no int",
        )
        .join(
            auc_from_slices(bucket_stats_df, ["round_no"], ["loss"]), "round_no", "left"
        )
        .select("round_no", "auc", log_loss.alias("log_loss"))
    )


def compute_staged_margin_chunks(
    model: PropensityModel, df: DataFrame, label_col: str, lanes: int
) -> DataFrame:
    """Build the shuffle input: one row per batch, round and shard, with arrays of distinct margins and label counts."""

    def build_staged_chunks(
        batch: FeatureBatch, passthrough: pa.RecordBatch
    ) -> pa.RecordBatch:
        labels = passthrough[label_col].to_numpy()
        margins = np.zeros(len(batch))
        chunks = []
        for tree in model.forest.trees:
            margins += tree.outputs(batch)
            chunks.append(build_margin_chunks(tree.round_no, margins, labels, lanes))
        return pa.concat_batches(chunks)

    return model.map_batches(df, build_staged_chunks, MARGIN_CHUNK_SCHEMA, [label_col])


def build_margin_chunks(
    round_no: int,
    margins: np.ndarray,
    labels: np.ndarray,
    lanes: int = DEFAULT_NUM_SHARDS,
) -> pa.RecordBatch:
    """Encode one batch's margins and label counts for a round as at most `lanes` rows of `MARGIN_CHUNK_SCHEMA`."""
    return _partition_into_shards(
        round_no, lanes, *merge_ties(margins, labels, 1 - labels)
    )


def aggregate_bucket_stats(pieces: DataFrame) -> DataFrame:
    """Aggregate margin chunks by ``round_no`` and bucket for `auc_from_slices`, including the total ``loss``."""
    return pieces.groupBy("round_no", "lane").applyInArrow(
        _aggregate_shard_stats, _BUCKET_STATS_SCHEMA
    )


def _bucketize_margins(margins: np.ndarray) -> np.ndarray:
    return np.floor(margins / MARGIN_BUCKET_WIDTH).astype(np.int64)


def _partition_into_shards(
    round_no: int, lanes: int, margins: np.ndarray, *counts: np.ndarray
) -> pa.RecordBatch:
    shard_ids = (_bucketize_margins(margins) % lanes).astype(np.int32)
    sort_indices = np.argsort(shard_ids, kind="stable")
    shard_sizes = np.bincount(shard_ids, minlength=lanes)
    columns = {
        "round_no": np.full(lanes, round_no, np.int32),
        "lane": np.arange(lanes, dtype=np.int32),
    }
    for (name, dtype), values in zip(
        _CHUNK_ARRAY_DTYPES.items(), (margins, *counts), strict=True
    ):
        columns[name] = encode_binary_column(
            values[sort_indices].astype(dtype), shard_sizes
        )
    return pa.record_batch(columns).filter(shard_sizes > 0)


def _aggregate_shard_stats(
    pieces: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    acc = np.zeros(0), np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in pieces:
        round_no = batch["round_no"][0]
        batch_arrays = (
            decode_binary_column(batch[name], dtype)[0]
            for name, dtype in _CHUNK_ARRAY_DTYPES.items()
        )
        acc = merge_ties(*map(np.append, acc, batch_arrays))

    margins, positives, negatives = acc
    bucket_ids = _bucketize_margins(margins)
    bucket_starts = run_starts(bucket_ids)
    negatives_below = np.cumsum(negatives) - negatives
    wins_per_positive = (
        negatives_below
        - np.repeat(
            negatives_below[bucket_starts], np.diff(bucket_starts, append=len(margins))
        )
        + negatives / 2
    )
    loss = (positives + negatives) * np.log1p(np.exp(-np.abs(margins))) + np.where(
        margins > 0, negatives, -positives
    ) * margins
    margin_stats = {
        "ones": positives,
        "zeros": negatives,
        "wins": positives * wins_per_positive,
        "loss": loss,
    }
    bucket_stats = {
        name: np.add.reduceat(values, bucket_starts)
        for name, values in margin_stats.items()
    }
    yield pa.record_batch(
        {
            "round_no": pa.repeat(round_no, len(bucket_starts)),
            SLICE: bucket_ids[bucket_starts],
            **bucket_stats,
        }
    )


def find_early_stopping_rounds(
    curves_df: DataFrame, group_cols: Sequence[str], patience: int
) -> DataFrame:
    """Find each validation curve's stopping round: after `patience` rounds without AUC improvement, or the last round.

    Returns ``best_round``, ``stop_round``, ``best_auc`` and ``stopped_early``, which are all null if the AUC is null.
    """
    round_window = Window.partitionBy(*group_cols).orderBy("round_no")
    round_no = col("round_no")
    running_best = F.max(struct("auc", (-round_no).alias("earliness"))).over(
        round_window
    )
    progress_df = curves_df.select(
        *group_cols,
        (-running_best["earliness"]).alias("best_round"),
        round_no.alias("stop_round"),
        running_best["auc"].alias("best_auc"),
        lead(round_no).over(round_window).isNotNull().alias("stopped_early"),
    )
    should_stop = (col("stop_round") - col("best_round") >= patience) | ~col(
        "stopped_early"
    )
    stop_point = when(
        col("best_auc").isNotNull(),
        struct("best_round", "stop_round", "best_auc", "stopped_early"),
    )
    first_stops_df = (
        progress_df.filter(should_stop)
        .groupBy(*group_cols)
        .agg(min_by(stop_point, "stop_round").alias("point"))
    )
    return first_stops_df.select(*group_cols, "point.*")
