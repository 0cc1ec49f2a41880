"""Bootstrap AUC estimates without materializing resampled tables.

In a Poisson bootstrap each row has a Poisson(1) weight per resample, so the k rows that share a score have a
total weight of Poisson(k). Scores are therefore sorted once, and all resamples are drawn from per-score counts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile, stddev, when, xxhash64

from uptake.functions.hashing import uniform_draws
from uptake.operators.metrics import auc_from_slices, score_counts, slice_totals
from uptake.operators.ordering import map_slices


class PoissonResampler:
    """Draws Poisson samples with `counts` as their means, seeded deterministically by `hashes`."""

    def __init__(self, counts: np.ndarray, hashes: np.ndarray):
        self._size = len(counts)
        self._present = np.flatnonzero(counts)
        self._hashes = hashes[self._present]
        means, self._table_no = np.unique(counts[self._present], return_inverse=True)
        cdf_tables = [_poisson_distribution(int(mean)) for mean in means]
        # Offset the k-th CDF table to the interval [k, k + 1), so one binary search covers all tables.
        self._outcomes = np.concatenate(
            [np.empty(0), *(outcomes for outcomes, _ in cdf_tables)]
        )
        self._starts = np.concatenate(
            [np.empty(0), *(k + starts for k, (_, starts) in enumerate(cdf_tables))]
        )

    def draw(self, stream: int) -> np.ndarray:
        offset_draws = self._table_no + uniform_draws(self._hashes, stream)
        counts = np.zeros(self._size)
        counts[self._present] = self._outcomes[
            np.searchsorted(self._starts, offset_draws, side="right") - 1
        ]
        return counts


def _poisson_distribution(mean: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the outcomes with non-negligible probability, and P(X < outcome) for each."""
    half_width = math.ceil(7 * math.sqrt(mean)) + 7
    outcomes = np.arange(max(0, mean - half_width), mean + half_width)
    log_weights = np.append(0.0, np.cumsum(np.log(mean / outcomes[1:])))
    weights = np.exp(log_weights - log_weights.max())
    return outcomes, (np.cumsum(weights) - weights) / weights.sum()


def bootstrap_aucs(
    df: DataFrame,
    group_columns: Sequence[str],
    score: str,
    label: str,
    num_resamples: int,
    seed: int,
) -> DataFrame:
    """Compute ``auc`` per group and ``resample``. Resamples are numbered from 1; resample 0 is the original data."""

    def resample_slice(counts: pa.Table) -> dict[str, np.ndarray]:
        positives, negatives, hashes = (
            counts[name].to_numpy() for name in ("ones", "zeros", "hash")
        )
        pos_sampler = PoissonResampler(positives, hashes)
        neg_sampler = PoissonResampler(negatives, hashes)
        results = [slice_totals(positives, negatives)]
        results += [
            slice_totals(pos_sampler.draw(2 * i), neg_sampler.draw(2 * i + 1))
            for i in range(num_resamples)
        ]
        totals = {
            name: np.array([result[name] for result in results], dtype=float)
            for name in results[0]
        }
        return {"resample": np.arange(num_resamples + 1), **totals}

    counts = score_counts(df, group_columns, score, label).withColumn(
        "hash", xxhash64(*group_columns, "score", lit(seed))
    )
    schema = "resample bigint, ones double, zeros double, wins double"
    return auc_from_slices(
        map_slices(counts, group_columns, "score", resample_slice, schema),
        [*group_columns, "resample"],
    )


def auc_confidence_interval(
    df: DataFrame,
    group_columns: Sequence[str],
    score: str,
    label: str,
    num_resamples: int,
    confidence: float,
    seed: int,
) -> DataFrame:
    """Return the exact ``auc`` with its ``std_error``, ``auc_low`` and ``auc_high`` for groups with both classes."""
    resampled_auc = when(col("resample") > 0, col("auc"))
    return (
        bootstrap_aucs(df, group_columns, score, label, num_resamples, seed)
        .groupBy(*group_columns)
        .agg(
            F.max(when(col("resample") == 0, col("auc"))).alias("auc"),
            stddev(resampled_auc).alias("std_error"),
            percentile(resampled_auc, (1 - confidence) / 2).alias("auc_low"),
            percentile(resampled_auc, (1 + confidence) / 2).alias("auc_high"),
        )
        .filter(col("auc").isNotNull())
    )
