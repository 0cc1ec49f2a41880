"""Probability calibration: reliability tables, isotonic regression and Platt scaling."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    floor,
    row_number,
    spark_partition_id,
    when,
)

from uptake.functions.scores import (
    probability_band,
    log_loss,
    log_odds,
    margin_to_probability,
)
from uptake.operators.batches import apply_to_groups
from uptake.operators.metrics import score_counts
from uptake.operators.ordering import SLICE, map_slices
from uptake.sources.storage import cached
from uptake.sources.tables import collect_bounded, create_local_table

# The parameters of all groups are broadcast on every Newton iteration.
MAX_SIGMOID_GROUPS = 100_000
# Maximum number of score ranges whose blocks are pooled in one task.
STRETCHES_POOLED = 32
_MAX_NEWTON_PASSES = 200
_LOSS_TOLERANCE = 1e-12


def reliability_table(
    df: DataFrame, group_columns: Sequence[str], score: str, label: str
) -> DataFrame:
    """Compute the row count, mean probability, observed rate and Brier score per group and probability band."""
    error = col(score) - col(label)
    return df.groupBy(*group_columns, probability_band(col(score)).alias("band")).agg(
        count("*").alias("n_rows"),
        avg(score).alias("mean_probability"),
        avg(label).alias("observed_rate"),
        avg(error * error).alias("brier"),
    )


def downsampling_offset(class_shares: Mapping[int, float]) -> float:
    """Return the offset to add to the margins of a model trained with these per-class sampling fractions."""
    return math.log(class_shares[0]) - math.log(class_shares[1])


def pool_violators(blocks: pa.Table) -> dict[str, np.ndarray]:
    """Merge adjacent blocks until the positive rate is strictly increasing (pool adjacent violators algorithm)."""
    blocks = blocks.sort_by("min_score")
    min_scores, max_scores, counts, positives = (
        blocks[name].to_numpy() for name in ("min_score", "max_score", "n_rows", "ones")
    )
    # Rates are compared by cross-multiplication, which overflows int64 at about three billion rows.
    dtype = np.int64 if counts.sum() < 2**31 else object
    while True:
        is_increasing = (
            positives[:-1].astype(dtype) * counts[1:]
            < positives[1:].astype(dtype) * counts[:-1]
        )
        if is_increasing.all():
            return {
                "min_score": min_scores,
                "max_score": max_scores,
                "n_rows": counts,
                "ones": positives,
            }
        starts = np.flatnonzero(np.append(True, is_increasing))
        min_scores = min_scores[starts]
        max_scores = np.maximum.reduceat(max_scores, starts)
        counts = np.add.reduceat(counts, starts)
        positives = np.add.reduceat(positives, starts)


def fit_isotonic_regression(
    df: DataFrame, group_columns: Sequence[str], score: str, label: str
) -> DataFrame:
    """Fit the exact least-squares non-decreasing map from score to label, returning one row per constant block.

    Pooling is order-independent, so each slice of the scores is pooled separately and the resulting blocks are then
    pooled with their neighbours in stages. Pooled blocks have distinct positive rates, so n rows produce at most
    about n ** (2 / 3) blocks.
    """
    schema = "min_score double, max_score double, n_rows bigint, ones bigint"
    initial_blocks = score_counts(df, group_columns, score, label).select(
        *group_columns,
        col("score").alias("min_score"),
        col("score").alias("max_score"),
        (col("ones") + col("zeros")).alias("n_rows"),
        "ones",
    )
    blocks = map_slices(
        initial_blocks, group_columns, "min_score", pool_violators, schema
    ).withColumn(SLICE, spark_partition_id())
    num_ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    while (num_ranges := math.ceil(num_ranges / STRETCHES_POOLED)) > 1:
        regrouped = blocks.withColumn(SLICE, floor(col(SLICE) / STRETCHES_POOLED))
        blocks = apply_to_groups(
            regrouped, [*group_columns, SLICE], pool_violators, schema
        )
    return apply_to_groups(blocks, group_columns, pool_violators, schema).select(
        *group_columns,
        row_number()
        .over(Window.partitionBy(*group_columns).orderBy("min_score"))
        .alias("block_no"),
        "min_score",
        "max_score",
        "n_rows",
        (col("ones") / col("n_rows")).alias("calibrated"),
    )


class _SigmoidSolver:
    """Fits ``margin = slope * (x - center) + level`` for one group using Newton's method with step halving."""

    def __init__(self, summary: Row):
        self.center = summary.center
        self.best = np.array([0.0, math.log(summary.ones / summary.zeros)])
        self.step = np.zeros(2)
        self.loss = math.inf
        self.converged = False
        self._rows = summary.ones + summary.zeros

    @property
    def trial(self) -> list[float]:
        return (self.best + self.step).tolist()

    def observe(self, sums: Row) -> None:
        """Update the solver with the summed loss, gradient and Hessian evaluated at `trial`."""
        if sums.loss / self._rows > self.loss + _LOSS_TOLERANCE:
            self.step /= 2
            return
        self.best = self.best + self.step
        self.loss = sums.loss / self._rows
        gradient = np.array(sums.gradient) / self._rows
        self.step = -np.linalg.solve(
            np.array(sums.hessian).reshape(2, 2) / self._rows, gradient
        )
        self.converged = -gradient @ self.step < _LOSS_TOLERANCE

    def result(self) -> tuple[float, float, float]:
        slope, level = self.best.tolist()
        return slope, level - slope * self.center, self.loss


def fit_platt_scaling(
    df: DataFrame, group_column: str, score: str, label: str, clip: float = 1e-6
) -> DataFrame:
    """Fit the ``slope`` and ``intercept`` on the scores' log odds that minimize ``log_loss`` for each group.

    All groups are fitted together, with one aggregation per Newton iteration. If a group's classes do not overlap,
    no finite optimum exists and all three values are null.
    """
    group_field = f"{group_column} {df.schema[group_column].dataType.simpleString()}"
    trial_schema = f"{group_field}, center double, slope double, level double"
    counts = score_counts(
        df.withColumn("x", log_odds(col(score), clip)), [group_column], "x", label
    )
    with cached(counts):
        summaries = collect_bounded(
            _summarize_class_overlap(counts, group_column),
            MAX_SIGMOID_GROUPS,
            "groups to calibrate",
        )
        solvers = {
            row[group_column]: _SigmoidSolver(row) for row in summaries if row.overlap
        }
        for _ in range(_MAX_NEWTON_PASSES):
            trials = [
                (key, solver.center, *solver.trial)
                for key, solver in solvers.items()
                if not solver.converged
            ]
            if not trials:
                break
            trial_table = create_local_table(df.sparkSession, trials, trial_schema)
            for row in _aggregate_newton_terms(
                counts, trial_table, group_column
            ).collect():
                solvers[row[group_column]].observe(row)
        else:
            raise ArithmeticError(
                f"calibration did not converge in {_MAX_NEWTON_PASSES} passes"
            )

    fits = {key: solver.result() for key, solver in solvers.items()}
    rows = [
        (
            row[group_column],
            row.ones + row.zeros,
            *fits.get(row[group_column], (None, None, None)),
        )
        for row in summaries
    ]
    schema = (
        f"{group_field}, n_rows bigint, slope double, intercept double, log_loss double"
    )
    return create_local_table(df.sparkSession, rows, schema)


def _summarize_class_overlap(counts: DataFrame, group_column: str) -> DataFrame:
    x = col("score")
    row_count = col("ones") + col("zeros")
    pos_score = when(col("ones") > 0, x)
    neg_score = when(col("zeros") > 0, x)
    return counts.groupBy(group_column).agg(
        F.sum("ones").alias("ones"),
        F.sum("zeros").alias("zeros"),
        (F.sum(x * row_count) / F.sum(row_count)).alias("center"),
        (
            (F.min(pos_score) < F.max(neg_score))
            & (F.min(neg_score) < F.max(pos_score))
        ).alias("overlap"),
    )


def _aggregate_newton_terms(
    counts: DataFrame, trials: DataFrame, group_column: str
) -> DataFrame:
    x = col("score") - col("center")
    positives = col("ones")
    negatives = col("zeros")
    margin = col("slope") * x + col("level")
    pos_prob = margin_to_probability(margin)
    neg_prob = margin_to_probability(-margin)
    grad = negatives * pos_prob - positives * neg_prob
    hess = (positives + negatives) * pos_prob * neg_prob
    return (
        counts.join(
            broadcast(trials), counts[group_column].eqNullSafe(trials[group_column])
        )
        .groupBy(counts[group_column])
        .agg(
            F.sum(
                positives * log_loss(margin, 1) + negatives * log_loss(margin, 0)
            ).alias("loss"),
            array(F.sum(grad * x), F.sum(grad)).alias("gradient"),
            array(
                F.sum(hess * x * x), F.sum(hess * x), F.sum(hess * x), F.sum(hess)
            ).alias("hessian"),
        )
    )
