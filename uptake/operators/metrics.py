"""Exact binary classification metrics for any grouping of the scored rows.

Rows are first aggregated by distinct score, so ties of any size are combined before the shuffle. The sorted
scores are then processed in slices, so no single task has to sort a whole group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    nullifzero,
    sequence,
    struct,
    try_divide,
)

from uptake.functions.arrays import run_starts
from uptake.operators.ordering import (
    map_slices,
    with_running_totals,
    sum_preceding_slices,
)


def outcome_counts(label: Column, prediction: Column) -> list[Column]:
    """Return the ``tp``, ``fp``, ``tn`` and ``fn`` aggregates, ignoring rows whose label is not 0 or 1."""
    outcomes = {"tp": (1, 1), "fp": (0, 1), "tn": (0, 0), "fn": (1, 0)}
    return [
        count_if((label == t) & (prediction == p)).alias(name)
        for name, (t, p) in outcomes.items()
    ]


def with_precision_recall(counts: DataFrame) -> DataFrame:
    """Add ``precision_value`` and ``recall_value`` to outcome counts; each is null if its denominator is zero."""
    tp = col("tp")
    return counts.withColumns(
        {
            "precision_value": try_divide(tp, tp + col("fp")),
            "recall_value": try_divide(tp, tp + col("fn")),
        }
    )


def confusion_table(
    df: DataFrame, group_cols: Sequence[str], prediction: Column
) -> DataFrame:
    """Count each group's predictions as ``pred_0`` and ``pred_1``; zero counts are returned as null."""
    counts = [
        nullifzero(count_if(prediction == value)).alias(f"pred_{value}")
        for value in (0, 1)
    ]
    return df.groupBy(*group_cols).agg(*counts)


def score_counts(
    df: DataFrame,
    group_cols: Sequence[str],
    score: str,
    label: str,
    extra_counts: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Count positives (``ones``), negatives (``zeros``) and `extra_counts` matches per group and distinct ``score``."""
    conditions = {
        "ones": col(label) == 1,
        "zeros": col(label) == 0,
        **(extra_counts or {}),
    }
    counts = [count_if(condition).alias(name) for name, condition in conditions.items()]
    return df.groupBy(*group_cols, col(score).alias("score")).agg(*counts)


def auc(
    df: DataFrame,
    group_cols: Sequence[str],
    score: str,
    label: str,
    extra_counts: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return each group's ``ones``, ``zeros``, row count for each condition in `extra_counts`, and ``auc``.

    The AUC is the fraction of (positive, negative) pairs in which the positive scores higher, with ties counting
    as half. It is null unless both classes are present.
    """
    return auc_from_counts(
        score_counts(df, group_cols, score, label, extra_counts),
        group_cols,
        list(extra_counts or ()),
    )


def auc_from_counts(
    counts: DataFrame, group_cols: Sequence[str], sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute `auc` from `score_counts` output, whose counts may be weights. Also sums `sum_cols` per group."""
    agg_cols = ["ones", "zeros", *sum_cols]

    def aggregate_slice(rows: pa.Table) -> dict[str, Sequence]:
        u_statistic = slice_totals(rows["ones"].to_numpy(), rows["zeros"].to_numpy())[
            "wins"
        ]
        return {"wins": [u_statistic]} | {
            name: pa.repeat(pc.sum(rows[name]), 1) for name in agg_cols
        }

    schema = f"wins double, {counts.agg(*_sums(*agg_cols)).schema.toDDL()}"
    return auc_from_slices(
        map_slices(counts, group_cols, "score", aggregate_slice, schema),
        group_cols,
        sum_cols,
    )


def merge_ties(
    scores: np.ndarray, n_pos: np.ndarray, n_neg: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct scores in ascending order, with the positive and negative counts for each."""
    order = np.argsort(scores)
    sorted_scores = scores[order]
    starts = run_starts(sorted_scores)
    return (
        sorted_scores[starts],
        np.add.reduceat(n_pos[order], starts),
        np.add.reduceat(n_neg[order], starts),
    )


def slice_totals(n_pos: np.ndarray, n_neg: np.ndarray) -> dict[str, float]:
    """Build an input row for `auc_from_slices` from a slice's class counts, given in ascending score order."""
    return {
        "ones": n_pos.sum(),
        "zeros": n_neg.sum(),
        "wins": (n_pos * (np.cumsum(n_neg) - n_neg / 2)).sum(),
    }


def auc_from_slices(
    slices: DataFrame, group_cols: Sequence[str], sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute `auc` from each slice's ``ones``, ``zeros`` and ``wins`` (its Mann-Whitney U statistic)."""
    cross_slice_pairs = col("ones").cast("double") * sum_preceding_slices(
        "zeros", group_cols
    )
    auc_expr = try_divide(F.sum("wins"), F.sum("ones").cast("double") * F.sum("zeros"))
    return (
        slices.withColumn("wins", col("wins") + cross_slice_pairs)
        .groupBy(*group_cols)
        .agg(*_sums("ones", "zeros", *sum_cols), auc_expr.alias("auc"))
    )


def rolling_auc(
    df: DataFrame,
    group_cols: Sequence[str],
    day: str,
    score: str,
    label: str,
    days: int,
) -> DataFrame:
    """Compute the pooled `auc` over a trailing window of `days` days for each ``end_day`` on which a group has rows.

    The scores are sliced once for all windows, so the shuffles do not grow with `days`.
    """

    def aggregate_windows(counts: pa.Table) -> dict[str, Sequence]:
        counts = counts.sort_by(day)
        epoch_days = counts[day].cast(pa.int32()).to_numpy()
        scores, n_pos, n_neg = (
            counts[name].to_numpy() for name in ("score", "ones", "zeros")
        )
        end_days = np.unique(
            np.unique(epoch_days)[:, None] + np.arange(days, dtype=np.int32)
        )
        starts, ends = epoch_days.searchsorted(
            [end_days - days, end_days], side="right"
        )
        totals = [
            slice_totals(*merge_ties(scores[window], n_pos[window], n_neg[window])[1:])
            for window in map(slice, starts, ends)
        ]
        return {
            "end_day": pa.array(end_days).cast(pa.date32()),
            "on_end_day": np.isin(end_days, epoch_days).astype(np.int64),
            **pa.Table.from_pylist(totals).to_pydict(),
        }

    schema = "end_day date, on_end_day bigint, ones bigint, zeros bigint, wins double"
    slices = map_slices(
        score_counts(df, [*group_cols, day], score, label),
        group_cols,
        "score",
        aggregate_windows,
        schema,
    )
    pooled = auc_from_slices(slices, [*group_cols, "end_day"], ["on_end_day"])
    return pooled.filter(col("on_end_day") > 0).drop("on_end_day")


def threshold_counts(
    df: DataFrame, group_cols: Sequence[str], score: str, label: str
) -> DataFrame:
    """Return class counts per group, using each distinct score as a ``threshold``.

    ``ones`` and ``zeros`` count rows at the threshold, ``tp`` and ``fp`` count rows at or above it, and
    ``ones_total`` and ``zeros_total`` are the group totals.
    """
    totals = with_running_totals(
        score_counts(df, group_cols, score, label),
        group_cols,
        [desc("score")],
        ["ones", "zeros"],
    )
    return totals.withColumnsRenamed(
        {"score": "threshold", "ones_through": "tp", "zeros_through": "fp"}
    )


def curve_areas(thresholds: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute each group's ``ones``, ``zeros``, ``auc`` and ``average_precision`` from `threshold_counts` output."""
    n_pos = col("ones")
    n_neg = col("zeros")
    tp = col("tp")
    return thresholds.groupBy(*group_cols).agg(
        *_sums("ones", "zeros"),
        try_divide(
            F.sum(n_neg * (tp - n_pos / 2)), F.sum(n_pos).cast("double") * F.sum(n_neg)
        ).alias("auc"),
        try_divide(F.sum(n_pos * try_divide(tp, tp + col("fp"))), F.sum(n_pos)).alias(
            "average_precision"
        ),
    )


def find_best_thresholds(thresholds: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Find the best threshold in `threshold_counts` output for each ``criterion``: 'f1' and 'separation' (TPR - FPR).

    Metrics are compared as integers, since floating-point rounding can both break true ties and create false ones.
    Ties go to the higher threshold. Groups without both classes are omitted.
    """
    tp, fp, n_pos, n_neg = (
        col(name) for name in ("tp", "fp", "ones_total", "zeros_total")
    )
    f1_denominator = tp + fp + n_pos
    criteria = {
        "f1": (_fraction_sort_key(2 * tp, f1_denominator), 2 * tp / f1_denominator),
        "separation": (
            _to_decimal(tp) * n_neg - _to_decimal(fp) * n_pos,
            tp / n_pos - fp / n_neg,
        ),
    }

    def select_best(name: str, sort_key: Column, metric: Column) -> Column:
        row = struct(
            lit(name).alias("criterion"),
            "threshold",
            metric.alias("merit"),
            tp,
            fp,
            (n_pos - tp).alias("fn"),
        )
        return max_by(row, struct(sort_key, "threshold"))

    return (
        thresholds.filter((n_pos > 0) & (n_neg > 0))
        .groupBy(*group_cols)
        .agg(
            array(
                *(select_best(name, *exprs) for name, exprs in criteria.items())
            ).alias("best")
        )
        .select(*group_cols, inline("best"))
    )


def lift_table(
    df: DataFrame,
    group_cols: Sequence[str],
    score: str,
    label: str,
    tiebreaker: str,
    num_buckets: int,
) -> DataFrame:
    """Rank each group by descending score and split it into `num_buckets` equal-sized buckets.

    Returns ``part`` (the 1-based bucket), ``n_rows``, ``n_class_1``, ``min_score``, ``lift`` over the group's base
    rate and ``captured`` (cumulative recall). Duplicate rows are ranked as one run, which may span several buckets.
    """
    runs = df.groupBy(*group_cols, score, tiebreaker, label).agg(
        F.count("*").alias("rows")
    )
    runs = with_running_totals(
        runs, group_cols, [desc(score), tiebreaker, label], ["rows"]
    )
    start, end, group_size, bucket = col("rows_through") - col("rows"), *map(
        col, ("rows_through", "rows_total", "part")
    )

    def get_bucket(offset: Column) -> Column:
        return _integer_divide(offset * num_buckets, group_size).cast("int") + 1

    def get_bucket_end(bucket_id: Column) -> Column:
        return _integer_divide(
            bucket_id * group_size + num_buckets - 1, lit(num_buckets)
        )

    bucketed = runs.withColumn(
        "part", explode(sequence(get_bucket(start), get_bucket(end - 1)))
    )
    bucketed = bucketed.withColumn(
        "rows",
        least(end, get_bucket_end(bucket))
        - greatest(start, get_bucket_end(bucket - 1)),
    )
    bucket_stats = (
        bucketed.filter(col("rows") > 0)
        .groupBy(*group_cols, "part")
        .agg(
            F.sum("rows").alias("n_rows"),
            F.sum(col("rows") * col(label)).alias("n_class_1"),
            F.min(score).alias("min_score"),
        )
    )
    group_window = Window.partitionBy(*group_cols)
    total_positives = F.sum("n_class_1").over(group_window)
    positive_rate = col("n_class_1") / col("n_rows")
    return bucket_stats.select(
        "*",
        try_divide(
            positive_rate, total_positives / F.sum("n_rows").over(group_window)
        ).alias("lift"),
        try_divide(
            F.sum("n_class_1").over(group_window.orderBy("part")), total_positives
        ).alias("captured"),
    )


def _sums(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _to_decimal(count: Column) -> Column:
    return count.cast("decimal(18, 0)")


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)


def _fraction_sort_key(numerator: Column, denominator: Column) -> Column:
    """Return a ratio of counts to 36 decimal places, which is enough to order any two such ratios exactly."""
    scaled = _to_decimal(numerator) * 10**18
    return struct(
        _integer_divide(scaled, denominator),
        _integer_divide(_to_decimal(scaled % denominator) * 10**18, denominator),
    )
