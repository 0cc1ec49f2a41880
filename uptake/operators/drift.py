"""Drift detection using the population stability index (PSI) against a baseline distribution."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    count_if,
    expr,
    first,
    least,
    lit,
    log,
    posexplode_outer,
    size,
    transform,
    zip_with,
)

from uptake.functions.scores import NUM_BANDS, probability_band
from uptake.functions.sql import quoted
from uptake.operators.cells import value_counts
from uptake.operators.ordering import with_running_totals
from uptake.sources.tables import create_local_table


def population_stability_index(counts: Column, baseline: Column) -> Column:
    """Compute the PSI of two arrays of bin counts, adding 0.5 to each count so empty bins give a finite result."""

    def array_sum(values: Column) -> Column:
        return aggregate(values, lit(0.0), lambda acc, value: acc + value)

    def proportions(bins: Column) -> Column:
        return transform(
            bins, lambda count: (count + 0.5) / (array_sum(bins) + 0.5 * size(bins))
        )

    return array_sum(
        zip_with(
            proportions(counts),
            proportions(baseline),
            lambda a, b: (a - b) * log(a / b),
        )
    )


def _bin_counts(num_bins: int) -> Column:
    return array(*(count_if(col("bin") == index) for index in range(num_bins))).alias(
        "counts"
    )


def score_drift(
    df: DataFrame, group_cols: Sequence[str], period: str, score: str
) -> DataFrame:
    """Return ``n_rows`` and the probability-band ``psi`` per group and period, with the first period as baseline."""
    banded = df.withColumn("bin", probability_band(col(score)))
    periods = banded.groupBy(*group_cols, period).agg(
        F.count("*").alias("n_rows"), _bin_counts(NUM_BANDS)
    )
    periods = periods.withColumn(
        "baseline",
        first("counts").over(Window.partitionBy(*group_cols).orderBy(period)),
    )
    return periods.select(
        *group_cols,
        period,
        "n_rows",
        population_stability_index(col("counts"), col("baseline")).alias("psi"),
    )


@dataclass(frozen=True)
class Baseline:
    """A feature's quantile cut points and row count per bin. A value's bin is the number of cut points below it."""

    feature: str
    cuts: list[float]
    counts: list[int]

    def bin_sql(self) -> str:
        """Return a SQL expression that bins the raw column, treating null and NaN as the value 0."""
        column = quoted(self.feature)
        cases = "".join(
            f" when {column} <= {cut!r}D then {index}Y"
            for index, cut in enumerate(self.cuts)
        )
        missing_case = f"when {column} is null or isnan({column}) then {bisect_left(self.cuts, 0.0)}Y"
        return f"case {missing_case}{cases} else {len(self.cuts)}Y end"


def fit_baselines(
    df: DataFrame, features: Sequence[str], num_quantiles: int = 10
) -> list[Baseline]:
    """Bin each zero-filled feature at its exact quantiles, merging duplicate cut points."""
    totals = with_running_totals(
        value_counts(df, features), ["position"], ["value"], ["n_rows"]
    )
    quantile = least(
        expr(f"n_rows_through * {num_quantiles} div n_rows_total"),
        lit(num_quantiles - 1),
    )
    prev_quantile = expr(
        f"(n_rows_through - n_rows) * {num_quantiles} div n_rows_total"
    )

    cut_rows = [[] for _ in features]
    for row in sorted(
        totals.filter(quantile > prev_quantile).collect(), key=lambda row: row.value
    ):
        cut_rows[row.position].append(row)

    def build_baseline(feature: str, rows: list) -> Baseline:
        offsets = [
            0,
            *(row.n_rows_through for row in rows),
            rows[0].n_rows_total if rows else 0,
        ]
        return Baseline(
            feature,
            [row.value for row in rows],
            [end - start for start, end in pairwise(offsets)],
        )

    return list(map(build_baseline, features, cut_rows))


def feature_drift(
    df: DataFrame, baselines: Sequence[Baseline], record_id: str, period: str
) -> DataFrame:
    """Return ``n_records`` and ``psi`` per ``feature`` and period. Duplicate rows of a `record_id` count once.

    Rows are binned first so that deduplication shuffles only one byte per feature.
    """
    bins = expr(f"array({', '.join(baseline.bin_sql() for baseline in baselines)})")
    counts_df = (
        df.select(record_id, period, bins.alias("bins"))
        .distinct()
        .select(period, posexplode_outer("bins").alias("position", "bin"))
        .groupBy("position", period)
        .agg(
            F.count("*").alias("n_records"),
            _bin_counts(max(len(baseline.counts) for baseline in baselines)),
        )
    )
    baselines_df = create_local_table(
        df.sparkSession,
        [
            (position, baseline.feature, baseline.counts)
            for position, baseline in enumerate(baselines)
        ],
        "position int, feature string, baseline array<bigint>",
    )
    psi = population_stability_index(
        F.slice("counts", 1, size("baseline")), col("baseline")
    )
    joined_df = counts_df.join(broadcast(baselines_df), "position")
    return joined_df.select("feature", period, "n_records", psi.alias("psi"))
