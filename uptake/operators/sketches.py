"""Approximate aggregates based on fixed-size sketches, built per partition and merged by Spark.

A plain aggregate would send every partition's sketch to one task, so adjacent partitions are merged first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    percentile_approx,
    posexplode,
    posexplode_outer,
    spark_partition_id,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)

from uptake.functions.cleaning import fill_zero_sql
from uptake.functions.sql import double_array_literal_sql, quoted
from uptake.operators.cells import feature_name, reindex_by_feature
from uptake.operators.metrics import auc_from_counts

# A theta sketch counts exactly up to 2**14 values; beyond that its standard error is 0.8%.
_THETA_BITS = 14

# A KLL sketch of this size has a normalized rank error below 0.0005, at 99% confidence.
_KLL_SIZE = 8192

# The relative rank error of percentile_approx is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000

TASKS_PER_MERGE = 128


def _group_by_adjacent_partitions(df: DataFrame, *group_cols: str) -> GroupedData:
    return df.withColumn(
        "_tasks", floor(spark_partition_id() / TASKS_PER_MERGE)
    ).groupBy(*group_cols, "_tasks")


def _build_column_sketches(
    df: DataFrame, columns: Sequence[str], agg_function: str, size: int
) -> DataFrame:
    """Build partial ``sketch`` rows over the zero-filled values of each column, keyed by ``position`` in `columns`.

    Sketches are aggregated in wide format: grouping by column would force Spark to sort every value.
    """
    selected_df = df.selectExpr(*map(quoted, columns))
    sketches_sql = ", ".join(
        f"{agg_function}(double({fill_zero_sql(field)}), {size})"
        for field in selected_df.schema
    )
    wide_df = _group_by_adjacent_partitions(selected_df).agg(
        expr(f"array({sketches_sql})").alias("sketches")
    )
    return wide_df.select(posexplode_outer("sketches").alias("position", "sketch"))


def _merged_quantiles(ranks: Sequence[float]) -> Column:
    """Return an aggregate expression that merges the KLL sketches in ``sketch`` and gets the quantiles at `ranks`."""
    return kll_sketch_get_quantile_double(
        kll_merge_agg_double("sketch"), expr(double_array_literal_sql(ranks))
    )


def estimate_distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate ``n_distinct`` for each zero-filled ``feature``: exact up to 16,384 and unaffected by duplicate rows."""
    estimates = (
        _build_column_sketches(df, columns, "theta_sketch_agg", _THETA_BITS)
        .groupBy("position")
        .agg(
            theta_sketch_estimate(theta_union_agg("sketch", _THETA_BITS)).alias(
                "n_distinct"
            )
        )
    )
    return reindex_by_feature(estimates, columns).fillna(0)


def estimate_quantiles(
    df: DataFrame, columns: Sequence[str], num_bins: int
) -> DataFrame:
    """Estimate the quantile bin edges (``cut_value``) of each zero-filled ``feature``, with a 1-based ``cut_no``."""
    return (
        _build_column_sketches(df, columns, "kll_sketch_agg_double", _KLL_SIZE)
        .groupBy("position")
        .agg(
            _merged_quantiles([i / num_bins for i in range(1, num_bins)]).alias("cuts")
        )
        .select(feature_name(columns), posexplode("cuts").alias("cut_no", "cut_value"))
        .withColumn("cut_no", col("cut_no") + 1)
    )


def estimate_score_cutoffs(
    df: DataFrame, group_cols: Sequence[str], score: str, percents: Sequence[int]
) -> DataFrame:
    """Estimate the score ``cutoff`` for each group and ``top_percent``, along with the group's ``n_rows``."""
    cutoffs = _merged_quantiles([1 - percent / 100 for percent in percents])
    return (
        _group_by_adjacent_partitions(df.select(*group_cols, score), *group_cols)
        .agg(
            count("*").alias("n_rows"),
            kll_sketch_agg_double(score, _KLL_SIZE).alias("sketch"),
        )
        .groupBy(*group_cols)
        .agg(F.sum("n_rows").alias("n_rows"), cutoffs.alias("cutoffs"))
        .select(
            *group_cols, "n_rows", posexplode("cutoffs").alias("position", "cutoff")
        )
        .select(
            *group_cols,
            lit(list(percents))[col("position")].alias("top_percent"),
            "n_rows",
            "cutoff",
        )
    )


def summarize_scores(
    df: DataFrame, group_cols: Sequence[str], score: str, label: str, size: int = 1000
) -> DataFrame:
    """Build partial summaries per group and ``label``, each with ``n_rows`` and `size` score quantiles (``points``).

    Unlike fixed bins, quantiles adapt to the score distribution and preserve ties.
    """
    ranks = expr(double_array_literal_sql((i + 0.5) / size for i in range(size)))
    quantiles = percentile_approx(score, ranks, _PERCENTILE_ACCURACY)
    return (
        _group_by_adjacent_partitions(
            df.select(*group_cols, col(label).alias("label"), score),
            *group_cols,
            "label",
        )
        .agg(count("*").alias("n_rows"), quantiles.alias("points"))
        .select(*group_cols, "label", "n_rows", "points")
    )


def auc_from_summaries(summaries: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge the output of `summarize_scores` into an exact ``n_rows`` and an estimated ``auc`` per group.

    Each quantile point represents an equal share of its summary's rows. The error stays below
    ``1 / size + 0.0002`` regardless of how many summaries are merged.
    """
    points = summaries.select(
        *group_cols,
        "label",
        "n_rows",
        F.size("points").alias("size"),
        posexplode("points").alias("place", "score"),
    )
    weight = col("n_rows") / col("size")
    label = col("label")
    counts = points.groupBy(*group_cols, "score").agg(
        F.sum(weight * label).alias("ones"),
        F.sum(weight * (1 - label)).alias("zeros"),
        F.sum(when(col("place") == 0, col("n_rows"))).alias("n_rows"),
    )
    clipped_auc = when(col("auc") > 1, 1.0).otherwise(col("auc"))
    return auc_from_counts(counts, group_cols, ["n_rows"]).select(
        *group_cols, "n_rows", clipped_auc.alias("auc")
    )
