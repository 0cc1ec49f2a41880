"""Unpivot wide tables to long format, with one row per cell.

A single aggregate grouped by column position plans and compiles much faster than one aggregate per column,
and still benefits from partial aggregation before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, posexplode, posexplode_outer

from uptake.functions.cleaning import fill_zero
from uptake.functions.sql import double_array, quoted, string_array_literal


def unpivot_features(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to `id_columns`, ``position`` (the index in `columns`) and a double ``value`` that may be null or NaN."""
    packed = df.select(*id_columns, double_array(map(quoted, columns)).alias("values"))
    # Spark adds a non-empty check before a plain posexplode, which builds the array a second time.
    explode = posexplode_outer if columns else posexplode
    return packed.select(*id_columns, explode("values").alias("position", "value"))


def unpivot_filled_features(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Like `unpivot_features`, but fill null and NaN values with 0."""
    return unpivot_features(df, columns, id_columns).withColumn(
        "value", fill_zero(col("value"))
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per ``position`` and distinct zero-filled ``value``, as ``n_rows``."""
    return (
        unpivot_filled_features(df, columns)
        .groupBy("position", "value")
        .agg(count("*").alias("n_rows"))
    )


def feature_name(columns: Sequence[str], position: str = "position") -> Column:
    """Look up the name at each row's position in `columns`, aliased as ``feature``."""
    return string_array_literal(columns)[col(position)].alias("feature")


def reindex_by_feature(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace ``position`` with ``feature``, adding a row of nulls for each missing feature."""
    positions = df.sparkSession.range(0, len(columns), numPartitions=1)
    reindexed = positions.select(col("id").cast("int").alias("position")).join(
        df, "position", "left"
    )
    return reindexed.select(feature_name(columns), "*").drop("position")
