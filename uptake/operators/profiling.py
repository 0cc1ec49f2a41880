"""Data profiling for the columns and keys of a wide table."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnan,
    lit,
    nanvl,
    posexplode_outer,
    sqrt,
    stddev,
    try_divide,
    when,
    xxhash64,
)

from uptake.functions.arrays import to_zero_filled_columns
from uptake.functions.cleaning import is_binary_label, fill_zero_sql
from uptake.functions.sql import double_array, quoted
from uptake.operators.batches import map_batches
from uptake.operators.cells import unpivot_features, feature_name, reindex_by_feature


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's null, NaN and zero counts, statistics of its non-missing values, and zero-filled mean."""
    value = col("value")
    valid_value = when(~isnan(value), value)
    profile = (
        unpivot_features(df, columns)
        .groupBy("position")
        .agg(
            count_if(value.isNull()).alias("n_null"),
            count_if(isnan(value)).alias("n_nan"),
            count_if(value == 0).alias("n_zero"),
            F.min(valid_value).alias("min_value"),
            F.max(valid_value).alias("max_value"),
            avg(valid_value).alias("mean_value"),
            stddev(valid_value).alias("stddev_value"),
            (coalesce(F.sum(valid_value), lit(0.0)) / count("*")).alias("filled_mean"),
        )
    )
    return reindex_by_feature(profile, columns).fillna(0, ["n_null", "n_nan", "n_zero"])


def usage_by_class(df: DataFrame, counters: Sequence[str], label: str) -> DataFrame:
    """Return each counter's ``n_rows``, ``n_users`` (rows above zero) and ``class_1_rate`` among labelled users."""
    fields = {field.name: field for field in df.schema}
    user_counts_sql = ", ".join(
        f"count_if({fill_zero_sql(fields[name])} > 0)" for name in counters
    )
    class_label = col("class")
    labelled_users = F.sum(when(class_label.isNotNull(), col("n_users")))
    usage = (
        df.groupBy(when(is_binary_label(label), col(label)).alias("class"))
        .agg(
            count("*").alias("n_rows"), expr(f"array({user_counts_sql})").alias("users")
        )
        .select(
            "class", "n_rows", posexplode_outer("users").alias("position", "n_users")
        )
        .groupBy("position")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_users").alias("n_users"),
            try_divide(F.sum(class_label * col("n_users")), labelled_users).alias(
                "class_1_rate"
            ),
        )
    )
    return reindex_by_feature(usage, counters).fillna(0, ["n_rows", "n_users"])


def _fingerprint_rows(df: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
    """Return `passthrough_cols` and two 64-bit hashes of the whole row.

    Columns of the same type are hashed as an array to keep the generated code small. xxhash64 skips
    nulls, so a null mask is hashed as well.
    """
    cols_by_type = defaultdict(list)
    for name, dtype in df.dtypes:
        cols_by_type[dtype].append(quoted(name))
    expr_groups = [
        [f"isnull({quoted(name)})" for name in df.columns],
        *cols_by_type.values(),
    ]
    arrays = {
        f"_array_{i}": expr(f"array({', '.join(exprs)})")
        for i, exprs in enumerate(expr_groups)
    }
    hashes = [xxhash64(lit(seed), *arrays).alias(f"_hash_{seed}") for seed in (1, 2)]
    return df.withColumns(arrays).select(*passthrough_cols, *hashes)


def find_duplicate_keys(df: DataFrame, key: str, label: str) -> DataFrame:
    """Return ``n_rows``, ``n_versions`` (distinct rows) and ``label_conflict`` for each duplicate key.

    Rows are compared by a 128-bit fingerprint, so a few bytes per row are shuffled instead of hundreds of
    columns. The fingerprint also reduces skew by spreading the versions of a hot key across all tasks.
    """
    fingerprints = _fingerprint_rows(df, [key, label])
    has_class = [bool_or(col(label).eqNullSafe(value)) for value in (0, 1)]
    return (
        fingerprints.groupBy(fingerprints.columns)
        .agg(count("*").alias("_copies"))
        .groupBy(key)
        .agg(
            F.sum("_copies").alias("n_rows"),
            count("*").alias("n_versions"),
            (has_class[0] & has_class[1]).alias("label_conflict"),
        )
        .filter(col("n_rows") > 1)
    )


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the pairwise Pearson ``correlation`` of zero-filled columns; null if either column is constant.

    ``feature_a`` precedes ``feature_b`` in `columns`. Each task emits only a small set of partial sums per pair to the
    shuffle. Values are shifted by the first row to avoid catastrophic cancellation when they share a large offset.
    """
    arrays_df = df.select(double_array(map(quoted, columns)).alias("values"))
    shift = np.nan_to_num(
        np.array([row.values for row in arrays_df.head(1)], dtype=float)
    )
    idx_a, idx_b = np.triu_indices(len(columns), 1)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        num_rows = 0
        sums = np.zeros(len(columns))
        products = np.zeros((len(columns), len(columns)))
        for batch in batches:
            values = to_zero_filled_columns(batch["values"]).T - shift
            num_rows = num_rows + len(values)
            sums = sums + values.sum(axis=0)
            products = products + values.T @ values
        if num_rows:
            yield pa.RecordBatch.from_pydict(
                {
                    "first": idx_a,
                    "second": idx_b,
                    "n": np.full(len(idx_a), float(num_rows)),
                    "a": sums[idx_a],
                    "b": sums[idx_b],
                    "aa": products[idx_a, idx_a],
                    "bb": products[idx_b, idx_b],
                    "ab": products[idx_a, idx_b],
                }
            )

    schema = "first bigint, second bigint, n double, a double, b double, aa double, bb double, ab double"
    n, a, b, aa, bb, ab = map(F.sum, ("n", "a", "b", "aa", "bb", "ab"))
    correlation = try_divide(ab - a * b / n, sqrt((aa - a * a / n) * (bb - b * b / n)))
    return (
        map_batches(arrays_df, compute_partial_sums, schema)
        .groupBy("first", "second")
        .agg(nanvl(correlation, lit(None)).alias("correlation"))
        .select(
            feature_name(columns, "first").alias("feature_a"),
            feature_name(columns, "second").alias("feature_b"),
            "correlation",
        )
    )
