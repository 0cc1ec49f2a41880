"""Bounded-size, hash-based sampling for model fitting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import greatest, lit, pmod


def is_sample_candidate(hash_col: Column, size: int, total: Column | int) -> Column:
    """Return a predicate that keeps about ``2 * size`` of `total` distinct hashes, or all if there are no more.

    Without this pre-filter, every task would send its own top `size` rows to the single task that merges them.
    """
    return pmod(hash_col, greatest(lit(total), lit(1))) < 2 * size + 20


def hash_sample(df: DataFrame, hash_col: Column, size: int) -> DataFrame:
    """Sample at most `size` rows from all of `df` by `hash_col`, regardless of partitioning. `df` is read twice."""
    return (
        df.filter(is_sample_candidate(hash_col, size, df.count()))
        .orderBy(hash_col)
        .limit(size)
    )
