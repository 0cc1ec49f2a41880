"""Train/test splitting and class downsampling.

Key-based sampling depends only on the key, so it keeps a key's rows together and is independent of data layout.
Row-based sampling treats each row independently and is reproducible only with the same files and settings. Both
use plain expressions, so splitting and rebalancing together cost one scan and no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    lit,
    pmod,
    rand,
    try_divide,
    when,
    xxhash64,
)

from uptake.functions.hashing import is_key_sampled
from uptake.functions.scores import margin_to_probability
from uptake.operators.ordering import with_rank


@dataclass(frozen=True)
class SamplingSettings:
    """Settings for splitting keys into test, fit and validation sets in three independent sampling steps.

    `test_share` of all keys is held out. In the remaining rows, each class is downsampled to its fraction in
    `class_shares`, and unlisted classes are dropped. Of the retained keys, `fit_share` is used to train the trees
    and the rest for early stopping.
    """

    class_shares: Mapping[int, float] = field(default_factory=lambda: {0: 1.0, 1: 1.0})
    test_share: float = 0.2
    fit_share: float = 1.0
    seed: int = 888888
    fit_seed: int = 49

    def __post_init__(self):
        if not all(
            0 <= fraction <= 1
            for fraction in (
                self.test_share,
                self.fit_share,
                *self.class_shares.values(),
            )
        ):
            raise ValueError(f"shares must lie between 0 and 1: {self}")

    def is_test(self, key: str) -> Column:
        return ~is_key_sampled(key, self.seed, 1 - self.test_share)

    def is_kept(self, key: str, label: str) -> Column:
        """Return whether the row is retained by class rebalancing; never null."""
        is_retained = lit(False)
        for value, fraction in self.class_shares.items():
            is_retained |= col(label).eqNullSafe(value) & is_key_sampled(
                key, f"keep-{self.seed}", fraction
            )
        return is_retained

    def is_fit(self, key: str) -> Column:
        return is_key_sampled(key, self.fit_seed, self.fit_share)

    def subset(self, key: str, label: str) -> Column:
        """Assign each row to 'test', 'unused', 'fit' or 'validation'."""
        return (
            when(self.is_test(key), "test")
            .when(~self.is_kept(key, label), "unused")
            .when(self.is_fit(key), "fit")
            .otherwise("validation")
        )


def assign_fold(key: str, num_folds: int, seed: int) -> Column:
    """Return the key's 0-based cross-validation fold."""
    return pmod(xxhash64(lit(f"fold-{seed}"), key), lit(num_folds)).cast("int")


def split_rows(df: DataFrame, test_fraction: float, seed: int) -> DataFrame:
    """Add a ``subset`` column that randomly assigns each row to 'train' or 'test'.

    Apply this directly to a file scan, so a retried task reads the same rows in the same order. That
    avoids the sort on all columns that `DataFrame.randomSplit` performs.
    """
    return df.withColumn(
        "subset", when(rand(seed) < 1 - test_fraction, "train").otherwise("test")
    )


def downsample_by_class(
    df: DataFrame, label: str, class_fractions: Mapping[int, float], seed: int
) -> DataFrame:
    """Take a stratified sample of rows using `class_fractions`; unlisted classes are dropped."""
    return df.filter(col(label).isin(list(class_fractions))).sampleBy(
        label, dict(class_fractions), seed
    )


def class_counts_by_stage(
    df: DataFrame, key: str, label: str, sampling: SamplingSettings
) -> DataFrame:
    """Count rows per class: in total, in the test set, and in the training set before and after rebalancing."""
    flagged_df = df.select(
        col(label).alias("class_value"),
        sampling.is_test(key).alias("is_test"),
        sampling.is_kept(key, label).alias("is_kept"),
    )
    return flagged_df.groupBy("class_value").agg(
        count("*").alias("n_all"),
        count_if("is_test").alias("n_test"),
        count_if(~col("is_test")).alias("n_train"),
        count_if(~col("is_test") & col("is_kept")).alias("n_kept"),
    )


def measure_split_leakage(
    df: DataFrame, key: str, splits: Mapping[str, Column]
) -> DataFrame:
    """Count test rows (``n_test``) and leaked test rows (``n_leaked``) for each ``split``.

    `splits` maps each name to its test-row predicate. A test row has leaked if its key also has a training row.
    """
    row_count = count("*").alias("_rows")
    key_counts = df.groupBy(key).agg(
        row_count, *(count_if(is_test).alias(name) for name, is_test in splits.items())
    )
    leaked_count = when(col("tested") < col("_rows"), col("tested")).otherwise(0)
    return (
        key_counts.unpivot("_rows", list(splits), "split", "tested")
        .groupBy("split")
        .agg(F.sum("tested").alias("n_test"), F.sum(leaked_count).alias("n_leaked"))
        .withColumn("leaked_share", try_divide("n_leaked", "n_test"))
    )


def one_side_sample(
    scored_df: DataFrame,
    key: str,
    label: str,
    top_rate: float,
    other_rate: float,
    seed: int,
) -> DataFrame:
    """Weight rows for the next boosting round using gradient-based one-side sampling (GOSS; Ke et al., 2017).

    `scored_df` must have a unique key, a 0/1 label and ``margin``. Exactly the `top_rate` fraction with the largest
    ``gradient`` gets ``is_top`` and ``weight`` 1. From the rest, `other_rate` of all rows is sampled and
    upweighted to keep gradient sums unbiased; unsampled rows get weight 0.
    """
    margin = col("margin")
    top_fraction = Fraction(str(top_rate))
    sample_prob = float(Fraction(str(other_rate)) / (1 - top_fraction))
    # Rank on margins, which still distinguish rows whose probabilities have rounded to 0 or 1.
    error_margin = margin * (1 - 2 * col(label)) + 0.0
    ranked_df = with_rank(
        scored_df.withColumn("_wrongness", error_margin), [], [desc("_wrongness"), key]
    )
    is_top = (
        col("rank") * top_fraction.denominator
        <= col("group_size") * top_fraction.numerator
    )
    is_sampled = is_key_sampled(key, f"one-side-{seed}", sample_prob)
    return ranked_df.select(
        *scored_df.columns,
        F.abs(col(label) - margin_to_probability(margin)).alias("gradient"),
        is_top.alias("is_top"),
        when(is_top, 1.0)
        .when(is_sampled, 1 / sample_prob)
        .otherwise(0.0)
        .alias("weight"),
    )
