"""Regularised logistic regression, used as a baseline for the tree models."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from uptake.functions.cleaning import is_binary_label
from uptake.functions.sql import quoted
from uptake.operators.prepare import fill_with_zero
from uptake.sources.storage import cached
from uptake.sources.tables import create_local_table

INTERCEPT = "(intercept)"
_SCHEMA = "feature string, center double, spread double, weight double"

# Files of sparse columns expand to many times their size on disk, so repartition by the size of the vectors.
VALUES_PER_TASK = 2**24


def fit_logistic_regression(
    df: DataFrame, features: Sequence[str], label: str, l2_penalty: float
) -> DataFrame:
    """Minimise the mean logistic loss plus `l2_penalty` times the squared weights of the standardised features.

    Returns the ``center`` (mean), ``spread`` (stddev) and ``weight`` of each ``feature``, then a row for the intercept.
    """
    train_df = fill_with_zero(
        df.filter(is_binary_label(label)).select(label, *map(quoted, features)),
        features,
    )
    if not (num_rows := train_df.count()):
        return create_local_table(
            df.sparkSession,
            [(name, None, None, 0.0) for name in (*features, INTERCEPT)],
            _SCHEMA,
        )

    # VectorAssembler emits a sparse vector whenever it is smaller than the dense one.
    input_cols = [f"value_{i}" for i in range(len(features))]
    assembled = VectorAssembler(inputCols=input_cols, outputCol="features").transform(
        train_df.toDF("label", *input_cols)
    )
    num_partitions = max(
        math.ceil(num_rows * len(features) / VALUES_PER_TASK),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    with cached(
        assembled.select("label", "features").repartition(num_partitions)
    ) as vectors:
        moments = vectors.select(
            Summarizer.metrics("mean", "std").summary(col("features"))
        ).first()[0]
        estimator = LogisticRegression(
            family="binomial", regParam=2 * l2_penalty, maxIter=1000, tol=1e-9
        )
        model = estimator.fit(vectors)

    # Spark penalises the standardised weights but reports them on the scale of the raw features.
    means = moments.mean.toArray()
    stddevs = moments.std.toArray()
    coefficients = model.coefficients.toArray()
    rows = list(
        zip(
            features,
            means.tolist(),
            stddevs.tolist(),
            (coefficients * stddevs).tolist(),
            strict=True,
        )
    )
    rows.append((INTERCEPT, None, None, model.intercept + float(coefficients @ means)))
    return create_local_table(df.sparkSession, rows, _SCHEMA)
