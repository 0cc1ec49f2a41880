"""Column expressions for margins (log odds of class 1) and probabilities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, floor, greatest, least, lit, log, log1p

NUM_BANDS = 10
DECISION_THRESHOLD = 0.5


def margin_to_probability(margin: Column) -> Column:
    """Convert a margin to the probability of class 1 using the sigmoid function."""
    return 1 / (1 + exp(-margin))


def log_odds(probability: Column, eps: float) -> Column:
    """Convert a probability to a margin after clipping it to ``[eps, 1 - eps]``."""
    clipped = least(greatest(probability, lit(eps)), lit(1 - eps))
    return log(clipped / (1 - clipped))


def log_loss(margin: Column, label: Column | int) -> Column:
    """Compute the negative log-likelihood of the true class without overflowing on large margins."""
    wrong_class_margin = margin * (1 - 2 * label)
    return greatest(wrong_class_margin, lit(0.0)) + log1p(
        exp(-F.abs(wrong_class_margin))
    )


def predicted_class(probability: Column) -> Column:
    """Return 1.0 above the decision threshold and 0.0 at or below it."""
    return (probability > DECISION_THRESHOLD).cast("double")


def is_probability(value: Column) -> Column:
    """Return whether a logged value is in ``[0, 1]``. False for NaN, which Spark orders above all numbers."""
    return value.between(0.0, 1.0)


def probability_band(probability: Column) -> Column:
    """Assign a probability to one of `NUM_BANDS` equal-width, zero-indexed bands; 1.0 falls in the last."""
    return least(floor(probability * NUM_BANDS), lit(NUM_BANDS - 1)).cast("int")
