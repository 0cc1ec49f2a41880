"""Evaluation of the deployed models using the serving system's score log.

An entry is *valid* if its probability is in [0, 1], and *labeled* (``judged_scores``) if its label is also 0 or 1.
Redelivered entries are not deduplicated, unless a report says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    explode,
    inline,
    lit,
    struct,
    to_date,
    try_divide,
    when,
)

from uptake.functions.cleaning import is_binary_label, month_start
from uptake.functions.scores import is_probability, predicted_class
from uptake.operators import bootstrap, calibration, drift, metrics, sketches
from uptake.operators.ordering import get_latest_rows
from uptake.plans.inputs import Inputs
from uptake.sources.schemas import KEY

_MODEL = ["model_name"]


def _prediction() -> Column:
    return predicted_class(col("probability"))


def _n_rows() -> Column:
    return (col("ones") + col("zeros")).alias("n_rows")


def _mask_unevaluable_entries(inputs: Inputs) -> DataFrame:
    """Null out probability and label where either is invalid, keeping all rows so every model appears in reports."""
    is_evaluable = is_probability(col("probability")) & is_binary_label("label")
    masked_cols = {
        name: when(is_evaluable, col(name)) for name in ("probability", "label")
    }
    return inputs.table("score_log").withColumns(masked_cols)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's valid entries by observed label (including null or non-binary) and predicted class."""
    return metrics.confusion_table(
        Inputs(spark, data_dir).valid_scores, [*_MODEL, "label"], _prediction()
    )


def precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's true and false positives and negatives, and compute its precision and recall."""
    entries = _mask_unevaluable_entries(Inputs(spark, data_dir))
    counts = entries.groupBy(*_MODEL).agg(
        *metrics.outcome_counts(col("label"), _prediction())
    )
    return metrics.with_precision_recall(counts)


def auc_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC and average precision."""
    entries = _mask_unevaluable_entries(Inputs(spark, data_dir))
    areas = metrics.curve_areas(
        metrics.threshold_counts(entries, _MODEL, "probability", "label"), _MODEL
    )
    return areas.withColumnsRenamed({"ones": "n_class_1", "zeros": "n_class_0"})


def roc_pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ROC and precision-recall curves, with one point per distinct probability."""
    thresholds = metrics.threshold_counts(
        Inputs(spark, data_dir).judged_scores, _MODEL, "probability", "label"
    )
    return thresholds.select(
        *_MODEL,
        "threshold",
        "tp",
        "fp",
        try_divide("tp", "ones_total").alias("recall_value"),
        try_divide("fp", "zeros_total").alias("false_positive_rate"),
        (col("tp") / (col("tp") + col("fp"))).alias("precision_value"),
    )


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each model's best decision threshold by F1 and by class separation (Youden's J)."""
    thresholds = metrics.threshold_counts(
        Inputs(spark, data_dir).judged_scores, _MODEL, "probability", "label"
    )
    return metrics.find_best_thresholds(thresholds, _MODEL)


def decile_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the positives a campaign would reach and the lift over random targeting, per model and score decile."""
    lift_df = metrics.lift_table(
        Inputs(spark, data_dir).judged_scores,
        _MODEL,
        "probability",
        "label",
        "score_id",
        10,
    )
    return lift_df.withColumnsRenamed(
        {"part": "decile", "min_score": "min_probability"}
    )


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predicted probabilities with the observed rates in each probability band."""
    return calibration.reliability_table(
        Inputs(spark, data_dir).judged_scores, _MODEL, "probability", "label"
    )


def sigmoid_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the Platt scaling slope and intercept that map each model's log odds to calibrated probabilities."""
    return calibration.fit_platt_scaling(
        Inputs(spark, data_dir).judged_scores, "model_name", "probability", "label"
    )


def isotonic_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a nonparametric, non-decreasing mapping from probability to observed rate for each model."""
    blocks = calibration.fit_isotonic_regression(
        Inputs(spark, data_dir).judged_scores, _MODEL, "probability", "label"
    )
    return blocks.withColumnsRenamed(
        {"min_score": "min_probability", "max_score": "max_probability"}
    )


def city_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's AUC, precision and recall per city, to find where it underperforms."""
    count_conditions = {
        "called": _prediction() == 1,
        "tp": (_prediction() == 1) & (col("label") == 1),
    }
    group_cols = [*_MODEL, "city_cd"]
    return metrics.auc(
        Inputs(spark, data_dir).judged_scores,
        group_cols,
        "probability",
        "label",
        count_conditions,
    ).select(
        *group_cols,
        _n_rows(),
        "auc",
        try_divide("tp", "called").alias("precision_value"),
        try_divide("tp", "ones").alias("recall_value"),
    )


def rolling_auc(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Compute each model's AUC over a rolling window of calendar days, to detect degradation."""
    entries = Inputs(spark, data_dir).judged_scores.withColumn(
        "day", to_date("scored_at")
    )
    auc_df = metrics.rolling_auc(entries, _MODEL, "day", "probability", "label", days)
    return auc_df.select(*_MODEL, "end_day", _n_rows(), "auc")


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each model's score drift (PSI) against its first month. Labels are not required."""
    entries = Inputs(spark, data_dir).valid_scores.withColumn(
        "month_start", month_start("scored_at")
    )
    return drift.score_drift(entries, _MODEL, "month_start", "probability")


def champion_challenger_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the champion and challenger by month, on requests that both scored and whose labels match.

    Retries are deduplicated to the latest entry per model and request.
    """
    model_names = ("champion", "challenger")
    entry = struct(
        "score_id",
        "probability",
        "label",
        "scored_at",
        (_prediction() == col("label")).alias("right"),
    )
    paired_df = (
        Inputs(spark, data_dir)
        .judged_scores.filter(col("model_name").isin(*model_names))
        .groupBy("request_id")
        .agg(
            *(
                F.max(when(col("model_name") == model, entry)).alias(model)
                for model in model_names
            )
        )
        .filter(col("champion.label") == col("challenger.label"))
    )
    scores = array(
        *(
            struct(lit(model).alias("side"), f"{model}.probability")
            for model in model_names
        )
    )
    unpivoted_df = paired_df.select(
        "*", month_start("champion.scored_at").alias("month_start"), inline(scores)
    )

    champion_correct = col("champion.right")
    challenger_correct = col("challenger.right")
    count_conditions = {
        "both_right": champion_correct & challenger_correct,
        "only_champion": champion_correct & ~challenger_correct,
        "only_challenger": ~champion_correct & challenger_correct,
        "both_wrong": ~champion_correct & ~challenger_correct,
    }
    return (
        metrics.auc(
            unpivoted_df,
            ["month_start", "side"],
            "probability",
            "champion.label",
            count_conditions,
        )
        .groupBy("month_start")
        .agg(
            *(F.max(name).alias(name) for name in count_conditions),
            *(
                F.max(when(col("side") == model, col("auc"))).alias(f"auc_{model}")
                for model in model_names
            ),
        )
    )


def submission_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each model's latest valid score per subscriber against the labeled table, and report coverage."""
    inputs = Inputs(spark, data_dir)
    order_cols = ["scored_at", "score_id"]
    entries = inputs.valid_scores.filter(col(KEY).isNotNull()).select(
        *_MODEL, KEY, *order_cols, "probability"
    )
    labels_df = inputs.labeled.select(KEY, "label", lit(True).alias("is_known"))
    # Force a sort-merge join: Spark underestimates two columns of a wide table and may broadcast them when too large.
    submitted_df = get_latest_rows(entries, [*_MODEL, KEY], order_cols).join(
        labels_df.hint("merge"), KEY, "left"
    )

    count_conditions = {"n_submitted": lit(True), "n_unknown": col("is_known").isNull()}
    n_evaluated = col("ones") + col("zeros")
    n_labeled = labels_df.filter(is_binary_label("label")).select(count("*")).scalar()
    return metrics.auc(
        submitted_df, _MODEL, "probability", "label", count_conditions
    ).select(
        *_MODEL,
        *count_conditions,
        n_evaluated.alias("n_judged"),
        (n_labeled - n_evaluated).alias("n_missing"),
        "auc",
    )


def approx_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's monthly AUC from quantile summaries, and its overall AUC ('all') by merging them."""
    entries = Inputs(spark, data_dir).judged_scores.withColumn(
        "month", month_start("scored_at")
    )
    summaries = sketches.summarize_scores(
        entries, [*_MODEL, "month"], "probability", "label"
    )
    periods = explode(array(date_format("month", "yyyy-MM"), lit("all")))
    return sketches.auc_from_summaries(
        summaries.withColumn("period", periods), [*_MODEL, "period"]
    )


def approx_score_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability cutoffs for the top 1, 5, 10 and 20% of requests, per model and city."""
    entries = Inputs(spark, data_dir).valid_scores
    return sketches.estimate_score_cutoffs(
        entries, [*_MODEL, "city_cd"], "probability", [1, 5, 10, 20]
    )


def auc_bootstrap_interval(
    spark: SparkSession, data_dir: str, resamples: int = 200, seed: int = 49
) -> DataFrame:
    """Compute a reproducible 95% bootstrap confidence interval for each model's AUC."""
    entries = Inputs(spark, data_dir).judged_scores
    return bootstrap.auc_confidence_interval(
        entries, _MODEL, "probability", "label", resamples, 0.95, seed
    )
