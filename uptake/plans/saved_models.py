"""Evaluation and explainability reports for the saved models."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from uptake.functions.cleaning import is_binary_label
from uptake.functions.scores import log_loss, margin_to_probability
from uptake.operators.calibration import downsampling_offset
from uptake.operators.metrics import outcome_counts, with_precision_recall
from uptake.plans.inputs import FLAG_MODEL, LABEL_MODEL, Inputs
from uptake.plans.presets import FLAG_JOB, LABEL_JOB, JobSettings
from uptake.sources.schemas import IDENTITY_CHECK, KEY
from uptake.trees import explain, shapley
from uptake.trees.model import PropensityModel
from uptake.trees.staging import find_early_stopping_rounds, validation_curve
from uptake.trees.tree_tables import compute_split_importance

# Partial dependence grids for features relevant to campaigns: star rating, handset tenure (months), monthly revenue.
DEPENDENCE_GRIDS = {
    "usr_star_cd": range(0, 8),
    "term_use_dur": range(0, 61, 6),
    "cm_arpu": range(0, 301, 25),
}


def _report_on_both_models(
    inputs: Inputs,
    report_fn: Callable[[PropensityModel, DataFrame, JobSettings], DataFrame],
) -> DataFrame:
    """Apply `report_fn` to each saved model and its job's binary-labeled rows, then union the results."""

    def build_report(model_name: str, df: DataFrame, job: JobSettings) -> DataFrame:
        report_df = report_fn(
            inputs.saved_model(model_name),
            df.filter(is_binary_label(job.table.label)),
            job,
        )
        return report_df.select(lit(model_name).alias("model_name"), "*")

    return build_report(LABEL_MODEL, inputs.labeled, LABEL_JOB).union(
        build_report(FLAG_MODEL, inputs.flagged, FLAG_JOB)
    )


def saved_flag_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved flag model's precision and recall against both the identity check and its training label."""
    inputs = Inputs(spark, data_dir)
    scored_df = inputs.saved_model(FLAG_MODEL).transform(inputs.flagged)
    eval_df = scored_df.select("prediction", IDENTITY_CHECK, "newflag").fillna(
        0, [IDENTITY_CHECK]
    )
    unpivoted_df = eval_df.unpivot(
        "prediction", [IDENTITY_CHECK, "newflag"], "truth_column", "truth"
    )
    counts_df = unpivoted_df.groupBy("truth_column").agg(
        *outcome_counts(col("truth"), col("prediction"))
    )
    return with_precision_recall(counts_df)


def saved_model_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each saved model's features by split count, mean gain and total gain."""
    return compute_split_importance(
        Inputs(spark, data_dir).table("saved_trees"), ["model_name"]
    )


def staged_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved label model's AUC and log loss after each boosting round."""
    inputs = Inputs(spark, data_dir)
    return validation_curve(inputs.saved_model(LABEL_MODEL), inputs.labeled, "label")


def early_stopping_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each saved model's best round by AUC, using its job's early stopping patience."""

    def find_best_round(
        model: PropensityModel, df: DataFrame, job: JobSettings
    ) -> DataFrame:
        return find_early_stopping_rounds(
            validation_curve(model, df, job.table.label), [], job.boosting.patience
        )

    return _report_on_both_models(Inputs(spark, data_dir), find_best_round)


def downsampling_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each saved model's mean probability and log loss before and after correcting for downsampling bias."""

    def evaluate_correction(
        model: PropensityModel, df: DataFrame, job: JobSettings
    ) -> DataFrame:
        label_col = col(job.table.label)
        raw_margin = col("margin")
        margins = {
            "raw": raw_margin,
            "corrected": raw_margin + downsampling_offset(job.sampling.class_shares),
        }
        return model.transform(df).agg(
            F.count("*").alias("n_rows"),
            avg(label_col).alias("observed_rate"),
            *(
                avg(margin_to_probability(margin)).alias(f"mean_{name}")
                for name, margin in margins.items()
            ),
            *(
                avg(log_loss(margin, label_col)).alias(f"log_loss_{name}")
                for name, margin in margins.items()
            ),
        )

    return _report_on_both_models(Inputs(spark, data_dir), evaluate_correction)


def score_reasons(spark: SparkSession, data_dir: str, count: int = 3) -> DataFrame:
    """Return the top `count` features contributing to each snapshot's score under the saved label model."""
    inputs = Inputs(spark, data_dir)
    return explain.top_reasons(
        inputs.saved_model(LABEL_MODEL), inputs.feed, "feed_id", count
    )


def shapley_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the saved label model's features by their exact Shapley values over all labeled subscribers."""
    inputs = Inputs(spark, data_dir)
    return shapley.compute_shapley_importance(
        inputs.saved_model(LABEL_MODEL), inputs.labeled
    )


def partial_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean propensity with one feature at a time fixed to each grid value for all subscribers."""
    inputs = Inputs(spark, data_dir)
    return explain.partial_dependence(
        inputs.saved_model(LABEL_MODEL), inputs.labeled, DEPENDENCE_GRIDS
    )


def permutation_importance(
    spark: SparkSession, data_dir: str, seed: int = 49
) -> DataFrame:
    """Measure the drop in the saved label model's performance when each feature is permuted across subscribers."""
    inputs = Inputs(spark, data_dir)
    labeled_df = inputs.labeled.filter(is_binary_label("label"))
    return explain.permutation_importance(
        inputs.saved_model(LABEL_MODEL), labeled_df, KEY, "label", seed
    )
