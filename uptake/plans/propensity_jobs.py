"""End-to-end propensity jobs: prepare, encode, split, rebalance, train, score the holdout set and report."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from uptake.functions.cleaning import BRAND
from uptake.operators.encoding import FeatureEncoder
from uptake.operators.metrics import (
    confusion_table,
    outcome_counts,
    with_precision_recall,
)
from uptake.operators.prepare import require_numeric
from uptake.plans.inputs import Inputs, resolve_output_folder
from uptake.plans.presets import FLAG_JOB, LABEL_JOB, JobSettings
from uptake.plans.reporting import publish_reports, settings_report
from uptake.sources.schemas import IDENTITY_CHECK
from uptake.sources.storage import truncate_lineage
from uptake.sources.tables import create_local_table
from uptake.trees.boosting import Trainer
from uptake.trees.model import PropensityModel
from uptake.trees.progress import Fit
from uptake.trees.tree_tables import compute_all_feature_importances


@dataclass(frozen=True)
class JobResult:
    """The trained model, summary reports keyed by name, and one output row per input row.

    Every row has a ``subset``. Only 'test' rows have a ``probability`` and ``prediction``.
    """

    model: PropensityModel
    rows: DataFrame
    reports: dict[str, DataFrame]

    @property
    def test_rows(self) -> DataFrame:
        return self.rows.filter(col("subset") == "test")


def train_and_test(
    source: DataFrame,
    kept_brands: Sequence[str],
    settings: JobSettings,
    passthrough_cols: Sequence[str] = (),
) -> JobResult:
    """Train a model and score the holdout set. `passthrough_cols` are kept in the output but never used as features."""
    spark = source.sparkSession
    table_spec = settings.table
    encoder = FeatureEncoder(
        table_spec.features(source.drop(*passthrough_cols)),
        kept_brands,
        table_spec.raw_brand,
    )
    df = table_spec.with_label(source).withColumn(
        "subset", settings.sampling.subset(table_spec.key, table_spec.label)
    )
    subset = col("subset")
    is_test = subset == "test"
    is_training = subset.isin("fit", "validation")

    encoder_fit_df = df if settings.fit_encoders_on_test_rows else df.filter(~is_test)
    encoder = encoder.fit(encoder_fit_df, settings.category_limit)
    boosting = replace(
        settings.boosting,
        max_bins=max(settings.boosting.max_bins, settings.category_limit),
    )
    training_spec = Fit(boosting, validation=subset == "validation")
    (run,) = Trainer(encoder, table_spec.label, table_spec.key).train_together(
        df.filter(is_training), [training_spec]
    )

    output_cols = [table_spec.key, table_spec.label, *passthrough_cols, "subset"]
    scored_df = run.model.transform(df.filter(is_test)).select(
        *output_cols, "probability", "prediction"
    )
    output_df = truncate_lineage(
        scored_df.unionByName(
            df.filter(~is_test).select(output_cols), allowMissingColumns=True
        )
    )
    reports = {
        "training_rows": output_df.filter(is_training)
        .groupBy(table_spec.label)
        .agg(count("*").alias("n_rows")),
        "settings_not_honoured": settings_report(
            spark, run.not_honoured | boosting.overlap()
        ),
        "validation_curve": create_local_table(
            spark, run.history, "round_no int, auc double, log_loss double"
        ),
        "feature_importance": compute_all_feature_importances(
            spark, run.model.forest, [*encoder.features, BRAND]
        ),
    }
    return JobResult(run.model, output_df, reports)


def run_label_job(
    source: DataFrame,
    kept_brands: Sequence[str],
    model_folder: str,
    settings: JobSettings = LABEL_JOB,
) -> JobResult:
    """Train the offer acceptance model, overwrite the model in `model_folder` and report a confusion matrix."""
    result = train_and_test(source, kept_brands, settings)
    result.model.save(
        source.sparkSession, model_folder, settings=settings.boosting.as_notes()
    )
    confusion_df = confusion_table(
        result.test_rows, [settings.table.label], col("prediction")
    )
    return JobResult(
        result.model, result.rows, result.reports | {"confusion": confusion_df}
    )


def run_flag_job(
    source: DataFrame,
    kept_brands: Sequence[str],
    truth_col: str = IDENTITY_CHECK,
    settings: JobSettings = FLAG_JOB,
) -> JobResult:
    """Train a model to predict who passes all identity checks, and report precision and recall against `truth_col`.

    If `truth_col` is not the label, it is excluded from the features and its nulls are filled with 0. The 'fit'
    and 'validation' (early stopping) subsets are both returned as 'train'.
    """
    passthrough_cols = [] if truth_col == settings.table.label else [truth_col]
    require_numeric(source, passthrough_cols)
    result = train_and_test(source, kept_brands, settings, passthrough_cols)
    output_df = result.rows.fillna(0, passthrough_cols).replace(
        ["fit", "validation"], "train", "subset"
    )
    counts_df = output_df.filter(col("subset") == "test").agg(
        *outcome_counts(col(truth_col), col("prediction"))
    )
    return JobResult(
        result.model,
        output_df,
        result.reports | {"precision_recall": with_precision_recall(counts_df)},
    )


def label_propensity_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the label job, write ``model`` and ``reports`` under `output` and return per-subscriber results."""
    inputs = Inputs(spark, data_dir)
    output_dir = resolve_output_folder(spark, output, "label-job")
    result = run_label_job(
        inputs.table("vip_labeled"), inputs.kept_brands, f"{output_dir}/model"
    )
    publish_reports(result.reports, f"{output_dir}/reports")
    return result.rows


def flag_propensity_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the flag job, write ``reports`` under `output` and return per-row results."""
    inputs = Inputs(spark, data_dir)
    result = run_flag_job(inputs.table("vip_flagged"), inputs.kept_brands)
    publish_reports(
        result.reports, f"{resolve_output_folder(spark, output, 'flag-job')}/reports"
    )
    return result.rows
