"""Multi-model experiments for hyperparameter tuning, feature selection and sampling strategy."""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import replace
from itertools import product
from statistics import fmean

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, col, count_if, lit, posexplode_outer

from uptake.functions.cleaning import is_binary_label
from uptake.functions.hashing import is_key_sampled
from uptake.operators.linear import fit_logistic_regression
from uptake.operators.metrics import auc, outcome_counts
from uptake.operators.prepare import build_model_table
from uptake.plans.inputs import Inputs, resolve_output_folder
from uptake.plans.presets import FLAG_JOB, LABEL_JOB, QUICK_BOOSTING
from uptake.plans.reporting import publish_reports, settings_report
from uptake.sources.schemas import KEY
from uptake.sources.storage import cached, truncate_lineage
from uptake.sources.tables import create_local_table
from uptake.trees import selection, spark_ml
from uptake.trees.progress import Fit

DEPTH_GRID = (3, 6, 10)
LEARNING_RATE_PERCENT_GRID = (10, 30)
KEEP_PERCENT_GRID = (1, 2, 10, 30, 100)
LEARNING_CURVE_PERCENTS = (3, 10, 30, 100)


def cross_validated_scores(
    spark: SparkSession, data_dir: str, folds: int = 5
) -> DataFrame:
    """Return the out-of-fold score and fold AUC for each subscriber with a binary label."""
    inputs = Inputs(spark, data_dir)
    scored_df = selection.compute_out_of_fold_scores(
        inputs.label_trainer, inputs.labeled, QUICK_BOOSTING, folds
    )
    scored_df = truncate_lineage(scored_df.select(KEY, "label", "fold", "probability"))
    fold_aucs = lit(
        selection.compute_auc_by_group(scored_df, "fold", folds, "label")
    ).cast("array<double>")
    return scored_df.withColumn("fold_auc", fold_aucs[col("fold")])


def boosting_parameter_search(
    spark: SparkSession, data_dir: str, output: str | None = None, rounds: int = 20
) -> DataFrame:
    """Grid search tree depth and learning rate on one holdout set, and save the model with the best AUC.

    Ties are broken by lowest depth, then lowest learning rate. Returns holdout scores for every combination.
    """
    inputs = Inputs(spark, data_dir)
    output_dir = resolve_output_folder(spark, output, "parameter-search")
    is_test = LABEL_JOB.sampling.is_test(KEY)
    grid = list(product(DEPTH_GRID, LEARNING_RATE_PERCENT_GRID))
    settings = [
        replace(
            QUICK_BOOSTING, rounds=rounds, max_depth=depth, learning_rate=rate / 100
        )
        for depth, rate in grid
    ]
    runs = inputs.label_trainer.train_together(
        inputs.labeled.filter(~is_test), list(map(Fit, settings))
    )
    models = [run.model for run in runs]

    test_df = inputs.labeled.filter(is_test & is_binary_label("label"))
    scored_df = truncate_lineage(
        selection.score_with_models(models, test_df, [KEY, "label"])
    )
    aucs = selection.compute_auc_by_group(scored_df, "model_no", len(grid), "label")
    best_idx = max(range(len(grid)), key=lambda i: aucs[i] or 0.0)
    summary_df = create_local_table(
        spark,
        [(i, *grid[i], aucs[i], i == best_idx) for i in range(len(grid))],
        "model_no int, max_depth int, rate_percent int, setting_auc double, is_best boolean",
    )
    models[best_idx].save(
        spark,
        f"{output_dir}/model",
        settings=settings[best_idx].as_notes(),
        held_out_auc=aucs[best_idx],
    )
    publish_reports({"settings": summary_df.drop("model_no")}, f"{output_dir}/reports")
    return scored_df.join(broadcast(summary_df), "model_no").select(
        "max_depth",
        "rate_percent",
        KEY,
        "label",
        "probability",
        "setting_auc",
        "is_best",
    )


def _class_sizes(
    table: DataFrame, label: str, is_test: Column, sample_filters: Sequence[Column]
) -> DataFrame:
    """Count training and test rows per class for each ``model_no``, an index into `sample_filters`."""
    is_sampled = posexplode_outer(array(*sample_filters)).alias("model_no", "is_kept")
    split_filters = {"train": ~col("is_test") & col("is_kept"), "test": col("is_test")}
    count_exprs = [
        count_if(in_split & (col(label) == class_value)).alias(
            f"n_{split}_{class_value}"
        )
        for split, in_split in split_filters.items()
        for class_value in (0, 1)
    ]
    return (
        table.withColumn("is_test", is_test)
        .select(label, "is_test", is_sampled)
        .groupBy("model_no")
        .agg(*count_exprs)
    )


def downsample_rate_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the flag job's false positives and false negatives across majority-class downsampling rates."""
    inputs = Inputs(spark, data_dir)
    label_col = col("newflag")
    flagged_df = inputs.flagged.filter(is_binary_label("newflag"))
    is_test = FLAG_JOB.sampling.is_test(KEY)
    sampling_grid = [
        replace(FLAG_JOB.sampling, class_shares={0: 1.0, 1: percent / 100})
        for percent in KEEP_PERCENT_GRID
    ]
    sample_filters = [sampling.is_kept(KEY, "newflag") for sampling in sampling_grid]
    settings = replace(
        QUICK_BOOSTING,
        min_child_weight=1.0,
        feature_share=FLAG_JOB.boosting.feature_share,
    )
    runs = inputs.flag_trainer.train_together(
        flagged_df.filter(~is_test), [Fit(settings, cond) for cond in sample_filters]
    )

    sizes_df = _class_sizes(flagged_df, "newflag", is_test, sample_filters)
    models = [run.model for run in runs]
    scored_df = truncate_lineage(
        selection.score_with_models(models, flagged_df.filter(is_test), ["newflag"])
    )
    confusion_df = scored_df.groupBy("model_no").agg(
        *outcome_counts(label_col, col("prediction"))
    )
    auc_df = auc(scored_df, ["model_no"], "margin", "newflag").select("model_no", "auc")
    grid_df = create_local_table(
        spark, enumerate(KEEP_PERCENT_GRID), "model_no int, keep_percent int"
    )
    counts_df = (
        grid_df.join(sizes_df, "model_no", "left")
        .join(confusion_df, "model_no", "left")
        .fillna(0)
    )
    return counts_df.join(auc_df, "model_no", "left").drop("model_no")


def feature_elimination(
    spark: SparkSession, data_dir: str, steps: int = 5
) -> DataFrame:
    """Run recursive feature elimination, keeping the top half per step, to suggest label job features to drop."""
    inputs = Inputs(spark, data_dir)
    is_test = LABEL_JOB.sampling.is_test(KEY)
    train_df = inputs.labeled.filter(~is_test)
    step_results = list(
        selection.eliminate_features(
            inputs.label_trainer, train_df, QUICK_BOOSTING, steps
        )
    )
    scored_df = selection.score_with_models(
        [step.model for step in step_results], inputs.labeled.filter(is_test), ["label"]
    )
    aucs = selection.compute_auc_by_group(scored_df, "model_no", steps, "label")
    rows = [
        (i + 1, feature, gain_share, rank, aucs[i])
        for i, step in enumerate(step_results)
        for rank, (feature, gain_share) in enumerate(step.gain_shares, start=1)
    ]
    return create_local_table(
        spark,
        rows,
        "step_no int, feature string, gain_share double, gain_rank int, step_auc double",
    )


def segment_models(
    spark: SparkSession, data_dir: str, min_rows_per_class: int = 100
) -> DataFrame:
    """Score the holdout set with one model per city tier, using a shared fallback for tiers with too few labels."""
    inputs = Inputs(spark, data_dir)
    is_test = LABEL_JOB.sampling.is_test(KEY)
    model = selection.train_segments(
        inputs.label_trainer,
        inputs.labeled.filter(~is_test),
        QUICK_BOOSTING,
        "city_level",
        min_rows_per_class,
    )
    return model.transform(inputs.labeled.filter(is_test)).select(
        KEY, "city_level", "label", "own_model", "probability"
    )


def one_side_boosting_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare gradient-based one-side sampling (GOSS) against boosting on all rows of the flag table.

    Returns one row per method with the number of sampled rounds, the measured fraction of training rows used for
    split finding (averaged over sampled rounds, or all rounds if none were sampled), holdout metrics and training
    time. Both methods use the same binned data, and the timing excludes its preparation.
    """
    inputs = Inputs(spark, data_dir)
    is_test = FLAG_JOB.sampling.is_test(KEY)
    flagged_df = inputs.flagged.filter(is_binary_label("newflag"))
    methods = {
        "all_rows": QUICK_BOOSTING,
        "one_side": replace(QUICK_BOOSTING, one_side=True),
    }
    models, rows = [], []
    with inputs.flag_trainer.prepared(
        flagged_df.filter(~is_test), [Fit(QUICK_BOOSTING)]
    ) as training_set:
        # Warm up the cache and workers so that startup cost does not skew either method's timing.
        training_set.boost([Fit(replace(QUICK_BOOSTING, rounds=1, max_depth=1))])
        for i, (method, settings) in enumerate(methods.items()):
            start_time = time.perf_counter()
            (run,) = training_set.boost([Fit(settings)])
            elapsed_seconds = time.perf_counter() - start_time
            sample_sizes = [
                size
                for round_no, size in run.searched_rows.items()
                if settings.samples_one_side(round_no)
            ]
            rows_per_round = sample_sizes or run.searched_rows.values()
            row_fraction = (
                fmean(rows_per_round) / run.fit_rows if rows_per_round else None
            )
            models.append(run.model)
            rows.append(
                (
                    i,
                    method,
                    settings.rounds,
                    len(sample_sizes),
                    run.fit_rows,
                    row_fraction,
                    elapsed_seconds,
                )
            )

    schema = """model_no int, method string, n_rounds int, n_sampled_rounds int, n_train bigint, row_share double,
        training_seconds double"""
    metrics_df = selection.evaluate_on_holdout(
        models, flagged_df.filter(is_test), "newflag"
    )
    return (
        create_local_table(spark, rows, schema)
        .join(metrics_df, "model_no", "left")
        .drop("model_no")
    )


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout metrics for models trained on increasing fractions of the labeled subscribers.

    The label job fits on only 30% of its training rows. The curve shows how much that hurts performance and
    whether more labels would help. Samples are nested: each is a superset of the smaller ones.
    """
    inputs = Inputs(spark, data_dir)
    sampling = LABEL_JOB.sampling
    is_test = sampling.is_test(KEY)
    specs = [
        Fit(QUICK_BOOSTING, is_key_sampled(KEY, sampling.fit_seed, percent / 100))
        for percent in LEARNING_CURVE_PERCENTS
    ]
    runs = inputs.label_trainer.train_together(inputs.labeled.filter(~is_test), specs)

    train_sizes = [
        (i, LEARNING_CURVE_PERCENTS[i], run.fit_rows) for i, run in enumerate(runs)
    ]
    models = [run.model for run in runs]
    return (
        create_local_table(
            spark, train_sizes, "model_no int, train_percent int, n_train bigint"
        )
        .join(
            selection.evaluate_on_holdout(
                models, inputs.labeled.filter(is_test), "label"
            ),
            "model_no",
            "left",
        )
        .drop("model_no")
    )


def spark_ml_baseline(
    spark: SparkSession, data_dir: str, output: str | None = None, rounds: int = 20
) -> DataFrame:
    """Fit a standard Spark ML pipeline on the label job's rebalanced training set and score the holdout set.

    Writes the ``PipelineModel`` to ``model`` and any unsupported settings to ``reports``. If the training set is
    empty, no model is saved and the scores are null.
    """
    inputs = Inputs(spark, data_dir)
    output_dir = resolve_output_folder(spark, output, "spark-ml-baseline")
    encoder = inputs.label_encoder
    features_df = build_model_table(
        inputs.table("vip_labeled"), LABEL_JOB.table, inputs.kept_brands
    )
    is_test = LABEL_JOB.sampling.is_test(KEY)
    train_df = features_df.filter(~is_test & LABEL_JOB.sampling.is_kept(KEY, "label"))
    if train_df.isEmpty():
        return features_df.filter(is_test).selectExpr(
            KEY, "label", "double(null) probability", "double(null) prediction"
        )

    settings = replace(QUICK_BOOSTING, rounds=rounds)
    brand_count = len(encoder.possible_brands())
    pipeline = spark_ml.stock_pipeline(
        encoder.features, "label", brand_count, LABEL_JOB.category_limit, settings
    )
    with cached(train_df):
        model = pipeline.fit(train_df)
    spark_ml.save_pipeline(spark, model, f"{output_dir}/model")
    report_df = settings_report(spark, spark_ml.not_honoured(settings))
    publish_reports({"settings_not_honoured": report_df}, f"{output_dir}/reports")
    return spark_ml.with_scores(model, features_df.filter(is_test)).select(
        KEY, "label", "probability", "prediction"
    )


def logistic_baseline(
    spark: SparkSession, data_dir: str, penalty: float = 0.005
) -> DataFrame:
    """Fit a regularised logistic regression on the label job's features as a baseline for the tree models."""
    inputs = Inputs(spark, data_dir)
    return fit_logistic_regression(
        inputs.labeled, inputs.label_features, "label", penalty
    )
