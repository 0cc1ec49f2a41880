"""Train/test splitting and class rebalancing for the label and flag jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from uptake.functions.cleaning import BRAND, is_binary_label
from uptake.functions.hashing import hash_bucket
from uptake.operators.prepare import build_model_table
from uptake.operators.sampling import (
    class_counts_by_stage,
    one_side_sample,
    measure_split_leakage,
    split_rows,
    downsample_by_class,
)
from uptake.plans.inputs import LABEL_MODEL, Inputs, resolve_output_folder
from uptake.plans.presets import FLAG_JOB, LABEL_JOB
from uptake.sources.exports import export_table
from uptake.sources.schemas import KEY
from uptake.sources.storage import truncate_lineage


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the flag table's rows into 80% training and 20% test, using a fixed seed."""
    df = Inputs(spark, data_dir).flagged.select(KEY, "newflag")
    return split_rows(df, FLAG_JOB.sampling.test_share, FLAG_JOB.sampling.seed)


def keyed_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the flag table into fit, validation and test sets by a subscriber hash that any engine can reproduce."""
    sampling = LABEL_JOB.sampling
    subset = (
        when(sampling.is_test(KEY), "test")
        .when(sampling.is_fit(KEY), "fit")
        .otherwise("validation")
    )
    bucket = hash_bucket(KEY, sampling.seed)
    return Inputs(spark, data_dir).flagged.select(
        KEY, bucket.alias("split_bucket"), subset.alias("subset")
    )


def split_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flag table's test rows whose subscriber is also in the training set, for row and subscriber splits.

    A subscriber can have multiple rows, so a row-level split leaks training subscribers into the test set.
    """
    test_conditions = {
        "by_row": col("subset") == "test",
        "by_subscriber": FLAG_JOB.sampling.is_test(KEY),
    }
    return measure_split_leakage(random_split(spark, data_dir), KEY, test_conditions)


def majority_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebalance the flag table: keep all of the minority class and a random 2% of the majority class."""
    df = Inputs(spark, data_dir).flagged.select(KEY, "newflag")
    return downsample_by_class(
        df, "newflag", FLAG_JOB.sampling.class_shares, FLAG_JOB.sampling.seed
    )


def class_balance_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of each class before the split, after it and after rebalancing, for both jobs."""
    inputs = Inputs(spark, data_dir)
    label_counts = class_counts_by_stage(
        inputs.labeled, KEY, "label", LABEL_JOB.sampling
    )
    flag_counts = class_counts_by_stage(
        inputs.flagged, KEY, "newflag", FLAG_JOB.sampling
    )
    return label_counts.select(lit("label").alias("job"), "*").union(
        flag_counts.select(lit("flag"), "*")
    )


def training_set_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the label job's prepared training and test sets for any ML framework, overwriting previous output.

    Returns each subscriber's subset, label and brand, read back from the export.
    """
    inputs = Inputs(spark, data_dir)
    sampling = LABEL_JOB.sampling
    subset = when(sampling.is_test(KEY), "test").when(
        sampling.is_kept(KEY, "label"), "train"
    )
    prepared = build_model_table(
        inputs.table("vip_labeled"), LABEL_JOB.table, inputs.kept_brands
    )
    dataset = prepared.withColumn("subset", subset).filter(col("subset").isNotNull())
    exported = export_table(
        dataset, resolve_output_folder(spark, output, "training-sets"), ["subset"]
    )
    return exported.select(KEY, "subset", "label", BRAND)


def gradient_one_side_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply gradient-based one-side sampling (GOSS) for the saved label model's next boosting round.

    Keeps the 20% of rows with the largest absolute gradients and a reweighted sample of the rest.
    """
    inputs = Inputs(spark, data_dir)
    boosting = FLAG_JOB.boosting
    scored = inputs.saved_model(LABEL_MODEL).transform(
        inputs.labeled.filter(is_binary_label("label"))
    )
    margins = truncate_lineage(scored.select(KEY, "label", "margin"))
    sample = one_side_sample(
        margins, KEY, "label", boosting.top_share, boosting.other_share, boosting.seed
    )
    return sample.drop("margin")
