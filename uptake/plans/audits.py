"""Data quality checks on labels, keys, brands and features, to run before training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    replace,
    try_divide,
    when,
    zeroifnull,
)

from uptake.functions.cleaning import (
    BRAND,
    is_binary_label,
    trim_and_lower_ascii,
    month_start,
    normalize_brand,
)
from uptake.operators import drift, metrics, profiling, sketches
from uptake.operators.cells import unpivot_filled_features, reindex_by_feature
from uptake.operators.ordering import with_rank
from uptake.operators.prepare import TableSpec
from uptake.plans.inputs import Inputs
from uptake.plans.presets import FLAG_JOB, LABEL_JOB
from uptake.sources.schemas import APPS, IDENTITY_CHECK, KEY, MODEL_COLUMNS, RAW_BRAND
from uptake.sources.tables import create_local_table


def label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the class that each raw label and flag value maps to, and whether its rows are trainable."""
    inputs = Inputs(spark, data_dir)

    def count_labels(job: str, table_name: str, spec: TableSpec) -> DataFrame:
        return (
            inputs.table(table_name)
            .groupBy(spec.label_source)
            .agg(count("*").alias("n_rows"))
            .select(
                lit(job).alias("job"),
                col(spec.label_source).cast("string").alias("raw_value"),
                spec.class_column().alias("class_value"),
                "n_rows",
            )
        )

    counts = count_labels("label", "vip_labeled", LABEL_JOB.table).union(
        count_labels("flag", "vip_flagged", FLAG_JOB.table)
    )
    return counts.withColumn("trainable", is_binary_label("class_value"))


def repeated_subscriber_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate keys that violate the flag job's assumption of one row per subscriber."""
    return profiling.find_duplicate_keys(
        Inputs(spark, data_dir).flagged, KEY, "newflag"
    )


def brand_mapping_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map raw brands to normalized brands, flagging those that differ from the keep list only by case or spaces."""
    inputs = Inputs(spark, data_dir)
    raw_brand = col(RAW_BRAND)
    keep_list = inputs.kept_brands
    brands_df = inputs.labeled.select(raw_brand, lit(True).alias("is_labeled")).union(
        inputs.flagged.select(raw_brand, lit(False))
    )
    is_normalized_match = trim_and_lower_ascii(raw_brand).isin(
        [trim_and_lower_ascii(lit(name)) for name in keep_list]
    )
    return brands_df.groupBy(raw_brand).agg(
        normalize_brand(raw_brand, keep_list).alias(BRAND),
        count_if("is_labeled").alias("n_labeled"),
        count_if(~col("is_labeled")).alias("n_flagged"),
        (
            raw_brand.isNotNull() & ~raw_brand.isin(keep_list) & is_normalized_match
        ).alias("near_miss"),
    )


def brand_keep_list_refresh(
    spark: SparkSession, data_dir: str, size: int = 50
) -> DataFrame:
    """Propose a keep list of the feed's top brands by subscriber count, and compare it with the current list."""
    inputs = Inputs(spark, data_dir)
    subscriber_counts = (
        inputs.feed.filter((col(RAW_BRAND) != "") & col(KEY).isNotNull())
        .groupBy(col(RAW_BRAND).alias("brand_name"))
        .agg(count_distinct(KEY).alias("n_subscribers"))
    )
    keep_list_df = create_local_table(
        spark,
        [(name, True) for name in inputs.kept_brands],
        "brand_name string, is_listed boolean",
    )
    is_proposed = col("rank") <= size
    is_listed = col("is_listed")
    return (
        with_rank(subscriber_counts, [], [desc("n_subscribers"), "brand_name"])
        .filter(is_proposed | col("brand_name").isin(inputs.kept_brands))
        .join(keep_list_df, "brand_name", "full")
        .select(
            "brand_name",
            zeroifnull("n_subscribers").alias("n_subscribers"),
            col("rank").alias("brand_rank"),
            when(is_proposed & is_listed, "keep")
            .when(is_proposed, "add")
            .otherwise("remove")
            .alias("verdict"),
        )
    )


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every model column to show the effect of zero-filling and find empty or constant columns."""
    return profiling.profile_columns(Inputs(spark, data_dir).labeled, MODEL_COLUMNS)


def sparse_app_drop_list(
    spark: SparkSession, data_dir: str, min_percent: int = 1
) -> DataFrame:
    """Flag apps with too few users to be useful features, and compare them with the current drop list."""
    visit_cols = [f"app{app}" for app in APPS]
    usage = profiling.usage_by_class(
        Inputs(spark, data_dir).labeled, visit_cols, "label"
    )
    return usage.select(
        replace("feature", lit("app")).cast("int").alias("app_no"),
        "n_users",
        try_divide("n_users", "n_rows").alias("user_share"),
        "class_1_rate",
        (100 * col("n_users") < min_percent * col("n_rows")).alias("propose_drop"),
        col("feature").isin(*LABEL_JOB.table.dropped).alias("dropped_now"),
    )


def single_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the AUC of each candidate feature of the flag job; above 0.9 or below 0.1 suggests label leakage."""
    inputs = Inputs(spark, data_dir)
    candidate_cols = [*inputs.flag_features, IDENTITY_CHECK]
    unpivoted_df = unpivot_filled_features(
        inputs.flagged.filter(is_binary_label("newflag")), candidate_cols, ["newflag"]
    )
    auc_df = reindex_by_feature(
        metrics.auc(unpivoted_df, ["position"], "value", "newflag"), candidate_cols
    )
    is_leak_suspect = col("auc").isNotNull() & ~col("auc").between(0.1, 0.9)
    return auc_df.select("feature", "auc", is_leak_suspect.alias("leak_suspect"))


def redundant_feature_pairs(
    spark: SparkSession, data_dir: str, min_correlation: float = 0.9
) -> DataFrame:
    """List highly correlated pairs of label job features as candidates for the drop list."""
    inputs = Inputs(spark, data_dir)
    pairs = profiling.correlations(inputs.labeled, inputs.label_features)
    return pairs.filter(F.abs("correlation") >= min_correlation)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the monthly drift (PSI) of each label job feature in the feed against the training table."""
    inputs = Inputs(spark, data_dir)
    baselines = drift.fit_baselines(inputs.labeled, inputs.label_features)
    feed_df = inputs.feed.withColumn("month_start", month_start("snapshot_at"))
    return drift.feature_drift(feed_df, baselines, "feed_id", "month_start")


def approx_feature_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model column's cardinality and check it against the category limits; the checks are exact."""
    estimates = sketches.estimate_distinct_counts(
        Inputs(spark, data_dir).flagged, MODEL_COLUMNS
    )
    limits = (LABEL_JOB.category_limit, FLAG_JOB.category_limit)
    return estimates.withColumns(
        {f"at_most_{limit}": col("n_distinct") <= limit for limit in limits}
    )


def approx_feature_quantiles(
    spark: SparkSession, data_dir: str, parts: int = 32
) -> DataFrame:
    """Estimate quantiles of every label job feature, as candidate split points and bin edges."""
    inputs = Inputs(spark, data_dir)
    return sketches.estimate_quantiles(inputs.labeled, inputs.label_features, parts)
