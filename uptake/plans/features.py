"""Feature encoding and vector assembly for the label and flag jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_remove, col

from uptake.functions.sql import nonzero_positions
from uptake.operators.cells import feature_name
from uptake.operators.dictionaries import (
    encode_by_frequency,
    build_frequency_dictionaries,
)
from uptake.operators.prepare import build_model_table
from uptake.plans.inputs import Inputs
from uptake.plans.presets import FLAG_JOB, LABEL_JOB
from uptake.plans.reporting import log_report
from uptake.sources.schemas import IDENTITY_CHECK, KEY
from uptake.sources.tables import create_local_table


def label_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the label job's model table: class label, normalised brand and all features not on the drop list."""
    inputs = Inputs(spark, data_dir)
    return build_model_table(
        inputs.table("vip_labeled"), LABEL_JOB.table, inputs.kept_brands
    )


def flag_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the flag job's model table, passing through the ground truth column used for reporting."""
    inputs = Inputs(spark, data_dir)
    return build_model_table(
        inputs.table("vip_flagged"),
        FLAG_JOB.table,
        inputs.kept_brands,
        [IDENTITY_CHECK],
    )


def brand_index_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the label table's normalised brands by descending frequency."""
    inputs = Inputs(spark, data_dir)
    brand_counts = inputs.label_encoder.brand_counts(inputs.labeled)
    rows = [
        (brand, count, float(index))
        for index, (brand, count) in enumerate(brand_counts)
    ]
    return create_local_table(
        spark, rows, "brand string, n_rows bigint, brand_index double"
    )


def declared_category_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build frequency dictionaries for the flag job's declared categorical columns, some with high cardinality."""
    categorical_cols = FLAG_JOB.declared_categories
    return build_frequency_dictionaries(
        Inputs(spark, data_dir).flagged, categorical_cols
    ).select(
        feature_name(categorical_cols),
        col("value").alias("feature_value"),
        "n_rows",
        "category_index",
    )


def declared_category_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the label job's declared categorical columns and brand as frequency-ordered indexes."""
    inputs = Inputs(spark, data_dir)
    categorical_cols = LABEL_JOB.declared_categories
    encoder = inputs.label_encoder.fit_brands(inputs.labeled)
    categorical_df = inputs.labeled.select(
        KEY, *categorical_cols, encoder.brand_index().alias("brand_index")
    )
    encoded_df = encode_by_frequency(categorical_df, categorical_cols, KEY)
    return encoded_df.select(
        KEY, *(f"{name}_index" for name in categorical_cols), "brand_index"
    )


def low_cardinality_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the values of each job's low-cardinality features to category indexes."""
    inputs = Inputs(spark, data_dir)
    jobs = {
        "label": (inputs.label_encoder, inputs.labeled, LABEL_JOB.category_limit),
        "flag": (inputs.flag_encoder, inputs.flagged, FLAG_JOB.category_limit),
    }
    rows = []
    for job, (encoder, df, max_categories) in jobs.items():
        fitted_encoder = encoder.fit(df, max_categories)
        categories = dict(fitted_encoder.known_values)
        if len(fitted_encoder.brands) <= max_categories:
            categories["brand_index"] = [
                float(index) for index in range(len(fitted_encoder.brands))
            ]
        rows += [
            (job, feature, value, index)
            for feature in categories
            for index, value in enumerate(categories[feature])
        ]
    return create_local_table(
        spark,
        rows,
        "job string, feature string, feature_value double, category_index int",
    )


def label_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the label job's encoder and return each subscriber's raw and indexed feature vectors.

    Feature names are logged by position and attached to both vector columns as ``names`` metadata.
    """
    inputs = Inputs(spark, data_dir)
    labeled_df = inputs.labeled
    encoder = inputs.label_encoder.fit(labeled_df, LABEL_JOB.category_limit)
    log_report(
        "vector positions",
        create_local_table(
            spark, enumerate(encoder.vector_names), "position int, feature string"
        ),
    )
    metadata = {"names": encoder.vector_names}
    return labeled_df.select(
        KEY,
        "label",
        encoder.raw_vector(labeled_df).alias("features", metadata=metadata),
        encoder.indexed_vector(labeled_df).alias("indexed_features", metadata=metadata),
    )


def flag_sparse_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the flag job's mostly zero features as sparse vectors of nonzero positions and values."""
    inputs = Inputs(spark, data_dir)
    flagged_df = inputs.flagged
    encoder = inputs.flag_encoder.fit(flagged_df, FLAG_JOB.category_limit)
    return flagged_df.select(
        KEY, "newflag", encoder.indexed_vector(flagged_df).alias("vector")
    ).select(
        KEY,
        "newflag",
        nonzero_positions("vector", len(encoder.vector_names)).alias("positions"),
        array_remove("vector", 0.0).alias("entries"),
    )


def feed_encoding_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the feed with the encoder fitted on the label table, keeping and counting unseen categories."""
    inputs = Inputs(spark, data_dir)
    encoder = inputs.label_encoder.fit(inputs.labeled, LABEL_JOB.category_limit)
    encoder.check(inputs.feed)
    encoded_df = inputs.feed.select(
        "feed_id", encoder.indexed_vector(inputs.feed).alias("indexed_features")
    ).distinct()
    return encoded_df.withColumn("n_unseen", encoder.unseen_count("indexed_features"))
