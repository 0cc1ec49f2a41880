"""Persistence and scoring for propensity models, which bundle a forest with its feature encoder."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from uptake.functions.arrays import to_list_column
from uptake.functions.cleaning import BRAND
from uptake.functions.scores import margin_to_probability
from uptake.operators.batches import map_batches
from uptake.operators.encoding import FeatureEncoder
from uptake.session import ship_package
from uptake.sources.versions import Version, VersionedFolder
from uptake.trees.forest import FeatureBatch, Forest
from uptake.trees.tree_tables import TREE_SCHEMA, read_forest, forest_to_dataframe

BatchFunction = Callable[
    [FeatureBatch, pa.RecordBatch], Mapping[str, Any] | pa.RecordBatch
]


@dataclass(frozen=True)
class PropensityModel:
    """Scores raw subscriber rows. Scoring needs no shuffle and reads only the columns the trees use."""

    forest: Forest
    encoder: FeatureEncoder

    @classmethod
    def on_raw_values(
        cls, forest: Forest, kept_brands: Sequence[str]
    ) -> PropensityModel:
        """Create a model whose thresholds are unencoded column values."""
        return cls(forest, FeatureEncoder(forest.numeric_features, kept_brands))

    def margin(self, df: DataFrame) -> Column:
        """Return a column with the margin for each row of `df`. Supports streaming DataFrames."""
        return _scoring_column(df, [self], self.forest.margins, "double")

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``margin``, ``probability`` of class 1, and ``prediction``."""
        return with_prediction(df.withColumn("margin", self.margin(df)))

    def map_batches(
        self,
        df: DataFrame,
        batch_fn: BatchFunction,
        schema: str,
        passthrough_cols: Sequence[str | Column] = (),
    ) -> DataFrame:
        """Apply `batch_fn` to the features and `passthrough_cols` of each batch. Its output must match `schema`."""
        self.encoder.check(df)
        features = self.forest.numeric_features
        brand_names = self.encoder.possible_brands()

        def process_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                feature_batch = FeatureBatch.from_arrow(
                    features, brand_names, batch["values"], batch[BRAND]
                )
                yield pa.record_batch(batch_fn(feature_batch, batch))

        input_df = df.select(
            *passthrough_cols,
            self.encoder.model_values(df, features).alias("values"),
            self.encoder.brand(),
        )
        return map_batches(input_df, process_batches, schema)

    def save(self, spark: SparkSession, folder: str, **metadata: Any) -> Version:
        """Save the model as a new version of `folder`. Readers see the previous version until the write completes."""
        with VersionedFolder(spark, folder).new_version(**metadata) as version:
            forest_to_dataframe(spark, self.forest).coalesce(1).write.parquet(
                (version.location / "trees").path
            )
            (version.location / "encoder.json").write(
                json.dumps(asdict(self.encoder)).encode()
            )
        return version

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> PropensityModel:
        """Load the current model version from `folder`, including everything needed for scoring."""
        return cls.load_version(VersionedFolder(spark, folder).current())

    @classmethod
    def load_version(cls, version: Version) -> PropensityModel:
        encoder = FeatureEncoder(
            **json.loads((version.location / "encoder.json").read())
        )
        return cls(read_forest(read_saved_trees(version)), encoder)


def read_saved_trees(version: Version) -> DataFrame:
    """Read the tree table of a saved model version."""
    return version.location.spark.read.schema(TREE_SCHEMA).parquet(
        (version.location / "trees").path
    )


def with_prediction(df: DataFrame) -> DataFrame:
    """Add ``probability`` and ``prediction`` columns derived from ``margin``."""
    margin = col("margin")
    return df.withColumns(
        {
            "probability": margin_to_probability(margin),
            "prediction": (margin > 0).cast("double"),
        }
    )


def all_margins(df: DataFrame, models: Sequence[PropensityModel]) -> Column:
    """Return an array column with one margin per model. All `models` must use the same encoder."""

    def compute_margins(batch: FeatureBatch) -> pa.Array:
        margins_by_model = np.column_stack(
            [model.forest.margins(batch) for model in models]
        )
        return to_list_column(margins_by_model, np.full(len(batch), len(models)))

    return _scoring_column(df, models, compute_margins, "array<double>")


def selected_model_margin(
    df: DataFrame, models: Sequence[PropensityModel], model_index_col: Column
) -> Column:
    """Return each row's margin from the model selected by `model_index_col`. All `models` must use the same encoder."""

    def compute_margins(batch: FeatureBatch, model_indices: pa.Array) -> np.ndarray:
        indices = model_indices.to_numpy()
        margins = np.empty(len(batch))
        for index in np.unique(indices):
            rows = np.flatnonzero(indices == index)
            margins[rows] = models[index].forest.margins(batch.take(rows))
        return margins

    return _scoring_column(df, models, compute_margins, "double", model_index_col)


def _scoring_column(
    df: DataFrame,
    models: Sequence[PropensityModel],
    score_fn: Callable,
    return_type: str,
    *extra_cols: Column,
) -> Column:
    """Build an Arrow UDF column that applies `score_fn` to batches of the features `models` use, plus `extra_cols`."""
    encoder = models[0].encoder
    if any(model.encoder != encoder for model in models):
        raise ValueError("the models have different encoders")
    encoder.check(df)
    ship_package(df.sparkSession)
    features = sorted(
        {feature for model in models for feature in model.forest.numeric_features}
    )
    brand_names = encoder.possible_brands()

    @arrow_udf(return_type)
    def score_batch(
        values: pa.Array, brands: pa.Array, *extra_arrays: pa.Array
    ) -> pa.Array:
        return pa.array(
            score_fn(
                FeatureBatch.from_arrow(features, brand_names, values, brands),
                *extra_arrays,
            )
        )

    return score_batch(encoder.model_values(df, features), encoder.brand(), *extra_cols)
