"""Load job input tables and saved models from a data directory."""

from __future__ import annotations

import logging
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from uptake.functions.cleaning import is_binary_label
from uptake.functions.scores import is_probability
from uptake.operators.encoding import FeatureEncoder
from uptake.plans.presets import FLAG_JOB, LABEL_JOB
from uptake.sources.schemas import MODEL_COLUMNS, SCORE_LOG_SCHEMA
from uptake.sources.storage import new_work_folder
from uptake.sources.tables import collect_bounded, table_path
from uptake.trees.boosting import Trainer
from uptake.trees.model import PropensityModel
from uptake.trees.tree_tables import TREE_SCHEMA, read_forest, read_forests

logger = logging.getLogger(__name__)

LABEL_MODEL = "label_model"
FLAG_MODEL = "flag_model"

# Cap the brand allowlist because it is inlined as a set literal in every query plan.
MAX_KEPT_BRANDS = 10_000

# Subscriber tables have no fixed schema, so that new columns are picked up as model features.
_FIXED_SCHEMAS = {
    "kept_brands": "brand_name string",
    "saved_trees": f"model_name string, {TREE_SCHEMA}",
    "score_log": SCORE_LOG_SCHEMA,
}


def read_brand_allowlist(brands_df: DataFrame) -> list[str]:
    """Return the distinct non-null ``brand_name`` values in sorted order."""
    names_df = brands_df.select("brand_name").dropna()
    return sorted(
        {name for (name,) in collect_bounded(names_df, MAX_KEPT_BRANDS, "kept brands")}
    )


def resolve_output_folder(
    spark: SparkSession, output: str | None, job_name: str
) -> str:
    """Return `output` if provided, otherwise a new directory under the shared work directory."""
    output_dir = output.rstrip("/") if output else new_work_folder(spark, job_name)
    logger.info("writing to %s", output_dir)
    return output_dir


class Inputs:
    """Lazily loaded input tables."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        reader = (
            self._spark.read.schema(_FIXED_SCHEMAS[name])
            if name in _FIXED_SCHEMAS
            else self._spark.read
        )
        return reader.parquet(table_path(self._data_dir, name))

    @cached_property
    def labeled(self) -> DataFrame:
        """The label job's table, with the raw ``label`` converted to a class label."""
        return LABEL_JOB.table.with_label(self.table("vip_labeled"))

    @cached_property
    def flagged(self) -> DataFrame:
        """The flag job's table, with ``newflag`` added."""
        return FLAG_JOB.table.with_label(self.table("vip_flagged"))

    @cached_property
    def feed(self) -> DataFrame:
        """Unlabeled snapshots. Delivery is at-least-once, so duplicates are possible."""
        return self.table("subscriber_feed")

    @cached_property
    def valid_scores(self) -> DataFrame:
        """Score log records with a valid probability."""
        return self.table("score_log").filter(is_probability(col("probability")))

    @cached_property
    def judged_scores(self) -> DataFrame:
        """Score log records with a valid probability and a binary label (accepted or declined)."""
        return self.valid_scores.filter(is_binary_label("label"))

    @cached_property
    def kept_brands(self) -> list[str]:
        return read_brand_allowlist(self.table("kept_brands"))

    @cached_property
    def label_features(self) -> tuple[str, ...]:
        return LABEL_JOB.table.features(self.labeled)

    @cached_property
    def flag_features(self) -> tuple[str, ...]:
        return FLAG_JOB.table.features(self.flagged)

    @property
    def label_encoder(self) -> FeatureEncoder:
        """An unfitted encoder for the label job."""
        return FeatureEncoder(self.label_features, self.kept_brands)

    @property
    def flag_encoder(self) -> FeatureEncoder:
        """An unfitted encoder for the flag job."""
        return FeatureEncoder(self.flag_features, self.kept_brands)

    @property
    def label_trainer(self) -> Trainer:
        """A trainer for the ``label`` target that uses raw feature values."""
        return Trainer(self.label_encoder, LABEL_JOB.table.label, LABEL_JOB.table.key)

    @property
    def flag_trainer(self) -> Trainer:
        """A trainer for the ``newflag`` target that uses raw feature values."""
        return Trainer(self.flag_encoder, FLAG_JOB.table.label, FLAG_JOB.table.key)

    def saved_model(self, name: str) -> PropensityModel:
        forest = read_forest(
            self.table("saved_trees").filter(col("model_name") == name)
        )
        if not forest.trees:
            raise ValueError(f"saved_trees has no model named {name}")
        return PropensityModel.on_raw_values(forest, self.kept_brands)

    def saved_models(self) -> dict[str, PropensityModel]:
        """Load all saved models by name, sharing one encoder for both jobs' features and any others used in splits."""
        forests = read_forests(self.table("saved_trees"))
        job_features = {
            name
            for job in (LABEL_JOB, FLAG_JOB)
            for name in MODEL_COLUMNS
            if name not in job.table.dropped
        }
        split_features = {
            feature
            for forest in forests.values()
            for feature in forest.numeric_features
        }
        features = [
            *(name for name in MODEL_COLUMNS if name in job_features),
            *sorted(split_features - job_features),
        ]
        encoder = FeatureEncoder(features, self.kept_brands)
        return {
            name: PropensityModel(forest, encoder) for name, forest in forests.items()
        }
