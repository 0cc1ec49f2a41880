"""Model selection on held-out data: cross-validation, settings comparison, feature elimination and segment models."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    count,
    count_if,
    least,
    posexplode_outer,
    zeroifnull,
)

from uptake.functions.cleaning import BRAND, is_binary_label
from uptake.functions.scores import log_loss
from uptake.functions.sql import string_array_literal
from uptake.operators.metrics import auc
from uptake.operators.sampling import assign_fold
from uptake.sources.storage import truncate_lineage
from uptake.sources.tables import collect_bounded
from uptake.trees.boosting import Trainer
from uptake.trees.model import (
    PropensityModel,
    all_margins,
    selected_model_margin,
    with_prediction,
)
from uptake.trees.progress import Fit
from uptake.trees.settings import BoostingSettings

# Limit task memory: scoring tasks hold every segment's model, and training tasks the recent trees of one batch.
MAX_SEGMENTS = 10_000
_SEGMENT_BATCH_SIZE = 32


def score_with_models(
    models: Sequence[PropensityModel], df: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Return `passthrough_cols` and scores for each input row and model; ``model_no`` is the index into `models`."""
    margins_df = df.select(*passthrough_cols, all_margins(df, models).alias("margins"))
    return with_prediction(
        margins_df.select(
            *passthrough_cols, posexplode_outer("margins").alias("model_no", "margin")
        )
    )


def evaluate_on_holdout(
    models: Sequence[PropensityModel], holdout_df: DataFrame, label_col: str
) -> DataFrame:
    """Return ``n_test``, ``test_log_loss`` and ``test_auc`` for each ``model_no``, over the rows labelled 0 or 1."""
    scored_df = score_with_models(
        models, holdout_df.filter(is_binary_label(label_col)), [label_col]
    )
    margins_df = truncate_lineage(scored_df.select("model_no", label_col, "margin"))
    loss_df = margins_df.groupBy("model_no").agg(
        count("*").alias("n_test"),
        avg(log_loss(col("margin"), col(label_col))).alias("test_log_loss"),
    )
    auc_df = auc(margins_df, ["model_no"], "margin", label_col).select(
        "model_no", col("auc").alias("test_auc")
    )
    return loss_df.join(auc_df, "model_no")


def compute_auc_by_group(
    scored_df: DataFrame, group_col: str, n_groups: int, label_col: str
) -> list[float | None]:
    """Return the AUC of ``probability`` for each model or fold index in `group_col`, from 0 to ``n_groups - 1``."""
    auc_by_group = dict(
        auc(scored_df, [group_col], "probability", label_col)
        .select(group_col, "auc")
        .collect()
    )
    return [auc_by_group.get(group_idx) for group_idx in range(n_groups)]


def compute_out_of_fold_scores(
    trainer: Trainer, df: DataFrame, settings: BoostingSettings, n_folds: int
) -> DataFrame:
    """Return the rows labelled 0 or 1 with their ``fold`` and the scores of the model trained on all other folds."""
    folds_df = df.withColumn("fold", assign_fold(trainer.key, n_folds, settings.seed))
    fold = col("fold")
    results = trainer.train_together(
        folds_df, [Fit(settings, rows=fold != fold_idx) for fold_idx in range(n_folds)]
    )
    margin = selected_model_margin(folds_df, [result.model for result in results], fold)
    return with_prediction(
        folds_df.filter(is_binary_label(trainer.label)).withColumn("margin", margin)
    )


@dataclass(frozen=True)
class EliminationStep:
    """A model and each feature's share of its total gain, sorted by descending share and then by name."""

    model: PropensityModel
    gain_shares: list[tuple[str, float]]


def eliminate_features(
    trainer: Trainer, df: DataFrame, settings: BoostingSettings, steps: int
) -> Iterator[EliminationStep]:
    """Yield `steps` models by recursive feature elimination, keeping the top half of the features by gain each time."""
    features = [*trainer.encoder.features, BRAND]
    with trainer.prepared(df, [Fit(settings)]) as training_set:
        for _ in range(steps):
            model = training_set.boost([Fit(settings, features=features)])[0].model
            gains = model.forest.total_gains()
            gain_shares = {
                feature: gains[feature] / (gains.total() or 1.0) for feature in features
            }
            ranking = sorted(gain_shares.items(), key=lambda item: (-item[1], item[0]))
            yield EliminationStep(model, ranking)
            features = [
                feature for feature, _ in ranking[: math.ceil(len(ranking) / 2)]
            ]


@dataclass(frozen=True)
class SegmentedModel:
    """One model per value of a segment column with enough rows, and a shared fallback model for all other rows."""

    column: str
    shared: PropensityModel
    own: dict[str, PropensityModel]

    def transform(self, df: DataFrame) -> DataFrame:
        """Score each row with its segment's model or the shared fallback, and add the ``own_model`` flag."""
        model_idx = zeroifnull(
            array_position(
                string_array_literal(self.own), col(self.column).cast("string")
            )
        )
        margin = selected_model_margin(df, [self.shared, *self.own.values()], model_idx)
        return with_prediction(
            df.withColumns({"own_model": model_idx > 0, "margin": margin})
        )


def train_segments(
    trainer: Trainer,
    df: DataFrame,
    settings: BoostingSettings,
    segment_col: str,
    min_rows_per_class: int,
) -> SegmentedModel:
    """Train a shared model on all rows, and one for each value of `segment_col` with enough rows of both classes."""
    segment = col(segment_col).cast("string")
    minority_count = least(*(count_if(col(trainer.label) == value) for value in (0, 1)))
    eligible_segments_df = (
        df.filter(segment.isNotNull())
        .groupBy(segment.alias("name"))
        .agg(minority_count.alias("rarer_class"))
        .filter(col("rarer_class") >= min_rows_per_class)
    )
    segment_names = sorted(
        row.name
        for row in collect_bounded(
            eligible_segments_df, MAX_SEGMENTS, "segments with their own model"
        )
    )
    specs = [
        Fit(settings),
        *(Fit(settings, rows=segment == name) for name in segment_names),
    ]
    models = [
        result.model
        for start in range(0, len(specs), _SEGMENT_BATCH_SIZE)
        for result in trainer.train_together(
            df, specs[start : start + _SEGMENT_BATCH_SIZE]
        )
    ]
    return SegmentedModel(
        segment_col, models[0], dict(zip(segment_names, models[1:], strict=True))
    )
