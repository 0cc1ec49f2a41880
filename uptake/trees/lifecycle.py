"""Safe updates to saved models: continued training, promotion and export."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, posexplode

from uptake.functions.cleaning import is_binary_label
from uptake.functions.scores import margin_to_probability
from uptake.sources.exports import export_table
from uptake.sources.storage import truncate_lineage
from uptake.sources.tables import create_local_table
from uptake.sources.versions import VersionedFolder
from uptake.trees.boosting import Trainer
from uptake.trees.forest import Forest
from uptake.trees.model import PropensityModel
from uptake.trees.progress import Fit
from uptake.trees.selection import compute_auc_by_group
from uptake.trees.settings import BoostingSettings
from uptake.trees.tree_tables import (
    explode_tree_nodes,
    read_forest,
    forest_to_dataframe,
    group_nodes_into_trees,
)


def continue_boosting(
    trainer: Trainer,
    df: DataFrame,
    base_forest: Forest,
    settings: BoostingSettings,
    folder: str,
    save_every: int = 10,
) -> PropensityModel:
    """Add ``settings.rounds`` trees to `base_forest`, checkpointing the full model every `save_every` rounds.

    If `folder` already holds a checkpoint, training resumes from it and gives the same trees as an uninterrupted run.
    """
    spark = df.sparkSession
    target_size = len(base_forest.trees) + settings.rounds
    current_forest = base_forest
    if not VersionedFolder(spark, folder).is_empty():
        current_forest = PropensityModel.load(spark, folder).forest
        if current_forest.trees[: len(base_forest.trees)] != base_forest.trees:
            raise ValueError(
                f"the model in {folder} does not begin with the starting trees"
            )
    if len(current_forest.trees) >= target_size:
        return PropensityModel(
            Forest(current_forest.trees[:target_size]), trainer.encoder
        )

    def save_checkpoint(model: PropensityModel) -> None:
        n_trees = len(model.forest.trees)
        if (
            n_trees == target_size
            or (n_trees - len(base_forest.trees)) % save_every == 0
        ):
            model.save(spark, folder, settings=settings.as_notes())

    resume_settings = replace(settings, rounds=target_size - len(current_forest.trees))
    spec = Fit(
        resume_settings,
        start=current_forest,
        on_round=save_checkpoint,
        finish_every=save_every,
    )
    return trainer.train_together(df, [spec])[0].model


@dataclass(frozen=True)
class PromotionResult:
    """A champion/challenger result, including the holdout rows with ``old_probability`` and ``new_probability``."""

    old_auc: float | None
    new_auc: float | None
    rows: DataFrame

    @property
    def promoted(self) -> bool:
        return self.new_auc is not None and self.new_auc > self.old_auc


def promote_if_better(
    candidate: PropensityModel,
    holdout_df: DataFrame,
    key_col: str,
    label_col: str,
    serving_folder: str,
    decision_folder: str,
) -> PromotionResult:
    """Promote `candidate` to `serving_folder` only if its holdout AUC exceeds that of the current model.

    Both AUCs and the decision are always written as a new version of `decision_folder`.
    """
    spark = holdout_df.sparkSession
    labeled_df = holdout_df.filter(is_binary_label(label_col))
    models = {
        "old_probability": PropensityModel.load(spark, serving_folder),
        "new_probability": candidate,
    }
    score_cols = [
        margin_to_probability(model.margin(labeled_df)).alias(name)
        for name, model in models.items()
    ]
    scored_df = truncate_lineage(labeled_df.select(key_col, label_col, *score_cols))
    unpivoted_df = scored_df.select(
        label_col, posexplode(array(*models)).alias("model_no", "probability")
    )
    result = PromotionResult(
        *compute_auc_by_group(unpivoted_df, "model_no", 2, label_col), scored_df
    )

    if result.promoted:
        candidate.save(spark, serving_folder, held_out_auc=result.new_auc)
    decision_rows = [(result.old_auc, result.new_auc, result.promoted)]
    VersionedFolder(spark, decision_folder).write_table(
        create_local_table(
            spark, decision_rows, "old_auc double, new_auc double, promoted boolean"
        )
    )
    return result


def export_nodes(model: PropensityModel, df: DataFrame, folder: str) -> DataFrame:
    """Overwrite the node table in `folder` with the model's nodes, and return the table as read back.

    The new table is committed only after validating that the written nodes, read as raw thresholds and brand names,
    reproduce the model's margin for every row of `df`.
    """

    def validate_export(nodes_df: DataFrame) -> None:
        exported = PropensityModel.on_raw_values(
            read_forest(group_nodes_into_trees(nodes_df)), model.encoder.kept_brands
        )
        if mismatch_count := df.filter(model.margin(df) != exported.margin(df)).count():
            raise ValueError(
                f"the exported trees score {mismatch_count} rows differently from the model"
            )

    return export_table(
        explode_tree_nodes(forest_to_dataframe(df.sparkSession, model.forest)),
        folder,
        check=validate_export,
    )
