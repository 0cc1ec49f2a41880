"""Label model lifecycle jobs: retraining, continued training, leaf refitting, persistence and export."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from uptake.functions.cleaning import is_binary_label
from uptake.functions.scores import predicted_class, margin_to_probability
from uptake.plans.inputs import LABEL_MODEL, Inputs, resolve_output_folder
from uptake.plans.presets import LABEL_JOB, QUICK_BOOSTING
from uptake.sources.schemas import KEY
from uptake.sources.tables import create_local_table
from uptake.sources.versions import VersionedFolder
from uptake.trees.forest import Forest
from uptake.trees.lifecycle import continue_boosting, export_nodes, promote_if_better
from uptake.trees.model import PropensityModel, all_margins
from uptake.trees.refit import refit_leaves
from uptake.trees.settings import BoostingSettings

TWENTY_ROUND_BOOSTING = BoostingSettings(rounds=20, max_depth=6, learning_rate=0.1)


def model_save_reload_scoring(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a model, overwrite the saved one, and score the feed with both the in-memory and reloaded models."""
    inputs = Inputs(spark, data_dir)
    output_dir = resolve_output_folder(spark, output, "model")
    encoder = inputs.label_encoder.fit(inputs.labeled, LABEL_JOB.category_limit)
    trained_model = replace(inputs.label_trainer, encoder=encoder).train(
        inputs.labeled, QUICK_BOOSTING
    )
    trained_model.save(spark, output_dir, settings=QUICK_BOOSTING.as_notes())

    models = {
        "trained": trained_model,
        "loaded": PropensityModel.load(spark, output_dir),
    }
    score_cols = [
        margin_to_probability(model.margin(inputs.feed)).alias(f"probability_{name}")
        for name, model in models.items()
    ]
    scored_df = inputs.feed.select("feed_id", KEY, *score_cols).distinct()
    return scored_df.withColumn(
        "prediction", predicted_class(col("probability_loaded"))
    )


def resume_boosting(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train the saved label model for 20 more rounds on current labels and report their contribution to each margin.

    Rerunning with the same `output` resumes from the last checkpointed round.
    """
    inputs = Inputs(spark, data_dir)
    train_df = inputs.labeled.filter(is_binary_label("label"))
    base_model = inputs.saved_model(LABEL_MODEL)
    output_dir = resolve_output_folder(spark, output, "continued-model")
    model = continue_boosting(
        inputs.label_trainer,
        train_df,
        base_model.forest,
        TWENTY_ROUND_BOOSTING,
        output_dir,
    )
    added_forest = Forest(model.forest.trees[len(base_model.forest.trees) :])
    margins = all_margins(
        train_df,
        [replace(model, forest=forest) for forest in (base_model.forest, added_forest)],
    )
    return (
        train_df.select(KEY, "label", margins.alias("margins"))
        .selectExpr(
            KEY, "label", "margins[0] as start_margin", "margins[1] as added_margin"
        )
        .withColumn(
            "probability",
            margin_to_probability(col("start_margin") + col("added_margin")),
        )
    )


def leaf_refit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refit the saved label model's leaves on current labels, save a new model and return old and new leaf values."""
    inputs = Inputs(spark, data_dir)
    base_model = inputs.saved_model(LABEL_MODEL)
    refit = refit_leaves(base_model, inputs.labeled, "label", LABEL_JOB.boosting)
    refit.model.save(spark, resolve_output_folder(spark, output, "refitted-model"))
    leaves = [
        (
            old_tree.round_no,
            node_no,
            int(row_counts[node_no]),
            node.node_value,
            new_tree.nodes[node_no].node_value,
        )
        for old_tree, new_tree, row_counts in zip(
            base_model.forest.trees, refit.model.forest.trees, refit.rows, strict=True
        )
        for node_no, node in enumerate(old_tree.nodes)
        if node.is_leaf
    ]
    return create_local_table(
        spark,
        leaves,
        "round_no int, node_no int, n_rows bigint, old_value double, new_value double",
    )


def retrain_and_promote(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Retrain on current labels and promote the candidate only if it beats the serving model on holdout AUC.

    `output` contains ``service``, which is initialised from the saved label model, and ``decisions``.
    """
    inputs = Inputs(spark, data_dir)
    output_dir = resolve_output_folder(spark, output, "promotion")
    serving_dir = f"{output_dir}/service"
    is_test = LABEL_JOB.sampling.is_test(KEY)
    if VersionedFolder(spark, serving_dir).is_empty():
        inputs.saved_model(LABEL_MODEL).save(spark, serving_dir)
    candidate = inputs.label_trainer.train(
        inputs.labeled.filter(~is_test), QUICK_BOOSTING
    )
    result = promote_if_better(
        candidate,
        inputs.labeled.filter(is_test),
        KEY,
        "label",
        serving_dir,
        f"{output_dir}/decisions",
    )
    return result.rows.withColumn("promoted", lit(result.promoted))


def trained_tree_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train for 20 rounds and export the trees as a node table that scoring jobs can use without the trainer."""
    inputs = Inputs(spark, data_dir)
    model = inputs.label_trainer.train(inputs.labeled, TWENTY_ROUND_BOOSTING)
    nodes_df = export_nodes(
        model, inputs.labeled, resolve_output_folder(spark, output, "node-table")
    )
    leaf_value = when(col("left_no") < 0, col("node_value")).alias("leaf_value")
    return nodes_df.select(
        "round_no",
        "node_no",
        "feature",
        "threshold",
        "left_brands",
        "left_no",
        "right_no",
        leaf_value,
        "cover",
    )
