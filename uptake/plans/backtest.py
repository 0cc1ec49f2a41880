"""Point-in-time backtesting of a saved model on historical offer requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, greatest, isnotnull

from uptake.functions.cleaning import month_start
from uptake.operators.as_of import join_as_of
from uptake.operators.metrics import auc
from uptake.operators.ordering import get_latest_rows
from uptake.plans.inputs import LABEL_MODEL, Inputs, resolve_output_folder
from uptake.plans.reporting import publish_reports
from uptake.sources.schemas import KEY
from uptake.sources.storage import truncate_lineage
from uptake.trees.model import PropensityModel


def replay(
    requests: DataFrame, snapshots: DataFrame, model: PropensityModel
) -> DataFrame:
    """Add the ``feed_id`` and ``replay_probability`` of the snapshot in effect at each request's ``scored_at``.

    The as-of join picks the subscriber's latest snapshot that was both taken and loaded by then, breaking ties between
    corrections by highest ``feed_id``. Both columns are null if there is no match. Snapshots are scored before the join
    to avoid shuffling their feature columns.
    """
    scored_df = model.transform(snapshots.filter(isnotnull(KEY)))
    probability = col("probability").alias("replay_probability")
    versions = scored_df.select(KEY, "snapshot_at", "loaded_at", "feed_id", probability)
    available_at = greatest("snapshot_at", "loaded_at")
    joined_df = join_as_of(
        requests,
        versions,
        KEY,
        col("scored_at"),
        available_at,
        order=["snapshot_at", "feed_id"],
    )
    return joined_df.drop("snapshot_at", "loaded_at")


def monthly_reports(replayed_df: DataFrame) -> dict[str, DataFrame]:
    """Report monthly snapshot coverage, and the AUC of logged and replayed probabilities on the covered requests."""
    df = replayed_df.withColumn("month_start", month_start("scored_at"))
    counts = df.groupBy("month_start").agg(
        count("*").alias("n_requests"), count("feed_id").alias("n_replayed")
    )
    scores = df.filter(isnotnull("feed_id")).unpivot(
        ["month_start", "label"],
        ["logged_probability", "replay_probability"],
        "scored_by",
        "probability",
    )
    return {
        "snapshot_coverage": counts.withColumn(
            "replayed_share", col("n_replayed") / col("n_requests")
        ),
        "monthly_auc": auc(
            scores, ["month_start", "scored_by"], "probability", "label"
        ),
    }


def saved_model_backtest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    deployed: str = "champion",
) -> DataFrame:
    """Replay labeled requests through the saved label model and write monthly ``reports`` under `output`.

    Requests are deduplicated to the `deployed` model's latest log entry that has a probability and a label.
    """
    inputs = Inputs(spark, data_dir)
    entries = inputs.judged_scores.filter(col("model_name") == deployed).select(
        "request_id",
        "score_id",
        KEY,
        "scored_at",
        "label",
        col("probability").alias("logged_probability"),
    )
    requests = get_latest_rows(entries, ["request_id"], ["score_id"]).drop("score_id")
    replayed_df = truncate_lineage(
        replay(requests, inputs.feed, inputs.saved_model(LABEL_MODEL))
    )
    publish_reports(
        monthly_reports(replayed_df),
        f"{resolve_output_folder(spark, output, 'backtest')}/reports",
    )
    return replayed_df
