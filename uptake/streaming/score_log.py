"""Streaming jobs for the serving system's score log.

Late and out-of-order entries must always be counted, so none of these streams uses a watermark. The
``*_writers`` functions define a stream and leave the trigger to the caller. The ``stream_*`` functions process
all available log files in a data folder and return the result. Rerunning with the same `output` resumes from
the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    expr,
    floor,
    lead,
    row_number,
    to_date,
    unix_date,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter

from uptake.functions.cleaning import is_binary_label
from uptake.functions.scores import DECISION_THRESHOLD, is_probability, predicted_class
from uptake.operators.metrics import outcome_counts, with_precision_recall
from uptake.operators.ordering import get_top_rows
from uptake.plans.inputs import resolve_output_folder
from uptake.sources.schemas import KEY, SCORE_LOG_SCHEMA
from uptake.sources.stored_tables import MergedTable
from uptake.sources.tables import read_parquet_stream, table_path
from uptake.sources.versions import VersionedFolder
from uptake.streaming.running import (
    append_to_table,
    run_available_now,
    checkpoint_path,
    overwrite_summary,
    deduplicate_stream,
)

# Each micro-batch writes only the affected subscribers; the full table is compacted at this interval.
_BATCHES_PER_COMPACTION = 32


def _read_score_log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet_stream(
        spark, table_path(data_dir, "score_log"), SCORE_LOG_SCHEMA
    )


def _filter_valid_scores(entries: DataFrame) -> DataFrame:
    return entries.filter(is_probability(col("probability")))


def daily_confusion(entries: DataFrame) -> DataFrame:
    """Compute the confusion matrix, precision and recall per model and day from deduplicated entries."""
    outcomes = (
        _filter_valid_scores(entries)
        .filter(is_binary_label("label"))
        .select(
            "score_id",
            "model_name",
            to_date("scored_at").alias("score_day"),
            "label",
            predicted_class(col("probability")).alias("prediction"),
        )
    )
    by_day = deduplicate_stream(outcomes, "score_id").groupBy("model_name", "score_day")
    return with_precision_recall(
        by_day.agg(*outcome_counts(col("label"), col("prediction")))
    )


def confusion_writers(entries: DataFrame, folder: str) -> list[DataStreamWriter]:
    """Build the writer that maintains `daily_confusion` in the versioned table ``confusion``."""
    return [overwrite_summary(daily_confusion(entries), folder, "confusion")]


def stream_daily_confusion(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each model's daily confusion matrix, precision and recall as scores are logged."""
    folder = resolve_output_folder(spark, output, "daily-confusion")
    run_available_now(
        *confusion_writers(_read_score_log_stream(spark, data_dir), folder)
    )
    return VersionedFolder(spark, f"{folder}/confusion").read_table()


def _get_latest_two_entries(entries: DataFrame) -> DataFrame:
    """Return the latest two entries per model and subscriber. Rows are pruned map-side before both shuffles."""
    order_by = [desc("scored_at"), desc("score_id")]
    return get_top_rows(entries.distinct(), ["model_name", KEY], order_by, 2).drop(
        "rank"
    )


def _recent_scores_table(spark: SparkSession, folder: str) -> MergedTable:
    return MergedTable(
        spark,
        f"{folder}/recent_scores",
        _get_latest_two_entries,
        _BATCHES_PER_COMPACTION,
    )


def prospect_writers(entries: DataFrame, folder: str) -> list[DataStreamWriter]:
    """Build the writer that maintains the latest two entries per model and subscriber in ``recent_scores``.

    Read the result with `prospects`. State is kept in a merged table because a keyed state store would route
    all entries for a hot key, such as a shared phone line, through one task.
    """
    table = _recent_scores_table(entries.sparkSession, folder)
    valid_df = _filter_valid_scores(entries).filter(col(KEY).isNotNull())
    scores = valid_df.select("model_name", KEY, "score_id", "scored_at", "probability")
    writer = scores.writeStream.foreachBatch(lambda batch_df, _: table.merge(batch_df))
    return [
        writer.option("checkpointLocation", checkpoint_path(folder, "recent_scores"))
    ]


def prospects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest entry per model and subscriber, with the previous probability and a new-prospect flag."""
    recency_window = Window.partitionBy("model_name", KEY).orderBy(
        desc("scored_at"), desc("score_id")
    )
    was_prospect = zeroifnull("previous_probability") > DECISION_THRESHOLD
    return (
        _recent_scores_table(spark, folder)
        .read()
        .withColumn("previous_probability", lead("probability").over(recency_window))
        .withColumn("place", row_number().over(recency_window))
        .filter(col("place") == 1)
        .drop("place")
        .withColumn(
            "became_prospect", (col("probability") > DECISION_THRESHOLD) & ~was_prospect
        )
    )


def stream_prospect_state(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track the latest two scores per model and subscriber as entries arrive, and flag new prospects."""
    folder = resolve_output_folder(spark, output, "prospect-state")
    run_available_now(
        *prospect_writers(_read_score_log_stream(spark, data_dir), folder)
    )
    return prospects(spark, folder)


def disagreements(entries: DataFrame) -> DataFrame:
    """Join champion and challenger entries that disagree on a request and were logged at most 24 hours apart.

    The join key includes the decision and a date bucket, which prunes pairs that cannot match and spreads a
    request that is retried for months across many tasks.
    """

    def get_model_scores(model: str) -> DataFrame:
        scores = _filter_valid_scores(entries).filter(col("model_name") == model)
        prefixed_cols = [
            col(name).alias(f"{model}_{name}")
            for name in ("score_id", "probability", "logged_at")
        ]
        return deduplicate_stream(
            scores.select("request_id", *prefixed_cols), f"{model}_score_id"
        )

    def two_day_bucket(model: str, offset_days: int = 0) -> Column:
        return floor((unix_date(to_date(f"{model}_logged_at")) + offset_days) / 2)

    # The days before and after an entry always fall in two adjacent buckets, one of which contains the entry's day.
    champions = get_model_scores("champion").select(
        "*",
        (col("champion_probability") > DECISION_THRESHOLD).alias("champion_accepts"),
        explode(
            array(two_day_bucket("champion", -1), two_day_bucket("champion", 1))
        ).alias("period"),
    )
    challengers = get_model_scores("challenger").select(
        "*",
        (col("challenger_probability") <= DECISION_THRESHOLD).alias("champion_accepts"),
        two_day_bucket("challenger").alias("period"),
    )
    max_gap = expr("interval 24 hours")
    champion_logged_at = col("champion_logged_at")
    return (
        champions.join(challengers, ["request_id", "champion_accepts", "period"])
        .filter(
            col("challenger_logged_at").between(
                champion_logged_at - max_gap, champion_logged_at + max_gap
            )
        )
        .select(
            "request_id",
            "champion_score_id",
            "challenger_score_id",
            "champion_probability",
            "challenger_probability",
        )
    )


def disagreement_writers(entries: DataFrame, folder: str) -> list[DataStreamWriter]:
    """Build the writer that appends `disagreements` to the Parquet table ``pairs``."""
    return [append_to_table(disagreements(entries), folder, "pairs")]


def stream_model_disagreement(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join champion and challenger entries by request and emit the pairs whose decisions differ."""
    folder = resolve_output_folder(spark, output, "model-disagreement")
    run_available_now(
        *disagreement_writers(_read_score_log_stream(spark, data_dir), folder)
    )
    return spark.read.parquet(f"{folder}/pairs")
