"""Streaming jobs for the subscriber snapshot feed.

The ``*_writers`` functions define a stream and leave the trigger to the caller. The ``stream_*`` functions
process all available feed files in a data folder and return the result. Rerunning with the same `output`
resumes from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, to_date
from pyspark.sql.streaming import DataStreamWriter

from uptake.functions.sql import quoted
from uptake.plans.inputs import LABEL_MODEL, Inputs, resolve_output_folder
from uptake.sources.schemas import (
    AMOUNT_COLUMNS,
    FEED_SCHEMA,
    KEY,
    MODEL_COLUMNS,
    RAW_BRAND,
)
from uptake.sources.stored_tables import AppendedTable
from uptake.sources.tables import read_parquet_stream, table_path
from uptake.sources.versions import VersionedFolder
from uptake.streaming.running import (
    append_to_table,
    run_available_now,
    checkpoint_path,
    deduplicate_batch,
    overwrite_summary,
    deduplicate_stream,
)
from uptake.trees.forest import FeatureBatch
from uptake.trees.model import PropensityModel, with_prediction

_SCORE_COLUMNS = ("feed_id", KEY, "snapshot_at", "probability", "prediction")


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet_stream(
        spark, table_path(data_dir, "subscriber_feed"), FEED_SCHEMA
    )


def _quarantine_writer(snapshots: DataFrame, folder: str) -> DataStreamWriter:
    return append_to_table(
        deduplicate_stream(snapshots.filter(col(KEY).isNull()), "feed_id"),
        folder,
        "quarantine",
    )


def scoring_writers(
    snapshots: DataFrame, model: PropensityModel, folder: str
) -> list[DataStreamWriter]:
    """Build writers that append one score per record to ``scores`` and full null-key records to ``quarantine``."""
    id_schema = snapshots.select("feed_id", KEY, "snapshot_at").schema

    # Deduplicate each batch as `deduplicate_stream` does, but reuse the Python round trip needed for scoring.
    def score_and_deduplicate(
        batch: FeatureBatch, passthrough: pa.RecordBatch
    ) -> pa.RecordBatch:
        margins = pa.array(model.forest.margins(batch))
        return deduplicate_batch(
            passthrough.select(id_schema.names).append_column("margin", margins),
            "feed_id",
        )

    valid_df = snapshots.filter(col(KEY).isNotNull())
    margins = model.map_batches(
        valid_df,
        score_and_deduplicate,
        f"{id_schema.toDDL()}, margin double",
        id_schema.names,
    )
    scores = (
        with_prediction(margins).select(*_SCORE_COLUMNS).dropDuplicates(["feed_id"])
    )
    return [
        append_to_table(scores, folder, "scores"),
        _quarantine_writer(snapshots, folder),
    ]


def stream_feed_scoring(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score incoming snapshots with the saved label model, exactly once across restarts."""
    folder = resolve_output_folder(spark, output, "feed-scoring")
    model = Inputs(spark, data_dir).saved_model(LABEL_MODEL)
    run_available_now(
        *scoring_writers(_read_feed_stream(spark, data_dir), model, folder)
    )
    return spark.read.parquet(f"{folder}/scores")


class _LatestModelScorer:
    """Scores each micro-batch with the latest committed model, reloading it only when the version changes."""

    def __init__(self, spark: SparkSession, model_folder: str, scores_folder: str):
        self._models = VersionedFolder(spark, model_folder)
        self._scores = AppendedTable(spark, scores_folder)
        self._version_no, self._model = 0, None

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        version = self._models.current()
        if version.number != self._version_no:
            self._version_no = version.number
            self._model = PropensityModel.load_version(version)
        scored = self._model.transform(batch_df).select(
            *_SCORE_COLUMNS, lit(version.number).alias("model_version")
        )
        self._scores.append(scored, batch_id)


def model_swap_writers(
    snapshots: DataFrame, model_folder: str, folder: str
) -> list[DataStreamWriter]:
    """Like `scoring_writers`, but hot-swap models: one saved to `model_folder` applies from the next micro-batch.

    Each score records its ``model_version``; read the scores with `read_model_swap_scores`. Uncommitted models
    are never loaded, and a record keeps its first score even if it is redelivered under a newer model.
    """
    # A future model may read any model column, so keep all of them through deduplication.
    valid_df = snapshots.filter(col(KEY).isNotNull())
    model_inputs = valid_df.selectExpr(
        "feed_id", KEY, "snapshot_at", RAW_BRAND, *MODEL_COLUMNS
    )
    scorer = _LatestModelScorer(
        snapshots.sparkSession, model_folder, f"{folder}/scores"
    )
    writer = deduplicate_stream(model_inputs, "feed_id").writeStream.foreachBatch(
        scorer
    )
    return [
        writer.option("checkpointLocation", checkpoint_path(folder, "scores")),
        _quarantine_writer(snapshots, folder),
    ]


def read_model_swap_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Read the scores written so far by `model_swap_writers`."""
    return AppendedTable(spark, f"{folder}/scores").read()


def daily_health(snapshots: DataFrame, kept_brands: Sequence[str]) -> DataFrame:
    """Count data quality issues that preprocessing would mask, per snapshot day. Duplicates are included."""
    brand = col(RAW_BRAND)
    is_late = col("loaded_at") > col("snapshot_at") + expr("interval 24 hours")
    missing_count_sql = " + ".join(
        f"int(isnull({name}) or isnan({name}))" for name in map(quoted, AMOUNT_COLUMNS)
    )
    return snapshots.groupBy(to_date("snapshot_at").alias("snapshot_day")).agg(
        count("*").alias("n_rows"),
        count_if(col(KEY).isNull()).alias("n_no_number"),
        count_if(is_late).alias("n_late"),
        count_if(brand.isNull()).alias("n_unknown_brand"),
        count_if(brand.isNotNull() & ~brand.isin(list(kept_brands))).alias(
            "n_minor_brand"
        ),
        F.sum(expr(missing_count_sql)).alias("n_filled_amounts"),
    )


def health_writers(
    snapshots: DataFrame, kept_brands: Sequence[str], folder: str
) -> list[DataStreamWriter]:
    """Build the writer that maintains `daily_health` in the versioned table ``health``."""
    return [overwrite_summary(daily_health(snapshots, kept_brands), folder, "health")]


def stream_feed_health(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Monitor incoming snapshots for missing amounts, unknown or minor brands, null keys and late arrivals."""
    folder = resolve_output_folder(spark, output, "feed-health")
    run_available_now(
        *health_writers(
            _read_feed_stream(spark, data_dir),
            Inputs(spark, data_dir).kept_brands,
            folder,
        )
    )
    return VersionedFolder(spark, f"{folder}/health").read_table()
