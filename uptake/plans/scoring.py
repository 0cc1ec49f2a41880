"""Batch scoring with the saved models: exports, call lists and stored score tables."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    count_if,
    desc,
    expr,
    lit,
    posexplode_outer,
    struct,
    when,
)

from uptake.functions.cleaning import month_start
from uptake.functions.scores import margin_to_probability
from uptake.functions.sql import quoted, string_array_literal
from uptake.operators.ordering import get_latest_rows, with_rank, get_top_rows
from uptake.operators.prepare import fill_with_zero
from uptake.plans.inputs import FLAG_MODEL, LABEL_MODEL, Inputs, resolve_output_folder
from uptake.plans.presets import LABEL_JOB
from uptake.sources.exports import export_table
from uptake.sources.schemas import KEY
from uptake.sources.storage import truncate_lineage, scratch_folder
from uptake.sources.stored_tables import MergedTable, PartitionedTable
from uptake.sources.tables import collect_bounded
from uptake.sources.versions import VersionedFolder
from uptake.trees.model import PropensityModel, all_margins, with_prediction

# A correction has the same snapshot_at as the original and a higher feed_id, so it takes precedence.
_SNAPSHOT_ORDER = ["snapshot_at", "feed_id"]
_MAX_MONTHS = 12_000
_LOADS_PER_COMPACTION = 12


def score_with_features(
    snapshots: DataFrame, models: Mapping[str, PropensityModel]
) -> DataFrame:
    """Return one row per snapshot row and model, with its IDs, prepared features, brand and scores.

    All models must use the same encoder.
    """
    margins = all_margins(snapshots, list(models.values()))
    encoder = next(iter(models.values())).encoder
    df = snapshots.select(
        "feed_id",
        KEY,
        *map(quoted, encoder.features),
        encoder.brand(),
        margins.alias("margins"),
    )
    return with_prediction(
        fill_with_zero(df, encoder.features)
        .select("*", posexplode_outer("margins").alias("model_no", "margin"))
        .withColumn("model_name", string_array_literal(models)[col("model_no")])
        .drop("margins", "model_no")
    )


def scored_rows_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score every snapshot with every saved model and export features and scores, overwriting previous output.

    The export includes all prepared features of both jobs, even those the trees do not use. Returns the scores
    read back from the export.
    """
    inputs = Inputs(spark, data_dir)
    scored = score_with_features(inputs.feed, inputs.saved_models())
    exported = export_table(scored, resolve_output_folder(spark, output, "scored-rows"))
    return exported.select(
        "feed_id", KEY, "model_name", "margin", "probability", "prediction"
    )


def submission(scored: DataFrame, key: str = KEY) -> DataFrame:
    """Select the key and the probability of each class, without labels or features."""
    probability = col("probability")
    return scored.select(
        key,
        (1 - probability).alias("probability_0"),
        probability.alias("probability_1"),
    )


def submission_extract(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the class probabilities of the held-out subscribers, overwriting the previous submission."""
    inputs = Inputs(spark, data_dir)
    scored = inputs.saved_model(LABEL_MODEL).transform(
        inputs.labeled.filter(LABEL_JOB.sampling.is_test(KEY))
    )
    return export_table(
        submission(scored), resolve_output_folder(spark, output, "submission")
    )


def top_prospects_per_city(
    spark: SparkSession, data_dir: str, count: int = 20
) -> DataFrame:
    """Build each city's call list: the top `count` subscribers by the propensity score of their latest snapshot.

    Snapshots are scored before deduplication, because scoring all of them is cheaper than shuffling their
    features to find the latest one first.
    """
    inputs = Inputs(spark, data_dir)
    scored = inputs.saved_model(LABEL_MODEL).transform(
        inputs.feed.filter(col(KEY).isNotNull())
    )
    latest = get_latest_rows(
        scored.select(KEY, *_SNAPSHOT_ORDER, "city_cd", "margin"),
        [KEY],
        _SNAPSHOT_ORDER,
    )
    prospects = get_top_rows(
        latest.filter(col("city_cd").isNotNull()),
        ["city_cd"],
        [desc("margin"), KEY],
        count,
    )
    return prospects.select(
        "city_cd",
        col("rank").alias("city_rank"),
        KEY,
        margin_to_probability(col("margin")).alias("probability"),
    )


def subscriber_score_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all subscribers by propensity, so that a campaign can target the top N percent."""
    inputs = Inputs(spark, data_dir)
    scored = (
        inputs.saved_model(LABEL_MODEL).transform(inputs.labeled).select(KEY, "margin")
    )
    return with_rank(truncate_lineage(scored), [], [desc("margin"), KEY]).select(
        KEY,
        margin_to_probability(col("margin")).alias("probability"),
        col("rank").alias("score_rank"),
        expr("int(100 * (rank - 1) div group_size) + 1").alias("top_percent"),
    )


def _collect_distinct_months(df: DataFrame, month: Column) -> list[date]:
    return sorted(
        first_day
        for (first_day,) in collect_bounded(
            df.select(month).distinct(), _MAX_MONTHS, "months"
        )
    )


def _get_latest_per_subscriber(rows: DataFrame) -> DataFrame:
    first_loaded_at = F.min("first_loaded_at").alias("first_loaded_at")
    return get_latest_rows(rows, [KEY], _SNAPSHOT_ORDER, first_loaded_at).select(
        rows.columns
    )


def current_scores(spark: SparkSession, folder: str) -> MergedTable:
    """Return the current scores table that `upsert_monthly_loads` maintains in `folder`."""
    return MergedTable(
        spark, f"{folder}/current", _get_latest_per_subscriber, _LOADS_PER_COMPACTION
    )


def upsert_monthly_loads(
    snapshots: DataFrame, model: PropensityModel, folder: str
) -> DataFrame:
    """Upsert complete monthly loads into the current scores table in `folder`, and return that table.

    Snapshots are read and scored once, then merged by month of ``loaded_at``, with one commit per month.
    A merge usually writes only its own load; the table is compacted about once per year of loads.
    Rows with a null subscriber key go to ``quarantine``. Loads may arrive out of order or be replayed.
    """
    spark = snapshots.sparkSession
    has_key = col(KEY).isNotNull()
    scored = snapshots.select(
        KEY,
        "feed_id",
        "snapshot_at",
        margin_to_probability(model.margin(snapshots)).alias("probability"),
        col("loaded_at").alias("first_loaded_at"),
        when(~has_key, struct("*")).alias("set_aside"),
        month_start("loaded_at").alias("load_month"),
    )
    table = current_scores(spark, folder)
    quarantine = PartitionedTable(spark, f"{folder}/quarantine", "load_month")
    with scratch_folder(spark, "scored-loads") as staging_path:
        staged = (
            VersionedFolder(spark, staging_path)
            .write_table(scored, ["load_month"])
            .read_table()
        )
        months = _collect_distinct_months(staged, col("load_month"))
        quarantine.replace(
            staged.filter(~has_key).select("set_aside.*", "load_month"),
            list(map(str, months)),
        )
        for month in months or [None]:
            table.merge(
                staged.filter(has_key & (col("load_month") == month)).drop(
                    "load_month", "set_aside"
                )
            )
    return table.read()


def current_score_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert each subscriber's current score from loads that contain late, corrected and duplicate snapshots."""
    inputs = Inputs(spark, data_dir)
    return upsert_monthly_loads(
        inputs.feed,
        inputs.saved_model(LABEL_MODEL),
        resolve_output_folder(spark, output, "current-scores"),
    )


def _within_month(timestamp_col: str, first_day: date) -> Column:
    """Build a one-month range filter on the untransformed column, to allow Parquet predicate pushdown."""
    next_month_start = (first_day + timedelta(days=31)).replace(day=1)
    start, end = (
        lit(day).cast("timestamp_ntz") for day in (first_day, next_month_start)
    )
    return (col(timestamp_col) >= start) & (col(timestamp_col) < end)


def backfill_scores(
    snapshots: DataFrame,
    model: PropensityModel,
    folder: str,
    months_per_scan: int = 3,
    redo: Collection[date] = (),
) -> DataFrame:
    """Write one score per record, partitioned by month of ``snapshot_at``, and return the stored table.

    Months marked complete in `folder` are skipped unless their first day is in `redo`. Each scan commits its
    months atomically, so a larger `months_per_scan` means fewer scans but more work lost on interruption.
    """
    table = PartitionedTable(snapshots.sparkSession, folder, "month_start")
    completed = table.complete_partitions()
    months = _collect_distinct_months(snapshots, month_start("snapshot_at"))
    pending = [
        month for month in months if str(month) not in completed or month in redo
    ]
    scans = [
        pending[start : start + months_per_scan]
        for start in range(0, len(pending), months_per_scan)
    ]
    scored = model.transform(snapshots).withColumn(
        "month_start", month_start("snapshot_at")
    )
    for scan_months in scans if months else [[]]:
        scan_filter = reduce(
            or_,
            (_within_month("snapshot_at", month) for month in scan_months),
            lit(False),
        )
        records = (
            scored.filter(scan_filter)
            .select("feed_id", KEY, "margin", "probability", "month_start")
            .distinct()
        )
        table.replace(records, [str(month) for month in scan_months])
    return table.read()


def monthly_score_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rescore all snapshots with the saved flag model into a table partitioned by month, and summarise it.

    Rerunning with the same `output` resumes an interrupted backfill.
    """
    inputs = Inputs(spark, data_dir)
    folder = resolve_output_folder(spark, output, "monthly-scores")
    scores = backfill_scores(inputs.feed, inputs.saved_model(FLAG_MODEL), folder)
    return scores.groupBy("month_start").agg(
        F.count("*").alias("n_records"),
        count_distinct(KEY).alias("n_subscribers"),
        count_if(col("margin") <= 0).alias("n_predicted_0"),
        avg("probability").alias("mean_probability"),
    )
