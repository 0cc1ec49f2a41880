"""Point-in-time (as-of) join of requests to versioned records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when, xxhash64

from uptake.functions.sql import quoted
from uptake.operators.ordering import SLICE, assign_slices, task_per_slice
from uptake.sources.storage import truncate_lineage


def join_as_of(
    requests: DataFrame,
    versions: DataFrame,
    key: str,
    requested_at: Column,
    available_at: Column,
    order: Sequence[str],
) -> DataFrame:
    """Left join each request to the latest version of its `key`, by `order`, that was available at `requested_at`.

    Versions may arrive out of order; a late arrival never overrides a newer version. Version columns are null if none
    was available, and a null key or time never matches. Versions are deduplicated; duplicate requests are preserved.

    Requests are never paired with every version of their key. Both inputs are unioned into one timeline per key and
    split into slices of roughly equal size, so the join tolerates any key skew in either table.
    """
    version_columns = [name for name in versions.columns if name != key]
    if conflicting_columns := [
        name for name in version_columns if name in requests.columns
    ]:
        raise ValueError(
            f"requests and versions both have the columns: {', '.join(conflicting_columns)}"
        )

    # The timeline is sorted by key, so with the key as first field the running max is the current key's latest version.
    version = struct(
        *map(quoted, dict.fromkeys([key, *order, *version_columns]))
    ).alias("version")
    join_key = col(quoted(key)).alias("key")
    row = struct("*").alias("row")
    version_events = versions.select(
        join_key, available_at.alias("time"), lit(False).alias("is_request"), version
    )
    request_events = requests.select(
        join_key, requested_at.alias("time"), lit(True).alias("is_request"), row
    )
    events = (
        version_events.dropna(subset=["key", "time"])
        .distinct()
        .unionByName(request_events, allowMissingColumns=True)
    )
    timeline = truncate_lineage(
        assign_slices(
            truncate_lineage(events), ["key"], ["time", "is_request", xxhash64("row")]
        )
    )

    # Seed each slice with an extra row that carries forward the max version of all preceding slices.
    preceding_window = Window.orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    slice_maxima = timeline.groupBy(SLICE).agg(F.max("version").alias("version"))
    seed_rows = slice_maxima.withColumn(
        "version", F.max("version").over(preceding_window)
    )
    running_window = Window.partitionBy(SLICE).orderBy("key", "time", "is_request")
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    matched_version = when(col("version")[key] == col("key"), col("version"))
    return (
        timeline.unionByName(seed_rows, allowMissingColumns=True)
        .transform(task_per_slice)
        .withColumn("version", F.max("version").over(running_window))
        .filter("is_request")
        .select(
            "row.*", *(matched_version[name].alias(name) for name in version_columns)
        )
    )
