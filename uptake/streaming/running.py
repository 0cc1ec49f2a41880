"""Shared streaming helpers for deduplication, table sinks and query execution."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.streaming import DataStreamWriter

from uptake.session import ship_package
from uptake.sources.versions import VersionedFolder


def deduplicate_stream(stream: DataFrame, id_col: str) -> DataFrame:
    """Deduplicate a stream by `id_col`, however late duplicates arrive. Rows with the same ID must be identical.

    The state holds one ID per record. Spark shuffles rows by ID, so duplicates are first dropped within each
    Arrow batch to keep a frequently redelivered record from overloading one task. Only the IDs are sent to
    Python for this step, so its cost is independent of row width.
    """
    ship_package(stream.sparkSession)

    @arrow_udf("boolean")
    def is_first_occurrence(ids: pa.Array) -> pa.Array:
        return pa.array(
            np.bincount(_first_occurrence_indexes(ids), minlength=len(ids)) > 0
        )

    return stream.filter(
        is_first_occurrence.asNondeterministic()(id_col)
    ).dropDuplicates([id_col])


def deduplicate_batch(batch: pa.RecordBatch, id_col: str) -> pa.RecordBatch:
    return batch.take(_first_occurrence_indexes(batch[id_col]))


def _first_occurrence_indexes(ids: pa.Array) -> np.ndarray:
    return np.unique(ids.to_numpy(zero_copy_only=False), return_index=True)[1]


def append_to_table(
    stream: DataFrame, folder: str, table_name: str
) -> DataStreamWriter:
    """Build a writer that appends each row exactly once to the Parquet table `table_name` in `folder`."""
    return stream.writeStream.format("parquet").options(
        path=f"{folder}/{table_name}",
        checkpointLocation=checkpoint_path(folder, table_name),
    )


def overwrite_summary(
    summary: DataFrame, folder: str, table_name: str
) -> DataStreamWriter:
    """Build a complete-mode writer that overwrites a versioned table with a small aggregate after each micro-batch."""
    table = VersionedFolder(summary.sparkSession, f"{folder}/{table_name}")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.release_before(table.write_table(batch_df, batch_id=batch_id).number - 1)

    writer = summary.writeStream.outputMode("complete").foreachBatch(write_batch)
    return writer.option("checkpointLocation", checkpoint_path(folder, table_name))


def checkpoint_path(folder: str, table_name: str) -> str:
    """Return the checkpoint location used to resume the stream that writes `table_name`."""
    return f"{folder}/checkpoints/{table_name}"


def run_available_now(*writers: DataStreamWriter) -> None:
    """Run the streaming queries concurrently until all available files are processed, then stop them."""
    queries = []
    try:
        queries.extend(writer.trigger(availableNow=True).start() for writer in writers)
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
