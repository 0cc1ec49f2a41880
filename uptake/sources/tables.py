"""Readers for file and catalog tables, and helpers for converting small DataFrames to and from Python rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from uptake.sources.storage import Location

# Process a backlog in micro-batches of this size, so that an interruption loses at most one batch of work.
_BYTES_PER_BATCH = 64 * 2**30


def read_source(spark: SparkSession, source: str) -> DataFrame:
    """Read `source` as Parquet if it looks like a path, or as a catalog table otherwise."""
    is_path = "/" in source or source.endswith(".parquet")
    return spark.read.parquet(source) if is_path else spark.table(source)


def table_path(data_dir: str, name: str) -> str:
    """Return the table's path, ``<data_dir>/<name>.parquet``, which may be a file or a folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet folder or a single file as a stream, using an explicit schema."""
    options = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": _BYTES_PER_BATCH}
    )
    if Location(spark, path).is_file():
        # The file stream source accepts only folders and globs, so match the single file with a glob.
        parent, separator, name = path.rpartition("/")
        path = f"{parent}{separator}{{{name}}}"
    return spark.readStream.schema(schema).options(**options).parquet(path)


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows to the driver, raising `ValueError` rather than truncating if there are more than `limit`."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit} {description}")
    return rows


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence | Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from Python rows as a local relation, which can be read without a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, Mapping) else dict(zip(struct.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
