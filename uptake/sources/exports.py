"""Plain Parquet exports for downstream tools, overwritten on each run.

Spark's overwrite mode deletes the folder before writing, so a failed job leaves no data and a mistyped path destroys
existing files. Instead, this module writes to a staging folder and moves the files into place once they are complete.
The previous files are archived under ``_replaced``; Parquet readers skip names that start with an underscore.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from uptake.sources.storage import Location, ManagedFolder

_MARKER = "_EXPORT"
_SUCCESS_MARKER = "_SUCCESS"


def export_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    check: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Write `df` to `path`, replacing any previous export, and return the data read back from it.

    `check` validates the staged rows first; if it raises, the previous export is left intact. Raises `FileExistsError`
    if the folder contains data that is not a previous export. ``_SUCCESS`` is absent while files are being moved.
    Concurrent writes to the same folder are not supported.
    """
    folder = Location(df.sparkSession, path)
    if not (folder / _MARKER).exists():
        if _list_data_entries(folder):
            raise FileExistsError(f"{path} holds files that are not an earlier export")
        (folder / _MARKER).write(b"")

    run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    staging = ManagedFolder(folder / f"_incoming-{run_id}")
    try:
        df.write.mode("append").partitionBy(*partition_by).parquet(
            staging.location.path
        )
        if check:
            check(_read_with_matching_schema(df, staging.location))
        for name in [_SUCCESS_MARKER, *_list_data_entries(folder)]:
            _move_if_present(folder / name, folder / "_replaced" / run_id / name)
        for name in [*_list_data_entries(staging.location), _SUCCESS_MARKER]:
            _move_if_present(staging.location / name, folder / name)
    finally:
        staging.remove()
    return _read_with_matching_schema(df, folder)


def _list_data_entries(folder: Location) -> list[str]:
    return [name for name in folder.names() if not name.startswith(("_", "."))]


def _move_if_present(source: Location, target: Location) -> None:
    if source.exists():
        source.move_to(target)


def _read_with_matching_schema(df: DataFrame, folder: Location) -> DataFrame:
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(folder.path)
        .to(df.schema.toNullable())
    )
