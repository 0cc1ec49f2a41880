"""Atomic overwrites of stored results, so readers never see missing or partially written data.

Spark's overwrite mode deletes the old files first, so a failed job leaves no data. Here each write
goes to a new subfolder (``v000001``, ``v000002``, ...) and supersedes the previous version once its
``_COMMITTED`` marker exists. Only one writer per folder is supported at a time.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from uptake.sources.storage import Location, ManagedFolder

_COMMIT_MARKER = "_COMMITTED"


@dataclass(frozen=True)
class Version:
    """The version number, location and commit metadata of a single write."""

    number: int
    location: Location
    notes: dict[str, Any]

    def read_table(self) -> DataFrame:
        """Read a version written by `VersionedFolder.write_table`, using its original schema."""
        schema = StructType.fromJson(self.notes["schema"])
        return (
            self.location.spark.read.schema(schema)
            .parquet(self.location.path)
            .to(schema.toNullable())
        )


class VersionedFolder:
    """A folder that resolves to its latest committed version."""

    def __init__(self, spark: SparkSession, path: str):
        self._root = Location(spark, path)
        self._written: dict[int, ManagedFolder] = {}

    def _numbers(self) -> list[int]:
        return [
            int(name[1:])
            for name in self._root.names()
            if re.fullmatch(r"v[0-9]{6,}", name)
        ]

    def _location(self, number: int) -> Location:
        return self._root / f"v{number:06d}"

    def history(self) -> Iterator[Version]:
        """Yield committed versions, newest first, skipping uncommitted output from interrupted writes."""
        for number in sorted(self._numbers(), reverse=True):
            marker = self._location(number) / _COMMIT_MARKER
            if marker.exists():
                yield Version(number, self._location(number), json.loads(marker.read()))

    def is_empty(self) -> bool:
        return next(self.history(), None) is None

    def current(self) -> Version:
        version = next(self.history(), None)
        if version is None:
            raise FileNotFoundError(f"nothing has been committed to {self._root.path}")
        return version

    @contextmanager
    def new_version(self, **metadata: Any) -> Iterator[Version]:
        """Yield a new version to write to, and commit it only if the block exits without an error."""
        number = max(self._numbers(), default=0) + 1
        version = Version(number, self._location(number), metadata)
        self._written[number] = ManagedFolder(version.location)
        yield version
        (version.location / _COMMIT_MARKER).write(json.dumps(metadata).encode())

    @contextmanager
    def new_table(
        self, df: DataFrame, partition_by: Sequence[str] = (), **metadata: Any
    ) -> Iterator[Version]:
        """Write `df` as Parquet and yield the version so the caller can inspect it before the commit."""
        with self.new_version(schema=df.schema.jsonValue(), **metadata) as version:
            df.write.mode("append").partitionBy(*partition_by).parquet(
                version.location.path
            )
            yield version

    def write_table(
        self, df: DataFrame, partition_by: Sequence[str] = (), **metadata: Any
    ) -> Version:
        """Write `df` as Parquet and commit it as the current version."""
        with self.new_table(df, partition_by, **metadata) as version:
            return version

    def read_table(self) -> DataFrame:
        return self.current().read_table()

    def release_before(self, min_version: int) -> None:
        """Delete versions older than `min_version`. Only versions written by this instance are affected."""
        self.release_all_but(
            number for number in self._written if number >= min_version
        )

    def release_all_but(self, retained_versions: Iterable[int]) -> None:
        """Delete all versions written by this instance except `retained_versions`."""
        for number in self._written.keys() - set(retained_versions):
            self._written.pop(number).remove()

    def read_tables(self, versions: Iterable[int], schema: StructType) -> DataFrame:
        """Read several committed versions into one DataFrame, without reading their commit markers."""
        return self._root.spark.read.schema(schema).parquet(
            *(self._location(number).path for number in versions)
        )
