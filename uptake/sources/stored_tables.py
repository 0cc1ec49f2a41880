"""Incrementally updated Parquet tables, where each update is committed as a new version."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from uptake.sources.versions import Version, VersionedFolder


class PartitionedTable:
    """A table partitioned by one column, with atomic overwrites of selected partitions.

    A partition is identified by its value as a string.
    """

    def __init__(self, spark: SparkSession, path: str, partition_col: str):
        self._folder = VersionedFolder(spark, path)
        self._column = partition_col

    def complete_partitions(self) -> set[str]:
        return {
            name
            for version in self._folder.history()
            for name in version.notes["partitions"]
        }

    def replace(self, rows: DataFrame, partitions: Sequence[str]) -> None:
        """Overwrite `partitions` with `rows`, leaving the files of other partitions untouched."""
        self._folder.write_table(rows, [self._column], partitions=list(partitions))

    def read(self) -> DataFrame:
        df = self._folder.current().read_table().limit(0)
        seen = set()
        for version in self._folder.history():
            if partitions := sorted(set(version.notes["partitions"]) - seen):
                df = df.unionByName(
                    version.read_table().filter(
                        col(self._column).cast("string").isin(partitions)
                    )
                )
                seen.update(partitions)
        return df


class MergedTable:
    """A table that merges incoming batches with `combine`, for example by keeping the latest row per key.

    `combine` must preserve its input columns and be commutative, associative and idempotent, so that batches can
    safely be reordered, regrouped or replayed. With `max_parts` above 1, a merge writes only its own batch, and
    the table is compacted once that many parts have accumulated.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        combine: Callable[[DataFrame], DataFrame],
        max_parts: int = 1,
    ):
        self._folder = VersionedFolder(spark, path)
        self._combine = combine
        self._max_parts = max_parts

    def _parts(self) -> list[Version]:
        """Return the latest full snapshot and all later versions, newest first."""
        parts = []
        for version in self._folder.history():
            parts.append(version)
            if version.notes["is_whole"]:
                break
        return parts

    def _combined(self, dfs: Sequence[DataFrame]) -> DataFrame:
        return self._combine(reduce(DataFrame.unionByName, dfs))

    def merge(self, batch: DataFrame) -> None:
        parts = self._parts()
        if 0 < len(parts) < self._max_parts:
            self._folder.write_table(self._combine(batch), is_whole=False)
            return
        self._folder.write_table(
            self._combined([batch, *(part.read_table() for part in parts)]),
            is_whole=True,
        )
        if parts:
            # Retain the versions that were just compacted for in-flight readers.
            self._folder.release_before(parts[-1].number)

    def read(self) -> DataFrame:
        parts = self._parts()
        if len(parts) <= 1:
            return self._folder.read_table()
        return self._combined([part.read_table() for part in parts])


class AppendedTable:
    """An append-only table with idempotent writes: each batch ID is stored once, even if it is replayed.

    Compaction is size-tiered: whenever `parts_per_merge` parts hold the same number of batches, they are merged into
    one. Both the part count and the write amplification therefore grow logarithmically with the number of batches.
    Each version records which earlier parts are still active, so a reader opens only one commit marker.
    """

    def __init__(self, spark: SparkSession, path: str, parts_per_merge: int = 16):
        self._folder = VersionedFolder(spark, path)
        self._parts_per_merge = parts_per_merge

    def append(self, batch: DataFrame, batch_id: int) -> None:
        latest = next(self._folder.history(), None)
        if latest and latest.notes["batch_id"] >= batch_id:
            # A replayed batch must still be computed, or the stream would not commit its state.
            batch.write.format("noop").mode("append").save()
            return

        previous_parts = self._parts(latest) if latest else {}
        parts, size = dict(previous_parts), 1
        while (
            len(tier := [number for number, count in parts.items() if count == size])
            == self._parts_per_merge - 1
        ):
            batch = batch.unionByName(self._folder.read_tables(tier, batch.schema))
            parts, size = {
                number: count for number, count in parts.items() if count > size
            }, size * self._parts_per_merge
        version = self._folder.write_table(
            batch, batch_id=batch_id, batches=size, earlier_parts=list(parts.items())
        )
        # Retain the parts that were just compacted until the next batch, for in-flight readers.
        self._folder.release_all_but([*previous_parts, version.number])

    def read(self) -> DataFrame:
        latest = self._folder.current()
        return self._folder.read_tables(self._parts(latest), latest.read_table().schema)

    @staticmethod
    def _parts(version: Version) -> dict[int, int]:
        """Return the active parts as of `version`, as a mapping from version number to batch count."""
        return dict(
            [
                *version.notes["earlier_parts"],
                (version.number, version.notes["batches"]),
            ]
        )
