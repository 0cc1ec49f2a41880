"""Path utilities for any Hadoop file system, and shared storage for intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


@dataclass(frozen=True)
class Location:
    """A file or folder, accessed through the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _resolve(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def uri(self) -> str:
        """Return the fully qualified URI, so that every node resolves the path the same way."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def is_file(self) -> bool:
        fs, path = self._resolve()
        return fs.isFile(path)

    def size(self) -> int:
        """Return the file size in bytes."""
        fs, path = self._resolve()
        return fs.getFileStatus(path).getLen()

    def names(self) -> list[str]:
        """Return the names of the folder's entries, or an empty list if the folder does not exist."""
        fs, path = self._resolve()
        return (
            [entry.getPath().getName() for entry in fs.listStatus(path)]
            if fs.exists(path)
            else []
        )

    def read(self) -> bytes:
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write(self, content: bytes) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        fs, path = self._resolve()
        temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = fs.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        if fs.exists(path) or not fs.rename(temp_path, path):
            raise FileExistsError(self.path)

    def move_to(self, target: Location) -> None:
        """Rename to `target`, which must be on the same file system and must not already exist."""
        (fs, path), (_, target_path) = self._resolve(), target._resolve()
        fs.mkdirs(target_path.getParent())
        if fs.exists(target_path) or not fs.rename(path, target_path):
            raise OSError(f"cannot move {self.path} to {target.path}")


class ManagedFolder:
    """A new folder created and owned by this object. The library never deletes any other kind of folder."""

    def __init__(self, location: Location):
        fs, path = location._resolve()
        if fs.exists(path):
            raise FileExistsError(location.path)
        fs.mkdirs(path)
        self.location = location

    def remove(self) -> None:
        fs, path = self.location._resolve()
        fs.delete(path, True)


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, named by ``spark.checkpoint.dir``.

    Only a session that runs on a single machine may leave the setting out.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not is_local_mode(spark):
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="uptake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared folder."""
    return (
        Location(spark, get_shared_folder(spark)) / f"{purpose}-{uuid.uuid4().hex}"
    ).uri()


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary folder under the shared folder and delete it on exit."""
    folder = ManagedFolder(Location(spark, new_work_folder(spark, purpose)))
    try:
        yield folder.location.path
    finally:
        folder.remove()


@contextmanager
def stored(df: DataFrame) -> Iterator[DataFrame]:
    """Materialize `df` as Parquet in the shared folder, yield a DataFrame over the files and delete them on exit."""
    with scratch_folder(df.sparkSession, "table") as folder:
        df.write.mode("append").parquet(folder)
        yield df.sparkSession.read.schema(df.schema).parquet(folder)


def truncate_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared folder, so that the result survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` on the executors and unpersist it on exit; lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()
