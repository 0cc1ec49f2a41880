"""SparkSession setup tuned for wide tables, and distribution of this package to the executors."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Mapping
from pathlib import Path

from pyspark import SparkFiles
from pyspark.sql import SparkSession

from uptake.sources.storage import Location, is_local_mode, new_work_folder

_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site costs several JVM calls per expression, and these plans have thousands.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The streaming queries accept arbitrarily late records, so their state must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Training passes shuffle little data but are CPU-heavy per row, so even small shuffles should use all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Whole-stage codegen for a few dozen columns exceeds the JVM's 8000-byte JIT limit, so the method is interpreted
    # at half the speed. With this limit Spark falls back to smaller methods for such stages.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

_applications_with_package: set[str] = set()
_ship_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a SparkSession configured for this library; `settings` override the defaults."""
    config = {**_SESSION_SETTINGS, **(settings or {})}
    builder = SparkSession.builder.appName("uptake").config(map=config)
    return (builder.master(master) if master else builder).getOrCreate()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors once per application, so it does not have to be installed there."""
    app_id = spark.sparkContext.applicationId
    package_dir = Path(__file__).parent
    with _ship_lock:
        # A package imported from an archive has already been distributed through --py-files.
        if app_id not in _applications_with_package and package_dir.is_dir():
            _upload_package(spark, package_dir)
            _applications_with_package.add(app_id)


def _upload_package(spark: SparkSession, package_dir: Path) -> None:
    # Spark fetches the archive again for each new executor or session, so it must exist until the application ends.
    is_local = is_local_mode(spark)
    folder = (
        f"file:{SparkFiles.getRootDirectory()}/outgoing"
        if is_local
        else new_work_folder(spark, "package")
    )
    target = Location(spark, folder) / "uptake-executors.zip"
    target.write(_zip_package(package_dir))
    spark.sparkContext.addPyFile(target.path)


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    return buffer.getvalue()
