"""Spark session setup and checkpointing of intermediate results to shared storage."""

from __future__ import annotations

import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from daymark.sources.files import Folder

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # One job generates more classes than the default codegen cache holds, and streams rerun jobs.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # The application has a single user, and a class loader per session slows every compilation.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state grows with the asset count, so keep it off-heap and checkpoint changelogs.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording the Python call site of every column expression costs more than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_SHIPPED_TO = weakref.WeakSet()
_SHIPPING = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Cluster size and memory are set through ``spark-submit``."""
    builder = SparkSession.builder.appName("daymark")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package once per SparkContext, so executors do not need it installed."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _SHIPPING:
        # A package imported from an archive was already distributed with the application.
        if sc in _SHIPPED_TO or not package_dir.is_dir():
            return
        archive_path = f"{sc._temp_dir}/daymark-{uuid.uuid4().hex}.zip"
        with zipfile.ZipFile(archive_path, "w") as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    str(source.relative_to(package_dir.parent)), source.read_bytes()
                )
        sc.addPyFile(archive_path)
        _SHIPPED_TO.add(sc)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    A local session without the setting gets a temporary folder. A cluster does not, since
    whatever is written to one machine's disk is lost with that machine.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        temp_dir = Folder(spark, f"file:{tempfile.gettempdir()}")
        checkpoint_dir = temp_dir.make_temporary(f"daymark-{uuid.uuid4().hex}")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a subdirectory of the checkpoint directory that is deleted on application exit."""
    return Folder(spark, get_checkpoint_dir(spark)).make_temporary(
        f"daymark-{uuid.uuid4().hex}"
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def pin_columnar(df: DataFrame) -> DataFrame:
    """Like :func:`checkpoint`, but as Parquet: slower to write, much faster to scan repeatedly."""
    path = f"{create_scratch_dir(df.sparkSession)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
