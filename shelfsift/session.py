"""Utilities for Spark sessions, shared scratch storage and concurrent writes."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SCRATCH_SETTING = "spark.checkpoint.dir"

_ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Parsing allocates many short-lived strings. A fixed-size young generation reuses the same memory for them,
# and huge pages, where available, avoid most page faults, which are expensive in a virtual machine.
_LOCAL_JVM_OPTIONS = "-XX:+UseParallelGC -Xmn768m -XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"

_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"
_SCAN_TASKS_PER_CORE = 8

# Paths registered by temporary_folder() for cleanup by the innermost temporary_scratch() block.
_temporary_folders: ContextVar[list[str]] = ContextVar("temporary_folders")


def session_builder(app_name: str = "shelfsift") -> SparkSession.Builder:
    """Return a session builder tuned for shelfsift jobs. The caller configures the master and resources."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        # Parsing costs far more than opening a file or starting a task, so small partitions are worthwhile.
        .config("spark.sql.files.openCostInBytes", "256k")
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "256k")
        # Every sort and hash table first zeroes a memory page, by default up to 64 MB regardless of row count.
        .config("spark.buffer.pageSize", "4m")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # A job generates hundreds of classes. Caching them all and sharing one class loader across
        # cloned streaming sessions avoids recompiling them in every batch or iteration.
        .config("spark.sql.codegen.cache.maxEntries", "4000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        # Per-product streaming state is too large for the heap. Each batch uploads only its state changes.
        .config("spark.sql.streaming.stateStore.providerClass", _ROCKSDB_STATE_STORE)
        .config(
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled",
            "true",
        )
        # Spark resends the plan description to listeners after every stage, and the parsing plans are large.
        .config("spark.sql.ui.explainMode", "simple")
    )


def local_session_builder(
    app_name: str = "shelfsift", cores: int | str = "*", memory: str = "4g"
) -> SparkSession.Builder:
    """Return a :func:`session_builder` for local mode. The process must not have started Spark yet."""
    return (
        session_builder(app_name)
        .master(f"local[{cores}]")
        .config("spark.driver.memory", memory)
        .config("spark.driver.extraJavaOptions", _LOCAL_JVM_OPTIONS)
    )


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def balanced_scans(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily split file scans into several partitions per core, unless a minimum is already configured.

    By default, Spark creates one equal-sized partition per core. HTML listings take much longer to parse
    than JSON or a skipped nightly run, so those partitions become stragglers and leave other cores idle.
    """
    min_partitions = (
        spark.conf.get(_MIN_PARTITIONS_SETTING, None)
        or _SCAN_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    )
    return session_settings(spark, {_MIN_PARTITIONS_SETTING: str(min_partitions)})


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A new path under the shared folder that ``spark.checkpoint.dir`` names.

    Only a local session may leave the setting out; it then works in a temporary folder.
    """
    root = (
        spark.conf.get(SCRATCH_SETTING, None) or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                f"Set {SCRATCH_SETTING} to a folder that all executors can reach"
            )
        root = _get_local_scratch_folder()
    return f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex}"


def temporary_folder(spark: SparkSession, label: str) -> str:
    """Return a :func:`scratch_folder` that the enclosing :func:`temporary_scratch` block, if any, deletes on exit."""
    folder = scratch_folder(spark, label)
    _temporary_folders.get([]).append(folder)
    return folder


@cache
def _get_local_scratch_folder() -> str:
    folder = tempfile.mkdtemp(prefix="shelfsift-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def materialize(
    rows: DataFrame, label: str, spark: SparkSession | None = None
) -> DataFrame:
    """Write ``rows`` to shared scratch storage and read them back, using ``spark`` if given.

    This truncates the lineage in a way that survives executor loss, and gives downstream joins
    accurate size statistics.
    """
    spark = spark or rows.sparkSession
    folder = temporary_folder(spark, label)
    # Dictionary encoding doubles the write time, which is not worthwhile for short-lived files.
    rows.write.option("parquet.enable.dictionary", "false").parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the folders registered by :func:`materialize` and :func:`temporary_folder` in the block.

    Use this around a job that saves its results to a warehouse and whose DataFrames are not needed afterwards.
    """
    folders: list[str] = []
    token = _temporary_folders.set(folders)
    try:
        yield
    finally:
        _temporary_folders.reset(token)
        for path in map(spark._jvm.org.apache.hadoop.fs.Path, folders):
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so they share the cluster, and return their results in order."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        inherit_job_group = inheritable_thread_target(spark)
        futures = [
            pool.submit(copy_context().run, inherit_job_group(action))
            for action in actions
        ]
        return [future.result() for future in futures]
