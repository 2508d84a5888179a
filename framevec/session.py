"""Session settings, the shared scratch directory, and checkpoints that survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
import weakref
import zipfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from typing import Any

from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from framevec.errors import ConfigError
from framevec.files import SharedFolder

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # An export runs concurrently with encoding the next wave and needs a share of the task slots.
    "spark.scheduler.mode": "FAIR",
    # Waves, phases and micro-batches reuse more generated code than the default cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression slows down planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
STREAM_BYTES_PER_TASK = 64 << 20

_contexts_with_package: weakref.WeakSet = weakref.WeakSet()


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Any other session also works."""
    builder = SparkSession.builder.appName("framevec")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(overrides or {})}
    ).getOrCreate()


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_scratch_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as set by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise ConfigError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="framevec-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, fully qualified directory path on shared storage."""
    return SharedFolder(
        spark, f"{get_scratch_root(spark)}/framevec/{prefix}-{uuid.uuid4().hex}"
    ).path


def cut_lineage(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, truncating the lineage."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def cut_and_measure(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint like :func:`cut_lineage`, and collect aggregate ``metrics`` in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return cut_lineage(rows.observe(observation, *metric_cols)), observation.get


def task_slots(spark: SparkSession) -> int:
    """Return the number of concurrent tasks needed to fully utilize the cluster."""
    return spark.sparkContext.defaultParallelism


def get_stream_batch_bytes(spark: SparkSession) -> int:
    """Return the default micro-batch size in bytes, which bounds a stream's in-flight work."""
    return STREAM_BYTES_PER_TASK * task_slots(spark)


def shuffle_width(spark: SparkSession) -> int:
    """Return the partition count for an uncoalesced shuffle: as configured, at least one per slot."""
    configured = spark.conf.get("spark.sql.shuffle.partitions", None)
    if configured is None and not is_local(spark):
        configured = spark.conf.get("spark.sql.shuffle.partitions")
    return max(int(configured or 0), task_slots(spark))


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors where it is not installed."""
    context = spark.sparkContext
    package_dir = Path(__file__).parent
    if context in _contexts_with_package or not package_dir.is_dir():
        return
    # Spark serves the files in this directory to every executor and removes them on shutdown.
    archive_path = Path(
        SparkFiles.getRootDirectory(), f"framevec-{uuid.uuid4().hex}.zip"
    )
    with zipfile.ZipFile(archive_path, "x") as zip_file:
        for module in package_dir.rglob("*.py"):
            zip_file.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    context.addPyFile(str(archive_path))
    _contexts_with_package.add(context)
