"""Spark session helpers and the shared directory where jobs store intermediate results."""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from math import ceil
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Each stored frame explodes into 22 wide rows, so use smaller input splits than the default.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "256k",
    # The JVM does not JIT-compile methods above this size, so cap Spark's generated methods to match.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column costs more than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Frames take about 20x their on-disk size in memory. A task writing to a shuffle with many partitions
# buffers all of its input, so a regular-sized split would spill to disk.
SMALL_SPLIT_BYTES = {
    "spark.sql.files.maxPartitionBytes": 16 * 1024**2,
    "spark.sql.files.openCostInBytes": 256 * 1024,
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for tracking data. `master` defaults to the spark-submit setting."""
    builder = SparkSession.builder.appName("pitchframe").config(
        map={**SESSION_DEFAULTS, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session options. Options already at the requested value are neither set nor restored."""
    previous = {
        name: current
        for name, value in options.items()
        if (current := spark.conf.get(name, None)) != value
    }
    for name in previous:
        spark.conf.set(name, options[name])
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the input split size so frames fit in task memory. Lower settings are left unchanged."""
    too_large = [
        name
        for name, limit in SMALL_SPLIT_BYTES.items()
        if _parse_bytes(spark.conf.get(name)) > limit
    ]
    with session_options(
        spark, {name: str(SMALL_SPLIT_BYTES[name]) for name in too_large}
    ):
        yield


def _parse_bytes(size: str) -> int:
    """Convert a Spark size string, such as '32m' or '1GB', to bytes."""
    number, unit = re.fullmatch(
        r"(-?[0-9]+)([kmgtp]?)b?", size.strip().lower()
    ).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count. Passing it explicitly stops AQE from coalescing small partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_repartition_args(
    spark: SparkSession, total_size: float, size_per_task: int
) -> list[int]:
    """Return the leading `repartition` arguments that give each task about `size_per_task` to sort in memory.

    Returns an empty list for small inputs, which lets AQE coalesce partitions.
    """
    tasks = ceil(total_size / size_per_task)
    return (
        [tasks]
        if tasks
        > min(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
        else []
    )


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a local session may leave the setting out. It then gets a temporary folder, which is
    removed when the process ends.
    """
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR, None) or context.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="pitchframe-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory so it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Checkpoint `df` and return it with an aggregate metric computed in the same pass."""
    observation = Observation()
    checkpointed_df = materialize(df.observe(observation, metric.alias("metric")))
    return checkpointed_df, observation.get["metric"]
