"""Spark session setup and helpers for checkpointing, shared scratch space, task sizing and concurrent actions."""

from __future__ import annotations

import math
import tempfile
import threading
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any
from urllib.parse import urlparse

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
BLOCK_ROWS_KEY = "spark.millwatch.blockRows"
DEFAULT_BLOCK_ROWS = 32_768
MIN_TASK_ROWS = 2_000
MAX_TASK_ROWS = 1_000_000
MAX_TASK_CELLS = 32_000_000

# These settings affect performance only, never query results.
TUNING_DEFAULTS = {
    # The JVM does not JIT-compile larger methods, and codegen for two dozen measures easily exceeds this limit.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Date-partitioned tables exceed the default of 32 paths, above which Spark launches a job just to list files.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
}

_SETTING_LOCKS = defaultdict(threading.RLock)


def get_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the project defaults. Jobs also run on externally created sessions."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName("millwatch").config(
        map=defaults | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def apply_tuning_defaults(spark: SparkSession) -> SparkSession:
    """Apply each setting in ``TUNING_DEFAULTS`` that the session has not already set."""
    for key, value in TUNING_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting, holding a per-key lock for the duration of the block."""
    with _SETTING_LOCKS[key]:
        previous_value = spark.conf.get(key)
        spark.conf.set(key, value)
        try:
            yield
        finally:
            spark.conf.set(key, previous_value)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors. It must be configured unless running in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="millwatch-")
    shared_dir = shared_dir.rstrip("/")
    if urlparse(shared_dir).path not in (sc.getCheckpointDir() or ""):
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def release_shuffles(df: DataFrame) -> None:
    """Remove the shuffle files of a DataFrame that has run and won't run again, without waiting for garbage collection."""
    # Spark only cleans dependencies it has already resolved; toDebugString() resolves the full lineage.
    df.rdd.toDebugString()
    df.rdd.cleanShuffleDependencies(blocking=True)


def checkpoint(df: DataFrame, release: bool = False) -> DataFrame:
    """Checkpoint to the shared directory so the data survives executor loss. ``release`` removes the shuffle files."""
    get_shared_dir(df.sparkSession)
    checkpointed = df.checkpoint()
    if release:
        release_shuffles(df)
    return checkpointed


def checkpoint_by(
    df: DataFrame, key: str, n_partitions: int, release: bool = False
) -> DataFrame:
    """Hash-partition and sort by ``key``, then checkpoint, so later joins on that key shuffle only the other side."""
    partitioned = df.repartition(n_partitions, key).sortWithinPartitions(key)
    # Checkpointing an adaptive plan loses its partitioning. The plan is cached, so AQE need only be off while planning.
    with setting(df.sparkSession, "spark.sql.adaptive.enabled", "false"):
        partitioned._jdf.queryExecution().executedPlan()
    return checkpoint(partitioned, release)


def get_block_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows of one series that a task holds in memory at a time."""
    return int(spark.conf.get(BLOCK_ROWS_KEY, str(DEFAULT_BLOCK_ROWS)))


def estimate_task_count(spark: SparkSession, n_rows: int, width: int = 1) -> int:
    """Return a task count that utilises the cluster and caps rows and cells per task, given ``width`` columns."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(n_rows / MIN_TASK_ROWS)
    )
    return max(
        parallelism,
        math.ceil(n_rows / MAX_TASK_ROWS),
        math.ceil(n_rows * width / MAX_TASK_CELLS),
        2,
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few tuples, such as settings or coefficients, without starting Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], max_workers: int = 8
) -> list:
    """Run independent Spark actions in a thread pool and return their results in order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
