"""Spark session setup, checkpointing and concurrent execution of independent Spark jobs."""

from __future__ import annotations

import tempfile
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def build_session(
    master: str | None = None, config: dict[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. Sizing, such as memory and shuffle partitions, is left to the cluster."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # The JVM won't JIT-compile methods above this size, so skip whole-stage codegen for them.
        "spark.sql.codegen.hugeMethodLimit": "8000",
        # Recording the Python call site of every column expression makes plans slow to build.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName("holdfast").config(
        map=defaults | (config or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="holdfast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory so it survives executor loss."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def get_storage_memory_bytes(spark: SparkSession) -> int:
    """Return the total on-heap storage memory of the active executors, in bytes."""
    executors = spark.sparkContext._jsc.sc().statusTracker().getExecutorInfos()
    return sum(executor.totalOnHeapStorageMemory() for executor in executors)


def run_in_parallel(
    spark: SparkSession, *steps: Callable[[], object], at_once: int | None = None
) -> list:
    """Run steps that submit their own Spark jobs in a thread pool, and return their results in order."""
    with ThreadPoolExecutor(at_once or len(steps) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
