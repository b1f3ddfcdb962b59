"""Spark session setup and shared scratch storage for intermediate tables."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from linernotes.sources.files import FileSystemClient

# These settings affect performance and output file layout, but not results.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A load generates a few hundred classes; size the codegen cache so that later batches can reuse them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# A task that writes to more partitions than this falls back to sorting its remaining rows.
_MAX_OPEN_FILES = 16

_workspace: ContextVar[str | None] = ContextVar("workspace", default=None)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings, overridden by `settings`."""
    builder = SparkSession.builder.appName("linernotes")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def application_folder(spark: SparkSession) -> str:
    """This application's place in the folder that `spark.checkpoint.dir` names.

    Only a local session may do without the setting: on a cluster, every executor must see the folder. It then
    gets a temporary folder, which goes when the process ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        temp_dir = tempfile.mkdtemp(prefix="linernotes-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/linernotes/{sc.applicationId}"


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the active `workspace`, or in the application directory if there is none."""
    return f"{_workspace.get() or application_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def workspace(spark: SparkSession) -> Iterator[None]:
    """Write the block's scratch tables to a temporary directory that is deleted on exit.

    Intended for work that persists all of its results to a store, such as a load or a streaming micro-batch.
    """
    with FileSystemClient(
        spark, application_folder(spark)
    ).temporary_folder() as temp_dir:
        token = _workspace.set(temp_dir)
        try:
            yield
        finally:
            _workspace.reset(token)


def materialize(df: DataFrame, label: str, parent_dir: str | None = None) -> DataFrame:
    """Write `df` to scratch storage as Parquet and read it back, so that it is computed only once.

    Unlike a cache, the table survives executor loss, supports column pruning and gives the optimizer accurate
    size statistics. Tables that will be read together later can share a scratch `parent_dir`.
    """
    path = (
        f"{parent_dir}/{label}" if parent_dir else scratch_path(df.sparkSession, label)
    )
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_and_measure(
    df: DataFrame, label: str, metric: Column, parent_dir: str | None = None
) -> tuple[DataFrame, Any]:
    """Materialize `df` and observe an aggregate `metric` in the same pass, e.g. for a convergence check."""
    observation = Observation()
    return (
        materialize(df.observe(observation, metric.alias("value")), label, parent_dir),
        observation.get["value"],
    )


def write_partitioned_scratch(df: DataFrame, label: str, *partition_cols: str) -> str:
    """Write a scratch table partitioned by `partition_cols` and return its path.

    The columns should have low cardinality, so that a task can keep one file open per partition and skip the sort.
    """
    spark = df.sparkSession
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    path = scratch_path(spark, label)
    original_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, max(int(original_value), _MAX_OPEN_FILES))
    try:
        df.write.partitionBy(*partition_cols).parquet(path)
    finally:
        spark.conf.set(conf_key, original_value)
    return path


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
