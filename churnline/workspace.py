"""Shared scratch storage, caching and checkpointing, and concurrent Spark actions."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from typing import TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_RELEASE_SHUFFLES_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Item = TypeVar("Item")
Result = TypeVar("Result")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all nodes. It must be configured except in local mode."""
    sc = spark.sparkContext
    if folder := spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir():
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return _get_local_temp_folder()


@cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="churnline-")


def new_run_folder(spark: SparkSession, job_name: str) -> str:
    """Return a unique path in the shared folder for one run's output and checkpoints."""
    return f"{get_shared_folder(spark)}/churnline/{job_name}-{uuid4().hex[:12]}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared folder so that they survive executor loss."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(rows.sparkSession))
    return rows.checkpoint()


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` to a new Parquet folder and read them back.

    The upstream shuffle files are not needed after the write, so shuffle cleanup is enabled to
    free their disk space immediately instead of waiting for garbage collection.
    """
    spark = rows.sparkSession
    original_setting = spark.conf.get(_RELEASE_SHUFFLES_SETTING)
    spark.conf.set(_RELEASE_SHUFFLES_SETTING, "true")
    try:
        rows.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_RELEASE_SHUFFLES_SETTING, original_setting)
    return spark.read.schema(rows.schema).parquet(path)


def write_scratch_table(rows: DataFrame, name: str) -> DataFrame:
    """Like `materialize`, but write compressed Parquet, so later scans can prune columns."""
    return write_table(rows, new_run_folder(rows.sparkSession, name))


def ensure_parallelism(
    rows: DataFrame, key: str, like: DataFrame | None = None
) -> DataFrame:
    """Repartition stored rows across all cores, but only if they have few input partitions.

    Use this before expensive per-row work: JSON compresses so well that one split can take a
    minute to parse. A stream has no partition count, so pass a batch read of its files as `like`.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = (rows if like is None else like).rdd.getNumPartitions()
    return (
        rows.repartition(parallelism, key)
        if 0 < num_partitions <= parallelism // 2
        else rows
    )


def materialize_for_iteration(rows: DataFrame, key: str) -> DataFrame:
    """Checkpoint `rows` for repeated scans, repartitioning across all cores if needed."""
    checkpointed_df = materialize(rows)
    repartitioned_df = ensure_parallelism(checkpointed_df, key)
    return (
        checkpointed_df
        if repartitioned_df is checkpointed_df
        else materialize(repartitioned_df)
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the `with` block. Lost partitions are recomputed."""
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_in_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently. Any failure is raised after all have finished."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
