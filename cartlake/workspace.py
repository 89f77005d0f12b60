"""Scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from cartlake.session import is_local
from cartlake.sources.storage import Storage

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Item = TypeVar("Item")
Result = TypeVar("Result")

_scoped_scratch_dir: ContextVar[str | None] = ContextVar("block_folder", default=None)
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be set unless running locally."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(sc.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cartlake-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def compressed_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer using the session's codec, or Zstandard, which unlike Snappy compresses hex IDs."""
    codec = rows.sparkSession.conf.get("spark.sql.parquet.compression.codec", "zstd")
    return rows.write.option("compression", codec)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet in the shared directory and read it back. Files last until application exit.

    This truncates the lineage and survives executor loss. Downstream reads benefit from column
    pruning, and Spark plans joins from the table's actual size rather than an estimate.
    """
    spark = rows.sparkSession
    if scoped_dir := _scoped_scratch_dir.get():
        path = f"{scoped_dir}/{uuid.uuid4().hex}"
    else:
        shared_dir = shared_folder(spark)
        path = Storage(spark, shared_dir).temporary_folder(shared_dir, "intermediate-")
    with _eager_shuffle_cleanup(spark):
        compressed_writer(rows).mode("append").parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing `materialize` results that will not be read again."""
    for df in dfs:
        path = _materialized_paths.pop(df)
        Storage(df.sparkSession, path).remove_temporary(path)


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Delete a query's shuffle files as soon as it finishes instead of waiting for garbage collection."""
    if spark.conf.get(_SHUFFLE_CLEANUP_KEY) == "true":
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "false")


@contextmanager
def short_lived_results(spark: SparkSession) -> Iterator[None]:
    """Delete results materialized in the block when it completes, for jobs that run indefinitely."""
    shared_dir = shared_folder(spark)
    with Storage(spark, shared_dir).staging_folder(
        shared_dir, "intermediate-"
    ) as scoped_dir:
        token = _scoped_scratch_dir.set(scoped_dir)
        try:
            yield
        finally:
            _scoped_scratch_dir.reset(token)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one independent job per item concurrently; raise the first failure after all finish."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
