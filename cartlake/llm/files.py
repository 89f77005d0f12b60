"""Task-side file I/O on shared storage, for formats that Spark has no writer for.

Each task attempt writes to unique filenames and reports them as rows. Spark commits only the rows
of the successful attempt to the directory's manifest, so a lost executor or a speculative task can
leave an orphaned file but cannot corrupt or duplicate a file listed in the manifest.
"""

from __future__ import annotations

import re
import uuid
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.sources.storage import Storage

MANIFEST_DIR = "manifest"


def qualify_path(spark: SparkSession, directory: str) -> str:
    """Return the fully qualified path, since tasks treat a path without a scheme as local."""
    return Storage(spark, directory).qualified(directory)


def make_part_filename(file_index: int, extension: str) -> str:
    """Return a unique filename for the current task. Names sort by partition, then file index."""
    partition_id = TaskContext.get().partitionId()
    return (
        f"part-{partition_id:07d}-{file_index:05d}-{uuid.uuid4().hex[:12]}{extension}"
    )


def create(path: str) -> pa.NativeFile:
    filesystem, fs_path = _resolve_filesystem(path)
    filesystem.create_dir(fs_path.rpartition("/")[0])
    return filesystem.open_output_stream(fs_path, compression=None, buffer_size=1 << 20)


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random access. Files on a locally mounted filesystem are memory-mapped."""
    filesystem, fs_path = _resolve_filesystem(path)
    if isinstance(filesystem, fs.LocalFileSystem):
        return pa.memory_map(fs_path)
    return filesystem.open_input_file(fs_path)


def save_manifest(files: DataFrame, directory: str) -> None:
    """Write the manifest that lists a directory's files by `name`. Directories are write-once."""
    files.write.parquet(f"{directory}/{MANIFEST_DIR}")


def read_manifest(spark: SparkSession, directory: str) -> DataFrame:
    """Read the rows written by `save_manifest`, adding each file's full `path`."""
    files = spark.read.parquet(f"{directory}/{MANIFEST_DIR}")
    return files.withColumn(
        "path", F.concat(F.lit(f"{qualify_path(spark, directory)}/"), "name")
    )


def read_manifest_records(directory: str) -> list[dict]:
    """Read the manifest without Spark, returning one record per file in write order."""
    filesystem, fs_path = _resolve_filesystem(f"{directory}/{MANIFEST_DIR}")
    records = (
        pq.read_table(fs_path, filesystem=filesystem, partitioning=None)
        .sort_by("name")
        .to_pylist()
    )
    return [record | {"path": f"{directory}/{record['name']}"} for record in records]


def repartition_by_file(files: DataFrame) -> DataFrame:
    """Repartition to about one row per partition, as each small row refers to a large file at `path`."""
    return files.repartitionByRange(max(files.count(), 1), "path")


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path (unescaped, `s3a` for S3) to an Arrow filesystem and path."""
    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(), re.sub(r"^file:(//)?", "", path)
    return fs.FileSystem.from_uri(quote(re.sub(r"^s3a:", "s3:", path), safe="/:@"))
