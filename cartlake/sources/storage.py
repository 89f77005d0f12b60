"""File listing and small marker file utilities, using the file system Spark resolves for a path."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


class DataFile(NamedTuple):
    path: str
    size: int


class Storage:
    """Wrapper around the Hadoop file system for `root` (local, HDFS or an object store)."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark._jvm
        self._gateway = spark.sparkContext._gateway
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(root).getFileSystem(self._settings)

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, with the scheme and host Spark would resolve it to."""
        return self._files.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def names(self, directory: str) -> list[str]:
        """List the entry names in a directory, or return an empty list if it doesn't exist."""
        if not self.exists(directory):
            return []
        return [
            status.getPath().getName()
            for status in self._files.listStatus(self._path(directory))
        ]

    def count(self, directory: str) -> int:
        """Return the number of entries in a directory."""
        return (
            len(self._files.listStatus(self._path(directory)))
            if self.exists(directory)
            else 0
        )

    def data_files(self, path: str) -> Iterator[DataFile]:
        """Yield the files Spark would read directly under `path`, or `path` itself if it is a file."""
        statuses = self._files.listStatusIterator(self._path(path))
        while statuses.hasNext():
            status = statuses.next()
            file_path = status.getPath().toString()
            if (
                not file_path.rpartition("/")[2].startswith(("_", "."))
                and status.isFile()
            ):
                yield DataFile(file_path, status.getLen())

    def read_text(self, path: str) -> str:
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str = "") -> None:
        """Atomically create a new text file."""
        temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_path, path)

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory, creating parent directories. `target` must not exist."""
        if self.exists(target):
            raise FileExistsError(target)
        self._files.mkdirs(self._path(target).getParent())
        if not self._files.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not rename {source} to {target}")

    def replace_content(self, path: str, temp_path: str) -> None:
        """Atomically replace the file at `path` with the fully written file at `temp_path`."""
        if not self._files.rename(self._path(temp_path), self._path(path)):
            rename_enum = getattr(self._jvm, "org.apache.hadoop.fs.Options$Rename")
            options = self._gateway.new_array(rename_enum, 1)
            options[0] = rename_enum.OVERWRITE
            context_cls = getattr(self._jvm, "org.apache.hadoop.fs.FileContext")
            context = context_cls.getFileContext(self._files.getUri(), self._settings)
            context.rename(self._path(temp_path), self._path(path), options)

    def parquet_types(self, path: str) -> dict[str, str]:
        """Map a Parquet file's columns to their logical types, including types Spark doesn't support."""
        reader_cls = getattr(self._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        converter_cls = getattr(
            self._jvm, "org.apache.parquet.format.converter.ParquetMetadataConverter"
        )
        footer = reader_cls.readFooter(
            self._settings, self._path(path), converter_cls.SKIP_ROW_GROUPS
        )
        schema = footer.getFileMetaData().getSchema().toString()
        return dict(re.findall(r"(\w+)(?: \((.+)\))?(?: = \d+)?;", schema))

    def parquet_rows(self, path: str) -> int:
        """Read a Parquet file's row count from its footer."""
        reader_cls = getattr(self._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        with closing(reader_cls.open(self._settings, self._path(path))) as reader:
            return reader.getRecordCount()

    def temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a directory under `parent` that is deleted when the application exits."""
        directory = self._new_folder(parent, prefix)
        self._files.deleteOnExit(self._path(directory))
        return directory

    def remove_temporary(self, directory: str) -> None:
        """Delete one of this application's temporary directories now. No-op for any other path."""
        if self._files.cancelDeleteOnExit(self._path(directory)):
            self._files.delete(self._path(directory), True)

    @contextmanager
    def staging_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Yield a new staging directory under `parent`, deleted on success and kept on failure."""
        directory = self._new_folder(parent, prefix)
        yield directory
        self._files.delete(self._path(directory), True)

    def _new_folder(self, parent: str, prefix: str) -> str:
        directory = f"{parent}/{prefix}{uuid.uuid4().hex}"
        self._files.mkdirs(self._path(directory))
        return directory
