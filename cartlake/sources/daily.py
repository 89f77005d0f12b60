"""Parquet tables that are read and written by day."""

from __future__ import annotations

import hashlib
import re
import secrets
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable
from datetime import date
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartlake.functions.dates import is_in_dates
from cartlake.sources.storage import DataFile, Storage
from cartlake.workspace import compressed_writer, run_concurrently, materialize

_REWRITE_PREFIX = "_rewrite-"
_BATCH_PREFIX = "_batch-"
_COMMIT_MARKERS_DIR = "_receipts"
_EMPTIED_MARKER = "emptied"

LayoutTransform = Callable[[DataFrame], DataFrame]


class MissingPartitionError(FileNotFoundError):
    """Raised when a required daily partition does not exist."""


def parse_day(name: str, prefix: str = "", suffix: str = "") -> date | None:
    """Parse the YYYY-MM-DD date between `prefix` and `suffix`, or return None if it is invalid."""
    match = re.fullmatch(
        rf"{re.escape(prefix)}(\d{{4}}-\d\d-\d\d){re.escape(suffix)}", name
    )
    try:
        return date.fromisoformat(match[1]) if match else None
    except ValueError:
        return None


def collect_distinct_days(rows: DataFrame, day_column: Column | str) -> list[date]:
    """Collect the distinct non-null values of a date column in ascending order."""
    return sorted(day for (day,) in rows.select(day_column).distinct().collect() if day)


def as_they_lie(rows: DataFrame) -> DataFrame:
    """Keep the existing partitioning, for rows that need no shuffle (e.g. from daily files)."""
    return rows


class DailySource(ABC):
    """Base class for Parquet sources with an explicit schema and rows dated by `day_column`."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        day_column: str = "partition_date",
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.day_column = day_column

    @abstractmethod
    def days(self) -> list[date]:
        """Return the available days in ascending order."""

    @abstractmethod
    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the given days, or all days by default. Missing days are ignored."""

    @abstractmethod
    def versions(self) -> dict[date, str]:
        """Return a version token per day that changes when the day gains rows or is rewritten."""

    def latest_day(self) -> date:
        days = self.days()
        if not days:
            raise MissingPartitionError(f"{self.path} has no daily partition")
        return days[-1]

    def require(self, days: Collection[date] | None) -> list[date]:
        """Validate that all `days` exist and return them sorted. None selects the latest day."""
        if days is None:
            return [self.latest_day()]
        if not days:
            raise MissingPartitionError(f"There is no day of {self.path} to work on")
        if missing_days := set(days) - set(self.days()):
            raise MissingPartitionError(f"{self.path} doesn't hold {min(missing_days)}")
        return sorted(set(days))

    def read_latest(self) -> DataFrame:
        return self.read([self.latest_day()])

    def row_counts(self, days: Collection[date] | None = None) -> DataFrame:
        """Return the `row_count` of each requested day, omitting empty days."""
        return (
            self.read(days)
            .groupBy(self.day_column)
            .agg(F.count("*").alias("row_count"))
        )

    def counts(self, days: Collection[date]) -> dict[date, int]:
        """Collect `row_counts` into a dict keyed by day."""
        return dict(self.row_counts(days).collect())

    def _scan(self, path: str, days: Collection[date] | None) -> DataFrame:
        df = (
            self.spark.read.schema(self.schema).parquet(path).select(*self.schema.names)
        )
        return df if days is None else df.where(is_in_dates(self.day_column, days))


class UnpartitionedTable(DailySource):
    """A read-only, unpartitioned export that stores the day as a regular column."""

    @cached_property
    def _counts(self) -> dict[date, int]:
        return {day: count for day, count in self.row_counts().collect() if day}

    def days(self) -> list[date]:
        return sorted(self._counts)

    def counts(self, days: Collection[date]) -> dict[date, int]:
        return {day: self._counts[day] for day in days if day in self._counts}

    def versions(self) -> dict[date, str]:
        return {day: str(count) for day, count in self._counts.items()}

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        return self._scan(self.path, days)


def _append_writer(rows: DataFrame) -> DataFrameWriter:
    # Hadoop commits all finished task output in a temporary directory that jobs share by default,
    # including output left by a killed job. A unique attempt ID isolates this write.
    attempt_id = secrets.randbits(31)
    return (
        compressed_writer(rows)
        .mode("append")
        .option("mapreduce.job.application.attempt.id", attempt_id)
    )


def _dynamic_overwrite_writer(rows: DataFrame) -> DataFrameWriter:
    return (
        compressed_writer(rows)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
    )


class _StagedWrite(NamedTuple):
    """A committed write that is fully staged in `folder` but not yet published to its partitions."""

    folder: str
    days: set[date]


class DailyTable(DailySource):
    """A plain Parquet table with one `<day_column>=YYYY-MM-DD` partition directory per day.

    Partitions are discovered from directory names, and only the requested ones are listed and read.
    Entries with other names are ignored. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        day_column: str = "partition_date",
    ):
        super().__init__(spark, path, schema, day_column)
        self._storage = Storage(spark, path)

    def day_path(self, day: date) -> str:
        return f"{self.path}/{self.day_column}={day.isoformat()}"

    def files(self, day: date) -> list[DataFile]:
        return list(self._storage.data_files(self.day_path(day)))

    def days(self) -> list[date]:
        names = self._storage.names(self.path)
        staged = self._unpublished(names)
        return sorted(self._days_among(names) | (staged.days if staged else set()))

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        names = self._storage.names(self.path)
        selected_days = (
            self._days_among(names)
            if days is None
            else self._days_among(names) & set(days)
        )
        staged = self._unpublished(names)
        if staged is None:
            return self._read_folders(selected_days)
        staged_days = staged.days if days is None else staged.days & set(days)
        if self._is_batch(staged):
            return self._read_folders(selected_days).unionByName(
                self._batch(staged).read(staged_days)
            )
        rewritten_df = self._scan(f"{staged.folder}/rows", staged_days)
        return self._read_folders(selected_days - staged.days).unionByName(rewritten_df)

    def versions(self) -> dict[date, str]:
        # Every write generates new file names, so a listing detects changes without opening files.
        names = self._storage.names(self.path)
        files_by_day = defaultdict(list)
        for path in sorted(self._read_folders(self._days_among(names)).inputFiles()):
            partition_dir, file_name = path.split("/")[-2:]
            files_by_day[date.fromisoformat(partition_dir[-10:])].append(file_name)
        if staged := self._unpublished(names):
            files_by_day |= dict.fromkeys(staged.days, [staged.folder])
        return {
            day: hashlib.sha1(repr(files).encode()).hexdigest()
            for day, files in files_by_day.items()
        }

    def append(self, rows: DataFrame, arrange: LayoutTransform | None = None) -> None:
        """Append rows to their partitions, matching columns by name. Does not deduplicate."""
        self.recover()
        output_df = (arrange or self._by_day)(self._conform(rows))
        _append_writer(output_df).partitionBy(self.day_column).parquet(self.path)

    def append_once(
        self,
        rows: DataFrame,
        marker_name: str,
        metadata: str = "",
        days: Collection[date] = (),
        arrange: LayoutTransform | None = None,
    ) -> None:
        """Append rows atomically, unless the commit marker `marker_name` already exists.

        Files are written once to a staging directory and then moved into their partitions. If the
        move is interrupted, `read` finds them in either location. Partitions for `days` are created
        even if they receive no rows.
        """
        self.recover()
        if self._storage.exists(f"{self.path}/{_COMMIT_MARKERS_DIR}/{marker_name}"):
            return
        with self._storage.staging_folder(self.path, _BATCH_PREFIX) as staging_dir:
            staging_table = self._batch(_StagedWrite(staging_dir, set()))
            staging_table.append(rows, arrange)
            for day in set(days) - set(staging_table.days()):
                staging_table.append_to_day(rows.limit(0), day)
            self._storage.create_text(
                f"{staging_dir}/receipt", f"{marker_name}\n{metadata}"
            )
            self._commit(_StagedWrite(staging_dir, set(staging_table.days())))

    def receipt_notes(
        self, namespace: str, names: Iterable[object] | None = None
    ) -> list[str]:
        """Return the metadata of commit markers `<namespace>/<name>`, then of any pending batch."""
        marker_dir = f"{self.path}/{_COMMIT_MARKERS_DIR}/{namespace}"
        paths = [
            f"{marker_dir}/{name}" for name in names or self._storage.names(marker_dir)
        ]
        if staged := self._unpublished(self._storage.names(self.path)):
            paths.append(f"{staged.folder}/receipt")
        contents = map(self._storage.read_text, filter(self._storage.exists, paths))
        return [
            text.partition("\n")[2]
            for text in contents
            if text.startswith(f"{namespace}/")
        ]

    def receipt_count(self, namespace: str) -> int:
        return self._storage.count(f"{self.path}/{_COMMIT_MARKERS_DIR}/{namespace}")

    def append_and_count(self, rows: DataFrame) -> DataFrame:
        """Append rows and return `rows_added` and the new `total_rows` for each affected day."""
        added_counts_df = materialize(
            rows.groupBy(self.day_column).agg(F.count("*").alias("rows_added"))
        )
        self.append(rows)
        stored_counts_df = self.row_counts(
            collect_distinct_days(added_counts_df, self.day_column)
        )
        totals_df = stored_counts_df.withColumnRenamed("row_count", "total_rows")
        return materialize(added_counts_df.join(totals_df, self.day_column))

    def append_to_day(self, rows: DataFrame, day: date) -> int:
        """Create or append to one partition without a shuffle, and return its new row count."""
        self.recover()
        _append_writer(self._conform(rows).drop(self.day_column)).parquet(
            self.day_path(day)
        )
        return self.read([day]).count()

    def replace(
        self,
        rows: DataFrame,
        days: Collection[date],
        arrange: LayoutTransform | None = None,
    ) -> None:
        """Overwrite only the partitions for `days`, emptying any that have no matching rows.

        Rerun if interrupted. If `rows` can't be recomputed because they are read from this same
        table, use `rewrite` instead.
        """
        self.recover()
        self._overwrite(self._conform(rows), set(days), arrange)

    def rewrite(
        self,
        rows: DataFrame,
        days: Collection[date],
        check: Callable[[DataFrame], None] | None = None,
        arrange: LayoutTransform | None = None,
    ) -> None:
        """Atomically overwrite the partitions for `days` with rows that may come from this table.

        The rows are staged first, and `check` may reject them by raising. A failure up to that
        point leaves the table unchanged. After a later failure, `read` serves those days from the
        staged copy until the next write completes the publish. `arrange` distributes the rows
        across files. With `as_they_lie`, rows are written only once because the staged files are
        moved into place.
        """
        self.recover()
        with self._storage.staging_folder(self.path, _REWRITE_PREFIX) as staging_dir:
            staged, rows = _StagedWrite(staging_dir, set(days)), self._conform(rows)
            if arrange is as_they_lie:
                self._batch(staged).append(
                    rows.where(is_in_dates(self.day_column, days)), arrange
                )
            else:
                compressed_writer(rows).parquet(f"{staging_dir}/rows")
            if check:
                check(self._scan(f"{staging_dir}/rows", None))
            self._commit(staged, arrange)

    def recover(self) -> None:
        """Publish a write that was interrupted after its rows had been staged."""
        if staged := self._unpublished(self._storage.names(self.path)):
            self._publish(staged)

    def leftovers(self) -> list[str]:
        """List the staging directories of interrupted jobs, which are unused after `recover`."""
        prefixes = (
            _REWRITE_PREFIX,
            _BATCH_PREFIX,
            "_export-",
            "_temporary",
            ".spark-staging-",
        )
        names = (
            name for name in self._storage.names(self.path) if name.startswith(prefixes)
        )
        return list(
            filter(self._storage.count, (f"{self.path}/{name}" for name in names))
        )

    def _days_among(self, names: list[str]) -> set[date]:
        return {parse_day(name, prefix=f"{self.day_column}=") for name in names} - {
            None
        }

    def _unpublished(self, names: list[str]) -> _StagedWrite | None:
        for name in names:
            manifest_path = f"{self.path}/{name}/days"
            if name.startswith(
                (_REWRITE_PREFIX, _BATCH_PREFIX)
            ) and self._storage.exists(manifest_path):
                days = self._storage.read_text(manifest_path).split()
                return _StagedWrite(
                    f"{self.path}/{name}", set(map(date.fromisoformat, days))
                )
        return None

    def _is_batch(self, staged: _StagedWrite) -> bool:
        """Return whether this is an append, or a rewrite that already truncated its partitions."""
        is_append = staged.folder.startswith(f"{self.path}/{_BATCH_PREFIX}")
        return is_append or self._storage.exists(f"{staged.folder}/{_EMPTIED_MARKER}")

    def _batch(self, staged: _StagedWrite) -> DailyTable:
        return DailyTable(
            self.spark, f"{staged.folder}/rows", self.schema, self.day_column
        )

    def _commit(
        self, staged: _StagedWrite, arrange: LayoutTransform | None = None
    ) -> None:
        self._storage.create_text(
            f"{staged.folder}/days", "\n".join(map(str, staged.days))
        )
        self._publish(staged, arrange)

    def _publish(
        self, staged: _StagedWrite, arrange: LayoutTransform | None = None
    ) -> None:
        marker_path = f"{staged.folder}/receipt"
        if self._is_batch(staged):
            self._move_in(staged)
        elif self._batch(staged).days():
            self._swap_in(staged)
        else:
            self._overwrite(
                self._scan(f"{staged.folder}/rows", None), staged.days, arrange
            )
        if self._storage.exists(marker_path):
            marker_name = self._storage.read_text(marker_path).partition("\n")[0]
            self._storage.rename(
                marker_path, f"{self.path}/{_COMMIT_MARKERS_DIR}/{marker_name}"
            )
        self._storage.rename(f"{staged.folder}/days", f"{staged.folder}/days.published")

    def _move_in(self, staged: _StagedWrite) -> None:
        staging_table = self._batch(staged)
        for day in staging_table.days():
            for path, _ in staging_table.files(day):
                self._storage.rename(
                    path, f"{self.day_path(day)}/{path.rpartition('/')[2]}"
                )

    def _swap_in(self, staged: _StagedWrite) -> None:
        """Truncate the target partitions, then move in the staged files for each day."""
        staging_table = self._batch(staged)
        self._overwrite(self._read_folders(set()), staged.days, as_they_lie)
        self._storage.create_text(f"{staged.folder}/{_EMPTIED_MARKER}")
        for day in staging_table.days():
            # Reuse the empty file just written, or compaction would treat the day as fragmented.
            if empty_file := next(self._storage.data_files(self.day_path(day)), None):
                first_staged_file = next(
                    self._storage.data_files(staging_table.day_path(day))
                )
                self._storage.replace_content(empty_file.path, first_staged_file.path)
        self._move_in(staged)

    def _read_folders(self, days: set[date]) -> DataFrame:
        if not days:
            return self.spark.createDataFrame([], self.schema).limit(0)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*map(self.day_path, sorted(days))).select(
            *self.schema.names
        )

    def _conform(self, rows: DataFrame) -> DataFrame:
        if unknown_columns := set(rows.columns) - set(self.schema.names):
            raise ValueError(f"{self.path} has no columns {sorted(unknown_columns)}")
        return rows.to(self.schema)

    def _by_day(self, rows: DataFrame) -> DataFrame:
        # Rebalancing writes a small partition as one file and splits a large one across tasks.
        return rows.hint("rebalance", self.day_column)

    def _overwrite(
        self, rows: DataFrame, days: set[date], arrange: LayoutTransform | None = None
    ) -> None:
        rows = rows.where(is_in_dates(self.day_column, days))
        if arrange or len(days) > 1:
            rows = (arrange or self._by_day)(rows)
        # Dynamic partition overwrite skips days that receive no rows. Detect them afterwards by a
        # missing directory or a remaining old file, and write them as empty partitions.
        existing_days = days & self._days_among(self._storage.names(self.path))
        old_files = {
            day: next(self._storage.data_files(self.day_path(day)), None)
            for day in existing_days
        }
        writer = (
            _dynamic_overwrite_writer(rows) if existing_days else _append_writer(rows)
        )
        writer.partitionBy(self.day_column).parquet(self.path)
        missing_days = days - self._days_among(self._storage.names(self.path))
        stale_days = {
            day
            for day, file in old_files.items()
            if file and self._storage.exists(file.path)
        }
        empty_df = rows.limit(0).drop(self.day_column)

        def write_empty_partition(day: date) -> None:
            compressed_writer(empty_df).mode("overwrite").parquet(self.day_path(day))

        run_concurrently(self.spark, write_empty_partition, missing_days | stale_days)
