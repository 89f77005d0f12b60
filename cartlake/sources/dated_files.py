"""Import and export `YYYY-MM-DD.parquet` files, which store the date only in the file name."""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Callable, Collection
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.datasets import LONG, Dataset, build_schema, get_column_types
from cartlake.functions.dates import from_epoch_nanos
from cartlake.operators.joins import union_all
from cartlake.sources.daily import (
    LayoutTransform,
    DailySource,
    DailyTable,
    as_they_lie,
    parse_day,
)
from cartlake.sources.storage import DataFile, Storage
from cartlake.workspace import compressed_writer

_IMPORT_MARKER_NAMESPACE = "dated_files"
_PATH_DATE_PATTERN = r".*/(\d{4}-\d\d-\d\d)\.parquet"


class _ColumnEncoding(NamedTuple):
    """The columns of a Parquet file that Spark can't read as their declared type."""

    in_nanoseconds: frozenset[str]
    untyped: frozenset[str]


class DatedFiles(DailySource):
    """A directory with one entry per day, as written by single-machine tools such as pandas.

    Each entry is a file, or a directory of files if the day is too large for one. Entries whose
    names aren't valid dates are ignored.
    """

    def __init__(self, spark: SparkSession, folder: str, dataset: Dataset):
        super().__init__(spark, folder, dataset.schema)
        self._storage = Storage(spark, folder)

    def day_path(self, day: date) -> str:
        return f"{self.path}/{day.isoformat()}.parquet"

    def days(self) -> list[date]:
        names = self._storage.names(self.path)
        return sorted({parse_day(name, suffix=".parquet") for name in names} - {None})

    def versions(self) -> dict[date, str]:
        return {day: str(self._size(day)) for day in self.days()}

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the given days, or all days by default, deriving the day column from file names.

        Nanosecond timestamps are truncated to microseconds. Spark can only open such files with
        `spark.sql.legacy.parquet.nanosAsLong`, which is enabled for the session if one is found.
        """
        paths_by_encoding = defaultdict(list)
        for path in (
            self.day_path(day) for day in self.days() if days is None or day in days
        ):
            if encoding := self._encoding(path):
                paths_by_encoding[encoding].append(path)
        empty_df = self.spark.createDataFrame([], self.schema).limit(0)
        return union_all(
            [
                empty_df,
                *(self._read_alike(*group) for group in paths_by_encoding.items()),
            ]
        )

    def write(self, rows: DataFrame, as_folders: bool = False) -> None:
        """Write one entry per day, raising FileExistsError if any of the days already exists.

        By default, each day is one file written by a single task. For larger days, set `as_folders`
        to write every entry as a directory of files instead.
        """
        with self._storage.staging_folder(self.path, "_export-") as staging_dir:
            staging_table = DailyTable(self.spark, f"{staging_dir}/rows", self.schema)
            if as_folders:
                staging_table.append(rows)
            else:
                repartitioned_df = rows.to(self.schema).repartition(self.day_column)
                writer = compressed_writer(repartitioned_df).option(
                    "maxRecordsPerFile", 0
                )
                writer.partitionBy(self.day_column).parquet(staging_table.path)
            days = staging_table.days()
            if conflicting_days := sorted(set(days) & set(self.days())):
                raise FileExistsError(
                    f"{self.day_path(conflicting_days[0])} already exists"
                )
            for day in days:
                staged_path = (
                    staging_table.day_path(day)
                    if as_folders
                    else staging_table.files(day)[0].path
                )
                self._storage.rename(staged_path, self.day_path(day))

    def unimported(
        self, table: DailyTable, candidate_days: Collection[date] | None = None
    ) -> list[date]:
        """Return the days not yet imported into `table`. Raise if a day changed after import."""
        days = [
            day
            for day in self.days()
            if candidate_days is None or day in candidate_days
        ]
        lines = "\n".join(
            table.receipt_notes(_IMPORT_MARKER_NAMESPACE) if days else []
        ).splitlines()
        imported_stats = {
            date.fromisoformat(line[:10]): line.split()[1:] for line in lines
        }
        for day in imported_stats.keys() & days:
            size, row_count = map(int, imported_stats[day])
            if self._size(day) != size and self._row_count(day) != row_count:
                raise FileExistsError(
                    f"{self.day_path(day)} differs from the one imported earlier"
                )
        return [day for day in days if day not in imported_stats]

    def import_into(
        self, table: DailyTable, days: Collection[date] | None = None
    ) -> list[date]:
        """Append the given days, or all days, to `table` and return the newly imported days.

        Source files are left in place. Each day is imported only once, even after an interruption.
        """
        new_days = self.unimported(table, None if days is None else self.require(days))
        table.recover()
        if new_days:
            metadata = "\n".join(
                f"{day} {self._size(day)} {self._row_count(day)}" for day in new_days
            )
            marker_name = f"{_IMPORT_MARKER_NAMESPACE}/{uuid.uuid4().hex}"
            table.append_once(
                self.read(new_days), marker_name, metadata, new_days, as_they_lie
            )
        return new_days

    def transform(
        self, days: Collection[date], transform_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply `transform_fn` to the files of the given days, rewriting one at a time in place."""
        files = [
            file
            for day in days
            for file in self._storage.data_files(self.day_path(day))
        ]
        for path, _ in files:
            transformed_df = transform_fn(
                self._read_alike(self._encoding(path), [path]).to(self.schema)
            )
            with self._storage.staging_folder(self.path, "_export-") as staging_dir:
                writer = transformed_df.drop(self.day_column).coalesce(1).write
                writer.option("maxRecordsPerFile", 0).parquet(f"{staging_dir}/rows")
                (staged_file,) = self._storage.data_files(f"{staging_dir}/rows")
                self._storage.replace_content(path, staged_file.path)

    def _size(self, day: date) -> int:
        return sum(file.size for file in self._storage.data_files(self.day_path(day)))

    def _row_count(self, day: date) -> int:
        paths = (file.path for file in self._storage.data_files(self.day_path(day)))
        return sum(
            map(self._storage.parquet_rows, filter(self._storage.parquet_types, paths))
        )

    def _encoding(self, path: str) -> _ColumnEncoding | None:
        """Detect the column encoding. Return None for no columns, as pandas writes for no rows."""
        file = next(self._storage.data_files(path), None)
        types = self._storage.parquet_types(file.path) if file else {}
        if not types:
            return None
        return _ColumnEncoding(
            in_nanoseconds=frozenset(
                name for name, dtype in types.items() if "TIMESTAMP(NANOS" in dtype
            ),
            untyped=frozenset(
                name for name, dtype in types.items() if dtype == "UNKNOWN"
            ),
        )

    def _read_alike(self, encoding: _ColumnEncoding, paths: list[str]) -> DataFrame:
        read_types = {
            name: LONG if name in encoding.in_nanoseconds else dtype
            for name, dtype in get_column_types(self.schema).items()
            if name != self.day_column and name not in encoding.untyped
        }
        timestamp_columns = {
            name: from_epoch_nanos(name)
            for name in encoding.in_nanoseconds
            if name in read_types
        }
        if timestamp_columns:
            self.spark.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")
        file_date = F.regexp_extract("_metadata.file_path", _PATH_DATE_PATTERN, 1).cast(
            "date"
        )
        df = self.spark.read.schema(build_schema(**read_types)).parquet(*paths)
        return df.withColumns({**timestamp_columns, self.day_column: file_date})


class RawTable(DailyTable):
    """A partitioned table that may also contain dated files, read in place until imported."""

    def __init__(self, spark: SparkSession, path: str, dataset: Dataset):
        super().__init__(spark, path, dataset.schema)
        self.partitions = DailyTable(spark, path, dataset.schema)
        self.dated_files = DatedFiles(spark, path, dataset)

    def files(self, day: date) -> list[DataFile]:
        return super().files(day) if self._storage.exists(self.day_path(day)) else []

    def days(self) -> list[date]:
        return sorted({*super().days(), *self.dated_files.days()})

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        unimported_days = self.dated_files.unimported(self, days)
        df = super().read(days)
        return (
            df.unionByName(self.dated_files.read(unimported_days))
            if unimported_days
            else df
        )

    def versions(self) -> dict[date, str]:
        table_versions = super().versions()
        file_versions = self.dated_files.versions()
        return {
            day: table_versions.get(day, "") + file_versions.get(day, "")
            for day in table_versions | file_versions
        }

    def replace(
        self,
        rows: DataFrame,
        days: Collection[date],
        arrange: LayoutTransform | None = None,
    ) -> None:
        self._import(days)
        super().replace(rows, days, arrange)

    def rewrite(self, rows: DataFrame, days: Collection[date], **options) -> None:
        self._import(days)
        super().rewrite(rows, days, **options)

    def _import(self, days: Collection[date]) -> None:
        if unimported_days := self.dated_files.unimported(self, days):
            self.dated_files.import_into(self, unimported_days)
