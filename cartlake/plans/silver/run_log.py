"""Persistent log of cleaned date partitions and their row counts."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.datasets import DATE, LONG, TEXT, Dataset, build_schema
from cartlake.sources.lake import Lake
from cartlake.sources.storage import Storage

_SCHEMA = build_schema(
    dataset=TEXT, partition_date=DATE, rows_before=LONG, rows_after=LONG, run=LONG
)


class CleanedDay(NamedTuple):
    dataset: str
    partition_date: date
    rows_before: int | None
    rows_after: int | None


class RunLog:
    """Stores one JSON Lines file per cleaning run, only after the run's partitions are written."""

    def __init__(self, lake: Lake):
        self._spark = lake.spark
        self._folder = lake.path("logs/silver")
        self._storage = Storage(lake.spark, self._folder)

    def record(self, dataset: Dataset, entries: Iterable[CleanedDay]) -> None:
        existing_files = [
            filename
            for filename in self._files()
            if filename.startswith(f"{dataset.name}.")
        ]
        run_number = 1 + max(
            (int(filename.split(".")[1]) for filename in existing_files), default=0
        )
        lines = (
            json.dumps({**entry._asdict(), "run": run_number}, default=str) + "\n"
            for entry in entries
        )
        # Both parent datasets may reopen order partitions concurrently with the same run number,
        # so add a random suffix to keep filenames unique.
        filename = f"{dataset.name}.{run_number:06d}.{uuid.uuid4().hex[:8]}.json"
        self._storage.create_text(f"{self._folder}/{filename}", "".join(lines))

    def reopen(self, dataset: Dataset, days: Iterable[date]) -> None:
        """Mark completed partitions for reprocessing."""
        self.record(
            dataset, (CleanedDay(dataset.name, day, None, None) for day in days)
        )

    def cleaned_days(self, dataset: Dataset) -> list[date]:
        """Return the partition dates completed by any run, including those reopened since."""
        files = [
            filename
            for filename in self._files()
            if filename.startswith(f"{dataset.name}.")
        ]
        contents = (
            self._storage.read_text(f"{self._folder}/{filename}") for filename in files
        )
        entries = (
            json.loads(line) for content in contents for line in content.splitlines()
        )
        return sorted(
            {date.fromisoformat(entry["partition_date"]) for entry in entries}
        )

    def read(self) -> DataFrame:
        """Return the latest run's row counts for each dataset and completed partition."""
        if not self._files():
            return self._spark.createDataFrame([], _SCHEMA).limit(0).drop("run")
        latest_counts = F.max_by(F.struct("rows_before", "rows_after"), "run").alias(
            "counts"
        )
        entries_df = self._spark.read.schema(_SCHEMA).json(
            self._folder, mode="FAILFAST"
        )
        group_cols = ["dataset", "partition_date"]
        return (
            entries_df.groupBy(*group_cols)
            .agg(latest_counts)
            .select(*group_cols, "counts.*")
            .dropna()
        )

    def _files(self) -> list[str]:
        return [
            filename
            for filename in self._storage.names(self._folder)
            if filename.endswith(".json")
        ]
