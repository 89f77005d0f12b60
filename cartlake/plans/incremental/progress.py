"""Shared incremental load logic: process raw daily partitions that are new or have new rows."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cartlake.datasets import Dataset
from cartlake.sources.changes import ChangeCounts
from cartlake.sources.daily import DailySource
from cartlake.sources.lake import Lake
from cartlake.sources.progress import catching_up

# Number of most recent days that `build` loads incrementally, after backfilling the earlier ones.
INCREMENT_DAYS = 3


@dataclass(frozen=True)
class IncrementalTable:
    """A target table, its source dataset, and the function that merges raw rows into it."""

    name: str
    source: Dataset
    table: Callable[[Lake], DailySource]
    merge: Callable[[Lake, DataFrame], ChangeCounts]

    def update(self, lake: Lake, days: Collection[date] | None = None) -> ChangeCounts:
        """Merge the raw partitions for `days`, by default those that are new or have new rows.

        No other raw partition is read. The merge is idempotent: reprocessed rows have no effect.
        """
        feed = lake.feed(self.source)
        with catching_up(lake, self.name, feed, days) as pending_days:
            return (
                self.merge(lake, feed.read(pending_days))
                if pending_days
                else ChangeCounts()
            )

    def build(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Build the table in a scratch lake as in production: backfill, then incremental load."""
        lake = Lake.scratch(spark, data_dir)
        if backfill_days := lake.feed(self.source).days()[:-INCREMENT_DAYS]:
            self.update(lake, backfill_days)
        self.update(lake)
        return self.table(lake).read()
