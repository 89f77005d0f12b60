"""Compute the inserts, updates and deletes that bring a stored table up to date."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from cartlake.functions.dates import is_in_dates
from cartlake.operators.joins import null_safe_join, union_all
from cartlake.sources.daily import DailyTable, collect_distinct_days
from cartlake.sources.keyed import KeyedTable
from cartlake.workspace import materialize

log = logging.getLogger(__name__)


class ChangeCounts(NamedTuple):
    inserted: int = 0
    updated: int = 0
    deleted: int = 0


def _unix_days_to_dates(unix_days: Collection[int]) -> list[date]:
    return [date(1970, 1, 1) + timedelta(days) for days in sorted(unix_days)]


class ChangeSet:
    """The row-level diff between a table's current and target state.

    Nothing is written to the table until `apply` is called. A job that maintains a derived table
    should update it first, using `preview`, so that a rerun after a failure between the two
    writes detects the same changes.
    """

    def __init__(
        self,
        table: KeyedTable | DailyTable,
        keys: Sequence[str],
        row_pairs_df: DataFrame,
    ):
        self._table = table
        self._keys = list(keys)
        old, new = F.col("old"), F.col("new")
        changed_df = row_pairs_df.where(~old.eqNullSafe(new)).select("old", "new")
        observation = Observation()
        # Observe dates as epoch days, since observed date values go through Java's Julian calendar.
        observed_df = changed_df.observe(
            observation,
            F.count_if(old.isNull()).alias("inserted"),
            F.count_if(old.isNotNull() & new.isNotNull()).alias("updated"),
            F.count_if(new.isNull()).alias("deleted"),
            F.collect_set(F.unix_date(old[table.day_column])).alias("old_days"),
            F.collect_set(F.unix_date(new[table.day_column])).alias("new_days"),
        )
        row_pairs_df = materialize(observed_df)
        self.old = row_pairs_df.where(old.isNotNull()).select("old.*")
        self.new = row_pairs_df.where(new.isNotNull()).select("new.*")
        *counts, old_days, new_days = observation.get.values()
        self.counts = ChangeCounts(*counts)
        self._old_days = _unix_days_to_dates(old_days)
        self.days = _unix_days_to_dates({*old_days, *new_days})

    def __bool__(self) -> bool:
        return any(self.counts)

    def kept(self, days: Collection[date] | None = None) -> DataFrame:
        """Return the unchanged stored rows for `days` (default: all). Valid until `apply`."""
        return self._staying(self._table.read(days))

    def kept_with(self, column: str, lookup_df: DataFrame) -> DataFrame:
        """Return the unchanged stored rows from `KeyedTable.rows_with`. Valid until `apply`."""
        return self._staying(self._table.rows_with(column, lookup_df))

    def preview(self, days: Collection[date] | None = None) -> DataFrame:
        """Return the rows for `days` (default: all) with the changes applied. Valid until `apply`."""
        new_df = (
            self.new
            if days is None
            else self.new.where(is_in_dates(self._table.day_column, days))
        )
        return new_df.unionByName(self.kept(days))

    def rows_with(self, column: str, lookup_df: DataFrame) -> DataFrame:
        """Return `KeyedTable.rows_with` with the changes applied. Valid until `apply`."""
        new_df = null_safe_join(
            self.new, lookup_df.select(column).distinct(), [column], "left_semi"
        )
        return new_df.unionByName(self.kept_with(column, lookup_df))

    def apply(self) -> ChangeCounts:
        """Write the changes. Updates and deletes rewrite affected partitions of a non-keyed table."""
        table = self._table
        if isinstance(table, KeyedTable):
            if self:
                table.change(self.old, self.new, self._old_days)
        elif self.counts.updated or self.counts.deleted:
            table.recover()
            table.rewrite(self.preview(self.days), self.days)
        elif self:
            table.append(self.new)
        log.info(
            "%s: %d inserted, %d updated, %d deleted", self._table.path, *self.counts
        )
        return self.counts

    def _staying(self, stored: DataFrame) -> DataFrame:
        if self.counts.updated or self.counts.deleted:
            return null_safe_join(stored, self.old, self._keys, "left_anti")
        return stored


def plan_upsert(
    table: KeyedTable, incoming_df: DataFrame, merge_expr: Column
) -> ChangeSet:
    """Compute the changes that upsert `incoming_df`, which may have multiple rows per key.

    `merge_expr` aggregates a key's stored and incoming rows into its new row, as a struct. If it is
    order-independent and idempotent, like `max_by` and `min`, then so is the upsert.
    The table's first key column must be indexed unless the date column is one of its keys.
    """
    incoming_df = incoming_df.to(table.schema)
    keys = table.keys
    if table.day_column in keys:
        stored = table.read(
            collect_distinct_days(incoming_df, table.day_column) if table.days() else []
        )
    else:
        stored = table.rows_with(keys[0], incoming_df)
    if len(keys) > 1:
        stored = null_safe_join(
            stored, incoming_df.select(*keys).distinct(), keys, "left_semi"
        )
    stored = stored.withColumn("old", F.struct("*"))
    old_row = F.first("old", ignorenulls=True).alias("old")
    row_pairs_df = (
        union_all([stored, incoming_df])
        .groupBy(*keys)
        .agg(old_row, merge_expr.alias("new"))
    )
    return ChangeSet(table, keys, row_pairs_df)


def plan_restatement(
    table: KeyedTable | DailyTable,
    keys: Sequence[str],
    stored: DataFrame,
    restated: DataFrame,
) -> ChangeSet:
    """Compute the changes that replace `stored`, a subset of the table, with `restated`."""
    old_df = stored.to(table.schema).select(*keys, F.struct("*").alias("old"))
    new_df = restated.to(table.schema).select(*keys, F.struct("*").alias("new"))
    return ChangeSet(table, keys, null_safe_join(old_df, new_df, keys, "full"))
