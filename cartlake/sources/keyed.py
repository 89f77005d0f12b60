"""Merge-on-read tables whose update cost scales with the change set rather than the table size."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartlake.datasets import BOOLEAN, DATE, LONG, build_schema, get_column_types
from cartlake.functions import ColumnOrName, as_column
from cartlake.functions.dates import day_literal
from cartlake.operators.joins import null_safe_join, union_all
from cartlake.operators.membership import build_hash_filter, split_by_hash_filter
from cartlake.sources.compaction import compact, find_fragmented_days
from cartlake.sources.daily import (
    DailySource,
    DailyTable,
    as_they_lie,
    collect_distinct_days,
)

BATCHES_PER_COMPACTION = 50

_BATCH, _RETRACTED = "_batch", "_retracted"
_COMMIT_MARKER_NAMESPACE = "changes"


class KeyedTable(DailySource):
    """A daily table with one row per `keys`, backed by an append-only changelog.

    Each batch atomically appends its new rows and a retraction (tombstone) for each replaced row.
    Reads filter out retracted rows, and periodic compaction removes them. The latest commit marker
    lists the partitions that contain retractions, so all others are read with a plain scan.

    `index` is a column, or a generator expression yielding several values per row. Each value's
    hash is stored with its day, so looking up a batch's rows reads eight bytes per value and prunes
    all other partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        day_column: str,
        keys: Sequence[str],
        index: ColumnOrName | None = None,
    ):
        super().__init__(spark, path, schema, day_column)
        self.keys = list(keys)
        log_schema = build_schema(
            **get_column_types(schema), **{_BATCH: LONG, _RETRACTED: BOOLEAN}
        )
        self.log = DailyTable(spark, path, log_schema, day_column)
        self._indexed = index
        index_schema = build_schema(value_hash=LONG, day=DATE, year=DATE)
        self._index = DailyTable(spark, f"{path}/_index/entries", index_schema, "year")

    def days(self) -> list[date]:
        return self.log.days()

    def versions(self) -> dict[date, str]:
        return self.log.versions()

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        days = set(self.days() if days is None else days)
        retraction_days = self._days_with_retractions() & days
        live_df = self.log.read(days - retraction_days)
        if retraction_days:
            log_df = self.log.read(retraction_days)
            key_hash = F.xxhash64(*self._place)
            candidates_df, unaffected_df = split_by_hash_filter(
                log_df,
                build_hash_filter(log_df.where(_RETRACTED).select(key_hash)),
                key_hash,
            )
            live_df = live_df.union(unaffected_df).union(
                self._unretracted(candidates_df)
            )
        return live_df.select(*self.schema.names)

    def days_holding(self, lookup_df: DataFrame) -> list[date]:
        """Return the days with an indexed value in the first column of `lookup_df`.

        The result may include false positives. An optional second column gives the earliest day to
        consider for each value.
        """
        return (
            collect_distinct_days(self._search_index([lookup_df]), "search_0")
            if self.days()
            else []
        )

    def days_holding_each(self, lookup_dfs: Sequence[DataFrame]) -> list[list[date]]:
        """Return `days_holding` for each of several lookups, using a single index scan."""
        matches = (
            self._search_index(lookup_dfs).distinct().collect() if self.days() else []
        )
        return [
            sorted({row[i] for row in matches} - {None}) for i in range(len(lookup_dfs))
        ]

    def rows_with(
        self, column: str, lookup_df: DataFrame, days: Collection[date] | None = None
    ) -> DataFrame:
        """Return the rows whose indexed `column` matches a value in `lookup_df`.

        If the result of `days_holding` is already known, pass it as `days` to skip the index scan.
        """
        values_df = lookup_df.select(column)
        value_hash = F.xxhash64(column)

        def read_matches(days: set[date]) -> DataFrame:
            if not days:
                return self.log.read([])
            candidates_df, _ = split_by_hash_filter(
                self.log.read(days),
                build_hash_filter(values_df.select(value_hash)),
                value_hash,
            )
            return null_safe_join(candidates_df, values_df.distinct(), [column], "semi")

        days = set(self.days_holding(values_df) if days is None else days)
        retraction_days = self._days_with_retractions() & days
        live_df = read_matches(days - retraction_days)
        if retraction_days:
            live_df = live_df.union(self._unretracted(read_matches(retraction_days)))
        return live_df.select(*self.schema.names)

    def next_batch(self) -> int:
        """Return the next batch number, after recovering any interrupted write."""
        self.log.recover()
        return self.log.receipt_count(_COMMIT_MARKER_NAMESPACE) + 1

    def change(
        self, old_df: DataFrame, new_df: DataFrame, old_days: Collection[date]
    ) -> None:
        """Retract the existing rows `old_df`, stored in `old_days`, and insert `new_df`."""
        batch_number = self.next_batch()
        old_df = old_df if old_days else old_df.limit(0)
        if self._indexed is not None:
            # Write the index first, since an entry without a matching row is harmless.
            self._index.append(
                self._entries(new_df).subtract(self._entries(old_df)), as_they_lie
            )
        retractions_df = old_df.select(*self._place, F.lit(True).alias(_RETRACTED))
        changes_df = new_df.withColumn(_RETRACTED, F.lit(False)).unionByName(
            retractions_df, True
        )
        self._append(
            changes_df, batch_number, self._days_with_retractions() | set(old_days)
        )
        if batch_number % BATCHES_PER_COMPACTION == 0:
            self.compact()

    def compact(self) -> list[date]:
        """Rewrite the partitions with retractions or many small files, and return their days."""
        batch_number = self.next_batch()
        if days := sorted(
            {*find_fragmented_days(self.log), *self._days_with_retractions()}
        ):
            self.log.rewrite(self.read(days), days)
            self._append(self.log.read([]), batch_number, set())
        compact(self._index)
        return days

    @property
    def _place(self) -> list[str]:
        return list(dict.fromkeys([*self.keys, self.day_column]))

    def _search_index(self, lookup_dfs: Sequence[DataFrame]) -> DataFrame:
        """Return matching index entries, with the day in `search_<n>` if lookup n matches it."""
        if not self._index.days():
            # Backfill the index for a table that was bulk-written as a plain partitioned table.
            self._index.append(self._entries(self.read()).distinct())

        def hash_lookup_values(lookup_df: DataFrame, name: str) -> DataFrame:
            value_column, *bound_columns = lookup_df.columns
            start_day = F.coalesce(*bound_columns[:1], first_day)
            return lookup_df.select(
                F.xxhash64(value_column).alias("value_hash"), start_day.alias(name)
            )

        first_day = day_literal(self.days()[0])
        day = F.col("day")
        search_columns = [f"search_{i}" for i in range(len(lookup_dfs))]
        hashes_df = union_all(map(hash_lookup_values, lookup_dfs, search_columns))
        bounds_df = hashes_df.groupBy("value_hash").agg(
            *(F.min(name).alias(name) for name in search_columns)
        )
        matches_df = self._index.read().join(bounds_df, "value_hash")
        return matches_df.select(
            *(F.when(day >= F.col(name), day).alias(name) for name in search_columns)
        )

    def _entries(self, rows: DataFrame) -> DataFrame:
        values_df = rows.select(as_column(self._indexed), self.day_column).toDF(
            "value", "day"
        )
        entries_df = values_df.select(
            F.xxhash64("value"), "day", F.trunc("day", "year")
        )
        return entries_df.toDF(*self._index.schema.names)

    def _append(self, rows: DataFrame, number: int, retraction_days: set[date]) -> None:
        metadata = " ".join(map(str, sorted(retraction_days)))
        self.log.append_once(
            rows.withColumn(_BATCH, F.lit(number)),
            f"{_COMMIT_MARKER_NAMESPACE}/{number}",
            metadata,
        )

    def _days_with_retractions(self) -> set[date]:
        metadata = self.log.receipt_notes(
            _COMMIT_MARKER_NAMESPACE, [self.log.receipt_count(_COMMIT_MARKER_NAMESPACE)]
        )
        return set(map(date.fromisoformat, " ".join(metadata).split()))

    def _unretracted(self, log_df: DataFrame) -> DataFrame:
        # Rows with null changelog columns were written by compaction and precede all batches.
        retractions_df = log_df.where(_RETRACTED).select(
            *self._place, F.col(_BATCH).alias("_by")
        )
        inserts_df = log_df.where(~F.equal_null(_RETRACTED, F.lit(True)))
        is_later_batch = F.col("_by") > F.coalesce(_BATCH, F.lit(0))
        return null_safe_join(
            inserts_df, retractions_df, self._place, "anti", is_later_batch
        )
