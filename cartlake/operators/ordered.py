"""Skew-resistant window functions, such as running totals and lag/lead, for groups of any size.

A standard window function sends a whole group to one task, which doesn't scale to ranking all
products or to an account with a third of the orders. This module range-partitions rows by group and
sort order, splitting a large group into consecutive, evenly sized slices. Windows run within each
slice, and a summary table with a few rows per slice carries values across slice boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cartlake.functions import ColumnOrName, as_column
from cartlake.workspace import materialize

_SLICE_COL = "_slice"
_POSITION_COL = "_position"
_GLOBAL_GROUP_COL = "_one_group"


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function decomposed so that it can be evaluated per slice.

    `within` evaluates it inside a slice, `summary` aggregates a slice, `across` computes each
    slice's carry-over value from the summaries of the group's slices, and `combine` merges that
    with the result of `within`. The carry-over is null when there is nothing to carry.
    """

    within: Callable[[WindowSpec], Column]
    summary: Column
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column] = F.coalesce


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _whole(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def running_sum(value: ColumnOrName) -> SlicedWindowFunction:
    """Return the cumulative sum of `value` up to and including the current row."""
    return SlicedWindowFunction(
        within=lambda window: F.sum(value).over(_cumulative_frame(window)),
        summary=F.sum(value),
        across=lambda sums, window: F.sum(sums).over(_preceding_frame(window)),
        combine=lambda local, carry: F.coalesce(local + carry, local, carry),
    )


def group_row_number() -> SlicedWindowFunction:
    """Return the 1-based row number within the group."""
    return running_sum(F.lit(1))


def group_sum(value: ColumnOrName) -> SlicedWindowFunction:
    """Return the sum of `value` over the whole group."""
    return SlicedWindowFunction(
        within=lambda window: F.sum(value).over(_whole(window)),
        summary=F.sum(value),
        across=lambda sums, window: F.sum(sums).over(_whole(window)),
        combine=lambda local, carry: F.coalesce(carry, local),
    )


def lag_struct(*columns: str) -> SlicedWindowFunction:
    """Return a struct of `columns` from the previous row, or null for a group's first row."""
    row = F.struct(*columns)
    return SlicedWindowFunction(
        within=lambda window: F.lag(row).over(window),
        summary=F.max_by(row, _POSITION_COL),
        across=lambda last_rows, window: F.lag(last_rows).over(window),
    )


def lead_struct(*columns: str) -> SlicedWindowFunction:
    """Return a struct of `columns` from the next row, or null for a group's last row."""
    row = F.struct(*columns)
    return SlicedWindowFunction(
        within=lambda window: F.lead(row).over(window),
        summary=F.min_by(row, _POSITION_COL),
        across=lambda first_rows, window: F.lead(first_rows).over(window),
    )


def last_non_null(value: ColumnOrName) -> SlicedWindowFunction:
    """Return the last non-null `value` up to and including the current row (forward fill)."""
    return SlicedWindowFunction(
        within=lambda window: F.last(value, ignorenulls=True).over(
            _cumulative_frame(window)
        ),
        summary=F.max_by(
            value, F.when(as_column(value).isNotNull(), F.col(_POSITION_COL))
        ),
        across=lambda values, window: F.last(values, ignorenulls=True).over(
            _preceding_frame(window)
        ),
    )


def _range_partition(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    # The input partition id breaks ties, so even a run of identical rows can be split. Slice ids and
    # positions are materialized immediately to keep them stable across later steps and task retries.
    partitioned = df.withColumn(_SLICE_COL, F.spark_partition_id()).repartitionByRange(
        *order_by, _SLICE_COL
    )
    return materialize(
        partitioned.sortWithinPartitions(*order_by).withColumns(
            {
                _SLICE_COL: F.spark_partition_id(),
                _POSITION_COL: F.monotonically_increasing_id(),
            }
        )
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows sorted within their groups, as returned by `sort_within_groups`."""

    _rows: DataFrame
    _keys: Sequence[str]
    _cut_groups: DataFrame

    def measure(self, **measures: SlicedWindowFunction) -> OrderedGroups:
        """Add a column for each named window function."""
        slice_window = Window.partitionBy(_SLICE_COL, *self._keys).orderBy(
            _POSITION_COL
        )
        partial_results = self._rows.withColumns(
            {name: fn.within(slice_window) for name, fn in measures.items()}
        )
        combined = (
            partial_results.withColumn("_group", F.struct(*self._keys))
            .join(
                F.broadcast(self._inherited(measures)), [_SLICE_COL, "_group"], "left"
            )
            .withColumns(
                {
                    name: fn.combine(F.col(name), F.col(f"_inherited.{name}"))
                    for name, fn in measures.items()
                }
            )
            .drop("_group", "_inherited")
        )
        return OrderedGroups(combined, self._keys, self._cut_groups)

    def where(self, condition: Column) -> OrderedGroups:
        """Filter rows without re-sorting. Later measures see only the remaining rows."""
        return OrderedGroups(self._rows.where(condition), self._keys, self._cut_groups)

    def rows(self) -> DataFrame:
        """Return the rows with their measures, dropping internal columns."""
        return self._rows.drop(_SLICE_COL, _POSITION_COL, _GLOBAL_GROUP_COL)

    def _inherited(self, measures: dict[str, SlicedWindowFunction]) -> DataFrame:
        # Only a slice's first and last group can cross a boundary: at most two rows per slice.
        group_window = Window.partitionBy("_group").orderBy(_SLICE_COL)
        carry_cols = [
            fn.across(F.col(name), group_window).alias(name)
            for name, fn in measures.items()
        ]
        return (
            self._rows.withColumn("_group", F.struct(*self._keys))
            .join(F.broadcast(self._cut_groups), "_group", "left_semi")
            .groupBy(_SLICE_COL, "_group")
            .agg(*(fn.summary.alias(name) for name, fn in measures.items()))
            .select(_SLICE_COL, "_group", F.struct(*carry_cols).alias("_inherited"))
        )


def sort_within_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> OrderedGroups:
    """Sort each group of `keys` by `order_by`. Without keys, all rows form one group.

    Triggers a job and materializes the sorted rows in the shared folder.
    """
    if not keys:
        df = df.withColumn(_GLOBAL_GROUP_COL, F.lit(0))
        keys = [_GLOBAL_GROUP_COL]
    sliced = _range_partition(df, [*keys, *order_by])
    boundary_groups = sliced.groupBy(_SLICE_COL).agg(
        F.max_by(F.struct(*keys), _POSITION_COL).alias("_group")
    )
    return OrderedGroups(sliced, keys, boundary_groups.select("_group"))


def add_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add a global 1-based row number ordered by `order_by`, using a single shuffle.

    Triggers a job and materializes the sorted rows in the shared folder.
    """
    sliced = _range_partition(df.withColumn(_GLOBAL_GROUP_COL, F.lit(0)), order_by)
    window = Window.partitionBy(_GLOBAL_GROUP_COL).orderBy(_SLICE_COL)
    # Positions are consecutive within a slice, so one offset per slice converts them to row numbers.
    offsets = (
        sliced.groupBy(_GLOBAL_GROUP_COL, _SLICE_COL)
        .agg(F.count("*").alias("size"), F.max(_POSITION_COL).alias("last"))
        .select(
            _SLICE_COL,
            (F.sum("size").over(_cumulative_frame(window)) - F.col("last")).alias(
                "_offset"
            ),
        )
    )
    with_offsets = sliced.join(F.broadcast(offsets), _SLICE_COL)
    return with_offsets.select(
        *df.columns, (F.col(_POSITION_COL) + F.col("_offset")).alias(output_col)
    )
