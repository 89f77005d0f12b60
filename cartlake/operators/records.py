"""Deduplication by key, for feeds that may deliver a record many times."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row per key by `created_at`, with any `aggregates` over the key's rows."""
    return _select_row_per_key(df, keys, F.max_by, aggregates)


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the earliest row per key by `created_at`, with any `aggregates` over the key's rows."""
    return _select_row_per_key(df, keys, F.min_by, aggregates)


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    select_by: Callable[[Column, str], Column],
    aggregates: dict[str, Column],
) -> DataFrame:
    # Aggregate instead of using a window: each task shuffles one row per key, even for hot keys.
    # Rows with the same id and created_at are exact duplicates, so ties need no tiebreaker.
    value_cols = [name for name in df.columns if name not in keys]
    deduplicated = df.groupBy(*keys).agg(
        select_by(F.struct(*value_cols), "created_at").alias("_row"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    return deduplicated.select(*keys, "_row.*", *aggregates).select(
        *df.columns, *aggregates
    )


def flag_duplicates(df: DataFrame, keys: Sequence[str], flag_col: str) -> DataFrame:
    """Keep all rows and add `flag_col`, which is true for all but one earliest row per key.

    Rows are first ranked within their input partition, and only each partition's earliest row is
    ranked globally. A key's other rows therefore stay as distributed as they were in the input,
    even if they are identical.
    """
    window = Window.partitionBy(*keys, "_split").orderBy("created_at")
    partition_if_duplicate = F.when(F.row_number().over(window) > 1, F.col("_split"))
    return (
        df.withColumn("_split", F.spark_partition_id())
        .withColumn("_split", partition_if_duplicate)
        .withColumn(
            flag_col, F.col("_split").isNotNull() | (F.row_number().over(window) > 1)
        )
        .drop("_split")
    )
