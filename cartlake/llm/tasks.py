"""Helpers for running Python functions over Arrow batches in Spark tasks with bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from typing import Any, TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

Item = TypeVar("Item")

_INPUT_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_INPUT_BATCH_BYTES = 4 << 20
_ROWS_PER_CONVERSION = 128
_OUTPUT_BATCH_BYTES = 2 << 20
_ROW_OVERHEAD_BYTES = 256


def chunk_by_weight(
    items: Iterable[Item], weight_fn: Callable[[Item], int], limit: int
) -> Iterator[Iterator[Item]]:
    """Lazily split `items` into chunks that end once their total weight reaches `limit`.

    Each chunk must be fully consumed before advancing to the next.
    """
    items = iter(items)

    def iter_chunk(first_item: Item) -> Iterator[Item]:
        total_weight = 0
        for item in chain([first_item], items):
            yield item
            total_weight += weight_fn(item)
            if total_weight >= limit:
                return

    return map(iter_chunk, items)


def iter_batch_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow batches, converting only a small slice to Python at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_PER_CONVERSION):
            columns = batch.slice(start, _ROWS_PER_CONVERSION).columns
            yield from zip(*(column.to_pylist() for column in columns))


def map_batches(
    df: DataFrame, transform: Callable, schema: str | StructType
) -> DataFrame:
    """Stream each partition through `transform`, which takes and yields small Arrow batches."""
    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(transform, schema)


def map_rows(
    df: DataFrame, transform: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through `transform`, which takes and yields rows as tuples."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_by_weight(
            transform(iter_batch_rows(batches)),
            _estimate_row_bytes,
            _OUTPUT_BATCH_BYTES,
        ):
            yield pa.record_batch(
                list(map(pa.array, zip(*chunk), arrow_schema.types)),
                schema=arrow_schema,
            )

    return map_batches(df, transform_batches, spark_schema)


def map_values(column: Column, func: Callable[[Any], tuple], schema: str) -> Column:
    """Apply `func` to each value and return the resulting tuples as a struct column."""
    spark_schema = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(spark_schema)

    def transform_batch(batch: pa.Array) -> pa.Array:
        return pa.array([func(value.as_py()) for value in batch], arrow_type)

    _limit_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(transform_batch, spark_schema)(column)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured. By default, text batches reach 64 MB."""
    if spark.conf.get(_INPUT_BATCH_CONFIG_KEY, None) is None:
        spark.conf.set(_INPUT_BATCH_CONFIG_KEY, _INPUT_BATCH_BYTES)


def _estimate_row_bytes(row: tuple) -> int:
    return _ROW_OVERHEAD_BYTES + sum(
        [len(value) for value in row if type(value) in (str, bytes)]
    )
