"""Row replication by count, and numbering of duplicate rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.operators.membership import (
    find_duplicate_hashes,
    build_hash_filter,
    split_by_hash_filter,
)
from cartlake.workspace import materialize

ROWS_PER_CHUNK = 100_000


def repartition_for_explode(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition before an explode, as Spark would coalesce the small input into one task."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def replicate_rows(
    df: DataFrame, count_col: str, index_col: str, chunk: int = ROWS_PER_CHUNK
) -> DataFrame:
    """Repeat each row `count_col` times, replacing that column with a 0-based `index_col`.

    A count above `chunk` is exploded across several tasks.
    """
    data_cols = [column for column in df.columns if column != count_col]
    last_index = F.col(count_col) - 1
    first_chunks = df.where(last_index >= 0).withColumn("_first", F.lit(0))
    extra_offsets = F.explode(F.sequence(F.lit(chunk), last_index, F.lit(chunk)))
    extra_chunks = df.where(last_index >= chunk).withColumn("_first", extra_offsets)
    chunks = first_chunks.unionByName(
        repartition_for_explode(extra_chunks, "_first", *data_cols)
    )
    indices = F.sequence("_first", F.least(last_index, F.col("_first") + (chunk - 1)))
    return chunks.select(*data_cols, F.explode(indices).alias(index_col))


def number_duplicates(df: DataFrame, index_col: str) -> DataFrame:
    """Number each set of identical rows from 0 in `index_col`, making every row unique.

    Triggers a job to count hashes, and scans `df` multiple times. Only possible duplicates are
    shuffled in full; they are aggregated to counts before the shuffle and exploded after it.
    """
    row_hash = F.xxhash64(*df.columns)
    candidates, unique_df = split_by_hash_filter(
        df,
        materialize(build_hash_filter(find_duplicate_hashes(df, row_hash))),
        row_hash,
    )
    return unique_df.withColumn(index_col, F.lit(0).cast("long")).unionByName(
        _with_duplicate_index(candidates, index_col)
    )


def _with_duplicate_index(df: DataFrame, index_col: str) -> DataFrame:
    # Grouping normalizes -0.0 to 0.0, so also group floats by sign and keep their original values.
    float_cols = [column for column, dtype in df.dtypes if dtype in ("double", "float")]
    other_cols = [column for column in df.columns if column not in float_cols]
    float_keys = [
        key
        for column in float_cols
        for key in (F.col(column), F.atan2(column, -1.0) < 0)
    ]
    counts = df.groupBy(
        *other_cols, *(key.alias(f"_key{i}") for i, key in enumerate(float_keys))
    ).agg(
        F.count("*").alias("_copies"),
        *(F.first(column).alias(column) for column in float_cols),
    )
    return replicate_rows(counts.select(*df.columns, "_copies"), "_copies", index_col)
