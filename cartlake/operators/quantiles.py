"""Exact order statistics for groups too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.operators.ordered import group_sum, sort_within_groups, running_sum


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    fractions: Mapping[str, Fraction],
    count_col: str,
) -> DataFrame:
    """Return each group's count n of non-null values and a column for each named quantile q.

    A quantile is the value at 1-based ascending rank ceil(q * n). Spark's `percentile` holds a
    group's values in one buffer; this uses a distributed cumulative sum of value counts instead.
    """
    value_counts = (
        df.where(F.col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    )
    cumulative_counts = sort_within_groups(value_counts, keys, [value_col]).measure(
        _reached=running_sum("count"), _size=group_sum("count")
    )
    quantiles = [
        F.min(
            F.when(
                F.col("_reached") * q.denominator >= F.col("_size") * q.numerator,
                F.col(value_col),
            )
        ).alias(name)
        for name, q in fractions.items()
    ]
    return (
        cumulative_counts.rows()
        .groupBy(*keys)
        .agg(F.sum("count").alias(count_col), *quantiles)
    )
