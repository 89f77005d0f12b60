"""Deterministic sampling based on a seed and row values, regardless of order or partitioning."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.functions.draws import RandomColumnGenerator
from cartlake.operators.copies import replicate_rows
from cartlake.operators.joins import lookup
from cartlake.operators.ordered import add_row_number
from cartlake.workspace import materialize

_SAMPLE_KEY_RANGE = 2**62


def assign_random_parents(
    facts: DataFrame, parents: DataFrame, random_value: Column
) -> DataFrame:
    """Join each fact to one parent row, sampled uniformly with replacement.

    `random_value` is a random bigint per fact. Parents are numbered in sort order and joined on the
    row number, so neither side has to fit on one machine.
    """
    parent_count = parents.count()
    if parent_count == 0:
        raise ValueError(f"There are no parents to draw {parents.columns[0]} from")
    # Materialize so that Spark knows the parents' size before deciding whether to shuffle the facts.
    numbered_parents = materialize(
        add_row_number(parents, parents.columns, "_parent_no")
    )
    assigned_facts = facts.withColumn(
        "_parent_no", F.pmod(random_value, parent_count) + 1
    )
    # Materialized parents already get a dedicated shuffle, so `lookup`'s hash column isn't needed.
    return assigned_facts.join(numbered_parents, "_parent_no").drop("_parent_no")


def exact_sample(rows: DataFrame, fraction: float, seed: int | str) -> DataFrame:
    """Sample `fraction` of the rows uniformly without replacement, rounding the size half to even.

    Each row gets a random sort key and the rows with the lowest keys are selected. Only a candidate
    set slightly larger than the sample is sorted (Meng, "Scalable Simple Random Sampling and
    Stratified Sampling", 2013). The key is derived from the row's digest and its index among
    identical rows. Duplicates are counted by digest alone, so only candidates are shuffled in full.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"The fraction must lie between 0 and 1, not {fraction}")
    row_count = rows.count()
    sample_size = round(Fraction(str(fraction)) * row_count)
    if sample_size == 0:
        return rows.limit(0)
    hashed_rows = rows.withColumn("_digest", _digest(rows))
    duplicate_counts = hashed_rows.groupBy("_digest").count().where("count > 1")
    duplicates = replicate_rows(materialize(duplicate_counts), "count", "_copy").where(
        "_copy > 0"
    )
    # Oversample by ten standard deviations, and double the target if there are still too few rows.
    target_count = sample_size + 10 * math.isqrt(sample_size) + 100
    while True:
        threshold = min(
            _SAMPLE_KEY_RANGE, _SAMPLE_KEY_RANGE * target_count // row_count
        )
        candidates = materialize(
            _sample_candidates(hashed_rows, duplicates, seed, threshold)
        )
        if threshold == _SAMPLE_KEY_RANGE or candidates.count() >= sample_size:
            break
        target_count *= 2
    ranked = add_row_number(candidates, ["_ticket", *rows.columns], "_rank")
    return ranked.where(F.col("_rank") <= sample_size).select(*rows.columns)


def _digest(rows: DataFrame) -> Column:
    """Return a 128-bit row hash that also distinguishes -0.0 from 0.0."""
    signs = [
        F.atan2(name, -1.0) < 0
        for name, dtype in rows.dtypes
        if dtype in ("double", "float")
    ]
    rng = RandomColumnGenerator("digest", *rows.columns, *signs)
    return F.struct(rng.bits("high").alias("high"), rng.bits("low").alias("low"))


def _sample_candidates(
    hashed_rows: DataFrame, duplicates: DataFrame, seed: int | str, threshold: int
) -> DataFrame:
    """Return the first occurrences and `duplicates` with sort key `_ticket` below `threshold`."""

    def filter_by_sort_key(df: DataFrame) -> DataFrame:
        sort_key = RandomColumnGenerator(
            seed, "_digest", F.col("_copy").cast("long")
        ).index("ticket", _SAMPLE_KEY_RANGE)
        return (
            df.withColumn("_ticket", sort_key)
            .where(F.col("_ticket") < threshold)
            .drop("_copy")
        )

    first_occurrences = filter_by_sort_key(
        hashed_rows.withColumn("_copy", F.lit(0))
    ).dropDuplicates(["_digest"])
    sampled_duplicates = materialize(filter_by_sort_key(duplicates))
    source_rows = lookup(
        hashed_rows,
        sampled_duplicates.select("_digest").distinct(),
        "_digest",
        "left_semi",
    )
    duplicate_rows = lookup(
        sampled_duplicates, source_rows.dropDuplicates(["_digest"]), "_digest"
    )
    return first_occurrences.unionByName(duplicate_rows).drop("_digest")
