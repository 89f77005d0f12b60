"""Skew-resistant many-to-one joins, and union helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.functions.text import is_not_blank

ROWS_PER_SALT = 50_000
MAX_SALTS = 4096

# Any key beyond this limit holds under 1% of the rows and is left to adaptive query execution.
MAX_SALTED_KEYS = 100

_SAMPLES_PER_SALT = 50
_SALT_COL = "_salt"
_KEY_HASH_COL = "_key_hash"


def lookup(
    facts: DataFrame, parents: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join facts to their parents so that Spark can split a hot key across tasks.

    Adaptive query execution (AQE) broadcasts `parents` if their runtime size is small, and otherwise
    splits the skewed partitions of `facts`. It only splits a join that reads both sides directly
    from shuffles and whose output partitioning is not required downstream, which rules out the
    common case of parents just aggregated by the same key. Adding the key's hash to the join keys
    forces dedicated shuffles for the join.
    """
    keys = [on] if isinstance(on, str) else list(on)
    for key in keys:
        if dict(facts.dtypes)[key] != dict(parents.dtypes)[key]:
            raise TypeError(
                f"{key} would hash differently on the two sides, as its types differ"
            )
    key_hash = F.hash(*keys)
    facts = facts.withColumn(_KEY_HASH_COL, key_hash)
    parents = parents.withColumn(_KEY_HASH_COL, key_hash)
    return facts.join(parents, [*keys, _KEY_HASH_COL], how).drop(_KEY_HASH_COL)


def salted_lookup(
    facts: DataFrame, parents: DataFrame, on: str, how: str = "inner", *, raw: DataFrame
) -> DataFrame:
    """Run a `lookup` with hot keys salted, for facts that may be mostly exact duplicates.

    Duplicates compress so well that AQE, which detects skew by byte size, misses them. Hot keys are
    instead found by counting a sample of `raw`, the stored source of `facts`, which triggers a job.
    Their facts are salted by input partition and their parents are replicated for every salt.
    """
    sample_counts = (
        raw.select(on)
        .sample(_SAMPLES_PER_SALT / ROWS_PER_SALT, seed=0)
        .groupBy(on)
        .count()
    )
    salts_per_key = sample_counts.select(
        F.hash(on), F.ceil(F.col("count") / _SAMPLES_PER_SALT).alias("salts")
    )
    hot_keys = dict(
        salts_per_key.where("salts > 1").orderBy(F.desc("salts")).take(MAX_SALTED_KEYS)
    )
    if not hot_keys:
        return lookup(facts, parents, on, how)
    num_salts = F.when(
        F.hash(on).isin(*hot_keys), min(max(hot_keys.values()), MAX_SALTS)
    ).otherwise(1)
    # A retried task reads the same partition, so unlike a random salt this one is deterministic.
    facts = facts.withColumn(_SALT_COL, F.pmod(F.spark_partition_id(), num_salts))
    parents = parents.withColumn(
        _SALT_COL, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return lookup(facts, parents, [on, _SALT_COL], how).drop(_SALT_COL)


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    *conditions: Column,
) -> DataFrame:
    """Join on `keys` using null-safe equality. The right key columns are prefixed with `_`."""
    right = right.withColumnsRenamed({key: f"_{key}" for key in keys})
    key_conditions = [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in keys]
    return left.join(right, [*key_conditions, *conditions], how)


def distinct_ids(rows: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-blank values of an id column."""
    return rows.select(key).where(is_not_blank(key)).distinct()


def semi_join_parents(facts: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Return the facts whose `key` matches a parent id. Duplicate parents don't cause fan-out."""
    return lookup(facts, distinct_ids(parents, key), key, "left_semi").select(
        *facts.columns
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
