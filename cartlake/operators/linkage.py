"""Fellegi-Sunter probabilistic record linkage with Winkler's frequency-based weights.

The prior odds that two records are the same entity are multiplied by a likelihood ratio per field:
how much more likely its agreement is for a match than by chance. Chance agreement is estimated per
value, from the number of distinct entities that have it or a spelling at edit distance 1. A common
placeholder therefore carries no weight, while a value that one person submits thousands of times
keeps its full weight.

A match pattern specifies which fields agree exactly and which agree fuzzily. Records with equal
values in those fields are interchangeable, because agreement on another field never lowers a score.
So for each pattern, a record is compared only with the minimum-key record of each compatible value
combination. This yields the same entities, and the same best score per record, as scoring all
pairs, at a cost that scales with the number of records and their spelling neighbours.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.operators.joins import lookup
from cartlake.operators.similarity import find_spelling_neighbours
from cartlake.workspace import materialize

# Prior for the expected number of duplicates of a record among all other records.
DUPLICATES_PER_RECORD = 0.2

_DIFFERENT, _SAME, _NEAR = range(3)


@dataclass(frozen=True)
class MatchField:
    """A text column to compare, with its m-probabilities.

    `same` and `near` are the fractions of true matches that agree exactly and fuzzily. Distinct
    values of the `owner` column count as distinct entities. `strangers` is the number of entities
    expected to share a value by chance when no others are observed. The observed count is raised to
    the power `crowding`, which is above 1 where a shared value is likely to be a placeholder.
    """

    name: str
    owner: str
    strangers: float
    same: float
    near: float = 0.0
    crowding: float = 1.0


def link_records(
    records: DataFrame,
    key: str,
    fields: Sequence[MatchField],
    identifying_sets: Sequence[set[str]],
    threshold: float,
) -> DataFrame:
    """Return edges from `key` to `anchor` for matches with `probability` of at least `threshold`.

    A match must agree, exactly or fuzzily, on all fields in one of `identifying_sets`, because
    relatives can agree on the other fields without being the same person. Nulls never agree.
    """
    record_count = max(records.count(), 1)
    unpivoted = _unpivot_fields(records, key, fields)
    value_counts = (
        unpivoted.dropna()
        .groupBy("field", "value")
        .agg(F.count_distinct("owner").alias("owners"))
    )
    value_counts = materialize(value_counts)
    neighbours = materialize(_find_edit_neighbours(value_counts, fields))
    profiles = materialize(
        records.join(
            _compute_value_frequencies(
                unpivoted, value_counts, neighbours, key, fields
            ),
            key,
        )
    )
    left, right = (
        profiles.select(key, F.struct("*").alias(side)) for side in ("one", "other")
    )
    probability = _match_probability(fields, record_count)

    # Prune patterns by an upper bound: the other record can only raise a fuzzy match's frequency, so
    # no pair with exactly this pattern scores higher than either record does against itself.
    patterns = _explode_match_patterns(left, fields, identifying_sets).withColumn(
        "other", F.col("one")
    )
    pairs = _generate_candidate_pairs(
        patterns.where(probability >= threshold), neighbours, key, fields
    )
    pairs = lookup(
        lookup(pairs, left, key), right.withColumnRenamed(key, "anchor"), "anchor"
    )
    compared = pairs.withColumns(
        {_outcome_column_name(field): _compare(field) for field in fields}
    )
    scored = compared.select(key, "anchor", probability.alias("probability"))
    return scored.where(F.col("probability") >= threshold)


def _unpivot_fields(
    records: DataFrame, key: str, fields: Sequence[MatchField]
) -> DataFrame:
    entries = (
        F.struct(
            F.lit(f.name).alias("field"),
            F.col(f.name).alias("value"),
            F.xxhash64(f.owner),
        )
        for f in fields
    )
    return records.select(key, F.inline(F.array(*entries))).toDF(
        key, "field", "value", "owner"
    )


def _find_edit_neighbours(
    value_counts: DataFrame, fields: Sequence[MatchField]
) -> DataFrame:
    """Pair each fuzzy field's `value` with every `neighbour` at edit distance 1 and its `owners`."""
    fuzzy_values = value_counts.where(
        F.col("field").isin([field.name for field in fields if field.near])
    )
    return find_spelling_neighbours(fuzzy_values, "value", ["field"]).select(
        "one.field",
        "one.value",
        F.col("other.value").alias("neighbour"),
        "other.owners",
    )


def _compute_value_frequencies(
    unpivoted: DataFrame,
    value_counts: DataFrame,
    neighbours: DataFrame,
    key: str,
    fields: Sequence[MatchField],
) -> DataFrame:
    """For each record and field, count the entities with the same value and with similar values."""
    neighbour_counts = neighbours.groupBy("field", "value").agg(
        F.sum("owners").alias("nearby")
    )
    value_counts = value_counts.join(neighbour_counts, ["field", "value"], "left")
    aggregates = (
        F.max(F.when(F.col("field") == field.name, F.col(count_col))).alias(
            f"{field.name}_{count_col}"
        )
        for field in fields
        for count_col in ("owners", "nearby")
    )
    return (
        lookup(unpivoted, value_counts, ["field", "value"])
        .groupBy(key)
        .agg(*aggregates)
    )


def _explode_match_patterns(
    records: DataFrame,
    fields: Sequence[MatchField],
    identifying_sets: Sequence[set[str]],
) -> DataFrame:
    """Explode each record into one row per identifying match pattern that its values allow."""
    possible_outcomes = (
        (_DIFFERENT, _SAME, _NEAR) if f.near else (_DIFFERENT, _SAME) for f in fields
    )
    patterns = []
    for outcomes in product(*possible_outcomes):
        pattern = dict(zip(fields, outcomes))
        agreeing_fields = {
            field.name for field in fields if pattern[field] != _DIFFERENT
        }
        if any(
            required_fields <= agreeing_fields for required_fields in identifying_sets
        ):
            patterns.append(
                F.struct(
                    *(F.lit(pattern[f]).alias(_outcome_column_name(f)) for f in fields)
                )
            )
    records = records.select("*", F.inline(F.array(*patterns)))
    for field in fields:
        outcome = F.col(_outcome_column_name(field))
        record = F.col("one")
        records = records.where((outcome != _SAME) | record[field.name].isNotNull())
        records = records.where(
            (outcome != _NEAR) | record[f"{field.name}_nearby"].isNotNull()
        )
    return records


def _generate_candidate_pairs(
    patterns: DataFrame, neighbours: DataFrame, key: str, fields: Sequence[MatchField]
) -> DataFrame:
    """Per pattern, pair each record with the minimum-key record of every compatible block."""
    outcome_cols = [_outcome_column_name(field) for field in fields]
    blocking_cols = [*outcome_cols, *(field.name for field in fields)]
    blocking_values = (
        F.when(F.col(_outcome_column_name(f)) != _DIFFERENT, F.col("one")[f.name])
        for f in fields
    )
    keyed_records = patterns.select(
        key, *outcome_cols, *(value.otherwise("") for value in blocking_values)
    )
    keyed_records = keyed_records.toDF(key, *blocking_cols)
    anchors = keyed_records.groupBy(*blocking_cols).agg(
        F.min(key).alias("anchor"), F.count("*").alias("n")
    )
    anchors = anchors.where(
        (F.col("n") > 1) | F.array_contains(F.array(*outcome_cols), _NEAR)
    )
    # Expand anchors to the spelling variants of each fuzzy field, so an equi-join finds the matches.
    for field in (field for field in fields if field.near):
        variants = neighbours.where(F.col("field") == field.name)
        join_keys = [field.name, _outcome_column_name(field)]
        variants = variants.select("value", F.lit(_NEAR), "neighbour").toDF(
            *join_keys, "neighbour"
        )
        anchors = lookup(anchors, variants, join_keys, "left")
        anchors = anchors.withColumn(field.name, F.coalesce("neighbour", field.name))
        anchors = anchors.drop("neighbour")
    pairs = lookup(keyed_records, anchors, blocking_cols).where(
        F.col(key) != F.col("anchor")
    )
    endpoints = F.greatest(key, "anchor").alias(key), F.least(key, "anchor").alias(
        "anchor"
    )
    return pairs.select(*endpoints).distinct()


def _outcome_column_name(field: MatchField) -> str:
    return f"{field.name}_outcome"


def _compare(field: MatchField) -> Column:
    left = F.col("one")[field.name]
    right = F.col("other")[field.name]
    is_fuzzy_match = F.lit(bool(field.near)) & (F.levenshtein(left, right, 1) == 1)
    return (
        F.when(left == right, _SAME).when(is_fuzzy_match, _NEAR).otherwise(_DIFFERENT)
    )


def _match_probability(fields: Sequence[MatchField], record_count: int) -> Column:
    odds = (
        math.prod(_likelihood_ratio(field, record_count) for field in fields)
        * DUPLICATES_PER_RECORD
        / record_count
    )
    return odds / (1 + odds)


def _likelihood_ratio(field: MatchField, record_count: int) -> Column:
    """Return the likelihood ratio of a pair's outcome, floored at the ratio for disagreement."""
    other_owners = F.greatest(F.col("one")[f"{field.name}_owners"] - 2, F.lit(0))
    neighbour_owners = F.greatest(
        *(F.col(side)[f"{field.name}_nearby"] for side in ("one", "other"))
    )
    exact_ratio = (
        field.same * record_count / (field.strangers + other_owners**field.crowding)
    )
    outcome = F.col(_outcome_column_name(field))
    agreement_ratio = F.when(outcome == _SAME, exact_ratio).when(
        outcome == _NEAR, field.near * record_count / neighbour_owners
    )
    return F.greatest(agreement_ratio, F.lit(1 - field.same - field.near))
