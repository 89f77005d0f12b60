"""Fuzzy self-join on strings within edit distance 1, without an all-pairs comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.operators.copies import repartition_for_explode
from cartlake.operators.joins import lookup
from cartlake.workspace import materialize

# Strings are hashed in segments of this length to avoid rehashing a long string per character.
PIECE_LENGTH = 64

# Records with the same text are salted into chunks of about this size, each with its own join key.
RECORDS_PER_CHUNK = 256


def find_pairs_within_one_edit(
    records: DataFrame, key: str, text: str, group_cols: Sequence[str]
) -> DataFrame:
    """Return all pairs of records in the same group whose texts are within edit distance 1.

    An edit inserts, deletes or substitutes one code point. The result has `key_a` < `key_b`, the
    `group_cols` and the `distance`. Records with a null text or group are never matched. Cost
    scales with the total length of the distinct texts and the number of pairs found.
    """
    match_cols = [*group_cols, text]
    records = materialize(records.select(key, *match_cols).dropna())
    num_chunks = F.ceil(F.count("*") / RECORDS_PER_CHUNK).alias("_chunks")
    distinct_texts = materialize(
        records.groupBy(*match_cols).agg(
            F.min(key).alias("_id"), F.count("*").alias("_size"), num_chunks
        )
    )
    matches = _link_spellings(distinct_texts, text, group_cols)
    left = lookup(records, matches, match_cols).select(
        F.col(key).alias("_left"),
        "distance",
        "_other._id",
        F.explode(F.sequence(F.lit(0), F.col("_other._chunks") - 1)).alias("_chunk"),
    )
    right = lookup(records, distinct_texts, match_cols).withColumn(
        "_chunk", F.pmod(F.xxhash64(key), F.col("_chunks"))
    )
    return (
        repartition_for_explode(left, "_id", "_chunk")
        .join(right.hint("merge"), ["_id", "_chunk"])
        .where((F.col("distance") == 1) | (F.col("_left") < F.col(key)))
        .select(
            F.least("_left", key).alias("key_a"),
            F.greatest("_left", key).alias("key_b"),
            *group_cols,
            "distance",
        )
    )


def find_spelling_neighbours(
    distinct_texts: DataFrame, text: str, group_cols: Sequence[str]
) -> DataFrame:
    """Return same-group row pairs at edit distance 1 as `one` and `other`, in both directions.

    Input rows must be unique by text and group. Each text has a bounded number of neighbours, so
    the output grows linearly with the input, unlike the record-level pairs.
    """
    id_hashes = F.xxhash64(*group_cols, text), F.xxhash64(F.lit(1), text, *group_cols)
    keyed_texts = distinct_texts.dropna(subset=[*group_cols, text]).select(
        *group_cols,
        text,
        F.struct(*id_hashes).alias("_id"),
        F.struct("*").alias("_row"),
    )
    keyed_texts = materialize(keyed_texts)
    pairs = _verify_candidates(
        _candidate_pairs(keyed_texts, text, group_cols), keyed_texts, text, group_cols
    )
    sides = [F.col("_row"), F.col("_other._row")]
    directed_pairs = (
        F.struct(left.alias("one"), right.alias("other"))
        for left, right in (sides, sides[::-1])
    )
    return pairs.select(F.inline(F.array(*directed_pairs)))


def _link_spellings(
    distinct_texts: DataFrame, text: str, group_cols: Sequence[str]
) -> DataFrame:
    """Match texts to an `_other` at edit distance 1, and to themselves if several records share them."""
    self_pairs = distinct_texts.where("_size > 1").select("_id", "_id", F.lit(1))
    candidates = _candidate_pairs(distinct_texts, text, group_cols).union(self_pairs)
    distance = (F.col(text) != F.col("_other")[text]).cast("int").alias("distance")
    return _verify_candidates(candidates, distinct_texts, text, group_cols).select(
        *group_cols, text, "_other", distance
    )


def _verify_candidates(
    candidates: DataFrame,
    distinct_texts: DataFrame,
    text: str,
    group_cols: Sequence[str],
) -> DataFrame:
    other_texts = distinct_texts.select(
        F.col("_id").alias("_other_id"), F.struct("*").alias("_other")
    )
    # Candidates only share a hash, so verify them against the actual strings. With the edit position
    # known this takes linear time, which `levenshtein` does not, even with a threshold.
    left, right = F.col(text), F.col("_other")[text]
    left_variant = _remove_char_at(left, F.col("cut"))
    right_variant = _remove_char_at(right, F.col("cut"))
    is_match = (
        (left_variant == right_variant)
        | (left_variant == right)
        | (left == right_variant)
    )
    same_group = F.struct(*group_cols) == F.struct(
        *(F.col("_other")[g].alias(g) for g in group_cols)
    )
    pairs = lookup(lookup(candidates, distinct_texts, "_id"), other_texts, "_other_id")
    return pairs.where(is_match & same_group)


def _candidate_pairs(
    distinct_texts: DataFrame, text: str, group_cols: Sequence[str]
) -> DataFrame:
    """Return pairs whose hashes match after deleting position `cut` from both texts or the longer one."""
    distinct_texts = repartition_for_explode(
        distinct_texts.select("_id", text, *group_cols), "_id"
    )
    segment, position = F.col("piece"), F.col("place")
    deletion_signatures = (
        _pieces(distinct_texts, text, group_cols, missing=0)
        .withColumn(
            "place",
            F.explode(F.sequence(F.lit(1), F.greatest(F.length(segment), F.lit(1)))),
        )
        .select(
            "_id",
            F.xxhash64("context", _remove_char_at(segment, position)),
            F.col("_start") + position - 1,
        )
    )
    full_signatures = _pieces(distinct_texts, text, group_cols, missing=1).select(
        "_id", F.xxhash64("context", segment), F.lit(None)
    )
    # Force a sort-merge join: Spark underestimates the size after explode and might broadcast this.
    signatures = (
        deletion_signatures.union(full_signatures)
        .toDF("_id", "signature", "cut")
        .hint("merge")
    )
    same_position = F.coalesce(F.col("a.cut") == F.col("b.cut"), F.lit(True))
    return (
        signatures.alias("a")
        .join(signatures.alias("b"), "signature")
        .where((F.col("a._id") < F.col("b._id")) & same_position)
        .groupBy("a._id", F.col("b._id").alias("_other_id"))
        .agg(F.min(F.coalesce("a.cut", "b.cut")).alias("cut"))
    )


def _pieces(
    distinct_texts: DataFrame, text: str, group_cols: Sequence[str], missing: int
) -> DataFrame:
    """Return each segment (`piece`) with a hash of the rest, assuming it lacks `missing` characters."""
    length = F.greatest(F.length(text) + missing, F.lit(1))
    starts = F.sequence(F.lit(1), length, F.lit(PIECE_LENGTH))
    start = F.col("_start")
    width = PIECE_LENGTH - missing
    prefix = F.substr(text, F.lit(1), start - 1)
    suffix = F.substr(text, start + width)
    return distinct_texts.withColumn("_start", F.explode(starts)).select(
        "_id",
        "_start",
        F.xxhash64(*group_cols, prefix, suffix).alias("context"),
        F.substr(text, start, F.lit(width)).alias("piece"),
    )


def _remove_char_at(text: Column, position: Column) -> Column:
    return F.overlay(text, F.lit(""), position, 1)
