"""A blocked Bloom filter stored as a DataFrame, so that building and probing are both distributed.

Each id sets two bits in each of the four words of one block (Putze et al., "Cache-, Hash- and
Space-Efficient Bloom Filters", 2007). At 16 bits per id, the false positive rate is about 1 in 750.

A hash filter (the `sieve` parameter) is a Bloom filter of bounded size, which is broadcast to select
the rows that an exact step has to shuffle. Its false positive rate rises as it fills, but it has no
false negatives.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.operators.joins import lookup, union_all

IDS_PER_BLOCK = 16

# An 8 MB bit array. With four million hashes, the false positive rate is under 1%.
SIEVE_WORDS = 1 << 20

_WORD_COLS = ("word_0", "word_1", "word_2", "word_3")


def build_bloom_filter(rows: DataFrame, key: str, capacity: int) -> DataFrame:
    """Build a Bloom filter over column `key`, sized for `capacity` distinct values."""
    num_blocks = max(1, math.ceil(capacity / IDS_PER_BLOCK))
    words = [F.bit_or(mask).alias(word) for word, mask in _word_masks(key).items()]
    bloom_filter = rows.groupBy(_block_index(key, num_blocks).alias("block")).agg(
        *words
    )
    return bloom_filter.withColumn("blocks", F.lit(num_blocks).cast("long"))


def filter_definitely_absent(
    rows: DataFrame, key: str, bloom_filter: DataFrame
) -> DataFrame:
    """Return the rows whose `key` is definitely not among the values the filter was built from."""
    first_block = bloom_filter.select("blocks").first()
    if first_block is None:
        return rows
    bits_set = (
        F.col(word).bitwiseAND(mask).eqNullSafe(mask)
        for word, mask in _word_masks(key).items()
    )
    probes = rows.withColumn("block", _block_index(key, first_block.blocks))
    joined = lookup(probes, bloom_filter, "block", "left")
    return joined.where(~reduce(operator.and_, bits_set)).select(*rows.columns)


def build_hash_filter(hashes: DataFrame) -> DataFrame:
    """Build a hash filter from a single column of 64-bit hashes."""
    by_word = hashes.toDF("_hash").groupBy(_word_number().alias("_word_number"))
    return by_word.agg(F.bit_or(_hash_filter_mask()).alias("_word"))


def merge_hash_filters(hash_filters: Sequence[DataFrame]) -> DataFrame:
    """Return the union of the hash filters, which matches anything that one of them matches."""
    if len(hash_filters) == 1:
        return hash_filters[0]
    return (
        union_all(hash_filters)
        .groupBy("_word_number")
        .agg(F.bit_or("_word").alias("_word"))
    )


def find_duplicate_hashes(rows: DataFrame, value: Column) -> DataFrame:
    """Return, as `hash`, each `value` shared by multiple rows. Only the hashes are shuffled."""
    return rows.groupBy(value.alias("hash")).count().where("count > 1").drop("count")


def flag_possible_matches(
    rows: DataFrame,
    sieve: DataFrame,
    flag_col: str,
    *hashes: Column,
    also: Column | None = None,
) -> DataFrame:
    """Add `flag_col`, which is true if any of `hashes` may be in the filter or `also` is true."""
    flagged = rows.withColumn(
        flag_col, F.lit(False) if also is None else also.eqNullSafe(True)
    )
    mask = _hash_filter_mask()
    is_possible_match = F.col(flag_col) | F.col("_word").bitwiseAND(mask).eqNullSafe(
        mask
    )
    for hash_expr in hashes:
        probes = flagged.withColumn("_hash", hash_expr).withColumn(
            "_word_number", _word_number()
        )
        joined = probes.join(F.broadcast(sieve), "_word_number", "left")
        flagged = joined.select(*rows.columns, is_possible_match.alias(flag_col))
    return flagged


def split_by_hash_filter(
    rows: DataFrame, sieve: DataFrame, *hashes: Column, also: Column | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the rows where any of `hashes` may be in the filter or `also` is true, and the rest."""
    flagged = flag_possible_matches(rows, sieve, "_caught", *hashes, also=also)
    return flagged.where("_caught").drop("_caught"), flagged.where("NOT _caught").drop(
        "_caught"
    )


def _word_number() -> Column:
    return F.pmod(F.shiftright("_hash", 24), SIEVE_WORDS)


def _hash_filter_mask() -> Column:
    return F.expr(
        " | ".join(f"shiftleft(1L, int((_hash >> {6 * i}) & 63))" for i in range(4))
    )


def _block_index(key: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), blocks)


def _word_masks(key: str) -> dict[str, Column]:
    def bit_mask(index: int) -> Column:
        # Each bit position comes from six bits of a second hash.
        position = F.shiftright(F.xxhash64(F.lit("bits"), key), 6 * index).bitwiseAND(
            63
        )
        return F.call_function("shiftleft", F.lit(1).cast("long"), position.cast("int"))

    return {
        word: bit_mask(2 * i).bitwiseOR(bit_mask(2 * i + 1))
        for i, word in enumerate(_WORD_COLS)
    }
