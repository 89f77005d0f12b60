"""Mix sources to target weights by systematic sampling, using only DataFrame operations.

Within each source, a running sum of expected copy counts assigns every document an interval. The
intervals are shifted by one random offset, and a document is emitted once per integer in its
interval. Documents are sorted by size, so a source's sampled word count differs from its target by
at most its longest document. Sums use exact decimals, so the sample is independent of partitioning.

Sizes are word counts, and null or empty texts have size 0. A null source is treated like any other.
Sources with no weight or no words are not sampled. Duplicate rows count as separate documents, ties
in size are broken by a seeded hash, and empty input produces an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.llm.columns import row_hash, row_struct, word_count
from cartlake.operators.joins import lookup
from cartlake.operators.ordered import sort_within_groups, add_row_number, running_sum
from cartlake.workspace import materialize

_EXACT_DECIMAL_TYPE = "decimal(22,12)"
_OFFSET_STEPS = 10**12


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of `scale` times the corpus word count, up to `max_epochs` per source."""

    scale: float = 1.0
    max_epochs: float = 3.0
    seed: int = 0
    key: str = "doc_id"
    text: str = "text"
    source: str = "source"


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float] = (1, 2, 3), source: str = "source"
) -> DataFrame:
    """Assign the weights in `cycle` round-robin to the sources in code point order, nulls last."""
    sources = docs.select(F.col(source).alias("source")).distinct()
    numbered = add_row_number(sources, [F.asc_nulls_last("source")], "number")
    cycle_index = ((F.col("number") - 1) % len(cycle)).cast("int")
    return numbered.select(
        "source", F.get(F.lit(list(map(float, cycle))), cycle_index).alias("weight")
    )


def compute_source_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add a `target` word count to each source, based on its `source_size` and `weight`.

    The shortfall from sources capped at `max_epochs` is redistributed to the others by weight until
    no source exceeds its limit. Only aggregates are collected to the driver.
    """
    limit = F.col("source_size") * float(config.max_epochs)
    weight = F.col("weight")
    words_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = limit <= weight * words_per_weight
        total_words, capped_words, uncapped_weight, num_capped = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, limit).otherwise(0.0)),
            F.sum(F.when(~is_capped, weight)),
            F.count_if(is_capped),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(limit, weight * words_per_weight)
            )
        words_per_weight = max(
            words_per_weight,
            (config.scale * total_words - capped_words) / uncapped_weight,
        )
        prev_num_capped = num_capped


def sample_copy_counts(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Sample the number of copies of each row in the mix, given a `weight` for each `source`.

    Returns `doc_id`, `row_hash`, `source`, `size`, `source_size`, `target` and `copies`.
    """
    doc_sizes = materialize(
        docs.select(
            *_row_identity_columns(docs, config),
            _null_safe_key(config.source),
            word_count(config.text).alias("size"),
        )
    )
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    source_weights = weights.groupBy(_null_safe_key("source")).agg(
        F.sum("weight").alias("weight")
    )
    sources = source_sizes.join(source_weights, "source", "left").withColumn(
        "weight", F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    )
    targets = compute_source_targets(materialize(sources), config)

    epochs = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    with_expected = lookup(doc_sizes, targets, "source").withColumn(
        "expected", epochs.cast(_EXACT_DECIMAL_TYPE)
    )
    sort_keys = ["size", F.xxhash64(F.lit(config.seed), "doc_id"), "doc_id", "row_hash"]
    intervals = (
        sort_within_groups(with_expected, ["source"], sort_keys)
        .measure(end=running_sum("expected"))
        .rows()
    )

    offset = (
        F.pmod(F.xxhash64(F.lit(config.seed), "source"), _OFFSET_STEPS) / _OFFSET_STEPS
    )
    end = F.col("end") + offset.cast(_EXACT_DECIMAL_TYPE)
    copies = (
        (F.floor(end) - F.floor(end - F.col("expected"))).cast("long").alias("copies")
    )
    source = F.col("source.name").alias("source")
    return intervals.select(
        "doc_id", "row_hash", source, "size", "source_size", "target", copies
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return the rows of `docs`, unchanged, each repeated by its sampled copy count."""
    copy_counts = sample_copy_counts(docs, weights, config).where("copies > 0")
    copy_counts = copy_counts.select(
        F.struct("doc_id", "row_hash").alias("identity"), "copies"
    )
    rows = docs.select(
        F.struct(*_row_identity_columns(docs, config)), row_struct(docs)
    ).toDF("identity", "row")
    sampled = copy_counts.join(rows.dropDuplicates(["identity"]), "identity")
    return sampled.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )


def _row_identity_columns(docs: DataFrame, config: MixConfig) -> list[Column]:
    return [
        F.col(config.key).alias("doc_id"),
        row_hash(docs, config.text).alias("row_hash"),
    ]


def _null_safe_key(source: str) -> Column:
    """Wrap the source column in a struct so that nulls match each other in joins."""
    return F.struct(F.col(source).cast("string").alias("name")).alias("source")
