"""Exact deduplication that avoids skew by keeping the most frequent texts out of the shuffle.

Misra-Gries summaries identify candidate heavy-hitter digests. An exact count verifies them and
selects the id to keep for each. That result is broadcast, so their duplicates are resolved
map-side. Every other digest accounts for at most `1 / (counters + 1)` of the rows and is shuffled
as usual.

Texts are duplicates if they are identical after lowercasing A-Z, and null is treated as empty.
Text is never truncated before hashing. Empty input produces an empty result.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Hashable, Iterable, Iterator
from itertools import batched

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlake.llm.columns import lower_ascii, null_to_empty, row_hash, row_struct
from cartlake.llm.tasks import map_rows
from cartlake.workspace import materialize

# Bounds the broadcast to twice this many rows, at about 100 bytes each.
MAX_COUNTERS = 20_000


def text_digest(text: str) -> Column:
    """Return the 32-byte SHA-256 digest of the normalized text column."""
    return F.unhex(F.sha2(lower_ascii(null_to_empty(text)), 256))


def misra_gries(values: Iterable[Hashable], counters: int) -> Counter:
    """Compute a Misra-Gries frequency summary with at most `counters` entries.

    Each count is underestimated by at most `1 / (counters + 1)` of the total number of values.
    """
    summary = Counter()
    for batch in batched(values, 4 * counters):
        summary.update(batch)
        if len(summary) > counters:
            cutoff = heapq.nlargest(counters + 1, summary.values())[-1]
            summary = Counter(
                {value: n - cutoff for value, n in summary.items() if n > cutoff}
            )
    return summary


def find_heavy_hitters(digests: DataFrame, counters: int = MAX_COUNTERS) -> DataFrame:
    """Return each duplicated `digest` that accounts for over `1 / (counters + 1)` of the rows.

    There are at most `counters` results, each with its exact `group_size` and its largest `doc_id`
    as `keep_id`.
    """

    # Doubling the counters caps the undercount at half the threshold, so no heavy hitter is missed.
    def summarize_partition(rows: Iterator[tuple]) -> Iterable[tuple]:
        return misra_gries((digest for (digest,) in rows), 2 * counters + 1).items()

    threshold = digests.count() / (counters + 1)
    summaries = map_rows(
        digests.select("digest"), summarize_partition, "digest binary, seen long"
    )
    approx_counts = summaries.groupBy("digest").agg(F.sum("seen").alias("seen"))
    candidates = approx_counts.where(F.col("seen") > threshold / 2)
    exact_counts = (
        digests.join(F.broadcast(candidates), "digest", "left_semi")
        .groupBy("digest")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    )
    return materialize(exact_counts.where(F.col("group_size") > max(threshold, 1)))


def find_exact_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    counters: int = MAX_COUNTERS,
) -> DataFrame:
    """Return `doc_id`, `digest`, `keep_id`, `group_size` and `kept` for each input row.

    The largest id in each duplicate group is kept; a null id is kept only if the group has no
    other. Identical rows each count toward `group_size` and get the same result. Other columns are
    ignored.
    """
    digests = _compute_digests(docs, key, text)
    joined = digests.join(
        F.broadcast(find_heavy_hitters(digests, counters)), "digest", "left"
    )
    digest_window = Window.partitionBy("digest")
    infrequent_rows = joined.where(F.isnull("group_size")).withColumns(
        {
            "keep_id": F.max("doc_id").over(digest_window),
            "group_size": F.count("*").over(digest_window),
        }
    )
    all_rows = joined.where(F.isnotnull("group_size")).unionByName(infrequent_rows)
    is_kept = F.equal_null("doc_id", "keep_id").alias("kept")
    return all_rows.select("doc_id", "digest", "keep_id", "group_size", is_kept)


def drop_exact_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    counters: int = MAX_COUNTERS,
) -> DataFrame:
    """Deduplicate by text, keeping exactly one row (the largest id) with all its columns.

    Ties on id are broken by a hash of the row's content.
    """
    heavy_hitters = find_heavy_hitters(_compute_digests(docs, key, text), counters)
    rows = docs.select(
        text_digest(text).alias("digest"),
        F.struct(F.col(key).alias("id"), row_hash(docs, text)).alias("rank"),
        row_struct(docs).alias("row"),
    )
    candidates = rows.join(F.broadcast(heavy_hitters), "digest", "left").where(
        F.isnull("group_size") | F.equal_null("rank.id", "keep_id")
    )
    return (
        candidates.groupBy("digest")
        .agg(F.max_by("row", "rank").alias("row"))
        .select("row.*")
    )


def _compute_digests(docs: DataFrame, key: str, text: str) -> DataFrame:
    return materialize(
        docs.select(F.col(key).alias("doc_id"), text_digest(text).alias("digest"))
    )
