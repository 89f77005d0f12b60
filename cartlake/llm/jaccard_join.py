"""Near-duplicate detection using an exact Jaccard self-join on parity sketches.

1. Prefilter: sketch every text in each of its size bands. A text with more unique blocks than the
   allowed difference cannot have a match, so one aggregation eliminates most of a corpus.
2. Prefix filter: deduplicate the remaining shingle sets and keep only the rarest blocks of each,
   just enough for the pigeonhole principle to guarantee a shared block with every match.
3. First pass: group the sets by their centre (a representative set) and compare them within tiles.
   This connects a cluster of near-duplicates of any size with linear work.
4. Second pass: for blocks whose sets still span several components, compare all pairs of tiles
   except those that are already connected. This finds every edge needed to connect the components.

Candidate pairs are never materialized as rows. Each task compares at most two tiles, first by bit
sketch and then exactly, and emits at most one edge per set. Shingles are compared by 64-bit hash.

Null or blank texts have no shingles and match nothing. Texts are never truncated. Rows that share
an id, including null, are treated as one document with the maximum of their texts. A document with
a null id matches nothing. Empty input produces an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from cartlake.llm.columns import row_hash, unique_column_name, utf8
from cartlake.llm.parity_sketch import SimilarityConfig
from cartlake.llm.tasks import chunk_by_weight, map_batches, map_rows, iter_batch_rows
from cartlake.operators.graphs import connected_components
from cartlake.operators.joins import lookup
from cartlake.workspace import release_materialized, materialize

_KEYS_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class TilingConfig:
    """Target tile size. Limits memory use per task without affecting the result."""

    sets: int = 256
    shingles: int = 1 << 20

    def needed(self, condition: Column) -> Column:
        """Return an aggregate for the number of tiles needed by the rows matching `condition`."""
        total_shingles = F.sum(F.when(condition, F.col("size")))
        return F.ceil(
            F.greatest(
                F.count_if(condition) / self.sets, total_shingles / self.shingles
            )
        )


def find_near_duplicate_groups(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    similarity: SimilarityConfig = SimilarityConfig(),
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return each `doc_id` with `n_shingles` and `component_id`, the minimum id in its group."""
    texts = docs.select(F.col(key).cast("long"), utf8(text)).toDF("id", "text")
    prefiltered = _prefilter_shingle_sets(texts, similarity)
    candidates = prefiltered.where(F.isnotnull("digest"))
    sets = materialize(
        candidates.groupBy("digest", "size").agg(
            F.min("id").alias("id"), F.any_value("shingles").alias("shingles")
        )
    )
    postings = _select_rarest_blocks(sets, similarity)
    nodes = sets.select("id", "digest")
    initial_edges = _compare(
        _assign_tiles_by_centre(postings, tiling), sets, similarity
    )
    labels = materialize(
        connected_components(nodes, initial_edges, "label").select("id", "label")
    )
    cross_edges = _compare(
        _assign_cross_component_tiles(postings, labels, tiling), sets, similarity
    )
    components = connected_components(nodes, labels.union(cross_edges), "label").drop(
        "id"
    )
    release_materialized(postings, labels)

    clustered = lookup(candidates, components, "digest").select("id", "size", "label")
    singletons = prefiltered.where(F.isnull("digest")).select(
        "id", "size", F.col("id").alias("label")
    )
    return clustered.union(singletons).toDF("doc_id", "n_shingles", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    similarity: SimilarityConfig = SimilarityConfig(),
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Keep the row with the minimum id in each near-duplicate group, preserving all columns."""
    groups = find_near_duplicate_groups(docs, key, text, similarity, tiling)
    duplicate_ids = materialize(groups.where("doc_id != component_id").select("doc_id"))
    rank_col = unique_column_name(docs, "rank")
    id_window = Window.partitionBy(key).orderBy(F.desc(text), row_hash(docs, text))
    rows = (
        docs.withColumn(rank_col, F.row_number().over(id_window))
        .where(F.col(rank_col) == 1)
        .drop(rank_col)
    )
    return rows.join(duplicate_ids, rows[key] == duplicate_ids["doc_id"], "left_anti")


def _generate_blocking_keys(
    rows: DataFrame,
    shingles: Callable[[bytes], np.ndarray],
    similarity: SimilarityConfig,
) -> DataFrame:
    """Expand (id, content) rows into one row per blocking `key` in each `band`.

    `blocks` is the id's key count in that band, and `allowed` is the maximum number of those keys
    that a matching set may lack.
    """

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketches = (
            (keys, doc_id, band, len(keys), max_diff)
            for doc_id, content in iter_batch_rows(batches)
            for band, max_diff, keys in similarity.block_keys(shingles(content))
        )
        for chunk in chunk_by_weight(
            sketches, lambda sketch: len(sketch[0]), _KEYS_PER_BATCH
        ):
            keys, ids, bands, counts, max_diffs = zip(*chunk)
            repeated = [
                np.repeat(values, counts) for values in (ids, bands, counts, max_diffs)
            ]
            yield pa.record_batch([np.concatenate(keys), *repeated], names=column_names)

    column_names = ["key", "id", "band", "blocks", "allowed"]
    return map_batches(
        rows, sketch_batches, ", ".join(f"{name} long" for name in column_names)
    )


def _unpack_shingles(shingles: bytes) -> np.ndarray:
    return np.frombuffer(shingles, np.uint64)


def _prefilter_shingle_sets(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each id's set `size`, plus its `shingles` and `digest` if it could have a match."""
    unique_block_counts = materialize(
        _generate_blocking_keys(
            texts.where(F.isnotnull("id")), similarity.shingles, similarity
        )
        .groupBy("key", "band")
        .agg(F.count("*").alias("holders"), F.min("id").alias("id"))
        .where("holders = 1")
        .groupBy("id", "band")
        .count()
    )

    def build_shingle_sets(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, raw, counts in rows:
            shingles, unique_counts = similarity.shingles(raw), dict(counts or ())
            bands = similarity.bands(len(shingles)) if doc_id is not None else {}
            if any(
                unique_counts.get(band, 0) <= max_diff
                for band, max_diff in bands.items()
            ):
                yield doc_id, len(shingles), xxh3_128_digest(
                    shingles
                ), shingles.tobytes()
            else:
                yield doc_id, len(shingles), None, None

    counts_by_band = F.map_from_entries(
        F.collect_list(F.struct("band", "count"))
    ).alias("counts")
    documents = texts.groupBy("id").agg(
        F.max("text").alias("text"), F.count("*").alias("rows")
    )
    with_counts = documents.join(
        unique_block_counts.groupBy("id").agg(counts_by_band), "id", "left"
    )
    # Counts for a duplicated id combine several texts, so they can't be used to rule out a match.
    with_counts = with_counts.select(
        "id", "text", F.when(F.col("rows") == 1, F.col("counts")).alias("own")
    )
    schema = "id long, size long, digest binary, shingles binary"
    return materialize(map_rows(with_counts, build_shingle_sets, schema))


def _select_rarest_blocks(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the shared keys among each set's `allowed + 1` rarest, with each key's `centre`.

    All sets rank keys in the same order, so two matching sets both keep their rarest common key.
    Among the sets that keep a key, the centre is the one with the fewest unique blocks, since it is
    the most likely to match the others.
    """
    blocks = _generate_blocking_keys(
        sets.select("id", "shingles"), _unpack_shingles, similarity
    )
    shared_blocks = lookup(
        blocks, blocks.groupBy("key").count().where("count > 1"), "key"
    )
    sketch_window = Window.partitionBy("id", "band")
    ranked = shared_blocks.withColumns(
        {
            "unshared": F.col("blocks") - F.count("*").over(sketch_window),
            "rank": F.row_number().over(sketch_window.orderBy("count", "key")),
        }
    )
    rarest = ranked.where("unshared + rank <= allowed + 1")
    prefix_keys = materialize(rarest.select("key", "id", "unshared"))
    centres = prefix_keys.groupBy("key").agg(
        F.min(F.struct("unshared", "id")).alias("centre"), F.count("*").alias("holders")
    )
    postings = lookup(prefix_keys, centres.where("holders > 1"), "key").select(
        "key", "id", "centre"
    )
    postings = materialize(postings.join(sets.select("id", "size"), "id"))
    release_materialized(prefix_keys)
    return postings


def _tile_id(num_tiles: Column) -> Column:
    return F.pmod(F.xxhash64("id"), num_tiles)


def _assign_tiles_by_centre(postings: DataFrame, tiling: TilingConfig) -> DataFrame:
    """Assign each set to one tile of its best centre's group, and copy the centre to every tile."""
    best_centres = postings.groupBy("id", "size").agg(
        F.min("centre")["id"].alias("group")
    )
    members = best_centres.where(F.col("id") != F.col("group"))
    tile_counts = members.groupBy("group").agg(
        tiling.needed(F.lit(True)).alias("tiles")
    )
    assignments = lookup(members, tile_counts, "group").select(
        "id", "group", _tile_id(F.col("tiles"))
    )
    centres = tile_counts.select(
        F.col("group").alias("id"),
        "group",
        F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)),
    )
    return (
        assignments.union(centres)
        .toDF("id", "group", "task")
        .withColumn("label", F.col("id"))
    )


def _assign_cross_component_tiles(
    postings: DataFrame, labels: DataFrame, tiling: TilingConfig
) -> DataFrame:
    """Assign tasks so that any two sets with a shared key but different labels are compared.

    Keys are grouped by the component of their centre. Members outside that component go in the
    group's first (outer) tiles, which are paired with every other tile. The inner tiles are already
    connected, so they don't need to be paired with each other.
    """
    labelled = postings.join(labels, "id")
    centre_label = F.when(F.col("id") == F.col("centre.id"), F.col("label"))
    cross_component_keys = (
        labelled.groupBy("key")
        .agg(
            F.max(centre_label).alias("group"),
            (F.min("label") < F.max("label")).alias("divided"),
        )
        .where("divided")
    )
    members = lookup(labelled, cross_component_keys, "key").select(
        "group", "id", "size", "label"
    )
    members = materialize(members.distinct())
    is_outside = F.col("label") != F.col("group")
    tile_counts = members.groupBy("group").agg(
        tiling.needed(is_outside).alias("outer"),
        tiling.needed(~is_outside).alias("inner"),
    )
    num_outer = F.col("outer")
    num_inner = F.col("inner")
    tile_id = F.when(is_outside, _tile_id(num_outer)).otherwise(
        num_outer + _tile_id(num_inner)
    )
    paired_tiles = F.sequence(
        F.lit(0), F.when(is_outside, num_outer + num_inner).otherwise(num_outer) - 1
    )
    assignments = lookup(members, tile_counts, "group").withColumn("own", tile_id)
    assignments = assignments.withColumn("other", F.explode(paired_tiles)).where(
        "own != other"
    )
    task_id = F.least("own", "other") * (num_outer + num_inner) + F.greatest(
        "own", "other"
    )
    return assignments.select("id", "group", task_id.alias("task"), "label")


def _compare(
    placed: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare the sets assigned to each (`group`, `task`) and return edges between their labels."""

    def find_edges(task: pa.Table) -> pa.Table:
        labels = task["label"].to_numpy()
        merged = similarity.merge_labels(
            labels, list(map(_unpack_shingles, task["shingles"].to_pylist()))
        )
        changed = labels != merged
        return pa.table({"label": labels[changed], "merged": merged[changed]})

    with_shingles = lookup(placed, sets.select("id", "shingles"), "id")
    return with_shingles.groupBy("group", "task").applyInArrow(
        find_edges, "label long, merged long"
    )
