"""Queries that run each operator with production settings on a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.llm import (
    exact_dedup,
    html_templates,
    language_id,
    mixing,
    token_files,
    warc,
)
from cartlake.llm.decontamination import BenchmarkIndex, find_overlaps
from cartlake.llm.jaccard_join import find_near_duplicate_groups
from cartlake.llm.resharding import ShardedTable
from cartlake.llm.tokenizing import get_word_bpe_config
from cartlake.workspace import new_scratch_path

NUM_SHARDS = 8


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's article text using the template inferred from its host's pages."""
    pages = read_table(spark, data_dir, "pages")
    texts = html_templates.extract_text(pages, html_templates.infer_templates(pages))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return texts.select("page_id", "url", "text", n_chars, "has_template")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshard the table into eight shards of equal row count and return each document's location."""
    table = ShardedTable.of_files(read_table(spark, data_dir, "documents"))
    resharded = table.reshard(
        table.even_capacities(NUM_SHARDS, "rows"),
        "rows",
        new_scratch_path(spark, "shards"),
    )
    return resharded.read().select(
        "row.doc_id",
        "size",
        F.crc32(F.coalesce("row.text", F.lit(""))).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix the size of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    copy_counts = mixing.sample_copy_counts(docs, mixing.assign_cyclic_weights(docs))
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return copy_counts.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return each payload's size and digest."""
    pages = read_table(spark, data_dir, "pages")
    archives = warc.write_archives(pages, new_scratch_path(spark, "warc"))
    payload_size = F.length("payload").cast("long")
    payload_stats = {"payload_bytes": payload_size, "payload_digest": F.sha1("payload")}
    records = (
        warc.read_records(archives).withColumns(payload_stats).drop("payload", "url")
    )
    resolved = warc.resolve_revisits(records, *payload_stats)
    return resolved.select(
        "page_id", *payload_stats, "record_type", "refers_to", "problem"
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document overlaps the benchmark and a summary of the matched items."""
    index = BenchmarkIndex(read_table(spark, data_dir, "benchmark"))
    return find_overlaps(read_table(spark, data_dir, "documents"), index).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def token_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to token files, read them back and return per-document checksums."""
    docs = read_table(spark, data_dir, "documents")
    output_dir = new_scratch_path(spark, "tokens")
    token_files.write_tokens(docs, output_dir, get_word_bpe_config())
    return token_files.compute_checksums(spark, output_dir)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = F.equal_null(F.crc32(F.col("doc_id").cast("string")) % 4, F.lit(2))
    predictions = language_id.identify_languages(
        docs, language_id.train_language_model(docs.where(~is_held_out))
    )
    return predictions.select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col("lang").alias("lang_pred"),
        "score",
        F.size("mixture").alias("n_languages"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a Jaccard threshold of 0.8."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among those with identical text."""
    duplicates = exact_dedup.find_exact_duplicates(
        read_table(spark, data_dir, "documents")
    )
    digest = F.lower(F.hex("digest")).alias("text_sha256")
    return duplicates.select("doc_id", "keep_id", "group_size", "kept", digest)
