"""Pipeline that turns raw documents into token files for training.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT

Each stage consumes the full output of the previous one. Results are written to Parquet and read
back, so no stage is recomputed after executor loss, and an interrupted run resumes after the last
completed stage. Token files are written to a `tokens-*` directory alongside the stage outputs.
"""

from __future__ import annotations

import argparse
import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.llm import decontamination, jaccard_join, language_id, mixing, token_files
from cartlake.llm.queries import read_table
from cartlake.llm.tokenizing import get_word_bpe_config
from cartlake.session import build_session
from cartlake.sources.storage import Storage
from cartlake.workspace import new_scratch_path


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that aren't predominantly in one of the languages in the training labels."""
    return language_id.filter_by_language(docs, language_id.train_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near duplicates."""
    return jaccard_join.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with 5% or more overlap with the benchmark."""
    index = decontamination.BenchmarkIndex(read_table(spark, sf_dir, "benchmark"))
    return decontamination.drop_contaminated(docs, index)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample sources to their target weights. Repeated documents keep their ID."""
    return mixing.mix_sources(docs, mixing.assign_cyclic_weights(docs))


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the token files and return each document's position and checksum, plus the output `folder`."""
    tokens_dir = (
        f"{output}/tokens-{uuid.uuid4().hex}"
        if output
        else new_scratch_path(spark, "tokens")
    )
    token_files.write_tokens(docs, tokens_dir, get_word_bpe_config())
    return token_files.compute_checksums(spark, tokens_dir).withColumn(
        "folder", F.lit(tokens_dir)
    )


STAGES = [
    ("language_id", identify_languages),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the stages on `documents`, writing each result to its own directory under `output`.

    Stages already completed in `output` are skipped. Raises `FileExistsError` if `output` was created
    from different input files. `output` defaults to a new path in the shared directory.
    """
    output = output or new_scratch_path(spark, "corpus")
    storage = Storage(spark, output)
    docs = read_table(spark, sf_dir, "documents")
    fingerprint = "".join(
        _fingerprint_table_files(spark, sf_dir, name)
        for name in ("documents", "benchmark")
    )
    if not storage.exists(marker_path := f"{output}/inputs.txt"):
        storage.create_text(marker_path, fingerprint)
    elif storage.read_text(marker_path) != fingerprint:
        raise FileExistsError(
            f"{output} holds the stages of other input files; name a new folder"
        )
    for name, stage in STAGES:
        stage = partial(stage, output=output) if stage is write_tokens else stage
        final_path = f"{output}/{name}"
        temp_path = f"{output}/draft-{uuid.uuid4().hex}"
        if not storage.exists(final_path):
            stage(spark, docs, sf_dir).write.parquet(temp_path)
            storage.rename(temp_path, final_path)
        docs = spark.read.parquet(final_path)
    return docs


def _fingerprint_table_files(spark: SparkSession, sf_dir: str, name: str) -> str:
    """Return a one-line fingerprint of the path, size and modification time of a table's non-empty files."""
    df = read_table(spark, sf_dir, name)
    metadata = df.metadataColumn("_metadata")
    file_hash = F.xxhash64(
        metadata["file_path"], metadata["file_size"], metadata["file_modification_time"]
    )
    file_hashes_df = df.select(file_hash.alias("version")).distinct()
    file_count, digest = file_hashes_df.agg(
        F.count("*"), F.hex(F.bit_xor("version"))
    ).first()
    return f"{name}: {file_count} files, digest {digest}\n"


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Turn raw documents into token files.")
    parser.add_argument(
        "data_dir", help="holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="receives a folder for each stage")
    arguments = parser.parse_args()
    index = run(build_session(), arguments.data_dir, arguments.output)
    index.groupBy("folder").agg(F.count("*"), F.sum("n_tokens")).show(truncate=False)
