"""Store token ids as fixed-length sequences in Arrow files for random access during training.

Documents are tokenized in id order, each followed by an end-of-document (EOD) token, and the token
stream is split into sequences. Files use the Arrow IPC file format: uncompressed record batches
indexed by a footer. `input_ids` and `attention_mask` are fixed-size lists, so every sequence is a
zero-copy view of the memory-mapped file. Only the last sequence of each file is padded.
`document_ends` records which documents end in a sequence and at what offset, because the EOD id may
also occur as a regular token.

Null or empty text produces only the EOD token, and long text spans as many sequences as needed.
Rows with duplicate ids are all written, ordered by text hash, and null ids sort first. Other
columns are ignored. An empty table produces a manifest with no files.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.llm.columns import utf8
from cartlake.llm.files import (
    qualify_path,
    create,
    read_manifest_records,
    make_part_filename,
    repartition_by_file,
    open_file,
    read_manifest,
    save_manifest,
)
from cartlake.llm.tasks import chunk_by_weight, map_rows
from cartlake.llm.tokenizing import Encoder, TokenizerConfig
from cartlake.operators.ordered import sort_within_groups, running_sum
from cartlake.workspace import materialize

_MAX_OPEN_FILES = 128


@dataclass(frozen=True)
class TokenFileLayout:
    sequence_length: int = 2048
    sequences_per_batch: int = 256
    tokens_per_file: int = 1 << 28
    pad_id: int = 0


def write_tokens(
    docs_df: DataFrame,
    folder: str,
    config: TokenizerConfig,
    layout: TokenFileLayout = TokenFileLayout(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize `docs_df` into a new `folder` on shared storage and return the manifest.

    The manifest lists each file's `path`, its `tokens` and `sequences` counts, and its global
    offsets `first_token` and `first_sequence`. Token ids are stored as uint16 if the vocabulary
    fits, otherwise as uint32.
    """
    spark = docs_df.sparkSession
    tokenizer = config.load()
    folder = qualify_path(spark, folder)
    tokenizer_broadcast = spark.sparkContext.broadcast(tokenizer.to_str())
    max_token_id = max(*tokenizer.get_vocab().values(), config.end_id, layout.pad_id)
    token_dtype = np.dtype(np.uint16 if max_token_id < 1 << 16 else np.uint32)

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        documents = Encoder(tokenizer_broadcast.value, config, token_dtype).documents(
            rows
        )
        chunks = chunk_by_weight(
            documents, lambda document: len(document[1]), layout.tokens_per_file
        )
        for file_index, chunk in enumerate(chunks):
            filename = make_part_filename(file_index, ".arrow")
            num_tokens = _write_token_file(
                f"{folder}/{filename}", chunk, layout, token_dtype
            )
            yield filename, num_tokens, -(-num_tokens // layout.sequence_length)

    # Break ties by input partition id so that rows with the same id still spread across tasks.
    texts_df = docs_df.select(F.col(id_col).cast("long"), utf8(text_col)).toDF(
        "doc_id", "text"
    )
    sort_keys = ["doc_id", F.xxhash64("text")]
    sorted_df = texts_df.withColumn("split", F.spark_partition_id()).repartitionByRange(
        *sort_keys, "split"
    )
    sorted_df = sorted_df.sortWithinPartitions(*sort_keys).drop("split")
    files_df = materialize(
        map_rows(sorted_df, write_partition, "name string, tokens long, sequences long")
    )
    running_totals = sort_within_groups(files_df, [], ["name"]).measure(
        first_token=running_sum("tokens"), first_sequence=running_sum("sequences")
    )
    start_offsets = {
        "first_token": F.col("first_token") - F.col("tokens"),
        "first_sequence": F.col("first_sequence") - F.col("sequences"),
    }
    save_manifest(running_totals.rows().withColumns(start_offsets), folder)
    return read_manifest(spark, folder)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stored document's `doc_id`, global token offset `start`, `n_tokens` and `ids`.

    `ids` holds little-endian unsigned 32-bit integers and includes the EOD token.
    """

    def read_partition(files: Iterator[tuple]) -> Iterator[tuple]:
        for path, offset in files:
            with TokenFile(path) as token_file:
                for doc_id, ids in token_file.documents():
                    yield doc_id, offset, len(ids), ids.astype("<u4").tobytes()
                    offset += len(ids)

    files_df = repartition_by_file(
        read_manifest(spark, folder).select("path", "first_token")
    )
    return map_rows(
        files_df, read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def compute_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Return the output of `read_documents` with `ids` replaced by its CRC-32, `ids_crc32`."""
    return (
        read_documents(spark, folder)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


class TokenFile:
    """Random-access reader for the sequences in one token file, for use by a data loader."""

    def __init__(self, path: str):
        self._source = open_file(path)
        self._reader = pa.ipc.open_file(self._source)
        self._per_batch = int(self._reader.schema.metadata[b"sequences_per_batch"])
        last_batch_index = self._reader.num_record_batches - 1
        self._length = (
            last_batch_index * self._per_batch
            + self._reader.get_batch(last_batch_index).num_rows
        )

    def __enter__(self) -> TokenFile:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._source.close()

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, number: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return zero-copy views of a sequence's token ids and attention mask."""
        batch_index, row_index = divmod(range(len(self))[number], self._per_batch)
        batch = self._reader.get_batch(batch_index)
        return (
            batch["input_ids"][row_index].values.to_numpy(),
            batch["attention_mask"][row_index].values,
        )

    def documents(self) -> Iterator[tuple[int | None, np.ndarray]]:
        """Yield each document's id and token ids, in order."""
        pending_parts = []
        for batch in map(
            self._reader.get_batch, range(self._reader.num_record_batches)
        ):
            ids = batch["input_ids"].flatten().to_numpy()
            start = 0
            sequence_length = batch["input_ids"].type.list_size
            for row_index, doc_ends in enumerate(batch["document_ends"].to_pylist()):
                for document in doc_ends:
                    end = row_index * sequence_length + document["end"]
                    yield document["doc_id"], np.concatenate(
                        [*pending_parts, ids[start:end]]
                    )
                    pending_parts, start = [], end
            pending_parts.append(ids[start:])


class TokenDataset:
    """Map-style dataset over the sequences of all token files in a folder. Needs no Spark session.

    It holds only the manifest, so it can be pickled and sent to data loader workers.
    """

    def __init__(self, folder: str):
        self._files = read_manifest_records(folder)
        self._length = sum(file["sequences"] for file in self._files)

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, number: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return zero-copy views of a sequence's token ids and attention mask."""
        number = range(len(self))[number]
        file = self._files[
            bisect_right(self._files, number, key=itemgetter("first_sequence")) - 1
        ]
        return _open_cached_token_file(file["path"])[number - file["first_sequence"]]


# File names are never reused, so a cached reader can't become stale.
_open_cached_token_file = lru_cache(_MAX_OPEN_FILES)(TokenFile)


def _chunk_token_stream(
    documents: Iterable[tuple], chunk_size: int
) -> Iterator[tuple[np.ndarray, list[tuple]]]:
    """Yield chunks of up to `chunk_size` tokens, each with the document end offsets within it."""
    parts, doc_ends, offset = [], [], 0
    for doc_id, ids in documents:
        while offset + len(ids) > chunk_size:
            yield np.concatenate([*parts, ids[: chunk_size - offset]]), doc_ends
            ids = ids[chunk_size - offset :]
            parts = []
            doc_ends = []
            offset = 0
        offset += len(ids)
        parts.append(ids)
        doc_ends.append((doc_id, offset))
    yield np.concatenate(parts), doc_ends


def _write_token_file(
    path: str,
    documents: Iterable[tuple],
    layout: TokenFileLayout,
    token_dtype: np.dtype,
) -> int:
    sequence_length = layout.sequence_length
    num_tokens = 0
    schema = pa.schema(
        {
            "input_ids": pa.list_(pa.from_numpy_dtype(token_dtype), sequence_length),
            "attention_mask": pa.list_(pa.bool_(), sequence_length),
            "document_ends": pa.list_(
                pa.struct({"doc_id": pa.int64(), "end": pa.int32()})
            ),
        },
        metadata={"sequences_per_batch": str(layout.sequences_per_batch)},
    )
    with create(path) as sink, pa.ipc.new_file(sink, schema) as writer:
        for ids, doc_ends in _chunk_token_stream(
            documents, sequence_length * layout.sequences_per_batch
        ):
            padded_ids = np.pad(
                ids, (0, -len(ids) % sequence_length), constant_values=layout.pad_id
            )
            ends_by_sequence = [[] for _ in range(len(padded_ids) // sequence_length)]
            for doc_id, end in doc_ends:
                sequence_index, last_token_index = divmod(end - 1, sequence_length)
                ends_by_sequence[sequence_index].append((doc_id, last_token_index + 1))
            columns = [
                pa.FixedSizeListArray.from_arrays(padded_ids, sequence_length),
                pa.FixedSizeListArray.from_arrays(
                    np.arange(len(padded_ids)) < len(ids), sequence_length
                ),
                pa.array(ends_by_sequence, schema.field("document_ends").type),
            ]
            writer.write_batch(pa.record_batch(columns, schema=schema))
            num_tokens += len(ids)
    return num_tokens
