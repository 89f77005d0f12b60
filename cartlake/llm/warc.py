"""Write pages to WARC archives and read archives that contain segmented records.

A large record is stored as a first segment plus `continuation` records, which may be in other
files. The reader groups segments by origin id, sorts them by segment number, validates the
numbering and total length, and decodes HTTP chunked transfer encoding. Only segments are shuffled.
Unrecoverable records are returned with a `problem` instead of being dropped.

Null HTML becomes an empty payload, a null URL is written as `about:blank`, and a null id stays
null. Pages are never truncated. Duplicate rows produce duplicate records, and pages tied for the
highest id are all written as responses. Other columns are ignored, and an empty table produces no
files.
"""

from __future__ import annotations

import gzip
import io
import string
import uuid
from base64 import b32encode
from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.llm.columns import utf8
from cartlake.llm.files import (
    qualify_path,
    create,
    make_part_filename,
    repartition_by_file,
    open_file,
    read_manifest,
    save_manifest,
)
from cartlake.llm.tasks import chunk_by_weight, map_rows, map_values
from cartlake.llm.warc_format import (
    encode_chunks,
    format_record,
    format_http_headers,
    extract_http_payload,
    parse_records,
)
from cartlake.llm.warc_recovery import read_archive
from cartlake.operators.joins import lookup, salted_lookup
from cartlake.workspace import materialize

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INT64_RANGE = range(-(1 << 63), 1 << 63)
_RAW_RECORD_SCHEMA = (
    "record_id string, record_type string, url string, page_id long, original_id string, "
    "block binary, problem string, segment long, total_length long"
)


@dataclass(frozen=True)
class ArchiveOptions:
    """Writer options, with sizes in bytes. Payloads of at least `min_revisit_bytes` are deduplicated."""

    min_revisit_bytes: int = 1000
    chunk_bytes: int = 8 << 10
    segment_bytes: int = 16 << 10
    file_bytes: int = 1 << 30
    content_type: str = "text/html; charset=utf-8"
    captured_at: datetime = field(default_factory=lambda: datetime.now(UTC))


def write_archives(
    pages_df: DataFrame,
    folder: str,
    options: ArchiveOptions | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Write `.warc.gz` files to a new `folder` on shared storage and return each file's `path`.

    Among pages with identical payloads, the one with the highest id is written as a response and
    the rest as revisit records that refer to it.
    """
    options, folder = options or ArchiveOptions(), qualify_path(
        pages_df.sparkSession, folder
    )
    captures_df = pages_df.select(
        F.col(id_col).cast("long"), url_col, utf8(html_col)
    ).toDF("id", "url", "payload")
    captures_df = captures_df.withColumn("digest", F.sha1("payload"))
    dedup_candidates_df = captures_df.where(
        F.length("payload") >= options.min_revisit_bytes
    )
    digests_df = materialize(
        dedup_candidates_df.select("digest", F.struct("id", "url").alias("page"))
    )
    originals_df = digests_df.groupBy("digest").agg(
        F.max("page").alias("original"), F.count("*")
    )
    originals_df = materialize(
        originals_df.toDF("digest", "original", "n").where("n > 1").drop("n")
    )

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        records = (
            record for row in rows for record in _build_page_records(*row, options)
        )
        gzip_members = (
            gzip.compress(record, compresslevel=4, mtime=0) for record in records
        )
        for file_index, chunk in enumerate(
            chunk_by_weight(gzip_members, len, options.file_bytes)
        ):
            filename = make_part_filename(file_index, ".warc.gz")
            with create(f"{folder}/{filename}") as archive:
                bytes_written = sum(map(archive.write, chunk))
            yield filename, bytes_written

    joined_df = salted_lookup(
        captures_df, originals_df, "digest", "left", raw=digests_df
    )
    joined_df = joined_df.select("id", "url", "payload", "digest", "original")
    save_manifest(
        map_rows(joined_df, write_partition, "name string, bytes long"), folder
    )
    return read_manifest(pages_df.sparkSession, folder)


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the `path` of each `.warc` and `.warc.gz` file in a crawl output folder."""
    reader = spark.read.options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return reader.format("binaryFile").load(folder).select("path")


def read_records(archives_df: DataFrame) -> DataFrame:
    """Read the logical records from the files in the `path` column, reassembling their segments.

    Returns `record_id`, `record_type`, `url`, `page_id`, `original_id` (for revisits), `payload`
    (for responses), and `problem`, which explains why a record or part of a file was unreadable.
    """
    # Scanning twice is cheaper than shuffling or persisting the unsegmented majority of records.
    files_df = repartition_by_file(archives_df.select("path"))
    unsegmented_df = map_rows(
        files_df, lambda paths: _scan(paths, segments=False), _RAW_RECORD_SCHEMA
    )
    segments_df = map_rows(
        files_df, lambda paths: _scan(paths, segments=True), _RAW_RECORD_SCHEMA
    )
    records_df = unsegmented_df.drop("segment", "total_length").unionByName(
        _reassemble_segments(segments_df)
    )

    is_valid_response = (F.col("record_type") == "response") & F.isnull("problem")
    body = map_values(
        F.when(is_valid_response, F.col("block")),
        _decode_payload,
        "payload binary, error string",
    )
    return records_df.withColumn("body", body).select(
        *["record_id", "record_type", "url", "page_id", "original_id", "body.payload"],
        F.coalesce("problem", "body.error").alias("problem"),
    )


def resolve_revisits(records_df: DataFrame, *columns: str) -> DataFrame:
    """Copy `columns` from each original response to its revisits, adding its page id as `refers_to`.

    A revisit inherits the response's `problem` unless an intact copy of the response also exists.
    `records_df` is materialized first, so compute payload-derived columns before calling this.
    """
    records_df = materialize(records_df)
    preferred_response = F.min_by(
        F.struct("page_id", "problem", *columns), F.isnotnull("problem")
    )
    responses_df = (
        records_df.where("record_type = 'response'")
        .groupBy(F.col("record_id").alias("original_id"))
        .agg(preferred_response.alias("original"))
    )
    missing_error = F.when(F.isnull("original"), "the revisited response is missing")
    revisits_df = records_df.where(F.isnotnull("original_id"))
    resolved_df = lookup(revisits_df, responses_df, "original_id", "left").withColumns(
        {name: F.col("original")[name] for name in columns}
        | {"refers_to": F.col("original.page_id")}
        | {"problem": F.coalesce("problem", missing_error, "original.problem")}
    )
    non_revisits_df = records_df.where(F.isnull("original_id"))
    return non_revisits_df.unionByName(
        resolved_df.drop("original"), allowMissingColumns=True
    )


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Reassemble records, returning one row per first segment, or one per origin that has none.

    Duplicate segments contribute to the reassembled block only once.
    """
    is_first = F.col("segment") == 1
    metadata_cols = ["record_type", "url", "page_id", "original_id"]
    origins_df = segments.groupBy("record_id").agg(
        *(F.max(F.when(is_first, F.col(name))).alias(name) for name in metadata_cols),
        F.sort_array(F.collect_set(F.struct("segment", "block"))).alias("parts"),
        F.max("total_length").alias("total_length"),
        F.greatest(F.count_if(is_first), F.lit(1)).alias("captures"),
    )
    # Only strings can be concatenated in one pass. The casts preserve even invalid UTF-8 bytes.
    block = F.concat_ws("", F.col("parts.block").cast("array<string>")).cast("binary")
    is_contiguous = F.col("parts.segment") == F.sequence(
        F.lit(1).cast("long"), F.size("parts")
    )
    problem = (
        F.when(~is_contiguous, "segments are missing or conflict")
        .when(F.isnull("total_length"), "the last segment is missing")
        .when(F.length("block") != F.col("total_length"), "the total length is wrong")
    )
    records_df = origins_df.withColumn("block", block).withColumn("problem", problem)
    exploded_df = records_df.withColumn(
        "capture", F.explode(F.sequence(F.lit(1), "captures"))
    )
    return exploded_df.select("record_id", *metadata_cols, "block", "problem")


def _make_record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _encode_target_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=string.punctuation)


def _build_page_records(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    original: dict | None,
    options: ArchiveOptions,
) -> Iterator[bytes]:
    record_id = _make_record_id(page_id, url, digest)
    date = options.captured_at.astimezone(UTC)
    common_headers = {
        "WARC-Target-URI": _encode_target_uri(url),
        "WARC-Date": f"{date:%Y-%m-%dT%H:%M:%SZ}",
    }
    response_headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        "WARC-Payload-Digest": f"sha1:{b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    if original and original["id"] != page_id:
        revisit_headers = {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(original["id"], original["url"], digest),
            "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
        }
        yield format_record(
            response_headers | common_headers | revisit_headers,
            format_http_headers(options.content_type),
        )
        return
    block = format_http_headers(options.content_type) + encode_chunks(
        payload, options.chunk_bytes
    )
    offsets = range(0, len(block), options.segment_bytes)
    for segment_number, offset in enumerate(offsets, 1):
        headers = response_headers | common_headers
        if segment_number > 1:
            headers = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": _make_record_id(record_id, segment_number),
            }
            headers |= common_headers | {"WARC-Segment-Origin-ID": record_id}
        if len(offsets) > 1:
            headers["WARC-Segment-Number"] = segment_number
            headers["WARC-Segment-Total-Length"] = (
                len(block) if offset == offsets[-1] else None
            )
        yield format_record(headers, block[offset : offset + options.segment_bytes])


def _scan(paths: Iterator[tuple], segments: bool) -> Iterator[tuple]:
    """Yield each file's valid segments if `segments` is true, else its other records and errors."""
    for (path,) in paths:
        with open_file(path) as file:
            for headers, block, error in read_archive(io.BufferedReader(file, 1 << 20)):
                is_segment = "warc-segment-number" in headers
                problem = error and f"{path} is damaged: {error}"
                if is_segment and not _get_origin_id(headers):
                    problem = problem or "the segment names no origin"
                if segments == (is_segment and not problem):
                    yield _to_raw_record_row(headers, block, problem)


def _get_origin_id(headers: dict[str, str]) -> str | None:
    return headers.get("warc-segment-origin-id") or headers.get("warc-record-id")


def _to_raw_record_row(
    headers: dict[str, str], block: bytes | None, problem: str | None
) -> tuple:
    def parse_int_header(name: str) -> int | None:
        value = headers.get(name, "")
        is_integer = value.removeprefix("-").isdecimal() and len(value) <= 20
        return int(value) if is_integer and int(value) in _INT64_RANGE else None

    return (
        _get_origin_id(headers),
        headers.get("warc-type"),
        headers.get("warc-target-uri"),
        parse_int_header("page-id"),
        (
            headers.get("warc-refers-to")
            if headers.get("warc-type") == "revisit"
            else None
        ),
        block,
        problem,
        parse_int_header("warc-segment-number"),
        parse_int_header("warc-segment-total-length"),
    )


def _decode_payload(message: bytes | None) -> tuple:
    try:
        return None if message is None else extract_http_payload(message), None
    except ValueError as error:
        return None, str(error)
