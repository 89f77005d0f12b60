"""Test WARC round trips and parsing of handcrafted archives. All pages and corruption are synthetic."""

import gzip
import io
import random
from collections import Counter
from hashlib import sha1

import pytest
from hypothesis import given
from hypothesis import strategies as st

from cartlake.llm import sql
from cartlake.llm.queries import archived_pages
from cartlake.llm.warc import (
    ArchiveOptions,
    list_archives,
    read_records,
    resolve_revisits,
    write_archives,
)
from cartlake.llm.warc_format import (
    encode_chunks,
    format_record,
    format_http_headers,
    extract_http_payload,
)
from cartlake.llm.warc_recovery import read_archive
from tests.llm.corpora import generate_text, with_conflicting_columns
from tests.support import (
    assert_matches_sql,
    make_df,
    collect_dicts,
    collect_sorted_tuples,
)

PAGES_SCHEMA = "page_id long, url string, html string"
HTTP_HEAD = format_http_headers("text/html")
CHUNKED_MESSAGE = (
    HTTP_HEAD + b"5;note=1\r\nhello\r\nA\r\n, archives\r\n0\r\nTrailer: x\r\n\r\n"
)


def make_segment_record(
    origin_id: str, segment_number: int, block: bytes, total_length: int | None = None
) -> bytes:
    response_headers = {"WARC-Type": "response", "WARC-Record-ID": origin_id}
    continuation_headers = {
        "WARC-Type": "continuation",
        "WARC-Record-ID": "x",
        "warc-segment-origin-id": origin_id,
    }
    segment_headers = {
        "WARC-Segment-Number": segment_number,
        "WARC-Segment-Total-Length": total_length,
    }
    return format_record(
        (response_headers if segment_number == 1 else continuation_headers)
        | segment_headers,
        block,
    )


def test_archived_pages_match_reference_sql(spark, shop_dir):
    assert_matches_sql(archived_pages(spark, shop_dir), shop_dir, sql.ARCHIVED_PAYLOADS)


@given(st.binary(), st.integers(1, 20))
def test_chunked_encoding_round_trips(payload, chunk_size):
    assert (
        extract_http_payload(HTTP_HEAD + encode_chunks(payload, chunk_size)) == payload
    )


@pytest.mark.parametrize(
    "body", [b"", b"5\r\nabc", b"2\r\nabc\r\n0\r\n\r\n", b"F" * 40 + b"\r\n"]
)
def test_rejects_malformed_chunk_framing(body):
    with pytest.raises(ValueError):
        extract_http_payload(HTTP_HEAD + body)


def test_segmented_edge_case_pages_round_trip_across_files(spark, many_tasks, tmp_path):
    large_html = "é" * 500
    small_html = "e" * 999
    warc_like_html = "0\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
    rows = [(n, f"http://a.example/{n}", large_html) for n in range(30)] + [
        (29, "http://tie", large_html)
    ]
    rows += [
        (30, "u", small_html),
        (31, "u", small_html),
        (32, None, None),
        (33, "a b\r\nPage-ID: 9", ""),
    ]
    rows += [(-34, "u", warc_like_html * 20)] * 2 + [
        (None, "u", generate_text(30_000, 0))
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, PAGES_SCHEMA, rows).repartition(3)
    )
    options = ArchiveOptions(chunk_bytes=70, segment_bytes=300, file_bytes=20_000)
    archives_df = write_archives(pages_df, str(tmp_path), options)
    assert archives_df.count() > 8

    records_df = read_records(archives_df)
    assert records_df.where("record_type = 'revisit' AND payload IS NULL").count() == 29
    resolved_df = resolve_revisits(records_df, "payload")
    actual = collect_sorted_tuples(
        resolved_df, "page_id", "payload", "refers_to", "problem"
    )
    assert Counter(actual) == Counter(
        (
            page_id,
            (html or "").encode(),
            29 if html == large_html and page_id < 29 else None,
            None,
        )
        for page_id, _, html in rows
    )


def test_reassembles_and_validates_segments_and_reports_corruption(spark, tmp_path):
    blocks = [
        CHUNKED_MESSAGE[start : start + 9]
        for start in range(0, len(CHUNKED_MESSAGE), 9)
    ]
    total_length = len(CHUNKED_MESSAGE)
    valid_segments = [
        make_segment_record("good", number, block)
        for number, block in enumerate(blocks[:-1], 1)
    ]
    valid_segments.append(
        make_segment_record("good", len(blocks), blocks[-1], total_length)
    )
    invalid_segments = [
        make_segment_record("gap", 1, b"a"),
        make_segment_record("gap", 3, b"c", 2),
        make_segment_record("open", 1, CHUNKED_MESSAGE),
    ]
    invalid_segments += [
        make_segment_record("short", 1, CHUNKED_MESSAGE),
        make_segment_record("short", 2, b"", total_length + 1),
    ]
    invalid_segments += [
        make_segment_record("headless", 2, b"b", 1),
        make_segment_record("twice", 1, b"a"),
    ]
    invalid_segments += [
        make_segment_record("twice", 2, b"b", 2),
        make_segment_record("twice", 2, b"c", 2),
    ]
    unchunked_message = b"HTTP/1.0 200\n\nhi"
    plain_record = format_record(
        {"WARC-Type": "response", "WARC-Record-ID": "plain"}, unchunked_message
    )
    orphan_revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Record-ID": "lost",
        "WARC-Refers-To": "\r\n elsewhere",
    }
    (tmp_path / "a.warc").write_bytes(
        b"".join(
            [
                *valid_segments[::-2],
                valid_segments[1],
                *invalid_segments,
                plain_record,
                plain_record[:-9],
            ]
        )
    )
    members = [*valid_segments[-2::-2], format_record(orphan_revisit_headers, b"")]
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, members)))

    resolved_df = resolve_revisits(
        read_records(list_archives(spark, str(tmp_path))), "payload"
    )
    outcomes = {
        row["record_id"]: row["payload"] or row["problem"]
        for row in collect_dicts(resolved_df)
    }
    assert outcomes.pop(None).endswith("a.warc is damaged: a record is cut off")
    assert outcomes == {
        "good": b"hello, archives",
        "plain": b"hi",
        **dict.fromkeys(
            ["gap", "headless", "twice"], "segments are missing or conflict"
        ),
        "open": "the last segment is missing",
        "short": "the total length is wrong",
        "lost": "the revisited response is missing",
    }


def test_reassembles_binary_record_from_many_segments(spark, tmp_path):
    payload = random.Random(0).randbytes(8 << 20)
    message = HTTP_HEAD + encode_chunks(payload, 1 << 16)
    *blocks, last_block = [
        message[start : start + 512] for start in range(0, len(message), 512)
    ]
    segments = [
        make_segment_record("film", number, block)
        for number, block in enumerate(blocks, 1)
    ]
    segments.append(
        make_segment_record("film", len(blocks) + 1, last_block, len(message))
    )
    (tmp_path / "a.warc").write_bytes(b"".join(reversed(segments)))
    (record,) = collect_dicts(read_records(list_archives(spark, str(tmp_path))))
    assert (
        record["problem"] is None
        and sha1(record["payload"]).digest() == sha1(payload).digest()
    )


def test_empty_input_produces_no_records(spark, tmp_path):
    archives_df = write_archives(make_df(spark, PAGES_SCHEMA, []), str(tmp_path))
    assert (
        archives_df.isEmpty() and resolve_revisits(read_records(archives_df)).isEmpty()
    )


def make_response_record(
    record_id: str, block: bytes = CHUNKED_MESSAGE, **headers: object
) -> bytes:
    return format_record(
        {"WARC-Type": "response", "WARC-Record-ID": record_id} | headers, block
    )


def count_record_outcomes(spark, archive_dir) -> Counter:
    """Count (record ID, payload) pairs, using the error message suffix instead of the payload on failure."""
    resolved_df = resolve_revisits(
        read_records(list_archives(spark, str(archive_dir))), "payload"
    )
    return Counter(
        (
            row["record_id"],
            row["problem"].split(": ")[-1] if row["problem"] else row["payload"],
        )
        for row in collect_dicts(resolved_df)
    )


def test_out_of_range_header_values_do_not_fail_tasks(spark, tmp_path):
    overflow_value = 10**19
    records = [
        make_response_record("id", **{"Page-ID": overflow_value}),
        make_segment_record("far", 1, CHUNKED_MESSAGE),
    ]
    records += [
        make_segment_record("far", overflow_value, b"", len(CHUNKED_MESSAGE)),
        make_segment_record("long", 1, CHUNKED_MESSAGE, overflow_value),
    ]
    for length in (1 << 45, overflow_value):
        truncated_record = b"WARC/1.1\r\nContent-Length: %d\r\n\r\nshort" % length
        (tmp_path / f"{length}.warc").write_bytes(truncated_record)
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    assert count_record_outcomes(spark, tmp_path) == {
        ("id", b"hello, archives"): 1,
        ("far", "segments are missing or conflict"): 1,
        ("long", "the last segment is missing"): 1,
        (None, "a record is cut off"): 2,
    }


def test_revisit_inherits_payload_or_error_from_referenced_response(spark, tmp_path):
    records = [make_response_record("broken", CHUNKED_MESSAGE[:-30])]
    records += [
        make_response_record("mended", CHUNKED_MESSAGE[:-30]),
        make_response_record("mended"),
    ]
    for record_id in ("broken", "mended"):
        headers = {
            "WARC-Type": "revisit",
            "WARC-Record-ID": f"to {record_id}",
            "WARC-Refers-To": record_id,
        }
        records.append(format_record(headers, b""))
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    outcomes = count_record_outcomes(spark, tmp_path)
    assert outcomes["to broken", "the chunked framing is broken"] == 1
    assert outcomes["to mended", b"hello, archives"] == 1 and outcomes.total() == 5


def test_segments_without_origin_id_are_not_grouped(spark, tmp_path):
    headers = {"WARC-Type": "continuation", "WARC-Segment-Number": 2}
    orphan_segments = [format_record(headers, b"%d" % index) for index in range(50)]
    (tmp_path / "a.warc").write_bytes(b"".join(orphan_segments))
    assert count_record_outcomes(spark, tmp_path) == {
        (None, "the segment names no origin"): 50
    }


def test_single_byte_corruption_affects_at_most_one_compressed_record():
    blocks = [
        random.Random(n).randbytes(size)
        for n, size in enumerate([16_100, 300, 40_000, 0])
    ]
    first, second, *rest = (gzip.compress(format_record({}, block)) for block in blocks)
    for offset in range(len(second)):
        corrupted = (
            second[:offset] + bytes([second[offset] ^ 0x55]) + second[offset + 1 :]
        )
        records = list(
            read_archive(io.BytesIO(b"".join([first, corrupted, *rest, bytes(20_000)])))
        )
        intact_blocks = [record.block for record in records if not record.damage]
        assert len(records) == 4 and intact_blocks in (blocks, blocks[:1] + blocks[2:])


@given(st.lists(st.integers(0, 40_000)), st.booleans())
def test_reads_records_of_any_size_from_single_or_multi_member_gzip(
    sizes, single_member
):
    blocks = [random.Random(size).randbytes(size // 2) + bytes(size) for size in sizes]
    records = [format_record({}, block) for block in blocks]
    compressed = b"".join(
        map(gzip.compress, [b"".join(records)] if single_member else records)
    )
    actual = [
        record.damage or record.block for record in read_archive(io.BytesIO(compressed))
    ]
    assert actual == blocks


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_reader_recovers_after_corrupt_records(spark, tmp_path, pack):
    wrong_length_record = b"WARC/1.1\r\nContent-Length: 25\r\n\r\nshort\r\n\r\n"
    records = [
        make_response_record("a"),
        b"noise\r\n",
        b"more noise",
        make_response_record("b"),
        wrong_length_record,
        make_response_record("c"),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(map(pack, records)))
    assert count_record_outcomes(spark, tmp_path) == {
        **{(record_id, b"hello, archives"): 1 for record_id in "abc"},
        (None, "a record doesn't start with a WARC version"): 1,
        (None, "a record doesn't end where it says"): 1,
    }
