"""Tests that pages round-trip through WARC archives at any chunk size."""

import base64
import gzip
import hashlib
import io
import tracemalloc

import pytest
from pyspark.sql import functions as F

from lotwatch.llm import queries, warc, warc_format
from lotwatch.llm.tables import PAGES
from lotwatch.llm.warc_format import CorruptArchiveError, read_records, write_record
from tests.compare import assert_rows
from tests.llm.corpus import generate_text, with_colliding_columns
from tests.rows import make_df, load

# All pages and records are synthetic. Some payloads deliberately mimic WARC headers.
FAKE_WARC_HEADER = "é\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
HTML_PAYLOADS = [
    None,
    "",
    "é" * 500,
    "x" * 1001,
    generate_text(1, 30_000),
    *[FAKE_WARC_HEADER] * 20,
]
EDGE_CASE_PAGES = [
    *(
        dict(page_id=n, url=f"http://a.example/{n}", html=html)
        for n, html in enumerate(HTML_PAYLOADS)
    ),
    *[dict(page_id=50, url="http://a.example/\r\nWARC-Type: forged", html="twice")] * 2,
    dict(page_id=None, url=None, html="twice"),
]
THIRD_PARTY_WARC = (
    b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:a>\r\nX-Note: one\r\n two\r\n"
    b"X-Tag: a\r\nX-Tag: b\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
)


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def reference_records(pages, revisit_from_bytes=0):
    payloads = [(page["page_id"], (page["html"] or "").encode()) for page in pages]
    for page_id, payload in payloads:
        original_id = max(
            other_id
            for other_id, data in payloads
            if data == payload and other_id is not None
        )
        is_revisit = page_id != original_id and len(payload) >= revisit_from_bytes
        type_and_original_id = (
            ("revisit", original_id) if is_revisit else ("response", None)
        )
        yield page_id, len(payload), digest(payload), *type_and_original_id


@pytest.mark.parametrize("revisit_from_bytes", [0, 6])
def test_edge_case_pages_round_trip(spark, at_scale, tmp_path, revisit_from_bytes):
    pages_df = with_colliding_columns(make_df(spark, PAGES, *EDGE_CASE_PAGES))
    output_dir = str(tmp_path / "my 100% crawl")
    chunks_df = warc.page_chunks(
        pages_df, revisit_from_bytes=revisit_from_bytes, chunk_bytes=1000
    )
    archives = warc.write_archives(chunks_df, output_dir, archive_bytes=5000).collect()
    assert len(archives) > 2 and sum(archive.records for archive in archives) == len(
        EDGE_CASE_PAGES
    )
    index_df = warc.record_index(
        warc.read_archives(warc.list_archives(spark, output_dir), 777)
    )
    actual_df = index_df.selectExpr(
        *(
            "bigint(headers['page-id'])",
            "payload_bytes",
            "payload_digest",
            "headers['warc-type']",
        ),
        "bigint(original_headers['page-id'])",
    )
    assert_rows(actual_df, reference_records(EDGE_CASE_PAGES, revisit_from_bytes))


def test_chunks_have_running_digests_and_can_be_rewritten(spark, tmp_path):
    payload = generate_text(2, 400).encode()
    chunks_df = warc.page_chunks(
        make_df(spark, PAGES, dict(html=payload.decode())), chunk_bytes=99
    )
    for name in ("first", "second"):
        ordered_df = warc.restore_record_order(chunks_df.orderBy(F.desc("chunk_no")))
        chunks_df = warc.read_archives(
            warc.write_archives(ordered_df, str(tmp_path / name)), 500
        )
    end_offsets = range(500, len(payload) + 500, 500)
    expected = [
        (payload[end - 500 : end], digest(payload[:end])) for end in end_offsets
    ]
    assert [(row.data, row.running_digest) for row in chunks_df.collect()] == expected

    (archive,) = tmp_path.glob("first/*")
    header, block = gzip.decompress(archive.read_bytes()).split(b"\r\n\r\n", 1)
    assert header.startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:"
    )
    assert header.endswith(b"Content-Length: %d" % (len(block) - 4))
    assert block.startswith(b"HTTP/1.1 200") and block.endswith(
        b"\r\n\r\n%b\r\n\r\n" % payload
    )
    with pytest.raises(FileExistsError):
        warc.write_archives(chunks_df, str(tmp_path / "first"))


def test_large_record_is_streamed_with_bounded_memory(tmp_path):
    size, data = 512 << 16, bytes(1 << 16)
    record = dict(
        record_id="a", headers=[], http_head=None, payload_bytes=size, data=data
    )
    chunks = (dict(record, chunk_no=chunk_no) for chunk_no in range(512))
    tracemalloc.start()
    with open(tmp_path / "huge.warc.gz", "wb") as out:
        write_record(out, next(chunks), chunks)
    with gzip.open(tmp_path / "huge.warc.gz") as stream:
        bytes_read = sum(len(chunk["data"]) for chunk in read_records(stream, 1 << 16))
    peak_memory = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert bytes_read == size and peak_memory < size / 10


def test_reads_third_party_records(spark, tmp_path):
    (tmp_path / "other.warc").write_bytes(THIRD_PARTY_WARC * 2)
    first, second = warc.read_archives(
        warc.list_archives(spark, str(tmp_path))
    ).collect()
    assert first == second and first.data == b"hello" and first.record_id == "<urn:a>"
    assert (first.headers["x-note"], first.headers["x-tag"]) == ("one two", "a\nb")


@pytest.mark.parametrize(
    "damaged",
    [
        THIRD_PARTY_WARC[:-6],
        THIRD_PARTY_WARC[3:],
        THIRD_PARTY_WARC.replace(b"Length: 5", b"Length: x"),
        THIRD_PARTY_WARC.replace(
            b"X-Tag: a", b"WARC-Payload-Digest: sha1:" + digest(b"other").encode()
        ),
    ],
    ids=["cut off", "no record", "no length", "wrong digest"],
)
def test_read_records_raises_on_corrupt_archive(damaged):
    with pytest.raises(CorruptArchiveError):
        list(read_records(io.BytesIO(damaged), 100))


def test_write_record_raises_on_missing_chunk():
    first, _, third = read_records(io.BytesIO(THIRD_PARTY_WARC), 2)
    with pytest.raises(CorruptArchiveError):
        write_record(io.BytesIO(), first, iter([third]))


def test_warc_round_trip_query_matches_reference(spark, sample_dir):
    assert_rows(
        queries.warc_round_trip(spark, sample_dir),
        reference_records(load(sample_dir, PAGES)),
    )


def test_empty_input(spark, tmp_path):
    archives_df = warc.write_archives(
        warc.page_chunks(PAGES.empty(spark)), str(tmp_path / "none")
    )
    assert warc.record_index(warc.read_archives(archives_df)).collect() == []


def test_pages_round_trip_when_chunks_split_multibyte_characters(
    spark, at_scale, tmp_path
):
    payloads = ["<p>é\U0001f697" * 40, "copy", "copy", "", None]
    rows = [
        dict(page_id=n, url=f"http://a.example/{n}", html=html)
        for n, html in enumerate(payloads)
    ]
    pages_df = make_df(spark, PAGES, *rows, rows[0])
    archives_df = warc.write_archives(
        warc.page_chunks(pages_df, chunk_bytes=7), str(tmp_path / "new")
    )
    chunks_df = warc.read_archives(archives_df, chunk_bytes=5)
    assert_rows(warc.archived_pages(chunks_df), pages_df.fillna("", "html"))
    revisits_df = chunks_df.filter("headers['warc-type'] = 'revisit'")
    assert_rows(warc.archived_pages(revisits_df).drop("url"), [(1, None), (3, None)])
    assert warc.archived_pages(chunks_df.limit(0)).collect() == []


@pytest.mark.parametrize("head", ["warc", "http"])
def test_read_records_raises_on_oversized_header(monkeypatch, head):
    # Build a synthetic record with a padded WARC or HTTP header.
    padding = dict(warc=b"", http=b"") | {head: b"X-Padding: " + b"x" * 300 + b"\r\n"}
    block = b"HTTP/1.1 200 OK\r\n%b\r\nbody" % padding["http"]
    fields = b"Content-Type: application/http\r\nContent-Length: %d\r\n" % len(block)
    record = b"WARC/1.1\r\n%b%b\r\n%b" % (fields, padding["warc"], block)
    assert next(read_records(io.BytesIO(record), 999))["data"] == b"body"
    monkeypatch.setattr(warc_format, "_MAX_HEAD_BYTES", 200)
    with pytest.raises(CorruptArchiveError, match="head is longer"):
        next(read_records(io.BytesIO(record), 999))
