"""Tests for WARC writes, chunked reads and integrity checks, using synthetic records and simulated corruption."""

import base64
import gzip
import hashlib
import io
import tracemalloc
import zlib
from itertools import groupby

import pytest

from shelfmill.llm import warc
from tests.llm.support import BLANK_TEXTS, corpus, fail_first_attempt, generate_text
from tests.support import assert_rows

PAGES = BLANK_TEXTS | {
    1: generate_text(0, 30_000),
    2: generate_text(0, 30_000),
    3: "é" * 500,
    4: "\r\n\r\nWARC/1.1\r\n",
}
PAGES |= dict.fromkeys(range(10, 30), "<p>the hot page</p>")
PAYLOADS = {page_id: (html or "").encode() for page_id, html in PAGES.items()}
URLS = {1: "https://a.example/ü b?x=%20", 3: "http://a.example/\r\nWARC-Type: revisit"}


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(block, **headers):
    fields = "".join(
        f"WARC-{name.replace('_', '-')}: {value}\r\n" for name, value in headers.items()
    )
    return (
        f"WARC/1.0\r\n{fields}content-length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


@pytest.mark.parametrize("min_revisit_bytes", [0, 20])
def test_pages_are_deduplicated_and_round_trip_after_write_retries(
    spark, few_tasks, tmp_path, monkeypatch, min_revisit_bytes
):
    monkeypatch.setattr(warc, "create_file", fail_first_attempt(warc.create_file))
    pages_df = corpus(spark, PAGES, source=URLS)
    warc.write_archives(
        pages_df,
        str(tmp_path),
        "source",
        min_revisit_bytes,
        chunk_bytes=500,
        file_bytes=2_000,
    )
    chunks_df = warc.read_chunks(
        warc.list_archives(spark, str(tmp_path)), chunk_bytes=1_000
    )
    records_df = warc.summarise_records(chunks_df)

    expected = []
    for page_id, payload in PAYLOADS.items():
        canonical_id = (
            max(other_id for other_id in PAGES if PAYLOADS[other_id] == payload)
            if len(payload) >= min_revisit_bytes
            else page_id
        )
        expected.append(
            (
                page_id,
                *(
                    ("response", None)
                    if page_id == canonical_id
                    else ("revisit", canonical_id)
                ),
                len(payload),
                digest(payload),
            )
        )
    assert_rows(
        records_df.filter("is_intact").drop("record_id", "url", "is_intact"), expected
    )

    records_by_id = {row.record_id: row for row in records_df.collect()}
    expected_urls = {
        "about:blank",
        "https://a.example/%C3%BC%20b?x=%20",
        "http://a.example/%0D%0AWARC-Type:%20revisit",
    }
    assert {row.url for row in records_by_id.values()} == expected_urls
    for record_id, record_chunks in groupby(
        chunks_df.collect(), lambda chunk: chunk.record_id
    ):
        payload = b""
        for chunk_no, chunk in enumerate(record_chunks):
            payload += chunk.data
            assert (chunk.chunk_no, chunk.bytes_so_far, chunk.digest_so_far) == (
                chunk_no,
                len(payload),
                digest(payload),
            )
            assert len(chunk.data) <= 1_000
        assert payload == (
            PAYLOADS[records_by_id[record_id].page_id]
            if records_by_id[record_id].record_type == "response"
            else b""
        )

    for remaining in (path.read_bytes() for path in tmp_path.glob("*.warc.gz")):
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            header, _, block = decompressor.decompress(remaining).partition(b"\r\n\r\n")
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and b"Content-Length: %d" % (len(block) - 4) in header
            )
            remaining = decompressor.unused_data


def test_reports_digest_mismatch_and_unresolved_revisit_in_external_archives(
    spark, tmp_path
):
    (tmp_path / "a b.warc").write_bytes(
        record(b"abc", Type="resource", Payload_Digest=f"sha1:{digest(b'abd')}")
    )
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(record(b"", Type="revisit", Refers_To="<urn:lost>"))
    )
    records_df = warc.summarise_records(
        warc.read_chunks(warc.list_archives(spark, str(tmp_path)))
    )
    result_df = records_df.select("record_type", "payload_bytes", "is_intact")
    assert_rows(result_df, [("resource", 3, False), ("revisit", None, None)])


def test_streams_large_record_with_bounded_memory():
    archive = gzip.GzipFile(
        fileobj=io.BytesIO(gzip.compress(record(bytes(2**26)), compresslevel=1))
    )
    tracemalloc.start()
    n_bytes = sum(
        len(chunk["data"]) for chunk in warc.stream_chunks(archive, warc.CHUNK_BYTES)
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_bytes == 2**26 and peak_bytes < 2**21


@pytest.mark.parametrize(
    "damaged",
    [record(b"abcdefgh")[:-7], b"<html>\r\n\r\n", b"WARC/1.1\r\nWARC-Type: response"],
)
def test_malformed_archive_raises_error(damaged):
    with pytest.raises(warc.MalformedArchiveError):
        list(warc.stream_chunks(io.BytesIO(damaged), 4))
