"""Archives hold every payload, whatever is in it."""

from __future__ import annotations

import gzip
import os
import tempfile
from base64 import b32encode
from hashlib import sha1

import pytest

from varforge.llm.warc import frame_chunks, join_chunks, join_segments, read_pages, read_records, write_archives

# Made-up pages; the last ones look like an archive and like transfer framing themselves.
PAGES = ["<p>first</p>", "", None, "<p>first</p>", "é" * 3000, "x" * 100_000, "é" * 3000,
         "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n", "0\r\n\r\n" * 50]


def archive(spark, rows, **options) -> str:
    path = os.path.join(tempfile.mkdtemp(prefix="warc-"), "pages")
    write_archives(spark.createDataFrame(rows, "page_id INT, url STRING, html STRING, sha1 STRING").repartition(3), path, **options)
    return path


@pytest.mark.parametrize("least, segment", [(0, 101), (0, 32768), (1, 5000), (10 ** 9, 101)])
def test_round_trip(spark, least, segment):
    rows = [(i, f"http://example.org/{i}\r\nBad: field", text, "own") for i, text in enumerate(PAGES)]
    got = {int(r.key): r for r in read_pages(spark, archive(spark, rows, min_revisit_bytes=least, segment_bytes=segment)).collect()}
    assert len(got) == len(PAGES)
    payloads = [(text or "").encode() for text in PAGES]
    for i, payload in enumerate(payloads):
        first = payloads.index(payload) if len(payload) >= least else i
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(payload), b32encode(sha1(payload).digest()).decode())
        assert (got[i].record_type, got[i].refers_to) == (("response", None) if first == i else ("revisit", str(first)))
        assert got[i].payload is None if first != i else bytes(got[i].payload) == payload


def test_repeated_and_missing_ids(spark):
    rows = [(5, None, "same", ""), (5, None, "same", ""), (7, "u", "same", ""), (None, "u", "same", ""), (None, "u", "alone", ""), (None, "v", "alone", "")]
    got = sorted((r.key or "", r.record_type, r.refers_to or "") for r in read_pages(spark, archive(spark, rows, segment_bytes=64)).collect())
    assert got == [("", "response", ""), ("", "response", ""), ("", "revisit", "5"), ("5", "response", ""), ("5", "response", ""), ("7", "revisit", "5")]
    assert read_pages(spark, archive(spark, [])).count() == 0


def test_missing_segment_is_an_error(spark):
    records = read_records(spark, archive(spark, [(1, "u", "z" * 500, "")], segment_bytes=200))
    assert records.count() > 2 and join_segments(records).count() == 1
    for lost in (1, 2, records.count()):
        with pytest.raises(Exception, match="segments are missing"):
            join_segments(records.where(f"segment <> {lost}")).collect()


def test_compressed_archive_of_another_writer(spark):
    # A made-up archive with a record type, a chunk extension and a trailer that the writer here never makes.
    body = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n3;a=b\r\nabc\r\n2\r\nde\r\n0\r\nX: y\r\n\r\n"
    texts = [b"WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:a>\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n",
             b"WARC/1.0\r\nwarc-type: response\r\nWARC-Record-ID: <urn:b>\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n" % (len(body), body)]
    path = os.path.join(tempfile.mkdtemp(prefix="warc-"), "a.warc.gz")
    with open(path, "wb") as file:
        file.write(b"".join(map(gzip.compress, texts)))
    assert [bytes(r.payload) for r in read_pages(spark, path).collect()] == [b"abcde"]


def test_chunks():
    for size in (0, 1, 7, 8, 9, 30):
        assert join_chunks(frame_chunks(b"q" * size, 8)) == b"q" * size
    for bad in (b"", b"3\r\nabc", b"3\r\nabcd\r\n0\r\n\r\n"):
        with pytest.raises(ValueError):
            join_chunks(bad)
