"""WARC archives of web pages: writing them, and reading the payloads back.

A page is kept as the response that a server would have sent: HTTP headers, then the payload in
chunked transfer framing. A payload that several pages share is stored once, and the other pages
revisit it. Records longer than a segment are split: the rest follows in continuation records, which
other tasks may read. The reader brings the segments of a record together again by the identifier of
its first one.

Spark's text writer ends each line with a separator of one's choice. With the two line ends that close
a record as separator, one row makes one record.
"""

from __future__ import annotations

import gzip
import uuid
from base64 import b32encode
from collections.abc import Iterator
from datetime import datetime, timezone
from hashlib import sha1
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, IntegerType, LongType, StringType, StructField, StructType

from varforge.operators.joins import broadcast_or_salted_join
from varforge.session import ensure_checkpoint_dir

END = "\r\n\r\n"
# Content of a record before it is split, and records of one file. Their product bounds the size of a file.
SEGMENT_BYTES = 32 << 10
FILE_RECORDS = 8192
CHUNK_BYTES = 8 << 10
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# One record or segment as it lies in a file.
RECORD = StructType([*(StructField(n, StringType()) for n in ("record_id", "key", "record_type", "refers_to", "digest")),
                     StructField("segment", IntegerType()), StructField("total_length", LongType()), StructField("block", BinaryType())])
PAGE = StructType([*(StructField(n, StringType()) for n in ("key", "record_type", "refers_to", "payload_digest")),
                   StructField("payload_bytes", LongType()), StructField("payload", BinaryType())])


def digest_text(sha1_hex: str) -> str:
    """A SHA-1 in the base-32 letters that archives use."""
    return b32encode(bytes.fromhex(sha1_hex)).decode()


def frame_chunks(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """``payload`` in chunked transfer framing."""
    parts = [payload[i:i + size] for i in range(0, len(payload), size)]
    return b"".join(b"%X\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def join_chunks(framed: bytes) -> bytes:
    """The payload of a chunked body. Chunk extensions and trailers are dropped; a cut body is an error."""
    parts, at = [], 0
    while True:
        line = framed.find(b"\r\n", at)
        if line < 0:
            raise ValueError("a chunked body ends before its last chunk")
        size = int(framed[at:line].partition(b";")[0], 16)
        if not size:
            return b"".join(parts)
        at = line + 2 + size
        if framed[at:at + 2] != b"\r\n":
            raise ValueError("a chunk is not as long as it says")
        parts.append(framed[line + 2:at])
        at += 2


def headers(lines: list[bytes]) -> dict[str, str]:
    """Header fields by lower-case name."""
    pairs = (line.decode("utf-8", "replace").partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def http_payload(block: bytes) -> tuple[bytes, dict[str, str]]:
    """The body of an HTTP response without transfer framing, and the header fields."""
    head, _, body = block.partition(b"\r\n\r\n")
    fields = headers(head.split(b"\r\n")[1:])
    return join_chunks(body) if fields.get("transfer-encoding", "").lower().endswith("chunked") else body, fields


def record(fields: dict[str, object], block: bytes) -> bytes:
    """A record without its two closing line ends. Fields that are None are left out."""
    lines = [f"{name}: {value}" for name, value in {**fields, "Content-Length": len(block)}.items() if value is not None]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block


def header_text(value: str | None) -> str | None:
    """A value that keeps to its header line, whatever it holds."""
    return None if value is None else quote(value, safe="/:?#[]@!$&'()*+,;=%~")


def page_records(record_id: str, page: dict, date: str, segment_bytes: int) -> Iterator[bytes]:
    """The records of one page: a revisit, or a response and what continues it."""
    common = {"WARC-Date": date, "WARC-Target-URI": header_text(page["url"])}
    first = {"WARC-Record-ID": f"<{record_id}>", **common, "Page-Key": page["id"] and quote(page["id"]),
             "WARC-Payload-Digest": f"sha1:{digest_text(page['sha1'])}", "Content-Type": "application/http;msgtype=response"}
    start = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n"
    if page["first"] is not None:
        yield record({"WARC-Type": "revisit", **first, "WARC-Profile": REVISIT, "WARC-Refers-To-Target-URI": header_text(page["first_url"]),
                      "WARC-Refers-To-Date": date, "Refers-To-Page-Key": quote(page["first"])},
                     f"{start}Content-Length: {len(page['payload'])}{END}".encode())
        return
    block = f"{start}Transfer-Encoding: chunked{END}".encode() + frame_chunks(page["payload"])
    parts = [block[i:i + segment_bytes] for i in range(0, len(block), segment_bytes)]
    yield record({"WARC-Type": "response", **first, "WARC-Segment-Number": 1 if len(parts) > 1 else None}, parts[0])
    for number, part in enumerate(parts[1:], 2):
        yield record({"WARC-Type": "continuation", "WARC-Record-ID": f"<{record_id}:{number}>", **common,
                      "WARC-Segment-Origin-ID": f"<{record_id}>", "WARC-Segment-Number": number,
                      "WARC-Segment-Total-Length": len(block) if number == len(parts) else None}, part)


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0, segment_bytes: int = SEGMENT_BYTES,
                   id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> None:
    """Write one record per row of ``pages`` to WARC files in the new folder ``path``.

    Of the rows with equal payloads of at least ``min_revisit_bytes``, the one with the smallest id is
    the response and the others revisit it; rows that repeat that id are responses too. A null payload
    is an empty one. A row without an id revisits like any other, but is never revisited. Other columns are ignored.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload"), F.sha1(payload).alias("sha1"))
    ensure_checkpoint_dir(pages.sparkSession)
    shared = (rows.where(F.octet_length("payload") >= min_revisit_bytes).groupBy("sha1")
              .agg(F.min(F.when(F.col("id").isNotNull(), F.struct("id", "url"))).alias("first"), F.count("*").alias("n"))
              .where("n > 1 AND first IS NOT NULL").select("sha1", "first").checkpoint())
    other = ~F.col("id").eqNullSafe(F.col("first.id"))
    marked = broadcast_or_salted_join(rows, shared, "sha1", salt_from=["id", "url"]).select(
        F.col("id").cast("string").alias("id"), "url", "payload", "sha1",
        F.when(other, F.col("first.id")).cast("string").alias("first"), F.when(other, F.col("first.url")).alias("first_url"))
    run, schema = uuid.uuid4(), pa.schema([("record", pa.binary())])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number = TaskContext.get().partitionId(), 0
        for batch in batches:
            made = []
            for page in batch.to_pylist():
                made += page_records(f"urn:uuid:{uuid.uuid5(run, f'{task}-{number}')}", page, date, segment_bytes)
                number += 1
            yield pa.RecordBatch.from_arrays([pa.array(made, pa.binary())], schema=schema)

    (marked.mapInArrow(write, "record BINARY").select(F.col("record").cast("string"))
     .write.option("lineSep", END).option("maxRecordsPerFile", FILE_RECORDS).text(path))


def split_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and content of each record of an archive, which may be compressed."""
    if content[:2] == b"\x1f\x8b":
        content = gzip.decompress(content)
    at = 0
    while at < len(content):
        head = content.find(b"\r\n\r\n", at)
        if not content.startswith(b"WARC/", at) or head < 0:
            raise ValueError(f"no record begins at byte {at}")
        fields = headers(content[at:head].split(b"\r\n")[1:])
        end = head + 4 + int(fields["content-length"])
        if end > len(content):
            raise ValueError(f"the record at byte {at} is cut off")
        yield fields, content[head + 4:end]
        at = end + 4


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The response, revisit and continuation records of the archives in ``path``, as they lie there.

    A segment has the identifier of the record that it belongs to; whole records have no segment
    number. Each file is read by one task, in memory.
    """
    arrow = to_arrow_schema(RECORD)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for fields, block in split_records(content.as_py()):
                    if fields.get("warc-type") in ("response", "revisit", "continuation"):
                        key, refers, segment, total = map(fields.get, ("page-key", "refers-to-page-key", "warc-segment-number", "warc-segment-total-length"))
                        rows.append(((fields.get("warc-segment-origin-id") or fields["warc-record-id"]).strip("<>"), key and unquote(key),
                                     fields["warc-type"], refers and unquote(refers), fields.get("warc-payload-digest", "").rpartition(":")[2],
                                     segment and int(segment), total and int(total), block))
                for i in range(0, len(rows), 1000):
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows[i:i + 1000]), arrow)], schema=arrow)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(read, RECORD)


def join_segments(records: DataFrame) -> DataFrame:
    """Whole records: those that were never split, and the split ones, put together in the order of their segments.

    Only segments are shuffled, and a task holds those of one record at a time. A record that lacks a
    segment, has one twice, or is not as long as its last segment says, is an error.
    """
    parts = records.where("segment IS NOT NULL").groupBy("record_id").agg(
        F.sort_array(F.collect_list(F.struct("segment", "key", "record_type", "digest", "block"))).alias("parts"),
        F.max("total_length").alias("total_length"))
    joined = F.array_join(F.transform("parts", lambda part: part.block.cast("string")), "").cast("binary")
    whole = (F.transform("parts", lambda part: part.segment) == F.sequence(F.lit(1), F.size("parts"))) & F.col("total_length").eqNullSafe(F.octet_length(joined))
    problem = F.raise_error(F.concat(F.lit("segments are missing, repeated or cut in record "), "record_id")).cast("binary")
    first = F.col("parts")[0]
    return records.where("segment IS NULL").unionByName(parts.select(
        "record_id", first.key.alias("key"), first.record_type.alias("record_type"), F.lit(None).cast("string").alias("refers_to"),
        first.digest.alias("digest"), F.lit(None).cast("int").alias("segment"), "total_length", F.when(whole, joined).otherwise(problem).alias("block")))


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """``(key, record_type, refers_to, payload_digest, payload_bytes, payload)``, one row per page in the archives of ``path``.

    A response has its payload without HTTP headers and transfer framing, and the digest of the bytes
    read. A revisit has none: digest and size are those it was written with, and ``refers_to`` is the
    key of the page that has the payload.
    """
    arrow = to_arrow_schema(PAGE)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for kind, told, block in zip(*(batch.column(c) for c in ("record_type", "digest", "block"))):
                payload, fields = http_payload(block.as_py())
                if kind.as_py() == "revisit":
                    size = fields.get("content-length")
                    rows.append((told.as_py() or None, size and int(size), None))
                else:
                    rows.append((digest_text(sha1(payload).hexdigest()), len(payload), payload))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in PAGE.names[:3]),
                                              *(pa.array(c, f.type) for c, f in zip(zip(*rows), list(arrow)[3:]))], schema=arrow)

    return join_segments(read_records(spark, path)).mapInArrow(decode, PAGE)
