"""WARC archives of web pages: writing with revisits and segments, and reading whole payloads back.

Pages become HTTP responses in chunked transfer framing. A response longer
than a segment is spread over continuation records. Reading groups those by
the identifier of the record they continue, orders them by segment number,
checks the total length, and takes the payload out of its chunks.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.common import read_table, slices, stage_table
from cadence.plans.workspace import job_folder

HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
# A row is written once its records have so many bytes; a file holds up to FILE_ROWS rows, whatever the pages' sizes.
ROW_BYTES, FILE_ROWS = 1 << 20, 32
# Pages with equal payloads are dealt out in parts of at most about one in PARTS of all pages.
PARTS = 1000
RECORD_FIELDS = (
    "record_id string, origin_id string, segment int, total_length bigint, page_id bigint, url string, "
    "record_type string, refers_to bigint, digest string, block binary"
)
PAGE_FIELDS = "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, payload binary"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC headers state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes, size: int) -> bytes:
    """The payload in HTTP chunked transfer framing."""
    parts = []
    for at in range(0, len(payload), size):
        part = payload[at : at + size]
        parts += (b"%x\r\n" % len(part), part, b"\r\n")
    return b"".join(parts) + b"0\r\n\r\n"


def dechunked(body: bytes) -> bytes:
    """The payload taken out of chunked transfer framing; chunk extensions and trailers are skipped."""
    parts, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[line + 2 : line + 2 + size])
        at = line + 2 + size + 2


def _record(fields: list[tuple[str, object]], block: bytes) -> bytes:
    head = "".join(f"{k}: {v}\r\n" for k, v in fields if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"Content-Length: %d\r\n\r\n" % len(block) + block + b"\r\n\r\n"


def page_records(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool, digest: str, size: int,
                 date: str, segment_bytes: int, chunk_bytes: int) -> Iterator[bytes]:
    """The WARC records of one page: a revisit, or a response and the records that continue it."""
    name = f"<urn:uuid:{uuid.uuid4()}>"
    about = [
        ("WARC-Record-ID", name), ("WARC-Date", date), ("WARC-Target-URI", None if url is None else quote(url, safe="%/:?#[]@!$&'()*+,;=~")),
        ("X-Page-Id", page_id), ("WARC-Payload-Digest", f"sha1:{digest}"), ("Content-Type", "application/http; msgtype=response"),
    ]
    if revisit:
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        head = HTTP_HEAD + b"Content-Length: %d\r\n\r\n" % size
        yield _record([("WARC-Type", "revisit"), *about, ("WARC-Profile", profile), ("X-Refers-To-Page-Id", refers_to)], head)
        return
    block = HTTP_HEAD + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload, chunk_bytes)
    if len(block) <= segment_bytes:
        yield _record([("WARC-Type", "response"), *about], block)
        return
    yield _record([("WARC-Type", "response"), *about, ("WARC-Segment-Number", 1)], block[:segment_bytes])
    for number, at in enumerate(range(segment_bytes, len(block), segment_bytes), 2):
        last = at + segment_bytes >= len(block)
        fields = [("WARC-Type", "continuation"), ("WARC-Record-ID", f"<urn:uuid:{uuid.uuid4()}>"), ("WARC-Date", date), ("WARC-Segment-Origin-ID", name),
                  ("WARC-Segment-Number", number), ("WARC-Segment-Total-Length", len(block) if last else None)]
        yield _record(fields, block[at : at + segment_bytes])


def write_warc(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, segment_bytes: int = 1 << 15, chunk_bytes: int = 1 << 13) -> None:
    """Write ``pages`` (page_id, url, html) to gzipped WARC files in the new ``folder``.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, that
    with the smallest page_id is stored and the others refer to it. A null
    html is an empty payload. Rows that share the smallest page_id are all
    stored; equal pages without any page_id are all stored. Other columns are
    ignored. Spark commits the files, so a lost executor leaves no half file.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("bigint"), "url", html.alias("html"), F.sha1(html.cast("binary")).alias("sha1"), F.octet_length(html).alias("size"))
    first = rows.where(F.col("size") >= min_revisit_bytes).groupBy("sha1").agg(F.min("page_id").alias("keeper"), F.count(F.lit(1)).alias("n"))
    first = stage_table(first, "payloads")
    part_rows = max(1.0, (first.agg(F.sum("n")).first()[0] or 0) / PARTS)
    # Fewer than PARTS payloads are that frequent; each has its first page repeated once per part.
    parts = F.ceil(F.col("n") / part_rows)
    frequent = F.broadcast(first.where(F.col("n") > part_rows).select("sha1", parts.alias("parts")))
    rows = rows.join(frequent, "sha1", "left").withColumn("part", F.pmod(F.xxhash64("page_id", "url"), F.coalesce("parts", F.lit(1))))
    first = first.select("sha1", "keeper", F.explode(F.sequence(F.lit(0).cast("bigint"), parts - 1)).alias("part"))
    repeat = F.col("keeper").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("keeper"))
    judged = rows.join(first, ["sha1", "part"], "left").select("page_id", "url", F.when(~repeat, F.col("html")).alias("html"), "sha1", "size", F.when(repeat, F.col("keeper")).alias("refers_to"))

    def records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        row = lambda: pa.RecordBatch.from_arrays([pa.array([b"".join(held)[:-1]], pa.binary())], ["records"])  # the writer adds the last line feed
        for batch in slices(batches):
            for page_id, url, text, sha1, length, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                digest = base64.b32encode(bytes.fromhex(sha1)).decode()
                payload = (text or "").encode()
                for record in page_records(page_id, url, payload, refers_to, text is None, digest, length, date, segment_bytes, chunk_bytes):
                    held.append(record)
                    size += len(record)
                    if size >= ROW_BYTES:
                        yield row()
                        held, size = [], 0
        if held:
            yield row()

    written = judged.mapInArrow(records, "records binary").select(F.col("records").cast("string"))
    written.write.option("maxRecordsPerFile", FILE_ROWS).option("compression", "gzip").text(folder)


def parse_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record of a WARC file, gzipped or not."""
    if content[:2] == b"\x1f\x8b":
        parts = []
        while content:
            member = zlib.decompressobj(31)
            parts.append(member.decompress(content))
            content = member.unused_data
        content = b"".join(parts)
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        lines = content[at:end].decode().split("\r\n")
        fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
        start, at = end + 4, end + 4 + int(fields["content-length"]) + 4
        yield fields, content[start : at - 4]


def read_records(spark: SparkSession, folder: str, segmented: bool) -> DataFrame:
    """The records of a folder's WARC files that are (or aren't) segments of a longer one."""
    whole = lambda v: None if v is None else int(v)

    def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            rows, size = [], 0
            for f, block in parse_records(batch.column(0)[0].as_py()):
                if ("warc-segment-number" in f) != segmented:
                    continue
                digest = f.get("warc-payload-digest")
                rows.append((f["warc-record-id"], f.get("warc-segment-origin-id"), whole(f.get("warc-segment-number")), whole(f.get("warc-segment-total-length")),
                             whole(f.get("x-page-id")), f.get("warc-target-uri"), f["warc-type"], whole(f.get("x-refers-to-page-id")), digest and digest.split(":")[1], block))
                size += len(block)
                if size >= 4 * ROW_BYTES:
                    yield _batch(rows, RECORD_TYPES, RECORD_FIELDS)
                    rows, size = [], 0
            if rows:
                yield _batch(rows, RECORD_TYPES, RECORD_FIELDS)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    return files.select("content").mapInArrow(parse, RECORD_FIELDS)


RECORD_TYPES = (pa.string(), pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary())
PAGE_TYPES = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary())


def _batch(rows: list[tuple], types: tuple, fields: str) -> pa.RecordBatch:
    names = [f.split()[0] for f in fields.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types, strict=True)], names)


def reassemble(segments: DataFrame) -> DataFrame:
    """Join segments into the records they came from, failing on a missing segment or a wrong length."""
    part = F.struct("segment", "block", "total_length")
    names = [f.split()[0] for f in RECORD_FIELDS.split(", ")]
    head = [F.max(c).alias(c) for c in names if c not in ("record_id", "origin_id", "segment", "total_length", "block", "record_type")]
    joined = segments.groupBy(F.coalesce("origin_id", "record_id").alias("record_id")).agg(
        F.array_sort(F.collect_list(part)).alias("_parts"), F.max("total_length").alias("total_length"),
        F.max(F.when(F.col("segment") == 1, F.col("record_type"))).alias("record_type"), *head,
    )
    # Strings hold any bytes; joined at once, each segment is copied once.
    block = F.array_join(F.transform("_parts", lambda p: p["block"].cast("string")), "").cast("binary")
    right = (F.octet_length("block") == F.col("total_length")) & (F.col("_parts")[F.size("_parts") - 1]["segment"] == F.size("_parts"))
    checked = F.when(right, F.col("block")).otherwise(F.raise_error(F.concat(F.lit("incomplete record "), F.col("record_id"))).cast("binary"))
    blank = {"origin_id": F.lit(None).cast("string"), "segment": F.lit(None).cast("int")}
    return joined.withColumn("block", block).withColumn("block", checked).withColumns(blank).select(*names)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Pages of a folder's WARC files: page_id, url, record_type, refers_to, payload_bytes, payload_digest, payload.

    A revisit has no payload; its size and digest are those of the page it
    refers to. A payload that doesn't match its digest fails the job.
    """

    def pages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for page_id, url, kind, refers_to, digest, block in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                head, _, body = block.partition(b"\r\n\r\n")
                fields = dict(line.lower().split(b": ", 1) for line in head.split(b"\r\n")[1:])
                if kind == "revisit":
                    rows.append((page_id, url, kind, refers_to, int(fields[b"content-length"]), digest, None))
                    continue
                payload = dechunked(body) if fields.get(b"transfer-encoding") == b"chunked" else body
                if digest is not None and payload_digest(payload) != digest:
                    raise ValueError(f"payload of page {page_id} doesn't match its digest")
                rows.append((page_id, url, kind, refers_to, len(payload), payload_digest(payload), payload))
            yield _batch(rows, PAGE_TYPES, PAGE_FIELDS)

    records = read_records(spark, folder, segmented=False).unionByName(reassemble(read_records(spark, folder, segmented=True)))
    return records.select("page_id", "url", "record_type", "refers_to", "digest", "block").mapInArrow(pages, PAGE_FIELDS)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives and report each page as read back from them."""
    archive = job_folder(spark, "warc")
    write_warc(read_table(spark, folder, "pages"), archive)
    return read_warc(spark, archive).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
