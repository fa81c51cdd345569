"""WARC archives of web pages: writing with revisits and segments, and reading back.

Archives are written by Spark's text writer, whose record separator is the one
WARC prescribes, and are read by splitting at the version line of a record. Each
page is an HTTP response in chunked transfer framing. A block longer than
``SEGMENT_BYTES`` continues in further records, which the reader groups by
their origin, orders by number and checks against the stated total length.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.llm.texts import each_value, read_table, ship_package
from searchlens.session import job_folder

VERSION = b"WARC/1.1\r\n"
RECORD_END = "\r\n\r\n"
SEGMENT_BYTES = 32 * 1024
CHUNK_BYTES = 8 * 1024
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
# Records handed on at once.
BATCH = 256

RECORD = {
    "page_id": ("bigint", pa.int64()),
    "url": ("string", pa.string()),
    "record_type": ("string", pa.string()),
    "refers_to": ("bigint", pa.int64()),
    "payload_digest": ("string", pa.string()),
    "payload_bytes": ("bigint", pa.int64()),
    "origin": ("string", pa.string()),
    "segment": ("int", pa.int32()),
    "total": ("bigint", pa.int64()),
    "content": ("binary", pa.binary()),
}


def digest_of(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes) -> bytes:
    """``payload`` in chunked transfer framing. A chunk ends inside every ``VERSION`` line, so a block never holds one."""
    out = []
    parts = payload.split(VERSION)
    for i, part in enumerate(parts):
        part = (VERSION[5:] if i else b"") + part + (VERSION[:5] if i < len(parts) - 1 else b"")
        for start in range(0, len(part), CHUNK_BYTES):
            chunk = part[start : start + CHUNK_BYTES]
            out.append(b"%x\r\n%b\r\n" % (len(chunk), chunk))
    return b"".join(out) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The payload of a body in chunked transfer framing."""
    out, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(out)
        out.append(body[line + 2 : line + 2 + size])
        if len(out[-1]) < size or body[line + 2 + size : line + 4 + size] != b"\r\n":
            raise ValueError("a chunk does not have its stated size")
        at = line + 4 + size


def _record(fields: dict, block: bytes) -> bytes:
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return VERSION + lines.encode() + b"Content-Length: %d\r\n\r\n" % len(block) + block


def records_of(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> list[bytes]:
    """The record, or the segments, of one page; with ``refers_to``, a revisit of that page's equal payload."""
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else "".join(url.split()),
        "WARC-Payload-Digest": f"sha1:{digest_of(payload)}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is not None:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["Refers-To-Page-ID"] = refers_to
        return [_record(fields, HTTP + b"Content-Length: %d\r\n\r\n" % len(payload))]
    block = HTTP + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    if len(block) <= SEGMENT_BYTES:
        return [_record(fields, block)]
    out = []
    for number, start in enumerate(range(0, len(block), SEGMENT_BYTES), 1):
        own = dict(fields) if number == 1 else {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
            "WARC-Date": date,
            "WARC-Segment-Origin-ID": fields["WARC-Record-ID"],
        }
        own["WARC-Segment-Number"] = number
        if start + SEGMENT_BYTES >= len(block):
            own["WARC-Segment-Total-Length"] = len(block)
        out.append(_record(own, block[start : start + SEGMENT_BYTES]))
    return out


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write ``pages`` (page_id, url, html) as archives in the new folder ``path``.

    A table of the payloads that several pages have is left beside it.

    Of pages with equal payloads of at least ``min_revisit_bytes`` the smallest
    ``page_id`` is the response, and its payload is stored once; the others are
    revisits. Exact repeats of that row are responses too. A null html is an
    empty payload; a page without an id is a revisit wherever an equal one has an id.
    """
    rows = pages.select("page_id", "url", F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("sha", F.unhex(F.sha1("payload")))
    shared = (
        rows.where(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("sha")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .select("sha", "first")
    )
    # Written first, so that Spark knows its size: it sends a small table to all
    # tasks, and only for a large one are the pages themselves shuffled.
    equal = f"{path.rstrip('/')}-equal-payloads"
    shared.write.parquet(equal)
    shared = pages.sparkSession.read.parquet(equal)
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to")
    ship_package()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (
            record
            for batch in batches
            for row in zip(*batch.columns)
            for record in records_of(*(value.as_py() for value in row), date)
        )
        for some in batched(found, BATCH):
            yield pa.RecordBatch.from_arrays([pa.array(some, pa.binary())], ["record"])

    (
        rows.join(shared, "sha", "left")
        .select("page_id", "url", "payload", refers)
        .mapInArrow(write, "record binary")
        .select(F.col("record").cast("string"))
        .write.option("lineSep", RECORD_END)
        .text(path)
    )


def _fields(head: bytes) -> dict[str, str]:
    return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode().split("\r\n"))}


def payload_of(block: bytes) -> bytes:
    """The payload of a whole HTTP response block."""
    head, _, body = block.partition(b"\r\n\r\n")
    return unchunked(body) if _fields(head).get("transfer-encoding") == "chunked" else body


def parse_record(record: bytes) -> dict:
    """The columns of :data:`RECORD` for one record; ``content`` is its payload, or its block if it is a segment."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    size = int(fields["content-length"])
    if len(rest) < size:
        raise ValueError(f"record {fields.get('warc-record-id')} is shorter than it states")
    block = rest[:size]

    def number(name: str) -> int | None:
        return int(fields[name]) if name in fields else None

    out = dict.fromkeys(RECORD) | {
        "page_id": number("page-id"),
        "url": fields.get("warc-target-uri"),
        "record_type": fields["warc-type"],
        "refers_to": number("refers-to-page-id"),
        "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
        "origin": fields.get("warc-segment-origin-id", fields["warc-record-id"]),
        "segment": number("warc-segment-number"),
        "total": number("warc-segment-total-length"),
    }
    if out["segment"] is not None:
        return out | {"content": block}
    if out["record_type"] == "revisit":
        return out | {"payload_bytes": int(_fields(block)["content-length"])}
    return out | {"content": _verified(payload_of(block), out["payload_digest"])}


def _verified(payload: bytes, digest: str | None) -> bytes:
    if digest is not None and digest_of(payload) != digest:
        raise ValueError("a payload does not match its digest")
    return payload


def _joined(segments: list[dict]) -> bytes:
    """The payload of a record from all its segments, in any order."""
    segments = sorted(segments, key=lambda s: s["segment"])
    block = b"".join(s["content"] for s in segments)
    if [s["segment"] for s in segments] != [*range(1, len(segments) + 1)] or segments[-1]["total"] != len(block):
        raise ValueError("segments are missing or repeated")
    return _verified(payload_of(block), segments[0]["payload_digest"])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per page in the archives: page_id, url, record_type, refers_to, payload, its size and its digest.

    ``payload`` is null for revisits, whose size and digest are those of the
    page they refer to. A damaged record, a missing segment or a payload that
    does not match its stated digest raises an error.
    """
    # The version line alone is the separator: its first letter does not recur in
    # it, so no reader can take a wrong start for it and miss the right one.
    records = spark.read.option("lineSep", VERSION.decode()).text(path).where("value != ''")
    ddl = f"struct<{','.join(f'{k}:{v[0]}' for k, v in RECORD.items())}>"
    arrow = pa.struct([(k, v[1]) for k, v in RECORD.items()])
    parse = each_value(lambda: parse_record, ddl, arrow)
    segmented = F.substring_index("value", RECORD_END, 1).contains("WARC-Segment-Number")

    def parsed(rows: DataFrame) -> DataFrame:
        return rows.select(parse(F.col("value").cast("binary")).alias("record")).select("record.*")

    join = each_value(lambda: _joined, "binary", pa.binary())
    first = [F.first(c, ignorenulls=True).alias(c) for c in ("page_id", "url", "refers_to", "payload_digest", "payload_bytes")]
    together = (
        parsed(records.where(segmented))
        .groupBy("origin")
        .agg(*first, F.collect_list(F.struct("segment", "total", "payload_digest", "content")).alias("segments"))
        .select("*", F.lit("response").alias("record_type"), join("segments").alias("content"))
    )
    pages = parsed(records.where(~segmented)).unionByName(together, allowMissingColumns=True)
    return pages.select(
        "page_id",
        "url",
        "record_type",
        "refers_to",
        F.col("content").alias("payload"),
        F.coalesce(F.octet_length("content"), "payload_bytes").cast("long").alias("payload_bytes"),
        "payload_digest",
    )


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as archives in the shared storage folder, and list what is read back, one row per page."""
    path = job_folder(spark, "warc")
    write_archives(read_table(spark, folder, "pages"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
