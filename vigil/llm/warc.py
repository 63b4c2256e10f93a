"""Writing pages to web archives (WARC) and reading them back.

Every record is a gzip member of its own, so a reader can start at any record
and a damaged one costs no other. The reader goes through an archive once,
decompressing piece by piece, takes each record's block by its Content-Length
and verifies the digests.

An archive is a row (``archive``, ``content``): bytes that are a valid
``.warc.gz`` file. Spark's ``binaryFile`` source gives files in the same form.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.tables import saved, table

#: An archive is closed after so many bytes.
ARCHIVE_BYTES = 8_000_000
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "archive string, offset long, record_id string, record_type string, refers_to string, target_uri string, payload_digest string, payload_bytes long, payload binary, problem string"


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member: the page with its HTTP header, or only that header if it repeats another page."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url or "about:blank"),
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else REVISIT,
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    packer = zlib.compressobj(wbits=31)
    return packer.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def fields_of(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def members(content: bytes, step: int = 1 << 16) -> Iterator[tuple[int, bytes, str | None]]:
    """(offset, data, problem) of each gzip member, decompressed in steps.

    After a damaged member, reading goes on at the next one.
    """
    at, view = 0, memoryview(content)
    while at < len(content):
        member, data, end, problem = zlib.decompressobj(wbits=31), [], at, None
        try:
            while not member.eof and end < len(content):
                data.append(member.decompress(view[end : end + step]))
                end += step
            if not member.eof:
                problem = "truncated"
        except zlib.error:
            problem = "damaged"
        yield at, b"".join(data), problem
        following = min(end, len(content)) - len(member.unused_data) if problem is None else content.find(b"\x1f\x8b\x08", at + 1)
        at = following if following > at else len(content)


def read_record(data: bytes) -> dict:
    """A record's fields, payload and first problem: framing by Content-Length, then the digests."""
    head, found, rest = data.partition(b"\r\n\r\n")
    fields = fields_of(head)
    length = fields.get("content-length", "")
    if not found or not head.startswith(b"WARC/") or not length.isdecimal():
        return {"problem": "not a record"}
    block, tail = rest[: int(length)], rest[int(length) :]
    http, _, payload = block.partition(b"\r\n\r\n")
    kind, stated = fields.get("warc-type"), fields.get("warc-payload-digest", "").removeprefix("sha1:")
    full = fields_of(http).get("content-length", "") if kind == "revisit" else str(len(payload))
    problem = None
    if len(block) < int(length) or tail != b"\r\n\r\n":
        problem = "wrong length"
    elif fields.get("warc-block-digest", "").removeprefix("sha1:") not in ("", digest(block)):
        problem = "wrong block digest"
    elif kind == "response" and stated not in ("", digest(payload)):
        problem = "wrong payload digest"
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": kind,
        "refers_to": fields.get("warc-refers-to"),
        "target_uri": fields.get("warc-target-uri"),
        "payload_digest": stated or None,
        "payload_bytes": int(full) if full.isdecimal() else None,
        "payload": None if kind == "revisit" else payload,
        "problem": problem,
    }


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Every record of ``archives`` (archive, content) in order, unreadable ones with their ``problem``.

    A null or empty archive has no records. ``payloads=False`` verifies payloads but leaves them out.
    """
    kinds = {"offset": pa.int64(), "payload_bytes": pa.int64(), "payload": pa.binary()}
    schema = pa.schema([(name, kinds.get(name, pa.string())) for name in (column.split()[0] for column in RECORDS.split(", "))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows, held = [], 0
                for offset, data, problem in members(content.as_py() or b""):
                    row = {"archive": name, "offset": offset} | ({"problem": problem} if problem else read_record(data))
                    rows.append(row if payloads else row | {"payload": None})
                    held += len(data)
                    if held > ARCHIVE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return archives.select("archive", "content").mapInArrow(read, RECORDS)


def with_revisits(pages: DataFrame, smallest: int) -> DataFrame:
    """``page_id``, ``url``, ``payload`` and ``refers_to``: for a page whose payload of at least ``smallest`` bytes an earlier page has, the smallest such ``page_id``."""
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    # Two digests tell payloads apart; only they and the ids are grouped, not the pages.
    prints = saved(pages.select("page_id", F.octet_length(payload).alias("bytes"), F.sha1(payload).alias("print")), "page-digests")
    first = prints.where(F.col("bytes") >= smallest).groupBy("print").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    later = prints.join(first, "print").where("page_id > first").groupBy("page_id", "print").agg(F.min("first").alias("refers_to"))
    rows = pages.select("page_id", "url", payload.alias("payload"))
    return rows.withColumn("print", F.sha1("payload")).join(later, ["page_id", "print"], "left").drop("print")


def write_archives(pages: DataFrame, smallest: int = 0) -> DataFrame:
    """Archives with one record for each row of ``pages`` (page_id, url, html).

    Of pages with equal payloads of at least ``smallest`` bytes, the one with the
    smallest ``page_id`` is stored and the others refer to it; rows that repeat
    that ``page_id`` are stored again. Null pages are empty ones.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def archive() -> pa.RecordBatch:
            content = b"".join(held)
            return pa.RecordBatch.from_pylist([{"archive": f"{digest(content)}.warc.gz", "content": content}] if held else [], pa.schema([("archive", pa.string()), ("content", pa.binary())]))

        for batch in batches:
            for page_id, url, payload, refers_to in zip(*(column for column in batch.columns)):
                held.append(record(page_id.as_py(), url.as_py(), payload.as_py(), refers_to.as_py(), date))
                size += len(held[-1])
                if size > ARCHIVE_BYTES:
                    yield archive()
                    held, size = [], 0
        yield archive()

    return saved(with_revisits(pages, smallest).select("page_id", "url", "payload", "refers_to").mapInArrow(write, "archive string, content binary"), "archives")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to archives and read back: how each one is stored, and its verified digest."""
    records = read_archives(write_archives(table(spark, folder, "pages")), payloads=False)
    number = lambda column: F.nullif(F.regexp_extract(column, r"<urn:page:(-?\d*)>", 1), F.lit("")).cast("long")
    return records.select(number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"), "archive", "offset", "problem")
