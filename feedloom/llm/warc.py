"""WARC archives: written with revisit records for repeated payloads, and read in sequence.

Each record is a gzip member of its own, a page an HTTP response. The reader keeps one chunk of the
file and one record in memory, finds the end of a record by its content length
and checks its payload's digest.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.text import iso_millis_utc
from feedloom.llm import tokens
from feedloom.llm.storage import stored
from feedloom.session import new_run_dir

CHUNK_BYTES = 1 << 16
PAGE = "urn:page:"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page: str, url: str, payload: bytes, digest: str, length: int, refers_to: str | None, date: str) -> bytes:
    """One gzip member with an HTTP response, or with a revisit that has no block."""
    http = b"" if refers_to else b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % length
    headers = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{PAGE}{page}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Payload-Length": str(length),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(0 if refers_to else len(http) + len(payload)),
    }
    if refers_to:
        headers |= {"WARC-Refers-To": f"<{PAGE}{refers_to}>", "WARC-Profile": REVISIT}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + http + (b"" if refers_to else payload) + b"\r\n\r\n") + packer.flush()


def _fields(lines: list[str]) -> dict[str, str]:
    """Header fields by lower-case name; a line that starts with a blank continues the one before."""
    fields: dict[str, str] = {}
    name = ""
    for line in lines:
        if line[:1] in (" ", "\t") and name:
            fields[name] += " " + line.strip()
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip()
    return fields


def _unchunked(body: bytes) -> bytes:
    """An HTTP body without the framing of chunked transfer; what is no such frame ends it."""
    parts, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0:
        size = body[at:end].partition(b";")[0].strip()
        if not re.fullmatch(rb"[0-9A-Fa-f]{1,8}", size) or not int(size, 16):
            break
        at = end + 2 + int(size, 16) + 2
        parts.append(body[end + 2 : at - 2])
    return b"".join(parts)


def _payload(headers: dict[str, str], block: bytes) -> tuple[bytes, list[bytes]]:
    """What a record holds, without HTTP headers and chunk frames, and the forms of it that a
    payload digest may cover: writers differ on whether it includes the frames."""
    if not headers.get("content-type", "").lower().startswith("application/http"):
        return block, [block]
    head, _, body = block.partition(b"\r\n\r\n")
    http = _fields(head.decode("latin-1").split("\r\n")[1:])
    if http.get("transfer-encoding", "").lower() != "chunked":
        return body, [body]
    whole = _unchunked(body)
    return whole, [whole, body]


def _matches(digest: str, data: bytes) -> bool:
    """Whether a labelled digest, in base32 or hex, is that of ``data``; true for unknown algorithms."""
    algorithm, _, value = digest.partition(":")
    algorithm = algorithm.lower().replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    found = hashlib.new(algorithm, data).digest()
    return value.upper().rstrip("=") in (base64.b32encode(found).decode().rstrip("="), found.hex().upper())


def read_records(source: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (by lower-case name) and payload of each record of a ``.warc.gz`` stream, in order,
    whatever its type. A record that ends early, or that doesn't match a digest it
    states, is an error. The payload digests of revisits and of records
    that were cut off when written cover more than the record holds; they aren't checked."""
    rest = b""
    while True:
        rest = rest or source.read(CHUNK_BYTES)
        if not rest:
            return
        member, unpacked = zlib.decompressobj(31), bytearray()
        headers: dict[str, str] = {}
        body = -1
        while not member.eof:
            if not rest:
                raise ValueError("the archive ends inside a record")
            unpacked += member.decompress(rest)
            rest = member.unused_data if member.eof else source.read(CHUNK_BYTES)
            if body < 0 and (end := unpacked.find(b"\r\n\r\n")) >= 0:
                body = end + 4
                lines = unpacked[:end].decode("utf-8", "replace").split("\r\n")
                if not lines[0].startswith("WARC/"):
                    raise ValueError(f"not a WARC record: {lines[0][:40]!r}")
                headers = _fields(lines[1:])
        name = headers.get("warc-record-id")
        length = headers.get("content-length", "")
        if body < 0 or not length.isdecimal() or bytes(unpacked[body + int(length) :]) != b"\r\n\r\n":
            raise ValueError(f"wrong length of {name}")
        block = bytes(unpacked[body : body + int(length)])
        payload, forms = _payload(headers, block)
        partial = headers.get("warc-type") == "revisit" or "warc-truncated" in headers
        stated = headers.get("warc-payload-digest")
        if not _matches(headers.get("warc-block-digest", ""), block) or (stated and not partial and not any(_matches(stated, f) for f in forms)):
            raise ValueError(f"wrong digest of {name}")
        yield headers, payload


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html",
                   fetched: str | None = None) -> DataFrame:
    """Write every page to a ``.warc.gz`` file in ``folder`` (shared, any file system
    that pyarrow opens) and return the paths, one row each (``path``).

    Of pages with equal payloads, the one with the smallest id is written in
    full and the others as revisits of it. Null and empty payloads are equal
    payloads of no bytes; a null url is empty. ``fetched`` names the column with the time of
    each page; without it, or where it is null, that is now. Rows without an id are written
    in full, and so is every row that shares the smallest id. A task that is
    repeated writes a new file; only finished files are returned.
    """
    payload = F.coalesce(F.col(html), F.lit(""))
    date = iso_millis_utc(F.coalesce(F.col(fetched), F.current_timestamp()) if fetched else F.current_timestamp())
    rows = pages.select(date.alias("date"), F.col(page_id).cast("string").alias("page"), F.col(page_id).alias("id"), F.coalesce(url, F.lit("")).alias("url"), payload.alias("html"))
    digests = rows.select("id", F.sha1(F.encode("html", "UTF-8")).alias("digest"))
    originals = digests.groupBy("digest").agg(F.min("id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n")
    originals = stored(originals, "warc")
    rows = rows.withColumn("digest", F.sha1(F.encode("html", "UTF-8"))).join(originals, "digest", "left")
    rows = rows.withColumn("refers_to", F.when(F.col("id") > F.col("original"), F.col("original").cast("string"))).drop("id", "original", "digest")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        place = TaskContext.get()
        path = f"{folder}/part-{place.partitionId():05d}-{place.taskAttemptId()}.warc.gz"
        system, inside = _open(path)
        system.create_dir(inside.rpartition("/")[0], recursive=True)
        with system.open_output_stream(inside, compression=None) as out:
            for batch in tokens.pieces(chain([first], batches), "html"):
                for row in batch.to_pylist():
                    payload = row["html"].encode()
                    out.write(record(row["page"] or "", row["url"], payload, payload_digest(payload), len(payload), row["refers_to"], row["date"]))
        yield pa.RecordBatch.from_arrays([pa.array([path])], names=["path"])

    return stored(rows.mapInArrow(write, "path string"), "warc")


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path inside it."""
    return fs.FileSystem.from_uri(path) if ":/" in path else (fs.LocalFileSystem(), path)


def _page(record_id: str | None) -> str | None:
    """The page of a record that ``write_archives`` wrote, else the record's id."""
    return (record_id or "").strip("<>").removeprefix(PAGE) or None


def read_archives(paths: DataFrame) -> DataFrame:
    """The records of the archives at ``path``, also of other writers: ``page_id`` (text; their
    records' ids), ``record_type``, ``url``, ``payload_digest`` (of the record, or computed where it
    states none), ``payload_bytes``, ``refers_to`` and ``payload`` (null for revisits). What a record
    doesn't tell is null, like the url of a ``warcinfo`` record."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                system, inside = _open(path)
                with system.open_input_stream(inside, compression=None) as source:
                    rows: list[dict] = []
                    size = 0
                    for headers, payload in read_records(source):
                        whole = headers.get("warc-type") != "revisit"
                        digest = headers.get("warc-payload-digest") or (f"sha1:{payload_digest(payload)}" if whole else None)
                        length = headers.get("warc-payload-length")
                        rows.append(
                            {
                                "page_id": _page(headers.get("warc-record-id")),
                                "record_type": headers.get("warc-type"),
                                "url": headers.get("warc-target-uri"),
                                "payload_digest": digest and digest.removeprefix("sha1:"),
                                "payload_bytes": len(payload) if whole else length and int(length),
                                "refers_to": _page(headers.get("warc-refers-to")),
                                "payload": payload if whole else None,
                            }
                        )
                        size += len(payload)
                        if size > 8_000_000 or len(rows) >= 5_000:
                            yield pa.RecordBatch.from_pylist(rows, schema=_RECORD)
                            rows, size = [], 0
                    if rows:
                        yield pa.RecordBatch.from_pylist(rows, schema=_RECORD)

    return paths.repartition(paths.sparkSession.sparkContext.defaultParallelism * 4).mapInArrow(
        read, "page_id string, record_type string, url string, payload_digest string, payload_bytes long, refers_to string, payload binary"
    )


_RECORD = pa.schema(
    [("page_id", pa.string()), ("record_type", pa.string()), ("url", pa.string()), ("payload_digest", pa.string()),
     ("payload_bytes", pa.int64()), ("refers_to", pa.string()), ("payload", pa.binary())]
)


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """All pages written to WARC archives and read back from them."""
    pages = spark.read.parquet(f"{tables}/pages.parquet")
    records = read_archives(write_archives(pages, new_run_dir(spark, "warc")))
    return records.select(
        F.col("page_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )
