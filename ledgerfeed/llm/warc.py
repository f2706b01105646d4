"""Write web pages as WARC archives and read archives back.

An archive is a gzip file of about 32 MB of records, written by Spark, so it can lie in any store that Spark reaches.
A page whose payload equals that of an earlier one becomes a revisit record without the payload.

Pages may contain text that looks like the beginning of a record. The reader therefore takes every such place as a mere
candidate and computes where a record there would end. Only candidates that the chain of ends
reaches from the beginning of the file are records.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfeed.session import ship_package, write_and_read

ARCHIVE_BYTES = 32 << 20
HEADER_BYTES = 1 << 14  # of a record at most
LEAST_REVISIT = 100
_CRLF = "\r\n"
_MAGIC = re.compile(rb"WARC/1\.[01]\r\n")
_REVISIT = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
_FIELDS = "page string, type string, uri string, refers_to string, payload_bytes long, payload_digest string, payload binary"


def write_archives(
    pages: DataFrame, path: str, id_column: str = "page_id", url_column: str = "url", payload_column: str = "html",
    date: str = "1970-01-01T00:00:00Z",
) -> None:
    """Write one record for each row into a new folder of archives.

    Among rows with equal payloads of at least 100 bytes the one with the smallest id is a response and the others
    are revisits of it; shorter payloads are always responses. A null payload counts as empty, a null url is left out, and a row
    without an id is written with an empty one. Rows that repeat the smallest id are all responses.
    """
    payload = F.coalesce(F.col(payload_column).cast("binary"), F.lit("").cast("binary"))
    url = F.regexp_replace(F.col(url_column), r"[\x00-\x20\x7F]", "")
    own = pages.select(F.col(id_column).alias("id"), url.alias("url"), payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    sized = write_and_read(own.select("id", "digest", F.octet_length("payload").alias("n")), "warc-digests")
    count, total = sized.agg(F.count("*"), F.sum("n")).first()
    first = sized.where(F.col("n") >= LEAST_REVISIT).groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("times")).where("times > 1")
    revisit = F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_CRLF}Content-Type: text/html; charset=utf-8{_CRLF}Content-Length: "), F.octet_length("payload"), F.lit(2 * _CRLF))
    body = F.when(revisit, http.cast("binary")).otherwise(F.concat(http.cast("binary"), F.col("payload")))

    def name(column: str):
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit(">"))

    lines = [
        F.lit("WARC/1.0"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), name("id")),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), F.col("url")),  # concat_ws leaves nulls out
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), name("first"))),
        F.when(revisit, F.lit(f"WARC-Profile: {_REVISIT}")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length("body")),
    ]
    # The writer adds the last line feed of each record.
    record = F.concat(F.concat_ws(_CRLF, *lines).cast("binary"), F.lit(2 * _CRLF).cast("binary"), F.col("body"), F.lit("\r\n\r").cast("binary"))
    records = own.join(first, "digest", "left").withColumn("body", body).select(record.cast("string").alias("value"))
    most = max(1, ARCHIVE_BYTES * (count or 1) // ((total or 0) + 500 * (count or 1)))
    records.write.option("lineSep", "\n").option("compression", "gzip").option("maxRecordsPerFile", most).text(path)


def _header(block: bytes, name: bytes) -> str | None:
    found = re.search(rb"(?im)^" + name + rb":[ \t]*(.*?)\r?$", block)
    return found[1].decode(errors="replace") if found else None


def _candidates(data: bytes) -> Iterator[tuple[int, int, int, bytes]]:
    """Wherever a record may begin: its offset, its successor's, where its block begins, and its header.

    Starts before the same blank line share the search for it, so a page full of record headers takes no longer than others.
    """
    end = -1
    for found in _MAGIC.finditer(data):
        at = found.start()
        if end < at:
            end = data.find(b"\r\n\r\n", at)
            if end < 0:
                return
        header = data[at:end] if end - at <= HEADER_BYTES else b""
        length = _header(header, b"Content-Length")
        if length and length.isdecimal() and data[end + 4 + int(length): end + 8 + int(length)] == b"\r\n\r\n":
            yield at, end + 8 + int(length), end + 4, header


def _unpack(content: memoryview) -> bytes:
    """What an archive holds, whether it is one gzip member, one for each record, or plain; up to the first damage."""
    if content[:2] != b"\x1f\x8b":
        return bytes(content)
    parts, at = [], 0
    try:
        while at < len(content):
            member = zlib.decompressobj(31)
            while at < len(content) and not member.eof:
                piece = content[at: at + (1 << 14)]
                parts.append(member.decompress(piece))
                at += len(piece) - len(member.unused_data)
    except zlib.error:
        pass
    return b"".join(parts)


def _scan(keep_payload: bool):
    def describe(data: bytes, block: int, end: int, header: bytes) -> dict:
        body = block
        if (_header(header, b"Content-Type") or "").startswith("application/http"):
            body = data.find(b"\r\n\r\n", block, end)
            body = end if body < 0 else body + 4
        revisit = _header(header, b"WARC-Type") == "revisit"
        digest = (_header(header, b"WARC-Payload-Digest") or "").removeprefix("sha256:") if revisit else hashlib.sha256(memoryview(data)[body:end]).hexdigest()
        length = int(_header(data[block:body], b"Content-Length") or 0) if revisit else end - body
        names = [(_header(header, n) or "").removeprefix("<urn:page:").removesuffix(">") or None for n in (b"WARC-Record-ID", b"WARC-Refers-To")]
        return {
            "page": names[0], "type": _header(header, b"WARC-Type"), "uri": _header(header, b"WARC-Target-URI"), "refers_to": names[1],
            "payload_bytes": length, "payload_digest": digest, "payload": data[body:end] if keep_payload and not revisit else None,
        }

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1), strict=True):
                data = _unpack(memoryview(content.as_buffer()).cast("B"))
                rows = [
                    {"file": path.as_py(), "at": at, "next": after, **describe(data, block, after - 4, header)}
                    for at, after, block, header in _candidates(data)
                ]
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, _SCHEMA)

    return scan


_SCHEMA = pa.schema([
    ("file", pa.string()), ("at", pa.int64()), ("next", pa.int64()), ("page", pa.string()), ("type", pa.string()), ("uri", pa.string()),
    ("refers_to", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()),
])


def reachable(at: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Which candidates the chain from offset 0 reaches, by pointer jumping: steps double each round."""
    order = np.argsort(at)
    place = np.minimum(np.searchsorted(at[order], after), len(at) - 1)
    jump = np.append(np.where(at[order][place] == after, place, len(at))[order], len(at))
    reached = np.append(at[order] == 0, False)
    while True:
        more = reached.copy()
        more[jump[reached]] = True
        if (more == reached).all():
            break
        reached, jump = more, jump[jump]
    result = np.empty(len(at), bool)
    result[order] = reached[:-1]
    return result


def _follow(table: pa.Table) -> pa.Table:
    return table.filter(pa.array(reachable(table["at"].to_numpy(), table["next"].to_numpy())))


def _find_damage(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column(0), batch.column(1), strict=True):
            packed = memoryview(content.as_buffer()).cast("B")
            data = _unpack(packed)
            links = np.array([(at, after) for at, after, *_ in _candidates(data)] or np.zeros((0, 2)), np.int64)
            end = int(links[reachable(*links.T), 1].max(initial=0)) if len(links) else 0
            if end < len(data) or (len(packed) and not data):
                yield pa.RecordBatch.from_pydict({"file": [path.as_py()], "offset": [end], "lost_bytes": [len(data) - end]})


def find_damage(spark: SparkSession, path: str) -> DataFrame:
    """The archives of a folder that :func:`read_archives` cannot read to their end: ``file``, ``offset`` and ``lost_bytes``.

    ``offset`` is where the chain of records breaks off in the unpacked archive; the bytes from there on are lost. An archive whose compressed data
    are cut counts if anything follows its last whole record. Without damage the result is empty.
    """
    ship_package(spark)
    return _archives(spark, path).mapInArrow(_find_damage, "file string, offset long, lost_bytes long")


def _archives(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").option("pathGlobFilter", "{part-*,*.warc,*.warc.gz}").load(path).select("path", "content")


def read_archives(spark: SparkSession, path: str, payload: bool = False) -> DataFrame:
    """The records of a folder of archives, one row each.

    Archives are files named ``part-*``, ``*.warc`` or ``*.warc.gz``, of version 1.0 or 1.1, compressed as a whole, by record or not at all.
    ``page`` and ``refers_to`` are ids as text; ``payload_bytes`` and ``payload_digest`` describe the full payload, for
    revisits as their headers tell it. ``payload`` is null for revisits, and for all unless asked for. A damaged
    archive gives the records before the damage, which :func:`find_damage` reports.
    """
    ship_package(spark)
    found = _archives(spark, path).mapInArrow(_scan(payload), f"file string, at long, next long, {_FIELDS}")
    return found.groupBy("file").applyInArrow(_follow, found.schema)
