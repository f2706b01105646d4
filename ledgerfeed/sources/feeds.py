"""Operation-history feeds: shred XML documents into records and type them.

A delivered feed is one XML document: root ``LIST`` with repeated ``OPER``
records of six elements. Spark's XML reader ignores the root element's name
and accepts a document cut after an ``</OPER>``, so it cannot tell a broken
file from a good one. Each distinct document is therefore parsed once by a
strict XML parser (expat) inside ``mapInArrow``: Spark partitions the files
across tasks, and a task only turns a document into flat rows of element text.
Records in the usual layout are read by a pattern that admits nothing but
well-formed text; the parser gets whatever differs.
Everything after that -- typing, validation counts, joins -- is built-in
Spark expressions.
"""

from __future__ import annotations

import re
import xml.etree.ElementTree as ET
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerfeed.functions.parsing import parse_feed_amount, parse_feed_time
from ledgerfeed.session import ship_package
from ledgerfeed.schemas import FEED_COLUMNS, FEED_ELEMENTS, OPERATION_COLUMNS, SHREDDED

# File status values.
OK = "ok"
NOT_WELL_FORMED = "not_well_formed"
WRONG_ROOT = "wrong_root"

ROOT_TAG = "LIST"
RECORD_TAG = "OPER"

_WHITE_SPACE = " \t\r\n"
_ELEMENT_INDEX = {tag: i for i, tag in enumerate(FEED_ELEMENTS)}
_FLUSH_ROWS = 20_000
_PIECE_CHARS = 16 << 20

_STORED_BYTES_PER_TASK = 32 << 20  # of uncompressed text


def parse_partitions(feeds: DataFrame) -> int:
    """How many tasks parse a feeds table: one for every 32 MB of text, and at least two for each core.

    The length of the texts is summed up, as stored size says little: feeds compress well. A Python worker
    can get all documents of its task in one batch, so its memory would grow with the table otherwise.
    """
    size = feeds.agg(F.sum(F.octet_length("payload").cast("long"))).first()[0] or 0
    return max(2, feeds.sparkSession.sparkContext.defaultParallelism * 2, -(-size // _STORED_BYTES_PER_TASK))


def distinct_files(feeds: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per file_name: rows that share a file_name are copies of one file.

    The documents are hash-partitioned on file_name into ``partitions``
    tasks, which both brings copies together and spreads the parse over the
    cluster; the de-duplication then reuses that partitioning without a second
    shuffle. By default a task gets about 32 MB of text, and there are
    at least twice as many tasks as cores. The count is explicit so adaptive
    execution does not merge the parse into a few large tasks.
    """
    n = partitions or parse_partitions(feeds)
    return feeds.select("file_name", "payload").repartition(n, "file_name").dropDuplicates(["file_name"])


_FIELDS = [f.name for f in SHREDDED.fields]


class _Rows:
    """Column buffers for one output batch of the shredder, after ``full`` batches of earlier rows."""

    def __init__(self) -> None:
        self.cols: dict[str, list] = {name: [] for name in _FIELDS}
        self.size = 0
        self.full: list[pa.Buffer] = []

    def add_file(self, file_name: str, status: str, records: int | None) -> None:
        c = self.cols
        for name in _FIELDS:
            c[name].append(None)
        c["file_name"][-1] = file_name
        c["kind"][-1] = "file"
        c["status"][-1] = status
        c["records"][-1] = records
        self.size += 1

    def add_records(self, file_name: str, found: list, first: int) -> None:
        """Add records of one file, numbered from ``first``."""
        c = self.cols
        value_cols = [c[col] for col in FEED_COLUMNS]
        repeated_col, raw_col = c["repeated"], c["raw"]
        for values, repeated, raw in found:
            for out, value in zip(value_cols, values):
                out.append(value)
            repeated_col.append(repeated)
            raw_col.append(raw)
        n = len(found)
        for name, values in (("file_name", [file_name] * n), ("kind", ["record"] * n), ("status", [OK] * n),
                             ("records", [None] * n), ("oper_no", range(first, first + n))):
            c[name].extend(values)
        self.size += n

    def batch(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict(self.cols, schema=_ARROW_SCHEMA)

    def packed(self) -> pa.Buffer:
        """The batch, compressed: rows of a large document wait until it has parsed to its end."""
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, _ARROW_SCHEMA, options=pa.ipc.IpcWriteOptions(compression="lz4")) as out:
            out.write_batch(self.batch())
        return sink.getvalue()

    def batches(self) -> Iterator[pa.RecordBatch]:
        for packed in self.full:
            yield from pa.ipc.open_stream(packed)
        if self.size:
            yield self.batch()

    def frame(self) -> pd.DataFrame:
        return pa.Table.from_batches(self.batches(), _ARROW_SCHEMA).to_pandas()


_ARROW_SCHEMA = pa.schema(
    [pa.field(f.name, {"LongType": pa.int64(), "IntegerType": pa.int32(), "BooleanType": pa.bool_()}.get(
        type(f.dataType).__name__, pa.string())) for f in SHREDDED.fields]
)


def element_text(elem: ET.Element) -> str | None:
    text = elem.text if len(elem) == 0 else "".join(elem.itertext())
    if text is None:
        return None
    return text.strip(_WHITE_SPACE) or None


_FEED_CHUNK = 1 << 20

# Text that means the same to a parser and written again is the same: no markup, references, line ends to convert or forbidden characters.
_PLAIN_TEXT = "[^<>&\\]\\x00-\\x08\\x0b-\\x1f\\ud800-\\udfff\\ufffe\\uffff]+"
_PLAIN_START = re.compile(rf'(?:<\?xml version="1\.0"(?: encoding="(?:UTF|utf)-8")?\?>)?[ \t\n]*<{ROOT_TAG}>')
_PLAIN_RECORD = re.compile(
    rf"[ \t\n]*(<{RECORD_TAG}>(?!</)[ \t\n]*" + "".join(rf"(?:<{tag}>({_PLAIN_TEXT})</{tag}>[ \t\n]*)?" for tag in FEED_ELEMENTS) + f"</{RECORD_TAG}>)"
)
_RECORD_START = re.compile(rf"[ \t\n]*(?=<{RECORD_TAG}>)")
_RECORD_END = f"</{RECORD_TAG}>"
_LONG_RECORD = 1 << 16


def strip_bom(payload: str) -> str:
    return payload[1:] if payload.startswith("\ufeff") else payload


def _record(oper: ET.Element, with_raw: bool) -> tuple[list[str | None], bool, str | None]:
    """The six element texts of one OPER (null when missing, empty or repeated), the repeat flag, raw XML."""
    values: list[str | None] = []
    repeated = False
    for tag in FEED_ELEMENTS:
        found = oper.findall(tag)
        if len(found) == 1:
            values.append(element_text(found[0]))
        else:
            values.append(None)
            if found:
                repeated = True
    raw = None
    if with_raw:
        oper.tail = None
        raw = ET.tostring(oper, encoding="unicode")
    return values, repeated, raw


class _Document:
    """One document, read piece by piece; records are extracted and dropped as soon as they are complete.

    A file is skipped whole when it is not well-formed or its root is not
    LIST; records are only handed on once the whole document has parsed.
    Complete records are cut from the text. From the first place where something else
    than a record follows, usually the end of the list, a parser reads what is left.
    """

    def __init__(self, file_name: str, with_raw: bool) -> None:
        self.file_name, self.with_raw = file_name, with_raw
        self.parser: ET.XMLPullParser | None = None
        self.root: ET.Element | None = None
        self.begun = self.broken = False
        self.left = ""  # the start of a record that the next piece completes
        self.found: list = []
        self.full: list[pa.Buffer] = []
        self.packed = 0

    def _pack(self) -> None:
        if len(self.found) >= _FLUSH_ROWS:
            rows = _Rows()
            rows.add_records(self.file_name, self.found, self.packed + 1)
            self.full.append(rows.packed())
            self.packed += len(self.found)
            self.found = []

    def _cut(self, text: str, at: int) -> int:
        """Take the records that follow one another from ``at``; returns where they end."""
        while True:
            while plain := _PLAIN_RECORD.match(text, at):
                raw, *values = plain.groups()
                self.found.append(([v and v.strip(_WHITE_SPACE) or None for v in values], False, raw if self.with_raw else None))
                at = plain.end()
                self._pack()
            start = _RECORD_START.match(text, at)
            end = text.find(_RECORD_END, at, at + _LONG_RECORD) + len(_RECORD_END)
            if not start or end < len(_RECORD_END):
                return at
            record = text[start.end():end]
            if "<!" in record or "<?" in record or record.count(f"<{RECORD_TAG}") > 1:
                return at  # what looks like the record's end may be none
            self.found.append(_record(ET.fromstring(record), self.with_raw))
            at = end

    def _parse(self, text: str) -> None:
        for i in range(0, len(text), _FEED_CHUNK):
            self.parser.feed(text[i:i + _FEED_CHUNK])
            self._take(last=False)

    def _take(self, last: bool) -> None:
        for _, elem in self.parser.read_events():
            if self.root is None:
                self.root = elem
        if self.root is None:
            return
        complete = self.root[:] if last else self.root[:-1]  # the last child may still be open
        if self.root.tag == ROOT_TAG:
            self.found.extend(_record(child, self.with_raw) for child in complete if child.tag == RECORD_TAG)
        del self.root[:len(complete)]
        self._pack()

    def _read(self, text: str, last: bool = False) -> None:
        if self.parser is None:
            at, opened = 0, ""
            if not self.begun:
                text = strip_bom(text)
                start = _PLAIN_START.match(text)
                at = start.end() if start else 0
            if self.begun or at:
                text, opened = self.left + text, f"<{ROOT_TAG}>"
                text = text[self._cut(text, at):]
            self.begun, self.left = True, text
            if opened and not last and len(text) < _LONG_RECORD:
                return
            self.parser, self.left, text = ET.XMLPullParser(events=("start",)), "", opened + text
        self._parse(text)

    def feed(self, text: str | None) -> None:
        if text is None:
            self.broken = True
        if self.broken:
            return
        try:
            self._read(text)
        except ET.ParseError:
            self.broken, self.found, self.full = True, [], []

    def end(self, rows: _Rows) -> None:
        """Append the file row and one row per OPER child of the root."""
        if not self.broken:
            try:
                self._read("", last=True)
                self.parser.close()
                self._take(last=True)  # closing can complete further elements
            except ET.ParseError:
                self.broken = True
        if self.broken:
            rows.add_file(self.file_name, NOT_WELL_FORMED, None)
        elif self.root.tag != ROOT_TAG:
            rows.add_file(self.file_name, WRONG_ROOT, None)
        else:
            rows.full += self.full
            rows.add_records(self.file_name, self.found, self.packed + 1)
            rows.add_file(self.file_name, OK, self.packed + len(self.found))


def shred_document(file_name: str, payload: str | None, rows: _Rows, with_raw: bool) -> None:
    """Append the file row and the record rows of one document."""
    document = _Document(file_name, with_raw)
    document.feed(payload)
    document.end(rows)


def _shred_batches(batches: Iterator[pa.RecordBatch], with_raw: bool) -> Iterator[pa.RecordBatch]:
    rows, document = _Rows(), None
    for batch in batches:
        for name, piece, text in zip(batch.column("file_name"), batch.column("piece"), batch.column("text")):
            if piece.as_py() == 0:
                if document:
                    document.end(rows)
                if rows.full or rows.size >= _FLUSH_ROWS:
                    yield from rows.batches()
                    rows = _Rows()
                document = _Document(name.as_py(), with_raw)
            document.feed(text.as_py())
    if document:
        document.end(rows)
        yield from rows.batches()


def in_pieces(files: DataFrame) -> DataFrame:
    """Documents cut into pieces of at most ``_PIECE_CHARS`` characters, which follow one another from number 0.

    A batch sent to a Python worker holds whole rows, so with whole documents its memory would grow with their size.
    """
    last = F.coalesce(F.octet_length("payload") / _PIECE_CHARS, F.lit(0)).cast("int")
    numbered = files.select("file_name", "payload", F.explode(F.sequence(F.lit(0), last)).alias("piece"))
    return numbered.select("file_name", "piece", F.col("payload").substr(F.col("piece") * _PIECE_CHARS + 1, F.lit(_PIECE_CHARS)).alias("text"))


def shred(files: DataFrame, with_raw: bool = False) -> DataFrame:
    """Shred documents (file_name, payload) into file rows and record rows.

    ``files`` should hold one row per file (see :func:`distinct_files`).
    File rows (kind 'file') give status ('ok', 'not_well_formed', 'wrong_root')
    and, for good files, the number of OPER records. Record rows (kind
    'record') give oper_no, the six element texts -- unescaped, trimmed, null
    when missing, empty or repeated -- and whether any element was repeated.
    ``raw`` holds the record's XML text when ``with_raw`` is set. The parse
    runs in Arrow batches inside the tasks (``mapInArrow``).
    """
    return _shred_pieces(in_pieces(files), with_raw)


def _shred_pieces(pieces: DataFrame, with_raw: bool) -> DataFrame:
    ship_package(pieces.sparkSession)
    return pieces.mapInArrow(lambda it: _shred_batches(it, with_raw), schema=SHREDDED)


def shred_feeds(feeds: DataFrame, with_raw: bool = False) -> DataFrame:
    """Shred every distinct delivered file of a feeds table.

    The files are dealt out as :func:`distinct_files` does, but in pieces, so that
    the shuffle and the de-duplication never hold a large document whole.
    """
    pieces = in_pieces(feeds).repartition(parse_partitions(feeds), "file_name").dropDuplicates(["file_name", "piece"])
    return _shred_pieces(pieces.sortWithinPartitions("file_name", "piece"), with_raw)


def records(shredded: DataFrame) -> DataFrame:
    return shredded.where(F.col("kind") == "record")


def file_rows(shredded: DataFrame) -> DataFrame:
    return shredded.where(F.col("kind") == "file")


def raw_records(shredded: DataFrame) -> DataFrame:
    """One row of raw element texts per OPER record, repeated ones included."""
    return records(shredded).select("file_name", "oper_no", *FEED_COLUMNS, "repeated")


def type_records(shredded: DataFrame) -> DataFrame:
    """Typed operations from shredded records; records with a repeated element are skipped."""
    recs = records(shredded).where(~F.col("repeated"))
    return recs.select(
        "file_name",
        "tran_type",
        "doc_no",
        parse_feed_time("value_date").alias("value_date"),
        parse_feed_amount("credit_value").alias("credit_value"),
        "debit_wallet_no",
        "credit_wallet_no",
    )


def typed_operations(feeds: DataFrame) -> DataFrame:
    """Typed operation rows, one per good OPER record of each distinct, good file."""
    return type_records(shred_feeds(feeds)).select(*OPERATION_COLUMNS)
