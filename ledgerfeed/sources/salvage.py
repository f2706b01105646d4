"""Recover records from damaged operation-history feeds.

The regular reader skips a file that is cut short or has another root, and a record that repeats an element.
Much of that can still be read without guessing: records that were complete before the cut, records below
another root, and elements that say the same thing each time.
"""

from __future__ import annotations

import xml.etree.ElementTree as ET
from collections.abc import Iterator
from xml.parsers.expat import errors

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerfeed.functions.parsing import parse_feed_amount, parse_feed_time
from ledgerfeed.schemas import FEED_COLUMNS, FEED_ELEMENTS, SALVAGED
from ledgerfeed.session import ship_package
from ledgerfeed.sources.feeds import RECORD_TAG, ROOT_TAG, distinct_files, element_text, strip_bom

REPAIRS = ("cut_file", "wrong_root", "repeated_element", "decimal_comma")

# Errors that a parser only reports at the end of a text, as something is still open there.
_CUT_SHORT = {errors.codes[e] for e in (
    errors.XML_ERROR_NO_ELEMENTS, errors.XML_ERROR_UNCLOSED_TOKEN, errors.XML_ERROR_PARTIAL_CHAR, errors.XML_ERROR_UNCLOSED_CDATA_SECTION,
)}
_DECIMAL_COMMA = r"^-?[0-9]{1,16},[0-9]{2}\z"
_CHUNK = 1 << 20
_BATCH_ROWS = 20_000


def _record(oper: ET.Element) -> tuple:
    """The six texts, whether an element is repeated, and whether its texts differ."""
    values, repeated, conflict = [], False, False
    for tag in FEED_ELEMENTS:
        texts = [element_text(e) for e in oper.findall(tag)]
        repeated |= len(texts) > 1
        conflict |= len(set(texts)) > 1
        values.append(texts[0] if texts else None)
    return *values, repeated, conflict


def read_damaged(payload: str) -> tuple[bool, bool, list[tuple]] | None:
    """Whether a document is cut short, whether its root is another one, and its complete records; None if it is malformed in another way."""
    parser = ET.XMLPullParser(events=("start", "end"))
    root, depth, found = None, 0, []

    def take() -> None:
        nonlocal root, depth
        for event, element in parser.read_events():
            if event == "start":
                root = element if root is None else root
                depth += 1
                continue
            depth -= 1
            if depth == 1:
                if element.tag == RECORD_TAG:
                    found.append(_record(element))
                root.remove(element)

    text, cut = strip_bom(payload), False
    try:
        for at in range(0, len(text), _CHUNK):
            parser.feed(text[at: at + _CHUNK])
            take()
        try:
            parser.close()
        except ET.ParseError as error:
            if error.code not in _CUT_SHORT:
                return None
            cut = True
        take()
    except ET.ParseError:
        return None
    return cut, root is not None and root.tag != ROOT_TAG, found


def _salvage(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([
        ("file_name", pa.string()), ("oper_no", pa.int32()), *[(c, pa.string()) for c in FEED_COLUMNS],
        *[(c, pa.bool_()) for c in ("cut_file", "wrong_root", "repeated_element", "conflict")],
    ])
    for batch in batches:
        for name, payload in zip(batch.column("file_name"), batch.column("payload"), strict=True):
            name, result = name.as_py(), read_damaged(payload.as_py() or "")
            if result is None:
                rows = [(name, None, *[None] * len(FEED_COLUMNS), False, False, False, False)]
            else:
                cut, other_root, found = result
                rows = [(name, i, *r[:-2], cut, other_root, *r[-2:]) for i, r in enumerate(found, 1)]
            for at in range(0, len(rows), _BATCH_ROWS):
                columns = zip(*rows[at: at + _BATCH_ROWS], strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def damaged_records(feeds: DataFrame) -> DataFrame:
    """Records of every distinct file that the regular reader skips or keeps without an amount, and files that cannot be parsed."""
    ship_package(feeds.sparkSession)
    records = distinct_files(feeds).mapInArrow(_salvage, SALVAGED)
    return records.where(F.col("oper_no").isNull() | F.col("cut_file") | F.col("wrong_root") | F.col("repeated_element") | parse_feed_amount("credit_value").isNull())


def repaired_operations(damaged: DataFrame) -> DataFrame:
    """Typed operations of the damaged records that are readable after all, with the first ``repair`` each needed."""
    comma = F.col("credit_value").rlike(_DECIMAL_COMMA)
    needed = F.coalesce(*[F.when(comma if r == "decimal_comma" else F.col(r), r) for r in REPAIRS])
    amount = F.when(comma, F.replace("credit_value", F.lit(","), F.lit("."))).otherwise(F.col("credit_value"))
    return damaged.where("oper_no is not null and not conflict").select(
        "file_name", "oper_no", "tran_type", "doc_no", parse_feed_time("value_date").alias("value_date"),
        parse_feed_amount(amount).alias("credit_value"), "debit_wallet_no", "credit_wallet_no", needed.alias("repair"),
    ).where("repair is not null")


def unreadable(damaged: DataFrame) -> DataFrame:
    """Files (without ``oper_no``) and records that no repair makes readable: malformed files, elements with different texts, and amounts."""
    amount = parse_feed_amount("credit_value").isNull() & ~F.coalesce(F.col("credit_value").rlike(_DECIMAL_COMMA), F.lit(False))
    reason = F.when(F.col("oper_no").isNull(), "not_well_formed").when(F.col("conflict"), "repeated_element").when(amount, "no_amount")
    return damaged.select("file_name", "oper_no", reason.alias("reason")).where("reason is not null")
