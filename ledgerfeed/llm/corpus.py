"""Shared DataFrame helpers for text tables: numbering, sizing and passing columns through."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerfeed.session import ship_package

LAST = 2**63 - 1


def without(docs: DataFrame, *names: str) -> DataFrame:
    """Leave out columns whose names (in any case) an operator is about to add."""
    taken = {n.lower() for n in names}
    return docs.select(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in taken])


def unused(docs: DataFrame, name: str) -> str:
    """A name for a column that an operator needs for a while, other than those of ``docs``."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def text_bytes(docs: DataFrame, text: str) -> int:
    """UTF-8 bytes in a text column."""
    return docs.agg(F.sum(F.octet_length(text))).first()[0] or 0


def block_count(docs: DataFrame, text: str) -> int:
    """How many blocks to deal a corpus into.

    Blocks hold 8 MB of text, and more on corpora beyond 100 GB, where their size grows with
    the square root of the corpus (250 MB at 100 TB). This keeps both a block and
    the number of messages between blocks within bounds.
    """
    total = text_bytes(docs, text)
    size = max(8 << 20, 25 * math.isqrt(total))
    return max(-(-total // size), int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def map_texts(docs: DataFrame, text: str, function: Callable[..., list[pa.Array]], added: str, also: Sequence[str] = (), rows: int = 1000) -> DataFrame:
    """Add columns that a function computes from whole texts, without a shuffle.

    ``function`` gets the texts of up to ``rows`` rows, and their columns ``also``, and returns one array for
    each column of ``added`` (a DDL string). Columns of ``docs`` with these names give way, except the text.
    """
    ship_package(docs.sparkSession)
    new = T.StructType.fromDDL(added)
    rest = without(docs, *[f.name for f in new if f.name.lower() != text.lower()])
    schema = T.StructType([T.StructField("_row", rest.select(F.struct("*").alias("_row")).schema[0].dataType), *new])

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                yield pa.RecordBatch.from_arrays([part.column(0), *function(*part.columns[1:])], [f.name for f in schema])

    texts = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in rest.columns]).alias("_row"), F.col(f"`{text}`").alias("_text"), *also
    )
    found = texts.mapInArrow(compute, schema)
    names = {f.name.lower() for f in new}
    return found.select(*[F.col("_row")[c].alias(c) for c in rest.columns if c.lower() not in names], *[f.name for f in new])
