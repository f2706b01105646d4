"""Deal a table into shards along a Hilbert curve through its metadata.

Rows that are alike in all dimensions get neighbouring places on the curve. A shard is a run
of the curve, so it spans a small range of each dimension, and filters on any of them can skip most files.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerfeed.llm.corpus import unused, without
from ledgerfeed.session import ship_package, write_and_read

BITS = 6


def curve_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of ``cells`` (one column a dimension, values under 2^bits)."""
    axes = [c.astype(np.int64) for c in cells.T]
    for bit in range(bits - 1, 0, -1):  # from the largest cube to the smallest: undo its turn
        low = (1 << bit) - 1
        for i, axis in enumerate(axes):
            upper = (axis >> bit & 1).astype(bool)
            swap = np.where(upper, 0, (axes[0] ^ axis) & low)
            axes[0] = np.where(upper, axes[0] ^ low, axes[0] ^ swap)
            if i:
                axes[i] = axis ^ swap
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    turn = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    place = np.zeros_like(turn)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            place = place << 1 | (axis ^ turn) >> bit & 1
    return place


def _place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cells = np.column_stack([c.to_numpy() for c in batch.column("_cells").flatten()])
        yield pa.RecordBatch.from_arrays([batch.column("_row"), pa.array(curve_index(cells, BITS))], ["_row", "_place"])


def shard_by_curve(docs: DataFrame, dimensions: Sequence[str], shards: int, ties: Sequence[str] = ()) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (place in the shard, from 0); shards differ by one row at most.

    Each dimension is quantised by its approximate quantiles, so a shard spans a short range of it. Values other than numbers
    go by their text: what all of them begin with is skipped, and the next 7 bytes count. Nulls share the lowest cell.
    ``ties`` order rows in one cell, so that a cell with very many rows still spreads
    over tasks. Columns of ``docs`` with the added names give way. The rows are sorted once, across all tasks.
    """
    ship_package(docs.sparkSession)
    docs = without(docs, "shard", "slot")
    numeric = {d for d in dimensions if isinstance(docs.schema[d].dataType, T.NumericType)}
    texts = {d: F.col(d).cast("string") for d in dimensions if d not in numeric}
    ends = docs.agg(*[f(x).alias(f"{d} {f.__name__}") for d, x in texts.items() for f in (F.min, F.max)]).first() if texts else {}
    steps = [i / (1 << BITS) for i in range(1, 1 << BITS)]

    def number(name: str) -> Column:
        if name in numeric:
            return F.col(name)
        alike = len(os.path.commonprefix([(ends[f"{name} {end}"] or "").encode() for end in ("min", "max")]))
        digits = F.hex(F.substring(texts[name].cast("binary"), alike + 1, 7))
        return F.conv(F.rpad(digits, 14, "0"), 16, 10).cast("long")

    numbers = {d: number(d) for d in dimensions}
    cuts = docs.agg(*[F.percentile_approx(x, steps, 10_000).alias(d) for d, x in numbers.items()]).first()

    def cell(name: str) -> Column:
        kind = docs.schema[name].dataType if name in numeric else T.LongType()
        bounds = sorted(set(cuts[name] or []))
        below = F.size(F.filter(F.array(*[F.lit(x) for x in bounds]).cast(T.ArrayType(kind)), lambda x: x < numbers[name]))
        # A dimension with few values still spans the whole curve.
        return F.coalesce(F.floor(below * (1 << BITS) / (len(bounds) + 1)), F.lit(0))

    cells = F.struct(*[cell(d).cast("int").alias(f"c{i}") for i, d in enumerate(dimensions)])
    row = docs.select(F.struct("*").alias("_row"))
    placed = docs.select(F.struct("*").alias("_row"), cells.alias("_cells")).mapInArrow(
        _place, T.StructType([row.schema[0], T.StructField("_place", T.LongType())])
    )
    order = ["_place", *[F.col("_row")[t] for t in ties]]
    ordered = write_and_read(
        placed.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()), "curve-order"
    )
    part = F.shiftright("_at", 33)
    sizes = sorted(tuple(r) for r in ordered.groupBy(part.alias("part")).count().collect())  # a row for each task
    total, before = sum(n for _, n in sizes), 0
    starts = []
    for p, n in sizes:
        starts.append((p, before))
        before += n
    offsets = docs.sparkSession.createDataFrame(starts, "_part long, _before long")
    rank = unused(docs, "_rank")
    place = F.col("_before") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    ranked = ordered.join(F.broadcast(offsets), part == F.col("_part")).select("_row.*", place.alias(rank))
    shard = F.expr(f"{rank} * {shards} div {max(total, 1)}")
    return ranked.withColumn("shard", shard.cast("int")).withColumn(
        "slot", F.col(rank) - F.expr(f"(shard * {total}L + {shards - 1}) div {shards}")
    ).drop(rank)
