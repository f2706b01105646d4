"""Pack documents into training sequences of several permitted lengths, by best fit."""

from __future__ import annotations

import collections
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfeed.llm.corpus import without
from ledgerfeed.session import ship_package, write_and_read

GROUP = 2_000  # pieces packed together in one task


def cost(capacity: int | np.ndarray) -> float | np.ndarray:
    """Cost of training on one sequence, in tokens: a fixed part, one for each token, and attention, which
    grows with the square and costs as much as the rest at 32,768 tokens."""
    return 64 + capacity + capacity * capacity / 32768


def _place(sizes: np.ndarray, capacities: Sequence[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each piece its bin and its place in the bin, and how far each bin is filled.

    Each new bin plans which pieces will fill it up, so that later bins do not count on the same ones.
    """
    bins, places = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    filled: list[int] = []
    room: dict[int, list[int]] = {}  # free tokens: bins with exactly that many
    spaces = 0  # bit n is set if a bin has n tokens free
    loose = collections.Counter(sizes.tolist())  # pieces left that no bin has planned for, by size
    planned: collections.Counter[int] = collections.Counter()
    lengths = sum(1 << n for n in loose)  # bit n is set if a loose piece has n tokens

    def take(size: int, count: int) -> None:
        nonlocal lengths
        loose[size] -= count
        if not loose[size]:
            lengths ^= 1 << size

    def plan(capacity: int, size: int) -> tuple[float, int, list[tuple[int, int]]]:
        """Cost for each token of a bin begun with a piece of this size, its capacity, and the sizes and numbers of the pieces to add."""
        free, fitting, added = capacity - size, lengths, []
        while fitting := fitting & ((2 << free) - 1):
            longest = fitting.bit_length() - 1
            added.append((longest, min(loose[longest], free // longest)))
            free -= longest * added[-1][1]
            fitting ^= 1 << longest
        return cost(capacity) / (capacity - free), capacity, added

    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        if planned[size]:
            planned[size] -= 1
        else:
            take(size, 1)
        fitting = spaces >> size
        if fitting:
            free = size + (fitting & -fitting).bit_length() - 1
            own = room[free].pop()
            if not room[free]:
                spaces ^= 1 << free
        else:
            _, free, added = min(plan(c, size) for c in capacities if c >= size)
            for length, count in added:
                take(length, count)
                planned[length] += count
            own = len(filled)
            filled.append(0)
        bins[i], places[i] = own, filled[own]
        filled[own] += size
        if free > size:
            room.setdefault(free - size, []).append(own)
            spaces |= 1 << (free - size)
    return bins, places, np.array(filled, np.int64)


def best_fit(sizes: np.ndarray, capacities: Sequence[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each piece its bin, its place in the bin and the bin's capacity.

    Pieces go from the longest to the shortest into the fullest bin that has room. If none has, the bin
    opened is the one with the least :func:`cost` for each token that the pieces left would really put into it. In the
    end each bin shrinks to the smallest capacity that holds its contents. This is done with all capacities and
    without the smallest ones, and the cheapest result counts.
    """
    allowed = np.array(sorted(capacities))
    results = []
    for least in range(len(allowed)):
        bins, places, filled = _place(sizes, allowed[least:].tolist())
        shrunk = allowed[np.searchsorted(allowed, filled)]
        results.append((cost(shrunk).sum(), least, bins, places, shrunk))
    _, _, bins, places, shrunk = min(results, key=lambda r: r[:2])
    return bins, places, shrunk[bins]


def _pack(capacities: tuple[int, ...]):
    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([("_order", "ascending"), ("piece", "ascending")])
        bins, places, capacity = best_fit(table["length"].to_numpy(), capacities)
        group = table["_group"].to_numpy().astype(np.int64)
        return table.drop(["_order", "_group"]).append_column(
            "sequence", pa.array(group << 32 | bins)
        ).append_column("position", pa.array(places)).append_column("capacity", pa.array(capacity.astype(np.int32)))

    return pack


def pack_sequences(docs: DataFrame, size: Column, capacities: Sequence[int] = (2048, 4096, 8192), content: Column | None = None) -> DataFrame:
    """Place documents in sequences; one row for each piece of a document.

    ``size`` is the number of tokens of a document. One longer than the largest capacity is cut into pieces of that
    capacity and a rest. ``content`` may give a document's tokens as binary, one byte each; each piece then
    has its own in a column ``content``. Other added columns: ``piece`` (from 0), ``start`` and ``length`` in the document, ``sequence``,
    ``position`` in it and its ``capacity``. Documents without tokens take part in no sequence: their length is
    0 and the last three are null. Columns of ``docs`` with these names give way.

    Pieces are numbered and dealt into groups of about 2,000 by a hash of the number, so equal rows spread as well. Each group is packed by one task. This costs at most a few
    part-filled sequences a group.
    """
    ship_package(docs.sparkSession)
    most = max(capacities)
    rest = without(docs, "piece", "start", "length", "sequence", "position", "capacity", "content")
    kept = [] if content is None else ["content"]
    tokens = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in rest.columns]).alias("_row"), F.coalesce(size, F.lit(0)).cast("long").alias("_n"),
        *[content.alias(c) for c in kept],
    )
    pieces = tokens.select("_row", "_n", *kept, F.explode(F.sequence(F.lit(0), F.greatest(F.expr(f"(_n - 1) div {most}"), F.lit(0)))).alias("piece")).select(
        "_row", F.col("piece").cast("int").alias("piece"), (F.col("piece") * F.lit(most).cast("long")).alias("start"),
        F.least(F.lit(most).cast("long"), F.col("_n") - F.col("piece") * most).alias("length"),
        *[F.substring(c, F.col("piece") * most + 1, F.lit(most)).alias(c) for c in kept],
    )
    # Written before they are dealt: a task that runs again must find the same numbers.
    pieces = write_and_read(pieces.withColumn("_order", F.xxhash64(F.monotonically_increasing_id())), "pieces")
    groups = max(1, -(-pieces.where("length > 0").count() // GROUP))
    dealt = pieces.where("length > 0").withColumn("_group", F.pmod("_order", F.lit(groups)).cast("int"))
    schema = dealt.select(
        "_row", "piece", "start", "length", *kept, F.lit(0).cast("long").alias("sequence"), F.lit(0).cast("long").alias("position"), F.lit(0).alias("capacity")
    ).schema
    packed = dealt.groupBy("_group").applyInArrow(_pack(tuple(capacities)), schema)
    return packed.unionByName(pieces.where("length <= 0").drop("_order"), allowMissingColumns=True).select("_row.*", *schema.names[1:])
