"""Find passages that documents share with earlier ones, without comparing document pairs.

A window is a fixed number of consecutive units (bytes or words). Its key is the
smallest hash among its short shingles, so equal windows have equal keys wherever they
stand, and neighbouring windows mostly share one. The search sends only such keys around
at first, and text only where a key occurs in more than one document:

1. every block of documents announces its keys to hash buckets;
2. buckets answer which keys several documents have;
3. blocks send the text around these keys, equal pieces once, to the buckets;
4. a matcher finds, for every window of a bucket's text, the smallest document that has it;
5. blocks cut the windows that a smaller document has out of their documents.

Equal pieces are found by their codes and compared unit by unit. This only saves sending and matching a text many times: every
document that holds it decides by what the matcher found.

A phrase that stands in very many different contexts would gather all of them in one bucket. Buckets
recognise such crowded keys in step 2, and windows with these keys then go to buckets one by
one, by a hash of the whole window.

The text itself is shuffled once, into blocks; steps 1, 3 and 5 share that shuffle.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerfeed.llm import arrays
from ledgerfeed.llm.corpus import LAST, block_count, without
from ledgerfeed.session import ship_package

# (text bytes, offsets of the pieces, smallest document of each piece) -> (piece, first window, end window, document):
# runs of windows with a document that has them, the piece's own included. The smallest document of each window must be
# among the results. Pieces come in document order.
Matcher = Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]

_ANNOUNCED = "bucket int, block int, keys binary"
_SHARED = "block int, bucket int, keys binary, crowded binary"
_PIECES = "bucket int, block int, codes binary, docs binary, several binary, sizes binary, text binary"
_REPEATS = "block int, codes binary, first binary, last binary, docs binary, crowded binary"

CROWD = 10_000  # contexts of a key from which on its windows are dealt one by one; more on corpora of more blocks
_NAMED = 16  # how often a block names a key at most


@dataclass(frozen=True)
class Windows:
    """What a window is: ``length`` units, keyed by shingles of ``shingle`` units."""

    length: int
    shingle: int
    words: bool

    def units(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Unit codes, first byte and end of each unit, and each text's first unit."""
        if self.words:
            start, end, codes, firsts = arrays.words(data, offsets)
            return codes, start, end, firsts
        return data, None, None, offsets

    def runs(
        self, units: np.ndarray, firsts: np.ndarray, crowded: Callable[[np.ndarray], np.ndarray] | None = None
    ) -> tuple[np.ndarray, ...]:
        """Runs of neighbouring windows with one key: first window, number of windows, key, and a
        code of all units that the run covers. Windows whose keys are ``crowded`` are runs of their own, with
        their code as key; the last array marks them."""
        width = self.length - self.shingle + 1
        ends = np.repeat(firsts[1:].astype(np.int32), np.diff(firsts))
        found = []
        for at in range(0, len(units) - self.length + 1, arrays.SEGMENT):
            stop = min(len(units) - self.length + 1, at + arrays.SEGMENT)
            part = units[at: stop + self.length - 1]
            codes = arrays.shingles(part if self.words else arrays.BYTE_CODES[part], self.shingle)
            keys = arrays.sliding_minimum(codes, width)
            whole = ends[at:stop] - np.arange(at, stop) >= self.length
            edge = ~whole
            edge[0] = True
            edge[1:] |= (keys[1:] != keys[:-1]) | ~whole[:-1]
            start = np.flatnonzero(edge)
            size = np.diff(start, append=len(keys))
            start, size = start[whole[start]], size[whole[start]]
            if len(size) and size.max() > width:  # a repeated unit can keep one key for long
                pieces = -(-size // width)
                step = arrays.within(pieces) * width
                start, size = np.repeat(start, pieces) + step, np.minimum(np.repeat(size, pieces) - step, width)
            key = arrays.mix(keys[start])
            alone = crowded(key) if crowded else np.zeros(len(key), bool)
            if alone.any():
                pieces = np.where(alone, size, 1)
                start = np.repeat(start, pieces) + arrays.within(pieces)
                size, key, alone = np.repeat(np.where(alone, 1, size), pieces), np.repeat(key, pieces), np.repeat(alone, pieces)
            code, span = size.astype(np.uint64), size + self.length - 1
            for j in range(-(-(width + self.length - 1) // self.shingle)):
                code = code * arrays.FACTOR + codes[start + np.minimum(j * self.shingle, span - self.shingle)]
            code = arrays.mix(code)
            found.append((start + at, size, np.where(alone, code, key), code, alone))
        if not found:
            return tuple(np.zeros(0, kind) for kind in (np.int64, np.int64, np.uint64, np.uint64, bool))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _ids(table: pa.Table) -> np.ndarray:
    return table["_id"].to_numpy().astype(np.int64)


def _bucket(keys: np.ndarray, buckets: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def _names(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket and lower half of each key, which is what blocks and buckets call it."""
    return _bucket(keys, buckets).astype(np.uint64) << np.uint64(32) | keys & np.uint64(0xFFFFFFFF)


def _groups(sorted_values: np.ndarray) -> np.ndarray:
    """Where each group of equal values begins."""
    new = np.ones(len(sorted_values), bool)
    new[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(new)


def _split(values: np.ndarray, begin: np.ndarray) -> pa.Array:
    """The bytes of each group of values."""
    return pa.array([x.tobytes() for x in np.split(values, begin[1:])][: len(begin)], pa.binary())


def _firsts(codes: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For equal codes: the index of one in the smallest document, and each one's group."""
    order = np.lexsort((docs, codes))
    begin = _groups(codes[order])
    group = np.empty(len(codes), np.int64)
    group[order] = np.repeat(np.arange(len(begin)), np.diff(begin, append=len(codes)))
    return order[begin], group


def _told_apart(codes: np.ndarray, units: np.ndarray, start: np.ndarray, span: np.ndarray) -> np.ndarray:
    """The codes of runs of units, changed where needed so that only runs with equal units have equal codes.

    The new codes depend on the runs alone, not on their order, so each step of the search finds the same ones.
    """
    for seed in itertools.count(1):
        order = np.argsort(codes, kind="stable")
        same = np.flatnonzero(codes[order[1:]] == codes[order[:-1]])
        left, right = order[same], order[same + 1]
        differ = span[left] != span[right]
        for at in range(0, len(same), 20_000):
            part = slice(at, at + 20_000)
            sizes = np.minimum(span[left[part]], span[right[part]])
            step = arrays.within(sizes)
            unlike = units[np.repeat(start[left[part]], sizes) + step] != units[np.repeat(start[right[part]], sizes) + step]
            differ[part] |= np.logical_or.reduceat(unlike, np.cumsum(sizes) - sizes)
        if not differ.any():
            return codes
        changed = np.isin(codes, codes[left[differ]])
        codes = codes.copy()
        codes[changed] = [xxhash.xxh64_intdigest(units[a: a + n].tobytes(), seed) for a, n in zip(start[changed], span[changed], strict=True)]


def _announce(windows: Windows, buckets: int):
    def announce(table: pa.Table) -> pa.Table:
        units, _, _, firsts = windows.units(*arrays.utf8(table["_text"]))
        start, _, keys, codes, _ = windows.runs(units, firsts)
        docs = np.searchsorted(firsts, start, "right")
        order = np.lexsort((codes, keys))
        keys, codes, docs = keys[order], codes[order], docs[order]
        begin = _groups(keys)
        contexts = np.ones(len(keys), np.int64)
        contexts[1:] = (codes[1:] != codes[:-1]) | (keys[1:] != keys[:-1])
        if len(keys):  # a key of several documents is named at least twice, and more often if its contexts differ
            several = np.minimum.reduceat(docs, begin) != np.maximum.reduceat(docs, begin)
            keys = np.repeat(keys[begin], np.where(several, np.clip(np.add.reduceat(contexts, begin), 2, _NAMED), 1))
        to = _bucket(keys, buckets)
        cut = _groups(to)
        return pa.table({
            "bucket": pa.array(to[cut], pa.int32()),
            "block": pa.array(np.full(len(cut), table["_block"][0].as_py()), pa.int32()),
            "keys": _split(keys.astype(np.uint32), cut),
        })

    return announce


def _share(crowd: int):
    def share(table: pa.Table) -> pa.Table:
        """Of the keys announced to a bucket, return to each block those named more than once, crowded ones apart."""
        sent = [np.frombuffer(x, np.uint32) for x in table["keys"].to_pylist()]
        keys, times = np.unique(np.concatenate(sent), return_counts=True)
        answers = {
            "keys": [np.intersect1d(x, keys[(times > 1) & (times <= crowd)]) for x in sent],
            "crowded": [np.intersect1d(x, keys[times > crowd]) for x in sent],
        }
        return pa.table({
            "block": table["block"], "bucket": table["bucket"],
            **{n: pa.array([x.tobytes() for x in own], pa.binary()) for n, own in answers.items()},
        }).filter(pa.array([len(a) + len(b) > 0 for a, b in zip(*answers.values(), strict=True)]))

    return share


def _member(names: np.ndarray, buckets: int) -> Callable[[np.ndarray], np.ndarray] | None:
    """Tells which keys are among the names."""
    return (lambda keys: np.isin(_names(keys, buckets), names)) if len(names) else None


def _send(windows: Windows, buckets: int):
    def send(table: pa.Table, shared: pa.Table) -> pa.Table:
        schema = {"bucket": pa.int32(), "block": pa.int32(), **dict.fromkeys(("codes", "docs", "several", "sizes", "text"), pa.binary())}
        if not len(table) or not len(shared):
            return pa.table({n: pa.array([], t) for n, t in schema.items()})
        data, offsets = arrays.utf8(table["_text"])
        units, begin, end, firsts = windows.units(data, offsets)
        names, crowded = (
            np.concatenate([
                np.frombuffer(k, np.uint32).astype(np.uint64) | np.uint64(b << 32)
                for b, k in zip(shared["bucket"].to_pylist(), shared[column].to_pylist(), strict=True)
            ])
            for column in ("keys", "crowded")
        )
        start, size, keys, codes, alone = windows.runs(units, firsts, _member(crowded, buckets))
        codes = _told_apart(codes, units, start, size + windows.length - 1)
        to = _bucket(keys, buckets)
        some = np.flatnonzero(np.isin(_names(keys, buckets), names) | alone)
        docs = _ids(table)[np.searchsorted(firsts, start[some], "right") - 1]
        one, group = _firsts(codes[some], docs)
        several = np.zeros(len(one), bool)
        several[group[docs > docs[one][group]]] = True
        docs, some = docs[one], some[one]
        order = np.argsort(to[some], kind="stable")
        docs, several, some = docs[order], several[order], some[order]
        low, high = start[some], start[some] + size[some] + windows.length - 1
        if windows.words:
            low, high = begin[low], end[high - 1]
        cut = _groups(to[some])
        rows = {n: [] for n in schema}
        for a, b in zip(cut, np.append(cut[1:], len(some)), strict=True):
            sizes = high[a:b] - low[a:b]
            text = data[np.repeat(low[a:b], sizes) + arrays.within(sizes)]
            rows["bucket"].append(to[some[a]])
            rows["block"].append(table["_block"][0].as_py())
            rows["codes"].append(codes[some[a:b]].tobytes())
            rows["docs"].append(docs[a:b].tobytes())
            rows["several"].append(several[a:b].tobytes())
            rows["sizes"].append(sizes.astype(np.uint32).tobytes())
            rows["text"].append(pa.compress(text.tobytes(), "zstd", asbytes=True))
        if len(crowded):  # a note that the block gets back with the repeats
            note = {"bucket": table["_block"][0].as_py(), "block": table["_block"][0].as_py(), "codes": crowded.tobytes()}
            for n in schema:
                rows[n].append(note.get(n))
        return pa.table({n: pa.array(rows[n], t) for n, t in schema.items()})

    return send


_NO_REPEATS = pa.schema([("block", pa.int32()), *[(n, pa.binary()) for n in ("codes", "first", "last", "docs", "crowded")]]).empty_table()


def _match(matcher: Matcher, windows: Windows):
    def match(table: pa.Table) -> pa.Table:
        noted = table.filter(table["text"].is_null())
        notes = pa.table({"block": noted["block"], "crowded": noted["codes"]})
        table = table.filter(table["text"].is_valid())
        found = compare(table) if len(table) else _NO_REPEATS
        return pa.concat_tables([found, notes], promote_options="default").select(_NO_REPEATS.column_names)

    def compare(table: pa.Table) -> pa.Table:
        def read(name: str, kind: type) -> list[np.ndarray]:
            return [np.frombuffer(x, kind) for x in table[name].to_pylist()]

        codes, docs, several, sizes = read("codes", np.uint64), read("docs", np.int64), read("several", bool), read("sizes", np.uint32)
        text = np.concatenate([
            np.frombuffer(pa.decompress(x, int(s.sum()), "zstd"), np.uint8)
            for x, s in zip(table["text"].to_pylist(), sizes, strict=True)
        ])
        sender = np.repeat(np.arange(len(codes)), [len(x) for x in codes])
        codes, docs, several, sizes = np.concatenate(codes), np.concatenate(docs), np.concatenate(several), np.concatenate(sizes).astype(np.int64)
        begin = np.cumsum(sizes) - sizes
        units, _, _, firsts = windows.units(text, np.append(begin, len(text)))
        one, group = _firsts(_told_apart(codes, units, firsts[:-1], np.diff(firsts)), docs)
        order = np.argsort(docs[one], kind="stable")
        own = one[order]
        pieces = np.concatenate([[0], np.cumsum(sizes[own])])
        piece, first, last, has = matcher(text[np.repeat(begin[own], sizes[own]) + arrays.within(sizes[own])], pieces, docs[own])
        # What was found for a piece goes to all who sent it, unless none of their documents comes after the one that has the windows.
        rank = np.empty(len(one), np.int64)
        rank[order] = np.arange(len(one))
        holders = np.argsort(rank[group], kind="stable")
        low, high = (np.searchsorted(rank[group][holders], piece, side) for side in ("left", "right"))
        index = holders[np.repeat(low, high - low) + arrays.within(high - low)]
        first, last, has = (np.repeat(x, high - low) for x in (first, last, has))
        told = (docs[index] > has) | several[index]
        index, first, last, has = index[told], first[told], last[told], has[told]
        order = np.argsort(sender[index], kind="stable")
        index, first, last, has = index[order], first[order], last[order], has[order]
        cut = _groups(sender[index])
        return pa.table({
            "block": pa.array(np.array(table["block"])[sender[index[cut]]], pa.int32()),
            "codes": _split(codes[index], cut),
            "first": _split(first.astype(np.uint16), cut),
            "last": _split(last.astype(np.uint16), cut),
            "docs": _split(has, cut),
            "crowded": pa.nulls(len(cut), pa.binary()),
        })

    return match


def _covered(low: np.ndarray, high: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in one of the ranges."""
    depth = np.zeros(size + 1, np.int32)
    np.add.at(depth, low, 1)
    np.subtract.at(depth, high, 1)
    return np.cumsum(depth[:size], dtype=np.int32) > 0


def _spans(marked: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First position and end of each marked run; runs end where a text ends."""
    before, after = np.zeros_like(marked), np.zeros_like(marked)
    before[1:], after[:-1] = marked[:-1], marked[1:]
    before[firsts[:-1][firsts[:-1] < len(marked)]] = False
    after[firsts[1:][firsts[1:] > 0] - 1] = False
    return np.flatnonzero(marked & ~before), np.flatnonzero(marked & ~after) + 1


def _cut(windows: Windows, buckets: int):
    def cut(table: pa.Table, repeats: pa.Table) -> pa.Table:
        data, offsets = arrays.utf8(table["_text"])
        units, begin, end, firsts = windows.units(data, offsets)
        noted = repeats["crowded"].drop_null().to_pylist()
        repeats = repeats.filter(repeats["crowded"].is_null())
        crowded = _member(np.frombuffer(b"".join(noted), np.uint64), buckets)
        start, size, _, codes, _ = windows.runs(units, firsts, crowded)
        codes = _told_apart(codes, units, start, size + windows.length - 1)
        docs = _ids(table)[np.searchsorted(firsts, start, "right") - 1] if len(start) else start
        low = high = np.zeros(0, np.int64)
        if len(repeats) and len(start):
            named, first, last, has = (
                np.concatenate([np.frombuffer(x, kind) for x in repeats[name].to_pylist()])
                for name, kind in (("codes", np.uint64), ("first", np.uint16), ("last", np.uint16), ("docs", np.int64))
            )
            at = np.argsort(codes, kind="stable")
            a, b = np.searchsorted(codes[at], named), np.searchsorted(codes[at], named, "right")
            to = at[np.repeat(a, b - a) + arrays.within(b - a)]
            first, last, has = (np.repeat(x, b - a) for x in (first, last, has))
            later = docs[to] > has
            low, high = (start[to] + first)[later], (start[to] + last)[later] + windows.length - 1
        gone = _covered(low, high, len(units))
        from_, to = _spans(gone, firsts)
        owner = np.searchsorted(firsts, from_, "right") - 1
        count = np.bincount(owner, minlength=len(table))
        spans = np.column_stack([from_ - firsts[owner], to - firsts[owner]]).astype(np.int64)
        if windows.words:
            kept = np.flatnonzero(~gone)
            # Each word takes the separator behind it along, if there is one.
            stays = _covered(begin[kept], np.minimum(end[kept] + 1, np.repeat(offsets[1:], np.diff(firsts))[kept]), len(data))
            data = np.where(arrays.WHITESPACE[data], np.uint8(0x20), data)
        else:
            stays = ~gone
        left = np.concatenate([[0], np.cumsum(stays, dtype=np.int32)])[offsets]
        kept = data[stays].tobytes()
        text = [kept[a:b] for a, b in zip(left[:-1], left[1:], strict=True)]
        if windows.words:
            text = [x.removesuffix(b" ") for x in text]
        pairs = pa.ListArray.from_arrays(pa.array(np.arange(len(spans) + 1) * 2, pa.int32()), pa.array(spans.ravel(), pa.int64()))
        return pa.table({
            "row": table["_row"],
            "n_units": pa.array(np.diff(firsts), pa.int64()),
            "kept": pa.array(text, pa.binary()),
            "removed": pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(count)]), pa.int32()), pairs),
        })

    return cut


def remove_repeats(docs: DataFrame, windows: Windows, matcher: Matcher, id_column: str, text_column: str) -> DataFrame:
    """Cut every window out of each document that also stands in a document with a smaller id.

    Returns the columns of ``docs`` but for the text, with ``n_units`` (units in the text), ``kept``
    (binary: what is left; words are joined by one space) and ``removed`` (pairs of first unit and
    end of each removed run). Columns of ``docs`` with these names give way. A null text counts
    as empty; a null id counts as larger than all others. Rows with one id never remove from each other.
    """
    spark = docs.sparkSession
    ship_package(spark)
    blocks = block_count(docs, text_column)
    buckets = 2 * blocks
    rest = without(docs, text_column, "n_units", "kept", "removed")
    row = F.struct(*[F.col(f"`{c}`") for c in rest.columns]) if rest.columns else F.struct(F.lit(None).alias("_"))
    dealt = docs.select(
        F.pmod(F.xxhash64(F.col(id_column), F.octet_length(text_column)), F.lit(blocks)).cast("int").alias("_block"),
        F.coalesce(F.col(id_column).cast("long"), F.lit(LAST)).alias("_id"),
        F.col(text_column).alias("_text"), row.alias("_row"),
    ).groupBy("_block")
    announced = dealt.applyInArrow(_announce(windows, buckets), _ANNOUNCED)
    shared = announced.groupBy("bucket").applyInArrow(_share(max(CROWD, blocks)), _SHARED)
    pieces = dealt.cogroup(shared.groupBy("block")).applyInArrow(_send(windows, buckets), _PIECES)
    repeats = pieces.groupBy("bucket").applyInArrow(_match(matcher, windows), _REPEATS)
    schema = T.StructType([
        T.StructField("row", T.StructType([T.StructField(f.name, f.dataType) for f in rest.schema])),
        T.StructField("n_units", T.LongType()),
        T.StructField("kept", T.BinaryType()),
        T.StructField("removed", T.ArrayType(T.ArrayType(T.LongType()))),
    ])
    return dealt.cogroup(repeats.groupBy("block")).applyInArrow(_cut(windows, buckets), schema).select("row.*", "n_units", "kept", "removed")
