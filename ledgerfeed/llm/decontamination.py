"""Find and remove benchmark passages in training documents.

The word windows of the benchmark form a sorted set of hashes that every task gets by broadcast.
Documents are scanned in place, without a shuffle; a hit is verified word by word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerfeed.llm import arrays
from ledgerfeed.llm.corpus import map_texts, text_bytes, unused

PIECE_BYTES = 32 << 20
LISTED = 4_000_000  # item ids listed at once by a task
_FILTER_BITS = 22


class WindowSet:
    """Windows of ``size`` normalised words with the items they come from; a shorter item is one window."""

    def __init__(self, items: list[tuple[str, str]], size: int) -> None:
        self.items, rank = np.unique(np.array([i for i, _ in items], object), return_inverse=True)
        self.crowd = 1  # items that share one window, at most
        data, offsets = arrays.utf8(pa.array([t for _, t in items], pa.string()))
        _, _, words, firsts = arrays.words(data, offsets, arrays.NOT_ALPHANUMERIC, lower=True)
        counts = np.diff(firsts)
        self.words = words
        self.by_length = {}
        for length in {min(size, int(n)) for n in counts if n}:
            own = np.flatnonzero((counts >= size) if length == size else (counts == length))
            times = counts[own] - length + 1
            at = np.repeat(firsts[own], times) + arrays.within(times)
            codes = arrays.shingles(words, length)[at]
            order = np.argsort(codes, kind="stable")
            codes, at, owner = codes[order], at[order], rank[np.repeat(own, times)[order]]
            one = np.flatnonzero(np.append(True, codes[1:] != codes[:-1]))
            maybe = np.zeros(1 << _FILTER_BITS, bool)
            maybe[codes[one] >> np.uint64(64 - _FILTER_BITS)] = True
            self.crowd = max(self.crowd, int(np.diff(one, append=len(codes)).max()))
            self.by_length[length] = codes[one], at[one], owner, np.append(one, len(codes)), maybe

    def find(self, words: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, list[list[str]]]:
        """Mark the words inside any window, and list for each text the items whose windows occur in it, sorted.

        ``firsts`` has the first word of each text, and the end. However often a window occurs in a text, its items are looked up once.
        """
        hit, ends = np.zeros(len(words) + 1, np.int32), np.repeat(firsts[1:], np.diff(firsts))
        present = np.zeros(len(self.items), bool)
        owners: list[list[np.ndarray]] = [[] for _ in firsts[1:]]
        for length, (codes, wanted, owner, begin, maybe) in self.by_length.items():
            seen = arrays.shingles(words, length)
            at = np.flatnonzero(maybe[seen >> np.uint64(64 - _FILTER_BITS)])
            at = at[at + length <= ends[at]]
            which = np.minimum(np.searchsorted(codes, seen[at]), len(codes) - 1)
            true = codes[which] == seen[at]
            at, which = at[true], which[true]
            true = (words[at[:, None] + np.arange(length)] == self.words[wanted[which][:, None] + np.arange(length)]).all(1)
            at, which = at[true], which[true]
            np.add.at(hit, at, 1)
            np.subtract.at(hit, at + length, 1)
            texts = np.searchsorted(firsts, at, "right") - 1
            for text, window in np.unique(np.column_stack([texts, which]), axis=0).tolist():
                owners[text].append(owner[begin[window]: begin[window + 1]])
        items = []
        for own in owners:
            for some in own:
                present[some] = True
            found = np.flatnonzero(present) if own else []
            items.append(self.items[found].tolist() if own else [])
            present[found] = False
        return np.cumsum(hit[:-1]) > 0, items


def _scan(windows: Broadcast):
    def scan(texts: pa.Array, mask: pa.Array | None = None, earlier: pa.Array | None = None) -> list[pa.Array]:
        data, offsets = arrays.utf8(texts)
        begin, end, words, firsts = arrays.words(data, offsets, arrays.NOT_ALPHANUMERIC, lower=True)
        index = windows.value
        hit, items = index.find(words, firsts)
        if mask is not None:
            hit |= np.concatenate([np.unpackbits(np.frombuffer(m, np.uint8), count=n) for m, n in zip(mask.to_pylist(), np.diff(firsts), strict=True)]).astype(bool)
        if earlier is not None:
            items = [sorted({*a, *b}) if a and b else a or b for a, b in zip(items, earlier.to_pylist(), strict=True)]
        total = np.concatenate([[0], np.cumsum(hit)])[firsts]
        # Removed text reaches from the first to the last word of each run of hit words.
        joined = np.zeros(len(hit), bool)
        joined[1:] = hit[1:] & hit[:-1]
        joined[firsts[:-1][firsts[:-1] < len(hit)]] = False
        low = np.where(joined, np.roll(end, 1), begin)[hit]
        spans = np.column_stack([low, end[hit]])
        first = np.searchsorted(spans[:, 0], offsets)
        clean = []
        raw = data.tobytes() if len(spans) else b""
        for d in range(len(texts)):
            if first[d] == first[d + 1]:
                clean.append(None)
                continue
            own, at, parts = spans[first[d]: first[d + 1]], int(offsets[d]), []
            for a, b in own.tolist():
                parts.append(raw[at:a])
                at = b
            clean.append(b"".join([*parts, raw[at: int(offsets[d + 1])]]).decode(errors="replace"))
        return [
            pa.array(np.diff(firsts), pa.int64()), pa.array(np.diff(total), pa.int64()),
            pa.array(items, pa.list_(pa.string())), pa.array(clean, pa.string()),
            pa.array([np.packbits(hit[a:b]).tobytes() for a, b in zip(firsts[:-1], firsts[1:], strict=True)], pa.binary()),
        ]

    return scan


def find_benchmark_text(
    docs: DataFrame, benchmark: DataFrame, size: int = 10, text_column: str = "text",
    item_column: str = "item_id", item_text_column: str = "text",
) -> DataFrame:
    """Add to each document what it shares with a benchmark.

    Words are runs of letters and digits, lower-cased. A document word counts as hit
    inside ``size`` consecutive words of an item, or inside all words of a shorter item. Added columns:
    ``n_words``, ``n_hit``, ``items`` (ids as sorted text) and ``clean`` (the text without hit
    passages; null if there are none). Null texts have no words; null item ids are found under
    an empty name. Repeated items count once, repeated documents each. An empty benchmark hits nothing. Columns of ``docs`` with these names give way.

    The benchmark is broadcast in one piece up to 32 MB of text. A larger one is taken piece by piece:
    each piece scans the documents for its own items and adds its hits to those of the pieces before.
    """
    items = benchmark.select(F.coalesce(F.col(item_column).cast("string"), F.lit("")).alias("i"), F.col(item_text_column).alias("t"))
    pieces = max(1, -(-text_bytes(items, "t") // PIECE_BYTES))
    mask = unused(docs, "_mask")
    added = f"n_words long, n_hit long, items array<string>, clean string, `{mask}` binary"
    found = docs
    for piece in range(pieces):
        own = items.where(F.pmod(F.xxhash64("i", "t"), F.lit(pieces)) == piece).collect()
        windows = WindowSet([tuple(r) for r in own], size)
        rows = max(1, min(1000, LISTED // windows.crowd))
        scan = _scan(docs.sparkSession.sparkContext.broadcast(windows))
        found = map_texts(found, text_column, scan, added, also=(mask, "items") if piece else (), rows=rows)
    return found.drop(mask)


def remove_benchmark_text(docs: DataFrame, benchmark: DataFrame, size: int = 10, most: float = 0.5, text_column: str = "text") -> DataFrame:
    """Cut benchmark passages out of documents; those with over ``most`` of their words hit go as a whole.

    Returns the columns of ``docs``. Untouched documents stay as they are.
    """
    found = find_benchmark_text(docs.withColumn("_docs", F.struct("*")), benchmark, size, text_column)
    text = F.coalesce("clean", F.col("_docs")[text_column])
    return found.where(F.col("n_hit") <= F.col("n_words") * most).select(
        *[text.alias(c) if c == text_column else F.col("_docs")[c].alias(c) for c in docs.columns]
    )
