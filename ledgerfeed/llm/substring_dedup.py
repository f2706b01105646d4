"""Remove word sequences that an earlier document has too, by relative Lempel-Ziv parsing.

Earlier text forms reference blocks, each with an index of its word windows. Every
document is factored greedily against every block: a factor starts at a window that the
block has and goes on while the reference goes on alike. Behind each factor the windows that reach over
its end are looked up as well, so no window is missed between two factors.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from ledgerfeed.llm import arrays
from ledgerfeed.llm.passages import Windows, remove_repeats

BLOCK = 1 << 18


class ReferenceBlock:
    """Words of earlier documents with an index of their windows."""

    def __init__(self, words: np.ndarray, windows: np.ndarray, starts: np.ndarray, docs: np.ndarray) -> None:
        self.words = words
        self.windows, first = np.unique(windows, return_index=True)
        self.starts, self.docs = starts[first], docs[first]

    def factor(
        self, words: np.ndarray, windows: np.ndarray, starts: np.ndarray, docs: np.ndarray, length: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Factors of a text as (first, end) in its list of windows, with the document referred to: an earlier one or the text's own."""
        at = np.minimum(np.searchsorted(self.windows, windows), len(self.windows) - 1)
        found = (self.windows[at] == windows) & (self.docs[at] <= docs)
        source = self.starts[at]
        goes_on = np.zeros(len(found), bool)
        goes_on[1:] = found[1:] & found[:-1] & (source[1:] == source[:-1] + 1) & (starts[1:] == starts[:-1] + 1)
        first = np.flatnonzero(found & ~goes_on)
        end = np.append(first[1:], len(found))
        end = np.minimum(end, first + np.add.reduceat(found, first)) if len(first) else end[:0]
        # The window codes are hashes: compare the words of each factor, from one boundary to the other.
        sizes = end - first + length - 1
        step = arrays.within(sizes)
        same = words[np.repeat(starts[first], sizes) + step] == self.words[np.repeat(source[first], sizes) + step]
        true = np.logical_and.reduceat(same, np.cumsum(sizes) - sizes) if len(sizes) else np.zeros(0, bool)
        return first[true], end[true], self.docs[at][first[true]]


def _matcher(length: int):
    def match(data: np.ndarray, offsets: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        _, _, words, firsts = arrays.words(data, offsets)
        counts = np.diff(firsts) - length + 1
        blocks, found, at = [], [], 0
        while at < len(docs):
            end = max(at + 1, int(np.searchsorted(firsts, firsts[at] + BLOCK, "right")) - 1)
            own = words[firsts[at]: firsts[end]]
            piece = np.repeat(np.arange(at, end), counts[at:end])
            window = arrays.within(counts[at:end])
            starts = firsts[piece] + window - firsts[at]
            codes = arrays.shingles(own, length)[starts]
            blocks.append(ReferenceBlock(own, codes, starts, docs[piece]))
            for block in blocks:
                first, last, has = block.factor(own, codes, starts, docs[piece], length)
                found.append((piece[first], window[first], window[last - 1] + 1, has))
            at = end
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))

    return match


def remove_repeated_words(docs: DataFrame, length: int = 50, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove each word covered by ``length`` consecutive words that also stand in an earlier document.

    Words are separated by white space and compared unchanged. Documents are ordered by id. The columns
    returned, and what nulls, empty texts, repeated ids and clashing column names lead to, are
    those of :func:`ledgerfeed.llm.passages.remove_repeats`; units are words.
    """
    return remove_repeats(docs, Windows(length, max(1, length // 6), words=True), _matcher(length), id_column, text_column)
