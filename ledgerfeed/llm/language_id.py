"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerfeed.llm import arrays
from ledgerfeed.llm.corpus import map_texts
from ledgerfeed.session import ship_package

SIZES = (1, 2, 3)
BITS = 15
_LETTER = regex.compile(r"\p{L}")


def _features(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashed n-grams of lower-cased texts with the text each belongs to, in pieces of bounded size."""
    joined = [t.lower() for t in texts]
    characters = np.frombuffer("".join(joined).encode("utf-32-le", "replace"), np.uint32)
    ends = np.cumsum([len(t) for t in joined])
    for at in range(0, len(characters), arrays.SEGMENT):
        stop = min(len(characters), at + arrays.SEGMENT)
        owner = np.searchsorted(ends, np.arange(at, stop), "right")
        for size in SIZES:
            part = characters[at: stop + size - 1].astype(np.uint64)
            n = len(part) - size + 1
            if n <= 0:
                continue
            code = np.full(n, size, np.uint64)
            for j in range(size):
                code = (code + part[j: j + n]) * arrays.FACTOR
                code ^= code >> np.uint64(29)
            inside = np.arange(at, at + n) + size <= ends[owner[:n]]
            yield (code * arrays.FACTOR >> np.uint64(64 - BITS))[inside].astype(np.int64), owner[:n][inside]


def train(docs: DataFrame, per_language: int = 5000, id_column: str = "doc_id", text_column: str = "text", label_column: str = "lang"):
    """Languages, and for each the log-probability of every hashed n-gram; the last column is its share of documents.

    Counts n-grams in about ``per_language`` documents of each language, chosen by a hash of their ids. This bounds
    the training at any corpus size. Rows without a label or a text are left out.
    """
    ship_package(docs.sparkSession)
    labelled = docs.where(F.col(label_column).isNotNull() & F.col(text_column).isNotNull())
    sizes = {r[0]: r[1] for r in docs.where(F.col(label_column).isNotNull()).groupBy(label_column).count().collect()}
    if not sizes:
        return [], np.zeros((0, (1 << BITS) + 1))
    languages = sorted(sizes)
    parts = 1 << 20
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, max(1, min(parts, per_language * parts // sizes[k])))])
    chosen = labelled.where(F.pmod(F.xxhash64(id_column), F.lit(parts)) < share[F.col(label_column)])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(languages), 1 << BITS), np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                label = np.array([languages.index(x) for x in part.column(0).to_pylist()])
                for code, owner in _features(part.column(1).to_pylist()):
                    total += np.bincount(label[owner] << BITS | code, minlength=total.size).reshape(total.shape)
        language, code = np.nonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array(language, pa.int32()), pa.array(code, pa.int32()), pa.array(total[language, code])], ["language", "code", "n"]
        )

    found = chosen.select(label_column, text_column).mapInArrow(count, "language int, code int, n long")
    counts = np.ones((len(languages), 1 << BITS))
    for language, code, n in found.groupBy("language", "code").agg(F.sum("n")).toLocalIterator():
        counts[language, code] += n
    prior = np.array([[sizes[k]] for k in languages], float)
    return languages, np.log(np.hstack([counts / counts.sum(1, keepdims=True), prior / prior.sum()]))


def _score(model: Broadcast):
    def score(texts: pa.Array) -> list[pa.Array]:
        languages, weights = model.value
        rows = [t or "" for t in texts.to_pylist()]
        total = np.tile(weights[:, -1], (len(rows), 1))
        for code, owner in _features(rows):
            for i, row in enumerate(weights):
                total[:, i] += np.bincount(owner, row[code], len(rows))
        known = np.array([bool(languages) and _LETTER.search(t) is not None for t in rows])
        if not languages:
            return [pa.array(["und"] * len(rows)), pa.array(np.zeros(len(rows)))]
        best = total.argmax(1)
        chance = 1 / np.exp(total - total.max(1, keepdims=True)).sum(1)
        return [
            pa.array([languages[b] if k else "und" for b, k in zip(best, known, strict=True)]),
            pa.array(np.where(known, chance, 0.0)),
        ]

    return score


def identify(docs: DataFrame, model: tuple[list[str], np.ndarray], text_column: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the probability of that language given the text.

    Texts that are null or have no letter get ``und`` and 0. Columns of ``docs`` with these names give way. The
    broadcast model takes 256 KB for each language.
    """
    return map_texts(docs, text_column, _score(docs.sparkSession.sparkContext.broadcast(model)), "lang_pred string, score double")
