"""Audit how the sources of a corpus differ in their wording, in exact arithmetic.

For every source it tells how far each other source of its language is from it, and which terms it uses much more
than its language does. Finding these terms needs no ranking of the whole vocabulary. A term is dominated by another that
the source uses at least as often, the language at most as often, and that comes earlier in byte order: the other then ranks
before it, whatever the totals are. So each task keeps only terms that fewer than k others dominate (a k-skyband), these are merged, and
what is left is ranked exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerfeed.llm.arrays import LOWER, utf8
from ledgerfeed.session import ship_package, write_and_read

LETTER = np.array([0x41 <= c <= 0x5A or 0x61 <= c <= 0x7A or c >= 0x80 for c in range(256)])
PART_BYTES = 8 << 20  # text counted at once
HELD_ROWS = 1 << 20  # rows of a task combined before they go on
BLOCK = 512  # sources compared with each other in one task
ENTRIES = 1_000_000  # term counts compared in one task
PAIR = ["lang", "source"]


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """The text number and the lower-case bytes of every run of letters."""
    letter = LETTER[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    first = np.flatnonzero(letter & (edge[:-1] | ~np.concatenate([[False], letter[:-1]])))
    end = np.flatnonzero(letter & (edge[1:] | ~np.concatenate([letter[1:], [False]]))) + 1
    places = np.concatenate([[0], np.cumsum(end - first)])
    terms = pa.Array.from_buffers(pa.large_string(), len(first), [None, pa.py_buffer(places.astype(np.int64)), pa.py_buffer(LOWER[data[letter]])])
    return np.searchsorted(offsets, first, "right") - 1, terms


def _combined(parts: list[pa.Table]) -> pa.Table:
    table = pa.concat_tables(parts)
    return table.group_by([*PAIR, "term"]).aggregate([("count", "sum"), ("docs", "sum")]).rename_columns([*PAIR, "term", "count", "docs"])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of every term, by language and source."""
    held: list[pa.Table] = []
    rows = 0
    for batch in batches:
        _, ends = utf8(batch.column("text"))
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(ends, ends[start] + PART_BYTES, "right")) - 1)
            part = batch.slice(start, stop - start)
            start = stop
            text, terms = _terms(*utf8(part.column("text")))
            if not len(terms):
                continue
            coded = terms.dictionary_encode()
            groups = list(zip(*[part.column(c).to_pylist() for c in PAIR]))
            number = {g: i for i, g in enumerate(dict.fromkeys(groups))}
            group = np.array([number[g] for g in groups])
            size = len(coded.dictionary)
            own, times = np.unique(text * size + coded.indices.to_numpy().astype(np.int64), return_counts=True)
            keys, which = np.unique(group[own // size] * size + own % size, return_inverse=True)
            held.append(pa.table([
                *[pa.array([g[i] for g in number], pa.string()).take(pa.array(keys // size)) for i in range(2)],
                coded.dictionary.take(pa.array(keys % size)).cast(pa.string()),
                pa.array(np.bincount(which, times, len(keys)).astype(np.int64)), pa.array(np.bincount(which, minlength=len(keys)).astype(np.int64)),
            ], [*PAIR, "term", "count", "docs"]))
            rows += len(keys)
            if rows > HELD_ROWS:
                held = [_combined(held)]
                rows = held[0].num_rows
                if rows > HELD_ROWS // 2:
                    yield from held[0].to_batches(100_000)
                    held, rows = [], 0
    if held:
        yield from _combined(held).to_batches(100_000)


def skyband(count: np.ndarray, common: np.ndarray, place: np.ndarray, k: int) -> np.ndarray:
    """Which terms fewer than ``k`` others dominate by a ``count`` as high, a ``common`` count as low and an earlier ``place``."""
    order = np.lexsort((place, common, -count))
    kept = order[:0]
    for start in range(0, len(order), BLOCK):
        new = order[start: start + BLOCK]
        # All terms that dominate one come before it in this order; comparing with kept ones is enough, as dominance is transitive.
        before = (common[kept] <= common[new, None]) & (place[kept] < place[new, None])
        new = new[before.sum(1) < k]
        among = np.tri(len(new), k=-1, dtype=bool) & (common[new] <= common[new, None]) & (place[new] < place[new, None])
        before = (common[kept] <= common[new, None]) & (place[kept] < place[new, None])
        kept = np.concatenate([kept, new[before.sum(1) + among.sum(1) < k]])
    return kept


def _skybands(k: int):
    """Of each source, the terms that can still be among its first ``k``. A task holds only these, and a part of its new rows."""

    def fold(held: list[pa.RecordBatch]) -> pa.Table:
        table = pa.Table.from_batches(held).combine_chunks()
        place = np.empty(len(table), np.int64)
        place[pc.sort_indices(table["term"].cast(pa.binary())).to_numpy()] = np.arange(len(table))
        lang, source = (table[c].combine_chunks().dictionary_encode() for c in PAIR)
        group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
        count, common = (table[c].to_numpy() for c in ("count", "lang_count"))
        order = np.argsort(group, kind="stable")
        groups = np.split(order, np.flatnonzero(np.diff(group[order])) + 1)
        return table.take(pa.array(np.concatenate([own[skyband(count[own], common[own], place[own], k)] for own in groups])))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        rows = left = 0
        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                rows += batch.num_rows
            if rows > HELD_ROWS // 4 + 2 * left:
                held = fold(held).to_batches()
                rows = left = sum(b.num_rows for b in held)
        if held:
            yield from fold(held).to_batches()

    return keep


def difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _compare(entries: pa.Table, sources: pa.Table) -> pa.Table:
    """Summed differences between the sources of two blocks, over some of the terms.

    A term that neither source uses adds the difference of their shares for unused terms. All terms get this
    in advance, from one of the tasks; the terms at hand then add what they really differ by, less this.
    """
    sources = sources.sort_by("at")
    at, unused, block = (sources[c].to_numpy() for c in ("at", "unused", "block"))
    left, right = np.flatnonzero(block == sources["a"][0].as_py()), np.flatnonzero(block == sources["b"][0].as_py())
    plain = difference(unused[left][:, None], unused[right])
    total = plain * (sources["terms"][0].as_py() if sources["deal"][0].as_py() == 0 else 0)
    if len(entries):
        term = entries["term"].combine_chunks().dictionary_encode()
        code, size = term.indices.to_numpy(), len(term.dictionary)
        column, share = np.searchsorted(at, entries["at"].to_numpy()), entries["share"].to_numpy()
        order = np.argsort(code, kind="stable")
        step = max(1, 4_000_000 // len(at))
        for start in range(0, size, step):
            own = order[slice(*np.searchsorted(code[order], [start, start + step]))]
            shares = np.tile(unused, (min(step, size - start), 1))
            shares[code[own] - start, column[own]] = share[own]
            for i, one in enumerate(left):
                total[i] += difference(shares[:, [one]], shares[:, right]).sum(0) - len(shares) * plain[i]
    one, other = (a.ravel() for a in np.meshgrid(left, right, indexing="ij"))
    value = total.ravel()
    if sources["a"][0].as_py() != sources["b"][0].as_py():
        one, other, value = np.concatenate([one, other]), np.concatenate([other, one]), np.tile(value, 2)
    apart = one != other
    name = sources["source"].combine_chunks()
    return pa.table([
        name.take(pa.array(one[apart])), name.take(pa.array(other[apart])), pa.array(value[apart]), pa.repeat(sources["lang"][0], int(apart.sum())),
    ], ["source", "item", "value", "lang"])


def _share(count: Column | str, total: str, terms: str) -> Column:
    """Smoothed share of a term among ``total`` occurrences of ``terms`` terms, in billionths and at least 1."""
    whole = f"cast({total} as decimal(20, 0)) + 2 * cast({terms} as decimal(20, 0))"
    return F.when(F.col(terms) > 0, F.expr(f"1 + (1000000000 * (cast({count} as decimal(20, 0)) + 2)) div ({whole})")).otherwise(1).cast("long")


def source_divergence(docs: DataFrame, least_docs: int = 10, top: int = 10) -> DataFrame:
    """Compare the wording of the sources of each language: columns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

    Terms are runs of letters (A-Z in lower case) and of characters beyond ASCII. Those in at least ``least_docs`` documents of a language count. A
    group's share p of a term is smoothed, so that unused terms have one too, and the difference of two shares is
    (p - q)^2 / (p + q), rounded down. Part ``pair`` has, for each source, every other source of its language, with the differences summed over all terms. Part
    ``term`` has the ``top`` terms that a source uses more than its language does. Both rank from the greatest value; ties go by byte order.

    Null texts, languages and sources count as empty ones, and repeated rows as documents of their own. Very long texts are read whole. A source
    without terms has its pairs and no terms; an empty table gives an empty result. Other columns of ``docs`` don't matter.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in (*PAIR, "text")])
    found = docs.mapInArrow(_count, "lang string, source string, term string, count long, docs long")
    # One shuffle by term serves both sums, and no source or language gathers in one task.
    by_source = found.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
    by_term = by_source.groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("count").alias("lang_count"), F.collect_list(F.struct("source", "count")).alias("uses")
    )
    kept = write_and_read(by_term.where(F.col("docs") >= least_docs).select("lang", "term", "lang_count", "uses"), "terms")
    uses = kept.select("lang", "term", "lang_count", F.inline("uses"))

    names = Window.partitionBy("lang").orderBy("source")
    sources = docs.select(*PAIR).distinct().join(uses.groupBy(*PAIR).agg(F.sum("count").alias("total")), PAIR, "left").join(
        kept.groupBy("lang").agg(F.count("term").alias("terms"), F.sum("lang_count").alias("lang_total")), "lang", "left"
    ).na.fill(0, ["total", "terms", "lang_total"])
    sources = write_and_read(sources.withColumn("at", F.row_number().over(names) - 1), "sources")

    best = uses.mapInArrow(_skybands(top), uses.schema)
    best = best.repartition(*PAIR).mapInArrow(_skybands(top), uses.schema).join(sources, PAIR)
    best = best.select(*PAIR, F.col("term").alias("item"), _share("count", "total", "terms").alias("p"), _share("lang_count", "lang_total", "terms").alias("q"))
    first = Window.partitionBy(*PAIR).orderBy(F.desc("value"), "item")
    terms = best.where("p > q").select(*PAIR, F.lit("term").alias("part"), "item", F.expr("(p - q) * (p - q) div (p + q)").alias("value"))
    terms = terms.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= top)

    numbers = sources.agg(F.max("at").alias("at")).first()
    blocks = (numbers.at or 0) // BLOCK + 1
    deals = 1 + kept.agg(F.sum(F.size("uses")).alias("n")).first().n // ENTRIES if numbers.at is not None and not kept.isEmpty() else 1
    others = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other")
    keys = ["lang", "a", "b", "deal"]
    met = [F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b")]
    listed = sources.withColumn("block", F.expr(f"at div {BLOCK}").cast("int")).withColumn("unused", _share("0", "total", "terms"))
    shares = uses.join(listed, PAIR).select(
        "lang", "term", F.col("at").alias("at"), "block", _share("count", "total", "terms").alias("share"), F.pmod(F.xxhash64("term"), F.lit(deals)).cast("int").alias("deal"), others
    ).select("term", "at", "share", "deal", "lang", *met)
    listed = listed.select("*", others).select("source", "at", "block", "unused", "terms", "lang", *met).withColumn(
        "deal", F.explode(F.sequence(F.lit(0), F.lit(deals - 1)))
    )
    pairs = shares.groupBy(*keys).cogroup(listed.groupBy(*keys)).applyInArrow(_compare, "source string, item string, value long, lang string")
    pairs = pairs.groupBy(*PAIR, "item").agg(F.sum("value").alias("value")).select(*PAIR, F.lit("pair").alias("part"), "item", "value")
    return pairs.withColumn("rank", F.row_number().over(first)).unionByName(terms)
