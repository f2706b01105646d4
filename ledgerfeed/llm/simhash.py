"""Near-duplicate documents by SimHash: fingerprints that differ in a few bits are linked.

A fingerprint is embedded as the number of set bits in each of 16 segments of 4 bits. Flipping a
bit changes one of these counts by one, so the Manhattan distance of two embeddings never exceeds the
bit distance. The grid join finds all pairs whose embeddings are close enough: both
sides visit the grid points around them, and pairs that are close meet at a point halfway.
Pairs that meet are then verified by their bits.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfeed.llm import arrays
from ledgerfeed.llm.components import components
from ledgerfeed.llm.corpus import map_texts, unused
from ledgerfeed.session import ship_package, write_and_read

CROWD = 32  # members of a grid point up to which every two are compared
_ONE = np.uint64(1)


def fingerprint(text: bytes, shingle: int, seed: int = 42) -> int:
    """SimHash of a lower-cased text: bits set in more than half of its shingles' hashes."""
    words = text.split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(itertools.accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]]
    size = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a: b - 1], seed) for a, b in zip(starts, ends[size - 1:], strict=False)), np.uint64, len(words) - size + 1
    )
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        counts += np.unpackbits(hashes[at: at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def _fingerprints(shingle: int):
    def compute(texts: pa.Array) -> list[pa.Array]:
        data, offsets = arrays.utf8(texts)
        lower = arrays.LOWER[data].tobytes()
        codes = [fingerprint(lower[a:b], shingle) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        return [pa.array(np.array(codes, np.uint64).view(np.int64))]

    return compute


def embed(codes: np.ndarray) -> np.ndarray:
    """The 16 bit counts of each fingerprint, 0 to 4, as the hexadecimal digits of one number."""
    pairs = codes - (codes >> _ONE & np.uint64(0x5555555555555555))
    return (pairs & np.uint64(0x3333333333333333)) + (pairs >> np.uint64(2) & np.uint64(0x3333333333333333))


def _visit(reach: int):
    """Grid points within ``reach`` steps of each fingerprint's embedding."""

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 20_000):
                codes = batch.column(0).slice(at, 20_000).to_numpy().view(np.uint64)
                points, owners = embed(codes), codes
                for _ in range(reach):
                    near, from_ = [points], [owners]
                    for shift in range(0, 64, 4):
                        count, step = points >> np.uint64(shift) & np.uint64(15), _ONE << np.uint64(shift)
                        near += [points[count < 4] + step, points[count > 0] - step]
                        from_ += [owners[count < 4], owners[count > 0]]
                    points, owners = np.concatenate(near), np.concatenate(from_)
                    if reach > 1:
                        points, owners = np.unique(np.stack([points, owners]), axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(points.view(np.int64)), pa.array(owners.view(np.int64))], ["point", "code"])

    return visit


def _halfway(points: np.ndarray, codes: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Link each fingerprint to all codes up to ``reach`` flips away that lie on its grid point.

    Two fingerprints up to twice as far apart share such a code, so a crowded point
    needs no pairs: its members are linked through these codes. A fingerprint also links to itself.
    """
    seen, owner, target = codes, codes, points
    for _ in range(reach):
        flips = [seen] + [seen ^ (_ONE << np.uint64(b)) for b in range(64)]
        seen, owner, target = np.concatenate(flips), np.tile(owner, 65), np.tile(target, 65)
    there = embed(seen) == target
    return owner[there], seen[there]


def _link(distance: int):
    """Links between fingerprints that meet at a grid point; rows come sorted by point."""
    reach = -(-distance // 2)

    def compare(points: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        left, right = [], []
        for step in range(1, CROWD):
            if step >= len(points):
                break
            near = (points[step:] == points[:-step]) & (np.bitwise_count(codes[step:] ^ codes[:-step]) <= distance)
            if not (points[step:] == points[:-step]).any():
                break
            left.append(codes[:-step][near])
            right.append(codes[step:][near])
        return (np.concatenate(left), np.concatenate(right)) if left else (codes[:0], codes[:0])

    def batch_of(a: np.ndarray, b: np.ndarray, halfway: bool) -> pa.RecordBatch:
        columns = [pa.array(a.view(np.int64)), pa.array(b.view(np.int64)), pa.array(np.full(len(a), halfway))]
        return pa.RecordBatch.from_arrays(columns, ["a", "b", "halfway"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        points = codes = np.zeros(0, np.uint64)
        crowded = None  # a point of which some rows have gone by already
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                points = np.concatenate([points, batch.column(0).to_numpy().view(np.uint64)])
                codes = np.concatenate([codes, batch.column(1).to_numpy().view(np.uint64)])
            if not len(points):
                continue
            begin = np.flatnonzero(np.append(True, points[1:] != points[:-1]))
            sizes = np.diff(begin, append=len(points))
            full = (sizes > CROWD) | (points[begin] == crowded if crowded is not None else False)
            open_ = batch is not None and not full[-1]  # the last point may go on in the next batch
            crowd = np.repeat(full, sizes)
            done = len(points) - (sizes[-1] if open_ else 0)
            yield batch_of(*compare(points[:done][~crowd[:done]], codes[:done][~crowd[:done]]), halfway=False)
            for at in range(0, int(crowd.sum()), 10_000):
                part = slice(at, at + 10_000)
                yield batch_of(*_halfway(points[crowd][part], codes[crowd][part], reach), halfway=True)
            crowded = points[-1] if full[-1] else None
            points, codes = points[done:], codes[done:]

    return link


def link_fingerprints(codes: DataFrame, distance: int) -> DataFrame:
    """Links (``a``, ``b``) whose components are those of all distinct fingerprints in ``code`` up to ``distance`` bits apart.

    In crowds the links lead through codes halfway between fingerprints, which need not be fingerprints themselves.
    """
    reach = -(-distance // 2)
    met = codes.select("code").mapInArrow(_visit(reach), "point long, code long")
    links = met.repartition("point").sortWithinPartitions("point").mapInArrow(_link(distance), "a long, b long, halfway boolean")
    if distance % 2:
        # Two fingerprints that both lie ``reach`` flips from a code are one bit too far apart, so a code
        # only links if some fingerprint is nearer.
        links = write_and_read(links, "simhash-links")
        near = links.where(F.col("halfway") & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) < reach)).select("b").distinct()
        links = links.where("not halfway").unionByName(links.where("halfway").join(near, "b", "left_semi"))
    return links.where("a <> b").select("a", "b")


def _groups(docs: DataFrame, shingle: int, distance: int, id_column: str, text_column: str, *also: Column) -> DataFrame:
    """Each row's ``_id``, fingerprint ``code``, columns ``also``, ``root`` (one for each group) and ``component_id``."""
    ship_package(docs.sparkSession)
    ids = docs.select(F.col(id_column).alias("_id"), *also, F.col(text_column).alias("_text"))
    prints = write_and_read(map_texts(ids, "_text", _fingerprints(shingle), "code long").drop("_text"), "simhash-fingerprints")
    codes = prints.groupBy("code").agg(F.min("_id").alias("first"))
    roots = components(link_fingerprints(codes, distance))
    named = codes.join(roots, codes["code"] == roots["node"], "left").select(
        "code", "first", F.coalesce("root", F.xxhash64("code")).alias("root")
    )
    names = named.groupBy("root").agg(F.min("first").alias("component_id"))
    named = write_and_read(named.join(names, "root").select("code", "root", "component_id"), "simhash-components")
    return prints.join(named, "code")


def near_duplicates(
    docs: DataFrame, shingle: int = 3, distance: int = 2, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: id, ``fingerprint`` (16 hexadecimal digits) and ``component_id``.

    Documents whose fingerprints differ in at most ``distance`` bits are linked; the component is named
    by the smallest id that links lead to. Null and wordless texts have fingerprint zero and are
    linked like any other. Null ids never name a component unless it has no other. Repeated
    rows each give a row. Other columns are not returned.
    """
    return _groups(docs, shingle, distance, id_column, text_column).select(
        F.col("_id").alias(id_column), F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 3, distance: int = 2, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Keep exactly one document of each group of near-duplicates, with all its columns.

    It is the one with the smallest id; a document without an id only stays if its group has no ids. Among different texts with
    that id the one with the smallest SHA-256 stays, and of rows that repeat id and text any one.
    """
    digest = F.coalesce(F.unhex(F.sha2(F.col(text_column), 256)), F.lit(b""))
    rows = _groups(docs, shingle, distance, id_column, text_column, digest.alias("_digest")).groupBy("root", "_id", "_digest").agg(F.count("*").alias("times"))
    first = rows.groupBy("root").agg(F.min(F.struct(F.isnull("_id").alias("_no_id"), "_id", "_digest", "times")).alias("first"))
    kept = write_and_read(first.select("first._id", F.col("first._digest").alias("_kept"), "first.times"), "simhash-kept")
    own = unused(docs, "_digest")
    known = docs.withColumn(own, digest)
    same = known[id_column].eqNullSafe(kept["_id"]) & (known[own] == kept["_kept"])
    found = known.join(kept.where("times = 1"), same, "left_semi")
    repeated = kept.where("times > 1")
    if not repeated.isEmpty():
        found = found.unionByName(known.join(repeated, same, "left_semi").dropDuplicates([id_column, own]))
    return found.drop(own)
