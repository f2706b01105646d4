"""Corpus operators against plain Python, on small made-up documents with odd rows."""

from __future__ import annotations

import collections
import gzip
import hashlib
import os
import re
import time

import numpy as np
import pytest
import xxhash

from ledgerfeed.llm import decontamination
from ledgerfeed.llm.components import components
from ledgerfeed.llm.language_id import identify, train
from ledgerfeed.llm.license_scan import find_notices
from ledgerfeed.llm.packing import best_fit, pack_sequences
from ledgerfeed.llm.quality_rules import POLICIES, ablations, keep_good, rule_ledger
from ledgerfeed.llm.sharding import curve_index, shard_by_curve
from ledgerfeed.llm.simhash import drop_near_duplicates, link_fingerprints, near_duplicates
from ledgerfeed.llm.warc import _candidates, find_damage, reachable, read_archives, write_archives
from pyspark.sql import functions as F
from tests.llm.texts import SCHEMA, alphanumeric, documents, lower, spaced


@pytest.fixture(scope="module")
def rows():
    return documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).cache()


def test_quality_measurements(docs, rows):
    found = {r.doc_id: r for r in rule_ledger(docs).collect()}
    for doc, text, *_ in rows:
        words = spaced(text)
        windows = [tuple(words[i: i + 3]) for i in range(len(words) - 2)]
        times = collections.Counter(windows)
        repeated = {i + j for i, w in enumerate(windows) if times[w] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if spaced(x)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        r = found[doc]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected


def test_quality_policies(spark):
    good = " ".join(f"word{i}" for i in range(60))
    made = [(1, good, 7), (2, "short", 7), (3, None, 7), (4, " ".join(f"w{i}###" for i in range(60)), 7)]
    table = spark.createDataFrame(made, "id int, text string, failures int")
    assert [tuple(r) for r in keep_good(table).collect()] == [made[0]]
    effects = {r.rule: (r.failed, r.kept_without) for r in ablations(rule_ledger(table), POLICIES["standard"]).collect()}
    assert effects["few_words"] == (2, 2)
    assert effects["symbols"] == (1, 1)
    assert effects["capitals"] == (0, 0)
    assert keep_good(table.limit(0)).count() == 0


def _fingerprint(text: str | None) -> int:
    words = spaced(lower(text))
    parts = [" ".join(words[i: i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("crowd", [32, 1])
def test_near_duplicates(spark, docs, rows, monkeypatch, crowd):
    prints = {r[0]: _fingerprint(r[1]) for r in rows}
    group = {d: d for d in prints}
    for a in sorted(prints):  # merge by relabelling
        for b in prints:
            if (prints[a] ^ prints[b]).bit_count() <= 2 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    monkeypatch.setattr("ledgerfeed.llm.simhash.CROWD", crowd)
    found = near_duplicates(docs).collect()
    assert {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in found} == {d: (prints[d], group[d]) for d in prints}
    assert {r.doc_id for r in drop_near_duplicates(docs).collect()} == set(group.values())
    assert near_duplicates(docs.limit(0)).count() == 0


def test_one_document_stays_of_each_group(spark):
    """Also of groups without ids, of repeated rows and of different texts with one id."""
    a, b, c, d, e = (" ".join(f"{name}{i}" for i in range(40)) for name in "abcde")
    made = [(None, a), (None, a), (None, a.upper()), (None, b), (None, c), (7, c), (9, c), (8, d), (8, d), (8, e), (None, None), (None, "")]
    found = drop_near_duplicates(spark.createDataFrame(made, "doc_id long, text string")).collect()
    expected = [(None, a), (None, b), (7, c), (8, d), (8, e), (None, "")]
    assert collections.Counter((r.doc_id, lower(r.text)) for r in found) == collections.Counter(expected)


@pytest.mark.parametrize("piece_bytes", [32 << 20, 400])
def test_benchmark_windows(spark, docs, rows, monkeypatch, piece_bytes):
    monkeypatch.setattr(decontamination, "PIECE_BYTES", piece_bytes)
    texts = [t for _, t, *_ in sorted(rows) if t and 20 < len(spaced(t)) < 200][:6]
    items = [(i, " ".join(spaced(t)[3:18]).upper()) for i, t in enumerate(texts)] + [(90, "q1, zz!"), (91, None), (92, "?"), (None, "no such words")]
    windows = collections.defaultdict(set)
    for item, text in items:
        words = alphanumeric(text)
        for a in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[a: a + 10])].add("" if item is None else str(item))
    found = {r.doc_id: r for r in decontamination.find_benchmark_text(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    for doc, text, *_ in rows:
        words, hit, names = alphanumeric(text), set(), set()
        for size in {len(w) for w in windows}:
            for a in range(len(words) - size + 1):
                if own := windows.get(tuple(words[a: a + size])):
                    hit |= set(range(a, a + size))
                    names |= own
        r = found[doc]
        assert (r.n_words, r.n_hit, r["items"]) == (len(words), len(hit), sorted(names))
        assert (r.clean is None) == (not hit)
        assert not hit or alphanumeric(r.clean) == [w for i, w in enumerate(words) if i not in hit]


def test_many_items_with_the_same_short_text(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "LISTED", 100_000)
    items = spark.range(50_000).select(F.format_string("i%05d", "id").alias("item_id"), F.lit("Yes.").alias("text"))
    table = spark.createDataFrame([(i, "yes, yes and yes" if i % 2 else "no") for i in range(20)], "doc_id int, text string")
    found = decontamination.find_benchmark_text(table, items).select("doc_id", "n_hit", F.size("items"), F.sort_array("items") == F.col("items")).collect()
    assert sorted(map(tuple, found)) == [(i, 3 * (i % 2), 50_000 * (i % 2), True) for i in range(20)]


def test_columns_with_any_name_pass_through(spark, docs, rows):
    """Also columns with names that the operators use for themselves."""
    names = ("_m", "_mask", "_digest", "_rank", "_row", "_text", "_id")
    table = docs.select("doc_id", "text", *[F.lit(n).alias(n) for n in names])
    benchmark = spark.createDataFrame([(1, "license x the")], "item_id int, text string")
    operators = {
        "quality": rule_ledger, "keep": keep_good, "near": drop_near_duplicates, "licences": find_notices,
        "benchmark": lambda d: decontamination.find_benchmark_text(d, benchmark), "shards": lambda d: shard_by_curve(d, ("doc_id",), 3),
        "packing": lambda d: pack_sequences(d, F.octet_length("text")),
    }
    for name, operator in operators.items():
        found = operator(table)
        assert [tuple(r) for r in found.select(*names).distinct().collect()] == [names], name
        assert found.count() >= len(rows) or name in ("keep", "near"), name
        assert operator(table.limit(0)).count() == 0, name


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_fingerprints_link_up_to_a_distance(spark, distance):
    """Sparse and crowded neighbourhoods give the components of all pairs that are close enough."""
    rng = np.random.default_rng(distance)
    codes = set(rng.integers(0, 2**63, 20).tolist())
    for base in rng.integers(0, 2**63, 6).tolist():
        for flips in rng.integers(1, 5, 30).tolist():
            codes.add(base ^ sum(1 << int(b) for b in rng.choice(63, flips, replace=False)))
    # A crowd on one grid point: of every segment exactly one bit, at least two bits apart.
    codes |= {0x1111111111111111 ^ (3 << 4 * i) ^ (3 << 4 * j) for i in range(15) for j in range(i)}
    root = {c: c for c in codes}
    for a in sorted(codes):
        for b in codes:
            if (a ^ b).bit_count() <= distance and root[a] != root[b]:
                old, new = root[b], root[a]
                root = {c: new if r == old else r for c, r in root.items()}
    links = link_fingerprints(spark.createDataFrame([(c,) for c in codes], "code long"), distance)
    found = {r.node: r.root for r in components(links).collect() if r.node in codes}
    groups = collections.defaultdict(set), collections.defaultdict(set)
    for c in codes:
        groups[0][root[c]].add(c)
        groups[1][found.get(c, ("alone", c))].add(c)
    assert {frozenset(g) for g in groups[0].values()} == {frozenset(g) for g in groups[1].values()}


def test_licence_notices(spark):
    made = [
        (1, "Under the MIT License. mit license"), (2, "Redistribution and use in source and binary form, with or without modifications are permitted."),
        (3, "submit licensed work"), (4, None), (5, ""),
    ]
    found = {r.id: r for r in find_notices(spark.createDataFrame(made, "id int, text string")).collect()}
    assert [(n.label, n.exact, n.first_word) for n in found[1].notices if n.exact] == [("mit", True, 2), ("mit", True, 4)]
    (bsd,) = found[2].notices
    assert (bsd.label, bsd.exact, bsd.first_word, bsd.end_word) == ("bsd", False, 0, 14)
    assert 0 < bsd.errors <= 7
    assert [(found[i].n_words, found[i].notices) for i in (3, 4, 5)] == [(3, []), (0, []), (0, [])]


def test_more_licence_notices(spark):
    made = [
        (1, "SPDX-License-Identifier: GPL-2.0-or-later"), (2, "SPDX-License-Identifier: MIX"), (3, "Under the terms of the GNU Lesser General Public License"),
        (4, "under the terms of the gnu affero general public licence"), (5, "under the terms of the eclipse public license"),
    ]
    found = {r.id: {n.label for n in r.notices if not n.exact} for r in find_notices(spark.createDataFrame(made, "id int, text string")).collect()}
    assert found == {1: {"gpl"}, 2: set(), 3: {"lgpl"}, 4: {"agpl"}, 5: {"epl"}}


def test_licence_notices_of_a_very_long_text(spark):
    """Many notices in one text: every place once, in order, in time that grows with their number."""
    many = 20_000
    made = [(1, "Released under the MIT license, all right reserved. " * many)]
    notices = find_notices(spark.createDataFrame(made, "id int, text string")).first().notices
    places = collections.defaultdict(list)
    for n in notices:
        places[n.label, n.exact].append(n.first_word)
    assert places["mit", True] == [8 * i + 3 for i in range(many)]
    assert places["mit", False] == [8 * i for i in range(many)]
    assert places["rights-reserved", False] == [8 * i + 5 for i in range(many)]


def test_language(spark):
    words = {"de": "der und nicht ein schön über", "fr": "le été dans une être où"}
    rng = np.random.default_rng(3)
    made = [(i, " ".join(rng.choice(words[k].split(), 20)), k) for i in range(200) for k in [("de", "fr")[i % 2]]]
    table = spark.createDataFrame(made, "doc_id long, text string, lang string")
    model = train(table.where("doc_id < 100"))
    found = identify(table.where("doc_id >= 100"), model).collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 98
    odd = identify(spark.createDataFrame([(1, None), (2, "12 ?"), (3, "")], "doc_id long, text string"), model).collect()
    assert {(r.lang_pred, r.score) for r in odd} == {("und", 0.0)}
    assert identify(table.limit(1), train(table.limit(0))).first().lang_pred == "und"


def test_archives(spark, scratch):
    # Made-up pages; one holds what looks like a record of its own.
    inner = "WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    pages = [(1, "http://a/ b", "x" * 150), (2, None, "x" * 150), (3, "http://c", "short"), (4, "http://d", "short"), (5, "http://e", inner * 3), (6, "u", None), (7, "u", "é\n" * 99)]
    path = f"{scratch}/archives"
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    found = {int(r.page): r for r in read_archives(spark, path, payload=True).collect()}
    assert len(found) == len(pages)
    for page, _, html in pages:
        payload = (html or "").encode()
        r = found[page]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (r.type, r.refers_to) == (("revisit", "1") if page == 2 else ("response", None))
        assert r.payload is None if page == 2 else bytes(r.payload) == payload


def test_archives_of_other_writers(spark, scratch):
    # Made-up records, compressed one by one as is usual, and not at all.
    def record(version: str, name: str, kind: str, block: str) -> bytes:
        return f"WARC/{version}\r\nWARC-Type: response\r\nWARC-Record-ID: {name}\r\nContent-Type: {kind}\r\nContent-Length: {len(block)}\r\n\r\n{block}\r\n\r\n".encode()

    http = "application/http; msgtype=response", "HTTP/1.1 200 OK\r\n\r\nhello"
    os.makedirs(f"{scratch}/others")
    with open(f"{scratch}/others/a.warc.gz", "wb") as file:
        file.write(b"".join(gzip.compress(record("1.1", f"a{i}", *http)) for i in range(300)))
    with open(f"{scratch}/others/b.warc", "wb") as file:
        file.write(record("1.0", "b0", "text/plain", "hello") + record("1.0", "b1", *http))
    found = {r.page: bytes(r.payload) for r in read_archives(spark, f"{scratch}/others", payload=True).collect()}
    assert found == dict.fromkeys([*[f"a{i}" for i in range(300)], "b0", "b1"], b"hello")


def test_damaged_archives_are_reported(spark, scratch):
    # Made-up records; the length of one is deliberately wrong.
    records = [f"WARC/1.0\r\nWARC-Record-ID: r{i}\r\nContent-Length: {9 if i == 3 else 5}\r\n\r\nhello\r\n\r\n".encode() for i in range(10)]
    os.makedirs(f"{scratch}/damaged")
    for name, own in (("good", records[:3]), ("bad", records), ("empty", [])):
        with open(f"{scratch}/damaged/{name}.warc", "wb") as file:
            file.write(b"".join(own))
    (found,) = find_damage(spark, f"{scratch}/damaged").collect()
    assert found.file.endswith("bad.warc")
    assert (found.offset, found.lost_bytes) == (len(b"".join(records[:3])), len(b"".join(records[3:])))
    assert read_archives(spark, f"{scratch}/damaged").count() == 6


def test_a_page_of_record_headers_takes_linear_time():
    start = time.monotonic()
    assert list(_candidates(b"WARC/1.0\r\nContent-Length: 9\r\n" * 150_000 + b"\r\n" + b"x")) == []
    assert time.monotonic() - start < 30


def test_chain_of_records():
    at, after = np.array([50, 0, 10, 20, 30]), np.array([60, 20, 30, 50, 50])
    assert reachable(at, after).tolist() == [True, True, False, True, False]


def test_packing(spark, docs, rows):
    found = pack_sequences(docs.withColumn("capacity", F.lit("x")), F.octet_length("text"), (512, 1024), F.col("text").cast("binary")).collect()
    texts, bins = collections.defaultdict(dict), collections.defaultdict(list)
    for r in found:
        texts[r.doc_id][r.piece] = r.content
        if r.length:
            bins[r.sequence].append((r.position, r.length, r.capacity))
    for doc, text, *_ in rows:
        assert b"".join(bytes(texts[doc][p] or b"") for p in sorted(texts[doc])) == (text or "").encode()
    for own in bins.values():
        end = 0
        for position, length, capacity in sorted(own):
            assert position == end
            end += length
        assert end <= capacity
        assert capacity == 512 or end > 512
    assert pack_sequences(docs.limit(0), F.octet_length("text")).count() == 0


def test_equal_rows_are_packed_in_many_groups(spark):
    found = pack_sequences(spark.range(20_000).select(F.lit(7).alias("doc_id")), F.lit(600), (2048,))
    groups = found.groupBy(F.shiftright("sequence", 32)).count().collect()
    assert sum(g["count"] for g in groups) == 20_000
    assert len(groups) == 10 and max(g["count"] for g in groups) < 3_000


def test_bins_shrink_to_their_contents():
    bins, places, capacity = best_fit(np.array([300, 900, 200, 100]), (512, 1024))
    assert capacity[bins == bins[1]].tolist() == [1024, 1024]
    assert sorted(set(capacity.tolist())) == [512, 1024]


def test_pieces_over_half_a_capacity_share_larger_bins():
    rng = np.random.default_rng(3)
    for few in (0, 300):
        sizes = np.concatenate([rng.integers(1100, 1301, 2000), rng.integers(50, 800, few)])
        bins, places, capacity = best_fit(sizes, (2048, 4096, 8192))
        _, first = np.unique(bins, return_index=True)
        filled = np.bincount(bins, sizes)
        assert (filled <= capacity[first]).all()
        order = np.lexsort((places, bins))
        ends = (places + sizes)[order]
        assert (places[order] == np.where(np.diff(bins[order], prepend=-1) > 0, 0, np.roll(ends, 1))).all()
        assert sizes.sum() > 0.85 * capacity[first].sum()


@pytest.mark.parametrize("dimensions", [2, 3])
def test_curve_visits_neighbours(dimensions):
    cells = np.stack(np.meshgrid(*[np.arange(8)] * dimensions), -1).reshape(-1, dimensions)
    place = curve_index(cells, 3)
    assert sorted(place) == list(range(8**dimensions))
    assert (np.abs(np.diff(cells[np.argsort(place)], axis=0)).sum(1) == 1).all()


def test_shards(spark):
    made = [(i, None if i % 7 == 0 else i % 5, "s" if i % 3 else None, 1) for i in range(203)] + [(5, 0, "s", 1)]
    table = spark.createDataFrame(made, "id long, size int, source string, shard int")
    found = shard_by_curve(table, ("size", "source"), 10, ties=("id",)).collect()
    slots = collections.defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(10))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {len(s) for s in slots.values()} == {20, 21}
    assert shard_by_curve(table.limit(0), ("size", "source"), 10).count() == 0


def test_shards_can_be_skipped_by_their_ranges(spark):
    """A filter on a text column needs only few of the shards, judged by their least and greatest value."""
    rng = np.random.default_rng(1)
    sources = [f"source-{i:02d}" for i in range(12)]
    made = [(i, str(rng.choice(sources[:1] * 6 + sources)), int(rng.integers(1000))) for i in range(4000)]
    table = shard_by_curve(spark.createDataFrame(made, "id long, source string, size int"), ("source", "size"), 40, ties=("id",))
    ranges = table.groupBy("shard").agg(F.min("source").alias("low"), F.max("source").alias("high")).collect()
    read = [sum(r.low <= s <= r.high for r in ranges) for s in sources]
    assert max(read) <= 20 and sum(read) / len(read) <= 10
