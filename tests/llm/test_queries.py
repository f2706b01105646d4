"""The corpus jobs against plain Python, on the whole odd tables."""

from __future__ import annotations

import collections
import hashlib
import re
import zlib

import pytest
import xxhash

from ledgerfeed.llm import queries
from ledgerfeed.sources.tables import read_table
from tests.conftest import data_dir
from tests.llm.texts import alphanumeric, lower, spaced


@pytest.fixture(scope="module")
def folder():
    return data_dir("odd")


@pytest.fixture(scope="module")
def texts(spark, folder):
    return [(r.doc_id, r.text) for r in read_table(spark, folder, "documents").select("doc_id", "text").collect()]


def _sha(data: bytes | str) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def _same(found, columns: str, expected) -> None:
    assert collections.Counter(map(tuple, found.select(*columns.split()).collect())) == collections.Counter(expected)


def _covered(units, codes, first, doc, length):
    """Flags of the units inside windows that also start in a document with a smaller id."""
    flags, until = bytearray(len(units)), 0
    for at, code in enumerate(codes):
        if first[code] < doc:
            start, until = max(at, until), at + length
            flags[start:until] = b"\1" * (until - start)
    return flags


@pytest.mark.parametrize("job,unit", [(queries.repeated_words, "words")])
def test_repeated_text(spark, folder, texts, job, unit):
    split = (lambda t: (t or "").encode()) if unit == "bytes" else spaced
    units = [(doc, split(text)) for doc, text in texts]
    windows = [[hash(u[i: i + 50] if unit == "bytes" else tuple(u[i: i + 50])) for i in range(len(u) - 49)] for _, u in units]
    first: dict[int, int] = {}
    for (doc, _), codes in zip(units, windows, strict=True):
        for code in codes:
            first[code] = min(first.get(code, doc), doc)
    expected = []
    for (doc, own), codes in zip(units, windows, strict=True):
        gone = _covered(own, codes, first, doc, 50)
        left = [u for u, g in zip(own, gone, strict=True) if not g]
        spans = (len(re.findall(b"\1+", gone)),) if unit == "bytes" else ()
        expected.append((doc, len(own), sum(gone), *spans, _sha(bytes(left) if unit == "bytes" else " ".join(left))))
    _same(job(spark, folder), "doc_id n_bytes n_removed n_spans kept_sha256" if unit == "bytes" else "doc_id n_words n_removed kept_sha256", expected)


def test_licence_notices(spark, folder, texts):
    phrases = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
    expected = []
    for doc, text in texts:
        words = alphanumeric(text)
        hits = [(i, label) for p, label in phrases.items() for i in range(len(words)) if words[i: i + len(p.split())] == p.split()]
        starts = [i for i, _ in hits] or [None]
        expected.append((doc, len(words), len(hits), min(starts), max(starts), ",".join(sorted({x for _, x in hits}))))
    found = queries.licence_notices(spark, folder)
    _same(found, "doc_id n_words n_base first_word last_word base_labels", expected)
    for r in found.collect():
        assert 0 <= r.score <= 1 and set(r.base_labels.split(",")) <= {*r.labels.split(","), ""}


def test_benchmark_leaks(spark, folder, texts):
    windows = collections.defaultdict(set)
    for r in read_table(spark, folder, "benchmark").collect():
        words = alphanumeric(r.text)
        for i in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[i: i + 10])].add(str(r.item_id))
    expected = []
    for doc, text in texts:
        words, hit, items = alphanumeric(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if own := windows.get(tuple(words[i: i + size])):
                    hit |= set(range(i, i + size))
                    items |= own
        expected.append((doc, len(words), len(hit), len(items), _sha(",".join(sorted(items))), bool(hit)))
    _same(queries.benchmark_leaks(spark, folder), "doc_id n_words n_hit n_items items_sha256 contaminated", expected)


def test_quality_ledger(spark, folder, texts):
    expected = []
    for doc, text in texts:
        words = spaced(text)
        times = collections.Counter(zip(words, words[1:], words[2:]))
        repeated = len({i + j for i, w in enumerate(zip(words, words[1:], words[2:])) if times[w] > 1 for j in range(3)})
        lines = [x for x in (text or "").split("\n") if spaced(x)]
        measures = len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), repeated
        expected.append((doc, *measures, len(words) < 50 or 100 * repeated > 50 * len(words)))
    found = queries.quality_ledger(spark, folder)
    _same(found, "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed", expected)
    assert found.where("base_failed and kept").isEmpty()


def test_archived_pages(spark, folder):
    pages = [(r.page_id, (r.html or "").encode()) for r in read_table(spark, folder, "pages").collect()]
    first: dict[bytes, int] = {}
    for page, body in sorted(pages):
        first.setdefault(body, page)
    expected = []
    for page, body in pages:
        repeat = len(body) >= 100 and first[body] != page
        expected.append((page, len(body), _sha(body), "revisit" if repeat else "response", first[body] if repeat else None))
    _same(queries.archived_pages(spark, folder), "page_id payload_bytes payload_digest record_type refers_to", expected)


def test_near_duplicate_documents(spark, folder, texts):
    prints = {}
    for text in {t for _, t in texts}:
        words = spaced(lower(text))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i: i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
        prints[text] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {p: {p} for p in prints.values()}
    for a in list(group):
        for b in group:
            if (a ^ b).bit_count() <= 2 and group[a] is not group[b]:
                group[a] |= group[b]
                for c in group[a]:
                    group[c] = group[a]
    least = {p: min(d for d, t in texts if prints[t] in own) for p, own in group.items()}
    _same(queries.near_duplicate_documents(spark, folder), "doc_id fingerprint component_id", [(d, f"{prints[t]:016x}", least[prints[t]]) for d, t in texts])


def test_document_shards(spark, folder, texts):
    rows = queries.document_shards(spark, folder).collect()
    sizes = collections.Counter((d, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for d, t in texts)
    assert collections.Counter((r.doc_id, r["size"], r.text_crc32) for r in rows) == sizes
    slots = collections.defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert set(slots) <= set(range(40)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(len(slots[i]) for i in range(40)) <= 1


def test_document_languages(spark, folder, texts):
    rows = queries.document_languages(spark, folder).collect()
    assert collections.Counter((r.doc_id, r.held_out) for r in rows) == collections.Counter((d, zlib.crc32(str(d).encode()) % 3 == 1) for d, _ in texts)
    wordless = {d for d, t in texts if not any(c.isalpha() for c in t or "")}
    assert all((r.lang_pred == "und") == (r.doc_id in wordless) and 0 <= r.score <= 1 for r in rows)
