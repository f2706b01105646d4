"""Source divergence against plain Python, on small made-up documents."""

from __future__ import annotations

import collections
import random
import re

import numpy as np
import pytest

from ledgerfeed.llm import divergence
from ledgerfeed.llm.divergence import skyband, source_divergence


def _audit(rows: list[tuple], least: int, top: int) -> list[tuple]:
    counts, documents = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter)
    for text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    found = []
    for lang in documents:
        kept = [t for t, n in documents[lang].items() if n >= least]

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

        groups = {s: shares(c) for (other, s), c in counts.items() if other == lang}
        common = shares(sum((c for (other, _), c in counts.items() if other == lang), collections.Counter()))
        for s, p in groups.items():
            pairs = [(-sum((p[t] - q[t]) ** 2 // (p[t] + q[t]) for t in kept), other.encode()) for other, q in groups.items() if other != s]
            terms = [(-((p[t] - common[t]) ** 2 // (p[t] + common[t])), t.encode()) for t in kept if counts[lang, s][t] and p[t] > common[t]]
            found += [(lang, s, "pair", item.decode(), -v, i) for i, (v, item) in enumerate(sorted(pairs), 1)]
            found += [(lang, s, "term", item.decode(), -v, i) for i, (v, item) in enumerate(sorted(terms)[:top], 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    words = ["Été", "the", "THE", "x9y", "ß", "a", "日本", "_q_", "\U0001F600", *[f"{c}{d}" for c in "abcdefgh" for d in "xyz"]]
    made = []
    for i in range(400):
        source = rng.randrange(9)
        text = " ".join(rng.choices(words, [1 + (k * (source + 1)) % 7 for k in range(len(words))], k=rng.randint(0, 40)))
        made.append((text, rng.choice(["en", "de", None]), rng.choice([f"s{source}", None])))
    made += made[:30]
    return made + [(None, "fr", "s1"), ("", "fr", None), ("rare words", "es", "s1"), ("rare", "es", "s2"), ("a " * 200_000, "en", "s3"), ("alone", "it", "s1")]


@pytest.mark.parametrize("small", [False, True])
def test_divergence(spark, rows, monkeypatch, small):
    if small:  # several blocks of sources, several tasks for each, and skybands merged many times
        for name, value in {"BLOCK": 3, "ENTRIES": 50, "HELD_ROWS": 40, "PART_BYTES": 100}.items():
            monkeypatch.setattr(divergence, name, value)
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], "text string, lang string, source string, Term int, value string")
    found = source_divergence(table.repartition(5), top=4)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, found.collect())) == _audit(rows, 10, 4)


def test_divergence_of_little(spark):
    table = spark.createDataFrame([(None, None, None), ("a", None, "b")], "text string, lang string, source string")
    assert sorted(map(tuple, source_divergence(table).collect())) == [("", "", "pair", "b", 0, 1), ("", "b", "pair", "", 0, 1)]
    assert source_divergence(table.limit(0)).count() == 0


def test_skyband():
    rng = np.random.default_rng(4)
    for size, k in [(1, 1), (2000, 1), (3000, 10)]:
        count, common, place = rng.integers(0, 50, size), rng.integers(0, 50, size), rng.permutation(size)
        dominated = [((count >= count[i]) & (common <= common[i]) & (place < place[i])).sum() for i in range(size)]
        assert sorted(skyband(count, common, place, k)) == [i for i, n in enumerate(dominated) if n < k]
