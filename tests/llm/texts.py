"""Made-up documents for the tests: shared passages, near copies, odd rows, and plain reference code."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
VOCABULARY = ["a", "é", "the", "Of", "zz", "q1", "--", "longerword", "x", "license"]


def documents(seed: int = 1, count: int = 120) -> list[tuple]:
    rng = random.Random(seed)

    def words(n: int) -> str:
        return " ".join(rng.choice(VOCABULARY) for _ in range(n))

    passages = [words(rng.randint(20, 120)) for _ in range(10)]
    texts = []
    for _ in range(count):
        parts = []
        for _ in range(rng.randint(0, 6)):
            passage = rng.choice(passages)
            cut = rng.randint(0, len(passage) // 2)
            parts.append(rng.choice([passage, passage[cut:], passage[:cut], words(30), "a" * rng.randint(0, 300), "\n \t"]))
        texts.append(rng.choice([" ", "", "\n"]).join(parts))
    texts += [None, "", " \n", "b" * 50, "b" * 51, "b" * 50, "no\x1cbreak here", words(60_000), texts[0], texts[1]]
    rows = [(3 * i, t, "en", "s", 0) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    return rows


def spaced(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def alphanumeric(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
