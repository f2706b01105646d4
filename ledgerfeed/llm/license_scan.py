"""Find licence notices in documents, also where their wording differs a little.

A notice that may contain e errors is split into e + 1 pieces: at least one of them then stands in the
text unchanged. These pieces are searched exactly. Around each hit, a regular expression with
bounded errors decides, and tells the span and the errors.
"""

from __future__ import annotations

from bisect import bisect
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from ledgerfeed.llm import arrays
from ledgerfeed.llm.corpus import map_texts

# Names of licences: label and words, found only as they are.
NAMES = (("apache", "apache license"), ("gpl", "general public license"), ("mit", "mit license"))

# Short notices in normalised words, found with up to one error (inserted, missing or other
# character) in 12 characters.
NOTICES = (
    ("agpl", "under the terms of the gnu affero general public license"),
    ("apache", "licensed under the apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("cc-by", "licensed under cc by"),
    ("cc-by", "licensed under a creative commons attribution"),
    ("epl", "under the terms of the eclipse public license"),
    ("gpl", "licensed under the gnu general public license"),
    ("gpl", "under the terms of the gnu general public license"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("lgpl", "under the terms of the gnu lesser general public license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("mit", "released under the mit license"),
    ("mpl", "subject to the terms of the mozilla public license"),
    ("rights-reserved", "all rights reserved"),
)

# Identifiers of licences as they stand after "SPDX-License-Identifier:", in normalised words. One letter can make another licence, so no errors are allowed.
IDENTIFIERS = (
    ("agpl", "agpl 3 0"), ("apache", "apache 2 0"), ("bsd", "bsd 2 clause"), ("bsd", "bsd 3 clause"), ("cc-by", "cc by 4 0"), ("epl", "epl 2 0"),
    ("gpl", "gpl 2 0"), ("gpl", "gpl 3 0"), ("isc", "isc"), ("lgpl", "lgpl 2 1"), ("lgpl", "lgpl 3 0"), ("mit", "mit"), ("mpl", "mpl 2 0"),
)
_TO_WORDS = bytes(0x20 if arrays.NOT_ALPHANUMERIC[c] else c for c in arrays.LOWER.tolist())


@dataclass(frozen=True)
class Notice:
    label: str
    text: str
    exact: bool = False

    @property
    def errors(self) -> int:
        return 0 if self.exact else len(self.text) // 12

    @cached_property
    def seeds(self) -> list[tuple[int, bytes]]:
        """The pieces and where they stand in the notice."""
        cuts = np.linspace(0, len(self.text), self.errors + 2).astype(int).tolist()
        return [(a, self.text[a:b].encode()) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]

    @cached_property
    def pattern(self) -> regex.Pattern:
        return regex.compile(rf"(?b)\b(?:{regex.escape(self.text)}){{e<={self.errors}}}\b".encode())

    def search(self, words: bytes) -> list[tuple[int, int, int]]:
        """First byte, end and errors of each place, the best of those that overlap."""
        room, places = len(self.text) + 2 * self.errors, set()
        for offset, seed in self.seeds:
            at = words.find(seed)
            while at >= 0:
                low = max(0, at - offset - 2 * self.errors)
                found = self.pattern.search(words, low, min(len(words), low + room + 2 * self.errors))
                if found:
                    places.add((found.start(), found.end(), sum(found.fuzzy_counts)))
                at = words.find(seed, at + 1)
        result: list[tuple[int, int, int]] = []  # ordered, without overlaps
        for place in sorted(places, key=lambda p: (p[2], p[0])):
            i = bisect(result, place)
            if (i == 0 or result[i - 1][1] <= place[0]) and (i == len(result) or place[1] <= result[i][0]):
                result.insert(i, place)
        return result


def _scan(names: tuple[tuple[str, str], ...], notices: tuple[tuple[str, str], ...]):
    wanted = [Notice(*n) for n in notices] + [Notice(label, f"spdx license identifier {name}", exact=True) for label, name in IDENTIFIERS]

    def one(text: bytes) -> tuple[int, list[dict]]:
        parts = text.translate(_TO_WORDS).split()
        words = b" " + b" ".join(parts) + b" "
        found = []
        for label, name in names:
            phrase = f" {name} ".encode()
            at = words.find(phrase)
            while at >= 0:
                found.append({"label": label, "exact": True, "at": at + 1, "end": at + len(phrase) - 1, "errors": 0, "score": 1.0})
                at = words.find(phrase, at + 1)
        for notice in wanted:
            for a, b, errors in notice.search(words):
                found.append({"label": notice.label, "exact": False, "at": a, "end": b, "errors": errors, "score": 1 - errors / len(notice.text)})
        spaces = np.flatnonzero(np.frombuffer(words, np.uint8) == 0x20) if found else None
        for hit in found:
            hit["first_word"] = int(np.searchsorted(spaces, hit.pop("at"))) - 1
            hit["end_word"] = int(np.searchsorted(spaces, hit.pop("end")))
        return len(parts), found

    def scan(texts: pa.Array) -> list[pa.Array]:
        data, offsets = arrays.utf8(texts)
        raw = data.tobytes()
        rows = [one(raw[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        kind = pa.list_(pa.struct([
            ("label", pa.string()), ("exact", pa.bool_()), ("first_word", pa.int64()), ("end_word", pa.int64()),
            ("errors", pa.int32()), ("score", pa.float64()),
        ]))
        return [pa.array([n for n, _ in rows], pa.int64()), pa.array([f for _, f in rows], kind)]

    return scan


def find_notices(docs: DataFrame, names=NAMES, notices=NOTICES, text_column: str = "text") -> DataFrame:
    """Add ``n_words`` and ``notices`` to each document.

    Words are runs of letters and digits, lower-cased. Each notice has its ``label``, whether it is a licence's
    ``exact`` name, its ``first_word`` and ``end_word``, the ``errors`` in its wording and a ``score`` from 0 to 1. A null
    text has no words. Repeated rows each give a row. Columns of ``docs`` with these names give way.
    """
    return map_texts(
        docs, text_column, _scan(tuple(names), tuple(notices)),
        "n_words long, notices array<struct<label:string,exact:boolean,first_word:long,end_word:long,errors:int,score:double>>",
    )
