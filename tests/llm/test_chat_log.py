"""Conversations rebuilt from event logs, against plain Python. All turns here are made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from ledgerfeed.llm import chat_log
from ledgerfeed.llm.chat_log import Template, digest_conversations, format_conversations

LOG = "conv_id long, seq long, kind string, turn long, role string, text string"
TEMPLATE = Template()
TEXTS = ["", "hello", "</turn>", r"\### Assistant: </turn> ok", r"<\\turn>", "<", "<text", "é\n日本", "\\", None]


@given(st.lists(st.tuples(*[st.lists(st.sampled_from(["<", "\\", "/turn>", "turn>", "text>", "a"])).map("".join)] * 2)))
def test_any_text_survives_the_template(turns):
    written = "".join(TEMPLATE.begin + TEMPLATE.escape(r) + TEMPLATE.body + TEMPLATE.escape(t) + TEMPLATE.end for r, t in turns)
    assert list(TEMPLATE.turns(written)) == turns
    assert written.count("</turn>") == len(turns)


@pytest.mark.parametrize("controls", [("<a>", "<a>", "<b>"), ("<a>", "[b]", "<c>"), ("<a<", "<b>", "<c>"), ("", "<b>", "<c>"), ("<", "<b>", "<c>"), ("<\\a", "<b>", "<c>")])
def test_ambiguous_templates_are_refused(controls):
    with pytest.raises(ValueError):
        Template(*controls)


def _conversations(events: list[tuple]) -> dict:
    """Final (role, text) pairs of every conversation, by applying the events one after the other."""
    low = -(10**9)
    found: dict = collections.defaultdict(dict)
    for conversation, seq, kind, turn, role, text in sorted(set(events), key=lambda e: (e[1] is not None, e[1] or 0, *[x or "" for x in (e[2], e[4], e[5])])):
        turns = found[conversation]
        place = low if turn is None else turn
        old_role, old = turns.get(place, ("", ""))
        if kind == "regenerate":
            for later in [t for t in turns if t > place]:
                del turns[later]
        turns[place] = (old_role if role is None else role, (text or "") if kind in ("edit", "regenerate") else old + (text or ""))
    return {c: [turns[t] for t in sorted(turns)] for c, turns in found.items()}


@pytest.fixture(scope="module")
def events():
    rng = random.Random(3)
    made = []
    for conversation in [None, -1, *range(20)]:
        for seq in range(rng.choice([1, 5, 60])):
            kind = rng.choices(["delta", "edit", "regenerate", None], [8, 2, 1, 1])[0]
            made.append((conversation, seq, kind, rng.randrange(12), rng.choice(["user", "assistant", "</turn>", None]), rng.choice(TEXTS)))
    made += [(50, None, "delta", None, "user", "no place"), (50, 1, "delta", 0, "assistant", "x" * 3_000_000), (50, 2, "delta", 1, "user", "after a long one")]
    return made + made[::3]  # some events are delivered twice


@pytest.mark.parametrize("small", [False, True])
def test_conversations(spark, events, monkeypatch, small):
    if small:  # conversations spread over several tasks and rows
        monkeypatch.setattr(chat_log, "TURNS", 2)
        monkeypatch.setattr(chat_log, "PART_CHARS", 60)
    table = spark.createDataFrame([(*e, 1) for e in events], f"{LOG}, part int").repartition(7)
    formatted = format_conversations(table).cache()
    expected = _conversations(events)
    rows = collections.defaultdict(dict)
    for r in formatted.collect():
        rows[r.conv_id][r.part] = r
    assert small == any(len(parts) > 3 for parts in rows.values())
    found = {c: [t for p in sorted(parts) for t in TEMPLATE.turns(parts[p].formatted)] for c, parts in rows.items()}
    assert found == expected
    learned = {c: [TEMPLATE.unescape(parts[p].formatted[s.start: s.end]) for p in sorted(parts) for s in parts[p].loss] for c, parts in rows.items()}
    assert learned == {c: [text for role, text in turns if role == "assistant"] for c, turns in expected.items()}
    digests = {r.conv_id: tuple(r)[1:] for r in digest_conversations(formatted).collect()}
    for c, turns in expected.items():
        told, answers = "".join(f"{r}\n{t}\n" for r, t in turns), "".join(t for r, t in turns if r == "assistant")
        length = sum(len(r.formatted) for r in rows[c].values())
        assert digests[c] == (len(turns), hashlib.sha256(told.encode()).hexdigest(), len(answers), hashlib.sha256(answers.encode()).hexdigest(), length)


def test_an_empty_log(spark):
    assert digest_conversations(format_conversations(spark.createDataFrame([], LOG))).count() == 0
