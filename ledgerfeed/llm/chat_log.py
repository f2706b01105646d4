"""Rebuild conversations from their event logs, and render them as training text with a loss mask.

A chat service logs what happens: pieces of streamed answers, edits, answers that are generated again. The events of a conversation are sorted
and folded into its final messages. These are written in a template whose control strings cannot occur inside a text, and read back without loss.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerfeed.session import ship_package

TURNS = 1_000  # consecutive turns folded in one task; a longer conversation spreads over several
PART_CHARS = 1_000_000  # a longer conversation continues in a further row
FIRST = -(2**63)
SPANS = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))


@dataclass(frozen=True)
class Template:
    """How a turn is written: ``begin``, its role, ``body``, its text, ``end``. Only texts of the ``learned`` roles are under the loss mask.

    The control strings share their first character, which none of them has elsewhere. Where one occurs inside a role or text, a backslash
    goes in after this character, also if there are some already. Taking out one backslash restores the text.
    """

    begin: str = "<turn>"
    body: str = "<text>"
    end: str = "</turn>"
    learned: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        controls = {self.begin, self.body, self.end}
        mark = self.begin[:1]
        if len(controls) < 3 or any(len(c) < 2 or c[0] != mark or mark in c[1:] or "\\" in c for c in controls):
            raise ValueError("control strings must differ, and share a first character that they have nowhere else")

    def _inside(self) -> str:
        return r"(?=\\*(?:" + "|".join(re.escape(c[1:]) for c in (self.begin, self.body, self.end)) + "))"

    def escape(self, text: str) -> str:
        return re.sub(re.escape(self.begin[0]) + self._inside(), lambda m: m[0] + "\\", text)

    def unescape(self, text: str) -> str:
        return re.sub(re.escape(self.begin[0]) + r"\\" + self._inside(), self.begin[0], text)

    def turns(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Role and text of every turn."""
        at = 0
        while at < len(formatted):
            middle = formatted.index(self.body, at)
            end = formatted.index(self.end, middle)
            yield self.unescape(formatted[at + len(self.begin): middle]), self.unescape(formatted[middle + len(self.body): end])
            at = end + len(self.end)


def _fold(template: Template):
    """Fold sorted events into turns, and write these into parts. A task holds one turn and one part at a time."""

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stretch = turn = last = None
        discarded = again = None  # events before these, in later turns and in this one as well, are void
        role, pieces = "", None
        number = length = 0
        written: list[str] = []
        loss: list[dict] = []
        done: list[tuple] = []

        def end_part() -> None:
            nonlocal number, length, written, loss
            if written:
                first = FIRST if stretch[1] is None else stretch[1] * TURNS
                done.append((stretch[0], first + number, "".join(written), loss))
                number, length, written, loss = number + 1, 0, [], []

        def end_turn() -> None:
            nonlocal discarded, again, role, pieces, length
            if pieces is not None:
                head, text = template.begin + template.escape(role) + template.body, template.escape("".join(pieces))
                if length and length + len(head) + len(text) + len(template.end) > PART_CHARS:
                    end_part()
                if role in template.learned:
                    loss.append({"start": length + len(head), "end": length + len(head) + len(text)})
                written.extend([head, text, template.end])
                length += len(head) + len(text) + len(template.end)
            discarded = max((s for s in (discarded, again) if s is not None), default=None)
            again, role, pieces = None, "", None

        def batch() -> pa.RecordBatch:
            columns = list(zip(*done)) or [()] * 4
            done.clear()
            return pa.RecordBatch.from_arrays([
                pa.array(columns[0], kind), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.string()),
                pa.array(columns[3], pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
            ], ["conv_id", "part", "formatted", "loss"])

        kind = pa.null()
        for events in batches:
            kind = events.schema.field("conv_id").type
            for event in zip(*[c.to_pylist() for c in events.columns]):
                conversation, block, carried, at, seq, what, who, text = event
                if stretch is None or stretch != (conversation, block):
                    if stretch is not None:
                        end_turn()
                        end_part()
                    stretch, turn, number, discarded = (conversation, block), at, 0, None
                if carried:
                    discarded = seq
                    continue
                if at != turn:
                    end_turn()
                    turn = at
                if event == last or (discarded is not None and (seq is None or seq < discarded)):
                    continue
                last = event
                if what == "regenerate":
                    again = seq
                if what in ("edit", "regenerate") or pieces is None:
                    pieces = []
                pieces.append(text or "")
                role = role if who is None else who
            if done:
                yield batch()
        if stretch is not None:
            end_turn()
            end_part()
            yield batch()

    return fold


def format_conversations(log: DataFrame, template: Template = Template()) -> DataFrame:
    """Final state of every conversation as text: columns ``conv_id``, ``part``, ``formatted`` and ``loss``.

    ``log`` has ``conv_id`` (of any type), ``seq`` (long, order of the events), ``kind``, ``turn`` (long, place in the conversation), ``role`` and ``text``. A
    ``delta`` appends its text to its turn, an ``edit`` replaces the turn's text, and ``regenerate`` discards its turn and all later ones, which then start anew. Other
    kinds and null count as ``delta``. A turn's role is the last one given for it.

    ``loss`` lists the spans of ``formatted``, in characters, that training learns from. A conversation is one row unless it has over
    1,000,000 characters or 1,000 turns; further rows follow in the order of ``part``, always cut between turns. A turn is never cut.

    Null texts are empty, a turn without any role has an empty one, and null ids, turns and sequence numbers are values of their own that come first. Events repeated with all
    their values count once; different events with one number go by kind, role and text. An empty log gives an empty result. Other columns don't matter.
    """
    ship_package(log.sparkSession)
    events = log.select(
        "conv_id", F.expr(f"cast(floor(turn / {TURNS}) as long)").alias("block"), F.lit(False).alias("carried"),
        F.col("turn").cast("long").alias("turn"), F.col("seq").cast("long").alias("seq"), "kind", "role", "text",
    )
    # What is generated again in an earlier stretch of a conversation discards events in all later ones: one row for each stretch.
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    stretches = events.groupBy("conv_id", "block").agg(F.max(F.when(F.col("kind") == "regenerate", F.col("seq"))).alias("seq"))
    carried = stretches.withColumn("seq", F.max("seq").over(earlier)).where("seq is not null").withColumn("carried", F.lit(True))
    dealt = events.unionByName(carried, allowMissingColumns=True).repartition("conv_id", "block").sortWithinPartitions(
        "conv_id", "block", F.desc("carried"), "turn", "seq", "kind", "role", "text"
    )
    schema = T.StructType([
        log.schema["conv_id"], T.StructField("part", T.LongType()), T.StructField("formatted", T.StringType()), T.StructField("loss", SPANS),
    ])
    return dealt.mapInArrow(_fold(template), schema)


def _digest(template: Template):
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state: list | None = None
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

        def finished(rows: list[list]) -> pa.RecordBatch:
            rows = [[c.hexdigest() if hasattr(c, "hexdigest") else c for c in row] for row in rows]
            return pa.RecordBatch.from_arrays([pa.array(c, kind if i == 0 else None) for i, c in enumerate(zip(*rows))], names)

        for batch in batches:
            kind = batch.schema.field("conv_id").type
            rows = []
            for conversation, formatted, loss in zip(*[batch.column(c).to_pylist() for c in ("conv_id", "formatted", "loss")]):
                if state is None or state[0] != conversation:
                    if state is not None:
                        rows.append(state)
                    state = [conversation, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in template.turns(formatted):
                    state[1] += 1
                    state[2].update(f"{role}\n{text}\n".encode())
                for span in loss:
                    text = template.unescape(formatted[span["start"]: span["end"]])
                    state[3] += len(text)
                    state[4].update(text.encode())
                state[5] += len(formatted)
            if rows:
                yield finished(rows)
        if state is not None:
            yield finished([state])

    return digest


def digest_conversations(formatted: DataFrame, template: Template = Template()) -> DataFrame:
    """Read formatted conversations back, and sum each up in one row: its turns, and the text under the loss mask.

    ``turns_sha256`` covers role, line feed, text and line feed of every turn, ``loss_sha256`` the learned texts with nothing between them; ``loss_chars`` and
    ``formatted_chars`` count characters. A digest has to see a conversation's parts one after the other, so one task reads them, one part at a time.
    """
    ship_package(formatted.sparkSession)
    ordered = formatted.select("conv_id", "part", "formatted", "loss").repartition("conv_id").sortWithinPartitions("conv_id", "part")
    schema = T.StructType([formatted.schema["conv_id"], *T.StructType.fromDDL(
        "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )])
    return ordered.mapInArrow(_digest(template), schema)
