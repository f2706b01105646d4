"""Ledger streams over a few landing files made up for the tests."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import json
import random

import pytest

from ledgerfeed.schemas import LEDGER
from ledgerfeed.streaming import ledger_streams


def test_daily_turnover_holds_open_days_and_drops_late_rows(spark, scratch):
    def row(number, day, card="01", amount=10):
        time = dt.datetime(2017, 7, day, 12)
        return (number, time, card, 0, decimal.Decimal(amount), time)

    pieces = [
        [row(1, 1), row(2, 1, amount=5), row(3, 1, card="02")],
        [row(4, 1), row(5, 2), row(6, 2, card=None)],  # the first day grows
        [row(7, 9)],
        [row(8, 9, amount=-3)],
        [row(9, 2)],  # the second day is over by now
    ]
    for step, rows in enumerate(pieces):
        spark.createDataFrame(rows, LEDGER).coalesce(1).write.parquet(f"{scratch}/landing/{step}")
    found = ledger_streams.run_daily_turnover(spark, f"{scratch}/landing/*", f"{scratch}/out", f"{scratch}/state")
    assert sorted((r.card_num, r.op_day.day, int(r.total), r.row_count) for r in found.collect()) == [
        ("01", 1, 25, 3), ("01", 2, 10, 1), ("01", 9, 7, 2), ("02", 1, 10, 1),
    ]


def _alerts(rows: list[tuple], documents: int, seconds: int) -> set[tuple]:
    found, span = set(), dt.timedelta(seconds=seconds)
    for card in {r[2] for r in rows} - {None}:
        own = [(r[1], r[0]) for r in rows if r[2] == card and r[3] == 0]
        fast = [(t, n) for t in sorted({t for t, _ in own}) for n in [len({i for u, i in own if t - span <= u <= t})] if n >= documents]
        while fast:
            size = next((i for i in range(1, len(fast)) if fast[i][0] - fast[i - 1][0] > span), len(fast))
            found.add((card, fast[0][0], fast[size - 1][0], max(n for _, n in fast[:size])))
            fast = fast[size:]
    return found


def test_alerts_do_not_depend_on_the_order_of_arrival(spark, scratch):
    rng = random.Random(3)
    start = dt.datetime(2017, 6, 30, 23)
    rows = [(rng.randrange(200), start + dt.timedelta(seconds=rng.randrange(0, 9000, 5)), rng.choice(["A", "B", "C", None]), rng.choice([0, 0, 0, 1, None]), decimal.Decimal(1), start)
            for _ in range(400)]
    for step in range(3):
        spark.createDataFrame(rows[step::3], LEDGER).coalesce(1).write.parquet(f"{scratch}/landing/{step}")

    def run():
        return collections.Counter(map(tuple, ledger_streams.run_card_velocity(
            spark, f"{scratch}/landing/*", f"{scratch}/out", f"{scratch}/state", documents=4, seconds=300).collect()))

    expected = _alerts(rows, 4, 300)
    assert len(expected) > 5
    assert run() == collections.Counter(expected)
    late = [(1000 + i, rows[0][1], rows[0][2] or "A", 0, decimal.Decimal(1), start) for i in range(5)]
    spark.createDataFrame(late, LEDGER).coalesce(1).write.parquet(f"{scratch}/landing/3")
    assert run() == collections.Counter(_alerts(rows + late, 4, 300))  # goes on from where it stopped


def test_fast_times_are_found_without_calling_python_for_each_card(spark):
    """A large ledger has millions of cards and stretches with a row or two."""
    rows = [("A", i, t, s) for i, t in ((1, 5), (1, 9), (2, 12), (3, 19), (1, 25)) for s in (t // 10, t // 10 + 1)]
    found = ledger_streams._fast_times(spark.createDataFrame(rows, "card_num string, id long, time long, stretch long"), 3, 10)
    assert [tuple(r) for r in found.collect()] == [("A", 1, 19, 19, 3)]
    assert "FlatMapGroups" not in found._jdf.queryExecution().toString()
