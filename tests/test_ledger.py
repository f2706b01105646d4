"""Soft delete, deactivation requests and ledger reports on hand-written ledgers."""

from __future__ import annotations

import collections
import datetime as dt
import random
from decimal import Decimal

import pytest

from ledgerfeed.operators import ledger as led
from ledgerfeed.plans import ledger as jobs
from ledgerfeed.schemas import LEDGER
from tests.conftest import data_dir, duck

A = Decimal("1.00")


def ts(*a):
    return dt.datetime(*a)


def _ledger(spark):
    rows = [
        (1, ts(2017, 4, 30, 23, 59, 59), "C1", 0, A, ts(2017, 5, 1)),
        (2, ts(2017, 5, 1, 0, 0, 0), "C1", 0, A, ts(2017, 5, 1)),
        (3, ts(2017, 6, 1, 0, 0, 0), "C1", 0, A, ts(2017, 6, 1)),
        (4, ts(2017, 6, 1, 0, 0, 1), "C1", 0, A, ts(2017, 6, 1)),
        (5, ts(2017, 5, 10, 12, 0, 0), "C2", 0, A, ts(2017, 5, 10)),
        (6, ts(2017, 5, 10, 12, 0, 0), "C1", None, A, ts(2017, 5, 10)),
        (2, ts(2017, 7, 1, 0, 0, 0), "C2", 0, A, ts(2017, 7, 1)),
    ]
    return spark.createDataFrame(rows, LEDGER)


def _d_by_row(df):
    return sorted((r.id, r.card_num, r.date_of, r.d) for r in df.collect())


def test_soft_delete_bounds_and_shared_ids(spark):
    out = led.soft_delete(_ledger(spark), "C1", "01.05.2017", "01.06.2017")
    got = {(r.id, r.card_num, r.date_of): r.d for r in out.collect()}
    assert got[(1, "C1", ts(2017, 4, 30, 23, 59, 59))] == 0
    assert got[(2, "C1", ts(2017, 5, 1))] == 1
    assert got[(3, "C1", ts(2017, 6, 1))] == 1
    assert got[(4, "C1", ts(2017, 6, 1, 0, 0, 1))] == 0
    assert got[(5, "C2", ts(2017, 5, 10, 12))] == 0
    assert got[(6, "C1", ts(2017, 5, 10, 12))] is None
    assert got[(2, "C2", ts(2017, 7, 1))] == 1
    assert out.count() == 7


def test_soft_delete_is_idempotent(spark):
    once = led.soft_delete(_ledger(spark), "C1", "01.05.2017", "01.06.2017")
    twice = led.soft_delete(once, "C1", "01.05.2017", "01.06.2017")
    assert _d_by_row(once) == _d_by_row(twice)


def test_targets_count_all_rows_of_an_id(spark):
    got = {r.id: (r.row_count, r.flagged) for r in led.deactivation_targets(
        _ledger(spark), "C1", "01.05.2017", "01.06.2017").collect()}
    assert got == {2: (2, 2), 3: (1, 1)}


def test_requests_equal_sequential_soft_deletes(spark):
    ledger = _ledger(spark)
    # Invented requests: one valid, one reversed, one unparseable, one repeated with padding.
    requests = spark.createDataFrame(
        [
            (1, "C1", "1.5.2017", "01.06.2017 ", "r", ts(2017, 7, 1)),
            (2, "C2", "10.06.2017", "01.06.2017", None, ts(2017, 7, 1)),
            (3, "C2", "xx", "01.06.2017", None, ts(2017, 7, 1)),
            (4, " C1", "01.05.2017", "1.6.2017", None, ts(2017, 7, 2)),
        ],
        "request_id long, card_num string, date_from string, date_to string, reason string, requested_at timestamp_ntz",
    )
    new_ledger, counts, rejected = led.apply_requests(ledger, requests)
    sequential = led.soft_delete(ledger, "C1", "01.05.2017", "01.06.2017")
    assert _d_by_row(new_ledger) == _d_by_row(sequential)
    assert {r.request_id: r.reason for r in rejected.collect()} == {2: "reversed_range", 3: "unparseable_date"}
    per = {r.request_id: (r.selected_ids, r.rows_flagged) for r in counts.collect()}
    assert per[1] == (2, 3) and per[4] == (2, 3) and per[2] == (0, 0) and per[3] == (0, 0)


def test_overlapping_requests_are_merged_and_counted_apart(spark):
    """Many invented requests and rows of few cards; ids recur on other days, cards and in exact copies."""
    rng = random.Random(7)
    start = ts(2017, 7, 1)
    rows = []
    for _ in range(400):
        time = start + dt.timedelta(days=rng.randrange(30), seconds=rng.choice([0, 0, 1, 40_000, 86_399]))
        rows.append((rng.randrange(150), time, rng.choice(["C1", "C1", "C2", None]), rng.choice([0, 0, 0, 1, None]), A, start))
    rows += rows[:40]
    spans = [(i, rng.choice(["C1", " C2", "C3"]), a, a + rng.choice([-1, 0, 0, 1, 3, 9])) for i in range(60) for a in [rng.randrange(-3, 33)]]

    def day(n):
        return start + dt.timedelta(days=n)

    requests = spark.createDataFrame(
        [(i, card, f"{day(a):%d.%m.%Y}", f"{day(b):%d.%m.%Y} ", None, start) for i, card, a, b in spans],
        "request_id long, card_num string, date_from string, date_to string, reason string, requested_at timestamp_ntz",
    )
    chosen = {i: {r[0] for r in rows if r[2] == card.strip() and r[3] == 0 and day(a) <= r[1] <= day(b)} for i, card, a, b in spans}
    union = set().union(*chosen.values())
    new_ledger, counts, _ = led.apply_requests(spark.createDataFrame(rows, LEDGER), requests)
    assert collections.Counter((r.id, r.date_of, r.card_num, r.d) for r in new_ledger.collect()) == collections.Counter((r[0], r[1], r[2], 1 if r[0] in union else r[3]) for r in rows)
    open_rows = collections.Counter(r[0] for r in rows if r[3] != 1)
    assert {r.request_id: (r.selected_ids, r.rows_flagged) for r in counts.collect()} == {
        i: (len(ids), sum(open_rows[x] for x in ids)) for i, ids in chosen.items()
    }
    found = led.deactivation_ranges(requests).collect()
    for card in ("C1", "C2", "C3"):
        own = sorted((r.date_from, r.date_to, r.requests) for r in found if r.card_num == card)
        assert all(a[1] < b[0] for a, b in zip(own, own[1:]))
        valid = [(a, b) for _, c, a, b in spans if c.strip() == card and a <= b]
        assert sum(n for *_, n in own) == len(valid)
        days = {day(n).date() for a, b in valid for n in range(a, b + 1)}
        assert {a + dt.timedelta(days=n) for a, b, _ in own for n in range((b - a).days + 1)} == days


def test_trip_sessions_gap_rule(spark):
    base = ts(2017, 7, 1, 0, 0, 0)
    times = [0, 0, 3600, 7201, 7201 + 1800, 20000]
    rows = [(i, base + dt.timedelta(seconds=s), "C1", 0, A, base) for i, s in enumerate(times)]
    rows.append((99, base + dt.timedelta(seconds=100), "C1", 1, A, base))
    rows.append((98, base, None, 0, A, base))
    got = sorted(
        (r.session_start, r.session_end, r.row_count, r.total)
        for r in led.trip_sessions(spark.createDataFrame(rows, LEDGER), 3600).collect()
    )
    def sec(s):
        return base + dt.timedelta(seconds=s)

    assert got == [
        (sec(0), sec(3600), 3, Decimal("3.00")),
        (sec(7201), sec(9001), 2, Decimal("2.00")),
        (sec(20000), sec(20000), 1, Decimal("1.00")),
    ]


def test_heavy_cards_threshold(spark):
    rows = [(i, ts(2017, 7, 1), "HOT" if i < 50 else f"C{i}", 0, A, ts(2017, 7, 1)) for i in range(200)]
    got = {r.card_num: r.rows_est for r in led.heavy_cards(spark.createDataFrame(rows, LEDGER)).collect()}
    assert got == {"HOT": 50}


def test_repeated_ids_tell_copies_from_reuse(spark):
    t = ts(2017, 7, 1)
    rows = [(1, t, "C1", 0, A, t), (1, t, "C1", 0, A, t), (2, t, "C1", None, A, t), (2, t, "C1", None, A, t),
            (2, t, "C2", 0, A, t), (3, t, "C1", 0, A, t)]
    got = {r.id: (r.row_count, r.distinct_rows, r.cards) for r in
           led.repeated_ids(spark.createDataFrame(rows, LEDGER)).collect()}
    assert got == {1: (2, 1, 1), 2: (3, 2, 2)}


def test_versions_differ_by_copies(spark):
    rng = random.Random(2)
    t = ts(2017, 7, 1)
    old = [(i, t + dt.timedelta(hours=i), rng.choice(["C1", None]), rng.choice([0, None]), A, t) for i in range(300)] * 2
    new = old[:250] + old[255:] + [old[7], (7, t, "C1", 1, A, t)]
    tables = [spark.createDataFrame(rng.sample(rows, len(rows)), LEDGER) for rows in (old, new)]
    counts = collections.Counter(old), collections.Counter(new)
    expected = {(*r, counts[0][r], counts[1][r]) for r in {*old, *new} if counts[0][r] != counts[1][r]}
    for leaf_rows in (10_000, 1):
        assert {tuple(r) for r in led.version_diff(*tables, leaf_rows).collect()} == expected
        assert {tuple(r) for r in led.version_diff(*tables[::-1], leaf_rows).collect()} == {(*e[:6], e[7], e[6]) for e in expected}
    assert led.version_diff(tables[0], tables[0].repartition(3)).count() == 0
    assert led.version_diff(tables[0].limit(0), tables[0].limit(0)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_active_cards_of_any_period(spark, scale):
    exact = {r[:2]: r[2] for r in duck(data_dir(scale)).execute(jobs.EXACT_ACTIVE_CARDS_SQL).fetchall()}
    found = {(r.from_day, r.to_day): r.cards_est for r in jobs.active_cards_any_period(spark, data_dir(scale)).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[k] - n) <= 0.05 * n for k, n in exact.items())
