"""Left-over operations paired with unused ledger rows, against plain Python that ranks all pairs."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from ledgerfeed.operators.assignment import LEDGER_ORDER, assign, pair_up, unmatched_assignment
from ledgerfeed.plans import reconciliation
from ledgerfeed.plans.reconciliation import LEDGER_NOT_IN_FEEDS_SQL, UNMATCHED_OPERATIONS_SQL
from ledgerfeed.plans.feeds import CURRENT_OPERATIONS_SQL
from ledgerfeed.schemas import FARE_TRAN_TYPE, LEDGER, OPERATION_COLUMNS, OPERATIONS
from tests.conftest import assert_same_rows, data_dir, duck, rows_of, sql_rows


def _greedy(operations, entries, within):
    """All possible pairs in their order, each made when both sides are free."""
    pairs = sorted(
        (abs(t - u), p, o, i, j) for i, (t, o, keys) in enumerate(operations) for j, (u, p, others) in enumerate(entries)
        if set(keys) & set(others) and abs(t - u) <= within
    )
    used, found = (set(), set()), []
    for *_, i, j in pairs:
        if i not in used[0] and j not in used[1]:
            used[0].add(i)
            used[1].add(j)
            found.append((i, j))
    return sorted(found)


def _rows(rng, count, span):
    return [(rng.randrange(span), p, tuple(sorted(rng.sample("abc", rng.choice([1, 1, 2]))))) for p in rng.sample(range(1000), count)]


def test_pairs_follow_the_ranking():
    rng = random.Random(1)
    for _ in range(300):
        span = rng.choice([3, 30, 300])
        operations, entries = _rows(rng, rng.randrange(40), span), _rows(rng, rng.randrange(40), span)
        pairs, *still = pair_up(operations, entries, 10)
        assert sorted(pairs) == _greedy(operations, entries, 10)
        assert still == [set(), set()]


def test_a_part_decides_only_what_is_certain():
    rng = random.Random(2)
    decided = 0
    for _ in range(300):
        operations, entries = _rows(rng, 60, 200), _rows(rng, 60, 200)
        expected = _greedy(operations, entries, 10)
        low, high = 60, 140
        own, others = ([i for i, r in enumerate(side) if low <= r[0] < high] for side in (operations, entries))
        pairs, open_operations, open_entries = pair_up([operations[i] for i in own], [entries[j] for j in others], 10, low, high)
        assert {(own[i], others[j]) for i, j in pairs} <= set(expected)
        settled = {own[i] for i in range(len(own))} - {own[i] for i in open_operations}
        assert {i for i, _ in expected} & settled == {own[i] for i, _ in pairs}
        decided += len(pairs)
    assert decided > 3000


@pytest.mark.parametrize("group_rows", [50_000, 30])
def test_assignment_over_several_passes(spark, group_rows):
    rng = random.Random(3)
    second = 1_000_000
    sides = [[(t * second, p, k) for t, p, k in _rows(rng, 400, 4000)] for _ in range(2)]
    tables = [spark.createDataFrame([(p, t, list(k), "x") for t, p, k in side], "position long, time long, keys array<string>, shared string") for side in sides]
    found = assign(*tables, within_seconds=60, group_rows=group_rows)
    expected = [(sides[0][i][1], sides[1][j][1]) for i, j in _greedy(*sides, 60 * second)]
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert assign(tables[0].limit(0), tables[1], 60).count() == 0


def _expected(operations, entries, cards, within=3600):
    """``operations`` and ``entries`` in the order of their columns; rows to be returned."""
    def last(row):
        return [(x is None, x if x is not None else 0) for x in row]

    operations, entries = sorted(operations, key=last), sorted(set(entries), key=last)
    pairs = []
    for i, (_, kind, doc, time, amount, debit, credit) in enumerate(operations):
        base = doc[:-2] if doc and "_" in doc else doc
        base = int(base) if base and base.lstrip("+-").isdigit() else None
        card = debit if kind == FARE_TRAN_TYPE else credit
        for j, (entry, date, number, _, posted, _) in enumerate(entries):
            if time is None or abs((time - date).total_seconds()) > within:
                continue
            same = [base is not None and base == entry, number is not None and number in (card, cards.get(card, card)), amount is not None and amount == posted]
            if sum(same) > 1:
                pairs.append((not same[0], abs(time - date), j, i))
    partner, used = {}, set()
    for *_, j, i in sorted(pairs):
        if i not in partner and j not in used:
            partner[i] = entries[j]
            used.add(j)
    return [(*o, *partner.get(i, [None] * 6)) for i, o in enumerate(operations)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stored_tables(spark, scale):
    con = duck(data_dir(scale))
    left = con.execute(f"""
        SELECT c.* FROM ({CURRENT_OPERATIONS_SQL}) c
        WHERE EXISTS (SELECT 1 FROM ({UNMATCHED_OPERATIONS_SQL}) u WHERE {' AND '.join(f'c.{x} IS NOT DISTINCT FROM u.{x}' for x in OPERATION_COLUMNS)})
    """).fetchall()
    unused = con.execute(f"SELECT {', '.join(LEDGER_ORDER)} FROM ({LEDGER_NOT_IN_FEEDS_SQL})").fetchall()
    cards = dict(con.execute("SELECT wallet_no, card_num FROM wallets").fetchall())
    found = reconciliation.unmatched_assignment(spark, data_dir(scale))
    assert found.columns[7:] == ["ledger_id", "ledger_date", "ledger_card", "ledger_d", "ledger_amount", "ledger_loaded_at"]
    expected = _expected(left, unused, cards)
    assert sum(r[7] is not None for r in expected) > 5
    assert_same_rows([tuple(r) for r in found.collect()], expected)


def test_busy_card_and_reissued_cards(spark):
    """Made-up rows of few cards within two days, where many pairs compete; a card was reissued twice."""
    rng = random.Random(4)
    start = dt.datetime(2017, 7, 1)
    cards = {"A": "B", "B": "C", "D": "D"}

    def time():
        return start + dt.timedelta(seconds=60 * rng.randrange(2000))

    amounts = [Decimal("19.00"), Decimal("5.00"), None]
    ops = [("f", rng.choice([FARE_TRAN_TYPE, "x", None]), rng.choice([str(i), f"{i % 9}_1", None, "x"]), rng.choice([time(), None] + [time()] * 9), rng.choice(amounts),
            rng.choice("ABCD"), rng.choice(["A", "B", "C", "D", None])) for i in range(300)]
    ledger = [(rng.choice([i % 9, i + 10_000]), time(), rng.choice(["A", "B", "C", "D", None]), 0, rng.choice(amounts[:2]), start) for i in range(300)]
    tables = spark.createDataFrame(ops, OPERATIONS), spark.createDataFrame(ledger, LEDGER)
    wallets = spark.createDataFrame(list(cards.items()), "wallet_no string, card_num string")
    keys = {(e[1], e[2], e[0]) for e in ledger}
    hits = [(o[3], o[5] if o[1] == FARE_TRAN_TYPE else o[6], int(b) if b and b.isdigit() else None) for o in ops for b in [o[2][:-2] if o[2] and "_" in o[2] else o[2]]]
    left = [o for o, h in zip(ops, hits) if h not in keys]
    unused = [e for e in ledger if (e[1], e[2], e[0]) not in set(hits)]
    for group_rows in (50_000, 40):
        found = unmatched_assignment(tables[0], tables[0], tables[1], wallets, group_rows=group_rows)
        assert_same_rows([tuple(r) for r in found.collect()], _expected(left, unused, cards))
