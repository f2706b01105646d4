"""Reconciliation rules on a small hand-written ledger, feed and message table."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerfeed.operators import reconcile as rec
from ledgerfeed.schemas import FARE_TRAN_TYPE, LEDGER, MESSAGES, OPERATIONS

T0 = dt.datetime(2017, 8, 14, 8, 0, 0)
FARE = FARE_TRAN_TYPE


def _ledger(spark):
    rows = [(i, T0, "C1", 1 if i == 8 else 0, Decimal("19.00"), T0) for i in range(1, 9)]
    return spark.createDataFrame(rows, LEDGER)


def _ops(spark):
    one = T0 + dt.timedelta(seconds=1)
    rows = [
        ("f", FARE, "1", T0, Decimal("19.00"), "C1", "M"),
        ("f", "topup", "2", T0, Decimal("19.00"), "M", "C1"),
        ("f", None, "3", T0, Decimal("19.00"), "M", "C1"),
        ("f", FARE, "4_1", T0, Decimal("19.00"), "C1", "M"),
        ("f", FARE, "5_10", T0, Decimal("19.00"), "C1", "M"),
        ("f", FARE, "6", one, Decimal("19.00"), "C1", "M"),
        ("f", FARE, "7", T0, Decimal("19.00"), "M", "C1"),
        ("f", FARE, "8", T0, Decimal("19.00"), "C1", "M"),
        ("f", FARE, "98", T0, Decimal("19.00"), "C1", "M"),
        ("f", FARE, None, T0, Decimal("19.00"), "C1", "M"),
    ]
    return spark.createDataFrame(rows, OPERATIONS)


def _messages(spark):
    rows = [(1, "98", T0, T0, Decimal("19.00"), FARE, "C1", "M"), (2, "98", T0, T0, Decimal("19.00"), FARE, "C1", "M")]
    return spark.createDataFrame(rows, MESSAGES)


def test_report_rows_and_order(spark):
    report = rec.reconcile(_ops(spark), _ledger(spark), _messages(spark)).collect()
    assert [r.doc_no for r in report] == ["5_10", "6", "7", "98", "98", None]


def test_unmatched_plus_matched_is_everything(spark):
    ops, ledger = _ops(spark), _ledger(spark)
    unmatched = rec.unmatched_operations(ops, ledger).count()
    classed = rec.split_matched(ops, ledger)
    assert classed.count() == ops.count()
    assert classed.where("matched").count() + unmatched == ops.count()
    assert unmatched == 5


def test_report_without_messages_is_unmatched(spark):
    ops, ledger = _ops(spark), _ledger(spark)
    none = spark.createDataFrame([], MESSAGES)
    assert sorted(map(tuple, rec.reconcile(ops, ledger, none).collect()), key=str) == sorted(
        map(tuple, rec.unmatched_operations(ops, ledger).collect()), key=str
    )


def test_summary_totals_equal_detail(spark):
    ops, ledger, msgs = _ops(spark), _ledger(spark), _messages(spark)
    detail = rec.reconcile(ops, ledger, msgs).collect()
    summary = rec.reconcile_summary(ops, ledger, msgs).collect()
    assert sum(r.cnt for r in summary) == len(detail)
    assert sum(r.total for r in summary if r.total is not None) == sum(r.credit_value for r in detail)


def test_positions_follow_report_order(spark):
    ops, ledger, msgs = _ops(spark), _ledger(spark), _messages(spark)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        positioned = rec.reconcile_sorted(ops, ledger, msgs).orderBy("pos").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert [r.pos for r in positioned] == list(range(1, 7))
    assert [r.doc_no for r in positioned] == ["5_10", "6", "7", "98", "98", None]


def test_wallet_mapping_matches_reissued_cards(spark):
    ops = spark.createDataFrame([("f", FARE, "1", T0, Decimal("19.00"), "OLD", "M")], OPERATIONS)
    ledger = _ledger(spark)
    cards = spark.createDataFrame([("OLD", "C1")], "wallet_no string, card_num string")
    assert rec.unmatched_operations(ops, ledger).count() == 1
    assert rec.unmatched_operations(ops, ledger, wallet_cards=cards).count() == 0


def test_window_reads_only_window(spark):
    ops, ledger, msgs = _ops(spark), _ledger(spark), _messages(spark)
    got = rec.reconcile_window(ops, ledger, msgs, "2017-08-14 08:00:01", "2017-08-14 09:00:00").collect()
    assert [r.doc_no for r in got] == ["6"]


def test_amount_mismatch_and_reverse_direction(spark):
    ledger = spark.createDataFrame(
        [(1, T0, "C1", 0, Decimal("20.00"), T0), (2, T0, "C1", 0, Decimal("19.00"), T0),
         (3, T0, None, 0, Decimal("19.00"), T0)], LEDGER,
    )
    ops = spark.createDataFrame(
        [("f", FARE, "1", T0, Decimal("19.00"), "C1", "M"), ("f", FARE, "2", T0, None, "C1", "M")], OPERATIONS,
    )
    mism = rec.amount_mismatches(ops, ledger).collect()
    assert sorted((r.id, r.diff) for r in mism) == [(1, Decimal("-1.00")), (2, None)]
    assert [r.id for r in rec.ledger_not_in_feeds(ops, ledger).collect()] == [3]


def test_document_with_many_messages_is_split_into_chunks(spark):
    ops, ledger = _ops(spark), _ledger(spark)
    many = spark.createDataFrame(
        [(i, "98", T0, T0, Decimal("19.00"), FARE, "C1", "M") for i in range(9000)], MESSAGES,
    )
    chunks = rec.report_chunks(rec.unmatched_operations(ops, ledger), many).where("doc_no = '98'").collect()
    assert sorted(r._len for r in chunks) == [808, 4096, 4096]
    report = rec.reconcile(ops, ledger, many).collect()
    assert len(report) == 9004
    assert [r.doc_no for r in report[:3]] == ["5_10", "6", "7"] and report[-1].doc_no is None
    positioned = rec.reconcile_sorted(ops, ledger, many).collect()
    assert sorted(r.pos for r in positioned) == list(range(1, 9005))
    by_pos = {r.pos: r.doc_no for r in positioned}
    assert by_pos[1] == "5_10" and by_pos[4] == "98" and by_pos[9003] == "98" and by_pos[9004] is None


def test_message_join_pairs_each_message(spark):
    ops, ledger, msgs = _ops(spark), _ledger(spark), _messages(spark)
    got = sorted((r.doc_no or "", r.msg_id or 0) for r in rec.message_join(rec.unmatched_operations(ops, ledger),
                                                                           msgs).collect())
    assert got == [("", 0), ("5_10", 0), ("6", 0), ("7", 0), ("98", 1), ("98", 2)]
