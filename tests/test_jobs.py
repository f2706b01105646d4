"""Whole jobs over the stored tables: resumption, streams, exports, approximations and plans."""

from __future__ import annotations

import collections
import math
import operator
import os
import pathlib
import re
import statistics

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerfeed.operators import feed_quality as fq
from ledgerfeed.operators import holders as hold
from ledgerfeed.operators import reports as rep
from ledgerfeed.operators.reconcile import missing_ledger_rows
from ledgerfeed.plans import export, feeds, ledger, reconciliation, reports
from ledgerfeed.schemas import FARE_TRAN_TYPE
from ledgerfeed.session import new_run_dir, temporary_tables
from ledgerfeed.sources import feeds as feed_src
from ledgerfeed.sources import tables
from tests.conftest import data_dir, rows_of


@pytest.fixture(scope="module")
def small():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def odd():
    return data_dir("odd")


def _counter(df):
    return collections.Counter(rows_of(df))


def test_daily_export_marker_and_failure(spark, small, scratch, monkeypatch):
    marker = export.daily_export(spark, small, out_dir=os.path.join(scratch, "ok")).collect()
    assert [r.feed for r in sorted(marker, key=lambda r: r.file_name)] == ["client", "wallet", "ophist"]
    assert {r.file_name for r in marker} == {
        "01_client_transport_14082017_235959.xml", "02_wallet_transport_14082017_235959.xml",
        "03_ophist_transport_14082017_235959.xml",
    }

    def broken(*args, **kwargs):
        raise OSError("operation-history feed could not be written")

    monkeypatch.setattr(export, "_write_ophist", broken)
    failed = os.path.join(scratch, "failed")
    with pytest.raises(OSError):
        export.daily_export(spark, small, out_dir=failed)
    assert list(pathlib.Path(scratch).glob("ok/markers/*")) and not list(pathlib.Path(failed).glob("markers/*"))
    monkeypatch.undo()
    # The failed run's messages don't count: the next attempt stages them again.
    again = export.daily_export(spark, small, out_dir=failed).collect()
    assert _counter_of(again) == _counter_of(marker)


def _counter_of(rows):
    return collections.Counter(tuple(r) for r in rows)


def test_messages_are_staged_once(spark, small, scratch):
    first = export.stage_messages(spark, small, out_dir=scratch).count()
    assert export.stage_messages(spark, small, out_dir=scratch).count() == first > 0
    assert export.committed_messages(spark, scratch).count() == first
    staged = {r.doc_no for r in export.committed_messages(spark, scratch).collect()}
    next_day = export.stage_messages(spark, small, cutoff="2017-08-15 23:59:59", out_dir=scratch).collect()
    assert next_day and not staged & {r.doc_no for r in next_day}


def test_catch_up_goes_on_after_a_failed_day(spark, small, scratch, monkeypatch):
    span = {"first_day": "2017-08-14", "last_day": "2017-08-16"}
    expected = export.export_catch_up(spark, small, **span, out_dir=os.path.join(scratch, "ok")).collect()
    assert {str(r.run_day) for r in expected} == {"2017-08-14", "2017-08-15", "2017-08-16"}
    write, out = export._write_ophist, os.path.join(scratch, "failed")

    def broken(spark, messages, cutoff, path):
        if cutoff.startswith("2017-08-14"):
            raise OSError("operation-history feed could not be written")
        return write(spark, messages, cutoff, path)

    monkeypatch.setattr(export, "_write_ophist", broken)
    with pytest.raises(OSError):
        export.export_catch_up(spark, small, **span, out_dir=out)
    assert len(list(pathlib.Path(out).glob("markers/run_id*"))) == 1
    monkeypatch.undo()
    for _ in range(2):  # the second time there is nothing left to do
        assert _counter_of(export.export_catch_up(spark, small, **span, out_dir=out).collect()) == _counter_of(expected)
        assert len(list(pathlib.Path(out).glob("markers/run_id*"))) == 3


def test_restoring_again_adds_nothing(spark, small, scratch):
    restored = ledger.restore_ledger_rows(spark, small, out_dir=os.path.join(scratch, "first"))
    assert restored.count() > tables.ledger(spark, small).count()
    again = missing_ledger_rows(feeds.current_operations(spark, small), restored, tables.wallets(spark, small), "2017-09-02")
    assert again.isEmpty()


def test_staged_messages_match_their_ledger_rows(spark, small, scratch):
    from ledgerfeed.operators import reconcile

    export.daily_export(spark, small, out_dir=scratch)
    (feed,) = pathlib.Path(scratch).glob("runs/*/feeds/03_*")
    docs = spark.read.format("binaryFile").load(str(feed)).select(F.lit("x").alias("file_name"), F.col("content").cast("string").alias("payload"))
    operations = feed_src.type_records(feed_src.shred(docs)).where(F.col("tran_type").isNull())
    assert operations.count() == export.committed_messages(spark, scratch).count()
    ledger = tables.ledger(spark, small)
    assert reconcile.unmatched_operations(operations, ledger).count() == 0


def test_empty_feed_writes_no_file(spark, small, scratch):
    out = os.path.join(scratch, "empty")
    recs = export.export_operations(spark, small, cutoff="2030-01-01 23:59:59", out_dir=out)
    assert recs.count() == 0
    assert not os.path.exists(os.path.join(out, "03_ophist_transport_01012030_235959.xml"))


def test_operation_feed_reads_back_as_the_messages(spark, small, scratch):
    out = os.path.join(scratch, "ophist")
    export.export_operations(spark, small, out_dir=out)
    docs = spark.read.format("binaryFile").load(os.path.join(out, "03_ophist_transport_14082017_235959.xml"))
    typed = feed_src.type_records(feed_src.shred(docs.select(
        F.lit("x").alias("file_name"), F.col("content").cast("string").alias("payload"))))
    msgs = tables.messages(spark, small).where(F.col("calc_date") == F.lit(export.DEFAULT_CUTOFF).cast("timestamp_ntz"))
    cols = ["doc_no", "value_date", "credit_value", "tran_type", "debit_wallet_no", "credit_wallet_no"]
    assert _counter(typed.select(*cols)) == _counter(msgs.select(*cols))


def test_backfill_rerun_replaces(spark, small, scratch):
    out = os.path.join(scratch, "history")
    first = export.export_history_backfill(spark, small, out_dir=out).count()
    again = export.export_history_backfill(spark, small, out_dir=out).count()
    assert first == again == tables.messages(spark, small).count()


def test_quarantine_reasons_and_record_law(spark, odd):
    feeds_df = tables.feeds(spark, odd)
    shredded = feed_src.shred_feeds(feeds_df, with_raw=True).cache()
    q = fq.quarantine(shredded)
    reasons = {r.reason for r in q.collect()}
    assert reasons <= {"not_well_formed", "wrong_root", "repeated_element", "bad_date", "bad_amount", "missing_doc_no"}
    assert {"wrong_root", "not_well_formed", "repeated_element"} <= reasons
    per_file = {r.file_name: r.records for r in feed_src.file_rows(shredded).where("status = 'ok'").collect()}
    typed = collections.Counter(r.file_name for r in feed_src.type_records(shredded).collect())
    repeated = collections.Counter(r.file_name for r in q.where("reason = 'repeated_element'").collect())
    for name, n in per_file.items():
        assert typed[name] + repeated[name] == n
    shredded.unpersist()


def test_approx_distinct_within_five_percent(spark, odd):
    approx = {r.op_day: r.cards_est for r in ledger.approx_distinct_cards_daily(spark, odd).collect()}
    exact = {r.op_day: r.n for r in tables.ledger(spark, odd).groupBy(F.to_date("date_of").alias("op_day")).agg(
        F.countDistinct("card_num").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.05 * n


def test_quantiles_are_in_rank_bounds(spark, odd):
    ops = feeds.typed_operations(spark, odd).where(F.col("credit_value").isNotNull())
    amounts = collections.defaultdict(list)
    for r in ops.collect():
        amounts[r.tran_type].append(r.credit_value)
    for r in reports.approx_amount_quantiles(spark, odd).collect():
        values = sorted(amounts[r.tran_type])
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, "quantile must be an amount of the group"
            assert min(abs(k - math.ceil(q * n)) for k in ranks) <= 0.01 * n


def test_forecast_matches_brute_force(spark, small):
    ops = feeds.typed_operations(spark, small)
    got = {(r.tran_type, r.forecast_day): r.operations_forecast
           for r in rep.turnover_forecast(ops, tables.tran_types(spark, small)).collect()}
    daily = pd.DataFrame([r.asDict() for r in rep.daily_type_turnover(ops).collect()])
    last = daily["op_day"].max()
    hist = pd.date_range(last - pd.Timedelta(days=27), last).date
    for (tran_type, day), value in got.items():
        per_day = daily[daily["tran_type"].eq(tran_type) if tran_type is not None else daily["tran_type"].isna()]
        counts = per_day.set_index("op_day")["operations"].to_dict()
        same = [counts.get(d, 0) for d in hist if pd.Timestamp(d).dayofweek == pd.Timestamp(day).dayofweek]
        assert value == pytest.approx(round(sum(same) / len(same), 2))


def test_anomaly_scores_match_plain_statistics(spark, odd):
    scored = reports.operation_anomaly_scores(spark, odd).collect()
    names = feeds.typed_operations(spark, odd).columns
    key = operator.itemgetter(*names)
    assert collections.Counter(map(key, scored)) == collections.Counter(tuple(r) for r in feeds.typed_operations(spark, odd).collect())
    missing = {tuple(r) for r in reconciliation.unmatched_operations(spark, odd).select(*names).collect()}
    wallets = {r.wallet_no for r in tables.wallets(spark, odd).collect()}
    amounts, hours = collections.defaultdict(list), collections.defaultdict(list)

    def card(r):
        return r.debit_wallet_no if r.tran_type == FARE_TRAN_TYPE else r.credit_wallet_no

    for r in scored:
        if r.credit_value is not None:
            amounts[card(r), r.tran_type].append(float(r.credit_value))
        hours[card(r)].append(r.value_date and r.value_date.hour)
    for r in scored:
        own, day = amounts[card(r), r.tran_type], hours[card(r)]
        spread = statistics.pstdev(own) if own else 0
        z = abs(float(r.credit_value) - statistics.fmean(own)) / spread if spread > 0 and r.credit_value is not None else 0
        rarity = 1 - day.count(r.value_date.hour) / len(day) if card(r) is not None and r.value_date else 0
        assert (r.no_ledger, r.unknown_card) == (key(r) in missing, card(r) not in wallets or card(r) is None)
        assert (r.amount_z, r.hour_rarity) == pytest.approx((z, rarity), abs=1e-6)
        assert r.score == pytest.approx(min(z, 10) / 10 + rarity + r.no_ledger + r.unknown_card, abs=1e-6)


def test_duplicate_groups_match_union_find(spark, odd):
    holders_df = tables.holders(spark, odd)
    links = hold.contact_links(holders_df).collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_contact = collections.defaultdict(list)
    for r in links:
        by_contact[r.contact].append(r.holder_id)
        find(r.holder_id)
    for ids in by_contact.values():
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = collections.defaultdict(set)
    for h in parent:
        groups[find(h)].add(h)
    expected = {h: (min(g), len(g)) for g in groups.values() if len(g) > 1 for h in g}
    got = {r.holder_id: (r.group_id, r.group_size) for r in hold.duplicate_groups(holders_df).collect()}
    assert got == expected


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_push_filters_and_avoid_slow_paths(spark, small):
    scan = ledger.active_card_rows(spark, small)
    plan = _plan(scan)
    assert "PushedFilters: [IsNotNull(card_num), IsNotNull(date_of), IsNotNull(d), EqualTo(card_num" in plan
    report = _plan(reconciliation.unmatched_operations(spark, small))
    assert "BroadcastNestedLoopJoin" not in report and "CartesianProduct" not in report
    assert "BatchEvalPython" not in report and "ArrowEvalPython" not in report
    assert "MapInArrow" in report
    window = _plan(ledger.ledger_scan(spark, small, *reconciliation.DEFAULT_WINDOW))
    assert "GreaterThanOrEqual(date_of" in window and "LessThanOrEqual(date_of" in window


@pytest.mark.parametrize("job", [
    feeds.typed_operations, reconciliation.reconcile_daily_status, reconciliation.unmatched_operations,
    ledger.card_trip_sessions, reports.turnover_forecast, export.export_clients,
], ids=lambda f: f.__name__)
def test_results_do_not_depend_on_the_session_time_zone(spark, small, job):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = _counter(job(spark, small))
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        other = _counter(job(spark, small))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == other


def test_temporary_tables_are_removed(spark, scratch):
    folder = data_dir("sf0.001")
    with temporary_tables(spark):
        inside = new_run_dir(spark, "x")
        ledger.active_cards_any_period(spark, folder).write.parquet(f"{scratch}/cards")
        assert os.path.exists(os.path.dirname(inside))
    assert not os.path.exists(os.path.dirname(inside))
    assert os.path.dirname(new_run_dir(spark, "x")) == os.path.dirname(os.path.dirname(inside))
    assert spark.read.parquet(f"{scratch}/cards").count() > 0


def test_the_forecast_does_not_parse_the_feeds_again(spark, small):
    assert "MapInArrow" not in reports.turnover_forecast(spark, small)._jdf.queryExecution().toString()
