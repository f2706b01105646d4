"""Laws the jobs must keep, checked on the stored tables."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerfeed.operators.holders import duplicate_groups
from ledgerfeed.plans import feeds, reconciliation, reports
from ledgerfeed.sources import tables
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def odd():
    return data_dir("odd")


def test_wallet_balances_sum_to_the_one_sided_operations(spark, odd):
    """Balances cancel out except for operations that name only one wallet."""
    total = reports.wallet_balances(spark, odd).agg(F.sum("balance")).first()[0]
    ops = feeds.typed_operations(spark, odd).where(F.col("credit_value").isNotNull())
    credit_only = ops.where(F.col("debit_wallet_no").isNull() & F.col("credit_wallet_no").isNotNull())
    debit_only = ops.where(F.col("credit_wallet_no").isNull() & F.col("debit_wallet_no").isNotNull())
    amount = F.coalesce(F.sum("credit_value"), F.lit(0))
    expected = credit_only.agg(amount).first()[0] - debit_only.agg(amount).first()[0]
    assert total == expected
    both = ops.where(F.col("debit_wallet_no").isNotNull() & F.col("credit_wallet_no").isNotNull())
    assert reports.rep.wallet_balances(both).agg(F.sum("balance")).first()[0] == Decimal("0.00")


def test_last_closing_is_the_balance_without_undated_operations(spark, odd):
    ops = feeds.typed_operations(spark, odd).where(F.col("value_date").isNotNull())
    balances = {r.wallet_no: r.balance for r in reports.rep.wallet_balances(ops).collect()}
    daily = reports.wallet_daily_balance(spark, odd).collect()
    last = {}
    for r in sorted(daily, key=lambda r: r.op_day):
        last[r.wallet_no] = r.closing
    assert last == balances


def test_partition_counts_add_up(spark, odd, scratch):
    parts = feeds.feed_partitions(spark, odd, out_dir=os.path.join(scratch, "days")).collect()
    assert sum(r.row_count for r in parts) == feeds.typed_operations(spark, odd).count()
    assert all((r.op_day is None) == (r.file_name is None) for r in parts)


def test_rollup_levels_agree(spark, odd):
    rows = reports.type_monthly_rollup(spark, odd).collect()
    per_level = collections.Counter()
    for r in rows:
        per_level[r.grouping_level] += r.cnt
    assert per_level["type"] == per_level["month"] == per_level["all"]
    assert sum(1 for r in rows if r.grouping_level == "all") == 1


def test_daily_status_agrees_with_unmatched(spark, odd):
    status = reconciliation.reconcile_daily_status(spark, odd).collect()
    assert sum(r.unmatched for r in status) == reconciliation.unmatched_operations(spark, odd).count()
    assert sum(r.operations for r in status) == feeds.typed_operations(spark, odd).count()


def test_reconcile_covers_unmatched(spark, odd):
    report = reconciliation.reconcile(spark, odd).count()
    assert report >= reconciliation.unmatched_operations(spark, odd).count()


def test_long_chain_of_holders_is_one_group(spark):
    rows = [(i, f"+7 900 000 {i:04}", f"{i + 1}@x") for i in range(130)] + [(1000 + i, None, f"{i}@X ") for i in range(130)]
    links = spark.createDataFrame([(h, p, e) for h, p, e in rows], "holder_id long, phone string, email string")
    chained = links.union(spark.createDataFrame([(1000 + i, f"8900000{i:04}", None) for i in range(130)], links.schema))
    found = duplicate_groups(chained).collect()
    assert {(r.group_id, r.group_size) for r in found} == {(0, 260)}
