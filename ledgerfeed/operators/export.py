"""Daily export: staging messages and building the client, wallet and operation-history feeds.

Feeds are built for a cut-off K (a day at 23:59:59). Client and wallet feeds
are snapshots as of K; the operation-history feed holds the messages created
by the run of K. Every feed record is text, formatted as the feed files carry it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerfeed.functions import naming
from ledgerfeed.functions.parsing import base_id, format_amount, format_feed_day, format_feed_time, trim_space
from ledgerfeed.operators.holders import latest_versions
from ledgerfeed.operators.reports import sl_series
from ledgerfeed.schemas import AMOUNT

CLIENT_COLUMNS = ("client_id", "name", "phone", "email", "birth_date", "created")
WALLET_COLUMNS = ("wallet_no", "card_num", "client_id", "series", "created")
OPHIST_COLUMNS = (
    "file_name", "doc_no", "value_date", "credit_value", "tran_type", "debit_wallet_no", "credit_wallet_no",
)

# Element names of an OPER record, for each operation-history column.
OPHIST_ELEMENTS = {
    "doc_no": "DOCNO", "value_date": "VALUEDATE", "credit_value": "CREDITVALUE", "tran_type": "TRANTYPE",
    "debit_wallet_no": "DEBITWALLETNO", "credit_wallet_no": "CREDITWALLETNO",
}


def cutoff_of_run(run_day: str):
    """Cut-off of a run day ('yyyy-MM-dd'): the previous day at 23:59:59."""
    return F.lit(run_day).cast("date").cast("timestamp_ntz") - F.expr("INTERVAL 1 SECOND")


def _k(cutoff):
    return F.lit(cutoff).cast("timestamp_ntz") if isinstance(cutoff, str) else cutoff


def client_records(holders: DataFrame, cutoff) -> DataFrame:
    """Client feed for a cut-off: the latest version of each holder known by then."""
    k = _k(cutoff)
    latest = latest_versions(holders.where(F.col("updated_at") <= k))
    return latest.select(
        F.col("holder_id").alias("client_id"),
        trim_space("full_name").alias("name"),
        "phone",
        "email",
        format_feed_day("birth_date").alias("birth_date"),
        format_feed_time("created_at").alias("created"),
    )


def client_delta(holders: DataFrame, cutoff: str) -> DataFrame:
    """Client records new or changed since the previous day's cut-off (nulls compare equal)."""
    k = _k(cutoff)
    today = client_records(holders, k)
    before = client_records(holders, k - F.expr("INTERVAL 1 DAY"))
    prev = before.select(*[F.col(c).alias(f"_p_{c}") for c in CLIENT_COLUMNS])
    joined = today.join(prev, today["client_id"] == prev["_p_client_id"], "left")
    same = F.lit(True)
    for c in CLIENT_COLUMNS[1:]:
        same = same & F.col(c).eqNullSafe(F.col(f"_p_{c}"))
    kind = F.when(F.col("_p_client_id").isNull(), F.lit("new")).when(~same, F.lit("changed"))
    return joined.withColumn("change_kind", kind).where(F.col("change_kind").isNotNull()).select(
        *CLIENT_COLUMNS, "change_kind",
    )


def wallet_records(wallets: DataFrame, cutoff) -> DataFrame:
    """Wallet feed for a cut-off: wallets opened by then and not closed by then."""
    k = _k(cutoff)
    open_ = wallets.where((F.col("created_at") <= k) & (F.col("closed_at").isNull() | (F.col("closed_at") > k)))
    return open_.select(
        "wallet_no", "card_num", "client_id",
        F.upper(trim_space("series")).alias("series"),
        format_feed_time("created_at").alias("created"),
    )


def operation_records(messages: DataFrame, cutoff=None) -> DataFrame:
    """Operation-history records: one per message created by the run of ``cutoff`` (all runs when None).

    file_name names the feed of the message's own cut-off.
    """
    src = messages if cutoff is None else messages.where(F.col("calc_date") == _k(cutoff))
    return src.select(
        naming.export_file_name(naming.OPHIST_FEED, F.col("calc_date")).alias("file_name"),
        "doc_no",
        format_feed_time("value_date").alias("value_date"),
        format_amount("credit_value").alias("credit_value"),
        "tran_type", "debit_wallet_no", "credit_wallet_no",
    )


def uncovered_rows(ledger: DataFrame, messages: DataFrame, cutoff) -> DataFrame:
    """Active ledger rows with a card, up to a cut-off, whose id is the base id of no message."""
    covered = messages.select(base_id("doc_no").alias("id")).where(F.col("id").isNotNull()).distinct()
    active = ledger.where((F.col("d") == 0) & (F.col("date_of") <= _k(cutoff)) & F.col("card_num").isNotNull())
    return active.join(covered, "id", "left_anti")


def stage_messages(ledger: DataFrame, messages: DataFrame, wallets: DataFrame, cutoff, fare: float = 19.0) -> DataFrame:
    """Messages to create for a cut-off: active ledger rows up to it that no message covers yet.

    A ledger row is covered when its id is the base id of some message.
    Exact repeated rows give one message; rows without a card are not staged.
    The amount is the SL fare when the card has an SL-series wallet.
    """
    k = _k(cutoff)
    candidates = uncovered_rows(ledger, messages, k).select("id", "date_of", "card_num", "amount").distinct()
    sl_cards = sl_series(wallets).select(F.col("card_num").alias("_sl_card")).distinct()
    priced = candidates.join(sl_cards, candidates["card_num"] == sl_cards["_sl_card"], "left")
    return priced.select(
        F.col("id").cast("string").alias("doc_no"),
        k.alias("calc_date"),
        F.col("date_of").alias("value_date"),
        "card_num",
        F.when(F.col("_sl_card").isNotNull(), F.lit(fare).cast(AMOUNT)).otherwise(F.col("amount")).cast(AMOUNT)
        .alias("credit_value"),
    )


def stale_messages(messages: DataFrame, ledger: DataFrame) -> DataFrame:
    """Messages without a live ledger row: ``state`` is 'missing' (no row has the id) or 'deactivated' (all have d = 1).

    The ledger is reduced to one row per document id before the join.
    """
    live = ledger.groupBy("id").agg(F.bool_or(F.coalesce(F.col("d") != 1, F.lit(True))).alias("_live"))
    joined = messages.withColumn("_id", base_id("doc_no")).join(live, F.col("_id") == live["id"], "left")
    return joined.where(~F.coalesce("_live", F.lit(False))).select(
        "msg_id", "doc_no", "calc_date", "value_date", "credit_value",
        F.when(F.col("_live").isNull(), "missing").otherwise("deactivated").alias("state"),
    )


def feed_elements(records: DataFrame) -> DataFrame:
    """Operation-history records renamed to their OPER element names (file_name kept)."""
    return records.select(
        *[F.col(c).alias(OPHIST_ELEMENTS.get(c, c)) for c in records.columns],
    )
