"""Reconciliation of feed operations against the card ledger.

An operation matches a ledger row when ``date_of = value_date``,
``card_num = card key`` and ``id = base id``. The card key is the debit wallet
for the fare type and the credit wallet otherwise; the base id is the document
number without its ``_N`` suffix, read as an integer. Nulls never match, and
the ledger's ``d`` and amount are ignored.

Every join here is an equi-join that Spark plans as a hash or sort-merge join;
the ledger is never broadcast by force. Keys are hashed on all three columns,
so a card holding a large share of the ledger does not make a hot partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerfeed.functions.parsing import base_id, card_key
from ledgerfeed.schemas import AMOUNT, FARE_TRAN_TYPE, OPERATION_COLUMNS, REPORT_ORDER, TOTAL
from ledgerfeed.session import cut_lineage, write_and_read

_LEDGER_KEYS = ("date_of", "card_num", "id")


def match_keys(ops: DataFrame, fare_type: str = FARE_TRAN_TYPE,
               wallet_cards: DataFrame | None = None) -> DataFrame:
    """Operations with ``card_key`` and ``base_id`` columns added.

    With ``wallet_cards`` (wallet_no, card_num), the card side is mapped to the
    wallet's current ledger card; a wallet with no row keeps its own number.
    """
    keyed = ops.withColumn("card_key", card_key("tran_type", "debit_wallet_no", "credit_wallet_no", fare_type))
    keyed = keyed.withColumn("base_id", base_id("doc_no"))
    if wallet_cards is not None:
        mapping = wallet_cards.select(
            F.col("wallet_no").alias("_wallet_no"), F.col("card_num").alias("_mapped_card"),
        )
        keyed = (
            keyed.join(mapping, keyed["card_key"] == mapping["_wallet_no"], "left")
            .withColumn("card_key", F.coalesce("_mapped_card", "card_key"))
            .drop("_wallet_no", "_mapped_card")
        )
    return keyed


def _join_condition(ops: DataFrame, ledger: DataFrame) -> Column:
    return (
        (ops["value_date"] == ledger["date_of"])
        & (ops["card_key"] == ledger["card_num"])
        & (ops["base_id"] == ledger["id"])
    )


def ledger_keys(ledger: DataFrame) -> DataFrame:
    """Distinct (date_of, card_num, id) of the ledger.

    The distinct is hash-partitioned on the join keys, so the following
    semi/anti join reuses its partitioning instead of shuffling again, and
    repeated ledger rows are dropped map-side before the shuffle.
    """
    return ledger.select(*_LEDGER_KEYS).dropDuplicates(list(_LEDGER_KEYS))


def split_matched(ops: DataFrame, ledger: DataFrame, fare_type: str = FARE_TRAN_TYPE,
                  wallet_cards: DataFrame | None = None) -> DataFrame:
    """Operations with a boolean ``matched`` column, one row per operation."""
    keyed = match_keys(ops, fare_type, wallet_cards)
    keys = ledger_keys(ledger).withColumn("_hit", F.lit(True))
    joined = keyed.join(keys, _join_condition(keyed, keys), "left")
    return joined.select(*ops.columns, F.coalesce(F.col("_hit"), F.lit(False)).alias("matched"))


def unmatched_against_keys(ops: DataFrame, keys: DataFrame, fare_type: str = FARE_TRAN_TYPE,
                           wallet_cards: DataFrame | None = None) -> DataFrame:
    """Operations whose keys are absent from ``keys`` (date_of, card_num, id of a ledger, repeats allowed)."""
    keyed = match_keys(ops, fare_type, wallet_cards)
    return keyed.join(keys, _join_condition(keyed, keys), "left_anti").select(*ops.columns)


def unmatched_operations(ops: DataFrame, ledger: DataFrame, fare_type: str = FARE_TRAN_TYPE,
                         wallet_cards: DataFrame | None = None) -> DataFrame:
    """Operations that match no ledger row (anti join), one row per operation."""
    return unmatched_against_keys(ops, ledger.select(*_LEDGER_KEYS), fare_type, wallet_cards)


# What the ledger may hold of an operation that has no row there: ledger columns and the operation's
# values they are compared with. The first one found names the cause.
_NEAR_MATCHES = (
    ("reissued_card", {"id": "base_id", "date_of": "value_date", "card_num": "card_key"}),
    ("other_card", {"id": "base_id", "date_of": "value_date"}),
    ("other_time", {"id": "base_id", "card_num": "own_card"}),
    ("other_time", {"id": "base_id", "card_num": "card_key"}),
    ("other_card_and_time", {"id": "base_id"}),
)


def unmatched_causes(ops: DataFrame, ledger: DataFrame, wallets: DataFrame,
                     fare_type: str = FARE_TRAN_TYPE) -> DataFrame:
    """Unmatched operations with the ``cause`` that kept each from finding its ledger row.

    Ledger rows with the document ids in question are written once; every lookup then joins their
    distinct keys, so neither repeated ledger rows nor a reused id multiply operations.
    """
    keyed = write_and_read(
        match_keys(unmatched_operations(ops, ledger, fare_type), fare_type, wallets)
        .withColumn("own_card", card_key("tran_type", "debit_wallet_no", "credit_wallet_no", fare_type)),
        "unmatched-operations",
    )
    ids = keyed.select(F.col("base_id").alias("id")).distinct()
    near = write_and_read(ledger.select(*_LEDGER_KEYS).join(ids, "id", "left_semi"), "near-ledger-rows")
    cause = F.when(F.col("value_date").isNull() | F.col("own_card").isNull() | F.col("base_id").isNull(), "incomplete")
    for i, (name, keys) in enumerate(_NEAR_MATCHES):
        known = near.select(*[F.col(c).alias(f"_{c}{i}") for c in keys]).distinct().withColumn(f"_found{i}", F.lit(True))
        keyed = keyed.join(known, [F.col(own) == F.col(f"_{c}{i}") for c, own in keys.items()], "left")
        cause = cause.when(F.col(f"_found{i}"), name)
    return keyed.select(*OPERATION_COLUMNS, cause.otherwise("not_posted").alias("cause"))


def missing_ledger_rows(current: DataFrame, ledger: DataFrame, wallets: DataFrame, posted_at: str,
                        fare_type: str = FARE_TRAN_TYPE) -> DataFrame:
    """Ledger rows for complete operations whose document id the ledger lacks altogether.

    ``current`` holds the current version of each operation. An id that the ledger has is left
    alone whatever its card, time or amount, so nothing is booked twice.
    """
    keyed = match_keys(current, fare_type, wallets).select(
        F.col("base_id").alias("id"), F.col("value_date").alias("date_of"), F.col("card_key").alias("card_num"),
        F.lit(0).alias("d"), F.col("credit_value").cast(AMOUNT).alias("amount"), "tran_type",
    ).dropna().drop("tran_type")
    return keyed.join(ledger.select("id"), "id", "left_anti").distinct().withColumn(
        "loaded_at", F.lit(posted_at).cast("timestamp_ntz"))


def ledger_match(ops: DataFrame, ledger: DataFrame, fare_type: str = FARE_TRAN_TYPE) -> DataFrame:
    """Every (operation, matching ledger row) pair, and unmatched operations once with null ledger columns."""
    keyed = match_keys(ops, fare_type)
    side = ledger.select(
        F.col("id").alias("ledger_id"),
        F.col("date_of").alias("ledger_date"),
        F.col("card_num").alias("ledger_card"),
        F.col("d").alias("ledger_d"),
        F.col("amount").alias("ledger_amount"),
    )
    cond = (
        (keyed["value_date"] == side["ledger_date"])
        & (keyed["card_key"] == side["ledger_card"])
        & (keyed["base_id"] == side["ledger_id"])
    )
    return keyed.join(side, cond, "left").select(
        *OPERATION_COLUMNS, "ledger_id", "ledger_date", "ledger_card", "ledger_d", "ledger_amount",
    )


def ledger_not_in_feeds(ops: DataFrame, ledger: DataFrame, fare_type: str = FARE_TRAN_TYPE) -> DataFrame:
    """Ledger rows that no operation matches (the reverse direction)."""
    keyed = match_keys(ops, fare_type).select(
        F.col("value_date").alias("_t"), F.col("card_key").alias("_c"), F.col("base_id").alias("_i"),
    ).dropDuplicates(["_t", "_c", "_i"])
    cond = (ledger["date_of"] == keyed["_t"]) & (ledger["card_num"] == keyed["_c"]) & (ledger["id"] == keyed["_i"])
    return ledger.join(keyed, cond, "left_anti")


def message_counts(messages: DataFrame) -> DataFrame:
    """Number of export messages per document number (pre-aggregated map-side)."""
    return messages.where(F.col("doc_no").isNotNull()).groupBy("doc_no").agg(F.count(F.lit(1)).alias("_messages"))


def with_message_multiplicity(unmatched: DataFrame, messages: DataFrame) -> DataFrame:
    """Unmatched operations with ``_times``: how many report rows each gives (1 when no message)."""
    counts = message_counts(messages)
    return unmatched.join(counts, "doc_no", "left").withColumn(
        "_times", F.coalesce(F.col("_messages"), F.lit(1)).cast("bigint"),
    ).drop("_messages")


# Report rows are generated in chunks of at most this many copies of one operation.
REPEAT_CHUNK = 4096


def report_chunks(unmatched: DataFrame, messages: DataFrame, chunk: int = REPEAT_CHUNK) -> DataFrame:
    """Unmatched operations as chunks of their report rows: (operation, ``_chunk``, ``_len``).

    An operation appears once per export message with its doc_no (once if
    none). Messages are counted per doc_no before the join, so a document
    with many messages is one join row; its copies are then described by
    chunks of at most ``chunk`` rows, which later stages can spread over
    tasks instead of generating every copy in one task.
    """
    rep = with_message_multiplicity(unmatched, messages)
    chunks = F.sequence(F.lit(0).cast("bigint"), F.ceil(F.col("_times") / F.lit(chunk)).cast("bigint") - 1)
    return rep.select(*OPERATION_COLUMNS, "_times", F.explode(chunks).alias("_chunk")).select(
        *OPERATION_COLUMNS, "_chunk",
        F.least(F.lit(chunk).cast("bigint"), F.col("_times") - F.col("_chunk") * chunk).alias("_len"),
    )


def expand_chunks(chunks: DataFrame) -> DataFrame:
    """One row per report row of each chunk (narrow: keeps the chunks' partitioning and order)."""
    return chunks.select(
        *OPERATION_COLUMNS, F.explode(F.array_repeat(F.lit(0), F.col("_len").cast("int"))).alias("_r"),
    ).drop("_r")


def report_rows(unmatched: DataFrame, messages: DataFrame) -> DataFrame:
    """Each unmatched operation repeated once per export message with its doc_no (once if none)."""
    return expand_chunks(report_chunks(unmatched, messages))


def report_order(df: DataFrame) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in REPORT_ORDER if c in df.columns]


def reconcile(ops: DataFrame, ledger: DataFrame, messages: DataFrame, fare_type: str = FARE_TRAN_TYPE) -> DataFrame:
    """The reconciliation report, sorted ascending on its seven columns with nulls last.

    Chunks of report rows are checkpointed, range-sorted with the chunk index
    as the last key (so the copies of one operation can fall into several
    partitions), and expanded after the sort, which keeps the order. The
    checkpoint also spares the sort's sampling pass a second parse of the feeds.
    """
    chunks = cut_lineage(report_chunks(unmatched_operations(ops, ledger, fare_type), messages))
    return expand_chunks(chunks.orderBy(*report_order(chunks), F.col("_chunk")))


def reconcile_summary(ops: DataFrame, ledger: DataFrame, messages: DataFrame,
                      fare_type: str = FARE_TRAN_TYPE) -> DataFrame:
    """Count and total of report rows per file and type, without materialising the repeats."""
    rep = with_message_multiplicity(unmatched_operations(ops, ledger, fare_type), messages)
    return rep.groupBy("file_name", "tran_type").agg(
        F.sum("_times").alias("cnt"),
        F.sum(F.col("credit_value").cast(TOTAL) * F.col("_times")).cast(TOTAL).alias("total"),
    )


def message_join(unmatched: DataFrame, messages: DataFrame) -> DataFrame:
    """Unmatched operations paired with each message sharing their doc_no (null msg_id when none).

    Written as an inner join plus an anti join rather than a left outer
    join: adaptive execution can split a skewed document on either side of
    an inner join, but only on the left side of an outer one, and a document
    with very many messages sits on the message side. The unmatched rows
    are checkpointed so the two joins do not parse the feeds twice.
    """
    ops = cut_lineage(unmatched.select(*OPERATION_COLUMNS))
    side = messages.where(F.col("doc_no").isNotNull()).select(F.col("doc_no").alias("_doc"), "msg_id")
    paired = ops.join(side, ops["doc_no"] == side["_doc"], "inner").select(*OPERATION_COLUMNS, "msg_id")
    docs = side.select("_doc").distinct()
    alone = ops.join(docs, ops["doc_no"] == docs["_doc"], "left_anti").select(
        *OPERATION_COLUMNS, F.lit(None).cast("bigint").alias("msg_id"),
    )
    return paired.unionByName(alone)


def with_positions(ordered: DataFrame, pos_col: str = "pos") -> DataFrame:
    """Number sorted rows from 1 in ``pos_col``, without another shuffle or a single-partition sort.

    The rows are checkpointed with their number inside their partition, so every pass below sees the
    same partitions. Row counts (one per partition, a proven small size) become broadcast offsets.
    """
    rows = cut_lineage(ordered.withColumn("_at", F.monotonically_increasing_id()))  # partition << 33 | row number
    part = F.shiftright("_at", 33)
    offsets = rows.groupBy(part.alias("_pid")).agg(F.count("*").alias("_n")).select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0),
        ).alias("_off"),
    )
    number = F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    return rows.join(F.broadcast(offsets), part == F.col("_pid")).select(
        (F.col("_off") + number + 1).cast("bigint").alias(pos_col), *ordered.columns,
    )


def reconcile_sorted(ops: DataFrame, ledger: DataFrame, messages: DataFrame,
                     fare_type: str = FARE_TRAN_TYPE) -> DataFrame:
    """The report rows with ``pos``, their 1-based position in report order."""
    return with_positions(reconcile(ops, ledger, messages, fare_type))


def reconcile_window(ops: DataFrame, ledger: DataFrame, messages: DataFrame, start, end,
                     fare_type: str = FARE_TRAN_TYPE) -> DataFrame:
    """The report for operations with value_date in [start, end], reading only that window of the ledger.

    A match needs equal times, so filtering both sides on the window gives the
    same rows as filtering the full report; the ledger filter reaches the
    Parquet scan as a pushed-down range.
    """
    lo, hi = F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")
    window_ops = ops.where(F.col("value_date").between(lo, hi))
    window_ledger = ledger.where(F.col("date_of").between(lo, hi))
    return reconcile(window_ops, window_ledger, messages, fare_type)


def daily_status(ops: DataFrame, ledger: DataFrame, fare_type: str = FARE_TRAN_TYPE) -> DataFrame:
    """Per day of value_date: operations and amount, and how many of them found no ledger row."""
    classed = split_matched(ops, ledger, fare_type)
    unmatched = ~F.col("matched")
    zero = F.lit(0).cast(TOTAL)
    return classed.groupBy(F.to_date("value_date").alias("op_day")).agg(
        F.count(F.lit(1)).alias("operations"),
        F.count(F.when(unmatched, F.lit(1))).alias("unmatched"),
        F.coalesce(F.sum(F.col("credit_value").cast(TOTAL)), zero).cast(TOTAL).alias("amount"),
        F.coalesce(F.sum(F.when(unmatched, F.col("credit_value")).cast(TOTAL)), zero).cast(TOTAL)
        .alias("unmatched_amount"),
    )


def amount_mismatches(ops: DataFrame, ledger: DataFrame, fare_type: str = FARE_TRAN_TYPE) -> DataFrame:
    """Matched pairs whose operation amount and ledger amount differ (or exactly one is null)."""
    pairs = ledger_match(ops, ledger, fare_type).where(F.col("ledger_id").isNotNull())
    differ = ~F.col("credit_value").eqNullSafe(F.col("ledger_amount"))
    return pairs.where(differ).select(
        "file_name", "doc_no", "value_date",
        F.col("ledger_card").alias("card_num"),
        F.col("ledger_id").alias("id"),
        "credit_value",
        F.col("ledger_amount").alias("amount"),
        (F.col("credit_value") - F.col("ledger_amount")).cast("decimal(19,2)").alias("diff"),
    )


def wallet_to_card(ops: DataFrame, wallets: DataFrame, fare_type: str = FARE_TRAN_TYPE) -> DataFrame:
    """Each distinct card-side wallet of the operations, mapped to its wallet's ledger card."""
    keys = (
        match_keys(ops, fare_type).select(F.col("card_key").alias("wallet_no"))
        .where(F.col("wallet_no").isNotNull()).distinct()
    )
    side = wallets.select(F.col("wallet_no").alias("_w"), F.col("card_num").alias("_card"))
    joined = keys.join(side, keys["wallet_no"] == side["_w"], "left")
    return joined.select(
        "wallet_no",
        F.coalesce("_card", "wallet_no").alias("card_num"),
        F.col("_w").isNotNull().alias("mapped"),
    )
