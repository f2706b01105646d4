"""Reconciliation jobs: feed operations against the card ledger and messages.

Each job takes a Spark session and the folder holding the stored tables, and
returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfeed.operators import assignment
from ledgerfeed.operators import reconcile as rec
from ledgerfeed.operators.feed_quality import current_operations
from ledgerfeed.plans.feed_sql import MATCH_KEYS_CTE, with_ctes
from ledgerfeed.schemas import OPERATION_COLUMNS
from ledgerfeed.session import write_and_read
from ledgerfeed.sources import feeds as feed_src
from ledgerfeed.sources import tables

# Default window of the windowed report: the first half of July 2017.
DEFAULT_WINDOW = ("2017-07-01 00:00:00", "2017-07-15 23:59:59")


def operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed operations of every distinct, parseable delivered feed file."""
    return feed_src.typed_operations(tables.feeds(spark, data_dir))


def match_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each operation's ledger join keys: its card side and its base document id."""
    keyed = rec.match_keys(operations(spark, data_dir))
    return keyed.select("file_name", "doc_no", "value_date", "card_key", "base_id")


def unmatched_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed operations with no matching ledger row, one row per operation."""
    return rec.unmatched_operations(operations(spark, data_dir), tables.ledger(spark, data_dir))


def unmatched_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unmatched operations with the reason why each found no ledger row, so that it can be corrected."""
    return rec.unmatched_causes(
        operations(spark, data_dir), tables.ledger(spark, data_dir), tables.wallets(spark, data_dir),
    )


def unmatched_assignment(spark: SparkSession, data_dir: str, within_seconds: int = 3600) -> DataFrame:
    """Operations missing from the ledger, each with the unused ledger row that is probably its own (nulls if there is none)."""
    ops = write_and_read(operations(spark, data_dir), "operations")
    return assignment.unmatched_assignment(
        current_operations(ops), ops, tables.ledger(spark, data_dir), tables.wallets(spark, data_dir), within_seconds,
    )


def ledger_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every operation paired with each ledger row it matches, and unmatched operations once."""
    return rec.ledger_match(operations(spark, data_dir), tables.ledger(spark, data_dir))


def message_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unmatched operations paired with each export message of their doc_no (null msg_id when none)."""
    return rec.message_join(unmatched_operations(spark, data_dir), tables.messages(spark, data_dir))


def reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed operations missing from the ledger, once per message of their doc_no, in report order."""
    return rec.reconcile(operations(spark, data_dir), tables.ledger(spark, data_dir), tables.messages(spark, data_dir))


def reconcile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and total of report rows per feed file and transaction type."""
    return rec.reconcile_summary(
        operations(spark, data_dir), tables.ledger(spark, data_dir), tables.messages(spark, data_dir),
    )


def reconcile_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reconciliation report with each row's 1-based position in report order."""
    return rec.reconcile_sorted(
        operations(spark, data_dir), tables.ledger(spark, data_dir), tables.messages(spark, data_dir),
    )


def reconcile_window(spark: SparkSession, data_dir: str, start: str = DEFAULT_WINDOW[0],
                     end: str = DEFAULT_WINDOW[1]) -> DataFrame:
    """The report for operations in a time window, reading only that window of the ledger."""
    return rec.reconcile_window(
        operations(spark, data_dir), tables.ledger(spark, data_dir), tables.messages(spark, data_dir), start, end,
    )


def reconcile_mapped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unmatched operations when card sides are mapped to the wallets' current ledger cards."""
    return rec.unmatched_operations(
        operations(spark, data_dir), tables.ledger(spark, data_dir),
        wallet_cards=tables.wallets(spark, data_dir).select("wallet_no", "card_num"),
    )


def wallet_to_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each card-side wallet of the operations mapped to its wallet's current ledger card."""
    return rec.wallet_to_card(operations(spark, data_dir), tables.wallets(spark, data_dir))


def reconcile_daily_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of operation time: operations and amount, matched or not."""
    return rec.daily_status(operations(spark, data_dir), tables.ledger(spark, data_dir))


def ledger_not_in_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows that no feed operation matches (the reverse direction)."""
    return rec.ledger_not_in_feeds(operations(spark, data_dir), tables.ledger(spark, data_dir))


def amount_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched operation and ledger pairs whose amounts differ."""
    return rec.amount_mismatches(operations(spark, data_dir), tables.ledger(spark, data_dir))


def operations_without_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operations whose doc_no has no export message (null doc_no included)."""
    ops = operations(spark, data_dir)
    docs = tables.messages(spark, data_dir).select(F.col("doc_no").alias("_doc")).distinct()
    return ops.join(docs, ops["doc_no"] == docs["_doc"], "left_anti").select(*OPERATION_COLUMNS)


def messages_not_in_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export messages whose doc_no is the doc_no of no delivered operation."""
    msgs = tables.messages(spark, data_dir)
    docs = operations(spark, data_dir).select(F.col("doc_no").alias("_doc")).where(F.col("_doc").isNotNull()).distinct()
    return msgs.join(docs, msgs["doc_no"] == docs["_doc"], "left_anti")


__all__ = [
    "operations", "match_keys", "unmatched_operations", "unmatched_causes", "unmatched_assignment", "ledger_match", "message_join",
    "reconcile", "reconcile_summary", "reconcile_sorted", "reconcile_window", "reconcile_mapped",
    "wallet_to_card", "reconcile_daily_status", "ledger_not_in_feeds", "amount_mismatches",
    "operations_without_message", "messages_not_in_feeds",
]


# DuckDB statements stating what the jobs above return, used by the tests.

_OPS = "file_name, tran_type, doc_no, value_date, credit_value, debit_wallet_no, credit_wallet_no"
_ORDER = ", ".join(f"{c} ASC NULLS LAST" for c in _OPS.split(", "))
_REPORT_CTE = MATCH_KEYS_CTE + f""",
report_rows AS (
    SELECT {', '.join('u.' + c for c in _OPS.split(', '))}
    FROM unmatched_operations u LEFT JOIN export_messages m ON m.doc_no = u.doc_no
)"""

MATCH_KEYS_SQL = with_ctes(MATCH_KEYS_CTE, "SELECT file_name, doc_no, value_date, card_key, base_id FROM keyed_operations")

UNMATCHED_OPERATIONS_SQL = with_ctes(MATCH_KEYS_CTE, f"SELECT {_OPS} FROM unmatched_operations")

RECONCILE_SQL = with_ctes(_REPORT_CTE, f"SELECT {_OPS} FROM report_rows ORDER BY {_ORDER}")

RECONCILE_SUMMARY_SQL = with_ctes(_REPORT_CTE, """
SELECT file_name, tran_type, count(*) AS cnt, CAST(sum(credit_value) AS DECIMAL(38,2)) AS total
FROM report_rows GROUP BY file_name, tran_type""")

RECONCILE_SORTED_SQL = with_ctes(_REPORT_CTE, f"""
SELECT row_number() OVER (ORDER BY {_ORDER}) AS pos, {_OPS} FROM report_rows""")

RECONCILE_WINDOW_SQL = with_ctes(_REPORT_CTE, f"""
SELECT {_OPS} FROM report_rows
WHERE value_date BETWEEN TIMESTAMP '{DEFAULT_WINDOW[0]}' AND TIMESTAMP '{DEFAULT_WINDOW[1]}'
ORDER BY {_ORDER}""")

LEDGER_MATCH_SQL = with_ctes(MATCH_KEYS_CTE, f"""
SELECT {', '.join('o.' + c for c in _OPS.split(', '))},
       l.id AS ledger_id, l.date_of AS ledger_date, l.card_num AS ledger_card, l.d AS ledger_d,
       l.amount AS ledger_amount
FROM keyed_operations o LEFT JOIN card_ledger l
  ON l.date_of = o.value_date AND l.card_num = o.card_key AND l.id = o.base_id""")

MESSAGE_JOIN_SQL = with_ctes(MATCH_KEYS_CTE, f"""
SELECT {', '.join('u.' + c for c in _OPS.split(', '))}, m.msg_id
FROM unmatched_operations u LEFT JOIN export_messages m ON m.doc_no = u.doc_no""")

RECONCILE_MAPPED_SQL = with_ctes(MATCH_KEYS_CTE, f"""
SELECT {', '.join('o.' + c for c in _OPS.split(', '))}
FROM keyed_operations o LEFT JOIN wallets w ON w.wallet_no = o.card_key
WHERE NOT EXISTS (
    SELECT 1 FROM card_ledger l
    WHERE l.date_of = o.value_date AND l.card_num = coalesce(w.card_num, o.card_key) AND l.id = o.base_id
)""")

WALLET_TO_CARD_SQL = with_ctes(MATCH_KEYS_CTE, """
SELECT k.card_key AS wallet_no, coalesce(w.card_num, k.card_key) AS card_num, w.wallet_no IS NOT NULL AS mapped
FROM (SELECT DISTINCT card_key FROM keyed_operations WHERE card_key IS NOT NULL) k
LEFT JOIN wallets w ON w.wallet_no = k.card_key""")

UNMATCHED_CAUSES_SQL = with_ctes(MATCH_KEYS_CTE, f"""
SELECT {_OPS},
       CASE WHEN value_date IS NULL OR card_key IS NULL OR base_id IS NULL THEN 'incomplete'
            WHEN (base_id, value_date, card) IN (SELECT (id, date_of, card_num) FROM card_ledger WHERE card_num IS NOT NULL)
              THEN 'reissued_card'
            WHEN (base_id, value_date) IN (SELECT (id, date_of) FROM card_ledger) THEN 'other_card'
            WHEN (base_id, card_key) IN (SELECT (id, card_num) FROM card_ledger WHERE card_num IS NOT NULL)
              OR (base_id, card) IN (SELECT (id, card_num) FROM card_ledger WHERE card_num IS NOT NULL) THEN 'other_time'
            WHEN base_id IN (SELECT id FROM card_ledger) THEN 'other_card_and_time'
            ELSE 'not_posted' END AS cause
FROM (SELECT o.*, coalesce(w.card_num, o.card_key) AS card
      FROM unmatched_operations o LEFT JOIN wallets w ON w.wallet_no = o.card_key)""")

RECONCILE_DAILY_STATUS_SQL = with_ctes(MATCH_KEYS_CTE + """,
classed AS (
    SELECT o.*, EXISTS (
        SELECT 1 FROM card_ledger l
        WHERE l.date_of = o.value_date AND l.card_num = o.card_key AND l.id = o.base_id) AS matched
    FROM keyed_operations o
)""", """
SELECT CAST(value_date AS DATE) AS op_day, count(*) AS operations,
       count(*) FILTER (WHERE NOT matched) AS unmatched,
       CAST(coalesce(sum(credit_value), 0) AS DECIMAL(38,2)) AS amount,
       CAST(coalesce(sum(credit_value) FILTER (WHERE NOT matched), 0) AS DECIMAL(38,2)) AS unmatched_amount
FROM classed GROUP BY 1""")

LEDGER_NOT_IN_FEEDS_SQL = with_ctes(MATCH_KEYS_CTE, """
SELECT l.* FROM card_ledger l
WHERE NOT EXISTS (
    SELECT 1 FROM keyed_operations o
    WHERE l.date_of = o.value_date AND l.card_num = o.card_key AND l.id = o.base_id
)""")

AMOUNT_MISMATCHES_SQL = with_ctes(MATCH_KEYS_CTE, """
SELECT o.file_name, o.doc_no, o.value_date, l.card_num, l.id, o.credit_value, l.amount,
       CAST(o.credit_value - l.amount AS DECIMAL(19,2)) AS diff
FROM keyed_operations o JOIN card_ledger l
  ON l.date_of = o.value_date AND l.card_num = o.card_key AND l.id = o.base_id
WHERE o.credit_value IS DISTINCT FROM l.amount""")

OPERATIONS_WITHOUT_MESSAGE_SQL = with_ctes(MATCH_KEYS_CTE, f"""
SELECT {_OPS} FROM typed_operations o
WHERE NOT EXISTS (SELECT 1 FROM export_messages m WHERE m.doc_no = o.doc_no)""")

MESSAGES_NOT_IN_FEEDS_SQL = with_ctes(MATCH_KEYS_CTE, """
SELECT m.* FROM export_messages m
WHERE NOT EXISTS (SELECT 1 FROM typed_operations o WHERE o.doc_no = m.doc_no)""")

MESSAGE_MATCH_SQL = with_ctes(MATCH_KEYS_CTE + """,
delivered AS (
    SELECT o.*, f.received_at, row_number() OVER () AS operation_no
    FROM typed_operations o JOIN (SELECT file_name, min(received_at) AS received_at FROM ophist_feeds GROUP BY 1) f USING (file_name)
),
pairs AS (
    SELECT m.msg_id, m.doc_no, m.calc_date, d.* EXCLUDE (doc_no)
    FROM export_messages m JOIN delivered d ON d.doc_no = m.doc_no AND abs(epoch_us(m.calc_date) - epoch_us(d.received_at)) <= 5 * 86400000000
)""", """
SELECT 'paired' AS state, doc_no, msg_id, calc_date, file_name, received_at, value_date, credit_value FROM pairs
UNION ALL
SELECT 'message_only', doc_no, msg_id, calc_date, NULL, NULL, NULL, NULL FROM export_messages WHERE msg_id NOT IN (SELECT msg_id FROM pairs)
UNION ALL
SELECT 'operation_only', doc_no, NULL, NULL, file_name, received_at, value_date, credit_value FROM delivered
WHERE operation_no NOT IN (SELECT operation_no FROM pairs)""")
