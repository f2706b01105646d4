"""Ledger jobs: scans, soft deletes, deactivation requests and ledger reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerfeed.operators import ledger as led
from ledgerfeed.operators.reconcile import missing_ledger_rows
from ledgerfeed.plans import feeds
from ledgerfeed.schemas import FARE_TRAN_TYPE
from ledgerfeed.session import new_run_dir, write_and_read
from ledgerfeed.sources import tables

# Default soft-delete arguments: the service card over the first half of July 2017.
DEFAULT_CARD = "0189990001"
DEFAULT_DAY_FROM = "01.07.2017"
DEFAULT_DAY_TO = "15.07.2017"

# Default posting time of restored rows: the morning after the last delivered day.
DEFAULT_POSTED_AT = "2017-09-01 00:00:00"


def ledger_scan(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """The ledger, optionally restricted to start <= date_of <= end."""
    return led.ledger_range(tables.ledger(spark, data_dir), start, end)


def active_card_rows(spark: SparkSession, data_dir: str, card: str = DEFAULT_CARD,
                     day_from: str = DEFAULT_DAY_FROM, day_to: str = DEFAULT_DAY_TO) -> DataFrame:
    """Active ledger rows of one card within an inclusive day range."""
    return led.active_card_rows(tables.ledger(spark, data_dir), card, day_from, day_to)


def deactivation_targets(spark: SparkSession, data_dir: str, card: str = DEFAULT_CARD,
                         day_from: str = DEFAULT_DAY_FROM, day_to: str = DEFAULT_DAY_TO) -> DataFrame:
    """Ids a soft delete selects, with how many ledger rows carry each and will change."""
    return led.deactivation_targets(tables.ledger(spark, data_dir), card, day_from, day_to)


def write_ledger_version(ledger: DataFrame, path: str) -> DataFrame:
    """Write a new ledger version as Parquet and return it read back (lineage cut)."""
    ledger.write.mode("errorifexists").parquet(path)
    return ledger.sparkSession.read.parquet(path)


def soft_delete(spark: SparkSession, data_dir: str, card: str = DEFAULT_CARD, day_from: str = DEFAULT_DAY_FROM,
                day_to: str = DEFAULT_DAY_TO, out_dir: str | None = None) -> DataFrame:
    """Soft-delete one card's active rows in the range; write and return the whole new ledger."""
    new_ledger = led.soft_delete(tables.ledger(spark, data_dir), card, day_from, day_to)
    return write_ledger_version(new_ledger, out_dir or new_run_dir(spark, "soft-delete"))


def apply_deactivation_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply every deactivation request; write the new ledger, per-request counts and rejected requests."""
    out = out_dir or new_run_dir(spark, "deactivation-requests")
    new_ledger, counts, rejected = led.apply_requests(
        tables.ledger(spark, data_dir), tables.deactivation_requests(spark, data_dir),
    )
    counts.write.parquet(f"{out}/request_counts")
    rejected.write.parquet(f"{out}/rejected_requests")
    return write_ledger_version(new_ledger, f"{out}/ledger")


def deactivation_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The disjoint periods for which each card's ledger rows are to be deactivated, merged from all requests."""
    return led.deactivation_ranges(tables.deactivation_requests(spark, data_dir))


def restore_ledger_rows(spark: SparkSession, data_dir: str, posted_at: str = DEFAULT_POSTED_AT,
                        out_dir: str | None = None) -> DataFrame:
    """Post the delivered operations that the ledger lacks altogether; write and return the whole new ledger."""
    ledger = tables.ledger(spark, data_dir)
    missing = missing_ledger_rows(feeds.current_operations(spark, data_dir), ledger, tables.wallets(spark, data_dir), posted_at)
    return write_ledger_version(ledger.unionByName(missing), out_dir or new_run_dir(spark, "restored-ledger"))


def ledger_version_diff(spark: SparkSession, data_dir: str, old: DataFrame | None = None, new: DataFrame | None = None) -> DataFrame:
    """Rows that two ledger versions hold in different numbers, for an audit before one replaces the other.

    By default the stored ledger is compared with what it becomes once missing rows are restored and all deactivation requests applied.
    """
    old = tables.ledger(spark, data_dir) if old is None else old
    if new is None:
        restored = restore_ledger_rows(spark, data_dir)
        applied, _, _ = led.apply_requests(restored, tables.deactivation_requests(spark, data_dir))
        new = write_ledger_version(applied, new_run_dir(spark, "next-ledger"))
    return led.version_diff(old, new)


def active_cards_any_period(spark: SparkSession, data_dir: str, lengths: tuple[int, ...] = (7, 30)) -> DataFrame:
    """Active cards of every week and month that ends on a ledger day, from one stored summary per day."""
    return led.active_cards(write_and_read(led.active_card_sketches(tables.ledger(spark, data_dir)), "active-cards"), lengths)


def card_daily_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per card and day: count and total of all ledger rows and of active ones."""
    return led.card_daily_turnover(tables.ledger(spark, data_dir))


def deactivated_rows_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per card: active, deactivated and unknown-state rows and amounts."""
    return led.deactivated_rows_summary(tables.ledger(spark, data_dir))


def ledger_repeated_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger ids carried by more than one row, telling exact repeats from reused ids."""
    return led.repeated_ids(tables.ledger(spark, data_dir))


def late_ledger_rows(spark: SparkSession, data_dir: str, delay_seconds: int = 86_400) -> DataFrame:
    """Ledger rows that reached the ledger more than ``delay_seconds`` after the operation."""
    return led.late_rows(tables.ledger(spark, data_dir), delay_seconds)


def ledger_cards_without_wallet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger card numbers that belong to no wallet, with their activity."""
    return led.cards_without_wallet(tables.ledger(spark, data_dir), tables.wallets(spark, data_dir))


def card_trip_sessions(spark: SparkSession, data_dir: str, gap_seconds: int = 3600) -> DataFrame:
    """Each card's active rows split into sessions at gaps longer than ``gap_seconds``."""
    return led.trip_sessions(tables.ledger(spark, data_dir), gap_seconds)


def approx_distinct_cards_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct cards in the ledger per day."""
    return led.approx_distinct_cards_daily(tables.ledger(spark, data_dir))


def approx_heavy_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards carrying at least one percent of the ledger rows, with their row counts."""
    return led.heavy_cards(tables.ledger(spark, data_dir))


# DuckDB statements stating what the jobs above return, used by the tests.

_LEDGER = "id, date_of, card_num, d, amount, loaded_at"
_SELECTED = f"""
    SELECT * FROM card_ledger
    WHERE card_num = '{DEFAULT_CARD}' AND d = 0
      AND date_of BETWEEN TIMESTAMP '2017-07-01 00:00:00' AND TIMESTAMP '2017-07-15 00:00:00'"""

LEDGER_SCAN_SQL = f"SELECT {_LEDGER} FROM card_ledger"

ACTIVE_CARD_ROWS_SQL = _SELECTED

DEACTIVATION_TARGETS_SQL = f"""
SELECT id, count(*) AS row_count, count(*) FILTER (WHERE d = 0 OR d IS NULL) AS flagged
FROM card_ledger WHERE id IN (SELECT id FROM ({_SELECTED}))
GROUP BY id"""

SOFT_DELETE_SQL = f"""
SELECT id, date_of, card_num, CASE WHEN id IN (SELECT id FROM ({_SELECTED})) THEN 1 ELSE d END AS d,
       amount, loaded_at
FROM card_ledger"""

RESTORE_LEDGER_ROWS_SQL = f"""
WITH keyed AS (
    SELECT CASE WHEN contains(doc_no, '_') THEN substr(doc_no, 1, length(doc_no) - 2) ELSE doc_no END AS base,
           CASE WHEN tran_type = '{FARE_TRAN_TYPE}' THEN debit_wallet_no ELSE credit_wallet_no END AS wallet,
           value_date, credit_value
    FROM ({feeds.CURRENT_OPERATIONS_SQL}) WHERE tran_type IS NOT NULL AND credit_value IS NOT NULL
)
SELECT {_LEDGER} FROM card_ledger
UNION ALL
SELECT DISTINCT TRY_CAST(base AS BIGINT), value_date, coalesce(w.card_num, wallet), 0, credit_value,
       TIMESTAMP '{DEFAULT_POSTED_AT}'
FROM keyed LEFT JOIN wallets w ON w.wallet_no = wallet
WHERE regexp_matches(base, '^[+-]?[0-9]+$') AND TRY_CAST(base AS BIGINT) IS NOT NULL
  AND value_date IS NOT NULL AND wallet IS NOT NULL
  AND TRY_CAST(base AS BIGINT) NOT IN (SELECT id FROM card_ledger)"""

_REQUEST_DAY = (
    "CAST(try_strptime(printf('%02d.%02d.%04d', CAST(p.d AS INTEGER), CAST(p.m AS INTEGER), CAST(p.y AS INTEGER)),"
    " '%d.%m.%Y') AS TIMESTAMP)"
)

_REQUEST_BOUNDS = rf"""
req AS (
    SELECT request_id,
           regexp_replace(card_num, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS card,
           regexp_replace(date_from, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS a,
           regexp_replace(date_to, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS b
    FROM deactivation_requests
),
parsed AS (
    SELECT request_id, card,
           CASE WHEN regexp_matches(a, '^(\d{{1,2}})\.(\d{{1,2}})\.(\d{{4}})$') THEN a END AS a,
           CASE WHEN regexp_matches(b, '^(\d{{1,2}})\.(\d{{1,2}})\.(\d{{4}})$') THEN b END AS b
    FROM req
),
bounds AS (
    SELECT request_id, card,
           (SELECT {_REQUEST_DAY} FROM (SELECT regexp_extract(a, '^(\d{{1,2}})\.(\d{{1,2}})\.(\d{{4}})$',
                                         ['d', 'm', 'y']) AS p)) AS lo,
           (SELECT {_REQUEST_DAY} FROM (SELECT regexp_extract(b, '^(\d{{1,2}})\.(\d{{1,2}})\.(\d{{4}})$',
                                         ['d', 'm', 'y']) AS p)) AS hi
    FROM parsed
)"""

DEACTIVATION_RANGES_SQL = f"""
WITH {_REQUEST_BOUNDS},
starts AS (
    SELECT *, CASE WHEN lo <= max(hi) OVER (PARTITION BY card ORDER BY lo, hi, request_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
              THEN 0 ELSE 1 END AS starts
    FROM bounds WHERE lo <= hi
),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY card ORDER BY lo, hi, request_id ROWS UNBOUNDED PRECEDING) AS range_no FROM starts)
SELECT card AS card_num, CAST(min(lo) AS DATE) AS date_from, CAST(max(hi) AS DATE) AS date_to, count(*) AS requests
FROM numbered GROUP BY card, range_no"""

APPLY_DEACTIVATION_REQUESTS_SQL = f"""
WITH {_REQUEST_BOUNDS},
selected AS (
    SELECT DISTINCT l.id FROM card_ledger l JOIN bounds r
      ON l.card_num = r.card AND l.d = 0 AND r.lo <= r.hi AND l.date_of BETWEEN r.lo AND r.hi
)
SELECT id, date_of, card_num, CASE WHEN id IN (SELECT id FROM selected) THEN 1 ELSE d END AS d, amount, loaded_at
FROM card_ledger"""

CARD_DAILY_TURNOVER_SQL = """
SELECT card_num, CAST(date_of AS DATE) AS op_day, count(*) AS row_count,
       CAST(sum(amount) AS DECIMAL(38,2)) AS total,
       count(*) FILTER (WHERE d = 0) AS active_rows,
       CAST(coalesce(sum(amount) FILTER (WHERE d = 0), 0) AS DECIMAL(38,2)) AS active_total
FROM card_ledger WHERE card_num IS NOT NULL GROUP BY 1, 2"""

DEACTIVATED_ROWS_SUMMARY_SQL = """
SELECT card_num,
       count(*) FILTER (WHERE d = 0) AS active,
       count(*) FILTER (WHERE d = 1) AS deactivated,
       count(*) FILTER (WHERE d IS NULL OR d NOT IN (0, 1)) AS unknown,
       CAST(coalesce(sum(amount) FILTER (WHERE d = 0), 0) AS DECIMAL(38,2)) AS active_amount,
       CAST(coalesce(sum(amount) FILTER (WHERE d = 1), 0) AS DECIMAL(38,2)) AS deactivated_amount
FROM card_ledger GROUP BY card_num"""

LEDGER_REPEATED_IDS_SQL = """
SELECT id, count(*) AS row_count,
       count(DISTINCT struct_pack(date_of := date_of, card_num := card_num, d := d, amount := amount,
                                  loaded_at := loaded_at)) AS distinct_rows,
       count(DISTINCT card_num) AS cards
FROM card_ledger GROUP BY id HAVING count(*) > 1"""

LATE_LEDGER_ROWS_SQL = """
SELECT id, card_num, date_of, loaded_at, (epoch_us(loaded_at) - epoch_us(date_of)) // 1000000 AS delay_seconds
FROM card_ledger WHERE epoch_us(loaded_at) - epoch_us(date_of) > CAST(86400 AS BIGINT) * 1000000"""

LEDGER_CARDS_WITHOUT_WALLET_SQL = """
SELECT card_num, count(*) AS row_count, min(date_of) AS first_date, max(date_of) AS last_date
FROM card_ledger l
WHERE card_num IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wallets w WHERE w.card_num = l.card_num)
GROUP BY card_num"""

CARD_TRIP_SESSIONS_SQL = """
WITH active AS (
    SELECT card_num, date_of, amount,
           lag(date_of) OVER (PARTITION BY card_num ORDER BY date_of) AS prev
    FROM card_ledger WHERE d = 0 AND card_num IS NOT NULL
),
flagged AS (
    SELECT *, CASE WHEN prev IS NULL OR epoch_us(date_of) - epoch_us(prev) > CAST(3600 AS BIGINT) * 1000000 THEN 1 ELSE 0 END
           AS starts
    FROM active
),
numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY card_num ORDER BY date_of, starts DESC
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
    FROM flagged
)
SELECT card_num, min(date_of) AS session_start, max(date_of) AS session_end, count(*) AS row_count,
       CAST(sum(amount) AS DECIMAL(38,2)) AS total
FROM numbered GROUP BY card_num, session_no"""

APPROX_HEAVY_CARDS_SQL = """
SELECT card_num, count(*) AS rows_est FROM card_ledger WHERE card_num IS NOT NULL GROUP BY card_num
HAVING count(*) >= 0.01 * (SELECT count(*) FROM card_ledger WHERE card_num IS NOT NULL)"""

LEDGER_DISTINCT_ROWS_SQL = f"SELECT DISTINCT {_LEDGER} FROM card_ledger"

CARD_VELOCITY_SQL = """
WITH active AS (SELECT DISTINCT card_num, date_of, id FROM card_ledger WHERE d = 0 AND card_num IS NOT NULL),
fast AS (
    SELECT t.card_num, t.date_of, count(DISTINCT a.id) AS documents
    FROM (SELECT DISTINCT card_num, date_of FROM active) t
    JOIN active a ON a.card_num = t.card_num AND a.date_of BETWEEN t.date_of - INTERVAL 600 SECOND AND t.date_of
    GROUP BY 1, 2 HAVING count(DISTINCT a.id) >= 3
),
begun AS (
    SELECT *, CASE WHEN date_of <= lag(date_of) OVER (PARTITION BY card_num ORDER BY date_of) + INTERVAL 600 SECOND THEN 0 ELSE 1 END AS begins
    FROM fast
),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY card_num ORDER BY date_of) AS alert_no FROM begun)
SELECT card_num, min(date_of) AS alert_from, max(date_of) AS alert_to, max(documents) AS peak
FROM numbered GROUP BY card_num, alert_no"""

LEDGER_VERSION_DIFF_SQL = f"""
WITH restored AS ({RESTORE_LEDGER_ROWS_SQL}),
applied AS ({APPLY_DEACTIVATION_REQUESTS_SQL.replace('card_ledger', 'restored')})
SELECT {_LEDGER}, count(*) FILTER (WHERE side = 0) AS old_copies, count(*) FILTER (WHERE side = 1) AS new_copies
FROM (SELECT {_LEDGER}, 0 AS side FROM card_ledger UNION ALL SELECT {_LEDGER}, 1 FROM applied)
GROUP BY {_LEDGER} HAVING old_copies <> new_copies"""

EXACT_ACTIVE_CARDS_SQL = """
SELECT CAST(to_day - n + 1 AS DATE) AS from_day, to_day, (
    SELECT count(DISTINCT card_num) FROM card_ledger WHERE CAST(date_of AS DATE) BETWEEN to_day - n + 1 AND to_day) AS cards
FROM (SELECT DISTINCT CAST(date_of AS DATE) AS to_day FROM card_ledger), (VALUES (7), (30)) lengths(n)"""
