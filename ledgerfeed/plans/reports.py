"""Report jobs over feed operations, messages, wallets and holders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfeed.operators import holders as hold
from ledgerfeed.operators import reports as rep
from ledgerfeed.operators import statements
from ledgerfeed.operators import transfers
from ledgerfeed.plans.feed_sql import FILE_NAME_FIELDS_CTE, MATCH_KEYS_CTE, TYPED_OPERATIONS_CTE, with_ctes
from ledgerfeed.plans.feeds import CURRENT_OPERATIONS_SQL, current_operations, typed_operations
from ledgerfeed.schemas import FARE_TRAN_TYPE
from ledgerfeed.session import new_run_dir, write_and_read
from ledgerfeed.sources import tables

# SL-series fare charged per trip.
SL_FARE = 19.0

# Default cut-off of the dormancy report: the end of the data, 31 August 2017.
DORMANCY_CUTOFF = "2017-08-31 23:59:59"
DORMANCY_DAYS = 7


def wallet_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and total of operations per credit wallet and transaction type."""
    return rep.wallet_turnover(typed_operations(spark, data_dir))


def type_monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly count and amount per transaction type, with month subtotals and a grand total."""
    return rep.type_monthly_rollup(typed_operations(spark, data_dir), tables.tran_types(spark, data_dir))


def card_top_spenders(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per month, the ``k`` cards that paid the most in fares."""
    return rep.card_top_spenders(typed_operations(spark, data_dir), k)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amounts per transaction type."""
    return rep.amount_quantiles(typed_operations(spark, data_dir))


def wallet_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net position of every wallet: credited minus debited over all operations."""
    return rep.wallet_balances(typed_operations(spark, data_dir))


def wallet_daily_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily net movement and running closing balance of every wallet."""
    return rep.wallet_daily_balance(typed_operations(spark, data_dir))


def sl_fare_deviations(spark: SparkSession, data_dir: str, fare: float = SL_FARE) -> DataFrame:
    """Fare payments from SL-series wallets whose amount is not the SL fare."""
    return rep.sl_fare_deviations(typed_operations(spark, data_dir), tables.wallets(spark, data_dir), fare)


def sl_fare_by_holder(spark: SparkSession, data_dir: str, fare: float = SL_FARE) -> DataFrame:
    """Fares from SL-series wallets per holder and month, to find holders who pay the full fare."""
    return rep.sl_fare_by_holder(current_operations(spark, data_dir), tables.wallets(spark, data_dir), fare)


def fare_holder_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fare with its card holder's details as they were at the time of the trip."""
    return hold.fare_holders(current_operations(spark, data_dir), tables.wallets(spark, data_dir), tables.holders(spark, data_dir))


def merge_holders(spark: SparkSession, data_dir: str, wallets_dir: str | None = None) -> DataFrame:
    """One record per person, with the number of holder ids and wallets it takes over.

    Also writes the whole wallets table, each wallet under its person's id, to ``wallets_dir``.
    """
    holders = tables.holders(spark, data_dir)
    persons = write_and_read(hold.persons(holders), "persons")
    path = wallets_dir or new_run_dir(spark, "merged-wallets")
    hold.wallets_of_persons(tables.wallets(spark, data_dir), persons).write.parquet(path)
    owned = spark.read.parquet(path).groupBy(F.col("client_id").alias("holder_id")).agg(F.count("*").alias("wallets"))
    merged = hold.merged_holders(holders, persons).join(owned, "holder_id", "left").withColumn("wallets", F.coalesce("wallets", F.lit(0)))
    return merged.select("holder_id", "merged_ids", "full_name", "phone", "email", "birth_date", "created_at", "wallets")


def terminal_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily settlement statement per terminal, with corrections of earlier days."""
    return statements.terminal_statements(typed_operations(spark, data_dir), tables.feeds(spark, data_dir))


def open_items_ageing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, delivered operations still waiting for their ledger row, by age in days."""
    return statements.open_items(typed_operations(spark, data_dir), tables.feeds(spark, data_dir), tables.ledger(spark, data_dir))


def terminal_transfers(spark: SparkSession, data_dir: str, within_seconds: int = 5400) -> DataFrame:
    """How many travellers change from one terminal to another within a time, and how long they take."""
    return transfers.terminal_transfers(current_operations(spark, data_dir), tables.wallets(spark, data_dir), within_seconds)


def fare_revenue_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare count and amount per month and card series, to check the SL fare policy."""
    return rep.fare_revenue_by_series(typed_operations(spark, data_dir), tables.wallets(spark, data_dir))


def card_reissue_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reissued cards: ledger rows still under the old number, under the new one, and feed operations naming the old."""
    return rep.card_reissue_chains(
        typed_operations(spark, data_dir), tables.ledger(spark, data_dir), tables.wallets(spark, data_dir),
    )


def wallet_dormancy(spark: SparkSession, data_dir: str, cutoff: str = DORMANCY_CUTOFF,
                    idle_days: int = DORMANCY_DAYS) -> DataFrame:
    """Open wallets with no operation or ledger row in the ``idle_days`` before the cut-off."""
    return rep.wallet_dormancy(
        typed_operations(spark, data_dir), tables.ledger(spark, data_dir), tables.wallets(spark, data_dir),
        cutoff, idle_days,
    )


def repeated_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document numbers with more than one export message."""
    return rep.repeated_messages(tables.messages(spark, data_dir))


def turnover_forecast(spark: SparkSession, data_dir: str, horizon_days: int = 7) -> DataFrame:
    """Forecast of each type's daily operations and amount for the days after the data."""
    return rep.turnover_forecast(typed_operations(spark, data_dir), tables.tran_types(spark, data_dir), horizon_days)


def operation_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each operation scored by how unusual it is for its card, type and hour."""
    return rep.anomaly_scores(
        typed_operations(spark, data_dir), tables.ledger(spark, data_dir), tables.wallets(spark, data_dir),
    )


def holder_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current version of every card holder."""
    return hold.latest_versions(tables.holders(spark, data_dir))


def wallets_without_holder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wallets whose holder is missing or unknown."""
    return hold.wallets_without_holder(tables.wallets(spark, data_dir), tables.holders(spark, data_dir))


def holder_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holders linked, transitively, by a shared normalized phone or email."""
    return hold.duplicate_groups(tables.holders(spark, data_dir))


# DuckDB statements stating what the jobs above return, used by the tests.

_OPS = "file_name, tran_type, doc_no, value_date, credit_value, debit_wallet_no, credit_wallet_no"

WALLET_TURNOVER_SQL = with_ctes(TYPED_OPERATIONS_CTE, """
SELECT credit_wallet_no, tran_type, count(*) AS cnt, CAST(sum(credit_value) AS DECIMAL(38,2)) AS total
FROM typed_operations GROUP BY 1, 2""")

TYPE_MONTHLY_ROLLUP_SQL = with_ctes(TYPED_OPERATIONS_CTE, """
SELECT CASE WHEN grouping(op_month) = 1 THEN 'all' WHEN grouping(tran_type) = 1 THEN 'month' ELSE 'type' END
         AS grouping_level,
       op_month, tran_type,
       CASE WHEN grouping(op_month) = 0 AND grouping(tran_type) = 0
            THEN (SELECT code FROM tran_types t WHERE t.tran_type = g.tran_type) END AS code,
       count(*) AS cnt, CAST(sum(credit_value) AS DECIMAL(38,2)) AS total
FROM (SELECT *, CAST(date_trunc('month', value_date) AS DATE) AS op_month
      FROM typed_operations WHERE value_date IS NOT NULL) g
GROUP BY ROLLUP (op_month, tran_type)""")

CARD_TOP_SPENDERS_SQL = with_ctes(TYPED_OPERATIONS_CTE, f"""
SELECT op_month, CAST(spend_rank AS INTEGER) AS spend_rank, card, fares, total FROM (
    SELECT op_month, card, fares, total,
           row_number() OVER (PARTITION BY op_month ORDER BY total DESC, card ASC) AS spend_rank
    FROM (
        SELECT CAST(date_trunc('month', value_date) AS DATE) AS op_month, debit_wallet_no AS card,
               count(*) AS fares, CAST(sum(credit_value) AS DECIMAL(38,2)) AS total
        FROM typed_operations
        WHERE tran_type = '{FARE_TRAN_TYPE}' AND value_date IS NOT NULL AND debit_wallet_no IS NOT NULL
          AND credit_value IS NOT NULL
        GROUP BY 1, 2
    )
) WHERE spend_rank <= 10""")

_SIDES = TYPED_OPERATIONS_CTE + """,
sides AS (
    SELECT credit_wallet_no AS wallet_no, value_date, credit_value AS credited, 0 AS debited, 1 AS named
    FROM typed_operations WHERE credit_value IS NOT NULL AND credit_wallet_no IS NOT NULL
    UNION ALL
    SELECT debit_wallet_no, value_date, 0, credit_value,
           CASE WHEN debit_wallet_no IS NOT DISTINCT FROM credit_wallet_no THEN 0 ELSE 1 END
    FROM typed_operations WHERE credit_value IS NOT NULL AND debit_wallet_no IS NOT NULL
)"""

WALLET_BALANCES_SQL = with_ctes(_SIDES, """
SELECT wallet_no, sum(named) AS operations,
       CAST(sum(credited) AS DECIMAL(38,2)) AS credited, CAST(sum(debited) AS DECIMAL(38,2)) AS debited,
       CAST(sum(credited) - sum(debited) AS DECIMAL(38,2)) AS balance
FROM sides GROUP BY wallet_no""")

WALLET_DAILY_BALANCE_SQL = with_ctes(_SIDES, """
SELECT wallet_no, op_day, net,
       CAST(sum(net) OVER (PARTITION BY wallet_no ORDER BY op_day) AS DECIMAL(38,2)) AS closing
FROM (
    SELECT wallet_no, CAST(value_date AS DATE) AS op_day,
           CAST(sum(credited) - sum(debited) AS DECIMAL(38,2)) AS net
    FROM sides WHERE value_date IS NOT NULL GROUP BY 1, 2
)""")

SL_FARE_DEVIATIONS_SQL = with_ctes(TYPED_OPERATIONS_CTE, f"""
SELECT {', '.join('o.' + c for c in _OPS.split(', '))}, w.series
FROM typed_operations o JOIN wallets w ON w.wallet_no = o.debit_wallet_no
WHERE o.tran_type = '{FARE_TRAN_TYPE}'
  AND upper(regexp_replace(w.series, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g')) = 'SL'
  AND o.credit_value IS NOT NULL AND o.credit_value <> {SL_FARE}""")

REPEATED_MESSAGES_SQL = """
SELECT doc_no, count(*) AS messages, min(calc_date) AS first_calc, max(calc_date) AS last_calc
FROM export_messages GROUP BY doc_no HAVING count(*) > 1"""

HOLDER_LATEST_SQL = """
SELECT holder_id, full_name, phone, email, birth_date, created_at, updated_at FROM (
    SELECT *, row_number() OVER (
        PARTITION BY holder_id
        ORDER BY updated_at DESC, full_name DESC NULLS LAST, phone DESC NULLS LAST, email DESC NULLS LAST,
                 birth_date DESC NULLS LAST, created_at DESC NULLS LAST) AS rn
    FROM holders
) WHERE rn = 1"""

WALLETS_WITHOUT_HOLDER_SQL = """
SELECT wallet_no, client_id, CASE WHEN client_id IS NULL THEN 'no_client' ELSE 'unknown_client' END AS reason
FROM wallets w
WHERE client_id IS NULL OR NOT EXISTS (SELECT 1 FROM holders h WHERE h.holder_id = w.client_id)"""

HOLDER_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE links AS (
    SELECT DISTINCT holder_id, contact FROM (
        SELECT holder_id,
               'p:' || CASE WHEN length(dg) = 11 AND dg LIKE '8%' THEN '7' || substr(dg, 2)
                            WHEN length(dg) = 10 THEN '7' || dg ELSE dg END AS contact,
               dg
        FROM (SELECT holder_id, regexp_replace(phone, '[^0-9]', '', 'g') AS dg FROM holders)
        WHERE dg <> ''
        UNION ALL
        SELECT holder_id, 'e:' || em, em
        FROM (SELECT holder_id, lower(regexp_replace(email, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')) AS em FROM holders)
        WHERE em <> ''
    )
),
edges AS (
    SELECT DISTINCT a.holder_id AS src, b.holder_id AS dst FROM links a JOIN links b USING (contact)
),
reach(src, dst) AS (
    SELECT src, dst FROM edges
    UNION
    SELECT r.src, e.dst FROM reach r JOIN edges e ON r.dst = e.src
)
SELECT src AS holder_id, min(dst) AS group_id, count(DISTINCT dst) AS group_size
FROM reach GROUP BY src HAVING count(DISTINCT dst) >= 2"""

FARE_HOLDER_AS_OF_SQL = f"""
WITH fares AS (
    SELECT row_number() OVER () AS fare_no, o.doc_no, o.value_date, o.credit_value, o.debit_wallet_no, w.client_id AS holder_id
    FROM ({CURRENT_OPERATIONS_SQL}) o LEFT JOIN wallets w ON w.wallet_no = o.debit_wallet_no
    WHERE o.tran_type = '{FARE_TRAN_TYPE}' AND o.value_date IS NOT NULL AND o.debit_wallet_no IS NOT NULL
)
SELECT doc_no, value_date, credit_value, debit_wallet_no, f.holder_id, full_name, phone, email, birth_date
FROM fares f LEFT JOIN holders h ON h.holder_id = f.holder_id AND h.updated_at <= f.value_date
QUALIFY row_number() OVER (
    PARTITION BY fare_no ORDER BY updated_at DESC, full_name NULLS LAST, phone NULLS LAST, email NULLS LAST, birth_date NULLS LAST) = 1"""

FARE_REVENUE_BY_SERIES_SQL = with_ctes(TYPED_OPERATIONS_CTE, f"""
SELECT CAST(date_trunc('month', o.value_date) AS DATE) AS op_month,
       upper(regexp_replace(w.series, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g')) AS series,
       count(*) AS fares, CAST(sum(o.credit_value) AS DECIMAL(38,2)) AS total
FROM typed_operations o LEFT JOIN wallets w ON w.wallet_no = o.debit_wallet_no
WHERE o.tran_type = '{FARE_TRAN_TYPE}' AND o.value_date IS NOT NULL AND o.credit_value IS NOT NULL
GROUP BY 1, 2""")

SL_FARE_BY_HOLDER_SQL = f"""
SELECT w.client_id AS holder_id, CAST(date_trunc('month', o.value_date) AS DATE) AS op_month, count(*) AS fares,
       CAST(sum(o.credit_value) AS DECIMAL(38,2)) AS total, count(*) FILTER (o.credit_value > {SL_FARE}) AS full_fares,
       CAST(coalesce(sum(o.credit_value) FILTER (o.credit_value > {SL_FARE}), 0) AS DECIMAL(38,2)) AS full_total
FROM ({CURRENT_OPERATIONS_SQL}) o JOIN wallets w ON w.wallet_no = o.debit_wallet_no
WHERE o.tran_type = '{FARE_TRAN_TYPE}' AND o.value_date IS NOT NULL AND o.credit_value IS NOT NULL
  AND upper(regexp_replace(w.series, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g')) = 'SL'
GROUP BY 1, 2"""

CARD_REISSUE_CHAINS_SQL = with_ctes(TYPED_OPERATIONS_CTE, f"""
SELECT w.wallet_no, w.card_num,
       (SELECT count(*) FROM card_ledger l WHERE l.card_num = w.wallet_no) AS old_ledger_rows,
       (SELECT count(*) FROM card_ledger l WHERE l.card_num = w.card_num) AS new_ledger_rows,
       (SELECT count(*) FROM typed_operations o
         WHERE CASE WHEN o.tran_type = '{FARE_TRAN_TYPE}' THEN o.debit_wallet_no ELSE o.credit_wallet_no END
               = w.wallet_no) AS feed_operations,
       (SELECT max(date_of) FROM card_ledger l WHERE l.card_num = w.wallet_no) AS last_old_ledger_date
FROM wallets w WHERE w.wallet_no <> w.card_num""")

WALLET_DORMANCY_SQL = with_ctes(TYPED_OPERATIONS_CTE + f""",
sides AS (
    SELECT value_date, credit_wallet_no AS w FROM typed_operations WHERE credit_wallet_no IS NOT NULL
    UNION ALL
    SELECT value_date, debit_wallet_no FROM typed_operations WHERE debit_wallet_no IS NOT NULL
),
activity AS (
    SELECT w.wallet_no, w.card_num,
           (SELECT max(value_date) FROM sides s
             WHERE s.w = w.wallet_no AND s.value_date <= TIMESTAMP '{DORMANCY_CUTOFF}') AS last_operation,
           (SELECT max(date_of) FROM card_ledger l
             WHERE l.card_num = w.card_num AND l.date_of <= TIMESTAMP '{DORMANCY_CUTOFF}') AS last_ledger_row
    FROM wallets w
    WHERE w.created_at <= TIMESTAMP '{DORMANCY_CUTOFF}' - INTERVAL {DORMANCY_DAYS} DAY
      AND (w.closed_at IS NULL OR w.closed_at > TIMESTAMP '{DORMANCY_CUTOFF}')
)""", f"""
SELECT wallet_no, card_num, last_operation, last_ledger_row,
       CAST(date_diff('day', CAST(greatest(last_operation, last_ledger_row) AS DATE),
                      CAST(TIMESTAMP '{DORMANCY_CUTOFF}' AS DATE)) AS INTEGER) AS days_idle
FROM activity
WHERE greatest(last_operation, last_ledger_row) IS NULL
   OR greatest(last_operation, last_ledger_row) <= TIMESTAMP '{DORMANCY_CUTOFF}' - INTERVAL {DORMANCY_DAYS} DAY""")

MERGE_HOLDERS_SQL = f"""
WITH persons AS (
    SELECT DISTINCT h.holder_id, coalesce(g.group_id, h.holder_id) AS person
    FROM holders h LEFT JOIN ({HOLDER_DUPLICATE_GROUPS_SQL}) g ON g.holder_id = h.holder_id
),
versions AS (SELECT p.person, h.* FROM holders h JOIN persons p ON p.holder_id = h.holder_id)
SELECT person AS holder_id, count(DISTINCT holder_id) AS merged_ids,
       first(full_name ORDER BY updated_at DESC, holder_id, full_name) FILTER (regexp_matches(full_name, '\\S')) AS full_name,
       first(phone ORDER BY updated_at DESC, holder_id, phone) FILTER (regexp_matches(phone, '\\S')) AS phone,
       first(email ORDER BY updated_at DESC, holder_id, email) FILTER (regexp_matches(email, '\\S')) AS email,
       first(birth_date ORDER BY updated_at DESC, holder_id, birth_date) FILTER (birth_date IS NOT NULL) AS birth_date,
       min(created_at) AS created_at,
       (SELECT count(*) FROM wallets w JOIN persons q ON q.holder_id = w.client_id WHERE q.person = v.person) AS wallets
FROM versions v GROUP BY person"""

_ARRIVED_VERSIONS_CTE = TYPED_OPERATIONS_CTE + "," + FILE_NAME_FIELDS_CTE + """,
arrivals AS (SELECT file_name, CAST(min(received_at) AS DATE) AS arrived FROM ophist_feeds GROUP BY file_name),
report_days AS (SELECT DISTINCT arrived AS day FROM arrivals),
versions AS (
    SELECT o.*, a.arrived, n.exported_at,
           CASE WHEN doc_no IS NULL THEN struct_pack(a := tran_type, b := value_date, c := credit_value, d := debit_wallet_no, e := credit_wallet_no) END AS unnumbered
    FROM typed_operations o JOIN arrivals a USING (file_name) JOIN file_fields n USING (file_name)
)"""
_LATEST_FIRST = """exported_at DESC NULLS LAST, file_name DESC, tran_type NULLS LAST, value_date NULLS LAST,
             credit_value NULLS LAST, debit_wallet_no NULLS LAST, credit_wallet_no NULLS LAST"""

TERMINAL_SETTLEMENT_SQL = with_ctes(_ARRIVED_VERSIONS_CTE, f"""
, current AS (
    SELECT * FROM report_days JOIN versions ON arrived <= day
    QUALIFY row_number() OVER (PARTITION BY day, doc_no, unnumbered ORDER BY {_LATEST_FIRST}) = 1
),
states AS (
    SELECT day, CASE WHEN tran_type = '{FARE_TRAN_TYPE}' THEN credit_wallet_no ELSE debit_wallet_no END AS terminal_no,
           CAST(value_date AS DATE) AS op_day, count(*) AS n,
           sum(CASE WHEN tran_type = '{FARE_TRAN_TYPE}' THEN credit_value ELSE -credit_value END) AS net
    FROM current WHERE tran_type IS NOT NULL AND value_date IS NOT NULL AND credit_value IS NOT NULL
    GROUP BY ALL HAVING terminal_no IS NOT NULL
),
next_days AS (SELECT day, lead(day) OVER (ORDER BY day) AS next_day FROM report_days)
SELECT day AS statement_day, terminal_no, op_day, sum(n) AS operations, CAST(sum(net) AS DECIMAL(38,2)) AS net
FROM (
    SELECT * FROM states
    UNION ALL
    SELECT next_day, terminal_no, op_day, -n, -net FROM states JOIN next_days USING (day) WHERE next_day IS NOT NULL
)
GROUP BY ALL HAVING sum(n) <> 0 OR sum(net) <> 0""")

OPEN_ITEMS_AGEING_SQL = with_ctes(MATCH_KEYS_CTE + _ARRIVED_VERSIONS_CTE.removeprefix(TYPED_OPERATIONS_CTE), f"""
, items AS (
    SELECT *, min(arrived) OVER (PARTITION BY doc_no, unnumbered) AS first_arrived FROM versions
    QUALIFY row_number() OVER (PARTITION BY doc_no, unnumbered ORDER BY {_LATEST_FIRST}) = 1
),
settled AS (
    SELECT i.*, (
        SELECT CAST(min(l.loaded_at) AS DATE) FROM card_ledger l JOIN keyed_operations k
        ON l.date_of = k.value_date AND l.card_num = k.card_key AND l.id = k.base_id
        WHERE k.doc_no = i.doc_no AND k.file_name = i.file_name AND k.value_date = i.value_date
          AND k.tran_type IS NOT DISTINCT FROM i.tran_type
          AND k.debit_wallet_no IS NOT DISTINCT FROM i.debit_wallet_no AND k.credit_wallet_no IS NOT DISTINCT FROM i.credit_wallet_no
    ) AS settled_on
    FROM items i
)
SELECT day AS report_day, CAST(day - first_arrived AS INTEGER) AS age_days, count(*) AS open_items,
       CAST(coalesce(sum(credit_value), 0) AS DECIMAL(38,2)) AS open_amount
FROM report_days JOIN settled ON first_arrived <= day AND (settled_on IS NULL OR settled_on > day)
GROUP BY ALL""")

TERMINAL_TRANSFERS_SQL = f"""
WITH trips AS (
    SELECT credit_wallet_no AS terminal, debit_wallet_no AS card, value_date,
           lag(credit_wallet_no) OVER w AS from_terminal, lag(value_date) OVER w AS before
    FROM ({CURRENT_OPERATIONS_SQL}) o
    WHERE tran_type = '{FARE_TRAN_TYPE}' AND value_date IS NOT NULL AND debit_wallet_no IS NOT NULL AND credit_wallet_no IS NOT NULL
      AND debit_wallet_no NOT IN (SELECT wallet_no FROM wallets WHERE upper(trim(series)) = 'SRV')
    WINDOW w AS (PARTITION BY debit_wallet_no ORDER BY value_date, doc_no NULLS LAST, credit_wallet_no)
)
SELECT from_terminal, terminal AS to_terminal, count(*) AS transfers, count(DISTINCT card) AS cards,
       avg(date_diff('second', before, value_date)) AS avg_seconds
FROM trips WHERE date_diff('second', before, value_date) <= 5400 GROUP BY ALL"""
