"""Export jobs: stage messages and write the dated client, wallet and operation-history feeds.

A feed is written as an XML dataset in a folder named like the feed file
(``01_client_transport_14082017_235959.xml``); every part in it is a
complete document with root ``LIST``. Writes go under a new run folder in
the shared checkpoint folder unless ``out_dir`` is given.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerfeed.functions import naming
from ledgerfeed.operators import export as exp
from ledgerfeed.schemas import AMOUNT
from ledgerfeed.session import cut_lineage, new_run_dir, write_and_read
from ledgerfeed.sources import feeds as feed_src
from ledgerfeed.sources import tables, xml_files
from ledgerfeed.sources.runs import latest_runs, new_run_id, read_runs, read_written
from ledgerfeed.sources.writes import clustered_for_write

# Default run: the export of 15 August 2017, whose cut-off is 14 August 23:59:59.
DEFAULT_RUN_DAY = "2017-08-15"
DEFAULT_CUTOFF = "2017-08-14 23:59:59"
# Default run days of a catch-up: the last week of the data.
DEFAULT_SPAN = ("2017-08-26", "2017-09-01")
SL_FARE = 19.0

# Record element of each feed.
CLIENT_ROW = "CLIENT"
WALLET_ROW = "WALLET"
OPHIST_ROW = "OPER"

MARKER_SCHEMA = T.StructType([
    T.StructField("feed", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("row_count", T.LongType()),
])

STAGED_SCHEMA = T.StructType([
    T.StructField("doc_no", T.StringType()),
    T.StructField("calc_date", T.TimestampNTZType()),
    T.StructField("value_date", T.TimestampNTZType()),
    T.StructField("card_num", T.StringType()),
    T.StructField("credit_value", AMOUNT),
])
# A run counts once its marker is there: one row per feed, or one without a feed if it only staged messages.
COMMIT_SCHEMA = T.StructType([T.StructField("calc_date", T.TimestampNTZType()), *MARKER_SCHEMA.fields])


def cutoff_for_run(run_day: str) -> str:
    """'yyyy-MM-dd HH:mm:ss' of the cut-off of a run day: the day before at 23:59:59."""
    day = datetime.strptime(run_day, "%Y-%m-%d")
    return (day - timedelta(seconds=1)).strftime("%Y-%m-%d %H:%M:%S")


def feed_file_name(kind: str, cutoff: str) -> str:
    """'<kind>_transport_<ddMMyyyy_HHmmss>.xml' for a cut-off 'yyyy-MM-dd HH:mm:ss'."""
    stamp = datetime.strptime(cutoff, "%Y-%m-%d %H:%M:%S").strftime("%d%m%Y_%H%M%S")
    return f"{kind}_transport_{stamp}.xml"


def _upper_elements(records: DataFrame) -> DataFrame:
    return records.select(*[F.col(c).alias(c.upper()) for c in records.columns])


def write_feed(records: DataFrame, path: str, row_tag: str) -> int:
    """Write feed records as an XML dataset at ``path``; write nothing when there are none.

    The records are checkpointed first so the count and the write share one
    computation. Returns the number of records.
    """
    fixed = cut_lineage(records)
    n = fixed.count()
    if n:
        xml_files.write_xml(fixed, path, row_tag=row_tag)
    return n


def read_ophist_feed(spark: SparkSession, path: str, file_name: str) -> DataFrame:
    """Records of a written operation-history feed as element texts, tagged with the feed's name."""
    docs = spark.read.format("binaryFile").load(path).select(
        F.lit(file_name).alias("file_name"), F.col("content").cast("string").alias("payload"),
    )
    recs = feed_src.records(feed_src.shred(docs))
    return recs.select(*exp.OPHIST_COLUMNS)


def export_clients(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF,
                   out_dir: str | None = None) -> DataFrame:
    """Client feed for a cut-off: latest holder versions known by then; returns the records."""
    out = out_dir or new_run_dir(spark, "export-clients")
    recs = cut_lineage(exp.client_records(tables.holders(spark, data_dir), cutoff))
    write_feed(_upper_elements(recs), f"{out}/{feed_file_name(naming.CLIENT_FEED, cutoff)}", CLIENT_ROW)
    return recs


def export_clients_delta(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF,
                         out_dir: str | None = None) -> DataFrame:
    """Client records new or changed since the previous day's cut-off; written as a delta feed."""
    out = out_dir or new_run_dir(spark, "export-clients-delta")
    recs = cut_lineage(exp.client_delta(tables.holders(spark, data_dir), cutoff))
    name = feed_file_name(naming.CLIENT_FEED, cutoff).replace(".xml", "_delta.xml")
    write_feed(_upper_elements(recs), f"{out}/{name}", CLIENT_ROW)
    return recs


def export_wallets(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF,
                   out_dir: str | None = None) -> DataFrame:
    """Wallet feed for a cut-off: wallets open at that time; returns the records."""
    out = out_dir or new_run_dir(spark, "export-wallets")
    recs = cut_lineage(exp.wallet_records(tables.wallets(spark, data_dir), cutoff))
    write_feed(_upper_elements(recs), f"{out}/{feed_file_name(naming.WALLET_FEED, cutoff)}", WALLET_ROW)
    return recs


def _write_ophist(spark: SparkSession, messages: DataFrame, cutoff: str, out: str) -> tuple[str, int]:
    name = feed_file_name(naming.OPHIST_FEED, cutoff)
    recs = exp.operation_records(messages, cutoff).drop("file_name")
    n = write_feed(exp.feed_elements(recs), f"{out}/{name}", OPHIST_ROW)
    return name, n


def export_operations(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF,
                      out_dir: str | None = None) -> DataFrame:
    """Operation-history feed of one run; returns the records as read back from the written feed."""
    out = out_dir or new_run_dir(spark, "export-operations")
    name, n = _write_ophist(spark, tables.messages(spark, data_dir), cutoff, out)
    if n == 0:
        return spark.createDataFrame([], exp.operation_records(tables.messages(spark, data_dir)).schema)
    return read_ophist_feed(spark, f"{out}/{name}", name)


def export_history_backfill(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Re-create the operation-history feed of every cut-off in the message table.

    One folder per cut-off, written with dynamic partition overwrite, so a
    rerun replaces each cut-off's feed and never duplicates it. Returns the
    records read back from the written feeds.
    """
    out = out_dir or new_run_dir(spark, "export-history")
    recs = clustered_for_write(
        exp.feed_elements(exp.operation_records(tables.messages(spark, data_dir))), "file_name", "DOCNO",
    )
    (
        recs.write.format("xml").option("rootTag", xml_files.ROOT_TAG).option("rowTag", OPHIST_ROW)
        .option("maxRecordsPerFile", xml_files.DOCUMENT_RECORDS).option("partitionOverwriteMode", "dynamic").mode("overwrite").partitionBy("file_name").save(out)
    )
    docs = spark.read.format("binaryFile").load(out).select(
        "file_name", F.col("content").cast("string").alias("payload"),
    )
    return feed_src.records(feed_src.shred(docs)).select(*exp.OPHIST_COLUMNS)


def committed_messages(spark: SparkSession, out: str, but: str | None = None) -> DataFrame:
    """Staged messages of committed runs, of each cut-off the latest, leaving out the cut-off ``but``."""
    latest = latest_runs(read_runs(spark, f"{out}/markers", COMMIT_SCHEMA), "calc_date")
    if but is not None:
        latest = latest.where(F.col("calc_date") != F.lit(but).cast("timestamp_ntz"))
    return read_runs(spark, f"{out}/staged_messages", STAGED_SCHEMA).join(latest, ["run_id", "calc_date"], "left_semi")


def _stage(spark: SparkSession, data_dir: str, cutoff: str, fare: float, out: str, run_id: str,
           due: DataFrame | None = None) -> DataFrame:
    """Write the messages of a run; they count only once the run is committed.

    ``due`` may hold the ledger rows that the stored messages don't cover, to spare reading both again.
    """
    messaged = committed_messages(spark, out, but=cutoff).select("doc_no")
    if due is None:
        due, messaged = tables.ledger(spark, data_dir), messaged.unionByName(tables.messages(spark, data_dir).select("doc_no"))
    staged = exp.stage_messages(due, messaged, tables.wallets(spark, data_dir), cutoff, fare)
    staged.write.parquet(f"{out}/staged_messages/run_id={run_id}")
    return read_written(spark, f"{out}/staged_messages/run_id={run_id}", STAGED_SCHEMA)


def _commit(spark: SparkSession, cutoff: str, out: str, run_id: str, feeds: list[tuple[str | None, str | None, int | None]]) -> DataFrame:
    """Write the marker of a run as one small file, so that it is there as a whole or not at all."""
    marker = spark.createDataFrame(feeds, MARKER_SCHEMA).withColumn("calc_date", F.lit(cutoff).cast("timestamp_ntz"))
    marker.coalesce(1).write.parquet(f"{out}/markers/run_id={run_id}")
    return read_written(spark, f"{out}/markers/run_id={run_id}", MARKER_SCHEMA)


def stage_messages(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF, fare: float = SL_FARE,
                   out_dir: str | None = None) -> DataFrame:
    """Stage messages for a cut-off and append them to the message table in ``out_dir``; returns the staged rows.

    The table lasts between runs: documents messaged by other cut-offs are left out, and staging a
    cut-off again takes the place of its earlier messages.
    """
    out, run_id = out_dir or new_run_dir(spark, "stage-messages"), new_run_id()
    staged = _stage(spark, data_dir, cutoff, fare, out, run_id)
    _commit(spark, cutoff, out, run_id, [(None, None, None)])
    return staged


def daily_export(spark: SparkSession, data_dir: str, run_day: str = DEFAULT_RUN_DAY, fare: float = SL_FARE,
                 out_dir: str | None = None) -> DataFrame:
    """The daily batch: stage messages, write client, wallet and operation-history feeds, then the marker.

    Feeds lie in the run's own folder, ``runs/<run id>``, and the marker (feed, file_name, row_count) in
    ``markers``. It is written only after all three feeds; any failure raises before it, and the run's messages
    then don't count, so that it can simply be run again. Staged messages join the
    operation-history feed with their card as the credit wallet.
    """
    return _export_day(spark, data_dir, run_day, fare, out_dir or new_run_dir(spark, "daily-export"))


def _export_day(spark: SparkSession, data_dir: str, run_day: str, fare: float, out: str, due: DataFrame | None = None) -> DataFrame:
    run_id = new_run_id()
    cutoff, run = cutoff_for_run(run_day), f"{out}/runs/{run_id}"
    staged = _stage(spark, data_dir, cutoff, fare, out, run_id, due)
    messages = tables.messages(spark, data_dir).unionByName(
        staged.select(
            F.lit(None).cast("bigint").alias("msg_id"), "doc_no", "calc_date", "value_date", "credit_value",
            F.lit(None).cast("string").alias("tran_type"),
            F.lit(None).cast("string").alias("debit_wallet_no"),
            F.col("card_num").alias("credit_wallet_no"),
        )
    )
    counts = []
    clients = exp.client_records(tables.holders(spark, data_dir), cutoff)
    name = feed_file_name(naming.CLIENT_FEED, cutoff)
    counts.append(("client", name, write_feed(_upper_elements(clients), f"{run}/feeds/{name}", CLIENT_ROW)))
    wallets = exp.wallet_records(tables.wallets(spark, data_dir), cutoff)
    name = feed_file_name(naming.WALLET_FEED, cutoff)
    counts.append(("wallet", name, write_feed(_upper_elements(wallets), f"{run}/feeds/{name}", WALLET_ROW)))
    name, n = _write_ophist(spark, messages, cutoff, f"{run}/feeds")
    counts.append(("ophist", name, n))
    return _commit(spark, cutoff, out, run_id, counts)


def export_catch_up(spark: SparkSession, data_dir: str, first_day: str = DEFAULT_SPAN[0], last_day: str = DEFAULT_SPAN[1],
                    fare: float = SL_FARE, out_dir: str | None = None) -> DataFrame:
    """Run every daily export of a span of run days that has no marker yet in ``out_dir``, oldest first.

    All days share the message table in ``out_dir``, so a ledger id is messaged once. If a day fails, the error is
    raised and nothing of that day counts; starting again goes on from there. Returns the messages of all days
    of the span with their ``run_day``.
    """
    out = out_dir or new_run_dir(spark, "export-catch-up")
    first, last = (datetime.strptime(d, "%Y-%m-%d") for d in (first_day, last_day))
    days = [f"{first + timedelta(days=i):%Y-%m-%d}" for i in range((last - first).days + 1)]
    markers = read_runs(spark, f"{out}/markers", COMMIT_SCHEMA)
    exported = markers.where(F.col("feed").isNotNull()).join(latest_runs(markers, "calc_date"), ["run_id", "calc_date"], "left_semi")
    done = {f"{r[0]:%Y-%m-%d %H:%M:%S}" for r in exported.select("calc_date").distinct().collect()}  # a row for each day
    open_days = [d for d in days if cutoff_for_run(d) not in done]
    if open_days:
        uncovered = exp.uncovered_rows(tables.ledger(spark, data_dir), tables.messages(spark, data_dir), cutoff_for_run(open_days[-1]))
        due = write_and_read(uncovered, "rows-to-message")
        for day in open_days:
            _export_day(spark, data_dir, day, fare, out, due)
    cutoffs = [F.lit(cutoff_for_run(d)).cast("timestamp_ntz") for d in days]
    created = committed_messages(spark, out).where(F.col("calc_date").isin(cutoffs))
    return created.select(F.date_add(F.to_date("calc_date"), 1).alias("run_day"), *STAGED_SCHEMA.names)


def stale_export_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export messages whose ledger rows are missing or have since been soft-deleted, to tell the receiver."""
    return exp.stale_messages(tables.messages(spark, data_dir), tables.ledger(spark, data_dir))


# DuckDB statements stating what the jobs above return, used by the tests.

_TRIM = "regexp_replace({x}, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g')"


def _clients_sql(cutoff: str) -> str:
    return f"""
    SELECT holder_id AS client_id, {_TRIM.format(x='full_name')} AS name, phone, email,
           strftime(birth_date, '%d.%m.%Y') AS birth_date, strftime(created_at, '%d.%m.%Y %H:%M:%S') AS created
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY holder_id
            ORDER BY updated_at DESC, full_name DESC NULLS LAST, phone DESC NULLS LAST, email DESC NULLS LAST,
                     birth_date DESC NULLS LAST, created_at DESC NULLS LAST) AS rn
        FROM holders WHERE updated_at <= TIMESTAMP '{cutoff}'
    ) WHERE rn = 1"""


def _ophist_sql(where: str) -> str:
    return f"""
    SELECT '03_ophist_transport_' || strftime(calc_date, '%d%m%Y_%H%M%S') || '.xml' AS file_name, doc_no,
           strftime(value_date, '%d.%m.%Y %H:%M:%S') AS value_date, CAST(credit_value AS VARCHAR) AS credit_value,
           tran_type, debit_wallet_no, credit_wallet_no
    FROM export_messages {where}"""


EXPORT_CLIENTS_SQL = _clients_sql(DEFAULT_CUTOFF)

_PREVIOUS_CUTOFF = (datetime.strptime(DEFAULT_CUTOFF, "%Y-%m-%d %H:%M:%S") - timedelta(days=1)).strftime(
    "%Y-%m-%d %H:%M:%S"
)

EXPORT_CLIENTS_DELTA_SQL = f"""
WITH x AS ({_clients_sql(DEFAULT_CUTOFF)}), y AS ({_clients_sql(_PREVIOUS_CUTOFF)})
SELECT x.*, CASE WHEN y.client_id IS NULL THEN 'new' ELSE 'changed' END AS change_kind
FROM x LEFT JOIN y ON x.client_id = y.client_id
WHERE y.client_id IS NULL OR x.name IS DISTINCT FROM y.name OR x.phone IS DISTINCT FROM y.phone
   OR x.email IS DISTINCT FROM y.email OR x.birth_date IS DISTINCT FROM y.birth_date
   OR x.created IS DISTINCT FROM y.created"""

EXPORT_WALLETS_SQL = f"""
SELECT wallet_no, card_num, client_id, upper({_TRIM.format(x='series')}) AS series,
       strftime(created_at, '%d.%m.%Y %H:%M:%S') AS created
FROM wallets
WHERE created_at <= TIMESTAMP '{DEFAULT_CUTOFF}' AND (closed_at IS NULL OR closed_at > TIMESTAMP '{DEFAULT_CUTOFF}')"""

EXPORT_OPERATIONS_SQL = _ophist_sql(f"WHERE calc_date = TIMESTAMP '{DEFAULT_CUTOFF}'")

EXPORT_HISTORY_BACKFILL_SQL = _ophist_sql("")

_STAGED = f"""
    SELECT DISTINCT l.id, l.date_of, l.card_num, l.amount FROM card_ledger l
    WHERE l.d = 0 AND l.date_of <= TIMESTAMP '{{cutoff}}' AND l.card_num IS NOT NULL
      AND l.id NOT IN (
        SELECT TRY_CAST(b AS BIGINT) FROM (
            SELECT CASE WHEN contains(doc_no, '_') THEN substr(doc_no, 1, length(doc_no) - 2) ELSE doc_no END AS b
            FROM export_messages)
        WHERE regexp_matches(b, '^[+-]?[0-9]+$') AND TRY_CAST(b AS BIGINT) IS NOT NULL)"""


def _stage_sql(cutoff: str) -> str:
    return f"""
    SELECT CAST(s.id AS VARCHAR) AS doc_no, TIMESTAMP '{cutoff}' AS calc_date, s.date_of AS value_date, s.card_num,
           CAST(CASE WHEN EXISTS (
                    SELECT 1 FROM wallets w
                    WHERE w.card_num = s.card_num AND upper({_TRIM.format(x='w.series')}) = 'SL')
                THEN {SL_FARE} ELSE s.amount END AS DECIMAL(18,2)) AS credit_value
    FROM ({_STAGED.format(cutoff=cutoff)}) s"""


STAGE_MESSAGES_SQL = _stage_sql(DEFAULT_CUTOFF)

# A ledger id is messaged by the first run that finds it, with the rows that it has by then.
EXPORT_CATCH_UP_SQL = f"""
WITH due AS (
    SELECT *, greatest(CAST(date_of AS DATE) + 1, DATE '{DEFAULT_SPAN[0]}') AS run_day
    FROM ({_STAGED.format(cutoff=cutoff_for_run(DEFAULT_SPAN[1]))})
)
SELECT CAST(run_day AS DATE) AS run_day, CAST(id AS VARCHAR) AS doc_no,
       CAST(run_day AS TIMESTAMP) - INTERVAL 1 SECOND AS calc_date, date_of AS value_date, card_num,
       CAST(CASE WHEN card_num IN (SELECT card_num FROM wallets WHERE upper({_TRIM.format(x='series')}) = 'SL')
            THEN {SL_FARE} ELSE amount END AS DECIMAL(18,2)) AS credit_value
FROM due QUALIFY run_day = min(run_day) OVER (PARTITION BY id)"""

STALE_EXPORT_MESSAGES_SQL = """
WITH keyed AS (
    SELECT *, CASE WHEN contains(doc_no, '_') THEN substr(doc_no, 1, length(doc_no) - 2) ELSE doc_no END AS base
    FROM export_messages
), counted AS (
    SELECT k.msg_id, count(l.id) AS ledger_rows, count(*) FILTER (WHERE l.id IS NOT NULL AND l.d IS DISTINCT FROM 1) AS live
    FROM keyed k LEFT JOIN card_ledger l
      ON l.id = CASE WHEN regexp_matches(k.base, '^[+-]?[0-9]+$') THEN TRY_CAST(k.base AS BIGINT) END
    GROUP BY k.msg_id
)
SELECT msg_id, doc_no, calc_date, value_date, credit_value,
       CASE WHEN ledger_rows = 0 THEN 'missing' ELSE 'deactivated' END AS state
FROM export_messages JOIN counted USING (msg_id) WHERE live = 0"""

_RUN_CUTOFF = cutoff_for_run(DEFAULT_RUN_DAY)

DAILY_EXPORT_SQL = f"""
SELECT 'client' AS feed, '{feed_file_name(naming.CLIENT_FEED, _RUN_CUTOFF)}' AS file_name,
       (SELECT count(*) FROM ({_clients_sql(_RUN_CUTOFF)})) AS row_count
UNION ALL
SELECT 'wallet', '{feed_file_name(naming.WALLET_FEED, _RUN_CUTOFF)}',
       (SELECT count(*) FROM wallets WHERE created_at <= TIMESTAMP '{_RUN_CUTOFF}'
          AND (closed_at IS NULL OR closed_at > TIMESTAMP '{_RUN_CUTOFF}'))
UNION ALL
SELECT 'ophist', '{feed_file_name(naming.OPHIST_FEED, _RUN_CUTOFF)}',
       (SELECT count(*) FROM export_messages WHERE calc_date = TIMESTAMP '{_RUN_CUTOFF}')
       + (SELECT count(*) FROM ({_stage_sql(_RUN_CUTOFF)}))"""
