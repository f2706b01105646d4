"""Feed jobs: parse delivered feed files and report on them.

Every job reads the ``ophist_feeds`` table of a folder (one row per delivery,
payload holding the whole XML document) and parses each distinct file once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfeed.functions import naming
from ledgerfeed.operators import feed_quality as fq
from ledgerfeed.plans.feed_sql import (
    FILE_NAME_FIELDS_CTE, SHREDDED_FEEDS_SQL, TIME_PATTERN_SQL, TYPED_OPERATIONS_CTE, with_ctes,
)
from ledgerfeed.schemas import FARE_TRAN_TYPE, OPERATION_COLUMNS
from ledgerfeed.session import cut_lineage, new_run_dir, write_and_read
from ledgerfeed.sources import feeds as feed_src
from ledgerfeed.sources import salvage, tables, xml_files
from ledgerfeed.sources.writes import clustered_for_write

# Wallet of the default wallet lookup.
DEFAULT_LOOKUP_WALLET = "MN000001"


def typed_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed operation per good OPER record of every distinct, good feed file."""
    return feed_src.typed_operations(tables.feeds(spark, data_dir))


def xml_shred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw element texts of every OPER record, repeated-element records included."""
    return feed_src.raw_records(feed_src.shred_feeds(tables.feeds(spark, data_dir)))


def union_feeds(spark: SparkSession, data_dir: str, file_names: Sequence[str] | None = None) -> DataFrame:
    """Typed operations of the listed files (all files by default), repeats kept.

    The name filter is applied to the feeds table before parsing, so unlisted
    files are neither shuffled nor parsed.
    """
    feeds = tables.feeds(spark, data_dir)
    if file_names is not None:
        feeds = feeds.where(F.col("file_name").isin(list(file_names)))
    return feed_src.typed_operations(feeds)


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed files delivered more than once under the same name."""
    return fq.redelivered_files(tables.feeds(spark, data_dir))


def feed_export_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: delay from cut-off to export and from export to first arrival (names only)."""
    return fq.export_lag(tables.feeds(spark, data_dir))


def feed_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue of delivered files: name fields, arrivals, well-formedness and record count."""
    feeds = tables.feeds(spark, data_dir)
    return fq.file_manifest(feeds, feed_src.shred_feeds(feeds))


def feed_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed file, counts of each kind of record defect."""
    return fq.validation_report(feed_src.shred_feeds(tables.feeds(spark, data_dir)))


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files that cannot be read and records that cannot be loaded, with their reasons."""
    return fq.quarantine(feed_src.shred_feeds(tables.feeds(spark, data_dir), with_raw=True))


def feed_repair(spark: SparkSession, data_dir: str, unreadable_dir: str | None = None) -> DataFrame:
    """Operations recovered from damaged files and records, each with the repair that it needed first.

    Also writes the list of files and records that stay unreadable, with their reasons, to ``unreadable_dir``.
    """
    damaged = write_and_read(salvage.damaged_records(tables.feeds(spark, data_dir)), "damaged-records")
    salvage.unreadable(damaged).write.parquet(unreadable_dir or new_run_dir(spark, "unreadable"))
    return salvage.repaired_operations(damaged)


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document numbers carried by more than one operation, with how often and in which files."""
    return fq.duplicate_documents(typed_operations(spark, data_dir))


def late_feed_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operations delivered in a file for a later business day than the day they happened."""
    return fq.late_operations(typed_operations(spark, data_dir))


def current_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current version of every operation over all delivered feeds."""
    return fq.current_operations(typed_operations(spark, data_dir))


def wallet_lookup(spark: SparkSession, data_dir: str, tran_type: str = FARE_TRAN_TYPE,
                  credit_wallet: str = DEFAULT_LOOKUP_WALLET, business_day: str | None = None) -> DataFrame:
    """Operations of one type credited to one wallet, optionally from one business day's files.

    ``business_day`` is 'yyyy-MM-dd'; the day filter is on the file name, so
    only that day's files are parsed.
    """
    feeds = tables.feeds(spark, data_dir)
    if business_day is not None:
        feeds = feeds.where(naming.ophist_business_day("file_name") == F.lit(business_day).cast("date"))
    return fq.wallet_lookup(feed_src.shred_feeds(feeds), tran_type, credit_wallet)


def feed_partitions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write operations as XML into one folder per day of value_date, named like a daily feed.

    Returns, per day, the folder's feed name and the number of operations read
    back from what was written.
    """
    out = out_dir or new_run_dir(spark, "feed-partitions")
    ops = cut_lineage(typed_operations(spark, data_dir)).withColumn(
        "feed_file", naming.daily_file_name(F.to_date("value_date")),
    )
    recs = xml_files.operation_records(ops).select("feed_file", "file_name", "DOCNO", "VALUEDATE", "CREDITVALUE",
                                                   "TRANTYPE", "DEBITWALLETNO", "CREDITWALLETNO")
    xml_files.write_xml(clustered_for_write(recs, "feed_file", "DOCNO", "file_name"), out, partition_by=["feed_file"])
    written = xml_files.read_feed_partitions(spark, out, "feed_file")
    return written.groupBy(
        F.to_date("value_date").alias("op_day"), F.col("file_name"),
    ).agg(F.count(F.lit(1)).alias("row_count"))


def xml_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write operations as one XML feed per file name, then read them back with the feed parser."""
    out = out_dir or new_run_dir(spark, "xml-roundtrip")
    xml_files.write_feed_per_file(typed_operations(spark, data_dir), out)
    return xml_files.read_feed_partitions(spark, out, "file_name").select(*OPERATION_COLUMNS)


# DuckDB statements stating what the jobs above return, used by the tests.

_OPS = "file_name, tran_type, doc_no, value_date, credit_value, debit_wallet_no, credit_wallet_no"

TYPED_OPERATIONS_SQL = with_ctes(TYPED_OPERATIONS_CTE, f"SELECT {_OPS} FROM typed_operations")

XML_SHRED_SQL = with_ctes(SHREDDED_FEEDS_SQL, """
SELECT file_name, oper_no, doc_no, value_date, credit_value, tran_type, debit_wallet_no, credit_wallet_no, repeated
FROM raw_records""")

UNION_FEEDS_SQL = TYPED_OPERATIONS_SQL

XML_ROUNDTRIP_SQL = TYPED_OPERATIONS_SQL

XML_FEED_SCAN_SQL = TYPED_OPERATIONS_SQL

REDELIVERED_FILES_SQL = """
SELECT file_name, count(*) AS deliveries, min(received_at) AS first_received, max(received_at) AS last_received
FROM ophist_feeds GROUP BY file_name HAVING count(*) > 1
"""

FEED_FILE_MANIFEST_SQL = with_ctes(SHREDDED_FEEDS_SQL + "," + FILE_NAME_FIELDS_CTE, """
SELECT f.file_name, n.kind, CAST(n.cutoff AS DATE) AS business_day, n.cutoff, n.exported_at,
       d.received_at, d.deliveries, s.status = 'ok' AS well_formed,
       CASE WHEN s.status = 'ok' THEN CAST(len(b.blocks) AS BIGINT) END AS records
FROM file_names f
JOIN file_fields n USING (file_name)
JOIN (SELECT file_name, min(received_at) AS received_at, count(*) AS deliveries
      FROM ophist_feeds GROUP BY file_name) d USING (file_name)
JOIN feed_status s USING (file_name)
LEFT JOIN feed_blocks b USING (file_name)""")

_VALIDATION_FLAGS = TYPED_OPERATIONS_CTE + f""",
record_flags AS (
    SELECT r.file_name, r.oper_no, r.repeated, r.doc_no,
           (r.doc_no IS NULL OR r.value_date IS NULL OR r.credit_value IS NULL OR r.tran_type IS NULL
            OR r.debit_wallet_no IS NULL OR r.credit_wallet_no IS NULL) AS missing,
           (r.value_date IS NOT NULL AND t.value_date IS NULL) AS bad_date,
           (r.credit_value IS NOT NULL AND t.credit_value IS NULL) AS bad_amount
    FROM raw_records r
    LEFT JOIN (
        SELECT file_name, oper_no, value_date, credit_value FROM (
            SELECT file_name, oper_no,
                   CASE WHEN regexp_matches(value_date, {TIME_PATTERN_SQL})
                         AND CAST(coalesce(nullif(vd.ss, ''), '0') AS INTEGER) < 60
                        THEN try_strptime(printf('%02d.%02d.%04d %02d:%02d:%02d',
                               CAST(vd.d AS INTEGER), CAST(vd.m AS INTEGER), CAST(vd.y AS INTEGER),
                               CAST(coalesce(nullif(vd.hh, ''), '0') AS INTEGER),
                               CAST(coalesce(nullif(vd.mi, ''), '0') AS INTEGER),
                               CAST(coalesce(nullif(vd.ss, ''), '0') AS INTEGER)), '%d.%m.%Y %H:%M:%S')
                   END AS value_date,
                   CASE WHEN regexp_matches(credit_value, '^-?([0-9]{{1,16}}(\\.[0-9]{{1,2}})?|\\.[0-9]{{1,2}})$')
                        THEN 1 END AS credit_value
            FROM (SELECT *, regexp_extract(value_date, {TIME_PATTERN_SQL}, ['d', 'm', 'y', 'hh', 'mi', 'ss']) AS vd
                  FROM raw_records)
        )
    ) t USING (file_name, oper_no)
)"""

FEED_VALIDATION_REPORT_SQL = with_ctes(_VALIDATION_FLAGS, """
SELECT s.file_name, s.status = 'ok' AS well_formed,
       CASE WHEN s.status = 'ok' THEN CAST(len(b.blocks) AS BIGINT) END AS records,
       CASE WHEN s.status = 'ok' THEN count(r.oper_no) FILTER (WHERE r.repeated) END AS repeated,
       CASE WHEN s.status = 'ok' THEN count(r.oper_no) FILTER (WHERE NOT r.repeated AND r.missing) END AS missing,
       CASE WHEN s.status = 'ok' THEN count(r.oper_no) FILTER (WHERE NOT r.repeated AND r.bad_date) END AS bad_date,
       CASE WHEN s.status = 'ok' THEN count(r.oper_no) FILTER (WHERE NOT r.repeated AND r.bad_amount) END
         AS bad_amount
FROM feed_status s
LEFT JOIN feed_blocks b USING (file_name)
LEFT JOIN record_flags r USING (file_name)
GROUP BY s.file_name, s.status, b.blocks""")

QUARANTINE_KEYS_SQL = with_ctes(_VALIDATION_FLAGS, """
SELECT file_name, CAST(NULL AS INTEGER) AS oper_no, status AS reason FROM feed_status WHERE status <> 'ok'
UNION ALL
SELECT file_name, oper_no,
       CASE WHEN repeated THEN 'repeated_element' WHEN bad_date THEN 'bad_date'
            WHEN bad_amount THEN 'bad_amount' WHEN doc_no IS NULL THEN 'missing_doc_no' END AS reason
FROM record_flags
WHERE repeated OR bad_date OR bad_amount OR doc_no IS NULL""")

DUPLICATE_DOCUMENTS_SQL = with_ctes(TYPED_OPERATIONS_CTE, """
SELECT doc_no, count(*) AS occurrences, count(DISTINCT file_name) AS files,
       min(file_name) AS first_file, max(file_name) AS last_file
FROM typed_operations WHERE doc_no IS NOT NULL GROUP BY doc_no HAVING count(*) > 1""")

LATE_FEED_OPERATIONS_SQL = with_ctes(TYPED_OPERATIONS_CTE + "," + FILE_NAME_FIELDS_CTE, """
SELECT o.file_name, o.doc_no, o.value_date, CAST(n.cutoff AS DATE) AS business_day,
       CAST(date_diff('day', CAST(o.value_date AS DATE), CAST(n.cutoff AS DATE)) AS INTEGER) AS days_late
FROM typed_operations o JOIN file_fields n USING (file_name)
WHERE o.value_date IS NOT NULL AND n.cutoff IS NOT NULL
  AND CAST(n.cutoff AS DATE) > CAST(o.value_date AS DATE)""")

WALLET_LOOKUP_SQL = with_ctes(TYPED_OPERATIONS_CTE, f"""
SELECT credit_wallet_no, tran_type, value_date, credit_value_text AS credit_value
FROM typed_operations
WHERE tran_type = '{FARE_TRAN_TYPE}' AND credit_wallet_no = '{DEFAULT_LOOKUP_WALLET}'""")

FEED_PARTITIONS_SQL = with_ctes(TYPED_OPERATIONS_CTE, """
SELECT CAST(value_date AS DATE) AS op_day,
       CASE WHEN value_date IS NOT NULL
            THEN '03_ophist_transport_' || strftime(CAST(value_date AS DATE), '%d%m%Y') || '_235959.xml' END
         AS file_name,
       count(*) AS row_count
FROM typed_operations GROUP BY 1, 2""")

FEED_EXPORT_LAG_SQL = with_ctes(FILE_NAME_FIELDS_CTE, """
SELECT n.file_name, CAST(n.cutoff AS DATE) AS business_day, n.cutoff, n.exported_at, d.received_at, d.deliveries,
       date_diff('second', n.cutoff, n.exported_at) AS export_delay_seconds,
       date_diff('second', n.exported_at, d.received_at) AS delivery_delay_seconds
FROM file_fields n
JOIN (SELECT file_name, min(received_at) AS received_at, count(*) AS deliveries
      FROM ophist_feeds GROUP BY file_name) d USING (file_name)""")

CURRENT_OPERATIONS_SQL = with_ctes(TYPED_OPERATIONS_CTE + "," + FILE_NAME_FIELDS_CTE, """
SELECT file_name, tran_type, doc_no, value_date, credit_value, debit_wallet_no, credit_wallet_no
FROM typed_operations o LEFT JOIN file_fields n USING (file_name)
QUALIFY row_number() OVER (
    PARTITION BY doc_no, CASE WHEN doc_no IS NULL
        THEN struct_pack(a := tran_type, b := value_date, c := credit_value, d := debit_wallet_no, e := credit_wallet_no) END
    ORDER BY n.exported_at DESC NULLS LAST, file_name DESC, tran_type NULLS LAST, value_date NULLS LAST,
             credit_value NULLS LAST, debit_wallet_no NULLS LAST, credit_wallet_no NULLS LAST) = 1""")
