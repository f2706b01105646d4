"""Reports on delivered feed files: manifest, defects, quarantine, duplicates, lateness."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfeed.functions import naming
from ledgerfeed.functions.parsing import parse_feed_amount, parse_feed_time
from ledgerfeed.schemas import FEED_COLUMNS, OPERATION_COLUMNS, REPORT_ORDER
from ledgerfeed.sources import feeds as feed_src


def deliveries(feeds: DataFrame) -> DataFrame:
    """Per file_name: number of deliveries and first/last arrival (payload not read)."""
    return feeds.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )


def redelivered_files(feeds: DataFrame) -> DataFrame:
    """Files delivered more than once under the same name."""
    return deliveries(feeds).where(F.col("deliveries") > 1)


def export_lag(feeds: DataFrame) -> DataFrame:
    """Per delivered file: cut-off, export time and first arrival from its name, and the delays between them."""
    per_file = deliveries(feeds)
    return per_file.select(
        "file_name",
        naming.name_business_day("file_name").alias("business_day"),
        naming.name_cutoff("file_name").alias("cutoff"),
        naming.name_exported_at("file_name").alias("exported_at"),
        F.col("first_received").alias("received_at"),
        "deliveries",
    ).select(
        "*",
        F.timestamp_diff("SECOND", F.col("cutoff"), F.col("exported_at")).alias("export_delay_seconds"),
        F.timestamp_diff("SECOND", F.col("exported_at"), F.col("received_at")).alias("delivery_delay_seconds"),
    )


def file_manifest(feeds: DataFrame, shredded: DataFrame) -> DataFrame:
    """One row per distinct file: name fields, arrivals, and whether and how many records it reads."""
    files = feed_src.file_rows(shredded).select(
        "file_name",
        (F.col("status") == feed_src.OK).alias("well_formed"),
        F.when(F.col("status") == feed_src.OK, F.col("records")).alias("records"),
    )
    return deliveries(feeds).join(files, "file_name", "left").select(
        "file_name",
        naming.name_kind("file_name").alias("kind"),
        naming.name_business_day("file_name").alias("business_day"),
        naming.name_cutoff("file_name").alias("cutoff"),
        naming.name_exported_at("file_name").alias("exported_at"),
        F.col("first_received").alias("received_at"),
        "deliveries",
        F.coalesce("well_formed", F.lit(False)).alias("well_formed"),
        "records",
    )


def _is(kind: str):
    return F.col("kind") == F.lit(kind)


def _bad_date():
    return F.col("value_date").isNotNull() & parse_feed_time("value_date").isNull()


def _bad_amount():
    return F.col("credit_value").isNotNull() & parse_feed_amount("credit_value").isNull()


def keep_raw_for_rejects(shredded: DataFrame) -> DataFrame:
    """Shredded rows with the raw XML kept only on records the quarantine will list.

    The raw text of every record roughly doubles the shredded data; dropping
    it from loadable records before the rows are materialised keeps what is
    written small.
    """
    rejected = (
        F.col("repeated")
        | _bad_date()
        | _bad_amount()
        | F.col("doc_no").isNull()
    )
    return shredded.withColumn("raw", F.when((F.col("kind") == "record") & rejected, F.col("raw")))


def validation_report(shredded: DataFrame) -> DataFrame:
    """Per distinct file: well_formed and, for good files, counts of each record defect.

    repeated counts records with an element more than once; missing, bad_date
    and bad_amount count the other records with a null element, an unparseable
    date and an unparseable amount (a record can count in several of these).
    """
    good = F.col("well_formed")
    single = _is("record") & ~F.col("repeated")
    missing = reduce(or_, [F.col(c).isNull() for c in FEED_COLUMNS])
    counts = {
        "repeated": _is("record") & F.col("repeated"), "missing": single & missing,
        "bad_date": single & _bad_date(), "bad_amount": single & _bad_amount(),
    }
    return shredded.groupBy("file_name").agg(
        F.bool_or(_is("file") & (F.col("status") == feed_src.OK)).alias("well_formed"),
        F.max("records").alias("records"),
        *[F.count_if(c).alias(f"_{name}") for name, c in counts.items()],
    ).select("file_name", "well_formed", *[F.when(good, F.col(c)).alias(c.lstrip("_")) for c in ("records", *[f"_{n}" for n in counts])])


def quarantine(shredded: DataFrame) -> DataFrame:
    """Files that cannot be read and records that cannot be loaded, each with its first reason."""
    record_reason = (
        F.when(F.col("repeated"), F.lit("repeated_element"))
        .when(_bad_date(), F.lit("bad_date"))
        .when(_bad_amount(), F.lit("bad_amount"))
        .when(F.col("doc_no").isNull(), F.lit("missing_doc_no"))
    )
    reason = F.when(_is("record"), record_reason).when(F.col("status") != feed_src.OK, F.col("status"))
    return shredded.select("file_name", "oper_no", reason.alias("reason"), "raw").where(F.col("reason").isNotNull())


def duplicate_documents(ops: DataFrame) -> DataFrame:
    """Document numbers carried by more than one operation, with their files."""
    return (
        ops.where(F.col("doc_no").isNotNull())
        .groupBy("doc_no")
        .agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.countDistinct("file_name").alias("files"),
            F.min("file_name").alias("first_file"),
            F.max("file_name").alias("last_file"),
        )
        .where(F.col("occurrences") > 1)
    )


def late_operations(ops: DataFrame) -> DataFrame:
    """Operations delivered in a file for a business day after the day they happened."""
    day = naming.name_business_day("file_name")
    late = ops.select(
        "file_name", "doc_no", "value_date", day.alias("business_day"),
    ).where(F.col("value_date").isNotNull() & F.col("business_day").isNotNull())
    late = late.withColumn("days_late", F.datediff("business_day", F.to_date("value_date")).cast("int"))
    return late.where(F.col("days_late") > 0)


def file_versions(ops: DataFrame) -> DataFrame:
    """The version of each operation in each file that has it: the first in report order.

    Rows with one document number are versions of one operation; without a number, rows are alike when all
    other values are equal. ``doc_no`` and ``_values`` together name the operation, ``_v`` has the version's values.
    """
    values = [c for c in OPERATION_COLUMNS if c not in ("file_name", "doc_no")]
    unnumbered = F.when(F.col("doc_no").isNull(), F.struct(*values)).alias("_values")
    order = F.struct(*[x for c in REPORT_ORDER if c != "file_name" for x in (F.col(c).isNull(), F.col(c))])
    return ops.groupBy("doc_no", unnumbered, "file_name").agg(F.min_by(F.struct(*values), order).alias("_v"))


def export_rank() -> Column:
    """Orders the versions of an operation: the file exported last is greatest, of files exported at one time the one with the greatest name."""
    return F.struct(naming.name_exported_at("file_name").alias("exported_at"), F.col("file_name"))


def current_operations(ops: DataFrame) -> DataFrame:
    """One row per operation over all files, so that re-exported and repeated records count once.

    The version in the file exported last counts. Both steps, within files and over files, reduce their
    rows before the shuffle, so a document that is exported over and over stays cheap.
    """
    current = file_versions(ops).groupBy("doc_no", "_values").agg(F.max_by(F.struct("file_name", "_v"), export_rank()).alias("_c"))
    return current.select("_c.file_name", "doc_no", "_c._v.*").select(*OPERATION_COLUMNS)


def wallet_lookup(shredded: DataFrame, tran_type: str, credit_wallet: str) -> DataFrame:
    """Records of one type credited to one wallet; the amount stays the feed's text."""
    recs = feed_src.records(shredded).where(~F.col("repeated"))
    return recs.where(
        (F.col("tran_type") == F.lit(tran_type)) & (F.col("credit_wallet_no") == F.lit(credit_wallet))
    ).select(
        "credit_wallet_no", "tran_type", parse_feed_time("value_date").alias("value_date"), "credit_value",
    )


def with_business_day(ops: DataFrame) -> DataFrame:
    """Operations with the business day stamped after '03_ophist_transport_' in their file name."""
    return ops.select(*OPERATION_COLUMNS, naming.ophist_business_day("file_name").alias("business_day"))
