"""Schemas of the tables and results the jobs read and write."""

from pyspark.sql import types as T

# Transaction type whose card is the debit wallet (fare payment at a validator).
# For every other type, and for a missing type, the card is the credit wallet.
FARE_TRAN_TYPE = "41647e36-9d73-403a-8f97-1a969a74ca4f"

# The six OPER elements read from an operation-history feed, in document order.
FEED_ELEMENTS = ("DOCNO", "VALUEDATE", "CREDITVALUE", "TRANTYPE", "DEBITWALLETNO", "CREDITWALLETNO")

# Column names the six elements get, in the same order.
FEED_COLUMNS = ("doc_no", "value_date", "credit_value", "tran_type", "debit_wallet_no", "credit_wallet_no")

AMOUNT = T.DecimalType(18, 2)
TOTAL = T.DecimalType(38, 2)

LEDGER = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("date_of", T.TimestampNTZType()),
    T.StructField("card_num", T.StringType()),
    T.StructField("d", T.IntegerType()),
    T.StructField("amount", AMOUNT),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

FEEDS = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

MESSAGES = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("doc_no", T.StringType()),
    T.StructField("calc_date", T.TimestampNTZType()),
    T.StructField("value_date", T.TimestampNTZType()),
    T.StructField("credit_value", AMOUNT),
    T.StructField("tran_type", T.StringType()),
    T.StructField("debit_wallet_no", T.StringType()),
    T.StructField("credit_wallet_no", T.StringType()),
])

# One row per OPER record or per feed file, as the shredder emits them.
# kind 'file' rows carry status and records; kind 'record' rows carry the
# element texts (null when missing, empty or repeated) and the repeated flag.
SHREDDED = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("records", T.LongType()),
    T.StructField("oper_no", T.IntegerType()),
    *[T.StructField(c, T.StringType()) for c in FEED_COLUMNS],
    T.StructField("repeated", T.BooleanType()),
    T.StructField("raw", T.StringType()),
])

# Records as the salvaging reader emits them: what had to be overlooked to read each one, and whether
# an element that stands in it more than once has different texts. A file that cannot be salvaged has one row without a number.
SALVAGED = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("oper_no", T.IntegerType()),
    *[T.StructField(c, T.StringType()) for c in FEED_COLUMNS],
    T.StructField("cut_file", T.BooleanType()),
    T.StructField("wrong_root", T.BooleanType()),
    T.StructField("repeated_element", T.BooleanType()),
    T.StructField("conflict", T.BooleanType()),
])

# Typed operations, in the column order every operation result uses.
OPERATION_COLUMNS = (
    "file_name", "tran_type", "doc_no", "value_date", "credit_value", "debit_wallet_no", "credit_wallet_no",
)

OPERATIONS = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("tran_type", T.StringType()),
    T.StructField("doc_no", T.StringType()),
    T.StructField("value_date", T.TimestampNTZType()),
    T.StructField("credit_value", AMOUNT),
    T.StructField("debit_wallet_no", T.StringType()),
    T.StructField("credit_wallet_no", T.StringType()),
])

# Tables that the ingest jobs write: operations, quarantined files and records, counts per file.
INGESTED = T.StructType([*OPERATIONS.fields, T.StructField("business_day", T.DateType())])
INGESTED_COLUMNS = tuple(INGESTED.names)
QUARANTINE = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("oper_no", T.IntegerType()),
    T.StructField("reason", T.StringType()),
    T.StructField("raw", T.StringType()),
])
FILE_COUNTS = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("records", T.LongType()),
    T.StructField("loaded", T.LongType()),
])

# Report order of the reconciliation: ascending on these columns, nulls last.
REPORT_ORDER = (
    "file_name", "tran_type", "doc_no", "value_date", "credit_value", "debit_wallet_no", "credit_wallet_no",
)
