"""Column expressions that type feed text and derive ledger keys.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerfeed.schemas import AMOUNT, FARE_TRAN_TYPE

# All patterns end with \z, the true end of the text: $ would also match before a last line break, of which Unicode has several.

# Day-first feed time: d.M.yyyy H:m:s or d.M.yyyy (midnight); one- or two-digit fields.
FEED_TIME_PATTERN = r"^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{1,2}):(\d{1,2}))?\z"

# Feed amount: optional '-', then 1 to 16 digits with an optional '.' and 1 or 2
# digits, or '.' and 1 or 2 digits.
FEED_AMOUNT_PATTERN = r"^-?(\d{1,16}(\.\d{1,2})?|\.\d{1,2})\z"

# A base-10 integer with an optional sign.
INTEGER_PATTERN = r"^[+-]?\d+\z"

# Day-first date with one- or two-digit day and month, as deactivation requests give it.
DAY_PATTERN = r"^(\d{1,2})\.(\d{1,2})\.(\d{4})\z"

# Text formats of the export feeds.
FEED_TIME_FORMAT = "dd.MM.yyyy HH:mm:ss"
FEED_DAY_FORMAT = "dd.MM.yyyy"
FILE_STAMP_FORMAT = "ddMMyyyy_HHmmss"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_feed_time(text: Column | str) -> Column:
    """Feed VALUEDATE text as timestamp_ntz; null when absent, malformed or impossible.

    One pattern check, then a single split into fields; impossible dates
    and times (31.02, 24:00, :60) give null.
    """
    t = _as_col(text)
    parts = F.split(t, r"[. :]")

    def field(i: int) -> Column:
        return F.coalesce(F.try_element_at(parts, F.lit(i)).try_cast("int"), F.lit(0))

    seconds = field(6)
    return F.when(
        t.rlike(FEED_TIME_PATTERN) & (seconds < 60),
        F.try_make_timestamp_ntz(field(3), field(2), field(1), field(4), field(5), seconds),
    )


def parse_day(text: Column | str) -> Column:
    """A 'd.M.yyyy' day as the timestamp_ntz of its midnight; null when it does not parse."""
    t = _as_col(text)

    def part(i: int) -> Column:
        return F.regexp_extract(t, DAY_PATTERN, i).try_cast("int")

    return F.when(
        t.rlike(DAY_PATTERN),
        F.try_make_timestamp_ntz(part(3), part(2), part(1), F.lit(0), F.lit(0), F.lit(0)),
    )


def parse_feed_amount(text: Column | str) -> Column:
    """Feed CREDITVALUE text as decimal(18,2); null unless it has the feed's amount form."""
    t = _as_col(text)
    return F.when(t.rlike(FEED_AMOUNT_PATTERN), t.try_cast(AMOUNT))


def card_key(tran_type: Column | str, debit_wallet: Column | str, credit_wallet: Column | str,
             fare_type: str = FARE_TRAN_TYPE) -> Column:
    """The wallet that names the card: the debit side for the fare type, else the credit side."""
    return F.when(_as_col(tran_type) == F.lit(fare_type), _as_col(debit_wallet)).otherwise(_as_col(credit_wallet))


def base_doc_text(doc_no: Column | str) -> Column:
    """Document number without its suffix: the last two characters go when it holds '_'."""
    d = _as_col(doc_no)
    return F.when(d.contains("_"), d.substr(F.lit(1), F.length(d) - F.lit(2))).otherwise(d)


def base_id(doc_no: Column | str) -> Column:
    """Base document id as bigint: the suffix-free text read as an integer, else null."""
    b = base_doc_text(doc_no)
    return F.when(b.rlike(INTEGER_PATTERN), b.try_cast("bigint"))


def format_feed_time(ts: Column | str) -> Column:
    return F.date_format(_as_col(ts), FEED_TIME_FORMAT)


def format_feed_day(day: Column | str) -> Column:
    return F.date_format(_as_col(day), FEED_DAY_FORMAT)


def format_amount(amount: Column | str) -> Column:
    """Plain decimal text with two places: 19.00, -19.50, 0.50."""
    return _as_col(amount).cast(AMOUNT).cast("string")


def trim_space(text: Column | str) -> Column:
    """Trim surrounding white space (space, tab, CR, LF)."""
    return F.regexp_replace(_as_col(text), r"^[ \t\r\n]+|[ \t\r\n]+\z", "")
