"""Feed file names: building them for exports and parsing delivered ones.

Delivered operation-history files are named
``<kind>_transport_<ddMMyyyy>_<HHmmss>_<yyyy-MM-dd HH-mm-ss>.xml``:
the kind (``03_ophist``), the cut-off of the business day, then the export time.
Exports write ``<kind>_transport_<ddMMyyyy_HHmmss>.xml`` for their cut-off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerfeed.functions.parsing import FILE_STAMP_FORMAT

# Feed kinds of the daily export, in the order they are written.
CLIENT_FEED = "01_client"
WALLET_FEED = "02_wallet"
OPHIST_FEED = "03_ophist"

# Delivered feed name: kind, cut-off day and time, export day and time.
DELIVERED_NAME_PATTERN = (
    r"^(.+)_transport_(\d{2})(\d{2})(\d{4})_(\d{2})(\d{2})(\d{2})_(\d{4})-(\d{2})-(\d{2}) (\d{2})-(\d{2})-(\d{2})\.xml\z"
)

# Operation-history name prefix followed by the ddMMyyyy business-day stamp.
OPHIST_DAY_PATTERN = r"^03_ophist_transport_(\d{2})(\d{2})(\d{4})"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _ts(name: Column, y: int, mo: int, d: int, h: int, mi: int, s: int) -> Column:
    def g(i: int) -> Column:
        return F.regexp_extract(name, DELIVERED_NAME_PATTERN, i).try_cast("int")

    seconds = g(s)
    return F.when(
        name.rlike(DELIVERED_NAME_PATTERN) & (seconds < 60),
        F.try_make_timestamp_ntz(g(y), g(mo), g(d), g(h), g(mi), seconds),
    )


def name_kind(file_name: Column | str) -> Column:
    n = _as_col(file_name)
    return F.when(n.rlike(DELIVERED_NAME_PATTERN), F.regexp_extract(n, DELIVERED_NAME_PATTERN, 1))


def name_cutoff(file_name: Column | str) -> Column:
    """Cut-off time from the ddMMyyyy_HHmmss part of a delivered name."""
    return _ts(_as_col(file_name), 4, 3, 2, 5, 6, 7)


def name_exported_at(file_name: Column | str) -> Column:
    """Export time from the trailing 'yyyy-MM-dd HH-mm-ss' part of a delivered name."""
    return _ts(_as_col(file_name), 8, 9, 10, 11, 12, 13)


def name_business_day(file_name: Column | str) -> Column:
    """Business day of a delivered name of the full form (null otherwise)."""
    return F.to_date(name_cutoff(file_name))


def ophist_business_day(file_name: Column | str) -> Column:
    """Date of the ddMMyyyy stamp following '03_ophist_transport_' (null otherwise)."""
    n = _as_col(file_name)

    def g(i: int) -> Column:
        return F.regexp_extract(n, OPHIST_DAY_PATTERN, i).try_cast("int")

    return F.when(
        n.rlike(OPHIST_DAY_PATTERN),
        F.to_date(F.try_make_timestamp_ntz(g(3), g(2), g(1), F.lit(0), F.lit(0), F.lit(0))),
    )


def export_file_name(kind: str, cutoff: Column) -> Column:
    """'<kind>_transport_<ddMMyyyy_HHmmss>.xml' for a cut-off."""
    return F.concat(F.lit(f"{kind}_transport_"), F.date_format(cutoff, FILE_STAMP_FORMAT), F.lit(".xml"))


def daily_file_name(day: Column) -> Column:
    """'03_ophist_transport_<ddMMyyyy>_235959.xml' for a business day."""
    return F.concat(F.lit(f"{OPHIST_FEED}_transport_"), F.date_format(day, "ddMMyyyy"), F.lit("_235959.xml"))
