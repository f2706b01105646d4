"""Changes of travellers from one terminal to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerfeed.functions.parsing import trim_space
from ledgerfeed.schemas import FARE_TRAN_TYPE
from ledgerfeed.session import write_and_read

SHARED_SERIES = "SRV"


def terminal_transfers(current: DataFrame, wallets: DataFrame, within_seconds: int = 5400, fare_type: str = FARE_TRAN_TYPE) -> DataFrame:
    """Per pair of terminals: how often a card's next trip after one starts at the other within a time, by how many cards, and the mean time.

    Trips are current fares with a time, a card and a terminal. Shared service cards are left out. A card's trips
    are ordered within stretches of at least a day; each stretch also gets the last trip of the one before, so a
    busy card spreads over tasks.
    """
    shared = wallets.where(F.upper(trim_space("series")) == SHARED_SERIES).select(F.col("wallet_no").alias("card"))
    stretch = max(86_400, within_seconds)
    seconds = F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("value_date"))
    # A missing document number comes last among trips of one time.
    place = F.struct("value_date", F.col("doc_no").isNull().alias("unnumbered"), F.col("doc_no"), F.col("credit_wallet_no").alias("terminal"))
    trips = current.where(F.col("tran_type") == fare_type).select(
        F.col("debit_wallet_no").alias("card"), F.floor(seconds / stretch).alias("stretch"), place.alias("trip")
    ).where("card is not null and trip.value_date is not null and trip.terminal is not null").join(shared, "card", "left_anti")
    trips = write_and_read(trips, "trips")  # read twice below
    carried = trips.groupBy("card", (F.col("stretch") + 1).alias("stretch")).agg(F.max("trip").alias("trip"))
    in_order = Window.partitionBy("card", "stretch").orderBy("trip")
    steps = trips.withColumn("own", F.lit(True)).unionByName(carried.withColumn("own", F.lit(False))).withColumn("before", F.lag("trip").over(in_order))
    gap = F.timestamp_diff("SECOND", F.col("before.value_date"), F.col("trip.value_date"))
    changes = steps.where(F.col("own") & (gap <= within_seconds)).groupBy(
        F.col("before.terminal").alias("from_terminal"), F.col("trip.terminal").alias("to_terminal"), "card"
    ).agg(F.count("*").alias("times"), F.sum(gap).alias("seconds"))
    return changes.groupBy("from_terminal", "to_terminal").agg(
        F.sum("times").alias("transfers"), F.count("*").alias("cards"), (F.sum("seconds") / F.sum("times")).alias("avg_seconds")
    )
