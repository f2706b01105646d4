"""Reading the ledger from a relational database over JDBC, in parallel id ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_ledger_jdbc(spark: SparkSession, url: str, table: str, lower_id: int, upper_id: int,
                     num_partitions: int, card: str | None = None, start: str | None = None,
                     end: str | None = None, properties: dict[str, str] | None = None) -> DataFrame:
    """The ledger table read in ``num_partitions`` ranges of id.

    Spark splits [lower_id, upper_id) into equal strides; the first and last
    ranges are open-ended, so ids outside the bounds are still read, once.
    The bounds only shape the split. Card and time filters are written as
    DataFrame filters and pushed down into each range's query.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    reader = reader.option("partitionColumn", "id").option("lowerBound", str(lower_id))
    reader = reader.option("upperBound", str(upper_id)).option("numPartitions", str(num_partitions))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    df = reader.load()
    if card is not None:
        df = df.where(F.col("card_num") == F.lit(card))
    if start is not None:
        df = df.where(F.col("date_of") >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        df = df.where(F.col("date_of") <= F.lit(end).cast("timestamp_ntz"))
    return df


def write_ledger_jdbc(ledger: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                      mode: str = "errorifexists") -> None:
    """Write a ledger DataFrame into a database table, one connection per task."""
    writer = ledger.write.format("jdbc").option("url", url).option("dbtable", table).mode(mode)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
