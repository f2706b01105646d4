"""Ledger rows read as a stream in load order: daily turnover, de-duplication, activity sessions, alerts on fast use.

The ledger's times are wall-clock ``timestamp_ntz`` values; watermarks need a
``timestamp`` event time, so each time is mapped to the instant with the same
wall clock in UTC (independent of the session's time zone) and results are
mapped back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerfeed.schemas import LEDGER, TOTAL
from ledgerfeed.sources.runs import read_days, read_written, write_batch_by_day
from ledgerfeed.streaming.draining import drain

LEDGER_COLUMNS = [f.name for f in LEDGER.fields]


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def event_time(ntz: Column | str) -> Column:
    """The instant whose UTC wall clock is the given timestamp_ntz."""
    c = F.col(ntz) if isinstance(ntz, str) else ntz
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch_ntz(), c))


def wall_clock(instant: Column | str) -> Column:
    """Back from an event-time instant to its UTC wall clock as timestamp_ntz."""
    c = F.col(instant) if isinstance(instant, str) else instant
    return F.timestamp_add("MICROSECOND", F.unix_micros(c), _epoch_ntz())


def ledger_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Ledger rows arriving as Parquet files in ``landing_dir``, oldest files first."""
    return (
        spark.readStream.schema(LEDGER)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing_dir)
    )


def daily_turnover_stream(stream: DataFrame, watermark: str = "2 days") -> DataFrame:
    """Per card and day of date_of, amount and row count; rows later than the watermark are dropped.

    The state of a day is released once the watermark (the greatest operation time seen,
    less ``watermark``) has passed its end.
    """
    timed = stream.where(F.col("card_num").isNotNull()).withColumn("_t", event_time("date_of"))
    agg = timed.withWatermark("_t", watermark).groupBy("card_num", F.window("_t", "1 day")).agg(
        F.sum(F.col("amount").cast(TOTAL)).cast(TOTAL).alias("total"),
        F.count(F.lit(1)).alias("row_count"),
    )
    return agg.select("card_num", F.to_date(wall_clock(F.col("window.start"))).alias("op_day"), "total", "row_count")


def _write_batch(out_dir: str):
    """Write a batch into a folder of its own; a repeated batch replaces itself."""
    return lambda batch, batch_id: batch.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")


def _dedupe_batch(out_dir: str):
    """Write a batch's rows that no earlier batch has written; a repeated batch replaces its own rows."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*LEDGER_COLUMNS).distinct()
        first, last = batch.agg(F.to_date(F.min("loaded_at")), F.to_date(F.max("loaded_at"))).first()
        # Exact repeats share loaded_at, so only the batch's own days are read.
        seen = read_days(batch.sparkSession, out_dir, LEDGER, first, last).where(F.col("batch_id") < batch_id).alias("seen")
        same = [F.col(f"new.{c}").eqNullSafe(F.col(f"seen.{c}")) for c in LEDGER_COLUMNS]
        write_batch_by_day(rows.alias("new").join(seen, same, "left_anti"), F.to_date("loaded_at"), batch_id, out_dir)

    return handle


def _fast_times(rows: DataFrame, count: int, span: int) -> DataFrame:
    """Of each card and stretch of ``span`` microseconds: when it had ``count`` documents in the last ``span``; first such time, last, and the most documents.

    ``rows`` hold each card, document and time once for the stretch they lie in and once for the next one. A document is in use from a row
    until ``span`` after it, and rows closer than that join. So the documents in use at a time are the uses begun by then, less those that ended before.
    """
    stretch = Window.partitionBy("card_num", "stretch")
    in_order = stretch.orderBy("time")
    of_document = Window.partitionBy("card_num", "stretch", "id").orderBy("time")
    enough = rows.withColumn("n", F.count(F.lit(1)).over(stretch)).where(F.col("n") >= count)  # most cards have a row or two
    uses = enough.withColumn("before", F.lag("time").over(of_document)).withColumn("after", F.lead("time").over(of_document))
    begins = (F.col("before").isNull() | (F.col("time") - F.col("before") > span)).cast("long")
    ends = (F.col("after").isNull() | (F.col("after") - F.col("time") > span)).cast("long")
    begun = F.sum(begins).over(in_order.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    ended = F.sum(ends).over(in_order.rangeBetween(Window.unboundedPreceding, -span - 1))
    fast = uses.withColumn("documents", begun - F.coalesce(ended, F.lit(0))).where((F.col("documents") >= count) & (F.col("time") >= F.col("stretch") * span))
    return fast.groupBy("card_num", "stretch").agg(F.min("time").alias("first"), F.max("time").alias("last"), F.max("documents").alias("peak"))


_ACTIVE = T.StructType([T.StructField("card_num", T.StringType()), *[T.StructField(c, T.LongType()) for c in ("id", "time")]])
_FAST = T.StructType([T.StructField("card_num", T.StringType()), *[T.StructField(c, T.LongType()) for c in ("stretch", "first", "last", "peak")]])


def _velocity_batch(out_dir: str, count: int, span: int):
    """Store a batch's active rows, and look again at the stretches of time that they can change."""

    def day(micros: Column) -> Column:
        return F.to_date(F.timestamp_add("SECOND", F.floor(micros / 1_000_000), _epoch_ntz()))

    def handle(batch: DataFrame, batch_id: int) -> None:
        time = F.timestamp_diff("MICROSECOND", _epoch_ntz(), F.col("date_of"))
        rows = batch.where((F.col("d") == 0) & F.col("card_num").isNotNull()).select("card_num", "id", time.alias("time")).distinct()
        write_batch_by_day(rows, day(F.col("time")), batch_id, f"{out_dir}/rows")
        # A row counts in its own stretch and in the next one, each with the rows of the stretch before.
        first, last = rows.agg(day(F.min("time") - 2 * span), day(F.max("time") + 2 * span)).first()
        own = ((F.col("time") - F.pmod("time", F.lit(span))) / span).cast("long")
        near = F.explode(F.array(own, own + 1)).alias("stretch")
        stored = read_days(batch.sparkSession, f"{out_dir}/rows", _ACTIVE, first, last).where(F.col("batch_id") <= batch_id)
        touched = rows.select("card_num", near).distinct()
        again = stored.select(*_ACTIVE.names, near).distinct().join(touched, ["card_num", "stretch"], "left_semi")
        write_batch_by_day(_fast_times(again, count, span), day(F.col("first")), batch_id, f"{out_dir}/fast")

    return handle


def velocity_alerts(fast: DataFrame, span: int) -> DataFrame:
    """Alerts from the fast times of cards, summed up by stretches as long as the ``span`` that joins two times into one alert.

    All times of a stretch belong together, and a time can only join times of the next stretch. So a card in constant use
    has one row per stretch to put in order, however many documents it has.
    """
    latest = fast.groupBy("card_num", "stretch").agg(F.max_by(F.struct("first", "last", "peak"), "batch_id").alias("f")).select("card_num", "stretch", "f.*")
    in_order = Window.partitionBy("card_num").orderBy("stretch")
    apart = F.col("first") - F.lag("last").over(in_order)
    begun = latest.withColumn("begin", F.when(apart.isNull() | (apart > span), F.col("first"))).withColumn("begin", F.max("begin").over(in_order))
    alerts = begun.groupBy("card_num", "begin").agg(F.max("last").alias("end"), F.max("peak").alias("peak"))
    return alerts.select(
        "card_num", *[F.timestamp_add("MICROSECOND", F.col(c), _epoch_ntz()).alias(n) for c, n in (("begin", "alert_from"), ("end", "alert_to"))], "peak",
    )


def run_card_velocity(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, max_files_per_trigger: int = 1,
                      documents: int = 3, seconds: int = 600) -> DataFrame:
    """Periods in which a card had at least ``documents`` documents within ``seconds``, however late rows arrive.

    Late rows can add, widen or join alerts; what is returned is as if all rows had come at once. A restarted run goes on from its
    checkpoint, and a batch that is repeated replaces what it wrote.
    """
    span = seconds * 1_000_000
    stream = ledger_stream(spark, landing_dir, max_files_per_trigger)
    drain(spark, stream.writeStream.foreachBatch(_velocity_batch(out_dir, documents, span)), checkpoint_dir, max_files_per_trigger)
    stored = T.StructType([*_FAST.fields, T.StructField("batch_id", T.LongType())])
    return velocity_alerts(read_written(spark, f"{out_dir}/fast", stored), span)


def sessions_stream(stream: DataFrame, gap: str = "1 hour", watermark: str = "2 days") -> DataFrame:
    """Card activity sessions: session windows of active rows closed by the gap and the watermark."""
    timed = stream.where((F.col("d") == 0) & F.col("card_num").isNotNull()).withColumn("_t", event_time("date_of"))
    agg = timed.withWatermark("_t", watermark).groupBy("card_num", F.session_window("_t", gap)).agg(
        F.min("date_of").alias("session_start"),
        F.max("date_of").alias("session_end"),
        F.count(F.lit(1)).alias("row_count"),
        F.sum(F.col("amount").cast(TOTAL)).cast(TOTAL).alias("total"),
    )
    return agg.select("card_num", "session_start", "session_end", "row_count", "total")


def run_daily_turnover(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                       max_files_per_trigger: int = 1) -> DataFrame:
    """Turnover of every card and day so far, days that may still grow included.

    Each batch writes the days that it changed; the latest figures of a day count.
    """
    days = daily_turnover_stream(ledger_stream(spark, landing_dir, max_files_per_trigger))
    drain(spark, days.writeStream.outputMode("update").foreachBatch(_write_batch(out_dir)), checkpoint_dir, max_files_per_trigger)
    written = read_written(spark, out_dir, T.StructType([*days.schema, T.StructField("batch_id", T.LongType())]))
    latest = F.max_by(F.struct("total", "row_count"), "batch_id").alias("latest")
    return written.groupBy("card_num", "op_day").agg(latest).select("card_num", "op_day", "latest.*")


def run_dedupe(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
               max_files_per_trigger: int = 1) -> DataFrame:
    """Every distinct ledger row once, however late its repeats arrive and in whatever order."""
    stream = ledger_stream(spark, landing_dir, max_files_per_trigger)
    drain(spark, stream.writeStream.foreachBatch(_dedupe_batch(out_dir)), checkpoint_dir, max_files_per_trigger)
    return read_written(spark, out_dir, LEDGER)


def run_sessions(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                 max_files_per_trigger: int = 1) -> DataFrame:
    sessions = sessions_stream(ledger_stream(spark, landing_dir, max_files_per_trigger))
    drain(spark, sessions.writeStream.format("parquet").option("path", out_dir), checkpoint_dir, max_files_per_trigger)
    return spark.read.parquet(out_dir)
