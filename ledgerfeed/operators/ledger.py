"""Card ledger operators: range selection, soft delete, turnover, repeats and sessions.

The ledger is the largest table and one service card can hold a large share
of its rows, so nothing here partitions on the card alone: aggregations run
partially map-side, and the session split partitions on card and time bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerfeed.functions.parsing import parse_day, trim_space
from ledgerfeed.schemas import TOTAL
from ledgerfeed.session import cut_lineage, write_and_read
from ledgerfeed.sources.writes import tasks_by_rows

LEDGER_COLUMNS = ("id", "date_of", "card_num", "d", "amount", "loaded_at")


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _day(text: str | Column) -> Column:
    return parse_day(F.lit(text) if isinstance(text, str) else text)


def active_card_rows(ledger: DataFrame, card: str, day_from: str, day_to: str) -> DataFrame:
    """Active rows (d = 0) of one card with day_from 00:00:00 <= date_of <= day_to 00:00:00.

    Days are 'd.M.yyyy' text. The bounds fold to constants, so the card and
    time filters reach the Parquet scan.
    """
    lo, hi = _day(day_from), _day(day_to)
    return ledger.where(
        (F.col("card_num") == F.lit(card)) & (F.col("date_of") >= lo) & (F.col("date_of") <= hi) & (F.col("d") == 0)
    )


def selected_ids(ledger: DataFrame, card: str, day_from: str, day_to: str) -> DataFrame:
    """Distinct ids a soft delete of one card and day range selects.

    They are written and read back, so that joins of the ledger with these few ids need not shuffle it.
    """
    return write_and_read(active_card_rows(ledger, card, day_from, day_to).select("id").distinct(), "selected-ids")


def deactivation_targets(ledger: DataFrame, card: str, day_from: str, day_to: str) -> DataFrame:
    """Selected ids with how many ledger rows carry each and how many of those will change."""
    ids = selected_ids(ledger, card, day_from, day_to)
    carried = ledger.join(ids, "id", "left_semi")
    return carried.groupBy("id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(F.when(F.col("d").isNull() | (F.col("d") == 0), 1)).alias("flagged"),
    )


def flag_ids(ledger: DataFrame, ids: DataFrame) -> DataFrame:
    """The ledger with d = 1 on every row whose id is in ``ids``; other rows unchanged.

    ``ids`` is reduced to distinct ids first, so the join never repeats a
    ledger row. Spark broadcasts the id set at run time when it is small.
    """
    hits = ids.select("id").distinct().withColumn("_hit", F.lit(True))
    joined = ledger.join(hits, "id", "left")
    return joined.select(
        *[
            (F.when(F.col("_hit"), F.lit(1)).otherwise(F.col("d")).alias("d") if c == "d" else F.col(c))
            for c in ledger.columns
        ]
    )


def soft_delete(ledger: DataFrame, card: str, day_from: str, day_to: str) -> DataFrame:
    """The whole new ledger after soft-deleting one card's active rows in the inclusive range."""
    return flag_ids(ledger, selected_ids(ledger, card, day_from, day_to))


def parsed_requests(requests: DataFrame) -> DataFrame:
    """Deactivation requests with trimmed card, parsed range and validity.

    ``valid`` is false when a date does not parse or the range is reversed;
    such a request selects nothing.
    """
    parsed = requests.select(
        "request_id",
        trim_space("card_num").alias("card"),
        parse_day(trim_space("date_from")).alias("range_from"),
        parse_day(trim_space("date_to")).alias("range_to"),
    )
    problem = (
        F.when(F.col("range_from").isNull() | F.col("range_to").isNull(), F.lit("unparseable_date"))
        .when(F.col("range_from") > F.col("range_to"), F.lit("reversed_range"))
    )
    return parsed.withColumn("problem", problem).withColumn("valid", F.col("problem").isNull())


def deactivation_ranges(requests: DataFrame) -> DataFrame:
    """Disjoint periods per card for which at least one valid request asks.

    Requests of a card that share a day are merged, transitively. Columns: ``card_num``, ``date_from``, ``date_to`` and the number of
    ``requests`` in the range. Requests are first reduced to one row per card and first day, so a card with very many
    requests has no more rows to order than there are days.
    """
    starts = parsed_requests(requests).where(F.col("valid") & F.col("card").isNotNull()).groupBy("card", "range_from").agg(
        F.max("range_to").alias("range_to"), F.count(F.lit(1)).alias("requests"),
    )
    by_start = Window.partitionBy("card").orderBy("range_from")
    before = F.max("range_to").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    first = F.when(before.isNull() | (F.col("range_from") > before), F.col("range_from"))
    ranges = starts.withColumn("first", first).withColumn("first", F.max("first").over(by_start))
    return ranges.groupBy(F.col("card").alias("card_num"), F.to_date("first").alias("date_from")).agg(
        F.to_date(F.max("range_to")).alias("date_to"), F.sum("requests").alias("requests"),
    )


def _days(ranges: DataFrame, start: Column, end: Column, first: Column, last: Column) -> DataFrame:
    """Every day of each range between the first and last day of the ledger, as ``day``."""
    inside = ranges.where((start <= last) & (end >= first))
    return inside.select("*", F.explode(F.sequence(F.greatest(start, first), F.least(end, last))).alias("day"))


def requested_occurrences(ledger: DataFrame, requests: DataFrame) -> DataFrame:
    """Where the ids that any request selects occur: distinct ``id``, ``card`` and ``slot`` of active rows.

    A range ends at the start of its last day, so a day has two slots: 2 * day number for its first instant and one more for the rest. The
    ranges of a card are disjoint, so each ledger row meets one day of one range at most. The join is on card and day, which spreads a busy card.
    """
    first, last = (F.lit(d) for d in ledger.agg(F.to_date(F.min("date_of")), F.to_date(F.max("date_of"))).first())
    days = _days(deactivation_ranges(requests), F.col("date_from"), F.col("date_to"), first, last).select(
        F.col("card_num").alias("card"), "day", (F.col("day") == F.col("date_to")).alias("closing"),
    )
    active = ledger.where(F.col("d") == 0).select("id", "card_num", "date_of", F.to_date("date_of").alias("_day"))
    opening = F.col("date_of") == F.col("day").cast("timestamp_ntz")
    joined = active.join(days, (active["card_num"] == days["card"]) & (active["_day"] == days["day"])).where(~F.col("closing") | opening)
    return joined.select("id", "card", (2 * F.unix_date("day") + F.when(opening, 0).otherwise(1)).alias("slot")).distinct()


def request_counts(ledger: DataFrame, requests: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Per request: the distinct ids that it selects, and the ledger rows with these ids that are not deactivated yet.

    Ids are summed up per card and slot before they meet the requests. An id in several slots of a request must count once: its occurrences
    less its pairs of successive occurrences, as far as they lie in the request, always make one.
    """
    changing = ledger.where(F.col("d").isNull() | (F.col("d") != 1)).join(occurrences.select("id").distinct(), "id", "left_semi")
    weighed = occurrences.join(changing.groupBy("id").agg(F.count(F.lit(1)).alias("rows")), "id")
    before = F.lag("slot").over(Window.partitionBy("id", "card").orderBy("slot"))
    placed = weighed.withColumn("before", before)
    sums = [F.count(F.lit(1)).alias("ids"), F.sum("rows").alias("rows")]
    single = placed.groupBy("card", F.col("slot").alias("low"), F.col("slot").alias("high")).agg(*sums)
    twice = placed.where("before is not null").groupBy("card", F.col("before").alias("low"), F.col("slot").alias("high")).agg(*sums)
    facts = single.unionByName(twice.withColumn("ids", -F.col("ids")).withColumn("rows", -F.col("rows"))).withColumn(
        "day", F.date_from_unix_date(F.floor(F.col("high") / 2).cast("int"))
    )
    first, last = (F.lit(d) for d in ledger.agg(F.to_date(F.min("date_of")), F.to_date(F.max("date_of"))).first())
    asked = parsed_requests(requests).where("valid").select("request_id", "card", F.to_date("range_from").alias("a"), F.to_date("range_to").alias("b"))
    met = _days(asked, F.col("a"), F.col("b"), first, last).join(facts, ["card", "day"]).where(
        (F.col("low") >= 2 * F.unix_date("a")) & (F.col("high") <= 2 * F.unix_date("b"))
    )
    found = met.groupBy("request_id").agg(F.sum("ids").alias("selected_ids"), F.sum("rows").alias("rows_flagged"))
    return requests.select("request_id").join(found, "request_id", "left").fillna(0, subset=["selected_ids", "rows_flagged"])


def apply_requests(ledger: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply all deactivation requests at once.

    Returns the new ledger (ids selected by any request get d = 1), the
    per-request counts (selected ids and ledger rows newly flagged, judged on
    the input ledger) and the requests that select nothing because their
    dates do not parse or are reversed. The selected ids are
    written once, since both results use them.
    """
    occurrences = write_and_read(requested_occurrences(ledger, requests), "requested-ids")
    rejected = parsed_requests(requests).where(~F.col("valid")).select("request_id", F.col("problem").alias("reason"))
    return flag_ids(ledger, occurrences), request_counts(ledger, requests, occurrences), rejected


def ledger_range(ledger: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Ledger rows with start <= date_of <= end when given ('yyyy-MM-dd HH:mm:ss')."""
    out = ledger
    if start is not None:
        out = out.where(F.col("date_of") >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        out = out.where(F.col("date_of") <= F.lit(end).cast("timestamp_ntz"))
    return out


def card_daily_turnover(ledger: DataFrame) -> DataFrame:
    """Per card and day: all rows and active rows, counted and summed."""
    active = F.col("d") == 0
    return ledger.where(F.col("card_num").isNotNull()).groupBy(
        "card_num", F.to_date("date_of").alias("op_day"),
    ).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum(F.col("amount").cast(TOTAL)).cast(TOTAL).alias("total"),
        F.count(F.when(active, 1)).alias("active_rows"),
        F.coalesce(F.sum(F.when(active, F.col("amount")).cast(TOTAL)), F.lit(0).cast(TOTAL)).cast(TOTAL)
        .alias("active_total"),
    )


def deactivated_rows_summary(ledger: DataFrame) -> DataFrame:
    """Per card (null included): active, deactivated and unknown-state rows and amounts."""
    active, gone = F.col("d") == 0, F.col("d") == 1
    zero = F.lit(0).cast(TOTAL)
    return ledger.groupBy("card_num").agg(
        F.count(F.when(active, 1)).alias("active"),
        F.count(F.when(gone, 1)).alias("deactivated"),
        F.count(F.when(F.col("d").isNull() | ~(active | gone), 1)).alias("unknown"),
        F.coalesce(F.sum(F.when(active, F.col("amount")).cast(TOTAL)), zero).cast(TOTAL).alias("active_amount"),
        F.coalesce(F.sum(F.when(gone, F.col("amount")).cast(TOTAL)), zero).cast(TOTAL).alias("deactivated_amount"),
    )


def repeated_ids(ledger: DataFrame) -> DataFrame:
    """Ids carried by more than one row: row count, distinct rows (nulls equal) and distinct cards.

    Rows are first collapsed to distinct rows with their multiplicity, so the
    per-id aggregation needs no distinct-count expansion.
    """
    distinct_rows = ledger.groupBy(*LEDGER_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    per_id = distinct_rows.groupBy("id").agg(
        F.sum("_n").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.countDistinct("card_num").alias("cards"),
    )
    return per_id.where(F.col("row_count") > 1).select(
        "id", F.col("row_count").cast("bigint"), "distinct_rows", "cards",
    )


def late_rows(ledger: DataFrame, delay_seconds: int = 86_400) -> DataFrame:
    """Rows that reached the ledger more than ``delay_seconds`` after their operation time."""
    micros = F.timestamp_diff("MICROSECOND", F.col("date_of"), F.col("loaded_at"))
    return ledger.where(micros > F.lit(delay_seconds * 1_000_000)).select(
        "id", "card_num", "date_of", "loaded_at",
        F.timestamp_diff("SECOND", F.col("date_of"), F.col("loaded_at")).alias("delay_seconds"),
    )


def cards_without_wallet(ledger: DataFrame, wallets: DataFrame) -> DataFrame:
    """Ledger cards that belong to no wallet, with their row count and first/last time.

    The ledger is aggregated per card first (map-side), so the anti join sees
    one row per card.
    """
    per_card = ledger.where(F.col("card_num").isNotNull()).groupBy("card_num").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("date_of").alias("first_date"),
        F.max("date_of").alias("last_date"),
    )
    known = wallets.select("card_num").where(F.col("card_num").isNotNull()).distinct()
    return per_card.join(known, "card_num", "left_anti")


def trip_sessions(ledger: DataFrame, gap_seconds: int = 3600) -> DataFrame:
    """Split each card's active rows into sessions separated by gaps longer than ``gap_seconds``.

    Rows are collapsed to distinct (card, time) with counts and sums, and time
    is cut into buckets of ``gap_seconds``. A time starts a session when the
    previous time of the card is more than the gap before it; that previous
    time lies in the same bucket or the one before, so windows run per
    (card, bucket) and only the bucket table (one row per card and bucket)
    is ordered per card. A heavy card is thus spread over its buckets. The
    rows are partitioned once on (card, bucket), which the distinct-time
    aggregation, both windows and the bucket aggregate all reuse; the
    marked times are checkpointed because two branches read them. The number
    of tasks follows the number of rows, so a task's memory does not grow with the ledger.
    """
    gap_us = gap_seconds * 1_000_000
    active = (
        ledger.where((F.col("d") == 0) & F.col("card_num").isNotNull())
        .withColumn("_us", F.timestamp_diff("MICROSECOND", _epoch(), F.col("date_of")))
        .withColumn("_bucket", F.floor(F.col("_us") / F.lit(gap_us)).cast("bigint"))
        .repartition(tasks_by_rows(ledger), "card_num", "_bucket")
    )
    times = active.groupBy("card_num", "_bucket", "_us", "date_of").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.col("amount").cast(TOTAL)).alias("_sum"),
    )
    in_bucket = Window.partitionBy("card_num", "_bucket").orderBy("_us")
    bucket_last = times.groupBy("card_num", "_bucket").agg(F.max("_us").alias("_prev_bucket_last"))
    bucket_last = bucket_last.select("card_num", (F.col("_bucket") + 1).alias("_bucket"), "_prev_bucket_last")
    marked = (
        times.withColumn("_prev", F.lag("_us").over(in_bucket))
        .join(bucket_last, ["card_num", "_bucket"], "left")
        .withColumn("_prev", F.coalesce("_prev", "_prev_bucket_last"))
        .withColumn("_start", F.when(F.col("_prev").isNull() | (F.col("_us") - F.col("_prev") > gap_us), F.col("_us")))
    )
    running = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marked = cut_lineage(marked.withColumn("_start_in_bucket", F.max("_start").over(running)))
    per_bucket = marked.groupBy("card_num", "_bucket").agg(F.max("_start").alias("_bucket_start"))
    earlier = Window.partitionBy("card_num").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.withColumn("_carry", F.max("_bucket_start").over(earlier)).select(
        "card_num", "_bucket", "_carry",
    )
    sessions = marked.join(carry, ["card_num", "_bucket"]).withColumn(
        "_session", F.coalesce("_start_in_bucket", "_carry"),
    )
    return sessions.groupBy("card_num", "_session").agg(
        F.min("date_of").alias("session_start"),
        F.max("date_of").alias("session_end"),
        F.sum("_n").cast("bigint").alias("row_count"),
        F.sum("_sum").cast(TOTAL).alias("total"),
    ).drop("_session")


def approx_distinct_cards_daily(ledger: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct cards per day (HyperLogLog++, relative error ``rsd``)."""
    return ledger.groupBy(F.to_date("date_of").alias("op_day")).agg(
        F.approx_count_distinct("card_num", rsd).cast("double").alias("cards_est"),
    )


def heavy_cards(ledger: DataFrame, share: float = 0.01) -> DataFrame:
    """Cards carrying at least ``share`` of the non-null-card ledger rows, with their row counts.

    Counts per card are exact (map-side combined); the total is a scalar
    subquery, so no row table is joined or collected.
    """
    cards = ledger.where(F.col("card_num").isNotNull())
    total = cards.select(F.count(F.lit(1))).scalar()
    per_card = cards.groupBy("card_num").agg(F.count(F.lit(1)).alias("rows_est"))
    return per_card.where(F.col("rows_est") >= total * F.lit(share))


_SUMS = ("rows", "sum", "mix")


def version_diff(old: DataFrame, new: DataFrame, leaf_rows: int = 10_000) -> DataFrame:
    """Distinct ledger rows that two versions hold in different numbers, with ``old_copies`` and ``new_copies``.

    Both versions are summed up by day and part of the ids: number of rows and two sums of row hashes. Only rows of parts whose
    sums differ are shuffled and compared, so an audit of a small change costs little more than reading the
    versions. Nulls are equal, and text is compared exactly.
    """
    days, count = old.unionByName(new).agg(F.datediff(F.max("date_of"), F.min("date_of")), F.count(F.lit(1))).first()
    parts = max(1, count // (2 * leaf_rows * ((days or 0) + 1)))
    part = F.pmod(F.xxhash64("id"), F.lit(parts)).alias("part")

    def leaves(version: DataFrame) -> DataFrame:
        row = F.xxhash64(*[x for c in LEDGER_COLUMNS for x in (F.col(c), F.col(c).isNull())])
        return version.select(F.to_date("date_of").alias("day"), part, row.alias("_h")).groupBy("day", "part").agg(
            F.count(F.lit(1)).alias("rows"), F.sum(F.col("_h").cast("decimal(20,0)")).alias("sum"),
            F.sum(F.xxhash64("_h", F.lit(1)).cast("decimal(20,0)")).alias("mix"),
        )

    before, after = leaves(old).alias("old"), leaves(new).alias("new")
    place = F.col("old.day").eqNullSafe(F.col("new.day")) & (F.col("old.part") == F.col("new.part"))
    same = F.lit(True)
    for c in _SUMS:
        same &= F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}"))
    changed = before.join(after, place, "full").where(~same).select(
        F.coalesce("old.day", "new.day").alias("day"), F.coalesce("old.part", "new.part").alias("part"),
    )
    changed = write_and_read(changed, "changed-parts")
    sides = old.select(*LEDGER_COLUMNS, F.lit(0).alias("_new")).unionByName(new.select(*LEDGER_COLUMNS, F.lit(1).alias("_new")))
    rows = sides.withColumn("day", F.to_date("date_of")).withColumn("part", part).join(changed, ["day", "part"], "left_semi")
    return rows.groupBy(*LEDGER_COLUMNS).agg(
        F.count_if(F.col("_new") == 0).alias("old_copies"), F.count_if(F.col("_new") == 1).alias("new_copies"),
    ).where("old_copies <> new_copies")


SKETCH_BITS = 14  # 2^14 registers: a standard error of 0.8 %


def active_card_sketches(ledger: DataFrame) -> DataFrame:
    """One mergeable summary per day of the cards in the ledger: ``day`` and ``cards``, a HyperLogLog sketch."""
    return ledger.groupBy(F.to_date("date_of").alias("day")).agg(F.hll_sketch_agg("card_num", F.lit(SKETCH_BITS)).alias("cards"))


def active_cards(sketches: DataFrame, lengths: tuple[int, ...] = (7, 30)) -> DataFrame:
    """Estimated distinct cards of every period of ``lengths`` days that ends on a day with a summary."""
    ends = sketches.select(F.col("day").alias("to_day"), F.explode(F.array(*[F.lit(n) for n in lengths])).alias("length"))
    # Each summary serves the periods that end on its day or up to length - 1 days later.
    parts = sketches.select("cards", "day", F.explode(F.array(*[F.lit(n) for n in lengths])).alias("length")).select(
        "cards", "length", F.explode(F.expr("sequence(day, date_add(day, length - 1))")).alias("to_day")
    )
    return parts.join(ends, ["to_day", "length"]).groupBy("to_day", "length").agg(F.hll_union_agg("cards").alias("cards")).select(
        F.expr("date_sub(to_day, length - 1)").alias("from_day"), "to_day", F.hll_sketch_estimate("cards").cast("double").alias("cards_est")
    )
