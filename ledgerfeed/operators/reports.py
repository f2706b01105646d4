"""Reports over typed feed operations: turnover, rollups, balances, quantiles, forecasts, anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerfeed.functions.parsing import card_key, trim_space
from ledgerfeed.schemas import AMOUNT, FARE_TRAN_TYPE, OPERATION_COLUMNS, TOTAL
from ledgerfeed.operators.reconcile import split_matched
from ledgerfeed.session import cut_lineage


def _total(c: str = "credit_value"):
    return F.sum(F.col(c).cast(TOTAL)).cast(TOTAL)


def wallet_turnover(ops: DataFrame) -> DataFrame:
    """Count and total per credit wallet and type (null groups kept)."""
    return ops.groupBy("credit_wallet_no", "tran_type").agg(
        F.count(F.lit(1)).alias("cnt"), _total().alias("total"),
    )


def type_monthly_rollup(ops: DataFrame, tran_types: DataFrame) -> DataFrame:
    """Monthly count and amount per type, with month subtotals and a grand total.

    One ROLLUP aggregation gives the three levels; ``grouping()`` tells a
    subtotal from a real null type. The type catalogue is a fixed small table.
    """
    dated = ops.where(F.col("value_date").isNotNull()).withColumn("op_month", F.trunc(F.to_date("value_date"), "month"))
    rolled = dated.rollup("op_month", "tran_type").agg(
        F.grouping("op_month").alias("_gm"),
        F.grouping("tran_type").alias("_gt"),
        F.count(F.lit(1)).alias("cnt"),
        _total().alias("total"),
    )
    level = (
        F.when(F.col("_gm") == 1, F.lit("all")).when(F.col("_gt") == 1, F.lit("month")).otherwise(F.lit("type"))
    )
    codes = F.broadcast(tran_types.select(F.col("tran_type").alias("_tt"), "code"))
    out = rolled.withColumn("grouping_level", level).join(
        codes, (F.col("grouping_level") == "type") & (F.col("tran_type") == F.col("_tt")), "left",
    )
    return out.select("grouping_level", "op_month", "tran_type", "code", "cnt", "total")


def card_top_spenders(ops: DataFrame, k: int = 10, fare_type: str = FARE_TRAN_TYPE) -> DataFrame:
    """Per month, the K cards with the largest fare totals.

    The filter ``spend_rank <= K`` on a row_number lets Spark keep only the
    top K per month on the map side before the shuffle.
    """
    fares = ops.where(
        (F.col("tran_type") == F.lit(fare_type)) & F.col("value_date").isNotNull()
        & F.col("debit_wallet_no").isNotNull() & F.col("credit_value").isNotNull()
    )
    per_card = fares.groupBy(
        F.trunc(F.to_date("value_date"), "month").alias("op_month"), F.col("debit_wallet_no").alias("card"),
    ).agg(F.count(F.lit(1)).alias("fares"), _total().alias("total"))
    w = Window.partitionBy("op_month").orderBy(F.col("total").desc(), F.col("card").asc())
    ranked = per_card.withColumn("spend_rank", F.row_number().over(w))
    return ranked.where(F.col("spend_rank") <= k).select("op_month", "spend_rank", "card", "fares", "total")


def amount_quantiles(ops: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amounts per type (mergeable sketches)."""
    q = F.percentile_approx("credit_value", [0.5, 0.9, 0.99], accuracy)
    agg = ops.where(F.col("credit_value").isNotNull()).groupBy("tran_type").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q"),
    )
    return agg.select(
        "tran_type", "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(("p50", "p90", "p99"))],
    )


def _wallet_sides(ops: DataFrame) -> DataFrame:
    """Each operation as its credit side and debit side: (wallet_no, credited, debited, named)."""
    amount = F.col("credit_value")
    zero = F.lit(0).cast("decimal(18,2)")
    sides = F.array(
        F.struct(F.col("credit_wallet_no").alias("wallet_no"), amount.alias("credited"), zero.alias("debited"),
                 F.lit(1).alias("named")),
        F.struct(F.col("debit_wallet_no").alias("wallet_no"), zero.alias("credited"), amount.alias("debited"),
                 F.when(F.col("debit_wallet_no").eqNullSafe(F.col("credit_wallet_no")), 0).otherwise(1)
                 .alias("named")),
    )
    base = ops.where(F.col("credit_value").isNotNull()).select("value_date", F.inline(sides))
    return base.where(F.col("wallet_no").isNotNull())


def wallet_balances(ops: DataFrame) -> DataFrame:
    """Credited minus debited amounts per wallet over all operations."""
    zero = F.lit(0).cast(TOTAL)
    per = _wallet_sides(ops).groupBy("wallet_no").agg(
        F.sum("named").cast("bigint").alias("operations"),
        F.coalesce(_total("credited"), zero).alias("credited"),
        F.coalesce(_total("debited"), zero).alias("debited"),
    )
    return per.withColumn("balance", (F.col("credited") - F.col("debited")).cast(TOTAL))


def wallet_daily_balance(ops: DataFrame) -> DataFrame:
    """Net movement per wallet and day, with the running closing balance.

    Days are aggregated first, so the running sum orders one row per wallet
    and day rather than every operation.
    """
    sides = _wallet_sides(ops).where(F.col("value_date").isNotNull())
    daily = sides.groupBy("wallet_no", F.to_date("value_date").alias("op_day")).agg(
        (F.sum(F.col("credited").cast(TOTAL)) - F.sum(F.col("debited").cast(TOTAL))).cast(TOTAL).alias("net"),
    )
    w = Window.partitionBy("wallet_no").orderBy("op_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("closing", F.sum("net").over(w).cast(TOTAL))


def sl_series(wallets: DataFrame) -> DataFrame:
    """Wallets whose series, trimmed and ignoring case, is SL."""
    return wallets.where(F.upper(trim_space("series")) == "SL")


def sl_fare_deviations(ops: DataFrame, wallets: DataFrame, fare: float = 19.0,
                       fare_type: str = FARE_TRAN_TYPE) -> DataFrame:
    """Fare payments from SL-series wallets whose amount is not the SL fare."""
    sl = sl_series(wallets).select(F.col("wallet_no").alias("_w"), "series")
    fares = ops.where(
        (F.col("tran_type") == F.lit(fare_type)) & F.col("credit_value").isNotNull()
        & (F.col("credit_value") != F.lit(fare).cast("decimal(18,2)"))
    )
    return fares.join(sl, fares["debit_wallet_no"] == sl["_w"]).select(*OPERATION_COLUMNS, "series")


def fare_revenue_by_series(ops: DataFrame, wallets: DataFrame, fare_type: str = FARE_TRAN_TYPE) -> DataFrame:
    """Fare payments per month and card series (trimmed, upper-cased; null when the card has no wallet)."""
    fares = ops.where(
        (F.col("tran_type") == F.lit(fare_type)) & F.col("value_date").isNotNull() & F.col("credit_value").isNotNull()
    )
    series = wallets.select(F.col("wallet_no").alias("_w"), F.upper(trim_space("series")).alias("series"))
    joined = fares.join(series, fares["debit_wallet_no"] == series["_w"], "left")
    return joined.groupBy(F.trunc(F.to_date("value_date"), "month").alias("op_month"), "series").agg(
        F.count(F.lit(1)).alias("fares"), _total().alias("total"),
    )


def sl_fare_by_holder(ops: DataFrame, wallets: DataFrame, fare: float = 19.0, fare_type: str = FARE_TRAN_TYPE) -> DataFrame:
    """Per holder and month, the fares paid from SL-series wallets, and those above the SL fare.

    ``ops`` holds each operation once. Fares are summed per wallet before the join with the wallets.
    """
    full = F.col("credit_value") > F.lit(fare).cast(AMOUNT)
    per_wallet = ops.where(
        (F.col("tran_type") == F.lit(fare_type)) & F.col("value_date").isNotNull() & F.col("credit_value").isNotNull()
    ).groupBy("debit_wallet_no", F.trunc(F.to_date("value_date"), "month").alias("op_month")).agg(
        F.count("*").alias("fares"), _total().alias("total"), F.count_if(full).alias("full_fares"),
        F.sum(F.when(full, F.col("credit_value")).otherwise(0).cast(TOTAL)).alias("full_total"),
    )
    sl = sl_series(wallets).select("wallet_no", F.col("client_id").alias("holder_id"))
    joined = per_wallet.join(sl, per_wallet["debit_wallet_no"] == sl["wallet_no"])
    return joined.groupBy("holder_id", "op_month").agg(
        *[F.sum(c).cast(kind).alias(c) for c, kind in (("fares", "bigint"), ("total", TOTAL), ("full_fares", "bigint"), ("full_total", TOTAL))]
    )


def card_reissue_chains(ops: DataFrame, ledger: DataFrame, wallets: DataFrame,
                        fare_type: str = FARE_TRAN_TYPE) -> DataFrame:
    """For reissued cards (wallet_no differs from card_num): activity under the old and the new number.

    Ledger rows and operations are counted per card number first (map-side),
    so the joins with the wallets see one row per number.
    """
    reissued = wallets.where(F.col("wallet_no") != F.col("card_num")).select("wallet_no", "card_num")
    per_card = ledger.where(F.col("card_num").isNotNull()).groupBy(F.col("card_num").alias("_card")).agg(
        F.count(F.lit(1)).alias("_rows"), F.max("date_of").alias("_last"),
    )
    per_side = (
        ops.select(card_key("tran_type", "debit_wallet_no", "credit_wallet_no", fare_type).alias("_card"))
        .where(F.col("_card").isNotNull()).groupBy("_card").agg(F.count(F.lit(1)).alias("_ops"))
    )
    old = per_card.select(F.col("_card").alias("_old"), F.col("_rows").alias("old_ledger_rows"),
                          F.col("_last").alias("last_old_ledger_date"))
    new = per_card.select(F.col("_card").alias("_new"), F.col("_rows").alias("new_ledger_rows"))
    joined = (
        reissued.join(old, reissued["wallet_no"] == old["_old"], "left")
        .join(new, reissued["card_num"] == new["_new"], "left")
        .join(per_side, reissued["wallet_no"] == per_side["_card"], "left")
    )
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "wallet_no", "card_num",
        F.coalesce("old_ledger_rows", zero).alias("old_ledger_rows"),
        F.coalesce("new_ledger_rows", zero).alias("new_ledger_rows"),
        F.coalesce("_ops", zero).alias("feed_operations"),
        "last_old_ledger_date",
    )


def wallet_dormancy(ops: DataFrame, ledger: DataFrame, wallets: DataFrame, cutoff: str,
                    idle_days: int = 30) -> DataFrame:
    """Wallets open at ``cutoff`` with no feed operation or ledger row in the ``idle_days`` before it.

    Last activity up to the cut-off is aggregated per wallet (either side of
    an operation) and per ledger card first, so the joins with the open
    wallets see one row per number. days_idle counts from the later of the
    two to the cut-off's day; it is null for a wallet with no activity. Wallets opened
    within the ``idle_days`` are too new to be dormant.
    """
    k = F.lit(cutoff).cast("timestamp_ntz")
    since = k - F.make_dt_interval(F.lit(idle_days))
    open_ = wallets.where((F.col("created_at") <= since) & (F.col("closed_at").isNull() | (F.col("closed_at") > k)))
    sides = ops.where(F.col("value_date") <= k).select(
        "value_date", F.explode(F.array("credit_wallet_no", "debit_wallet_no")).alias("_w"),
    ).where(F.col("_w").isNotNull())
    last_op = sides.groupBy("_w").agg(F.max("value_date").alias("last_operation"))
    last_row = ledger.where((F.col("date_of") <= k) & F.col("card_num").isNotNull()).groupBy(
        F.col("card_num").alias("_c"),
    ).agg(F.max("date_of").alias("last_ledger_row"))
    joined = open_.join(last_op, open_["wallet_no"] == last_op["_w"], "left").join(
        last_row, open_["card_num"] == last_row["_c"], "left",
    )
    latest = F.greatest("last_operation", "last_ledger_row")
    idle = joined.where(latest.isNull() | (latest <= since))
    return idle.select(
        "wallet_no", "card_num", "last_operation", "last_ledger_row",
        F.datediff(F.to_date(k), F.to_date(latest)).alias("days_idle"),
    )


def repeated_messages(messages: DataFrame) -> DataFrame:
    """Document numbers with more than one export message."""
    return (
        messages.groupBy("doc_no")
        .agg(F.count(F.lit(1)).alias("messages"), F.min("calc_date").alias("first_calc"),
             F.max("calc_date").alias("last_calc"))
        .where(F.col("messages") > 1)
    )


def daily_type_turnover(ops: DataFrame) -> DataFrame:
    """Operations and amount per transaction type and day."""
    return ops.where(F.col("value_date").isNotNull()).groupBy(
        "tran_type", F.to_date("value_date").alias("op_day"),
    ).agg(F.count(F.lit(1)).alias("operations"), F.coalesce(_total(), F.lit(0).cast(TOTAL)).alias("amount"))


def turnover_forecast(ops: DataFrame, tran_types: DataFrame, horizon_days: int = 7,
                      history_weeks: int = 4) -> DataFrame:
    """Forecast daily operations and amount per type for the days after the data.

    Seasonal mean: each future day gets the mean of the same weekday over the
    last ``history_weeks`` weeks of its type (days without operations count as
    zero). The history is one row per type and day, so the model is a small
    aggregation; types come from the catalogue joined with what was seen.
    """
    daily = cut_lineage(daily_type_turnover(ops))  # read several times below
    last_day = daily.select(F.max("op_day")).scalar()
    first_hist = F.date_sub(last_day, 7 * history_weeks - 1)
    types = daily.select("tran_type").distinct()
    days = types.select(
        "tran_type", F.explode(F.sequence(first_hist, last_day)).alias("op_day"),
    )
    seen = daily.select(F.col("tran_type").alias("_t"), F.col("op_day").alias("_d"), "operations", "amount")
    filled = days.join(
        seen, F.col("tran_type").eqNullSafe(F.col("_t")) & (F.col("op_day") == F.col("_d")), "left",
    ).fillna(0, subset=["operations"]).withColumn("amount", F.coalesce("amount", F.lit(0).cast(TOTAL)))
    model = filled.groupBy(F.col("tran_type").alias("_mt"), F.dayofweek("op_day").alias("_mdow")).agg(
        F.avg("operations").alias("operations_forecast"),
        F.avg(F.col("amount").cast("double")).alias("_amount"),
    )
    future = types.select(
        "tran_type",
        F.explode(F.sequence(F.date_add(last_day, 1), F.date_add(last_day, horizon_days))).alias("forecast_day"),
    ).withColumn("_dow", F.dayofweek("forecast_day"))
    future = future.join(
        model, F.col("tran_type").eqNullSafe(F.col("_mt")) & (F.col("_dow") == F.col("_mdow")), "left",
    )
    codes = F.broadcast(tran_types.select(F.col("tran_type").alias("_tt"), "code"))
    out = future.join(codes, F.col("tran_type") == F.col("_tt"), "left")
    return out.select(
        "tran_type", "code", "forecast_day",
        F.round("operations_forecast", 2).alias("operations_forecast"),
        F.round("_amount", 2).cast("decimal(20,2)").alias("amount_forecast"),
    )


def anomaly_scores(ops: DataFrame, ledger: DataFrame, wallets: DataFrame,
                   fare_type: str = FARE_TRAN_TYPE) -> DataFrame:
    """Score each operation by how unusual it is for its card, type and hour.

    The statistics are combined into one profile row per card, type and hour, which the operations
    are joined with once, so a card with very many operations spreads over its types and hours. Components:

    * amount_z: |amount - mean| / stddev of the card's amounts for that type;
    * hour_rarity: 1 - share of the card's operations in that hour of day;
    * no_ledger: the operation has no ledger row (as the reconciliation decides);
    * unknown_card: the card side is no known wallet.

    score = min(amount_z, 10) / 10 + hour_rarity + no_ledger + unknown_card.
    """
    classed = cut_lineage(split_matched(ops, ledger, fare_type).withColumn(
        "card", card_key("tran_type", "debit_wallet_no", "credit_wallet_no", fare_type),
    ).withColumn("_hour", F.hour("value_date")))
    stats = classed.groupBy(F.col("card").alias("_c"), F.col("tran_type").alias("_t")).agg(
        F.avg(F.col("credit_value").cast("double")).alias("_mean"),
        F.stddev_pop(F.col("credit_value").cast("double")).alias("_sd"),
    )
    known = wallets.select(F.col("wallet_no").alias("_w")).distinct()
    groups = classed.groupBy("card", "tran_type", "_hour").agg(F.count(F.lit(1)).alias("_n")).select(
        "card", "tran_type", "_hour",
        F.sum("_n").over(Window.partitionBy("card", "_hour")).alias("_in_hour"),
        F.sum("_n").over(Window.partitionBy("card")).alias("_card_ops"),
    )
    profile = groups.join(
        stats, F.col("card").eqNullSafe(F.col("_c")) & F.col("tran_type").eqNullSafe(F.col("_t")),
    ).join(known, F.col("card") == F.col("_w"), "left").select(
        F.col("card").alias("_c"), F.col("tran_type").alias("_t"), F.col("_hour").alias("_h"),
        "_in_hour", "_card_ops", "_mean", "_sd", "_w",
    )
    scored = classed.join(
        profile,
        F.col("card").eqNullSafe(F.col("_c")) & F.col("tran_type").eqNullSafe(F.col("_t")) & F.col("_hour").eqNullSafe(F.col("_h")),
    )
    z = F.when(F.col("_sd") > 0, F.abs(F.col("credit_value").cast("double") - F.col("_mean")) / F.col("_sd")).otherwise(0.0)
    placed = F.col("card").isNotNull() & F.col("_hour").isNotNull()
    rarity = F.when(placed, 1 - F.col("_in_hour") / F.col("_card_ops")).otherwise(0.0)
    scored = scored.select(
        *OPERATION_COLUMNS,
        F.coalesce(z, F.lit(0.0)).alias("amount_z"),
        rarity.alias("hour_rarity"),
        (~F.col("matched")).alias("no_ledger"),
        (F.col("_w").isNull()).alias("unknown_card"),
    )
    return scored.withColumn(
        "score",
        F.least(F.col("amount_z"), F.lit(10.0)) / 10 + F.col("hour_rarity")
        + F.col("no_ledger").cast("double") + F.col("unknown_card").cast("double"),
    )
