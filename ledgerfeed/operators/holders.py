"""Card holders: latest versions, missing holders, and likely duplicate people."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerfeed.functions.parsing import trim_space
from ledgerfeed.schemas import FARE_TRAN_TYPE
from ledgerfeed.session import cut_lineage, write_and_read

HOLDER_COLUMNS = ("holder_id", "full_name", "phone", "email", "birth_date", "created_at", "updated_at")


def latest_versions(holders: DataFrame, cutoff: str | None = None) -> DataFrame:
    """One row per holder_id: the version with the greatest updated_at (up to ``cutoff`` when given).

    Versions tied on updated_at are decided by the other columns in order
    (greatest first, a null below any value), so the choice is repeatable.
    ``max_by`` is a partial aggregate, so versions are reduced map-side.
    """
    src = holders
    if cutoff is not None:
        src = src.where(F.col("updated_at") <= F.lit(cutoff).cast("timestamp_ntz"))
    rank = F.struct("updated_at", "full_name", "phone", "email", "birth_date", "created_at")
    latest = src.groupBy("holder_id").agg(
        F.max_by(F.struct(*[c for c in HOLDER_COLUMNS if c != "holder_id"]), rank).alias("_v"),
    )
    return latest.select("holder_id", *[F.col(f"_v.{c}").alias(c) for c in HOLDER_COLUMNS if c != "holder_id"])


def wallets_without_holder(wallets: DataFrame, holders: DataFrame) -> DataFrame:
    """Wallets whose client_id is null or names no holder."""
    ids = holders.select(F.col("holder_id").alias("client_id")).distinct()
    unknown = wallets.where(F.col("client_id").isNotNull()).join(ids, "client_id", "left_anti").select(
        "wallet_no", "client_id", F.lit("unknown_client").alias("reason"),
    )
    missing = wallets.where(F.col("client_id").isNull()).select(
        "wallet_no", "client_id", F.lit("no_client").alias("reason"),
    )
    return missing.unionByName(unknown)


def normalized_phone(phone):
    """Digits of a phone; eleven digits starting with 8 take 7 instead; ten digits get a leading 7."""
    digits = F.regexp_replace(phone, r"[^0-9]", "")
    norm = (
        F.when((F.length(digits) == 11) & digits.startswith("8"), F.concat(F.lit("7"), F.substring(digits, 2, 10)))
        .when(F.length(digits) == 10, F.concat(F.lit("7"), digits))
        .otherwise(digits)
    )
    return F.when(norm != "", norm)


def normalized_email(email):
    e = F.lower(trim_space(email))
    return F.when(e != "", e)


def contact_links(holders: DataFrame) -> DataFrame:
    """Distinct (holder_id, contact) pairs: normalized phones and emails of all a holder's rows."""
    phones = holders.select("holder_id", F.concat(F.lit("p:"), normalized_phone(F.col("phone"))).alias("contact"))
    emails = holders.select("holder_id", F.concat(F.lit("e:"), normalized_email(F.col("email"))).alias("contact"))
    return phones.unionByName(emails).where(F.col("contact").isNotNull()).distinct()


def linked_groups(links: DataFrame) -> DataFrame:
    """Members linked, transitively, by something they share: ``member`` and ``label``, the least member of its group.

    Connected components of the graph of distinct (``member``, ``shared``) links: each round a shared value takes
    the least label of its members, a member the least label of its shared values,
    and then the label of the member that its label names. That last step doubles the
    reach of a round, so long chains need few. Rounds go on until no label
    changes; labels are checkpointed each round to keep the plan short.
    """
    links = cut_lineage(links)
    labels = cut_lineage(links.select("member").distinct().withColumn("label", F.col("member")))
    while True:
        shared_label = links.join(labels, "member").groupBy("shared").agg(F.min("label").alias("slabel"))
        near = links.join(shared_label, "shared").groupBy("member").agg(F.min("slabel").alias("near"))
        named = labels.select(F.col("member").alias("near"), F.col("label").alias("far"))
        new_labels = cut_lineage(near.join(named, "near").select("member", F.least("near", "far").alias("label")))
        changed = new_labels.alias("n").join(labels.alias("o"), "member").where("n.label <> o.label")
        settled = changed.isEmpty()
        labels = new_labels
        if settled:
            return labels


def duplicate_groups(holders: DataFrame) -> DataFrame:
    """Holders linked, transitively, by a shared normalized phone or email.

    Returns one row per holder in a group of two or more, with the group's least id.
    """
    labels = linked_groups(contact_links(holders).toDF("member", "shared"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    grouped = labels.join(sizes, "label").where(F.col("group_size") >= 2)
    return grouped.select(F.col("member").alias("holder_id"), F.col("label").alias("group_id"), "group_size")


DETAILS = ("full_name", "phone", "email", "birth_date")


def details_as_of(events: DataFrame, time: str, holders: DataFrame) -> DataFrame:
    """Add each event's holder as known at its ``time``: the last version up to then, or nulls.

    ``events`` has a ``holder_id``. Versions tied on updated_at go by name, phone, email and birth date, ascending. For every holder and day with events, the version
    that the day begins with is worked out first. Events then meet only that one and those of their own day, so the events of
    a busy holder spread over days, and adaptive execution can split a day further.
    """
    first = F.struct(*[x for c in DETAILS for x in (F.col(c).isNull(), F.col(c))])
    versions = holders.groupBy("holder_id", F.col("updated_at").alias("since")).agg(F.min_by(F.struct(*DETAILS), first).alias("details"))
    day = F.to_date(time)
    wanted = events.where(F.col("holder_id").isNotNull() & F.col(time).isNotNull()).select("holder_id", day.cast("timestamp_ntz").alias("since")).distinct()
    # Marks of days sort before versions of the same instant, which belong to the day itself.
    marks = wanted.withColumn("details", F.lit(None).cast(versions.schema["details"].dataType)).withColumn("mark", F.lit(True))
    in_order = Window.partitionBy("holder_id").orderBy("since", F.desc("mark")).rowsBetween(Window.unboundedPreceding, -1)
    known = versions.withColumn("mark", F.lit(False)).unionByName(marks).withColumn("before", F.last("details", ignorenulls=True).over(in_order))
    known = known.select("holder_id", F.to_date("since").alias("_day"), "since", F.when(F.col("mark"), F.col("before")).otherwise(F.col("details")).alias("details"), "mark")
    in_day = Window.partitionBy("holder_id", "_day").orderBy("since", F.desc("mark"))
    spans = known.withColumn("until", F.lead("since").over(in_day)).where("details is not null and (until is null or until > since)")
    e, s = events.withColumn("_day", day).alias("e"), spans.alias("s")
    valid = (F.col("e.holder_id") == F.col("s.holder_id")) & (F.col("e._day") == F.col("s._day")) & (F.col(f"e.{time}") >= F.col("s.since"))
    return e.join(s, valid & (F.col("s.until").isNull() | (F.col(f"e.{time}") < F.col("s.until"))), "left").select(
        *[F.col(f"e.{c}") for c in events.columns], *[F.col("s.details")[c].alias(c) for c in DETAILS]
    )


def fare_holders(current: DataFrame, wallets: DataFrame, holders: DataFrame, fare_type: str = FARE_TRAN_TYPE) -> DataFrame:
    """Each current fare with the holder of its card, as the holder was at the time of the trip."""
    fares = current.where((F.col("tran_type") == fare_type) & F.col("value_date").isNotNull() & F.col("debit_wallet_no").isNotNull())
    owners = wallets.select(F.col("wallet_no").alias("debit_wallet_no"), F.col("client_id").alias("holder_id"))
    owned = fares.select("doc_no", "value_date", "credit_value", "debit_wallet_no").join(owners, "debit_wallet_no", "left")
    # Two steps below read the fares: written once, the feeds are not parsed again.
    stored = write_and_read(owned.select("doc_no", "value_date", "credit_value", "debit_wallet_no", "holder_id"), "fares")
    return details_as_of(stored, "value_date", holders)


def persons(holders: DataFrame) -> DataFrame:
    """Every holder id with its ``person``: the least id among those that are probably the same person."""
    groups = duplicate_groups(holders).select("holder_id", "group_id")
    return holders.select("holder_id").distinct().join(groups, "holder_id", "left").select(
        "holder_id", F.coalesce("group_id", "holder_id").alias("person")
    )


def merged_holders(holders: DataFrame, persons: DataFrame) -> DataFrame:
    """One record per person; each detail is the latest that is filled in, of the least id and then the least value on a tie."""
    age = F.timestamp_diff("MICROSECOND", F.col("updated_at"), F.lit("9999-12-31").cast("timestamp_ntz"))

    def latest(name: str) -> Column:
        filled = F.col(name).isNotNull() if name == "birth_date" else F.col(name).rlike(r"\S")
        return F.min(F.when(filled, F.struct(age.alias("age"), "holder_id", name)))[name].alias(name)

    return holders.join(persons, "holder_id").groupBy("person").agg(
        F.count_distinct("holder_id").alias("merged_ids"), *[latest(c) for c in DETAILS], F.min("created_at").alias("created_at")
    ).withColumnRenamed("person", "holder_id")


def wallets_of_persons(wallets: DataFrame, persons: DataFrame) -> DataFrame:
    """The wallets table with each known client_id replaced by its person's id."""
    owners = persons.select(F.col("holder_id").alias("client_id"), "person")
    return wallets.join(owners, "client_id", "left").withColumn("client_id", F.coalesce("person", "client_id")).select(*wallets.columns)
