"""Second pass of the reconciliation: pair left-over operations and ledger rows one to one.

Pairs are made down a ranking of all possible pairs, whenever both sides are still free. To do this on many tasks, rows are grouped by
what they must have in common and by time. A group also sees the rows around its stretch of time. It decides only what no
row beyond these can change; what stays open goes into another pass with wider surroundings.
"""

from __future__ import annotations

import bisect
import heapq
import math
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfeed.functions.parsing import card_key
from ledgerfeed.operators.holders import linked_groups
from ledgerfeed.operators.reconcile import ledger_not_in_feeds, match_keys, unmatched_operations, with_positions
from ledgerfeed.schemas import FARE_TRAN_TYPE, OPERATION_COLUMNS, REPORT_ORDER
from ledgerfeed.session import ship_package, write_and_read

LEDGER_ORDER = ("id", "date_of", "card_num", "d", "amount", "loaded_at")
SECOND = 1_000_000
GROUP_ROWS = 50_000
PAIRS = "operation long, entry long"


class _Queue:
    """Ledger rows that share a key, in one order; finds the next free one without looking at taken ones again."""

    def __init__(self, rows: list[int], times: list[int]):
        self.rows, self.times, self.next = rows, times, list(range(1, len(rows) + 1))

    def free(self, at: int, taken: list[bool]) -> int:
        end = at
        while end < len(self.rows) and taken[self.rows[end]]:
            end = self.next[end]
        while at < end:
            self.next[at], at = end, self.next[at]
        return end


def pair_up(operations: list[tuple], entries: list[tuple], within: int, low: float = -math.inf, high: float = math.inf) -> tuple[list, set, set]:
    """Pairs of the ranking, and the operations and entries that rows outside of ``low`` <= time < ``high`` may still change.

    Both lists hold (time, position, keys). Two rows can pair if they share a key and their times differ by at most ``within``; the
    smaller difference comes first, then the entry's position, then the operation's.
    """
    queues: dict[str, list] = defaultdict(list)
    for i, (time, position, keys) in enumerate(entries):
        for key in keys:
            queues[key].append((time, position, i))
    later, earlier = {}, {}
    for key, own in queues.items():
        own.sort()
        later[key] = _Queue([i for *_, i in own], [t for t, *_ in own])
        own.sort(key=lambda e: (-e[0], e[1]))
        earlier[key] = _Queue([i for *_, i in own], [-t for t, *_ in own])

    taken = [False] * len(entries)
    open_operations, open_entries, pairs = set(), set(), []
    # Operations alike in time and keys have the same candidates, so the next one has its turn when the one before is settled.
    order = sorted(range(len(operations)), key=lambda i: (operations[i][0], operations[i][2], operations[i][1]))
    follower = {a: b for a, b in zip(order, order[1:]) if operations[a][0] == operations[b][0] and operations[a][2] == operations[b][2]}
    places: dict[int, list] = {}
    heap: list[tuple] = []

    def outside(time: int) -> float:
        """How near a row that is not at hand can be."""
        return min(time - low + 1, high - time)

    def begin(i: int) -> None:
        time, _, keys = operations[i]
        found = [(later[k], bisect.bisect_left(later[k].times, time)) for k in keys if k in later]
        found += [(earlier[k], bisect.bisect_right(earlier[k].times, -time)) for k in keys if k in earlier]
        places[i] = [list(f) for f in found]
        offer(i)

    def offer(i: int) -> None:
        """Put the operation's best free entry into the running."""
        time, position, _ = operations[i]
        best = None
        for place in places[i]:
            queue = place[0]
            place[1] = queue.free(place[1], taken)
            if place[1] < len(queue.rows):
                entry = queue.rows[place[1]]
                offered = (abs(entries[entry][0] - time), entries[entry][1], position, i, entry)
                if offered[0] <= within and (best is None or offered < best):
                    best = offered
        if best:
            heapq.heappush(heap, best)

    for i in set(order) - set(follower.values()):
        begin(i)
    matched = set()
    while heap:
        apart, _, _, i, entry = heapq.heappop(heap)
        if taken[entry]:
            offer(i)
            continue
        settled = i in open_operations
        if settled or entry in open_entries or apart >= min(outside(operations[i][0]), outside(entries[entry][0])):
            open_operations.add(i)
            open_entries.add(entry)
            for place in places[i]:
                if place[1] < len(place[0].rows) and place[0].rows[place[1]] == entry:
                    place[1] += 1
            offer(i)
        else:
            taken[entry] = True
            matched.add(i)
            pairs.append((i, entry))
        if not settled and i in follower:
            begin(follower[i])
    open_operations |= {i for i, (time, *_) in enumerate(operations) if i not in matched and outside(time) <= within}
    open_entries |= {i for i, (time, *_) in enumerate(entries) if not taken[i] and outside(time) <= within}
    return pairs, open_operations, open_entries


def _pair_group(length: float, around: float, within: int):
    def pair(table: pa.Table) -> pa.Table:
        stretch = table["stretch"][0].as_py()
        low, high = (-math.inf, math.inf) if length == math.inf else (stretch * length - around, (stretch + 1) * length + around)
        sides: tuple[list, list] = [], []
        home: tuple[list, list] = [], []
        for entry, position, time, keys, own in zip(*[table[c].to_pylist() for c in ("is_entry", "position", "time", "keys", "home")]):
            sides[entry].append((time, position, tuple(keys)))
            home[entry].append(own)
        pairs, *still = pair_up(*sides, within, low, high)
        found = [(sides[0][i][1], sides[1][e][1]) for i, e in pairs if home[0][i]]
        found += [(sides[0][i][1], None) for i in still[0] if home[0][i]] + [(None, sides[1][e][1]) for e in still[1] if home[1][e]]
        return pa.table([pa.array([f[i] for f in found], pa.int64()) for i in (0, 1)], ["operation", "entry"])

    return pair


def assign(operations: DataFrame, entries: DataFrame, within_seconds: int, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Pair operations with ledger entries, each at most once: columns ``operation`` and ``entry``, their positions.

    Both tables have ``position`` (its order ranks equally near pairs), ``time`` in microseconds, ``keys`` and ``shared``. Rows that have one of their ``keys``
    in common can pair. They must then also have ``shared`` in common, which spreads them over tasks. A value of ``shared`` with very many rows spreads further by time.
    """
    ship_package(operations.sparkSession)
    within = within_seconds * SECOND
    columns = ["position", "time", "keys", "shared"]
    rows = operations.select(*columns, F.lit(False).alias("is_entry")).unionByName(entries.select(*columns, F.lit(True).alias("is_entry")))
    left = write_and_read(rows.where("time is not null and size(keys) > 0"), "to-assign")
    count, first, last = left.agg(F.count(F.lit(1)), F.min("time"), F.max("time")).first()
    parts = -(-count // group_rows)
    stretches = max(1, min(parts, (last - first) // (4 * within + 1))) if count else 1
    buckets = -(-parts // stretches)
    length, around = ((last - first) // stretches + 1, 3 * within + 1) if stretches > 1 else (math.inf, 0)
    found = []
    while True:
        if length == math.inf:
            dealt = left.withColumn("stretch", F.lit(0).cast("long")).withColumn("home", F.lit(True))
        else:
            at = [F.floor((F.col("time") + step) / length).cast("long") for step in (-around, 0, around)]
            dealt = left.withColumn("own", at[1]).withColumn("stretch", F.explode(F.sequence(at[0], at[2]))).withColumn("home", F.col("stretch") == F.col("own"))
        dealt = dealt.withColumn("bucket", F.pmod(F.xxhash64("shared"), F.lit(buckets)))
        results = write_and_read(dealt.groupBy("bucket", "stretch").applyInArrow(_pair_group(length, around, within), PAIRS), "assigned")
        pairs = results.where("operation is not null and entry is not null")
        found.append(pairs)
        still = results.where("operation is null or entry is null")
        if still.isEmpty():
            break
        waiting = still.select(F.col("operation").isNull().alias("is_entry"), F.coalesce("operation", "entry").alias("position"))
        done = pairs.select(F.lit(True).alias("is_entry"), F.col("entry").alias("position"))
        left = write_and_read(left.join(waiting.join(done, ["is_entry", "position"], "left_anti"), ["is_entry", "position"], "left_semi"), "to-assign")
        length, around = 2 * length, 2 * around
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result


def _micros(time: str) -> Column:
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(time))


def unmatched_assignment(current: DataFrame, ops: DataFrame, ledger: DataFrame, wallets: DataFrame, within_seconds: int = 3600,
                         fare_type: str = FARE_TRAN_TYPE, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Each current operation without a ledger row, with the unused ledger row that is probably its own, or nulls.

    A pair's times differ by at most ``within_seconds``, and two of document id, card and amount agree. Pairs with the same id are
    made first, then the nearest in time. No ledger row is used twice. ``ops`` are all delivered operations: a
    ledger row that one of them matches is in use.
    """
    cards = wallets.select("wallet_no", "card_num")
    unused = with_positions(ledger_not_in_feeds(ops, ledger, fare_type).distinct().orderBy(*[F.col(c).asc_nulls_last() for c in LEDGER_ORDER]), "position")
    entries = write_and_read(unused, "unused-ledger-rows")
    ranked = with_positions(unmatched_operations(current, ledger, fare_type).orderBy(*[F.col(c).asc_nulls_last() for c in REPORT_ORDER]), "position")
    keyed = match_keys(ranked, fare_type, cards).withColumn("own_card", card_key("tran_type", "debit_wallet_no", "credit_wallet_no", fare_type))
    left = write_and_read(keyed, "unmatched-operations")

    # Wallets link the cards of one customer over all reissues; only rows of linked cards can pair by card.
    reissued = cards.where("wallet_no <> card_num")
    links = reissued.select(F.col("wallet_no").alias("member"), F.col("wallet_no").alias("shared")).unionByName(
        reissued.select(F.col("card_num").alias("member"), F.col("wallet_no").alias("shared"))
    )
    linked = write_and_read(linked_groups(links), "linked-cards").select(F.col("member").alias("card_num"), F.col("label").alias("linked"))

    def agreeing(rows: DataFrame, shared: Column, time: str, *keys: Column) -> DataFrame:
        return rows.select("position", _micros(time).alias("time"), F.array_distinct(F.array_compact(F.array(*keys))).alias("keys"), shared.alias("shared"))

    def key(kind: str, *values: str) -> Column:
        return F.concat(F.lit(kind), *[x for v in values for x in (F.lit(" "), F.col(v).cast("string"))])

    same_id = assign(
        agreeing(left, key("", "base_id"), "value_date", key("card", "base_id", "own_card"), key("card", "base_id", "card_key"), key("amount", "base_id", "credit_value")),
        agreeing(entries, key("", "id"), "date_of", key("card", "id", "card_num"), key("amount", "id", "amount")), within_seconds, group_rows,
    )
    family = F.concat(F.coalesce("linked", "card_num"), F.lit(" "), F.col("amount").cast("string"))
    rest = left.join(same_id, F.col("position") == F.col("operation"), "left_anti").withColumn("card_num", F.col("card_key")).withColumn("amount", F.col("credit_value"))
    free = entries.join(same_id, F.col("position") == F.col("entry"), "left_anti")
    same_card = assign(
        agreeing(rest.join(linked, "card_num", "left"), family, "value_date", key("", "credit_value", "own_card"), key("", "credit_value", "card_key")),
        agreeing(free.join(linked, "card_num", "left"), family, "date_of", key("", "amount", "card_num")), within_seconds, group_rows,
    )
    names = {"id": "ledger_id", "date_of": "ledger_date", "card_num": "ledger_card", "d": "ledger_d", "amount": "ledger_amount", "loaded_at": "ledger_loaded_at"}
    partners = same_id.unionByName(same_card).join(entries.select(F.col("position").alias("entry"), *[F.col(c).alias(n) for c, n in names.items()]), "entry")
    return left.join(partners, F.col("position") == F.col("operation"), "left").select(*OPERATION_COLUMNS, *names.values())
