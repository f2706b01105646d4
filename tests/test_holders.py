"""Holder details as of a time, on made-up versions."""

from __future__ import annotations

import datetime as dt
import random

from ledgerfeed.operators.holders import details_as_of
from tests.conftest import assert_same_rows


def test_the_version_valid_at_the_time_counts(spark):
    rng = random.Random(1)
    start = dt.datetime(2017, 7, 1)

    def time():
        return start + dt.timedelta(days=rng.randrange(4), hours=rng.choice([0, 0, 5, 23]), microseconds=rng.choice([0, 1]))

    versions = [(rng.randrange(5), rng.choice(["A", "b", None]), rng.choice(["1", None]), None, None, start, time()) for _ in range(40)]
    versions += versions[:9]
    events = [(i, rng.choice([0, 1, 2, 3, 9, None]), rng.choice([time(), time(), time(), None])) for i in range(300)]
    holders = spark.createDataFrame(
        versions, "holder_id long, full_name string, phone string, email string, birth_date date, created_at timestamp_ntz, updated_at timestamp_ntz"
    )

    def details(holder, at):
        known = [v for v in versions if v[0] == holder and at and v[6] <= at]
        latest = [v[1:5] for v in known if v[6] == max(k[6] for k in known)]
        return min(latest, key=lambda v: [(x is None, x or "") for x in v]) if latest else (None,) * 4

    found = details_as_of(spark.createDataFrame(events, "event int, holder_id long, at timestamp_ntz"), "at", holders)
    assert_same_rows([tuple(r) for r in found.collect()], [(*e, *details(*e[1:])) for e in events])
