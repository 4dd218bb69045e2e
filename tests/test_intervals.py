"""Shared time and daily parts of intervals against second-by-second counts."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from strata.operators.intervals import by_utc_day, with_shared_seconds

SCHEMA = "badge string, id int, start_at timestamp, end_at timestamp"


def at(seconds: int) -> dt.datetime:
    return dt.datetime(2024, 2, 28, 23, 59, 0, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=seconds)


def frame(spark, rows):
    return spark.createDataFrame([(b, i, at(s), at(e)) for b, i, s, e in rows], SCHEMA)


def shared(rows):
    open_at = Counter((b, t) for b, _, s, e in rows for t in range(s, e))
    return {i: sum(open_at[b, t] > 1 for t in range(s, e)) for b, i, s, e in rows}


CASES = {
    "nested": [("a", 1, 0, 100), ("a", 2, 10, 20), ("a", 3, 15, 18), ("b", 4, 0, 100)],
    "equal": [("a", 1, 5, 50), ("a", 2, 5, 50), ("a", 3, 5, 50)],
    "touching": [("a", 1, 0, 10), ("a", 2, 10, 20), ("a", 3, 20, 21)],
    "none": [],
}


@pytest.mark.parametrize("rows", CASES.values(), ids=CASES.keys())
def test_shared_seconds(spark, rows):
    found = with_shared_seconds(frame(spark, rows), "badge", "start_at", "end_at", "shared").collect()
    assert {r["id"]: r["shared"] for r in found} == shared(rows)


def test_shared_seconds_of_a_key_that_holds_most_rows(spark):
    pick = random.Random(2)
    rows = []
    for i in range(1500):
        start = pick.randrange(4000)
        rows.append((pick.choice("aaaaaab"), i, start, start + pick.choice([1, 3, 40])))
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    found = with_shared_seconds(frame(session, rows), "badge", "start_at", "end_at", "shared").collect()
    assert {r["id"]: r["shared"] for r in found} == shared(rows)


def test_days_add_up_to_the_length(spark):
    rows = [("a", 1, 0, 60), ("a", 2, 0, 61), ("a", 3, 60, 86_460), ("a", 4, 59, 3 * 86_400), ("a", 5, 61, 62)]
    days = by_utc_day(frame(spark, rows), "start_at", "end_at", "day", "seconds").select(
        "id", F.col("day").cast("string"), "seconds").collect()
    parts = {(r[0], r[1]): r[2] for r in days}
    assert parts[2, "2024-02-28"] == 60 and parts[2, "2024-02-29"] == 1
    assert [k for k in parts if k[0] in (1, 3)] == [(1, "2024-02-28"), (3, "2024-02-29")]
    assert Counter({i: e - s for _, i, s, e in rows}) == sum((Counter({k[0]: n}) for k, n in parts.items()), Counter())
