"""Time intervals: how much of them others cover, and how they fall on calendar days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators import ranges

_DAY = 86_400


def with_shared_seconds(intervals: DataFrame, key: str, start: str, end: str, name: str) -> DataFrame:
    """Add the seconds of each interval that one or more others of the same key also cover.

    A sweep over all starts and ends of a key keeps the number of open intervals
    and a running total of the time in which two or more were open.  What an
    interval shares is that total at its end less that at its start, so no pairs
    of intervals are listed and each second counts once.  Intervals must have a
    key and start before they end; their rows must differ.
    """
    own = intervals.columns
    edges = intervals.withColumn("_edge", F.explode(F.array(
        F.struct(F.unix_seconds(start).alias("at"), F.lit(1).alias("opens")),
        F.struct(F.unix_seconds(end).alias("at"), F.lit(-1).alias("opens"))))).select(*own, "_edge.at", "_edge.opens")
    swept = ranges.along(ranges.dealt(edges, [key], "at"), [key], "at", {"_open": F.col("opens")}, "_next")
    until_next = F.when(F.col("_open") >= 2, F.col("_next") - F.col("at")).otherwise(0)
    # Of edges at one moment only the last has time behind it; it must stay the last.
    busy = swept.withColumn("_busy", until_next).withColumn("_moment", F.struct("at", "_busy"))
    timed = ranges.along(busy, [key], "_moment", {"_shared": F.col("_busy")})
    # The time after an edge does not belong to what lies before it.
    before = F.col("_shared") - F.col("_busy")
    return timed.groupBy(*own).agg(F.sum(-F.col("opens") * before).cast("bigint").alias(name))


def by_utc_day(intervals: DataFrame, start: str, end: str, day: str, seconds: str) -> DataFrame:
    """One row per interval and UTC calendar day it reaches into, with its seconds within that day.

    The seconds of all its days add up to an interval's length.  An interval that
    ends at midnight does not reach the new day.
    """
    begins, ends = F.unix_seconds(start), F.unix_seconds(end)

    def day_of(at: Column) -> Column:
        return F.floor(at / _DAY).cast("int")

    days = intervals.withColumn("_day", F.explode(F.sequence(day_of(begins), day_of(ends - 1))))
    first = F.col("_day").cast("bigint") * _DAY
    return days.withColumns({day: F.date_from_unix_date("_day"),
                             seconds: F.least(ends, first + _DAY) - F.greatest(begins, first)}).drop("_day")
