"""Running totals and successors within keys of any size.

A window partitioned by a key puts all rows of that key into one task.  Here
the rows are dealt into sorted ranges of (key, order) first, so a key with very
many rows, even at one time of day, spreads over many tasks.  Each range works
on its own; what a range must know of the others (totals before it, the first
value after it) comes from a summary with one row per range and key.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import shared_root

RANGE = "_range"


def dealt(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """The rows in sorted ranges of (keys, order), numbered in column ``_range``.

    The result is stored in the session's checkpoint folder: ranges are found by
    sampling, and must stay the same for every later step.
    """
    shared_root(rows.sparkSession)
    return rows.repartitionByRange(*keys, order).withColumn(RANGE, F.spark_partition_id()).checkpoint(eager=True)


def along(rows: DataFrame, keys: Sequence[str], order: str, totals: dict[str, Column] | None = None,
          following: str | None = None) -> DataFrame:
    """Add running totals and the next row's ``order`` value to rows from :func:`dealt`.

    A total includes the row itself; ``following`` names the column for the next
    value, NULL on a key's last row.  Keys must not be NULL.  Rows of a key
    with equal order come in any sequence.
    """
    totals = totals or {}
    inside = Window.partitionBy(RANGE, *keys).orderBy(order)
    so_far = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranges = rows.groupBy(RANGE, *keys).agg(F.min(order).alias("_first"), *[F.sum(c).alias(n) for n, c in totals.items()])
    across = Window.partitionBy(*keys).orderBy(RANGE)
    earlier = across.rowsBetween(Window.unboundedPreceding, -1)
    others = ranges.select(RANGE, *keys, F.lead("_first").over(across).alias("_after"),
                           *[F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(f"_before_{n}") for n in totals])
    new = {n: F.sum(c).over(so_far) for n, c in totals.items()}
    if following:
        new[following] = F.lead(order).over(inside)
    joined = rows.withColumns(new).join(others, [RANGE, *keys])
    return joined.select(
        *[c for c in rows.columns if c not in new],
        *[(F.col(n) + F.col(f"_before_{n}")).alias(n) for n in totals],
        *([F.coalesce(following, "_after").alias(following)] if following else []))
