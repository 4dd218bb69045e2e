"""Dense numbers 1..n in a total order, without funnelling rows into one task.

A plain ``row_number()`` over an unpartitioned window sorts every row in a
single task.  Here Spark's range partitioning spreads the ordered rows over
tasks, each task notes every row's place in its own partition, and a running
total of the partition sizes (one row per partition) turns places into numbers.
The placed rows are stored before they are counted, so counting and numbering
see the same partitions even when an executor is lost in between.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import shared_root

#: ``monotonically_increasing_id`` keeps a row's partition above this bit and its place in the partition below.
_PLACE_BITS = 33
_PLACE, _PART, _BEFORE = "_dense_place", "_dense_part", "_dense_before"


def dense_keys(df: DataFrame, order: Sequence[Column], name: str, key_type: str = "bigint") -> DataFrame:
    """Number rows 1..n by ``order`` (which must be a total order) into column ``name``.

    ``order`` columns are ascending and may be any orderable values; callers put
    NULL-handling flags in front (for example ``first_seen IS NULL`` to sort
    NULLs last).  Rows equal in every ``order`` column get consecutive numbers
    in no particular sequence.  The rows are stored once in the session's
    checkpoint folder.
    """
    shared_root(df.sparkSession)
    placed = (df.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn(_PLACE, F.monotonically_increasing_id()).checkpoint(eager=True)
              .withColumn(_PART, F.shiftright(_PLACE, _PLACE_BITS)))
    sizes = placed.groupBy(_PART).agg(F.count(F.lit(1)).alias("_dense_size"))
    running = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_PART, F.coalesce(F.sum("_dense_size").over(running), F.lit(0)).alias(_BEFORE))
    place = F.col(_PLACE).bitwiseAND(F.lit((1 << _PLACE_BITS) - 1))
    keyed = placed.join(F.broadcast(offsets), _PART).withColumn("_dense_key", F.col(_BEFORE) + place + 1)
    return keyed.drop(name).withColumn(name, F.col("_dense_key").cast(key_type)).drop(
        _PART, _PLACE, _BEFORE, "_dense_key")
