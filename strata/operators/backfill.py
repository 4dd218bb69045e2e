"""Fill missing fields of a row from other rows of its group."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fill_from_group(rows: DataFrame, group: str, fields: Sequence[str]) -> DataFrame:
    """Rows that lack one of ``fields``, with each filled where the whole group knows exactly one value for it.

    Text is compared as it is.  Rows without a group, and fields for which the
    group holds none or several values, stay as they are.  Repeated rows stay
    repeated.  Groups are reduced to one row each before anything is joined, and
    only rows with a gap are joined, so a very large group costs little.
    """
    gaps = F.lit(False)
    for field in fields:
        gaps = gaps | F.col(field).isNull()
    lacking = rows.filter(gaps)
    known = rows.filter(F.col(group).isNotNull()).groupBy(group).agg(
        *[F.when(F.min(f) == F.max(f), F.min(f)).alias(f"_only_{f}") for f in fields])
    filled = lacking.filter(F.col(group).isNotNull()).join(known, group, "left").select(
        *[F.coalesce(c, f"_only_{c}").alias(c) if c in fields else F.col(c) for c in rows.columns])
    return filled.unionByName(lacking.filter(F.col(group).isNull()))
