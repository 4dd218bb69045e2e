"""A type 2 history that takes up new changes without being rebuilt.

The stored table holds every change with the time of its successor, deletes
included.  Each batch adds one folder with the rows it adds or alters: its own
changes, and those whose successor is now another.  Of several rows for one key
and sequence the one from the latest batch counts, so nothing is ever rewritten
in place, and a batch that was stopped halfway is simply done again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import cdc
from strata.streaming.batches import batch_folders

_NEXT, _BATCH = "_next", "_batch"


@dataclass(frozen=True)
class Layout:
    """Key and payload columns with their types, and the names of the sequence and delete columns."""
    keys: dict[str, str]
    payload: dict[str, str]
    sequence: str
    is_delete: str

    def schema(self) -> str:
        columns = self.keys | {self.sequence: "timestamp", self.is_delete: "boolean"} | self.payload
        return ", ".join(f"`{name}` {kind}" for name, kind in columns.items())


def _linked_changes(spark: SparkSession, table: str, layout: Layout, folders: list[str]) -> DataFrame:
    """Every change in ``folders`` with its successor, as the latest batch left it."""
    schema = f"{layout.schema()}, {_NEXT} timestamp, {_BATCH} int"
    if not folders:
        return spark.createDataFrame([], schema).drop(_BATCH)
    rows = spark.read.schema(schema).parquet(*[f"{table}/{folder}" for folder in folders])
    rest = [layout.is_delete, *layout.payload, _NEXT]
    latest = rows.groupBy(*layout.keys, layout.sequence).agg(F.max_by(F.struct(*rest), _BATCH).alias("_row"))
    return latest.select(*layout.keys, layout.sequence, "_row.*")


def apply(spark: SparkSession, changes: DataFrame, table: str, batch: str, layout: Layout) -> None:
    """Take up one batch of changes, in any order of arrival, as folder ``batch`` (``flow/batch-N``) of ``table``.

    Only stored changes of the batch's keys are looked at, and only rows that are
    new or have a new successor are written.  Keys and sequences must not be
    NULL.  Applying a batch again changes nothing.
    """
    keys, payload = list(layout.keys), list(layout.payload)
    folders = batch_folders(spark, table)
    if batch in folders:
        return
    columns = [*keys, layout.sequence, layout.is_delete, *payload]
    new = changes.select(*columns)
    stored = _linked_changes(spark, table, layout, folders).join(new.select(*keys).distinct(), keys, "left_semi")
    both = cdc.collapse_same_sequence(stored.select(*columns).unionByName(new), keys, layout.sequence,
                                      layout.is_delete, payload)
    linked = cdc.with_next_sequence(both, keys, layout.sequence, _NEXT).select(*columns, _NEXT)
    altered = linked.subtract(stored.select(*columns, _NEXT))
    altered.withColumn(_BATCH, F.lit(len(folders))).write.mode("overwrite").parquet(f"{table}/{batch}")


def versions(spark: SparkSession, table: str, layout: Layout, start: str, end: str) -> DataFrame:
    """The history: one row per version from ``start`` up to ``end``, which is NULL while it is in force."""
    linked = _linked_changes(spark, table, layout, batch_folders(spark, table))
    return linked.filter(~F.col(layout.is_delete)).select(
        *layout.keys, *layout.payload, F.col(layout.sequence).alias(start), F.col(_NEXT).alias(end))
