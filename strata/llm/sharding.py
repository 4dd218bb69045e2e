"""Shuffled shards: a reproducible permutation of the rows whose shard and slot can be computed.

Rows get global numbers 0 .. n-1 in a fixed order.  A Feistel network permutes
the numbers of a rectangle just large enough to hold them; a number that lands
outside 0 .. n-1 is permuted again until it falls inside (cycle walking), so
the whole is a permutation of 0 .. n-1.  The permuted number, divided by the
number of shards, gives the slot and leaves the shard.
"""

from __future__ import annotations

from math import isqrt
from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.staging import unused_name
from strata.operators.keys import dense_keys
from strata.sources.tables import read_table

ROUNDS = 4
#: A walk this long happens with a chance below 2 ** -300, and never for small tables.
LONGEST_WALK = 64


def _div(a: Column, b: int) -> Column:
    return F.call_function("div", a, F.lit(b).cast("bigint"))


def feistel(number: Column, rows: int, columns: int, seed: int) -> Column:
    """Permute 0 .. rows * columns - 1: each round shifts one coordinate by a hash of the other."""
    row, column = _div(number, columns), F.pmod(number, F.lit(columns).cast("bigint"))
    for i in range(ROUNDS):
        if i % 2:
            column = F.pmod(column + F.pmod(F.xxhash64(row, F.lit(i), F.lit(seed)), F.lit(columns)), F.lit(columns))
        else:
            row = F.pmod(row + F.pmod(F.xxhash64(column, F.lit(i), F.lit(seed)), F.lit(rows)), F.lit(rows))
    return row * F.lit(columns) + column


def permuted(number: Column, total: int, seed: int) -> Column:
    """Where the permutation of 0 .. total - 1 chosen by ``seed`` sends ``number``."""
    rows = isqrt(max(total, 1) - 1) + 1
    columns = -(-max(total, 1) // rows)
    outside = rows * columns - total
    once = feistel(number, rows, columns, seed)
    if outside <= 0:
        return once
    steps = F.sequence(F.lit(1), F.lit(min(outside, LONGEST_WALK)))
    return F.aggregate(steps, once, lambda at, _: F.when(at < total, at).otherwise(feistel(at, rows, columns, seed)))


def shuffled_shards(rows: DataFrame, order: Sequence[str], shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 .. shards - 1) and ``slot`` (gapless from 0 in each shard) to every row.

    Shard sizes differ by one row at most.  The placement depends only on the
    rows, ``shards`` and ``seed``: ``order`` names columns that put the rows in
    a fixed order (NULLs first); rows equal in all of them are interchangeable.
    Existing columns named shard or slot are replaced.  An empty table gives an
    empty result.  Pass narrow rows: all columns are sorted and stored once.
    """
    rows = rows.drop("shard", "slot")
    row = unused_name(rows, "_row")
    numbered = dense_keys(rows, [F.col(c) for c in order], row)
    place = permuted(F.col(row) - 1, numbered.count(), seed)
    return (numbered.withColumn(row, place).withColumn("shard", F.pmod(row, F.lit(shards)).cast("int"))
            .withColumn("slot", _div(F.col(row), shards)).drop(row))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place every document in one of 40 shuffled shards of equal row counts, with its size and text checksum.

    ``size`` is the text's UTF-8 bytes plus 16 for the row itself.  A NULL text counts as no bytes.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    documents = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"))
    return shuffled_shards(documents, ["doc_id", "text_crc32", "size"], 40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
