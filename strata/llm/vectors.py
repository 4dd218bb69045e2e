"""Near duplicates among embeddings: exact cosine similarity within each label, compared tile by tile.

Vectors are turned onto their principal axes, so that the first few coordinates
hold most of their length.  Sorted by the first coordinate they are cut into
blocks, and only blocks close enough on that axis meet.  Within a pair of blocks
the leading coordinates are multiplied first; what the others can still add is
bounded by the lengths of the remaining parts, and pairs that cannot reach the
threshold are dropped before the rest is computed.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.components import components
from strata.llm.staging import Staging, settled
from strata.operators.keys import dense_keys
from strata.sources.tables import read_table

THRESHOLD = 0.98
BLOCK_ROWS = 1024
#: Coordinates multiplied per step.
_STEP = 8
_ROUNDING = 1e-9


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: neither NULL nor all zero, every component finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Unit rows of a list column; shorter vectors are filled up with zeros."""
    sizes = lists.value_lengths().to_numpy()
    rows = np.zeros((len(sizes), width))
    values = lists.flatten().to_numpy().astype(np.float64)
    place = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    rows[np.repeat(np.arange(len(sizes)), sizes), place] = values
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # keeps squares of very large or small components finite
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _axes(vectors: DataFrame, width: int) -> np.ndarray:
    """Principal axes of all vectors, the strongest first (a width x width matrix)."""
    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = _matrix(batch.column(0), width)
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["m"])

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width * width)
        for batch in batches:
            for m in batch.column(0):
                total += np.frombuffer(m.as_py())
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["m"])

    one = vectors.select("vector").mapInArrow(moments, "m binary").repartition(1).mapInArrow(summed, "m binary").first()
    return np.linalg.eigh(np.frombuffer(one["m"]).reshape(width, width))[1][:, ::-1]


def _similar(a: np.ndarray, b: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of the pairs whose product reaches ``threshold``; coordinates come strongest first."""
    rest_a, rest_b = (np.sqrt(np.maximum((m[:, ::-1] ** 2).cumsum(axis=1)[:, ::-1], 0)) for m in (a, b))
    width = a.shape[1]
    for top in range(0, len(a), 128):
        part = a[top:top + 128]
        product = part[:, :_STEP] @ b[:, :_STEP].T
        if width > _STEP:
            reach = product + np.outer(rest_a[top:top + 128, _STEP], rest_b[:, _STEP])
            i, j = np.nonzero(reach >= threshold - _ROUNDING)
        else:
            i, j = np.nonzero(product >= threshold - _ROUNDING)
        value = product[i, j]
        for at in range(_STEP, width, _STEP):
            stop = min(at + _STEP, width)
            value = value + np.einsum("ij,ij->i", part[i, at:stop], b[j, at:stop])
            bound = value + (rest_a[top + i, stop] * rest_b[j, stop] if stop < width else 0)
            keep = bound >= threshold - _ROUNDING
            i, j, value = i[keep], j[keep], value[keep]
        yield top + i, j


def _compare(width: int, axes: np.ndarray, threshold: float):
    """For each pair of blocks: every linked vector's links there, and one link that holds its group together.

    Takes rows of (number of block a, number of block b, vectors of a, vectors of b).
    """
    def unpack(column: pa.Array, at: int):
        rows = column[at].values
        number, copies, group = (rows.field(f).to_numpy() for f in ("number", "copies", "group"))
        return number, copies, group, _matrix(rows.field("vector"), width)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                same_block = batch.column(0)[at] == batch.column(1)[at]
                na, ca, ga, a = unpack(batch.column(2), at)
                nb, cb, gb, b = (na, ca, ga, a) if same_block else unpack(batch.column(3), at)
                numbers = na if same_block else np.concatenate([na, nb])
                links, group = np.zeros(len(numbers), np.int64), np.arange(len(numbers))
                found = [np.zeros((2, 0), np.int64)]
                for i, j in _similar(a @ axes, b @ axes, threshold):
                    exact = (ga[i] == gb[j]) & ((i != j) if same_block else True)
                    i, j = i[exact], j[exact]
                    exact = np.einsum("ij,ij->i", a[i], b[j]) >= threshold
                    i, j = i[exact], j[exact]
                    links[:len(na)] += np.bincount(i, cb[j], len(na)).astype(np.int64)
                    if not same_block:
                        links[len(na):] += np.bincount(j, ca[i], len(nb)).astype(np.int64)
                        j = j + len(na)
                    found.append(np.stack([i, j]))
                i, j = np.concatenate(found, axis=1)
                while True:
                    before = group.copy()
                    np.minimum.at(group, i, before[j])
                    np.minimum.at(group, j, before[i])
                    group = group[group]
                    if (group == before).all():
                        break
                on = np.flatnonzero(links)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(numbers[on]), pa.array(links[on]), pa.array(numbers[group[on]])],
                    ["number", "links", "root"])
    return run


def similar_vectors(rows: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """(vec_id, n_links, component_id, kept): groups of vectors linked by a cosine of at least ``threshold``.

    ``rows`` has vec_id, embedding and label.  Only vectors with equal labels
    (not NULL) and equal lengths link.  NULL and zero vectors, and those with
    NULL or non-finite components, link with nothing.  ``component_id`` is the
    group's smallest vec_id, and ``kept`` marks that vector.  Equal vectors are
    compared as one, however many there are.  A repeated row counts as another
    vector.
    """
    rows = rows.select(F.col("vec_id").cast("bigint"), "label", F.col("embedding").alias("vector"))
    good = rows.where(F.col("label").isNotNull() & usable(F.col("vector")))
    width = good.agg(F.max(F.size("vector"))).first()[0]
    if width is None:
        return rows.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.lit(True).alias("kept"))
    with Staging(rows.sparkSession, "vectors") as stage:
        distinct = stage.table(good.groupBy("label", "vector").agg(
            F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("least_id")), "distinct")
        axes = _axes(distinct, width)

        @F.arrow_udf("double")
        def first_coordinate(vectors: pa.Array) -> pa.Array:
            return pa.array(_matrix(vectors, width) @ axes[:, 0])

        ordered = distinct.withColumn("along", first_coordinate("vector"))
        placed = dense_keys(ordered, [F.col("label"), F.size("vector"), F.col("along"), F.col("vector")], "number")
        placed = stage.table(placed.withColumn("block", F.call_function("div", F.col("number"), F.lit(BLOCK_ROWS)))
                             .withColumn("group", F.xxhash64("label", F.size("vector"))), "placed")
        # Unit vectors this similar lie at most ``apart`` from each other, on every axis.
        apart = sqrt(2 - 2 * threshold) + _ROUNDING if threshold < 1 else 1e-4
        spans = placed.groupBy("group", "block").agg(F.min("along").alias("low"), F.max("along").alias("high"))

        def cells(low: Column, high: Column) -> Column:
            return F.explode(F.sequence(F.floor(low / apart), F.floor(high / apart)))

        left = spans.select("group", F.col("block").alias("a"), F.col("high").alias("high_a"),
                            F.col("low").alias("low_a"), cells(F.col("low"), F.col("high") + apart).alias("cell"))
        right = spans.select("group", F.col("block").alias("b"), F.col("low").alias("low_b"),
                             cells(F.col("low"), F.col("high")).alias("cell"))
        pairs = left.join(right, ["group", "cell"]).where(
            (F.col("a") <= F.col("b")) & (F.col("low_b") <= F.col("high_a") + apart)).select("a", "b").distinct()
        blocks = placed.groupBy("block").agg(
            F.array_sort(F.collect_list(F.struct("number", "copies", "group", "vector"))).alias("v"))
        tiles = (pairs.join(blocks.select(F.col("block").alias("a"), F.col("v").alias("va")), "a")
                 .join(blocks.select(F.col("block").alias("b"), F.col("v").alias("vb")), "b").select("a", "b", "va", "vb"))
        found = stage.table(tiles.mapInArrow(_compare(width, axes, threshold),
                                             "number bigint, links bigint, root bigint"), "links")
        groups = components(found, "number", "root")
        grouped = placed.join(groups.withColumnRenamed("node", "number"), "number", "left").withColumn(
            "component", F.coalesce("component", "number"))
        names = grouped.groupBy("component").agg(F.min("least_id").alias("name"))
        links = found.groupBy("number").agg(F.sum("links").alias("links"))
        judged = (grouped.join(names, "component").join(links, "number", "left").select(
            "label", "vector", "name", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
        out = rows.join(judged, ["label", "vector"], "left").select(
            "vec_id", F.coalesce("links", F.lit(0)).cast("bigint").alias("n_links"),
            F.coalesce("name", "vec_id").alias("component_id"))
        return settled(out.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all embeddings whose cosine within their label is at least 0.98."""
    return similar_vectors(read_table(spark, tables_dir, "embeddings"))
