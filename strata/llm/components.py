"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.staging import settled


def _stars(links: DataFrame) -> DataFrame:
    """One large-star and one small-star step: hang neighbours on ever smaller nodes.

    ``links`` holds (node, lower) with node > lower.  Every step keeps the
    components as they are; only counts and minima are taken per node, so a
    node with very many links is never gathered in one task.
    """
    both = links.unionByName(links.select(F.col("lower").alias("node"), F.col("node").alias("lower")))
    least = both.groupBy("node").agg(F.min("lower").alias("least")).withColumn("least", F.least("node", "least"))
    large = (both.join(least, "node").where(F.col("lower") > F.col("node"))
             .select(F.col("lower").alias("node"), F.col("least").alias("lower")).distinct())
    least = large.groupBy("node").agg(F.min("lower").alias("least"))
    small = large.join(least, "node").where(F.col("lower") != F.col("least"))
    return (small.select(F.col("lower").alias("node"), F.col("least").alias("lower"))
            .unionByName(least.withColumnRenamed("least", "lower")).distinct())


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node that has a link: the smallest node it can reach.

    ``a`` and ``b`` name the columns of the two linked nodes (both bigint).
    Links from a node to itself and links with a NULL end are ignored.  Uses
    the alternating star steps of Kiveris et al., "Connected components in
    MapReduce and beyond"; each step's links are kept in the checkpoint folder.
    """
    links = settled(links.where(F.col(a) != F.col(b))
                    .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("lower")).distinct())

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "lower"))).first())

    before = state(links)
    while before[0]:
        links = settled(_stars(links))
        after = state(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("lower").alias("node")).distinct().withColumn("component", F.col("node"))
    return links.withColumnRenamed("lower", "component").unionByName(roots)
