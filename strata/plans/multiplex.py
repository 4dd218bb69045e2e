"""Business-event multiplex: landed envelopes → bronze → per-topic silver → gold KPIs.

The batch queries here read the landed envelope table directly.  Bronze parses
each JSON value once; every route filters bronze by topic (a predicate Spark
pushes into the Parquet scan when bronze is stored) and extracts its fields
from the VARIANT.  Only the campaign summary and the profiles shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.numeric import beyond, exact, joined, ratio, round_money
from strata.functions.timezones import utc_instant
from strata.operators import envelopes as E
from strata.sources.tables import read_table

ENVELOPE_TABLE = "event_envelopes"


def bronze_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed envelope decoded once; redelivered copies kept."""
    return E.decode(read_table(spark, tables_dir, ENVELOPE_TABLE))


def marketing_intermediate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.MARKETING_ROUTE.extract(bronze_events(spark, tables_dir)).drop(E.PAYLOAD, "file_mod_time")


def logistics_intermediate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.LOGISTICS_ROUTE.extract(bronze_events(spark, tables_dir)).drop(E.PAYLOAD, "file_mod_time")


def store_ops_intermediate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.STORE_OPS_ROUTE.extract(bronze_events(spark, tables_dir)).drop(E.PAYLOAD, "file_mod_time")


def marketing_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.marketing_silver(E.MARKETING_ROUTE.extract(bronze_events(spark, tables_dir)))


def logistics_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.logistics_silver(E.LOGISTICS_ROUTE.extract(bronze_events(spark, tables_dir)))


def store_ops_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.store_ops_silver(E.STORE_OPS_ROUTE.extract(bronze_events(spark, tables_dir)))


def summarise_campaigns(silver: DataFrame) -> DataFrame:
    """Campaign KPIs from marketing silver; ratios of unrounded sums, NULL on a zero divisor."""
    sums = silver.groupBy("campaign_id", "subsidiary_id", "channel").agg(
        F.count(F.lit(1)).alias("total_events"),
        F.sum("impressions").alias("total_impressions"),
        F.sum("clicks").alias("total_clicks"),
        F.sum("conversions").alias("total_conversions"),
        F.sum(exact("spend_usd")).alias("spend"),
        F.sum(beyond("spend_usd")).alias("spend_beyond"),
    )
    return sums.select(
        "campaign_id", "subsidiary_id", "channel", "total_events", "total_impressions", "total_clicks",
        "total_conversions",
        joined(round_money("spend"), "spend_beyond").alias("total_spend_usd"),
        ratio("total_clicks", "total_impressions", 2, 100).alias("ctr_percentage"),
        ratio("total_conversions", "total_clicks", 2, 100).alias("conversion_rate_percentage"),
        joined(ratio("spend", "total_conversions"),
               F.try_divide("spend_beyond", "total_conversions")).alias("cost_per_conversion"),
    )


def campaign_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaign KPIs per campaign, subsidiary and channel, redelivered copies counted."""
    return summarise_campaigns(marketing_silver(spark, tables_dir))


def envelope_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every envelope with key and value as text and the payload's id and time."""
    raw = read_table(spark, tables_dir, ENVELOPE_TABLE)
    parsed = raw.select(
        F.col("key").cast("string").alias("key_text"),
        F.col("value").cast("string").alias("value_str"),
        "topic", "partition", "offset",
    ).withColumn("v", F.parse_json("value_str"))
    return parsed.select(
        "key_text", "value_str", "topic", "partition", "offset",
        E.field("event_id", payload="v").alias("extracted_event_id"),
        E.field("timestamp", "timestamp", payload="v").alias("extracted_timestamp"),
    )


def envelope_preview(spark: SparkSession, tables_dir: str, rows: int = 10) -> DataFrame:
    """A repeatable preview: the first ``rows`` envelopes by topic, partition, offset and file.

    ``orderBy().limit()`` plans as a top-k: each task keeps its own best ``rows``
    and only those reach the final merge.
    """
    raw = read_table(spark, tables_dir, ENVELOPE_TABLE)
    order = ["topic", "partition", "offset", "source_file"]
    top = raw.orderBy(*order).limit(rows)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        F.col("key").cast("string").alias("key_text"),
        F.col("value").cast("string").alias("value_str"),
        "topic", "partition", "offset", "source_file",
    )


def total_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ENVELOPE_TABLE).agg(F.count(F.lit(1)).alias("total_rows"))


def rows_per_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_table(spark, tables_dir, ENVELOPE_TABLE)
    return raw.groupBy("topic").agg(F.count(F.lit(1)).alias("total_rows"))


def unrouted_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Envelopes of topics no route takes, profiled per topic."""
    raw = read_table(spark, tables_dir, ENVELOPE_TABLE)
    other = raw.filter(~F.col("topic").isin(*E.ROUTED_TOPICS))
    return other.groupBy("topic").agg(
        F.count(F.lit(1)).alias("envelopes"),
        F.count_distinct("key").alias("distinct_keys"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.min(utc_instant(raw, "file_mod_time")).alias("first_landed"),
        F.max(utc_instant(raw, "file_mod_time")).alias("last_landed"),
    )


def redelivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic: envelopes landed, distinct messages, copies delivered again, and files holding copies.

    A message is identified by (topic, partition, offset); every further landed
    row with the same identity is a redelivered copy.  Counting the distinct
    identities is an aggregate over the identity columns, so the copies of a
    busy topic spread over many tasks.
    """
    raw = read_table(spark, tables_dir, ENVELOPE_TABLE)
    per_message = raw.groupBy("topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("source_file").alias("files"))
    files_with_copies = raw.select("topic", "partition", "offset", "source_file").join(
        per_message.filter(F.col("copies") > 1).select("topic", "partition", "offset"),
        ["topic", "partition", "offset"], "left_semi")
    redelivery_files = files_with_copies.groupBy("topic").agg(
        F.count_distinct("source_file").alias("files_with_copies"))
    counts = per_message.groupBy("topic").agg(
        F.sum("copies").alias("envelopes"),
        F.count(F.lit(1)).alias("distinct_messages"))
    return counts.join(redelivery_files, "topic", "left").select(
        "topic", "envelopes", "distinct_messages",
        (F.col("envelopes") - F.col("distinct_messages")).alias("redelivered_copies"),
        F.coalesce("files_with_copies", F.lit(0)).cast("bigint").alias("files_with_copies"))
