"""Message envelopes: decode once, route by topic, extract typed payload fields.

The JSON value of each envelope is parsed exactly once, in bronze, into a
VARIANT column.  Routing is a filter on the topic, and each route reads its
fields from the VARIANT by exact, case-sensitive path, so no JSON text is parsed
twice and no Python touches a row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.timezones import utc_date, utc_hour, utc_instant

#: The three routed topics; envelopes of any other topic stay in bronze only.
MARKETING = "business_events_marketing"
LOGISTICS = "business_events_logistics"
STORE_OPS = "business_events_store_ops"
ROUTED_TOPICS = (MARKETING, LOGISTICS, STORE_OPS)

PAYLOAD = "event_data_variant"


def decode(envelopes: DataFrame) -> DataFrame:
    """Bronze events: key and topic as text, the JSON value parsed once (invalid JSON fails).

    Lineage columns (``source_file``, ``file_mod_time``) pass through when present.
    """
    lineage = [F.col("source_file")] if "source_file" in envelopes.columns else []
    if "file_mod_time" in envelopes.columns:
        lineage.append(utc_instant(envelopes, "file_mod_time").alias("file_mod_time"))
    return envelopes.select(
        F.col("key").cast("string").alias("event_id"),
        F.parse_json(F.col("value").cast("string")).alias(PAYLOAD),
        F.col("topic").alias("event_group"),
        F.col("partition").cast("string").alias("partition"),
        F.col("offset").cast("string").alias("offset"),
        *lineage,
    )


def malformed(envelopes: DataFrame) -> DataFrame:
    """Envelopes whose value is no valid JSON, with its bytes as landed."""
    lineage = [c for c in ("source_file", "file_mod_time") if c in envelopes.columns]
    return envelopes.select(
        F.col("key").cast("string").alias("event_id"), F.col("value").alias("raw_value"),
        F.col("topic").alias("event_group"), F.col("partition").cast("string").alias("partition"),
        F.col("offset").cast("string").alias("offset"), *lineage)


def field(name: str, type_: str = "string", payload: str = PAYLOAD) -> Column:
    """A payload field by exact JSON name; missing or JSON null gives NULL."""
    return F.variant_get(F.col(payload), f"$.{name}", type_)


@dataclass(frozen=True)
class Route:
    topic: str
    fields: tuple[tuple[str, str], ...]
    time_column: str = "timestamp"

    def extract(self, bronze: DataFrame) -> DataFrame:
        """The route's rows with typed payload fields, keeping the payload and lineage."""
        rows = bronze.filter(F.col("event_group") == F.lit(self.topic))
        lineage = [c for c in ("source_file", "file_mod_time") if c in bronze.columns]
        return rows.select(
            "event_id",
            field("event_id").alias("extracted_event_id"),
            field("timestamp", "timestamp").alias(self.time_column),
            "event_group",
            field("event_type").alias("event_type"),
            field("subsidiary_id").alias("subsidiary_id"),
            *[field(n, t).alias(n) for n, t in self.fields],
            PAYLOAD,
            *lineage,
        )


MARKETING_ROUTE = Route(MARKETING, (
    ("campaign_id", "string"), ("channel", "string"), ("impressions", "bigint"), ("clicks", "bigint"),
    ("conversions", "bigint"), ("spend_usd", "double")))
LOGISTICS_ROUTE = Route(LOGISTICS, (
    ("warehouse_id", "string"), ("carrier", "string"), ("batch_id", "string"), ("num_packages", "bigint"),
    ("destination_region", "string")))
STORE_OPS_ROUTE = Route(STORE_OPS, (
    ("store_id", "string"), ("city", "string"), ("region", "string"), ("opened_by_employee_id", "string")),
    time_column="extracted_timestamp")


def _event_id() -> Column:
    return F.coalesce(F.col("extracted_event_id"), F.col("event_id")).alias("event_id")


def marketing_silver(intermediate: DataFrame) -> DataFrame:
    """One id per event plus per-event click-through rate and cost per click (0 on a zero divisor)."""
    return intermediate.select(
        _event_id(), "timestamp", "event_group", "event_type", "subsidiary_id", "campaign_id", "channel",
        "impressions", "clicks", "conversions", "spend_usd",
        F.when(F.col("impressions") > 0, F.col("clicks") / F.col("impressions")).otherwise(F.lit(0.0))
        .alias("click_through_rate"),
        F.when(F.col("clicks") > 0, F.col("spend_usd") / F.col("clicks")).otherwise(F.lit(0.0))
        .alias("cost_per_click"),
    )


def logistics_silver(intermediate: DataFrame) -> DataFrame:
    """Shipments with a warehouse and a batch; valid when packages > 0; with the UTC event date."""
    rows = intermediate.filter(F.col("warehouse_id").isNotNull() & F.col("batch_id").isNotNull())
    return rows.select(
        _event_id(), "timestamp", "event_group", "event_type", "subsidiary_id", "warehouse_id", "carrier",
        "batch_id", "num_packages", "destination_region",
        F.coalesce(F.col("num_packages") > 0, F.lit(False)).alias("is_valid_shipment"),
        utc_date(F.col("timestamp")).alias("event_date"),
    )


def store_ops_silver(intermediate: DataFrame) -> DataFrame:
    """Store events with time, store and type; UTC date and hour; store number from the store id."""
    rows = intermediate.filter(F.col("extracted_timestamp").isNotNull() & F.col("store_id").isNotNull()
                               & F.col("event_type").isNotNull())
    ts = F.col("extracted_timestamp")
    return rows.select(
        _event_id(), ts.alias("timestamp"), "event_group", "event_type", "subsidiary_id", "store_id", "city",
        "region", "opened_by_employee_id",
        utc_date(ts).alias("event_date"), utc_hour(ts).alias("event_hour"),
        F.get(F.split(F.col("store_id"), "_", -1), 2).alias("store_number"),
    )
