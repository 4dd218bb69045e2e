"""Column layouts of the landing feeds and of the typed tables built from them."""

from __future__ import annotations

from pyspark.sql.types import (BinaryType, BooleanType, DateType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampType)

# The 16 business columns of an order line, in landing-file order.
ORDER_COLUMNS = [
    "subsidiary_id", "order_id", "order_timestamp", "customer_id", "region", "country", "city", "channel",
    "sku", "category", "qty", "unit_price", "discount_pct", "coupon_code", "total_amount", "order_date",
]

# The quality-checked order-line feed carries two more columns at the end.
SALES_COLUMNS = ORDER_COLUMNS + ["order_status", "shipping_cost"]

# Typed order lines: declared column order and types of the silver orders table.
TYPED_ORDERS = StructType([
    StructField("subsidiary_id", StringType()),
    StructField("order_id", StringType()),
    StructField("order_timestamp", TimestampType()),
    StructField("order_date", DateType()),
    StructField("customer_id", StringType()),
    StructField("region", StringType()),
    StructField("country", StringType()),
    StructField("city", StringType()),
    StructField("channel", StringType()),
    StructField("sku", StringType()),
    StructField("category", StringType()),
    StructField("qty", IntegerType()),
    StructField("unit_price", DoubleType()),
    StructField("discount_pct", DoubleType()),
    StructField("total_amount", DoubleType()),
    StructField("coupon_code", StringType()),
])

# Typed sales lines: the typed order columns plus status, shipping cost and lineage.
TYPED_SALES = StructType(TYPED_ORDERS.fields + [
    StructField("order_status", StringType()),
    StructField("shipping_cost", DoubleType()),
    StructField("source_file", StringType()),
])

FLAGGED_SALES = StructType(TYPED_SALES.fields + [
    StructField("is_quarantined", BooleanType()),
    StructField("quarantine_reason", StringType()),
])

# The 31 fields of an absence-type XML record, in document order.
ABSENCE_TYPE_FIELDS = [
    "abst_identifier", "abst_description", "abs_creation_date", "abs_creation_time", "abs_creation_user",
    "abst_avail_type", "abst_contributes_to_obligation", "abst_allow_extended_hours", "abst_allow_partial_only",
    "abst_is_bot", "abst_is_consider_for_long_term", "abst_is_for_grtw", "abst_is_active", "abst_is_open_ended",
    "abst_is_paid", "abst_is_signup_relief", "abst_is_unexcused", "abst_gener_days_off",
    "abst_can_be_auto_approved", "abst_can_submit_past_selfservice", "abst_cancel_on_depot_transfer",
    "abst_cancel_on_nobd_cleanup", "abst_cannot_overlap_work", "abst_concedes_acq_right",
    "abst_contributes_to_nsc", "abst_contributes_to_ot", "abst_contributes_to_tripper_score",
    "abst_disqualifies_for_stat", "abst_evaluate_request_rank", "abst_for_selfservice",
    "abst_force_obligation_zero",
]

# The eleven fields of an employee-absence XML record, in document order.
ABSENCE_FIELDS = [
    "abs_identifier", "abs_employee_badge", "abst_identifier", "abs_date_from", "abs_time_from", "abs_date_to",
    "abs_time_to", "abs_note", "abs_creation_date", "abs_creation_time", "abs_creation_user",
]

# Customer change records as the JSON feed carries them.
CUSTOMER_CHANGE = StructType([
    StructField("customer_id", LongType()),
    StructField("operation", StringType()),
    StructField("timestamp", LongType()),
    StructField("name", StringType()),
    StructField("email", StringType()),
    StructField("address", StringType()),
    StructField("city", StringType()),
    StructField("state", StringType()),
    StructField("zip_code", StringType()),
])

# Message envelopes copied from a broker into Parquet landing files.
ENVELOPE = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
])
