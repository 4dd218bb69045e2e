"""Order-line quality jobs: type, flag six rules, split, repair, queue and monitor.

Every job here reads the raw order-line bronze table (all text) and derives its
result with native expressions.  The only shuffles are the final aggregates;
flagging, splitting and repairing are narrow, so they stream through one stage
per input split.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.numeric import SKETCH_BITS, money_mean, money_sum, ratio
from strata.functions.casting import to_date_ymd, to_double, to_int_strict, to_utc_timestamp_text
from strata.functions.timezones import utc_date, utc_instant
from strata.operators import quality as Q
from strata.operators.backfill import fill_from_group
from strata.session import run_clock
from strata.sources.schemas import TYPED_SALES
from strata.sources.tables import read_table, table_path

RAW_SALES_TABLE = "txn_feed"


def type_sales(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed sales lines in the declared column order; untypable text becomes NULL.

    Columns named in ``keep`` (lineage such as ``file_mod_time``) follow unchanged.
    """
    typed = {
        "order_timestamp": to_utc_timestamp_text("order_timestamp"),
        "order_date": to_date_ymd("order_date"),
        "qty": to_int_strict("qty"),
        "unit_price": to_double("unit_price"),
        "discount_pct": to_double("discount_pct"),
        "total_amount": to_double("total_amount"),
        "shipping_cost": to_double("shipping_cost"),
    }
    return raw.select([
        (typed[f.name] if f.name in typed else F.col(f.name)).cast(f.dataType).alias(f.name)
        for f in TYPED_SALES.fields
    ] + [F.col(c) for c in keep])


def typed_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed bronze order lines: every raw row, repeats kept."""
    return type_sales(read_table(spark, tables_dir, RAW_SALES_TABLE))


def flagged_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed order lines with ``is_quarantined`` and the ordered ``quarantine_reason``."""
    return Q.flag(typed_sales(spark, tables_dir))


def valid_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines passing all six rules, flag columns removed."""
    return Q.valid_rows(flagged_sales(spark, tables_dir))


def quarantined_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines failing any rule, with the flag and the failure messages."""
    return Q.quarantined_rows(flagged_sales(spark, tables_dir))


def repaired_sales(spark: SparkSession, tables_dir: str, clock: _dt.datetime | None = None) -> DataFrame:
    """Quarantined lines repaired where a rule allows it and passing every rule afterwards."""
    repaired = Q.repair(quarantined_sales(spark, tables_dir))
    return repaired.withColumn("repair_applied_at", run_clock(spark, clock))


def repaired_sales_summary(spark: SparkSession, tables_dir: str, clock: _dt.datetime | None = None) -> DataFrame:
    """The repaired lines' identifying and repaired columns, stamped with the repair time."""
    return repaired_sales(spark, tables_dir, clock).select(
        "order_id", "customer_id", "sku", "discount_pct", "order_date", "shipping_cost", "source_file",
        "repair_applied_at")


def remediation_queue(spark: SparkSession, tables_dir: str, clock: _dt.datetime | None = None) -> DataFrame:
    """Every quarantined line with its business columns, reasons, priority and action."""
    queue = Q.remediation(quarantined_sales(spark, tables_dir))
    return queue.withColumn("detected_at", run_clock(spark, clock))


def remediation_queue_summary(spark: SparkSession, tables_dir: str, clock: _dt.datetime | None = None) -> DataFrame:
    """The queue's triage view: line, file, primary failure, priority, action and detection time."""
    return remediation_queue(spark, tables_dir, clock).select(
        "order_id", "source_file", "primary_reason", "priority", "recommended_action", "detected_at")


def curated_sales(spark: SparkSession, tables_dir: str, clock: _dt.datetime | None = None) -> DataFrame:
    """Valid lines plus repaired lines, tagged by ``record_origin``; duplicates kept (one scan)."""
    return Q.curate(flagged_sales(spark, tables_dir), run_clock(spark, clock))


def curated_sales_summary(spark: SparkSession, tables_dir: str, clock: _dt.datetime | None = None) -> DataFrame:
    return curated_sales(spark, tables_dir, clock).select(
        "order_id", "customer_id", "sku", "discount_pct", "order_date", "shipping_cost", "source_file",
        "record_origin", "repair_applied_at")


def summarise_sales(lines: DataFrame, refreshed_at) -> DataFrame:
    """Sales by region, country and category: distinct orders and customers, units, money, dates.

    Money is summed exactly (DECIMAL) so the rounded figures do not depend on the
    order in which partial sums meet.
    """
    return lines.groupBy("region", "country", "category").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.sum("qty").cast("bigint").alias("total_quantity_sold"),
        money_sum("total_amount").alias("total_revenue"),
        money_mean("total_amount").alias("avg_order_value"),
        money_mean("discount_pct").alias("avg_discount_pct"),
        F.min("order_date").alias("earliest_order_date"),
        F.max("order_date").alias("latest_order_date"),
    ).withColumn("last_refreshed_at", refreshed_at)


def sales_analytics(spark: SparkSession, tables_dir: str, clock: _dt.datetime | None = None) -> DataFrame:
    """Sales summary over lines that pass all six quality rules."""
    return summarise_sales(valid_sales(spark, tables_dir), run_clock(spark, clock))


def curated_sales_analytics(spark: SparkSession, tables_dir: str, clock: _dt.datetime | None = None) -> DataFrame:
    """Sales summary over curated lines: valid ones plus those that pass after repair."""
    return summarise_sales(curated_sales(spark, tables_dir, clock), run_clock(spark, clock))


def sales_analytics_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct orders and customers per region, country and category.

    HyperLogLog++ sketches merge partially on every partition, so the shuffle
    carries one small sketch per group and partition instead of every distinct
    id; the standard error is about 0.8 %.
    """
    return valid_sales(spark, tables_dir).groupBy("region", "country", "category").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("order_id", SKETCH_BITS)).cast("double").alias("orders_approx"),
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", SKETCH_BITS)).cast("double").alias("customers_approx"),
    )


def summarise_quality(flagged: DataFrame, refreshed_at) -> DataFrame:
    """Per order date (NULL is a group): checked, quarantined and valid lines and the rate."""
    return flagged.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(F.col("is_quarantined")).alias("quarantined_records"),
    ).select(
        "order_date", "total_records", "quarantined_records",
        (F.col("total_records") - F.col("quarantined_records")).alias("valid_records"),
        ratio("quarantined_records", "total_records", 2, 100).alias("quarantine_rate_pct"),
        refreshed_at.alias("last_refreshed_at"),
    )


def dq_monitoring(spark: SparkSession, tables_dir: str, clock: _dt.datetime | None = None) -> DataFrame:
    """Daily quality monitor over all order lines."""
    return summarise_quality(flagged_sales(spark, tables_dir), run_clock(spark, clock))


def rank_failures(quarantined: DataFrame) -> DataFrame:
    """Failure messages ranked by how many quarantined lines carry them.

    Each line contributes one row per failed rule; the result of a few rows is
    ranked with a window over a single tiny partition.
    """
    failed = quarantined.select(F.explode(F.split("quarantine_reason", Q.REASON_SEPARATOR)).alias("rule_name"))
    counts = failed.groupBy("rule_name").agg(F.count(F.lit(1)).alias("violations"))
    rank = Window.orderBy(F.col("violations").desc(), F.col("rule_name").asc())
    return counts.select(F.row_number().over(rank).cast("int").alias("position"), "rule_name", "violations")


def dq_rule_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality rules that most order lines fail."""
    return rank_failures(quarantined_sales(spark, tables_dir))


def rows_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records contributed by each landed file of the raw order-line table."""
    raw = read_table(spark, tables_dir, RAW_SALES_TABLE)
    return raw.groupBy("source_file").agg(F.count(F.lit(1)).alias("record_count")).withColumn(
        "data_profile", F.lit("Clean baseline data"))


def remediation_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Queue size by priority and primary failure: rows, distinct orders and affected files."""
    queue = Q.remediation(quarantined_sales(spark, tables_dir))
    return queue.groupBy("priority", "primary_reason").agg(
        F.count(F.lit(1)).alias("queued_rows"),
        F.count_distinct("order_id").alias("distinct_orders"),
        F.count_distinct("source_file").alias("files"),
    )


def file_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: valid, quarantined and repairable lines and the quarantine rate."""
    rules = Q.sales_rules()
    keys_present = Q.all_pass([r for r in rules if r.repair is None])
    flagged = flagged_sales(spark, tables_dir)
    per_file = flagged.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(~F.col("is_quarantined")).alias("valid_records"),
        F.count_if(F.col("is_quarantined") & keys_present).alias("repairable_records"),
    )
    return per_file.select(
        "source_file", "total_records", "valid_records",
        (F.col("total_records") - F.col("valid_records")).alias("quarantined_records"),
        "repairable_records",
        ratio(F.col("total_records") - F.col("valid_records"), "total_records", 2, 100).alias("quarantine_rate_pct"),
    )


def replay_flags(spark: SparkSession, raw_bronze: DataFrame) -> DataFrame:
    """Rebuild the flag columns from retained raw bronze rows (input never altered)."""
    return Q.flag(type_sales(raw_bronze)).select("order_id", "source_file", "is_quarantined", "quarantine_reason")


def replay_from_bronze(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Rebuild the flagged table from the retained raw bronze table into a fresh output.

    The raw table is read as a stream with a new restart position, so the
    rebuild processes every retained file once and a later run would take only
    files added since.  The input is only read.
    """
    from strata.session import fresh_dir

    output = output or fresh_dir(spark, "sales-flagged-replay")
    schema = read_table(spark, tables_dir, RAW_SALES_TABLE).schema
    stored = spark._jvm.org.apache.hadoop.fs.Path(table_path(tables_dir, RAW_SALES_TABLE))
    stream = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if stored.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(stored).isDirectory():
        raw = stream.parquet(str(stored))
    else:  # a stream reads folders only: take the one file from the folder that holds it
        raw = stream.option("pathGlobFilter", f"{RAW_SALES_TABLE}.parquet").parquet(tables_dir)
    flagged = replay_flags(spark, raw)
    query = (flagged.writeStream.format("parquet").option("path", f"{output}/table")
             .option("checkpointLocation", f"{output}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(f"{output}/table")


def rescue_untypable(raw: DataFrame, typed: dict) -> DataFrame:
    """Typed columns plus ``_rescued_data``: a JSON object of raw values that did not fit their type.

    ``typed`` maps column names to typing expressions over the raw text.  A value
    is rescued when the text is present but typing gives NULL; rows where
    everything fits carry NULL.
    """
    pairs = []
    for name, expr in typed.items():
        pairs += [F.lit(name), F.when(F.col(name).isNotNull() & expr.isNull(), F.col(name))]
    rescued = F.to_json(F.map_filter(F.create_map(*pairs), lambda k, v: v.isNotNull()))
    out = raw.select(*[(typed[c] if c in typed else F.col(c)).alias(c) for c in raw.columns],
                     F.when(rescued != "{}", rescued).alias("_rescued_data"))
    return out


def rescued_data_capture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed order lines with every untypable value kept as text in ``_rescued_data``."""
    raw = read_table(spark, tables_dir, RAW_SALES_TABLE)
    typed = {
        "order_timestamp": to_utc_timestamp_text("order_timestamp"),
        "order_date": to_date_ymd("order_date"),
        "qty": to_int_strict("qty"),
        "unit_price": to_double("unit_price"),
        "discount_pct": to_double("discount_pct"),
        "total_amount": to_double("total_amount"),
        "shipping_cost": to_double("shipping_cost"),
    }
    out = rescue_untypable(raw.drop("file_mod_time"), typed)
    return out.select(*[f.name for f in TYPED_SALES.fields], "_rescued_data")


def backfilled_sales(raw: DataFrame) -> DataFrame:
    """Raw lines that lack their subsidiary or customer, filled from other lines of their order.

    All business columns stay.  ``is_complete`` tells which lines then have their
    subsidiary, customer and SKU.
    """
    filled = fill_from_group(raw, "order_id", ["subsidiary_id", "customer_id"])
    return filled.withColumn("is_complete", F.col("subsidiary_id").isNotNull() & F.col("customer_id").isNotNull()
                             & F.col("sku").isNotNull())


def still_incomplete(backfilled: DataFrame) -> DataFrame:
    """The lines a backfill could not complete, as entries of the remediation queue."""
    flagged = Q.flag(type_sales(backfilled.filter(~F.col("is_complete"))))
    return Q.remediation(Q.quarantined_rows(flagged))


def order_key_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that lacked a key, with what their orders know of it."""
    return backfilled_sales(read_table(spark, tables_dir, RAW_SALES_TABLE)).select(
        "order_id", "subsidiary_id", "customer_id", "sku", "source_file", "is_complete")


def late_sales_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines landed per subsidiary and UTC day, and how many came over 1, 7 and 30 days after their order time.

    Lines whose order time can't be read count as landed but never as late.
    """
    raw = read_table(spark, tables_dir, RAW_SALES_TABLE)
    landed = utc_instant(raw, "file_mod_time")
    lag = F.unix_micros(landed) - F.unix_micros(to_utc_timestamp_text("order_timestamp"))

    def late(days: int) -> Column:
        return F.count_if(lag > days * 86_400_000_000)

    return raw.groupBy("subsidiary_id", utc_date(landed).alias("landing_day")).agg(
        F.count(F.lit(1)).alias("lines_landed"), late(1).alias("late_over_1_day"), late(7).alias("late_over_7_days"),
        late(30).alias("late_over_30_days"))
