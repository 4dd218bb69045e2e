"""End-to-end refresh jobs: landing folders → bronze → silver → gold, one call each.

Every job takes the same settings: the landing root (one sub-folder per feed),
the output root (tables and restart positions live under it), the local time
zone for audit stamps and an optional fixed run clock.  Bronze is appended
incrementally (a rerun ingests only new files; an idle rerun writes nothing).
Row-level silver layers are built only from bronze batches not yet processed
(absence types, orders, order-line quality, customer changes and the event
fan-out stream), and the customer history takes up only new changes; gold
summaries and the small absence-type dimension are rebuilt whole, which keeps
them independent of file arrival order and batching.  Every layer is Parquet,
so any engine can read it.
"""

from __future__ import annotations

import datetime as _dt
import logging
from collections.abc import Callable
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.timezones import DEFAULT_LOCAL_ZONE
from strata.operators import cdc
from strata.operators import envelopes as E
from strata.operators import quality as Q
from strata.operators.expectations import check, enforce, validated_view
from strata.plans import absence, absence_facts, customers, order_quality, orders, scorecard
from strata.session import run_clock, small_files_session, start_clock
from strata.sources.landing import MAX_FILES_PER_BATCH, IngestFlow, read_bronze
from strata.sources.schemas import FLAGGED_SALES, TYPED_ORDERS
from strata.streaming import bronze, history
from strata.streaming.batches import pending as _pending
from strata.streaming.publish import publish_stream

log = logging.getLogger(__name__)


@dataclass
class RunSettings:
    landing_root: str
    output_root: str
    zone: str = DEFAULT_LOCAL_ZONE
    clock: _dt.datetime | None = None

    def started(self, spark: SparkSession) -> "RunSettings":
        """The same settings with the run clock fixed, so that all tables of a run carry one time."""
        return replace(self, clock=start_clock(spark, self.clock))

    def table(self, name: str) -> str:
        return f"{self.output_root.rstrip('/')}/tables/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.output_root.rstrip('/')}/checkpoints/{name}"

    def landing(self, feed: str) -> str:
        return f"{self.landing_root.rstrip('/')}/{feed}"


@dataclass
class RunReport:
    job: str
    tables: dict[str, str] = field(default_factory=dict)
    ingested: list[dict] = field(default_factory=list)
    counts: dict[str, int] = field(default_factory=dict)
    #: Tables that are read through a function of (spark, path) rather than as plain rows.
    readers: dict[str, Callable[[SparkSession, str], DataFrame]] = field(default_factory=dict)

    def result(self, spark: SparkSession, name: str) -> DataFrame:
        return self.readers.get(name, read_bronze)(spark, self.tables[name])


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def _ingest(spark: SparkSession, flow: IngestFlow, settings: RunSettings, table: str, report: RunReport) -> str:
    path = settings.table(table)
    report.ingested += flow.run(spark, path, settings.checkpoint(table))
    report.tables[table] = path
    return path


def absence_type_dimension_refresh(spark: SparkSession, settings: RunSettings) -> RunReport:
    """Absence-type XML → bronze → cleaned changes → type 1 table → dimension."""
    report, settings = RunReport("absence_type_dimension_refresh"), settings.started(spark)
    flow = bronze.absence_type_flow(spark, settings.landing("absence_type"), settings.clock, settings.zone,
                                    with_mod_time=True)
    raw_path = _ingest(spark, flow, settings, "absence_type_raw", report)
    cleaned_path = settings.table("absence_type_cleaned")
    # Only new bronze batches are cleaned, so a row keeps the stamps of the run that loaded it.
    new = {rel: absence.type_changes(spark.read.parquet(f"{raw_path}/{rel}"))
           for rel in _pending(spark, raw_path, cleaned_path)}
    for changes in new.values():
        for k, v in check(changes, absence.TYPE_RULES).violations.items():
            report.counts[f"violations.{k}"] = report.counts.get(f"violations.{k}", 0) + v
    for rel, changes in new.items():
        _write(absence.audit_stamps(changes, spark, settings.clock, settings.zone), f"{cleaned_path}/{rel}")
    report.tables["absence_type_cleaned"] = cleaned_path
    stored = read_bronze(spark, cleaned_path)
    report.counts["changes_without_time"] = stored.filter(F.col("absence_creation_datetime").isNull()).count()
    scd1 = absence.scd1_from_changes(stored)
    _write(scd1, settings.table("absence_type_scd1"))
    report.tables["absence_type_scd1"] = settings.table("absence_type_scd1")
    dim = absence.dimension_from_scd1(spark.read.parquet(settings.table("absence_type_scd1")))
    _write(dim, settings.table("dim_absence"))
    report.tables["dim_absence"] = settings.table("dim_absence")
    return report


def absence_bronze_refresh(spark: SparkSession, settings: RunSettings) -> RunReport:
    """Employee-absence XML → append-only bronze with file name and load stamps."""
    report, settings = RunReport("absence_bronze_ingest"), settings.started(spark)
    flow = bronze.absence_flow(spark, settings.landing("absence"), settings.clock, settings.zone, with_mod_time=True)
    _ingest(spark, flow, settings, "absence_raw", report)
    return report


def employee_absence_refresh(spark: SparkSession, settings: RunSettings) -> RunReport:
    """Absence and absence-type XML → bronze → one row per absence, published with the dimension of its types."""
    settings = settings.started(spark)
    report = absence_bronze_refresh(spark, settings)
    report.job = "employee_absence_refresh"
    types = bronze.absence_type_flow(spark, settings.landing("absence_type"), settings.clock, settings.zone,
                                     with_mod_time=True)
    _ingest(spark, types, settings, "absence_type_raw", report)
    output = settings.table("employee_absences")
    report.counts.update(absence_facts.refresh(spark, report.tables["absence_raw"], report.tables["absence_type_raw"],
                                               output))
    for name in (absence_facts.FACTS, absence_facts.TYPES):
        report.tables[name] = output
        report.readers[name] = partial(absence_facts.read_published, table=name)
    return report


def orders_multi_feed_refresh(spark: SparkSession, settings: RunSettings) -> RunReport:
    """Three order feeds → one bronze table → typed, checked silver → daily scorecard and product summary."""
    report = RunReport("orders_multi_feed_refresh")
    path = settings.table("orders_bronze")
    for flow in bronze.order_flows(settings.landing_root):
        report.ingested += flow.run(spark, path, settings.checkpoint(f"orders_bronze/{flow.name}"))
    report.tables["orders_bronze"] = path
    silver_path = settings.table("orders_silver")
    # Silver is built per bronze batch not yet typed: a run reads only what it ingested (or what a failed run left).
    # All of them are checked before any is written.
    checked = [(rel, *enforce(orders.type_orders(spark.read.parquet(f"{path}/{rel}")), orders.ORDER_RULES))
               for rel in _pending(spark, path, silver_path)]
    for rel, silver, rules in checked:
        for k, v in rules.violations.items():
            report.counts[f"violations.{k}"] = report.counts.get(f"violations.{k}", 0) + v
        _write(silver.to(TYPED_ORDERS), f"{silver_path}/{rel}")
    report.tables["orders_silver"] = silver_path
    # What each batch adds to the scorecard is stored once, so old order lines are not read for it again.
    parts_path = settings.table("scorecard_parts")
    for rel in _pending(spark, path, parts_path):
        _write(scorecard.scorecard_part(spark.read.parquet(f"{path}/{rel}")), f"{parts_path}/{rel}")
    report.tables["scorecard_parts"] = parts_path
    parts = read_bronze(spark, parts_path)
    gold = {"daily_scorecard": scorecard.scorecard_from_parts(parts),
            "scorecard_restatements": scorecard.restatements(parts),
            "product_performance": orders.product_summary(read_bronze(spark, silver_path, TYPED_ORDERS))}
    for name, df in gold.items():
        _write(df, settings.table(name))
        report.tables[name] = settings.table(name)
    return report


def order_quality_refresh(spark: SparkSession, settings: RunSettings) -> RunReport:
    """Order-line CSV → raw and typed bronze → flag, split, repair, queue, reunite → gold reports.

    The row-level layers (typed, flagged, valid, quarantined, repaired, queue,
    curated) are built only for raw bronze batches not yet processed, each into
    its own batch folder; the gold reports are rebuilt from the flagged and
    curated layers.
    """
    report, settings = RunReport("order_quality_refresh"), settings.started(spark)
    raw_path = _ingest(spark, bronze.sales_flow(settings.landing("store_sales")), settings, "sales_bronze_raw", report)
    clock = run_clock(spark, settings.clock)
    rules = Q.sales_rules()
    layers = ["sales_bronze_clean", "sales_silver_flagged", "sales_silver_valid", "sales_silver_quarantined",
              "sales_silver_repaired", "sales_quarantine_remediation_queue", "sales_silver_curated"]
    for rel in _pending(spark, raw_path, settings.table("sales_silver_curated")):
        typed = order_quality.type_sales(spark.read.parquet(f"{raw_path}/{rel}"), keep=("file_mod_time",))
        _write(typed, f"{settings.table('sales_bronze_clean')}/{rel}")
        typed = spark.read.parquet(f"{settings.table('sales_bronze_clean')}/{rel}")
        validated, observation = validated_view(typed, [r.expectation() for r in rules], "sales_dq_validated_source")
        _write(Q.flag(validated, rules).to(FLAGGED_SALES), f"{settings.table('sales_silver_flagged')}/{rel}")
        for k, v in observation.get.items():
            if k != "rows_checked":
                report.counts[f"violations.{k}"] = report.counts.get(f"violations.{k}", 0) + int(v)
        flagged = spark.read.parquet(f"{settings.table('sales_silver_flagged')}/{rel}")
        quarantined = Q.quarantined_rows(flagged)
        per_batch = {
            "sales_silver_valid": Q.valid_rows(flagged),
            "sales_silver_quarantined": quarantined,
            "sales_silver_repaired": Q.repair(quarantined, rules).withColumn("repair_applied_at", clock),
            "sales_quarantine_remediation_queue": Q.remediation(quarantined, rules).withColumn("detected_at", clock),
            "sales_silver_curated": Q.curate(flagged, clock, rules),
        }
        for name, df in per_batch.items():
            _write(df, f"{settings.table(name)}/{rel}")
    for name in layers:
        report.tables[name] = settings.table(name)
    flagged = read_bronze(spark, settings.table("sales_silver_flagged"))
    valid = read_bronze(spark, settings.table("sales_silver_valid"))
    gold = {
        "sales_analytics": order_quality.summarise_sales(valid, clock),
        "sales_dq_rule_breakdown": order_quality.rank_failures(Q.quarantined_rows(flagged)),
        "sales_dq_monitoring": order_quality.summarise_quality(flagged, clock),
    }
    for name, df in gold.items():
        _write(df, settings.table(name))
        report.tables[name] = settings.table(name)
    return report


#: Tables the multiplex fan-out fills from each bronze micro-batch.
_ROUTED_OUTPUTS = {
    "marketing_intermediate": E.MARKETING_ROUTE.extract,
    "logistics_intermediate": E.LOGISTICS_ROUTE.extract,
    "store_ops_intermediate": E.STORE_OPS_ROUTE.extract,
    "marketing_silver": lambda b: E.marketing_silver(E.MARKETING_ROUTE.extract(b)),
    "logistics_silver": lambda b: E.logistics_silver(E.LOGISTICS_ROUTE.extract(b)),
    "store_ops_silver": lambda b: E.store_ops_silver(E.STORE_OPS_ROUTE.extract(b)),
}


def _stream_parquet(spark: SparkSession, path: str) -> DataFrame:
    schema = read_bronze(spark, path).schema
    return (small_files_session(spark, MAX_FILES_PER_BATCH).readStream.schema(schema).option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.parquet").option("maxFileAge", "36500d").parquet(path))


def business_events_multiplex_refresh(spark: SparkSession, settings: RunSettings) -> RunReport:
    """Envelopes → bronze (JSON parsed once) → per-topic intermediate and silver → gold.

    The fan-out is one stream over bronze: each micro-batch is cached once and
    routed to the six topic tables, each written to its own batch folder, so a
    retried micro-batch overwrites rather than duplicates.  Silver logistics is
    then published to gold by a second stream with its own restart position;
    the campaign summary is rebuilt from marketing silver.  Unrouted topics stay
    in bronze only.
    """
    report = RunReport("business_events_multiplex_refresh")
    bronze_path = _ingest(spark, bronze.envelope_flow(settings.landing("business_events")), settings,
                          "bronze_events", report)

    def fan_out(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for name, build in _ROUTED_OUTPUTS.items():
                build(batch).write.mode("overwrite").parquet(f"{settings.table(name)}/batch-{batch_id:09d}")
        finally:
            batch.unpersist()

    query = (_stream_parquet(spark, bronze_path).writeStream.foreachBatch(fan_out)
             .option("checkpointLocation", settings.checkpoint("multiplex_fan_out"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    for name in _ROUTED_OUTPUTS:
        report.tables[name] = settings.table(name)
    silver_logistics = settings.table("logistics_silver")
    publish_stream(spark, silver_logistics, read_bronze(spark, silver_logistics).schema,
                   settings.table("logistics_gold"), settings.checkpoint("logistics_gold"))
    report.tables["logistics_gold"] = settings.table("logistics_gold")
    from strata.plans.multiplex import summarise_campaigns
    _write(summarise_campaigns(read_bronze(spark, settings.table("marketing_silver"))),
           settings.table("marketing_campaign_summary"))
    report.tables["marketing_campaign_summary"] = settings.table("marketing_campaign_summary")
    return report


def customer_history_refresh(spark: SparkSession, settings: RunSettings) -> RunReport:
    """Customer change JSON → bronze → validated changes → type 2 history → current and removed customers."""
    report, settings = RunReport("customer_history_refresh"), settings.started(spark)
    flow = bronze.customer_flow(spark, settings.landing("customers"), settings.clock,
                                schema_path=settings.checkpoint("customers_schema"))
    raw_path = _ingest(spark, flow, settings, "customers_bronze_raw", report)
    clean_path = settings.table("customers_bronze_clean")
    # Validate each new bronze batch (a NULL id fails before anything of it is written) ...
    for rel in _pending(spark, raw_path, clean_path):
        kept, rules = enforce(spark.read.parquet(f"{raw_path}/{rel}"), customers.CHANGE_RULES)
        for k, v in rules.violations.items():
            report.counts[f"violations.{k}"] = report.counts.get(f"violations.{k}", 0) + v
        _write(kept.withColumn("timestamp_datetime", F.timestamp_seconds("timestamp")), f"{clean_path}/{rel}")
    # ... then bring the type 2 history up to date with the batches it has not seen.
    report.tables["customers_bronze_clean"] = clean_path
    report.counts["changes_without_time"] = read_bronze(spark, clean_path).filter(F.col("timestamp").isNull()).count()
    history_path = settings.table("customers_history")
    for rel in _pending(spark, clean_path, history_path):
        changes = customers.sequenced_changes(spark.read.parquet(f"{clean_path}/{rel}"))
        history.apply(spark, changes, history_path, rel, customers.HISTORY)
    report.tables["customers_history"] = history_path
    report.readers["customers_history"] = customers.stored_history
    stored = customers.stored_history(spark, history_path)
    _write(cdc.open_versions(stored).withColumn("updated_at", run_clock(spark, settings.clock)),
           settings.table("current_customers"))
    _write(cdc.closed_latest_versions(stored, ["customer_id"], ["name", "address", "city", "state", "zip_code"]),
           settings.table("removed_customers"))
    for name in ("current_customers", "removed_customers"):
        report.tables[name] = settings.table(name)
    return report


#: Jobs that can be started by name (see :mod:`strata.cli`).
JOBS = {
    "absence_type_dimension_refresh": absence_type_dimension_refresh,
    "absence_bronze_ingest": absence_bronze_refresh,
    "employee_absence_refresh": employee_absence_refresh,
    "orders_multi_feed_refresh": orders_multi_feed_refresh,
    "order_quality_refresh": order_quality_refresh,
    "business_events_multiplex_refresh": business_events_multiplex_refresh,
    "customer_history_refresh": customer_history_refresh,
}
