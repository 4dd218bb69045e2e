"""Absence jobs: absence-type changes → type 1 table → dimension, plus absence time views.

The absence-type feed is a change log of a small dimension: the same code
changes many times, files arrive out of order and some records repeat.  Each
change is sequenced by its service-day creation time; the type 1 table keeps
the latest change per code and the dimension numbers the codes.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.service_time import service_clock as _service_clock
from strata.functions.service_time import service_timestamp
from strata.functions.timezones import DEFAULT_LOCAL_ZONE, local_wall_time, utc_instant, utc_week_start
from strata.operators import cdc, keys
from strata.operators.expectations import FAIL, WARN, Expectation, check, enforce
from strata.session import fresh_dir, run_clock
from strata.streaming import changes as incremental
from strata.sources.tables import read_table

TYPE_TABLE = "absence_type_raw"
ABSENCE_TABLE = "absence_raw"

TYPE_RULES = [
    Expectation("valid_absence_code", lambda: F.col("absence_code").isNotNull(), FAIL),
    Expectation("valid_absence_description", lambda: F.col("absence_description").isNotNull(), WARN),
]

#: Ordering of competing changes of one code: creation time, then later file, then description.
CHANGE_ORDER = ["absence_creation_datetime", "file_mod_time", "file_name", "absence_description"]


def audit_stamps(df: DataFrame, spark: SparkSession, clock=None, zone: str = DEFAULT_LOCAL_ZONE) -> DataFrame:
    """``dw_load_date`` and ``dw_change_date``: the run clock as local wall time, zoneless."""
    stamp = local_wall_time(run_clock(spark, clock), zone)
    return df.withColumns({"dw_load_date": stamp, "dw_change_date": stamp})


def type_changes(raw: DataFrame) -> DataFrame:
    """Renamed absence-type changes with their service-day creation time and file lineage."""
    return raw.select(
        F.col("abst_identifier").alias("absence_code"),
        F.col("abst_description").alias("absence_description"),
        service_timestamp("abs_creation_date", "abs_creation_time").alias("absence_creation_datetime"),
        "file_name", "file_mod_time",
    )


def absence_type_cleaned(spark: SparkSession, tables_dir: str, clock: _dt.datetime | None = None,
                         zone: str = DEFAULT_LOCAL_ZONE) -> DataFrame:
    """Cleaned change table: fails on a NULL code, reports NULL descriptions, keeps every row."""
    changes = type_changes(read_table(spark, tables_dir, TYPE_TABLE))
    kept, _ = enforce(changes, TYPE_RULES)
    cleaned = kept.select("absence_code", "absence_description", "absence_creation_datetime")
    return audit_stamps(cleaned, spark, clock, zone)


def scd1_from_changes(changes: DataFrame) -> DataFrame:
    """Type 1 rows: per code, the change with the greatest ordering tuple; NULL-time changes take no part."""
    timed = changes.filter(F.col("absence_creation_datetime").isNotNull())
    latest = cdc.latest_per_key(timed.select("absence_code", *CHANGE_ORDER), ["absence_code"], CHANGE_ORDER)
    return latest.select("absence_code", "absence_description", "absence_creation_datetime")


def absence_type_scd1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type 1 absence types keyed by code, the latest creation time winning."""
    changes = type_changes(read_table(spark, tables_dir, TYPE_TABLE))
    check(changes, TYPE_RULES)
    return scd1_from_changes(changes)


def number_codes(first_seen: DataFrame, code: str, key_name: str, key_type: str) -> DataFrame:
    """Keys 1..n by first-seen time ascending (NULLs last), then code by code point."""
    order = [F.col("first_seen").isNull(), F.col("first_seen"), F.col(code)]
    return keys.dense_keys(first_seen, order, key_name, key_type)


def dimension_from_scd1(scd1: DataFrame) -> DataFrame:
    """The absence dimension: each code with its description and a key by first-seen time, then code."""
    seen = scd1.groupBy("absence_code").agg(
        F.min("absence_creation_datetime").alias("first_seen"),
        F.first("absence_description").alias("absence_description"))
    keyed = number_codes(seen, "absence_code", "absence_type_key", "int")
    return keyed.select("absence_type_key", "absence_code", "absence_description")


def dim_absence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Absence dimension rebuilt whole from the type 1 rows."""
    return dimension_from_scd1(absence_type_scd1(spark, tables_dir))


def absence_first_seen_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes numbered by the first time each appears anywhere in the change log."""
    changes = type_changes(read_table(spark, tables_dir, TYPE_TABLE)).filter(F.col("absence_code").isNotNull())
    seen = changes.groupBy("absence_code").agg(F.min("absence_creation_datetime").alias("first_seen"))
    keyed = number_codes(seen, "absence_code", "absence_type_key", "bigint")
    return keyed.select("absence_type_key", "absence_code", "first_seen")


def employee_surrogate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense keys for employee badges by their earliest absence creation time, with absence counts."""
    raw = read_table(spark, tables_dir, ABSENCE_TABLE).filter(F.col("abs_employee_badge").isNotNull())
    seen = raw.groupBy("abs_employee_badge").agg(
        F.min(service_timestamp("abs_creation_date", "abs_creation_time")).alias("first_seen"),
        F.count(F.lit(1)).alias("absence_count"))
    keyed = number_codes(seen, "abs_employee_badge", "employee_key", "bigint")
    return keyed.select("employee_key", "abs_employee_badge", "first_seen", "absence_count")


def service_clock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start and end clocks of every absence as continuous hours past 24."""
    raw = read_table(spark, tables_dir, ABSENCE_TABLE)
    return raw.select(
        "abs_identifier", "abs_time_from", "abs_time_to",
        _service_clock("abs_time_from").alias("from_clock_hhmm"),
        _service_clock("abs_time_from", "full").alias("from_clock_full"),
        _service_clock("abs_time_to").alias("to_clock_hhmm"),
        _service_clock("abs_time_to", "full").alias("to_clock_full"),
    )


def service_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Real start, end and creation instants of every absence."""
    raw = read_table(spark, tables_dir, ABSENCE_TABLE)
    return raw.select(
        "abs_identifier",
        service_timestamp("abs_date_from", "abs_time_from").alias("start_at"),
        service_timestamp("abs_date_to", "abs_time_to").alias("end_at"),
        service_timestamp("abs_creation_date", "abs_creation_time").alias("created_at"),
    )


def local_time_stamps(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_LOCAL_ZONE) -> DataFrame:
    """Each landed absence file's modification time as local wall-clock time, with its row count."""
    raw = read_table(spark, tables_dir, ABSENCE_TABLE)
    per_file = raw.groupBy("file_name").agg(F.min(utc_instant(raw, "file_mod_time")).alias("file_mod_time"),
                                            F.count(F.lit(1)).alias("rows"))
    return per_file.select("file_name", "file_mod_time", local_wall_time("file_mod_time", zone).alias("local_mod_time"),
                           "rows")


def absence_type_scd1_incremental(spark: SparkSession, tables_dir: str, log: str | None = None) -> DataFrame:
    """Apply absence-type changes to a type 1 table in weekly arrival batches.

    Batches are the weeks (Monday start, UTC) of the files' modification times,
    applied oldest first, one commit each; older changes that arrive late never
    overwrite newer ones, so the final table equals the one-pass result.
    """
    log = log or fresh_dir(spark, "absence-type-changes")
    raw = read_table(spark, tables_dir, TYPE_TABLE)
    changes = type_changes(raw).withColumn("_week", utc_week_start(utc_instant(raw, "file_mod_time")))
    # Rows with a NULL code stay in so that the log refuses their batch.
    timed = changes.filter(F.col("absence_creation_datetime").isNotNull() | F.col("absence_code").isNull()).select(
        "absence_code", *CHANGE_ORDER, "_week")
    incremental.log_batches(spark, timed, "_week", ["absence_code"], log, "file_name")
    committed = incremental.logged_changes(spark, log, timed.drop("_week").schema)
    return cdc.latest_per_key(committed, ["absence_code"], CHANGE_ORDER).select(
        "absence_code", "absence_description", "absence_creation_datetime")
