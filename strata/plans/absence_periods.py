"""When employees are absent: each absence's latest times, overlaps and daily cover.

Absences are sent again when their times change.  The row from the latest
landing file counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.service_time import service_timestamp
from strata.operators import cdc
from strata.operators.intervals import by_utc_day, with_shared_seconds
from strata.plans.absence import ABSENCE_TABLE
from strata.sources.tables import read_table

ID = "abs_identifier"
#: Which of several rows of an absence counts: the one from the latest file; the other columns settle ties.
SENT_ORDER = ["file_mod_time", "file_name", "abs_employee_badge", "absence_code", "start_at", "end_at"]


def latest_absences(raw: DataFrame) -> DataFrame:
    """One row per absence id, as last sent; rows without an id are left out."""
    timed = raw.where(F.col(ID).isNotNull()).select(
        ID, "abs_employee_badge", F.col("abst_identifier").alias("absence_code"),
        service_timestamp("abs_date_from", "abs_time_from").alias("start_at"),
        service_timestamp("abs_date_to", "abs_time_to").alias("end_at"), "file_mod_time", "file_name")
    return cdc.latest_per_key(timed, [ID], SENT_ORDER)


def absence_periods(raw: DataFrame) -> DataFrame:
    """Latest absences of known employees that start before they end."""
    return latest_absences(raw).where(F.col("abs_employee_badge").isNotNull() & (F.col("start_at") < F.col("end_at")))


def absence_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Absences that share time with others of the same employee, with the seconds shared."""
    periods = absence_periods(read_table(spark, tables_dir, ABSENCE_TABLE)).select(
        "abs_employee_badge", ID, "start_at", "end_at")
    return with_shared_seconds(periods, "abs_employee_badge", "start_at", "end_at", "overlap_seconds").where(
        "overlap_seconds > 0")


def absence_daily_headcount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees absent and their absent time, per day and absence code.

    Overlapping absences each count with their time, but an employee only once.
    """
    days = by_utc_day(absence_periods(read_table(spark, tables_dir, ABSENCE_TABLE)), "start_at", "end_at",
                      "absence_date", "seconds")
    per_employee = days.groupBy("absence_date", "absence_code", "abs_employee_badge").agg(F.sum("seconds").alias("s"))
    return per_employee.groupBy("absence_date", "absence_code").agg(
        F.count(F.lit(1)).alias("employees"), F.sum("s").alias("absent_seconds"))
