"""Customer change feed → validated changes → type 2 history → current and removed customers.

Validation follows the feed's five rules: a missing id fails the run, a
missing operation or a bad e-mail on an upsert drops the change, and missing
names or address parts only warn.  The history is rebuilt from the set of
clean changes, so it does not depend on file arrival order or batching.
"""

from __future__ import annotations

import datetime as _dt
from typing import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import EMAIL_PATTERN, matches_whole
from strata.functions.timezones import epoch_seconds_to_timestamp
from strata.operators import cdc
from strata.operators.expectations import DROP, FAIL, WARN, Expectation, enforce
from strata.functions.timezones import utc_date, utc_instant
from strata.session import fresh_dir, run_clock
from strata.streaming import changes as incremental
from strata.streaming import history
from strata.sources.tables import read_table

CDC_TABLE = "customer_cdc"
DELETE = "DELETE"
PAYLOAD = ["name", "email", "address", "city", "state", "zip_code"]
CHANGE_COLUMNS = ["customer_id", "operation", "timestamp", *PAYLOAD]
HISTORY_COLUMNS = ["customer_id", *PAYLOAD, "timestamp_datetime", "__START_AT", "__END_AT"]


def is_delete() -> Column:
    return F.col("operation") == F.lit(DELETE)


def email_ok() -> Column:
    """Deletes are exempt; an upsert needs an e-mail wholly matching the feed's pattern."""
    return F.coalesce(is_delete(), F.lit(False)) | F.coalesce(matches_whole("email", EMAIL_PATTERN), F.lit(False))


CHANGE_RULES = [
    Expectation("valid_id", lambda: F.col("customer_id").isNotNull(), FAIL),
    Expectation("valid_operation", lambda: F.col("operation").isNotNull(), DROP),
    Expectation("valid_name", lambda: F.col("name").isNotNull() | is_delete(), WARN),
    Expectation("valid_address", lambda: (F.col("address").isNotNull() & F.col("city").isNotNull()
                                          & F.col("state").isNotNull() & F.col("zip_code").isNotNull())
                | is_delete(), WARN),
    Expectation("valid_email", email_ok, DROP),
]


def clean(raw: DataFrame) -> DataFrame:
    """Apply the five rules (failing before anything is written) and add ``timestamp_datetime``."""
    kept, _ = enforce(raw, CHANGE_RULES)
    return kept.withColumn("timestamp_datetime", epoch_seconds_to_timestamp("timestamp"))


def customer_changes_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean customer changes with every feed column as given plus the change time."""
    raw = read_table(spark, tables_dir, CDC_TABLE)
    return clean(raw.select(*CHANGE_COLUMNS, "source_file"))


def email_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each change's e-mail checked against the pattern, deletes exempt."""
    raw = read_table(spark, tables_dir, CDC_TABLE)
    return raw.select("customer_id", "timestamp", "operation", "email", email_ok().alias("email_ok"))


def epoch_to_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed's epoch-second sequence numbers as UTC instants."""
    raw = read_table(spark, tables_dir, CDC_TABLE)
    return raw.select("customer_id", "timestamp",
                      epoch_seconds_to_timestamp("timestamp").alias("timestamp_datetime"))


def sequenced_changes(changes: DataFrame) -> DataFrame:
    """Clean changes as the history takes them; changes without a time take no part."""
    return changes.filter(F.col("timestamp").isNotNull()).select(
        "customer_id", *PAYLOAD,
        epoch_seconds_to_timestamp("timestamp").alias("seq"),
        F.coalesce(is_delete(), F.lit(False)).alias("is_delete"),
    )


def history_from_changes(changes: DataFrame) -> DataFrame:
    """Type 2 history from clean changes in one pass."""
    versions = cdc.scd2_versions(sequenced_changes(changes), ["customer_id"], "seq", "is_delete", PAYLOAD)
    return versions.withColumn("timestamp_datetime", F.col("__START_AT")).select(*HISTORY_COLUMNS)


#: How the stored history names its columns.
HISTORY = history.Layout({"customer_id": "bigint"}, {c: "string" for c in PAYLOAD}, "seq", "is_delete")


def stored_history(spark: SparkSession, table: str) -> DataFrame:
    """The type 2 history kept at ``table``."""
    versions = history.versions(spark, table, HISTORY, "__START_AT", "__END_AT")
    return versions.withColumn("timestamp_datetime", F.col("__START_AT")).select(*HISTORY_COLUMNS)


def customer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full type 2 history: one row per version with its validity interval."""
    return history_from_changes(customer_changes_clean(spark, tables_dir))


def current_customers(spark: SparkSession, tables_dir: str, clock: _dt.datetime | None = None) -> DataFrame:
    """Each key's open version, stamped with the refresh time; deleted keys are absent."""
    return cdc.open_versions(customer_history(spark, tables_dir)).withColumn("updated_at", run_clock(spark, clock))


def removed_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys whose latest version is closed, with that version's name, address and interval."""
    return cdc.closed_latest_versions(customer_history(spark, tables_dir), ["customer_id"],
                                      ["name", "address", "city", "state", "zip_code"])


def customer_history_lookup(spark: SparkSession, tables_dir: str,
                            customer_ids: Iterable[int] = (42, 1000000)) -> DataFrame:
    """Every version of the chosen customers.

    Only their changes are read, and changes without an id, which fail the run.
    """
    chosen = F.col("customer_id").isin(list(customer_ids)) | F.col("customer_id").isNull()
    raw = read_table(spark, tables_dir, CDC_TABLE).select(*CHANGE_COLUMNS, "source_file")
    return history_from_changes(clean(raw.filter(chosen)))


def customers_as_of(spark: SparkSession, tables_dir: str,
                    instant: _dt.datetime = _dt.datetime(2025, 1, 1, tzinfo=_dt.timezone.utc)) -> DataFrame:
    """Each customer's version in force at ``instant``."""
    micros = int(instant.timestamp() * 1_000_000)
    return cdc.as_of(customer_history(spark, tables_dir), F.timestamp_micros(F.lit(micros)))


def customer_scd2_incremental(spark: SparkSession, tables_dir: str, log: str | None = None) -> DataFrame:
    """Apply customer changes to the type 2 history in daily arrival batches (UTC day of landing).

    Each batch is one commit to an append-only change log, deletes included;
    the stored history then takes up the new commits and rewrites only versions
    that they touch.  A later run with the same ``log`` reads only files that no
    earlier run committed.  Late changes give the same history as one pass, and a
    NULL id stops its batch and all later ones; missing operations and bad
    e-mails are dropped.
    """
    log = log or fresh_dir(spark, "customer-changes")
    raw = read_table(spark, tables_dir, CDC_TABLE)
    # Rows with a NULL id stay in so that the log refuses their batch.
    kept = raw.filter((F.col("operation").isNotNull() & email_ok() & F.col("timestamp").isNotNull())
                      | F.col("customer_id").isNull())
    changes = kept.select(
        "customer_id", epoch_seconds_to_timestamp("timestamp").alias("seq"),
        F.coalesce(is_delete(), F.lit(False)).alias("is_delete"), *PAYLOAD,
        utc_date(utc_instant(raw, "file_mod_time")).alias("_day"), F.col("source_file").alias("_source"))
    incremental.log_batches(spark, changes, "_day", ["customer_id"], log, "_source")
    for run in incremental.unapplied_runs(spark, log, f"{log}/history"):
        committed = incremental.logged_changes(spark, log, changes.drop("_day", "_source").schema, run)
        history.apply(spark, committed, f"{log}/history", f"changes/batch-{run}", HISTORY)
    return stored_history(spark, f"{log}/history")
