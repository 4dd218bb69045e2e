"""Employee absences as a fact table, published together with the absence types it refers to.

Each landed batch is reduced to its latest row per absence (and per absence
type) once.  The latest of those is the latest of all, so a run reads only new
batches and the reduced ones, and re-sent absences replace earlier rows.  Facts and
dimension are written side by side under a new version, and a version counts
only once both are complete, so a reader never meets a key without its type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import cdc
from strata.operators.expectations import check
from strata.plans import absence
from strata.plans.absence_periods import ID, SENT_ORDER, latest_absences
from strata.streaming.batches import batch_folders, is_complete, pending

FACTS, TYPES = "absence_facts", "absence_types"


def absence_facts(latest: DataFrame, types: DataFrame) -> DataFrame:
    """One row per absence with its length and the key of its type; types unknown to the dimension give a NULL key."""
    keyed = latest.join(types.select("absence_code", "absence_type_key"), "absence_code", "left")
    return keyed.select(
        ID, "abs_employee_badge", "absence_code", "absence_type_key", "start_at", "end_at",
        (F.unix_seconds("end_at") - F.unix_seconds("start_at")).alias("duration_seconds"))


def _versions(spark: SparkSession, output: str) -> list[int]:
    root = spark._jvm.org.apache.hadoop.fs.Path(f"{output}/published")
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
    numbers = [int(f.getPath().getName()) for f in fs.listStatus(root)] if fs.exists(root) else []
    return sorted(n for n in numbers if is_complete(spark, f"{output}/published/{n}/{FACTS}"))


def read_published(spark: SparkSession, output: str, table: str) -> DataFrame:
    """Table ``absence_facts`` or ``absence_types`` of the latest version."""
    return spark.read.parquet(f"{output}/published/{_versions(spark, output)[-1]}/{table}")


def refresh(spark: SparkSession, absences: str, types: str, output: str) -> dict[str, int]:
    """Bring facts and dimension under ``output`` up to date with two bronze tables of ``flow/batch-N`` folders.

    Both bronze tables must carry ``file_mod_time``.  A NULL type code fails the
    run before anything of its batch is kept.  Returns how many new rows were read
    and how many of them were left out for a NULL absence id.  A version is
    numbered by the batches in it, so a run without new ones publishes nothing,
    and one that was stopped before it published is made up for.
    """
    counts = {"rows_read": 0, "rows_without_id": 0}
    for batch in pending(spark, types, f"{output}/latest_types"):
        changes = absence.type_changes(spark.read.parquet(f"{types}/{batch}"))
        check(changes, absence.TYPE_RULES)
        timed = changes.filter(F.col("absence_creation_datetime").isNotNull())
        cdc.latest_per_key(timed, ["absence_code"], absence.CHANGE_ORDER).write.mode("overwrite").parquet(
            f"{output}/latest_types/{batch}")
    for batch in pending(spark, absences, f"{output}/latest"):
        raw = spark.read.parquet(f"{absences}/{batch}")
        latest_absences(raw).write.mode("overwrite").parquet(f"{output}/latest/{batch}")
        read, without = raw.agg(F.count(F.lit(1)), F.count_if(F.col(ID).isNull())).first()
        counts["rows_read"] += read
        counts["rows_without_id"] += without
    number = len(batch_folders(spark, f"{output}/latest_types")) + len(batch_folders(spark, f"{output}/latest"))
    if number in _versions(spark, output):
        return counts
    version = f"{output}/published/{number}"
    absence.dimension_from_scd1(absence.scd1_from_changes(_parts(spark, f"{output}/latest_types"))).write.mode(
        "overwrite").parquet(f"{version}/{TYPES}")
    latest = cdc.latest_per_key(_parts(spark, f"{output}/latest"), [ID], SENT_ORDER)
    absence_facts(latest, spark.read.parquet(f"{version}/{TYPES}")).write.mode("overwrite").parquet(f"{version}/{FACTS}")
    return counts


def _parts(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(*[f"{table}/{batch}" for batch in batch_folders(spark, table)])
