"""Append-only log of committed change batches, from which keyed tables are derived.

All new changes of a run are written in one job; each batch then commits by a
marker file.  Tables (type 1 and type 2) are derived from the committed changes,
so they do not depend on how changes were split into batches or in which order
they arrived, and no job ever overwrites what it reads.
"""

from __future__ import annotations

import uuid
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.streaming.batches import batch_folders

#: The batch label names the folder; its copy in the rows is read back with the landed file.
_LABEL, _OF_BATCH, _FILE = "_label", "_of_batch", "_landed_file"


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark._jsc.hadoopConfiguration())


def _commits(spark: SparkSession, log: str) -> list[tuple[str, str]]:
    """(run, batch label) of every committed batch."""
    path, fs = _fs(spark, f"{log}/commits")
    names = [st.getPath().getName() for st in fs.listStatus(path)] if fs.exists(path) else []
    return [tuple(name.split("~", 1)) for name in sorted(names)]


def _committed(spark: SparkSession, log: str, schema, run: str | None = None) -> DataFrame:
    folders = [f"{log}/changes/{r}/{_LABEL}={label}" for r, label in _commits(spark, log) if run in (None, r)]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)


def log_batches(spark: SparkSession, changes: DataFrame, batch_col: str, keys: Sequence[str], log: str,
                file_col: str | None = None) -> None:
    """Append changes to a log, one commit per batch, in the order of their labels.

    A batch counts only once its commit marker exists, an empty file created
    last.  A batch with a NULL key raises and leaves itself and all later batches
    uncommitted.  ``file_col`` names the landed file of each change: files that
    an earlier run committed are left out, and files that arrive later for a
    committed batch are a further commit of it.  Without it, a batch counts as
    one file.  So a run that was stopped can be repeated.
    """
    run = uuid.uuid4().hex[:12]
    folder = f"{log}/changes/{run}"
    label = F.coalesce(F.col(batch_col).cast("string"), F.lit("undated"))
    file = F.coalesce(F.col(file_col).cast("string"), F.lit("")) if file_col else F.lit("")
    labelled = changes.withColumns({_LABEL: label, _FILE: file}).drop(batch_col)
    known = _committed(spark, log, f"{_FILE} string, {_OF_BATCH} string").distinct()
    new = labelled.withColumn(_OF_BATCH, F.col(_LABEL)).join(known, [_FILE, _OF_BATCH], "left_anti")
    new.write.partitionBy(_LABEL).parquet(folder)
    broken = F.max(F.greatest(*[F.col(k).isNull().cast("int") for k in keys], F.lit(0))).alias("broken")
    stored = spark.read.schema(labelled.schema).parquet(folder)
    for row in sorted(stored.groupBy(_LABEL).agg(broken).collect(), key=lambda r: r[_LABEL]):
        if row["broken"]:
            raise ValueError(f"expectation failed (key): a change of batch {row[_LABEL]} has a NULL key")
        path, fs = _fs(spark, f"{log}/commits/{run}~{row[_LABEL]}")
        fs.create(path, False).close()


def logged_changes(spark: SparkSession, log: str, schema, run: str | None = None) -> DataFrame:
    """All committed changes of a log, or those that one run committed, with the columns of ``schema``."""
    return _committed(spark, log, schema, run)


def unapplied_runs(spark: SparkSession, log: str, table: str) -> list[str]:
    """Runs with committed changes that ``table`` has no batch of yet."""
    applied = {folder.rsplit("batch-", 1)[1] for folder in batch_folders(spark, table)}
    return sorted({run for run, _ in _commits(spark, log)} - applied)
