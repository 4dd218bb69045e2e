"""Fewer, larger files for bronze tables that grow by many small appends.

Bronze batches stay where they are.  A compaction copies those that no earlier
one holds into a few large files beside them, each row with the name of its
batch, and counts once that copy is complete.  From then on the table is read as
its compacted copies plus the batches that came later.  Readers remember
batches by name, so they go on where they were: a batch they have not seen is
read from wherever it is now.  A compaction that stops halfway leaves a copy that
nobody reads.  The small files of compacted batches are not needed any more and
may be removed by whoever runs the table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.streaming.batches import batch_folders, is_complete

#: Size that compacted files aim at.
FILE_BYTES = 512 << 20
#: The leading underscore keeps copies out of a plain read of the table's folder.
_COPIES, _BATCH = "_compacted", "_batch"


def _copies(spark: SparkSession, table: str) -> dict[str, str]:
    """Where each compacted batch is."""
    root = spark._jvm.org.apache.hadoop.fs.Path(f"{table}/{_COPIES}")
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in fs.listStatus(root)] if fs.exists(root) else []
    complete = [n for n in names if is_complete(spark, f"{table}/{_COPIES}/{n}/rows")]
    return {row["value"]: f"{table}/{_COPIES}/{name}/rows" for name in complete
            for row in spark.read.text(f"{table}/{_COPIES}/{name}/batches").collect()}


def compact(spark: SparkSession, table: str, file_bytes: int = FILE_BYTES) -> list[str]:
    """Copy all complete batches that are not compacted yet into large files; returns their names.

    Only one compaction of a table may run at a time; appends and readers may go on.
    """
    held = _copies(spark, table)
    new = [batch for batch in batch_folders(spark, table) if batch not in held]
    if not new:
        return []
    folder = f"{table}/{_COPIES}/{uuid.uuid4().hex[:12]}"
    spark.createDataFrame([(batch,) for batch in new], "value string").coalesce(1).write.text(f"{folder}/batches")
    jvm, size = spark._jvm.org.apache.hadoop.fs, 0
    for batch in new:
        path = jvm.Path(f"{table}/{batch}")
        size += path.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(path).getLength()
    name = F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+/batch-[^/]+)/[^/]+\z", 1)
    rows = spark.read.option("mergeSchema", "true").parquet(*[f"{table}/{batch}" for batch in new])
    # Rows of a batch stay together, so a reader of one batch skips most of the copy.
    rows.withColumn(_BATCH, name).coalesce(max(1, -(-size // file_bytes))).write.parquet(f"{folder}/rows")
    return new


def read_batches(spark: SparkSession, table: str, batches: list[str]) -> DataFrame:
    """Rows of the named batches, from compacted copies where there are any."""
    held = _copies(spark, table)
    copies = {held[b] for b in batches if b in held}
    parts = []
    if copies:
        parts.append(spark.read.option("mergeSchema", "true").parquet(*copies)
                     .filter(F.col(_BATCH).isin([b for b in batches if b in held])).drop(_BATCH))
    small = [f"{table}/{b}" for b in batches if b not in held]
    if small:
        parts.append(spark.read.option("mergeSchema", "true").parquet(*small))
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1], allowMissingColumns=True)


def table_batches(spark: SparkSession, table: str) -> list[str]:
    """Names of all batches of a table, compacted or not, in order of arrival."""
    names = {*_copies(spark, table), *batch_folders(spark, table)}
    return sorted(names, key=lambda name: (name.split("/")[1], name))


def copy_new_batches(spark: SparkSession, table: str, target: str) -> list[str]:
    """Append batches of ``table`` that ``target`` has not taken up yet, each as a folder of its own; returns their names."""
    done = set(batch_folders(spark, target))
    new = [batch for batch in table_batches(spark, table) if batch not in done]
    for batch in new:
        read_batches(spark, table, [batch]).write.mode("overwrite").parquet(f"{target}/{batch}")
    return new
