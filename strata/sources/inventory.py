"""Landing folders as tables: one row per file, contents never read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def landing_inventory(spark: SparkSession, landing: str, glob: str = "*") -> DataFrame:
    """Path, name, modification time and size of every file under ``landing``.

    The ``binaryFile`` source lists files in parallel; because the ``content``
    column is not selected, no file body is opened.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", glob).load(landing))
    return files.select(
        F.col("path"),
        F.element_at(F.split(F.col("path"), "/"), -1).alias("file_name"),
        F.col("modificationTime").alias("modification_time"),
        F.col("length"),
    )
