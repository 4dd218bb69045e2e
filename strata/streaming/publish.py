"""Publish a table downstream as a stream of plain Parquet files.

The gold copy is written by Structured Streaming's file sink with its own
checkpoint: each source file is published exactly once, a restart appends only
what arrived since, and the output folder's commit log tells readers which
files are complete.  Any engine that reads Parquet can read the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from strata.session import small_files_session
from strata.sources.landing import MAX_FILES_PER_BATCH


def publish_stream(spark: SparkSession, source: str, schema: StructType, target: str, checkpoint: str,
                   fmt: str = "parquet") -> None:
    """Stream every not-yet-published row of the Parquet table at ``source`` into ``target``."""
    rows = (small_files_session(spark, MAX_FILES_PER_BATCH).readStream.schema(schema).option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.parquet").option("maxFileAge", "36500d").parquet(source))
    query = (rows.writeStream.format(fmt).option("path", target).option("checkpointLocation", checkpoint)
             .outputMode("append").trigger(availableNow=True).start())
    query.awaitTermination()


def read_published(spark: SparkSession, target: str) -> DataFrame:
    """Rows of a published folder (the file sink's log lists exactly the committed files)."""
    return spark.read.parquet(target)
