"""Incremental ingestion of landing folders into append-only bronze tables.

A landing folder only grows.  Each ingest flow keeps its own restart position
(a Structured Streaming checkpoint over the folder's file listing) and, per
micro-batch, reads exactly the files that are new since the last committed
batch:

1. the listing stream (``binaryFile`` with the content column pruned, so no
   file body is read) yields the new paths;
2. the flow reads those files with a format reader that binds fields by name,
   keeps values as text and adds file lineage from the hidden ``_metadata``
   column;
3. the rows are written to ``<table>/<flow>/<batch id>``, overwriting that
   folder, so a retried batch replaces its own output and never duplicates it.

Only file paths reach the Spark driver, at most ``max_files_per_batch`` at a
time; it looks them up itself, as it does when it lists the folder.  Readers
see the table as the union of all committed batch folders, merging their
schemas, so a column that appears in later files widens the table and reads
NULL for older rows.
"""

from __future__ import annotations

import csv
import logging
from dataclasses import dataclass, field
from typing import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from strata.session import small_files_session

log = logging.getLogger(__name__)

#: Files read per micro-batch; bounds what the driver holds and what one batch writes.
MAX_FILES_PER_BATCH = 10_000

#: How long the listing remembers files it has seen.  Landed files can carry old
#: modification times (late deliveries), so the window must cover the feed's whole
#: history or a late file would be skipped as too old.
KEEP_FILES_SEEN_FOR = "36500d"

#: Column for values that do not fit the schema of their table.
RESCUED = "_rescued_data"

_LISTING = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"

Reader = Callable[[SparkSession, list[str]], DataFrame]


# ---------------------------------------------------------------------------
# Format readers: each takes the new file paths and returns text columns plus lineage.

def _lineage(name_column: str, with_mod_time: bool) -> list[Column]:
    cols = [F.col("_metadata.file_name").alias(name_column)]
    if with_mod_time:
        cols.append(F.col("_metadata.file_modification_time").alias("file_mod_time"))
    return cols


def xml_element_text(name: str) -> Column:
    """Text of a child element read as ``struct<_VALUE, _xsi:nil>``: nil → NULL, empty → ''."""
    c = F.col(f"`{name}`")
    return (F.when(c.isNull(), F.lit(None).cast("string"))
            .when(F.coalesce(c.getField("_xsi:nil"), F.lit(False)), F.lit(None).cast("string"))
            .otherwise(F.coalesce(c.getField("_VALUE"), F.lit(""))))


def _xml_schema(fields: Sequence[str]) -> StructType:
    cell = "struct<_VALUE: string, `_xsi:nil`: boolean>"
    return StructType.fromDDL(", ".join(f"`{f}` {cell}" for f in fields))


def discover_xml_elements(spark: SparkSession, paths: list[str], row_tag: str, known: Sequence[str] = (),
                          root_tag: str | None = None) -> list[str]:
    """Element names in the given files that are not yet known, in order of first sight.

    A text scan with a regular expression finds every opening tag; this reads
    the new files once as plain lines (packed into few tasks) instead of running
    the XML schema inference, which opens every file on its own.  Records are
    flat, so every tag other than the document's root and ``row_tag`` is a field;
    only names reach the driver.
    """
    tags = spark.read.text(paths).select(
        F.explode(F.regexp_extract_all(F.col("value"), F.lit(r"<([A-Za-z_][A-Za-z0-9_.:-]*)[\s/>]"), F.lit(1)))
        .alias("tag"))
    skip = [t for t in (row_tag, root_tag, *known) if t]
    found = tags.filter(~F.col("tag").isin(*skip)).groupBy("tag").count().collect()
    return sorted(r["tag"] for r in found)


def xml_reader(row_tag: str, fields: Sequence[str], name_column: str = "file_name",
               with_mod_time: bool = False, evolve: bool = False, root_tag: str | None = None) -> Reader:
    """Read XML records as text: one row per ``row_tag`` element, values trimmed, nil as NULL.

    Nothing is typed, so codes such as ``007`` keep their zeros.  With
    ``evolve``, elements that are not in ``fields`` but occur in the new files
    are added after them.
    """
    def read(spark: SparkSession, paths: list[str]) -> DataFrame:
        names = list(fields)
        if evolve:
            names += discover_xml_elements(spark, paths, row_tag, names, root_tag)
        df = spark.read.format("xml").option("rowTag", row_tag).schema(_xml_schema(names)).load(paths)
        return df.select(*[xml_element_text(n).alias(n) for n in names], *_lineage(name_column, with_mod_time))
    return read


def csv_header_groups(spark: SparkSession, paths: list[str]) -> dict[str, list[str]]:
    """Group CSV files by their header line (one small aggregate; only headers and paths return)."""
    lines = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("path"), F.col("value"),
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("pos"))
    headers = lines.filter(F.col("block") == 0).groupBy("path").agg(F.min_by("value", "pos").alias("header"))
    groups: dict[str, list[str]] = {}
    for row in headers.collect():
        groups.setdefault(row["header"], []).append(row["path"])
    return groups


def csv_reader(columns: Sequence[str], name_column: str = "source_file", with_mod_time: bool = True,
               rescue_column: str | None = None) -> Reader:
    """Read CSV files with headers, binding every column by its header name, all as text.

    Files are grouped by header, each group read with the header's own columns,
    then aligned to ``columns``: a missing column reads NULL, and unexpected
    columns are kept as a JSON object in ``rescue_column`` when one is given.
    Empty fields read as NULL.
    """
    def read(spark: SparkSession, paths: list[str]) -> DataFrame:
        parts = []
        for header, group in csv_header_groups(spark, paths).items():
            names = [h.strip() for h in next(csv.reader([header], skipinitialspace=True))]
            schema = StructType([StructField(f"_h{i}", StringType()) for i in range(len(names))])
            raw = (spark.read.option("header", "true").option("enforceSchema", "true").option("multiLine", "true")
                   .option("escape", '"').option("mode", "PERMISSIVE").schema(schema).csv(group))
            by_name = {n: F.col(f"_h{i}") for i, n in enumerate(names)}
            cols = [by_name.get(c, F.lit(None).cast("string")).alias(c) for c in columns]
            if rescue_column:
                extra = [n for n in names if n not in columns]
                rescued = (F.to_json(F.map_filter(F.create_map(*[x for n in extra for x in (F.lit(n), by_name[n])]),
                                                  lambda k, v: v.isNotNull()))
                           if extra else F.lit(None).cast("string"))
                cols.append(F.when(rescued != "{}", rescued).alias(rescue_column))
            parts.append(raw.select(*cols, *_lineage(name_column, with_mod_time)))
        if not parts:  # files without even a header hold no rows
            empty = spark.read.schema(StructType([StructField(c, StringType()) for c in columns])).csv(paths)
            rescued = [F.lit(None).cast("string").alias(rescue_column)] if rescue_column else []
            return empty.select(*columns, *rescued, *_lineage(name_column, with_mod_time)).limit(0)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out
    return read


def json_reader(schema: StructType, name_column: str = "source_file", with_mod_time: bool = False) -> Reader:
    """Read JSON-lines files with a fixed schema (discovered beforehand), plus lineage."""
    def read(spark: SparkSession, paths: list[str]) -> DataFrame:
        df = spark.read.schema(schema).option("columnNameOfCorruptRecord", RESCUED).json(paths)
        return df.select(*[F.col(f.name) for f in schema.fields], *_lineage(name_column, with_mod_time))
    return read


def text_json_reader(columns: Sequence[str], name_column: str = "source_file", with_mod_time: bool = True) -> Reader:
    """Read JSON-lines files keeping every listed field as text (primitives as written)."""
    schema = StructType([StructField(c, StringType()) for c in columns])

    def read(spark: SparkSession, paths: list[str]) -> DataFrame:
        df = spark.read.option("primitivesAsString", "true").schema(schema).json(paths)
        return df.select(*[F.col(c) for c in columns], *_lineage(name_column, with_mod_time))
    return read


def parquet_reader(schema: StructType, name_column: str = "source_file", with_mod_time: bool = True) -> Reader:
    """Read Parquet landing files with a fixed schema, plus lineage."""
    def read(spark: SparkSession, paths: list[str]) -> DataFrame:
        df = spark.read.schema(schema).parquet(*paths)
        return df.select(*[F.col(f.name) for f in schema.fields], *_lineage(name_column, with_mod_time))
    return read


def discover_json_schema(spark: SparkSession, landing: str, glob: str = "*") -> StructType:
    """Schema of a JSON landing folder, inferred once in batch and then fixed for the stream."""
    return spark.read.option("pathGlobFilter", glob).option("recursiveFileLookup", "true").json(landing).schema


# ---------------------------------------------------------------------------
# Flows and tables.

@dataclass(frozen=True)
class Quarantine:
    """Where a flow puts rows that its table can't take, which rows these are, and what is kept of them."""

    table: str
    unfit: Callable[[], Column]
    transform: Callable[[DataFrame], DataFrame]


@dataclass
class IngestFlow:
    """One named flow from one landing folder into a bronze table."""

    name: str
    landing: str
    reader: Reader
    glob: str = "*"
    transform: Callable[[DataFrame], DataFrame] | None = None
    max_files_per_batch: int = MAX_FILES_PER_BATCH
    quarantine: Quarantine | None = None
    batches: list[dict] = field(default_factory=list)

    def listing(self, spark: SparkSession) -> DataFrame:
        """Stream of newly landed file paths (file bodies are never read here)."""
        return (spark.readStream.format("binaryFile").schema(_LISTING).option("pathGlobFilter", self.glob)
                .option("recursiveFileLookup", "true").option("maxFilesPerTrigger", self.max_files_per_batch)
                .option("maxFileAge", KEEP_FILES_SEEN_FOR).load(self.landing).select("path"))

    def _set_aside(self, rows: DataFrame, folder: str) -> DataFrame:
        """Write a batch's unfit rows to the quarantine table and return the others.

        A batch without unfit rows writes an empty folder, which replaces what a stopped attempt may have left.
        """
        unfit = F.coalesce(self.quarantine.unfit(), F.lit(False))
        self.quarantine.transform(rows.filter(unfit)).write.mode("overwrite").parquet(
            f"{self.quarantine.table.rstrip('/')}/{folder}")
        return rows.filter(~unfit)

    def run(self, spark: SparkSession, table: str, checkpoint: str) -> list[dict]:
        """Ingest every file not yet ingested by this flow, then stop."""
        done: list[dict] = []
        spark = small_files_session(spark, self.max_files_per_batch)

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            paths = [r["path"] for r in batch.collect()]
            if not paths:
                return
            rows = self.reader(spark, paths)
            folder = f"{self.name}/batch-{batch_id:09d}"
            if self.quarantine is not None:
                rows = self._set_aside(rows, folder)
            if self.transform is not None:
                rows = self.transform(rows)
            target = f"{table.rstrip('/')}/{folder}"
            rows.write.mode("overwrite").parquet(target)
            done.append({"flow": self.name, "batch": batch_id, "files": len(paths), "path": target})
            log.info("flow %s batch %d: %d file(s) → %s", self.name, batch_id, len(paths), target)

        query = (self.listing(spark).writeStream.foreachBatch(write_batch)
                 .option("checkpointLocation", f"{checkpoint.rstrip('/')}/{self.name}")
                 .trigger(availableNow=True).start())
        query.awaitTermination()
        self.batches += done
        return done


def read_bronze(spark: SparkSession, table: str, schema: StructType | None = None) -> DataFrame:
    """Snapshot of a bronze table: all committed batch folders of all flows, schemas merged.

    Hidden folders (in-flight ``_temporary`` output, stream metadata) are skipped by
    the file listing.  A table with no committed data reads as an empty frame of
    ``schema``.
    """
    from pyspark.errors import AnalysisException

    try:
        return (spark.read.option("mergeSchema", "true").option("recursiveFileLookup", "true")
                .option("pathGlobFilter", "*.parquet").parquet(table))
    except AnalysisException:
        if schema is None:
            raise
        return spark.createDataFrame([], schema)
