"""Removal of long passages that an earlier document already holds.

Every window of 50 consecutive words has a rolling hash; a window is repeated
if the same hash also starts in a document with a smaller id.  To avoid sending
the windows of all documents through a shuffle, a much smaller set of hashes is
compared first: each window contains a least 8-word hash, and equal windows
contain the same one.  Only windows whose least hash occurs in two documents
are counted.  Overlapping repeated windows merge into maximal intervals.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import wordhash
from strata.llm.sketch import bit_set, may_hold
from strata.llm.staging import Staging, settled
from strata.sources.tables import read_table

WINDOW_WORDS = 50
_MARKER_WORDS = 8


def _least_markers(found: wordhash.Words, width: int) -> tuple[np.ndarray, np.ndarray, wordhash.Words]:
    """For each window of ``width`` words: its first word number and its least marker; and the windows."""
    starts, windows = wordhash.windows(found, width)
    marks_from, marks = wordhash.windows(found, _MARKER_WORDS)
    least, reach, wanted = marks.hashes, 1, width - _MARKER_WORDS + 1
    while reach < wanted:
        step = min(reach, wanted - reach)
        least = np.minimum(least[:len(least) - step], least[step:]) if len(least) > step else least[:0]
        reach += step
    return starts, least[np.searchsorted(marks_from, starts)], windows


def _markers(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for at, data, offsets in wordhash.chunks(batch.column(1)):
                _, least, windows = _least_markers(wordhash.words(data, offsets), width)
                owner = ids[at:at + len(offsets) - 1].repeat(np.diff(windows.first))
                new = np.ones(len(least), bool)
                new[1:] = (least[1:] != least[:-1]) | (owner[1:] != owner[:-1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(least[new].view(np.int64)), pa.array(owner[new], pa.int64())], ["marker", "doc_id"])
    return run


def _windows(width: int, bits: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first: dict[int, int] = {}  # smallest id of each text in this partition; later copies add nothing
        for batch in batches:
            ids, texts = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 2))
            fresh = np.zeros(len(ids), bool)
            for i, (doc_id, text) in enumerate(zip(ids.tolist(), texts.tolist())):
                if doc_id < first.get(text, doc_id + 1):
                    first[text], fresh[i] = doc_id, True
            for at, data, offsets in wordhash.chunks(batch.column(1)):
                found = wordhash.words(data, offsets)
                starts, least, windows = _least_markers(found, width)
                row = np.arange(at, at + len(offsets) - 1).repeat(np.diff(windows.first))
                keep = np.flatnonzero(fresh[row] & may_hold(bits, least))
                row = row[keep]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(windows.hashes[keep].view(np.int64)), pa.array(ids[row], pa.int64()),
                     pa.array(texts[row], pa.int64()),
                     pa.array((starts[keep] - found.first[row - at]).astype(np.int32))],
                    ["window", "doc_id", "_text", "word"])
    return run


def without_repeats(documents: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """(doc_id, n_words, n_removed, kept): each document without the passages that an earlier one holds.

    A word goes if it lies in a run of ``width`` words that also starts in a
    document with a smaller id; words are separated by ASCII white space, and
    ``kept`` joins the rest by single spaces.  All copies but the first of a
    text of at least ``width`` words become empty.  Shorter, empty and NULL
    texts stay.  Rows with a NULL id are kept whole and remove nothing;
    repeated rows give the same result each.
    """
    spark = documents.sparkSession
    documents = documents.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"),
                                 F.xxhash64("text", F.octet_length("text")).alias("_text"))
    known = documents.where("doc_id IS NOT NULL")
    with Staging(spark, "repeats") as stage:
        markers = known.select("doc_id", "text").mapInArrow(_markers(width), "marker bigint, doc_id bigint")
        shared = markers.groupBy("marker").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b")
        bits = bit_set(shared, "marker")
        found = stage.table(known.select("doc_id", "text", "_text").mapInArrow(
            _windows(width, bits), "window bigint, doc_id bigint, _text bigint, word int"), "windows")
        repeated = found.groupBy("window").agg(F.min("doc_id").alias("_first"), F.max("doc_id").alias("_last")).where(
            "_first < _last").drop("_last")
        words = (found.join(repeated, "window").where("doc_id > _first").groupBy("doc_id", "_text")
                 .agg(F.collect_set("word").alias("_words")))
        texts = known.select("doc_id", "_text")
        firsts = texts.groupBy("_text").agg(F.min("doc_id").alias("_first"), F.max("doc_id").alias("_last")).where(
            "_first < _last").drop("_last")
        copies = texts.join(firsts, "_text").where("doc_id > _first").select("doc_id", "_text").distinct()
        removals = settled(words.join(copies.withColumn("_copy", F.lit(True)), ["doc_id", "_text"], "full"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows = []
                for doc_id, text, starts, copy in zip(*[c.to_pylist() for c in part.columns]):
                    words = text.encode().split()
                    kept = words
                    if copy and len(words) >= width:
                        kept = []
                    elif starts:
                        change = np.bincount(starts, minlength=len(words) + 1)
                        change -= np.bincount(np.add(starts, width), minlength=len(words) + 1)
                        kept = [words[i] for i in np.flatnonzero(np.cumsum(change)[:-1] == 0)]
                    rows.append((doc_id, len(words), len(words) - len(kept), b" ".join(kept).decode()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.string()))],
                    ["doc_id", "n_words", "n_removed", "kept"])

    return documents.join(removals, ["doc_id", "_text"], "left").select("doc_id", "text", "_words", "_copy").mapInArrow(
        cut, "doc_id bigint, n_words bigint, n_removed bigint, kept string")


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, how many belong to passages of earlier documents, and a digest of the rest."""
    return without_repeats(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
