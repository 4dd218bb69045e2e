"""Compaction beside appends and a reader that lags behind."""

from __future__ import annotations

import shutil
from pathlib import Path

from strata.session import fresh_dir
from strata.streaming import compaction


def append(spark, table, batch, numbers):
    spark.createDataFrame([(n, f"v{n}") for n in numbers], "n int, v string").repartition(3).write.parquet(
        f"{table}/feed/batch-{batch}")


def rows(spark, table):
    return sorted(r["n"] for r in compaction.read_batches(spark, table, compaction.table_batches(spark, table)).collect())


def test_readers_go_on_where_they_were_after_compactions(spark, tmp_path):
    table, reader = str(tmp_path / "table"), str(tmp_path / "reader")
    append(spark, table, 0, [1, 2, 2])
    assert compaction.copy_new_batches(spark, table, reader) == ["feed/batch-0"]
    append(spark, table, 1, [3])
    append(spark, table, 2, [4, 5])
    assert compaction.compact(spark, table) == ["feed/batch-0", "feed/batch-1", "feed/batch-2"]
    assert compaction.compact(spark, table) == []
    # The small files are no longer needed: this test removes its own.
    for batch in range(3):
        shutil.rmtree(f"{table}/feed/batch-{batch}")
    append(spark, table, 3, [6])
    assert rows(spark, table) == [1, 2, 2, 3, 4, 5, 6]
    assert compaction.copy_new_batches(spark, table, reader) == ["feed/batch-1", "feed/batch-2", "feed/batch-3"]
    assert rows(spark, reader) == [1, 2, 2, 3, 4, 5, 6]
    assert compaction.copy_new_batches(spark, table, reader) == []
    assert len(list(Path(table).glob("_compacted/*/rows/*.parquet"))) == 1


def test_a_compaction_that_stops_halfway_changes_nothing(spark, tmp_path):
    table = str(tmp_path / "table")
    append(spark, table, 0, [1, 2])
    compaction.compact(spark, table)
    next(Path(table).glob("_compacted/*/rows/_SUCCESS")).unlink()  # as if the copy had not been finished
    assert rows(spark, table) == [1, 2]
    assert compaction.compact(spark, table) == ["feed/batch-0"]
    assert rows(spark, table) == [1, 2]
    assert spark.read.option("recursiveFileLookup", "true").parquet(table).count() == 2


def test_files_do_not_grow_beyond_their_size(spark):
    table = fresh_dir(spark, "compaction-sizes")
    append(spark, table, 0, range(2000))
    compaction.compact(spark, table, file_bytes=1 << 10)
    assert compaction.read_batches(spark, table, ["feed/batch-0"]).rdd.getNumPartitions() > 1
    assert rows(spark, table) == list(range(2000))
