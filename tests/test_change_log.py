"""Committed batches of the change log, unfinished batch folders, CSV quoting, and approximate counts."""

from __future__ import annotations

import datetime as dt

import pytest

from strata.plans import customers, refresh
from strata.session import fresh_dir
from strata.sources.landing import csv_reader
from strata.streaming import changes


def test_a_null_key_stops_its_batch_and_later_ones_and_a_rerun_completes_the_log(spark):
    log = fresh_dir(spark, "log")
    rows = spark.createDataFrame([(1, "a", 1), (2, "b", 2), (None, "c", 2), (3, "d", 3)], "id long, v string, day int")
    with pytest.raises(ValueError, match="batch 2"):
        changes.log_batches(spark, rows, "day", ["id"], log)
    schema = rows.drop("day").schema
    assert [tuple(r) for r in changes.logged_changes(spark, log, schema).collect()] == [(1, "a")]
    changes.log_batches(spark, rows.dropna(), "day", ["id"], log)
    changes.log_batches(spark, rows.dropna(), "day", ["id"], log)
    assert sorted(map(tuple, changes.logged_changes(spark, log, schema).collect())) == [(1, "a"), (2, "b"), (3, "d")]


def test_a_batch_folder_without_success_marker_is_still_pending(spark):
    source, done = fresh_dir(spark, "source"), fresh_dir(spark, "done")
    for name in ("batch-0", "batch-1"):
        spark.range(1).write.parquet(f"{source}/feed/{name}")
    spark.range(1).write.parquet(f"{done}/feed/batch-0")
    spark.range(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{done}/feed/batch-1")
    assert refresh._pending(spark, source, done) == ["feed/batch-1"]


def test_csv_keeps_quotes_commas_and_line_breaks_inside_fields(spark, tmp_path):
    (tmp_path / "f.csv").write_text('id,"city, state",qty\nO1,"6"" pipe, steel",3\nO2,"two\nlines",4\n')
    rows = csv_reader(["id", "city, state", "qty"])(spark, [str(tmp_path / "f.csv")]).collect()
    assert [tuple(r)[:3] for r in rows] == [("O1", '6" pipe, steel', "3"), ("O2", "two\nlines", "4")]


def customer_feed(rows):
    """(id, operation, time, name, file, landing day) as feed columns."""
    return [(i, op, t, name, "a@b.org", "x", "y", "z", "1", file, dt.datetime(2024, 1, day)) for
            i, op, t, name, file, day in rows]


CUSTOMER_SCHEMA = ("customer_id long, operation string, timestamp long, name string, email string, address string, "
                   "city string, state string, zip_code string, source_file string, file_mod_time timestamp")


def test_late_files_of_a_committed_day_reach_the_history_and_old_files_are_not_read_again(spark):
    early = customer_feed([(1, "APPEND", 100, "first", "a", 1), (1, "UPDATE", 300, "third", "a", 1),
                           (2, "APPEND", 100, "alone", "b", 1), (3, "APPEND", 50, "gone", "b", 2)])
    late = customer_feed([(1, "UPDATE", 200, "second", "late", 1), (3, "DELETE", 60, None, "c", 2),
                          (1, "UPDATE", 300, "wins a tie", "c", 3)])
    log = fresh_dir(spark, "late-files")

    def run(rows, folder_log):
        folder = fresh_dir(spark, "feed")
        spark.createDataFrame(rows, CUSTOMER_SCHEMA).write.parquet(f"{folder}/customer_cdc.parquet")
        return sorted(map(tuple, customers.customer_scd2_incremental(spark, folder, folder_log).collect()), key=str)

    run(early, log)
    both = run(early + late, log)
    assert both == run(early + late, None)
    assert [r[1] for r in both if r[0] == 1] == ["first", "second", "wins a tie"]
    assert run(early + late, log) == both
    # Seven changes were logged once each; customer 2, whom the second run did not touch, was written once.
    assert changes.logged_changes(spark, log, "customer_id long").count() == 7
    written = spark.read.option("recursiveFileLookup", "true").parquet(f"{log}/history")
    assert written.where("customer_id = 2").count() == 1
    assert written.where("customer_id = 1").count() == 5
