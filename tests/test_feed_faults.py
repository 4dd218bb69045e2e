"""Feeds with broken values, empty files and interrupted runs."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from strata.functions.casting import to_date_ymd, to_int_strict
from strata.functions.text import is_json_value
from strata.operators.backfill import fill_from_group
from strata.plans import order_quality
from strata.session import fresh_dir
from strata.sources.landing import IngestFlow, csv_reader, read_bronze

# Made up for the test: valid and deliberately broken payloads.
GOOD = [b'{"a":1}', b' [1, {"b": null}]\n', b'"x"', b"-0.5e3", b"null", b'{"A":1,"a":2}', '{"é":"\U0001F600"}'.encode()]
BAD = [b"", b" ", b'{"a":1', b'{"a":1}}', b'{"a":1} {"b":2}', b'{"a":1},{"b":2}', b'{"a":1}],[{"b":2}', b'{"a":1},"w":2',
       b'{"a":1}},{"b":2', b'{"a":1,"a":2}', b'{"a":1,"\\u0061":2}', b'{"x":{"a":1,"a":1}}', b'"\xff"', b"NaN", b"01", b"{'a':1}",
       b'\xef\xbb\xbf{}', b'1 // note', b'"x" y']


def test_json_values(spark):
    rows = [(i, bytearray(v)) for i, v in enumerate(GOOD + BAD)] + [(-1, None)]
    found = {r[0]: r[1] for r in spark.createDataFrame(rows, "i int, v binary").select("i", is_json_value("v")).collect()}
    assert found.pop(-1) is None
    assert [found[i] for i in range(len(found))] == [True] * len(GOOD) + [False] * len(BAD)


def test_empty_csv_files_do_not_block_a_feed(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    (landing / "empty.csv").write_text("")
    flow = IngestFlow("sales", str(landing), csv_reader(["id", "v"], rescue_column="_rescued_data"))
    table, position = fresh_dir(spark, "empty-csv"), fresh_dir(spark, "empty-csv-position")
    flow.run(spark, table, position)
    (landing / "full.csv").write_text("id,v\n1,a\n")
    flow.run(spark, table, position)
    assert [(r["id"], r["v"]) for r in read_bronze(spark, table).collect()] == [("1", "a")]


def test_a_line_break_is_no_part_of_a_number_or_date(spark):
    row = spark.range(1).select(to_int_strict(F.lit("5\n")), to_int_strict(F.lit("-5")), to_date_ymd(F.lit("2024-01-01\n")))
    assert tuple(row.first()) == (None, -5, None)


def test_fields_are_filled_only_where_the_group_agrees(spark):
    rows = [("o1", None, "c1", 1), ("o1", "s1", None, 2), ("o1", "s1", "c1", 3), ("o1", None, "c1", 1),
            ("o2", None, None, 4), ("o2", "s1", "c ", 5), ("o2", "s2", "c ", 6), (None, None, "c1", 7), (None, "s1", "c1", 8),
            ("o3", None, "x", 9)] + [("big", "s9", "c9", 10)] * 3000 + [("big", None, "c9", 11)] * 500
    found = fill_from_group(spark.createDataFrame(rows, "o string, s string, c string, n int"), "o", ["s", "c"])
    assert Counter(map(tuple, found.collect())) == Counter({
        ("o1", "s1", "c1", 1): 2, ("o1", "s1", "c1", 2): 1, ("o2", None, "c ", 4): 1, (None, None, "c1", 7): 1,
        ("o3", None, "x", 9): 1, ("big", "s9", "c9", 11): 500})


def test_lines_that_stay_incomplete_are_queued(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/txn_feed.parquet")
    filled = order_quality.backfilled_sales(raw)
    queue = order_quality.still_incomplete(filled)
    assert queue.count() == filled.where("NOT is_complete").count() > 0
    assert {r[0] for r in queue.select("priority").distinct().collect()} == {"P1"}
