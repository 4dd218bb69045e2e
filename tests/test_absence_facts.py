"""The absence fact table and its dimension over two runs."""

from __future__ import annotations

import datetime as dt

import pytest

from strata.operators.expectations import ExpectationFailed
from strata.plans import absence_facts
from strata.session import fresh_dir

ABSENCE = ("abs_identifier string, abs_employee_badge string, abst_identifier string, abs_date_from string, "
           "abs_time_from string, abs_date_to string, abs_time_to string, file_name string, file_mod_time timestamp")
TYPE = ("abst_identifier string, abst_description string, abs_creation_date string, abs_creation_time string, "
        "file_name string, file_mod_time timestamp")


def clock(hour: int, day: int = 1) -> str:
    return f"00000000{day:02d} {hour:02d}:00:00"


def sent(day: int) -> dt.datetime:
    return dt.datetime(2024, 5, day)


def write(spark, rows, schema, table, batch):
    spark.createDataFrame(rows, schema).write.parquet(f"{table}/feed/batch-{batch}")


def published(spark, output):
    types = {r["absence_type_key"]: r["absence_code"] for r in
             absence_facts.read_published(spark, output, absence_facts.TYPES).collect()}
    facts = {r["abs_identifier"]: r for r in absence_facts.read_published(spark, output, absence_facts.FACTS).collect()}
    for row in facts.values():
        assert row["absence_type_key"] is None or types[row["absence_type_key"]] == row["absence_code"]
    return facts, types


def test_sent_again_absences_replace_old_ones_and_keys_follow_the_dimension(spark):
    root = fresh_dir(spark, "facts")
    absences, types, output = f"{root}/absences", f"{root}/types", f"{root}/out"
    write(spark, [("ILL", "ill", "20240101", clock(8), "t1", sent(1)), ("HOL", "holiday", "20240102", clock(8), "t1", sent(1)),
                  ("OLD", "no time", "n/a", clock(8), "t1", sent(1))], TYPE, types, 0)
    write(spark, [("A1", "B1", "ILL", "20240110", clock(8), "20240110", clock(2, 2), "f1", sent(1)),
                  ("A2", "B1", "NEW", "20240110", clock(8), None, None, "f1", sent(1)),
                  ("A3", None, None, "20240110", clock(9), "20240110", clock(8), "f1", sent(1)),
                  (None, "B2", "ILL", "20240110", clock(8), "20240110", clock(9), "f1", sent(1))], ABSENCE, absences, 0)
    assert absence_facts.refresh(spark, absences, types, output) == {"rows_read": 4, "rows_without_id": 1}
    facts, dimension = published(spark, output)
    assert dimension == {1: "ILL", 2: "HOL"}
    assert {i: (r["absence_type_key"], r["duration_seconds"]) for i, r in facts.items()} == {
        "A1": (1, 18 * 3600), "A2": (None, None), "A3": (None, -3600)}

    # The type NEW arrives, ILL changes, A1 is sent again and an older copy of A2 comes late.
    write(spark, [("NEW", "new", "20231201", clock(8), "t2", sent(2)), ("ILL", "illness", "20240301", clock(8), "t2", sent(2))],
          TYPE, types, 1)
    write(spark, [("A1", "B1", "HOL", "20240110", clock(8), "20240110", clock(9), "f2", sent(2)),
                  ("A2", "B9", "ILL", "20240110", clock(8), "20240110", clock(9), "f0", dt.datetime(2024, 4, 1))],
          ABSENCE, absences, 1)
    assert absence_facts.refresh(spark, absences, types, output) == {"rows_read": 2, "rows_without_id": 0}
    facts, dimension = published(spark, output)
    assert dimension == {1: "NEW", 2: "HOL", 3: "ILL"}
    assert {i: (r["absence_type_key"], r["duration_seconds"]) for i, r in facts.items()} == {
        "A1": (2, 3600), "A2": (1, None), "A3": (None, -3600)}
    assert absence_facts.refresh(spark, absences, types, output) == {"rows_read": 0, "rows_without_id": 0}


def test_a_type_without_code_fails_the_run(spark):
    root = fresh_dir(spark, "facts-null")
    write(spark, [(None, "x", "20240101", clock(8), "t1", sent(1))], TYPE, f"{root}/types", 0)
    with pytest.raises(ExpectationFailed):
        absence_facts.refresh(spark, f"{root}/absences", f"{root}/types", f"{root}/out")
