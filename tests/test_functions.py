"""Known answers for the column functions: service-day time, zones, epochs, typing, e-mail, rounding."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from strata.functions import casting, service_time, text, timezones


def one(spark, expr, schema="x string", value=None):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_service_clock_known_answers(spark):
    rows = [("0000000002 07:30",), ("",), (None,), ("0000000002 07:30:45",), ("2000-01-05T07:30",),
            ("2000-01-01T00:48:53.6",), ("00000000xx 07:30",), ("0000000001 7:30",)]
    df = spark.createDataFrame(rows, "s string").select(
        "s", service_time.service_clock("s").alias("hhmm"), service_time.service_clock("s", "full").alias("full"))
    got = {r["s"]: (r["hhmm"], r["full"]) for r in df.collect()}
    assert got["0000000002 07:30"] == ("31:30", "31:30")
    assert got[""] == ("", "")
    assert got[None] == (None, None)
    assert got["0000000002 07:30:45"] == ("31:30", "31:30:45")
    assert got["2000-01-05T07:30"] == ("103:30", "103:30")
    assert got["2000-01-01T00:48:53.6"] == ("00:48", "00:48:53.6")
    assert got["00000000xx 07:30"] == (None, None)
    assert got["0000000001 7:30"] == (None, None)


def test_service_timestamp_known_answers(spark):
    rows = [("2026-01-05", "0000000002 07:30:45"), ("20260105", "0000000002 07:30:45"), ("2026-01-05", ""),
            ("20260230", "0000000001 10:00"), ("2026-04-17", "2000-01-02T01:15:00.0"),
            (" 2024-04-12 ", " 2000-01-01T14:07:02.1"), ("2024/04/12", "0000000001 10:00"),
            ("2024-04-12", "0000000001 10:xx:07"), (None, "0000000001 10:00")]
    df = spark.createDataFrame(rows, "d string, t string").select(
        "d", "t", service_time.service_timestamp("d", "t").alias("ts"))
    got = [r["ts"] for r in df.collect()]
    assert got == [dt.datetime(2026, 1, 6, 7, 30, 45), dt.datetime(2026, 1, 6, 7, 30, 45), None, None,
                   dt.datetime(2026, 4, 18, 1, 15), dt.datetime(2024, 4, 12, 14, 7, 2), None,
                   dt.datetime(2024, 4, 12, 10, 0, 7), None]


def test_local_wall_time_follows_daylight_saving(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 1, 15, 12),), (dt.datetime(2025, 7, 15, 12),)], "t timestamp")
    got = [r[0] for r in df.select(timezones.local_wall_time("t")).collect()]
    assert got == [dt.datetime(2026, 1, 15, 4), dt.datetime(2025, 7, 15, 5)]


def test_epoch_seconds(spark):
    assert one(spark, timezones.epoch_seconds_to_timestamp("x"), "x long", 1672931700) == dt.datetime(2023, 1, 5, 15, 15)


def test_strict_typing(spark):
    rows = [("2",), ("-1",), ("2.0",), ("two",), ("",), ("1e1",), (None,), ("99999999999",)]
    got = [r[0] for r in spark.createDataFrame(rows, "x string").select(casting.to_int_strict("x")).collect()]
    assert got == [2, -1, None, None, None, None, None, None]
    dates = [("2025-01-31",), ("2025-02-30",), ("03/04/2025",), ("yesterday",), ("20250131",)]
    got = [r[0] for r in spark.createDataFrame(dates, "x string").select(casting.to_date_ymd("x")).collect()]
    assert got == [dt.date(2025, 1, 31), None, None, None, None]
    stamps = [("2021-11-01T03:32:03Z",), ("2021-11-01 03:32:03",), ("2021-11-01",), ("2021-02-30 00:00:00",)]
    got = [r[0] for r in spark.createDataFrame(stamps, "x string").select(casting.to_utc_timestamp_text("x")).collect()]
    assert got == [dt.datetime(2021, 11, 1, 3, 32, 3), dt.datetime(2021, 11, 1, 3, 32, 3), None, None]
    money = [("$19.99",), ("12,50",), ("N/A",), ("19.99",)]
    got = [r[0] for r in spark.createDataFrame(money, "x string").select(casting.to_double("x")).collect()]
    assert got == [None, None, None, 19.99]


def test_email_pattern_matches_whole_value(spark):
    # Addresses below are made up for the test.
    rows = [("ana.lee@example.com", True), ("ANA@EXAMPLE.COM", True), ("ana+tag@example.com", False),
            ("ana@example.museum", False), ("ana@example", False), (" ana@example.com", False),
            ("ana@example.com\n", False), ("añа@example.com", False), (None, None)]
    df = spark.createDataFrame([(r[0],) for r in rows], "x string")
    got = [r[0] for r in df.select(text.matches_whole("x", text.EMAIL_PATTERN)).collect()]
    assert got == [r[1] for r in rows]


def test_invalid_envelope_json_fails_the_run(spark):
    import pytest

    from strata.operators import envelopes

    # Envelope bodies below are made up for the test.
    rows = [(b"k1", b'{"event_id": "e1"}', "business_events_marketing", 0, 1),
            (b"k2", b'{"event_id": ', "business_events_marketing", 0, 2)]
    df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint")
    with pytest.raises(Exception):
        envelopes.decode(df).collect()
    ok = envelopes.decode(df.filter(F.col("offset") == 1))
    assert ok.select(envelopes.field("event_id").alias("id")).first()["id"] == "e1"
