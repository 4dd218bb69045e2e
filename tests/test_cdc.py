"""Change application: known histories, batch independence, skew-safe successor search, dense keys."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.operators import cdc, keys
from strata.session import fresh_dir
from strata.streaming import changes as incremental

PAYLOAD = ["name"]


def ts(s: int) -> dt.datetime:
    return dt.datetime(2024, 1, 1) + dt.timedelta(seconds=s)


# Key, sequence (seconds), is_delete, payload, arrival batch.
CHANGES = [
    (1, 100, False, "A", 1), (1, 300, False, "C", 1), (1, 200, False, "B", 2),
    (2, 100, False, "D", 1), (2, 250, True, None, 2),
    (3, 100, False, "E", 1), (3, 150, True, None, 1), (3, 400, False, "F", 2),
    (4, 120, True, None, 1),
    (5, 200, True, None, 1), (5, 100, False, "G", 3),
    (6, 100, False, "H", 1), (6, 100, True, None, 2),
    (7, 100, False, "I", 1), (7, 100, False, "J", 2), (7, 100, False, "J", 3),
]

EXPECTED = {
    (1, ts(100), ts(200), "A"), (1, ts(200), ts(300), "B"), (1, ts(300), None, "C"),
    (2, ts(100), ts(250), "D"),
    (3, ts(100), ts(150), "E"), (3, ts(400), None, "F"),
    (5, ts(100), ts(200), "G"),
    (7, ts(100), None, "J"),
}


def frame(spark, rows):
    return spark.createDataFrame([(k, ts(s), d, n, b) for k, s, d, n, b in rows],
                                 "id long, seq timestamp, is_delete boolean, name string, batch int")


def as_set(df):
    return {(r["id"], r["__START_AT"], r["__END_AT"], r["name"]) for r in df.collect()}


def test_type2_known_histories(spark):
    versions = cdc.scd2_versions(frame(spark, CHANGES).drop("batch"), ["id"], "seq", "is_delete", PAYLOAD)
    assert as_set(versions) == EXPECTED
    current = {r["id"] for r in cdc.open_versions(versions).collect()}
    assert current == {1, 3, 7}
    removed = {r["id"] for r in cdc.closed_latest_versions(versions, ["id"], PAYLOAD).collect()}
    assert removed == {2, 5}


def history_from_log(spark, log, df):
    incremental.log_batches(spark, df, "batch", ["id"], log)
    return as_set(cdc.scd2_versions(incremental.logged_changes(spark, log, df.drop("batch").schema), ["id"], "seq",
                                    "is_delete", PAYLOAD))


def test_type2_is_independent_of_batching_and_order(spark):
    log = fresh_dir(spark, "scd2-batches")
    rows = list(CHANGES)
    random.Random(7).shuffle(rows)
    for last in (1, 2, 3):  # each run brings one more batch
        got = history_from_log(spark, log, frame(spark, [r for r in rows if r[4] <= last]))
    assert got == EXPECTED
    # Applying committed changes again under another label changes nothing.
    assert history_from_log(spark, log, frame(spark, rows).withColumn("batch", F.lit(9))) == EXPECTED


def test_type1_late_older_change_never_wins(spark):
    log = fresh_dir(spark, "scd1-batches")
    rows = [("a", ts(300), "new", 1), ("a", ts(100), "old", 2), ("b", ts(50), None, 1), ("b", ts(50), "x", 2)]
    df = spark.createDataFrame(rows, "code string, t timestamp, descr string, batch int")
    incremental.log_batches(spark, df, "batch", ["code"], log)
    latest = cdc.latest_per_key(incremental.logged_changes(spark, log, df.drop("batch").schema), ["code"], ["t", "descr"])
    assert {r["code"]: r["descr"] for r in latest.collect()} == {"a": "new", "b": "x"}


def test_successor_search_matches_a_plain_window_for_a_hot_key(spark):
    rng = random.Random(3)
    rows = [(1 if rng.random() < 0.6 else rng.randint(2, 20), ts(rng.randint(0, 10 ** 6))) for _ in range(3000)]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.createDataFrame(rows, "id long, seq timestamp").dropDuplicates()
    split = cdc.with_next_sequence(df, ["id"], "seq", "nxt")
    plain = df.withColumn("nxt", F.lead("seq").over(Window.partitionBy("id").orderBy("seq")))
    assert sorted(split.collect()) == sorted(plain.collect())


def test_dense_keys_across_ranges_match_row_number(spark):
    rng = random.Random(5)
    rows = [(f"c{i:04d}", None if rng.random() < 0.1 else ts(rng.randint(0, 50))) for i in range(500)]
    df = spark.createDataFrame(rows, "code string, first_seen timestamp")
    order = [F.col("first_seen").isNull(), F.col("first_seen"), F.col("code")]
    ranged = keys.dense_keys(df, order, "k")
    plain = df.withColumn("k", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    assert sorted(ranged.collect()) == sorted(plain.collect())
    assert sorted(r["k"] for r in ranged.collect()) == list(range(1, 501))


def test_dense_keys_over_thousands_of_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2000")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    keyed = keys.dense_keys(session.range(2500).select((F.col("id") * 7 % 2500).alias("v")), [F.col("v")], "k").collect()
    assert sorted((r["v"], r["k"]) for r in keyed) == [(i, i + 1) for i in range(2500)]


def test_type2_batching_property(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    change = st.tuples(st.integers(1, 4), st.integers(0, 6), st.booleans(), st.sampled_from(["p", "q", None]),
                       st.integers(1, 3))

    @settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
    @given(st.lists(change, min_size=1, max_size=12))
    def check(rows):
        rows = [(k, s * 10, d, None if d else n, b) for k, s, d, n, b in rows]
        one_pass = as_set(cdc.scd2_versions(frame(spark, rows).drop("batch"), ["id"], "seq", "is_delete", PAYLOAD))
        assert history_from_log(spark, fresh_dir(spark, "scd2-property"), frame(spark, rows)) == one_pass

    check()
