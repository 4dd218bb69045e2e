"""Incremental ingestion from landing folders: exactly-once, restarts, schema drift, fan-in."""

from __future__ import annotations

import datetime as dt
import json
import os
from concurrent.futures import ThreadPoolExecutor


from strata.plans.refresh import RunSettings, customer_history_refresh
from strata.session import fresh_dir
from strata.sources import landing as L
from strata.sources.inventory import landing_inventory

XSI = 'xmlns:xsi="http://www.w3.org/2001/XMLSchema-instance"'


def write(path: str, text: str, mtime: dt.datetime | None = None) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    if mtime is not None:
        stamp = mtime.replace(tzinfo=dt.timezone.utc).timestamp()
        os.utime(path, (stamp, stamp))


def absence_type_doc(records: list[dict]) -> str:
    body = []
    for rec in records:
        fields = "".join(f'<{k} xsi:nil="true"/>' if v is None else f"<{k}>{v}</{k}>" for k, v in rec.items())
        body.append(f"<absence_type>{fields}</absence_type>")
    return f'<?xml version="1.0" encoding="UTF-8"?>\n<object_interface {XSI}>\n' + "\n".join(body) + \
        "\n</object_interface>\n"


def test_csv_binds_columns_by_header_and_rescues_extras(spark):
    root = fresh_dir(spark, "csv-ingest")
    landing = f"{root}/landing"
    write(f"{landing}/one.csv", "order_id,qty,subsidiary_id\nO1,007,SUB-A\nO2,,SUB-B\n")
    write(f"{landing}/two.csv.retry", 'subsidiary_id,order_id,promo,qty\nSUB-C,O3,"x, y",2\n')
    flow = L.IngestFlow("sales", landing, L.csv_reader(["subsidiary_id", "order_id", "qty", "shipping_cost"],
                                                       rescue_column="_rescued_data"))
    flow.run(spark, f"{root}/table", f"{root}/ckpt")
    got = {r["order_id"]: r for r in L.read_bronze(spark, f"{root}/table").collect()}
    assert got["O1"]["qty"] == "007" and got["O1"]["subsidiary_id"] == "SUB-A"
    assert got["O2"]["qty"] is None
    assert got["O3"]["subsidiary_id"] == "SUB-C" and got["O3"]["qty"] == "2"
    assert got["O3"]["shipping_cost"] is None
    assert json.loads(got["O3"]["_rescued_data"]) == {"promo": "x, y"}
    assert got["O1"]["_rescued_data"] is None
    assert got["O3"]["source_file"] == "two.csv.retry"


def test_fan_in_flows_writing_together_lose_nothing(spark):
    root = fresh_dir(spark, "fan-in")
    flows = []
    for feed in ("north", "south", "east"):
        for i in range(5):
            write(f"{root}/{feed}/f{i}.csv", "order_id,qty\n" + "".join(f"{feed}-{i}-{j},1\n" for j in range(20)))
        flows.append(L.IngestFlow(feed, f"{root}/{feed}", L.csv_reader(["order_id", "qty"])))
    with ThreadPoolExecutor(3) as pool:
        list(pool.map(lambda f: f.run(spark, f"{root}/table", f"{root}/ckpt/{f.name}"), flows))
    ids = [r[0] for r in L.read_bronze(spark, f"{root}/table").select("order_id").collect()]
    assert len(ids) == 300 and len(set(ids)) == 300


def test_late_file_with_old_modification_time_is_still_ingested(spark):
    root = fresh_dir(spark, "late-file")
    write(f"{root}/in/new.csv", "order_id\nA\n", dt.datetime(2026, 1, 1))
    flow = L.IngestFlow("f", f"{root}/in", L.csv_reader(["order_id"]))
    flow.run(spark, f"{root}/t", f"{root}/c")
    write(f"{root}/in/old.csv", "order_id\nB\n", dt.datetime(2020, 1, 1))
    flow.run(spark, f"{root}/t", f"{root}/c")
    assert sorted(r[0] for r in L.read_bronze(spark, f"{root}/t").collect()) == ["A", "B"]


def test_customer_refresh_from_json_files(spark):
    root = fresh_dir(spark, "customers")
    # Change records below are made up for the test.
    changes = [
        {"customer_id": 1, "operation": "APPEND", "timestamp": 100, "name": "A", "email": "a@example.com",
         "address": "1 Main", "city": "X", "state": "WA", "zip_code": "00001"},
        {"customer_id": 1, "operation": "UPDATE", "timestamp": 300, "name": "C", "email": "c@example.com",
         "address": "1 Main", "city": "X", "state": "WA", "zip_code": "00001"},
        {"customer_id": 2, "operation": "APPEND", "timestamp": 100, "name": "D", "email": "d@example.com"},
        {"customer_id": 2, "operation": "DELETE", "timestamp": 250},
        {"customer_id": 3, "operation": "UPDATE", "timestamp": 50, "name": "E", "email": "bad+tag@example.com"},
    ]
    write(f"{root}/landing/customers/late.json", "\n".join(json.dumps(c) for c in changes[2:]) + "\n")
    write(f"{root}/landing/customers/early.json", "\n".join(json.dumps(c) for c in changes[:2]) + "\n")
    clock = dt.datetime(2026, 3, 1)
    report = customer_history_refresh(spark, RunSettings(f"{root}/landing", f"{root}/out", clock=clock))
    current = report.result(spark, "current_customers").collect()
    assert [(r["customer_id"], r["name"], r["zip_code"], r["updated_at"]) for r in current] == \
        [(1, "C", "00001", clock)]
    removed = report.result(spark, "removed_customers").collect()
    assert [(r["customer_id"], r["name"]) for r in removed] == [(2, "D")]
    assert report.counts["violations.valid_email"] == 1


def test_landing_inventory_reads_no_content(spark):
    root = fresh_dir(spark, "inventory")
    write(f"{root}/a/b/one.parquet.redelivered", "x" * 10, dt.datetime(2025, 7, 4, 8, 8, 41))
    rows = landing_inventory(spark, root).collect()
    assert [(r["file_name"], r["length"], r["modification_time"]) for r in rows] == \
        [("one.parquet.redelivered", 10, dt.datetime(2025, 7, 4, 8, 8, 41))]
    plan = landing_inventory(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "content" not in plan.split("ReadSchema")[-1].split("\n")[0]


def test_cli_starts_a_job_by_name(spark, capsys):
    from strata.cli import main

    root = fresh_dir(spark, "cli")
    # Change records below are made up for the test.
    write(f"{root}/landing/customers/a.json", json.dumps(
        {"customer_id": 9, "operation": "APPEND", "timestamp": 10, "name": "Z", "email": "z@example.com"}) + "\n")
    assert main(["customer_history_refresh", "--landing-root", f"{root}/landing", "--output-root", f"{root}/out",
                 "--clock", "2026-03-01T00:00:00Z"]) == 0
    summary = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert summary["job"] == "customer_history_refresh"
    current = spark.read.parquet(summary["tables"]["current_customers"]).collect()
    assert [(r["customer_id"], r["updated_at"]) for r in current] == [(9, dt.datetime(2026, 3, 1))]


def test_customer_refresh_applies_only_new_files_and_late_changes(spark):
    root = fresh_dir(spark, "customers-two-runs")
    settings = RunSettings(f"{root}/landing", f"{root}/out", clock=dt.datetime(2026, 3, 1))
    # Change records below are made up for the test.
    first = [{"customer_id": 1, "operation": "APPEND", "timestamp": 100, "name": "A", "email": "a@example.com"},
             {"customer_id": 2, "operation": "APPEND", "timestamp": 100, "name": "D", "email": "d@example.com"}]
    late = [{"customer_id": 1, "operation": "UPDATE", "timestamp": 50, "name": "Old", "email": "o@example.com"},
            {"customer_id": 2, "operation": "DELETE", "timestamp": 250}]
    write(f"{root}/landing/customers/first.json", "\n".join(json.dumps(c) for c in first) + "\n")
    customer_history_refresh(spark, settings)
    write(f"{root}/landing/customers/late.json", "\n".join(json.dumps(c) for c in late) + "\n")
    report = customer_history_refresh(spark, settings)
    assert [b["files"] for b in report.ingested] == [1]
    history = {(r["customer_id"], r["name"], r["__END_AT"] is None)
               for r in report.result(spark, "customers_history").collect()}
    assert history == {(1, "Old", False), (1, "A", True), (2, "D", False)}
    assert [r["customer_id"] for r in report.result(spark, "current_customers").collect()] == [1]
    idle = customer_history_refresh(spark, settings)
    assert idle.ingested == []
    assert idle.result(spark, "customers_history").count() == 3


def test_absence_type_dimension_refresh_known_answer(spark):
    from strata.plans.refresh import absence_type_dimension_refresh

    root = fresh_dir(spark, "absence-dimension")
    settings = RunSettings(f"{root}/landing", f"{root}/out", clock=dt.datetime(2026, 5, 1))

    def rec(code, descr, date, clock):
        return {"abst_identifier": code, "abst_description": descr, "abs_creation_date": date,
                "abs_creation_time": clock, "abst_contributes_to_obligation": None}

    write(f"{root}/landing/absence_type/batch1.xml", absence_type_doc([
        rec("ACTP", "first", "2024-04-12", "2000-01-01T14:07:02.1"),
        rec("ZZTST", "first", "2026-04-10", "2000-01-01T10:00:00.0")]), dt.datetime(2026, 4, 10, 12))
    absence_type_dimension_refresh(spark, settings)
    write(f"{root}/landing/absence_type/batch2.xml", absence_type_doc([
        rec("ACTP", "second", "2026-04-17", "2000-01-01T22:30:00.0"),
        rec("ZZTST", "second", "2026-04-17", "2000-01-01T23:00:00.0"),
        rec("ZZTST2", "new", "2026-04-17", "2000-01-02T01:15:00.0")]), dt.datetime(2026, 4, 17, 23, 30))
    report = absence_type_dimension_refresh(spark, settings)
    dim = sorted((r["absence_type_key"], r["absence_code"], r["absence_description"])
                 for r in report.result(spark, "dim_absence").collect())
    assert dim == [(1, "ACTP", "second"), (2, "ZZTST", "second"), (3, "ZZTST2", "new")]
    scd1 = {r["absence_code"]: r["absence_creation_datetime"]
            for r in report.result(spark, "absence_type_scd1").collect()}
    assert scd1["ZZTST2"] == dt.datetime(2026, 4, 18, 1, 15)
    stamps = report.result(spark, "absence_type_cleaned").select("dw_load_date").distinct().collect()
    assert [r[0] for r in stamps] == [dt.datetime(2026, 4, 30, 17)]
    # An idle rerun at another time leaves the stamps alone.
    idle = absence_type_dimension_refresh(spark, RunSettings(f"{root}/landing", f"{root}/out", clock=dt.datetime(2026, 6, 1)))
    assert idle.ingested == []
    assert idle.result(spark, "absence_type_cleaned").select("dw_load_date").distinct().collect() == stamps


def test_customer_values_that_do_not_fit_are_rescued(spark):
    root = fresh_dir(spark, "customers-rescue")
    settings = RunSettings(f"{root}/landing", f"{root}/out")
    # Change records below are made up for the test.
    good = {"customer_id": 1, "operation": "APPEND", "timestamp": 100, "email": "a@example.com", "zip_code": 123}
    odd = {"customer_id": 2, "operation": "APPEND", "timestamp": "soon", "email": "b@example.com", "zip_code": "1-2"}
    write(f"{root}/landing/customers/first.json", json.dumps(good) + "\n")
    customer_history_refresh(spark, settings)
    write(f"{root}/landing/customers/second.json", json.dumps(odd) + "\n")
    report = customer_history_refresh(spark, settings)
    rows = {r["customer_id"]: r for r in report.result(spark, "customers_bronze_raw").collect()}
    assert (rows[1]["zip_code"], rows[1]["_rescued_data"]) == ("123", None)
    assert (rows[2]["zip_code"], rows[2]["timestamp"], json.loads(rows[2]["_rescued_data"])) == ("1-2", None, odd)
    assert report.counts["changes_without_time"] == 1


def test_multiplex_refresh_publishes_each_event_once(spark):
    import pyarrow as pa
    import pyarrow.parquet as pq

    from strata.plans.refresh import business_events_multiplex_refresh

    root = fresh_dir(spark, "multiplex")
    settings = RunSettings(f"{root}/landing", f"{root}/out")

    # Event payloads below are made up for the test.
    def envelope_file(name: str, events: list[tuple[str, str, dict | None]], first_offset: int) -> None:
        rows = {"key": [k.encode() for k, _, _ in events],
                "value": [None if v is None else json.dumps(v).encode() for _, _, v in events],
                "topic": [t for _, t, _ in events], "partition": [0] * len(events),
                "offset": list(range(first_offset, first_offset + len(events)))}
        table = pa.table(rows, schema=pa.schema([("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()),
                                                 ("partition", pa.int32()), ("offset", pa.int64())]))
        os.makedirs(f"{root}/landing/business_events", exist_ok=True)
        pq.write_table(table, f"{root}/landing/business_events/{name}")

    mk = {"timestamp": "2025-07-04T07:34:43Z", "event_type": "impression", "subsidiary_id": "S",
          "campaign_id": "C1", "channel": "web", "impressions": 200, "clicks": 1, "conversions": 0, "spend_usd": 2.5}
    lg = {"event_id": "L1", "timestamp": "2025-07-04T23:59:59+00:00", "warehouse_id": "W", "batch_id": "B",
          "num_packages": 0}
    envelope_file("a.parquet", [("m1", "business_events_marketing", mk), ("l1", "business_events_logistics", lg),
                                ("x1", "business_events_hr", None)], 0)
    business_events_multiplex_refresh(spark, settings)
    envelope_file("b.parquet.redelivered", [("m1", "business_events_marketing", mk)], 0)
    report = business_events_multiplex_refresh(spark, settings)
    gold = report.result(spark, "logistics_gold").collect()
    assert [(r["event_id"], r["is_valid_shipment"], r["event_date"]) for r in gold] == \
        [("L1", False, dt.date(2025, 7, 4))]
    summary = report.result(spark, "marketing_campaign_summary").collect()
    assert [(r["total_events"], r["total_impressions"], r["ctr_percentage"], r["cost_per_conversion"])
            for r in summary] == [(2, 400, 0.5, None)]
    idle = business_events_multiplex_refresh(spark, settings)
    assert idle.ingested == [] and idle.result(spark, "logistics_gold").count() == 1
