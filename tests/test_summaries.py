"""Summaries of order lines against answers worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from strata.plans import order_quality
from strata.sources.schemas import TYPED_SALES

D1, D2 = dt.date(2025, 1, 1), dt.date(2025, 1, 2)
DISCOUNT, SHIPPING = "Invalid discount_pct (must be 0-100)", "Invalid shipping_cost (must be 0-100)"


def rows(df, *columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Invented raw order lines: two equal good ones, and five that fail a rule."""
    good = {"subsidiary_id": "S", "customer_id": "C1", "sku": "K", "region": "R", "category": "A", "qty": "2",
            "total_amount": "10.10", "discount_pct": "5", "shipping_cost": "1", "order_date": "2025-01-01"}
    late = {"order_id": "o3", "shipping_cost": "100", "order_date": "2025-01-02"}
    changes = [
        {"order_id": "o1", "source_file": "f1"}, {"order_id": "o1", "source_file": "f1"},
        {"order_id": "o2", "source_file": "f1", "customer_id": None},
        {"order_id": "o3", "source_file": "f2", "discount_pct": "120", "order_date": None},
        {"order_id": "o4", "source_file": "f2", "sku": None, "shipping_cost": "0"},
        late | {"source_file": "f2"}, late | {"source_file": "f1"}]
    names = [f.name for f in TYPED_SALES.fields]
    lines = [tuple((good | c).get(n) for n in names) for c in changes]
    folder = str(tmp_path_factory.mktemp("sales"))
    spark.createDataFrame(lines, ", ".join(f"{n} string" for n in names)).write.parquet(f"{folder}/txn_feed.parquet")
    return folder


def test_monitor_counts_each_date_and_missing_dates(spark, tables):
    got = rows(order_quality.dq_monitoring(spark, tables), "order_date", "total_records", "quarantined_records",
               "valid_records", "quarantine_rate_pct")
    assert got == sorted([(D1, 4, 2, 2, 50.0), (D2, 2, 2, 0, 100.0), (None, 1, 1, 0, 100.0)], key=repr)


def test_rule_ranking_breaks_ties_by_name(spark, tables):
    assert rows(order_quality.dq_rule_breakdown(spark, tables), "position", "rule_name", "violations") == [
        (1, SHIPPING, 3), (2, DISCOUNT, 1), (3, "Missing customer_id", 1), (4, "Missing sku", 1)]


def test_backlog_counts_rows_orders_and_files(spark, tables):
    got = rows(order_quality.remediation_backlog(spark, tables), "priority", "primary_reason", "queued_rows",
               "distinct_orders", "files")
    assert got == [("P1", "Missing customer_id", 1, 1, 1), ("P1", "Missing sku", 1, 1, 1),
                   ("P2", DISCOUNT, 1, 1, 1), ("P2", SHIPPING, 2, 1, 2)]


def test_file_profiles(spark, tables):
    assert rows(order_quality.rows_per_file(spark, tables), "source_file", "record_count") == [("f1", 4), ("f2", 3)]
    got = rows(order_quality.file_quality_profile(spark, tables), "source_file", "total_records", "valid_records",
               "quarantined_records", "repairable_records", "quarantine_rate_pct")
    assert got == [("f1", 4, 2, 2, 1, 50.0), ("f2", 3, 0, 3, 2, 100.0)]


def test_sales_analytics_counts_repeated_lines_but_not_orders(spark, tables):
    columns = ["region", "country", "category", "total_orders", "unique_customers", "total_quantity_sold",
               "total_revenue", "avg_order_value", "avg_discount_pct", "earliest_order_date", "latest_order_date"]
    assert rows(order_quality.sales_analytics(spark, tables), *columns) == [
        ("R", None, "A", 1, 1, 4, 20.2, 10.1, 5.0, D1, D1)]
    # Three more lines can be repaired: o3 three times.
    assert rows(order_quality.curated_sales_analytics(spark, tables), *columns[:7]) == [
        ("R", None, "A", 2, 1, 10, 50.5)]
