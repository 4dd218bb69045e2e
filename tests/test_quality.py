"""The six order-line rules: flags, reasons, splits, repairs and the remediation queue."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

SCHEMA = ("order_id string, subsidiary_id string, customer_id string, sku string, order_date date, "
          "discount_pct double, shipping_cost double")

ALL_SIX = ("Missing subsidiary_id; Missing customer_id; Missing sku; Invalid discount_pct (must be 0-100); "
           "Invalid order_date (outside 4-year range); Invalid shipping_cost (must be 0-100)")


def lines(spark):
    d = dt.date
    return spark.createDataFrame([
        ("ord-1", "S", "C", "K", d(2025, 12, 31), 20.0, 5.0),
        ("ord-2", None, None, None, d(2020, 1, 1), 120.0, -1.0),
        ("edge-low", "S", "C", "K", d(2022, 1, 2), 0.0, 0.01),
        ("edge-high", "S", "C", "K", d(2026, 1, 1), 100.0, 99.99),
        ("optional", "S", "C", "K", None, None, None),
        ("ship-0", "S", "C", "K", d(2025, 1, 1), None, 0.0),
        ("ship-100", "S", "C", "K", d(2025, 1, 1), None, 100.0),
        ("repairable", "S", "C", "K", d(2022, 1, 1), -5.0, 5.0),
        ("dup", "S", "C", "K", d(2025, 1, 1), 10.0, 5.0),
        ("dup", "S", "C", "K", d(2025, 1, 1), 10.0, 5.0),
    ], SCHEMA)


def test_expectation_actions(spark):
    import pytest

    from strata.operators.expectations import DROP, FAIL, WARN, Expectation, ExpectationFailed, enforce, observed

    df = spark.createDataFrame([(1, "a"), (2, None), (None, "c")], "id int, name string")
    rules = [Expectation("has_name", lambda: F.col("name").isNotNull(), WARN),
             Expectation("positive", lambda: F.col("id") > 1, DROP)]
    kept, report = enforce(df, rules)
    assert report.violations == {"has_name": 1, "positive": 2}
    assert [r["id"] for r in kept.collect()] == [2]
    with pytest.raises(ExpectationFailed):
        enforce(df, [*rules, Expectation("has_id", lambda: F.col("id").isNotNull(), FAIL)])
    checked, obs = observed(df, rules, "rules_seen")
    assert checked.count() == 3
    assert obs.get == {"rows_checked": 3, "has_name": 1, "positive": 2}
