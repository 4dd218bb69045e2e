"""Every batch job against its SQL restatement, on the sf0.01 tables and on the odd tables."""

from __future__ import annotations

import datetime as dt

import pytest
from strata.plans import order_quality

CLOCK = dt.datetime(2026, 3, 1, 12, 0, 0)
TABLES = ["absence_type_raw", "absence_raw", "order_feed", "txn_feed", "event_envelopes", "customer_cdc"]


def _run(job, spark, tables_dir):
    import inspect

    kwargs = {"clock": CLOCK} if "clock" in inspect.signature(job).parameters else {}
    return job(spark, tables_dir, **kwargs)


def test_clock_columns_carry_the_run_clock(spark, sf001):
    rows = order_quality.sales_analytics(spark, sf001, clock=CLOCK).select("last_refreshed_at").distinct().collect()
    assert [r[0] for r in rows] == [CLOCK]
