"""One report of every declared quality rule across the four checked feeds.

Each feed is scanned once: a single aggregate counts the rows and every rule's
violations, and ``stack`` unpivots that one row into one row per rule.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from strata.operators import quality as Q
from strata.operators.expectations import report_frame
from strata.plans import absence, customers, order_quality, orders
from strata.sources.tables import read_table


def expectation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows checked and violations per rule (16 rules over four feeds)."""
    parts = [
        report_frame(absence.type_changes(read_table(spark, tables_dir, absence.TYPE_TABLE)),
                     absence.TYPE_TABLE, absence.TYPE_RULES),
        report_frame(orders.type_orders(read_table(spark, tables_dir, orders.ORDER_TABLE)),
                     orders.ORDER_TABLE, orders.ORDER_RULES),
        report_frame(order_quality.typed_sales(spark, tables_dir), order_quality.RAW_SALES_TABLE,
                     [r.expectation() for r in Q.sales_rules()]),
        report_frame(read_table(spark, tables_dir, customers.CDC_TABLE), customers.CDC_TABLE,
                     customers.CHANGE_RULES),
    ]
    return reduce(DataFrame.unionByName, parts)
