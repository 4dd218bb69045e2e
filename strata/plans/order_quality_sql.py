"""SQL restatement (DuckDB dialect) restating the order-quality jobs from the raw table.

Each constant reads the raw order-line table registered as the view
``txn_feed`` and returns what the job of the same name returns, except for run
clock columns, which a test pins on the Spark side and leaves out here.  The
tests compare the Spark jobs with these statements.
"""

# Typed order lines: the parsing rules of the typed bronze table.
TYPED_SALES = r"""
typed AS (
  SELECT
    subsidiary_id, order_id,
    CASE WHEN regexp_full_match(order_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}Z?')
         THEN try_strptime(substr(order_timestamp, 1, 10) || ' ' || substr(order_timestamp, 12, 8), '%Y-%m-%d %H:%M:%S')
    END AS order_timestamp,
    CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END AS order_date,
    customer_id, region, country, city, channel, sku, category,
    CASE WHEN regexp_full_match(qty, '-?[0-9]+') THEN TRY_CAST(qty AS INTEGER) END AS qty,
    TRY_CAST(unit_price AS DOUBLE) AS unit_price,
    TRY_CAST(discount_pct AS DOUBLE) AS discount_pct,
    TRY_CAST(total_amount AS DOUBLE) AS total_amount,
    coupon_code, order_status,
    TRY_CAST(shipping_cost AS DOUBLE) AS shipping_cost,
    source_file
  FROM txn_feed
),
checked AS (
  SELECT *,
    subsidiary_id IS NOT NULL AS ok_subsidiary,
    customer_id IS NOT NULL AS ok_customer,
    sku IS NOT NULL AS ok_sku,
    coalesce(discount_pct IS NULL OR discount_pct BETWEEN 0 AND 100, false) AS ok_discount,
    coalesce(order_date IS NULL OR order_date BETWEEN DATE '2022-01-02' AND DATE '2026-01-01', false) AS ok_date,
    coalesce(shipping_cost IS NULL OR (shipping_cost > 0 AND shipping_cost < 100), false) AS ok_shipping
  FROM typed
),
flagged AS (
  SELECT * EXCLUDE (ok_subsidiary, ok_customer, ok_sku, ok_discount, ok_date, ok_shipping),
    NOT (ok_subsidiary AND ok_customer AND ok_sku AND ok_discount AND ok_date AND ok_shipping) AS is_quarantined,
    concat_ws('; ',
      CASE WHEN NOT ok_subsidiary THEN 'Missing subsidiary_id' END,
      CASE WHEN NOT ok_customer THEN 'Missing customer_id' END,
      CASE WHEN NOT ok_sku THEN 'Missing sku' END,
      CASE WHEN NOT ok_discount THEN 'Invalid discount_pct (must be 0-100)' END,
      CASE WHEN NOT ok_date THEN 'Invalid order_date (outside 4-year range)' END,
      CASE WHEN NOT ok_shipping THEN 'Invalid shipping_cost (must be 0-100)' END) AS quarantine_reason,
    ok_subsidiary AND ok_customer AND ok_sku AS keys_present
  FROM checked
)
"""

_TYPED_COLUMNS = ("subsidiary_id, order_id, order_timestamp, order_date, customer_id, region, country, city, "
                  "channel, sku, category, qty, unit_price, discount_pct, total_amount, coupon_code, order_status, "
                  "shipping_cost, source_file")


def _ratio(num: str, den: str, factor: int = 1, scale: int = 2) -> str:
    """factor * num / den rounded half away from zero on exact integers, as DOUBLE."""
    n = f"CAST(CAST({num} AS DECIMAL(38,10)) * 10000000000 AS HUGEINT)"
    d = f"CAST(CAST({den} AS DECIMAL(38,10)) * 10000000000 AS HUGEINT)"
    return (f"(CASE WHEN {d} <> 0 THEN sign({n}) * sign({d}) * "
            f"CAST((abs({n}) * {factor * 2 * 10 ** scale} + abs({d})) // (2 * abs({d})) AS DOUBLE) / {10 ** scale} END)")


def _money(expr: str) -> str:
    return f"CAST(ROUND(SUM(CAST({expr} AS DECIMAL(38,10))), 2) AS DOUBLE)"


TYPED_SALES_LINES = f"WITH {TYPED_SALES} SELECT {_TYPED_COLUMNS} FROM flagged"

QUARANTINE_FLAGS = f"WITH {TYPED_SALES} SELECT {_TYPED_COLUMNS}, is_quarantined, quarantine_reason FROM flagged"

VALID_SALES_LINES = f"WITH {TYPED_SALES} SELECT {_TYPED_COLUMNS} FROM flagged WHERE NOT is_quarantined"

QUARANTINED_SALES_LINES = (f"WITH {TYPED_SALES} SELECT {_TYPED_COLUMNS}, is_quarantined, quarantine_reason "
                           f"FROM flagged WHERE is_quarantined")

_REPAIRED = """
repaired AS (
  SELECT order_id, customer_id, sku,
    CASE WHEN discount_pct < 0 THEN 0.0 WHEN discount_pct > 100 THEN 100.0 ELSE discount_pct END AS discount_pct,
    CASE WHEN order_date BETWEEN DATE '2022-01-02' AND DATE '2026-01-01' THEN order_date END AS order_date,
    CASE WHEN shipping_cost > 0 AND shipping_cost < 100 THEN shipping_cost END AS shipping_cost,
    source_file, region, country, category, qty, total_amount
  FROM flagged WHERE is_quarantined AND keys_present
)
"""

REPAIRED_SALES_LINES = (f"WITH {TYPED_SALES}, {_REPAIRED} SELECT order_id, customer_id, sku, discount_pct, "
                        f"order_date, shipping_cost, source_file FROM repaired")

CURATED_SALES_LINES = (
    f"WITH {TYPED_SALES}, {_REPAIRED} "
    "SELECT order_id, customer_id, sku, discount_pct, order_date, shipping_cost, source_file, 'valid' AS record_origin "
    "FROM flagged WHERE NOT is_quarantined "
    "UNION ALL "
    "SELECT order_id, customer_id, sku, discount_pct, order_date, shipping_cost, source_file, 'repaired' "
    "FROM repaired")

REMEDIATION_QUEUE_TRIAGE = f"""
WITH {TYPED_SALES},
queue AS (SELECT order_id, source_file, split_part(quarantine_reason, '; ', 1) AS primary_reason
          FROM flagged WHERE is_quarantined)
SELECT order_id, source_file, primary_reason,
  CASE WHEN primary_reason IN ('Missing subsidiary_id', 'Missing customer_id', 'Missing sku') THEN 'P1'
       WHEN primary_reason IN ('Invalid discount_pct (must be 0-100)', 'Invalid order_date (outside 4-year range)',
                               'Invalid shipping_cost (must be 0-100)') THEN 'P2' ELSE 'P3' END AS priority,
  CASE primary_reason
    WHEN 'Missing subsidiary_id' THEN 'Backfill subsidiary mapping'
    WHEN 'Missing customer_id' THEN 'Join customer master and repair key'
    WHEN 'Missing sku' THEN 'Map SKU using product dimension'
    WHEN 'Invalid discount_pct (must be 0-100)' THEN 'Clamp discount to valid business range'
    WHEN 'Invalid order_date (outside 4-year range)' THEN 'Repair source date parsing and timezone handling'
    WHEN 'Invalid shipping_cost (must be 0-100)' THEN 'Recalculate shipping cost from carrier tariff'
    ELSE 'Manual investigation required' END AS recommended_action
FROM queue
"""

_SUMMARY = f"""
SELECT region, country, category,
  COUNT(DISTINCT order_id) AS total_orders,
  COUNT(DISTINCT customer_id) AS unique_customers,
  CAST(SUM(qty) AS BIGINT) AS total_quantity_sold,
  {_money('total_amount')} AS total_revenue,
  {_ratio('SUM(CAST(total_amount AS DECIMAL(38,10)))', 'COUNT(total_amount)')} AS avg_order_value,
  {_ratio('SUM(CAST(discount_pct AS DECIMAL(38,10)))', 'COUNT(discount_pct)')} AS avg_discount_pct,
  MIN(order_date) AS earliest_order_date,
  MAX(order_date) AS latest_order_date
"""

SALES_SUMMARY_OVER_VALID_LINES = f"WITH {TYPED_SALES} {_SUMMARY} FROM flagged WHERE NOT is_quarantined GROUP BY ALL"

SALES_SUMMARY_OVER_CURATED_LINES = f"""
WITH {TYPED_SALES}, {_REPAIRED},
curated AS (
  SELECT order_id, customer_id, discount_pct, order_date, region, country, category, qty, total_amount
  FROM flagged WHERE NOT is_quarantined
  UNION ALL
  SELECT order_id, customer_id, discount_pct, order_date, region, country, category, qty, total_amount FROM repaired
)
{_SUMMARY} FROM curated GROUP BY ALL
"""

DAILY_QUALITY_COUNTS = f"""
WITH {TYPED_SALES}
SELECT order_date, COUNT(*) AS total_records,
  COUNT(*) FILTER (WHERE is_quarantined) AS quarantined_records,
  COUNT(*) FILTER (WHERE NOT is_quarantined) AS valid_records,
  {_ratio('COUNT(*) FILTER (WHERE is_quarantined)', 'COUNT(*)', 100)} AS quarantine_rate_pct
FROM flagged GROUP BY order_date
"""

RULE_FAILURE_RANKING = f"""
WITH {TYPED_SALES},
failures AS (SELECT unnest(string_split(quarantine_reason, '; ')) AS rule_name FROM flagged WHERE is_quarantined),
counts AS (SELECT rule_name, COUNT(*) AS violations FROM failures GROUP BY rule_name)
SELECT CAST(row_number() OVER (ORDER BY violations DESC, rule_name) AS INTEGER) AS position,
       rule_name, violations
FROM counts
"""

RECORDS_PER_FILE = """
SELECT source_file, COUNT(*) AS record_count, 'Clean baseline data' AS data_profile
FROM txn_feed GROUP BY source_file
"""

REMEDIATION_BACKLOG_COUNTS = f"""
WITH {TYPED_SALES},
queue AS (SELECT order_id, source_file, split_part(quarantine_reason, '; ', 1) AS primary_reason
          FROM flagged WHERE is_quarantined)
SELECT CASE WHEN primary_reason IN ('Missing subsidiary_id', 'Missing customer_id', 'Missing sku') THEN 'P1'
            ELSE 'P2' END AS priority,
       primary_reason, COUNT(*) AS queued_rows, COUNT(DISTINCT order_id) AS distinct_orders,
       COUNT(DISTINCT source_file) AS files
FROM queue GROUP BY ALL
"""

FILE_QUALITY_COUNTS = f"""
WITH {TYPED_SALES}
SELECT source_file, COUNT(*) AS total_records,
  COUNT(*) FILTER (WHERE NOT is_quarantined) AS valid_records,
  COUNT(*) FILTER (WHERE is_quarantined) AS quarantined_records,
  COUNT(*) FILTER (WHERE is_quarantined AND keys_present) AS repairable_records,
  {_ratio('COUNT(*) FILTER (WHERE is_quarantined)', 'COUNT(*)', 100)} AS quarantine_rate_pct
FROM flagged GROUP BY source_file
"""

REPLAYED_FLAGS = f"WITH {TYPED_SALES} SELECT order_id, source_file, is_quarantined, quarantine_reason FROM flagged"

_ORDER_KEYS = """
SELECT order_id, min(subsidiary_id) AS subsidiary, count(DISTINCT subsidiary_id) AS subsidiaries,
  min(customer_id) AS customer, count(DISTINCT customer_id) AS customers
FROM txn_feed GROUP BY order_id
"""

SALES_LINES_WITH_BACKFILLED_KEYS = f"""
WITH filled AS (
  SELECT t.order_id, coalesce(subsidiary_id, CASE WHEN subsidiaries = 1 THEN subsidiary END) AS subsidiary_id,
    coalesce(customer_id, CASE WHEN customers = 1 THEN customer END) AS customer_id, sku, source_file
  FROM txn_feed t LEFT JOIN ({_ORDER_KEYS}) o ON t.order_id = o.order_id
  WHERE subsidiary_id IS NULL OR customer_id IS NULL
)
SELECT *, subsidiary_id IS NOT NULL AND customer_id IS NOT NULL AND sku IS NOT NULL AS is_complete FROM filled
"""

LATE_LINES_PER_SUBSIDIARY_AND_DAY = """
WITH lines AS (
  SELECT subsidiary_id, CAST(file_mod_time AS DATE) AS landing_day,
    epoch(file_mod_time) - epoch(CASE WHEN regexp_full_match(order_timestamp,
        '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}Z?')
      THEN try_strptime(substr(order_timestamp, 1, 10) || ' ' || substr(order_timestamp, 12, 8), '%Y-%m-%d %H:%M:%S')
      END) AS lag
  FROM txn_feed
)
SELECT subsidiary_id, landing_day, COUNT(*) AS lines_landed, COUNT(*) FILTER (WHERE lag > 86400) AS late_over_1_day,
  COUNT(*) FILTER (WHERE lag > 7 * 86400) AS late_over_7_days, COUNT(*) FILTER (WHERE lag > 30 * 86400) AS late_over_30_days
FROM lines GROUP BY ALL
"""
