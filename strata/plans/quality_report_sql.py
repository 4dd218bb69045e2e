"""SQL restatement (DuckDB dialect) for the rule report over the four checked feeds."""

RULE_VIOLATION_COUNTS = r"""
WITH orders AS (
  SELECT CASE WHEN regexp_full_match(qty, '-?[0-9]+') THEN TRY_CAST(qty AS INTEGER) END AS qty,
         TRY_CAST(total_amount AS DOUBLE) AS total_amount,
         regexp_full_match(order_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}Z?')
           AND try_strptime(substr(order_timestamp, 1, 10) || ' ' || substr(order_timestamp, 12, 8),
                            '%Y-%m-%d %H:%M:%S') IS NOT NULL AS has_time
  FROM order_feed
),
sales AS (
  SELECT subsidiary_id, customer_id, sku,
    TRY_CAST(discount_pct AS DOUBLE) AS discount_pct,
    CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END AS order_date,
    TRY_CAST(shipping_cost AS DOUBLE) AS shipping_cost
  FROM txn_feed
),
a AS (SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE abst_identifier IS NULL) AS code,
             COUNT(*) FILTER (WHERE abst_description IS NULL) AS descr FROM absence_type_raw),
o AS (SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE NOT coalesce(qty >= 0, false)) AS qty,
             COUNT(*) FILTER (WHERE NOT coalesce(total_amount >= 0, false)) AS amount,
             COUNT(*) FILTER (WHERE NOT coalesce(has_time, false)) AS ts FROM orders),
s AS (SELECT COUNT(*) AS n,
             COUNT(*) FILTER (WHERE subsidiary_id IS NULL) AS sub,
             COUNT(*) FILTER (WHERE customer_id IS NULL) AS cust,
             COUNT(*) FILTER (WHERE sku IS NULL) AS sku,
             COUNT(*) FILTER (WHERE NOT coalesce(discount_pct IS NULL OR discount_pct BETWEEN 0 AND 100, false)) AS disc,
             COUNT(*) FILTER (WHERE NOT coalesce(order_date IS NULL
                              OR order_date BETWEEN DATE '2022-01-02' AND DATE '2026-01-01', false)) AS dt,
             COUNT(*) FILTER (WHERE NOT coalesce(shipping_cost IS NULL
                              OR (shipping_cost > 0 AND shipping_cost < 100), false)) AS ship
      FROM sales),
c AS (SELECT COUNT(*) AS n,
             COUNT(*) FILTER (WHERE customer_id IS NULL) AS id,
             COUNT(*) FILTER (WHERE operation IS NULL) AS op,
             COUNT(*) FILTER (WHERE NOT coalesce(name IS NOT NULL OR operation = 'DELETE', false)) AS name,
             COUNT(*) FILTER (WHERE NOT coalesce((address IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL
                              AND zip_code IS NOT NULL) OR operation = 'DELETE', false)) AS addr,
             COUNT(*) FILTER (WHERE NOT (coalesce(operation = 'DELETE', false) OR coalesce(regexp_full_match(email,
                              '^([a-zA-Z0-9_\-\.]+)@([a-zA-Z0-9_\-\.]+)\.([a-zA-Z]{2,5})$'), false))) AS email
      FROM customer_cdc)
SELECT 'absence_type_raw', 'valid_absence_code', 'fail', n, code FROM a
UNION ALL SELECT 'absence_type_raw', 'valid_absence_description', 'warn', n, descr FROM a
UNION ALL SELECT 'order_feed', 'qty_valid', 'drop', n, qty FROM o
UNION ALL SELECT 'order_feed', 'total_amount_valid', 'drop', n, amount FROM o
UNION ALL SELECT 'order_feed', 'timestamp_not_null', 'fail', n, ts FROM o
UNION ALL SELECT 'txn_feed', 'check_subsidiary_id', 'warn', n, sub FROM s
UNION ALL SELECT 'txn_feed', 'check_customer_id', 'warn', n, cust FROM s
UNION ALL SELECT 'txn_feed', 'check_sku', 'warn', n, sku FROM s
UNION ALL SELECT 'txn_feed', 'valid_discount_range', 'warn', n, disc FROM s
UNION ALL SELECT 'txn_feed', 'valid_date_range', 'warn', n, dt FROM s
UNION ALL SELECT 'txn_feed', 'valid_shipping_cost', 'warn', n, ship FROM s
UNION ALL SELECT 'customer_cdc', 'valid_id', 'fail', n, id FROM c
UNION ALL SELECT 'customer_cdc', 'valid_operation', 'drop', n, op FROM c
UNION ALL SELECT 'customer_cdc', 'valid_name', 'warn', n, name FROM c
UNION ALL SELECT 'customer_cdc', 'valid_address', 'warn', n, addr FROM c
UNION ALL SELECT 'customer_cdc', 'valid_email', 'drop', n, email FROM c
"""
