"""SQL restatement (DuckDB dialect) restating the order jobs from the view ``order_feed``."""

_SILVER = """
typed AS (
  SELECT subsidiary_id, order_id,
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
    coupon_code
  FROM order_feed
),
silver AS (SELECT * FROM typed WHERE qty >= 0 AND total_amount >= 0)
"""

SILVER_ORDER_LINES = f"WITH {_SILVER} SELECT * FROM silver"

DAILY_SUBSIDIARY_SCORECARD = f"""
WITH {_SILVER}
SELECT order_date, subsidiary_id, COUNT(DISTINCT order_id) AS order_count,
  CAST(ROUND(SUM(CAST(total_amount AS DECIMAL(38,10))), 2) AS DOUBLE) AS total_revenue,
  CAST(SUM(qty) AS BIGINT) AS total_units
FROM silver WHERE order_date IS NOT NULL GROUP BY ALL
"""

PRODUCT_UNITS_AND_REVENUE = f"""
WITH {_SILVER}
SELECT subsidiary_id, category, sku, CAST(SUM(qty) AS BIGINT) AS units_sold,
  CAST(ROUND(SUM(CAST(total_amount AS DECIMAL(38,10))), 2) AS DOUBLE) AS revenue
FROM silver GROUP BY ALL
"""

LATE_LINES_PER_FEED_AND_DAY = """
WITH lines AS (
  SELECT feed, CAST(file_mod_time AS DATE) AS landing_date,
    epoch(file_mod_time) - epoch(CASE WHEN regexp_full_match(order_timestamp,
        '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}Z?')
      THEN try_strptime(substr(order_timestamp, 1, 10) || ' ' || substr(order_timestamp, 12, 8), '%Y-%m-%d %H:%M:%S')
      END) AS lag
  FROM order_feed
)
SELECT feed, landing_date, COUNT(*) AS lines,
  COUNT(*) FILTER (WHERE lag > 86400) AS late_over_1d,
  COUNT(*) FILTER (WHERE lag > 7 * 86400) AS late_over_7d,
  COUNT(*) FILTER (WHERE lag > 30 * 86400) AS late_over_30d
FROM lines GROUP BY ALL
"""

# Every landing day against all lines up to it, and all lines before it.
SCORECARD_ROWS_CHANGED_BY_LATE_LINES = f"""
WITH {_SILVER.replace("coupon_code\n", "coupon_code, CAST(file_mod_time AS DATE) AS landing_day").strip()},
dated AS (SELECT * FROM silver WHERE order_date IS NOT NULL),
touched AS (SELECT DISTINCT landing_day AS day, order_date, subsidiary_id FROM dated)
SELECT t.day AS landing_day, t.order_date, t.subsidiary_id,
  COUNT(DISTINCT order_id) FILTER (WHERE landing_day < t.day) AS orders_before, COUNT(DISTINCT order_id) AS orders_after,
  CAST(ROUND(SUM(CAST(total_amount AS DECIMAL(38,10))) FILTER (WHERE landing_day < t.day), 2) AS DOUBLE) AS revenue_before,
  CAST(ROUND(SUM(CAST(total_amount AS DECIMAL(38,10))), 2) AS DOUBLE) AS revenue_after,
  CAST(SUM(qty) FILTER (WHERE landing_day < t.day) AS BIGINT) AS units_before, CAST(SUM(qty) AS BIGINT) AS units_after
FROM touched t JOIN dated d ON d.order_date = t.order_date AND d.subsidiary_id IS NOT DISTINCT FROM t.subsidiary_id
  AND d.landing_day <= t.day
GROUP BY ALL HAVING MIN(landing_day) < t.day
"""
