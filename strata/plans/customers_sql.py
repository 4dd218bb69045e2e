"""SQL restatement (DuckDB dialect) restating the customer jobs from the change feed.

Each constant reads the change feed registered as the view ``customer_cdc``.
"""

_CLEAN = r"""
clean AS (
  SELECT customer_id, operation, "timestamp", name, email, address, city, state, zip_code, source_file,
         make_timestamp("timestamp" * 1000000) AS timestamp_datetime
  FROM customer_cdc
  WHERE operation IS NOT NULL
    AND (operation = 'DELETE'
         OR coalesce(regexp_full_match(email, '^([a-zA-Z0-9_\-\.]+)@([a-zA-Z0-9_\-\.]+)\.([a-zA-Z]{2,5})$'), false))
)
"""

_HISTORY = f"""
{_CLEAN},
ranked AS (
  SELECT *, operation = 'DELETE' AS is_delete,
    row_number() OVER (PARTITION BY customer_id, "timestamp"
      ORDER BY operation = 'DELETE' DESC, name DESC NULLS LAST, email DESC NULLS LAST, address DESC NULLS LAST,
               city DESC NULLS LAST, state DESC NULLS LAST, zip_code DESC NULLS LAST) AS rn
  FROM clean WHERE "timestamp" IS NOT NULL
),
linked AS (
  SELECT *, lead(timestamp_datetime) OVER (PARTITION BY customer_id ORDER BY "timestamp") AS next_at
  FROM ranked WHERE rn = 1
),
history AS (
  SELECT customer_id, name, email, address, city, state, zip_code, timestamp_datetime,
         timestamp_datetime AS __START_AT, next_at AS __END_AT
  FROM linked WHERE NOT is_delete
)
"""

CLEAN_CUSTOMER_CHANGES = f"WITH {_CLEAN} SELECT * FROM clean"

EMAIL_CHECKS = r"""
SELECT customer_id, "timestamp", operation, email,
  coalesce(operation = 'DELETE', false)
  OR coalesce(regexp_full_match(email, '^([a-zA-Z0-9_\-\.]+)@([a-zA-Z0-9_\-\.]+)\.([a-zA-Z]{2,5})$'), false)
  AS email_ok
FROM customer_cdc
"""

EPOCH_SECONDS_AS_TIMESTAMPS = """
SELECT customer_id, "timestamp", make_timestamp("timestamp" * 1000000) AS timestamp_datetime FROM customer_cdc
"""

CUSTOMER_VERSIONS = f"WITH {_HISTORY} SELECT * FROM history"

OPEN_CUSTOMER_VERSIONS = f"WITH {_HISTORY} SELECT * FROM history WHERE __END_AT IS NULL"

REMOVED_CUSTOMER_LAST_VERSIONS = f"""
WITH {_HISTORY},
last AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY __START_AT DESC) AS rn FROM history)
SELECT customer_id, name, address, city, state, zip_code, __START_AT, __END_AT
FROM last WHERE rn = 1 AND __END_AT IS NOT NULL
"""

VERSIONS_OF_CUSTOMERS_42_AND_1000000 = f"WITH {_HISTORY} SELECT * FROM history WHERE customer_id IN (42, 1000000)"

VERSIONS_IN_FORCE_AT_2025_01_01 = f"""
WITH {_HISTORY}
SELECT * FROM history
WHERE __START_AT <= TIMESTAMP '2025-01-01 00:00:00'
  AND (__END_AT IS NULL OR TIMESTAMP '2025-01-01 00:00:00' < __END_AT)
"""
