"""SQL restatement (DuckDB dialect) restating the multiplex jobs from the landed envelopes.

Each constant reads the envelope table registered as the view ``event_envelopes``.
"""

_PARSED = """
parsed AS (
  SELECT decode(key) AS key_text, decode(value) AS value_str, CAST(decode(value) AS JSON) AS v,
         topic, "partition", "offset", source_file, file_mod_time
  FROM event_envelopes
)
"""

_BASE = """key_text AS event_id, json_extract_string(v, '$.event_id') AS extracted_event_id,
    CAST(CAST(json_extract_string(v, '$.timestamp') AS TIMESTAMPTZ) AS TIMESTAMP) AS {ts},
    topic AS event_group, json_extract_string(v, '$.event_type') AS event_type,
    json_extract_string(v, '$.subsidiary_id') AS subsidiary_id"""

MARKETING_FIELDS = f"""
WITH {_PARSED},
marketing AS (
  SELECT {_BASE.format(ts='timestamp')},
    json_extract_string(v, '$.campaign_id') AS campaign_id,
    json_extract_string(v, '$.channel') AS channel,
    CAST(json_extract(v, '$.impressions') AS BIGINT) AS impressions,
    CAST(json_extract(v, '$.clicks') AS BIGINT) AS clicks,
    CAST(json_extract(v, '$.conversions') AS BIGINT) AS conversions,
    CAST(json_extract(v, '$.spend_usd') AS DOUBLE) AS spend_usd,
    source_file
  FROM parsed WHERE topic = 'business_events_marketing'
)
SELECT * FROM marketing
"""

LOGISTICS_FIELDS = f"""
WITH {_PARSED}
SELECT {_BASE.format(ts='timestamp')},
  json_extract_string(v, '$.warehouse_id') AS warehouse_id,
  json_extract_string(v, '$.carrier') AS carrier,
  json_extract_string(v, '$.batch_id') AS batch_id,
  CAST(json_extract(v, '$.num_packages') AS BIGINT) AS num_packages,
  json_extract_string(v, '$.destination_region') AS destination_region,
  source_file
FROM parsed WHERE topic = 'business_events_logistics'
"""

STORE_OPS_FIELDS = f"""
WITH {_PARSED}
SELECT {_BASE.format(ts='extracted_timestamp')},
  json_extract_string(v, '$.store_id') AS store_id,
  json_extract_string(v, '$.city') AS city,
  json_extract_string(v, '$.region') AS region,
  json_extract_string(v, '$.opened_by_employee_id') AS opened_by_employee_id,
  source_file
FROM parsed WHERE topic = 'business_events_store_ops'
"""

MARKETING_EVENTS_WITH_RATES = f"""
WITH m AS ({MARKETING_FIELDS})
SELECT coalesce(extracted_event_id, event_id) AS event_id, "timestamp", event_group, event_type, subsidiary_id,
  campaign_id, channel, impressions, clicks, conversions, spend_usd,
  CASE WHEN impressions > 0 THEN clicks / impressions ELSE 0.0 END AS click_through_rate,
  CASE WHEN clicks > 0 THEN spend_usd / clicks ELSE 0.0 END AS cost_per_click
FROM m
"""

VALID_SHIPMENT_EVENTS = f"""
WITH l AS ({LOGISTICS_FIELDS})
SELECT coalesce(extracted_event_id, event_id) AS event_id, "timestamp", event_group, event_type, subsidiary_id,
  warehouse_id, carrier, batch_id, num_packages, destination_region,
  coalesce(num_packages > 0, false) AS is_valid_shipment, CAST("timestamp" AS DATE) AS event_date
FROM l WHERE warehouse_id IS NOT NULL AND batch_id IS NOT NULL
"""

STORE_EVENTS_WITH_STORE_NUMBER = f"""
WITH s AS ({STORE_OPS_FIELDS})
SELECT coalesce(extracted_event_id, event_id) AS event_id, extracted_timestamp AS "timestamp", event_group,
  event_type, subsidiary_id, store_id, city, region, opened_by_employee_id,
  CAST(extracted_timestamp AS DATE) AS event_date, CAST(hour(extracted_timestamp) AS INTEGER) AS event_hour,
  string_split(store_id, '_')[3] AS store_number
FROM s WHERE extracted_timestamp IS NOT NULL AND store_id IS NOT NULL AND event_type IS NOT NULL
"""


def _ratio(num: str, den: str, factor: int = 1, scale: int = 2) -> str:
    n = f"CAST(CAST({num} AS DECIMAL(38,10)) * 10000000000 AS HUGEINT)"
    d = f"CAST(CAST({den} AS DECIMAL(38,10)) * 10000000000 AS HUGEINT)"
    return (f"(CASE WHEN {d} <> 0 THEN sign({n}) * sign({d}) * "
            f"CAST((abs({n}) * {factor * 2 * 10 ** scale} + abs({d})) // (2 * abs({d})) AS DOUBLE) / {10 ** scale} END)")


CAMPAIGN_KPIS = f"""
WITH m AS ({MARKETING_FIELDS}),
sums AS (
  SELECT campaign_id, subsidiary_id, channel, COUNT(*) AS total_events,
    CAST(SUM(impressions) AS BIGINT) AS total_impressions, CAST(SUM(clicks) AS BIGINT) AS total_clicks,
    CAST(SUM(conversions) AS BIGINT) AS total_conversions, SUM(CAST(spend_usd AS DECIMAL(38,10))) AS spend
  FROM m GROUP BY ALL
)
SELECT campaign_id, subsidiary_id, channel, total_events, total_impressions, total_clicks, total_conversions,
  CAST(ROUND(spend, 2) AS DOUBLE) AS total_spend_usd,
  {_ratio('total_clicks', 'total_impressions', 100)} AS ctr_percentage,
  {_ratio('total_conversions', 'total_clicks', 100)} AS conversion_rate_percentage,
  {_ratio('spend', 'total_conversions')} AS cost_per_conversion
FROM sums
"""

DECODED_ENVELOPES = f"""
WITH {_PARSED}
SELECT key_text, value_str, topic, "partition", "offset",
  json_extract_string(v, '$.event_id') AS extracted_event_id,
  CAST(CAST(json_extract_string(v, '$.timestamp') AS TIMESTAMPTZ) AS TIMESTAMP) AS extracted_timestamp
FROM parsed
"""

FIRST_TEN_ENVELOPES = """
SELECT CAST(row_number() OVER (ORDER BY topic, "partition", "offset", source_file) AS INTEGER) AS position,
  decode(key) AS key_text, decode(value) AS value_str, topic, "partition", "offset", source_file
FROM event_envelopes ORDER BY topic, "partition", "offset", source_file LIMIT 10
"""

ENVELOPE_COUNT = "SELECT COUNT(*) AS total_rows FROM event_envelopes"

ENVELOPES_PER_TOPIC = "SELECT topic, COUNT(*) AS total_rows FROM event_envelopes GROUP BY topic"

UNROUTED_TOPIC_PROFILE = """
SELECT topic, COUNT(*) AS envelopes, COUNT(DISTINCT key) AS distinct_keys,
  COUNT(*) FILTER (WHERE value IS NULL) AS null_values,
  MIN(file_mod_time) AS first_landed, MAX(file_mod_time) AS last_landed
FROM event_envelopes
WHERE topic NOT IN ('business_events_marketing', 'business_events_logistics', 'business_events_store_ops')
GROUP BY topic
"""

REDELIVERED_COPIES_PER_TOPIC = """
WITH per_message AS (
  SELECT topic, "partition", "offset", COUNT(*) AS copies FROM event_envelopes GROUP BY ALL
),
files AS (
  SELECT e.topic, COUNT(DISTINCT e.source_file) AS files_with_copies
  FROM event_envelopes e JOIN per_message m USING (topic, "partition", "offset")
  WHERE m.copies > 1 GROUP BY e.topic
)
SELECT p.topic, CAST(SUM(copies) AS BIGINT) AS envelopes, COUNT(*) AS distinct_messages,
  CAST(SUM(copies) - COUNT(*) AS BIGINT) AS redelivered_copies,
  CAST(coalesce(MAX(f.files_with_copies), 0) AS BIGINT) AS files_with_copies
FROM per_message p LEFT JOIN files f ON p.topic = f.topic
GROUP BY p.topic
"""
