"""SQL restatement (DuckDB dialect) restating the absence jobs from the landed tables.

The constants read the views ``absence_type_raw`` and ``absence_raw``.
"""


def _service_ts(date: str, clock: str) -> str:
    """Service date plus service-day clock as a TIMESTAMP, NULL when any check fails."""
    d = f"trim({date})"
    s = f"trim({clock})"
    real_date = (f"(CASE WHEN regexp_full_match({d}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
                 f"THEN CAST(try_strptime({d}, '%Y-%m-%d') AS DATE) "
                 f"WHEN regexp_full_match({d}, '[0-9]{{8}}') THEN CAST(try_strptime({d}, '%Y%m%d') AS DATE) END)")
    day = f"(CASE WHEN regexp_full_match(substr({s}, 9, 2), '[0-9]{{2}}') THEN CAST(substr({s}, 9, 2) AS BIGINT) END)"
    hour = f"(CASE WHEN regexp_full_match(substr({s}, 12, 2), '[0-9]{{2}}') THEN CAST(substr({s}, 12, 2) AS BIGINT) END)"
    minute = (f"(CASE WHEN substr({s}, 14, 1) = ':' AND regexp_full_match(substr({s}, 15, 2), '[0-9]{{2}}') "
              f"THEN CAST(substr({s}, 15, 2) AS BIGINT) ELSE 0 END)")
    second = (f"(CASE WHEN substr({s}, 17, 1) = ':' AND regexp_full_match(substr({s}, 18, 2), '[0-9]{{2}}') "
              f"THEN CAST(substr({s}, 18, 2) AS BIGINT) ELSE 0 END)")
    epoch = (f"((date_diff('day', DATE '1970-01-01', {real_date}) + {day} - 1) * 86400 "
             f"+ {hour} * 3600 + {minute} * 60 + {second})")
    return f"make_timestamp({epoch} * 1000000)"


def _clock(s: str, full: bool) -> str:
    day = f"(CASE WHEN regexp_full_match(substr({s}, 9, 2), '[0-9]{{2}}') THEN CAST(substr({s}, 9, 2) AS BIGINT) END)"
    hour = f"(CASE WHEN regexp_full_match(substr({s}, 12, 2), '[0-9]{{2}}') THEN CAST(substr({s}, 12, 2) AS BIGINT) END)"
    hours = f"CAST(({day} - 1) * 24 + {hour} AS VARCHAR)"
    padded = f"(CASE WHEN length({hours}) < 2 THEN lpad({hours}, 2, '0') ELSE {hours} END)"
    tail = f"substr({s}, 14)" if full else f"substr({s}, 14, 3)"
    return f"(CASE WHEN {s} IS NULL THEN NULL WHEN {s} = '' THEN '' ELSE {padded} || {tail} END)"


_CHANGES = f"""
changes AS (
  SELECT abst_identifier AS absence_code, abst_description AS absence_description,
         {_service_ts('abs_creation_date', 'abs_creation_time')} AS absence_creation_datetime,
         file_name, file_mod_time
  FROM absence_type_raw
)
"""

_SCD1 = f"""
{_CHANGES},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY absence_code
    ORDER BY absence_creation_datetime DESC, file_mod_time DESC, file_name DESC, absence_description DESC NULLS LAST) AS rn
  FROM changes WHERE absence_creation_datetime IS NOT NULL
),
scd1 AS (SELECT absence_code, absence_description, absence_creation_datetime FROM ranked WHERE rn = 1)
"""

CLEANED_ABSENCE_TYPES = f"WITH {_CHANGES} SELECT absence_code, absence_description, absence_creation_datetime FROM changes"

LATEST_ABSENCE_TYPE_PER_CODE = f"WITH {_SCD1} SELECT * FROM scd1"

ABSENCE_DIMENSION = f"""
WITH {_SCD1}
SELECT CAST(row_number() OVER (ORDER BY absence_creation_datetime ASC NULLS LAST, absence_code) AS INTEGER)
         AS absence_type_key,
       absence_code, absence_description
FROM scd1
"""

CODES_BY_FIRST_SEEN = f"""
WITH {_CHANGES},
seen AS (SELECT absence_code, MIN(absence_creation_datetime) AS first_seen FROM changes
         WHERE absence_code IS NOT NULL GROUP BY absence_code)
SELECT row_number() OVER (ORDER BY first_seen ASC NULLS LAST, absence_code) AS absence_type_key, absence_code, first_seen
FROM seen
"""

BADGES_BY_FIRST_SEEN = f"""
WITH seen AS (
  SELECT abs_employee_badge, MIN({_service_ts('abs_creation_date', 'abs_creation_time')}) AS first_seen,
         COUNT(*) AS absence_count
  FROM absence_raw WHERE abs_employee_badge IS NOT NULL GROUP BY abs_employee_badge
)
SELECT row_number() OVER (ORDER BY first_seen ASC NULLS LAST, abs_employee_badge) AS employee_key,
       abs_employee_badge, first_seen, absence_count
FROM seen
"""

SERVICE_CLOCKS = f"""
SELECT abs_identifier, abs_time_from, abs_time_to,
  {_clock('abs_time_from', False)} AS from_clock_hhmm, {_clock('abs_time_from', True)} AS from_clock_full,
  {_clock('abs_time_to', False)} AS to_clock_hhmm, {_clock('abs_time_to', True)} AS to_clock_full
FROM absence_raw
"""

SERVICE_TIMESTAMPS = f"""
SELECT abs_identifier,
  {_service_ts('abs_date_from', 'abs_time_from')} AS start_at,
  {_service_ts('abs_date_to', 'abs_time_to')} AS end_at,
  {_service_ts('abs_creation_date', 'abs_creation_time')} AS created_at
FROM absence_raw
"""

FILE_TIMES_IN_VANCOUVER = """
SELECT file_name, MIN(file_mod_time) AS file_mod_time,
  CAST(timezone('America/Vancouver', CAST(MIN(file_mod_time) AS TIMESTAMP) AT TIME ZONE 'UTC') AS TIMESTAMP)
    AS local_mod_time,
  COUNT(*) AS "rows"
FROM absence_raw GROUP BY file_name
"""

_LATEST_ABSENCES = f"""
latest AS (
  SELECT abs_identifier, abs_employee_badge, abst_identifier AS absence_code, start_at, end_at
  FROM (SELECT *, {_service_ts('abs_date_from', 'abs_time_from')} AS start_at,
               {_service_ts('abs_date_to', 'abs_time_to')} AS end_at FROM absence_raw WHERE abs_identifier IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY abs_identifier
    ORDER BY file_mod_time DESC, file_name DESC, abs_employee_badge DESC NULLS LAST, abst_identifier DESC NULLS LAST,
             start_at DESC NULLS LAST, end_at DESC NULLS LAST) = 1
),
periods AS (SELECT * FROM latest WHERE abs_employee_badge IS NOT NULL AND start_at < end_at)
"""

# Cuts each absence at the starts and ends of the others that meet it, and adds up the parts another one covers.
ABSENCES_SHARING_TIME = f"""
WITH {_LATEST_ABSENCES},
meets AS (
  SELECT a.*, greatest(a.start_at, b.start_at) AS b_from, least(a.end_at, b.end_at) AS b_to
  FROM periods a JOIN periods b ON a.abs_employee_badge = b.abs_employee_badge AND a.abs_identifier <> b.abs_identifier
    AND a.start_at < b.end_at AND b.start_at < a.end_at
),
reached AS (
  SELECT *, max(b_to) OVER (PARTITION BY abs_identifier ORDER BY b_from, b_to
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered_to FROM meets
)
SELECT abs_employee_badge, abs_identifier, start_at, end_at,
  CAST(sum(greatest(0, epoch(b_to) - epoch(greatest(b_from, coalesce(covered_to, b_from))))) AS BIGINT) AS overlap_seconds
FROM reached GROUP BY ALL
"""

ABSENT_EMPLOYEES_PER_DAY = f"""
WITH {_LATEST_ABSENCES},
days AS (
  SELECT *, unnest(generate_series(CAST(start_at AS DATE), CAST(end_at - INTERVAL 1 SECOND AS DATE), INTERVAL 1 DAY)) AS day
  FROM periods
)
SELECT CAST(day AS DATE) AS absence_date, absence_code, count(DISTINCT abs_employee_badge) AS employees,
  CAST(sum(epoch(least(end_at, day + INTERVAL 1 DAY)) - epoch(greatest(start_at, day))) AS BIGINT) AS absent_seconds
FROM days GROUP BY ALL
"""

ABSENCES_WITH_TYPE_KEYS = f"""
WITH {_SCD1.strip()},
{_LATEST_ABSENCES},
types AS (
  SELECT absence_code, CAST(row_number() OVER (ORDER BY absence_creation_datetime, absence_code) AS INTEGER) AS absence_type_key
  FROM scd1
)
SELECT abs_identifier, abs_employee_badge, absence_code, absence_type_key, start_at, end_at,
  CAST(epoch(end_at) - epoch(start_at) AS BIGINT) AS duration_seconds
FROM latest LEFT JOIN types USING (absence_code)
"""
