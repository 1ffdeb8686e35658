"""Reference SQL (DuckDB dialect) stating what the service-log jobs return."""

_ISO = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"

_PARSED = r"""
WITH l AS (
  SELECT file_path, line_no, line, regexp_replace(line, '^\s+|\s+$', '', 'g') AS text FROM service_logs
), p AS (
  SELECT *, text = '' AS blank,
    CASE WHEN text = '' THEN NULL
         WHEN NOT json_valid(text) THEN 'not_json'
         WHEN json_type(text::JSON) <> 'OBJECT' THEN 'not_object' END AS reason
  FROM l
), w AS (
  SELECT file_path, line_no, text, split_part(file_path, '/', 3) AS service,
    json_extract_string(text, '$."@timestamp"') AS ts_text,
    json_extract_string(text, '$.message') AS message,
    json_extract_string(text, '$.level') AS level
  FROM p WHERE NOT blank AND reason IS NULL
)
"""

# Well-formed lines, a text repeated within a service kept once.
_LINES = _PARSED + r"""
, d AS (
  SELECT DISTINCT service, text, ts_text, message, level,
    CASE WHEN regexp_full_match(ts_text, '""" + _ISO + r"""') THEN CAST(ts_text AS TIMESTAMPTZ) END AS event_time
  FROM w
)
"""

LOG_LINES_TEXT_SQL = r"""
SELECT file_path, line_no, regexp_replace(line, '^\s+|\s+$', '', 'g') AS text FROM service_logs"""

SERVICE_LOG_REJECTS_SQL = _LINES + "SELECT file_path, line_no, line, reason FROM p WHERE reason IS NOT NULL"

LOG_LEVEL_COUNTS_SQL = _LINES + """
SELECT service, CAST(timezone('UTC', event_time) AS DATE) AS day, level, count(*) AS lines
FROM d GROUP BY ALL"""

SERVICE_ERROR_RATE_SQL = _LINES + """
SELECT service, date_trunc('hour', timezone('UTC', event_time)) AS hour, count(*) AS lines,
  count_if(level = 'ERROR') AS errors, count_if(level = 'ERROR') / count(*) AS error_share
FROM d WHERE event_time IS NOT NULL GROUP BY ALL"""

ENDPOINT_LATENCY_SQL = _LINES + r"""
, c AS (
  SELECT service, regexp_extract(message, '^Time Taken : ([0-9]+) ms for (\S+)$', 2) AS endpoint,
    CAST(regexp_extract(message, '^Time Taken : ([0-9]+) ms for (\S+)$', 1) AS BIGINT) AS ms
  FROM d WHERE regexp_full_match(message, 'Time Taken : [0-9]+ ms for \S+')
)
SELECT service, endpoint, count(*) AS calls, min(ms) AS min_ms, max(ms) AS max_ms, avg(ms) AS avg_ms,
  quantile_disc(ms, 0.5) AS p50_ms, quantile_disc(ms, 0.95) AS p95_ms
FROM c GROUP BY ALL"""

SERVICE_STARTUPS_SQL = _LINES + r"""
SELECT service, event_time,
  regexp_extract(message, '^Started (\w+) in ([0-9]+(?:\.[0-9]+)?) seconds \(JVM running for ([0-9]+(?:\.[0-9]+)?)\)', 1) AS application,
  CAST(regexp_extract(message, '^Started (\w+) in ([0-9]+(?:\.[0-9]+)?) seconds \(JVM running for ([0-9]+(?:\.[0-9]+)?)\)', 2) AS DOUBLE) AS start_seconds,
  CAST(regexp_extract(message, '^Started (\w+) in ([0-9]+(?:\.[0-9]+)?) seconds \(JVM running for ([0-9]+(?:\.[0-9]+)?)\)', 3) AS DOUBLE) AS jvm_seconds
FROM d
WHERE regexp_matches(message, '^Started (\w+) in ([0-9]+(?:\.[0-9]+)?) seconds \(JVM running for ([0-9]+(?:\.[0-9]+)?)\)')"""

LOG_TIME_NORMALIZE_SQL = _PARSED + r"""
, t AS (
  SELECT file_path, line_no, ts_text AS timestamp_text,
    CASE WHEN regexp_full_match(ts_text, '""" + _ISO + r"""') THEN CAST(ts_text AS TIMESTAMPTZ) END AS event_time,
    regexp_extract(ts_text, '(Z|[+-]\d{2}:\d{2})$', 1) AS zone
  FROM w
)
SELECT file_path, line_no, timestamp_text, event_time,
  CASE WHEN event_time IS NULL THEN NULL
       WHEN zone = 'Z' THEN 0
       ELSE (CASE WHEN zone[1] = '-' THEN -1 ELSE 1 END)
            * (CAST(zone[2:3] AS INTEGER) * 60 + CAST(zone[5:6] AS INTEGER)) END AS offset_minutes
FROM t"""
