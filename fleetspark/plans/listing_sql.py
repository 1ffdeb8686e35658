"""Reference SQL (DuckDB dialect) stating what the listing jobs return."""

JSON_OBJECT_LISTING_SQL = "SELECT * FROM object_listing WHERE suffix(path, '.json')"

OBJECTS_MODIFIED_ON_SQL = """
SELECT * FROM object_listing
WHERE modificationTime >= TIMESTAMPTZ '2024-03-30 00:00:00+00'
  AND modificationTime < TIMESTAMPTZ '2024-03-31 00:00:00+00'"""

LISTING_DAILY_VOLUME_SQL = r"""
SELECT
  CASE WHEN regexp_matches(path, '^s3a://fleet-archive/(.+?)/site-')
       THEN regexp_extract(path, '^s3a://fleet-archive/(.+?)/site-', 1) END AS kind,
  CAST(timezone('UTC', modificationTime) AS DATE) AS day,
  count(*) AS objects, sum(length) AS bytes,
  count_if(suffix(path, '.json')) AS json_objects, count_if(length = 0) AS empty_objects
FROM object_listing GROUP BY ALL"""

LISTING_NEW_SINCE_SQL = """
SELECT * FROM object_listing WHERE modificationTime > TIMESTAMPTZ '2024-03-01 00:00:00+00'"""

TELEMETRY_JSON_EXPORT_SQL = "SELECT * FROM telemetry"
