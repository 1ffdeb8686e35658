"""Reference SQL (DuckDB dialect) stating what the driving jobs return.

Each constant is a complete statement over views named after the tables.
They restate the rules with plain window functions and serve as test
oracles for the Spark jobs in ``fleetspark.plans.driving``.
"""

_ORDER = (
    "timestamp ASC NULLS FIRST, trip ASC NULLS FIRST, speed ASC NULLS FIRST, "
    "steering_angle ASC NULLS FIRST, gyro_z ASC NULLS FIRST, accel_x ASC NULLS FIRST, "
    "accel_y ASC NULLS FIRST, accel_z ASC NULLS FIRST, gyro_x ASC NULLS FIRST, "
    "gyro_y ASC NULLS FIRST, weather ASC NULLS FIRST"
)

_GRADED = """
WITH w AS (
  SELECT *,
    row_number() OVER o AS rn,
    lag(speed, 1) OVER o AS p1,
    lag(speed, 2) OVER o AS p2,
    lag(steering_angle, 1) OVER o AS s1
  FROM telemetry
  WINDOW o AS (PARTITION BY {key} ORDER BY {order})
), f AS (
  SELECT *,
    CASE WHEN speed IS NULL OR p1 IS NULL THEN 0.0 ELSE (speed - p1) / 2.0 END AS acceleration,
    (CASE WHEN speed IS NULL OR p1 IS NULL THEN 0.0 ELSE (speed - p1) / 2.0 END)
      - (CASE WHEN p1 IS NULL OR p2 IS NULL THEN 0.0 ELSE (p1 - p2) / 2.0 END) AS jerk,
    CASE WHEN rn = 1 THEN 0 ELSE coalesce(speed, 0) - coalesce(p1, 0) END AS speed_variation,
    CASE WHEN rn = 1 THEN 0 ELSE coalesce(steering_angle, 0) - coalesce(s1, 0) END AS steering_variation,
    90 - coalesce(speed, 0) AS overspeed_value,
    CASE WHEN gyro_z IS NULL OR isnan(gyro_z) THEN 0.0 ELSE gyro_z END AS yaw_rate
  FROM w
), g AS (
  SELECT *,
    CASE WHEN yaw_rate <= 5 AND jerk >= 1 AND speed_variation <= -10 THEN 2
         WHEN yaw_rate <= 5 AND jerk BETWEEN 0.3 AND 1 AND speed_variation > -10 AND speed_variation <= -7 THEN 1
         ELSE 0 END AS hard_braking,
    CASE WHEN yaw_rate <= 5 AND jerk >= 1 AND speed_variation >= 10 THEN 2
         WHEN {moderate_acceleration} THEN 1
         ELSE 0 END AS hard_acceleration,
    CASE WHEN overspeed_value < 0 THEN 2 WHEN overspeed_value BETWEEN 0 AND 5 THEN 1 ELSE 0 END AS overspeeding,
    CASE WHEN yaw_rate >= 10 AND steering_variation >= 10 THEN 2
         WHEN yaw_rate >= 10 AND steering_variation >= 7 AND steering_variation < 10 THEN 1
         ELSE 0 END AS aggressive_steering
  FROM f
)
"""

_BANDED = "yaw_rate <= 5 AND jerk BETWEEN 0.3 AND 1 AND speed_variation >= 7 AND speed_variation < 10"
_OPEN = "yaw_rate <= 5 AND jerk >= 0.3 AND speed_variation >= 7"

GRADED_BY_WEATHER = _GRADED.format(key="weather", order=_ORDER, moderate_acceleration=_BANDED)
GRADED_BY_TRIP = _GRADED.format(key="trip", order=_ORDER, moderate_acceleration=_BANDED)
GRADED_OPEN = _GRADED.format(key="weather", order=_ORDER, moderate_acceleration=_OPEN)

_FEATURES = (
    "trip, timestamp, weather, acceleration, jerk, CAST(speed_variation AS BIGINT) AS speed_variation, "
    "CAST(steering_variation AS BIGINT) AS steering_variation, "
    "CAST(overspeed_value AS BIGINT) AS overspeed_value, yaw_rate"
)
_LEVELS = "hard_braking, hard_acceleration, overspeeding, aggressive_steering"
_COUNTS = (
    "count_if(hard_braking > 0) AS hard_braking, count_if(hard_acceleration > 0) AS hard_acceleration, "
    "count_if(overspeeding > 0) AS overspeeding, count_if(aggressive_steering > 0) AS aggressive_steering"
)

DRIVING_FEATURES_SQL = GRADED_BY_WEATHER + f"SELECT {_FEATURES} FROM g"
DRIVING_EVENTS_SQL = GRADED_BY_WEATHER + f"SELECT {_FEATURES}, {_LEVELS} FROM g"
DRIVING_EVENTS_BY_TRIP_SQL = GRADED_BY_TRIP + f"SELECT {_FEATURES}, {_LEVELS} FROM g"
DRIVING_EVENTS_OPEN_SQL = GRADED_OPEN + f"SELECT {_FEATURES}, {_LEVELS} FROM g"

TRIP_EVENT_COUNTS_SQL = GRADED_BY_TRIP + f"SELECT trip, {_COUNTS} FROM g GROUP BY trip"

EVENT_COUNTS_TOTAL_SQL = GRADED_BY_WEATHER + f"""
SELECT count(*) AS samples, {_COUNTS},
  count_if(hard_braking = 2) AS hard_braking_severe,
  count_if(hard_acceleration = 2) AS hard_acceleration_severe,
  count_if(overspeeding = 2) AS overspeeding_severe,
  count_if(aggressive_steering = 2) AS aggressive_steering_severe
FROM g"""

EVENT_FLAGS_SQL = GRADED_BY_WEATHER + """
, flags AS (
  SELECT trip, timestamp, weather,
    CAST(hard_braking = 1 AS INTEGER) AS braking_flag,
    CAST(hard_acceleration = 1 AS INTEGER) AS acceleration_flag,
    CAST(overspeeding = 1 AS INTEGER) AS overspeed_flag,
    CAST(aggressive_steering = 1 AS INTEGER) AS steering_flag
  FROM g
)
SELECT *, CAST(sum(braking_flag + acceleration_flag + overspeed_flag + steering_flag) OVER () AS BIGINT)
  AS score_dec_count
FROM flags"""

TRIP_SUMMARY_SQL = GRADED_BY_TRIP + f"""
, modes AS (
  SELECT trip, weather, row_number() OVER (PARTITION BY trip ORDER BY count(*) DESC, weather ASC) AS r
  FROM telemetry WHERE weather IS NOT NULL GROUP BY trip, weather
)
SELECT g.trip, count(*) AS samples, min(timestamp) AS first_tick, max(timestamp) AS last_tick,
  avg(speed) AS avg_speed, max(speed) AS max_speed,
  (SELECT m.weather FROM modes m WHERE m.trip IS NOT DISTINCT FROM g.trip AND m.r = 1) AS weather,
  {_COUNTS}
FROM g GROUP BY g.trip"""

WEATHER_EVENT_RATES_SQL = GRADED_BY_WEATHER + f"""
SELECT weather, count(*) AS samples, {_COUNTS},
  count_if(hard_braking > 0) * 1000.0 / count(*) AS braking_per_1000,
  count_if(hard_acceleration > 0) * 1000.0 / count(*) AS acceleration_per_1000,
  count_if(overspeeding > 0) * 1000.0 / count(*) AS overspeeding_per_1000,
  count_if(aggressive_steering > 0) * 1000.0 / count(*) AS steering_per_1000
FROM g GROUP BY weather"""

BUCKET_DISTINCT_COUNTS_SQL = GRADED_BY_WEATHER + """
, flags AS (
  SELECT timestamp,
    CAST(hard_braking = 1 AS INTEGER) + CAST(hard_acceleration = 1 AS INTEGER)
      + CAST(overspeeding = 1 AS INTEGER) + CAST(aggressive_steering = 1 AS INTEGER) AS f
  FROM g
), scored AS (
  SELECT timestamp, sum(f) OVER () AS score_dec_count FROM flags
)
SELECT CAST(floor((timestamp - 1) / 60) AS BIGINT) AS bucket, count(*) AS rows,
  count(DISTINCT score_dec_count) AS distinct_scores
FROM scored WHERE timestamp IS NOT NULL GROUP BY 1"""

ROW_COUNTS_BY_TRIP_SQL = """
SELECT trip, count(*) AS rows, count(DISTINCT timestamp) AS distinct_ticks
FROM telemetry GROUP BY trip"""

TELEMETRY_DEDUP_SQL = "SELECT DISTINCT * FROM telemetry"

TICK_RANGE_SQL = "SELECT * FROM telemetry WHERE timestamp BETWEEN 1 AND 3600"

_TRIP_FIRST = "trip ASC NULLS FIRST, " + _ORDER

FIRST_ROWS_SQL = f"SELECT * FROM telemetry ORDER BY {_TRIP_FIRST} LIMIT 100"

ROW_SLICE_SQL = f"SELECT * FROM telemetry ORDER BY {_TRIP_FIRST} LIMIT 1900 OFFSET 100"

BUCKET_SAMPLES_SQL = f"""
WITH b AS (
  SELECT CAST(floor((timestamp - 1) / 60) AS BIGINT) AS bucket, *,
    row_number() OVER (PARTITION BY trip, floor((timestamp - 1) / 60) ORDER BY {_ORDER}) AS r
  FROM telemetry WHERE timestamp IS NOT NULL
)
SELECT bucket, trip, timestamp, speed, steering_angle, weather, accel_x, accel_y, accel_z,
  gyro_x, gyro_y, gyro_z
FROM b WHERE r = 1"""

OVERSPEED_EPISODES_SQL = f"""
WITH o AS (
  SELECT trip, timestamp, speed, coalesce(speed > 90, false) AS fast,
    row_number() OVER (PARTITION BY trip ORDER BY {_ORDER}) AS pos
  FROM telemetry
), i AS (
  SELECT *, pos - row_number() OVER (PARTITION BY trip, fast ORDER BY pos) AS island FROM o
)
SELECT trip, arg_min(timestamp, pos) AS start_tick, arg_max(timestamp, pos) AS end_tick,
  count(*) AS samples, max(speed) AS max_speed
FROM i WHERE fast GROUP BY trip, island"""

TELEMETRY_QUALITY_SQL = """
WITH distinct_rows AS (
  SELECT DISTINCT * FROM telemetry
), tied AS (
  SELECT trip, count(*) AS tied_ticks FROM (
    SELECT trip, timestamp FROM distinct_rows WHERE timestamp IS NOT NULL
    GROUP BY trip, timestamp HAVING count(*) >= 2
  ) GROUP BY trip
), per_trip AS (
  SELECT trip, count(*) AS rows,
    count_if(timestamp IS NULL) AS null_timestamp, count_if(speed IS NULL) AS null_speed,
    count_if(steering_angle IS NULL) AS null_steering, count_if(weather IS NULL) AS null_weather,
    count_if(gyro_z IS NULL) AS null_yaw, count_if(isnan(gyro_z)) AS nan_yaw,
    count_if(speed > 250) AS speed_over_250
  FROM telemetry GROUP BY trip
), distinct_per_trip AS (
  SELECT trip, count(*) AS distinct_rows FROM distinct_rows GROUP BY trip
)
SELECT p.trip, p.rows, p.rows - dp.distinct_rows AS exact_repeats, coalesce(t.tied_ticks, 0) AS tied_ticks,
  p.null_timestamp, p.null_speed, p.null_steering, p.null_weather, p.null_yaw, p.nan_yaw, p.speed_over_250
FROM per_trip p
JOIN distinct_per_trip dp ON p.trip IS NOT DISTINCT FROM dp.trip
LEFT JOIN tied t ON p.trip IS NOT DISTINCT FROM t.trip"""

_SCORE = (
    "CASE WHEN regexp_matches(trim(score), '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$') "
    "THEN CAST(trim(score) AS DOUBLE) END"
)

SCORE_TABLE_LOAD_SQL = f"""
SELECT trip, bucket, {_SCORE} AS score, score AS score_text,
  coalesce({_SCORE} BETWEEN 0 AND 100, false) AS valid
FROM trip_scores"""

SCORE_LIST_SQL = f"""
SELECT trip, list({_SCORE} ORDER BY bucket ASC NULLS FIRST, {_SCORE} ASC NULLS FIRST) AS score
FROM trip_scores WHERE trip IS NOT NULL GROUP BY trip"""

TRIP_SCORE_EVENTS_SQL = GRADED_BY_TRIP + f"""
, counts AS (SELECT trip, {_COUNTS} FROM g GROUP BY trip),
scores AS (
  SELECT trip, count(*) AS scored_buckets, avg(s) AS avg_score FROM (
    SELECT trip, {_SCORE} AS s FROM trip_scores
  ) WHERE s BETWEEN 0 AND 100 GROUP BY trip
)
SELECT c.trip, c.hard_braking, c.hard_acceleration, c.overspeeding, c.aggressive_steering,
  coalesce(s.scored_buckets, 0) AS scored_buckets, s.avg_score
FROM counts c LEFT JOIN scores s ON c.trip = s.trip"""

FEATURE_SERIES_SQL = GRADED_BY_TRIP + """
SELECT trip, struct_pack(
  timestamp := list(timestamp ORDER BY rn),
  acceleration := list(acceleration ORDER BY rn),
  jerk := list(jerk ORDER BY rn),
  speed_variation := list(CAST(speed_variation AS BIGINT) ORDER BY rn),
  steering_variation := list(CAST(steering_variation AS BIGINT) ORDER BY rn),
  overspeed_value := list(CAST(overspeed_value AS BIGINT) ORDER BY rn),
  yaw_rate := list(yaw_rate ORDER BY rn)
) AS input_data
FROM g GROUP BY trip"""
