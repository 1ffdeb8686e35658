"""Reference SQL (DuckDB dialect) stating what the CAN jobs return."""

CAN_FRAME_GAPS_SQL = """
WITH d AS (SELECT DISTINCT vehicle_id, can_id, is_extended, ts FROM can_frames),
l AS (
  SELECT *, lag(ts) OVER (PARTITION BY vehicle_id, can_id, is_extended ORDER BY ts) AS prev FROM d
)
SELECT vehicle_id, can_id, is_extended, prev AS gap_start, ts AS gap_end,
  (epoch_us(ts) - epoch_us(prev)) / 1000000.0 AS gap_seconds
FROM l WHERE prev IS NOT NULL AND (epoch_us(ts) - epoch_us(prev)) / 1000000.0 > 600"""

