"""Grading of a growing telemetry store, against one pass in plain Python over rows made up for the test."""

from __future__ import annotations

import time

from fleetspark.plans import streams

FIELDS = "trip long, timestamp long, speed long, steering_angle long, weather string, gyro_z double"


def sequential(rows: list[tuple]) -> list[tuple]:
    last: dict = {}
    out = []
    for trip, tick, speed, steer, _, _ in rows:
        top, before, acceleration, angle = last.get(trip, (None, None, 0.0, None))
        if tick is None or top is not None and tick <= top:
            out.append((trip, tick, True, None, None, None))
            continue
        now = 0.0 if None in (before, speed) else (speed - before) / 2
        turn = 0 if top is None else (steer or 0) - (angle or 0)
        out.append((trip, tick, False, now, now - acceleration, turn))
        last[trip] = (tick, speed, now, steer)
    return out


def test_two_calls_over_a_growing_store(spark, tmp_path):
    folder, state = str(tmp_path / "telemetry.parquet"), str(tmp_path / "state")
    parts = [
        [(1, 1, 50, 0, "Rain", 0.1), (1, 2, 70, 5, "Rain", 0.1), (2, 1, 30, 0, "Fog", None), (None, 1, 10, 0, None, 0.0)],
        [(1, 4, 95, None, "Rain", 0.1), (1, 3, 80, 9, "Rain", 0.1), (1, 5, None, 2, "Rain", 0.1), (2, None, 5, 1, "Fog", 0.0)],
        [(1, 6, 60, 1, "Rain", 0.1), (2, 2, 44, 8, "Fog", 0.2), (2, 2, 45, 8, "Fog", 0.2), (None, 2, 30, 3, None, 0.0)],
    ]

    def add(rows: list[tuple]) -> None:
        spark.createDataFrame(rows, FIELDS).coalesce(1).write.mode("append").parquet(folder)
        time.sleep(1.1)  # files are taken in the order of their times

    add(parts[0])
    first = streams.incremental_grading(spark, str(tmp_path), state).collect()
    add(parts[1])
    add(parts[2])
    rows = streams.incremental_grading(spark, str(tmp_path), state).collect()
    again = streams.incremental_grading(spark, str(tmp_path), state).count()
    key = lambda r: str(r)
    got = [(r.trip, r.timestamp, r.late, r.acceleration, r.jerk, r.steering_variation) for r in rows]
    assert sorted(got, key=key) == sorted(sequential([r for p in parts for r in p]), key=key)
    assert (len(first), again) == (4, 12)
