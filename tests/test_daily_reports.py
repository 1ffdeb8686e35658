"""Daily latencies and signal profiles, event timelines and current driver scores, against plain Python or other reports."""

from __future__ import annotations

import math
import os
from collections import defaultdict

from pyspark.sql import functions as F

from fleetspark.plans import can, driving, logs


def test_daily_latency_adds_up(spark, sf_odd):
    daily = logs.endpoint_latency_daily(spark, sf_odd).collect()
    assert len({(r.service, r.endpoint, r.day) for r in daily}) == len(daily) > 0
    total = defaultdict(int)
    for r in daily:
        total[r.service, r.endpoint] += r.calls
    assert total == {(r.service, r.endpoint): r.calls for r in logs.endpoint_latency(spark, sf_odd).collect()}


def test_daily_percentiles(spark):
    from fleetspark.operators import logs as lg

    values = [5, 1, 9, 7, 3, 3, 8]
    calls = spark.createDataFrame([("s", "/a", v, d) for d in (None, "2024-01-01") for v in values], "service string, endpoint string, ms long, day string")
    rank = lambda share: sorted(values)[math.ceil(share * len(values)) - 1]
    got = sorted((r.day or "", r.calls, r.p50_ms, r.p95_ms) for r in lg.latency_by_day(calls).collect())
    assert got == [("", 7, rank(0.5), rank(0.95)), ("2024-01-01", 7, rank(0.5), rank(0.95))]


def test_signal_profile_equals_its_rows(spark, sf_odd):
    rows, bad = can.can_decode(spark, sf_odd).collect(), can.can_range_violations(spark, sf_odd).collect()
    want, violations = defaultdict(list), defaultdict(int)
    for r in rows:
        want[r.vehicle_id, r.signal, r.ts and r.ts.date()].append(r.value)
    for r in bad:
        violations[r.vehicle_id, r.signal, r.ts and r.ts.date()] += 1
    profile = can.can_signal_daily_profile(spark, sf_odd).collect()
    assert len(profile) == len(want) and sum(r.violations for r in profile) == len(bad) > 0
    for r in profile:
        key = (r.vehicle_id, r.signal, r.day)
        assert (r.samples, r.min_value, r.max_value, r.violations) == (len(want[key]), min(want[key]), max(want[key]), violations[key])
        assert math.isclose(r.avg_value, sum(want[key]) / len(want[key]), rel_tol=1e-9, abs_tol=1e-9)


def test_timeline_holds_all_events_and_scores(spark, sf_odd):
    table = driving.trip_event_timeline(spark, sf_odd)
    rows = table.collect()
    assert len({(r.trip, r.bucket) for r in rows}) == len(rows)
    stored = spark.read.parquet(os.path.join(sf_odd, "telemetry.parquet")).where("trip is not null and timestamp is not null")
    assert sum(r.samples for r in rows) == stored.count()
    valid = driving.score_table(spark, sf_odd).where("valid and trip is not null and bucket is not null")
    assert sum(r.scores for r in rows) == valid.count()
    assert all((r.score is None) == (r.scores == 0) for r in rows)
    graded = driving.driving_events_by_trip(spark, sf_odd).where("trip is not null and timestamp is not null")
    for event in driving.dv.EVENT_COLUMNS:
        assert sum(r[event] for r in rows) == graded.where(F.col(event) > 0).count()


def test_current_scores_do_not_depend_on_the_passes(spark, sf_odd, tmp_path):
    exports = spark.read.parquet(os.path.join(sf_odd, "score_exports.parquet"))
    want: dict = {}
    for r in exports.collect():
        if r.trip is not None and r.bucket is not None:
            want.setdefault((r.trip, r.bucket), []).append((r.exported_at, r.row_id))
    last = exports.agg(F.max("row_id")).first()[0]
    state, results = str(tmp_path / "state"), []
    for i, upto in enumerate([last // 3, last // 2, last, last]):
        exports.where(F.col("row_id") <= upto).write.parquet(str(tmp_path / str(i) / "score_exports.parquet"))
        results.append(sorted(map(tuple, driving.driver_scores_current(spark, str(tmp_path / str(i)), state).collect())))
    assert results[2] == results[3] == sorted(map(tuple, driving.driver_scores_current(spark, sf_odd).collect()))
    assert {(r[0], r[1]): (r[3], r[4], r[5]) for r in results[2]} == {k: (*max(v), len(v)) for k, v in want.items()}
    assert any(r[2] is None for r in results[2]) and all(r[2] is None or 0 <= r[2] <= 100 for r in results[2])
