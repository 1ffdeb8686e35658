"""Reports across several sources, against plain Python over the stored tables or over simpler reports."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from fleetspark.operators import can as cn
from fleetspark.operators import logs as lg
from fleetspark.operators import risk
from fleetspark.operators.driving import EVENT_COLUMNS
from fleetspark.plans import can, diagnostics, driving, fleet, logs

SECOND = dt.timedelta(seconds=1)


def _trip_log(base):
    rows = pq.read_table(os.path.join(base, "trip_log.parquet")).to_pylist()
    return {r["trip"]: (r["vin"], r["started_at"] and r["started_at"].replace(tzinfo=None)) for r in rows}


def test_sessions_end_after_the_gap_only(spark, sf_odd):
    start = dt.datetime(2024, 1, 1, 9, 59, 59)
    times = [0, 600, 1200, 1200, 1800.000001, 5000]
    frames = spark.createDataFrame([("v", start + t * SECOND, 1, False, bytearray(8)) for t in reversed(times)],
                                   "vehicle_id string, ts timestamp, can_id long, is_extended boolean, payload binary")
    got = cn.drive_sessions(frames, can.can_signal_catalog(spark, sf_odd)).orderBy("started_at").collect()
    assert [(r.started_at - start, r.seconds, r.frames, r.unknown_frames, r.range_violations) for r in got] == [
        (0 * SECOND, 1200.0, 4, 4, 0), (1800.000001 * SECOND, 0.0, 1, 1, 0), (5000 * SECOND, 0.0, 1, 1, 0)]


def test_sessions_cover_all_frames_and_faults(spark, sf_odd):
    facts = defaultdict(lambda: [0, 0, 0])
    for i, rows in enumerate((can.frames(spark, sf_odd), can.can_unknown_frames(spark, sf_odd), can.can_range_violations(spark, sf_odd))):
        for r in rows.select("vehicle_id", "ts").collect():
            facts[r.vehicle_id, r.ts][i] += 1
    want, last = [], (None, None)
    for (vehicle, ts), counts in sorted(facts.items()):
        if vehicle != last[0] or ts - last[1] > 600 * SECOND:
            want.append([vehicle, ts, ts, 0, 0, 0])
        want[-1][2:] = [ts, *(a + b for a, b in zip(want[-1][3:], counts))]
        last = vehicle, ts
    got = [(r.vehicle_id, r.started_at, r.ended_at, r.frames, r.unknown_frames, r.range_violations)
           for r in can.drive_sessions(spark, sf_odd).collect()]
    assert sorted(got) == [tuple(w) for w in want] and sum(g[5] for g in got) > 0


def test_error_groups(spark):
    at = [dt.datetime(2024, 1, d) for d in (1, 2, 3)]
    lines = spark.createDataFrame([
        ("s", "l", "ERROR", "No reply in 50 ms from 10.0.0.7\n\tat line 3", at[1]),
        ("s", "l", "ERROR", "No reply in 7 ms from 192.168.1.20", at[0]),
        ("s", "l", "ERROR", "No reply in 7 ms from 192.168.1.20\r\nmore", None),
        ("s", "l", "error", "No reply in 7 ms from 192.168.1.20", at[2]),
        ("s", None, "ERROR", None, None), ("s", None, "ERROR", "\n1", at[2]), ("t", "l", "ERROR", "№ ٣ 4x", at[2]),
    ], "service string, logger_name string, level string, message string, event_time timestamp")
    assert {tuple(r) for r in lg.error_groups(lines).collect()} == {
        ("s", "l", "No reply in # ms from #.#.#.#", 3, at[0], at[1]),
        ("s", None, None, 1, None, None), ("s", None, "", 1, at[2], at[2]), ("t", "l", "№ ٣ #x", 1, at[2], at[2])}


def test_error_groups_add_up(spark, sf_odd):
    levels = logs.log_level_counts(spark, sf_odd).where("level = 'ERROR'").groupBy("service").sum("lines").collect()
    groups = logs.log_error_groups(spark, sf_odd).groupBy("service").sum("errors").collect()
    assert set(map(tuple, levels)) == set(map(tuple, groups)) != set()


def test_vehicle_report(spark, sf_odd):
    log, want = _trip_log(sf_odd), {}
    samples = {r.trip: r.rows for r in driving.row_counts_by_trip(spark, sf_odd).collect()}
    scores = defaultdict(list)
    for r in driving.score_table(spark, sf_odd).where("valid").collect():
        scores[r.trip].append(r.score)
    for r in driving.trip_event_counts(spark, sf_odd).collect():
        vin, start = log.get(r.trip, (None, None))
        w = want.setdefault(vin, [0, 0, [0] * 4, [], []])
        w[0] += r.trip is not None
        w[1] += samples[r.trip]
        w[2] = [a + r[e] for a, e in zip(w[2], EVENT_COLUMNS)]
        w[3] += scores[r.trip] if r.trip is not None else []
        w[4] += [start] if start else []
    got = fleet.vehicle_driving_report(spark, sf_odd).collect()
    assert len(got) == len(want) and None in want
    for r in got:
        trips, rows, events, points, starts = want[r.vin]
        assert (r.trips, r.samples, [r[e] for e in EVENT_COLUMNS]) == (trips, rows, events)
        assert (r.first_start, r.last_start) == (min(starts, default=None), max(starts, default=None))
        assert math.isclose(r.avg_score, sum(points) / len(points)) if points else r.avg_score is None


def test_daily_summary_equals_its_parts(spark, sf_odd):
    want = defaultdict(Counter)
    events = {r.trip: sum(r[e] for e in EVENT_COLUMNS) for r in driving.trip_event_counts(spark, sf_odd).collect()}
    for trip, (_, start) in _trip_log(sf_odd).items():
        if start:
            want[start.date()].update(trips=1, driving_events=events.get(trip, 0))
    for day, _ in {(r.ts.date(), r.vehicle_id) for r in can.frames(spark, sf_odd).collect()}:
        want[day]["vehicles"] += 1
    for r in can.can_range_violations(spark, sf_odd).collect():
        want[r.ts.date()]["range_violations"] += 1
    for r in diagnostics.diag_daily_activity(spark, sf_odd).collect():
        want[r.day]["documents"] += r.documents
    for r in logs.log_level_counts(spark, sf_odd).where("level = 'ERROR'").collect():
        want[r.day]["log_errors"] += r.lines
    got = {r.day: r.asDict() for r in fleet.fleet_daily_summary(spark, sf_odd).collect()}
    reports = sum(r.reports for r in diagnostics.dtc_frequency(spark, sf_odd).collect())
    assert 0 < sum(r["dtc_reports"] for r in got.values()) <= reports
    want.pop(None, None)
    assert set(got) == {day for day, counts in want.items() if any(counts.values())}
    for day, row in got.items():
        assert {k: v for k, v in row.items() if k not in ("day", "dtc_reports")} == {k: want[day][k] for k in row if k not in ("day", "dtc_reports")}


def test_signals_at_events(spark, sf_odd):
    log, levels, readings, want = _trip_log(sf_odd), {}, defaultdict(list), {}
    for r in driving.driving_events_by_trip(spark, sf_odd).collect():
        if r.trip is not None and r.timestamp is not None:
            now = tuple(r[e] for e in EVENT_COLUMNS)
            levels[r.trip, r.timestamp] = tuple(map(max, now, levels.get((r.trip, r.timestamp), now)))
    for r in can.can_decode(spark, sf_odd).collect():
        readings[r.vehicle_id].append((r.ts, r.raw, r.value, r.signal))
    for (trip, tick), level in levels.items():
        vin, start = log.get(trip, (None, None))
        if 2 not in level or vin is None or start is None:
            continue
        at = start + (tick - 1) * SECOND
        for ts, raw, value, signal in readings[vin]:
            if at - 60 * SECOND < ts <= at:
                key = trip, tick, signal
                want[key] = max(want.get(key, (ts, raw, value, vin, at, level)), (ts, raw, value, vin, at, level))
    got = {(r.trip, r.timestamp, r.signal): (r.read_at, r.raw, r.value, r.vin, r.event_time, tuple(r[e] for e in EVENT_COLUMNS))
           for r in fleet.event_signal_context(spark, sf_odd).collect()}
    assert got == want != {}


def _made_up_events(spark, folder: str) -> None:
    """One speeding vehicle with repeated rows: events at 12:01:00 and 12:01:30, frames of one signal around them."""
    def write(name: str, rows: list, schema: str) -> None:
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))

    def frame(clock: str, value: int) -> tuple:
        return "V1", dt.datetime.fromisoformat(f"2024-01-01T{clock}+00:00"), 5, False, bytearray([value])

    still = (0, "Sunny", 0.0, 0.0, 0.0, 0.0, 0.0, 0.0)
    samples = [(1, 1, 120, *still), (1, 1, 120, *still), (1, 31, 120, *still), (2, 1, 120, *still), (None, 1, 120, *still), (1, None, 120, *still)]
    write("telemetry", samples, "trip bigint, timestamp bigint, speed bigint, steering_angle bigint, weather string, "
          "accel_x double, accel_y double, accel_z double, gyro_x double, gyro_y double, gyro_z double")
    started = dt.datetime.fromisoformat("2024-01-01T12:01:00+00:00")
    write("trip_log", [(1, "V1", started), (1, "V1", started), (2, None, started)], "trip bigint, vin string, started_at timestamp")
    write("can_frames", [
        frame("12:00:00", 1), frame("12:00:30", 2), frame("12:00:30", 4), frame("12:00:30", 3), frame("12:00:30", 4), frame("12:01:31", 9)],
        "vehicle_id string, ts timestamp, can_id bigint, is_extended boolean, payload binary")
    write("can_catalog", [("a.dbc", 'BO_ 5 M: 1 X\n SG_ speed : 0|8@1+ (1,0) [0|0] "" X')], "file_name string, body string")


def test_events_take_the_last_reading_in_time_once(spark, tmp_path):
    _made_up_events(spark, str(tmp_path))
    got = fleet.event_signal_context(spark, str(tmp_path))
    # 12:00:30 lies within the minute up to the first event, and exactly a minute before the second.
    assert [(r.trip, r.timestamp, r.signal, r.raw, r.value) for r in got.collect()] == [(1, 1, "speed", 4, 4.0)]
    # Each event meets one reading of a signal, so the pairs need no grouping, which would hold them all.
    above_the_join = got._jdf.queryExecution().optimizedPlan().toString().split("Join")[0]
    assert "Aggregate" not in above_the_join


def _resolutions(base):
    """Resolution times by one pass over all documents in their order."""
    docs = []
    for i, table in enumerate(("diag_files", "followup_files")):
        for f in pq.read_table(os.path.join(base, f"{table}.parquet")).to_pylist():
            try:
                root = json.loads(f["body"])
            except ValueError:
                continue
            for position, doc in enumerate(root if isinstance(root, list) else []):
                if isinstance(doc, dict) and isinstance(doc.get("request"), dict) and doc.get("vin") is not None:
                    try:
                        at = dt.datetime.strptime(doc["createAt"], "%m/%d/%Y, %I:%M:%S %p")
                    except (KeyError, TypeError, ValueError):
                        at = None
                    docs.append(((at is not None, at or dt.datetime.min, f["file_name"], i, position), at, doc))
    out, previous, since = set(), {}, {}
    for _, at, doc in sorted(docs, key=lambda d: d[0]):
        request, data = doc["request"], (doc.get("response") or {}).get("data") or {}
        payload = data.get("data") if isinstance(data, dict) else None
        codes = {c["diagnosticTroubleCode"] for c in payload if c.get("diagnosticTroubleCode")} if isinstance(payload, list) else set()
        key = doc["vin"], request.get("ecuName")
        fault, scan = request.get("page") == "/fault-management", request.get("action") == "scan ECU"
        if fault and scan or request.get("page") == "/vechile-summary" and request.get("dllCallMethod") == "DTC list":
            for code in codes:
                since.setdefault((*key, code), at)
        if fault:
            if not scan and isinstance(payload, list):
                for code in previous.get(key, set()) - codes:
                    first = since.pop((*key, code))
                    out.add((*key, code, first, at, None if first is None or at is None else int((at - first).total_seconds())))
            previous[key] = codes if scan else set()
    return out


def test_resolution_times(spark, sf_odd, sf_small):
    for base in (sf_odd, sf_small):
        rows = [tuple(r) for r in diagnostics.dtc_resolution_time(spark, base).collect()]
        assert len(rows) == len(set(rows)) and set(rows) == _resolutions(base) != set()


def test_resolution_times_in_blocks(spark, sf_odd):
    fields = diagnostics.fields(spark, sf_odd)
    plain, blocked = (set(map(tuple, diagnostics.dg.resolution_times(fields, b).collect())) for b in (None, 2))
    assert plain == blocked != set()


def test_risk_ranks_unseen_vehicles(spark):
    """Made-up vehicles: those with many range violations get a new code every other week."""
    rows = [(f"v{v}", week, 100, v % 7, 1000, 200 if v % 3 == 0 else v % 5, 0, int(v % 3 == 0 and week % 2))
            for v in range(60) for week in range(12)]
    weeks = spark.createDataFrame(rows, "vin string, week long, " + ", ".join(f"{f} long" for f in risk.FACTS))
    examples = risk.weekly_examples(weeks)
    assert examples.where("fails is null").count() == 2 * 60
    seen, unseen = (examples.where(f"cast(substr(vin, 2) as int) {c} 30") for c in ("<", ">="))
    scores = {r.vin: r.risk for r in risk.score_vehicles(unseen.where("week = 11"), seen).collect()}
    bad, good = ([s for v, s in scores.items() if (int(v[1:]) % 3 == 0) == b] for b in (True, False))
    assert len(bad) == 10 and min(bad) > 0.8 and max(good) < 0.2


def test_risk_without_history(spark):
    weeks = spark.createDataFrame([("v", 5, 1, 0, 0, 0, 0, 0)], "vin string, week long, " + ", ".join(f"{f} long" for f in risk.FACTS))
    assert [r.risk for r in risk.score_vehicles(risk.weekly_examples(weeks)).collect()] == [None]
    assert risk.score_vehicles(risk.weekly_examples(weeks.limit(0))).collect() == []


def test_risk_of_the_fleet(spark, sf_odd):
    rows = fleet.fault_risk_model(spark, sf_odd).collect()
    assert len({r.vin for r in rows}) == len(rows) > 0 and all(0 <= r.risk <= 1 for r in rows)
