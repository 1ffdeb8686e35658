"""Histories of ECUs, trouble codes and vehicles, service load and clean series, against plain Python."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import os
import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from fleetspark.operators import diagnostics as dg
from fleetspark.operators import logs as lg
from fleetspark.operators import series
from fleetspark.operators.driving import EVENT_COLUMNS
from fleetspark.plans import diagnostics, driving, fleet, logs

EPOCH = dt.datetime(1970, 1, 1)
SECOND = dt.timedelta(seconds=1)


def _place(at, file_name, position):
    return at or dt.datetime.min, file_name, position


@pytest.fixture(scope="module")
def visits(spark, sf_odd):
    """Code lists of each vehicle's ECU in document order."""
    docs = defaultdict(list)
    for r in dg.code_lists(diagnostics.all_visits(spark, sf_odd)).collect():
        docs[r.vin, r.ecuName].append((_place(*r.ord), r))
    return {k: [r for _, r in sorted(v, key=lambda x: x[0])] for k, v in docs.items()}


def test_recurrences(spark, sf_odd, visits):
    found = defaultdict(list)
    for (vin, ecu), docs in visits.items():
        before = None
        for i, doc in enumerate(docs):
            if doc.fault and not doc.scan and doc.listed and before is not None and before.scan:
                for code in set(before.codes) - set(doc.codes):
                    back = next((d for d in docs[i + 1:] if (d.scan or not d.fault) and code in d.codes), None)
                    found[ecu].append((vin, doc.ord.at, back))
            before = doc if doc.fault else before
    want = {}
    for ecu, removals in found.items():
        back = [(vin, at, b.ord.at) for vin, at, b in removals if b is not None]
        days = [(b - a).total_seconds() / 86_400 for _, a, b in back if a and b]
        want[ecu] = (len(removals), len(back), len(back) / len(removals), len({v for v, *_ in back}), statistics.median(days) if days else None)
    got = {r[0]: tuple(r)[1:] for r in diagnostics.dtc_recurrence(spark, sf_odd).collect()}
    assert got.keys() == want.keys() and sum(w[1] for w in want.values()) > 0
    for ecu in want:
        assert got[ecu] == pytest.approx(want[ecu])


def _periods(reports):
    groups, out = defaultdict(list), set()
    for r in reports:
        groups[r.vin, r.ecuName].append((_place(r.at, r.file_name, r.position), r.at, r.ecuStatus))
    for key, rows in groups.items():
        runs = [list(g) for _, g in itertools.groupby(sorted(rows, key=lambda x: x[0]), key=lambda x: x[2])]
        for i, run in enumerate(runs):
            last = i + 1 == len(runs)
            out.add((*key, i + 1, run[0][2], run[0][1], None if last else runs[i + 1][0][1], last, len(run)))
    return out


@pytest.mark.parametrize("block", [None, 3])
def test_status_periods(spark, sf_odd, block):
    reports = dg.status_reports(diagnostics.fields(spark, sf_odd))
    want = _periods(reports.collect())
    assert set(map(tuple, dg.status_periods(reports, block).collect())) == want
    assert max(w[2] for w in want) > 2


def test_late_files_change_the_history(spark, sf_odd, tmp_path):
    files = spark.read.parquet(os.path.join(sf_odd, "diag_files.parquet"))
    share = F.pmod(F.hash("file_name"), F.lit(3))
    state = str(tmp_path / "state")
    for i, part in enumerate([share == 2, share < 1, share > 0]):  # the last portion repeats the first
        files.where(part).write.parquet(str(tmp_path / str(i) / "diag_files.parquet"))
        got = diagnostics.ecu_status_history(spark, str(tmp_path / str(i)), state).collect()
    assert Counter(map(tuple, got)) == Counter(map(tuple, diagnostics.ecu_status_history(spark, sf_odd).collect()))


def test_requests_in_flight(spark):
    rng, hour = random.Random(3), 3_600_000
    requests = []
    for _ in range(300):
        begin = rng.choice([hour, 2 * hour, 2 * hour - 1, rng.randrange(6 * hour)])
        end = rng.choice([None, begin, begin - 5, begin + rng.randrange(2000), begin + rng.randrange(3 * hour), 3 * hour])
        requests.append((rng.choice(["a", "b", None]), begin, end))
    want = {}
    for service in ("a", "b", None):
        mine = [(b, e) for s, b, e in requests if s == service]
        flying = [(b, e) for b, e in mine if e is not None and e >= b]
        for h in range(12):
            lo, hi = h * hour, (h + 1) * hour - 1
            here = [(max(b, lo), min(e, hi)) for b, e in flying if b <= hi and e >= lo]
            received = [e for b, e in mine if lo <= b <= hi]
            if here or received:
                peak = max((sum(b <= t <= e for b, e in here) for t, _ in here), default=0)
                want[service, EPOCH + h * 3600 * SECOND] = (len(received), received.count(None), peak)
    rows = spark.createDataFrame(requests, "service string, b long, e long").select(
        "service", F.timestamp_millis("b").alias("requested_at"), F.timestamp_millis("e").alias("completed_at"))
    assert {(r[0], r[1]): tuple(r)[2:] for r in lg.concurrency(rows).collect()} == want


def test_requests_add_up(spark, sf_odd):
    hours = logs.service_concurrency(spark, sf_odd).collect()
    tables = [spark.read.parquet(os.path.join(sf_odd, f"{t}.parquet")) for t in ("service_logs", "request_logs")]
    pairs = lg.request_pairs(lg.parse_lines(tables[0].unionByName(tables[1]))).where("requested_at is not null").collect()
    assert sum(r.requests for r in hours) == len(pairs) > 0
    assert sum(r.unfinished for r in hours) == sum(p.completed_at is None for p in pairs) < len(pairs)
    assert len({(r.service, r.hour) for r in hours}) == len(hours) and max(r.peak_in_flight for r in hours) > 0


def _clean(rows):
    """Trip and tick to values and number of filled ones; rows are dicts."""
    cells = defaultdict(lambda: defaultdict(set))
    for r in rows:
        for c in series.SENSORS:
            v = r[c]
            if None in (r["trip"], r["timestamp"], v) or not math.isfinite(v) or (c == "speed" and v > 250):
                continue
            cells[r["trip"], c][r["timestamp"]].add(float(v))
    out = defaultdict(lambda: [{}, 0])
    for (trip, c), ticks in cells.items():
        means = sorted((t, sum(sorted(v)) / len(v)) for t, v in ticks.items())
        for t, v in means:
            out[trip, t][0][c] = v
        for (a, x), (b, y) in itertools.pairwise(means):
            for t in range(a + 1, b) if b - a <= 10 else ():
                out[trip, t][0][c] = x + (y - x) * (t - a) / (b - a)
                out[trip, t][1] += 1
    return out


def _assert_clean(got, want):
    assert len(got) == len(want)
    for r in got:
        values, filled = want[r.trip, r.timestamp]
        assert r.filled == filled, r
        assert {c: r[c] for c in series.SENSORS if r[c] is not None} == pytest.approx(values, rel=1e-9, abs=1e-9)


def test_clean_series_across_blocks(spark):
    rng = random.Random(9)
    odd = [None, float("nan"), float("inf"), -float("inf"), 0.0, -0.0]
    rows = []
    for trip, start in itertools.product((1, 2, None), (-30, 3570, 7180)):
        for tick in sorted(rng.choices(range(start, start + 60), k=25)) + [None]:
            sensors = [rng.choice(odd + [rng.uniform(-9, 9)] * 4) for _ in range(7)]
            rows.append((trip, tick, rng.choice([None, 0, 40, 90, 250, 251]), *sensors))
    frame = spark.createDataFrame(rows + rows[:20], "trip long, timestamp long, speed long, " + ", ".join(f"{c} double" for c in series.SENSORS[1:]))
    _assert_clean(series.clean_series(frame).collect(), _clean([r.asDict() for r in frame.collect()]))


def test_clean_series_of_stored_telemetry(spark, sf_odd):
    want = _clean([r.asDict() for r in driving.telemetry(spark, sf_odd).collect()])
    _assert_clean(driving.telemetry_clean_series(spark, sf_odd).collect(), want)


def test_vehicle_history(spark, sf_odd):
    log = {r.trip: r for r in spark.read.parquet(os.path.join(sf_odd, "trip_log.parquet")).collect()}
    want = set()

    def add(vin, at, *entry):
        if vin and vin.strip() and at:
            want.add((vin.strip().upper(), at, *entry))

    def at_tick(trip, tick, kind):
        r = log.get(trip)
        if r is not None and r.started_at and tick is not None:
            add(r.vin, r.started_at + (tick - 1) * SECOND, kind, trip, None, None)

    for trip in log:
        at_tick(trip, 1, "trip")
    for r in driving.driving_events_by_trip(spark, sf_odd).select("trip", "timestamp", *EVENT_COLUMNS).collect():
        for e in EVENT_COLUMNS:
            if r[e] == 2 and e != "overspeeding":
                at_tick(r.trip, r.timestamp, e)
    for r in driving.overspeed_episodes(spark, sf_odd).collect():
        at_tick(r.trip, r.start_tick, "overspeeding")
    for r in dg.reported_codes(diagnostics.all_visits(spark, sf_odd)).collect():
        add(r.vin, r["at"], "fault", None, r.ecuName, r.diagnosticTroubleCode)
    for r in diagnostics.dtc_resolution_time(spark, sf_odd).collect():
        add(r.vin, r.cleared_at, "cleared", None, r.ecuName, r.diagnosticTroubleCode)
    got = fleet.vehicle_history(spark, sf_odd).collect()
    assert Counter(map(tuple, got)) == Counter(want)
    assert {g.kind for g in got} >= {"trip", "overspeeding", "fault", "cleared"}
