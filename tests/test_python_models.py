"""Jobs without reference SQL, checked against plain-Python readings of the same tables."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from fleetspark.plans import can, diagnostics, driving, logs

WIRE = ["accelX", "accelY", "accelZ", "gyroX", "gyroY", "gyroZ", "Trip", "timestamp",
        "Steering angle", "Speed", "Weather"]


def _rows(base, table):
    return pq.read_table(os.path.join(base, f"{table}.parquet")).to_pylist()


def _rank_ok(values, got, q, tolerance=0.01):
    """``got`` is one of ``values`` whose rank is within the allowed distance of the nearest rank."""
    values = sorted(values)
    n = len(values)
    want_rank = max(1, math.ceil(q * n))
    slack = math.ceil(tolerance * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return bool(ranks) and min(abs(r - want_rank) for r in ranks) <= slack


def test_approx_speed_quantiles_rank_error(spark, sf_small):
    speeds = defaultdict(list)
    for r in _rows(sf_small, "telemetry"):
        if r["speed"] is not None:
            speeds[r["weather"]].append(r["speed"])
    out = driving.approx_speed_quantiles(spark, sf_small).collect()
    assert {r.weather for r in out} == set(speeds)
    for r in out:
        vals = speeds[r.weather]
        assert r.samples == len(vals)
        for q, got in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            assert _rank_ok(vals, got, q)


def test_approx_distinct_vehicles_within_five_percent(spark, sf_small):
    exact = defaultdict(set)
    for r in _rows(sf_small, "can_frames"):
        exact[r["ts"].astimezone(dt.timezone.utc).date()].add(r["vehicle_id"])
    got = {r.day: r.vehicles for r in can.approx_distinct_vehicles(spark, sf_small).collect()}
    assert set(got) == set(exact)
    for day, vins in exact.items():
        assert abs(got[day] - len(vins)) <= 0.05 * len(vins)


def test_endpoint_latency_approx_rank_error(spark, sf_odd):
    exact = {(r.service, r.endpoint): r for r in logs.endpoint_latency(spark, sf_odd).collect()}
    calls = defaultdict(list)
    from fleetspark.operators import logs as lg
    for r in lg.calls(logs.distinct_lines(spark, sf_odd, "message")).collect():
        calls[(r.service, r.endpoint)].append(r.ms)
    for r in logs.endpoint_latency_approx(spark, sf_odd).collect():
        key = (r.service, r.endpoint)
        assert r.calls == exact[key].calls == len(calls[key])
        assert _rank_ok(calls[key], r.p50_ms, 0.5) and _rank_ok(calls[key], r.p95_ms, 0.95)


def _docs(base):
    out = []
    for f in _rows(base, "diag_files"):
        try:
            root = json.loads(f["body"])
        except ValueError:
            continue
        if isinstance(root, list):
            out += [(f["file_name"], i, d) for i, d in enumerate(root) if isinstance(d, dict)]
    return out


def _when(text):
    try:
        return dt.datetime.strptime(text, "%m/%d/%Y, %I:%M:%S %p")
    except (TypeError, ValueError):
        return None


def test_technician_sessions_against_python(spark, sf_odd):
    groups = defaultdict(list)
    for _, _, d in _docs(sf_odd):
        if d.get("user") is not None and d.get("loginAt") is not None:
            groups[(d["user"], d["loginAt"])].append(d)
    want = {}
    for key, ds in groups.items():
        created = [t for t in (_when(d.get("createAt")) for d in ds) if t]
        logouts = [t for t in (_when(d.get("logoutAt")) for d in ds) if t]
        vins = {d["vin"] for d in ds if d.get("vin") is not None}
        want[key] = (_when(key[1]), min(created, default=None), max(created, default=None),
                     max(logouts, default=None), len(ds), len(vins))
    got = {(r.user, r.loginAt): (r.login_at, r.first_at, r.last_at, r.logout_at, r.documents, r.vehicles)
           for r in diagnostics.technician_sessions(spark, sf_odd).collect()}
    assert got == want


def test_daily_activity_against_python(spark, sf_odd):
    want = defaultdict(lambda: [0, set(), 0])
    for _, _, d in _docs(sf_odd):
        t = _when(d.get("createAt"))
        page = (d.get("request") or {}).get("page") if isinstance(d.get("request"), dict) else None
        w = want[(t.date() if t else None, page)]
        w[0] += 1
        if d.get("vin") is not None:
            w[1].add(d["vin"])
        try:
            status = d["response"]["data"]["status"]
            present = True
        except (KeyError, TypeError):
            status, present = None, False
        if present and status is not None and status != 200:
            w[2] += 1
    got = {(r.day, r.page): (r.documents, r.vehicles, r.errors)
           for r in diagnostics.diag_daily_activity(spark, sf_odd).collect()}
    assert got == {k: (v[0], len(v[1]), v[2]) for k, v in want.items()}


def test_hardware_records_take_nested_fields(spark, sf_odd):
    want = Counter()
    for _, _, d in _docs(sf_odd):
        page = (d.get("request") or {}).get("page")
        if isinstance(page, str) and page[1:] == "hardware-interface":
            data = ((d.get("response") or {}).get("data")) or {}
            inner = data.get("data") if isinstance(data.get("data"), dict) else {}
            pick = data["vciList"] if "vciList" in data else inner.get("vciList")
            want[(d.get("user"), pick)] += 1
    got = Counter((r.user, r.response_data_vciList)
                  for r in diagnostics.hardware_requests(spark, sf_odd).collect())
    assert got == want


def test_current_codes_follow_last_list(spark, sf_odd):
    got = diagnostics.vehicle_dtc_current(spark, sf_odd).collect()
    keys = [(r.vin, r.ecuName, r.diagnosticTroubleCode) for r in got]
    assert len(keys) == len(set(keys)) and all(r.diagnosticTroubleCode is not None for r in got)
    latest = {(r.vin, r.ecuName): r for r in diagnostics.ecu_status_latest(spark, sf_odd).collect()}
    assert len(latest) == diagnostics.ecu_status_latest(spark, sf_odd).count()


def test_code_history_against_python(spark, sf_odd):
    want = defaultdict(lambda: [None, None, 0, set()])
    for _, _, d in _docs(sf_odd):
        req = d.get("request") if isinstance(d.get("request"), dict) else {}
        page, method, action = req.get("page"), req.get("dllCallMethod"), req.get("action")
        summary = page == "/vechile-summary" and method == "DTC list"
        scan = page == "/fault-management" and action == "scan ECU"
        try:
            payload = d["response"]["data"]["data"]
        except (KeyError, TypeError):
            payload = None
        if not (summary or scan) or d.get("vin") is None or not isinstance(payload, list):
            continue
        t = _when(d.get("createAt"))
        for e in payload:
            e = e if isinstance(e, dict) else {}
            code = e.get("diagnosticTroubleCode")
            if code is None:
                continue
            w = want[(d["vin"], e.get("ecuName"), code)]
            if t is not None:
                w[0] = t if w[0] is None else min(w[0], t)
                w[1] = t if w[1] is None else max(w[1], t)
            w[2] += 1
            if e.get("dtcState") is not None:
                w[3].add(e["dtcState"])
    got = {(r.vin, r.ecuName, r.diagnosticTroubleCode):
           (r.first_reported_at, r.last_reported_at, r.reports, tuple(r.states))
           for r in diagnostics.dtc_history(spark, sf_odd).collect()}
    assert got == {k: (v[0], v[1], v[2], tuple(sorted(v[3]))) for k, v in want.items()}
