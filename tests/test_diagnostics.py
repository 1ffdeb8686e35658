"""Diagnostic routing checked against a plain-Python reading of the same export files."""

from __future__ import annotations

import json
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from fleetspark.functions.jsontext import flatten_array_text
from fleetspark.plans import diagnostics as plans

INTS = ("id", "directionX", "directionY", "dtdDirectionX2D", "dtdDirectionY2D", "directionX3d", "directionY3d")


def _files(base):
    return pq.read_table(os.path.join(base, "diag_files.parquet")).to_pylist()


def _docs(base):
    """(file_name, position, document) for every element of every array body."""
    out = []
    for f in _files(base):
        try:
            root = json.loads(f["body"])
        except ValueError:
            continue
        if isinstance(root, list):
            out += [(f["file_name"], i, d) for i, d in enumerate(root)]
    return out


def _req(d, key):
    r = d.get("request") if isinstance(d, dict) else None
    return r.get(key) if isinstance(r, dict) else None


def _payload(d):
    try:
        return d["response"]["data"]["data"]
    except (KeyError, TypeError):
        return None


def _text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":")) if isinstance(v, (dict, list)) else (
        ("true" if v else "false") if isinstance(v, bool) else str(v))


def _model(base):
    """Expected rows of every route, and expected rejects, by direct reading."""
    rows = {k: [] for k in ("summary_requests", "ecu_coordinates", "summary_dtcs",
                            "fault_requests", "fault_scan_dtcs", "fault_clear_dtcs")}
    rejects = []
    for f in _files(base):
        try:
            root = json.loads(f["body"])
        except ValueError:
            rejects.append((f["file_name"], None, "file", "not_json"))
            continue
        if not isinstance(root, list):
            rejects.append((f["file_name"], None, "file", "not_array"))
            continue
        for pos, d in enumerate(root):
            if not isinstance(d, dict):
                continue
            page, method, action = _req(d, "page"), _req(d, "dllCallMethod"), _req(d, "action")
            vin = _text(d.get("vin"))
            p = _payload(d)
            routes = []
            if page == "/vechile-summary":
                routes.append("summary_requests")
                if method == "ECU coordinates":
                    routes.append("ecu_coordinates")
                if method == "DTC list":
                    routes.append("summary_dtcs")
            if page == "/fault-management":
                routes.append("fault_requests")
                routes.append("fault_scan_dtcs" if action == "scan ECU" else "fault_clear_dtcs")
            for r in routes:
                reason = None
                if vin is None:
                    reason = "null_vin"
                elif r == "ecu_coordinates" and not isinstance(p, dict):
                    reason = "bad_payload"
                elif r == "ecu_coordinates" and any(
                    p.get(k) is not None and (isinstance(p.get(k), bool) or not isinstance(p.get(k), int))
                    for k in INTS
                ):
                    reason = "bad_type"
                elif r.endswith("dtcs") and not isinstance(p, list):
                    reason = "bad_payload"
                if reason:
                    rejects.append((f["file_name"], pos, r, reason))
                    continue
                if r.endswith("requests"):
                    rows[r].append((vin, _req(d, "ecuName")))
                elif r == "ecu_coordinates":
                    rows[r].append((vin, p.get("ecuName"), p.get("directionX")))
                else:
                    for e in p:
                        e = e if isinstance(e, dict) else {}
                        rows[r].append((vin, _text(e.get("ecuName")), _text(e.get("diagnosticTroubleCode"))))
    return rows, rejects


@pytest.fixture(scope="module")
def model(sf_odd):
    return _model(sf_odd)


@pytest.mark.parametrize("name", ["summary_requests", "fault_requests"])
def test_base_routes(spark, sf_odd, model, name):
    got = Counter((r.vin, r.request_ecuName) for r in getattr(plans, name)(spark, sf_odd).collect())
    assert got == Counter(model[0][name])


def test_coordinates(spark, sf_odd, model):
    df = plans.ecu_coordinates(spark, sf_odd)
    got = Counter((r.vin, r.response_data_data_ecuName, r.response_data_data_directionX) for r in df.collect())
    assert got == Counter(model[0]["ecu_coordinates"])


@pytest.mark.parametrize("name", ["summary_dtcs", "fault_scan_dtcs", "fault_clear_dtcs"])
def test_code_routes(spark, sf_odd, model, name):
    got = Counter((r.vin, r.ecuName, r.diagnosticTroubleCode)
                  for r in getattr(plans, name)(spark, sf_odd).collect())
    assert got == Counter(model[0][name])


def test_rejects(spark, sf_odd, model):
    got = Counter(tuple(r) for r in plans.diag_rejects(spark, sf_odd).collect())
    assert got == Counter(model[1])


def test_load_counts_equal_routes(spark, sf_odd, model):
    counts = {r.target: r.rows for r in plans.diag_load(spark, sf_odd).collect()}
    assert counts["vechicle_summary_response_dtclist"] == len(model[0]["summary_dtcs"])
    assert counts["fault_management_clear_dtc"] == len(model[0]["fault_clear_dtcs"])
    assert counts["rejects"] == len(model[1])
    assert len(counts) == 7


def test_flatten_against_python(spark, sf_odd):
    got = Counter(tuple(r) for r in plans.diag_flatten(spark, sf_odd).collect())
    want = Counter()
    for f in _files(sf_odd):
        for leaf in flatten_array_text(f["body"]):
            want[(f["file_name"], leaf["position"], leaf["path"], leaf["value"])] += 1
    assert got == want


def test_flatten_keeps_written_numbers_and_empty_containers():
    # Made-up document for the test.
    text = '[{"a": {"b": 10.0, "c": [], "d": {}}, "e": [1, null, true], "f": "x"}, 5]'
    leaves = [(x["position"], x["path"], x["value"]) for x in flatten_array_text(text)]
    assert leaves == [
        (0, "a_b", "10.0"), (0, "a_c", "[]"), (0, "a_d", "{}"),
        (0, "e_0", "1"), (0, "e_1", None), (0, "e_2", "true"), (0, "f", "x"),
    ]


def test_inventory_counts_documents(spark, sf_odd):
    inv = {r.file_name: r for r in plans.diag_file_inventory(spark, sf_odd).collect()}
    for f in _files(sf_odd):
        r = inv[f["file_name"]]
        try:
            root = json.loads(f["body"])
        except ValueError:
            assert r.root == "invalid"
            continue
        if isinstance(root, list):
            assert r.root == "array" and r.documents == len(root)
            distinct = {json.dumps(d, sort_keys=True) for d in root}
            assert r.distinct_documents == len(distinct)
        else:
            assert r.root == {dict: "object", str: "string", type(None): "null"}.get(type(root), r.root)
            assert r.documents is None


def test_dtc_frequency_against_python(spark, sf_odd, model):
    rows = [x for x in model[0]["summary_dtcs"] + model[0]["fault_scan_dtcs"] if x[2] is not None]
    want = Counter(x[2] for x in rows)
    got = Counter()
    for r in plans.dtc_frequency(spark, sf_odd).collect():
        got[r.diagnosticTroubleCode] += r.reports
    assert got == want


def test_cleared_codes_blocked_equals_plain(spark, sf_odd):
    from fleetspark.operators import diagnostics as dg

    f = plans.fields(spark, sf_odd)
    plain = dg.cleared_codes(f, block_ticks=None)
    blocked = dg.cleared_codes(f, block_ticks=2)
    assert plain.count() > 0
    assert plain.exceptAll(blocked).count() == 0 and blocked.exceptAll(plain).count() == 0


def test_cleared_codes_against_python(spark, sf_odd):
    import datetime as dt

    def when(text):
        try:
            return dt.datetime.strptime(text, "%m/%d/%Y, %I:%M:%S %p")
        except (TypeError, ValueError):
            return None

    docs = [(f, p, d) for f, p, d in _docs(sf_odd)
            if isinstance(d, dict) and _req(d, "page") == "/fault-management" and d.get("vin") is not None]
    groups = {}
    for f, p, d in docs:
        groups.setdefault((_text(d["vin"]), _req(d, "ecuName")), []).append((when(d.get("createAt")), f, p, d))
    want = set()
    for (vin, ecu), items in groups.items():
        items.sort(key=lambda x: (x[0] is not None, x[0] or dt.datetime.min, x[1], x[2]))
        for (t1, _, _, s), (t2, _, _, c) in zip(items, items[1:]):
            if _req(s, "action") == "scan ECU" and _req(c, "action") != "scan ECU" and isinstance(_payload(c), list):
                before = {e.get("diagnosticTroubleCode") for e in (_payload(s) or []) if isinstance(e, dict)}
                after = {e.get("diagnosticTroubleCode") for e in _payload(c) if isinstance(e, dict)}
                for code in before - after - {None}:
                    want.add((vin, ecu, code, t1, t2))
    got = {tuple(r) for r in plans.cleared_dtcs(spark, sf_odd).collect()}
    assert got == want
