"""Exactly the valid JSON values, numbers and times are read; state tables and cursors stay right across runs.

All documents, lines and records here are made up for the tests.
"""

from __future__ import annotations

import json
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetspark.functions.text import parse_decimal_text, parse_whole_text
from fleetspark.functions.time import parse_wall_clock
from fleetspark.operators import diagnostics as dg
from fleetspark.operators import logs as lg
from fleetspark.plans import diagnostics as jobs
from fleetspark.sources import jdbc
from fleetspark.sources.sinks import StateTable

FILES = "file_name string, modified_at timestamp, body string"


def files(spark, *bodies: str):
    return spark.createDataFrame([(f"f{i}", None, b) for i, b in enumerate(bodies)], FILES)


def test_file_bodies(spark):
    bodies = ["\n" * 70 + '[{"a": 1}]', "[1, 2] garbage", '[{"a": 1, "a": 2}]', " {} ", "7", "", "[1],[2]", "[NaN]", '"x"', "null", "[] ", "tru"]
    kinds = ["array", "invalid", "array", "object", "number", "invalid", "invalid", "invalid", "string", "null", "array", "invalid"]
    rows = {r.file_name: (r.root_kind, r.n) for r in dg.parse_files(files(spark, *bodies)).select("file_name", "root_kind", F.size("elements").alias("n")).collect()}
    assert [rows[f"f{i}"][0] for i in range(len(bodies))] == kinds
    assert (rows["f0"][1], rows["f2"][1], rows["f10"][1]) == (1, 1, 0)
    docs = dg.documents(files(spark, bodies[2])).select(F.try_variant_get("doc", "$.a", "int")).collect()
    assert [r[0] for r in docs] == [2]  # the last of repeated keys counts


def test_a_body_beyond_the_size_of_a_variant(spark):
    one = spark.createDataFrame([("big", None)], "file_name string, modified_at timestamp")
    doc = F.concat(F.lit('{"vin": "'), F.repeat(F.lit("x"), 10 << 20), F.lit('"},'))
    body = F.concat(F.lit("["), F.repeat(doc, 14), F.lit('{"vin": "y"}]'))
    docs = dg.documents(one.withColumn("body", body)).select("position", F.length(F.try_variant_get("doc", "$.vin", "string")).alias("n"))
    assert sorted((r.position, r.n) for r in docs.collect()) == [*((i, 10 << 20) for i in range(14)), (14, 1)]


def test_repeated_keys_give_leaves_each(spark):
    leaves = jobs.diag_flatten_frame(files(spark, '[{"a": 1.50, "a": null}]', "[1] x", "{}")).collect()
    assert sorted((r.path, r.value or "") for r in leaves) == [("a", ""), ("a", "1.50")]


def test_log_lines(spark):
    lines = ['{"message":"a"}', '{"message":"a"} tail', "123 abc", " 123 ", "", "[1]", '{"message"']
    table = spark.createDataFrame([("logs/n/s/s.log", i, x) for i, x in enumerate(lines)], "file_path string, line_no int, line string")
    got = {r.line_no: r.reason for r in lg.parse_lines(table).collect()}
    assert got == {0: None, 1: "not_json", 2: "not_json", 3: "not_object", 4: None, 5: "not_object", 6: "not_json"}


def records(spark, topic: str, *values: str):
    rows = [(topic, 0, i, datetime(2024, 1, 1), bytearray(v.encode())) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, value binary")


def test_number_text(spark):
    texts = ["\t81.5 ", "n/a", "", "-7.99", ".5", "5.", "1.5d", "+3", "2e-1", "NaN", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", parse_decimal_text("t"), parse_whole_text(F.col("t"))).collect()
    got = {r[0]: (r[1], r[2]) for r in rows}
    want = [(81.5, 81), (None, None), (None, None), (-7.99, -7), (0.5, 0), (5.0, 5), (None, None), (3.0, 3), (0.2, 0), (None, None), (None, None)]
    assert [got[i] for i in range(len(texts))] == want


def test_wall_clock_does_not_depend_on_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([("3/10/2024, 2:30:00 AM",), ("11/3/2024, 1:30:00 AM",), ("soon",)], "t string")
        got = [r[0] for r in df.select(parse_wall_clock("t").cast("string")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == ["2024-03-10 02:30:00", "2024-11-03 01:30:00", None]


def code_list(at: str | None, *codes: str) -> dict:
    return {"vin": "V1", "createAt": at, "request": {"page": dg.SUMMARY_PAGE, "dllCallMethod": dg.DTC_METHOD, "ecuName": "ABS"},
            "response": {"data": {"data": [{"diagnosticTroubleCode": c} for c in codes]}}}


def status(at: str | None, value: str) -> dict:
    return {"vin": "V1", "createAt": at, "request": {"page": dg.SUMMARY_PAGE, "dllCallMethod": dg.COORDINATES_METHOD},
            "response": {"data": {"data": {"id": 1, "ecuName": "ABS", "ecuStatus": value}}}}


def save(spark, folder, name: str, *docs: dict) -> str:
    spark.createDataFrame([(name, None, json.dumps(docs))], FILES).write.parquet(f"{folder}/{name}/diag_files.parquet")
    return f"{folder}/{name}"


def test_current_codes_over_several_runs(spark, tmp_path):
    state = str(tmp_path / "state")
    runs = [("a", code_list("1/2/2024, 8:00:00 AM", "P1", "P2")), ("b", code_list("1/3/2024, 8:00:00 AM")),
            ("c", code_list("1/2/2024, 9:00:00 AM", "P9")), ("d", code_list("1/3/2024, 8:00:00 AM", "P3")), ("e", code_list(None, "P8"))]
    seen = []
    for name, doc in runs:
        out = jobs.vehicle_dtc_current(spark, save(spark, tmp_path, name, doc), state)
        seen.append(sorted(r.diagnosticTroubleCode for r in out.collect()))
    # An empty list clears; older lists change nothing; at equal times the later file name wins.
    assert seen == [["P1", "P2"], [], [], ["P3"], ["P3"]]


def test_ecu_status_over_several_runs(spark, tmp_path):
    state = str(tmp_path / "state")
    seen = []
    for name, doc in [("a", status(None, "x")), ("b", status("unreadable", "y")), ("c", status("1/3/2024, 8:00:00 AM", "z")), ("d", status(None, "w"))]:
        out = jobs.ecu_status_latest(spark, save(spark, tmp_path, name, doc), state).collect()
        seen.append([(r.vin, r.ecuName, r.ecuStatus) for r in out])
    assert seen == [[("V1", "ABS", s)] for s in ("x", "y", "z", "z")]


def test_interrupted_versions_are_not_read(spark, tmp_path):
    table = StateTable(spark, str(tmp_path / "state"))
    assert table.read() is None
    table.upsert_rows(spark.createDataFrame([(1, 5)], "k int, at int"), ["k"], F.col("at"))
    (tmp_path / "state" / "version=1").mkdir()
    assert [tuple(r) for r in table.read().collect()] == [(1, 5)]
    table.upsert_rows(spark.createDataFrame([(1, 6)], "k int, at int"), ["k"], F.col("at"))
    assert [tuple(r) for r in table.read().collect()] == [(1, 6)]


def test_jdbc_text(spark):
    assert [f.name for f in T._parse_datatype_string(jdbc.LOG_TABLE_TYPES).fields] == ["timestamp", "version", "logger_name", "thread_name", "level", "level_value"]
    new = lambda after, upto: jdbc.new_rows_sql("t", "c", after, upto)
    assert new(None, 5) == "(SELECT * FROM t WHERE c <= 5) new_rows"
    assert new(2, 5) == "(SELECT * FROM t WHERE c <= 5 AND c > 2) new_rows"
    assert new(None, None) == "(SELECT * FROM t WHERE 1 = 0) new_rows"
    assert new(date(2024, 1, 2), datetime(2024, 1, 3, 4)) == "(SELECT * FROM t WHERE c <= TIMESTAMP '2024-01-03 04:00:00' AND c > DATE '2024-01-02') new_rows"
    assert new("a'b", "c") == "(SELECT * FROM t WHERE c <= 'c' AND c > 'a''b') new_rows"
    with pytest.raises(TypeError):
        new(True, 5)


def test_requests_are_paired_by_their_duration(spark):
    def line(second: float, message: str, thread: str = "t1") -> str:
        return json.dumps({"@timestamp": f"2024-01-01T00:00:{second:06.3f}Z", "message": message, "thread_name": thread})

    got, took = "Request received: GET /a", "Time Taken : {} ms for /a".format
    lines = [line(1, got), line(2, got, "t2"), line(4, took(2000), "t2"), line(9, took(8000)), line(20, got), line(50, took(3))]
    table = spark.createDataFrame(
        [(f"logs/n/s/{f}.log", i, x) for f in ("s", "s copy") for i, x in enumerate(lines)], "file_path string, line_no int, line string")
    pairs = lg.request_pairs(lg.parse_lines(table)).collect()
    second = lambda t: t and t.timestamp() % 60
    assert sorted((second(r.requested_at) or -1, second(r.completed_at) or -1, r.elapsed_ms) for r in pairs if r.requested_at and r.completed_at) == [(1, 9, 8000), (2, 4, 2000)]
    assert [second(r.requested_at) for r in pairs if not r.completed_at] == [20]
    assert [second(r.completed_at) for r in pairs if not r.requested_at] == [50]
