"""Service-log parsing, masking and aggregates."""

from __future__ import annotations

import json
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetspark.operators import logs as lg
from fleetspark.plans import logs as plans
from fleetspark.plans import logs_sql as sql

from oracle import assert_same, duck

CASES = [
    ("log_lines_text", plans.log_lines_text, sql.LOG_LINES_TEXT_SQL),
    ("service_log_rejects", plans.service_log_rejects, sql.SERVICE_LOG_REJECTS_SQL),
    ("log_level_counts", plans.log_level_counts, sql.LOG_LEVEL_COUNTS_SQL),
    ("service_error_rate", plans.service_error_rate, sql.SERVICE_ERROR_RATE_SQL),
    ("endpoint_latency", plans.endpoint_latency, sql.ENDPOINT_LATENCY_SQL),
    ("service_startups", plans.service_startups, sql.SERVICE_STARTUPS_SQL),
    ("log_time_normalize", plans.log_time_normalize, sql.LOG_TIME_NORMALIZE_SQL),
]


@pytest.mark.parametrize("name,job,statement", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_odd, name, job, statement):
    assert_same(job(spark, sf_odd), duck(sf_odd), statement)


def test_load_keeps_every_well_formed_line(spark, sf_odd):
    lines = pq.read_table(os.path.join(sf_odd, "service_logs.parquet")).to_pylist()
    want = Counter()
    for r in lines:
        text = r["line"].strip()
        if not text:
            continue
        try:
            obj = json.loads(text)
        except ValueError:
            continue
        if isinstance(obj, dict):
            want[(r["file_path"], r["line_no"], obj.get("message"), obj.get("@timestamp"))] += 1
    df = plans.service_log_load(spark, sf_odd)
    assert df.columns == ["file_path", "line_no", "timestamp", "version", "message",
                          "logger_name", "thread_name", "level", "level_value"]
    got = Counter((r.file_path, r.line_no, r.message, r.timestamp) for r in df.collect())
    assert got == want


def test_masking(spark):
    # Made-up log messages for the test.
    rows = [("mail ana.maria+x@mail.example.com now",), ("tok eyJhbGci.abc-_x9 end",),
            ("José.Ñú@dominio.es y x@nodot",), ("keyJabc stays",)]
    out = spark.createDataFrame(rows, "m string").select(lg.mask(F.col("m")).alias("m"))
    once = [r.m for r in out.collect()]
    assert once == ["mail <email> now", "tok <token> end", "<email> y x@nodot", "keyJabc stays"]
    twice = [r.m for r in out.select(lg.mask(F.col("m")).alias("m")).collect()]
    assert twice == once


def test_iso_times_with_offsets(spark):
    rows = [("2024-01-03T08:45:01.9+05:30",), ("2024-01-03T03:15:01.900Z",),
            ("2024-01-03T03:15:01.123456789Z",), ("2024-01-03 03:15:01Z",), (None,)]
    from fleetspark.functions.time import iso_offset_minutes, parse_iso_instant
    out = spark.createDataFrame(rows, "t string").select(
        F.unix_micros(parse_iso_instant(F.col("t"))).alias("u"), iso_offset_minutes(F.col("t")).alias("o")
    ).collect()
    assert out[0].u == out[1].u and out[0].o == 330 and out[1].o == 0
    assert out[2].u == out[1].u - 900000 + 123456
    assert out[3].u is None and out[3].o is None and out[4].u is None


def test_white_space_is_trimmed_at_both_ends_only(spark):
    # Made-up bytes; some are not UTF-8.
    spaces = "\t\r\n\x0b\x85\xa0\u1680\u2003\u2028\u202f\u3000 ".encode()
    texts = [b"", spaces, spaces + b"a \n b" + spaces, b"\x00a\xef\xbb\xbf ", b" a\xff b\xed\xa0\x80 ", None]
    rows = spark.createDataFrame([(i, t and bytearray(t)) for i, t in enumerate(texts)], "i int, b binary")
    trimmed = lg.trim_white(F.col("b").cast("string"))
    assert [r[0] for r in rows.orderBy("i").select(trimmed).collect()] == ["", "", "a \n b", "\x00a\ufeff", "a\ufffd b\ufffd", None]


def test_requests_are_paired_without_parsing_lines_again(spark):
    # Made-up lines; the last request is written with escapes, and one line has no time.
    def line(at: str, message: str) -> str:
        return json.dumps({"@timestamp": at, "message": message, "thread_name": None})

    lines = [
        line("2024-01-01T00:00:01Z", "Request received: GET /a"), line("2024-01-01T00:00:03Z", "Time Taken : 2000 ms for /a"),
        line("2024-01-01T00:00:09Z", "Request received: PUT /b").replace("Request", "\\u0052equest"),
        line("soon", "Request received: GET /c"), line("2024-01-01T00:00:09Z", "Time Taken : " + "9" * 30 + " ms for /d"),
        "Request received: GET /e", "", None]
    table = spark.createDataFrame([("logs/n/s/a.log", i, x) for i, x in enumerate(lines)], "file_path string, line_no int, line string")
    pairs = lg.request_pairs(lg.parse_lines(table))
    assert "parseJson" not in pairs._jdf.queryExecution().optimizedPlan().toString()
    assert {(r.endpoint, r.method, r.time_taken_ms, r.line_no) for r in pairs.collect()} == {
        ("/a", "GET", 2000, 0), ("/b", "PUT", None, 2), ("/d", None, None, 4)}


def test_column_name_collision_is_refused(spark):
    df = spark.createDataFrame([(1, 2)], "`@a` int, a int")
    with pytest.raises(ValueError):
        lg.clean_column_names(df)
