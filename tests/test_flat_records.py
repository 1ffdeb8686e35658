"""Flat records of nested documents, log lines with odd paths, and array files."""

from __future__ import annotations

import json
import os

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetspark.functions.jsontext import MOST_LEAVES, document_batches
from fleetspark.operators import flat_records as flat
from fleetspark.operators import logs
from fleetspark.plans import diagnostics as diag
from fleetspark.sources.files import read_json_documents


def test_records_equal_the_leaves(spark, sf_odd):
    leaves: dict = {}
    for r in diag.diag_flatten_frame(diag.files(spark, sf_odd)).collect():
        leaves.setdefault((r.file_name, r.position), []).append((r.path, r.value))
    whole = {k: dict(sorted(v)) for k, v in leaves.items() if len(dict(v)) == len(v)}
    records = diag.diag_flat_records(spark, sf_odd)
    got = {(r.file_name, r.position): r.fields for r in records.collect()}
    assert {k: v for k, v in got.items() if v} == whole
    assert records.where(F.map_keys("fields") != F.array_sort(F.map_keys("fields"))).count() == 0


def test_colliding_and_empty_documents(spark, tmp_path):
    body = '[{"a": {"b": 1.50, "B": null}, "c": []}, {"a_b": 1, "a": {"b": 2}}, {}, 7, {"new": "x"}]'
    files = spark.createDataFrame([("f", body), ("g", "{}"), ("h", None)], "file_name string, body string")
    docs = flat.flat_documents(files)
    records = flat.flat_records(docs)
    assert {r.position: r.fields for r in records.collect()} == {0: {"a_B": None, "a_b": "1.50", "c": "[]"}, 2: {}, 4: {"new": "x"}}
    assert [tuple(r) for r in flat.collisions(docs).collect()] == [("f", 1, "a_b")]
    with pytest.raises(Exception, match="paths collide in f 1 a_b"):
        flat.flat_records(docs, strict=True).collect()
    target = os.path.join(tmp_path, "wide")
    flat.write_wide(records, target)
    lines = [json.loads(r.value) for r in spark.read.text(target).collect()]
    assert {r["position"]: r["fields"] for r in lines} == {
        0: {"a_B": None, "a_b": "1.50", "c": "[]", "new": None}, 2: dict.fromkeys(["a_B", "a_b", "c", "new"]),
        4: {"a_B": None, "a_b": None, "c": None, "new": "x"}}
    with pytest.raises(ValueError, match="more than 3"):
        flat.write_wide(records, target, most_paths=3)
    flat.write_wide(records.limit(0), os.path.join(tmp_path, "none"))


def test_files_whose_root_is_no_array_are_refused(spark, tmp_path):
    (tmp_path / "list.json").write_text('[{"a": 1}, {"a": null}]')
    path = str(tmp_path / "list.json")
    assert [r.a for r in read_json_documents(spark, path, "a int").collect()] == [1, None]
    assert read_json_documents(spark, path).count() == 2
    (tmp_path / "object.json").write_text('{"a": 1}')
    for schema in (None, "a int"):
        with pytest.raises(Exception, match="no JSON array"):
            read_json_documents(spark, str(tmp_path / "object.json"), schema).collect()


def test_short_log_paths_and_messages_with_a_line_feed(spark):
    # Log lines made up for the test.
    line = lambda message: json.dumps({"@timestamp": "2024-01-01T00:00:00Z", "message": message, "level": "INFO"})
    rows = [("app.log", line("Time Taken : 5 ms for /a")), ("logs/n/web/web.log", line("Time Taken : 7 ms for /a\n"))]
    lines = spark.createDataFrame(rows, "file_path string, line string")
    calls = logs.calls(logs.distinct_per_service(lines, "message")).collect()
    assert [(r.service, r.endpoint, r.ms) for r in calls] == [(None, "/a", 5)]


def test_documents_leave_python_in_small_batches():
    body = json.dumps([{f"k{i}": i for i in range(1000)}] * 50)
    files = pa.RecordBatch.from_pydict({"file_name": ["a", "b"], "body": [body, body]})
    sizes = [len(b.column(2).flatten()) for b in document_batches(iter([files]))]
    assert sum(sizes) == 100_000
    assert max(sizes) <= MOST_LEAVES
