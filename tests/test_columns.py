"""Schema helpers, file sources and sinks on small inputs built by the tests."""

from __future__ import annotations

import json

from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetspark.operators import columns
from fleetspark.sources import files, sinks
from fleetspark.functions.time import parse_http_date, previous_day

SCHEMA = T.StructType([
    T.StructField("vin", T.StringType(), False),
    T.StructField("status", T.IntegerType()),
    T.StructField("note", T.StringType()),
])


def test_conform_and_validate(spark):
    df = spark.createDataFrame([("V1", "200", "x"), (None, "200", "y"), ("V3", "abc", None)],
                               "vin string, status string, extra string")
    valid, rejected = columns.validate(df, SCHEMA)
    assert [tuple(r) for r in valid.collect()] == [("V1", 200, None)]
    assert sorted(r.reason for r in rejected.collect()) == ["bad_type_status", "null_vin"]
    assert columns.conform(df, SCHEMA).columns == ["vin", "status", "note"]


def test_type_telemetry_by_position(spark):
    raw = spark.createDataFrame(
        [("2024-01-01", "0.1", "0.2", "9.8", "0.0", "0.0", "1.5", "7", "3", "-4", "72.9", "Rain")],
        ",".join(f"c{i} string" for i in range(12)),
    )
    row = columns.type_telemetry(raw).first()
    assert (row.trip, row.timestamp, row.steering_angle, row.speed, row.weather, row.gyro_z) == (
        7, 3, -4, 72, "Rain", 1.5)


def test_fill_and_union(spark):
    a = spark.createDataFrame([(None, float("nan"), None)], "a bigint, b double, s string")
    filled = columns.fill_numeric_nulls(a).first()
    assert (filled.a, filled.b, filled.s) == (0, 0.0, None)
    b = spark.createDataFrame([(1,)], "a bigint")
    assert columns.union_all(a, b, b).count() == 3


def test_json_logs_and_lines_round_trip(spark, tmp_path):
    # Made-up log lines for the test.
    folder = tmp_path / "logs" / "node-01" / "authService"
    folder.mkdir(parents=True)
    good = {"@timestamp": "2024-01-01T00:00:00.1Z", "@version": "1", "message": "m",
            "logger_name": "l", "thread_name": "t", "level": "INFO", "level_value": 20000}
    (folder / "authService.log").write_text(json.dumps(good) + "\n" + json.dumps(good) + "\nnot json\n")
    (folder / "authService copy.log").write_text(json.dumps(good) + "\n")
    (folder / "notes.txt").write_text("ignored\n")
    logs = files.read_json_logs(spark, str(folder))
    assert logs.count() == 4
    bad = logs.where(F.col("_corrupt_record").isNotNull()).select("message", "_corrupt_record")
    assert [r._corrupt_record for r in bad.collect()] == ["not json"]
    lines = files.read_log_lines(spark, str(tmp_path / "logs"))
    assert sorted(r.line_no for r in lines.collect()) == [1, 1, 2, 3]


def test_documents_listing_and_csv(spark, tmp_path):
    # Made-up export and listing content for the test.
    (tmp_path / "a.json").write_text(json.dumps([{"vin": "V1"}, {"vin": "V2"}]))
    (tmp_path / "sub").mkdir()
    (tmp_path / "sub" / "b.json").write_text(json.dumps({"k": 1}) + "\n")
    (tmp_path / "sub" / "c.JSON").write_text("{}\n")
    docs = files.read_json_documents(spark, str(tmp_path / "a.json"))
    assert docs.count() == 2
    listing = files.list_objects(spark, str(tmp_path))
    assert listing.count() == 3 and listing.columns == ["path", "modificationTime", "length"]
    # a.json holds an array of two objects and sub/b.json one; c.JSON is not matched.
    assert files.read_json_objects(spark, str(tmp_path)).count() == 3
    (tmp_path / "s.csv").write_text("trip,bucket,Score\n1,0,81.5\n")
    assert files.read_csv(spark, str(tmp_path / "s.csv")).first().Score == 81.5


def test_seed_or_append_grows(spark, tmp_path):
    seed = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, name string")
    new = spark.createDataFrame([(3, "c")], "id bigint, name string")
    path = str(tmp_path / "users")
    counts = [sinks.seed_or_append(spark, seed, new, path).count() for _ in range(3)]
    assert counts == [2, 3, 4]


def test_json_export_keeps_nulls(spark, tmp_path):
    df = spark.createDataFrame([(1, None)], "a bigint, b string")
    sinks.write_json(df, str(tmp_path / "out"))
    text = "".join(p.read_text() for p in (tmp_path / "out").glob("part-*"))
    assert '"b":null' in text


def test_http_date_and_previous_day(spark):
    row = spark.createDataFrame([("Tue, 16 Jan 2024 08:04:11 GMT",)], "t string").select(
        F.unix_timestamp(parse_http_date(F.col("t"))).alias("u"),
        previous_day(F.lit("2024-03-01").cast("date")).alias("d"),
    ).first()
    assert row.u == 1705392251
    assert str(row.d) == "2024-02-29"


def test_write_objects_and_read_text(spark, tmp_path):
    df = spark.createDataFrame([(1, "a"), (2, None)], "id bigint, name string")
    target = f"file://{tmp_path}/bucket/users"
    sinks.write_objects(df, target, fmt="json", mode="overwrite")
    assert sorted(tuple(r) for r in spark.read.schema("id bigint, name string").json(target).collect()) == [
        (1, "a"), (2, None)]
    (tmp_path / "notes.txt").write_text("  first line \n\tsecond\n")
    lines = files.read_text(spark, str(tmp_path / "notes.txt"))
    assert [r.text for r in lines.collect()] == ["first line", "second"]
    whole = files.read_text(spark, str(tmp_path / "notes.txt"), whole=True)
    assert [r.text for r in whole.collect()] == ["first line \n\tsecond"]
