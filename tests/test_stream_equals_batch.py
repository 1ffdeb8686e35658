"""Each streaming job, run over a table, gives the rows of its batch counterpart."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from fleetspark.operators import logs as lg
from fleetspark.plans import can, diagnostics, logs, streams
from fleetspark.streaming import jobs


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_diag_stream_counts_equal_batch_load(spark, sf_odd):
    stream = {r.target: r.rows for r in streams.diag_files_stream(spark, sf_odd).collect()}
    batch = {r.target: r.rows for r in diagnostics.diag_load(spark, sf_odd).collect()}
    assert stream == batch


def test_log_folder_stream_equals_batch_load(spark, sf_odd):
    _same(streams.log_folder_stream(spark, sf_odd), logs.service_log_load(spark, sf_odd))


def test_can_stream_equals_batch_decode(spark, sf_odd):
    _same(streams.can_decode_stream(spark, sf_odd), can.can_decode(spark, sf_odd))


def test_error_alerts_stream_equals_batch(spark, sf_odd):
    parsed = lg.parse_lines(spark.read.parquet(f"{sf_odd}/service_logs.parquet"))
    rows = lg.well_formed(parsed).select(
        lg.service_name("file_path").alias("service"), "level",
        lg.parse_iso_instant(F.col("timestamp")).alias("event_time"),
    ).where((F.col("level") == "ERROR") & F.col("event_time").isNotNull())
    batch = rows.groupBy("service", F.window("event_time", "5 minutes").alias("w")).agg(
        F.count(F.lit(1)).alias("errors")
    ).select("service", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "errors")
    _same(streams.log_error_alerts_stream(spark, sf_odd), batch)


def test_latest_per_key_takes_highest_batch(spark):
    rows = spark.createDataFrame(
        [("a", 1, 0), ("a", 5, 2), ("b", 3, 1)], "k string, v bigint, batch_id int"
    )
    got = Counter(tuple(r) for r in jobs.latest_per_key(rows, ["k"]).collect())
    assert got == Counter([("a", 5), ("b", 3)])


def _split_table(base, table, parts=4, key=None):
    """Write a table as several files (input built for the test)."""
    import math
    import tempfile

    import pyarrow as pa
    import pyarrow.parquet as pq

    t = pq.read_table(f"{base}/{table}.parquet")
    rows = t.to_pylist()
    if key:
        rows.sort(key=key)
    size = math.ceil(len(rows) / parts)
    folder = tempfile.mkdtemp(prefix=f"{table}-parts-")
    paths = []
    for i in range(0, len(rows), size):
        path = f"{folder}/part-{i // size:03d}.parquet"
        pq.write_table(pa.Table.from_pylist(rows[i:i + size], schema=t.schema), path)
        paths.append(path)
    return paths


def _resume(spark, paths, start_job):
    """Run on the first half of the files, stop, add the rest and resume from the checkpoint."""
    import os
    import tempfile

    src = tempfile.mkdtemp(prefix="stream-src-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    checkpoint = os.path.join(out, "_checkpoint")
    half = len(paths) // 2
    for group in (paths[:half], paths[half:]):
        for p in group:
            os.link(p, os.path.join(src, os.path.basename(p)))
        jobs.run(start_job(jobs.file_stream(spark, src, max_files=1), out, checkpoint))
    return out


def test_log_folder_stream_resumes(spark, sf_odd):
    import os

    paths = _split_table(sf_odd, "service_logs")
    out = _resume(spark, paths, lambda s, o, c: jobs.ingest_log_files(
        s, os.path.join(o, "t"), os.path.join(o, "q"), c))
    got = jobs.read_batches(spark, os.path.join(out, "t"), streams.LOG_TABLE_SCHEMA)
    _same(got, logs.service_log_load(spark, sf_odd))


def test_diag_stream_resumes(spark, sf_odd):
    import os

    from fleetspark.operators import diagnostics as dg

    paths = _split_table(sf_odd, "diag_files")
    out = _resume(spark, paths, lambda s, o, c: jobs.ingest_diag_files(s, o, c))
    fields = diagnostics.fields(spark, sf_odd)
    for route, table in dg.TARGETS.items():
        want = dg.route(fields, route)
        got = jobs.read_batches(spark, os.path.join(out, table), want.schema.simpleString()[7:-1].replace(":", " "))
        _same(got, want)
