"""Topic decoding and streaming jobs, checked against a plain-Python model of the record rules."""

from __future__ import annotations

import json
import math
import os
import tempfile
from collections import Counter
from decimal import Decimal, InvalidOperation

import pyarrow as pa
import pyarrow.parquet as pq
from fleetspark.plans import streams
from fleetspark.streaming import jobs

WIRE = ["accelX", "accelY", "accelZ", "gyroX", "gyroY", "gyroZ", "Trip", "timestamp",
        "Steering angle", "Speed", "Weather"]


def _num(v, integer):
    if isinstance(v, bool) or v is None or isinstance(v, (dict, list)):
        return None
    if isinstance(v, str):
        try:
            d = Decimal(v.strip())
        except InvalidOperation:
            return None
        if integer:
            return None if not d.is_finite() else int(d)
        return float(d)
    return int(Decimal(str(v))) if integer else float(v)


def _decode(value: bytes | None):
    if value is None:
        return None
    try:
        obj = json.loads(value.decode("utf-8"))
    except (ValueError, UnicodeDecodeError):
        return None
    if not isinstance(obj, dict) or any(k not in obj for k in WIRE):
        return None
    w = obj["Weather"]
    return dict(
        trip=_num(obj["Trip"], True), timestamp=_num(obj["timestamp"], True),
        speed=_num(obj["Speed"], True), steering_angle=_num(obj["Steering angle"], True),
        weather=w if (w is None or isinstance(w, str)) else json.dumps(w),
        gyro_z=_num(obj["gyroZ"], False),
    )


def _records(base):
    return pq.read_table(os.path.join(base, "topic_records.parquet")).to_pylist()


def _accepted(base):
    out = []
    for r in _records(base):
        if r["topic"] != "vehicle-telemetry":
            continue
        d = _decode(r["value"])
        if d is not None:
            out.append({**d, "partition": r["partition"], "offset": r["offset"], "record_time": r["timestamp"]})
    return out


def test_ingest_types_fields_like_python(spark, sf_odd):
    got = Counter((r.partition, r.offset, r.trip, r.timestamp, r.speed, r.steering_angle, r.weather)
                  for r in streams.telemetry_topic_ingest(spark, sf_odd).collect())
    want = Counter((d["partition"], d["offset"], d["trip"], d["timestamp"], d["speed"],
                    d["steering_angle"], d["weather"]) for d in _accepted(sf_odd))
    assert got == want


def _grade_model(base):
    """Sequential per-trip grading features with late records, as a reference."""
    recs = sorted(_accepted(base), key=lambda d: (d["record_time"], d["partition"], d["offset"]))
    state, out = {}, {}
    for d in recs:
        st = state.get(d["trip"])
        t = d["timestamp"]
        if t is None or (st is not None and t <= st["tick"]):
            out[(d["partition"], d["offset"])] = (True, None, None, None)
            continue
        speed, steer = d["speed"], d["steering_angle"]
        if st is None:
            acc, jerk, sv = 0.0, 0.0, 0
        else:
            acc = 0.0 if speed is None or st["speed"] is None else (speed - st["speed"]) / 2
            jerk = acc - st["acc"]
            sv = (speed or 0) - (st["speed"] or 0)
        state[d["trip"]] = dict(tick=t, speed=speed, acc=acc, steer=steer)
        out[(d["partition"], d["offset"])] = (False, acc, jerk, sv)
    return out


def test_stream_grading_matches_sequential_model(spark, sf_odd):
    got = {(r.partition, r.offset): (r.late, r.acceleration, r.jerk, r.speed_variation)
           for r in streams.stream_driving_events(spark, sf_odd).collect()}
    assert got == _grade_model(sf_odd)


def _chunked_source(base, parts=4):
    """Write the records as several files in record order (input built for the test)."""
    table = pq.read_table(os.path.join(base, "topic_records.parquet"))
    rows = sorted(table.to_pylist(), key=lambda r: (r["timestamp"], r["partition"], r["offset"]))
    size = math.ceil(len(rows) / parts)
    chunks = [rows[i:i + size] for i in range(0, len(rows), size)]
    folder = tempfile.mkdtemp(prefix="topic-chunks-")
    paths = []
    for i, chunk in enumerate(chunks):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(pa.Table.from_pylist(chunk, schema=table.schema), path)
        paths.append(path)
    return paths


def _run_in_two_sessions(spark, paths, job, *outputs):
    """Run a stream over the first half of the files, stop, add the rest, resume from the checkpoint."""
    src = tempfile.mkdtemp(prefix="topic-src-")
    out = tempfile.mkdtemp(prefix="topic-out-")
    half = len(paths) // 2
    for p in paths[:half]:
        os.link(p, os.path.join(src, os.path.basename(p)))
    sinks = [os.path.join(out, o) for o in outputs]
    checkpoint = os.path.join(out, "_checkpoint")
    stream = jobs.file_stream(spark, src, max_files=1)
    jobs.run(job(stream, *sinks, checkpoint))
    for p in paths[half:]:
        os.link(p, os.path.join(src, os.path.basename(p)))
    stream = jobs.file_stream(spark, src, max_files=1)
    jobs.run(job(stream, *sinks, checkpoint))
    return sinks


def test_grading_resumes_from_checkpoint(spark, sf_odd):
    paths = _chunked_source(sf_odd)
    (sink,) = _run_in_two_sessions(spark, paths, jobs.stream_driving_events, "graded")
    got = {(r.partition, r.offset): (r.late, r.acceleration, r.jerk, r.speed_variation)
           for r in spark.read.parquet(sink).collect()}
    assert got == _grade_model(sf_odd)


def test_dedup_state_covers_the_ticks_of_its_own_records_only(spark, tmp_path):
    """One entry per trip and 4,096 ticks, however many batches there were."""
    def record(i: int, trip: int | None, tick: int | None) -> tuple:
        wire = dict.fromkeys(["accelX", "accelY", "accelZ", "gyroX", "gyroY", "gyroZ", "Steering angle", "Speed", "Weather"])
        return "vehicle-telemetry", 0, i, i, json.dumps(wire | {"Trip": trip, "timestamp": tick, "Speed": (1 << 60) + i}).encode()

    source = tmp_path / "in"
    batches = [[(1, 5), (1, 5), (1, -3), (1, 4096)], [(1, 5), (None, 5), (1, None)], [(1, -3), (None, 5), (1, None), (2, 5)]]
    for n, keys in enumerate(batches):
        rows = [record(10 * n + i, *k) for i, k in enumerate(keys)]
        spark.createDataFrame(rows, "topic string, partition int, offset long, at long, value binary").selectExpr(
            "topic", "partition", "offset", "timestamp_seconds(at) as timestamp", "value").coalesce(1).write.mode("append").parquet(str(source))
        stream = jobs.file_stream(spark, str(source))
        query = jobs.dedup_stream(stream, str(tmp_path / "out"), str(tmp_path / "checkpoint"))
        jobs.run(query)
    got = spark.read.parquet(str(tmp_path / "out")).collect()
    assert sorted(r.offset for r in got) == [0, 2, 3, 11, 12, 21, 22, 23]
    assert all(r.speed == (1 << 60) + r.offset for r in got)
    assert [o.numRowsTotal for o in query.lastProgress.stateOperators] == [4]


def test_message_rows_replayed_batch_leaves_no_duplicates(spark, sf_odd):
    paths = _chunked_source(sf_odd)
    (table,) = _run_in_two_sessions(spark, paths, jobs.ingest_messages, "rows")
    rows = jobs.read_batches(spark, table, "partition int, offset bigint, id bigint, name string")
    keys = [(r.partition, r.offset) for r in rows.collect()]
    assert len(keys) == len(set(keys))
    assert len(keys) == streams.message_rows_ingest(spark, sf_odd).count()


def test_extract_messages_like_python(spark, sf_odd):
    want = {}
    for r in _records(sf_odd):
        if r["topic"] != "vehicle-messages":
            continue
        try:
            obj = json.loads(r["value"].decode("utf-8"))
        except (ValueError, UnicodeDecodeError, AttributeError):
            obj = None
        m = obj.get("message") if isinstance(obj, dict) else None
        if isinstance(m, (dict, list)):
            m = json.dumps(m, separators=(",", ":"), ensure_ascii=False)
        elif isinstance(m, bool):
            m = "true" if m else "false"
        elif m is not None and not isinstance(m, str):
            m = json.dumps(m)
        want[(r["partition"], r["offset"])] = m
    got = {(r.partition, r.offset): r.message for r in streams.message_extract(spark, sf_odd).collect()}
    assert got == want
