"""Streaming jobs run over the stored tables.

Each job reads its table through Spark's file-stream source, runs with
``availableNow`` (everything present, then stop), and returns the sink's
content as written.  Checkpoints and sinks live in a fresh folder below
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.operators import can as can_ops
from fleetspark.operators import diagnostics as dg
from fleetspark.plans.can import can_signal_catalog
from fleetspark.streaming import jobs
from fleetspark.tables import read_table, run_dir, table_path

TELEMETRY_SCHEMA = (
    "partition int, offset bigint, trip bigint, timestamp bigint, speed bigint, steering_angle bigint, "
    "weather string, accel_x double, accel_y double, accel_z double, gyro_x double, gyro_y double, "
    "gyro_z double"
)


def _stream(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The table as a file stream.

    The path is given as a glob so that the stream source accepts a table
    stored either as one Parquet file or as a folder of part files.
    """
    path = table_path(base_dir, name)
    return jobs.file_stream(spark, path[:-1] + "[" + path[-1] + "]")


def telemetry_topic_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream telemetry records into the telemetry store (rejects quarantined); return the store."""
    out = run_dir(spark, "telemetry_ingest")
    table = os.path.join(out, "telemetry")
    jobs.run(jobs.ingest_telemetry(
        _stream(spark, base_dir, "topic_records"), table, os.path.join(out, "quarantine"),
        os.path.join(out, "_checkpoint"),
    ))
    return jobs.read_batches(spark, table, TELEMETRY_SCHEMA)


def message_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the message field of each message-topic value into a file sink; return it."""
    out = run_dir(spark, "message_extract")
    sink = os.path.join(out, "messages")
    jobs.run(jobs.extract_messages(
        _stream(spark, base_dir, "topic_records"), sink, os.path.join(out, "_checkpoint")
    ))
    return spark.read.schema("partition int, offset bigint, timestamp timestamp, message string").parquet(sink)


def message_rows_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream row objects of message values into a table, one micro-batch at a time; return it."""
    out = run_dir(spark, "message_rows")
    table = os.path.join(out, "message_rows")
    jobs.run(jobs.ingest_messages(
        _stream(spark, base_dir, "topic_records"), table, os.path.join(out, "_checkpoint")
    ))
    return jobs.read_batches(spark, table, "partition int, offset bigint, id bigint, name string")


def telemetry_topic_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream telemetry records keeping each (trip, tick) once across micro-batches; return the kept rows."""
    out = run_dir(spark, "telemetry_dedup")
    sink = os.path.join(out, "telemetry")
    jobs.run(jobs.dedup_stream(
        _stream(spark, base_dir, "topic_records"), sink, os.path.join(out, "_checkpoint"),
    ))
    return spark.read.schema(TELEMETRY_SCHEMA).parquet(sink)


def telemetry_minute_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stateful one-minute statistics per trip; return the current value of every window."""
    out = run_dir(spark, "minute_stats")
    sink = os.path.join(out, "minute_stats")
    jobs.run(jobs.minute_stats_stream(
        _stream(spark, base_dir, "topic_records"), sink, os.path.join(out, "_checkpoint")
    ))
    rows = jobs.read_batches(
        spark, sink,
        "trip bigint, window_start timestamp, samples bigint, avg_speed double, min_speed bigint, "
        "max_speed bigint, batch_id int",
    )
    return jobs.latest_per_key(rows, ["trip", "window_start"])


def stream_driving_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grade telemetry records as they arrive, carrying each trip's last sample; return the graded rows."""
    out = run_dir(spark, "stream_grading")
    sink = os.path.join(out, "graded")
    jobs.run(jobs.stream_driving_events(
        _stream(spark, base_dir, "topic_records"), sink, os.path.join(out, "_checkpoint")
    ))
    return spark.read.parquet(sink).select(
        "partition", "offset", "trip", "timestamp", "late", "acceleration", "jerk",
        "speed_variation", "steering_variation", "overspeed_value", "yaw_rate",
        "hard_braking", "hard_acceleration", "overspeeding", "aggressive_steering",
    )


def can_decode_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decode frames as a stream against the static catalog; return the decoded rows."""
    out = run_dir(spark, "can_stream")
    sink = os.path.join(out, "decoded")
    signals = can_signal_catalog(spark, base_dir)
    jobs.run(jobs.decode_frames(
        _stream(spark, base_dir, "can_frames"), signals, sink, os.path.join(out, "_checkpoint")
    ))
    return spark.read.parquet(sink).select(*can_ops.DECODED_COLUMNS)


def diag_files_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load export files incrementally into the six tables and rejects; return per-table counts."""
    out = run_dir(spark, "diag_stream")
    jobs.run(jobs.ingest_diag_files(
        _stream(spark, base_dir, "diag_files"), out, os.path.join(out, "_checkpoint")
    ))
    empty = read_table(spark, base_dir, "diag_files").limit(0)
    fields = dg.document_fields(dg.documents(empty))
    schemas = {t: dg.route(fields, r).schema for r, t in dg.TARGETS.items()}
    schemas["rejects"] = dg.rejects(empty, fields).schema
    counts = [
        jobs.read_batches(spark, os.path.join(out, t), s).agg(
            F.lit(t).alias("target"), F.count(F.lit(1)).alias("rows")
        )
        for t, s in schemas.items()
    ]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


LOG_TABLE_SCHEMA = (
    "file_path string, line_no int, timestamp string, version string, message string, "
    "logger_name string, thread_name string, level string, level_value int"
)


def log_folder_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load new log lines on a schedule into the log table (rejects quarantined); return the table."""
    out = run_dir(spark, "log_stream")
    table = os.path.join(out, "service_logs")
    jobs.run(jobs.ingest_log_files(
        _stream(spark, base_dir, "service_logs"), table, os.path.join(out, "rejects"),
        os.path.join(out, "_checkpoint"),
    ))
    return jobs.read_batches(spark, table, LOG_TABLE_SCHEMA)


def log_error_alerts_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Errors per service in 5-minute windows, counted by a stateful stream; return the current counts."""
    out = run_dir(spark, "log_alerts")
    sink = os.path.join(out, "alerts")
    jobs.run(jobs.error_alerts_stream(
        _stream(spark, base_dir, "service_logs"), sink, os.path.join(out, "_checkpoint")
    ))
    rows = jobs.read_batches(
        spark, sink,
        "service string, window_start timestamp, window_end timestamp, errors bigint, batch_id int",
    )
    return jobs.latest_per_key(rows, ["service", "window_start"])


def incremental_grading(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Grade the telemetry files added since the last pass over ``state_dir``; return all rows graded so far.

    The checkpoint in ``state_dir`` holds the files taken and the last sample of each
    trip; it moves on once a pass has been written.  Rows are taken by file time and position.  A row
    whose tick is null or not above its trip's highest tick so far is ``late`` and not graded.
    """
    out = state_dir or run_dir(spark, "incremental_grading")
    sink = os.path.join(out, "graded")
    rows = _stream(spark, base_dir, "telemetry").select(
        F.hash("_metadata.file_path").alias("partition"), F.col("_metadata.row_index").alias("offset"),
        F.col("_metadata.file_modification_time").alias("record_time"), "trip", "timestamp", "speed", "steering_angle", "gyro_z")
    graded = jobs.grade_stream(rows)
    jobs.run(jobs.start_available(
        graded.drop("partition", "offset").writeStream.format("parquet").option("path", sink), os.path.join(out, "_checkpoint")))
    return spark.read.schema(graded.drop("partition", "offset").schema).parquet(sink)
