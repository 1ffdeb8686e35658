"""Structured Streaming jobs: ingestion, stateful grading, deduplication and windowed counts.

Every job reads a stream, writes through a checkpointed sink and can run on
a schedule with ``trigger(availableNow=True)``: it processes what is new
and stops.  Sinks are replay-safe: file sinks commit exactly once through
the checkpoint, and ``foreachBatch`` writers put each micro-batch in its own
``batch_id=<n>`` folder with overwrite, so a batch replayed after a restart
replaces its earlier output instead of duplicating it.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fleetspark.functions.time import parse_iso_instant
from fleetspark.operators import can, topics
from fleetspark.operators import diagnostics as dg
from fleetspark.operators import driving as dv
from fleetspark.operators import logs as lg
from fleetspark.tables import ship_package


def file_stream(
    spark: SparkSession, path: str, fmt: str = "parquet", max_files: int | None = None,
    archive_dir: str | None = None,
) -> DataFrame:
    """A stream of the files under ``path``, with the schema taken from the files present.

    ``archive_dir`` moves each processed file there once its batch commits.
    """
    schema = spark.read.format(fmt).load(path).schema
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if archive_dir:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    return reader.load(path)


def read_topic(
    spark: SparkSession, servers: str, topic: str, starting: str = "earliest", max_offsets: int = 1_000_000
) -> DataFrame:
    """Subscribe to a Kafka topic (needs the Kafka connector on the classpath).

    A micro-batch takes at most ``max_offsets`` records, so a backlog is worked off in bounded steps.
    """
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .option("maxOffsetsPerTrigger", max_offsets)
        .load()
        .withColumn("topic", F.lit(topic))
    )


def publish_topic(df: DataFrame, servers: str, topic: str, checkpoint: str | None = None):
    """Publish ``key``/``value`` records to a Kafka topic, as a batch write or a stream."""
    if df.isStreaming:
        return (
            df.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("topic", topic).option("checkpointLocation", checkpoint).start()
        )
    df.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()
    return None


def run(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish and surface its failure, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")


def start_available(writer, checkpoint: str, once: bool = True) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def batch_folder(path: str, batch_id: int) -> str:
    return os.path.join(path, f"batch_id={batch_id}")


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch to its own folder; a replay of the batch overwrites it."""
    df.write.mode("overwrite").parquet(batch_folder(path, batch_id))


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All committed micro-batches of a ``write_batch`` table (empty when none).

    Only the columns of ``schema`` are returned; name ``batch_id`` in it to
    keep the batch number.
    """
    names = [f.name for f in spark.createDataFrame([], schema).schema.fields]
    try:
        return spark.read.parquet(path).select(*names)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def latest_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of the highest batch per key: the current value of an update-mode aggregate."""
    cols = [c for c in df.columns if c != "batch_id"]
    return df.groupBy(*keys).agg(F.max_by(F.struct(*cols), "batch_id").alias("r")).select("r.*")


# --- ingestion ---------------------------------------------------------------

def ingest_telemetry(
    records: DataFrame, table: str, quarantine: str, checkpoint: str, once: bool = True
) -> StreamingQuery:
    """Type telemetry records and append them to the store; refused records go to quarantine."""

    def load(batch: DataFrame, batch_id: int) -> None:
        decoded = topics.decode_telemetry(batch).persist()
        try:
            write_batch(decoded.where(F.col("reason").isNull()).select(*topics.TYPED_COLUMNS),
                        table, batch_id)
            write_batch(decoded.where(F.col("reason").isNotNull()).select("partition", "offset", "reason"),
                        quarantine, batch_id)
        finally:
            decoded.unpersist()

    return start_available(records.writeStream.foreachBatch(load), checkpoint, once)


def ingest_messages(records: DataFrame, table: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Append the row objects carried in message values, each micro-batch whole."""

    def load(batch: DataFrame, batch_id: int) -> None:
        write_batch(topics.message_rows(batch), table, batch_id)

    return start_available(records.writeStream.foreachBatch(load), checkpoint, once)


def extract_messages(records: DataFrame, sink: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Append (partition, offset, timestamp, message) rows to a file sink (or the console)."""
    out = topics.extract_messages(records)
    if sink == "console":
        return start_available(out.writeStream.format("console").outputMode("append"), checkpoint, once)
    return start_available(out.writeStream.format("parquet").option("path", sink), checkpoint, once)


def decode_frames(
    frames: DataFrame, signals: DataFrame, sink: str, checkpoint: str, once: bool = True
) -> StreamingQuery:
    """Decode CAN frames as they arrive; the signal catalog is a static broadcast dimension."""
    out = can.decode(frames, signals).select(*can.DECODED_COLUMNS)
    return start_available(out.writeStream.format("parquet").option("path", sink), checkpoint, once)


def ingest_log_files(
    lines: DataFrame, table: str, quarantine: str, checkpoint: str, once: bool = True
) -> StreamingQuery:
    """Load new log lines: well-formed rows to the log table, malformed lines to quarantine."""

    def load(batch: DataFrame, batch_id: int) -> None:
        # Stored log lines are small for their length, so a split of a large file holds too many for one task.
        parsed = lg.parse_lines(batch.hint("rebalance")).persist()
        try:
            write_batch(lg.well_formed(parsed), table, batch_id)
            write_batch(lg.rejected(parsed), quarantine, batch_id)
        finally:
            parsed.unpersist()

    return start_available(lines.writeStream.foreachBatch(load), checkpoint, once)


def ingest_diag_files(
    files: DataFrame, target_dir: str, checkpoint: str, once: bool = True
) -> StreamingQuery:
    """Route newly landed export files into the six tables and rejects, per micro-batch."""

    def load(batch: DataFrame, batch_id: int) -> None:
        docs = dg.document_fields(dg.documents(batch)).persist()
        try:
            for r, table in dg.TARGETS.items():
                write_batch(dg.route(docs, r), os.path.join(target_dir, table), batch_id)
            write_batch(dg.rejects(batch, docs), os.path.join(target_dir, "rejects"), batch_id)
        finally:
            docs.unpersist()

    return start_available(files.writeStream.foreachBatch(load), checkpoint, once)


# --- stateful operators ------------------------------------------------------

#: Graded records that leave Python at once.
GRADED_ROWS = 10_000
GRADED_STATE = "last_tick long, last_speed long, last_acc double, last_steer long"
GRADED_FEATURES = (
    "partition int, offset long, trip long, timestamp long, late boolean, acceleration double, "
    "jerk double, speed_variation long, steering_variation long, overspeed_value long, yaw_rate double"
)


def _grade_trip(
    key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState, limit: int = 90, divisor: float = 2.0
) -> Iterator[pd.DataFrame]:
    """Features of one trip's new records, continuing from the trip's stored last sample.

    Records are taken in (record time, partition, offset) order.  A record
    whose tick is null or not above the highest tick taken so far is late:
    it gets null features and leaves the state alone.
    """
    # Only the numbers of a trip are kept whole, not the frames that they come in.
    names = ("record_time", "partition", "offset", "timestamp", "speed", "steering_angle", "gyro_z")
    parts = [[c[n].to_numpy() if i < 3 else c[n].to_numpy(dtype="float64", na_value=np.nan) for i, n in enumerate(names)] for c in chunks]
    columns = dict(zip(names, (np.concatenate(x) for x in zip(*parts))))
    del parts
    order = np.lexsort((columns["offset"], columns["partition"], columns["record_time"]))

    def floats(name: str) -> np.ndarray:
        return columns.pop(name)[order]

    tick, speed, steer, gyro = floats("timestamp"), floats("speed"), floats("steering_angle"), floats("gyro_z")
    has_prev = state.exists
    last_tick, last_speed, last_acc, last_steer = state.get if has_prev else (None, None, 0.0, None)

    start = -np.inf if last_tick is None else float(last_tick)
    seen = np.maximum.accumulate(np.concatenate(([start], np.where(np.isnan(tick), -np.inf, tick))))[:-1]
    late = np.isnan(tick) | (tick <= seen)
    ok = ~late

    s, st = speed[ok], steer[ok]
    nan = np.nan
    prev_s = np.concatenate(([nan if last_speed is None else last_speed], s[:-1]))
    prev_st = np.concatenate(([nan if last_steer is None else last_steer], st[:-1]))
    acc = np.where(np.isnan(s) | np.isnan(prev_s), 0.0, (s - prev_s) / divisor)
    jerk = acc - np.concatenate(([last_acc if has_prev else 0.0], acc[:-1]))
    sv = np.nan_to_num(s) - np.nan_to_num(prev_s)
    stv = np.nan_to_num(st) - np.nan_to_num(prev_st)
    if not has_prev and len(s):
        sv[0] = stv[0] = 0.0
    g = gyro[ok]
    yaw = np.where(np.isnan(g), 0.0, g)

    place = np.cumsum(ok) - 1
    over = limit - np.nan_to_num(s)
    trip = None if key[0] is None or key[0] != key[0] else int(key[0])

    def frame(rows: slice) -> pd.DataFrame:
        on_time, at = ok[rows], place[rows]

        def spread(values: np.ndarray, dtype: str) -> pd.Series:
            """Values of the on-time records in place; late records get a null."""
            full = np.zeros(len(at))
            full[on_time] = values[at[on_time]]
            if dtype == "Int64":
                full = full.astype("int64")
            return pd.Series(pd.array(full, dtype=dtype)).where(on_time, pd.NA)

        taken, ticks = order[rows], tick[rows]
        missing = np.isnan(ticks)
        return pd.DataFrame({
            "partition": columns["partition"][taken], "offset": columns["offset"][taken],
            "trip": pd.array([trip] * len(at), dtype="Int64"),
            "timestamp": pd.Series(pd.array(np.where(missing, 0, ticks).astype("int64"), dtype="Int64")).where(~missing, pd.NA),
            "late": late[rows],
            "acceleration": spread(acc, "Float64"), "jerk": spread(jerk, "Float64"),
            "speed_variation": spread(sv, "Int64"), "steering_variation": spread(stv, "Int64"),
            "overspeed_value": spread(over, "Int64"), "yaw_rate": spread(yaw, "Float64"),
        })

    if ok.any():
        i = np.flatnonzero(ok)[-1]
        state.update((
            int(tick[i]),
            None if np.isnan(speed[i]) else int(speed[i]),
            float(acc[-1]),
            None if np.isnan(steer[i]) else int(steer[i]),
        ))
    for k in range(0, len(order), GRADED_ROWS):
        yield frame(slice(k, k + GRADED_ROWS))


def grade_stream(typed: DataFrame, thresholds: dv.Thresholds = dv.DEFAULT) -> DataFrame:
    """Graded telemetry records, carrying each trip's last sample across micro-batches."""
    ship_package(typed.sparkSession)
    grade = partial(_grade_trip, limit=thresholds.speed_limit, divisor=thresholds.acceleration_divisor)
    features = typed.select(
        "partition", "offset", "record_time", "trip", "timestamp", "speed", "steering_angle", "gyro_z"
    ).groupBy("trip").applyInPandasWithState(
        grade, GRADED_FEATURES, GRADED_STATE, "append", GroupStateTimeout.NoTimeout
    )
    levels = dv.grade_levels(thresholds)
    return features.select(
        "*", *[F.when(~F.col("late"), levels[n]).cast("int").alias(n) for n in dv.EVENT_COLUMNS]
    )


def stream_driving_events(
    records: DataFrame, sink: str, checkpoint: str, once: bool = True
) -> StreamingQuery:
    """Grade telemetry records continuously and append the graded rows to a file sink."""
    graded = grade_stream(topics.accepted_telemetry(records))
    return start_available(graded.writeStream.format("parquet").option("path", sink), checkpoint, once)


#: Ticks of a trip whose copies are known by one entry of the state store, a bit each.
TICKS = 4096

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _first_copies(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Records whose tick no earlier one had; records without trip or tick all pass."""
    pdf = pd.concat(list(chunks), ignore_index=True).sort_values(["record_time", "partition", "offset"])
    seen = np.unpackbits(np.frombuffer(state.get[0], np.uint8)) if state.exists else np.zeros(TICKS, np.uint8)
    keyed, tick = pdf["keyed"].to_numpy(bool), pdf["tick"].to_numpy(np.int64)
    new = np.zeros(len(pdf), bool)
    new[np.flatnonzero(keyed)[np.unique(tick[keyed], return_index=True)[1]]] = True
    new &= seen[tick] == 0
    if new.any():
        seen[tick[new]] = 1
        state.update((np.packbits(seen).tobytes(),))
    yield pdf.loc[new | ~keyed, ["row"]]


def drop_replays(typed: DataFrame) -> DataFrame:
    """Each (trip, tick) of a telemetry stream once: the first record in record order of the batch that brings it.

    The ticks kept so far are bits in the state store, so a batch reads and writes the
    state of its own trips and ticks only, however many came before.
    """
    ship_package(typed.sparkSession)
    keyed = F.col("trip").isNotNull() & F.col("timestamp").isNotNull()
    # Records without a key need no state and are spread by offset.
    number = F.when(keyed, F.col("timestamp")).otherwise(F.col("offset"))
    fields = typed.select(*topics.TYPED_COLUMNS).schema.fields
    # Values travel as text: pandas has no 64-bit integers with nulls.
    rows = typed.select(
        "trip", (number - F.pmod(number, F.lit(TICKS))).alias("block"), F.pmod(number, F.lit(TICKS)).alias("tick"), keyed.alias("keyed"),
        "record_time", "partition", "offset", F.array(*(F.col(f.name).cast("string") for f in fields)).alias("row"))
    kept = rows.groupBy("trip", "block").applyInPandasWithState(
        _first_copies, "row array<string>", "seen binary", "append", GroupStateTimeout.NoTimeout)
    return kept.select(*(F.col("row")[i].cast(f.dataType).alias(f.name) for i, f in enumerate(fields)))


def dedup_stream(records: DataFrame, sink: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Append telemetry records to a file sink, each (trip, tick) once across micro-batches and restarts.

    The state is kept by RocksDB on the executors' disks and in the checkpoint, not in memory.
    """
    conf, name = records.sparkSession.conf, "spark.sql.streaming.stateStore.providerClass"
    before = conf.get(name)
    conf.set(name, ROCKSDB)
    try:
        kept = drop_replays(topics.accepted_telemetry(records))
        return start_available(kept.writeStream.format("parquet").option("path", sink), checkpoint, once)
    finally:
        conf.set(name, before)


def minute_stats_stream(records: DataFrame, sink: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Per-trip one-minute statistics kept in the state store; each batch appends its updated rows."""
    stats = topics.minute_stats(topics.accepted_telemetry(records))

    def load(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, sink, batch_id)

    writer = stats.writeStream.outputMode("update").foreachBatch(load)
    return start_available(writer, checkpoint, once)


def error_alerts_stream(lines: DataFrame, sink: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Errors per service in 5-minute tumbling windows; late lines still count (no watermark)."""
    parsed = lg.parse_lines(lines)
    rows = lg.well_formed(parsed).select(
        lg.service_name("file_path").alias("service"), "level",
        parse_iso_instant(F.col("timestamp")).alias("event_time"),
    )
    errors = rows.where((F.col("level") == "ERROR") & F.col("event_time").isNotNull())
    counts = errors.groupBy("service", F.window("event_time", "5 minutes").alias("w")).agg(
        F.count(F.lit(1)).alias("errors")
    ).select(
        "service", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "errors"
    )

    def load(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, sink, batch_id)

    return start_available(counts.writeStream.outputMode("update").foreachBatch(load), checkpoint, once)


def scheduled(job: Callable[..., StreamingQuery], *args, **kwargs) -> None:
    """Run a job once over whatever is new and wait for it (for a scheduler to call)."""
    run(job(*args, once=True, **kwargs))
