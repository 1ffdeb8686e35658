"""CAN jobs over the can_frames and can_catalog tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.functions.time import floor_utc
from fleetspark.operators import can
from fleetspark.sources.sinks import StateTable
from fleetspark.tables import deal_rows, read_table, run_dir


def frames(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "can_frames", spread=True)


def can_signal_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per signal of the DBC catalog files."""
    return can.signal_catalog(read_table(spark, base_dir, "can_catalog"))


def can_value_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per raw value and label of the DBC value tables."""
    return can.value_labels(read_table(spark, base_dir, "can_catalog"))


def decoded(spark: SparkSession, base_dir: str, rows: DataFrame | None = None) -> DataFrame:
    """Signals of the frames in ``rows``, by default of all frames."""
    ranges = can.selector_ranges(read_table(spark, base_dir, "can_catalog"))
    return can.decode(frames(spark, base_dir) if rows is None else rows, can_signal_catalog(spark, base_dir), ranges=ranges)


def decoded_by_minute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Signals of all frames, those of a vehicle's minute in one task, and a bounded number of frames in each."""
    rows = read_table(spark, base_dir, "can_frames")
    return decoded(spark, base_dir, deal_rows(rows, "vehicle_id", floor_utc("ts", 60)))


def can_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every frame decoded into physical signal values."""
    return decoded(spark, base_dir).select(*can.DECODED_COLUMNS)


def can_decode_labeled(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded signals with the value label of each raw value."""
    return can.label(decoded(spark, base_dir), can_value_labels(spark, base_dir))


def can_range_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded values outside their declared range."""
    return can.range_violations(decoded(spark, base_dir))


def can_unknown_frames(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frames that cannot be decoded, with the reason."""
    return can.unknown_frames(frames(spark, base_dir), can_signal_catalog(spark, base_dir))


def can_signal_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Samples, range, mean and time span per vehicle and signal."""
    return can.signal_stats(decoded(spark, base_dir))


def can_signal_daily_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Range, mean and share of range violations per vehicle, signal and day."""
    return can.daily_profile(decoded(spark, base_dir))


def can_signal_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days on which a vehicle's signal reads far from what it usually reads in the fleet."""
    target = os.path.join(run_dir(spark, "signal_drift"), "levels")
    can.daily_levels(decoded(spark, base_dir)).write.parquet(target)
    return can.drifting_levels(spark.read.parquet(target))


def can_signal_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the latest value of every vehicle signal into a current-state table and return it."""
    state = StateTable(spark, os.path.join(run_dir(spark, "can_latest"), "can_signal_latest"))
    updates = can.latest_values(decoded_by_minute(spark, base_dir))
    return state.upsert_rows(updates, ["vehicle_id", "signal"], F.struct("ts", "raw"))


def can_frame_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silences longer than ten minutes per vehicle and message."""
    return can.frame_gaps(frames(spark, base_dir))


def drive_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Length, traffic and data faults of each drive session of each vehicle."""
    return can.drive_sessions(frames(spark, base_dir), can_signal_catalog(spark, base_dir))


def can_signal_resample(spark: SparkSession, base_dir: str) -> DataFrame:
    """Last value per vehicle, signal and minute."""
    return can.resample_minutes(decoded_by_minute(spark, base_dir))


def approx_distinct_vehicles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct vehicles per day."""
    return can.distinct_vehicles_per_day(frames(spark, base_dir))
