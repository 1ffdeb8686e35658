"""Object-listing jobs over the object_listing table, and file exports of telemetry."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.operators import listing as ls
from fleetspark.sources.sinks import StateTable, write_json
from fleetspark.tables import read_table, run_dir

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)

TELEMETRY_SCHEMA = (
    "trip bigint, timestamp bigint, speed bigint, steering_angle bigint, weather string, "
    "accel_x double, accel_y double, accel_z double, gyro_x double, gyro_y double, gyro_z double"
)


def listing(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "object_listing")


def json_object_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Objects whose key ends with '.json' exactly."""
    return ls.with_suffix(listing(spark, base_dir), ".json")


def objects_modified_on(
    spark: SparkSession, base_dir: str, as_of: dt.date = dt.date(2024, 3, 31)
) -> DataFrame:
    """Objects modified on the day before ``as_of`` (UTC)."""
    return ls.modified_on(listing(spark, base_dir), as_of - dt.timedelta(days=1))


def listing_daily_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Objects and bytes per archive area and day."""
    return ls.daily_volume(listing(spark, base_dir))


def pick_up_new(
    spark: SparkSession, objects: DataFrame, state_dir: str, default_cursor: dt.datetime
) -> DataFrame:
    """Write the objects modified after the stored cursor, then advance the cursor.

    The cursor is a one-row versioned table next to the output; a new version
    is written only after the picked rows are committed, so a failed run is
    simply repeated from the old cursor.
    """
    cursors = StateTable(spark, os.path.join(state_dir, "cursor"))
    current = cursors.read()
    cursor = default_cursor
    if current is not None:
        stored = current.first()
        if stored is not None:
            cursor = EPOCH + dt.timedelta(microseconds=stored["cursor_us"])
    target = os.path.join(state_dir, "picked", cursor.strftime("after=%Y%m%dT%H%M%S%f"))
    ls.modified_after(objects, cursor).write.mode("overwrite").parquet(target)
    picked = spark.read.parquet(target)
    newest = picked.agg(F.unix_micros(F.max("modificationTime")).alias("cursor_us"))
    if newest.first()["cursor_us"] is not None:
        cursors.upsert_rows(newest.withColumn("key", F.lit(0)), ["key"], F.col("cursor_us"))
    return picked


def listing_new_since(
    spark: SparkSession, base_dir: str,
    cursor: dt.datetime = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc),
) -> DataFrame:
    """Objects modified after the cursor; the cursor then moves to the newest one."""
    return pick_up_new(spark, listing(spark, base_dir), run_dir(spark, "listing_cursor"), cursor)


def telemetry_json_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export telemetry as JSON lines with null fields kept (overwriting); return it read back."""
    target = os.path.join(run_dir(spark, "telemetry_export"), "telemetry_json")
    write_json(read_table(spark, base_dir, "telemetry"), target)
    return spark.read.schema(TELEMETRY_SCHEMA).json(target)
