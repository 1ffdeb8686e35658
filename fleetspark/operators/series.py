"""Clean sensor series: one row per trip and tick, without repeats, glitches or short gaps."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.tables import deal_rows

SENSORS = ["speed", "steering_angle", "accel_x", "accel_y", "accel_z", "gyro_x", "gyro_y", "gyro_z"]

# Ticks that one task takes at a time.
BLOCK_TICKS = 3600


def _reading(name: str, top_speed: int) -> Column:
    """The value as a number, or null where it is no reading; adding 0 makes -0 and 0 one value."""
    value = F.col(name).cast("double")
    odd = F.isnan(value) | (F.abs(value) == float("inf"))
    return F.when(~(odd | (value > top_speed) if name == "speed" else odd), value + F.lit(0.0))


def _mean(values: Column) -> Column:
    """Mean of the values, added in ascending order so that it is always the same; null for none."""
    total = F.aggregate(F.sort_array(values), F.lit(0.0), lambda a, b: a + b)
    return F.when(F.size(values) > 0, total / F.size(values))


def clean_series(telemetry: DataFrame, max_gap: int = 10, top_speed: int = 250) -> DataFrame:
    """One row per trip and tick at which a sensor has a value, measured or filled.

    A tick's value is the mean of its distinct readings.  Gaps of at most ``max_gap`` ticks
    between two values are filled on a straight line.  Trips are cut into blocks of ticks that
    also hold the ``max_gap`` ticks on either side, so a long trip is spread over many tasks.
    """
    readings = deal_rows(telemetry.where("trip is not null and timestamp is not null"), "trip", "timestamp").groupBy("trip", "timestamp").agg(
        *(F.collect_set(_reading(c, top_speed)).alias(c) for c in SENSORS))
    ticks = readings.select("trip", "timestamp", *(_mean(F.col(c)).alias(c) for c in SENSORS))
    ticks = ticks.where(F.coalesce(*SENSORS).isNotNull())
    tick, width = F.col("timestamp"), F.lit(BLOCK_TICKS)
    blocks = F.array_distinct(F.array(*((tick + d - F.pmod(tick + d, width)) for d in (-max_gap, 0, max_gap))))
    shared = ticks.withColumn("block", F.explode(blocks))
    in_time = Window.partitionBy("trip", "block").orderBy("timestamp")

    # Rows for the ticks that are missing before a row; no longer gap can be filled.
    shared = shared.withColumn("before", F.lag("timestamp").over(in_time))
    before = F.col("before")
    missing = F.when((tick - before).between(2, max_gap), F.sequence(before + 1, tick - 1))
    own = F.array(tick)
    dense = shared.withColumn("at", F.explode(F.coalesce(F.concat(missing, own), own)))
    dense = dense.select("trip", "block", F.col("at").alias("timestamp"), *(F.when(F.col("at") == tick, F.col(c)).alias(c) for c in SENSORS))

    past, ahead = in_time.rowsBetween(-max_gap, -1), in_time.rowsBetween(1, max_gap)
    known = {c: F.when(F.col(c).isNotNull(), F.struct(tick.alias("t"), F.col(c).alias("v"))) for c in SENSORS}
    around = dense.select(
        "*", *(F.last(known[c], ignorenulls=True).over(past).alias(f"{c}_a") for c in SENSORS),
        *(F.first(known[c], ignorenulls=True).over(ahead).alias(f"{c}_b") for c in SENSORS))

    def filled(c: str) -> Column:
        a, b = F.col(f"{c}_a"), F.col(f"{c}_b")
        line = a["v"] + (b["v"] - a["v"]) * (tick - a["t"]) / (b["t"] - a["t"])
        return F.when(F.col(c).isNull() & (b["t"] - a["t"] <= max_gap), line)

    rows = around.where(tick.between(F.col("block"), F.col("block") + (BLOCK_TICKS - 1))).select(
        "trip", "timestamp", *(F.coalesce(c, filled(c)).alias(c) for c in SENSORS),
        reduce(Column.__add__, (filled(c).isNotNull().cast("int") for c in SENSORS)).alias("filled"))
    return rows.where(F.coalesce(*SENSORS).isNotNull())
