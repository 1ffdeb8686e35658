"""Reports that join telemetry, CAN traffic, diagnostic exports and service logs of the fleet."""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetspark.functions.text import trim_white
from fleetspark.functions.time import floor_utc, utc_date, wall_clock_as_utc
from fleetspark.operators import can as cn
from fleetspark.operators import diagnostics as dg
from fleetspark.operators import driving as dv
from fleetspark.operators import risk
from fleetspark.plans import can, diagnostics, driving, logs
from fleetspark.tables import read_table, run_dir


def _side_by_side(parts: Sequence[DataFrame], *keys: str) -> DataFrame:
    """One row per key with the sums of all other columns of ``parts``; a sum of nothing is 0."""
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return rows.groupBy(*keys).agg(
        *(F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in rows.columns if c not in keys))


def _graded_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Samples and event counts of every trip, with vin and started_at where the trip is logged."""
    events = dv.driving_events(driving.telemetry(spark, base_dir), driving.TRIP, keep=("trip",))
    counts = events.groupBy("trip").agg(F.count(F.lit(1)).alias("samples"), *dv.event_count_columns())
    return counts.join(read_table(spark, base_dir, "trip_log").select("trip", "vin", "started_at"), "trip", "left")


def _all_events() -> Column:
    return reduce(Column.__add__, (F.col(e) for e in dv.EVENT_COLUMNS))


def fleet_daily_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the daily table behind the fleet dashboard and return it.

    Days are UTC, but diagnostic documents take the date that they were written with.
    """
    started = read_table(spark, base_dir, "trip_log").groupBy(utc_date("started_at").alias("day")).agg(F.count(F.lit(1)).alias("trips"))
    events = _graded_trips(spark, base_dir).groupBy(utc_date("started_at").alias("day")).agg(F.sum(_all_events()).alias("driving_events"))
    vehicles = read_table(spark, base_dir, "can_frames").groupBy(utc_date("ts").alias("day")).agg(
        F.count_distinct("vehicle_id").alias("vehicles"))
    violations = can.can_range_violations(spark, base_dir).groupBy(utc_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("range_violations"))
    documents = dg.daily_documents(diagnostics.fields(spark, base_dir))
    errors = logs.log_level_counts(spark, base_dir).where("level = 'ERROR'").select("day", F.col("lines").alias("log_errors"))
    days = _side_by_side([started, events, vehicles, violations, documents, errors], "day")
    counts = ["trips", "driving_events", "vehicles", "range_violations", "documents", "dtc_reports", "log_errors"]
    target = os.path.join(run_dir(spark, "fleet_daily"), "days")
    days.where(F.col("day").isNotNull() & (F.greatest(*counts) > 0)).select("day", *counts).write.parquet(target)
    return spark.read.parquet(target)


def vehicle_driving_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips, samples, driving events and mean driver score per vehicle; unknown vehicles share one row."""
    scores = driving.score_table(spark, base_dir).where("valid").groupBy("trip").agg(
        F.sum("score").alias("points"), F.count("score").alias("scores"))
    return _graded_trips(spark, base_dir).join(scores, "trip", "left").groupBy("vin").agg(
        F.count("trip").alias("trips"), F.sum("samples").alias("samples"), *(F.sum(e).alias(e) for e in dv.EVENT_COLUMNS),
        (F.sum("points") / F.sum("scores")).alias("avg_score"),
        F.min("started_at").alias("first_start"), F.max("started_at").alias("last_start"))


def event_signal_context(spark: SparkSession, base_dir: str, seconds: int = 60) -> DataFrame:
    """The last reading of each CAN signal in the ``seconds`` up to every severe driving event.

    Readings and events meet by vehicle and time slot, so a busy vehicle is spread over many tasks.
    """
    graded = dv.driving_events(driving.telemetry(spark, base_dir), driving.TRIP, keep=("trip", "timestamp"))
    severe = graded.where("trip is not null and timestamp is not null").groupBy("trip", "timestamp").agg(
        *(F.max(e).alias(e) for e in dv.EVENT_COLUMNS)).where(F.greatest(*dv.EVENT_COLUMNS) == 2)
    log = read_table(spark, base_dir, "trip_log").where("vin is not null and started_at is not null")
    at = F.unix_micros("started_at") + (F.col("timestamp") - 1) * 1_000_000
    events = severe.join(log.select("trip", "vin", "started_at").distinct(), "trip").select(
        "trip", "timestamp", "vin", F.timestamp_micros(at).alias("event_time"), *dv.EVENT_COLUMNS)
    window = F.expr(f"interval {seconds} seconds")
    slot = floor_utc("event_time", seconds)
    # Frames are several times smaller than their signals, so those far from any event go before decoding.
    wanted = events.select(F.col("vin").alias("vehicle_id"), F.explode(F.array(slot, slot - window)).alias("slot"))
    frames = read_table(spark, base_dir, "can_frames").withColumn("slot", floor_utc("ts", seconds)).join(
        wanted.distinct(), ["vehicle_id", "slot"], "left_semi")
    # A reading counts for events of its own slot and the next, until the signal is read again.
    slots = F.array(floor_utc("ts", seconds), floor_utc("ts", seconds) + window)
    readings = can.decoded(spark, base_dir, frames.drop("slot")).select(
        F.col("vehicle_id").alias("vin"), F.explode(slots).alias("slot"), "signal", "ts", "raw", "value").repartition("vin", "slot")
    in_order = Window.partitionBy("vin", "slot", "signal").orderBy("ts", "raw", "value")
    lasting = readings.withColumn("until", F.least(F.col("ts") + window, F.lead("ts").over(in_order)))
    return lasting.join(events.withColumn("slot", slot), ["vin", "slot"]).where(
        (F.col("ts") <= F.col("event_time")) & (F.col("event_time") < F.col("until"))).select(
        *events.columns, "signal", F.col("ts").alias("read_at"), "raw", "value")


def vehicle_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips, severe driving events, trouble codes and their removals of every vehicle, each once, with its time.

    Vehicles are matched whatever the case of their vin and the white space around it.
    """
    log = read_table(spark, base_dir, "trip_log").select("trip", "vin", "started_at")
    trips = log.select("trip", F.lit("trip").alias("kind"), F.lit(1).cast("bigint").alias("tick"))
    graded = dv.driving_events(driving.telemetry(spark, base_dir), driving.TRIP, keep=("trip", "timestamp"))
    severe = [F.when(F.col(e) == 2, F.lit(e)) for e in dv.EVENT_COLUMNS if e != "overspeeding"]
    events = graded.select("trip", F.explode(F.array_compact(F.array(*severe))).alias("kind"), F.col("timestamp").alias("tick"))
    fast = driving.overspeed_episodes(spark, base_dir).select("trip", F.lit("overspeeding").alias("kind"), F.col("start_tick").alias("tick"))
    at = F.timestamp_micros(F.unix_micros("started_at") + (F.col("tick") - 1) * 1_000_000)
    driven = trips.unionByName(events.unionByName(fast).distinct()).join(log, "trip").select(
        "vin", at.alias("event_time"), "kind", "trip")

    visits = diagnostics.all_visits(spark, base_dir)
    code = "diagnosticTroubleCode"
    faults = dg.reported_codes(visits).select("vin", wall_clock_as_utc("at").alias("event_time"), F.lit("fault").alias("kind"), "ecuName", code)
    cleared = dg.resolution_times(visits).select(
        "vin", wall_clock_as_utc("cleared_at").alias("event_time"), F.lit("cleared").alias("kind"), "ecuName", code)
    entries = driven.unionByName(faults.unionByName(cleared), allowMissingColumns=True)
    return entries.withColumn("vin", F.upper(trim_white(F.col("vin")))).where(
        "vin is not null and vin <> '' and event_time is not null").distinct()


def vehicle_weeks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Driving, CAN and trouble-code sums per vehicle and week (weeks counted from the epoch)."""
    def week(day: Column) -> Column:
        return F.floor(F.unix_date(day) / 7).alias("week")

    driven = _graded_trips(spark, base_dir).select(
        "vin", week(utc_date("started_at")), "samples", _all_events().alias("events"))
    read = can.decoded(spark, base_dir).groupBy(F.col("vehicle_id").alias("vin"), week(utc_date("ts"))).agg(
        F.count(F.lit(1)).alias("readings"), F.count_if(cn.out_of_range()).alias("violations"))
    codes = dg.daily_codes(diagnostics.fields(spark, base_dir))
    first = codes.groupBy("vin", "diagnosticTroubleCode").agg(F.min("day").alias("day")).select(
        "vin", week(F.col("day")), F.lit(1).alias("new_codes"))
    reported = codes.select("vin", week(F.col("day")), "reports")
    return _side_by_side([driven, read, reported, first], "vin", "week").where("vin is not null and week is not null")


def fault_risk_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability that each vehicle reports a trouble code new to it within the next two weeks.

    The model learns from all earlier weeks of all vehicles and scores their last week.
    """
    target = os.path.join(run_dir(spark, "fault_risk"), "weeks")
    vehicle_weeks(spark, base_dir).write.parquet(target)
    weeks = spark.read.parquet(target)
    examples = risk.weekly_examples(weeks)
    current = examples.where(F.col("week") == weeks.agg(F.max("week")).scalar())
    return risk.score_vehicles(current, examples).select(
        "vin", F.date_from_unix_date((F.col("week") * 7 + 6).cast("int")).alias("as_of"), *risk.FEATURES, "risk")
