"""Driving-behaviour jobs over the telemetry and trip_scores tables.

Each job takes a session and the folder holding the tables, and returns a
DataFrame.  Events graded "by weather" take look-backs within each weather
text, as the original pipeline did; events graded "by trip" take them
within each trip, which is the meaningful choice for per-trip reports.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.operators import driving as dv
from fleetspark.operators import quality, reports, series
from fleetspark.sources.sinks import StateTable
from fleetspark.tables import read_table, run_dir

WEATHER = ("weather",)
TRIP = ("trip",)


def telemetry(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "telemetry")


def driving_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The six features of every sample, look-backs within weather."""
    return dv.driving_features(telemetry(spark, base_dir), WEATHER)


def driving_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Features and the four event levels of every sample, look-backs within weather."""
    return dv.driving_events(telemetry(spark, base_dir), WEATHER)


def driving_events_by_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Features and event levels with look-backs within each trip."""
    return dv.driving_events(telemetry(spark, base_dir), TRIP)


def driving_events_open(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grading with the open moderate hard-acceleration band."""
    return dv.driving_events(telemetry(spark, base_dir), WEATHER, dv.OPEN)


def trip_event_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hard braking, hard acceleration, overspeeding and aggressive steering samples per trip."""
    events = dv.driving_events(telemetry(spark, base_dir), TRIP, keep=("trip",))
    return dv.event_counts(events, TRIP)


def event_counts_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Samples and samples per event (any level, and severe) over the whole table."""
    events = dv.driving_events(telemetry(spark, base_dir), WEATHER, keep=())
    return events.agg(
        F.count(F.lit(1)).alias("samples"),
        *dv.event_count_columns(),
        *dv.event_count_columns(severe=True),
    )


def event_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Moderate-event flags per sample with their table-wide total on every row."""
    events = dv.driving_events(telemetry(spark, base_dir), WEATHER)
    return dv.event_flags(events).select(
        "trip", "timestamp", "weather", "braking_flag", "acceleration_flag",
        "overspeed_flag", "steering_flag", "score_dec_count",
    )


def trip_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Samples, tick span, speeds, usual weather and event counts per trip."""
    events = dv.driving_events(
        telemetry(spark, base_dir), TRIP, keep=("trip", "timestamp", "speed", "weather")
    )
    return reports.trip_summary(events)


def weather_event_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event counts and rates per 1,000 samples for every weather text."""
    return reports.weather_event_rates(
        dv.driving_events(telemetry(spark, base_dir), WEATHER, keep=("weather",))
    )


def row_counts_by_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored rows and distinct ticks per trip."""
    return telemetry(spark, base_dir).groupBy("trip").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("timestamp").alias("distinct_ticks")
    )


def telemetry_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeats, tied ticks, nulls, NaN yaw and speed glitches per trip."""
    return quality.telemetry_quality(telemetry(spark, base_dir))


def telemetry_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Telemetry without exact repeated rows."""
    return quality.drop_exact_repeats(telemetry(spark, base_dir))


def telemetry_clean_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write one clean sensor series per trip, with short gaps filled, and return it."""
    target = os.path.join(run_dir(spark, "clean_series"), "series")
    series.clean_series(telemetry(spark, base_dir)).write.parquet(target)
    return spark.read.parquet(target)


def first_rows(spark: SparkSession, base_dir: str, n: int = 100) -> DataFrame:
    """The first ``n`` samples ordered by trip, then sample order."""
    return reports.first_rows(telemetry(spark, base_dir), n, reports.trip_first_order())


def row_slice(spark: SparkSession, base_dir: str, start: int = 100, stop: int = 2000) -> DataFrame:
    """Samples at positions [start, stop) ordered by trip, then sample order."""
    return reports.row_slice(telemetry(spark, base_dir), start, stop, reports.trip_first_order())


def tick_range(spark: SparkSession, base_dir: str, lo: int = 1, hi: int = 3600) -> DataFrame:
    """Samples whose tick lies in [lo, hi]; the filter reaches the Parquet scan."""
    return telemetry(spark, base_dir).where(F.col("timestamp").between(lo, hi))


def bucket_samples(spark: SparkSession, base_dir: str, width: int = 60) -> DataFrame:
    """The earliest sample of every non-empty 60-tick bucket of every trip."""
    return reports.bucket_samples(telemetry(spark, base_dir), width)


def bucket_distinct_counts(spark: SparkSession, base_dir: str, width: int = 60) -> DataFrame:
    """Rows and distinct moderate-event totals per 60-tick bucket, trips mixed."""
    events = dv.driving_events(telemetry(spark, base_dir), WEATHER, keep=("timestamp",))
    return reports.bucket_distinct_counts(dv.event_flags(events), width)


def overspeed_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Continuous stretches above 90 km/h within each trip."""
    return quality.overspeed_episodes(telemetry(spark, base_dir))


def feature_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each trip's ticks and six features as parallel arrays in time order."""
    features = dv.driving_features(
        telemetry(spark, base_dir), TRIP, keep=("trip", "timestamp"), position=True
    )
    return reports.feature_series(features)


def score_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.typed_scores(read_table(spark, base_dir, "trip_scores"))


def score_table_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the typed score table and return it as written."""
    target = os.path.join(run_dir(spark, "score_table"), "trip_scores_typed")
    score_table(spark, base_dir).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def score_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each trip's scores as numbers in bucket order."""
    return reports.score_lists(score_table(spark, base_dir))


def trip_score_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each trip's event counts next to its valid-score count and mean score."""
    counts = trip_event_counts(spark, base_dir)
    scores = (
        score_table(spark, base_dir)
        .where("valid")
        .groupBy("trip")
        .agg(F.count(F.lit(1)).alias("scored_buckets"), F.avg("score").alias("avg_score"))
    )
    return counts.join(scores, "trip", "left").select(
        "trip", *dv.EVENT_COLUMNS,
        F.coalesce("scored_buckets", F.lit(0)).cast("bigint").alias("scored_buckets"),
        "avg_score",
    )


def driving_report_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    """One report row per trip: event counts, score list and feature series."""
    # Written once, as both the counts and the series read them.
    written = os.path.join(run_dir(spark, "driving_report"), "features")
    dv.driving_features(
        telemetry(spark, base_dir), TRIP, keep=("trip", "timestamp"), position=True
    ).write.parquet(written)
    features = spark.read.parquet(written)
    counts = dv.event_counts(dv.grade_events(features), TRIP)
    series = reports.feature_series(features)
    scores = reports.score_lists(score_table(spark, base_dir))
    joined = counts.join(series, counts["trip"].eqNullSafe(series["trip"])).select(
        counts["trip"], *[counts[e] for e in dv.EVENT_COLUMNS], series["input_data"]
    )
    joined = joined.join(scores, joined["trip"] == scores["trip"], "left").select(
        joined["trip"],
        F.struct(*[F.col(e) for e in dv.EVENT_COLUMNS]).alias("event_count"),
        F.coalesce(scores["score"], F.array().cast("array<double>")).alias("score"),
        F.col("input_data"),
    )
    report = F.struct(
        F.col("event_count").alias("Event_count"),
        F.col("score").alias("Score"),
        F.col("input_data").alias("input_data"),
    )
    return joined.select("*", F.to_json(report).alias("report_json"))


def driving_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write one JSON report per trip and return the report rows as written."""
    target = os.path.join(run_dir(spark, "driving_report"), "reports")
    driving_report_frame(spark, base_dir).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def approx_speed_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile speed per weather text, rank error below 1/accuracy."""
    q = F.percentile_approx("speed", [0.5, 0.9, 0.99], accuracy)
    return (
        telemetry(spark, base_dir)
        .where(F.col("speed").isNotNull())
        .groupBy("weather")
        .agg(F.count(F.lit(1)).alias("samples"), q.alias("q"))
        .select(
            "weather", "samples",
            F.col("q")[0].cast("bigint").alias("p50"),
            F.col("q")[1].cast("bigint").alias("p90"),
            F.col("q")[2].cast("bigint").alias("p99"),
        )
    )


def trip_event_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the driving events and exported scores of each trip in 60-tick buckets, and return the table."""
    graded = dv.driving_events(telemetry(spark, base_dir), TRIP, keep=("trip", "timestamp"))
    samples = graded.where("trip is not null and timestamp is not null").withColumn("bucket", reports.tick_bucket())
    events = samples.groupBy("trip", "bucket").agg(F.count(F.lit(1)).alias("samples"), *reports.event_count_columns())
    scores = score_table(spark, base_dir).where("valid and trip is not null and bucket is not null").groupBy("trip", "bucket").agg(
        F.count(F.lit(1)).alias("scores"), F.avg("score").alias("score"))
    table = events.join(scores, ["trip", "bucket"], "full_outer").na.fill(0, ["samples", *dv.EVENT_COLUMNS, "scores"])
    target = os.path.join(run_dir(spark, "event_timeline"), "timeline")
    table.select("trip", "bucket", "samples", *dv.EVENT_COLUMNS, "scores", "score").write.parquet(target)
    return spark.read.parquet(target)


def driver_scores_current(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Merge export rows beyond the saved cursor into the current driver scores in ``state_dir`` and return them.

    The cursor is the greatest row id in the state, so both are saved by one commit.
    """
    table = StateTable(spark, state_dir or run_dir(spark, "driver_scores"))
    state, exported = table.read(), read_table(spark, base_dir, "score_exports")
    if state is not None:
        exported = exported.where(F.col("row_id") > state.agg(F.max("seen")).first()[0])
    if state is None or exported.limit(1).count():
        state = table.replace(reports.merged_scores(state, exported))
    return state.where("trip is not null").select(
        "trip", "bucket", "last.score", "last.exported_at", "last.row_id", "exports")


def score_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit score ~ per-bucket event counts by least squares; save and return the coefficients."""
    from fleetspark.operators.models import least_squares

    examples = score_table(spark, base_dir).where(
        F.col("valid") & F.col("trip").isNotNull() & F.col("bucket").isNotNull()
    )
    events = dv.driving_events(telemetry(spark, base_dir), TRIP, keep=("trip", "timestamp"))
    counts = reports.bucket_event_counts(events)
    joined = examples.join(counts, ["trip", "bucket"], "left").select(
        "score", *[F.coalesce(F.col(e), F.lit(0)).alias(e) for e in dv.EVENT_COLUMNS]
    )
    model = least_squares(spark, joined, dv.EVENT_COLUMNS, "score")
    target = os.path.join(run_dir(spark, "score_model"), "coefficients")
    model.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


STYLE_FEATURES = [
    "braking_per_1000", "acceleration_per_1000", "overspeeding_per_1000", "steering_per_1000",
    "avg_speed", "max_speed", "speed_stddev",
]


def trip_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-trip event rates and speed profile."""
    events = dv.driving_events(telemetry(spark, base_dir), TRIP, keep=("trip", "timestamp", "speed"))
    per_trip = events.groupBy("trip").agg(
        F.count(F.lit(1)).alias("samples"),
        *dv.event_count_columns(),
        F.avg("speed").alias("avg_speed"),
        F.max("speed").cast("double").alias("max_speed"),
        F.stddev_samp("speed").alias("speed_stddev"),
    )
    names = ["braking", "acceleration", "overspeeding", "steering"]
    return per_trip.select(
        "trip", "samples",
        *[(F.col(e) * 1000.0 / F.col("samples")).alias(f"{n}_per_1000")
          for e, n in zip(dv.EVENT_COLUMNS, names)],
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in ["avg_speed", "max_speed", "speed_stddev"]],
    )


def driving_style_clusters(spark: SparkSession, base_dir: str, k: int = 4) -> DataFrame:
    """Trips grouped into ``k`` driving styles by k-means on event rates and speed profile."""
    from fleetspark.operators.models import style_clusters

    # Written once, as fitting reads the profiles many times.
    written = os.path.join(run_dir(spark, "driving_styles"), "profiles")
    trip_profiles(spark, base_dir).write.parquet(written)
    return style_clusters(spark.read.parquet(written), STYLE_FEATURES, k=k)
