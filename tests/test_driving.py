"""Driving features, events and reports against their reference SQL and hand-worked vectors."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from fleetspark.operators import driving as dv
from fleetspark.operators.ordered import even_blocks, with_previous
from fleetspark.plans import driving as plans
from fleetspark.plans import driving_sql as sql

from oracle import assert_same, duck

SCHEMA = (
    "trip bigint, timestamp bigint, speed bigint, steering_angle bigint, weather string, "
    "accel_x double, accel_y double, accel_z double, gyro_x double, gyro_y double, gyro_z double"
)

CASES = [
    ("driving_features", plans.driving_features, sql.DRIVING_FEATURES_SQL),
    ("driving_events", plans.driving_events, sql.DRIVING_EVENTS_SQL),
    ("driving_events_by_trip", plans.driving_events_by_trip, sql.DRIVING_EVENTS_BY_TRIP_SQL),
    ("driving_events_open", plans.driving_events_open, sql.DRIVING_EVENTS_OPEN_SQL),
    ("trip_event_counts", plans.trip_event_counts, sql.TRIP_EVENT_COUNTS_SQL),
    ("event_counts_total", plans.event_counts_total, sql.EVENT_COUNTS_TOTAL_SQL),
    ("event_flags", plans.event_flags, sql.EVENT_FLAGS_SQL),
    ("trip_summary", plans.trip_summary, sql.TRIP_SUMMARY_SQL),
    ("weather_event_rates", plans.weather_event_rates, sql.WEATHER_EVENT_RATES_SQL),
    ("bucket_distinct_counts", plans.bucket_distinct_counts, sql.BUCKET_DISTINCT_COUNTS_SQL),
    ("row_counts_by_trip", plans.row_counts_by_trip, sql.ROW_COUNTS_BY_TRIP_SQL),
    ("telemetry_dedup", plans.telemetry_dedup, sql.TELEMETRY_DEDUP_SQL),
    ("tick_range", plans.tick_range, sql.TICK_RANGE_SQL),
    ("first_rows", plans.first_rows, sql.FIRST_ROWS_SQL),
    ("row_slice", plans.row_slice, sql.ROW_SLICE_SQL),
    ("bucket_samples", plans.bucket_samples, sql.BUCKET_SAMPLES_SQL),
    ("overspeed_episodes", plans.overspeed_episodes, sql.OVERSPEED_EPISODES_SQL),
    ("telemetry_quality", plans.telemetry_quality, sql.TELEMETRY_QUALITY_SQL),
    ("score_table_load", plans.score_table_load, sql.SCORE_TABLE_LOAD_SQL),
    ("score_list", plans.score_list, sql.SCORE_LIST_SQL),
    ("trip_score_events", plans.trip_score_events, sql.TRIP_SCORE_EVENTS_SQL),
    ("feature_series", plans.feature_series, sql.FEATURE_SERIES_SQL),
]


@pytest.mark.parametrize("name,job,statement", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, sf_odd, name, job, statement):
    assert_same(job(spark, sf_odd), duck(sf_odd), statement)


@pytest.mark.parametrize("name,job,statement", CASES[:6], ids=[c[0] for c in CASES[:6]])
def test_matches_reference_sql_small(spark, sf_small, name, job, statement):
    assert_same(job(spark, sf_small), duck(sf_small), statement)


# tick, speed, steering, gyro_z -> dv, jerk, ds, braking, acceleration, overspeed, steering, open acceleration
VECTOR = [
    (1, 50, 0, 0.0, 0, 0.0, 0, 0, 0, 0, 0, 0),
    (2, 55, 0, 0.0, 5, 2.5, 0, 0, 0, 0, 0, 0),
    (3, 62, 0, 5.0, 7, 1.0, 0, 0, 1, 0, 0, 1),
    (4, 72, 0, 5.0, 10, 1.5, 0, 0, 2, 0, 0, 2),
    (5, 83, 0, 0.0, 11, 0.5, 0, 0, 0, 0, 0, 1),
    (6, 85, 7, 10.0, 2, -4.5, 7, 0, 0, 1, 1, 0),
    (7, 90, 17, 10.0, 5, 1.5, 10, 0, 0, 1, 2, 0),
    (8, 91, 30, -12.0, 1, -2.0, 13, 0, 0, 2, 0, 0),
    (9, 79, 30, 0.0, -12, -6.5, 0, 0, 0, 0, 0, 0),
    (10, 69, 30, 0.0, -10, 1.0, 0, 2, 0, 0, 0, 0),
    (11, 60, 30, 0.0, -9, 0.5, 0, 1, 0, 0, 0, 0),
    (12, 68, 30, 0.0, 8, 8.5, 0, 0, 0, 0, 0, 1),
]


def _vector_frame(spark, shuffle=False):
    rows = [(7, t, s, st, "Sunny", 0.0, 0.0, 9.8, 0.0, 0.0, g) for t, s, st, g, *_ in VECTOR]
    if shuffle:
        rows = rows[::-1]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("block_ticks", [None, 2, 3, 256])
@pytest.mark.parametrize("thresholds", [dv.DEFAULT, dv.OPEN])
def test_boundary_vector(spark, block_ticks, thresholds):
    out = dv.driving_events(
        _vector_frame(spark, shuffle=True), ("trip",), thresholds, block_ticks=block_ticks
    ).orderBy("timestamp").collect()
    for row, (t, _s, _st, _g, d_v, jerk, d_s, brk, acc, ovs, steer, open_acc) in zip(out, VECTOR):
        assert row.timestamp == t
        assert (row.speed_variation, row.jerk, row.steering_variation) == (d_v, jerk, d_s)
        want_acc = open_acc if thresholds.open_acceleration else acc
        assert (row.hard_braking, row.hard_acceleration, row.overspeeding,
                row.aggressive_steering) == (brk, want_acc, ovs, steer)


def test_null_speed_zero_fills_acceleration_twice(spark):
    rows = [(1, 1, 50, 0, "Rain", 0.0, 0.0, 0.0, 0.0, 0.0, 0.0),
            (1, 2, None, 0, "Rain", 0.0, 0.0, 0.0, 0.0, 0.0, 0.0),
            (1, 3, 60, 0, "Rain", 0.0, 0.0, 0.0, 0.0, 0.0, float("nan")),
            (1, 4, 64, None, "Rain", 0.0, 0.0, 0.0, 0.0, 0.0, None)]
    out = dv.driving_features(spark.createDataFrame(rows, SCHEMA), ("trip",), block_ticks=2)
    got = [(r.acceleration, r.jerk, r.speed_variation, r.steering_variation, r.overspeed_value, r.yaw_rate)
           for r in out.orderBy("timestamp").collect()]
    assert got == [
        (0.0, 0.0, 0, 0, 40, 0.0),
        (0.0, 0.0, -50, 0, 90, 0.0),   # null speed counts as 0 for the variation
        (0.0, 0.0, 60, 0, 30, 0.0),    # previous speed null: acceleration 0
        (2.0, 2.0, 4, 0, 26, 0.0),
    ]


@pytest.mark.parametrize("block_ticks", [2, 5, 64])
def test_blocked_lags_equal_plain_window(spark, sf_odd, block_ticks):
    t = plans.telemetry(spark, sf_odd)
    for keys in (("weather",), ("trip",)):
        a = dv.driving_events(t, keys, block_ticks=block_ticks)
        b = dv.driving_events(t, keys, block_ticks=None)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_event_flags_total_has_no_unpartitioned_window(spark, sf_small):
    plan = plans.event_flags(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    lines = plan.splitlines()
    # The only single-partition exchange merges the partial sums of the total.
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            assert "partial_sum" in lines[i + 1]
    # No window runs without a partition key (which would put every row in one task).
    import re
    for line in lines:
        if "Window [" in line:
            assert not re.search(r"\], \[\](, \[|$)", line)


def test_feature_series_lists_are_parallel(spark, sf_odd):
    series = plans.feature_series(spark, sf_odd)
    counts = plans.row_counts_by_trip(spark, sf_odd)
    joined = series.join(counts, series.trip.eqNullSafe(counts.trip))
    lens = joined.select(
        "rows", *[F.size(F.col("input_data")[c]).alias(c) for c in ["timestamp"] + dv.FEATURE_COLUMNS]
    ).collect()
    for r in lens:
        assert len(set(r)) == 1
    assert series.count() == counts.count()


def test_score_regression_matches_numpy(spark, sf_odd):
    import numpy as np

    coef = {r.term: r.coefficient for r in plans.score_regression(spark, sf_odd).collect()}
    events = dv.driving_events(plans.telemetry(spark, sf_odd), ("trip",), keep=("trip", "timestamp"))
    from fleetspark.operators import reports
    counts = reports.bucket_event_counts(events)
    ex = plans.score_table(spark, sf_odd).where("valid AND trip IS NOT NULL AND bucket IS NOT NULL")
    rows = ex.join(counts, ["trip", "bucket"], "left").fillna(0, subset=dv.EVENT_COLUMNS).select(
        "score", *dv.EVENT_COLUMNS).collect()
    x = np.array([[1.0] + [float(r[e]) for e in dv.EVENT_COLUMNS] for r in rows])
    y = np.array([r.score for r in rows])
    want = np.linalg.lstsq(x, y, rcond=None)[0]
    for term, w in zip(["intercept", *dv.EVENT_COLUMNS], want):
        assert abs(coef[term] - w) < 1e-6 * max(1.0, abs(w))



def test_style_clusters_cover_every_trip(spark, sf_odd):
    styles = plans.driving_style_clusters(spark, sf_odd, k=3)
    trips = plans.row_counts_by_trip(spark, sf_odd)
    assert styles.count() == trips.count()
    assert {r.style for r in styles.select("style").distinct().collect()} <= {0, 1, 2}


@pytest.mark.parametrize("block_ticks", [2, 7])
def test_blocked_episodes_equal_plain(spark, sf_odd, block_ticks):
    from fleetspark.operators import quality

    t = plans.telemetry(spark, sf_odd)
    a = quality.overspeed_episodes(t, block_ticks=block_ticks)
    b = quality.overspeed_episodes(t, block_ticks=None)
    assert a.count() > 0
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_blocked_prior_max_equals_plain(spark, sf_odd):
    from fleetspark.operators.ordered import with_prior_max

    t = plans.telemetry(spark, sf_odd)
    order = dv.sample_order()
    a = with_prior_max(t, ["trip"], order, "speed", tick="timestamp", block_ticks=5)
    b = with_prior_max(t, ["trip"], order, "speed", tick="timestamp", block_ticks=None)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_even_blocks_are_even_and_equal_the_plain_window(spark, sf_odd):
    t = spark.read.parquet(os.path.join(sf_odd, "telemetry.parquet"))
    sizes = even_blocks(t, ["weather"], dv.ORDER_COLUMNS, 200).groupBy("weather", "__blk").count().agg({"count": "max"}).first()[0]
    assert t.count() > 2_000 and sizes <= 400
    for keys in (["weather"], ["trip"]):
        plain, blocked = (
            with_previous(t, keys, dv.ORDER_COLUMNS, ["speed", "gyro_z"], block_ticks=b, block_rows=200).drop("__pos") for b in (None, "even"))
        assert plain.exceptAll(blocked).count() == 0 and blocked.exceptAll(plain).count() == 0
