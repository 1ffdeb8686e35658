"""Driving features and graded driving events.

Telemetry rows are ordered within a group (by default the weather text, or
the trip) by tick, with every other column as a tie-breaker so that the
order is total.  Six features come from each row and its predecessors, and
four events are graded 0 (none), 1 (moderate) or 2 (severe) from them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetspark.operators.ordered import with_previous

# Telemetry columns in stored order.
TELEMETRY_COLUMNS = [
    "trip", "timestamp", "speed", "steering_angle", "weather",
    "accel_x", "accel_y", "accel_z", "gyro_x", "gyro_y", "gyro_z",
]

# Tie-breakers after the tick, in order.
TIE_BREAKERS = [
    "trip", "speed", "steering_angle", "gyro_z",
    "accel_x", "accel_y", "accel_z", "gyro_x", "gyro_y", "weather",
]

FEATURE_COLUMNS = [
    "acceleration", "jerk", "speed_variation", "steering_variation",
    "overspeed_value", "yaw_rate",
]

EVENT_COLUMNS = ["hard_braking", "hard_acceleration", "overspeeding", "aggressive_steering"]


# Ordering columns of samples: the tick, then every other column as a tie-breaker.
ORDER_COLUMNS = ["timestamp", *TIE_BREAKERS]


def sample_order(tick: str = "timestamp") -> list[Column]:
    """Total order of samples: tick, then every other column, all ascending with nulls first.

    Spark sorts NaN above every number, as required.
    """
    return [F.col(tick).asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in TIE_BREAKERS]


@dataclass(frozen=True)
class Thresholds:
    """Cut-offs of the four driving events.

    ``open_acceleration`` selects the alternative rule set whose moderate
    hard-acceleration band has no upper bounds on jerk and speed change.
    """

    speed_limit: int = 90
    overspeed_margin: int = 5
    straight_yaw: float = 5.0
    turning_yaw: float = 10.0
    severe_jerk: float = 1.0
    moderate_jerk: float = 0.3
    severe_speed_change: int = 10
    moderate_speed_change: int = 7
    severe_steering_change: int = 10
    moderate_steering_change: int = 7
    acceleration_divisor: float = 2.0
    open_acceleration: bool = False


DEFAULT = Thresholds()
OPEN = Thresholds(open_acceleration=True)


def driving_features(
    df: DataFrame,
    keys: Sequence[str] = ("weather",),
    thresholds: Thresholds = DEFAULT,
    block_ticks: int | str | None = "auto",
    keep: Sequence[str] = ("trip", "timestamp", "weather"),
    position: bool = False,
) -> DataFrame:
    """The six driving features of every telemetry row.

    acceleration = (speed - previous speed) / 2, 0 without a previous row or
    with a null speed on either row; jerk = acceleration - previous
    acceleration.  Then null speed and steering count as 0:
    speed_variation and steering_variation are differences to the previous
    row (0 on the first row) and overspeed_value = limit - speed.  yaw_rate is
    gyro_z with null or NaN as 0.  ``keep`` columns are copied first;
    ``position`` adds ``position``, the row's sortable place in its group.
    """
    t = thresholds
    prev = with_previous(
        df, keys, ORDER_COLUMNS, ["speed", "steering_angle"], block_ticks=block_ticks
    )
    speed, p1, p2 = F.col("speed"), F.col("__p1_speed"), F.col("__p2_speed")
    div = F.lit(t.acceleration_divisor)
    acceleration = F.when(speed.isNull() | p1.isNull(), F.lit(0.0)).otherwise((speed - p1) / div)
    prev_acceleration = F.when(p1.isNull() | p2.isNull(), F.lit(0.0)).otherwise((p1 - p2) / div)
    first = F.col("__first")
    zero = F.lit(0).cast("bigint")
    speed_variation = F.when(first, zero).otherwise(
        F.coalesce(speed, zero) - F.coalesce(p1, zero)
    )
    steer, s1 = F.col("steering_angle"), F.col("__p1_steering_angle")
    steering_variation = F.when(first, zero).otherwise(
        F.coalesce(steer, zero) - F.coalesce(s1, zero)
    )
    gz = F.col("gyro_z")
    yaw = F.when(gz.isNull() | F.isnan(gz), F.lit(0.0)).otherwise(gz)
    return prev.select(
        *[F.col(c) for c in keep],
        acceleration.cast("double").alias("acceleration"),
        (acceleration - prev_acceleration).cast("double").alias("jerk"),
        speed_variation.cast("bigint").alias("speed_variation"),
        steering_variation.cast("bigint").alias("steering_variation"),
        (F.lit(t.speed_limit) - F.coalesce(speed, zero)).cast("bigint").alias("overspeed_value"),
        yaw.cast("double").alias("yaw_rate"),
        *([F.col("__pos").alias("position")] if position else []),
    )


def grade_levels(thresholds: Thresholds = DEFAULT) -> dict[str, Column]:
    """The four event levels (0, 1 or 2) as expressions over the feature columns."""
    t = thresholds
    yaw, jerk = F.col("yaw_rate"), F.col("jerk")
    dv, ds, ov = F.col("speed_variation"), F.col("steering_variation"), F.col("overspeed_value")
    straight = yaw <= t.straight_yaw
    turning = yaw >= t.turning_yaw
    severe_jerk = jerk >= t.severe_jerk
    moderate_jerk = (jerk >= t.moderate_jerk) & (jerk <= t.severe_jerk)

    braking = (
        F.when(straight & severe_jerk & (dv <= -t.severe_speed_change), 2)
        .when(
            straight & moderate_jerk
            & (dv > -t.severe_speed_change) & (dv <= -t.moderate_speed_change),
            1,
        )
        .otherwise(0)
    )
    if t.open_acceleration:
        moderate_acc = straight & (jerk >= t.moderate_jerk) & (dv >= t.moderate_speed_change)
    else:
        moderate_acc = (
            straight & moderate_jerk
            & (dv >= t.moderate_speed_change) & (dv < t.severe_speed_change)
        )
    acceleration = (
        F.when(straight & severe_jerk & (dv >= t.severe_speed_change), 2)
        .when(moderate_acc, 1)
        .otherwise(0)
    )
    overspeeding = (
        F.when(ov < 0, 2).when((ov >= 0) & (ov <= t.overspeed_margin), 1).otherwise(0)
    )
    steering = (
        F.when(turning & (ds >= t.severe_steering_change), 2)
        .when(
            turning & (ds >= t.moderate_steering_change) & (ds < t.severe_steering_change), 1
        )
        .otherwise(0)
    )
    return {
        "hard_braking": braking,
        "hard_acceleration": acceleration,
        "overspeeding": overspeeding,
        "aggressive_steering": steering,
    }


def grade_columns(thresholds: Thresholds = DEFAULT) -> list[Column]:
    """The four event levels as named int columns."""
    return [c.cast("int").alias(n) for n, c in grade_levels(thresholds).items()]


def grade_events(features: DataFrame, thresholds: Thresholds = DEFAULT) -> DataFrame:
    """Append the four event levels to a frame of driving features."""
    return features.select("*", *grade_columns(thresholds))


def driving_events(
    df: DataFrame,
    keys: Sequence[str] = ("weather",),
    thresholds: Thresholds = DEFAULT,
    block_ticks: int | str | None = "auto",
    keep: Sequence[str] = ("trip", "timestamp", "weather"),
) -> DataFrame:
    """Features and event levels of every telemetry row (lags within ``keys``)."""
    return grade_events(
        driving_features(df, keys, thresholds, block_ticks=block_ticks, keep=keep), thresholds
    )


def event_count_columns(prefix: str = "", severe: bool = False) -> list[Column]:
    """Counts of rows with each event above level 0 (or at level 2 when ``severe``)."""
    level = 2 if severe else 1
    suffix = "_severe" if severe else ""
    return [
        F.count_if(F.col(e) >= level).cast("bigint").alias(f"{prefix}{e}{suffix}")
        for e in EVENT_COLUMNS
    ]


def event_counts(events: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Rows with each event above level 0, per key or over the whole input."""
    if keys:
        return events.groupBy(*keys).agg(*event_count_columns())
    return events.agg(*event_count_columns())


def event_flags(events: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Four moderate-event flags (level exactly 1) and their total over the input.

    With ``keys`` the total is taken per key.  The total is computed by an
    aggregate and joined back, never by an unpartitioned window.
    """
    flags = [
        (F.col("hard_braking") == 1).cast("int").alias("braking_flag"),
        (F.col("hard_acceleration") == 1).cast("int").alias("acceleration_flag"),
        (F.col("overspeeding") == 1).cast("int").alias("overspeed_flag"),
        (F.col("aggressive_steering") == 1).cast("int").alias("steering_flag"),
    ]
    flagged = events.select("*", *flags)
    total = (
        F.col("braking_flag") + F.col("acceleration_flag")
        + F.col("overspeed_flag") + F.col("steering_flag")
    )
    if keys:
        totals = flagged.groupBy(*keys).agg(F.sum(total).cast("bigint").alias("score_dec_count"))
        cond = [flagged[k].eqNullSafe(totals[k]) for k in keys]
        return flagged.join(totals, on=cond, how="left").select(
            *[flagged[c] for c in flagged.columns], totals["score_dec_count"]
        )
    grand = flagged.agg(F.coalesce(F.sum(total), F.lit(0)).cast("bigint"))
    # A scalar subquery: one value computed once and attached to every row.
    return flagged.withColumn("score_dec_count", grand.scalar())
