"""Data-quality checks and clean-up of stored telemetry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.operators.driving import ORDER_COLUMNS, TELEMETRY_COLUMNS
from fleetspark.operators.ordered import choose_block_ticks, with_previous, with_prior_max


def drop_exact_repeats(df: DataFrame) -> DataFrame:
    """One row per distinct row; nulls equal nulls and NaN equals NaN."""
    return df.dropDuplicates()


def telemetry_quality(df: DataFrame) -> DataFrame:
    """Repeats, tied ticks, nulls, NaN yaw and speed glitches per trip.

    Three partial-then-final aggregates roll the table up: to distinct rows
    with their multiplicity, then to (trip, tick) with the number of distinct
    rows carrying it, then to the trip.  No step holds a trip in one task
    and no join is needed.
    """
    distinct = df.groupBy(*TELEMETRY_COLUMNS).agg(F.count(F.lit(1)).alias("n"))

    def times(cond):
        return F.sum(F.when(cond, F.col("n")).otherwise(F.lit(0)))

    per_tick = distinct.groupBy("trip", "timestamp").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("versions"),
        times(F.col("speed").isNull()).alias("null_speed"),
        times(F.col("steering_angle").isNull()).alias("null_steering"),
        times(F.col("weather").isNull()).alias("null_weather"),
        times(F.col("gyro_z").isNull()).alias("null_yaw"),
        times(F.isnan("gyro_z")).alias("nan_yaw"),
        times(F.col("speed") > 250).alias("speed_over_250"),
    )
    return per_tick.groupBy("trip").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        (F.sum("rows") - F.sum("versions")).cast("bigint").alias("exact_repeats"),
        F.count_if(F.col("timestamp").isNotNull() & (F.col("versions") >= 2)).cast("bigint").alias("tied_ticks"),
        F.sum(F.when(F.col("timestamp").isNull(), F.col("rows")).otherwise(F.lit(0))).cast("bigint")
        .alias("null_timestamp"),
        *[F.sum(c).cast("bigint").alias(c) for c in
          ["null_speed", "null_steering", "null_weather", "null_yaw", "nan_yaw", "speed_over_250"]],
    )


def overspeed_episodes(
    df: DataFrame, limit: int = 90, block_ticks: int | str | None = "auto"
) -> DataFrame:
    """Maximal runs of consecutive samples above ``limit`` within each trip.

    A run starts at a fast row whose previous row (in sample order) is not
    fast; every fast row belongs to the latest start at or before it.  Both
    steps use blocked look-backs, so a long trip is spread over many tasks.
    A null speed ends a run.
    """
    fast = F.coalesce(F.col("speed") > limit, F.lit(False))
    marked = df.select(*TELEMETRY_COLUMNS, fast.alias("__fast"))
    block_ticks = choose_block_ticks(df, ["trip"], block_ticks)
    prev = with_previous(marked, ["trip"], ORDER_COLUMNS, ["__fast"], block_ticks=block_ticks)
    starts = F.col("__fast") & ~F.coalesce(F.col("__p1___fast"), F.lit(False))
    flagged = prev.select(
        *TELEMETRY_COLUMNS, "__fast", "__pos",
        F.when(starts, F.col("__pos")).alias("__start"),
    )
    # Order by the look-back's own positions, so exact repeats keep one order.
    latest = with_prior_max(
        flagged, ["trip"], [F.col("__pos")], "__start", tick="timestamp", block_ticks=block_ticks
    )
    episode = F.greatest(F.col("__start"), F.col("__prior_max"))
    fast_rows = latest.where("__fast").select("trip", "timestamp", "speed", "__pos", episode.alias("__ep"))
    return fast_rows.groupBy("trip", "__ep").agg(
        F.min_by("timestamp", "__pos").alias("start_tick"),
        F.max_by("timestamp", "__pos").alias("end_tick"),
        F.count(F.lit(1)).alias("samples"),
        F.max("speed").alias("max_speed"),
    ).drop("__ep")
