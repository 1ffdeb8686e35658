"""Per-trip reports built from graded telemetry and exported scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetspark.functions.text import parse_decimal_text
from fleetspark.operators.driving import (
    EVENT_COLUMNS,
    FEATURE_COLUMNS,
    TELEMETRY_COLUMNS,
    TIE_BREAKERS,
    event_count_columns,
    sample_order,
)


def tick_bucket(tick: Column | str = "timestamp", width: int = 60) -> Column:
    """floor((tick - 1) / width): ticks 1..width are bucket 0; null stays null."""
    tick = F.col(tick) if isinstance(tick, str) else tick
    return F.floor((tick - F.lit(1)) / F.lit(width)).cast("bigint")


def typed_scores(scores: DataFrame, *keep: str) -> DataFrame:
    """The exported score sheet with scores read as numbers and a validity flag."""
    score = parse_decimal_text("score")
    return scores.select(
        "trip",
        "bucket",
        score.alias("score"),
        F.col("score").alias("score_text"),
        (score.isNotNull() & (score >= 0) & (score <= 100)).alias("valid"),
        *keep,
    )


def merged_scores(state: DataFrame | None, exported: DataFrame) -> DataFrame:
    """Current score of each trip and bucket after further export rows.

    The row exported last counts, then the one with the greatest ``row_id``.  Columns:
    ``trip``, ``bucket``, ``last`` (``exported_at``, ``row_id``, ``score``), ``exports`` and ``seen``,
    the greatest row id taken.  Rows without a trip or bucket only move ``seen``, in a row of their own.
    """
    keyed = F.col("trip").isNotNull() & F.col("bucket").isNotNull()
    valid = typed_scores(exported.select("trip", "bucket", "score", "exported_at", "row_id"), "exported_at", "row_id")
    rows = valid.select(
        *(F.when(keyed, F.col(c)).alias(c) for c in ("trip", "bucket")),
        F.struct("exported_at", "row_id", F.when(F.col("valid"), F.col("score")).alias("score")).alias("last"),
        F.lit(1).cast("bigint").alias("exports"), F.col("row_id").alias("seen"))
    rows = rows if state is None else rows.unionByName(state)
    return rows.groupBy("trip", "bucket").agg(F.max("last").alias("last"), F.sum("exports").alias("exports"), F.max("seen").alias("seen"))


def score_lists(typed: DataFrame) -> DataFrame:
    """Each non-null trip's scores as an array ordered by bucket, then score (nulls first)."""
    return (
        typed.where(F.col("trip").isNotNull())
        .groupBy("trip")
        .agg(F.sort_array(F.collect_list(F.struct("bucket", "score"))).alias("pairs"))
        .select("trip", F.transform("pairs", lambda p: p["score"]).alias("score"))
    )


def _field(name: str):
    """A one-argument lambda picking a struct field (for ``F.transform``)."""
    return lambda r: r[name]


def feature_series(features: DataFrame, keys: Sequence[str] = ("trip",)) -> DataFrame:
    """Seven parallel arrays per key: ticks and the six features in sample order.

    ``features`` carries ``position`` from the look-back, so element i of
    every array describes the same row even among exact repeats.  Rows are
    sorted inside each block of ticks first, then the sorted blocks are
    concatenated, so a long trip is sorted by many tasks.
    """
    row = F.struct(
        F.col("position.rn").alias("rn"), F.col("timestamp"), *[F.col(c) for c in FEATURE_COLUMNS]
    )
    blocks = features.groupBy(*keys, F.col("position.blk").alias("blk")).agg(
        F.sort_array(F.collect_list(row)).alias("rows")
    )
    whole = blocks.groupBy(*keys).agg(
        F.flatten(
            F.transform(
                F.sort_array(F.collect_list(F.struct("blk", "rows"))), _field("rows")
            )
        ).alias("rows")
    )
    series = F.struct(
        F.transform("rows", _field("timestamp")).alias("timestamp"),
        *[F.transform("rows", _field(c)).alias(c) for c in FEATURE_COLUMNS],
    )
    return whole.select(*keys, series.alias("input_data"))


def trip_summary(events: DataFrame) -> DataFrame:
    """Samples, tick span, speeds, most frequent weather and event counts per trip."""
    return events.groupBy("trip").agg(
        F.count(F.lit(1)).alias("samples"),
        F.min("timestamp").alias("first_tick"),
        F.max("timestamp").alias("last_tick"),
        F.avg("speed").alias("avg_speed"),
        F.max("speed").alias("max_speed"),
        F.mode("weather", True).alias("weather"),
        *event_count_columns(),
    )


def first_rows(df: DataFrame, n: int, order: Sequence[Column]) -> DataFrame:
    """The first ``n`` rows in ``order``; a top-k per partition, then a merge."""
    return df.orderBy(*order).limit(n)


def row_slice(df: DataFrame, start: int, stop: int, order: Sequence[Column]) -> DataFrame:
    """Rows at positions [start, stop) of ``order``, counted from 0."""
    return df.orderBy(*order).offset(start).limit(max(stop - start, 0))


def trip_first_order() -> list[Column]:
    return [F.col("trip").asc_nulls_first()] + sample_order()


def bucket_samples(df: DataFrame, width: int = 60, keys: Sequence[str] = ("trip",)) -> DataFrame:
    """The earliest row (in sample order) of every non-empty tick bucket of every key."""
    order_fields = ["timestamp"] + TIE_BREAKERS
    earliest = F.min(F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order_fields)]))
    picked = (
        df.where(F.col("timestamp").isNotNull())
        .groupBy(*keys, tick_bucket("timestamp", width).alias("bucket"))
        .agg(earliest.alias("r"))
    )
    pos = {c: f"o{i}" for i, c in enumerate(order_fields)}
    return picked.select(
        "bucket", *[F.col("r")[pos[c]].alias(c) for c in TELEMETRY_COLUMNS]
    )


def bucket_distinct_counts(flagged: DataFrame, width: int = 60) -> DataFrame:
    """Rows and distinct table-wide flag totals per tick bucket, trips mixed."""
    return (
        flagged.where(F.col("timestamp").isNotNull())
        .groupBy(tick_bucket("timestamp", width).alias("bucket"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("score_dec_count").alias("distinct_scores"),
        )
    )


def weather_event_rates(events: DataFrame) -> DataFrame:
    """Samples, event counts and events per 1,000 samples for every weather text."""
    counts = events.groupBy("weather").agg(
        F.count(F.lit(1)).alias("samples"), *event_count_columns()
    )
    names = ["braking", "acceleration", "overspeeding", "steering"]
    return counts.select(
        "*",
        *[
            (F.col(e) * F.lit(1000.0) / F.col("samples")).alias(f"{n}_per_1000")
            for e, n in zip(EVENT_COLUMNS, names)
        ],
    )


def bucket_event_counts(events: DataFrame, width: int = 60) -> DataFrame:
    """Per (trip, tick bucket), rows with each event above level 0."""
    return (
        events.where(F.col("timestamp").isNotNull())
        .groupBy("trip", tick_bucket("timestamp", width).alias("bucket"))
        .agg(*event_count_columns())
    )
