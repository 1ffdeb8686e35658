"""Schema-level helpers: conforming, validating, positional typing, zero-filling and unions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Raw telemetry rows by position: one skipped column (the sample date), then
# three accelerometer and three gyroscope readings, trip, tick, steering
# angle, speed and weather.
RAW_TELEMETRY = [
    (None, None),
    ("accel_x", "double"), ("accel_y", "double"), ("accel_z", "double"),
    ("gyro_x", "double"), ("gyro_y", "double"), ("gyro_z", "double"),
    ("trip", "bigint"), ("timestamp", "bigint"), ("steering_angle", "bigint"),
    ("speed", "bigint"), ("weather", None),
]


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """The schema's fields in order: present columns cast to the field type, missing ones as typed nulls.

    Extra columns are dropped.
    """
    present = set(df.columns)
    return df.select(*[
        (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ])


def validate(df: DataFrame, schema: T.StructType, strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """Split rows into (valid, rejected) against ``schema``.

    A row is rejected when a non-nullable field is null (``null_<field>``) or
    a value does not convert to the field type (``bad_type_<field>``); the
    first failing field names the reason.  ``strict`` fails the job on the
    first rejected row instead.
    """
    checks: list[tuple[Column, str]] = []
    for f in schema.fields:
        if f.name not in df.columns:
            if not f.nullable:
                checks.append((F.lit(True), f"null_{f.name}"))
            continue
        c = F.col(f.name)
        if not f.nullable:
            checks.append((c.isNull(), f"null_{f.name}"))
        checks.append((c.isNotNull() & c.try_cast(f.dataType).isNull(), f"bad_type_{f.name}"))
    reason = F.lit(None).cast("string")
    for cond, name in reversed(checks):
        reason = F.when(cond, F.lit(name)).otherwise(reason)
    if strict:
        reason = F.when(reason.isNotNull(), F.raise_error(F.concat(F.lit("rejected row: "), reason)))
    tagged = df.withColumn("reason", reason)
    valid = conform(tagged.where(F.col("reason").isNull()), schema)
    rejected = tagged.where(F.col("reason").isNotNull())
    return valid, rejected


def type_telemetry(raw: DataFrame) -> DataFrame:
    """Type raw telemetry by position; integers go through double first, so '72.9' reads as 72."""
    cols = raw.columns
    out = []
    for (name, dtype), source in zip(RAW_TELEMETRY, cols):
        if name is None:
            continue
        c = F.col(source)
        if dtype == "bigint":
            c = c.try_cast("double").try_cast("bigint")
        elif dtype is not None:
            c = c.try_cast(dtype)
        out.append(c.alias(name))
    return raw.select(*out)


def fill_numeric_nulls(df: DataFrame, value: int = 0) -> DataFrame:
    """Replace null and NaN in every numeric column by ``value``; strings stay null."""
    return df.fillna(value)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Concatenate by column name, keeping duplicates; missing columns become null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def tick_range(df: DataFrame, lo: int, hi: int, tick: str = "timestamp") -> DataFrame:
    """Rows with ``lo <= tick <= hi`` (null ticks excluded); the predicate reaches the scan."""
    return df.where(F.col(tick).between(lo, hi))
