"""Object-store listings: suffix and day filters, daily volumes and a modification-time cursor."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetspark.functions.time import utc_date

ARCHIVE_PREFIX = "s3a://fleet-archive/"


def with_suffix(listing: DataFrame, suffix: str = ".json") -> DataFrame:
    """Objects whose path ends with ``suffix`` exactly (case-sensitive)."""
    return listing.where(F.col("path").endswith(suffix))


def utc_midnight(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def modified_on(listing: DataFrame, day: dt.date) -> DataFrame:
    """Objects modified on ``day`` in UTC: from midnight inclusive to the next midnight exclusive.

    The bounds are literal instants, so the filter reaches the scan.
    """
    start = utc_midnight(day)
    end = start + dt.timedelta(days=1)
    ts = F.col("modificationTime")
    return listing.where((ts >= F.lit(start)) & (ts < F.lit(end)))


def archive_kind(path: Column | str = "path", prefix: str = ARCHIVE_PREFIX) -> Column:
    """The text between the archive prefix and the first '/site-' (null for other paths)."""
    path = F.col(path) if isinstance(path, str) else path
    pattern = "^" + prefix.replace(".", r"\.") + r"(.+?)/site-"
    return F.when(path.rlike(pattern), F.regexp_extract(path, pattern, 1))


def daily_volume(listing: DataFrame) -> DataFrame:
    """Objects, bytes, JSON objects and empty objects per archive area and UTC day."""
    return listing.groupBy(
        archive_kind().alias("kind"), utc_date("modificationTime").alias("day")
    ).agg(
        F.count(F.lit(1)).alias("objects"),
        F.sum("length").alias("bytes"),
        F.count_if(F.col("path").endswith(".json")).alias("json_objects"),
        F.count_if(F.col("length") == 0).alias("empty_objects"),
    )


def modified_after(listing: DataFrame, cursor: dt.datetime) -> DataFrame:
    """Objects modified strictly after ``cursor``."""
    return listing.where(F.col("modificationTime") > F.lit(cursor))
