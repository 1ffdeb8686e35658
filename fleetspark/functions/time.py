"""Time helpers that do not depend on the session time zone.

Truncations work on microseconds since the epoch, so a UTC minute, hour or
day is the same whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

# Wall-clock text written by the diagnostic tool, e.g. "1/16/2024, 8:04:11 AM".
US_WALL_CLOCK = "M/d/yyyy, h:mm:ss a"


def floor_utc(ts: Column | str, seconds: int) -> Column:
    """Truncate an instant to a multiple of ``seconds`` counted from the epoch."""
    step = seconds * MICROS_PER_SECOND
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.timestamp_micros(F.floor(micros / F.lit(step)) * F.lit(step))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_day_start(day: Column) -> Column:
    """Midnight UTC at the start of ``day`` as an instant."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * F.lit(86_400))


def parse_wall_clock(text: Column | str, pattern: str = US_WALL_CLOCK) -> Column:
    """Read local wall-clock text into ``timestamp_ntz``; unreadable text gives null."""
    text = F.col(text) if isinstance(text, str) else text
    # Read as UTC and counted from the epoch, so that gaps of the session zone do not move the clock.
    read = F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(f"{pattern} Z"))
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=F.unix_seconds(read))


def wall_clock_as_utc(clock: Column | str) -> Column:
    """The instant at which a UTC clock shows ``clock`` (a ``timestamp_ntz``)."""
    clock = F.col(clock) if isinstance(clock, str) else clock
    since = clock - F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_micros((since.cast("interval second").cast("decimal(18,6)") * MICROS_PER_SECOND).cast("bigint"))


# ISO-8601 instant with 'Z' or a +hh:mm / -hh:mm offset and 1-9 fraction digits.
ISO_INSTANT = (
    r"^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2})(?:\.(\d{1,9}))?(Z|[+-]\d{2}:\d{2})\z"
)


def parse_iso_instant(text: Column | str) -> Column:
    """Read ISO-8601 text with an explicit offset as a UTC instant.

    Fractions beyond microseconds are cut; text of any other form gives null.
    """
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(ISO_INSTANT), F.try_to_timestamp(text))


def iso_offset_minutes(text: Column | str) -> Column:
    """The written UTC offset of ISO-8601 text in minutes; null when unreadable."""
    text = F.col(text) if isinstance(text, str) else text
    zone = F.regexp_extract(text, ISO_INSTANT, 4)
    sign = F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    minutes = sign * (
        F.substring(zone, 2, 2).cast("int") * 60 + F.substring(zone, 5, 2).cast("int")
    )
    return F.when(parse_iso_instant(text).isNull(), F.lit(None).cast("int")).otherwise(
        F.when(zone == "Z", F.lit(0)).otherwise(minutes)
    )


def parse_http_date(text: Column | str) -> Column:
    """Read an HTTP date such as 'Tue, 16 Jan 2024 08:04:11 GMT' as an instant."""
    text = F.col(text) if isinstance(text, str) else text
    without_weekday = F.regexp_replace(text, r"^\s*[A-Za-z]{3},\s*", "")
    return F.try_to_timestamp(without_weekday, F.lit("dd MMM yyyy HH:mm:ss z"))


def previous_day(as_of: Column) -> Column:
    """The calendar day before ``as_of``."""
    return F.date_sub(as_of, 1)
