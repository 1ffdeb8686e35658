"""Service logs: JSON lines into typed rows, rejects, counts, latencies and masking.

A log line is one JSON object with the fields ``@timestamp, @version,
message, logger_name, thread_name, level, level_value``.  Lines are trimmed;
blank lines are skipped; anything that is not a JSON object is a reject.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.functions.jsontext import evaluate_once, json_kind_of_text, parse_whole
from fleetspark.functions.text import strip_chars, trim_white
from fleetspark.functions.time import floor_utc, iso_offset_minutes, parse_iso_instant, utc_date
from fleetspark.tables import run_dir

LOG_FIELDS = [
    ("@timestamp", "string"), ("@version", "string"), ("message", "string"),
    ("logger_name", "string"), ("thread_name", "string"), ("level", "string"),
    ("level_value", "int"),
]

# E-mail address: letters or marks of any script, digits and . _ % + -, then '@',
# then a domain of letters, digits, '.' and '-' that contains a dot.
EMAIL = r"[\p{L}\p{M}\p{Nd}._%+\-]+@[\p{L}\p{Nd}.\-]*\.[\p{L}\p{Nd}.\-]*"
# Access token: a maximal run of letters, digits, '.', '_' and '-' starting 'eyJ'.
TOKEN = r"(?<![A-Za-z0-9._\-])eyJ[A-Za-z0-9._\-]*"
# 'Time Taken : N ms for E'
TIME_TAKEN = r"^Time Taken : ([0-9]+) ms for (\S+)\z"
# 'Request received: METHOD /path'
REQUEST_RECEIVED = r"^Request received: (\S+) (\S+)\z"
# 'Started A in S seconds (JVM running for J)'
STARTED = r"^Started (\w+) in ([0-9]+(?:\.[0-9]+)?) seconds \(JVM running for ([0-9]+(?:\.[0-9]+)?)\)"


def parse_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Parse raw lines: adds text, blank, v (variant), reason (null when well formed).

    Keeps every input column.
    """
    text = trim_white(F.col(line))
    parsed = parse_whole(lines.select("*", text.alias("text")), "text", "v")
    kind = json_kind_of_text(F.col("text"), F.col("v"))
    return parsed.select(
        "*",
        (F.col("text") == "").alias("blank"),
        F.when(F.col("text") == "", F.lit(None))
        .when(F.col("v").isNull(), F.lit("not_json"))
        .when(kind != "object", F.lit("not_object"))
        .alias("reason"),
    )


def log_fields() -> list[Column]:
    """The seven log fields, read from the parsed line, under their wire names."""
    return [
        F.try_variant_get(F.col("v"), f"$['{name}']", dtype).alias(name) for name, dtype in LOG_FIELDS
    ]


def clean_column_names(df: DataFrame, chars: str = "@") -> DataFrame:
    """Remove ``chars`` from every top-level column name; raise on a resulting collision."""
    names = [strip_chars(c, chars) for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"column names collide after removing {chars!r}: {names}")
    return df.toDF(*names)


def well_formed(parsed: DataFrame, keep: Sequence[str] = ("file_path", "line_no")) -> DataFrame:
    """Well-formed lines with their fields, '@' removed from the field names."""
    rows = parsed.where(~F.col("blank") & F.col("reason").isNull()).select(*keep, *log_fields())
    return clean_column_names(rows)


def rejected(parsed: DataFrame) -> DataFrame:
    """Lines that are not JSON objects, with the original text and the reason."""
    return parsed.where(F.col("reason").isNotNull()).select("file_path", "line_no", "line", "reason")


def service_name(path: Column | str = "file_path") -> Column:
    """The third '/'-separated segment of the path (logs/<node>/<service>/...), null if there are fewer."""
    path = F.col(path) if isinstance(path, str) else path
    return F.try_element_at(F.split(path, "/"), F.lit(3))


def distinct_per_service(lines: DataFrame, *fields: str) -> DataFrame:
    """Well-formed lines with service, event_time and ``fields``, a line text repeated within a service kept once.

    Takes raw lines (file_path, line).  Lines are told apart by a 256-bit hash, so that
    only the hash and the named fields are shuffled; filters on the fields run before that.
    """
    texts = lines.select("file_path", trim_white(F.col("line")).alias("text")).where(F.col("text") != "")
    parsed = parse_whole(texts, "text", "v")
    objects = parsed.where(json_kind_of_text(F.col("text"), F.col("v")) == "object")
    read = objects.select(service_name("file_path").alias("service"), F.unhex(F.sha2("text", 256)).alias("same"), *log_fields())
    return read.select(
        "service", "same", parse_iso_instant(F.col("@timestamp")).alias("event_time"), *fields).distinct().drop("same")


def level_counts(lines: DataFrame) -> DataFrame:
    return lines.groupBy("service", utc_date("event_time").alias("day"), "level").agg(
        F.count(F.lit(1)).alias("lines")
    )


def error_rate(lines: DataFrame, seconds: int = 3600) -> DataFrame:
    """Lines, errors and error share per service and UTC hour."""
    return (
        lines.where(F.col("event_time").isNotNull())
        .groupBy("service", floor_utc("event_time", seconds).alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("level") == "ERROR").alias("errors"),
        )
        .select("*", (F.col("errors") / F.col("lines")).cast("double").alias("error_share"))
    )


def error_groups(lines: DataFrame) -> DataFrame:
    """Error lines whose first message lines differ only in numbers, counted per service and logger."""
    first_line = F.regexp_extract("message", r"^[^\r\n]*", 0)
    return lines.where(F.col("level") == "ERROR").groupBy(
        "service", "logger_name", F.regexp_replace(first_line, "[0-9]+", "#").alias("pattern"),
    ).agg(F.count(F.lit(1)).alias("errors"), F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen"))


def calls(lines: DataFrame) -> DataFrame:
    """'Time Taken' lines as (service, endpoint, ms) with the UTC day."""
    msg = F.col("message")
    return lines.where(msg.rlike(TIME_TAKEN)).select(
        "service",
        F.regexp_extract(msg, TIME_TAKEN, 2).alias("endpoint"),
        F.regexp_extract(msg, TIME_TAKEN, 1).try_cast("bigint").alias("ms"),
        utc_date("event_time").alias("day"),
    )


def latency_by_day(call_rows: DataFrame) -> DataFrame:
    """Calls and nearest-rank percentiles per service, endpoint and day; calls without a readable time have a null day."""
    return latency(call_rows, "day").select("service", "endpoint", "day", "calls", "p50_ms", "p95_ms")


def latency(call_rows: DataFrame, *more_keys: str) -> DataFrame:
    """Exact latency summary per (service, endpoint); percentiles are nearest-rank."""
    return call_rows.groupBy("service", "endpoint", *more_keys).agg(
        F.count(F.lit(1)).alias("calls"),
        F.min("ms").alias("min_ms"),
        F.max("ms").alias("max_ms"),
        F.avg("ms").alias("avg_ms"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY ms)").cast("bigint").alias("p50_ms"),
        F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY ms)").cast("bigint").alias("p95_ms"),
    )


def latency_approx(call_rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 95th percentile from a mergeable sketch, rank error below 1/accuracy."""
    q = F.percentile_approx("ms", [0.5, 0.95], accuracy)
    return call_rows.groupBy("service", "endpoint").agg(
        F.count(F.lit(1)).alias("calls"), q.alias("q")
    ).select(
        "service", "endpoint", "calls",
        F.col("q")[0].cast("bigint").alias("p50_ms"),
        F.col("q")[1].cast("bigint").alias("p95_ms"),
    )


def startups(lines: DataFrame) -> DataFrame:
    msg = F.col("message")
    return lines.where(msg.rlike(STARTED)).select(
        "service", "event_time",
        F.regexp_extract(msg, STARTED, 1).alias("application"),
        F.regexp_extract(msg, STARTED, 2).cast("double").alias("start_seconds"),
        F.regexp_extract(msg, STARTED, 3).cast("double").alias("jvm_seconds"),
    )


def mask(message: Column) -> Column:
    """Replace e-mail addresses by '<email>', then access tokens by '<token>'."""
    return F.regexp_replace(F.regexp_replace(message, EMAIL, "<email>"), TOKEN, "<token>")


def time_normalize(parsed: DataFrame) -> DataFrame:
    rows = parsed.where(~F.col("blank") & F.col("reason").isNull()).select(
        "file_path", "line_no",
        F.try_variant_get(F.col("v"), "$['@timestamp']", "string").alias("timestamp_text"),
    )
    return rows.select(
        "*",
        parse_iso_instant(F.col("timestamp_text")).alias("event_time"),
        iso_offset_minutes(F.col("timestamp_text")).alias("offset_minutes"),
    )


def concurrency(requests: DataFrame, seconds: int = 3600) -> DataFrame:
    """Per service and UTC hour: requests received, those never finished, and the most in flight at one instant.

    Takes ``service``, ``requested_at`` and ``completed_at``; both instants belong to the request.  A
    request is counted in every hour that it touches, so hours are independent of each other.
    """
    step = seconds * 1000
    begin, end = F.unix_millis("requested_at"), F.unix_millis("completed_at")
    rows = requests.select("service", begin.alias("begin"), F.when(end >= begin, end).alias("end"), F.col("completed_at").isNull().alias("open"))
    first, last = (F.floor(F.col(c) / step) for c in ("begin", "end"))
    rows = rows.withColumn("first", first).withColumn("slot", F.explode(F.sequence("first", F.coalesce(last, "first"))))
    # An end counts from the instant after it; ends in later hours need no mark.
    marks = F.array(
        F.struct(F.greatest("begin", F.col("slot") * step).alias("at"), F.when(F.col("end").isNull(), 0).otherwise(1).alias("change")),
        F.struct((F.col("end") + 1).alias("at"), F.lit(-1).alias("change")))
    received = (F.col("slot") == F.col("first")).cast("int")
    changes = rows.select("service", "slot", received.alias("received"), "open", F.posexplode(marks).alias("i", "mark")).where(
        F.col("mark.at") < (F.col("slot") + 1) * step)
    instants = changes.groupBy("service", "slot", "mark.at").agg(
        F.sum("mark.change").alias("change"), F.sum(F.when(F.col("i") == 0, F.col("received"))).alias("requests"),
        F.sum(F.when((F.col("i") == 0) & F.col("open"), F.col("received"))).alias("unfinished"))
    so_far = Window.partitionBy("service", "slot").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    hours = instants.withColumn("in_flight", F.sum("change").over(so_far)).groupBy("service", "slot").agg(
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("requests", "unfinished")), F.max("in_flight").alias("peak_in_flight"))
    return hours.select("service", F.timestamp_millis(F.col("slot") * step).alias("hour"), "requests", "unfinished",
                        F.greatest("peak_in_flight", F.lit(0)).cast("bigint").alias("peak_in_flight"))


def request_steps(parsed: DataFrame) -> DataFrame:
    """The 'Request received' lines (with ``method``) and 'Time Taken' lines (with ``ms``), repeated ones once.

    ``at`` is the time of the line in milliseconds, null if unreadable; ``line`` tells where it stands first.
    """
    # Lines without these words are not parsed, unless an escape may hide them.
    text = F.col("text")
    hints = text.contains("Request received: ") | text.contains("Time Taken : ") | text.contains("\\")
    rows = evaluate_once(
        parsed.where(hints & ~F.col("blank") & F.col("reason").isNull()).select("file_path", "line_no", "v"),
        message=F.try_variant_get(F.col("v"), "$.message", "string"),
        thread=F.try_variant_get(F.col("v"), "$.thread_name", "string"),
        ts_text=F.try_variant_get(F.col("v"), "$['@timestamp']", "string"),
    )
    msg = F.col("message")
    received = msg.rlike(REQUEST_RECEIVED)
    return rows.where(received | msg.rlike(TIME_TAKEN)).groupBy(
        service_name("file_path").alias("service"), F.coalesce("thread", F.lit("")).alias("thread"),
        F.when(received, F.regexp_extract(msg, REQUEST_RECEIVED, 2)).otherwise(F.regexp_extract(msg, TIME_TAKEN, 2)).alias("endpoint"),
        F.when(received, F.regexp_extract(msg, REQUEST_RECEIVED, 1)).alias("method"),
        F.when(~received, F.regexp_extract(msg, TIME_TAKEN, 1).try_cast("bigint")).alias("ms"),
        F.unix_millis(parse_iso_instant("ts_text")).alias("at"),
    ).agg(F.min(F.struct("file_path", "line_no")).alias("line"))


def request_pairs(parsed: DataFrame, tolerance_ms: int = 1_000) -> DataFrame:
    """Pair each 'Request received' line with the 'Time Taken' line that completes it.

    A completion tells how long its request took, and so when that began.  It is
    paired with the request on the same service, endpoint and thread that is nearest to
    that moment, at most ``tolerance_ms`` away, if no other completion is nearer to the request.
    Lines repeated in copied files count once.  Requests without a completion and
    completions without a request are kept, with nulls for the missing side.
    """
    # Both kinds of line are looked up twice below, so they are parsed once and stored.
    path = os.path.join(run_dir(parsed.sparkSession, "request_pairs"), "steps")
    request_steps(parsed).write.parquet(path)
    steps = parsed.sparkSession.read.parquet(path).where("at is not null")
    near = F.floor(F.col("begin") / tolerance_ms)
    requests = steps.where("method is not null").select(
        "service", "thread", "endpoint", "method", F.col("at").alias("begin"), F.col("line").alias("request")).withColumn("slot", near)
    done = steps.where("method is null").select("service", "thread", "endpoint", "ms", "at", F.col("line").alias("completion"))
    keys = ["service", "endpoint", "thread"]
    begun = done.select(*keys, "completion", (F.col("at") - F.col("ms")).alias("begin"))
    begun = begun.select(*keys, "completion", F.col("begin").alias("told"), F.explode(F.array(near - 1, near, near + 1)).alias("slot"))
    apart = F.abs(F.col("told") - F.col("begin"))
    pairs = requests.join(begun, [*keys, "slot"]).where(apart <= tolerance_ms).select("request", "completion", apart.alias("apart"))
    nearest = pairs.groupBy("completion").agg(F.min(F.struct("apart", "request")).alias("r")).select("completion", "r.*")
    mutual = nearest.groupBy("request").agg(F.min(F.struct("apart", "completion")).alias("c")).select("request", "c.completion")
    joined = requests.join(mutual, "request", "left").drop("slot").join(
        done.select(*(F.col(k).alias(f"done_{k}") for k in ("service", "endpoint")), "completion", "ms", "at"), "completion", "full_outer")
    line = F.coalesce("request", "completion")
    return joined.select(
        F.coalesce("service", "done_service").alias("service"), F.coalesce("endpoint", "done_endpoint").alias("endpoint"), "method",
        F.timestamp_millis("begin").alias("requested_at"), F.timestamp_millis("at").alias("completed_at"),
        F.col("ms").alias("time_taken_ms"), (F.col("at") - F.col("begin")).cast("double").alias("elapsed_ms"),
        line["file_path"].alias("file_path"), line["line_no"].alias("line_no"),
    )
