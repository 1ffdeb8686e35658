"""Service-log jobs over the service_logs table (one row per line of a log file)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.operators import logs as lg
from fleetspark.tables import read_table, run_dir, spread_rows


def parsed(spark: SparkSession, base_dir: str) -> DataFrame:
    return lg.parse_lines(read_table(spark, base_dir, "service_logs", spread=True))


def distinct_lines(spark: SparkSession, base_dir: str, *fields: str) -> DataFrame:
    return lg.distinct_per_service(read_table(spark, base_dir, "service_logs", spread=True), *fields)


def load_logs(parsed_lines: DataFrame, table_dir: str, quarantine_dir: str, mode: str = "append") -> None:
    """Append well-formed lines to the log table and malformed lines to the quarantine.

    Messages are stored whole (Parquet strings have no length cap).  Write
    errors propagate and fail the job.
    """
    lg.well_formed(parsed_lines).write.mode(mode).parquet(table_dir)
    lg.rejected(parsed_lines).write.mode(mode).parquet(quarantine_dir)


def service_log_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load every well-formed line into the log table, quarantine the rest; return the table."""
    out = run_dir(spark, "service_log_load")
    table, quarantine = os.path.join(out, "service_logs"), os.path.join(out, "rejects")
    load_logs(parsed(spark, base_dir), table, quarantine)
    return spark.read.parquet(table)


def log_lines_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line as text with surrounding white space removed."""
    lines = read_table(spark, base_dir, "service_logs", spread=True)
    return lines.select("file_path", "line_no", lg.trim_white(F.col("line")).alias("text"))


def service_log_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines that are not JSON objects, with the reason."""
    return lg.rejected(parsed(spark, base_dir))


def log_level_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct lines per service, UTC day and level."""
    return lg.level_counts(distinct_lines(spark, base_dir, "level"))


def service_error_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly lines, errors and error share per service."""
    return lg.error_rate(distinct_lines(spark, base_dir, "level"))


def log_error_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recurring faults: error messages grouped without their numbers and stack traces."""
    return lg.error_groups(distinct_lines(spark, base_dir, "level", "logger_name", "message"))


def endpoint_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact latency summary per service and endpoint."""
    return lg.latency(lg.calls(distinct_lines(spark, base_dir, "message")))


def endpoint_latency_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily median and 95th-percentile latency per service and endpoint."""
    return lg.latency_by_day(lg.calls(distinct_lines(spark, base_dir, "message")))


def endpoint_latency_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 95th-percentile latency per service and endpoint."""
    return lg.latency_approx(lg.calls(distinct_lines(spark, base_dir, "message")))


def service_startups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Application start-up durations."""
    return lg.startups(distinct_lines(spark, base_dir, "message"))


def log_masking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Well-formed lines with e-mail addresses and access tokens masked; only masked text is written."""
    rows = lg.well_formed(parsed(spark, base_dir)).select(
        "file_path", "line_no", "level", lg.mask(F.col("message")).alias("message")
    )
    target = os.path.join(run_dir(spark, "log_masking"), "masked_logs")
    rows.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def log_time_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mixed-offset ISO times as UTC instants, with the written offset."""
    return lg.time_normalize(parsed(spark, base_dir))


def log_request_pairing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests with the completions that agree with their logged duration; unpaired ones are kept."""
    return lg.request_pairs(lg.parse_lines(read_table(spark, base_dir, "service_logs", spread=True)))


def service_concurrency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests, unfinished requests and the most requests in flight per service and hour."""
    lines = read_table(spark, base_dir, "service_logs").unionByName(read_table(spark, base_dir, "request_logs"))
    pairs = lg.request_pairs(lg.parse_lines(spread_rows(lines)))
    return lg.concurrency(pairs.where(F.col("requested_at").isNotNull()))
