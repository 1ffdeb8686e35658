"""Diagnostic-export jobs over the diag_files table (and can_frames for activity)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.functions.jsontext import flattened_documents
from fleetspark.operators import diagnostics as dg
from fleetspark.operators import flat_records as flat
from fleetspark.sources.sinks import StateTable, write_json
from fleetspark.tables import read_table, run_dir, ship_package


def files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "diag_files", spread=True)


def fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document of every array file with its request fields."""
    return dg.document_fields(dg.documents(files(spark, base_dir)))


def summary_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Base record of every vehicle-summary request."""
    return dg.route(fields(spark, base_dir), "summary_requests")


def ecu_coordinates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed ECU coordinates of vehicle-summary responses."""
    return dg.route(fields(spark, base_dir), "ecu_coordinates")


def summary_dtcs(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per trouble code of vehicle-summary DTC lists."""
    return dg.route(fields(spark, base_dir), "summary_dtcs")


def fault_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Base record of every fault-management request."""
    return dg.route(fields(spark, base_dir), "fault_requests")


def fault_scan_dtcs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trouble codes returned by fault-management ECU scans."""
    return dg.route(fields(spark, base_dir), "fault_scan_dtcs")


def fault_clear_dtcs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Codes that remain after fault-management clear requests."""
    return dg.route(fields(spark, base_dir), "fault_clear_dtcs")


def hardware_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hardware-interface device-list documents (no vin) as 19 columns."""
    return dg.route(fields(spark, base_dir), "hardware_requests")


def diag_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files and (document, route) pairs refused, with the reason."""
    f = files(spark, base_dir)
    return dg.rejects(f, dg.document_fields(dg.documents(f)))


def load_tables(spark: SparkSession, diag_files: DataFrame, target_dir: str) -> DataFrame:
    """Route documents into the six tables plus rejects under ``target_dir``.

    Documents are parsed once and kept for the seven writes.  Every table is
    overwritten, so running the load again on the same files leaves no
    duplicates.  Returns the row count of each target table as written.
    """
    docs = dg.document_fields(dg.documents(diag_files)).persist()
    try:
        outputs = {table: dg.route(docs, r) for r, table in dg.TARGETS.items()}
        outputs["rejects"] = dg.rejects(diag_files, docs)
        for table, df in outputs.items():
            df.write.mode("overwrite").parquet(os.path.join(target_dir, table))
    finally:
        docs.unpersist()
    counts = [
        spark.read.parquet(os.path.join(target_dir, t)).agg(
            F.lit(t).alias("target"), F.count(F.lit(1)).alias("rows")
        )
        for t in outputs
    ]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def diag_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load all export files into the relational tables and report per-table row counts."""
    return load_tables(spark, files(spark, base_dir), run_dir(spark, "diag_load"))


def diag_flatten_frame(diag_files: DataFrame) -> DataFrame:
    """Path/value leaves of every object document of every array file."""
    ship_package(diag_files.sparkSession)
    return flattened_documents(diag_files).select("file_name", "position", F.inline("leaves"))


def diag_flatten(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flatten every document and export the leaves as JSON lines with nulls kept."""
    target = os.path.join(run_dir(spark, "diag_flatten"), "flattened")
    write_json(diag_flatten_frame(files(spark, base_dir)), target)
    return spark.read.schema("file_name string, position int, path string, value string").json(target)


def diag_flat_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export one flat record per document, with a field for every path found in any; return the records.

    Documents in which two values share a path are written to a table of their own.
    """
    out = run_dir(spark, "flat_records")
    docs = os.path.join(out, "documents")
    flat.flat_documents(files(spark, base_dir)).write.parquet(docs)
    documents = spark.read.parquet(docs)
    records = flat.flat_records(documents)
    flat.write_wide(records, os.path.join(out, "records"))
    flat.collisions(documents).write.parquet(os.path.join(out, "collisions"))
    return records


def diag_file_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse status, root kind and document counts of every export file."""
    return dg.file_inventory(files(spark, base_dir))


def diag_daily_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents, vehicles and error responses per day and page."""
    return dg.daily_activity(fields(spark, base_dir))


def dtc_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reports, vehicles and ECUs per trouble code and state."""
    return dg.dtc_frequency(fields(spark, base_dir))


def top_dtc_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten trouble codes seen on most distinct vehicles."""
    return dg.top_dtc_codes(fields(spark, base_dir))


def ecu_fault_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ECU, the share of vehicle-summary DTC scans with a real code."""
    return dg.ecu_fault_rate(fields(spark, base_dir))


def technician_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per technician login session."""
    return dg.technician_sessions(fields(spark, base_dir))


def ecu_status_latest(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Merge the latest status of each (vin, ECU) into the state table in ``state_dir`` and return it."""
    state = StateTable(spark, state_dir or run_dir(spark, "ecu_status"))
    updates = dg.latest_ecu_status(fields(spark, base_dir))
    return state.upsert_rows(updates, ["vin", "ecuName"], F.col("ord")).drop("ord")


def vehicle_dtc_current(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Merge the latest code list of each (vin, ECU) into the state table in ``state_dir`` and return it."""
    state = StateTable(spark, state_dir or run_dir(spark, "dtc_current"))
    merged = state.replace_groups(dg.current_codes(fields(spark, base_dir)), ["vin", "ecuName"], "ord")
    return merged.where(F.col("diagnosticTroubleCode").isNotNull()).drop("ord")


def cleared_dtcs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Codes removed by a clear request that followed a scan."""
    return dg.cleared_codes(fields(spark, base_dir))


def ecu_status_history(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Merge reported ECU statuses into the history stored in ``state_dir`` and return the periods of each status.

    A file that arrives late changes the periods that it falls into.
    """
    state = StateTable(spark, state_dir or run_dir(spark, "ecu_history"))
    reports = dg.status_reports(fields(spark, base_dir))
    return dg.status_periods(state.add_rows(reports, ["vin", "ecuName"], ["file_name", "position"]))


def all_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents of the exports and of follow-up visits with their request fields."""
    visits = dg.documents(read_table(spark, base_dir, "followup_files", spread=True))
    # Where file names tie, documents of follow-up files come last.
    visits = visits.withColumn("position", F.col("position") + F.lit(1 << 31))
    docs = dg.documents(files(spark, base_dir)).unionByName(visits)
    return dg.document_fields(docs)


def dtc_resolution_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Time from the first report of each trouble code to its removal, over exports and follow-up visits."""
    return dg.resolution_times(all_visits(spark, base_dir))


def dtc_recurrence(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often, and how soon, trouble codes return after they were removed, per ECU."""
    return dg.recurrences(all_visits(spark, base_dir))


def vehicle_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents, trouble-code reports and CAN traffic per vehicle."""
    f = fields(spark, base_dir)
    docs = f.where(F.col("vin").isNotNull()).groupBy("vin").agg(
        F.count(F.lit(1)).alias("documents")
    )
    codes = dg.code_reports(f).groupBy("vin").agg(F.count(F.lit(1)).alias("dtc_reports"))
    frames = read_table(spark, base_dir, "can_frames", spread=True).groupBy(
        F.col("vehicle_id").alias("vin")
    ).agg(
        F.count(F.lit(1)).alias("frames"),
        F.min("ts").alias("first_frame"),
        F.max("ts").alias("last_frame"),
    )
    joined = docs.join(codes, "vin", "full_outer").join(frames, "vin", "full_outer")
    return joined.select(
        "vin",
        F.coalesce("documents", F.lit(0)).cast("bigint").alias("documents"),
        F.coalesce("dtc_reports", F.lit(0)).cast("bigint").alias("dtc_reports"),
        F.coalesce("frames", F.lit(0)).cast("bigint").alias("frames"),
        "first_frame", "last_frame",
    )


def dtc_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last report, report count and states of every code per vehicle and ECU."""
    return dg.code_history(fields(spark, base_dir))
