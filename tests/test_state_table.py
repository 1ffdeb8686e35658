"""Current-state tables across successive merges."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetspark.operators import columns
from fleetspark.sources.sinks import StateTable

SCHEMA = "vin string, ecu string, code string, as_of bigint"


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_keeps_newest_per_key(spark, tmp_path):
    state = StateTable(spark, str(tmp_path / "latest"))
    first = spark.createDataFrame([("V1", "ABS", "a", 1), ("V2", "ABS", "b", 5)], SCHEMA)
    state.upsert_rows(first, ["vin", "ecu"], F.col("as_of"))
    second = spark.createDataFrame([("V1", "ABS", "c", 3), ("V2", "ABS", "old", 2), ("V3", "EPS", "d", 1)], SCHEMA)
    out = state.upsert_rows(second, ["vin", "ecu"], F.col("as_of"))
    assert _rows(out) == [("V1", "ABS", "c", 3), ("V2", "ABS", "b", 5), ("V3", "EPS", "d", 1)]


def test_replace_groups_inserts_updates_and_deletes(spark, tmp_path):
    state = StateTable(spark, str(tmp_path / "codes"))
    first = spark.createDataFrame(
        [("V1", "ABS", "P1", 1), ("V1", "ABS", "P2", 1), ("V2", "EPS", "C1", 1)], SCHEMA
    )
    state.replace_groups(first, ["vin", "ecu"], "as_of")
    # A newer list for (V1, ABS) drops P2 and adds P3; (V2, EPS) is not in the update.
    second = spark.createDataFrame([("V1", "ABS", "P1", 2), ("V1", "ABS", "P3", 2)], SCHEMA)
    out = state.replace_groups(second, ["vin", "ecu"], "as_of")
    assert _rows(out) == [("V1", "ABS", "P1", 2), ("V1", "ABS", "P3", 2), ("V2", "EPS", "C1", 1)]
    # An older list changes nothing.
    stale = spark.createDataFrame([("V1", "ABS", "P9", 0)], SCHEMA)
    assert _rows(state.replace_groups(stale, ["vin", "ecu"], "as_of")) == _rows(out)


def _files(folder):
    return {p: p.stat().st_mtime_ns for p in folder.rglob("*.parquet")}


def test_merge_rewrites_only_the_parts_it_touches(spark, tmp_path):
    state = StateTable(spark, str(tmp_path / "s"), parts=16)
    rows = [(f"V{i}", "ABS", "a", 1) for i in range(500)]
    state.upsert_rows(spark.createDataFrame(rows, SCHEMA), ["vin", "ecu"], F.col("as_of"))
    before = _files(tmp_path)
    assert len(before) >= 16
    out = state.upsert_rows(spark.createDataFrame([("V7", "ABS", "b", 2), ("V8", "ABS", "b", 0)], SCHEMA), ["vin", "ecu"], F.col("as_of"))
    assert _rows(out) == sorted([("V7", "ABS", "b", 2), *(r for r in rows if r[0] != "V7")])
    after = _files(tmp_path)
    assert before.items() <= after.items() and len(after) - len(before) <= 2


def test_interrupted_and_empty_merges_leave_the_state(spark, tmp_path, monkeypatch):
    state = StateTable(spark, str(tmp_path / "s"), parts=4)
    first = spark.createDataFrame([("V1", "ABS", "a", 1), (None, None, "b", None)], SCHEMA)
    before = _rows_with_nulls(state.upsert_rows(first, ["vin", "ecu"], F.col("as_of")))
    newer = spark.createDataFrame([("V1", "ABS", "z", 9)], SCHEMA)
    with monkeypatch.context() as m:
        # The job stops after the data was written and before the manifest.
        m.setattr(state, "_publish", lambda manifest: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            state.upsert_rows(newer, ["vin", "ecu"], F.col("as_of"))
    assert _rows_with_nulls(state.read()) == before
    assert _rows_with_nulls(state.upsert_rows(newer.limit(0), ["vin", "ecu"], F.col("as_of"))) == before
    again = StateTable(spark, str(tmp_path / "s"), parts=99)  # the stored number of parts counts
    assert ("V1", "ABS", "z", 9) in _rows_with_nulls(again.upsert_rows(newer, ["vin", "ecu"], F.col("as_of")))
    nothing = StateTable(spark, str(tmp_path / "empty"))
    assert nothing.upsert_rows(newer.limit(0), ["vin", "ecu"], F.col("as_of")).count() == 0
    assert nothing.read().count() == 0


def _rows_with_nulls(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_strict_validation_fails_the_job(spark):
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("vin", T.StringType(), False)])
    df = spark.createDataFrame([(None,)], "vin string")
    valid, _ = columns.validate(df, schema, strict=True)
    with pytest.raises(Exception):
        valid.collect()
