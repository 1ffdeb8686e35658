"""CAN catalog parsing and decoding checked against a plain-Python decoder."""

from __future__ import annotations

import os
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetspark.operators import can
from fleetspark.plans import can as plans

SG = re.compile(
    r'^\s*SG_\s+(\S+?)\s*(?:\s(M|m\d+))?\s*:\s*(\d+)\|(\d+)@([01])([+-])\s*\(([^,]+),([^)]+)\)\s*'
    r'\[([^|]+)\|([^\]]+)\]\s*"([^"]*)"'
)
BO = re.compile(r"^\s*BO_\s+(\d+)\s+(\S+?)\s*:\s*(\d+)\s+(\S+)")


def _catalog(base):
    sigs = []
    for f in pq.read_table(os.path.join(base, "can_catalog.parquet")).to_pylist():
        msg = None
        for line in f["body"].splitlines():
            m = BO.match(line)
            if m:
                ident = int(m.group(1))
                msg = (ident & ~(1 << 31), bool(ident >> 31 & 1), m.group(2), int(m.group(3)))
                continue
            s = SG.match(line)
            if s and msg:
                mux = s.group(2)
                sigs.append(dict(
                    can_id=msg[0], ext=msg[1], message=msg[2], nbytes=msg[3], signal=s.group(1),
                    start=int(s.group(3)), length=int(s.group(4)), signed=s.group(6) == "-",
                    factor=float(s.group(7)), offset=float(s.group(8)),
                    selector=mux == "M", mux=int(mux[1:]) if mux and mux.startswith("m") else None,
                ))
    return sigs


def _field(payload: bytes, start: int, length: int):
    if start + length > len(payload) * 8:
        return None
    return (int.from_bytes(payload, "little") >> start) & ((1 << length) - 1)


def _decode(base):
    sigs = _catalog(base)
    by_msg = {}
    for s in sigs:
        by_msg.setdefault((s["can_id"], s["ext"]), []).append(s)
    out = Counter()
    for fr in pq.read_table(os.path.join(base, "can_frames.parquet")).to_pylist():
        group = by_msg.get((fr["can_id"], fr["is_extended"]), [])
        sel = next((s for s in group if s["selector"]), None)
        for s in group:
            u = _field(fr["payload"], s["start"], s["length"])
            if u is None:
                continue
            if s["mux"] is not None:
                if sel is None or _field(fr["payload"], sel["start"], sel["length"]) != s["mux"]:
                    continue
            raw = u - (1 << s["length"]) if s["signed"] and u >> (s["length"] - 1) else u
            out[(fr["vehicle_id"], fr["can_id"], fr["is_extended"], s["signal"], raw)] += 1
    return sigs, out


@pytest.fixture(scope="module")
def model(sf_odd):
    return _decode(sf_odd)


def test_catalog_rows(spark, sf_odd, model):
    got = plans.can_signal_catalog(spark, sf_odd).collect()
    assert Counter((r.can_id, r.is_extended, r.signal, r.start_bit, r.bit_length, r.signed, r.mux_value)
                   for r in got) == Counter(
        (s["can_id"], s["ext"], s["signal"], s["start"], s["length"], s["signed"], s["mux"]) for s in model[0])


def test_decode_equals_python(spark, sf_odd, model):
    got = Counter(
        (r.vehicle_id, r.can_id, r.is_extended, r.signal, int(r.raw))
        for r in plans.can_decode(spark, sf_odd).collect()
    )
    assert got == model[1]


def test_values_scale_raw(spark, sf_odd):
    df = plans.can_decode(spark, sf_odd).join(
        plans.can_signal_catalog(spark, sf_odd).select("can_id", "is_extended", "signal", "factor", "offset"),
        ["can_id", "is_extended", "signal"],
    )
    bad = df.where(F.abs(F.col("value") - (F.col("raw").cast("double") * F.col("factor") + F.col("offset"))) > 1e-9)
    assert bad.count() == 0


def test_labels_and_unknown(spark, sf_odd):
    labeled = plans.can_decode_labeled(spark, sf_odd)
    assert labeled.count() == plans.can_decode(spark, sf_odd).count()
    gear = labeled.where((F.col("signal") == "VCU_gear") & (F.col("raw") == 4)).select("label").distinct().collect()
    assert [r.label for r in gear] in ([], ["DRIVE"])
    unknown = plans.can_unknown_frames(spark, sf_odd)
    assert set(r.reason for r in unknown.collect()) <= {"unknown_id", "short_payload"}


def test_wide_unsigned_fields(spark):
    rows = [(bytes.fromhex("FFFFFFFFFFFFFFFF"), 0, 64), (bytes.fromhex("01000000000000000000000000008000"), 64, 64),
            (bytes.fromhex("53B2F7A06FF0D307"), 17, 12), (bytes.fromhex("0102"), 9, 8)]
    df = spark.createDataFrame(rows, "p binary, s int, l int").select(
        can.bit_field(F.col("p"), F.col("s"), F.col("l")).alias("u"))
    got = [r.u for r in df.collect()]
    assert [int(x) if x is not None else None for x in got] == [2**64 - 1, 2**55, 123, None]


@settings(max_examples=25, deadline=None)
@given(st.binary(min_size=1, max_size=16), st.integers(0, 127), st.integers(1, 64), st.booleans())
@example(b"\x00" * 8 + b"\x01", 1, 64, False)
@example(b"\x00" * 7 + b"\x02", 0, 58, False)
@example(b"\x00" * 8, 0, 63, False)
@example(b"\xff" * 8, 0, 63, True)
@example(b"\xff" * 9, 3, 64, True)
def test_bit_field_property(spark, payload, start, length, signed):
    df = spark.createDataFrame([(payload, start, length)], "p binary, s int, l int")
    u = can.bit_field(F.col("p"), F.col("s"), F.col("l"))
    got = df.select(u.alias("u"), can.signed_value(u, F.col("l")).alias("v")).first()
    want = _field(payload, start, length)
    if want is None:
        assert got.u is None
        return
    assert int(got.u) == want
    assert int(got.v) == (want - (1 << length) if want >> (length - 1) else want)


def test_frame_gaps_match_reference_sql(spark, sf_odd):
    from fleetspark.plans import can_sql
    from oracle import assert_same, duck

    assert_same(plans.can_frame_gaps(spark, sf_odd), duck(sf_odd), can_sql.CAN_FRAME_GAPS_SQL)
