"""Big-endian and nested multiplexed signals, and sensor drift, against plain Python over catalogs made up for the test."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from fleetspark.operators import can
from fleetspark.plans import can as plans

NOON = dt.datetime(2024, 1, 1, 12)


def _read(payload: bytes, start: int, length: int, little: bool, signed: bool) -> int | None:
    size = len(payload) * 8
    if little:
        bits = [(payload[i // 8] >> i % 8) & 1 for i in range(start, start + length) if i < size][::-1]
    else:
        first = start // 8 * 8 + 7 - start % 8
        bits = [(payload[i // 8] >> 7 - i % 8) & 1 for i in range(first, first + length) if i < size]
    if len(bits) < length:
        return None
    value = int("".join(map(str, bits)), 2)
    return value - (1 << length) if signed and bits[0] else value


def _frames(spark, payloads):
    return spark.createDataFrame([(str(i), NOON, 7, False, bytearray(p)) for i, p in enumerate(payloads)],
                                 "vehicle_id string, ts timestamp, can_id long, is_extended boolean, payload binary")


def _catalog(spark, lines):
    return spark.createDataFrame([("a.dbc", "\n".join(lines))], "file_name string, body string")


def _decoded(spark, payloads, lines):
    catalog = _catalog(spark, lines)
    rows = can.decode(_frames(spark, payloads), can.signal_catalog(catalog), ranges=can.selector_ranges(catalog)).collect()
    return {(int(r.vehicle_id), r.signal): int(r.raw) for r in rows}


def test_both_byte_orders(spark):
    rng = random.Random(5)
    layouts = [(rng.randrange(128), rng.randint(1, 64), rng.random() < 0.3, rng.random() < 0.5) for _ in range(150)]
    layouts += [(7, 64, False, False), (7, 64, False, True), (0, 64, False, False), (63, 1, False, True), (71, 64, False, False)]
    payloads = [rng.randbytes(n) for n in (0, 1, 3, 7, 8, 8, 9, 12, 16, 16)] + [b"\xff" * 16, b"\x80" + b"\x00" * 8]
    lines = ["BO_ 7 M: 16 X"] + [
        f' SG_ s{i} : {start}|{length}@{int(little)}{"-" if signed else "+"} (1,0) [0|0] "" X'
        for i, (start, length, little, signed) in enumerate(layouts)]
    want = {(p, f"s{i}"): _read(payload, *layout) for p, payload in enumerate(payloads) for i, layout in enumerate(layouts)}
    assert _decoded(spark, payloads, lines) == {k: v for k, v in want.items() if v is not None}


def test_big_endian_selector(spark):
    lines = ["BO_ 7 M: 3 X", ' SG_ sel M : 7|12@0+ (1,0) [0|0] "" X', ' SG_ a m258 : 16|8@1+ (1,0) [0|0] "" X']
    assert _decoded(spark, [b"\x10\x20\x05", b"\x10\x30\x05"], lines) == {(0, "sel"): 258, (0, "a"): 5, (1, "sel"): 259}


NESTED = [
    "BO_ 7 M: 4 X",
    ' SG_ outer M : 0|8@1+ (1,0) [0|0] "" X',
    ' SG_ inner m1M : 8|8@1+ (1,0) [0|0] "" X',
    ' SG_ leaf m3 : 16|8@1+ (1,0) [0|0] "" X',
    ' SG_ plain m2 : 16|8@1+ (1,0) [0|0] "" X',
    ' SG_ always : 24|8@1+ (1,0) [0|0] "" X',
]


def test_selectors_below_selectors(spark):
    lines = NESTED + ["SG_MUL_VAL_ 7 leaf inner 3-3, 5-9 ;", "SG_MUL_VAL_ 7 inner outer 1-1;"]
    payloads = [bytes([o, i, 42, 1]) for o in (0, 1, 2) for i in (3, 4, 5, 9, 10)]
    want = {}
    for p, (o, i, value, last) in enumerate(payloads):
        want |= {(p, "outer"): o, (p, "always"): last}
        want |= {(p, "inner"): i} if o == 1 else {}
        want |= {(p, "leaf"): value} if o == 1 and (i == 3 or 5 <= i <= 9) else {}
        want |= {(p, "plain"): value} if o == 2 else {}
    assert _decoded(spark, payloads, lines) == want


def test_selectors_in_a_circle(spark):
    with pytest.raises(ValueError, match="circle"):
        _decoded(spark, [b"\x00" * 4], NESTED + ["SG_MUL_VAL_ 7 inner inner 1-1 ;"])


def test_drift_equals_python(spark, sf_odd):
    def median(values):
        return sorted(values)[(len(values) - 1) // 2]

    values = defaultdict(list)
    for r in plans.can_decode(spark, sf_odd).collect():
        values[r.vehicle_id, r.signal, r.ts.date()].append(r.value)
    levels = defaultdict(list)
    for (_, signal, _), v in values.items():
        levels[signal].append(median(v))
    usual = {s: (median(v), median([abs(x - median(v)) for x in v])) for s, v in levels.items()}
    want = {(*k, len(v), median(v), *usual[k[1]]) for k, v in values.items()
            if usual[k[1]][1] > 0 and abs(median(v) - usual[k[1]][0]) > 5 * usual[k[1]][1]}
    assert set(map(tuple, plans.can_signal_drift(spark, sf_odd).collect())) == want
    assert want
