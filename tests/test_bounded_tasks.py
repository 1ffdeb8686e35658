"""Steps that hold a bounded number of rows at a time, however large a table is."""

from __future__ import annotations

import pandas as pd

from fleetspark import tables
from fleetspark.plans import can
from fleetspark.streaming import jobs


def test_rows_are_dealt_to_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(tables, "TASK_ROWS", 500)
    dealt = tables.deal_rows(spark.range(10_000).coalesce(1), "id")
    assert dealt.rdd.getNumPartitions() == 20
    assert sorted(r.id for r in dealt.collect()) == list(range(10_000))


def test_resampled_frames_are_dealt_before_decoding(spark, sf_small, monkeypatch):
    monkeypatch.setattr(tables, "TASK_ROWS", 100)
    frames = can.frames(spark, sf_small).count()
    plan = can.can_signal_resample(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    assert f", {max(4, -(-frames // 100))}" in plan and "RepartitionByExpression" in plan


class _NoState:
    """A trip that has no sample yet; keeps what it is given."""

    exists, get = False, None

    def update(self, value: tuple) -> None:
        self.value = value


def test_a_long_trip_is_graded_in_pieces():
    n = 25_000  # made-up samples of one trip, in two chunks
    rows = pd.DataFrame({"record_time": pd.Timestamp("2024-01-01"), "partition": 0, "offset": range(n), "trip": 7,
                         "timestamp": range(n), "speed": 50, "steering_angle": 0, "gyro_z": 0.0})
    state = _NoState()
    pieces = list(jobs._grade_trip((7,), iter([rows[12_000:], rows[:12_000]]), state))
    assert max(map(len, pieces)) <= 10_000
    assert pd.concat(pieces)["timestamp"].tolist() == list(range(n))
    assert state.value == (n - 1, 50, 0.0, 0)
