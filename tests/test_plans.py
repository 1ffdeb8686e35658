"""Physical-plan properties and a property test of JSON flattening."""

from __future__ import annotations

import json

from hypothesis import given, settings
from hypothesis import strategies as st

from fleetspark.functions.jsontext import flatten_array_text
from fleetspark.operators import driving as dv
from fleetspark.plans import driving as plans


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_batch_grading_runs_without_python(spark, sf_small):
    plan = _plan(plans.trip_event_counts(spark, sf_small))
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_plain_lookback_shuffles_once(spark, sf_small):
    t = plans.telemetry(spark, sf_small)
    features = dv.driving_features(t, ("trip",), block_ticks=None)
    plan = features._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("Exchange") <= 1 or plan.count("Exchange hashpartitioning") == 1


def test_scan_reads_only_needed_columns(spark, sf_small):
    df = plans.tick_range(spark, sf_small).select("trip", "timestamp")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp,1)" in plan
    assert "ReadSchema: struct<trip:bigint,timestamp:bigint>" in plan


scalars = st.one_of(
    st.none(), st.booleans(), st.integers(-10**6, 10**6),
    st.floats(allow_nan=False, allow_infinity=False), st.text(max_size=5),
)
documents = st.recursive(
    scalars,
    lambda children: st.one_of(
        st.lists(children, max_size=4),
        st.dictionaries(st.text(alphabet="abc_", min_size=1, max_size=3), children, max_size=4),
    ),
    max_leaves=20,
)


def _count_leaves(v) -> int:
    if isinstance(v, dict):
        return sum(_count_leaves(x) for x in v.values()) or 1
    if isinstance(v, list):
        return sum(_count_leaves(x) for x in v) or 1
    return 1


@settings(max_examples=200, deadline=None)
@given(st.lists(documents, max_size=4))
def test_flatten_leaves_cover_every_scalar(docs):
    rows = flatten_array_text(json.dumps(docs))
    for i, d in enumerate(docs):
        mine = [r for r in rows if r["position"] == i]
        if not isinstance(d, dict):
            assert mine == []
            continue
        assert len(mine) == (_count_leaves(d) if d else 0)
        for r in mine:
            assert r["value"] is None or isinstance(r["value"], str)
