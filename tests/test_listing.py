"""Object listings, cursors and exports."""

from __future__ import annotations

import datetime as dt

import pytest

from fleetspark.plans import listing as plans
from fleetspark.plans import listing_sql as sql

from oracle import assert_same, duck

CASES = [
    ("json_object_listing", plans.json_object_listing, sql.JSON_OBJECT_LISTING_SQL),
    ("objects_modified_on", plans.objects_modified_on, sql.OBJECTS_MODIFIED_ON_SQL),
    ("listing_daily_volume", plans.listing_daily_volume, sql.LISTING_DAILY_VOLUME_SQL),
    ("listing_new_since", plans.listing_new_since, sql.LISTING_NEW_SINCE_SQL),
    ("telemetry_json_export", plans.telemetry_json_export, sql.TELEMETRY_JSON_EXPORT_SQL),
]


@pytest.mark.parametrize("name,job,statement", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_odd, name, job, statement):
    assert_same(job(spark, sf_odd), duck(sf_odd), statement)


def test_cursor_advances_and_second_run_is_empty(spark, sf_odd, tmp_path):
    objects = plans.listing(spark, sf_odd)
    start = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    first = plans.pick_up_new(spark, objects, str(tmp_path), start).count()
    assert first > 0
    assert plans.pick_up_new(spark, objects, str(tmp_path), start).count() == 0
