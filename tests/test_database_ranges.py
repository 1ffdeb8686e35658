"""Range queries over a skewed table: every row is read once, in shares of about the same size."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetspark.sources import jdbc


def _shares(spark, values, kind, partitions):
    rows = spark.createDataFrame([(v,) for v in values], f"k {kind}").withColumn("n", F.monotonically_increasing_id())
    rows.createOrReplaceTempView("skewed_keys")
    cuts = [r[0] for r in spark.sql(jdbc.cut_points_sql("skewed_keys", "k", partitions)).collect()]
    predicates = jdbc.range_predicates("k", cuts)
    counts = rows.agg(*(F.count_if(F.expr(p)) for p in predicates), F.sum(sum(F.coalesce(F.expr(p), F.lit(False)).cast("int") for p in predicates))).first()
    met = rows.where(sum(F.coalesce(F.expr(p), F.lit(False)).cast("int") for p in predicates) != 1).count()
    assert met == 0 and sum(counts[:-1]) == counts[-1] == len(values)
    return list(counts[:-1])


def test_skewed_numbers(spark):
    shares = _shares(spark, [*range(1000), *range(10**9, 10**9 + 24), None, None], "long", 8)
    assert len(shares) == 8 and max(shares) <= 130


def test_one_value_for_most_rows(spark):
    assert max(_shares(spark, [5] * 90 + list(range(10)), "long", 4)) >= 91


@pytest.mark.parametrize("values, kind", [
    ([], "long"), ([None, None], "long"), ([3], "long"), (["a", "b'c", "b'c", "z", None], "string"),
    ([dt.date(2024, 1, d) for d in range(1, 20)], "date")])
def test_odd_tables(spark, values, kind):
    if values:
        _shares(spark, values, kind, 4)
    else:
        assert jdbc.range_predicates("k", []) == ["1 = 1"]
