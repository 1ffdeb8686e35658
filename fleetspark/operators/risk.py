"""Risk that a vehicle soon reports a trouble code that it never had before."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Weekly sums per vehicle that the model starts from.
FACTS = ("samples", "events", "readings", "violations", "reports", "new_codes")
FEATURES = ("event_rate", "violation_rate", "driving", "traffic", "recent_reports", "recent_codes", "known_codes")


def weekly_examples(facts: DataFrame, past: int = 4, ahead: int = 2) -> DataFrame:
    """Features of every vehicle at the end of every week, and ``fails`` where the future is known.

    ``facts`` holds :data:`FACTS` per ``vin`` and ``week`` (a running number); missing weeks count as
    zero.  Features cover the last ``past`` weeks, ``known_codes`` all weeks so far.  ``fails`` tells
    whether a new code came within the next ``ahead`` weeks, and is null for the last weeks.
    """
    last = facts.agg(F.max("week")).scalar()
    weeks = facts.groupBy("vin").agg(F.min("week").alias("first")).select("vin", F.explode(F.sequence("first", last)).alias("week"))
    filled = weeks.join(facts, ["vin", "week"], "left").na.fill(0, list(FACTS))
    in_time = Window.partitionBy("vin").orderBy("week")
    so_far = in_time.rowsBetween(Window.unboundedPreceding, 0)

    def recent(fact: str):
        return F.sum(fact).over(in_time.rowsBetween(1 - past, 0))

    coming = F.coalesce(F.sum("new_codes").over(in_time.rowsBetween(1, ahead)), F.lit(0))
    return filled.select(
        "vin", "week",
        (recent("events") / F.greatest(recent("samples"), F.lit(1))).alias("event_rate"),
        (recent("violations") / F.greatest(recent("readings"), F.lit(1))).alias("violation_rate"),
        F.log1p(recent("samples")).alias("driving"), F.log1p(recent("readings")).alias("traffic"),
        F.log1p(recent("reports")).alias("recent_reports"), F.log1p(recent("new_codes")).alias("recent_codes"),
        F.log1p(F.sum("new_codes").over(so_far)).alias("known_codes"),
        F.when(F.col("week") + ahead <= last, (coming > 0).cast("double")).alias("fails"))


def score_vehicles(examples: DataFrame, train: DataFrame | None = None) -> DataFrame:
    """``examples`` with ``risk``, the probability of a new code, by a logistic regression.

    The model is fitted on the rows of ``train`` (by default ``examples``) whose future is
    known.  Without any such row the risk is null.
    """
    known = (examples if train is None else train).where("fails is not null")
    if known.isEmpty():
        return examples.withColumn("risk", F.lit(None).cast("double"))
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="__features")
    model = Pipeline(stages=[assembler, LogisticRegression(
        featuresCol="__features", labelCol="fails", probabilityCol="__p", regParam=0.01)]).fit(known)
    return model.transform(examples).select(*examples.columns, vector_to_array("__p")[1].alias("risk"))
