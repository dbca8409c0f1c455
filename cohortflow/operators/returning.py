"""Predict which people will be there again within a day."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.time import lag_seconds
from ..session import materialize

AHEAD = dt.timedelta(days=1)
# Appearances in so many last days are counted apart.
RECENT_DAYS = (1, 3, 7)
FEATURES = ["often", "hours_away", "hours_known", *(f"last_{days}" for days in RECENT_DAYS)]
# Two assumed people, so that a model exists whatever the past holds: one who
# appears a lot returns, one who appeared once, long ago, doesn't.
ASSUMED = [(5.0, 1.0, 5.0, 1.0, 2.0, 3.0, 1.0), (0.7, 5.0, 5.0, 0.0, 0.0, 0.0, 0.0)]


def activity(users: DataFrame, at: dt.datetime) -> DataFrame:
    """What is known at a time about each person who appeared before it
    (``appearances`` and ``FEATURES``), and whether they ``returned`` within a
    day, both ends included."""
    when = F.col("event_time")
    known = when < F.lit(at)
    past = F.when(known, when)
    people = users.where(F.col("uuid").isNotNull() & (when <= F.lit(at + AHEAD))).groupBy("uuid").agg(
        F.count(past).alias("appearances"),
        F.coalesce(F.bool_or(~known), F.lit(False)).alias("returned"),
        F.log1p(lag_seconds(F.lit(at), F.max(past)) / 3600).alias("hours_away"),
        F.log1p(lag_seconds(F.lit(at), F.min(past)) / 3600).alias("hours_known"),
        *(F.log1p(F.count_if(known & (when >= F.lit(at - dt.timedelta(days=d))))).alias(f"last_{d}") for d in RECENT_DAYS),
    )
    return people.where("appearances > 0").withColumn("often", F.log1p("appearances"))


def _fit(examples: DataFrame, features: list[str]) -> PipelineModel:
    assumed = examples.sparkSession.createDataFrame(ASSUMED, examples.schema)
    model = LogisticRegression(regParam=1e-3)
    return Pipeline(stages=[VectorAssembler(inputCols=features, outputCol="features"), model]).fit(examples.union(assumed))


def fit_returning(users: DataFrame, at: dt.datetime, days: int = 7) -> PipelineModel:
    """Learn from each of the last ``days`` (two or more) before ``at`` who
    returns on it; later users have no influence.

    A model of all features is tried on the last of these days.  Unless it ranks
    people better there, how often they appeared is the only feature.
    """
    before = users.where(F.col("event_time") < F.lit(at))
    label = F.col("returned").cast("double").alias("label")
    last, *earlier = (activity(before, at - n * AHEAD).select(*FEATURES, label) for n in range(1, days + 1))
    past = materialize(reduce(DataFrame.unionByName, earlier))
    last = materialize(last)
    tried = ["often"], FEATURES
    ranking = BinaryClassificationEvaluator(metricName="areaUnderROC", numBins=0)
    simple, full = (ranking.evaluate(_fit(past, features).transform(last)) for features in tried)
    return _fit(past.union(last), tried[full > simple])


def score_returning(users: DataFrame, at: dt.datetime, model: PipelineModel) -> DataFrame:
    """``return_score`` of each person who appeared before ``at``, and whether
    they ``returned``."""
    scored = model.transform(activity(users, at))
    return scored.select("uuid", "appearances", "returned", vector_to_array("probability")[1].alias("return_score"))
