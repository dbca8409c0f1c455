"""Audiences, and predictions of who returns."""

import datetime as dt
import os

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from cohortflow import session
from cohortflow.operators.returning import score_returning
from cohortflow.plans import people
from fixtures import DAY
from oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_audiences_match_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same(people.run_engagement_by_audience(spark, data_dir), data_dir, people.ENGAGEMENT_BY_AUDIENCE_SQL)


def _pairs_in_order(rows, score):
    """Share of pairs of one who returned and one who didn't, in which the
    first has the higher score; equal scores count half."""
    ranked = rows.groupBy(score).agg(F.count_if("returned").alias("yes"), F.count_if(~F.col("returned")).alias("no"))
    won = below = yes = 0
    for row in ranked.orderBy(score).collect():
        won += row["yes"] * (below + row["no"] / 2)
        below, yes = below + row["no"], yes + row["yes"]
    return won / (below * yes)


def test_score_finds_returning_people(spark, medium_dir):
    rows = people.run_predict_returning_people(spark, medium_dir).cache()
    assert _pairs_in_order(rows, "return_score") >= _pairs_in_order(rows, "appearances") - 0.02


def _seen(spark, rows):
    """Appearances of made-up people at hours after the first day's start."""
    return spark.createDataFrame([(p, DAY + dt.timedelta(hours=h)) for p, h in rows], "uuid string, event_time timestamp")


def test_later_users_do_not_change_scores(spark):
    session.prepare(spark)
    past = [("a", 1), ("a", 30), ("a", 47), ("b", 2), ("c", 3), ("c", 40), (None, 5)]
    at = DAY + dt.timedelta(hours=48)
    results = []
    for later in ([], [("b", 48), ("c", 72), ("a", 73), ("d", 50)]):
        path = os.path.join(session.run_dir(spark, "test-returning"), "model")
        rows = people.predict_returning_people(_seen(spark, past + later), path, at).collect()
        results.append({r["uuid"]: r for r in rows})
        again = score_returning(_seen(spark, past + later), at, PipelineModel.load(path)).collect()
        assert sorted(again) == sorted(rows)
    before, after = results
    assert {p: r["return_score"] for p, r in before.items()} == {p: r["return_score"] for p, r in after.items()}
    assert {p: r["returned"] for p, r in after.items()} == {"a": False, "b": True, "c": True}
    assert {p: r["appearances"] for p, r in after.items()} == {"a": 3, "b": 1, "c": 2}


def test_no_users(spark):
    session.prepare(spark)
    path = os.path.join(session.run_dir(spark, "test-returning"), "model")
    assert people.predict_returning_people(_seen(spark, []), path).count() == 0
