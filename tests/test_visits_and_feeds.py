"""Visits, two feeds together and reject alerts, in whatever order files arrive."""

import json
import os
import random
import uuid

import pytest
from pyspark.sql import functions as F

from cohortflow import session
from cohortflow.plans import feed as feed_jobs
from cohortflow.schemas import MESSAGE, VISIT
from cohortflow.sources.sinks import create_table
from cohortflow.streaming import jobs
from cohortflow.streaming.runner import run_to_end
from fixtures import DAY, message_rows, user
from oracle import assert_same


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.run_stream_visits, jobs.STREAM_VISITS_SQL),
        (jobs.run_stream_combined_feeds, jobs.STREAM_COMBINED_FEEDS_SQL),
        (jobs.run_stream_reject_rate_alerts, jobs.STREAM_REJECT_RATE_ALERTS_SQL),
        (feed_jobs.run_session_lengths, feed_jobs.SESSION_LENGTHS_SQL),
    ],
)
def test_jobs_match_sql(spark, small_dir, job, sql):
    assert_same(job(spark, small_dir), small_dir, sql)


def _add(spark, folder, minutes, start_id, person=0):
    payloads = [json.dumps([user("male", 30, 3, "X", person)]).encode()] * len(minutes)
    rows = message_rows(payloads, start_id=start_id, seconds=[60 * m for m in minutes])
    spark.createDataFrame(rows, MESSAGE).coalesce(1).write.mode("append").parquet(folder)


def _minutes(column):
    return ((F.unix_micros(column) - int(DAY.timestamp()) * 1_000_000) / 60_000_000).cast("long").alias(column)


@pytest.mark.parametrize("seed", [1, 2])
def test_late_users_correct_visits(spark, seed):
    """One person: 0 and 29 belong together, 59 begins anew, 80 joins 59 and 100."""
    session.prepare(spark)
    root = session.run_dir(spark, "test-visits")
    table = create_table(spark, "cohortflow_test", f"v_{uuid.uuid4().hex[:8]}", VISIT, f"{root}/v", f"{root}/db")
    parts = [[0, 100], [29], [59], [80, 80], [200]]
    random.Random(seed).shuffle(parts)
    for i, minutes in enumerate(parts):
        _add(spark, f"{root}/feed", minutes, 10 * i)
        if i == 2:
            _add(spark, f"{root}/feed", parts[0], 0)  # redelivered
        run_to_end(jobs.start_visits(spark, f"{root}/feed", table, f"{root}/checkpoint"))
    run_to_end(jobs.start_visits(spark, f"{root}/feed", table, f"{root}/checkpoint"))
    rows = spark.table(table).select(_minutes("visit_start"), _minutes("last_seen"), "appearances").collect()
    assert sorted(map(tuple, rows)) == [(0, 29, 2), (59, 100, 4), (200, 200, 1)]


def test_a_feed_that_starts_late_or_pauses_loses_no_user(spark):
    session.prepare(spark)
    root = session.run_dir(spark, "test-feeds")
    feeds = [os.path.join(root, name) for name in ("broker", "app")]
    for folder in feeds:
        spark.createDataFrame([], MESSAGE).write.mode("append").parquet(folder)

    def run(drain=False):
        rows = jobs.run_combined_feeds(spark, feeds, f"{root}/work", drain=drain)
        rows = rows.select(_minutes("timestamp"), "Number_of_customer", "app_customers").collect()
        return sorted(map(tuple, rows))

    _add(spark, feeds[0], [5, 60, 120], 0)
    assert run() == []  # the app feed hasn't started
    _add(spark, feeds[0], [130], 5)
    _add(spark, feeds[1], [5, 6, 40], 0)
    assert [r[0] for r in run()] == [6, 7]  # the app feed is at minute 40
    _add(spark, feeds[1], [60, 90], 10)
    run()
    _add(spark, feeds[0], [300], 10)
    want = [(6, 2, 1), (7, 1, 1), (41, 1, 1), (61, 2, 1), (91, 1, 1), (121, 1, 0), (131, 1, 0), (301, 1, 0)]
    assert run(drain=True) == want
    assert run(drain=True) == want
