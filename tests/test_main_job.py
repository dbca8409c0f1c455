"""The main streaming job on a feed and a table of the caller."""

import json
import os
import tempfile
import time

import pytest

from cohortflow.sources.sinks import create_insights_table
from cohortflow.streaming import feed as sf
from cohortflow.streaming.jobs import start_minute_insights
from cohortflow.streaming.runner import run_to_end
from fixtures import frame, message_rows, user


@pytest.fixture
def job(spark):
    """A message folder, an insights table and the folders of one job."""
    root = tempfile.mkdtemp(prefix="main-job-")
    name = f"insights_{os.path.basename(root).replace('-', '_')}"
    table = create_insights_table(spark, "main_job", name, f"{root}/table", f"{root}/db")
    return f"{root}/feed", table, f"{root}/work", f"{root}/rejects"


def publish(spark, feed, minute):
    """One user and one broken payload, published in the given minute."""
    payloads = [json.dumps([user("male", 30, 3, "X", minute)]).encode(), b"no json"]
    rows = message_rows(payloads, start_id=2 * minute, seconds=[60 * minute, 60 * minute + 1])
    frame(spark, rows).coalesce(1).write.mode("append").parquet(feed)


def counts(spark, table, rejects):
    users = [r.Number_of_customer for r in spark.table(table).collect()]
    return users, sorted(r.message_id for r in spark.read.parquet(rejects).collect())


def test_second_call_goes_on(spark, job):
    feed, table, work, rejects = job
    for minutes, closed in (((1, 2, 3), 2), ((4, 5), 4), ((), 4)):
        for minute in minutes:
            publish(spark, feed, minute)
        for query in start_minute_insights(spark, sf.read_feed(spark, feed), table, work, rejects, disorder_seconds=0):
            run_to_end(query)
        spark.catalog.refreshTable(table)
        users, broken = counts(spark, table, rejects)
        assert users == [1] * closed
    assert broken == [3, 5, 7, 9, 11]


def test_runs_until_stopped(spark, job):
    feed, table, work, rejects = job
    publish(spark, feed, 1)
    trigger = {"processingTime": "1 second"}
    queries = start_minute_insights(spark, feed, table, work, rejects, trigger=trigger, disorder_seconds=0)
    try:
        publish(spark, feed, 2)
        publish(spark, feed, 3)
        until = time.time() + 90
        while time.time() < until and all(q.isActive for q in queries):
            spark.catalog.refreshTable(table)
            if spark.table(table).count() == 2:
                break
            time.sleep(1)
    finally:
        for query in queries:
            query.stop()
    assert [r.Number_of_customer for r in spark.table(table).collect()] == [1, 1]
