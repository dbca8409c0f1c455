"""Jobs that change a named table: results, repeats and failures."""

import os
import uuid

import pytest

from cohortflow import session
from cohortflow.operators.insights import window_insights
from cohortflow.plans import reports
from cohortflow.schemas import INSIGHTS_COLUMNS
from cohortflow.sources.sinks import append_insights, create_insights_table
from cohortflow.sources.tables import read_messages, scan_insights, table_path
from cohortflow.sources.versions import added, change_by_batches, rewrite_table
from cohortflow.streaming import jobs
from oracle import assert_same, spark_rows


@pytest.fixture
def table(spark):
    session.prepare(spark)
    root = session.run_dir(spark, "test-table")
    return create_insights_table(spark, "cohortflow_test", f"t_{uuid.uuid4().hex[:8]}", f"{root}/t", f"{root}/db")


def _rows(df):
    return sorted(spark_rows(df.select(*INSIGHTS_COLUMNS))[1], key=repr)


def test_second_run_changes_nothing(spark, small_dir, table):
    messages = read_messages(spark, table_path(small_dir, "messages"))
    append_insights(scan_insights(spark, table_path(small_dir, "minute_insights")), table)
    for job in (reports.remove_repeats, lambda spark, table: reports.merge_backfill(spark, messages, table)):
        job(spark, table)
        once = _rows(spark.table(table))
        job(spark, table)
        assert _rows(spark.table(table)) == once
    assert_same(spark.table(table), small_dir, reports.UPSERT_BACKFILL_INSIGHTS_SQL)


def test_failed_rewrite_leaves_the_table(spark, small_dir, table):
    append_insights(scan_insights(spark, table_path(small_dir, "minute_insights")), table)
    before = _rows(spark.table(table))
    with pytest.raises(Exception, match="made-up failure"):
        rewrite_table(spark, table, lambda rows: rows.selectExpr("raise_error('made-up failure') AS timestamp", "* EXCEPT (timestamp)"))
    assert _rows(spark.table(table)) == before


def test_repeated_batch_is_added_once(spark, small_dir, table):
    rows = scan_insights(spark, table_path(small_dir, "minute_insights")).limit(3)
    append_insights(rows, table)
    one, other = (change_by_batches(table, checkpoint, added) for checkpoint in ("/one", "/other"))
    for sink, batch_id in ((one, 0), (one, 0), (other, 0), (one, 1), (one, 0), (other, 0)):
        sink(rows, batch_id)
    assert spark.table(table).count() == 12


def test_repaired_table_equals_a_batch_run(spark, small_dir, table):
    messages = read_messages(spark, table_path(small_dir, "messages"))
    run = jobs.streamed(spark, small_dir, "test-repair")
    jobs._run_main(run, table, 0)
    assert_same(spark.table(table), small_dir, jobs.STREAM_INSIGHTS_SQL)
    for _ in range(2):
        assert_same(reports.correct_late_windows(spark, messages, table), small_dir, jobs.CORRECT_LATE_WINDOWS_SQL)
        assert _rows(spark.table(table)) == _rows(window_insights(messages))


def test_api_run_twice(spark, small_dir, table):
    append_insights(scan_insights(spark, table_path(small_dir, "minute_insights")), table)
    root = session.run_dir(spark, "test-api")
    responses = jobs.stream_path(table_path(small_dir, "api_responses"))
    for _ in range(2):
        jobs.api_to_insights(spark, responses, os.path.join(root, "feed"), table, os.path.join(root, "work"))
        assert_same(spark.table(table), small_dir, jobs.API_TO_INSIGHTS_SQL)
