"""Physical plans of the flagship: what a 100 TB run depends on."""

import re

from cohortflow.plans import windows as W
from cohortflow.plans import feed as FD


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_parses_once_and_stays_in_the_jvm(spark, data_root):
    df = W.run_window_insights(spark, f"{data_root}/sf0.01")
    plan = _plan(df)
    assert plan.count("from_json") == 1
    assert "Python" not in plan
    assert "SortAggregate" not in plan
    # Copy removal by id, then the window sum: two keyed shuffles of fixed-width rows.
    assert plan.count("hashpartitioning") == 2


def test_scan_reads_three_columns_and_pushes_the_null_filter(spark, data_root):
    df = W.run_window_insights(spark, f"{data_root}/sf0.01")
    text = _plan_text(df)
    assert "ReadSchema: struct<message_id:bigint,event_time:timestamp,value:binary>" in text
    assert "PushedFilters: [IsNotNull(event_time)]" in text


def _plan_text(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )


def test_reject_summary_shuffles_no_payload(spark, data_root):
    df = FD.run_reject_reason_summary(spark, f"{data_root}/sf0.01")
    text = _plan_text(df)
    assert text.count("from_json") == 1
    # Only the optional round-robin spread of the scan may carry the payload.
    for block in text.split("\n\n"):
        lines = block.split("\n")
        if block.startswith("(") and "Exchange" in lines[0] and "RoundRobin" not in block:
            assert not re.search(r"\bvalue#", lines[1]), block


def test_user_level_jobs_parse_once_and_hash_aggregate(spark, data_root):
    df = W.run_segment_insights(spark, f"{data_root}/sf0.01")
    plan = _plan(df)
    assert plan.count("from_json") == 1
    assert "SortAggregate" not in plan
    assert "Python" not in plan
