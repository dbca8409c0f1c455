import pytest

from cohortflow.plans import feed as FD
from cohortflow.streaming import jobs as S
from oracle import assert_same

CASES = [
    (S.run_stream_source, S.STREAM_SOURCE_SQL),
    (S.run_stream_insights, S.STREAM_INSIGHTS_SQL),
    (S.run_stream_drain, S.STREAM_DRAIN_SQL),
    (S.run_stream_late_data, S.STREAM_LATE_DATA_SQL),
    (S.run_stream_sliding_insights, S.STREAM_SLIDING_INSIGHTS_SQL),
    (S.run_stream_segment_insights, S.STREAM_SEGMENT_INSIGHTS_SQL),
    (S.run_stream_distinct_users_hourly, S.STREAM_DISTINCT_USERS_HOURLY_SQL),
    (S.run_stream_ingest_monitor, FD.INGEST_VOLUME_BY_ARRIVAL_MINUTE_SQL),
    (S.run_stream_reject_quarantine, FD.REJECT_INVALID_SQL),
    (S.run_stream_dedupe_messages, FD.DEDUPE_MESSAGES_SQL),
    (S.run_stream_threshold_alerts, S.STREAM_THRESHOLD_ALERTS_SQL),
    (S.run_stream_live_window_updates, S.STREAM_LIVE_WINDOW_UPDATES_SQL),
    (S.run_stream_minute_insights, S.STREAM_MINUTE_INSIGHTS_SQL),
    (S.run_stream_resume_after_stop, S.STREAM_RESUME_AFTER_STOP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_streams_match_sql(spark, data_root, job, sql, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same(job(spark, data_dir), data_dir, sql)
