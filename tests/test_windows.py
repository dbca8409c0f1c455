import pytest

from cohortflow.plans import windows as W
from oracle import assert_same

CASES = [
    (W.run_window_insights, W.WINDOW_INSIGHTS_SQL),
    (W.run_window_count, W.WINDOW_COUNT_SQL),
    (W.run_window_gender_split, W.WINDOW_GENDER_SPLIT_SQL),
    (W.run_window_avg_ages, W.WINDOW_AVG_AGES_SQL),
    (W.run_hourly_insights, W.HOURLY_INSIGHTS_SQL),
    (W.run_gender_ratio, W.GENDER_RATIO_SQL),
    (W.run_sliding_insights, W.SLIDING_INSIGHTS_SQL),
    (W.run_segment_insights, W.SEGMENT_INSIGHTS_SQL),
    (W.run_tumbling_window, W.TUMBLING_WINDOW_SQL),
    (W.run_window_end_label, W.WINDOW_END_LABEL_SQL),
    (W.run_window_start_counts, W.WINDOW_START_COUNTS_SQL),
    (W.run_busiest_windows, W.BUSIEST_WINDOWS_SQL),
    (W.run_cumulative_gender_split, W.CUMULATIVE_GENDER_SPLIT_SQL),
    (W.run_silent_minutes, W.SILENT_MINUTES_SQL),
    (W.run_threshold_alerts, W.THRESHOLD_ALERTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_window_jobs_match_sql(spark, data_root, job, sql, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same(job(spark, data_dir), data_dir, sql)
