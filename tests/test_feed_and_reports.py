import pytest

from cohortflow.plans import feed as FD
from cohortflow.plans import reports as R
from oracle import assert_same

FEED = [
    (FD.run_dedupe_messages, FD.DEDUPE_MESSAGES_SQL),
    (FD.run_replay_source, FD.REPLAY_SOURCE_SQL),
    (FD.run_publish_messages, FD.PUBLISH_MESSAGES_SQL),
    (FD.run_project_user_fields, FD.PROJECT_USER_FIELDS_SQL),
    (FD.run_reject_invalid, FD.REJECT_INVALID_SQL),
    (FD.run_flatten_user_records, FD.FLATTEN_USER_RECORDS_SQL),
    (FD.run_field_null_rates, FD.FIELD_NULL_RATES_SQL),
    (FD.run_late_arrival_counts, FD.LATE_ARRIVAL_COUNTS_SQL),
    (FD.run_ingest_volume_by_arrival_minute, FD.INGEST_VOLUME_BY_ARRIVAL_MINUTE_SQL),
    (FD.run_payload_size_stats, FD.PAYLOAD_SIZE_STATS_SQL),
    (FD.run_reject_reason_summary, FD.REJECT_REASON_SUMMARY_SQL),
    (FD.run_backfill_minute_insights, FD.BACKFILL_MINUTE_INSIGHTS_SQL),
    (FD.run_age_by_country_gender, FD.AGE_BY_COUNTRY_GENDER_SQL),
    (FD.run_age_histogram, FD.AGE_HISTOGRAM_SQL),
    (FD.run_users_by_hour_of_day, FD.USERS_BY_HOUR_OF_DAY_SQL),
    (FD.run_top_countries_per_hour, FD.TOP_COUNTRIES_PER_HOUR_SQL),
    (FD.run_daily_user_trend, FD.DAILY_USER_TREND_SQL),
    (FD.run_distinct_users_per_hour, FD.DISTINCT_USERS_PER_HOUR_SQL),
    (FD.run_running_distinct_users, FD.RUNNING_DISTINCT_USERS_SQL),
    (FD.run_repeat_user_counts, FD.REPEAT_USER_COUNTS_SQL),
    (FD.run_approx_heavy_users_per_day, FD.APPROX_HEAVY_USERS_PER_DAY_SQL),
    (FD.run_registration_cohorts, FD.REGISTRATION_COHORTS_SQL),
    (FD.run_country_share_trend, FD.COUNTRY_SHARE_TREND_SQL),
    (FD.run_reject_rate_alerts, FD.REJECT_RATE_ALERTS_SQL),
]

REPORTS = [
    (R.run_scan_insights, R.SCAN_INSIGHTS_SQL),
    (R.run_append_table_sink, R.APPEND_TABLE_SINK_SQL),
    (R.run_export_insights_delimited, R.EXPORT_INSIGHTS_DELIMITED_SQL),
    (R.run_scan_delimited, R.SCAN_DELIMITED_SQL),
    (R.run_dedupe_insights_table, R.DEDUPE_INSIGHTS_TABLE_SQL),
    (R.run_report_users_by_minute, R.REPORT_USERS_BY_MINUTE_SQL),
    (R.run_report_gender_by_minute, R.REPORT_GENDER_BY_MINUTE_SQL),
    (R.run_report_age_by_minute, R.REPORT_AGE_BY_MINUTE_SQL),
    (R.run_report_reg_age_by_minute, R.REPORT_REG_AGE_BY_MINUTE_SQL),
    (R.run_running_user_total, R.RUNNING_USER_TOTAL_SQL),
    (R.run_moving_avg_users, R.MOVING_AVG_USERS_SQL),
    (R.run_rollup_insights_hourly, R.ROLLUP_INSIGHTS_HOURLY_SQL),
    (R.run_insights_row_checks, R.INSIGHTS_ROW_CHECKS_SQL),
    (R.run_upsert_backfill_insights, R.UPSERT_BACKFILL_INSIGHTS_SQL),
]

ORDERED = {R.run_report_users_by_minute, R.run_report_gender_by_minute, R.run_report_age_by_minute,
           R.run_report_reg_age_by_minute}


@pytest.mark.parametrize("job,sql", FEED + REPORTS, ids=[c[0].__name__ for c in FEED + REPORTS])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_jobs_match_sql(spark, data_root, job, sql, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same(job(spark, data_dir), data_dir, sql, ordered=job in ORDERED)
