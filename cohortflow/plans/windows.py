"""Batch jobs over the stored message feed: per-window insights and the
statistics derived from them.

Each job takes a session and the folder holding the tables (``messages``
and friends as ``<name>.parquet``) and returns the result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import session
from ..operators import insights as ins
from ..sources.tables import read_messages, table_path
from .feed_sql import ACCEPTED_USERS_CTE


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return read_messages(spark, table_path(data_dir, "messages"))


def run_window_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The insights row of every 60-second window holding an accepted user."""
    return ins.window_insights(_messages(spark, data_dir), 60)


def run_window_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted users per 60-second window."""
    return ins.window_count(_messages(spark, data_dir), 60)


def run_window_gender_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Males (gender exactly 'male') and everyone else per 60-second window."""
    return ins.window_gender_split(_messages(spark, data_dir), 60)


def run_window_avg_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean age and mean years since registration per 60-second window."""
    return ins.window_avg_ages(_messages(spark, data_dir), 60)


def run_hourly_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insights with a window duration of one hour instead of one minute."""
    return ins.window_insights(_messages(spark, data_dir), 3600)


def run_gender_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Males per female in each 60-second window; null without females."""
    return ins.gender_ratio(_messages(spark, data_dir), 60)


def run_sliding_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insights over five-minute windows sliding by one minute."""
    return ins.sliding_insights(_messages(spark, data_dir), 300, 60)


def run_segment_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and mean ages per hour, country and gender."""
    return ins.segment_insights(_messages(spark, data_dir), 3600, ("country", "gender")).select(
        "timestamp", "country", "gender", "Number_of_customer", "avg_customer_age", "avg_customer_registred_age"
    )


def run_tumbling_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each accepted user with the start and end of its 60-second window."""
    return ins.tumbling_window(_messages(spark, data_dir), 60)


def run_window_end_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each accepted user keyed by the end of its 60-second window."""
    return ins.window_end_label(_messages(spark, data_dir), 60)


def run_window_start_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted users per 60-second window as page views, labelled by the window start as text."""
    return ins.window_start_counts(_messages(spark, data_dir), 60)


def run_busiest_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten 60-second windows with the most accepted users."""
    return ins.busiest_windows(_messages(spark, data_dir), 10, 60)


def run_cumulative_gender_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running male and female totals over 60-second windows, with their ratio."""
    return ins.cumulative_gender_split(_messages(spark, data_dir), 60)


def run_silent_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """60-second windows without users between the first and last busy one, with the gap length."""
    return ins.silent_minutes(_messages(spark, data_dir), 60)


def run_threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """60-second windows with at least 10 users and three times the previous hour's mean."""
    return ins.threshold_alerts(_messages(spark, data_dir), factor=3.0, minimum=10, lookback_windows=60)


# --- DuckDB statements restating the jobs above, used to check them -------

_INSIGHTS_SELECT = """
  count(*) AS "Number_of_customer",
  count(*) FILTER (WHERE gender = 'male') AS number_of_male,
  count(*) - count(*) FILTER (WHERE gender = 'male') AS number_of_female,
  avg(age) AS avg_customer_age,
  avg(reg_age) AS avg_customer_registred_age
"""

WINDOW_INSIGHTS_SQL = f"""
WITH {ACCEPTED_USERS_CTE}
SELECT to_timestamp(minute_end_s) AS "timestamp", {_INSIGHTS_SELECT}
FROM users GROUP BY minute_end_s
"""

HOURLY_INSIGHTS_SQL = f"""
WITH {ACCEPTED_USERS_CTE}
SELECT to_timestamp(hour_end_s) AS "timestamp", {_INSIGHTS_SELECT}
FROM users GROUP BY hour_end_s
"""

WINDOW_COUNT_SQL = f"""
WITH {ACCEPTED_USERS_CTE}
SELECT to_timestamp(minute_end_s) AS "timestamp", count(*) AS "Number_of_customer"
FROM users GROUP BY minute_end_s
"""

WINDOW_GENDER_SPLIT_SQL = f"""
WITH {ACCEPTED_USERS_CTE}
SELECT to_timestamp(minute_end_s) AS "timestamp",
  count(*) FILTER (WHERE gender = 'male') AS number_of_male,
  count(*) - count(*) FILTER (WHERE gender = 'male') AS number_of_female
FROM users GROUP BY minute_end_s
"""

WINDOW_AVG_AGES_SQL = f"""
WITH {ACCEPTED_USERS_CTE}
SELECT to_timestamp(minute_end_s) AS "timestamp",
  avg(age) AS avg_customer_age, avg(reg_age) AS avg_customer_registred_age
FROM users GROUP BY minute_end_s
"""

GENDER_RATIO_SQL = f"""
WITH {ACCEPTED_USERS_CTE},
w AS (
  SELECT minute_end_s, count(*) FILTER (WHERE gender = 'male') AS m, count(*) AS n
  FROM users GROUP BY minute_end_s
)
SELECT to_timestamp(minute_end_s) AS "timestamp", m AS number_of_male, n - m AS number_of_female,
  CASE WHEN n - m = 0 THEN NULL ELSE m::DOUBLE / (n - m) END AS gender_ratio
FROM w
"""

SLIDING_INSIGHTS_SQL = f"""
WITH {ACCEPTED_USERS_CTE},
fanned AS (
  SELECT minute_end_s + 60 * k AS end_s, gender, age, reg_age
  FROM users, range(0, 5) AS r(k)
)
SELECT to_timestamp(end_s) AS "timestamp", {_INSIGHTS_SELECT}
FROM fanned GROUP BY end_s
"""

SEGMENT_INSIGHTS_SQL = f"""
WITH {ACCEPTED_USERS_CTE}
SELECT to_timestamp(hour_end_s) AS "timestamp", country, gender,
  count(*) AS "Number_of_customer", avg(age) AS avg_customer_age,
  avg(reg_age) AS avg_customer_registred_age
FROM users GROUP BY hour_end_s, country, gender
"""

TUMBLING_WINDOW_SQL = f"""
WITH {ACCEPTED_USERS_CTE}
SELECT message_id, position, event_time, to_timestamp(minute_end_s - 60) AS window_start,
  to_timestamp(minute_end_s) AS window_end
FROM users
"""

WINDOW_END_LABEL_SQL = f"""
WITH {ACCEPTED_USERS_CTE}
SELECT message_id, position, to_timestamp(minute_end_s) AS "timestamp" FROM users
"""

WINDOW_START_COUNTS_SQL = f"""
WITH {ACCEPTED_USERS_CTE}
SELECT strftime(make_timestamp((minute_end_s - 60) * 1000000), '%Y-%m-%dT%H:%M:%S') AS "timestamp",
  count(*) AS page_views
FROM users GROUP BY minute_end_s
"""

BUSIEST_WINDOWS_SQL = f"""
WITH {ACCEPTED_USERS_CTE},
w AS (SELECT minute_end_s, count(*) AS n FROM users GROUP BY minute_end_s)
SELECT CAST(row_number() OVER (ORDER BY n DESC, minute_end_s) AS INTEGER) AS rank,
  to_timestamp(minute_end_s) AS "timestamp", n AS "Number_of_customer"
FROM w ORDER BY n DESC, minute_end_s LIMIT 10
"""

CUMULATIVE_GENDER_SPLIT_SQL = f"""
WITH {ACCEPTED_USERS_CTE},
w AS (
  SELECT minute_end_s, count(*) FILTER (WHERE gender = 'male') AS m, count(*) AS n
  FROM users GROUP BY minute_end_s
),
c AS (
  SELECT minute_end_s, sum(m) OVER (ORDER BY minute_end_s) AS cm,
    sum(n - m) OVER (ORDER BY minute_end_s) AS cf
  FROM w
)
SELECT to_timestamp(minute_end_s) AS "timestamp", CAST(cm AS BIGINT) AS cum_male,
  CAST(cf AS BIGINT) AS cum_female, CASE WHEN cf = 0 THEN NULL ELSE cm::DOUBLE / cf END AS cum_ratio
FROM c
"""

SILENT_MINUTES_SQL = f"""
WITH {ACCEPTED_USERS_CTE},
w AS (SELECT DISTINCT minute_end_s AS s FROM users),
g AS (SELECT s, lead(s) OVER (ORDER BY s) AS nxt FROM w)
SELECT to_timestamp(x) AS "timestamp", CAST((nxt - s) / 60 - 1 AS BIGINT) AS gap_minutes
FROM g, generate_series(s + 60, nxt - 60, 60) AS t(x)
WHERE nxt - s > 60
"""

THRESHOLD_ALERTS_SQL = f"""
WITH {ACCEPTED_USERS_CTE},
w AS (SELECT minute_end_s AS s, count(*) AS n FROM users GROUP BY minute_end_s),
b AS (
  SELECT a.s, a.n,
    coalesce((SELECT sum(p.n) FROM w p WHERE p.s BETWEEN a.s - 3600 AND a.s - 60), 0) / 60.0 AS baseline
  FROM w a
)
SELECT to_timestamp(s) AS "timestamp", n AS "Number_of_customer", CAST(baseline AS DOUBLE) AS baseline
FROM b WHERE n >= 10 AND n >= 3 * baseline
"""
