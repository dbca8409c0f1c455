"""Batch jobs over the message feed: copy removal, decoding, rejects,
monitoring and the backfill of the insights table."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from .. import session
from ..operators import audience as aud
from ..operators import decode as dec
from ..operators import feed as fd
from ..operators import insights as ins
from ..operators.dedupe import dedupe_messages
from ..operators.forecast import forecast_last_day
from ..operators.records import flat_user_columns, message_null_rates
from ..operators.visits import session_lengths
from ..schemas import MESSAGE, REJECT, USER
from ..sources.sinks import append_insights, append_parquet, create_insights_table, publish_messages
from ..sources.tables import read_messages, table_path
from .feed_sql import ACCEPTED_USERS_CTE, DECODED_USERS_CTE, user_leaf_columns


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return read_messages(spark, table_path(data_dir, "messages"))


def run_dedupe_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per message id, all five columns unchanged."""
    return dedupe_messages(_messages(spark, data_dir))


def run_replay_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored messages as a bounded input for backfills: every stored row,
    repeats kept, with the message id for later copy removal."""
    return _messages(spark, data_dir).select("message_id", "event_time", "value")


def run_publish_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every stored message to a new message folder and read the
    folder back with the message schema."""
    folder = os.path.join(session.run_dir(spark, "publish"), "messages")
    publish_messages(_messages(spark, data_dir), folder)
    return spark.read.schema(MESSAGE).parquet(folder)


def run_project_user_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gender, ages and country of every decoded user, unfiltered."""
    return dec.project_user_fields(_messages(spark, data_dir))


def run_reject_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route unusable messages and users to a reject table, with reasons."""
    folder = os.path.join(session.run_dir(spark, "rejects"), "rejects")
    append_parquet(dec.reject_invalid(_messages(spark, data_dir)), folder)
    return spark.read.schema(REJECT).parquet(folder)


def run_flatten_user_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode messages into a flat user table (one column per leaf) and
    write it for warehouse loads."""
    users = dec.decode_messages(_messages(spark, data_dir), USER)
    flat = users.select("message_id", "position", "event_time", *flat_user_columns("user"))
    folder = os.path.join(session.run_dir(spark, "flat-users"), "users")
    append_parquet(flat, folder)
    return spark.read.schema(flat.schema).parquet(folder)


def run_field_null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each of the 34 user leaves is null or missing."""
    return message_null_rates(_messages(spark, data_dir))


def run_late_arrival_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival hour: messages, those without event time, and those over a minute or an hour late."""
    return fd.late_arrival_counts(_messages(spark, data_dir))


def run_ingest_volume_by_arrival_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries, distinct messages, redeliveries and bytes per arrival minute."""
    return fd.ingest_volume(_messages(spark, data_dir))


def run_payload_size_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily payload size statistics by publish date."""
    return fd.payload_size_stats(_messages(spark, data_dir))


def run_event_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 50th, 95th and 99th percentile of delivery lag per arrival hour."""
    return fd.event_lag_percentiles(_messages(spark, data_dir))


def run_reject_reason_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejects per publish date and reason, with their share of the day's messages."""
    return fd.reject_reason_summary(_messages(spark, data_dir))


def run_backfill_minute_insights(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Backfill: compute the per-minute insights of the stored messages,
    write the rejects with their reasons and append the rows to ``table``, or
    to a new insights table.  Returns what the table holds.

    The feed is parsed once into a narrow staged table in the run folder
    (user fields, reasons, payloads of rejected messages only); the rejects
    and the insights both read the staged table.
    """
    messages = _messages(spark, data_dir)
    run = session.run_dir(spark, "backfill")
    staged_path = os.path.join(run, "parsed")
    dec.stage_parsed(messages).write.parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    rejects = dec.rejects_from_parsed(staged)
    append_parquet(rejects.distinct(), os.path.join(run, "rejects"))
    if table is None:
        name = f"minute_insights_{uuid.uuid4().hex[:8]}"
        table = create_insights_table(
            spark, "cohortflow", name, os.path.join(run, "minute_insights"), os.path.join(run, "db")
        )
    append_insights(ins.insights_from_stats(dec.stats_from_parsed(staged), 60 * 1_000_000), table)
    return spark.table(table)


# --- audience statistics over accepted users -------------------------------


def _users(spark: SparkSession, data_dir: str) -> DataFrame:
    return dec.accepted_users(_messages(spark, data_dir))


def run_age_by_country_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users and mean ages per country and gender, as delivered."""
    return aud.age_by_country_gender(_users(spark, data_dir))


def run_age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted users per ten-year age band, with the gender split."""
    return aud.age_histogram(_users(spark, data_dir))


def run_users_by_hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted users per UTC hour of the day over all days."""
    return aud.users_by_hour_of_day(_users(spark, data_dir))


def run_top_countries_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three countries with most accepted users in each hour."""
    return aud.top_countries_per_window(_users(spark, data_dir), 3)


def run_daily_user_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted users per UTC day with the previous day's count and the change."""
    return aud.daily_user_trend(_users(spark, data_dir))


def run_distinct_users_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users, distinct people and users without uuid per hour."""
    return aud.distinct_users_per_window(_users(spark, data_dir))


def run_running_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """New people per UTC day and the running total of people seen."""
    return aud.running_distinct_users(_users(spark, data_dir))


def run_repeat_user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """People in more than one accepted message, with how often and when."""
    return aud.repeat_user_counts(_users(spark, data_dir))


def run_approx_distinct_users_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users and an estimate of distinct people per hour."""
    return aud.approx_distinct_users_per_window(_users(spark, data_dir))


def run_approx_age_median_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users and an approximate median age per hour."""
    return aud.approx_age_median_per_window(_users(spark, data_dir))


def run_approx_heavy_users_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """People making up at least one percent of a day's accepted users."""
    return aud.heavy_users_per_day(_users(spark, data_dir), 0.01)


def run_engagement_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly engagement: appearances, distinct, new and returning people."""
    return aud.engagement_per_window(_users(spark, data_dir))



def run_forecast_hourly_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the hourly users of the last day from the earlier days."""
    return forecast_last_day(_users(spark, data_dir))


# --- DuckDB statements restating the jobs above, used to check them -------

DEDUPE_MESSAGES_SQL = """
SELECT DISTINCT ON (message_id) message_id, publish_time, event_time, ordering_key, value FROM messages
"""

REPLAY_SOURCE_SQL = "SELECT message_id, event_time, value FROM messages"

PUBLISH_MESSAGES_SQL = "SELECT message_id, publish_time, event_time, ordering_key, value FROM messages"

PROJECT_USER_FIELDS_SQL = f"""
WITH {DECODED_USERS_CTE}
SELECT message_id, position, event_time,
  json_extract_string(u, '$.gender') AS gender,
  CASE WHEN json_type(u, '$.dob.age') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(u, '$.dob.age') AS BIGINT) END AS age,
  CASE WHEN json_type(u, '$.registered.age') IN ('BIGINT', 'UBIGINT')
    THEN CAST(json_extract(u, '$.registered.age') AS BIGINT) END AS reg_age,
  json_extract_string(u, '$.location.country') AS country
FROM decoded
"""

REJECT_INVALID_SQL = f"""
WITH {DECODED_USERS_CTE}
SELECT message_id, CAST(NULL AS INTEGER) AS position, reason AS reject_reason, event_time, value
FROM classified WHERE reason IS NOT NULL
UNION ALL
SELECT d.message_id, d.position, 'invalid_age', d.event_time, c.value
FROM decoded d JOIN classified c USING (message_id)
WHERE d.reason IS NULL AND NOT d.ages_ok
"""

FLATTEN_USER_RECORDS_SQL = f"""
WITH {DECODED_USERS_CTE}
SELECT message_id, position, event_time,
    {user_leaf_columns("u")}
FROM decoded
"""


def _null_rates_sql() -> str:
    from ..schemas import FLAT_NAMES, USER_LEAVES

    parts = [
        f"SELECT '{path}' AS field, count(*) AS users, count(*) FILTER (WHERE \"{FLAT_NAMES[path]}\" IS NULL) AS nulls "
        f"FROM flat"
        for path, _ in USER_LEAVES
    ]
    return f"""
WITH {DECODED_USERS_CTE},
flat AS (SELECT {user_leaf_columns("u")} FROM decoded)
SELECT field, users, nulls, CASE WHEN users = 0 THEN NULL ELSE nulls::DOUBLE / users END AS null_rate
FROM ({" UNION ALL ".join(parts)})
"""


FIELD_NULL_RATES_SQL = _null_rates_sql()

LATE_ARRIVAL_COUNTS_SQL = """
WITH m AS (SELECT DISTINCT ON (message_id) * FROM messages),
l AS (
  SELECT (epoch_us(publish_time) // 3600000000 + 1) * 3600 AS end_s, event_time,
    (epoch_us(publish_time) - epoch_us(event_time)) / 1e6 AS lag
  FROM m
)
SELECT to_timestamp(end_s) AS "timestamp", count(*) AS messages,
  count(*) FILTER (WHERE event_time IS NULL) AS no_event_time,
  count(*) FILTER (WHERE lag > 60) AS late_1m, count(*) FILTER (WHERE lag > 3600) AS late_1h,
  max(lag) AS max_lag_seconds
FROM l GROUP BY end_s
"""

INGEST_VOLUME_BY_ARRIVAL_MINUTE_SQL = """
SELECT to_timestamp((epoch_us(publish_time) // 60000000 + 1) * 60) AS "timestamp",
  count(*) AS deliveries, count(DISTINCT message_id) AS messages,
  count(*) - count(DISTINCT message_id) AS redeliveries,
  CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) AS bytes
FROM messages GROUP BY 1
"""

PAYLOAD_SIZE_STATS_SQL = """
WITH m AS (SELECT DISTINCT ON (message_id) publish_time, octet_length(value) AS size FROM messages)
SELECT CAST(publish_time AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS messages,
  count(*) FILTER (WHERE size IS NULL) AS null_values, count(*) FILTER (WHERE size = 0) AS empty_values,
  CAST(min(size) AS BIGINT) AS min_bytes, CAST(max(size) AS BIGINT) AS max_bytes, avg(size) AS avg_bytes
FROM m GROUP BY 1
"""

REJECT_REASON_SUMMARY_SQL = f"""
WITH rejects AS ({REJECT_INVALID_SQL}),
days AS (SELECT DISTINCT ON (message_id) message_id, CAST(publish_time AT TIME ZONE 'UTC' AS DATE) AS day FROM messages),
per_reason AS (
  SELECT d.day, r.reject_reason, count(*) AS rejects FROM rejects r JOIN days d USING (message_id) GROUP BY 1, 2
),
per_day AS (SELECT day, count(*) AS messages FROM days GROUP BY 1)
SELECT day, reject_reason, rejects, messages, rejects::DOUBLE / messages AS share
FROM per_reason JOIN per_day USING (day)
"""

BACKFILL_MINUTE_INSIGHTS_SQL = f"""
WITH {ACCEPTED_USERS_CTE}
SELECT to_timestamp(minute_end_s) AS "timestamp", count(*) AS "Number_of_customer",
  count(*) FILTER (WHERE gender = 'male') AS number_of_male,
  count(*) - count(*) FILTER (WHERE gender = 'male') AS number_of_female,
  avg(age) AS avg_customer_age, avg(reg_age) AS avg_customer_registred_age
FROM users GROUP BY minute_end_s
"""

AGE_BY_COUNTRY_GENDER_SQL = f"""
WITH {ACCEPTED_USERS_CTE}
SELECT country, gender, count(*) AS users, avg(age) AS avg_age, avg(reg_age) AS avg_reg_age
FROM users GROUP BY country, gender
"""

AGE_HISTOGRAM_SQL = f"""
WITH {ACCEPTED_USERS_CTE}
SELECT CAST(floor(age / 10) * 10 AS BIGINT) AS age_band, count(*) AS users,
  count(*) FILTER (WHERE gender = 'male') AS male,
  count(*) FILTER (WHERE gender IS DISTINCT FROM 'male') AS female
FROM users GROUP BY 1
"""

USERS_BY_HOUR_OF_DAY_SQL = f"""
WITH {ACCEPTED_USERS_CTE}
SELECT CAST(hour(event_time AT TIME ZONE 'UTC') AS INTEGER) AS hour, count(*) AS users,
  count(DISTINCT CAST(event_time AT TIME ZONE 'UTC' AS DATE)) AS days,
  count(*)::DOUBLE / count(DISTINCT CAST(event_time AT TIME ZONE 'UTC' AS DATE)) AS avg_users_per_day
FROM users GROUP BY 1
"""

TOP_COUNTRIES_PER_HOUR_SQL = f"""
WITH {ACCEPTED_USERS_CTE},
c AS (SELECT hour_end_s, country, count(*) AS users FROM users WHERE country IS NOT NULL GROUP BY 1, 2),
r AS (
  SELECT *, row_number() OVER (PARTITION BY hour_end_s ORDER BY users DESC, country) AS rank FROM c
)
SELECT to_timestamp(hour_end_s) AS "timestamp", CAST(rank AS INTEGER) AS rank, country, users
FROM r WHERE rank <= 3
"""

DAILY_USER_TREND_SQL = f"""
WITH {ACCEPTED_USERS_CTE},
d AS (SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS users FROM users GROUP BY 1)
SELECT a.day, a.users, coalesce(b.users, 0) AS prev_users,
  CASE WHEN coalesce(b.users, 0) = 0 THEN NULL ELSE (a.users - b.users)::DOUBLE / b.users END AS change
FROM d a LEFT JOIN d b ON b.day = a.day - 1
"""

DISTINCT_USERS_PER_HOUR_SQL = f"""
WITH {ACCEPTED_USERS_CTE}
SELECT to_timestamp(hour_end_s) AS "timestamp", count(*) AS users, count(DISTINCT uuid) AS distinct_users,
  count(*) FILTER (WHERE uuid IS NULL) AS no_uuid
FROM users GROUP BY hour_end_s
"""

RUNNING_DISTINCT_USERS_SQL = f"""
WITH {ACCEPTED_USERS_CTE},
k AS (SELECT uuid, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day FROM users WHERE uuid IS NOT NULL),
f AS (SELECT uuid, min(day) AS day FROM k GROUP BY uuid),
days AS (SELECT DISTINCT day FROM k),
n AS (SELECT day, count(*) AS new_users FROM f GROUP BY day)
SELECT days.day, coalesce(n.new_users, 0) AS new_users,
  CAST(sum(coalesce(n.new_users, 0)) OVER (ORDER BY days.day) AS BIGINT) AS total_users
FROM days LEFT JOIN n USING (day)
"""

REPEAT_USER_COUNTS_SQL = f"""
WITH {ACCEPTED_USERS_CTE},
t AS (SELECT count(*) AS total FROM users)
SELECT uuid, count(*) AS appearances, count(*)::DOUBLE / any_value(t.total) AS share,
  min(event_time) AS first_seen, max(event_time) AS last_seen
FROM users, t WHERE uuid IS NOT NULL GROUP BY uuid HAVING count(*) >= 2
"""

APPROX_HEAVY_USERS_PER_DAY_SQL = f"""
WITH {ACCEPTED_USERS_CTE},
d AS (SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day, uuid FROM users),
n AS (SELECT day, count(*) AS total FROM d GROUP BY day),
p AS (SELECT day, uuid, count(*) AS appearances FROM d WHERE uuid IS NOT NULL GROUP BY day, uuid)
SELECT p.day, p.uuid, p.appearances, n.total FROM p JOIN n USING (day) WHERE p.appearances >= 0.01 * n.total
"""


def run_decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users of the feed: one row per object in a decodable payload of each
    distinct message, with the full user record as a struct."""
    return dec.decode_messages(_messages(spark, data_dir), USER)


def run_registration_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted users per day and five-year registration-age band."""
    return aud.registration_cohorts(_users(spark, data_dir), 5)


def run_country_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily share of accepted users per country against the previous day."""
    return aud.country_share_trend(_users(spark, data_dir))


def run_reject_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival hours whose reject share jumps against the trailing day."""
    return fd.reject_rate_alerts(_messages(spark, data_dir))


REGISTRATION_COHORTS_SQL = f"""
WITH {ACCEPTED_USERS_CTE}
SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day, CAST(floor(reg_age / 5) * 5 AS BIGINT) AS reg_band,
  count(*) AS users, count(*) FILTER (WHERE gender = 'male') AS male,
  count(*) FILTER (WHERE gender IS DISTINCT FROM 'male') AS female, avg(age) AS avg_age
FROM users GROUP BY 1, 2
"""

COUNTRY_SHARE_TREND_SQL = f"""
WITH {ACCEPTED_USERS_CTE},
c AS (SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day, country, count(*) AS users FROM users GROUP BY 1, 2),
t AS (SELECT day, sum(users) AS total FROM c GROUP BY day),
s AS (SELECT c.day, c.country, c.users, c.users::DOUBLE / t.total AS share FROM c JOIN t USING (day))
SELECT s.day, s.country, s.users, s.share,
  CASE WHEN EXISTS (SELECT 1 FROM t WHERE t.day = s.day - 1)
    THEN coalesce((SELECT p.share FROM s p WHERE p.day = s.day - 1 AND p.country IS NOT DISTINCT FROM s.country), 0.0)
  END AS prev_share
FROM s
"""

REJECT_RATE_ALERTS_SQL = f"""
WITH rejects AS ({REJECT_INVALID_SQL}),
hours AS (
  SELECT DISTINCT ON (message_id) message_id, (epoch_us(publish_time) // 3600000000 + 1) * 3600 AS end_s
  FROM messages
),
m AS (SELECT end_s, count(*) AS messages FROM hours GROUP BY end_s),
r AS (
  SELECT h.end_s, count(DISTINCT r.message_id) AS rejected
  FROM rejects r JOIN hours h USING (message_id) GROUP BY h.end_s
),
mr AS (SELECT m.end_s, m.messages, coalesce(r.rejected, 0) AS rejected FROM m LEFT JOIN r USING (end_s)),
tr AS (
  SELECT a.*,
    (SELECT sum(b.messages) FROM mr b WHERE b.end_s BETWEEN a.end_s - 86400 AND a.end_s - 3600) AS pm,
    (SELECT sum(b.rejected) FROM mr b WHERE b.end_s BETWEEN a.end_s - 86400 AND a.end_s - 3600) AS pr
  FROM mr a
)
SELECT to_timestamp(end_s) AS "timestamp", messages, rejected, rejected::DOUBLE / messages AS reject_share,
  coalesce(CASE WHEN pm > 0 THEN pr::DOUBLE / pm END, 0.0) AS trailing_share
FROM tr
WHERE rejected >= 5 AND rejected::DOUBLE / messages >= 3 * coalesce(CASE WHEN pm > 0 THEN pr::DOUBLE / pm END, 0.0)
"""


def run_session_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per person and day, the time between the first and the last appearance
    in the broker feed and the app feed together."""
    session.prepare(spark)
    broker, app = (
        dec.accepted_users(read_messages(spark, table_path(data_dir, name))).select("uuid", "event_time")
        for name in ("messages", "app_messages")
    )
    return session_lengths(broker.union(app))


SESSION_LENGTHS_SQL = f"""
WITH broker AS (WITH {ACCEPTED_USERS_CTE} SELECT uuid, event_time FROM users),
app AS (WITH messages AS (SELECT * FROM app_messages), {ACCEPTED_USERS_CTE} SELECT uuid, event_time FROM users)
SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day, uuid, count(*) AS appearances,
  min(event_time) AS first_seen, max(event_time) AS last_seen,
  (epoch_us(max(event_time)) - epoch_us(min(event_time))) / 1e6 AS span_seconds
FROM (SELECT * FROM broker UNION ALL SELECT * FROM app) WHERE uuid IS NOT NULL GROUP BY ALL
"""
