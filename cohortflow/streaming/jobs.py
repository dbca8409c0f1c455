"""Streaming jobs over a folder of tables.

Each job reads the files of the ``messages`` table as a stream, runs its
query to the end of the input, drains the open windows where it emits
windows, and returns what its sink holds.
"""

from __future__ import annotations

import os
import random
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .. import session
from ..operators.decode import responses_as_feed
from ..plans.feed_sql import ACCEPTED_USERS_CTE, DECODED_USERS_CTE
from ..plans.reports import correct_late_windows
from ..operators.visits import BREAK_SECONDS, with_late_users
from ..schemas import API_RESPONSE, COMBINED_INSIGHTS, MESSAGE, REJECT, VISIT
from ..sources.sinks import append_insights, create_insights_table, create_table, publish_messages
from ..sources.tables import read_messages, scan_insights, table_path
from ..sources.versions import replaced
from . import feed as sf
from .runner import (
    ONE_PASS,
    close_until,
    drain_time,
    ensure_control,
    replay_slice,
    request_drain,
    run_to_end,
    slice_bounds,
    start_to_folder,
    start_to_table,
    stream_settings,
)

# Publish time between two stops of the resumed job.
SLICE_SECONDS = 7 * 86400


@dataclass
class FeedRun:
    """Folders of one streaming run: the feed, the run's control folder, and
    a sink and checkpoint per query."""

    spark: SparkSession
    root: str
    feed: str | DataFrame

    @property
    def control(self) -> str:
        return os.path.join(self.root, "control")

    def sink(self, name: str) -> str:
        return os.path.join(self.root, "sinks", name)

    def checkpoint(self, name: str) -> str:
        return os.path.join(self.root, "checkpoints", name)


def stream_path(table: str) -> str:
    """A pattern that matches only ``table``: file streams take a single file,
    as small tables are, by a pattern alone."""
    return f"{table[:-1]}[{table[-1]}]"


def streamed(spark: SparkSession, data_dir: str, job: str, feed: str = "messages") -> FeedRun:
    """A new run over a stored feed of ``data_dir``."""
    session.prepare(spark)
    run = FeedRun(spark, session.run_dir(spark, job), stream_path(table_path(data_dir, feed)))
    ensure_control(spark, run.control)
    return run


def read_sink(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def run_windowed(run: FeedRun, name: str, df: DataFrame, size_seconds: float, slide_seconds: float | None = None,
                 lateness_seconds: float = 0) -> DataFrame:
    """Run a windowed stream to the end of its input, drain it, and return its sink."""
    sink, ck = run.sink(name), run.checkpoint(name)
    run_to_end(start_to_folder(df, sink, ck))
    request_drain(run.spark, run.feed, run.control, size_seconds, slide_seconds, lateness_seconds)
    run_to_end(start_to_folder(df, sink, ck))
    return read_sink(run.spark, sink, df.schema)


def run_stream_insights(spark: SparkSession, data_dir: str, lateness_seconds: float = 0) -> DataFrame:
    """Streaming per-minute insights: each window emitted once, when closed."""
    run = streamed(spark, data_dir, "stream-insights")
    df = sf.stream_window_insights(spark, run.feed, run.control, 60, None, lateness_seconds)
    return run_windowed(run, "insights", df, 60, None, lateness_seconds)


def run_stream_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the message folder as a stream (declared schema, checkpointed
    progress) into a sink; the sink holds every row unchanged."""
    run = streamed(spark, data_dir, "stream-source")
    sink, ck = run.sink("source"), run.checkpoint("source")
    run_to_end(start_to_folder(sf.read_feed(spark, run.feed), sink, ck))
    # A restart on the same checkpoint reads no file twice.
    run_to_end(start_to_folder(sf.read_feed(spark, run.feed), sink, ck))
    return read_sink(spark, sink, MESSAGE)


def run_stream_drain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming insights to the end of the input, drain every open
    window, stop, and restart once without new input (which adds nothing)."""
    run = streamed(spark, data_dir, "stream-drain")
    df = sf.stream_window_insights(spark, run.feed, run.control, 60)
    out = run_windowed(run, "insights", df, 60)
    run_to_end(start_to_folder(df, run.sink("insights"), run.checkpoint("insights")))
    return out


def run_stream_late_data(spark: SparkSession, data_dir: str, lateness_seconds: float = 0) -> DataFrame:
    """Write the users the streaming insights drop as late to a side table."""
    run = streamed(spark, data_dir, "stream-late")
    df = sf.stream_late_users(spark, run.feed, lateness_seconds)
    sink = run.sink("late_users")
    run_to_end(start_to_folder(df, sink, run.checkpoint("late_users")))
    return read_sink(spark, sink, df.schema)


def run_stream_sliding_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming insights over five-minute windows sliding by one minute."""
    run = streamed(spark, data_dir, "stream-sliding")
    df = sf.stream_window_insights(spark, run.feed, run.control, 300, 60, 0)
    return run_windowed(run, "sliding", df, 300, 60, 0)


def run_stream_segment_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming per-minute count and mean ages by country and gender."""
    run = streamed(spark, data_dir, "stream-segments")
    df = sf.stream_segment_insights(spark, run.feed, run.control, 60, 0)
    return run_windowed(run, "segments", df, 60)


def run_stream_distinct_users_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming users and distinct people per hour, emitted as hours close."""
    run = streamed(spark, data_dir, "stream-distinct")
    df = sf.stream_distinct_users(spark, run.feed, run.control, 3600, 0)
    return run_windowed(run, "distinct_hourly", df, 3600)


def run_stream_ingest_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming broker throughput per arrival minute into a monitoring table."""
    run = streamed(spark, data_dir, "stream-monitor")
    df = sf.stream_ingest_monitor(spark, run.feed, run.control, 60)
    sink, ck = run.sink("monitor"), run.checkpoint("monitor")
    run_to_end(start_to_folder(df, sink, ck))
    latest = spark.read.schema(MESSAGE).parquet(run.feed).agg(F.max("publish_time")).first()[0]
    if latest is not None:
        tick = spark.createDataFrame([(latest,)], "publish_time timestamp").select(
            F.timestamp_micros(F.unix_micros("publish_time") + F.lit((60 + sf.DISORDER_SECONDS) * 1_000_000)).alias("publish_time")
        )
        tick.write.mode("append").parquet(run.control)
    run_to_end(start_to_folder(df, sink, ck))
    return read_sink(spark, sink, df.schema)


def run_stream_reject_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every rejected message or user, with its reason, to a quarantine
    table as it arrives; restarting adds no repeats."""
    run = streamed(spark, data_dir, "stream-quarantine")
    df = sf.stream_rejects(spark, run.feed)
    sink, ck = run.sink("quarantine"), run.checkpoint("quarantine")
    run_to_end(start_to_folder(df, sink, ck))
    run_to_end(start_to_folder(df, sink, ck))
    return read_sink(spark, sink, REJECT)


def run_stream_dedupe_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the feed to a clean message folder without redeliveries."""
    run = streamed(spark, data_dir, "stream-dedupe")
    df = sf.distinct_feed(spark, run.feed)
    sink, ck = run.sink("clean_feed"), run.checkpoint("clean_feed")
    run_to_end(start_to_folder(df, sink, ck))
    run_to_end(start_to_folder(df, sink, ck))
    return read_sink(spark, sink, MESSAGE)


def run_stream_threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming alerts: windows close in the insights stream, and a second
    stream over the closed windows raises each alert once."""
    run = streamed(spark, data_dir, "stream-alerts")
    windows = sf.stream_window_insights(spark, run.feed, run.control, 60)
    run_windowed(run, "insights", windows, 60)
    alerts = sf.stream_alerts(spark, run.sink("insights"))
    sink, ck = run.sink("alerts"), run.checkpoint("alerts")
    run_to_end(start_to_folder(alerts, sink, ck))
    return read_sink(spark, sink, alerts.schema)


def run_stream_live_window_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live dashboard feed: after every micro-batch, the rows of the windows
    that it changed are replaced in the live table.  Windows stop changing
    once closed, and readers always meet one version of the table."""
    run = streamed(spark, data_dir, "stream-live")
    table = _insights_table(spark, run)
    df = sf.stream_window_insights(spark, run.feed, run.control, 60)

    def start() -> StreamingQuery:
        return start_to_table(df, table, run.checkpoint("live"), mode="update", change=replaced("timestamp"))

    run_to_end(start())
    request_drain(spark, run.feed, run.control, 60)
    run_to_end(start())
    return spark.table(table)


def start_visits(
    spark: SparkSession, feed: str | DataFrame, table: str, checkpoint: str, trigger: dict | None = None,
    break_seconds: float = BREAK_SECONDS,
) -> StreamingQuery:
    """Keep a table of visits current while messages stream in.

    Users who arrive late, in whatever order, correct the stored visits.  Each
    batch writes the table anew, so take triggers of some minutes at least."""
    session.prepare(spark)
    people = sf.accepted_appearances(spark, feed)
    return start_to_table(
        people, table, checkpoint, trigger, change=lambda visits, users: with_late_users(visits, users, break_seconds)
    )


def run_stream_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits of people in the app feed: one row per person and visit."""
    run = streamed(spark, data_dir, "stream-visits", "app_messages")
    name = f"visits_{uuid.uuid4().hex[:8]}"
    table = create_table(spark, "cohortflow", name, VISIT, os.path.join(run.root, "visits"), os.path.join(run.root, "db"))
    run_to_end(start_visits(spark, run.feed, table, run.checkpoint("visits")))
    return spark.table(table)


def run_combined_feeds(
    spark: SparkSession, feeds: list[str], work_dir: str, files_per_batch: int | None = None, drain: bool = True
) -> DataFrame:
    """Stream two feeds into one insights table in ``work_dir`` and, at their
    end, close all windows.  Another call goes on where this one stopped."""
    run = FeedRun(session.prepare(spark), work_dir, "")
    ensure_control(spark, run.control)
    df = sf.combined_insights(spark, feeds, run.control, files_per_batch=files_per_batch)

    def run_once() -> None:
        query = start_to_folder(df, run.sink("insights"), run.checkpoint("insights"), settings=sf.SLOWEST_CLOCK)
        run_to_end(query)

    run_once()
    if drain:
        ends = [t for t in (drain_time(spark, feed, 60, None, 0) for feed in feeds) if t is not None]
        if ends:
            close_until(spark, run.control, max(ends))
            run_once()
    return read_sink(spark, run.sink("insights"), COMBINED_INSIGHTS)


def run_stream_combined_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insights of the broker feed and the app feed together."""
    feeds = [stream_path(table_path(data_dir, name)) for name in ("messages", "app_messages")]
    return run_combined_feeds(spark, feeds, session.run_dir(spark, "stream-combined"))


def run_stream_reject_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours in which the app feed holds far more rejected messages than in the
    day before, each reported once; the rejects go to a quarantine table."""
    run = streamed(spark, data_dir, "stream-reject-alerts", "app_messages")
    run_to_end(start_to_folder(sf.stream_rejects(spark, run.feed), run.sink("quarantine"), run.checkpoint("quarantine")))
    hours = sf.stream_reject_hours(spark, run.feed, run.control)
    run_to_end(start_to_folder(hours, run.sink("hours"), run.checkpoint("hours")))
    latest = spark.read.schema(MESSAGE).parquet(run.feed).agg(F.max(F.unix_micros("publish_time"))).first()[0]
    if latest is not None:
        close_until(spark, run.control, latest + (3600 + sf.DISORDER_SECONDS) * 1_000_000)
        run_to_end(start_to_folder(hours, run.sink("hours"), run.checkpoint("hours")))
    alerts = sf.stream_reject_alerts(spark, run.sink("hours"))
    run_to_end(start_to_folder(alerts, run.sink("alerts"), run.checkpoint("alerts")))
    return read_sink(spark, run.sink("alerts"), alerts.schema)


def run_stream_minute_insights(spark: SparkSession, data_dir: str, lateness_seconds: float = 0) -> DataFrame:
    """The main job: messages stream in from the folder, rejects go to a
    quarantine table, closed windows append once to the insights table
    (created if missing), and open windows are flushed at the end."""
    run = streamed(spark, data_dir, "stream-main")
    table = _insights_table(spark, run)
    return _run_main(run, table, lateness_seconds)


def _insights_table(spark: SparkSession, run: FeedRun) -> str:
    name = f"minute_insights_{uuid.uuid4().hex[:8]}"
    return create_insights_table(
        spark, "cohortflow", name, os.path.join(run.root, "minute_insights"), os.path.join(run.root, "db")
    )


def start_minute_insights(
    spark: SparkSession,
    feed: str | DataFrame,
    table: str,
    work_dir: str,
    quarantine: str | None = None,
    size_seconds: float = 60,
    lateness_seconds: float = 0,
    trigger: dict | None = None,
    disorder_seconds: float = sf.DISORDER_SECONDS,
) -> list[StreamingQuery]:
    """Start the main job on a feed: closed windows append to ``table``, an
    existing insights table, and rejects to the ``quarantine`` folder.

    ``feed`` is a folder of message files or a stream of messages.
    ``work_dir`` holds the checkpoints and the parsed messages; a later call
    with the same folders and table goes on where this one stopped and adds
    no repeats.  ``trigger`` is Spark's, such as ``{"processingTime": "1
    minute"}`` for a job that runs until it is stopped; without one, the
    queries stop at the end of the input, and windows that are still open
    wait for the next call.  Windows appear ``disorder_seconds`` after the
    broker clock has passed them: so much may messages be read out of order.  Returns the queries, first the one that parses.
    """
    session.prepare(spark)
    run = FeedRun(spark, work_dir, feed)
    ensure_control(spark, run.control)
    parsed = run.sink("parsed")
    parsing = start_to_folder(sf.stream_parsed(spark, feed), parsed, run.checkpoint("parsed"), trigger=trigger)
    if trigger is None or trigger == ONE_PASS:
        run_to_end(parsing)
    insights = sf.stream_insights_from_parsed(spark, parsed, run.control, size_seconds, lateness_seconds, disorder_seconds)
    rejects = sf.stream_rejects_from_parsed(spark, parsed)
    return [
        parsing,
        start_to_table(insights, table, run.checkpoint("insights"), trigger=trigger),
        start_to_folder(rejects, quarantine or run.sink("quarantine"), run.checkpoint("quarantine"), trigger=trigger),
    ]


def _run_main(run: FeedRun, table: str, lateness_seconds: float) -> DataFrame:
    for q in start_minute_insights(run.spark, run.feed, table, run.root, lateness_seconds=lateness_seconds):
        run_to_end(q)
    request_drain(run.spark, run.feed, run.control, 60, None, lateness_seconds)
    for q in start_minute_insights(run.spark, run.feed, table, run.root, lateness_seconds=lateness_seconds):
        run_to_end(q)
    return run.spark.table(table)


def run_correct_late_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job, then repair its table: the windows that miss late
    users, with the users counted before."""
    run = streamed(spark, data_dir, "correct-late")
    table = _insights_table(spark, run)
    _run_main(run, table, 0)
    return correct_late_windows(spark, read_messages(spark, table_path(data_dir, "messages")), table)


def start_api_to_insights(
    spark: SparkSession, responses: str, feed: str, table: str, work_dir: str, trigger: dict | None = None
) -> list[StreamingQuery]:
    """The whole run: stored API responses become messages of the ``feed``
    folder, and the main job turns these into rows of the insights ``table``.

    ``responses`` is a folder of response files.  Responses that the producer
    accepts are sent once each: the checkpoint below ``work_dir`` knows the
    files it has read, and a message that is sent again after a failure has
    the same id and counts once.  See :func:`start_minute_insights`.
    """
    session.prepare(spark)
    source = spark.readStream.schema(API_RESPONSE).parquet(responses)
    writer = responses_as_feed(source).writeStream.foreachBatch(lambda batch, _: publish_messages(batch, feed))
    writer = writer.option("checkpointLocation", os.path.join(work_dir, "checkpoints", "responses"))
    # The feed has its schema before the first message arrives.
    publish_messages(spark.createDataFrame([], MESSAGE), feed)
    with stream_settings(spark):
        sending = writer.trigger(**(trigger or ONE_PASS)).start()
    if trigger is None or trigger == ONE_PASS:
        run_to_end(sending)
    return [sending, *start_minute_insights(spark, feed, table, work_dir, trigger=trigger)]


def api_to_insights(spark: SparkSession, responses: str, feed: str, table: str, work_dir: str) -> None:
    """Run :func:`start_api_to_insights` to the end of the responses and close
    all windows.  Another call with the same places adds what is new."""
    for query in start_api_to_insights(spark, responses, feed, table, work_dir):
        run_to_end(query)
    request_drain(spark, feed, os.path.join(work_dir, "control"), 60)
    for query in start_minute_insights(spark, feed, table, work_dir):
        run_to_end(query)


def run_api_to_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """From stored API responses to a table that holds the stored insights."""
    session.prepare(spark)
    run = FeedRun(spark, session.run_dir(spark, "api-to-insights"), "")
    table = _insights_table(spark, run)
    append_insights(scan_insights(spark, table_path(data_dir, "minute_insights")), table)
    responses = stream_path(table_path(data_dir, "api_responses"))
    api_to_insights(spark, responses, os.path.join(run.root, "feed"), table, run.root)
    return spark.table(table)


def run_stream_resume_after_stop(spark: SparkSession, data_dir: str, seed: int = 7) -> DataFrame:
    """Feed the main job one publish-time slice at a time; after some slices
    the job is stopped at an arbitrary moment (possibly inside a batch) and
    restarted on the same checkpoints and table.  After the drain, and one
    more restart without input, the table must equal an uninterrupted run."""
    session.prepare(spark)
    root = session.run_dir(spark, "stream-resume")
    run = FeedRun(spark, root, os.path.join(root, "feed"))
    messages = spark.read.schema(MESSAGE).parquet(table_path(data_dir, "messages"))
    ensure_control(spark, run.control)
    spark.createDataFrame([], MESSAGE).write.mode("append").parquet(run.feed)
    table = _insights_table(spark, run)
    rng = random.Random(seed)
    for i, (lo, hi) in enumerate(slice_bounds(messages, SLICE_SECONDS)):
        replay_slice(messages, run.feed, lo, hi)
        if i % 2 == 1:
            # Stop the parse stage at an arbitrary moment before it finishes.
            stage = start_to_folder(sf.stream_parsed(spark, run.feed), run.sink("parsed"), run.checkpoint("parsed"))
            time.sleep(rng.uniform(0.0, 1.5))
            stage.stop()
        queries = start_minute_insights(spark, run.feed, table, run.root)
        if i % 2 == 1:
            time.sleep(rng.uniform(0.0, 1.5))
            for q in queries:
                q.stop()
            queries = start_minute_insights(spark, run.feed, table, run.root)
        for q in queries:
            run_to_end(q)
    request_drain(spark, run.feed, run.control, 60)
    for _ in range(2):
        for q in start_minute_insights(spark, run.feed, table, run.root):
            run_to_end(q)
    return spark.table(table)


# --- DuckDB statements of what each stream's sink holds at the end --------

def _feed_users(feed: str) -> str:
    """Accepted users of another table of messages."""
    return f"WITH messages AS (SELECT * FROM {feed}), {ACCEPTED_USERS_CTE}"


STREAM_VISITS_SQL = f"""
{_feed_users("app_messages")},
breaks AS (
  SELECT uuid, event_time,
    epoch_us(event_time) - epoch_us(lag(event_time) OVER (PARTITION BY uuid ORDER BY event_time)) AS pause
  FROM users WHERE uuid IS NOT NULL
),
visits AS (
  SELECT *, count(*) FILTER (pause IS NULL OR pause >= 1800000000)
    OVER (PARTITION BY uuid ORDER BY event_time RANGE UNBOUNDED PRECEDING) AS visit
  FROM breaks
)
SELECT uuid, min(event_time) AS visit_start, max(event_time) AS last_seen, count(*) AS appearances
FROM visits GROUP BY uuid, visit
"""

STREAM_COMBINED_FEEDS_SQL = f"""
WITH broker AS ({_feed_users("messages").replace("messages AS (SELECT * FROM messages), ", "")} SELECT *, 0 AS app FROM users),
app AS ({_feed_users("app_messages")} SELECT *, 1 AS app FROM users),
users AS (SELECT * FROM broker UNION ALL SELECT * FROM app)
SELECT to_timestamp(minute_end_s) AS "timestamp", count(*) AS "Number_of_customer",
  count(*) FILTER (WHERE gender = 'male') AS number_of_male,
  count(*) - count(*) FILTER (WHERE gender = 'male') AS number_of_female,
  avg(age) AS avg_customer_age, avg(reg_age) AS avg_customer_registred_age,
  CAST(sum(app) AS BIGINT) AS app_customers
FROM users WHERE minute_end_s * 1000000 > epoch_us(publish_time) GROUP BY minute_end_s
"""

STREAM_REJECT_RATE_ALERTS_SQL = f"""
WITH messages AS (SELECT * FROM app_messages), {DECODED_USERS_CTE},
bad AS (
  SELECT message_id FROM classified WHERE reason IS NOT NULL
  UNION
  SELECT message_id FROM decoded WHERE NOT ages_ok
),
hours AS (
  SELECT (epoch_us(publish_time) // 3600000000 + 1) * 3600 AS s, count(*) AS messages,
    count(bad.message_id) AS rejected
  FROM classified LEFT JOIN bad USING (message_id) GROUP BY 1
),
sums AS (
  SELECT a.s, a.messages, a.rejected, sum(b.messages) AS bm, sum(b.rejected) AS br
  FROM hours a JOIN hours b ON b.s >= a.s - 86400 AND b.s < a.s GROUP BY ALL
)
SELECT to_timestamp(s) AS "timestamp", messages, rejected, rejected / messages AS share, br / bm AS baseline_share
FROM sums WHERE rejected >= 5 AND rejected * bm >= 3 * br * messages
"""

CORRECT_LATE_WINDOWS_SQL = f"""
WITH {ACCEPTED_USERS_CTE}
SELECT to_timestamp(minute_end_s) AS "timestamp",
  count(*) FILTER (WHERE minute_end_s * 1000000 > epoch_us(publish_time)) AS streamed_customers,
  count(*) AS "Number_of_customer",
  count(*) FILTER (WHERE gender = 'male') AS number_of_male,
  count(*) - count(*) FILTER (WHERE gender = 'male') AS number_of_female,
  avg(age) AS avg_customer_age, avg(reg_age) AS avg_customer_registred_age
FROM users GROUP BY minute_end_s HAVING streamed_customers < count(*)
"""

# Payloads are decoded from the responses as from messages.
API_TO_INSIGHTS_SQL = f"""
WITH messages AS (
  SELECT DISTINCT ON (response_id) response_id AS message_id, fetched_at AS publish_time, fetched_at AS event_time,
    encode(CAST(json_extract(body, '$.results') AS VARCHAR)) AS value
  FROM api_responses
  WHERE http_status = 200 AND json_valid(body) AND json_type(body::JSON) = 'OBJECT'
    AND json_type(body::JSON, '$.results') = 'ARRAY'
),
{ACCEPTED_USERS_CTE}
SELECT * FROM minute_insights
UNION ALL
SELECT to_timestamp(minute_end_s), count(*), count(*) FILTER (WHERE gender = 'male'),
  count(*) - count(*) FILTER (WHERE gender = 'male'), avg(age), avg(reg_age)
FROM users GROUP BY minute_end_s
"""

_ON_TIME = "minute_end_s * 1000000 > epoch_us(publish_time)"

_INSIGHTS_AGG = """
  count(*) AS "Number_of_customer",
  count(*) FILTER (WHERE gender = 'male') AS number_of_male,
  count(*) - count(*) FILTER (WHERE gender = 'male') AS number_of_female,
  avg(age) AS avg_customer_age, avg(reg_age) AS avg_customer_registred_age
"""

STREAM_INSIGHTS_SQL = f"""
WITH {ACCEPTED_USERS_CTE}
SELECT to_timestamp(minute_end_s) AS "timestamp", {_INSIGHTS_AGG}
FROM users WHERE {_ON_TIME} GROUP BY minute_end_s
"""

STREAM_DRAIN_SQL = STREAM_INSIGHTS_SQL
STREAM_MINUTE_INSIGHTS_SQL = STREAM_INSIGHTS_SQL
STREAM_RESUME_AFTER_STOP_SQL = STREAM_INSIGHTS_SQL
STREAM_LIVE_WINDOW_UPDATES_SQL = STREAM_INSIGHTS_SQL

STREAM_LATE_DATA_SQL = f"""
WITH {ACCEPTED_USERS_CTE}
SELECT message_id, position, event_time, publish_time, to_timestamp(minute_end_s) AS "timestamp"
FROM users WHERE NOT ({_ON_TIME})
"""

STREAM_SLIDING_INSIGHTS_SQL = f"""
WITH {ACCEPTED_USERS_CTE},
fanned AS (
  SELECT minute_end_s + 60 * k AS end_s, publish_time, gender, age, reg_age
  FROM users, range(0, 5) AS r(k)
)
SELECT to_timestamp(end_s) AS "timestamp", {_INSIGHTS_AGG}
FROM fanned WHERE end_s * 1000000 > epoch_us(publish_time) GROUP BY end_s
"""

STREAM_SEGMENT_INSIGHTS_SQL = f"""
WITH {ACCEPTED_USERS_CTE}
SELECT to_timestamp(minute_end_s) AS "timestamp", country, gender, count(*) AS "Number_of_customer",
  avg(age) AS avg_customer_age, avg(reg_age) AS avg_customer_registred_age
FROM users WHERE {_ON_TIME} GROUP BY minute_end_s, country, gender
"""

STREAM_DISTINCT_USERS_HOURLY_SQL = f"""
WITH {ACCEPTED_USERS_CTE}
SELECT to_timestamp(hour_end_s) AS "timestamp", count(*) AS users, count(DISTINCT uuid) AS distinct_users
FROM users WHERE hour_end_s * 1000000 > epoch_us(publish_time) GROUP BY hour_end_s
"""

STREAM_SOURCE_SQL = "SELECT message_id, publish_time, event_time, ordering_key, value FROM messages"

STREAM_THRESHOLD_ALERTS_SQL = f"""
WITH {ACCEPTED_USERS_CTE},
w AS (SELECT minute_end_s AS s, count(*) AS n FROM users WHERE {_ON_TIME} GROUP BY minute_end_s),
b AS (
  SELECT a.s, a.n,
    coalesce((SELECT sum(p.n) FROM w p WHERE p.s BETWEEN a.s - 3600 AND a.s - 60), 0) / 60.0 AS baseline
  FROM w a
)
SELECT to_timestamp(s) AS "timestamp", n AS "Number_of_customer", CAST(baseline AS DOUBLE) AS baseline
FROM b WHERE n >= 10 AND n >= 3 * baseline
"""
