import json
import os
import tempfile

from pyspark.sql import functions as F

from cohortflow import session
from cohortflow.schemas import MESSAGE
from cohortflow.streaming import feed as sf
from cohortflow.streaming.runner import ensure_control, run_to_end, start_to_folder
from fixtures import DAY, message_rows, ten_event_rows, user

DAY_US = int(DAY.timestamp()) * 1_000_000


class Feed:
    """A message folder, its control folder and one insights query."""

    def __init__(self, spark, lateness=0, disorder=0):
        self.spark = spark
        self.root = tempfile.mkdtemp(prefix="feed-")
        self.feed = os.path.join(self.root, "feed")
        self.control = os.path.join(self.root, "control")
        self.sink = os.path.join(self.root, "sink")
        self.ck = os.path.join(self.root, "ck")
        self.lateness, self.disorder = lateness, disorder
        ensure_control(spark, self.control)

    def add(self, rows):
        self.spark.createDataFrame(rows, MESSAGE).coalesce(1).write.mode("append").parquet(self.feed)

    def tick(self, seconds):
        when = DAY_US + seconds * 1_000_000
        self.spark.range(1).select(F.timestamp_micros(F.lit(when)).alias("publish_time")).write.mode(
            "append"
        ).parquet(self.control)

    def run(self):
        df = sf.stream_window_insights(self.spark, self.feed, self.control, 60, None, self.lateness, None, self.disorder)
        run_to_end(start_to_folder(df, self.sink, self.ck))
        out = self.spark.read.schema(df.schema).parquet(self.sink)
        return sorted(
            (r.m, r.Number_of_customer)
            for r in out.select(
                ((F.unix_micros("timestamp") - F.lit(DAY_US)) / 60_000_000).cast("long").alias("m"),
                "Number_of_customer",
            ).collect()
        )


def users_at(seconds, start_id, publish_delay=1.0):
    payloads = [json.dumps([user("male", 30, 3, "X", start_id + i)]).encode() for i in range(len(seconds))]
    return message_rows(payloads, start_id=start_id, seconds=seconds, publish_delay=publish_delay)


def test_drain_flushes_the_last_window_and_stays_closed(spark):
    session.prepare(spark)
    f = Feed(spark)
    f.add(ten_event_rows())
    assert f.run() == [(1, 2), (2, 2), (3, 2), (4, 2)]
    f.tick(5 * 60)
    assert f.run() == [(1, 2), (2, 2), (3, 2), (4, 2), (5, 2)]
    assert f.run() == [(1, 2), (2, 2), (3, 2), (4, 2), (5, 2)]
    f.add(users_at([290, 310], 100))
    f.tick(6 * 60)
    assert f.run() == [(1, 2), (2, 2), (3, 2), (4, 2), (5, 2), (6, 1)]


def test_late_users_are_dropped_by_their_publish_time(spark):
    session.prepare(spark)
    f = Feed(spark)
    f.add(ten_event_rows())
    f.run()
    # Sent at 00:00:10, 00:00:11 and 00:04:10, all published after 00:05:00.
    payload = users_at([0], 200)[0][4]
    f.add([
        (200, DAY.replace(minute=5, second=1), DAY.replace(second=10), None, payload),
        (201, DAY.replace(minute=5, second=2), DAY.replace(second=11), None, payload),
        (202, DAY.replace(minute=5, second=3), DAY.replace(minute=4, second=10), None, payload),
    ])
    f.tick(60 * 60)
    got = dict(f.run())
    assert got[1] == 2 and got[5] == 2


def test_allowed_lateness_keeps_a_window_open(spark):
    session.prepare(spark)
    f = Feed(spark, lateness=120)
    f.add(ten_event_rows())
    f.run()
    # Published at 00:05:03 for a window ending 00:05:00: on time with two
    # minutes of allowed lateness.
    payload = users_at([0], 300)[0][4]
    f.add([(300, DAY.replace(minute=5, second=3), DAY.replace(minute=4, second=10), None, payload)])
    f.tick(5 * 60 + 120)
    got = dict(f.run())
    assert got[5] == 3


def test_messages_read_out_of_order_count(spark):
    session.prepare(spark)
    f = Feed(spark, disorder=900)
    for i, minute in enumerate([10, 12, 13, 14, 11]):
        f.add(users_at([60 * minute], 400 + i))
        f.run()
    assert f.run() == []
    f.tick(60 * 60)
    assert f.run() == [(m + 1, 1) for m in (10, 11, 12, 13, 14)]


def test_counted_and_late_users_are_all_users(spark):
    """Files in any order: each accepted user is in a window or in the late table."""
    session.prepare(spark)
    f = Feed(spark, disorder=900)
    delays = [1, 200, 30, 1, 90, 1]
    for i, minute in enumerate([3, 9, 1, 7, 12, 5]):
        f.add(users_at([60 * minute, 60 * minute + 50], 500 + 10 * i, publish_delay=delays[i]))
        f.run()
    f.tick(2 * 60 * 60)
    counted = sum(n for _, n in f.run())
    late = sf.stream_late_users(spark, f.feed)
    run_to_end(start_to_folder(late, f.root + "/late", f.root + "/late-ck"))
    assert counted + spark.read.parquet(f.root + "/late").count() == 12 and 0 < counted < 12
