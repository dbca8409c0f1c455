"""Inputs that once stopped a job or lost rows: huge ages, far dates, mixed
API results, files out of order."""

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from cohortflow import session
from cohortflow.operators import audience, decode, forecast, insights
from cohortflow.schemas import API_RESPONSE
from cohortflow.streaming import feed as sf
from cohortflow.streaming.runner import run_to_end, start_to_folder
from fixtures import DAY, frame, message_rows, user


def payload(age=30, n=0, **extra):
    return json.dumps([user("male", age, 3, "X", n, **extra)]).encode()


def test_huge_ages_give_a_row(spark):
    session.prepare(spark)
    messages = frame(spark, message_rows([payload(2**63 - 1), payload(2**63 - 1, 1), payload(30, 2)], seconds=[1, 2, 3]))
    for rows in (insights.window_insights(messages), insights.sliding_insights(messages, 60, 60)):
        assert [(r.Number_of_customer, r.avg_customer_age > 6e18) for r in rows.collect()] == [(3, True)]


def test_far_dates(spark):
    session.prepare(spark)
    times = [dt.datetime(1970, 1, 1, 0, 0, 1), dt.datetime(1970, 1, 4), dt.datetime(9000, 1, 1, 0, 0, 59, 999999)]
    rows = [(i, t.replace(tzinfo=dt.timezone.utc), t.replace(tzinfo=dt.timezone.utc), None, payload(n=i)) for i, t in enumerate(times)]
    last = insights.tumbling_window(frame(spark, rows[2:])).select(F.date_format("window_end", "yyyy-MM-dd HH:mm:ss").alias("e"))
    assert last.first().e == "9000-01-01 00:01:00"
    silent = insights.silent_minutes(frame(spark, rows[:2]))
    assert silent.agg(F.count("*"), F.countDistinct("timestamp"), F.max("gap_minutes")).first()[:] == (4319, 4319, 4319)
    centuries = insights.silent_minutes(frame(spark, rows[1:]), 86400)
    assert centuries.count() == (times[2].date() - times[1].date()).days - 1


def test_empty_uuid_is_a_person(spark):
    session.prepare(spark)
    rows = message_rows([payload(n=1), payload(n=2, login={"uuid": ""})], seconds=[1, 2])
    users = decode.accepted_users(frame(spark, rows))
    assert audience.approx_distinct_users_per_window(users).first().approx_distinct_users == 2


def test_forecast_of_a_one_day_feed(spark):
    session.prepare(spark)
    users = decode.accepted_users(frame(spark, message_rows([payload()], seconds=[10 * 3600])))
    rows = forecast.forecast_last_day(users).collect()
    assert len(rows) == 24 and sum(r.actual_users for r in rows) == 1


def test_results_of_other_types(spark):
    session.prepare(spark)
    one = json.dumps(user("male", 30, 3, "X"))
    text = json.dumps(one)
    bodies = [
        f'{{"results": [{one}, 5, null, "{{}}", {text}]}}',
        json.dumps({"results": f"[{one}]"}),
        '{"results": {"a": 1}}',
        f'{{"info": 1, "results": [{one}], "info": {{"a": 1, "a": 2}}}}',
        f'{{"results": [{one[:-1]}, "nat": "A", "nat": "B"}}]}}',
    ]
    rows = [(i, DAY, 200, b) for i, b in enumerate(bodies)]
    responses = spark.createDataFrame(rows, "response_id long, fetched_at timestamp, http_status int, body string")
    responses = responses.select(*[F.col(f.name).cast(f.dataType) for f in API_RESPONSE.fields])
    users = decode.unwrap_envelope(responses).collect()
    assert sorted((r.response_id, r.position) for r in users) == [(0, 0), (3, 0), (4, 0)]
    assert sorted(r.response_id for r in decode.responses_to_messages(responses).collect()) == [0, 3, 4]


def test_files_out_of_order_lose_nothing(spark):
    session.prepare(spark)
    root = tempfile.mkdtemp(prefix="feed-")
    feed = os.path.join(root, "feed")
    for name, build in (("clean", sf.distinct_feed), ("rejects", sf.stream_rejects)):
        for i, minute in enumerate((10, 15, 5, 10)):
            if name == "clean":
                rows = message_rows([payload(n=i), b"no json"], start_id=2 * minute, seconds=[60 * minute, 60 * minute + 1])
                frame(spark, rows).coalesce(1).write.mode("append").parquet(feed)
                run_to_end(start_to_folder(build(spark, feed), f"{root}/{name}", f"{root}/{name}-ck"))
        if name == "rejects":
            run_to_end(start_to_folder(build(spark, feed, 1), f"{root}/{name}", f"{root}/{name}-ck"))
    clean = [r.message_id for r in spark.read.parquet(f"{root}/clean").collect()]
    rejects = [r.message_id for r in spark.read.parquet(f"{root}/rejects").collect()]
    assert sorted(clean) == [10, 11, 20, 21, 30, 31] and sorted(rejects) == [11, 21, 31]
