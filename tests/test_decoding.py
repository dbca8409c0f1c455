import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from cohortflow import session
from cohortflow.operators import decode as dec
from cohortflow.operators import insights as ins
from cohortflow.operators import reports as rep
from cohortflow.schemas import INSIGHTS
from fixtures import DAY, frame, message_rows, ten_event_rows, user

EXPECTED_MINUTES = [
    (1, 2, 1, 1, 41.5, 13.0),
    (2, 2, 2, 0, 56.5, 11.5),
    (3, 2, 2, 0, 62.5, 18.5),
    (4, 2, 1, 1, 63.0, 13.5),
    (5, 2, 1, 1, 41.5, 13.0),
]


DAY_US = int(DAY.timestamp()) * 1_000_000


def minute_of_day(c="timestamp"):
    return ((F.unix_micros(c) - F.lit(DAY_US)) / F.lit(60_000_000)).cast("long")


def minutes(df):
    """Rows ordered by time, with the timestamp as minutes after midnight."""
    cols = [minute_of_day().alias("m")] + [c for c in df.columns if c != "timestamp"]
    return [tuple(r) for r in df.orderBy("timestamp").select(*cols).collect()]


@pytest.fixture(scope="module")
def ten(spark):
    session.prepare(spark)
    return frame(spark, ten_event_rows())


def test_ten_events_give_five_windows(ten):
    assert minutes(ins.window_insights(ten, 60)) == EXPECTED_MINUTES


def test_gender_ratio_and_sliding_windows(ten):
    ratio = [r.gender_ratio for r in ins.gender_ratio(ten, 60).orderBy("timestamp").collect()]
    assert ratio == [1.0, None, None, 1.0, 1.0]
    sliding = minutes(ins.sliding_insights(ten, 120, 60))
    assert [r[1] for r in sliding] == [2, 4, 4, 4, 4, 2]
    assert [r[4] for r in sliding] == [41.5, 49.0, 59.5, 62.75, 52.25, 41.5]
    assert [r[0] for r in sliding] == [1, 2, 3, 4, 5, 6]


def test_running_total_and_minute_report(spark, ten):
    table = ins.window_insights(ten, 60)
    run = rep.running_user_total(table).orderBy("timestamp").collect()
    assert [r.running_total for r in run] == [2, 4, 6, 8, 10]
    by_minute = rep.users_by_minute(table).collect()
    assert [(r.minute, r.Number_of_customer) for r in by_minute] == [(m, 2) for m in range(1, 6)]
    assert rep.gender_by_minute(table).count() == 10


def test_merged_minutes_sum_means_and_weight_them(spark):
    rows = [
        (DAY + dt.timedelta(minutes=1), 1, 1, 0, 20.0, 5.0),
        (DAY + dt.timedelta(hours=1, minutes=1), 3, 1, 2, 40.0, 7.0),
    ]
    table = spark.createDataFrame(rows, INSIGHTS)
    users = rep.users_by_minute(table).collect()
    assert [(r.minute, r.Number_of_customer) for r in users] == [(1, 4)]
    age = rep.age_by_minute(table).collect()[0]
    assert age.avg_customer_age == 60.0 and age.weighted_avg_customer_age == 35.0


# Deliberately broken payloads, made up for the test.
U = json.dumps(user("male", 30, 3, "Testland", 7))


@pytest.mark.parametrize(
    "payload,reasons,accepted",
    [
        (f"[{U}]", [], 1),
        (U, [], 1),
        (f"[{U},{U}]", [], 2),
        (f"[{U}]\n", [], 1),
        (f"  [ {U} ]  ", [], 1),
        (f"[[{U}]]", ["malformed_json"], 0),
        (f"[{U}", ["malformed_json"], 0),
        (f"[{U}] trailing", ["malformed_json"], 0),
        (f"[{U}]]", ["malformed_json"], 0),
        (f"[{U}],[{U}]", ["malformed_json"], 0),
        (f"{U} {U}", ["malformed_json"], 0),
        ("", ["malformed_json"], 0),
        ("keepalive", ["malformed_json"], 0),
        ("{not json}", ["malformed_json"], 0),
        ('"text"', ["malformed_json"], 0),
        ("null", ["malformed_json"], 0),
        (f"[{U}, 5]", ["malformed_json"], 0),
        ("[]", ["empty_payload"], 0),
        ("[null]", ["empty_payload"], 0),
        (f"[null, {U}]", [], 1),
        (json.dumps([user("male", "30", 3, "X")]), ["invalid_age"], 0),
        (json.dumps([user("male", 30.5, 3, "X")]), ["invalid_age"], 0),
        (json.dumps([user("male", 30.0, 3, "X")]), ["invalid_age"], 0),
        (json.dumps([user("male", 30, None, "X")]), ["invalid_age"], 0),
        (json.dumps([user("male", 30, 3, "X"), user("male", "x", 3, "X")]), ["invalid_age"], 1),
        (json.dumps([user(None, 30, 3, "X")]), [], 1),
    ],
)
def test_payload_edges(spark, payload, reasons, accepted):
    session.prepare(spark)
    df = frame(spark, message_rows([payload.encode("utf-8")]))
    got = [r.reject_reason for r in dec.reject_invalid(df).collect()]
    assert got == reasons
    assert dec.accepted_users(df).count() == accepted
    stats = dec.message_stats(df).collect()
    assert (stats[0].n if stats else 0) == accepted


def test_invalid_utf8_null_value_and_null_time(spark):
    session.prepare(spark)
    rows = message_rows([b"[\xff\xfe]", None, U.encode()], seconds=[0, 30, None])
    got = sorted((r.message_id, r.reject_reason) for r in dec.reject_invalid(frame(spark, rows)).collect())
    assert got == [(1, "invalid_utf8"), (2, "malformed_json"), (3, "null_event_time")]


def test_gender_must_be_exactly_male(spark):
    session.prepare(spark)
    genders = ["male", "Male", " male", "MALE", "", None, "female"]
    payloads = [json.dumps([user(g, 30, 3, "X", i)]).encode() for i, g in enumerate(genders)]
    df = frame(spark, message_rows(payloads, seconds=[0] * len(genders)))
    row = ins.window_insights(df, 60).collect()[0]
    assert (row.Number_of_customer, row.number_of_male, row.number_of_female) == (7, 1, 6)


def test_redeliveries_count_once(spark):
    session.prepare(spark)
    rows = ten_event_rows()
    df = frame(spark, rows + rows[:3])
    assert minutes(ins.window_insights(df, 60)) == EXPECTED_MINUTES


def test_laws_on_generated_data(spark, medium_dir):
    from cohortflow.sources.tables import read_messages

    session.prepare(spark)
    messages = read_messages(spark, f"{medium_dir}/messages.parquet")
    w = ins.window_insights(messages, 60)
    assert w.where(F.col("number_of_male") + F.col("number_of_female") != F.col("Number_of_customer")).count() == 0
    total = w.agg(F.sum("Number_of_customer")).first()[0]
    assert total == dec.accepted_users(messages).count()
    sliding = ins.sliding_insights(messages, 300, 60).agg(F.sum("Number_of_customer")).first()[0]
    assert sliding == 5 * total
    hourly = ins.window_insights(messages, 3600).agg(F.sum("Number_of_customer")).first()[0]
    assert hourly == total
    shuffled = ins.window_insights(messages.repartition(13), 60)
    assert shuffled.exceptAll(w).count() == 0 and w.exceptAll(shuffled).count() == 0


def test_reject_rate_alert_fires_on_a_bad_hour(spark):
    from cohortflow.operators.feed import reject_rate_alerts

    session.prepare(spark)
    good = json.dumps([user("male", 30, 3, "X", 1)]).encode()
    # Made-up feed: one good message every ten minutes for a day, then an hour of mostly broken payloads.
    payloads = [good] * 144 + [b"keepalive"] * 8 + [good] * 2
    seconds = [600 * i for i in range(144)] + [86400 + 60 * i for i in range(10)]
    df = frame(spark, message_rows(payloads, seconds=seconds))
    got = reject_rate_alerts(df).collect()
    assert len(got) == 1
    row = got[0]
    assert (row.messages, row.rejected, row.trailing_share) == (10, 8, 0.0)


def test_span_merge_and_copy_removal_are_idempotent(spark, medium_dir):
    from cohortflow.operators.dedupe import dedupe_messages
    from cohortflow.sources.tables import read_messages, scan_insights

    session.prepare(spark)
    messages = read_messages(spark, f"{medium_dir}/messages.parquet")
    once = dedupe_messages(messages)
    twice = dedupe_messages(once)
    assert once.count() == twice.count() == messages.select("message_id").distinct().count()

    existing = scan_insights(spark, f"{medium_dir}/minute_insights.parquet")
    recomputed = ins.window_insights(messages, 60).cache()
    merged = rep.replace_span(existing, recomputed).cache()
    again = rep.replace_span(merged, recomputed)
    assert merged.exceptAll(again).count() == 0 and again.exceptAll(merged).count() == 0
    merged.unpersist()
    recomputed.unpersist()
