"""Copies of feeds without personal data; the people in them are made up."""

import json
import os

import pytest

from cohortflow import session
from cohortflow.operators.audience import distinct_users_per_window
from cohortflow.operators.decode import accepted_users
from cohortflow.operators.insights import segment_insights, window_insights
from cohortflow.operators.pseudonyms import pseudonymise
from cohortflow.plans import people
from cohortflow.sources.tables import read_messages, table_path
from fixtures import frame, message_rows, user
from oracle import spark_rows

KEY = b"made up for this test"


def _rows(df):
    return sorted(spark_rows(df)[1], key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_statistics_are_the_same_on_the_copies(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    copies = people.run_pseudonymise_feeds(spark, data_dir, KEY).cache()
    assert copies.groupBy("source", "message_id").count().where("count > 1").isEmpty()
    for source in ("messages", "app_messages"):
        original = read_messages(spark, table_path(data_dir, source))
        copy = copies.where(copies.source == source)
        for statistic in (window_insights, segment_insights, lambda m: distinct_users_per_window(accepted_users(m))):
            assert _rows(statistic(copy)) == _rows(statistic(original))


def test_only_fields_of_the_insights_remain(spark):
    session.prepare(spark)
    first, second = user("male", 30, 3, "X", 1), {"dob": {"age": 5}, "registered": {"age": 1}, "note": "private"}
    payloads = [json.dumps([first, None, user("male", "30", 3, "X", 2), second]).encode(), b"broken", json.dumps(first).encode()]
    rows = [(i, p, e, None if i == 1 else first["login"]["uuid"], v) for i, p, e, _, v in message_rows(payloads)]
    copies = {r["message_id"]: r for r in pseudonymise(frame(spark, rows + rows[:1]), KEY).collect()}
    assert sorted(copies) == [1, 3]
    one, other = json.loads(copies[1]["value"].decode())
    name = one["login"]["uuid"]
    assert one == {
        "gender": "male", "location": {"country": "X"}, "login": {"uuid": name}, "dob": {"age": 30}, "registered": {"age": 3}
    }
    assert other == {
        "gender": None, "location": {"country": None}, "login": {"uuid": None}, "dob": {"age": 5}, "registered": {"age": 1}
    }
    assert name != first["login"]["uuid"] and len(name) == 64
    assert copies[3]["ordering_key"] == name and copies[1]["ordering_key"] is None
    again, changed = (pseudonymise(frame(spark, rows), key).where("message_id = 3").first() for key in (KEY, b"another"))
    assert again["ordering_key"] == name != changed["ordering_key"]


def test_plan_does_not_show_the_key(spark):
    session.prepare(spark)
    plan = pseudonymise(frame(spark, []), KEY)._jdf.queryExecution().toString()
    assert KEY.decode() not in plan and KEY.hex().upper() not in plan.upper()
