"""Structure of payloads, and users recovered from the quarantine.

Broken records and odd ages below are made up for the tests.
"""

import json
import os

import pytest
from pyspark.sql import functions as F

from cohortflow import session
from cohortflow.operators.decode import reject_invalid
from cohortflow.operators.recovery import mark_recoverable
from cohortflow.operators.structure import daily_structure, shape_of, structure_changes
from cohortflow.plans import formats
from fixtures import frame, message_rows, user
from oracle import assert_same, spark_rows


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize(
    "job, sql",
    [
        (formats.run_payload_schema_changes, formats.PAYLOAD_SCHEMA_CHANGES_SQL),
        (formats.run_recover_rejected_users, formats.RECOVER_REJECTED_USERS_SQL),
    ],
)
def test_jobs_match_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert assert_same(job(spark, data_dir), data_dir, sql) > 0


@pytest.mark.parametrize(
    "record, shape",
    [
        (b'{"a": 1, "a": "x", "b": [1.5, 1e3, null, true]}',
         ["array $.b", "boolean $.b[]", "integer $.a", "null $.b[]", "number $.b[]", "object $", "string $.a"]),
        (b" -0 ", ["integer $"]),
        (b"9" * 5000, ["integer $"]),
        (b'{"a b": {"": []}}', ["array $.a b.", "object $", "object $.a b"]),
        (b'{"\\ud800": 1}', ["integer $.?", "object $"]),
        (b"NaN", None),
        (b"[1] 2", None),
        (b"", None),
        (b'"\xff"', None),
        (b"[" * 1_000_000, None),
        (None, None),
    ],
)
def test_shape_of_a_record(record, shape):
    assert shape_of(record) == shape


def test_new_types_are_marked_once(spark):
    session.prepare(spark)
    day = 86400
    payloads = [b'{"a": 1}', b'{"a": 1}', b'{"a": "1"}', b'{"a": "1"}', b"broken", None]
    rows = message_rows(payloads, seconds=[0, 1, day, 2 * day, 0, 0])
    structure = daily_structure(frame(spark, rows + rows[:1]), "message_id", "publish_time", "value")
    changes = structure_changes(structure.withColumn("source", F.lit("test"))).where("path = '$.a'").orderBy("day")
    assert [tuple(r)[3:] for r in changes.collect()] == [
        ("integer", 2, 1.0, True), ("string", 1, 1.0, True), ("string", 1, 1.0, False)
    ]


def test_which_ages_are_recovered(spark):
    session.prepare(spark)
    ages = ["34", "034", "1234", "", " 34", "34\n", "-3", "٣٤", 34.0, None, True, [34], {"a": 34}]
    users = [user("male", age, 3, "X", n) for n, age in enumerate(ages)] + [user("male", 1234, "7", "X"), None]
    payloads = [json.dumps(users).encode(), json.dumps(user("male", "5", "6", "X")).encode(), b"broken"]
    rejects = mark_recoverable(reject_invalid(frame(spark, message_rows(payloads))))
    found = rejects.where("recoverable").select("message_id", "position").collect()
    assert sorted(map(tuple, found)) == [(1, 0), (1, 1), (1, len(ages)), (2, 0)]


def test_second_recovery_changes_nothing(spark, small_dir):
    messages, quarantine, insights = formats.load_app_tables(spark, small_dir)

    def content():
        return [sorted(spark_rows(spark.table(t))[1], key=repr) for t in (quarantine, insights)]

    before = content()
    old = {r["timestamp"]: r["Number_of_customer"] for r in spark.table(insights).collect()}
    fixed = formats.recover_rejected_users(spark, messages, quarantine, insights).collect()
    assert all(r["Number_of_customer"] - r["recovered_customers"] == old.get(r["timestamp"], 0) for r in fixed)
    once = content()
    assert len(before[0]) - len(once[0]) == sum(r["recovered_customers"] for r in fixed) > 0
    assert formats.recover_rejected_users(spark, messages, quarantine, insights).isEmpty()
    assert content() == once
