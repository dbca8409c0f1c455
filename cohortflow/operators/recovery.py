"""Recover users that were rejected because their ages were sent as text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.payload import parse_users, payload_text, user_ok
from ..functions.time import seconds_to_micros, window_end
from ..schemas import NARROW_USER
from .decode import parse_messages, user_sums
from .dedupe import one_row_per
from .insights import insights_from_stats

_AGE = T.StructType([T.StructField("age", T.StringType())])
TEXT_AGES = T.StructType([T.StructField("dob", _AGE), T.StructField("registered", _AGE)])


def _age(number: Column, text: Column) -> Column:
    """The age, or else the number that a text of one to three digits writes."""
    return F.coalesce(number, F.when(text.rlike(r"^[0-9]{1,3}\z"), text.cast("long")))


def with_text_ages(users: Column, value: Column) -> Column:
    """Parsed ``users`` of a payload, with ages that were sent as text.

    The payload is read a second time only if one of its users lacks an age.
    """

    def corrected(user: Column, text: Column) -> Column:
        ages = {m: F.struct(_age(user[m]["age"], text[m]["age"]).alias("age")) for m in ("dob", "registered")}
        fields = [ages.get(f, user[f]).alias(f) for f in NARROW_USER.names]
        return F.when(user.isNotNull(), F.struct(*fields))

    texts = parse_users(payload_text(value), TEXT_AGES)
    lacking = F.exists(users, lambda u: u.isNotNull() & ~user_ok(u))
    return F.when(lacking, F.zip_with(users, texts, corrected)).otherwise(users)


def mark_recoverable(rejects: DataFrame) -> DataFrame:
    """Reject rows with ``recoverable``: whether the user is usable once its
    ages may be text."""
    users = with_text_ages(parse_users(payload_text(F.col("value")), NARROW_USER), F.col("value"))
    # Only these rejects are parsed; others stay whatever they hold.
    usable = F.when(F.col("reject_reason") == "invalid_age", user_ok(F.get(users, F.col("position"))))
    return rejects.withColumn("recoverable", F.coalesce(usable, F.lit(False)))


def recovered_windows(rejects: DataFrame, seconds: float = 60) -> DataFrame:
    """Window ends with the distinct users that can be recovered there."""
    users = mark_recoverable(rejects).where("recoverable").select("message_id", "position", "event_time").distinct()
    end = window_end("event_time", seconds_to_micros(seconds))
    return users.groupBy(end.alias("timestamp")).agg(F.count("*").alias("recovered_customers"))


def insights_with_text_ages(messages: DataFrame, windows: DataFrame, seconds: float = 60) -> DataFrame:
    """Insights of the given ``windows`` (``timestamp``), in which a user whose
    ages were sent as text counts.  Only messages of these windows are parsed."""
    size = seconds_to_micros(seconds)
    touched = messages.withColumn("timestamp", window_end("event_time", size)).join(windows, "timestamp", "left_semi")
    parsed = parse_messages(touched, NARROW_USER, ["value"])
    users = with_text_ages(F.col("users"), F.col("value"))
    stats = parsed.select("message_id", "event_time", *user_sums(users, F.col("reason").isNull()))
    return insights_from_stats(one_row_per(stats, ["message_id"]).where("n > 0"), size)
