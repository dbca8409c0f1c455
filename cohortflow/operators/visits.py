"""Visits and sessions: how long and how often people are there."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import lag_seconds, seconds_to_micros, utc_day, window_start
from ..session import materialize

# A visit ends after so long without an appearance.
BREAK_SECONDS = 1800


def appearances(users: DataFrame, break_seconds: float = BREAK_SECONDS, *more: Column) -> DataFrame:
    """Appearances of people (``uuid``, ``event_time``) as short visits, one for
    each person and stretch of ``break_seconds``, with ``more`` aggregates.

    Two appearances in a stretch are less than a break apart.  A person who is
    there all the time has few rows then, which combine before the shuffle.
    """
    stretch = window_start("event_time", seconds_to_micros(break_seconds))
    rows = users.where(F.col("uuid").isNotNull()).groupBy("uuid", stretch.alias("stretch"))
    return rows.agg(
        F.min("event_time").alias("visit_start"), F.max("event_time").alias("last_seen"), F.count("*").alias("appearances"), *more
    ).drop("stretch")


def joined_visits(visits: DataFrame, break_seconds: float = BREAK_SECONDS) -> DataFrame:
    """Visits with those of a person joined that are less than a break apart."""
    earlier = Window.partitionBy("uuid").orderBy("visit_start", "last_seen")
    reached = F.max("last_seen").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    pause = F.unix_micros("visit_start") - F.unix_micros("_reached")
    begins = F.when(pause < seconds_to_micros(break_seconds), 0).otherwise(1)
    rows = visits.withColumn("_reached", reached).withColumn("_begins", begins)
    rows = rows.withColumn("_visit", F.sum("_begins").over(earlier.rowsBetween(Window.unboundedPreceding, 0)))
    return rows.groupBy("uuid", "_visit").agg(
        F.min("visit_start").alias("visit_start"), F.max("last_seen").alias("last_seen"), F.sum("appearances").alias("appearances")
    ).drop("_visit")


def with_late_users(visits: DataFrame, users: DataFrame, break_seconds: float = BREAK_SECONDS) -> DataFrame:
    """Stored visits after more ``users`` have appeared, in whatever order.

    An appearance can lengthen a visit, join two or open a new one.  Only the
    visits of the people in ``users`` are worked out anew."""
    new = appearances(users, break_seconds)
    people = new.select("uuid").distinct()
    open_again = visits.join(people, "uuid", "left_semi").unionByName(new)
    return visits.join(people, "uuid", "left_anti").unionByName(joined_visits(open_again, break_seconds))


def session_lengths(users: DataFrame) -> DataFrame:
    """Per person and UTC day, the time between the first and the last
    appearance, of accepted users with ``uuid`` and ``event_time``."""
    days = users.where(F.col("uuid").isNotNull()).groupBy(utc_day("event_time").alias("day"), "uuid")
    rows = days.agg(
        F.count("*").alias("appearances"), F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen")
    )
    return rows.withColumn("span_seconds", lag_seconds("last_seen", "first_seen"))


def engagement_by_audience(users: DataFrame, break_seconds: float = BREAK_SECONDS) -> DataFrame:
    """People, visits and returning people by country, gender and age band.

    A person belongs to the audience of their latest appearance; of several at
    one time, the one with the greatest ``message_id`` and ``position`` counts.
    Who appears on at least two UTC days has returned.
    """
    latest = F.max(F.struct("event_time", "message_id", "position", "country", "gender", "age")).alias("latest")
    short = materialize(appearances(users, break_seconds, latest))
    length = F.unix_micros("last_seen") - F.unix_micros("visit_start")
    visits = joined_visits(short.drop("latest"), break_seconds).groupBy("uuid").agg(
        F.count("*").alias("visits"),
        F.sum("appearances").alias("appearances"),
        F.sum(length).alias("length"),
        (utc_day(F.min("visit_start")) < utc_day(F.max("last_seen"))).alias("returning"),
    )
    people = short.groupBy("uuid").agg(F.max("latest").alias("latest")).join(visits, "uuid")
    age_band = (F.floor(F.col("latest.age") / 10) * 10).cast("long")
    audience = people.groupBy(F.col("latest.country").alias("country"), F.col("latest.gender").alias("gender"), age_band.alias("age_band"))
    return audience.agg(
        F.count("*").alias("people"),
        F.sum("visits").alias("visits"),
        F.sum("appearances").alias("appearances"),
        (F.sum("length") / F.sum("visits") / 1e6).alias("avg_visit_seconds"),
        F.count_if("returning").alias("returning_people"),
    )
