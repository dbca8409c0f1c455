"""Audience statistics over accepted users: segments, traffic profiles,
distinct people and heavy users.

A person is a non-null ``login.uuid`` compared as exact text.  Distinct
counts are planned as two-level hash aggregates (group and person first,
then group), so the rows of a very active person are combined map-side and
never gather in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import HOUR_US, utc_day, window_end, hour_of_day
from ..session import materialize
from .series import running_sum


def age_by_country_gender(users: DataFrame) -> DataFrame:
    return users.groupBy("country", "gender").agg(
        F.count(F.lit(1)).alias("users"),
        F.avg("age").alias("avg_age"),
        F.avg("reg_age").alias("avg_reg_age"),
    )


def age_histogram(users: DataFrame, band: int = 10) -> DataFrame:
    """Users per age band; a band is the age rounded down to a multiple of
    ``band`` (towards minus infinity for negative ages)."""
    age_band = (F.floor(F.col("age") / F.lit(band)) * F.lit(band)).cast("long")
    male = F.coalesce(F.col("gender") == "male", F.lit(False))
    return users.groupBy(age_band.alias("age_band")).agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(male).alias("male"),
        F.count_if(~male).alias("female"),
    )


def users_by_hour_of_day(users: DataFrame) -> DataFrame:
    """Users per hour of the UTC day over all days, with the number of days
    that hour was busy and the mean per such day."""
    per_day = users.groupBy(hour_of_day("event_time").alias("hour"), utc_day("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    return per_day.groupBy("hour").agg(
        F.sum("_n").alias("users"),
        F.count(F.lit(1)).alias("days"),
        (F.sum("_n") / F.count(F.lit(1))).alias("avg_users_per_day"),
    )


def top_countries_per_window(users: DataFrame, top: int = 3, size_us: int = HOUR_US) -> DataFrame:
    """The ``top`` countries by users in each window; ties by country text.

    The ranking runs on one row per window and country, so each window
    partition is bounded by the number of countries, not by traffic.
    """
    counts = (
        users.where(F.col("country").isNotNull())
        .groupBy(window_end("event_time", size_us).alias("timestamp"), "country")
        .agg(F.count(F.lit(1)).alias("users"))
    )
    rank = F.row_number().over(Window.partitionBy("timestamp").orderBy(F.col("users").desc(), F.col("country")))
    return (
        counts.withColumn("rank", rank.cast("int"))
        .where(F.col("rank") <= top)
        .select("timestamp", "rank", "country", "users")
    )


def daily_user_trend(users: DataFrame) -> DataFrame:
    """Users per UTC day, the previous calendar day's count (0 when it had
    none) and the relative change."""
    daily = materialize(users.groupBy(utc_day("event_time").alias("day")).agg(F.count(F.lit(1)).alias("users")))
    prev = daily.select(F.date_add("day", 1).alias("day"), F.col("users").alias("prev_users"))
    joined = daily.join(prev, "day", "left").withColumn("prev_users", F.coalesce("prev_users", F.lit(0)))
    return joined.select(
        "day",
        "users",
        F.col("prev_users").cast("long").alias("prev_users"),
        F.when(
            F.col("prev_users") != 0,
            (F.col("users") - F.col("prev_users")) / F.col("prev_users"),
        ).alias("change"),
    )


def distinct_users_per_window(users: DataFrame, size_us: int = HOUR_US) -> DataFrame:
    """Users, distinct people and users without a uuid per window."""
    per_person = users.groupBy(window_end("event_time", size_us).alias("timestamp"), "uuid").agg(
        F.count(F.lit(1)).alias("_n")
    )
    return per_person.groupBy("timestamp").agg(
        F.sum("_n").alias("users"),
        F.count("uuid").alias("distinct_users"),
        F.coalesce(F.sum(F.when(F.col("uuid").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("no_uuid"),
    )


def approx_distinct_users_per_window(users: DataFrame, size_us: int = HOUR_US, lg_k: int = 16) -> DataFrame:
    """Users and an estimate of distinct people per window.

    The sketch skips empty text, so a letter goes before every uuid.

    Each task folds its rows into a HyperLogLog sketch per window (exact
    while a window has few people, about 0.4 % relative error at
    ``lg_k=16``), and only sketches are shuffled.  The estimate is capped by
    the window's user count, which it can never exceed.
    """
    g = users.groupBy(window_end("event_time", size_us).alias("timestamp")).agg(
        F.count(F.lit(1)).alias("users"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("u"), "uuid"), lg_k)).alias("_est"),
    )
    return g.select("timestamp", "users", F.least(F.col("_est"), F.col("users")).alias("approx_distinct_users"))


def approx_age_median_per_window(users: DataFrame, size_us: int = HOUR_US, accuracy: int = 10_000) -> DataFrame:
    """Users and an approximate median age per window (rank error at most
    ``1/accuracy`` of the window's users)."""
    return users.groupBy(window_end("event_time", size_us).alias("timestamp")).agg(
        F.count(F.lit(1)).alias("users"),
        F.percentile_approx("age", 0.5, accuracy).cast("long").alias("median_age"),
    )


def heavy_users_per_day(users: DataFrame, share: float = 0.01) -> DataFrame:
    """People making up at least ``share`` of a day's accepted users.

    Counts per day and person are exact: a hash aggregate with map-side
    combining keeps one row per person per task, which is all a heavy-hitter
    sketch would save, and the threshold then needs no error margin.  The
    day totals, one row per day, are summed from the same aggregate, so users
    are read once.
    """
    per_person = materialize(
        users.groupBy(utc_day("event_time").alias("day"), "uuid").agg(F.count(F.lit(1)).alias("appearances"))
    )
    totals = per_person.groupBy("day").agg(F.sum("appearances").alias("total"))
    return (
        per_person.where(F.col("uuid").isNotNull())
        .join(F.broadcast(totals), "day")
        .where(F.col("appearances") >= F.lit(share) * F.col("total"))
        .select("day", "uuid", "appearances", F.col("total").cast("long").alias("total"))
    )


def repeat_user_counts(users: DataFrame) -> DataFrame:
    """People with at least two accepted appearances, their share of all
    accepted users, and first and last event time.  The total is summed
    from the per-person aggregate (users without uuid form one group), so
    users are read once."""
    per_person = materialize(
        users.groupBy("uuid").agg(
            F.count(F.lit(1)).alias("appearances"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
        )
    )
    total = per_person.select(F.sum("appearances")).scalar()
    return per_person.where(F.col("uuid").isNotNull() & (F.col("appearances") >= 2)).select(
        "uuid", "appearances", (F.col("appearances") / total).alias("share"), "first_seen", "last_seen"
    )


def running_distinct_users(users: DataFrame) -> DataFrame:
    """New people per UTC day (by their first appearance) and the running
    total of people seen, for each day holding a user with a uuid."""
    person_days = materialize(
        users.where(F.col("uuid").isNotNull())
        .groupBy("uuid", utc_day("event_time").alias("day"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    new_per_day = (
        person_days.groupBy("uuid")
        .agg(F.min("day").alias("day"))
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("new_users"))
    )
    days = person_days.groupBy("day").agg(F.count(F.lit(1)).alias("_people"))
    per_day = days.join(new_per_day, "day", "left").select(
        "day", F.coalesce("new_users", F.lit(0)).cast("long").alias("new_users")
    )
    with_ts = per_day.withColumn("_ts", F.col("day").cast("timestamp"))
    run = running_sum(with_ts, "_ts", ["new_users"], ["total_users"], bucket_us=366 * 24 * HOUR_US)
    return run.select("day", "new_users", F.col("total_users").cast("long").alias("total_users"))


def engagement_per_window(users: DataFrame, size_us: int = HOUR_US) -> DataFrame:
    """How engaged the audience of each window is.

    Per window: users (appearances), distinct people, people seen for the
    first time, returning people (seen in an earlier window), appearances
    per person, and the share of appearances from returning people.  All of
    it derives from one (window, person) aggregate, so users are read once.
    """
    per_person = materialize(
        users.groupBy(window_end("event_time", size_us).alias("timestamp"), "uuid").agg(F.count(F.lit(1)).alias("_n"))
    )
    known = per_person.where(F.col("uuid").isNotNull())
    first = known.groupBy("uuid").agg(F.min("timestamp").alias("_first_window"))
    returning = F.col("_first_window") < F.col("timestamp")
    people = (
        known.join(first, "uuid")
        .groupBy("timestamp")
        .agg(
            F.count(F.lit(1)).alias("distinct_users"),
            F.count_if(~returning).alias("new_users"),
            F.count_if(returning).alias("returning_users"),
            F.sum(F.when(returning, F.col("_n")).otherwise(0)).alias("_returning_appearances"),
        )
    )
    totals = per_person.groupBy("timestamp").agg(F.sum("_n").alias("users"))
    return totals.join(people, "timestamp", "left").select(
        "timestamp",
        F.col("users").cast("long").alias("users"),
        F.coalesce("distinct_users", F.lit(0)).alias("distinct_users"),
        F.coalesce("new_users", F.lit(0)).alias("new_users"),
        F.coalesce("returning_users", F.lit(0)).alias("returning_users"),
        F.try_divide(F.col("users").cast("double"), F.col("distinct_users").cast("double")).alias(
            "appearances_per_user"
        ),
        (F.coalesce("_returning_appearances", F.lit(0)) / F.col("users")).alias("returning_share"),
    )


def registration_cohorts(users: DataFrame, band: int = 5) -> DataFrame:
    """Accepted users per UTC day and registration-age band (years since
    registration rounded down to a multiple of ``band``), with the gender
    split and mean age: whether new or long-standing accounts drive traffic."""
    reg_band = (F.floor(F.col("reg_age") / F.lit(band)) * F.lit(band)).cast("long")
    male = F.coalesce(F.col("gender") == "male", F.lit(False))
    return users.groupBy(utc_day("event_time").alias("day"), reg_band.alias("reg_band")).agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(male).alias("male"),
        F.count_if(~male).alias("female"),
        F.avg("age").alias("avg_age"),
    )


def country_share_trend(users: DataFrame) -> DataFrame:
    """Per UTC day and country (as delivered, null its own group): users,
    their share of the day's users, and the country's share on the previous
    calendar day (0 when that day had users but none from the country, null
    when that day had no user at all)."""
    per_country = materialize(
        users.groupBy(utc_day("event_time").alias("day"), "country").agg(F.count(F.lit(1)).alias("users"))
    )
    totals = per_country.groupBy("day").agg(F.sum("users").alias("_day_users"))
    shares = per_country.join(totals, "day").select(
        "day", "country", "users", (F.col("users") / F.col("_day_users")).alias("share")
    )
    prev = shares.select(
        F.date_add("day", 1).alias("_day"), F.col("country").alias("_country"), F.col("share").alias("_prev")
    )
    busy_before = totals.select(F.date_add("day", 1).alias("day"), F.lit(True).alias("_busy_before"))
    same = (F.col("day") == F.col("_day")) & F.col("country").eqNullSafe(F.col("_country"))
    return (
        shares.join(prev, same, "left")
        .join(busy_before, "day", "left")
        .select(
            "day",
            "country",
            "users",
            "share",
            F.when(F.col("_busy_before"), F.coalesce("_prev", F.lit(0.0))).alias("prev_share"),
        )
    )
