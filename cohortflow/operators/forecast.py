"""Hourly user forecasts: the trend prediction the dashboard plans.

Hourly counts (hours without users count zero) are predicted from the same
hour of earlier days.  Several simple seasonal predictors are scored on the
days just before the target day, each using only data older than the day
it predicts, and the one with the lowest mean absolute error predicts the
target day.  The series has one row per hour, so every step is a small
window or aggregate whatever the feed volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import HOUR_US, hour_of_day, utc_day, window_end
from ..session import materialize

# Candidate predictors, in order of preference when their scores tie.
_CANDIDATES = ("same_hour_yesterday", "mean_3_days", "mean_7_days", "same_hour_last_week", "blend_1_7")

# Another predictor must beat yesterday's counts by a tenth to replace them.
_HANDICAP = (1.0, 1.1)


def hourly_counts(users: DataFrame) -> DataFrame:
    return users.groupBy(window_end("event_time", HOUR_US).alias("timestamp")).agg(
        F.count(F.lit(1)).alias("users")
    )


def hourly_series(counts: DataFrame, since: Column | None = None, until: Column | None = None) -> DataFrame:
    """Users per hour (``timestamp`` is the hour's end), every hour from the
    first busy hour or ``since`` to the last one or ``until``, empty hours as
    zero."""
    lo, hi = F.min("timestamp"), F.max("timestamp")
    bounds = counts.agg(
        (lo if since is None else F.least(lo, since)).alias("lo"),
        (hi if until is None else F.greatest(hi, until)).alias("hi"),
    )
    hours = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("timestamp"))
    return hours.join(counts, "timestamp", "left").select(
        "timestamp", F.coalesce("users", F.lit(0)).cast("long").alias("users")
    )


def _predictions(series: DataFrame) -> DataFrame:
    start = F.timestamp_micros(F.unix_micros("timestamp") - F.lit(HOUR_US))
    s = series.select("timestamp", "users", utc_day(start).alias("day"), hour_of_day(start).alias("hod"))
    by_hour = Window.partitionBy("hod").orderBy("day")

    def frame(days: int) -> Window:
        return by_hour.rowsBetween(-days, -1)

    def days_ago(k: int) -> Column:
        # The series has every hour, so the k-th earlier row is k days back.
        return F.lag("users", k).over(by_hour).cast("double")

    yesterday = days_ago(1)
    mean7 = F.avg("users").over(frame(7))
    preds: dict[str, Column] = {
        "same_hour_yesterday": yesterday,
        "mean_3_days": F.avg("users").over(frame(3)),
        "mean_7_days": mean7,
        "same_hour_last_week": days_ago(7),
        "blend_1_7": (yesterday + mean7) / 2,
    }
    return s.select("timestamp", "users", "day", "hod", *[c.alias(n) for n, c in preds.items()])


def forecast_last_day(users: DataFrame, backtest_days: int = 7) -> DataFrame:
    """Predictions for every hour of the last UTC day holding a user, from
    the earlier days only, with the actual counts beside them."""
    counts = materialize(hourly_counts(users))
    # The last busy hour's start falls on the last day holding a user.
    last_start = F.timestamp_micros(F.unix_micros(F.max("timestamp")) - F.lit(HOUR_US))
    last_day = counts.select(utc_day(last_start)).scalar()
    day_end = F.timestamp_micros(F.unix_micros(F.date_add(last_day, 1).cast("timestamp")))
    first_hour = F.timestamp_micros(F.unix_micros(last_day.cast("timestamp")) + F.lit(HOUR_US))
    preds = _predictions(hourly_series(counts, first_hour, day_end))
    history = preds.where((F.col("day") < last_day) & (F.col("day") >= F.date_sub(last_day, backtest_days)))
    scores = history.select(
        *[F.avg(F.abs(F.col(n) - F.col("users"))).alias(n) for n in _CANDIDATES]
    )
    stacked = scores.select(
        F.explode(
            F.array(*[F.struct(F.lit(i).alias("order"), F.lit(n).alias("name"), (F.col(n) * _HANDICAP[i > 0]).alias("mae"))
                      for i, n in enumerate(_CANDIDATES)])
        ).alias("c")
    ).where(F.col("c.mae").isNotNull())
    best = stacked.orderBy(F.col("c.mae"), F.col("c.order")).select("c.name").limit(1).scalar()
    chosen = F.coalesce(
        F.when(best == "same_hour_yesterday", F.col("same_hour_yesterday"))
        .when(best == "mean_3_days", F.col("mean_3_days"))
        .when(best == "mean_7_days", F.col("mean_7_days"))
        .when(best == "same_hour_last_week", F.col("same_hour_last_week"))
        .when(best == "blend_1_7", F.col("blend_1_7")),
        F.col("same_hour_yesterday"),
        F.col("mean_7_days"),
        F.lit(0.0),
    )
    target = preds.where(F.col("day") == last_day)
    return target.select(
        "timestamp",
        F.greatest(chosen, F.lit(0.0)).alias("predicted_users"),
        F.col("users").alias("actual_users"),
    )
