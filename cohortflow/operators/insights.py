"""Per-window demographic insights of the message feed.

The insights row of a window holds the number of accepted users, how many
were exactly ``male``, the rest as female (null and unknown genders
included), and the mean age and mean years since registration.  Windows are
epoch-aligned, half-open and labelled by their end, in UTC.

The flagship plan parses each payload once against a narrow schema, folds
every message into four numbers, drops redelivered copies with a hash
aggregate, and sums per window with map-side partial aggregation; only small
fixed-width rows are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import DAY_US, seconds_to_micros, window_end, window_start
from .decode import accepted_users, message_stats
from .series import next_in_order, running_sum, trailing_sum


def insights_columns(n: Column, male: Column, sum_age: Column, sum_reg: Column) -> list[Column]:
    """The five columns beside the timestamp, from a window's sums."""
    return [
        n.alias("Number_of_customer"),
        male.alias("number_of_male"),
        (n - male).alias("number_of_female"),
        (sum_age.cast("double") / n).alias("avg_customer_age"),
        (sum_reg.cast("double") / n).alias("avg_customer_registred_age"),
    ]


def insights_from_stats(stats: DataFrame, size_us: int, time_col: str = "event_time") -> DataFrame:
    """Tumbling-window insights from per-message sums (see ``message_stats``)."""
    g = stats.groupBy(window_end(time_col, size_us).alias("timestamp")).agg(
        F.sum("n").alias("_n"),
        F.sum("n_male").alias("_m"),
        F.sum("sum_age").alias("_a"),
        F.sum("sum_reg_age").alias("_r"),
    )
    return g.select("timestamp", *insights_columns(F.col("_n"), F.col("_m"), F.col("_a"), F.col("_r")))


def window_insights(messages: DataFrame, seconds: float = 60) -> DataFrame:
    """One insights row per tumbling window of ``seconds`` holding an accepted user."""
    return insights_from_stats(message_stats(messages), seconds_to_micros(seconds))


def late_windows(messages: DataFrame, seconds: float = 60) -> DataFrame:
    """Windows that hold a late user: one whose window had ended when the
    message was published.  ``streamed_customers`` counts the others; the
    insights columns cover all users of the window."""
    stats = message_stats(messages, ["publish_time"])
    end = window_end("event_time", seconds_to_micros(seconds))
    on_time = F.when(end > F.col("publish_time"), F.col("n")).otherwise(0)
    sums = [F.sum(c).alias(c) for c in ("n", "n_male", "sum_age", "sum_reg_age")]
    windows = stats.groupBy(end.alias("timestamp")).agg(F.sum(on_time).alias("streamed_customers"), *sums)
    return windows.where("streamed_customers < n").select(
        "timestamp", "streamed_customers", *insights_columns(*(F.col(c) for c in ("n", "n_male", "sum_age", "sum_reg_age")))
    )


def window_count(messages: DataFrame, seconds: float = 60) -> DataFrame:
    return window_insights(messages, seconds).select("timestamp", "Number_of_customer")


def window_gender_split(messages: DataFrame, seconds: float = 60) -> DataFrame:
    return window_insights(messages, seconds).select("timestamp", "number_of_male", "number_of_female")


def window_avg_ages(messages: DataFrame, seconds: float = 60) -> DataFrame:
    return window_insights(messages, seconds).select(
        "timestamp", "avg_customer_age", "avg_customer_registred_age"
    )


def gender_ratio(messages: DataFrame, seconds: float = 60) -> DataFrame:
    """Males per female in each window; null when the window has no female."""
    w = window_insights(messages, seconds)
    return w.select(
        "timestamp",
        "number_of_male",
        "number_of_female",
        F.try_divide(F.col("number_of_male").cast("double"), F.col("number_of_female").cast("double")).alias(
            "gender_ratio"
        ),
    )


def sliding_insights(messages: DataFrame, size_seconds: float = 300, slide_seconds: float = 60) -> DataFrame:
    """Insights over windows of ``size_seconds`` starting every ``slide_seconds``.

    Messages are summed per slide-sized step first; each step then feeds the
    ``size / slide`` windows that cover it, so the fan-out applies to the
    small per-step rows, never to the users.
    """
    size_us, slide_us = seconds_to_micros(size_seconds), seconds_to_micros(slide_seconds)
    if size_us % slide_us:
        raise ValueError("the window size must be a multiple of the slide")
    steps = size_us // slide_us
    per_step = message_stats(messages).groupBy(window_end("event_time", slide_us).alias("_end")).agg(
        F.sum("n").alias("n"),
        F.sum("n_male").alias("n_male"),
        F.sum("sum_age").alias("sum_age"),
        F.sum("sum_reg_age").alias("sum_reg_age"),
    )
    ends = F.transform(
        F.sequence(F.lit(0).cast("long"), F.lit(steps - 1).cast("long")),
        lambda k: F.timestamp_micros(F.unix_micros("_end") + k * F.lit(slide_us)),
    )
    fanned = per_step.select(
        F.explode(ends).alias("timestamp"),
        "n",
        "n_male",
        "sum_age",
        "sum_reg_age",
    )
    g = fanned.groupBy("timestamp").agg(
        F.sum("n").alias("_n"),
        F.sum("n_male").alias("_m"),
        F.sum("sum_age").alias("_a"),
        F.sum("sum_reg_age").alias("_r"),
    )
    return g.select("timestamp", *insights_columns(F.col("_n"), F.col("_m"), F.col("_a"), F.col("_r")))


def segment_insights(
    messages: DataFrame,
    seconds: float = 3600,
    dims: Sequence[str] = ("country", "gender"),
) -> DataFrame:
    """Count and mean ages per window and segment; segment values are taken
    exactly as delivered and a null value forms its own group."""
    users = accepted_users(messages)
    return users.groupBy(window_end("event_time", seconds_to_micros(seconds)).alias("timestamp"), *dims).agg(
        F.count(F.lit(1)).alias("Number_of_customer"),
        F.avg("age").alias("avg_customer_age"),
        F.avg("reg_age").alias("avg_customer_registred_age"),
    )


def tumbling_window(messages: DataFrame, seconds: float = 60) -> DataFrame:
    """Each accepted user with its one tumbling window."""
    size_us = seconds_to_micros(seconds)
    return accepted_users(messages).select(
        "message_id",
        "position",
        "event_time",
        window_start("event_time", size_us).alias("window_start"),
        window_end("event_time", size_us).alias("window_end"),
    )


def window_end_label(messages: DataFrame, seconds: float = 60) -> DataFrame:
    """Each accepted user keyed by the end of its window."""
    return accepted_users(messages).select(
        "message_id", "position", window_end("event_time", seconds_to_micros(seconds)).alias("timestamp")
    )


def window_start_counts(messages: DataFrame, seconds: float = 60) -> DataFrame:
    """Accepted users per window as page views, labelled by the window start
    as ``yyyy-MM-ddTHH:mm:ss`` text (UTC, no zone, no fraction)."""
    size_us = seconds_to_micros(seconds)
    stats = message_stats(messages)
    g = stats.groupBy(window_start("event_time", size_us).alias("_start")).agg(F.sum("n").alias("page_views"))
    return g.select(F.date_format("_start", "yyyy-MM-dd'T'HH:mm:ss").alias("timestamp"), "page_views")


def busiest_windows(messages: DataFrame, top: int = 10, seconds: float = 60) -> DataFrame:
    """The ``top`` windows with most users; ties go to the earlier window.

    ``orderBy().limit()`` plans as a distributed top-k: each task keeps its
    best ``top`` rows and only those reach the final merge.
    """
    best = (
        window_count(messages, seconds)
        .orderBy(F.col("Number_of_customer").desc(), F.col("timestamp").asc())
        .limit(top)
    )
    rank = F.row_number().over(Window.orderBy(F.col("Number_of_customer").desc(), F.col("timestamp").asc()))
    return best.select(rank.cast("int").alias("rank"), "timestamp", "Number_of_customer")


def cumulative_gender_split(messages: DataFrame, seconds: float = 60) -> DataFrame:
    """Running male and female totals over windows, with their ratio."""
    w = window_gender_split(messages, seconds)
    run = running_sum(w, "timestamp", ["number_of_male", "number_of_female"], ["cum_male", "cum_female"])
    return run.select(
        "timestamp",
        "cum_male",
        "cum_female",
        F.try_divide(F.col("cum_male").cast("double"), F.col("cum_female").cast("double")).alias("cum_ratio"),
    )


def silent_minutes(messages: DataFrame, seconds: float = 60) -> DataFrame:
    """Windows without an accepted user between the first and the last busy
    window, each with the length of the silent run it belongs to.

    A run is split into parts of about a day, dealt out to the tasks, before
    its windows are listed: one stray date can make a run of centuries."""
    size_us = seconds_to_micros(seconds)
    busy = window_count(messages, seconds).select("timestamp")
    nxt = next_in_order(busy, "timestamp", "_next")
    gaps = nxt.where(F.col("_next").isNotNull()).select(
        F.unix_micros("timestamp").alias("_a"), F.unix_micros("_next").alias("_b")
    ).where(F.col("_b") - F.col("_a") > F.lit(size_us))
    run = ((F.col("_b") - F.col("_a")) / F.lit(size_us) - 1).cast("long")
    part_us = size_us * max(DAY_US // size_us, 1)
    first, last = F.col("_a") + F.lit(size_us), F.col("_b") - F.lit(size_us)
    parts = gaps.select(
        F.explode(F.sequence(first, last, F.lit(part_us))).alias("_from"), last.alias("_last"), run.alias("gap_minutes")
    ).repartition("_from")
    to = F.least(F.col("_from") + F.lit(part_us - size_us), F.col("_last"))
    windows = parts.select(F.explode(F.sequence("_from", to, F.lit(size_us))).alias("_us"), "gap_minutes")
    return windows.select(F.timestamp_micros("_us").alias("timestamp"), "gap_minutes")


def threshold_alerts(
    messages: DataFrame,
    factor: float = 3.0,
    minimum: int = 10,
    lookback_windows: int = 60,
    seconds: float = 60,
) -> DataFrame:
    """Windows whose count is at least ``minimum`` and at least ``factor``
    times the mean count of the previous ``lookback_windows`` windows (empty
    windows counting zero)."""
    size_us = seconds_to_micros(seconds)
    counts = window_count(messages, seconds)
    with_base = trailing_sum(
        counts, "timestamp", "Number_of_customer", "_prev", lookback_windows * size_us, size_us
    )
    baseline = F.col("_prev").cast("double") / F.lit(float(lookback_windows))
    return with_base.select("timestamp", "Number_of_customer", baseline.alias("baseline")).where(
        (F.col("Number_of_customer") >= minimum) & (F.col("Number_of_customer") >= F.lit(factor) * F.col("baseline"))
    )

