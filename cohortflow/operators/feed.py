"""Broker-side views of the feed: arrival volume, lateness, payload sizes
and reject rates.  These read message metadata, never the user records,
except for the reject summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.time import HOUR_US, MINUTE_US, lag_seconds, utc_day, window_end
from .decode import classify_rejects
from ..session import materialize
from .series import trailing_sum
from .dedupe import one_row_per


def ingest_volume(messages: DataFrame, size_us: int = MINUTE_US) -> DataFrame:
    """Deliveries, distinct messages, redeliveries and bytes per arrival window.

    Copies of a message share its publish time and so its window; counting
    distinct ids per window is therefore a two-level hash aggregate (window
    and id first, then window), never a global distinct.
    """
    per_id = messages.groupBy(window_end("publish_time", size_us).alias("timestamp"), "message_id").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.sum(F.coalesce(F.octet_length("value"), F.lit(0))).alias("_bytes"),
    )
    return per_id.groupBy("timestamp").agg(
        F.sum("_copies").alias("deliveries"),
        F.count(F.lit(1)).alias("messages"),
        (F.sum("_copies") - F.count(F.lit(1))).alias("redeliveries"),
        F.sum("_bytes").cast("long").alias("bytes"),
    )


def late_arrival_counts(messages: DataFrame, size_us: int = HOUR_US) -> DataFrame:
    """Per arrival window: messages, those without event time, those more
    than a minute and more than an hour late, and the largest lag."""
    m = one_row_per(messages.select("message_id", "publish_time", "event_time"), ["message_id"])
    lag = lag_seconds("publish_time", "event_time")
    return m.groupBy(window_end("publish_time", size_us).alias("timestamp")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("event_time").isNull()).alias("no_event_time"),
        F.count_if(lag > 60).alias("late_1m"),
        F.count_if(lag > 3600).alias("late_1h"),
        F.max(lag).alias("max_lag_seconds"),
    )


def payload_size_stats(messages: DataFrame) -> DataFrame:
    """Daily payload size statistics by publish date."""
    m = one_row_per(
        messages.select("message_id", "publish_time", F.octet_length("value").cast("long").alias("size")),
        ["message_id"],
    )
    return m.groupBy(utc_day("publish_time").alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("size").isNull()).alias("null_values"),
        F.count_if(F.col("size") == 0).alias("empty_values"),
        F.min("size").alias("min_bytes"),
        F.max("size").alias("max_bytes"),
        F.avg("size").alias("avg_bytes"),
    )


def event_lag_percentiles(
    messages: DataFrame, size_us: int = HOUR_US, accuracy: int = 10_000
) -> DataFrame:
    """Approximate 50th, 95th and 99th percentile of delivery lag per
    arrival window.  ``percentile_approx`` keeps a bounded quantile summary
    per group and merges summaries map-side, so a busy hour costs no more
    memory than a quiet one; its rank error is at most ``1/accuracy``."""
    m = one_row_per(
        messages.where(F.col("event_time").isNotNull()).select("message_id", "publish_time", "event_time"),
        ["message_id"],
    )
    lag = lag_seconds("publish_time", "event_time")
    g = m.groupBy(window_end("publish_time", size_us).alias("timestamp")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.percentile_approx(lag, [0.5, 0.95, 0.99], accuracy).alias("_q"),
    )
    return g.select(
        "timestamp",
        "messages",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p95"),
        F.col("_q")[2].alias("p99"),
    )


def reject_reason_summary(messages: DataFrame) -> DataFrame:
    """Per publish date and reason: rejects, the day's distinct messages and
    the rejects' share of them.

    Both counts are aggregates over narrow rows: rejects are classified
    where messages are read, and distinct messages per day are counted by
    (day, id) first, then by day.
    """
    day = utc_day("publish_time").alias("day")
    rejects = classify_rejects(
        messages.select("message_id", "publish_time", "event_time", "value"), keep=["publish_time"]
    ).select("message_id", "position", "reject_reason", day)
    per_reason = (
        rejects.dropDuplicates(["message_id", "position"])
        .groupBy("day", "reject_reason")
        .agg(F.count(F.lit(1)).alias("rejects"))
    )
    per_day = (
        messages.groupBy(day, "message_id")
        .agg(F.count(F.lit(1)).alias("_copies"))
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("messages"))
    )
    return per_reason.join(per_day, "day").select(
        "day",
        "reject_reason",
        "rejects",
        "messages",
        (F.col("rejects") / F.col("messages")).alias("share"),
    )


def reject_rate_alerts(
    messages: DataFrame,
    factor: float = 3.0,
    minimum_rejects: int = 5,
    lookback_hours: int = 24,
) -> DataFrame:
    """Arrival hours whose share of rejected messages jumps to ``factor``
    times the share over the previous ``lookback_hours`` hours.

    Per hour: distinct messages, messages with at least one reject (message
    or user level), their share, and the trailing share (rejects over
    messages of the earlier hours, empty hours counting zero).  An hour is
    flagged with at least ``minimum_rejects`` rejected messages and a share of
    at least ``factor`` times the trailing share (any share when the
    trailing hours had no reject).
    """
    hour = window_end("publish_time", HOUR_US).alias("timestamp")
    rejected = (
        classify_rejects(messages.select("message_id", "publish_time", "event_time", "value"), keep=["publish_time"])
        .select(hour, "message_id")
        .dropDuplicates(["timestamp", "message_id"])
        .groupBy("timestamp")
        .agg(F.count(F.lit(1)).alias("rejected"))
    )
    per_hour = (
        messages.groupBy(hour, "message_id")
        .agg(F.count(F.lit(1)).alias("_copies"))
        .groupBy("timestamp")
        .agg(F.count(F.lit(1)).alias("messages"))
        .join(rejected, "timestamp", "left")
        .withColumn("rejected", F.coalesce("rejected", F.lit(0)).cast("long"))
    )
    span = lookback_hours * HOUR_US
    per_hour = materialize(per_hour)
    trailing = trailing_sum(per_hour, "timestamp", "messages", "_prev_messages", span, HOUR_US)
    trailing = trailing_sum(trailing, "timestamp", "rejected", "_prev_rejected", span, HOUR_US)
    share = F.col("rejected") / F.col("messages")
    prev_share = F.try_divide(F.col("_prev_rejected").cast("double"), F.col("_prev_messages").cast("double"))
    return trailing.select(
        "timestamp",
        "messages",
        "rejected",
        share.alias("reject_share"),
        F.coalesce(prev_share, F.lit(0.0)).alias("trailing_share"),
    ).where((F.col("rejected") >= minimum_rejects) & (F.col("reject_share") >= F.lit(factor) * F.col("trailing_share")))
