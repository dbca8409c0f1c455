"""Structured Streaming over a folder of broker messages.

Event-time windows close by the broker's clock.  A user is late, and left
out of a window, when the window's end is at or before the user's publish
time minus the allowed lateness.  That rule is applied per row, and Spark's
watermark machinery is driven by the same clock:

* the *data* branch keys every message by the end of each window holding
  its event time, drops the (message, window) pairs that are already late
  and declares the window end as the event-time column;
* the *clock* branch takes the publish times of the same DataFrame, so that
  data and clock come from one source and can't part (and those of a control
  folder, used to drain), and declares ``publish_time - lateness`` as
  its event-time column, then contributes no rows.

With the ``max`` policy for multiple watermarks, the global watermark is the
broker clock minus the lateness, minus a wait for messages that are read out
of order (``disorder_seconds``): a window is emitted once, in append mode,
as soon as no on-time user is expected for it any more, and its state is
dropped.  Copies of a message share their publish and event times, so copy
removal keyed by (message id, window) is bounded by the same watermark.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.time import floor_micros, seconds_to_micros, shift
from ..operators.decode import classify_rejects, parse_messages, reject_entries, rejects_from_parsed, user_sums
from ..operators.insights import insights_columns
from ..schemas import INSIGHTS, MESSAGE, NARROW_USER, REJECT_HOUR

# Control rows carry only a publish time; a drain writes one.
CONTROL = T.StructType([T.StructField("publish_time", T.TimestampType(), True)])

# How much later than messages published after it a message may be read.
# Windows stay open for so long after the broker clock has passed them.
DISORDER_SECONDS = 900

# Delay for the data branch's watermark: far enough that the broker clock
# always decides.
_DATA_DELAY = "36500 days"

# Settings a windowed stream needs at its first start; the checkpoint keeps
# them for restarts.
STREAM_SETTINGS = {
    "spark.sql.streaming.multipleWatermarkPolicy": "max",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


# With these, a window waits for the slowest of several clocks.
SLOWEST_CLOCK = STREAM_SETTINGS | {"spark.sql.streaming.multipleWatermarkPolicy": "min"}


def read_feed(spark: SparkSession, feed: str | DataFrame, files_per_batch: int | None = None) -> DataFrame:
    """A message folder as an unbounded stream with the declared schema, or a
    stream with these columns as it is (from a broker, say).

    Files are taken oldest first; ``files_per_batch`` bounds each
    micro-batch.  Progress is kept in the checkpoint of the query that reads
    the stream, so a file is never read twice across restarts.
    """
    if isinstance(feed, DataFrame):
        return feed
    reader = spark.readStream.schema(MESSAGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(feed)


def read_control(spark: SparkSession, folder: str) -> DataFrame:
    return spark.readStream.schema(CONTROL).parquet(folder)


def window_ends(event_time: Column, size_us: int, slide_us: int) -> Column:
    """Ends of the epoch-aligned windows of ``size_us`` starting every
    ``slide_us`` that hold ``event_time`` (one end for tumbling windows)."""
    if size_us % slide_us:
        raise ValueError("the window size must be a multiple of the slide")
    steps = size_us // slide_us
    last_start = floor_micros(F.unix_micros(event_time), slide_us)
    return F.transform(
        F.sequence(F.lit(0).cast("long"), F.lit(steps - 1).cast("long")),
        lambda k: F.timestamp_micros(last_start - k * F.lit(slide_us) + F.lit(size_us)),
    )


def _clock(times: DataFrame, behind_us: int) -> DataFrame:
    """The broker clock, ``behind_us`` behind the publish times, as a
    watermarked column on a branch that contributes no rows."""
    return (
        times.select(shift("publish_time", -behind_us).alias("timestamp"))
        .withWatermark("timestamp", "0 seconds")
        # Referencing the event-time column keeps this filter above the
        # watermark, which must still see every publish time; publish times
        # are never null, so no row passes.
        .where(F.col("timestamp").isNull())
    )


def windowed(
    data: DataFrame,
    clock_times: DataFrame,
    size_seconds: float = 60,
    slide_seconds: float | None = None,
    lateness_seconds: float = 0,
    disorder_seconds: float = DISORDER_SECONDS,
) -> DataFrame:
    """One row per distinct message and window it counts in, with the
    window end as the watermarked ``timestamp``.

    ``data`` is a stream of messages (``message_id``, ``publish_time``,
    ``event_time`` and any per-message columns); ``clock_times`` a stream of
    publish times that drives the broker clock (the same messages, plus
    drain rows).
    """
    size_us = seconds_to_micros(size_seconds)
    slide_us = seconds_to_micros(slide_seconds) if slide_seconds else size_us
    lateness_us = seconds_to_micros(lateness_seconds)
    keyed = (
        data.select("*", F.explode(window_ends(F.col("event_time"), size_us, slide_us)).alias("timestamp"))
        .where(F.col("timestamp") > shift("publish_time", -lateness_us))
        .withWatermark("timestamp", _DATA_DELAY)
    )
    clock = _clock(clock_times, lateness_us + seconds_to_micros(disorder_seconds))
    both = keyed.unionByName(clock, allowMissingColumns=True)
    return both.dropDuplicates(["message_id", "timestamp"])


def with_clock(feed: DataFrame, control: str) -> DataFrame:
    """Publish times of a feed and of the control folder."""
    return feed.select("publish_time").unionByName(read_control(feed.sparkSession, control))


def windowed_messages(
    feed: DataFrame,
    control: str,
    size_seconds: float = 60,
    slide_seconds: float | None = None,
    lateness_seconds: float = 0,
) -> DataFrame:
    """:func:`windowed` over a feed, with each message parsed once (``reason``
    and ``users``) before the fan-out to windows."""
    data = parse_messages(feed, NARROW_USER, ["publish_time"])
    return windowed(data, with_clock(feed, control), size_seconds, slide_seconds, lateness_seconds)


def stream_window_insights(
    spark: SparkSession,
    feed: str | DataFrame,
    control: str,
    size_seconds: float = 60,
    slide_seconds: float | None = None,
    lateness_seconds: float = 0,
    files_per_batch: int | None = None,
    disorder_seconds: float = DISORDER_SECONDS,
) -> DataFrame:
    """Streaming insights rows, one per window, emitted when the window closes."""
    messages = read_feed(spark, feed, files_per_batch)
    parsed = parse_messages(messages, NARROW_USER, ["publish_time"])
    clock = with_clock(messages, control)
    return insights_of(parsed, clock, size_seconds, slide_seconds, lateness_seconds, disorder_seconds)


def insights_of(
    parsed: DataFrame,
    clock_times: DataFrame,
    size_seconds: float,
    slide_seconds: float | None,
    lateness_seconds: float,
    disorder_seconds: float = DISORDER_SECONDS,
) -> DataFrame:
    """The six insights columns per window of parsed messages.

    Each message is reduced to four numbers first; only these meet the copy
    removal and its state."""
    sums = parsed.select(
        "message_id", "publish_time", "event_time", *user_sums(F.col("users"), F.col("reason").isNull())
    )
    agg = windowed(sums, clock_times, size_seconds, slide_seconds, lateness_seconds, disorder_seconds)
    agg = agg.groupBy("timestamp").agg(
        F.sum("n").alias("_n"),
        F.sum("n_male").alias("_m"),
        F.sum("sum_age").alias("_a"),
        F.sum("sum_reg_age").alias("_r"),
    )
    n = F.col("_n")
    return agg.where(n > 0).select(
        "timestamp",
        n.alias("Number_of_customer"),
        F.col("_m").alias("number_of_male"),
        (n - F.col("_m")).alias("number_of_female"),
        (F.col("_a").cast("double") / n).alias("avg_customer_age"),
        (F.col("_r").cast("double") / n).alias("avg_customer_registred_age"),
    )


def combined_insights(
    spark: SparkSession,
    feeds: Sequence[str | DataFrame],
    control: str,
    size_seconds: float = 60,
    lateness_seconds: float = 0,
    files_per_batch: int | None = None,
    disorder_seconds: float = DISORDER_SECONDS,
) -> DataFrame:
    """Insights of two feeds together; ``app_customers`` counts the users of
    the second one.

    Each feed has a clock of its own, and a window closes when both have
    passed it (start the stream with ``SLOWEST_CLOCK``).  While a feed pauses,
    or until it delivers after a start, windows wait for it; a drain closes
    them.  The
    watermark of the data itself is never behind its feed's clock for long:
    its rows bear the ends of their windows, and drains reach it too.
    """
    size_us, lateness_us = seconds_to_micros(size_seconds), seconds_to_micros(lateness_seconds)
    rows = []
    for number, feed in enumerate(feeds):
        messages = read_feed(spark, feed, files_per_batch)
        parsed = parse_messages(messages, NARROW_USER, ["publish_time"])
        sums = parsed.select(
            F.lit(number).alias("feed"), "message_id", "publish_time",
            window_ends(F.col("event_time"), size_us, size_us)[0].alias("timestamp"),
            *user_sums(F.col("users"), F.col("reason").isNull()),
        )
        on_time = sums.where(F.col("timestamp") > shift("publish_time", -lateness_us))
        drains = read_control(spark, control).select(F.lit(number).alias("feed"), F.col("publish_time").alias("timestamp"))
        rows.append(on_time.unionByName(drains, allowMissingColumns=True).withWatermark("timestamp", "0 seconds"))
        rows.append(_clock(with_clock(messages, control), lateness_us + seconds_to_micros(disorder_seconds)))
    both = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rows)
    windows = both.dropDuplicates(["feed", "message_id", "timestamp"]).groupBy("timestamp").agg(
        *(F.sum(c).alias(c) for c in ("n", "n_male", "sum_age", "sum_reg_age")),
        F.sum(F.when(F.col("feed") == 1, F.col("n")).otherwise(0)).alias("app_customers"),
    )
    columns = insights_columns(*(F.col(c) for c in ("n", "n_male", "sum_age", "sum_reg_age")))
    return windows.where("n > 0").select("timestamp", *columns, "app_customers")


def accepted_appearances(spark: SparkSession, feed: str | DataFrame, files_per_batch: int | None = None) -> DataFrame:
    """``uuid`` and ``event_time`` of every accepted user of a feed, whenever
    they arrive; each message counts once."""
    messages = parse_messages(distinct_feed(spark, feed, files_per_batch), NARROW_USER)
    users = messages.withColumn("timestamp", F.col("event_time"))
    return _accepted_in_windows(users).select(F.col("user.login.uuid").alias("uuid"), F.col("timestamp").alias("event_time"))


def stream_reject_hours(
    spark: SparkSession, feed: str | DataFrame, control: str, files_per_batch: int | None = None
) -> DataFrame:
    """Messages and rejected messages of each arrival hour, once it is over."""
    messages = read_feed(spark, feed, files_per_batch)
    parsed = parse_messages(messages, NARROW_USER, ["publish_time"])
    rejected = F.size(reject_entries(F.col("reason"), F.col("users"))) > 0
    arrived = parsed.select("message_id", "publish_time", F.col("publish_time").alias("event_time"), rejected.alias("bad"))
    hours = windowed(arrived, with_clock(messages, control), 3600).groupBy("timestamp")
    return hours.agg(F.count("message_id").alias("messages"), F.count_if("bad").alias("rejected"))


# Parsed messages as staged by :func:`stream_parsed`.
PARSED = T.StructType(
    [
        T.StructField("message_id", T.LongType(), True),
        T.StructField("publish_time", T.TimestampType(), True),
        T.StructField("event_time", T.TimestampType(), True),
        T.StructField("reason", T.StringType(), True),
        T.StructField("users", T.ArrayType(NARROW_USER, True), True),
        T.StructField("value", T.BinaryType(), True),
    ]
)


def stream_parsed(spark: SparkSession, feed: str | DataFrame, files_per_batch: int | None = None) -> DataFrame:
    """Stateless first stage of the main job: each message parsed once into
    the narrow user array and its reason; payload bytes are kept only for
    messages with a reject.  Both the insights and the quarantine read this
    stage, so the JSON is parsed once."""
    parsed = parse_messages(read_feed(spark, feed, files_per_batch), NARROW_USER, ["publish_time", "value"])
    has_reject = F.size(reject_entries(F.col("reason"), F.col("users"))) > 0
    return parsed.select(
        "message_id", "publish_time", "event_time", "reason", "users",
        F.when(has_reject, F.col("value")).alias("value"),
    )


def read_parsed(spark: SparkSession, folder: str) -> DataFrame:
    """The staged parsed messages as a stream (whole stage batches at once)."""
    return spark.readStream.schema(PARSED).parquet(folder)


def stream_insights_from_parsed(
    spark: SparkSession,
    parsed: str,
    control: str,
    size_seconds: float = 60,
    lateness_seconds: float = 0,
    disorder_seconds: float = DISORDER_SECONDS,
) -> DataFrame:
    data = read_parsed(spark, parsed)
    return insights_of(data, with_clock(data, control), size_seconds, None, lateness_seconds, disorder_seconds)


def stream_rejects_from_parsed(spark: SparkSession, parsed: str) -> DataFrame:
    """Rejects of the staged messages, each once (see :func:`stream_rejects`)."""
    return rejects_from_parsed(read_parsed(spark, parsed)).dropDuplicates(["message_id", "position"])


def _accepted_in_windows(frame: DataFrame) -> DataFrame:
    """Explode the parsed users of a windowed frame to accepted users."""
    users = frame.where(F.col("reason").isNull()).select(
        "timestamp", "message_id", F.posexplode_outer("users").alias("position", "user")
    )
    return users.where(
        F.col("user").isNotNull()
        & F.col("user.dob.age").isNotNull()
        & F.col("user.registered.age").isNotNull()
    )


def stream_segment_insights(
    spark: SparkSession,
    feed: str | DataFrame,
    control: str,
    size_seconds: float = 60,
    lateness_seconds: float = 0,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Streaming count and mean ages per window, country and gender."""
    messages = read_feed(spark, feed, files_per_batch)
    frame = windowed_messages(messages, control, size_seconds, None, lateness_seconds)
    users = _accepted_in_windows(frame)
    return users.groupBy(
        "timestamp",
        F.col("user.location.country").alias("country"),
        F.col("user.gender").alias("gender"),
    ).agg(
        F.count(F.lit(1)).alias("Number_of_customer"),
        F.avg("user.dob.age").alias("avg_customer_age"),
        F.avg("user.registered.age").alias("avg_customer_registred_age"),
    )


def stream_distinct_users(
    spark: SparkSession,
    feed: str | DataFrame,
    control: str,
    size_seconds: float = 3600,
    lateness_seconds: float = 0,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Streaming users and distinct people per window.

    Two chained aggregations: per (window, person) first, so state is spread
    over people rather than held as one set per window, then per window.
    """
    messages = read_feed(spark, feed, files_per_batch)
    frame = windowed_messages(messages, control, size_seconds, None, lateness_seconds)
    users = _accepted_in_windows(frame).select("timestamp", F.col("user.login.uuid").alias("uuid"))
    per_person = users.groupBy("timestamp", "uuid").agg(F.count(F.lit(1)).alias("_n"))
    return per_person.groupBy("timestamp").agg(
        F.sum("_n").alias("users"),
        F.count("uuid").alias("distinct_users"),
    )


def stream_ingest_monitor(
    spark: SparkSession, feed: str | DataFrame, control: str, size_seconds: float = 60, files_per_batch: int | None = None
) -> DataFrame:
    """Streaming deliveries, distinct messages, redeliveries and bytes per
    arrival window.  Windows are on the publish time itself, so nothing is
    late, and stay open for ``DISORDER_SECONDS``; a control row closes the
    last ones.  Distinct messages come from
    two chained aggregations (window and message first, then window)."""
    size = f"{int(size_seconds)} seconds"
    wait = f"{DISORDER_SECONDS} seconds"
    data = read_feed(spark, feed, files_per_batch).withWatermark("publish_time", wait)
    clock = (
        read_control(spark, control)
        .withWatermark("publish_time", wait)
        .where(F.col("publish_time").isNull())
        .select("publish_time", F.lit(None).cast("long").alias("message_id"), F.lit(None).cast("binary").alias("value"))
    )
    rows = data.select("publish_time", "message_id", "value").unionByName(clock)
    per_message = rows.groupBy(F.window("publish_time", size).alias("window"), "message_id").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.sum(F.coalesce(F.octet_length("value"), F.lit(0))).alias("_bytes"),
    )
    per_window = per_message.groupBy("window").agg(
        F.sum("_copies").alias("deliveries"),
        F.count(F.lit(1)).alias("messages"),
        F.sum("_bytes").alias("_bytes"),
    )
    return per_window.select(
        F.col("window.end").alias("timestamp"),
        "deliveries",
        "messages",
        (F.col("deliveries") - F.col("messages")).alias("redeliveries"),
        F.col("_bytes").cast("long").alias("bytes"),
    )


def distinct_feed(spark: SparkSession, feed: str | DataFrame, files_per_batch: int | None = None) -> DataFrame:
    """The feed with redelivered copies removed, in whatever order they arrive.

    Every message id is remembered: a first delivery is never taken for a
    copy, however late it comes.  Size the state store for the ids of the
    whole feed (it is kept on disk by RocksDB).
    """
    return read_feed(spark, feed, files_per_batch).dropDuplicates(["message_id"])


def stream_late_users(
    spark: SparkSession, feed: str | DataFrame, lateness_seconds: float = 0, size_seconds: float = 60,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Accepted users whose window had closed when they arrived (window end
    at or before publish time minus the allowed lateness).  Copies are removed
    among the late users only, which keeps the state small."""
    size_us = seconds_to_micros(size_seconds)
    lateness_us = seconds_to_micros(lateness_seconds)
    msgs = parse_messages(read_feed(spark, feed, files_per_batch), NARROW_USER, ["publish_time"])
    ends = window_ends(F.col("event_time"), size_us, size_us)
    users = msgs.where(F.col("reason").isNull()).select(
        "message_id",
        "event_time",
        "publish_time",
        ends[0].alias("timestamp"),
        F.posexplode_outer("users").alias("position", "user"),
    )
    late = users.where(
        F.col("user").isNotNull()
        & F.col("user.dob.age").isNotNull()
        & F.col("user.registered.age").isNotNull()
        & (F.col("timestamp") <= shift("publish_time", -lateness_us))
    )
    return late.select(
        "message_id", F.col("position").cast("int").alias("position"), "event_time", "publish_time", "timestamp"
    ).dropDuplicates(["message_id", "position"])


def stream_rejects(spark: SparkSession, feed: str | DataFrame, files_per_batch: int | None = None) -> DataFrame:
    """Every rejected message or user of the feed, with its reason, as it
    arrives.  Copies are removed among the rejects, a small share of the feed."""
    rejects = classify_rejects(read_feed(spark, feed, files_per_batch).select("message_id", "event_time", "value"))
    return rejects.dropDuplicates(["message_id", "position"])


def with_windows_before(spark: SparkSession, closed: str, schema: T.StructType, counts: Sequence[str], size_seconds: float, before: int) -> DataFrame:
    """Closed windows, read as a stream from a folder, with the sums over the
    ``before`` windows before each: every column ``c`` of ``counts`` comes with
    ``before_c``.

    Each window contributes to its own row and to the sums of the windows
    after it.  A row is emitted once the stream of closed windows has passed
    it, so that its own counts and every earlier contribution are in.
    """
    size_us = seconds_to_micros(size_seconds)
    targets = F.transform(
        F.sequence(F.lit(0).cast("long"), F.lit(before).cast("long")),
        lambda k: F.struct(
            F.timestamp_micros(F.unix_micros("timestamp") + k * F.lit(size_us)).alias("target"), (k == 0).alias("own")
        ),
    )
    windows = spark.readStream.schema(schema).parquet(closed)
    data = windows.select(*counts, F.inline(targets)).withWatermark("target", _DATA_DELAY)
    clock = (
        spark.readStream.schema(schema)
        .parquet(closed)
        .select(F.col("timestamp").alias("target"))
        .withWatermark("target", "0 seconds")
        .where(F.col("target").isNull())
    )
    sums = data.unionByName(clock, allowMissingColumns=True).groupBy("target").agg(
        *(F.sum(F.when(F.col("own"), F.col(c))).alias(c) for c in counts),
        *(F.coalesce(F.sum(F.when(~F.col("own"), F.col(c))), F.lit(0)).alias(f"before_{c}") for c in counts),
    )
    return sums.where(F.col(counts[0]).isNotNull()).withColumnRenamed("target", "timestamp")


def stream_alerts(
    spark: SparkSession,
    closed_windows: str,
    factor: float = 3.0,
    minimum: int = 10,
    lookback_windows: int = 60,
    size_seconds: float = 60,
) -> DataFrame:
    """Alerts over a folder of closed insights windows, read as a stream: windows
    with at least ``minimum`` users and ``factor`` times the mean before them."""
    users = F.col("Number_of_customer")
    rows = with_windows_before(spark, closed_windows, INSIGHTS, ["Number_of_customer"], size_seconds, lookback_windows)
    baseline = F.col("before_Number_of_customer").cast("double") / F.lit(float(lookback_windows))
    rows = rows.select("timestamp", "Number_of_customer", baseline.alias("baseline"))
    return rows.where((users >= minimum) & (users >= F.lit(factor) * F.col("baseline")))


def stream_reject_alerts(
    spark: SparkSession, closed_hours: str, factor: int = 3, minimum: int = 5, hours_before: int = 24
) -> DataFrame:
    """Alerts over a folder of closed hours: those with at least ``minimum``
    rejected messages, whose share reaches ``factor`` times that of the hours
    before.  Hours without any message before them raise none."""
    rows = with_windows_before(spark, closed_hours, REJECT_HOUR, ["messages", "rejected"], 3600, hours_before)
    # In whole numbers, so that equality is exact.
    reached = F.col("rejected") * F.col("before_messages") >= factor * F.col("before_rejected") * F.col("messages")
    rows = rows.where((F.col("before_messages") > 0) & (F.col("rejected") >= minimum) & reached)
    return rows.select(
        "timestamp",
        "messages",
        "rejected",
        (F.col("rejected") / F.col("messages")).alias("share"),
        (F.col("before_rejected") / F.col("before_messages")).alias("baseline_share"),
    )
