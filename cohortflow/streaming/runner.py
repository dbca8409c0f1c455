"""Running streaming queries to completion, replaying stored feeds and
draining open windows."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.time import seconds_to_micros, window_start
from ..schemas import MESSAGE
from ..sources.versions import added, change_by_batches
from .feed import CONTROL, DISORDER_SECONDS, STREAM_SETTINGS

# Trigger of a query that takes all input at hand and stops.
ONE_PASS = {"availableNow": True}


@contextmanager
def stream_settings(spark: SparkSession, settings: dict[str, str] | None = None) -> Iterator[None]:
    """Apply settings while a query starts; the query's checkpoint keeps
    them, and the session gets its own values back afterwards.  A stream's
    state has as many partitions as ``spark.sql.shuffle.partitions`` says at
    its first start."""
    wanted = dict(STREAM_SETTINGS if settings is None else settings)
    before = {k: spark.conf.get(k, None) for k in wanted}
    for k, v in wanted.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def start_to_folder(
    df: DataFrame,
    path: str,
    checkpoint: str,
    mode: str = "append",
    trigger: dict | None = None,
    fmt: str = "parquet",
    settings: dict[str, str] | None = None,
) -> StreamingQuery:
    """Start ``df`` into a file sink; the sink's log and the checkpoint make
    every micro-batch land exactly once, across restarts.  Without a
    ``trigger`` the query stops at the end of the input."""
    writer = (
        df.writeStream.format(fmt)
        .outputMode(mode)
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or ONE_PASS))
    )
    with stream_settings(df.sparkSession, settings):
        return writer.start()


def start_to_table(
    df: DataFrame,
    table: str,
    checkpoint: str,
    trigger: dict | None = None,
    mode: str = "append",
    change: Callable[[DataFrame, DataFrame], DataFrame] = added,
) -> StreamingQuery:
    """Start ``df`` into a table, as :func:`start_to_folder` does into a folder.

    ``change`` tells how a batch changes the table's rows; by default it is
    added to them.  Every batch that holds rows makes a new version of the
    table (see :mod:`..sources.versions`), so that other jobs can write to it
    too.  That suits tables whose size follows time rather than traffic, and
    long triggers for others.
    """
    writer = (
        df.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(change_by_batches(table, checkpoint, change))
        .trigger(**(trigger or ONE_PASS))
    )
    with stream_settings(df.sparkSession):
        return writer.start()


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait until an available-now query has processed everything and stopped."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def ensure_control(spark: SparkSession, control: str) -> None:
    """Create the control folder with its schema so that streams can start."""
    spark.createDataFrame([], CONTROL).write.mode("append").parquet(control)


def slice_bounds(messages: DataFrame, slice_seconds: float) -> list[tuple[int, int]]:
    """Epoch-aligned [lo, hi) microsecond bounds of the publish-time slices
    that hold messages, oldest first."""
    width = seconds_to_micros(slice_seconds)
    starts = messages.select(F.unix_micros(window_start("publish_time", width)).alias("lo")).distinct().collect()
    return [(lo, lo + width) for lo in sorted(r.lo for r in starts)]


def replay_slice(messages: DataFrame, folder: str, lo: int, hi: int) -> None:
    """Append the messages published in [lo, hi) to a message folder."""
    first, last = (F.timestamp_micros(F.lit(us)) for us in (lo, hi))
    part = messages.where((F.col("publish_time") >= first) & (F.col("publish_time") < last))
    part.select(*[f.name for f in MESSAGE.fields]).write.mode("append").parquet(folder)


def drain_time(
    spark: SparkSession,
    feed: str,
    size_seconds: float,
    slide_seconds: float | None,
    lateness_seconds: float,
    disorder_seconds: float = DISORDER_SECONDS,
) -> int | None:
    """The broker time at which every window holding a message of ``feed``
    has closed: the end of the last window holding the largest event time,
    plus the allowed lateness and the wait for messages read out of order.  An event time far in the future moves the
    clock there, and makes later users of that checkpoint late."""
    size_us = seconds_to_micros(size_seconds)
    slide_us = seconds_to_micros(slide_seconds) if slide_seconds else size_us
    latest = spark.read.schema(MESSAGE).parquet(feed).agg(F.max(F.unix_micros("event_time"))).first()[0]
    if latest is None:
        return None
    last_end = latest // slide_us * slide_us + size_us
    return last_end + seconds_to_micros(lateness_seconds + disorder_seconds)


def request_drain(spark: SparkSession, feed: str, control: str, size_seconds: float = 60,
                  slide_seconds: float | None = None, lateness_seconds: float = 0,
                  disorder_seconds: float = DISORDER_SECONDS) -> None:
    """Write the control row that advances the broker clock far enough to
    close every open window; the next run of the query emits them."""
    when = drain_time(spark, feed, size_seconds, slide_seconds, lateness_seconds, disorder_seconds)
    if when is not None:
        close_until(spark, control, when)


def close_until(spark: SparkSession, control: str, when: int) -> None:
    """Move the broker clock of a control folder to ``when``, in microseconds."""
    tick = spark.range(1).select(F.timestamp_micros(F.lit(when)).alias("publish_time"))
    tick.write.mode("append").parquet(control)
