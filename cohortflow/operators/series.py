"""Order-dependent calculations over time series, without a global sort.

A window function ordered over a whole table runs in one task.  The helpers
here split the time axis into buckets (a day by default), compute inside each
bucket in parallel, and carry across bucket borders through small per-bucket
summaries (one row per bucket), so the work spreads over the cluster however
long the series is.  Each helper reads its input several times, so it first
materializes it (see ``session.materialize``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import DAY_US
from ..session import materialize

_B = "_bucket"
_US = "_us"


def _with_bucket(df: DataFrame, ts: str, bucket_us: int) -> DataFrame:
    return df.withColumn(_US, F.unix_micros(F.col(ts))).withColumn(
        _B, F.floor(F.col(_US) / F.lit(bucket_us)).cast("long")
    )


def running_sum(
    df: DataFrame,
    ts: str,
    values: Sequence[str],
    out: Sequence[str],
    bucket_us: int = DAY_US,
) -> DataFrame:
    """Add ``out[i]`` = sum of ``values[i]`` over all rows with ``ts`` at or
    before the row's own ``ts`` (rows with equal ``ts`` enter together)."""
    b = _with_bucket(materialize(df), ts, bucket_us)
    inside = Window.partitionBy(_B).orderBy(_US).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    within = b.select("*", *[F.sum(v).over(inside).alias(f"_in_{o}") for v, o in zip(values, out)])
    totals = b.groupBy(_B).agg(*[F.sum(v).alias(f"_tot_{o}") for v, o in zip(values, out)])
    # One row per bucket: the prefix over buckets is tiny whatever the data size.
    before = Window.orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(_B, *[F.sum(f"_tot_{o}").over(before).alias(f"_off_{o}") for o in out])
    joined = within.join(offsets, _B, "left")
    cols = [c for c in df.columns]
    return joined.select(
        *cols,
        *[(F.col(f"_in_{o}") + F.coalesce(F.col(f"_off_{o}"), F.lit(0))).alias(o) for o in out],
    )


def trailing_sum(
    df: DataFrame,
    ts: str,
    value: str,
    out: str,
    lower_us: int,
    upper_us: int,
    bucket_us: int = DAY_US,
) -> DataFrame:
    """Add ``out`` = sum of ``value`` over rows whose ``ts`` lies in
    [row ts - ``lower_us``, row ts - ``upper_us``] (both inclusive).

    Rows near the start of a bucket need rows of the previous bucket, so each
    row is also copied, as context only, into the next bucket when it lies
    within ``lower_us`` of that bucket's start.  Each bucket is then computed
    on its own and only its own rows are kept.
    """
    if lower_us > bucket_us:
        bucket_us = lower_us
    b = _with_bucket(materialize(df), ts, bucket_us)
    next_start = (F.col(_B) + 1) * F.lit(bucket_us)
    home = b.withColumn("_home", F.lit(True))
    context = (
        b.where(F.col(_US) >= next_start - F.lit(lower_us))
        .withColumn(_B, F.col(_B) + 1)
        .withColumn("_home", F.lit(False))
    )
    frame = Window.partitionBy(_B).orderBy(_US).rangeBetween(-lower_us, -upper_us)
    both = home.unionByName(context)
    return (
        both.withColumn(out, F.coalesce(F.sum(value).over(frame), F.lit(0)))
        .where(F.col("_home"))
        .drop(_B, _US, "_home")
    )


def next_in_order(df: DataFrame, ts: str, out: str, bucket_us: int = DAY_US) -> DataFrame:
    """Add ``out`` = the smallest ``ts`` greater than the row's own, over the
    whole table (null for the last row).  ``ts`` values must be distinct."""
    b = _with_bucket(materialize(df), ts, bucket_us)
    inside = Window.partitionBy(_B).orderBy(_US)
    within = b.withColumn("_next_in", F.lead(ts).over(inside))
    firsts = b.groupBy(_B).agg(F.min(ts).alias("_first"))
    # One row per non-empty bucket: the next bucket's first row.
    following = firsts.select(_B, F.lead("_first").over(Window.orderBy(_B)).alias("_next_bucket"))
    return (
        within.join(following, _B, "left")
        .withColumn(out, F.coalesce(F.col("_next_in"), F.col("_next_bucket")))
        .drop(_B, _US, "_next_in", "_next_bucket")
    )
