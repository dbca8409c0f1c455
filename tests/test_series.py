"""The bucketed time-series helpers against brute force on random series."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from cohortflow.operators.series import next_in_order, running_sum, trailing_sum

EPOCH = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
MIN_US = 60_000_000


def _series(spark, seed, n=400, span_minutes=5 * 24 * 60, distinct=False):
    rng = random.Random(seed)
    minutes = rng.sample(range(span_minutes), n) if distinct else [rng.randrange(span_minutes) for _ in range(n)]
    # Some rows sit exactly on day borders, some days stay empty.
    minutes += [24 * 60, 2 * 24 * 60 - 1] if not distinct else []
    rows = [(EPOCH + dt.timedelta(minutes=m), rng.randrange(1, 9)) for m in minutes]
    return rows, spark.createDataFrame(rows, "ts timestamp, v long")


def _us(t):
    return int(t.timestamp() * 1_000_000)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_running_sum_matches_brute_force(spark, seed):
    rows, df = _series(spark, seed)
    got = {
        (r.us, r.v): r.total
        for r in running_sum(df, "ts", ["v"], ["total"])
        .select(F.unix_micros("ts").alias("us"), "v", "total")
        .collect()
    }
    for t, v in rows:
        expected = sum(w for s, w in rows if s <= t)
        assert got[(_us(t), v)] == expected


@pytest.mark.parametrize("seed", [4, 5])
@pytest.mark.parametrize("lower,upper", [(60, 1), (15, 0), (24 * 60, 60)])
def test_trailing_sum_matches_brute_force(spark, seed, lower, upper):
    rows, df = _series(spark, seed)
    out = trailing_sum(df, "ts", "v", "s", lower * MIN_US, upper * MIN_US)
    got = sorted((r.us, r.v, r.s) for r in out.select(F.unix_micros("ts").alias("us"), "v", "s").collect())
    expected = []
    for t, v in rows:
        lo, hi = _us(t) - lower * MIN_US, _us(t) - upper * MIN_US
        expected.append((_us(t), v, sum(w for s, w in rows if lo <= _us(s) <= hi)))
    assert got == sorted(expected)


@pytest.mark.parametrize("seed", [6, 7])
def test_next_in_order_matches_brute_force(spark, seed):
    rows, df = _series(spark, seed, n=300, span_minutes=20 * 24 * 60, distinct=True)
    got = {
        r.us: r.nxt
        for r in next_in_order(df, "ts", "n")
        .select(F.unix_micros("ts").alias("us"), F.unix_micros("n").alias("nxt"))
        .collect()
    }
    times = sorted(_us(t) for t, _ in rows)
    for a, b in zip(times, times[1:] + [None]):
        assert got[a] == b
