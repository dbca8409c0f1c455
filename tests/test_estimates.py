"""Queries whose results are estimates, checked against exact brute force."""

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cohortflow import session
from cohortflow.operators import audience as aud
from cohortflow.operators import decode as dec
from cohortflow.operators import feed as fd
from cohortflow.operators.forecast import forecast_last_day, hourly_counts, hourly_series
from cohortflow.functions.time import HOUR_US, window_end
from cohortflow.sources.tables import read_messages


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def users(spark, data_root, request):
    session.prepare(spark)
    messages = read_messages(spark, f"{data_root}/{request.param}/messages.parquet")
    users = dec.accepted_users(messages).cache()
    yield users
    users.unpersist()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def messages(spark, data_root, request):
    session.prepare(spark)
    messages = read_messages(spark, f"{data_root}/{request.param}/messages.parquet").cache()
    yield messages
    messages.unpersist()


def test_distinct_estimate_is_close_and_exact_when_small(users):
    est = aud.approx_distinct_users_per_window(users).toPandas().set_index("timestamp")
    exact = aud.distinct_users_per_window(users).toPandas().set_index("timestamp")
    assert set(est.index) == set(exact.index)
    for ts, row in exact.iterrows():
        e = est.loc[ts, "approx_distinct_users"]
        d = row.distinct_users
        assert e <= row.users
        if d < 10:
            assert e == d
        else:
            assert abs(e - d) <= 0.05 * d


def _rank_ok(values, value, q, tol):
    values = sorted(values)
    n = len(values)
    target = q * n
    slack = max(1.0, tol * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == value]
    return any(abs(r - target) <= slack + 1e-9 for r in ranks)


def test_median_age_rank(users):
    got = aud.approx_age_median_per_window(users).toPandas()
    ages = users.select(window_end("event_time", HOUR_US).alias("timestamp"), "age").toPandas()
    groups = ages.groupby("timestamp")["age"].apply(list)
    for _, row in got.iterrows():
        vals = groups[row.timestamp]
        assert row.users == len(vals)
        assert min(vals) <= row.median_age <= max(vals)
        assert _rank_ok(vals, row.median_age, 0.5, 0.01)


def test_lag_percentile_ranks(messages):
    got = fd.event_lag_percentiles(messages).toPandas()
    m = messages.dropDuplicates(["message_id"]).where(F.col("event_time").isNotNull())
    lags = m.select(
        window_end("publish_time", HOUR_US).alias("timestamp"),
        ((F.unix_micros("publish_time") - F.unix_micros("event_time")) / 1e6).alias("lag"),
    ).toPandas()
    groups = lags.groupby("timestamp")["lag"].apply(list)
    for _, row in got.iterrows():
        vals = groups[row.timestamp]
        assert row.messages == len(vals)
        assert row.p50 <= row.p95 <= row.p99
        for q, v in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            assert _rank_ok(vals, v, q, 0.01)


def test_heavy_users_cover_every_heavy_person(users):
    got = {(r.day, r.uuid): (r.appearances, r.total) for r in aud.heavy_users_per_day(users).collect()}
    pdf = users.select(F.to_date("event_time").alias("day"), "uuid").toPandas()
    totals = pdf.groupby("day").size()
    counts = pdf.dropna().groupby(["day", "uuid"]).size()
    for (day, uuid), c in counts.items():
        n = totals[day]
        if c >= 0.01 * n:
            assert (day, uuid) in got and got[(day, uuid)][1] == n
            assert abs(got[(day, uuid)][0] - c) <= 0.001 * n
        if c < 0.009 * n:
            assert (day, uuid) not in got


def test_forecast_is_no_worse_than_yesterday(users):
    got = forecast_last_day(users).toPandas().sort_values("timestamp")
    assert len(got) == 24 and (got.predicted_users >= 0).all()
    series = hourly_series(hourly_counts(users)).toPandas().set_index("timestamp")["users"]
    naive_errors = []
    for _, row in got.iterrows():
        prev = row.timestamp - pd.Timedelta(days=1)
        naive = series.get(prev, 0)
        naive_errors.append(abs(naive - row.actual_users))
    mae = (got.predicted_users - got.actual_users).abs().mean()
    assert mae <= sum(naive_errors) / len(naive_errors) + 1e-9
    assert not math.isnan(mae)
