"""Jobs without a DuckDB statement, checked against brute force or against
jobs that have one."""

import pandas as pd
import pytest

from cohortflow import session
from cohortflow.functions.time import HOUR_US, window_end
from cohortflow.operators import audience as aud
from cohortflow.operators import decode as dec
from cohortflow.sources.tables import read_messages
from oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_engagement_matches_brute_force(spark, data_root, folder):
    session.prepare(spark)
    users = dec.accepted_users(read_messages(spark, f"{data_root}/{folder}/messages.parquet"))
    got = aud.engagement_per_window(users).toPandas().set_index("timestamp").sort_index()
    pdf = users.select(window_end("event_time", HOUR_US).alias("w"), "uuid").toPandas()
    first = pdf.dropna().groupby("uuid")["w"].min()
    expected = {}
    for w, g in pdf.groupby("w"):
        known = g.dropna()
        people = set(known.uuid)
        new = {u for u in people if first[u] == w}
        returning = people - new
        ret_app = int(known.uuid.isin(returning).sum())
        expected[w] = (len(g), len(people), len(new), len(returning), ret_app / len(g))
    assert len(got) == len(expected)
    for w, (n, d, new, ret, share) in expected.items():
        row = got.loc[pd.Timestamp(w)]
        assert (row.users, row.distinct_users, row.new_users, row.returning_users) == (n, d, new, ret)
        assert abs(row.returning_share - share) < 1e-12
        if d:
            assert abs(row.appearances_per_user - n / d) < 1e-12
