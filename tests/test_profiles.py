import json

import pytest
from cohortflow.plans import profiles as P
from cohortflow.sources.tables import read_api_responses
from oracle import assert_same

CASES = [
    (P.run_load_profiles_from_responses, P.LOAD_PROFILES_FROM_RESPONSES_SQL),
    (P.run_upsert_profiles_by_login, P.UPSERT_PROFILES_BY_LOGIN_SQL),
    (P.run_profile_changes, P.PROFILE_CHANGES_SQL),
    (P.run_round_trip_check, P.ROUND_TRIP_CHECK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_profile_jobs_match_sql(spark, data_root, job, sql, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same(job(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_published_responses_keep_the_results_array(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    out = {r.response_id: r for r in P.run_publish_api_responses(spark, data_dir).collect()}
    src = read_api_responses(spark, f"{data_dir}/api_responses.parquet").dropDuplicates(["response_id"]).collect()
    expected = {}
    for r in src:
        if r.http_status != 200 or r.body is None:
            continue
        try:
            body = json.loads(r.body)
        except ValueError:
            continue
        if isinstance(body, dict) and isinstance(body.get("results"), list) and body["results"]:
            expected[r.response_id] = (r.fetched_at, body["results"])
    assert set(out) == set(expected)
    for rid, (fetched_at, results) in expected.items():
        assert out[rid].event_time == fetched_at
        assert json.loads(bytes(out[rid].value).decode("utf-8")) == results
