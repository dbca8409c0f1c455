"""Batch jobs over stored profiles and API responses: message encoding,
round-trip checks, the producer, profile loads, current profiles and
change history."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session
from ..functions.payload import parse_users, payload_text
from ..operators import decode as dec
from ..operators import records as rec
from ..schemas import MESSAGE, USER
from ..sources.sinks import append_parquet, publish_messages
from ..sources.tables import read_api_responses, read_profiles, table_path
from .feed_sql import user_leaf_columns


def _profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return read_profiles(spark, table_path(data_dir, "profiles"))


def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return read_api_responses(spark, table_path(data_dir, "api_responses"))


def run_encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each stored profile as a message and write the message table
    as Parquet files a stream can read."""
    encoded = dec.encode_messages(_profiles(spark, data_dir))
    folder = os.path.join(session.run_dir(spark, "encoded"), "messages")
    append_parquet(encoded, folder)
    return spark.read.schema(encoded.schema).parquet(folder)


def run_round_trip_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode profiles as messages, store them, read and decode them again,
    and list every (profile, leaf) whose value changed.  Empty when nothing
    is lost."""
    profiles = _profiles(spark, data_dir)
    encoded = dec.encode_messages(profiles)
    folder = os.path.join(session.run_dir(spark, "round-trip"), "messages")
    append_parquet(encoded, folder)
    stored = spark.read.schema(encoded.schema).parquet(folder)
    decoded = stored.select(
        "profile_id",
        F.try_element_at(parse_users(payload_text(F.col("value")), USER), F.lit(1)).alias("back"),
    )
    original = profiles.select("profile_id", rec.user_struct().alias("orig"))
    joined = original.join(decoded, "profile_id", "left")
    return joined.select("profile_id", F.explode(rec.changed_leaves("orig", "back")).alias("field"))


def run_publish_api_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Producer: each successful response (status 200, non-empty
    ``results`` array) becomes one message holding its results array, appended
    to a message folder.  Error and malformed responses are skipped."""
    folder = os.path.join(session.run_dir(spark, "producer"), "messages")
    publish_messages(dec.responses_as_feed(_responses(spark, data_dir)), folder)
    return spark.read.schema(MESSAGE).parquet(folder).select(
        F.col("message_id").alias("response_id"), "event_time", "value"
    )


def run_load_profiles_from_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unwrap stored responses into flat profile rows, one per user, and
    append them to a profile table."""
    users = dec.unwrap_envelope(_responses(spark, data_dir), keep=("fetched_at",))
    flat = users.select("response_id", "position", "fetched_at", *rec.flat_user_columns("user"))
    folder = os.path.join(session.run_dir(spark, "profile-load"), "profiles")
    append_parquet(flat, folder)
    return spark.read.schema(flat.schema).parquet(folder)


def run_upsert_profiles_by_login(spark: SparkSession, data_dir: str, batches: int = 4) -> DataFrame:
    """Maintain the current-profile table by merging the profiles in
    ``batches`` consecutive slices of fetch time, one after another; each
    merge writes a new version of the table, and the last version is
    returned."""
    profiles = _profiles(spark, data_dir).where(F.col("login.uuid").isNotNull())
    us = F.unix_micros("fetched_at")
    lo, hi = profiles.agg(F.min(us), F.max(us)).first()
    rows = profiles.select(
        F.col("login.uuid").alias("uuid"),
        "profile_id",
        "fetched_at",
        F.lit(1).cast("long").alias("versions"),
    )
    run = session.run_dir(spark, "current-profiles")
    current = None
    if lo is None:
        return rec.merge_current_profiles(None, rows)
    width = (hi - lo) // batches + 1
    for i in range(batches):
        first, last = (F.timestamp_micros(F.lit(lo + k * width)) for k in (i, i + 1))
        part = rows.where((F.col("fetched_at") >= first) & (F.col("fetched_at") < last))
        merged = rec.merge_current_profiles(current, part)
        path = os.path.join(run, f"version={i + 1}")
        merged.write.parquet(path)
        current = spark.read.schema(merged.schema).parquet(path)
    return current


def run_profile_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For repeated fetches of a person, the previous fetch and the leaves that changed."""
    return rec.profile_changes(_profiles(spark, data_dir))


# --- DuckDB statements restating the jobs above, used to check them -------


def _leaves_sql() -> list[str]:
    from ..schemas import USER_LEAVES

    return [path for path, _ in USER_LEAVES]


LOAD_PROFILES_FROM_RESPONSES_SQL = f"""
WITH r AS (SELECT DISTINCT ON (response_id) * FROM api_responses),
ok AS (
  SELECT response_id, fetched_at, body::JSON AS j FROM r
  WHERE http_status = 200 AND json_valid(body) AND json_type(body::JSON) = 'OBJECT'
    AND json_type(body::JSON, '$.results') = 'ARRAY'
),
els AS (
  SELECT response_id, fetched_at, unnest(json_extract(j, '$.results[*]')) AS u,
    generate_subscripts(json_extract(j, '$.results[*]'), 1) - 1 AS position
  FROM ok
)
SELECT response_id, CAST(position AS INTEGER) AS position, fetched_at,
    {user_leaf_columns("u")}
FROM els WHERE json_type(u) = 'OBJECT'
"""

UPSERT_PROFILES_BY_LOGIN_SQL = """
SELECT login.uuid AS uuid, arg_max(profile_id, (fetched_at, profile_id)) AS profile_id,
  max(fetched_at) AS fetched_at, count(*) AS versions
FROM profiles WHERE login.uuid IS NOT NULL GROUP BY login.uuid
"""


def _profile_changes_sql() -> str:
    flags = ", ".join(
        f"CASE WHEN a.{p} IS DISTINCT FROM b.{p} THEN '{p}' END" for p in _leaves_sql()
    )
    return f"""
WITH p AS (
  SELECT *, login.uuid AS person,
    lag(profile_id) OVER (PARTITION BY login.uuid ORDER BY fetched_at, profile_id) AS prev_id
  FROM profiles WHERE login.uuid IS NOT NULL
)
SELECT a.person AS uuid, a.profile_id, a.prev_id AS prev_profile_id,
  list_sort(list_filter([{flags}], lambda x: x IS NOT NULL)) AS changed_fields
FROM p a JOIN profiles b ON b.profile_id = a.prev_id
"""


PROFILE_CHANGES_SQL = _profile_changes_sql()

ROUND_TRIP_CHECK_SQL = "SELECT profile_id, 'none' AS field FROM profiles WHERE false"


def run_unwrap_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users of the successful stored API responses, one row per object of
    the ``results`` array, with the full user record as a struct."""
    return dec.unwrap_envelope(_responses(spark, data_dir), keep=("fetched_at",)).select(
        "response_id", "position", "fetched_at", "user"
    )
