"""Jobs about people: audiences, predictions and copies without personal data."""

from __future__ import annotations

import datetime as dt
import os
import secrets
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session
from ..operators import returning
from ..operators.decode import accepted_users
from ..operators.pseudonyms import pseudonymise
from ..operators.visits import engagement_by_audience
from ..sources.sinks import publish_messages
from ..sources.tables import read_messages, table_path
from .feed_sql import ACCEPTED_USERS_CTE


def _app_users(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return accepted_users(read_messages(spark, table_path(data_dir, "app_messages")))


def run_engagement_by_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which audiences of the app visit it most, stay longest and come back."""
    return engagement_by_audience(_app_users(spark, data_dir))


def predict_returning_people(users: DataFrame, model_path: str, at: dt.datetime | None = None) -> DataFrame:
    """Learn who returns within a day, store the model in the new folder
    ``model_path`` and score everyone who appeared before ``at``.

    ``at`` is a day before the last appearance if it isn't given.  Later runs
    can load the model from its folder and score with it.
    """
    seen = session.materialize(users.where("uuid IS NOT NULL").select("uuid", "event_time"))
    if at is None:
        last = seen.agg(F.unix_micros(F.max("event_time"))).first()[0] or 0
        at = dt.datetime.fromtimestamp(0, dt.timezone.utc) + dt.timedelta(microseconds=last) - returning.AHEAD
    returning.fit_returning(seen, at).write().save(model_path)
    return returning.score_returning(seen, at, PipelineModel.load(model_path))


def run_predict_returning_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who of the app's users comes back on the last day of its feed."""
    users = _app_users(spark, data_dir)
    return predict_returning_people(users, os.path.join(session.run_dir(spark, "returning-people"), "model"))


def pseudonymise_feeds(feeds: dict[str, DataFrame], folder: str, key: bytes) -> dict[str, str]:
    """Write a copy without personal data of each named feed to its own message
    folder below ``folder``, which streams can read; returns the folders.

    Keep the ``key`` secret: it ties logins to pseudonyms.  Copies made with
    one key agree in their pseudonyms, whenever they are made.
    """
    copies = {name: os.path.join(folder, name) for name in feeds}
    for name, messages in feeds.items():
        session.prepare(messages.sparkSession)
        publish_messages(pseudonymise(messages, key), copies[name])
    return copies


def run_pseudonymise_feeds(spark: SparkSession, data_dir: str, key: bytes | None = None) -> DataFrame:
    """Copies of the broker feed and the app feed for analysts; with a new,
    random key if none is given, so that nobody can tie them to logins."""
    feeds = {name: read_messages(spark, table_path(data_dir, name)) for name in ("messages", "app_messages")}
    copies = pseudonymise_feeds(feeds, session.run_dir(spark, "pseudonyms"), key or secrets.token_bytes(32))
    return reduce(DataFrame.unionByName, [
        read_messages(spark, path).select(F.lit(name).alias("source"), "*") for name, path in copies.items()
    ])


ENGAGEMENT_BY_AUDIENCE_SQL = f"""
WITH messages AS (SELECT * FROM app_messages), {ACCEPTED_USERS_CTE},
breaks AS (
  SELECT *, epoch_us(event_time) - epoch_us(lag(event_time) OVER (PARTITION BY uuid ORDER BY event_time)) AS pause
  FROM users WHERE uuid IS NOT NULL
),
numbered AS (
  SELECT *, count(*) FILTER (pause IS NULL OR pause >= 1800000000)
    OVER (PARTITION BY uuid ORDER BY event_time RANGE UNBOUNDED PRECEDING) AS visit
  FROM breaks
),
visits AS (
  SELECT uuid, count(*) AS appearances, (epoch_us(max(event_time)) - epoch_us(min(event_time))) / 1e6 AS seconds
  FROM numbered GROUP BY uuid, visit
),
stays AS (SELECT uuid, count(*) AS visits, sum(appearances) AS appearances, sum(seconds) AS seconds FROM visits GROUP BY uuid),
days AS (SELECT uuid, count(DISTINCT CAST(event_time AT TIME ZONE 'UTC' AS DATE)) AS days FROM numbered GROUP BY uuid),
latest AS (
  SELECT DISTINCT ON (uuid) uuid, country, gender, CAST(floor(age / 10) * 10 AS BIGINT) AS age_band
  FROM numbered ORDER BY uuid, event_time DESC, message_id DESC, position DESC
)
SELECT country, gender, age_band, count(*) AS people, CAST(sum(visits) AS BIGINT) AS visits,
  CAST(sum(appearances) AS BIGINT) AS appearances, sum(seconds) / sum(visits) AS avg_visit_seconds,
  count(*) FILTER (days >= 2) AS returning_people
FROM latest JOIN stays USING (uuid) JOIN days USING (uuid) GROUP BY country, gender, age_band
"""
