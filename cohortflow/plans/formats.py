"""Jobs for producers' formats: what they send, and repair after a fault."""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session
from ..operators.decode import reject_invalid
from ..operators.insights import window_insights
from ..operators.recovery import insights_with_text_ages, mark_recoverable, recovered_windows
from ..operators.structure import daily_structure, structure_changes
from ..schemas import REJECT
from ..sources.sinks import append_insights, create_insights_table, create_table
from ..sources.tables import read_api_responses, read_messages, table_path
from ..sources.versions import rewrite_table
from .feed_sql import DECODED_USERS_CTE

# Reader, record id, time and content of each source of JSON records.
JSON_SOURCES = {
    "messages": (read_messages, "message_id", "publish_time", "value"),
    "app_messages": (read_messages, "message_id", "publish_time", "value"),
    "api_responses": (read_api_responses, "response_id", "fetched_at", "body"),
}


def run_payload_schema_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which members and JSON types the producers send each day, and which of
    them are new: a change of format shows before it breaks the insights."""
    session.prepare(spark)
    found = [
        daily_structure(read(spark, table_path(data_dir, source)), *columns).withColumn("source", F.lit(source))
        for source, (read, *columns) in JSON_SOURCES.items()
    ]
    return structure_changes(session.materialize(reduce(DataFrame.unionByName, found)))


def recover_rejected_users(spark: SparkSession, messages: DataFrame, quarantine: str, insights: str) -> DataFrame:
    """Count users of the ``quarantine`` table whose ages were sent as text.

    Their windows are recomputed from ``messages`` and replace or join the
    rows of the ``insights`` table; then the users leave the quarantine.
    Returns the corrected rows with ``recovered_customers``.  A run that stops
    between the two tables can be repeated, and a run after it finds nothing.
    """
    session.prepare(spark)
    windows = session.materialize(recovered_windows(spark.table(quarantine)))
    corrected = session.materialize(windows.join(insights_with_text_ages(messages, windows), "timestamp"))
    if not corrected.isEmpty():
        rows = corrected.drop("recovered_customers")
        rewrite_table(spark, insights, lambda old: old.join(rows, "timestamp", "left_anti").unionByName(rows))
        rewrite_table(spark, quarantine, lambda old: mark_recoverable(old).where("not recoverable"))
    return corrected


def load_app_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str, str]:
    """The app's messages, and new tables with their rejects and insights."""
    session.prepare(spark)
    messages = read_messages(spark, table_path(data_dir, "app_messages"))
    run, name = session.run_dir(spark, "app-tables"), uuid.uuid4().hex[:8]
    places = os.path.join(run, "quarantine"), os.path.join(run, "insights")
    quarantine = create_table(spark, "cohortflow", f"quarantine_{name}", REJECT, places[0], os.path.join(run, "db"))
    insights = create_insights_table(spark, "cohortflow", f"insights_{name}", places[1])
    reject_invalid(messages).select(*REJECT.names).write.insertInto(quarantine)
    append_insights(window_insights(messages), insights)
    return messages, quarantine, insights


def run_recover_rejected_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the app's users whose ages came as text, and correct the
    insights of their windows."""
    return recover_rejected_users(spark, *load_app_tables(spark, data_dir))


def _structure_sql(source: str, record_id: str, time: str, text: str) -> str:
    return f"""
  SELECT DISTINCT '{source}' AS source, {record_id} AS id, CAST({time} AT TIME ZONE 'UTC' AS DATE) AS day,
    replace(regexp_replace(j.fullkey, '\\[[0-9]+\\]', '[]', 'g'), '"', '') AS path,
    CASE WHEN j.type IN ('BIGINT', 'UBIGINT') THEN 'integer' WHEN j.type = 'DOUBLE' THEN 'number'
      WHEN j.type = 'VARCHAR' THEN 'string' ELSE lower(j.type) END AS type
  FROM (SELECT *, CASE WHEN json_valid({text}) THEN {text} END AS t FROM {source}), json_tree(t::JSON) j
  WHERE t IS NOT NULL"""


PAYLOAD_SCHEMA_CHANGES_SQL = f"""
WITH found AS ({" UNION ALL ".join([
    _structure_sql("messages", "message_id", "publish_time", "try(decode(value))"),
    _structure_sql("app_messages", "message_id", "publish_time", "try(decode(value))"),
    _structure_sql("api_responses", "response_id", "fetched_at", "body"),
])}
),
days AS (SELECT source, day, count(DISTINCT id) AS total FROM found GROUP BY source, day),
counted AS (SELECT source, day, path, type, count(*) AS records FROM found GROUP BY ALL)
SELECT source, day, path, type, records, records / total AS share,
  day = min(day) OVER (PARTITION BY source, path, type) AS is_new
FROM counted JOIN days USING (source, day)
"""

_AGES = {"age": "$.dob.age", "reg_age": "$.registered.age"}


def _age_sql(path: str) -> str:
    return f"""CASE WHEN json_type(u, '{path}') IN ('BIGINT', 'UBIGINT')
      OR json_type(u, '{path}') = 'VARCHAR' AND regexp_full_match(json_extract_string(u, '{path}'), '[0-9]{{1,3}}')
    THEN CAST(json_extract_string(u, '{path}') AS BIGINT) END"""


RECOVER_REJECTED_USERS_SQL = f"""
WITH messages AS (SELECT * FROM app_messages), {DECODED_USERS_CTE},
users AS (
  SELECT (epoch_us(event_time) // 60000000 + 1) * 60 AS end_s, ages_ok, json_extract_string(u, '$.gender') AS gender,
    {", ".join(f"{_age_sql(path)} AS {name}" for name, path in _AGES.items())}
  FROM decoded WHERE reason IS NULL
)
SELECT to_timestamp(end_s) AS "timestamp", count(*) FILTER (NOT ages_ok) AS recovered_customers,
  count(*) AS "Number_of_customer", count(*) FILTER (gender = 'male') AS number_of_male,
  count(*) - count(*) FILTER (gender = 'male') AS number_of_female,
  avg(age) AS avg_customer_age, avg(reg_age) AS avg_customer_registred_age
FROM users WHERE age IS NOT NULL AND reg_age IS NOT NULL
GROUP BY end_s HAVING count(*) FILTER (NOT ages_ok) > 0
"""
