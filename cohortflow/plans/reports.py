"""Batch jobs over the stored insights table: dashboard sheets, running and
moving totals, roll-ups, row checks, the sink, exports and span merges."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from .. import session
from ..operators import reports as rep
from ..operators.dedupe import dedupe_insights_table
from ..operators.insights import late_windows, window_insights
from ..sources.sinks import (
    append_insights,
    create_insights_table,
    export_delimited,
    read_delimited_insights,
)
from ..sources.tables import read_messages, scan_insights, table_path
from ..sources.versions import rewrite_table
from .feed import BACKFILL_MINUTE_INSIGHTS_SQL


def _insights(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return scan_insights(spark, table_path(data_dir, "minute_insights"))


def run_scan_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The insights table as stored."""
    return _insights(spark, data_dir)


def run_report_users_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard sheet: users per minute of the hour over the whole table."""
    return rep.users_by_minute(_insights(spark, data_dir))


def run_report_gender_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard sheet: female and male totals per minute of the hour."""
    return rep.gender_by_minute(_insights(spark, data_dir))


def run_report_age_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard sheet: summed mean ages per minute of the hour, with the weighted mean."""
    return rep.age_by_minute(_insights(spark, data_dir))


def run_report_reg_age_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard sheet: summed mean registration ages per minute of the hour, with the weighted mean."""
    return rep.reg_age_by_minute(_insights(spark, data_dir))


def run_running_user_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per stored timestamp with the running total."""
    return rep.running_user_total(_insights(spark, data_dir))


def run_moving_avg_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per stored timestamp with the 15-minute trailing average."""
    return rep.moving_avg_users(_insights(spark, data_dir), 15)


def run_rollup_insights_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored minute rows rolled up to hours with weighted means, repeats counted once."""
    return rep.rollup_hourly(_insights(spark, data_dir))


def run_insights_row_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored insights row and rule it breaks."""
    return rep.row_checks(_insights(spark, data_dir))


def _new_table(spark: SparkSession, job: str) -> str:
    run = session.run_dir(spark, job)
    name = f"minute_insights_{uuid.uuid4().hex[:8]}"
    return create_insights_table(
        spark, "cohortflow", name, os.path.join(run, "minute_insights"), os.path.join(run, "db")
    )


def _stored_insights(spark: SparkSession, data_dir: str, job: str) -> str:
    """A named table with the stored insights rows."""
    table = _new_table(spark, job)
    append_insights(_insights(spark, data_dir), table)
    return table


def remove_repeats(spark: SparkSession, table: str) -> None:
    """Rewrite an insights table without exact repeats."""
    rewrite_table(spark, table, dedupe_insights_table)


def run_dedupe_insights_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored insights into a table and rewrite it without exact repeats."""
    table = _stored_insights(spark, data_dir, "dedupe-insights")
    remove_repeats(spark, table)
    return spark.table(table)


def run_append_table_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create an insights table and append the stored rows to it."""
    table = _new_table(spark, "sink")
    append_insights(_insights(spark, data_dir), table)
    return spark.table(table)


def run_export_insights_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the insights table as tab-separated text and read it back."""
    folder = os.path.join(session.run_dir(spark, "export"), "minute_insights_tsv")
    export_delimited(_insights(spark, data_dir), folder)
    return read_delimited_insights(spark, folder)


def run_scan_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a tab-separated export of the insights table (written first from
    the stored table) with the declared schema."""
    return run_export_insights_delimited(spark, data_dir)


def merge_backfill(spark: SparkSession, messages: DataFrame, table: str) -> None:
    """Recompute insights from ``messages`` and put them in place of the rows of
    their span in an insights table.

    The recomputed rows are staged first, so the span bounds and the merge
    read a small table instead of recomputing it."""
    recomputed = session.materialize(window_insights(messages, 60))
    rewrite_table(spark, table, lambda rows: rep.replace_span(rows, recomputed))


def run_upsert_backfill_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored insights into a table and merge a backfill of the stored
    messages into it."""
    table = _stored_insights(spark, data_dir, "merge-insights")
    merge_backfill(spark, read_messages(spark, table_path(data_dir, "messages")), table)
    return spark.table(table)


def correct_late_windows(spark: SparkSession, messages: DataFrame, table: str) -> DataFrame:
    """Repair an insights table that a stream has written for ``messages``.

    The stream drops users that arrive after their window; here their windows
    are recomputed with all users, and replace or join the table's rows.  All
    other rows stay, and a second repair changes nothing.  Returns the
    corrected rows with the users that had been counted."""
    corrected = session.materialize(late_windows(messages))
    rows = corrected.drop("streamed_customers")
    rewrite_table(spark, table, lambda old: old.join(rows, "timestamp", "left_anti").unionByName(rows))
    return corrected


# --- DuckDB statements restating the jobs above, used to check them -------

_MINUTE = "CAST(minute(\"timestamp\" AT TIME ZONE 'UTC') AS INTEGER)"

SCAN_INSIGHTS_SQL = "SELECT * FROM minute_insights"

APPEND_TABLE_SINK_SQL = SCAN_INSIGHTS_SQL

EXPORT_INSIGHTS_DELIMITED_SQL = SCAN_INSIGHTS_SQL

SCAN_DELIMITED_SQL = SCAN_INSIGHTS_SQL

DEDUPE_INSIGHTS_TABLE_SQL = "SELECT DISTINCT * FROM minute_insights"

REPORT_USERS_BY_MINUTE_SQL = f"""
SELECT {_MINUTE} AS minute, CAST(sum("Number_of_customer") AS BIGINT) AS "Number_of_customer"
FROM minute_insights GROUP BY 1 ORDER BY 1
"""

REPORT_GENDER_BY_MINUTE_SQL = f"""
WITH s AS (
  SELECT {_MINUTE} AS minute, CAST(sum(number_of_female) AS BIGINT) AS f, CAST(sum(number_of_male) AS BIGINT) AS m
  FROM minute_insights GROUP BY 1
)
SELECT minute, 'number_of_female' AS measure, f AS value FROM s
UNION ALL
SELECT minute, 'number_of_male', m FROM s
ORDER BY minute, measure
"""


def _mean_by_minute_sql(col: str) -> str:
    return f"""
SELECT {_MINUTE} AS minute, sum({col}) AS {col},
  sum({col} * "Number_of_customer") FILTER (WHERE {col} IS NOT NULL)
    / nullif(sum("Number_of_customer") FILTER (WHERE {col} IS NOT NULL), 0) AS weighted_{col}
FROM minute_insights GROUP BY 1 ORDER BY 1
"""


REPORT_AGE_BY_MINUTE_SQL = _mean_by_minute_sql("avg_customer_age")
REPORT_REG_AGE_BY_MINUTE_SQL = _mean_by_minute_sql("avg_customer_registred_age")

RUNNING_USER_TOTAL_SQL = """
WITH t AS (SELECT "timestamp", sum("Number_of_customer") AS n FROM minute_insights GROUP BY 1)
SELECT "timestamp", CAST(n AS BIGINT) AS "Number_of_customer",
  CAST(sum(n) OVER (ORDER BY "timestamp") AS BIGINT) AS running_total
FROM t
"""

MOVING_AVG_USERS_SQL = """
WITH t AS (SELECT "timestamp", sum("Number_of_customer") AS n FROM minute_insights GROUP BY 1)
SELECT a."timestamp", CAST(a.n AS BIGINT) AS users,
  (SELECT sum(b.n) FROM t b WHERE b."timestamp" > a."timestamp" - INTERVAL 15 MINUTE
     AND b."timestamp" <= a."timestamp") / 15.0 AS avg_15m
FROM t a
"""

ROLLUP_INSIGHTS_HOURLY_SQL = """
WITH d AS (SELECT DISTINCT * FROM minute_insights),
h AS (SELECT *, ((epoch_us("timestamp") + 3599999999) // 3600000000) * 3600 AS end_s FROM d)
SELECT to_timestamp(end_s) AS "timestamp",
  CAST(sum("Number_of_customer") AS BIGINT) AS "Number_of_customer",
  CAST(sum(number_of_male) AS BIGINT) AS number_of_male,
  CAST(sum(number_of_female) AS BIGINT) AS number_of_female,
  sum(avg_customer_age * "Number_of_customer") FILTER (WHERE avg_customer_age IS NOT NULL)
    / nullif(sum("Number_of_customer") FILTER (WHERE avg_customer_age IS NOT NULL), 0) AS avg_customer_age,
  sum(avg_customer_registred_age * "Number_of_customer") FILTER (WHERE avg_customer_registred_age IS NOT NULL)
    / nullif(sum("Number_of_customer") FILTER (WHERE avg_customer_registred_age IS NOT NULL), 0)
    AS avg_customer_registred_age
FROM h GROUP BY end_s
"""

INSIGHTS_ROW_CHECKS_SQL = """
WITH r AS (SELECT * FROM minute_insights),
checks AS (
  SELECT *, 'null_field' AS "check" FROM r
  WHERE "timestamp" IS NULL OR "Number_of_customer" IS NULL OR number_of_male IS NULL
    OR number_of_female IS NULL OR avg_customer_age IS NULL OR avg_customer_registred_age IS NULL
  UNION ALL
  SELECT *, 'split_mismatch' FROM r WHERE number_of_male + number_of_female <> "Number_of_customer"
  UNION ALL
  SELECT *, 'bad_count' FROM r WHERE "Number_of_customer" < 1 OR number_of_male < 0 OR number_of_female < 0
  UNION ALL
  SELECT *, 'not_minute_aligned' FROM r WHERE epoch_us("timestamp") % 60000000 <> 0
  UNION ALL
  SELECT *, 'age_out_of_range' FROM r
  WHERE avg_customer_age < 0 OR avg_customer_age > 150
     OR avg_customer_registred_age < 0 OR avg_customer_registred_age > 150
),
groups AS (
  SELECT "timestamp", "Number_of_customer", number_of_male, number_of_female, avg_customer_age,
    avg_customer_registred_age, count(*) AS k
  FROM r GROUP BY ALL
)
SELECT * FROM checks
UNION ALL
SELECT "timestamp", "Number_of_customer", number_of_male, number_of_female, avg_customer_age,
  avg_customer_registred_age, 'exact_repeat'
FROM groups, range(1, k) AS t(i) WHERE k > 1
"""

UPSERT_BACKFILL_INSIGHTS_SQL = f"""
WITH re AS ({BACKFILL_MINUTE_INSIGHTS_SQL}),
b AS (SELECT min("timestamp") AS lo, max("timestamp") AS hi FROM re),
kept AS (
  SELECT DISTINCT m.* FROM minute_insights m, b
  WHERE b.lo IS NULL OR NOT (m."timestamp" >= b.lo AND m."timestamp" <= b.hi)
)
SELECT * FROM kept
UNION ALL
SELECT * FROM re
"""
