"""Deletion of one person from all stored tables."""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session
from ..operators import erasure
from ..schemas import API_RESPONSE, MESSAGE, PROFILE
from ..sources.sinks import create_table
from ..sources.tables import table_path
from ..sources.versions import rewrite_table

# How the person is found in each source, and the columns that it has.
SOURCES = {
    "messages": (erasure.mark_messages, MESSAGE),
    "app_messages": (erasure.mark_messages, MESSAGE),
    "api_responses": (erasure.mark_responses, API_RESPONSE),
    "profiles": (erasure.mark_profiles, PROFILE),
}


def most_frequent_person(profiles: DataFrame) -> str | None:
    """The login of most profiles, and of several the smallest: a test account."""
    people = profiles.where("login.uuid IS NOT NULL").groupBy(F.col("login.uuid").alias("uuid")).count()
    first = people.orderBy(F.desc("count"), "uuid").first()
    return first and first["uuid"]


def erase_person(spark: SparkSession, tables: dict[str, str], person: str) -> DataFrame:
    """Delete the person with the login ``person`` from named tables.

    ``tables`` gives the table of each source in ``SOURCES``.  Records that
    hold nobody else go, and other records lose only the person's users;
    records without the person stay as they are.  Returns the log: ``source``,
    ``record_id``, ``users_removed`` and ``deleted`` for each record changed.
    A second deletion finds nothing.  Old versions of the tables still hold the
    person until their owner removes them.
    """
    session.prepare(spark)
    log = []
    for source, table in tables.items():
        mark, schema = SOURCES[source]
        log.append(session.materialize(erasure.affected_records(mark(spark.table(table), person), source)))
        if not log[-1].isEmpty():
            rewrite_table(spark, table, lambda rows: erasure.without_person(mark(rows, person), schema.names, person))
    return reduce(DataFrame.unionByName, log)


def load_tables(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Named tables with the stored feeds, responses and profiles."""
    session.prepare(spark)
    run, tables = session.run_dir(spark, "stored-people"), {}
    for source, (_, schema) in SOURCES.items():
        name = f"{source}_{uuid.uuid4().hex[:8]}"
        tables[source] = create_table(spark, "cohortflow", name, schema, os.path.join(run, source), os.path.join(run, "db"))
        spark.read.schema(schema).parquet(table_path(data_dir, source)).write.insertInto(tables[source])
    return tables


def run_erase_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the test account from copies of all stored tables and log it."""
    tables = load_tables(spark, data_dir)
    return erase_person(spark, tables, most_frequent_person(spark.table(tables["profiles"])) or "")
