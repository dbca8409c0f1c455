"""Writers: the insights table, message folders, flat tables and the
tab-separated export.

All writes append or create new folders; nothing here deletes data.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ..schemas import INSIGHTS, INSIGHTS_COLUMNS, MESSAGE

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")

# Timestamps in exports: ISO-8601 with microseconds and the UTC offset.
EXPORT_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def _check_name(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return name


def _ddl(schema) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_table(
    spark: SparkSession, database: str, table: str, schema: StructType, location: str, database_location: str | None = None
) -> str:
    """Create the database and a Parquet table at ``location`` if missing;
    returns the qualified table name."""
    db, tb = _check_name(database), _check_name(table)
    where = f" LOCATION '{database_location}'" if database_location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`{where}")
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{db}`.`{tb}` ({_ddl(schema)}) USING parquet LOCATION '{location}'")
    return f"`{db}`.`{tb}`"


def create_insights_table(
    spark: SparkSession, database: str, table: str, location: str, database_location: str | None = None
) -> str:
    """Create the insights table if missing, with its six fixed columns, names
    kept exactly (capital ``N``, spelling ``registred``)."""
    return create_table(spark, database, table, INSIGHTS, location, database_location)


def append_insights(df: DataFrame, table: str) -> None:
    """Append rows to the insights table.  The append has no key: rows are
    never updated or removed, and appending the same rows twice stores them
    twice."""
    df.select(*INSIGHTS_COLUMNS).write.mode("append").insertInto(table)


def publish_messages(df: DataFrame, folder: str) -> None:
    """Append a table of messages to a message folder read by streams."""
    df.select(*[f.name for f in MESSAGE.fields]).write.mode("append").parquet(folder)


def append_parquet(df: DataFrame, folder: str) -> None:
    df.write.mode("append").parquet(folder)


def export_delimited(df: DataFrame, folder: str) -> None:
    """Write the insights table as tab-separated text with a header.

    Nulls are empty fields, timestamps ISO-8601 in UTC, doubles in Java's
    shortest round-trip form, so reading back restores every value."""
    (
        df.select(*INSIGHTS_COLUMNS)
        .write.mode("errorifexists")
        .option("sep", "\t")
        .option("header", "true")
        .option("nullValue", "")
        .option("timestampFormat", EXPORT_TIMESTAMP_FORMAT)
        .csv(folder)
    )


def read_delimited_insights(spark: SparkSession, folder: str) -> DataFrame:
    """Read a tab-separated export of the insights table with the declared
    six-column schema (no inference)."""
    return (
        spark.read.schema(INSIGHTS)
        .option("sep", "\t")
        .option("header", "true")
        .option("nullValue", "")
        .option("timestampFormat", EXPORT_TIMESTAMP_FORMAT)
        .option("mode", "FAILFAST")
        .csv(folder)
    )
