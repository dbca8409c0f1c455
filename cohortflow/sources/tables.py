"""Readers of the stored tables, always with their declared schemas.

Reading with a declared schema skips inference and fixes column types; the
Parquet scan still prunes columns and pushes filters down, because every
reader returns a plain ``spark.read`` relation.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..schemas import API_RESPONSE, INSIGHTS, MESSAGE, PROFILE


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Stored broker messages (a bounded replay of the feed)."""
    return spark.read.schema(MESSAGE).parquet(path)


def read_api_responses(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(API_RESPONSE).parquet(path)


def read_profiles(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PROFILE).parquet(path)


def scan_insights(spark: SparkSession, path: str) -> DataFrame:
    """The insights table as stored: repeats, nulls and conflicting rows stay."""
    return spark.read.schema(INSIGHTS).parquet(path)
