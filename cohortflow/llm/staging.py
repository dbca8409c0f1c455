"""Helpers for jobs that read an intermediate result more than once."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import shared_dir

# A table of at most this many narrow rows (an id, a hash, a number or two)
# may be copied to every executor: about 100 MB.
BROADCAST_ROWS = 2_000_000


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and read it back.

    Cuts the lineage: later steps, and retries after the loss of an
    executor, read the files.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark).rstrip('/')}/corpus/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def copied_if_small(staged: DataFrame) -> DataFrame:
    """Mark a staged table for a broadcast join if its counted rows are within
    ``BROADCAST_ROWS``; a larger one is joined by a shuffle."""
    return F.broadcast(staged) if staged.count() <= BROADCAST_ROWS else staged


def row_key(docs: DataFrame, doc_id: str, text: str) -> Column:
    """What tells a row from others: its id and a hash of its text, so that
    different texts stay apart even if they share an id."""
    return F.struct(docs[doc_id].alias("id"), F.xxhash64(docs[text]).alias("text"))


def without(docs: DataFrame, key: Column, dropped: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose ``key`` isn't in the one column of ``dropped``."""
    dropped = copied_if_small(stage(dropped.toDF("key").distinct(), "dropped"))
    return docs.join(dropped, key == dropped["key"], "left_anti")
