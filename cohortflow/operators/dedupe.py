"""Removing copies: redelivered messages and reprocessed insights rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def one_row_per(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key, for inputs whose rows sharing a key are copies.

    Planned as an aggregate on the key, so copies are combined map-side
    before the shuffle and a hot key never piles up in one task.
    """
    return df.dropDuplicates(list(keys))


def dedupe_messages(messages: DataFrame) -> DataFrame:
    """One row per message id, all columns unchanged; broken payloads stay,
    since validation is a later step.  Running it twice changes nothing."""
    return one_row_per(messages, ["message_id"])


def dedupe_insights_table(insights: DataFrame) -> DataFrame:
    """Each distinct insights row once; nulls equal nulls.  Rows that share a
    timestamp but differ elsewhere all stay, since none is known to be right."""
    return insights.dropDuplicates()
