"""Messages without personal data, from which the insights stay the same."""

from __future__ import annotations

import hmac

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.payload import user_ok
from ..schemas import MESSAGE, NARROW_USER
from .decode import parse_messages
from .dedupe import one_row_per


def pseudonyms(texts: Column, key: bytes) -> Column:
    """A pseudonym for each text of an array: its HMAC-SHA-256 under ``key``.

    Worked out in Python, since a key in a built-in expression would show in
    plans and event logs.
    """

    @F.pandas_udf(T.ArrayType(T.StringType()))
    def replace(arrays: pd.Series) -> pd.Series:
        return arrays.map(lambda a: [None if t is None else hmac.digest(key, t.encode(), "sha256").hex() for t in a])

    return replace(texts)


def _as_delivered(user: Column, login: Column) -> Column:
    """The fields that the insights read, nested as in a payload."""
    return F.struct(
        user["gender"].alias("gender"),
        F.struct(user["location"]["country"].alias("country")).alias("location"),
        F.struct(login.alias("uuid")).alias("login"),
        F.struct(user["dob"]["age"].alias("age")).alias("dob"),
        F.struct(user["registered"]["age"].alias("age")).alias("registered"),
    )


def pseudonymise(messages: DataFrame, key: bytes) -> DataFrame:
    """Each distinct message with an accepted user, as a message that holds
    only such users, with pseudonyms for logins and ordering keys.

    Equal texts have equal pseudonyms under one key, in any feed.  Messages
    without an accepted user are left out, since their text may be anything.
    """
    parsed = parse_messages(messages, NARROW_USER, ["publish_time", "ordering_key"])
    accepted = F.filter("users", lambda u: u.isNotNull() & user_ok(u))
    narrow = parsed.withColumn("users", F.when(F.col("reason").isNull(), accepted)).drop("reason")
    rows = one_row_per(narrow, ["message_id"]).where(F.size("users") > 0)
    # The ordering key comes first, then one login for each user.
    texts = F.concat(F.array("ordering_key"), F.transform("users", lambda u: u["login"]["uuid"]))
    rows = rows.withColumn("names", pseudonyms(texts, key))
    users = F.transform("users", lambda u, i: _as_delivered(u, F.get("names", i + 1)))
    value = F.encode(F.to_json(users, {"ignoreNullFields": "false"}), "UTF-8")
    return rows.withColumn("ordering_key", F.get("names", F.lit(0))).withColumn("value", value).select(*MESSAGE.names)
