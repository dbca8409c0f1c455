"""Delete one person from stored messages, API responses and profiles."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.payload import parse_users, payload_text
from .decode import STRICT_JSON, element_types, results_array, valid_envelope

LOGIN = T.StructType([T.StructField("login", T.StructType([T.StructField("uuid", T.StringType())]))])
SPACE = " \t\r\n"
# Logins that JSON text holds as they are, or with escaped characters; others,
# such as numbers, may be written in several ways.
PLAIN = re.compile(r"(?=.*[A-DF-Za-df-z])[A-Za-z0-9_-]+")


def _after(text: str, at: int, skipped: str = SPACE) -> int:
    while at < len(text) and text[at] in skipped:
        at += 1
    return at


def _elements(text: str, at: int) -> Iterator[tuple[int, int, object]]:
    """Start, end and value of each element of the JSON array at ``at``."""
    at = _after(text, at + 1)
    while text[at] != "]":
        value, end = json.JSONDecoder(strict=False).raw_decode(text, at)
        yield at, end, value
        at = _after(text, end, SPACE + ",")


def _results_at(text: str) -> int:
    """Where the last ``results`` member of a JSON object begins."""
    at, found = _after(text, _after(text, 0) + 1), -1
    while text[at] != "}":
        name, end = json.JSONDecoder(strict=False).raw_decode(text, at)
        start = _after(text, end, SPACE + ":")
        found = start if name == "results" else found
        at = _after(text, json.JSONDecoder(strict=False).raw_decode(text, start)[1], SPACE + ",")
    return found


def cut_user(text: str, uuid: str) -> str:
    """The JSON text of an array of users, or of an object with such ``results``,
    without the users of that login; every other character stays."""
    begin = _after(text, 0)
    array = begin if text[begin] == "[" else _results_at(text)
    elements = list(_elements(text, array))
    kept = [e for e in elements if not _is_user(e[2], uuid)]
    return text[: elements[0][0]] + ",".join(text[a:b] for a, b, _ in kept) + text[elements[-1][1] :]


def _is_user(value: object, uuid: str) -> bool:
    login = value.get("login") if isinstance(value, dict) else None
    return isinstance(login, dict) and login.get("uuid") == uuid


def _cut(text: Column, uuid: str) -> Column:
    @F.pandas_udf("string")
    def cut(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: cut_user(t, uuid))

    return cut(text)


def _may_hold(text: Column, named: Column, uuid: str) -> Column:
    """Whether JSON text can have the login in it at all.  Few texts do, and
    only those need to be parsed."""
    if not PLAIN.fullmatch(uuid):
        return F.lit(True)
    return named | text.cast("string").rlike(r"\\u00[2-7]")


def _marked(rows: DataFrame, users: Column, raw: Column, uuid: str, other: Column | None = None) -> DataFrame:
    """Rows with the person's users (``_removed``), those of others (``_left``)
    and whether the row holds the person at all (``_affected``)."""
    own = F.size(F.filter("_users", lambda u: F.coalesce(u["login"]["uuid"] == uuid, F.lit(False))))
    rows = rows.withColumn("_users", users)
    rows = rows.withColumn("_removed", F.when(F.col("_users").isNull(), 0).otherwise(own))
    everyone = F.size(F.filter("_users", lambda u: u.isNotNull()))
    rows = rows.withColumn("_left", F.when(F.col("_users").isNull(), 0).otherwise(everyone - F.col("_removed")))
    named = F.coalesce(F.col("_users").isNull() & raw, F.lit(False))
    affected = (F.col("_removed") > 0) | named
    if other is not None:
        affected = affected | F.coalesce(other, F.lit(False))
    return rows.withColumn("_affected", affected).drop("_users")


def mark_messages(messages: DataFrame, uuid: str) -> DataFrame:
    """Messages of the person, by a user, the ordering key or, if the payload
    can't be decoded, by its bytes."""
    users = parse_users(payload_text(F.col("value")), LOGIN)
    named = F.col("value").contains(F.lit(uuid.encode()))
    ordered = F.col("ordering_key") == uuid
    return _marked(messages, F.when(ordered | _may_hold(F.col("value"), named, uuid), users), named, uuid, ordered)


def mark_responses(responses: DataFrame, uuid: str) -> DataFrame:
    """Responses with a user of the person; bodies without results by their text."""
    body = F.col("body")
    entries = F.arrays_zip(results_array(body).alias("element"), element_types(body).alias("type"))

    def user(entry: Column) -> Column:
        is_object = F.coalesce(entry["type"], F.lit("OBJECT")).startswith("OBJECT") & entry["element"].startswith("{")
        return F.when(is_object, F.from_json(entry["element"], LOGIN, STRICT_JSON))

    users = F.when(valid_envelope(F.lit(200), body), F.transform(entries, user))
    named = body.contains(uuid)
    return _marked(responses, F.when(_may_hold(body, named, uuid), users), named, uuid)


def mark_profiles(profiles: DataFrame, uuid: str) -> DataFrame:
    return _marked(profiles, F.array(F.struct(F.struct("login.uuid").alias("login"))), F.lit(False), uuid)


def without_person(marked: DataFrame, columns: list[str], uuid: str) -> DataFrame:
    """Marked rows after the deletion.  Rows that hold nobody else go, and users
    of the person are cut out of the others."""
    rest = marked.where("NOT _affected").select(columns)
    shared = marked.where("_affected AND _left > 0")
    if "ordering_key" in columns:
        shared = shared.withColumn("ordering_key", F.when(F.col("ordering_key") != uuid, F.col("ordering_key")))
    for name, text in (("value", F.col("value").cast("string")), ("body", F.col("body"))):
        if name in columns:
            edited = shared.where("_removed > 0").withColumn(name, _cut(text, uuid).cast(marked.schema[name].dataType))
            shared = shared.where("_removed = 0").unionByName(edited)
    return rest.unionByName(shared.select(columns))


def affected_records(marked: DataFrame, source: str) -> DataFrame:
    """The log of a deletion: one row per record that holds the person."""
    return marked.where("_affected").select(
        F.lit(source).alias("source"),
        F.col(marked.columns[0]).alias("record_id"),
        F.col("_removed").cast("long").alias("users_removed"),
        (F.col("_left") == 0).alias("deleted"),
    ).dropDuplicates(["source", "record_id"])
