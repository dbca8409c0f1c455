"""From broker messages to user records, and back.

Every consumer of the feed follows the same rules:

* a message id counts once (redeliveries are identical copies),
* a message is rejected, with the first reason that applies, when its event
  time is null, its bytes are not UTF-8, it is not a JSON object or array of
  objects and nulls, or it holds no object,
* a user object is rejected when ``dob.age`` or ``registered.age`` is not a
  JSON integer; the other users of its message stay.

Payloads are parsed where they are read, against the narrowest schema the
caller needs, and copies are removed afterwards.  The shuffle that removes
copies then moves parsed fields instead of raw payload bytes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.payload import is_single_value, message_reason, parse_users, payload_text, user_ok
from ..schemas import NARROW_USER, USER, USER_LEAVES
from .dedupe import one_row_per

# The accepted-user columns read by the statistics, as paths in ``user``.
NARROW_FIELDS = {
    "gender": "user.gender",
    "age": "user.dob.age",
    "reg_age": "user.registered.age",
    "country": "user.location.country",
    "uuid": "user.login.uuid",
}


def parse_messages(
    messages: DataFrame,
    user_schema: T.StructType = USER,
    keep: Sequence[str] = (),
) -> DataFrame:
    """One row per delivered message: ``message_id``, ``event_time``, the
    ``keep`` columns, the message-level ``reason`` (null when usable) and the
    parsed ``users`` array (null when the payload is not decodable)."""
    text = payload_text(F.col("value"))
    read = ["message_id", "event_time", *keep] + ([] if "value" in keep else ["value"])
    return (
        messages.select(*read)
        .withColumn("_text", text)
        .withColumn("users", parse_users(F.col("_text"), user_schema))
        .select(
            "message_id",
            "event_time",
            *keep,
            message_reason(F.col("event_time"), F.col("value"), F.col("_text"), F.col("users")).alias(
                "reason"
            ),
            "users",
        )
    )


def decode_messages(
    messages: DataFrame,
    user_schema: T.StructType = USER,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Users of the feed: one row per object in a decodable payload of each
    distinct message, whatever its event time.

    Columns: ``message_id``, ``position`` (0-based index in the payload
    array), ``event_time``, the ``keep`` columns and ``user`` (a struct of
    ``user_schema``).

    Copies are removed per message, before the users are exploded: with the
    whole record in every row, keying the removal by message id is cheaper
    than hashing whole records.  Filters come after the removal, on
    aggregated or generated columns, so none is pushed under the parse.
    """
    distinct = one_row_per(parse_messages(messages, user_schema, keep).drop("reason"), ["message_id"])
    return (
        distinct.select("message_id", "event_time", *keep, F.posexplode("users").alias("position", "user"))
        .where(F.col("user").isNotNull())
        .select("message_id", F.col("position").cast("int").alias("position"), "event_time", *keep, "user")
    )


def accepted_users(
    messages: DataFrame,
    keep: Sequence[str] = (),
    user_schema: T.StructType = NARROW_USER,
    fields: dict[str, str] | None = None,
) -> DataFrame:
    """Users that the statistics count: distinct messages with an event time
    and a decodable payload, users whose two ages are JSON integers.

    Columns: ``message_id``, ``position`` (index in the payload array),
    ``event_time``, the ``keep`` columns and ``gender``, ``age``,
    ``reg_age``, ``country``, ``uuid`` (or the given ``fields``).

    Rejected messages explode to a null user (their array is nulled inside
    an outer generator), so every filter applies to generated columns and
    none can be pushed under the JSON parse; an inner generator would make
    the optimizer infer a non-empty-array filter and push it there.  Copies are removed by ``distinct`` on
    the narrow user rows: a hash aggregate combined map-side.
    """
    fields = NARROW_FIELDS if fields is None else fields
    timed = messages.where(F.col("event_time").isNotNull())
    parsed = parse_messages(timed, user_schema, keep)
    usable = F.when(F.col("reason").isNull(), F.col("users"))
    exploded = parsed.select(
        "message_id", "event_time", *keep, F.posexplode_outer(usable).alias("position", "user")
    ).where(F.col("user").isNotNull() & user_ok(F.col("user")))
    rows = exploded.select(
        "message_id",
        F.col("position").cast("int").alias("position"),
        "event_time",
        *keep,
        *[F.col(c).alias(n) for n, c in fields.items()],
    )
    return identical_rows_once(rows)


def identical_rows_once(rows: DataFrame) -> DataFrame:
    """Each distinct row once, as a hash aggregate keyed by the columns in
    their given order (a stable plan, so a job that reads the result twice
    can reuse the shuffle)."""
    return rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies")).drop("_copies")


def user_sums(users: Column, usable: Column) -> list[Column]:
    """Per message: accepted users ``n``, males ``n_male`` and the age sums
    ``sum_age`` and ``sum_reg_age`` (all zero for an unusable message).  Ages
    add up as doubles: any JSON integer is an age, and two of them may exceed
    a long."""
    ok = F.filter(users, lambda u: u.isNotNull() & user_ok(u))
    zero, none = F.lit(0).cast("long"), F.lit(0.0)
    male = F.filter(ok, lambda u: F.coalesce(u["gender"] == "male", F.lit(False)))
    return [
        F.when(usable, F.size(ok)).otherwise(zero).cast("long").alias("n"),
        F.when(usable, F.size(male)).otherwise(zero).cast("long").alias("n_male"),
        F.when(usable, F.aggregate(ok, none, lambda acc, u: acc + u["dob"]["age"])).otherwise(none).alias("sum_age"),
        F.when(usable, F.aggregate(ok, none, lambda acc, u: acc + u["registered"]["age"]))
        .otherwise(none)
        .alias("sum_reg_age"),
    ]


def message_stats(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Per distinct usable message, the sums the insights need: accepted
    users ``n``, males ``n_male``, and the age sums ``sum_age`` and
    ``sum_reg_age``.

    All columns are fixed-width numbers, so the copy removal and the window
    aggregation that follow both run as hash aggregates with map-side
    combining, and the payload never crosses a shuffle.
    """
    timed = messages.where(F.col("event_time").isNotNull())
    parsed = parse_messages(timed, NARROW_USER, keep)
    stats = parsed.select(
        "message_id", "event_time", *keep, *user_sums(F.col("users"), F.col("reason").isNull())
    )
    return one_row_per(stats, ["message_id"]).where(F.col("n") > 0)


def project_user_fields(messages: DataFrame) -> DataFrame:
    """The fields the insights read, for every decoded user (nothing filtered)."""
    users = decode_messages(messages, NARROW_USER)
    return users.select(
        "message_id",
        "position",
        "event_time",
        F.col("user.gender").alias("gender"),
        F.col("user.dob.age").alias("age"),
        F.col("user.registered.age").alias("reg_age"),
        F.col("user.location.country").alias("country"),
    )


def reject_invalid(messages: DataFrame) -> DataFrame:
    """Reject table: one row per unusable distinct message (position null)
    and one per user whose ages are not JSON integers.

    Rejects are classified where the messages are read and only the reject
    rows, a small share of the feed, are shuffled to remove copies.
    """
    rejects = classify_rejects(messages.select("message_id", "event_time", "value"))
    # Copies give identical reject rows; distinct keeps one, hash-based.
    return rejects.distinct()


def classify_rejects(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Reject rows of each delivered message (copies give equal rows).

    Each payload is parsed once; message-level and user-level rejects come
    out of the same pass through one ``explode``, which also drops the
    messages without a reject, so no filter on the parse result is needed.
    """
    parsed = parse_messages(messages, NARROW_USER, [*keep, "value"])
    return rejects_from_parsed(parsed, keep)


def reject_entries(reason: Column, users: Column) -> Column:
    """Array of (position, reject_reason) for one parsed message: one entry
    with a null position for a message-level reason, else one per user whose
    ages are not JSON integers (empty when nothing is rejected)."""
    bad_users = F.transform(
        F.filter(
            F.transform(users, lambda u, i: F.struct(i.alias("position"), u.alias("user"))),
            lambda e: e["user"].isNotNull() & ~user_ok(e["user"]),
        ),
        lambda e: F.struct(e["position"].alias("position"), F.lit("invalid_age").alias("reject_reason")),
    )
    return F.when(
        reason.isNotNull(),
        F.array(F.struct(F.lit(None).cast("int").alias("position"), reason.alias("reject_reason"))),
    ).otherwise(bad_users)


def rejects_from_parsed(parsed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Reject rows of messages parsed by :func:`parse_messages` (which must
    keep ``value``)."""
    entries = reject_entries(F.col("reason"), F.col("users"))
    exploded = parsed.select("message_id", "event_time", "value", *keep, F.explode_outer(entries).alias("r"))
    return exploded.where(F.col("r").isNotNull()).select(
        "message_id",
        F.col("r.position").cast("int").alias("position"),
        F.col("r.reject_reason").alias("reject_reason"),
        "event_time",
        "value",
        *keep,
    )


def stage_parsed(messages: DataFrame) -> DataFrame:
    """Parsed messages for jobs that need both the statistics and the
    rejects: the narrow user array, the reason, and the payload bytes only
    for messages with a reject (a small share), so that a staged copy is a
    fraction of the feed's size and the JSON is parsed once."""
    parsed = parse_messages(messages, NARROW_USER, ["value"])
    has_reject = F.size(reject_entries(F.col("reason"), F.col("users"))) > 0
    return parsed.select(
        "message_id", "event_time", "reason", "users", F.when(has_reject, F.col("value")).alias("value")
    )


def stats_from_parsed(parsed: DataFrame) -> DataFrame:
    """Per distinct usable message, the sums of :func:`message_stats`, from
    messages already parsed."""
    stats = parsed.where(F.col("event_time").isNotNull()).select(
        "message_id", "event_time", *user_sums(F.col("users"), F.col("reason").isNull())
    )
    return one_row_per(stats, ["message_id"]).where(F.col("n") > 0)


def leaf_columns(struct_col: str = "user") -> list[tuple[str, Column]]:
    """(dotted path, column) for each of the 34 user leaves of ``struct_col``."""
    return [(path, F.col(f"{struct_col}.{path}")) for path, _ in USER_LEAVES]


def encode_messages(profiles: DataFrame) -> DataFrame:
    """Each profile as a message: UTF-8 JSON of a one-element array holding
    the twelve user members, nulls written out."""
    user = F.struct(*[F.col(f.name) for f in USER.fields])
    value = F.encode(F.to_json(F.array(user), {"ignoreNullFields": "false"}), "UTF-8")
    return profiles.select("profile_id", F.col("fetched_at").alias("event_time"), value.alias("value"))


def valid_envelope(responses_status: Column, body: Column) -> Column:
    """A successful response whose body is one complete JSON object."""
    core = F.btrim(body, F.lit(" \t\r\n"))
    return (
        (responses_status == 200)
        & (F.substring(core, 1, 1) == "{")
        & (F.substring(core, -1, 1) == "}")
        & F.json_object_keys(body).isNotNull()
        & is_single_value(body)
    )


def unwrap_envelope(responses: DataFrame, keep: Sequence[str] = ("fetched_at",)) -> DataFrame:
    """Users of successful API responses: one row per object of ``results``.

    A response counts once per id; it is used when the status is 200 and the
    body is a JSON object whose ``results`` is an array.
    """
    distinct = one_row_per(responses.select("response_id", "http_status", "body", *keep), ["response_id"])
    results = F.when(valid_envelope(F.col("http_status"), F.col("body")), results_array(F.col("body")))
    entries = F.arrays_zip(results.alias("element"), element_types(F.col("body")).alias("type"))
    elements = distinct.select("response_id", *keep, F.posexplode(entries).alias("position", "entry"))
    # Text that looks like an object is text.
    is_object = F.coalesce(F.col("entry.type"), F.lit("OBJECT")).startswith("OBJECT")
    is_object = is_object & (F.substring("entry.element", 1, 1) == "{")
    user = F.when(is_object, F.from_json("entry.element", USER, STRICT_JSON))
    return (
        elements.select("response_id", *keep, F.col("position").cast("int").alias("position"), user.alias("user"))
        .where(F.col("user").isNotNull())
    )


STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def results_array(body: Column) -> Column:
    """Elements of the ``results`` member as text; null if it isn't an array."""
    return F.from_json(body, "results array<string>", STRICT_JSON)["results"]


def element_types(body: Column) -> Column:
    """JSON type of each element of ``results`` (``OBJECT<...>``, ``STRING``,
    ...); null where an object in it repeats a key."""
    array = F.try_parse_json(F.get_json_object(body, "$.results"))
    types = F.transform(F.try_variant_get(array, "$", "array<variant>"), lambda v: F.schema_of_variant(v))
    return F.coalesce(types, F.array().cast("array<string>"))


def responses_to_messages(responses: DataFrame) -> DataFrame:
    """One message per distinct successful response with a non-empty
    ``results`` array: its UTF-8 JSON text, taken verbatim from the body so
    that nulls and scalar types (a numeric postcode) are kept."""
    distinct = one_row_per(responses.select("response_id", "fetched_at", "http_status", "body"), ["response_id"])
    results = F.get_json_object("body", "$.results")
    usable = valid_envelope(F.col("http_status"), F.col("body")) & (F.json_array_length(results) > 0)
    usable = usable & results_array(F.col("body")).isNotNull()
    picked = distinct.select("response_id", "fetched_at", F.when(usable, results).alias("_results"))
    return picked.where(F.col("_results").isNotNull()).select(
        "response_id", F.col("fetched_at").alias("event_time"), F.encode("_results", "UTF-8").alias("value")
    )


def responses_as_feed(responses: DataFrame) -> DataFrame:
    """Messages of :func:`responses_to_messages` with the columns of a feed: the
    response's id and, for both times, when it was fetched."""
    return responses_to_messages(responses).select(
        F.col("response_id").alias("message_id"),
        F.col("event_time").alias("publish_time"),
        "event_time",
        F.lit(None).cast("string").alias("ordering_key"),
        "value",
    )
