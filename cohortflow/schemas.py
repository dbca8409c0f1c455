"""Declared schemas for every table the library reads or writes.

Nothing is ever inferred: messages, responses, profiles and the insights
table all have fixed shapes, and JSON payloads are parsed against the user
record below so that a malformed field turns into a null leaf instead of a
schema change.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# A broker message as stored in the message folder.
MESSAGE = _struct(
    ("message_id", _L),
    ("publish_time", T.TimestampType()),
    ("event_time", T.TimestampType()),
    ("ordering_key", _S),
    ("value", T.BinaryType()),
)

# One user object of the profile API (twelve members, 34 leaves).
USER = _struct(
    ("gender", _S),
    ("name", _struct(("title", _S), ("first", _S), ("last", _S))),
    (
        "location",
        _struct(
            ("street", _struct(("number", _L), ("name", _S))),
            ("city", _S),
            ("state", _S),
            ("country", _S),
            ("postcode", _S),
            ("coordinates", _struct(("latitude", _S), ("longitude", _S))),
            ("timezone", _struct(("offset", _S), ("description", _S))),
        ),
    ),
    ("email", _S),
    (
        "login",
        _struct(
            ("uuid", _S),
            ("username", _S),
            ("password", _S),
            ("salt", _S),
            ("md5", _S),
            ("sha1", _S),
            ("sha256", _S),
        ),
    ),
    ("dob", _struct(("date", _S), ("age", _L))),
    ("registered", _struct(("date", _S), ("age", _L))),
    ("phone", _S),
    ("cell", _S),
    ("id", _struct(("name", _S), ("value", _S))),
    ("picture", _struct(("large", _S), ("medium", _S), ("thumbnail", _S))),
    ("nat", _S),
)

# The part of a user that the window statistics read.  Parsing against a
# narrow schema keeps the JSON reader from materialising 30 unused leaves.
NARROW_USER = _struct(
    ("gender", _S),
    ("location", _struct(("country", _S))),
    ("login", _struct(("uuid", _S))),
    ("dob", _struct(("age", _L))),
    ("registered", _struct(("age", _L))),
)

# Stored responses of the profile API.
API_RESPONSE = _struct(
    ("response_id", _L),
    ("fetched_at", T.TimestampType()),
    ("http_status", T.IntegerType()),
    ("body", _S),
)

# The response envelope: only ``results`` is read.
ENVELOPE = _struct(("results", T.ArrayType(USER, True)))

# Decoded profiles, one row per fetch.
PROFILE = T.StructType(
    [
        T.StructField("profile_id", _L, True),
        T.StructField("fetched_at", T.TimestampType(), True),
        *USER.fields,
    ]
)

# The append-only insights table.  The capital N and the spelling
# "registred" are part of the published schema and must not be corrected.
INSIGHTS_COLUMNS = [
    "timestamp",
    "Number_of_customer",
    "number_of_male",
    "number_of_female",
    "avg_customer_age",
    "avg_customer_registred_age",
]
INSIGHTS = _struct(
    ("timestamp", T.TimestampType()),
    ("Number_of_customer", _L),
    ("number_of_male", _L),
    ("number_of_female", _L),
    ("avg_customer_age", T.DoubleType()),
    ("avg_customer_registred_age", T.DoubleType()),
)

# Insights of two feeds together, with the users of the second one.
COMBINED_INSIGHTS = T.StructType([*INSIGHTS.fields, T.StructField("app_customers", _L, True)])

# Visits: appearances of a person with no long break between them.
VISIT = _struct(
    ("uuid", _S), ("visit_start", T.TimestampType()), ("last_seen", T.TimestampType()), ("appearances", _L)
)

# Messages and rejected messages of an arrival hour.
REJECT_HOUR = _struct(("timestamp", T.TimestampType()), ("messages", _L), ("rejected", _L))

# Reject table rows: message-level rejects carry a null position.
REJECT = _struct(
    ("message_id", _L),
    ("position", T.IntegerType()),
    ("reject_reason", _S),
    ("event_time", T.TimestampType()),
    ("value", T.BinaryType()),
)

# Reject reasons, in the order they are checked; the first that applies wins.
REJECT_REASONS = [
    "null_event_time",
    "invalid_utf8",
    "malformed_json",
    "empty_payload",
    "invalid_age",
]


def _leaves(schema: T.StructType, prefix: str = "") -> list[tuple[str, T.DataType]]:
    out: list[tuple[str, T.DataType]] = []
    for field in schema.fields:
        path = f"{prefix}{field.name}"
        if isinstance(field.dataType, T.StructType):
            out.extend(_leaves(field.dataType, path + "."))
        else:
            out.append((path, field.dataType))
    return out


# Dotted paths of the 34 user leaves, in record order.
USER_LEAVES: list[tuple[str, T.DataType]] = _leaves(USER)

# Flat column name of each leaf, used by warehouse loads of user records.
FLAT_NAMES: dict[str, str] = {
    "gender": "gender",
    "name.title": "title",
    "name.first": "first",
    "name.last": "last",
    "location.street.number": "street_number",
    "location.street.name": "street_name",
    "location.city": "city",
    "location.state": "state",
    "location.country": "country",
    "location.postcode": "postcode",
    "location.coordinates.latitude": "latitude",
    "location.coordinates.longitude": "longitude",
    "location.timezone.offset": "tz_offset",
    "location.timezone.description": "tz_description",
    "email": "email",
    "login.uuid": "uuid",
    "login.username": "username",
    "login.password": "password",
    "login.salt": "salt",
    "login.md5": "md5",
    "login.sha1": "sha1",
    "login.sha256": "sha256",
    "dob.date": "dob_date",
    "dob.age": "age",
    "registered.date": "registered_date",
    "registered.age": "reg_age",
    "phone": "phone",
    "cell": "cell",
    "id.name": "id_name",
    "id.value": "id_value",
    "picture.large": "picture_large",
    "picture.medium": "picture_medium",
    "picture.thumbnail": "picture_thumbnail",
    "nat": "nat",
}
