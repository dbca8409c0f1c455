"""Column expressions that turn message bytes into user records.

A payload is accepted when it is valid UTF-8 holding JSON (white space
around it allowed) that is an object or an array of objects and nulls.  The
checks are built-in expressions: ``try_validate_utf8`` for the encoding,
``from_json`` against the declared user schema for the structure.  The JSON
reader rejects single quotes and bare ``NaN``; a second, skipping pass
rejects text that trails a complete value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import USER

# Strict JSON: the reader would otherwise accept single-quoted strings and
# non-numeric number literals, neither of which is JSON.
JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "mode": "PERMISSIVE",
}

# JSON white space, trimmed before looking at the first and last character.
_JSON_SPACE = " \t\r\n"


def is_container(text: Column) -> Column:
    """True when the text, white space aside, starts with ``[`` and ends with
    ``]``, or starts with ``{`` and ends with ``}``: a cheap first test that
    turns away most text that is not a JSON object or array."""
    core = F.btrim(text, F.lit(_JSON_SPACE))
    first, last = F.substring(core, 1, 1), F.substring(core, -1, 1)
    return ((first == "[") & (last == "]")) | ((first == "{") & (last == "}"))


def is_single_value(text: Column) -> Column:
    """True when the text holds exactly one JSON value.

    The JSON reader stops after the first complete value and ignores what
    follows, so ``[...]]`` or ``[...],[...]`` would otherwise pass.  Placed
    between ``[`` and ``,0]`` a single value makes an array of exactly two
    elements; anything trailing it changes the count or breaks the array.
    """
    return F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2


def payload_text(value: Column) -> Column:
    """The payload as text, or null when it is null or not valid UTF-8."""
    return F.try_validate_utf8(value.cast("string"))


def parse_users(text: Column, user_schema: T.StructType = USER) -> Column:
    """Array of user structs, or null when the text is not a JSON object or
    an array of objects and nulls.  A bare object becomes a one-element array.
    """
    parsed = F.from_json(text, T.ArrayType(user_schema, True), JSON_OPTIONS)
    return F.when(is_container(text) & is_single_value(text), parsed)


def message_reason(event_time: Column, value: Column, text: Column, users: Column) -> Column:
    """First message-level reject reason that applies, or null when the
    message holds at least one user object."""
    return (
        F.when(event_time.isNull(), F.lit("null_event_time"))
        .when(value.isNotNull() & text.isNull(), F.lit("invalid_utf8"))
        .when(users.isNull(), F.lit("malformed_json"))
        .when(F.size(F.filter(users, lambda u: u.isNotNull())) == 0, F.lit("empty_payload"))
    )


def user_ok(user: Column) -> Column:
    """A user is usable when both ages arrived as JSON integers."""
    return user["dob"]["age"].isNotNull() & user["registered"]["age"].isNotNull()


def is_male(gender: Column) -> Column:
    """Exactly the text ``male``; case and white space matter, null is not male."""
    return F.coalesce(gender == F.lit("male"), F.lit(False))
