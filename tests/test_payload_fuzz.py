"""Decoding rules against a plain-Python restatement, on mutated payloads.

Every payload below is made up for the test: valid user records that are
then truncated, wrapped, retyped, padded or corrupted at random.
"""

import json
import random

from cohortflow import session
from cohortflow.operators import decode as dec
from fixtures import frame, message_rows, user

INT64 = (-(2**63), 2**63 - 1)


def _reject_constant(name):
    raise ValueError(name)


def expected(payload: bytes | None):
    """(message reason or None, [(position, accepted)]) by the rules."""
    if payload is None:
        return "malformed_json", []
    try:
        text = payload.decode("utf-8")
    except UnicodeDecodeError:
        return "invalid_utf8", []
    try:
        value = json.loads(text, parse_constant=_reject_constant)
    except ValueError:
        return "malformed_json", []
    items = [value] if isinstance(value, dict) else value if isinstance(value, list) else None
    if items is None or any(not (x is None or isinstance(x, dict)) for x in items):
        return "malformed_json", []
    objects = [(i, x) for i, x in enumerate(items) if isinstance(x, dict)]
    if not objects:
        return "empty_payload", []

    def integer(x):
        return isinstance(x, int) and not isinstance(x, bool) and INT64[0] <= x <= INT64[1]

    def age(obj, key):
        part = obj.get(key)
        return part.get("age") if isinstance(part, dict) else None

    return None, [(i, integer(age(x, "dob")) and integer(age(x, "registered"))) for i, x in objects]


def mutate(rng: random.Random, n: int) -> bytes | None:
    base = [user(rng.choice(["male", "female", "Male", None]), 30 + n % 40, n % 15, "Testland", n)]
    choice = rng.randrange(14)
    if choice == 0:
        return None
    if choice == 1:
        return json.dumps(base).encode()[: rng.randrange(1, 200)]
    if choice == 2:
        return json.dumps(base[0]).encode()
    if choice == 3:
        return json.dumps(base * rng.randrange(2, 4)).encode()
    if choice == 4:
        return json.dumps([None, *base, None]).encode()
    if choice == 5:
        base[0]["dob"]["age"] = rng.choice(["30", 30.5, 30.0, None, True, 1e3, 2**70, -4])
        return json.dumps(base).encode()
    if choice == 6:
        del base[0]["registered"]
        return json.dumps(base).encode()
    if choice == 7:
        return json.dumps([base]).encode()
    if choice == 8:
        return (json.dumps(base, indent=2) + rng.choice(["\n", "  ", "\t\r\n"])).encode()
    if choice == 9:
        return rng.choice([b"", b"keepalive", b"{not json}", b"[]", b"[null]", b"null", b'"x"', b"[1]"])
    if choice == 10:
        return json.dumps(base).encode() + rng.choice([b"x", b"]", b" {}", b","])
    if choice == 11:
        raw = bytearray(json.dumps(base, ensure_ascii=False).encode())
        raw[rng.randrange(len(raw))] = 0xFF
        return bytes(raw)
    if choice == 12:
        return json.dumps(base, ensure_ascii=False).encode()
    return json.dumps([*base, 5]).encode()


def test_mutated_payloads_follow_the_rules(spark):
    session.prepare(spark)
    rng = random.Random(20240301)
    payloads = [mutate(rng, n) for n in range(400)]
    df = frame(spark, message_rows(payloads, seconds=[60 * (i % 90) for i in range(len(payloads))]))

    rejects = {}
    for r in dec.reject_invalid(df).collect():
        rejects.setdefault(r.message_id, []).append((r.position, r.reject_reason))
    accepted = {}
    for r in dec.accepted_users(df).collect():
        accepted.setdefault(r.message_id, []).append(r.position)

    for i, payload in enumerate(payloads):
        mid = i + 1
        reason, users = expected(payload)
        if reason:
            assert rejects.get(mid) == [(None, reason)], (payload, rejects.get(mid))
            assert mid not in accepted
        else:
            bad = sorted((p, "invalid_age") for p, ok in users if not ok)
            assert sorted(rejects.get(mid, [])) == bad, (payload, rejects.get(mid))
            assert sorted(accepted.get(mid, [])) == [p for p, ok in users if ok], payload
