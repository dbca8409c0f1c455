"""Small message tables built inside the tests.

All people, names, logins and ids below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from cohortflow.schemas import MESSAGE

DAY = dt.datetime(2020, 3, 1, tzinfo=dt.timezone.utc)

# (seconds after midnight, gender, age, years registered, country)
TEN_EVENTS = [
    (0, "female", 29, 13, "Northland"),
    (30, "male", 54, 13, "Lakeland"),
    (60, "male", 64, 3, "Dunemark"),
    (90, "male", 49, 20, "Greenisle"),
    (120, "male", 49, 20, "Greenisle"),
    (150, "male", 76, 17, "Midland"),
    (180, "female", 55, 13, "Northland"),
    (210, "male", 71, 14, "Sunland"),
    (240, "male", 43, 8, "Northland"),
    (270, "female", 40, 18, "Steppeland"),
]


def user(gender, age, reg_age, country, n=0, **extra) -> dict:
    """A full user record with invented personal data."""
    u = {
        "gender": gender,
        "name": {"title": "Mx", "first": f"Testfirst{n}", "last": "آزمون"},
        "location": {
            "street": {"number": 100 + n, "name": "Sample Street"},
            "city": "Sampletown",
            "state": "Nowhere",
            "country": country,
            "postcode": "K1A 0B1" if n == 1 else 10000 + n,
            "coordinates": {"latitude": "1.2345", "longitude": "-2.3456"},
            "timezone": {"offset": "+1:00", "description": "Somewhere"},
        },
        "email": f"person{n}@example.invalid",
        "login": {
            "uuid": f"00000000-0000-0000-0000-{n:012d}",
            "username": f"tester{n}",
            "password": "not-a-password",
            "salt": "salt",
            "md5": "0" * 32,
            "sha1": "0" * 40,
            "sha256": "0" * 64,
        },
        "dob": {"date": "1990-01-01T00:00:00.000Z", "age": age},
        "registered": {"date": "2010-01-01T00:00:00.000Z", "age": reg_age},
        "phone": "000-0000",
        "cell": "000-0001",
        "id": {"name": "", "value": None},
        "picture": {"large": "https://example.invalid/l.jpg", "medium": "https://example.invalid/m.jpg",
                    "thumbnail": "https://example.invalid/t.jpg"},
        "nat": "XX",
    }
    u.update(extra)
    return u


def message_rows(payloads, start_id=1, seconds=None, publish_delay=1.0):
    """Rows of the message table: ``payloads`` are bytes (or None), sent at
    ``seconds`` after midnight (default: 30 seconds apart)."""
    rows = []
    for i, value in enumerate(payloads):
        s = seconds[i] if seconds is not None else 30 * i
        event = None if s is None else DAY + dt.timedelta(seconds=s)
        publish = DAY + dt.timedelta(seconds=(s if s is not None else 0) + publish_delay)
        rows.append((start_id + i, publish, event, None, value))
    return rows


def ten_event_rows():
    payloads = []
    for n, (s, g, a, r, c) in enumerate(TEN_EVENTS):
        n_user = 3 if n == 4 else n  # the fifth message repeats the fourth's person
        payloads.append(json.dumps([user(g, a, r, c, n_user)]).encode("utf-8"))
    payloads[4] = payloads[3]
    return message_rows(payloads, seconds=[e[0] for e in TEN_EVENTS])


def frame(spark, rows):
    return spark.createDataFrame(rows, MESSAGE)
