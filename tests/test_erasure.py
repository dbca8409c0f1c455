"""Deleting a person: what goes, what stays as it is, and that once is enough."""

import json

from cohortflow.operators.erasure import cut_user, mark_messages
from cohortflow.plans import erasure

PERSON, OTHER = "made-up-1", "made-up-2"


def _users(source, row):
    """Objects in a record, or None if it can't be decoded."""
    if source == "profiles":
        return [{"login": row.login.asDict() if row.login else None}]
    try:
        value = json.loads(row.body if source == "api_responses" else bytes(row.value).decode())
    except (ValueError, TypeError):
        return None
    if source == "api_responses":
        value = value.get("results") if isinstance(value, dict) else None
        return [u for u in value if isinstance(u, dict)] if isinstance(value, list) else None
    value = [value] if isinstance(value, dict) else value
    if not isinstance(value, list) or any(u is not None and not isinstance(u, dict) for u in value):
        return None
    return [u for u in value if u is not None]


def _uuid(user):
    return user["login"].get("uuid") if isinstance(user.get("login"), dict) else None


def _assert_erased(spark, tables, person):
    """Delete a person; returns the sources that held them."""
    before = {source: spark.table(table).collect() for source, table in tables.items()}
    want, unchanged = {}, {}
    for source, rows in before.items():
        unchanged[source] = set()
        for row in rows:
            users = _users(source, row)
            raw = "" if source == "profiles" else str(bytes(row.value or b"") if source != "api_responses" else row.body)
            removed = sum(_uuid(u) == person for u in users or [])
            key = source.endswith("messages") and row.ordering_key == person
            if removed or key or (users is None and person in raw):
                want[source, row[0]] = (removed, len(users or []) == removed)
            else:
                unchanged[source].add(repr(row))
    log = erasure.erase_person(spark, tables, person).collect()
    assert {(r.source, r.record_id): (r.users_removed, r.deleted) for r in log} == want and len(log) == len(want)
    for source, table in tables.items():
        after = {repr(r) for r in spark.table(table).collect()}
        assert unchanged[source] <= after
        assert not any(person in r for r in after)
    assert erasure.erase_person(spark, tables, person).count() == 0
    return {source for source, _ in want}


def test_stored_tables(spark, medium_dir):
    tables = erasure.load_tables(spark, medium_dir)
    people = [erasure.most_frequent_person(spark.table(tables["profiles"]))]
    # Somebody else from each feed, and from a response with several users.
    for source in ("app_messages", "api_responses"):
        rows = spark.table(tables[source]).collect()
        found = [u for u in (_users(source, r) for r in rows) if u and (source == "app_messages" or len(u) > 1)]
        people.append(next(_uuid(u) for users in found for u in users if _uuid(u)))
    assert set.union(*(_assert_erased(spark, tables, person) for person in people)) == set(tables)


def test_other_users_keep_every_character():
    person, other = (f'{{ "login": {{"uuid":"{u}"}}, "n": 1.50, "t": "\\u00e9" }}' for u in (PERSON, OTHER))
    assert cut_user(f" [ {person} , {other} ] ", PERSON) == f" [ {other} ] "
    assert cut_user(f"[{other},null,{person}]", PERSON) == f"[{other},null]"
    body = '{{"results": [{}], "info": {{"seed": 1e3, "results": []}}}}'
    assert cut_user(body.format(f"{other}, {person}"), PERSON) == body.format(other)


def test_only_texts_that_may_hold_the_person_are_parsed(spark):
    """A login may be written with escapes; a text without it counts no users."""
    logins = [PERSON, PERSON.replace("m", "\\u006d"), OTHER]
    rows = [(n, None, f'[{{"login": {{"uuid": "{u}"}}}}]'.encode()) for n, u in enumerate(logins)]
    rows.append((3, PERSON, rows[2][2]))
    marked = mark_messages(spark.createDataFrame(rows, "message_id long, ordering_key string, value binary"), PERSON)
    found = marked.orderBy("message_id").select("_removed", "_left", "_affected").collect()
    assert found == [(1, 0, True), (1, 0, True), (0, 0, False), (0, 1, True)]
