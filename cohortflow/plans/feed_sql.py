"""DuckDB statements that define the accepted users of the message feed.

They restate the decoding rules independently of Spark, as a check of the
Spark jobs: copies removed by message id, UTF-8 checked with ``decode``,
JSON checked with ``json_valid``, ages accepted only when ``json_type``
calls them integers.  The statements read a view named ``messages``.
"""

# Distinct messages with their payload classified; ``els`` lists the JSON
# elements of the payload array (a bare object counts as a one-element array).
CLASSIFIED_MESSAGES_CTE = """
msg AS (
  SELECT DISTINCT ON (message_id) message_id, publish_time, event_time, value
  FROM messages
),
txt AS (
  SELECT *, CASE WHEN value IS NOT NULL THEN try(decode(value)) END AS t FROM msg
),
arr AS (
  SELECT *,
    CASE WHEN t IS NOT NULL AND json_valid(t) THEN
      CASE json_type(t::JSON) WHEN 'OBJECT' THEN json_array(t::JSON) WHEN 'ARRAY' THEN t::JSON END
    END AS a
  FROM txt
),
els AS (
  SELECT *, CASE WHEN a IS NOT NULL THEN json_extract(a, '$[*]') END AS els FROM arr
),
classified AS (
  SELECT *,
    CASE
      WHEN event_time IS NULL THEN 'null_event_time'
      WHEN value IS NOT NULL AND t IS NULL THEN 'invalid_utf8'
      WHEN a IS NULL OR len(list_filter(els, lambda e: json_type(e) NOT IN ('OBJECT', 'NULL'))) > 0
        THEN 'malformed_json'
      WHEN len(list_filter(els, lambda e: json_type(e) = 'OBJECT')) = 0 THEN 'empty_payload'
    END AS reason
  FROM els
)
"""

# Every object of a decodable payload, with its index in the array.
DECODED_USERS_CTE = (
    CLASSIFIED_MESSAGES_CTE
    + """,
exploded AS (
  SELECT message_id, publish_time, event_time, reason,
         unnest(els) AS u, generate_subscripts(els, 1) - 1 AS position
  FROM classified
  WHERE a IS NOT NULL AND reason IS DISTINCT FROM 'malformed_json'
),
decoded AS (
  SELECT message_id, CAST(position AS INTEGER) AS position, publish_time, event_time, reason, u,
    coalesce(json_type(u, '$.dob.age') IN ('BIGINT', 'UBIGINT'), false)
      AND coalesce(json_type(u, '$.registered.age') IN ('BIGINT', 'UBIGINT'), false) AS ages_ok
  FROM exploded
  WHERE json_type(u) = 'OBJECT'
)
"""
)

# Users the statistics count, with the fields they read.
ACCEPTED_USERS_CTE = (
    DECODED_USERS_CTE
    + """,
users AS (
  SELECT message_id, position, publish_time, event_time,
    json_extract_string(u, '$.gender') AS gender,
    CAST(json_extract(u, '$.dob.age') AS BIGINT) AS age,
    CAST(json_extract(u, '$.registered.age') AS BIGINT) AS reg_age,
    json_extract_string(u, '$.location.country') AS country,
    json_extract_string(u, '$.login.uuid') AS uuid,
    (epoch_us(event_time) // 60000000 + 1) * 60 AS minute_end_s,
    (epoch_us(event_time) // 3600000000 + 1) * 3600 AS hour_end_s
  FROM decoded
  WHERE reason IS NULL AND ages_ok
)
"""
)


def _leaf_sql(path: str, integer: bool, source: str = "u") -> str:
    """DuckDB expression of one user leaf read from JSON object ``source``:
    integers only when the JSON value is an integer, text as delivered."""
    json_path = "$." + path
    if integer:
        return (
            f"CASE WHEN json_type({source}, '{json_path}') IN ('BIGINT', 'UBIGINT') "
            f"THEN CAST(json_extract({source}, '{json_path}') AS BIGINT) END"
        )
    return f"json_extract_string({source}, '{json_path}')"


def user_leaf_columns(source: str = "u") -> str:
    """The 34 leaves of a JSON user object as flat, named DuckDB columns."""
    from ..schemas import FLAT_NAMES, USER_LEAVES
    from pyspark.sql import types as T

    cols = [
        f'{_leaf_sql(path, isinstance(dtype, T.LongType), source)} AS "{FLAT_NAMES[path]}"'
        for path, dtype in USER_LEAVES
    ]
    return ",\n    ".join(cols)
