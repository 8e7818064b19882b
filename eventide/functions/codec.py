"""JSON encoding and decoding of the three-field user event.

The producer writes ``{"user_id": ..., "event_type": ..., "timestamp": ...}``
as UTF-8 bytes; the consumer reads them back.  Both directions are single
JVM-side expressions (``to_json`` / ``from_json``), so they run inside
whole-stage code generation on the executors, for a table or a stream alike.

A payload is *corrupt* when it is NULL or empty, is not valid UTF-8, is not one
JSON object with double-quoted names and strings, or carries a field of the
wrong JSON type (``user_id`` not an integer, ``event_type`` not a string,
``timestamp`` not a number; JSON ``null`` is fine for each, and the token
``NaN`` counts as a number).  Missing fields decode as NULL, unknown keys are
ignored, the last of repeated keys wins, and text after the closing brace is
ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventide.schemas import USER_EVENT_FIELDS

# Every field is parsed as a variant, so that the JSON type of its last value can be
# checked: nothing is coerced, and an earlier value of a repeated key has no say.
_PAYLOAD_SCHEMA = "user_id VARIANT, event_type VARIANT, timestamp VARIANT, _corrupt_record STRING"
_PARSE_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "true",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "mode": "PERMISSIVE",
}
# Largest epoch second that still fits in microseconds as a bigint.
_MAX_EPOCH_SECONDS = 9.2e12


def _has_type(v: Column, pattern: str) -> Column:
    """Whether a variant is absent, JSON null, or of a type whose name matches ``pattern``."""
    return v.isNull() | F.schema_of_variant(v).rlike(f"^(VOID|{pattern})$")


def parse_payload(value: str | Column) -> Column:
    """The raw parse of a binary JSON payload, before type checks (see :func:`payload_fields`)."""
    raw = F.col(value) if isinstance(value, str) else value
    return F.from_json(raw.cast("string"), _PAYLOAD_SCHEMA, _PARSE_OPTIONS)


def payload_fields(parsed: Column, value: str | Column) -> Column:
    """Typed event fields from a parse made by :func:`parse_payload` of ``value``.

    The struct holds ``user_id`` (bigint), ``event_type`` (string, byte-exact),
    ``timestamp`` (the epoch-seconds number as a double), ``event_time``
    (``timestamp`` truncated to microseconds; NULL for NULL, NaN or infinite)
    and ``is_corrupt``.  The fields of a corrupt payload are NULL.
    """
    raw = F.col(value) if isinstance(value, str) else value
    text = raw.cast("string")
    user_id, event_type, timestamp = (parsed[name] for name in USER_EVENT_FIELDS)
    seconds = F.try_variant_get(timestamp, "$", "double")
    corrupt = (
        raw.isNull()
        | (F.octet_length(raw) == 0)
        | ~F.is_valid_utf8(text)
        | parsed.isNull()
        | parsed["_corrupt_record"].isNotNull()
        | ~_has_type(user_id, "BIGINT")
        | ~_has_type(event_type, "STRING")
        | ~_has_type(timestamp, r"BIGINT|DOUBLE|DECIMAL\(.*\)")
    )
    corrupt = F.coalesce(corrupt, F.lit(True))

    finite = ~F.isnan(seconds) & (F.abs(seconds) < F.lit(_MAX_EPOCH_SECONDS))
    event_time = F.when(finite, F.timestamp_seconds(seconds))

    def keep(c: Column) -> Column:
        return F.when(~corrupt, c)

    return F.struct(
        keep(F.try_variant_get(user_id, "$", "bigint")).alias("user_id"),
        keep(F.try_variant_get(event_type, "$", "string")).alias("event_type"),
        keep(seconds).alias("timestamp"),
        keep(event_time).alias("event_time"),
        corrupt.alias("is_corrupt"),
    )


def decode_payload(value: str | Column) -> Column:
    """Decode a binary JSON payload into a struct of typed event fields, in one expression.

    Convenient inside a ``select``; jobs over whole tables use
    :func:`eventide.operators.decoded`, which materialises the parse once per
    row before the fields are derived from it.
    """
    return payload_fields(parse_payload(value), value)


def event_payload(user_id: Column, event_type: Column, seconds: Column) -> Column:
    """The user-event struct in wire field order."""
    names = USER_EVENT_FIELDS
    return F.struct(
        user_id.cast("bigint").alias(names[0]),
        event_type.cast("string").alias(names[1]),
        seconds.cast("double").alias(names[2]),
    )


def encode_event(user_id: Column, event_type: Column, seconds: Column) -> Column:
    """UTF-8 JSON bytes of one user event; NULL fields are written as ``null``."""
    payload = event_payload(user_id, event_type, seconds)
    return F.to_json(payload, {"ignoreNullFields": "false"}).cast("binary")


# Reference SQL (DuckDB) for decode_payload over the topic_messages table: every
# record with user_id, event_type, payload_timestamp, event_time and is_corrupt.
# Text after a complete object is dropped by taking the shortest prefix that
# ends in '}' and parses.  DuckDB keeps the first of repeated keys where the
# decoder keeps the last; payloads that repeat a key with different values are
# therefore outside what this SQL states.
DECODED_TOPIC_SQL = """
SELECT *,
  CASE WHEN is_corrupt THEN NULL ELSE
    CASE WHEN _ut IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(_j, '$.user_id') AS BIGINT) END
  END AS user_id,
  CASE WHEN is_corrupt THEN NULL ELSE
    CASE WHEN _et = 'VARCHAR' THEN json_extract_string(_j, '$.event_type') END
  END AS event_type,
  CASE WHEN is_corrupt THEN NULL ELSE _d END AS payload_timestamp,
  CASE WHEN is_corrupt OR _d IS NULL OR isnan(_d) OR isinf(_d) OR abs(_d) >= 9.2e12 THEN NULL
    ELSE timezone('UTC', make_timestamp(CAST(trunc(_d * 1000000) AS BIGINT))) END AS event_time
FROM (
  SELECT *,
    CASE WHEN _tt IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(_j, '$.timestamp') AS DOUBLE) END AS _d,
    NOT coalesce(
      json_type(_j) = 'OBJECT'
      AND (_ut IS NULL OR _ut IN ('NULL', 'BIGINT')
           OR (_ut = 'UBIGINT' AND TRY_CAST(json_extract_string(_j, '$.user_id') AS HUGEINT) <= 9223372036854775807))
      AND (_et IS NULL OR _et IN ('NULL', 'VARCHAR'))
      AND (_tt IS NULL OR _tt IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')),
      false) AS is_corrupt
  FROM (
    SELECT *,
      CASE WHEN _j IS NOT NULL AND json_type(_j) = 'OBJECT' THEN json_type(_j, '$.user_id') END AS _ut,
      CASE WHEN _j IS NOT NULL AND json_type(_j) = 'OBJECT' THEN json_type(_j, '$.event_type') END AS _et,
      CASE WHEN _j IS NOT NULL AND json_type(_j) = 'OBJECT' THEN json_type(_j, '$.timestamp') END AS _tt
    FROM (
      SELECT *,
        CASE
          WHEN _s IS NULL OR _s = '' THEN NULL
          WHEN json_valid(_s) THEN _s
          ELSE _s[1:list_filter(generate_series(1, length(_s)),
                                lambda i: _s[i] = '}' AND json_valid(_s[1:i]))[1]]
        END AS _j
      FROM (SELECT *, try(decode(value)) AS _s FROM topic_messages)
    )
  )
)
"""
