"""The producer side: bronze rows shaped and encoded as topic user events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.codec import encode_event
from eventide.functions.time import epoch_seconds


def to_envelope(bronze: DataFrame, ts: str = "event_ts") -> DataFrame:
    """``event_id`` plus the three wire fields; ``timestamp`` is epoch seconds (any session zone)."""
    return bronze.select(
        "event_id", "user_id", "event_type", epoch_seconds(ts).alias("timestamp")
    )


def encode_events(bronze: DataFrame, ts: str = "event_ts") -> DataFrame:
    """``event_id`` and the UTF-8 JSON payload ``value`` of each row, NULLs written as null."""
    value = encode_event(F.col("user_id"), F.col("event_type"), epoch_seconds(ts))
    return bronze.select("event_id", value.alias("value"))


# Reference SQL (DuckDB) for the envelope, over tables registered as views.
EVENT_ENVELOPE_SQL = """
SELECT event_id, user_id, event_type, epoch_us(event_ts) / 1e6 AS "timestamp" FROM bronze_events
"""

# What reading a topic published from bronze gives back: one message per row.
PUBLISHED_EVENTS_SQL = """
SELECT user_id, event_type, epoch_us(event_ts) / 1e6 AS "timestamp", CAST(NULL AS BLOB) AS key
FROM bronze_events
"""
