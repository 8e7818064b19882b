"""Dropping redelivered messages from the stream.

Records of a topic with byte-identical payloads are one event.  The kept
record is the first delivery, the smallest (timestamp, partition, offset), not
merely the first one this query happened to read, so the state per payload is
a running minimum and a copy count, updated as batches arrive.  State holds a
digest of the payload and a position; the kept records are read again and
decoded at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.codec import DECODED_TOPIC_SQL
from eventide.operators.common import decoded

KEYS = ["topic", "digest"]


def first_deliveries_stream(events: DataFrame) -> DataFrame:
    """Per topic and payload digest: the position of the first delivery and the number of copies."""
    first = F.min(F.struct("timestamp", "partition", "offset")).alias("first")
    return events.groupBy("topic", F.sha2("value", 256).alias("digest")).agg(first, F.count("*").alias("copies"))


def decoded_deliveries(deliveries: DataFrame, records: DataFrame) -> DataFrame:
    """The decoded records at the positions that :func:`first_deliveries_stream` found, with their copies."""
    kept = deliveries.select("topic", "first.partition", "first.offset", "copies")
    fields = ["partition", "offset", "user_id", "event_type", "event_time", "copies"]
    return decoded(records.join(kept, ["topic", "partition", "offset"])).select(*fields)


# Reference SQL (DuckDB): the first delivery of each valid payload and its copy count.
STREAM_DEDUP_SQL = f"""
SELECT partition, "offset", user_id, event_type, event_time, copies FROM (
  SELECT *, row_number() OVER (PARTITION BY topic, value ORDER BY timestamp, partition, "offset") AS rn,
         count(*) OVER (PARTITION BY topic, value) AS copies
  FROM ({DECODED_TOPIC_SQL}) WHERE NOT is_corrupt
) WHERE rn = 1
"""
