"""Reports over topic records: partitions, volume, redeliveries, payload health."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.codec import DECODED_TOPIC_SQL
from eventide.functions.time import micros_between, utc_date, utc_hour
from eventide.functions.time import micros_to_timestamp_sql, utc_date_sql
from eventide.operators.common import decoded, valid_events


def _null_or_empty(value: str = "value"):
    return F.col(value).isNull() | (F.octet_length(value) == 0)


def partition_offsets(records: DataFrame) -> DataFrame:
    """Per topic partition: records held, offset range, missing offsets, time span."""
    return (
        records.groupBy("topic", "partition")
        .agg(
            F.count("*").alias("records"),
            F.min("offset").alias("min_offset"),
            F.max("offset").alias("max_offset"),
            F.min("timestamp").alias("first_sent"),
            F.max("timestamp").alias("last_sent"),
            F.count_if(F.col("value").isNull()).alias("null_values"),
        )
        .select(
            "topic",
            "partition",
            "records",
            "min_offset",
            "max_offset",
            (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("missing_offsets"),
            "first_sent",
            "last_sent",
            "null_values",
        )
    )


def topic_hourly_volume(records: DataFrame) -> DataFrame:
    """Messages, payload bytes and keyed messages per partition and UTC hour."""
    return records.groupBy("topic", "partition", utc_hour("timestamp").alias("hour")).agg(
        F.count("*").alias("messages"),
        F.sum(F.coalesce(F.octet_length("value"), F.lit(0))).cast("bigint").alias("payload_bytes"),
        F.count("key").alias("keyed"),
    )


def redelivered_payloads(records: DataFrame) -> DataFrame:
    """Payloads (byte-exact, per topic) that were delivered more than once."""
    return (
        records.where(~_null_or_empty())
        .groupBy("topic", "value")
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct("partition").alias("partitions"),
            F.min("timestamp").alias("first_sent"),
            F.max("timestamp").alias("last_sent"),
        )
        .where(F.col("copies") > 1)
    )


def late_messages(records: DataFrame, threshold_seconds: float = 600) -> DataFrame:
    """Valid events whose event time lies more than ``threshold_seconds`` before the send time."""
    delay = micros_between("event_time", "timestamp")
    return (
        valid_events(records)
        .where(F.col("event_time").isNotNull() & (delay > F.lit(int(threshold_seconds * 1_000_000))))
        .select(
            "partition",
            "offset",
            "user_id",
            "event_time",
            F.col("timestamp").alias("sent"),
            (delay / F.lit(1e6)).alias("delay_seconds"),
        )
    )


def corrupt_rate_daily(records: DataFrame) -> DataFrame:
    """Per partition and UTC send day: messages, corrupt payloads, NULL or empty values."""
    return (
        decoded(records)
        .groupBy("partition", utc_date("timestamp").alias("day"))
        .agg(
            F.count("*").alias("messages"),
            F.count_if("is_corrupt").alias("corrupt"),
            F.count_if(_null_or_empty()).alias("null_values"),
        )
    )


def daily_event_counts(records: DataFrame) -> DataFrame:
    """Valid events and distinct users per UTC event day and byte-exact event type."""
    return (
        valid_events(records)
        .groupBy(utc_date("event_time").alias("event_date"), "event_type")
        .agg(F.count("*").alias("events"), F.count_distinct("user_id").alias("users"))
    )


def decoded_records(records: DataFrame) -> DataFrame:
    """Every record with its decoded fields; corrupt payloads flagged, not dropped."""
    return decoded(records).select(
        "topic",
        "partition",
        "offset",
        "user_id",
        "event_type",
        "event_time",
        "is_corrupt",
        "value",
    )


def corrupt_records(records: DataFrame) -> DataFrame:
    """Records whose payload cannot be decoded, with their position, unchanged."""
    return decoded(records).where(F.col("is_corrupt")).select(
        "topic", "partition", "offset", "key", "value", "timestamp"
    )


# Reference SQL (DuckDB) for the reports above, over tables registered as views.
PARTITION_OFFSETS_SQL = """
SELECT topic, partition, count(*) AS records, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(*) AS missing_offsets,
       min(timestamp) AS first_sent, max(timestamp) AS last_sent,
       count(*) FILTER (WHERE value IS NULL) AS null_values
FROM topic_messages GROUP BY topic, partition
"""

TOPIC_HOURLY_VOLUME_SQL = f"""
SELECT topic, partition,
       {micros_to_timestamp_sql("epoch_us(timestamp) - (epoch_us(timestamp) % 3600000000)")} AS hour,
       count(*) AS messages, CAST(sum(coalesce(octet_length(value), 0)) AS BIGINT) AS payload_bytes,
       count(key) AS keyed
FROM topic_messages GROUP BY 1, 2, 3
"""

REDELIVERED_PAYLOADS_SQL = """
SELECT topic, value, count(*) AS copies, count(DISTINCT partition) AS partitions,
       min(timestamp) AS first_sent, max(timestamp) AS last_sent
FROM topic_messages WHERE value IS NOT NULL AND octet_length(value) > 0
GROUP BY topic, value HAVING count(*) > 1
"""

LATE_MESSAGES_SQL = f"""
SELECT partition, "offset", user_id, event_time, timestamp AS sent,
       (epoch_us(timestamp) - epoch_us(event_time)) / 1e6 AS delay_seconds
FROM ({DECODED_TOPIC_SQL})
WHERE NOT is_corrupt AND event_time IS NOT NULL
  AND epoch_us(timestamp) - epoch_us(event_time) > 600000000
"""

CORRUPT_RATE_DAILY_SQL = f"""
SELECT partition, {utc_date_sql("timestamp")} AS day, count(*) AS messages,
       count(*) FILTER (WHERE is_corrupt) AS corrupt,
       count(*) FILTER (WHERE value IS NULL OR octet_length(value) = 0) AS null_values
FROM ({DECODED_TOPIC_SQL}) GROUP BY 1, 2
"""

DAILY_EVENT_COUNTS_SQL = f"""
SELECT {utc_date_sql("event_time")} AS event_date, event_type, count(*) AS events,
       count(DISTINCT user_id) AS users
FROM ({DECODED_TOPIC_SQL}) WHERE NOT is_corrupt GROUP BY 1, 2
"""

JSON_DECODE_SQL = f"""
SELECT topic, partition, "offset", user_id, event_type, event_time, is_corrupt, value
FROM ({DECODED_TOPIC_SQL})
"""

QUARANTINE_CORRUPT_SQL = f"""
SELECT topic, partition, "offset", key, value, timestamp FROM ({DECODED_TOPIC_SQL}) WHERE is_corrupt
"""

CONSUME_EVENTS_SQL = f"""
SELECT partition, "offset", user_id, event_type, event_time FROM ({DECODED_TOPIC_SQL}) WHERE NOT is_corrupt
"""

LAND_EVENTS_SQL = f"""
SELECT partition, "offset", user_id, event_type, event_time, {utc_date_sql("event_time")} AS event_date
FROM ({DECODED_TOPIC_SQL}) WHERE NOT is_corrupt
"""

SUBSCRIBE_TOPIC_SQL = """
SELECT key, value, topic, partition, "offset", timestamp, timestampType
FROM topic_messages WHERE topic = 'user-events'
"""
