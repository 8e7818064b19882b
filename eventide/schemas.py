"""Declared schemas of the tables and records the library reads and writes."""

from pyspark.sql import types as T

# Raw events as landed in the daily bronze folders.
BRONZE = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("day_folder", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("props", T.StringType()),
    ]
)

# A topic record with the columns a Kafka reader returns.
TOPIC_RECORD = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Committed read positions of consumer groups.
CONSUMER_COMMITS = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("committed_offset", T.LongType()),
        T.StructField("commit_ts", T.TimestampType()),
        T.StructField("metadata", T.StringType()),
    ]
)

# Run log of the scheduler that triggers the daily rollup.
DAG_RUNS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("dag_id", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("run_type", T.StringType()),
        T.StructField("logical_date", T.TimestampType()),
        T.StructField("state", T.StringType()),
        T.StructField("start_ts", T.TimestampType()),
        T.StructField("end_ts", T.TimestampType()),
        T.StructField("try_number", T.IntegerType()),
    ]
)

# The three-field user event that travels on the topic, in field order.
USER_EVENT_FIELDS = ("user_id", "event_type", "timestamp")

# Decoded events as the consumer lands them.
LANDED_EVENT = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("event_date", T.DateType()),
    ]
)

# Per-user daily totals in the silver table (event_date is the partition column).
SILVER = T.StructType(
    [
        T.StructField("event_date", T.DateType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("total_amount", T.DoubleType()),
    ]
)

TOPIC_NAME = "user-events"
ROLLUP_DAG_ID = "daily_user_rollup"
