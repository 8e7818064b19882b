"""A copy of both flows for analysts and test environments, without readable user ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.codec import DECODED_TOPIC_SQL
from eventide.functions.masking import pseudonym
from eventide.functions.time import folder_date, utc_date, utc_date_sql
from eventide.operators.common import valid_events

MASKED = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("user_key", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("day", T.DateType()),
        T.StructField("amount", T.DoubleType()),
    ]
)


def masked_events(bronze: DataFrame, records: DataFrame, secret: str) -> DataFrame:
    """Rows of both flows with ``user_key`` for the user: the same in both, and different under another secret.

    Properties, message keys and raw payloads may name a user and are left out.  Repeated rows stay.
    """
    key = pseudonym("user_id", secret).alias("user_key")
    landed = bronze.select(
        F.lit("bronze").alias("source"), key, "event_type", F.col("event_ts").alias("event_time"), folder_date("day_folder").alias("day"), "amount"
    )
    sent = valid_events(records).select(
        F.lit("topic").alias("source"), key, "event_type", "event_time", utc_date("event_time").alias("day"), F.lit(None).cast("double").alias("amount")
    )
    return landed.unionByName(sent)


def mask_events(bronze: DataFrame, records: DataFrame, path: str, secret: str) -> None:
    """Write the masked copy of both flows as a table of its own; an existing one is an error."""
    masked_events(bronze, records, secret).write.mode("errorifexists").parquet(path)


def read_masked(spark: SparkSession, path: str) -> DataFrame:
    """The masked copy written by :func:`mask_events`."""
    return spark.read.schema(MASKED).parquet(path)


# Reference SQL (DuckDB) for everything but the keys, of which it has only whether there is one.
MASK_EVENTS_SQL = f"""
SELECT 'bronze' AS source, user_id IS NOT NULL AS has_key, event_type, event_ts AS event_time, CAST(day_folder AS DATE) AS day, amount
FROM bronze_events
UNION ALL
SELECT 'topic', user_id IS NOT NULL, event_type, event_time, {utc_date_sql("event_time")}, CAST(NULL AS DOUBLE)
FROM ({DECODED_TOPIC_SQL}) WHERE NOT is_corrupt
"""
