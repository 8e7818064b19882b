"""Producer and quarantine jobs on a topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from eventide.operators.envelope import encode_events
from eventide.operators.topic_stats import corrupt_records
from eventide.schemas import TOPIC_RECORD
from eventide.sources.topic import TopicSpec, publish


def publish_events(bronze: DataFrame, spec: TopicSpec) -> None:
    """Publish every bronze row, repeats included, as one keyless JSON message."""
    publish(encode_events(bronze).select("value"), spec)


def quarantine_corrupt(records: DataFrame, path: str) -> None:
    """Write the records whose payload cannot be decoded to a quarantine table."""
    corrupt_records(records).write.mode("errorifexists").parquet(path)


def read_quarantined(spark: SparkSession, path: str) -> DataFrame:
    """The quarantine table written by :func:`quarantine_corrupt`."""
    names = ["topic", "partition", "offset", "key", "value", "timestamp"]
    schema = T.StructType([TOPIC_RECORD[c] for c in names])
    return spark.read.schema(schema).parquet(path)
