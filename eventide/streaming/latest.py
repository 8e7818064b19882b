"""A table of every user's latest event, kept up to date from the stream.

Each micro-batch writes the latest event that it holds for each of its users, into a folder of its own.
The table is the latest of those per user.  That needs no state besides the read position: an older
event that comes later loses against the newer one already written, a replayed batch writes the same
again, and the result doesn't depend on how the stream is cut.  Every ``MERGE_EVERY``-th batch writes the
whole table, so readers open the files of that many batches at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eventide.functions.codec import DECODED_TOPIC_SQL
from eventide.schemas import LANDED_EVENT
from eventide.session import create_table
from eventide.streaming.aggregates import BATCH, DRAIN, MERGE_EVERY, WHOLE, update_schema, updates_since_whole
from eventide.streaming.consumer import decode_stream, quarantine_batch, quarantine_schema

LATEST_EVENT = T.StructType([LANDED_EVENT[c] for c in ("user_id", "event_type", "event_time", "partition", "offset")])


def latest_events(events: DataFrame) -> DataFrame:
    """Each user's event with the greatest event_time, then partition, then offset."""
    latest = F.max(F.struct("event_time", "partition", "offset", "event_type")).alias("e")
    return events.groupBy("user_id").agg(latest).select("user_id", "e.event_type", "e.event_time", "e.partition", "e.offset")


def keep_latest(
    records: DataFrame, table_path: str, quarantine_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Update the table at ``table_path`` from a stream of topic records; corrupt ones go to quarantine.

    Events without a user or a time can't be anyone's latest and are left out.
    """
    spark = records.sparkSession
    create_table(spark, update_schema(LATEST_EVENT), table_path, [WHOLE, BATCH])
    create_table(spark, quarantine_schema(), quarantine_path, [BATCH])

    def update(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            quarantine_batch(batch, batch_id, quarantine_path)
            timed = batch.where("not is_corrupt and user_id is not null and event_time is not null")
            rows, whole = latest_events(timed), int((batch_id + 1) % MERGE_EVERY == 0)
            if whole:
                earlier = updates_since_whole(spark, table_path, LATEST_EVENT, before=batch_id).drop(BATCH)
                rows = latest_events(earlier.unionByName(rows))
            rows.write.mode("overwrite").parquet(f"{table_path.rstrip('/')}/{WHOLE}={whole}/{BATCH}={batch_id}")
        finally:
            batch.unpersist()

    stream = decode_stream(records).writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
    return stream.trigger(**(trigger or DRAIN)).start()


def read_latest(spark: SparkSession, table_path: str) -> DataFrame:
    """The table: one row for each user."""
    return latest_events(updates_since_whole(spark, table_path, LATEST_EVENT))


# Reference SQL (DuckDB).
LATEST_USER_EVENT_SQL = f"""
SELECT user_id, event_type, event_time, partition, "offset" FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_time DESC, partition DESC, "offset" DESC) AS n
  FROM ({DECODED_TOPIC_SQL}) WHERE NOT is_corrupt AND user_id IS NOT NULL AND event_time IS NOT NULL
) WHERE n = 1
"""
