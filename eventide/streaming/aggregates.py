"""Running aggregates over the event stream, kept exact to the end of the stream.

The aggregation state lives in the query's checkpoint and no watermark is set,
so no event is ever dropped as late; the state holds one entry per output key
(hour, type, user-day), which grows with the result, not with the input.  In
``update`` mode each micro-batch emits the keys it changed; they are written
to a folder of that batch (a replayed batch overwrites its own), and the
current table is, for every key, the row of its latest batch.  Every
``MERGE_EVERY``-th batch writes the whole table instead, so readers open the
files of that many batches at most, however long the stream has run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eventide.functions.codec import DECODED_TOPIC_SQL
from eventide.functions.time import utc_date
from eventide.operators.activity import distinct_estimate
from eventide.session import create_table, disk_state
from eventide.functions.time import micros_to_timestamp_sql, utc_date_sql

BATCH = "batch_id"
WHOLE = "is_whole"  #: 1 for a batch that holds the whole table, 0 for one with its changes only
MERGE_EVERY = 50
DRAIN = {"availableNow": True}


def write_updates(
    aggregated: DataFrame,
    keys: list[str],
    out_path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Run a streaming aggregate in update mode, writing the ``keys`` that each batch changed.

    The state is kept in RocksDB unless the session has chosen a state store
    (see :func:`eventide.session.disk_state`).
    """
    schema = aggregated.schema
    create_table(aggregated.sparkSession, update_schema(schema), out_path, [WHOLE, BATCH])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        whole = int((batch_id + 1) % MERGE_EVERY == 0)
        if whole:
            earlier = updates_since_whole(batch.sparkSession, out_path, schema, before=batch_id)
            batch = _latest(earlier.unionByName(batch.withColumn(BATCH, F.lit(batch_id).cast("bigint"))), keys)
        batch.write.mode("overwrite").parquet(f"{out_path.rstrip('/')}/{WHOLE}={whole}/{BATCH}={batch_id}")

    writer = aggregated.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    with disk_state(aggregated.sparkSession):
        return writer.trigger(**(trigger or DRAIN)).start()


def update_schema(schema: T.StructType) -> T.StructType:
    """The columns of a table of updates: those of the rows, and which batch wrote them."""
    return T.StructType([*schema, T.StructField(WHOLE, T.IntegerType()), T.StructField(BATCH, T.LongType())])


def updates_since_whole(spark: SparkSession, out_path: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """The last batch (of those ``before`` one) that holds the whole table, and all changes since."""
    updates = spark.read.schema(update_schema(schema)).parquet(out_path)
    if before is not None:
        updates = updates.where(F.col(BATCH) < before)
    start = updates.where(F.col(WHOLE) == 1).agg(F.max(BATCH)).first()[0]
    if start is not None:
        updates = updates.where(F.col(BATCH) >= start)
    return updates.drop(WHOLE)


def _latest(updates: DataFrame, keys: list[str]) -> DataFrame:
    """For each key, the values written by its latest batch."""
    names = [c for c in updates.columns if c != BATCH]
    values = F.struct(*(c for c in names if c not in keys))
    return updates.groupBy(*keys).agg(F.max_by(values, F.col(BATCH)).alias("_v")).select(*keys, "_v.*").select(*names)


def read_final(spark: SparkSession, out_path: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """The current aggregate: for each key, the values written by its latest batch."""
    return _latest(updates_since_whole(spark, out_path, schema), keys)


def _hourly(events: DataFrame):
    return F.window("event_time", "1 hour")


def hourly_event_counts_stream(events: DataFrame) -> DataFrame:
    """Events per tumbling UTC hour of event time and byte-exact event type."""
    timed = events.where(F.col("event_time").isNotNull())
    return (
        timed.groupBy(_hourly(timed).alias("w"), "event_type")
        .agg(F.count("*").alias("events"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "event_type",
            "events",
        )
    )


def approx_hourly_users_stream(events: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct users per tumbling UTC hour of event time (one HLL sketch per hour in state)."""
    timed = events.where(F.col("event_time").isNotNull() & F.col("user_id").isNotNull())
    return (
        timed.groupBy(_hourly(timed).alias("w"))
        .agg(distinct_estimate("user_id", lg_k).alias("users"))
        .select(F.col("w.start").alias("window_start"), "users")
    )


def user_day_counts_stream(events: DataFrame) -> DataFrame:
    """Running events and purchases per UTC event day and user."""
    purchase = F.coalesce(F.col("event_type") == F.lit("purchase"), F.lit(False))
    return events.groupBy(utc_date("event_time").alias("event_date"), "user_id").agg(
        F.count("*").alias("events"), F.count_if(purchase).alias("purchases")
    )


# Reference SQL (DuckDB) for the final state of the exact aggregates above.
_HOUR_START = "epoch_us(event_time) - (epoch_us(event_time) % 3600000000)"

HOURLY_EVENT_COUNTS_SQL = f"""
SELECT {micros_to_timestamp_sql(_HOUR_START)} AS window_start,
       {micros_to_timestamp_sql(_HOUR_START + " + 3600000000")} AS window_end,
       event_type, count(*) AS events
FROM ({DECODED_TOPIC_SQL}) WHERE NOT is_corrupt AND event_time IS NOT NULL
GROUP BY 1, 2, 3
"""

STREAM_USER_DAY_COUNTS_SQL = f"""
SELECT {utc_date_sql("event_time")} AS event_date, user_id, count(*) AS events,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases
FROM ({DECODED_TOPIC_SQL}) WHERE NOT is_corrupt GROUP BY 1, 2
"""
