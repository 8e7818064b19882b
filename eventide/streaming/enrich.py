"""Events from the stream with what the lake already knows about their user.

What the lake knows is kept as one row for each user and folder day, written from bronze by a batch job
(:func:`write_user_days`).  Each micro-batch reads the rows of its own users only, so the work of a batch
follows its events and their users' history, not the raw rows of the lake.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eventide.functions.codec import DECODED_TOPIC_SQL
from eventide.functions.money import money_sum, money_sum_sql
from eventide.functions.time import folder_date, utc_date_sql
from eventide.schemas import LANDED_EVENT
from eventide.session import create_table
from eventide.streaming.aggregates import BATCH, DRAIN
from eventide.streaming.consumer import decode_stream, overwrite_batch, quarantine_batch, quarantine_schema

USER_DAY = T.StructType(
    [T.StructField("user_id", T.LongType()), T.StructField("day", T.DateType()), T.StructField("spent", T.DoubleType())]
)
ENRICHED_EVENT = T.StructType(
    [
        *(LANDED_EVENT[c] for c in ("partition", "offset", "user_id", "event_type", "event_time")),
        T.StructField("spent_before", T.DoubleType()),
        T.StructField("last_day", T.DateType()),
    ]
)


def write_user_days(bronze: DataFrame, path: str) -> None:
    """Write what each user spent on each folder day, refunds included; NULL for days without any amount.

    NaN amounts don't count.  A table already at ``path`` is an error: a new state of the lake is a new table.
    """
    spent = money_sum(F.when(~F.isnan("amount"), F.col("amount"))).alias("spent")
    known = bronze.where(F.col("user_id").isNotNull())
    known.groupBy("user_id", folder_date("day_folder").alias("day")).agg(spent).write.parquet(path)


def with_user_past(events: DataFrame, user_days: DataFrame) -> DataFrame:
    """Add ``spent_before`` and ``last_day``: the user's total and latest folder day before the day of the event.

    The past is worked out once for each user and event day, in one pass over the user's days in order, and
    then joined to the events.  Events without a user or a time have no past.
    """
    asked = events.where("user_id is not null and event_date is not null").select("user_id", F.col("event_date").alias("day")).distinct()
    relevant = user_days.join(asked.select("user_id").distinct(), "user_id", "left_semi")
    both = relevant.withColumn("past_day", F.col("day")).unionByName(asked.withColumn("asked", F.lit(True)), allowMissingColumns=True)
    before = Window.partitionBy("user_id").orderBy(F.unix_date("day")).rangeBetween(Window.unboundedPreceding, -1)
    past = both.select(
        "user_id", F.col("day").alias("event_date"), "asked",
        money_sum("spent", over=before).alias("spent_before"), F.max("past_day").over(before).alias("last_day"),
    ).where("asked").drop("asked")
    return events.join(past, ["user_id", "event_date"], "left").fillna(0.0, ["spent_before"])


def enrich_events(
    records: DataFrame, user_days: str, enriched_path: str, quarantine_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Write every valid event of a stream of topic records with its user's past; corrupt records go to quarantine.

    ``user_days`` is the table of :func:`write_user_days`.  Redelivered records stay, and a batch that is
    replayed after a failure replaces what it wrote before.
    """
    spark = records.sparkSession
    create_table(spark, T.StructType([*ENRICHED_EVENT, T.StructField(BATCH, T.LongType())]), enriched_path, [BATCH])
    create_table(spark, quarantine_schema(), quarantine_path, [BATCH])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            quarantine_batch(batch, batch_id, quarantine_path)
            known = batch.sparkSession.read.schema(USER_DAY).parquet(user_days)
            events = with_user_past(batch.where(~F.col("is_corrupt")), known)
            overwrite_batch(events.select(*ENRICHED_EVENT.fieldNames(), F.lit(batch_id).alias(BATCH)), enriched_path, [BATCH])
        finally:
            batch.unpersist()

    stream = decode_stream(records).writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return stream.trigger(**(trigger or DRAIN)).start()


def read_enriched(spark: SparkSession, path: str) -> DataFrame:
    """The enriched events, one row for each valid record."""
    return spark.read.schema(ENRICHED_EVENT).parquet(path).select(*ENRICHED_EVENT.fieldNames())


# Reference SQL (DuckDB).
ENRICH_EVENTS_SQL = f"""
WITH events AS (SELECT *, {utc_date_sql("event_time")} AS day FROM ({DECODED_TOPIC_SQL}) WHERE NOT is_corrupt
), asked AS (SELECT DISTINCT user_id, day FROM events
), past AS (
  SELECT a.user_id, a.day, {money_sum_sql("amount")} AS spent, max(CAST(day_folder AS DATE)) AS last_day
  FROM asked a JOIN (SELECT user_id, day_folder, CASE WHEN NOT isnan(amount) THEN amount END AS amount FROM bronze_events) b
    ON b.user_id = a.user_id AND CAST(day_folder AS DATE) < a.day
  GROUP BY 1, 2
)
SELECT partition, "offset", e.user_id, event_type, event_time, coalesce(spent, 0) AS spent_before, last_day
FROM events e LEFT JOIN past p ON p.user_id = e.user_id AND p.day = e.day
"""
