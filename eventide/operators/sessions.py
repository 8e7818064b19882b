"""Sessions: a user's events split wherever the gap between two exceeds a limit.

A plain ``Window.partitionBy(user)`` would sort all of a user's events in one
task, and one very active user can hold a large share of all events.  Instead
events are partitioned by (user, time bucket) and sorted once inside each
bucket.  What crosses a bucket border is taken from a small per-bucket summary
(one row per active user-bucket: first and last event time, last session
start found inside the bucket), scanned with a window per user.  Bucket width
does not change the result, only how the work is spread.

The events are folded into per-bucket segments that are checkpointed, so the
event pass runs once and a lost executor does not send the job back to the
topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.codec import DECODED_TOPIC_SQL
from eventide.functions.time import MICROS_PER_HOUR, MICROS_PER_SECOND


def session_segments(
    events: DataFrame,
    user: str = "user_id",
    ts: str = "event_time",
    gap_seconds: int = 1800,
    bucket_micros: int = MICROS_PER_HOUR,
) -> DataFrame:
    """The event pass of :func:`sessionize`: events folded into per-bucket segments.

    One row per (``_u`` user, ``_b`` bucket start, ``_inner_start``): the head of
    the bucket (``_inner_start`` NULL) or a session opened inside it, with its
    first and last event time (microseconds) and event count.
    """
    gap = F.lit(gap_seconds * MICROS_PER_SECOND)
    t = F.unix_micros(F.col(ts))
    rows = events.where(F.col(user).isNotNull() & F.col(ts).isNotNull()).select(
        F.col(user).alias("_u"), t.alias("_t")
    )
    rows = rows.withColumn("_b", rows["_t"] - F.pmod(rows["_t"], F.lit(bucket_micros)))

    # Inside each bucket: the previous event, whether this event opens a session
    # (not decidable yet for the bucket's first event), and the latest such
    # opening so far.  The range frame includes events with an equal time.
    in_bucket = Window.partitionBy("_u", "_b").orderBy("_t")
    prev = F.lag("_t").over(in_bucket)
    opens = prev.isNotNull() & (F.col("_t") - prev > gap)
    marked = rows.withColumn("_open_t", F.when(opens, F.col("_t"))).withColumn(
        "_inner_start",
        F.max("_open_t").over(in_bucket.rangeBetween(Window.unboundedPreceding, Window.currentRow)),
    )

    # Fold each bucket into segments: the head (events before the first opening
    # inside the bucket, whose session is decided across buckets) and one
    # segment per session opened inside it.
    return marked.groupBy("_u", "_b", "_inner_start").agg(
        F.min("_t").alias("_seg_first"), F.max("_t").alias("_seg_last"), F.count("*").alias("_n")
    )


def sessionize(
    events: DataFrame,
    user: str = "user_id",
    ts: str = "event_time",
    gap_seconds: int = 1800,
    bucket_micros: int = MICROS_PER_HOUR,
) -> DataFrame:
    """One row per session: ``user_id``, ``session_start``, ``session_end``, ``events``.

    A new session starts when an event comes more than ``gap_seconds`` after the
    user's previous event; an event exactly ``gap_seconds`` later stays in the
    session.  Events with equal times always share a session.  Segments are far
    fewer than events and are materialised once, so events are read and sorted
    only once.
    """
    gap = F.lit(gap_seconds * MICROS_PER_SECOND)
    segments = session_segments(events, user, ts, gap_seconds, bucket_micros).checkpoint(eager=True)

    # Per bucket, then carried along each user's buckets in time order.
    per_user = Window.partitionBy("_u").orderBy("_b")
    summary = segments.groupBy("_u", "_b").agg(
        F.min("_seg_first").alias("_first"),
        F.max("_seg_last").alias("_last"),
        F.max("_inner_start").alias("_last_open"),
    )
    before = F.lag("_last").over(per_user)
    first_opens = before.isNull() | (F.col("_first") - before > gap)
    summary = summary.withColumn("_first_start", F.when(first_opens, F.col("_first"))).withColumn(
        "_bucket_start", F.coalesce(F.col("_last_open"), F.col("_first_start"))
    )
    carried = summary.select(
        "_u",
        "_b",
        "_first_start",
        F.max("_bucket_start").over(per_user.rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"),
    )

    start = F.coalesce(F.col("_inner_start"), F.col("_first_start"), F.col("_carry"))
    # Both sides grow with the events, but Spark takes decoded payloads for far smaller than they are
    # and would broadcast them.
    return (
        segments.join(carried.hint("merge"), ["_u", "_b"])
        .groupBy(F.col("_u").alias("user_id"), start.alias("_start"))
        .agg(F.max("_seg_last").alias("_end"), F.sum("_n").alias("events"))
        .select(
            "user_id",
            F.timestamp_micros("_start").alias("session_start"),
            F.timestamp_micros("_end").alias("session_end"),
            "events",
        )
    )


# Reference SQL (DuckDB): sessions of valid topic events with a 30-minute gap,
# written the direct way, one window per user.
USER_SESSIONS_SQL = f"""
WITH ev AS (
  SELECT user_id, epoch_us(event_time) AS t FROM ({DECODED_TOPIC_SQL})
  WHERE NOT is_corrupt AND user_id IS NOT NULL AND event_time IS NOT NULL
), flagged AS (
  SELECT *, CASE WHEN lag(t) OVER w IS NULL OR t - lag(t) OVER w > 1800000000 THEN 1 ELSE 0 END AS s
  FROM ev WINDOW w AS (PARTITION BY user_id ORDER BY t)
), numbered AS (
  SELECT *, sum(s) OVER (PARTITION BY user_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS k FROM flagged
)
SELECT user_id, timezone('UTC', make_timestamp(min(t))) AS session_start,
       timezone('UTC', make_timestamp(max(t))) AS session_end, count(*) AS events
FROM numbered GROUP BY user_id, k
"""
