"""How long topic records wait until consumer groups have committed past them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.time import micros_between, utc_date, utc_date_sql, whole_seconds

_POSITION = ["group_id", "topic", "partition"]
_DAY = ["group_id", "topic", "day"]
OFFSETS_PER_SPAN = 1 << 20
OFFSETS_PER_BUCKET = 1 << 12
PERCENT = {"median_seconds": 50, "p95_seconds": 95, "max_seconds": 100}


def first_passes(commits: DataFrame) -> DataFrame:
    """Per group and partition, ranges of offsets (start to before stop) with when the group first passed them.

    The first commit past an offset is a running minimum of times from the greatest committed offset down.
    It is taken within spans of offsets, each of which starts from a summary of the spans above it, so a
    partition with very many commits is not sorted in one task.
    """
    span = F.floor(F.col("committed_offset") / OFFSETS_PER_SPAN).alias("span")
    reached = commits.groupBy(*_POSITION, span, "committed_offset").agg(F.min("commit_ts").alias("commit_ts"))
    spans = reached.groupBy(*_POSITION, "span").agg(F.min("commit_ts").alias("soonest"), F.max("committed_offset").alias("top"))
    by_span = Window.partitionBy(*_POSITION).orderBy("span")
    carried = spans.select(
        *_POSITION,
        "span",
        F.min("soonest").over(by_span.rowsBetween(1, Window.unboundedFollowing)).alias("above"),
        F.coalesce(F.lag("top").over(by_span), F.lit(0)).alias("below"),
    )
    inside = Window.partitionBy(*_POSITION, "span").orderBy("committed_offset")
    return (
        reached.join(carried, [*_POSITION, "span"])
        .select(
            *_POSITION,
            F.coalesce(F.lag("committed_offset").over(inside), "below").alias("start"),
            F.col("committed_offset").alias("stop"),
            F.least(F.min("commit_ts").over(inside.rowsBetween(0, Window.unboundedFollowing)), "above").alias("passed_at"),
        )
        .where("start < stop")
    )


def _delays(commits: DataFrame, records: DataFrame) -> DataFrame:
    """How many records of each group, topic and day waited for how many microseconds."""
    bucket = F.floor(F.col("offset") / OFFSETS_PER_BUCKET)
    ranges = first_passes(commits).withColumn(
        "bucket", F.explode(F.sequence(F.floor(F.col("start") / OFFSETS_PER_BUCKET), F.floor((F.col("stop") - 1) / OFFSETS_PER_BUCKET)))
    )
    sent = records.select("topic", "partition", "offset", F.col("timestamp").alias("sent_at"), bucket.alias("bucket"))
    passed = sent.join(ranges, ["topic", "partition", "bucket"]).where("offset >= start and offset < stop")
    return passed.groupBy("group_id", "topic", utc_date("sent_at").alias("day"), micros_between("sent_at", "passed_at").alias("delay")).agg(
        F.count("*").alias("n")
    )


def _exact_quantiles(delays: DataFrame) -> DataFrame:
    """The delays at the positions that PERCENT name, in ascending order, without sorting a whole day in one task.

    Delays are counted per second.  Only the second that holds a position is then looked at by microsecond.
    """
    second = whole_seconds("delay")
    by_second = delays.groupBy(*_DAY, second.alias("second")).agg(F.sum("n").alias("n"))
    whole = Window.partitionBy(*_DAY)
    up_to = whole.orderBy("second").rowsBetween(Window.unboundedPreceding, 0)
    counted = by_second.select(*_DAY, "second", "n", F.sum("n").over(whole).alias("passed"), F.sum("n").over(up_to).alias("reached"))
    places = F.explode(
        F.array(*(F.struct(F.lit(name).alias("name"), F.expr(f"({share} * passed + 99) div 100").alias("place")) for name, share in PERCENT.items()))
    )
    wanted = counted.select("*", places.alias("of")).where("of.place <= reached and of.place > reached - n")
    wanted = wanted.select(*_DAY, "second", "passed", "of.name", (F.col("of.place") - F.col("reached") + F.col("n")).alias("place"))
    within = Window.partitionBy(*_DAY, "second").orderBy("delay").rowsBetween(Window.unboundedPreceding, 0)
    placed = delays.withColumn("second", second).join(wanted.select(*_DAY, "second").distinct(), [*_DAY, "second"], "left_semi")
    placed = placed.withColumn("reached", F.sum("n").over(within))
    found = placed.join(wanted, [*_DAY, "second"]).where("place <= reached and place > reached - n")
    values = [F.max(F.when(F.col("name") == name, F.col("delay") / 1e6)).alias(name) for name in PERCENT]
    return found.groupBy(*_DAY).agg(F.max("passed").alias("passed"), *values)


def consume_delay(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Per group, topic and UTC day of sending: records, those the group has passed, and their exact delays.

    A group is paired with all records of the partitions in which it ever committed.  Later rewinds do not
    undo that a record was passed.  Records meet offset ranges in buckets of offsets, never all commits.
    """
    days = records.groupBy("topic", "partition", utc_date("timestamp").alias("day")).agg(F.count("*").alias("n"))
    paired = days.join(commits.select(*_POSITION).distinct(), ["topic", "partition"]).groupBy(*_DAY).agg(F.sum("n").alias("records"))
    quantiles = _exact_quantiles(_delays(commits, records).checkpoint(eager=True))  # read twice
    return paired.join(quantiles, _DAY, "left").select(
        *_DAY, "records", F.coalesce("passed", F.lit(0)).cast("bigint").alias("passed"), *PERCENT
    )


# Reference SQL (DuckDB).
CONSUME_DELAY_SQL = f"""
WITH pairs AS (
  SELECT g.group_id, r.topic, {utc_date_sql("r.timestamp")} AS day,
         (SELECT min(epoch_us(c.commit_ts)) FROM consumer_commits c
          WHERE c.group_id = g.group_id AND c.topic = r.topic AND c.partition = r.partition
            AND c.committed_offset > r."offset") - epoch_us(r.timestamp) AS delay
  FROM topic_messages r JOIN (SELECT DISTINCT group_id, topic, partition FROM consumer_commits) g
    ON g.topic = r.topic AND g.partition = r.partition
), sorted AS (
  SELECT group_id, topic, day, count(*) AS records, count(delay) AS passed,
         list_sort(list(delay) FILTER (WHERE delay IS NOT NULL)) AS delays
  FROM pairs GROUP BY 1, 2, 3
)
SELECT group_id, topic, day, records, passed, delays[(50 * passed + 99) // 100] / 1e6 AS median_seconds,
       delays[(95 * passed + 99) // 100] / 1e6 AS p95_seconds, delays[passed] / 1e6 AS max_seconds
FROM sorted
"""
