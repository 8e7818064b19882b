"""Consumer-group positions against the topic: lag, restart backlog, rewinds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.time import micros_to_timestamp_sql, utc_hour
from eventide.operators.sequence import with_previous

_POSITION = ["group_id", "topic", "partition"]


def latest_commits(commits: DataFrame) -> DataFrame:
    """Per group and partition, the commit with the greatest time (ties: greatest offset)."""
    latest = F.max(F.struct("commit_ts", "committed_offset"))
    return commits.groupBy(*_POSITION).agg(latest.alias("_l")).select(
        *_POSITION, "_l.committed_offset", "_l.commit_ts"
    )


def end_offsets(records: DataFrame) -> DataFrame:
    """Per topic partition, the offset after the last record."""
    return records.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))


def consumer_lag(commits: DataFrame, records: DataFrame) -> DataFrame:
    """How far each group's latest committed position trails the end of each partition."""
    ends = end_offsets(records)
    return latest_commits(commits).join(ends, ["topic", "partition"], "left").select(
        *_POSITION,
        "committed_offset",
        "commit_ts",
        F.coalesce(F.col("end_offset"), F.lit(0).cast("bigint")).alias("end_offset"),
        (F.coalesce(F.col("end_offset"), F.lit(0)) - F.col("committed_offset")).alias("lag"),
    )


def restart_positions(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Where every group would start reading every partition that holds records.

    The start is the group's latest committed offset there, or the partition's
    smallest offset when the group never committed in it.  The pairs are the
    product of the distinct groups and the topic partitions, two small
    aggregated dimensions; no record-level rows take part in the product.
    """
    groups = commits.select("group_id").distinct()
    partitions = records.groupBy("topic", "partition").agg(F.min("offset").alias("_first"))
    pairs = groups.crossJoin(partitions)
    committed = latest_commits(commits).select(*_POSITION, "committed_offset")
    return pairs.join(committed, _POSITION, "left").select(
        *_POSITION, F.coalesce(F.col("committed_offset"), F.col("_first")).alias("start_offset")
    )


def resume_backlog(commits: DataFrame, records: DataFrame) -> DataFrame:
    """The records each group would read on restart, payloads unchanged.

    The start positions are a small dimension.  Spark broadcasts them when it has
    seen how small they are, and otherwise splits the partitions of a busy topic.
    """
    return (
        records.join(restart_positions(commits, records), ["topic", "partition"])
        .where(F.col("offset") >= F.col("start_offset"))
        .select(*_POSITION, "offset", "value")
    )


def _with_previous_commit(positions: DataFrame, out: str) -> DataFrame:
    """Each commit with the offset of the group's commit before it in the same partition.

    Commits are ordered by time, then offset.  A group that commits very often
    in one partition is spread over tasks by hour instead of sorted in one.
    """
    return with_previous(positions, _POSITION, ["commit_ts", "committed_offset"], "committed_offset", out)


def commit_rewinds(commits: DataFrame) -> DataFrame:
    """Commits that moved a group's position backwards, and how many records they replay."""
    positions = commits.select(*_POSITION, "commit_ts", "committed_offset")
    return (
        _with_previous_commit(positions, "previous_offset")
        .where(F.col("committed_offset") < F.col("previous_offset"))
        .withColumn("replayed", F.col("previous_offset") - F.col("committed_offset"))
    )


def consumer_throughput(commits: DataFrame) -> DataFrame:
    """Per group, partition and UTC hour of commit: commits, offsets advanced and offsets rewound.

    Each commit is compared with the one before it for the same group and
    partition (ordered by time, then offset); the first commit of a partition
    moves nothing.
    """
    positions = commits.select(*_POSITION, "commit_ts", "committed_offset")
    steps = _with_previous_commit(positions, "_previous").select(
        *_POSITION, "commit_ts", (F.col("committed_offset") - F.col("_previous")).alias("_step")
    )
    return steps.groupBy(*_POSITION, utc_hour("commit_ts").alias("hour")).agg(
        F.count("*").alias("commits"),
        F.coalesce(F.sum(F.when(F.col("_step") > 0, F.col("_step"))), F.lit(0)).cast("bigint").alias("advanced"),
        F.coalesce(F.sum(F.when(F.col("_step") < 0, -F.col("_step"))), F.lit(0)).cast("bigint").alias("rewound"),
    )


# Reference SQL (DuckDB) for the reports above, over tables registered as views.
_LATEST_COMMITS_SQL = """
SELECT group_id, topic, partition,
       arg_max(committed_offset, (commit_ts, committed_offset)) AS committed_offset,
       max(commit_ts) AS commit_ts
FROM consumer_commits GROUP BY 1, 2, 3
"""

CONSUMER_LAG_SQL = f"""
SELECT c.group_id, c.topic, c.partition, c.committed_offset, c.commit_ts,
       coalesce(e.end_offset, 0) AS end_offset, coalesce(e.end_offset, 0) - c.committed_offset AS lag
FROM ({_LATEST_COMMITS_SQL}) c
LEFT JOIN (SELECT topic, partition, max("offset") + 1 AS end_offset FROM topic_messages GROUP BY 1, 2) e
  ON c.topic = e.topic AND c.partition = e.partition
"""

RESUME_BACKLOG_SQL = f"""
WITH starts AS (
  SELECT g.group_id, p.topic, p.partition, coalesce(c.committed_offset, p.first_offset) AS start_offset
  FROM (SELECT DISTINCT group_id FROM consumer_commits) g
  CROSS JOIN (SELECT topic, partition, min("offset") AS first_offset FROM topic_messages GROUP BY 1, 2) p
  LEFT JOIN ({_LATEST_COMMITS_SQL}) c
    ON c.group_id = g.group_id AND c.topic = p.topic AND c.partition = p.partition
)
SELECT s.group_id, r.topic, r.partition, r."offset", r.value
FROM topic_messages r JOIN starts s ON r.topic = s.topic AND r.partition = s.partition
WHERE r."offset" >= s.start_offset
"""

COMMIT_REWINDS_SQL = """
SELECT group_id, topic, partition, commit_ts, committed_offset, previous_offset,
       previous_offset - committed_offset AS replayed
FROM (
  SELECT *, lag(committed_offset) OVER (
    PARTITION BY group_id, topic, partition ORDER BY commit_ts, committed_offset) AS previous_offset
  FROM consumer_commits
) WHERE committed_offset < previous_offset
"""

CONSUMER_THROUGHPUT_SQL = f"""
SELECT group_id, topic, partition,
       {micros_to_timestamp_sql("epoch_us(commit_ts) - (epoch_us(commit_ts) % 3600000000)")} AS hour,
       count(*) AS commits,
       CAST(coalesce(sum(step) FILTER (WHERE step > 0), 0) AS BIGINT) AS advanced,
       CAST(coalesce(sum(-step) FILTER (WHERE step < 0), 0) AS BIGINT) AS rewound
FROM (
  SELECT *, committed_offset - lag(committed_offset) OVER (
    PARTITION BY group_id, topic, partition ORDER BY commit_ts, committed_offset) AS step
  FROM consumer_commits
) GROUP BY 1, 2, 3, 4
"""
