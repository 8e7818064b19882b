"""The previous row of a sequence, computed per time bucket, equals a plain per-key lag."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide import entrypoints as ep
from eventide.operators.sequence import with_previous
from eventide.sources import read_commits

SCHEMA = T.StructType(
    [
        T.StructField("g", T.StringType()),
        T.StructField("p", T.IntegerType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("v", T.LongType()),
    ]
)
START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _rows(seed: int, n: int) -> list[tuple]:
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        # One hot key holds most rows; NULL keys, NULL times and NULL values are mixed in.
        g = rnd.choice(["hot", "hot", "hot", "cold", None])
        p = rnd.choice([0, 1, None])
        ts = None if rnd.random() < 0.05 else START + dt.timedelta(minutes=rnd.randrange(0, 60 * 24 * 3))
        v = None if rnd.random() < 0.05 else rnd.randrange(-50, 1000)
        rows.append((g, p, ts, v))
    # Rows tied on (time, value): the previous row of the second copy is the first.
    rows += [("hot", 0, START, 7), ("hot", 0, START, 7)]
    return rows


def _lag(df):
    w = Window.partitionBy("g", "p").orderBy("ts", "v")
    return df.withColumn("prev", F.lag("v").over(w))


def _bag(df):
    return sorted(df.collect(), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_previous_row_matches_a_plain_lag(spark):
    df = spark.createDataFrame(_rows(1, 3000), SCHEMA)
    for bucket in (60_000_000, 3_600_000_000, 86_400_000_000 * 10):
        got = with_previous(df, ["g", "p"], ["ts", "v"], "v", "prev", bucket_micros=bucket)
        assert got.columns == ["g", "p", "ts", "v", "prev"]
        assert _bag(got) == _bag(_lag(df))


def test_first_row_of_a_key_has_no_previous(spark):
    df = spark.createDataFrame([("a", 0, START, 5), ("b", 0, START + dt.timedelta(hours=5), 9)], SCHEMA)
    got = with_previous(df, ["g", "p"], ["ts", "v"], "v", "prev")
    assert {r["g"]: r["prev"] for r in got.collect()} == {"a": None, "b": None}


def test_previous_crosses_empty_buckets(spark):
    times = [START, START + dt.timedelta(hours=30), START + dt.timedelta(days=9)]
    df = spark.createDataFrame([("a", 0, t, i) for i, t in enumerate(times)], SCHEMA)
    got = with_previous(df, ["g", "p"], ["ts", "v"], "v", "prev").orderBy("ts")
    assert [r["prev"] for r in got.collect()] == [None, 0, 1]


def test_commit_reports_on_odd_rows_equal_a_plain_lag(spark, data_root):
    commits = read_commits(spark, ep.table_path(f"{data_root}/odd", "consumer_commits"))
    w = Window.partitionBy("group_id", "topic", "partition").orderBy("commit_ts", "committed_offset")
    plain = commits.select(
        "group_id", "topic", "partition", "commit_ts", "committed_offset",
        F.lag("committed_offset").over(w).alias("previous_offset"),
    ).where(F.col("committed_offset") < F.col("previous_offset"))
    plain = plain.withColumn("replayed", F.col("previous_offset") - F.col("committed_offset"))
    assert _bag(ep.commit_rewinds(spark, f"{data_root}/odd")) == _bag(plain)
