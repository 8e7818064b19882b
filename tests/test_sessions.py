"""Sessionization against a brute-force walk over each user's events."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from eventide.operators import sessionize

GAP = 1800 * 1_000_000


def brute_force(rows):
    by_user = {}
    for u, t in rows:
        if u is None or t is None:
            continue
        by_user.setdefault(u, []).append(t)
    out = []
    for u, ts in by_user.items():
        ts.sort()
        start = prev = ts[0]
        n = 1
        for t in ts[1:]:
            if t - prev > GAP:
                out.append((u, start, prev, n))
                start, n = t, 0
            n += 1
            prev = t
        out.append((u, start, prev, n))
    return sorted(out)


def _rows():
    rng = random.Random(7)
    rows = []
    base = 1_704_067_200_000_000
    for u in [1, 2, 3, None]:
        t = base
        for _ in range(300 if u == 1 else 40):
            t += rng.choice([0, 1, GAP, GAP + 1, 5 * 60_000_000, 3 * 3_600_000_000])
            rows.append((u, t))
    rows.append((4, None))
    rows.append((5, base))
    return rows


@pytest.mark.parametrize("bucket_minutes", [1, 7, 60, 24 * 60])
def test_sessions_match_brute_force_for_any_bucket_width(spark, bucket_minutes):
    rows = _rows()
    df = spark.createDataFrame(rows, "user_id bigint, us bigint").select(
        "user_id", F.timestamp_micros("us").alias("event_time")
    )
    got = sessionize(df, bucket_micros=bucket_minutes * 60_000_000).select(
        "user_id", F.unix_micros("session_start"), F.unix_micros("session_end"), "events"
    )
    assert sorted(tuple(r) for r in got.collect()) == brute_force(rows)
