"""Sum semantics of the rollup and time-zone independence of derived days."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from eventide.functions import utc_date, utc_hour


@pytest.mark.parametrize("zone", ["UTC", "Asia/Seoul", "America/Los_Angeles", "Asia/Kolkata"])
def test_day_and_hour_boundaries_in_any_session_zone(spark, zone):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(1705363199999999,), (1705363200000000,)], "us bigint").select(
            F.timestamp_micros("us").alias("ts")
        )
        got = df.select(utc_date("ts").alias("d"), F.unix_micros(utc_hour("ts")).alias("h")).collect()
        assert [r["d"] for r in got] == [dt.date(2024, 1, 15), dt.date(2024, 1, 16)]
        assert [r["h"] for r in got] == [1705359600000000, 1705363200000000]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
