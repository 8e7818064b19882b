"""Approximate reports stay within their stated error against exact answers."""

from __future__ import annotations

import math

import pytest

from pyspark.sql import functions as F

from eventide import entrypoints as ep
from eventide.functions import folder_date, utc_hour

SCALES = ["sf0.01", "sf0.1", "odd"]


@pytest.fixture(params=SCALES)
def scale_tables(request, data_root):
    return f"{data_root}/{request.param}"


def _within(estimate: int, exact: int) -> bool:
    if exact <= 100:
        return abs(estimate - exact) <= 1
    return abs(estimate - exact) <= 0.05 * exact


def test_approx_daily_users(spark, scale_tables):
    tables = scale_tables
    est = {r["event_date"]: r["users"] for r in ep.approx_daily_users(spark, tables).collect()}
    exact = {r["event_date"]: r["users"] for r in ep.daily_active_users(spark, tables).collect()}
    assert est.keys() == exact.keys()
    assert all(_within(est[d], exact[d]) for d in exact)


def test_approx_hourly_users(spark, scale_tables):
    tables = scale_tables
    est = {r["window_start"]: r["users"] for r in ep.approx_hourly_users(spark, tables).collect()}
    events = ep.json_decode(spark, tables).where(
        ~F.col("is_corrupt") & F.col("user_id").isNotNull() & F.col("event_time").isNotNull()
    )
    exact = {
        r["h"]: r["n"]
        for r in events.groupBy(utc_hour("event_time").alias("h")).agg(F.count_distinct("user_id").alias("n")).collect()
    }
    assert est.keys() == exact.keys()
    assert all(_within(est[h], exact[h]) for h in exact)


def test_amount_quantiles_ranks(spark, scale_tables):
    tables = scale_tables
    got = {r["event_date"]: r for r in ep.amount_quantiles(spark, tables).collect()}
    bronze = ep.bronze(spark, tables)
    rows = bronze.where(
        (F.col("event_type") == "purchase") & F.col("amount").isNotNull() & ~F.isnan("amount")
    ).select(folder_date("day_folder").alias("d"), "amount")
    per_day = {}
    for r in rows.collect():
        per_day.setdefault(r["d"], []).append(r["amount"])
    assert per_day.keys() == got.keys()
    for day, values in per_day.items():
        values.sort()
        n = len(values)
        r = got[day]
        assert r["n"] == n
        slack = max(1, math.floor(0.01 * n))
        for q, value in ((0.5, r["p50"]), (0.95, r["p95"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(k - target) for k in ranks) <= slack
