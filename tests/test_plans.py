"""Physical plans have the shape wanted at scale."""

from __future__ import annotations

import re

from eventide import entrypoints as ep
from eventide import plans
from eventide.operators import decoded
from eventide.operators.sessions import session_segments


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rollup_is_one_scan_one_shuffle_two_columns(spark, tables):
    plan = _plan(ep.user_totals(spark, tables))
    assert plan.count("Exchange") == 1
    assert "partial_sum" in plan
    assert "ReadSchema: struct<user_id:bigint,amount:double>" in plan


def test_day_slice_filter_reaches_the_scan(spark, tables):
    plan = _plan(ep.day_totals(spark, tables))
    assert "PushedFilters: [IsNotNull(day_folder), EqualTo(day_folder,2024-03-15)]" in plan


def test_top_spenders_limits_before_the_shuffle(spark, tables):
    plan = _plan(ep.top_spenders_daily(spark, tables))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_payload_is_parsed_once_per_row_even_under_filters(spark, tables):
    for job in (ep.json_decode, ep.daily_event_counts, ep.late_messages):
        plan = _plan(job(spark, tables))
        # the full payload parse; the timestamp-only parse runs on NaN/infinite values alone
        assert plan.count("from_json(StructField(user_id") == 1, job.__name__


def test_session_event_pass_is_partitioned_by_user_and_bucket(spark, tables):
    events = decoded(ep.topic_records(spark, tables)).where("NOT is_corrupt")
    plan = _plan(session_segments(events))
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert exchanges and all("_u#" in line and "_b#" in line for line in exchanges)


def test_sessions_are_joined_without_a_broadcast(spark, tables):
    assert "Broadcast" not in _plan(ep.user_sessions(spark, tables))


def test_commit_reports_spread_a_partition_over_hour_buckets(spark, tables):
    plan = _plan(ep.consumer_throughput(spark, tables))
    # The commit rows are sorted per (group, topic, partition, hour bucket).
    assert re.search(r"Exchange hashpartitioning\(group_id#\d+, topic#\d+, partition#\d+, _b#\d+L?, \d+\)", plan)
