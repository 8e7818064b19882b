"""Curation, erasure, bare day folders and the lookup table: what SQL on their result doesn't show.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventide import operators as ops
from eventide import plans, streaming
from eventide.entrypoints import bronze, consume_delay, topic_records
from eventide.operators import delays
from eventide.plans import curation, erasure
from eventide.schemas import BRONZE, CONSUMER_COMMITS, TOPIC_RECORD
from eventide.sources import TopicSpec, subscribe
from tests.frames import bag

NOON = dt.datetime(2024, 3, 1, 12, tzinfo=dt.timezone.utc)


def rows(spark, *values):
    """Bronze rows from (event_id, user_id, event_type, amount, minutes, day_folder, props)."""
    full = [
        (e, u, t, a, None if m is None else NOON + dt.timedelta(minutes=m), d, NOON + dt.timedelta(days=9), p)
        for e, u, t, a, m, d, p in values
    ]
    return spark.createDataFrame(full, BRONZE)


def test_every_event_is_curated_or_quarantined_with_all_its_rows(spark, data_root, scratch):
    events = bronze(spark, f"{data_root}/odd")
    plans.curate_events(events, f"{scratch}/clean", f"{scratch}/refused")
    clean, refused = plans.read_curated(spark, f"{scratch}/clean"), plans.read_refused(spark, f"{scratch}/refused")
    ids = {r[0] for r in clean.select("event_id").collect()}
    assert clean.count() == len(ids) and refused.where("reason is null").count() == 0
    assert bag(refused.drop("reason")) == bag(events.where(~F.col("event_id").isin(ids)))


def test_reasons_for_quarantine(spark):
    day = "2024-03-01"
    events = rows(
        spark,
        (1, 7, "​ Click ", None, 0, day, None),
        (1, 7, "click", None, 0, "2024-03-02", None),
        (2, 7, "click", 1.0, 0, day, None),
        (2, 7, "click", None, 0, day, None),
        (3, None, "click", 1.0, 0, day, None),
        (4, 7, "click", 1.0, None, day, None),
        (5, 7, "view", 1.0, 0, day, None),
        (6, 7, None, 1.0, 0, day, None),
        (7, 7, "logout", float("nan"), 0, day, None),
        (7, 7, "logout", float("nan"), 0, day, None),
    )
    found = {r["event_id"]: r["reason"] for r in curation.judged_events(events).collect()}
    unknown = "unknown type"
    assert found == {1: None, 2: "conflicting rows", 3: "no user", 4: "no time", 5: unknown, 6: unknown, 7: "amount is not a number"}


@pytest.mark.parametrize("merge_every", [2, 50])
def test_latest_events_do_not_depend_on_batches_or_order(spark, small_tables, scratch, monkeypatch, merge_every):
    monkeypatch.setattr("eventide.streaming.latest.MERGE_EVERY", merge_every)
    records = topic_records(spark, small_tables)
    newest_first = records.repartitionByRange(5, F.desc("timestamp"))
    newest_first.write.parquet(f"{scratch}/topic")
    stream = subscribe(spark, TopicSpec.files(f"{scratch}/topic"), max_files_per_trigger=1)
    streaming.drain(streaming.keep_latest(stream, f"{scratch}/users", f"{scratch}/bad", f"{scratch}/position"))
    events = ops.valid_events(records.where("topic = 'user-events'")).where("user_id is not null and event_time is not null")
    assert bag(streaming.read_latest(spark, f"{scratch}/users")) == bag(streaming.latest.latest_events(events))
    corrupt = ops.corrupt_records(records.where("topic = 'user-events'"))
    assert bag(streaming.read_quarantine(spark, f"{scratch}/bad").select("partition", "offset")) == bag(corrupt.select("partition", "offset"))


def test_the_latest_click_wins_and_ties_go_to_the_greatest_id_and_source(spark):
    day = "2024-03-01"
    events = rows(
        spark,
        (1, 1, "click", None, -3000, "2024-04-01", '{"ref": "old"}'),
        (2, 1, "purchase", 5.0, -100, day, None),
        (3, 1, "click", None, 0, day, '{"ref": "a"}'),
        (4, 1, "click", None, 0, day, '{"ref": "b", "ref": "c"}'),
        (4, 1, "click", None, 0, day, None),
        (5, 1, "purchase", 7.0, 0, day, None),
        (6, 1, "click", None, 1, day, '{"ref": 5}'),
        (7, 1, "purchase", float("nan"), 2, day, None),
        (8, 2, "purchase", None, 2, day, None),
        (9, None, "purchase", 1.0, 2, day, None),
        (9, 1, "Purchase", 1.0, 2, day, None),
    )
    found = {tuple(r)[1:] for r in ops.purchase_attribution(events).collect()}
    assert found == {("old", 1, 1, 5.0), ("c", 1, 1, 7.0), (None, 3, 2, 1.0)}


@pytest.mark.parametrize("span,bucket", [(4, 2), (1 << 20, 1 << 12)])
def test_delays_with_rewinds_in_small_and_large_buckets(spark, monkeypatch, span, bucket):
    monkeypatch.setattr(delays, "OFFSETS_PER_SPAN", span)
    monkeypatch.setattr(delays, "OFFSETS_PER_BUCKET", bucket)
    sent = [(None, None, "t", 0, k, NOON, 0) for k in range(20)]
    commits = [("g", "t", 0, offset, NOON + dt.timedelta(seconds=s), None) for offset, s in ((5, 10), (15, 20), (3, 30), (12, 40), (15, 50))]
    found = ops.consume_delay(spark.createDataFrame(commits, CONSUMER_COMMITS), spark.createDataFrame(sent, TOPIC_RECORD)).collect()
    assert [tuple(r) for r in found] == [("g", "t", NOON.date(), 20, 15, 20.0, 20.0, 20.0)]


def test_delays_are_the_same_in_small_buckets(spark, small_tables, monkeypatch):
    whole = bag(consume_delay(spark, small_tables))
    monkeypatch.setattr(delays, "OFFSETS_PER_SPAN", 64)
    monkeypatch.setattr(delays, "OFFSETS_PER_BUCKET", 16)
    assert bag(consume_delay(spark, small_tables)) == whole
