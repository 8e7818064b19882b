"""Churn scores, related pages, enriched events and compaction: what SQL on their result doesn't show.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from eventide import operators as ops
from eventide import plans, streaming
from eventide.entrypoints import bronze, topic_records
from eventide.operators.related import RELATED_PAGES_SQL
from eventide.plans import compaction
from eventide.schemas import BRONZE
from eventide.sources import TopicSpec, subscribe
from eventide.streaming.enrich import ENRICH_EVENTS_SQL
from tests.frames import assert_same_rows, bag


def rows_on(spark, *visits):
    """Bronze rows from (user_id, day_folder)."""
    return spark.createDataFrame([(n, u, "click", None, None, d, None, None) for n, (u, d) in enumerate(visits)], BRONZE)


def test_pages_of_busy_visitors_are_compared_in_blocks(spark, tables):
    assert_same_rows(ops.related_pages(bronze(spark, tables), block=3), RELATED_PAGES_SQL, tables)


def test_pairs_of_busy_visitors_are_counted_before_they_are_shuffled(spark, tables):
    plan = ops.related_pages(bronze(spark, tables), block=3)._jdf.queryExecution().executedPlan().toString()
    # Dealt by blocks only, and so not again by the counted pair.
    assert re.search(r"hashpartitioning\(cell#\d+L?, \d+\)", plan) and not re.search(r"hashpartitioning\([^)]*two#", plan)


def test_enrichment_does_not_depend_on_batches(spark, small_tables, scratch):
    topic = f"{scratch}/topic"
    topic_records(spark, small_tables).repartition(4).write.parquet(topic)
    streaming.write_user_days(bronze(spark, small_tables), f"{scratch}/days")
    records = subscribe(spark, TopicSpec.files(topic), max_files_per_trigger=1)
    streaming.drain(streaming.enrich_events(records, f"{scratch}/days", f"{scratch}/out", f"{scratch}/bad", f"{scratch}/ckpt"))
    assert sum(f.startswith("batch_id=") for f in os.listdir(f"{scratch}/out")) > 1
    assert_same_rows(streaming.read_enriched(spark, f"{scratch}/out"), ENRICH_EVENTS_SQL, small_tables)
    corrupt = ops.decoded(topic_records(spark, small_tables)).where("is_corrupt and topic = 'user-events'").count()
    assert streaming.read_quarantine(spark, f"{scratch}/bad").count() == corrupt > 0


def files_of(root):
    """Every data file of the table with its size, by day folder."""
    days = [d for d in os.listdir(root) if d.startswith("day_folder=")]
    return {d: {f: os.path.getsize(f"{root}/{d}/{f}") for f in os.listdir(f"{root}/{d}") if f.startswith(("part-", "0", "1"))} for d in days}


@pytest.fixture()
def scattered(spark, small_tables, scratch):
    """A bronze table with several files a day, and one day that has a single file."""
    root, events = f"{scratch}/bronze", bronze(spark, small_tables)
    one = F.col("day_folder") == "2024-03-15"
    events.where(~one).repartition(5).write.partitionBy("day_folder").parquet(root)
    events.where(one).coalesce(1).write.mode("append").partitionBy("day_folder").parquet(root)
    return root


@pytest.mark.parametrize("target", [compaction.TARGET_BYTES, 12_000])
def test_compaction_keeps_rows_and_leaves_no_two_small_files(spark, small_tables, scattered, target):
    before = files_of(scattered)
    plans.compact_folders(spark, scattered, target)
    after = files_of(scattered)
    assert bag(plans.read_bronze_days(spark, scattered)) == bag(bronze(spark, small_tables))
    assert after["day_folder=2024-03-15"] == before["day_folder=2024-03-15"]
    for sizes in after.values():
        assert len(sizes) == 1 or sum(sorted(sizes.values())[:2]) >= target
    assert plans.compact_folders(spark, scattered, target).count() == 0 and files_of(scattered) == after


@pytest.mark.parametrize("moves", [0, 1, 7, 400])
def test_an_interrupted_compaction_is_finished_by_the_next(spark, small_tables, scattered, monkeypatch, moves):
    move, done = compaction._Folders.move, []

    def failing(self, *args):
        if len(done) == moves:
            raise OSError("made-up failure")
        done.append(args)
        move(self, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(compaction._Folders, "move", failing)
        plans.compact_folders(spark, scattered)
    plans.compact_folders(spark, scattered)
    assert bag(plans.read_bronze_days(spark, scattered)) == bag(bronze(spark, small_tables))
    assert all(len(sizes) == 1 for sizes in files_of(scattered).values())
