"""The consumer: checkpointed resume, replay by a new group, quarantine, strict mode, console tap."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from eventide import entrypoints as ep
from eventide import plans, streaming
from eventide.operators import corrupt_records, decoded
from eventide.session import disk_state
from eventide.sources import TopicSpec, read_topic, subscribe
from tests.frames import bag

SPLIT = dt.datetime(2024, 2, 15, tzinfo=dt.timezone.utc)


def _consume(spark, folder, root, strict=False):
    query = streaming.land(
        subscribe(spark, TopicSpec.files(folder)),
        f"{root}/landed",
        f"{root}/quarantine",
        f"{root}/checkpoint",
        strict=strict,
    )
    streaming.drain(query)
    return streaming.read_landed(spark, f"{root}/landed")


def _valid(records):
    return decoded(records).where(~F.col("is_corrupt"))


def test_restart_continues_from_checkpoint_without_loss_or_repeats(spark, tables, scratch):
    records = ep.topic_records(spark, tables)
    topic = f"{scratch}/topic"
    first = records.where(F.col("timestamp") < F.lit(SPLIT))
    first.write.parquet(topic)
    run1 = _consume(spark, topic, f"{scratch}/g")
    assert run1.count() == _valid(first).count()
    records.where(F.col("timestamp") >= F.lit(SPLIT)).write.mode("append").parquet(topic)
    run2 = _consume(spark, topic, f"{scratch}/g")
    run3 = _consume(spark, topic, f"{scratch}/g")
    expected = _valid(records).count()
    assert run2.count() == expected
    assert run3.count() == expected
    assert run3.select("partition", "offset").distinct().count() == expected


def test_new_group_replays_everything(spark, tables, scratch):
    records = ep.topic_records(spark, tables)
    topic = f"{scratch}/topic"
    records.write.parquet(topic)
    _consume(spark, topic, f"{scratch}/a")
    again = _consume(spark, topic, f"{scratch}/a")
    fresh = _consume(spark, topic, f"{scratch}/b")
    assert again.count() == fresh.count() == _valid(records).count()


def test_corrupt_records_are_quarantined_unchanged(spark, tables, scratch):
    records = ep.topic_records(spark, tables)
    topic = f"{scratch}/topic"
    records.write.parquet(topic)
    _consume(spark, topic, f"{scratch}/g")
    quarantined = streaming.read_quarantine(spark, f"{scratch}/g/quarantine")
    expected = corrupt_records(records)
    assert bag(quarantined) == bag(expected)


def test_landed_table_is_partitioned_by_event_date(spark, tables, scratch):
    records = ep.topic_records(spark, tables)
    topic = f"{scratch}/topic"
    records.write.parquet(topic)
    _consume(spark, topic, f"{scratch}/g")
    folders = os.listdir(f"{scratch}/g/landed")
    assert any(f.startswith("event_date=2024-") for f in folders)


def test_a_batch_is_kept_without_the_payloads_of_valid_events(spark, tables):
    events = streaming.decode_stream(ep.topic_records(spark, tables))
    kept = streaming.consumer.without_landed_payloads(events)
    valid, corrupt = kept.where("NOT is_corrupt"), kept.where("is_corrupt")
    assert valid.count() > 0 and valid.where("key IS NOT NULL OR value IS NOT NULL").count() == 0
    assert bag(corrupt.select("offset", "value")) == bag(events.where("is_corrupt").select("offset", "value"))


def test_strict_consumer_stops_at_first_corrupt_payload(spark, tables, scratch):
    records = ep.topic_records(spark, tables)
    topic = f"{scratch}/topic"
    records.write.parquet(topic)
    with pytest.raises(Exception, match="undecodable payload"):
        _consume(spark, topic, f"{scratch}/g", strict=True)


def test_strict_consumer_passes_a_clean_topic(spark, small_tables, scratch):
    spec = TopicSpec.files(f"{scratch}/topic")
    events = ep.bronze(spark, small_tables)
    plans.publish_events(events, spec)
    landed = _consume(spark, spec.location, f"{scratch}/g", strict=True)
    assert landed.count() == events.count()


def test_publish_appends_with_gapless_offsets(spark, small_tables, scratch):
    spec = TopicSpec.files(f"{scratch}/topic")
    events = ep.bronze(spark, small_tables)
    plans.publish_events(events, spec)
    plans.publish_events(events, spec)
    topic = read_topic(spark, spec)
    assert topic.count() == 2 * events.count()
    per_partition = topic.groupBy("partition").agg(
        F.count("*").alias("n"), F.min("offset").alias("lo"), F.max("offset").alias("hi"),
        F.count_distinct("offset").alias("d"),
    ).collect()
    for r in per_partition:
        assert r["lo"] == 0 and r["hi"] == r["n"] - 1 and r["d"] == r["n"]
    assert topic.where(F.col("key").isNotNull()).count() == 0


def test_kafka_options_start_from_earliest():
    spec = TopicSpec.kafka("broker:9092", "user-events", **{"kafka.security.protocol": "SSL"})
    opts = spec.kafka_options()
    assert opts["subscribe"] == "user-events"
    assert opts["startingOffsets"] == "earliest"
    assert opts["kafka.bootstrap.servers"] == "broker:9092"
    assert opts["kafka.security.protocol"] == "SSL"


def test_console_tap_prints_every_event(spark, small_tables, scratch):
    stream = streaming.decode_stream(subscribe(spark, ep.topic_spec(small_tables))).where(~F.col("is_corrupt"))
    query = streaming.tap(stream.select("offset", "user_id"), f"{scratch}/ckpt", f"{scratch}/log")
    streaming.drain(query)
    valid = streaming.decode_events(ep.topic_records(spark, small_tables), on_error="drop").count()
    assert sum(r["printed"] for r in streaming.read_tap_log(spark, f"{scratch}/log").collect()) == valid


@pytest.fixture()
def split_tables(spark, small_tables, scratch) -> str:
    """The topic table stored as a folder of four files."""
    ep.topic_records(spark, small_tables).repartition(4).write.parquet(f"{scratch}/topic_messages.parquet")
    return scratch


@pytest.mark.parametrize(
    "job", [ep.subscribe_topic, ep.land_events, ep.hourly_event_counts, ep.stream_user_day_counts, ep.stream_dedup]
)
def test_topic_of_several_files_in_several_batches(spark, small_tables, split_tables, monkeypatch, job):
    one_file = sorted(map(str, job(spark, small_tables).collect()))
    monkeypatch.setattr(subscribe, "__defaults__", (1, 1000))  # one file in each micro-batch
    monkeypatch.setattr(streaming.aggregates, "MERGE_EVERY", 2)
    assert one_file and sorted(map(str, job(spark, split_tables).collect())) == one_file


@pytest.mark.parametrize("job", [ep.land_events, ep.hourly_event_counts, ep.stream_user_day_counts, ep.stream_dedup])
def test_empty_topic_gives_no_rows(spark, small_tables, scratch, job):
    ep.topic_records(spark, small_tables).limit(0).write.parquet(f"{scratch}/topic_messages.parquet")
    assert job(spark, scratch).count() == 0


def test_readers_open_only_the_files_since_the_last_merge(spark, small_tables, split_tables, scratch, monkeypatch):
    monkeypatch.setattr(streaming.aggregates, "MERGE_EVERY", 3)
    records = subscribe(spark, ep.topic_spec(split_tables), max_files_per_trigger=1)
    counts = streaming.user_day_counts_stream(streaming.decode_stream(records).where(~F.col("is_corrupt")))
    keys = ["event_date", "user_id"]
    streaming.drain(streaming.write_updates(counts, keys, f"{scratch}/updates", f"{scratch}/checkpoint"))
    updates = streaming.aggregates.updates_since_whole(spark, f"{scratch}/updates", counts.schema)
    assert {r["batch_id"] for r in updates.select("batch_id").distinct().collect()} == {2, 3}
    final = streaming.read_final(spark, f"{scratch}/updates", counts.schema, keys)
    assert bag(final) == bag(ep.stream_user_day_counts(spark, small_tables))


def test_decode_events_modes(spark, tables):
    records = ep.topic_records(spark, tables)
    kept = streaming.decode_events(records, on_error="keep")
    dropped = streaming.decode_events(records, on_error="drop")
    assert kept.count() == records.count()
    assert dropped.count() == kept.where(~F.col("is_corrupt")).count()
    with pytest.raises(Exception, match="undecodable payload"):
        streaming.decode_events(records, on_error="fail").count()
    with pytest.raises(ValueError):
        streaming.decode_events(records, on_error="ignore")


def test_schemaless_decode_keeps_unknown_keys(spark):
    # Payloads made up for the test.
    rows = [(b'{"user_id": 1, "context": {"note": "x"}}',), (b"[1, 2]",), (b"{'a': 1}",), (b"",)]
    df = spark.createDataFrame(rows, "value binary")
    out = streaming.decode_json(df).select(
        F.expr("variant_get(payload, '$.context.note', 'string')").alias("note"), "is_corrupt"
    ).collect()
    assert out[0]["note"] == "x" and not out[0]["is_corrupt"]
    assert not out[1]["is_corrupt"]
    assert out[2]["is_corrupt"] and out[3]["is_corrupt"]


def test_groups_keep_separate_positions(spark, small_tables, scratch):
    spec = ep.topic_spec(small_tables)
    first = streaming.consume_group(subscribe(spark, spec), scratch, "a")
    streaming.drain(first)
    again = streaming.consume_group(subscribe(spark, spec), scratch, "a")
    streaming.drain(again)
    other = streaming.consume_group(subscribe(spark, spec), scratch, "b")
    streaming.drain(other)
    a = streaming.read_landed(spark, streaming.group_paths(scratch, "a")["landed"]).count()
    b = streaming.read_landed(spark, streaming.group_paths(scratch, "b")["landed"]).count()
    assert a == b == decoded(ep.topic_records(spark, small_tables)).where(~F.col("is_corrupt")).count()


def test_producer_stream_publishes_every_bronze_row(spark, small_tables, scratch):
    from eventide.operators import encode_events
    from eventide.schemas import BRONZE

    rows = spark.readStream.schema(BRONZE).option("pathGlobFilter", "bronze_events.parquet").parquet(small_tables)
    spec = TopicSpec.files(f"{scratch}/topic")
    query = streaming.publish_stream(encode_events(rows).select("value"), spec, f"{scratch}/ckpt")
    streaming.drain(query)
    again = streaming.publish_stream(encode_events(rows).select("value"), spec, f"{scratch}/ckpt")
    streaming.drain(again)
    assert read_topic(spark, spec).count() == ep.bronze(spark, small_tables).count()


def test_batch_replayed_after_a_crash_lands_once(spark, small_tables, scratch):
    records = ep.topic_records(spark, small_tables)
    topic = f"{scratch}/topic"
    records.write.parquet(topic)
    first = _consume(spark, topic, f"{scratch}/g").count()
    # Simulate a crash after the sink wrote batch 0 but before the query committed it:
    # without the commit marker the restarted query runs batch 0 again.
    commits = f"{scratch}/g/checkpoint/commits"
    for name in ("0", ".0.crc"):
        if os.path.exists(f"{commits}/{name}"):
            os.remove(f"{commits}/{name}")
    replayed = _consume(spark, topic, f"{scratch}/g")
    assert replayed.count() == first == decoded(records).where(~F.col("is_corrupt")).count()
    assert streaming.read_quarantine(spark, f"{scratch}/g/quarantine").count() == corrupt_records(records).count()


def test_a_query_keeps_its_state_in_rocksdb_and_the_session_its_own_store(spark, small_tables, scratch):
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key)
    counts = streaming.user_day_counts_stream(streaming.decode_stream(subscribe(spark, ep.topic_spec(small_tables))))
    streaming.drain(streaming.write_updates(counts, ["event_date", "user_id"], f"{scratch}/updates", f"{scratch}/checkpoint"))
    with open(f"{scratch}/checkpoint/offsets/0", encoding="utf-8") as file:
        assert "RocksDBStateStoreProvider" in file.read()
    assert spark.conf.get(key) == before


def test_state_store_is_rocksdb_unless_the_session_chose_one(spark):
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key)
    try:
        spark.conf.unset(key)
        default = spark.conf.get(key)
        with disk_state(spark):
            assert spark.conf.get(key).endswith("RocksDBStateStoreProvider")
        assert spark.conf.get(key) == default
        # A made-up provider name standing for a store the session chose itself.
        spark.conf.set(key, "example.ChosenStateStoreProvider")
        with disk_state(spark):
            assert spark.conf.get(key) == "example.ChosenStateStoreProvider"
    finally:
        spark.conf.set(key, before)
