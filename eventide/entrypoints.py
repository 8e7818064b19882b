"""Runnable jobs: each takes a session and the folder holding the input tables.

The folder holds one Parquet dataset per table (``bronze_events``, ``bronze_appends``,
``topic_messages``, ``consumer_commits``, ``dag_runs``).  Every function reads
whole tables, runs one job of the library over them and returns the job's
result as a DataFrame; jobs that write (silver days, landed events,
quarantine) write into a new folder under ``spark.checkpoint.dir`` and return
what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide import operators as ops
from eventide import plans, streaming
from eventide.schemas import BRONZE, TOPIC_NAME, TOPIC_RECORD
from eventide.session import run_folder
from eventide.sources import (
    TopicSpec,
    day_slice,
    read_bronze,
    read_commits,
    read_dag_runs,
    read_day,
    read_table,
    read_topic,
    subscribe,
    write_day,
)

DEFAULT_DAY = "2024-03-15"
DEFAULT_AS_OF = dt.datetime(2024, 3, 16, 0, 5, tzinfo=dt.timezone.utc)
CONSUMER_GROUP = "user-event-consumer-group"
REPLAY_GROUP = "user-event-replay"


def table_path(tables: str, name: str) -> str:
    """Where table ``name`` lives inside the tables folder."""
    return f"{tables.rstrip('/')}/{name}.parquet"


def bronze(spark: SparkSession, tables: str) -> DataFrame:
    """Bronze events with their declared schema."""
    return read_bronze(spark, table_path(tables, "bronze_events")).drop("event_date")


def topic_records(spark: SparkSession, tables: str) -> DataFrame:
    """The stored topic records, as a topic reader returns them."""
    return read_table(spark, table_path(tables, "topic_messages"), TOPIC_RECORD)


def topic_spec(tables: str, name: str = TOPIC_NAME) -> TopicSpec:
    """The stored topic dump, replayable as a stream."""
    # A pattern is read both as one file and as a folder of files; a plain folder name would be a file's parent.
    return TopicSpec.files(f"{tables.rstrip('/')}/topic_messages.parque[t]", name)


# --- bronze reports -------------------------------------------------------


def daily_active_users(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct users and distinct purchasers per bronze folder."""
    return ops.daily_active_users(bronze(spark, tables))


def approx_daily_users(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct users per bronze folder, cheap enough for the whole history."""
    return ops.approx_daily_users(bronze(spark, tables))


def amount_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate median and 95th percentile of purchase amounts per bronze folder."""
    return ops.amount_quantiles(bronze(spark, tables))


def top_spenders_daily(spark: SparkSession, tables: str) -> DataFrame:
    """The ten users with the highest total amount in each bronze folder."""
    return ops.top_spenders_daily(bronze(spark, tables))


def user_first_last_seen(spark: SparkSession, tables: str) -> DataFrame:
    """Per user: events, first and last event time, active folders."""
    return ops.user_first_last_seen(bronze(spark, tables))


def user_day_activity(spark: SparkSession, tables: str) -> DataFrame:
    """Bronze amount totals beside topic event counts, per user and day."""
    return ops.user_day_activity(bronze(spark, tables), topic_records(spark, tables))


def bronze_quality_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Per folder: rows and counts of suspect values, to decide whether a day can be rolled up."""
    return ops.bronze_quality_daily(bronze(spark, tables))


def bronze_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Events stored more than once in bronze, and whether the copies are identical."""
    return ops.bronze_duplicates(bronze(spark, tables))


def dedup_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Per-day user totals counting each event once, in the folder of its first landing."""
    return ops.dedup_rollup(bronze(spark, tables))


def late_arrivals(spark: SparkSession, tables: str) -> DataFrame:
    """Rows that landed in a folder later than the UTC day their event happened."""
    return ops.late_arrivals(bronze(spark, tables))


def event_type_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Rows and users per folder and raw event type, exposing badly written types."""
    return ops.event_type_mix(bronze(spark, tables))


def user_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Total amount per user over every bronze row."""
    return ops.user_totals(bronze(spark, tables))


def day_totals(spark: SparkSession, tables: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Per-user totals of one folder, without writing anything."""
    return ops.day_totals(bronze(spark, tables), day)


def cohort_retention(spark: SparkSession, tables: str) -> DataFrame:
    """Of the users first seen in a week, how many come back in each later week."""
    return ops.cohort_retention(bronze(spark, tables))


def churn_scores(spark: SparkSession, tables: str, as_of: str = DEFAULT_DAY) -> DataFrame:
    """Each user's chance of coming back within two weeks, learned from what happened up to ``as_of``."""
    return ops.churn_scores(bronze(spark, tables), as_of)


def related_pages(spark: SparkSession, tables: str) -> DataFrame:
    """For every page, the ten pages most often opened by the same visitors on the same day."""
    return ops.related_pages(bronze(spark, tables))


def purchase_attribution(spark: SparkSession, tables: str) -> DataFrame:
    """Purchases per day and traffic source of the last click that the user made before them."""
    return ops.purchase_attribution(bronze(spark, tables))


def silver_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Days whose silver totals are stale since rows were added to their folder after the last rollup."""
    added = read_table(spark, table_path(tables, "bronze_appends"), BRONZE)
    runs = read_dag_runs(spark, table_path(tables, "dag_runs"))
    return ops.silver_drift(bronze(spark, tables).unionByName(added), runs)


def curate_events(spark: SparkSession, tables: str) -> DataFrame:
    """The clean event table: every trusted event once, on the day it happened; the rest is quarantined."""
    run = run_folder(spark, "curated")
    plans.curate_events(bronze(spark, tables), f"{run}/events", f"{run}/quarantine")
    return plans.read_curated(spark, f"{run}/events")


def mask_events(spark: SparkSession, tables: str, secret: str = "example") -> DataFrame:
    """Both flows copied without readable user ids, so that users can still be followed between them."""
    path = f"{run_folder(spark, 'masked')}/events"
    plans.mask_events(bronze(spark, tables), topic_records(spark, tables), path, secret)
    return plans.read_masked(spark, path)


# --- bronze folders -------------------------------------------------------


def read_bronze_table(spark: SparkSession, tables: str) -> DataFrame:
    """Bronze rows with their declared schema and the folder's date as ``event_date``."""
    return read_bronze(spark, table_path(tables, "bronze_events"))


def day_slice_rows(spark: SparkSession, tables: str, day: str = DEFAULT_DAY) -> DataFrame:
    """The rows stored in one day's folder, unchanged."""
    return day_slice(bronze(spark, tables), day)


def write_day_folder(spark: SparkSession, tables: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Write one day's bronze rows to a dated folder and read the folder back."""
    root = run_folder(spark, "bronze-days")
    write_day(day_slice(bronze(spark, tables), day), root, day)
    return read_day(spark, root, day, schema=BRONZE)


def event_envelope(spark: SparkSession, tables: str) -> DataFrame:
    """Bronze rows shaped as the three-field user event the topic carries."""
    return ops.to_envelope(bronze(spark, tables))


def json_encode(spark: SparkSession, tables: str) -> DataFrame:
    """Each bronze row's user event as UTF-8 JSON bytes, ready to publish."""
    return ops.encode_events(bronze(spark, tables))


# --- rollup jobs ----------------------------------------------------------


def scheduled_rollup(spark: SparkSession, tables: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The daily scheduled run at ``as_of``: roll up the last complete UTC day only."""
    silver = run_folder(spark, "silver")
    day = plans.scheduled_day(as_of)
    plans.scheduled_rollup(bronze(spark, tables), silver, as_of)
    return plans.read_silver(spark, silver).where(F.col("event_date") == F.lit(day))


def daily_rollup(spark: SparkSession, tables: str, day: str = DEFAULT_DAY) -> DataFrame:
    """The one-day job: roll up one folder into its silver day (never overwriting)."""
    silver = run_folder(spark, "silver")
    plans.daily_rollup(bronze(spark, tables), silver, day)
    return plans.read_silver(spark, silver)


def rollup_days(spark: SparkSession, tables: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Per-day user totals for every folder in a range, written to silver in one job."""
    silver = run_folder(spark, "silver")
    plans.rollup_range(bronze(spark, tables), silver, start, end)
    return plans.read_silver(spark, silver)


def backfill_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Roll up exactly the days the scheduler never completed, according to its run log."""
    silver = run_folder(spark, "silver")
    runs = read_dag_runs(spark, table_path(tables, "dag_runs"))
    plans.backfill_rollup(bronze(spark, tables), runs, silver)
    return plans.read_silver(spark, silver)


def silver_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Silver built from folders up to 2024-03-15, then merged with recomputed days from 2024-03-10."""
    silver = run_folder(spark, "silver")
    events = bronze(spark, tables)
    plans.write_silver_days(ops.rollup_days(events, end="2024-03-15"), silver)
    plans.merge_into_silver(spark, silver, ops.rollup_days(events, start="2024-03-10"))
    return plans.read_silver(spark, silver)


# --- scheduler log --------------------------------------------------------


def days_to_backfill(spark: SparkSession, tables: str) -> DataFrame:
    """Days of the schedule's span without a successful run, with the tries made."""
    runs = read_dag_runs(spark, table_path(tables, "dag_runs"))
    return ops.days_to_backfill(runs, bronze(spark, tables))


def run_history(spark: SparkSession, tables: str) -> DataFrame:
    """Per job and covered day: runs, failures, final state and time spent."""
    return ops.run_history(read_dag_runs(spark, table_path(tables, "dag_runs")))


# --- topic reports --------------------------------------------------------


def partition_offsets(spark: SparkSession, tables: str) -> DataFrame:
    """Per topic partition: records, offset range, missing offsets, time span."""
    return ops.partition_offsets(topic_records(spark, tables))


def topic_hourly_volume(spark: SparkSession, tables: str) -> DataFrame:
    """Messages, payload bytes and keyed messages per partition and hour."""
    return ops.topic_hourly_volume(topic_records(spark, tables))


def redelivered_payloads(spark: SparkSession, tables: str) -> DataFrame:
    """Payloads delivered more than once, as a producer-retry audit."""
    return ops.redelivered_payloads(topic_records(spark, tables))


def late_messages(spark: SparkSession, tables: str, threshold_seconds: float = 600) -> DataFrame:
    """Valid events whose event time lies far before their send time."""
    return ops.late_messages(topic_records(spark, tables), threshold_seconds)


def corrupt_rate_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Undecodable messages per partition and day, to watch producer health."""
    return ops.corrupt_rate_daily(topic_records(spark, tables))


def daily_event_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Valid events and users per UTC event day and event type."""
    return ops.daily_event_counts(topic_records(spark, tables))


def json_decode(spark: SparkSession, tables: str) -> DataFrame:
    """Every topic record decoded, corrupt payloads flagged instead of stopping."""
    return ops.decoded_records(topic_records(spark, tables))


def user_sessions(spark: SparkSession, tables: str, gap_seconds: int = 1800) -> DataFrame:
    """Each user's topic events grouped into sessions split by inactivity gaps."""
    events = ops.decoded_records(topic_records(spark, tables)).where(~F.col("is_corrupt"))
    return ops.sessionize(events, gap_seconds=gap_seconds)


def subscribe_topic(spark: SparkSession, tables: str, topic: str = TOPIC_NAME) -> DataFrame:
    """The raw records of one topic from the earliest offset, undecoded."""
    return read_topic(spark, topic_spec(tables, topic))


def quarantine_corrupt(spark: SparkSession, tables: str) -> DataFrame:
    """Write the undecodable records to a quarantine table and read it back."""
    path = f"{run_folder(spark, 'quarantine')}/records"
    plans.quarantine_corrupt(topic_records(spark, tables), path)
    return plans.read_quarantined(spark, path)


def publish_events(spark: SparkSession, tables: str) -> DataFrame:
    """Publish bronze to a new file topic, then read the topic back and decode it."""
    spec = TopicSpec.files(f"{run_folder(spark, 'topic')}/records", TOPIC_NAME)
    plans.publish_events(bronze(spark, tables), spec)
    back = ops.decoded(read_topic(spark, spec))
    return back.select("user_id", "event_type", F.col("payload_timestamp").alias("timestamp"), "key")


# --- consumer groups ------------------------------------------------------


def consumer_lag(spark: SparkSession, tables: str) -> DataFrame:
    """How far each group's latest committed position trails each partition's end."""
    commits = read_commits(spark, table_path(tables, "consumer_commits"))
    return ops.consumer_lag(commits, topic_records(spark, tables))


def resume_backlog(spark: SparkSession, tables: str) -> DataFrame:
    """The records each consumer group would read on restart."""
    commits = read_commits(spark, table_path(tables, "consumer_commits"))
    return ops.resume_backlog(commits, topic_records(spark, tables))


def consumer_throughput(spark: SparkSession, tables: str) -> DataFrame:
    """Commits and offsets advanced or rewound per group, partition and hour."""
    return ops.consumer_throughput(read_commits(spark, table_path(tables, "consumer_commits")))


def consume_delay(spark: SparkSession, tables: str) -> DataFrame:
    """How long records waited until each group had committed past them, per day of sending."""
    return ops.consume_delay(read_commits(spark, table_path(tables, "consumer_commits")), topic_records(spark, tables))


def stream_bronze_reconcile(spark: SparkSession, tables: str) -> DataFrame:
    """Per UTC event day: bronze rows and users beside valid topic events and users."""
    return ops.stream_bronze_reconcile(bronze(spark, tables), topic_records(spark, tables))


def commit_rewinds(spark: SparkSession, tables: str) -> DataFrame:
    """Commits that moved a group's position backwards, and what they replay."""
    return ops.commit_rewinds(read_commits(spark, table_path(tables, "consumer_commits")))


# --- streaming consumers --------------------------------------------------


def consume_into(spark: SparkSession, spec: TopicSpec, root: str, group: str = CONSUMER_GROUP, strict: bool = False) -> DataFrame:
    """Drain the topic as consumer ``group`` under ``root`` and return the group's landed table."""
    query = streaming.consume_group(subscribe(spark, spec), root, group, strict=strict)
    streaming.drain(query)
    return streaming.read_landed(spark, streaming.group_paths(root, group)["landed"])


def land_events(spark: SparkSession, tables: str) -> DataFrame:
    """The consumer job: land valid topic events exactly once, partitioned by event date."""
    return consume_into(spark, topic_spec(tables), run_folder(spark, "consumer"))


def consume_events(spark: SparkSession, tables: str) -> DataFrame:
    """The consumer job's decoded valid events, read from its landed table."""
    return land_events(spark, tables).drop("event_date")


def latest_user_event(spark: SparkSession, tables: str) -> DataFrame:
    """The lookup table of every user's latest event, after the stream has been drained into it."""
    run = run_folder(spark, "latest")
    query = streaming.keep_latest(
        subscribe(spark, topic_spec(tables)), f"{run}/users", f"{run}/quarantine", f"{run}/checkpoint"
    )
    streaming.drain(query)
    return streaming.read_latest(spark, f"{run}/users")


def enrich_events(spark: SparkSession, tables: str) -> DataFrame:
    """Every valid event of the drained stream with its user's spending and last day in the lake before it."""
    run = run_folder(spark, "enriched")
    streaming.write_user_days(bronze(spark, tables), f"{run}/user-days")
    query = streaming.enrich_events(
        subscribe(spark, topic_spec(tables)), f"{run}/user-days", f"{run}/events", f"{run}/quarantine", f"{run}/checkpoint"
    )
    streaming.drain(query)
    return streaming.read_enriched(spark, f"{run}/events")


def replay_topic(spark: SparkSession, tables: str) -> DataFrame:
    """A second group, with its own new checkpoint, rereads the topic another group has consumed."""
    run = run_folder(spark, "consumer")
    spec = topic_spec(tables)
    consume_into(spark, spec, run, CONSUMER_GROUP)
    return consume_into(spark, spec, run, REPLAY_GROUP)


def strict_consume(spark: SparkSession, tables: str) -> DataFrame:
    """Producer to consumer: publish bronze to a new topic, then consume it strictly."""
    run = run_folder(spark, "strict")
    spec = TopicSpec.files(f"{run}/topic", TOPIC_NAME)
    plans.publish_events(bronze(spark, tables), spec)
    return consume_into(spark, spec, run, CONSUMER_GROUP, strict=True)


def print_events(spark: SparkSession, tables: str) -> DataFrame:
    """Watch the decoded stream on the console; returns per-batch row counts."""
    run = run_folder(spark, "console")
    events = streaming.decode_stream(subscribe(spark, topic_spec(tables)))
    shown = events.where(~F.col("is_corrupt")).select(
        "partition", "offset", "user_id", "event_type", "event_time"
    )
    query = streaming.tap(shown, f"{run}/checkpoint", f"{run}/log")
    streaming.drain(query)
    return streaming.read_tap_log(spark, f"{run}/log")


# --- streaming aggregates -------------------------------------------------


def _valid_stream(spark: SparkSession, tables: str) -> DataFrame:
    return streaming.decode_stream(subscribe(spark, topic_spec(tables))).where(~F.col("is_corrupt"))


def _run_updates(spark: SparkSession, name: str, aggregated: DataFrame, schema: T.StructType, keys: list[str]) -> DataFrame:
    run = run_folder(spark, name)
    query = streaming.write_updates(aggregated, keys, f"{run}/updates", f"{run}/checkpoint")
    streaming.drain(query)
    return streaming.read_final(spark, f"{run}/updates", schema, keys)


def hourly_event_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Streaming event counts per tumbling UTC hour and event type."""
    agg = streaming.hourly_event_counts_stream(_valid_stream(spark, tables))
    return _run_updates(spark, "hourly-counts", agg, agg.schema, ["window_start", "event_type"])


def approx_hourly_users(spark: SparkSession, tables: str) -> DataFrame:
    """Streaming estimated distinct users per UTC hour."""
    agg = streaming.approx_hourly_users_stream(_valid_stream(spark, tables))
    return _run_updates(spark, "hourly-users", agg, agg.schema, ["window_start"])


def stream_user_day_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Streaming running events and purchases per UTC event day and user."""
    agg = streaming.user_day_counts_stream(_valid_stream(spark, tables))
    return _run_updates(spark, "user-day-counts", agg, agg.schema, ["event_date", "user_id"])


def stream_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """The stream without redeliveries: the first delivery of each payload and its copies."""
    agg = streaming.first_deliveries_stream(_valid_stream(spark, tables))
    final = _run_updates(spark, "dedup", agg, agg.schema, streaming.dedup.KEYS)
    return streaming.decoded_deliveries(final, read_topic(spark, topic_spec(tables)))
