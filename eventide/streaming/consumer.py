"""The consumer: decode topic records, land valid events, quarantine the rest.

The read position is the streaming checkpoint: a query started on a new
checkpoint reads from the earliest offset, a restarted one continues where it
stopped.  Each micro-batch is written by ``foreachBatch`` into partitions keyed
by its batch id with dynamic partition overwrite, so a batch replayed after a
failure replaces its own earlier output instead of adding to it: every record
lands exactly once.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eventide.functions.time import utc_date
from eventide.operators.common import cluster_for_write, decoded
from eventide.schemas import LANDED_EVENT, TOPIC_RECORD
from eventide.session import create_table
from eventide.sources.topic import TopicSpec, publish

_BATCH = "batch_id"
_QUARANTINE_COLUMNS = ["topic", "partition", "offset", "key", "value", "timestamp"]
DRAIN = {"availableNow": True}


def decode_stream(records: DataFrame) -> DataFrame:
    """Topic records (batch or stream) with decoded fields and ``event_date``."""
    return decoded(records).withColumn("event_date", utc_date("event_time"))


def strict_decode(records: DataFrame) -> DataFrame:
    """Decode and fail the job at the first payload that cannot be decoded.

    Use it where a bad payload must halt the pipeline; the failing task reports the
    record's partition and offset.
    """
    return _fail_on_corrupt(decode_stream(records)).select(*LANDED_EVENT.fieldNames())


def _fail_on_corrupt(events: DataFrame) -> DataFrame:
    message = F.concat(
        F.lit("undecodable payload at partition "),
        F.col("partition").cast("string"),
        F.lit(" offset "),
        F.col("offset").cast("string"),
    )
    return events.where(F.when(F.col("is_corrupt"), F.raise_error(message)).isNull())


def overwrite_batch(df: DataFrame, path: str, partitions: list[str]) -> None:
    """Write a micro-batch's rows to partitions of its own, replacing what an earlier try of the batch wrote."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions)
        .parquet(path)
    )


def quarantine_schema() -> T.StructType:
    """The columns of a quarantine table: the record, and the batch that set it aside."""
    return _with_batch(TOPIC_RECORD[c] for c in _QUARANTINE_COLUMNS)


def quarantine_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    """Write a decoded micro-batch's corrupt records, replacing what an earlier try of the batch wrote."""
    bad = batch.where(F.col("is_corrupt")).select(*_QUARANTINE_COLUMNS, F.lit(batch_id).alias(_BATCH))
    overwrite_batch(bad, path, [_BATCH])


def without_landed_payloads(events: DataFrame) -> DataFrame:
    """What landing needs of decoded records: only corrupt ones keep their key and payload, for the quarantine."""
    columns = dict.fromkeys([*LANDED_EVENT.fieldNames(), *_QUARANTINE_COLUMNS, "is_corrupt"])
    raw = {c: F.when(F.col("is_corrupt"), F.col(c)) for c in ("key", "value", "timestamp")}
    return events.select(*columns).withColumns(raw)


def land(
    records: DataFrame,
    landed_path: str,
    quarantine_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    query_name: str | None = None,
    strict: bool = False,
) -> StreamingQuery:
    """Start the landing consumer on a stream of topic records.

    Valid events go to ``landed_path`` partitioned by ``event_date``; corrupt
    records go unchanged to ``quarantine_path``.  ``trigger`` is passed to
    ``DataStreamWriter.trigger`` (default: drain what is available, then stop).
    With ``strict=True`` the first corrupt payload fails the query instead.
    Rows are range-partitioned by (event_date, partition, offset) before the
    write, so a batch spanning many dates does not write a file per task and date.
    """
    events = decode_stream(records)
    if strict:
        events = _fail_on_corrupt(events)

    spark = records.sparkSession
    create_table(spark, _with_batch(LANDED_EVENT.fields), landed_path, ["event_date", _BATCH])
    create_table(spark, quarantine_schema(), quarantine_path, [_BATCH])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = without_landed_payloads(batch).persist()
        try:
            good = batch.where(~F.col("is_corrupt")).select(
                *LANDED_EVENT.fieldNames(), F.lit(batch_id).alias(_BATCH)
            )
            good = cluster_for_write(good, "event_date", ["partition", "offset"])
            overwrite_batch(good, landed_path, ["event_date", _BATCH])
            quarantine_batch(batch, batch_id, quarantine_path)
        finally:
            batch.unpersist()

    writer = events.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    return writer.trigger(**(trigger or DRAIN)).start()


def _with_batch(fields: Iterable[T.StructField]) -> T.StructType:
    return T.StructType([*fields, T.StructField(_BATCH, T.LongType())])


def drain(query: StreamingQuery, timeout_seconds: float | None = None) -> None:
    """Wait for a draining query to finish, however long it takes unless a timeout is given; raise its error."""
    if timeout_seconds is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_seconds):
        query.stop()
        raise TimeoutError(f"streaming query {query.name or query.id} did not finish")
    err = query.exception()
    if err is not None:
        raise RuntimeError(str(err))


def read_landed(spark: SparkSession, landed_path: str) -> DataFrame:
    """The landed events table (one row per valid record)."""
    schema = _with_batch(LANDED_EVENT.fields)
    return spark.read.schema(schema).parquet(landed_path).select(*LANDED_EVENT.fieldNames())


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """The quarantined records, columns as on the topic."""
    return spark.read.schema(quarantine_schema()).parquet(quarantine_path).select(*_QUARANTINE_COLUMNS)


def decode_events(records: DataFrame, on_error: str = "fail") -> DataFrame:
    """Decode topic records (batch or stream) into user events.

    ``on_error="fail"`` stops the job at the first corrupt payload, as the
    strict consumer does; ``"keep"`` returns every record with its raw
    ``value`` and an ``is_corrupt`` flag; ``"drop"`` keeps valid events only.
    """
    if on_error == "fail":
        return strict_decode(records)
    events = decode_stream(records)
    if on_error == "keep":
        return events
    if on_error == "drop":
        return events.where(~F.col("is_corrupt"))
    raise ValueError(f"on_error must be 'fail', 'keep' or 'drop', not {on_error!r}")


def decode_json(records: DataFrame, schema: T.StructType | str | None = None) -> DataFrame:
    """Decode any JSON payload: into ``schema`` when given, else into a ``variant``.

    Without a schema every key is kept, as a schemaless consumer would see it;
    ``is_corrupt`` flags payloads that are not valid UTF-8 JSON.
    """
    text = F.col("value").cast("string")
    if schema is None:
        parsed = F.try_parse_json(text)
        bad = parsed.isNull() | ~F.is_valid_utf8(text)
    else:
        parsed = F.from_json(text, schema, {"mode": "PERMISSIVE"})
        bad = parsed.isNull() | ~F.is_valid_utf8(text)
    return records.withColumn("payload", parsed).withColumn("is_corrupt", F.coalesce(bad, F.lit(True)))


def group_paths(root: str, group: str) -> dict[str, str]:
    """The folders a consumer group owns under ``root``: checkpoint, landed table, quarantine."""
    base = f"{root.rstrip('/')}/{group}"
    return {"checkpoint": f"{base}/checkpoint", "landed": f"{base}/landed", "quarantine": f"{base}/quarantine"}


def consume_group(
    records: DataFrame,
    root: str,
    group: str,
    trigger: dict | None = None,
    strict: bool = False,
) -> StreamingQuery:
    """Start the landing consumer for one group; its position is its own checkpoint.

    A group that has never run starts at the earliest offset; a group that has
    runs on from its checkpoint; two groups never share a position.
    """
    paths = group_paths(root, group)
    return land(
        records,
        paths["landed"],
        paths["quarantine"],
        paths["checkpoint"],
        trigger=trigger,
        query_name=None,
        strict=strict,
    )


def publish_stream(
    messages: DataFrame,
    spec: TopicSpec,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Publish a stream of messages (binary ``value``, optional ``key``) to a topic.

    Kafka: Spark's Kafka sink, at-least-once, failing the query when a send
    fails.  Files: each micro-batch is appended with :func:`publish`; the
    checkpoint records which input was published.
    """
    if "key" not in messages.columns:
        messages = messages.withColumn("key", F.lit(None).cast("binary"))
    if spec.kind == "kafka":
        opts = {"kafka.bootstrap.servers": spec.location, "topic": spec.name}
        opts.update(spec.options)
        writer = messages.select("key", "value").writeStream.format("kafka").options(**opts)
    else:
        writer = messages.select("key", "value").writeStream.foreachBatch(lambda batch, _: publish(batch, spec))
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or DRAIN)).start()
