"""Topics: where encoded events are published and read back.

A :class:`TopicSpec` names a topic and its transport.  With ``kind="kafka"`` the
readers and writers are Spark's Kafka source and sink.  With ``kind="files"``
the topic is a folder of Parquet files holding records with exactly the columns
a Kafka reader returns (``key``, ``value``, ``topic``, ``partition``,
``offset``, ``timestamp``, ``timestampType``), which serves clusters without a
broker and makes a stored topic dump replayable as a stream.  Both kinds give
every downstream job the same DataFrame, batch or streaming.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.schemas import TOPIC_NAME, TOPIC_RECORD

_ROW_INDEX_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


FILES_PER_BATCH = 64
OFFSETS_PER_BATCH = 20_000_000


@dataclass(frozen=True)
class TopicSpec:
    """Where a topic lives and how to reach it."""

    name: str = TOPIC_NAME
    kind: str = "files"
    location: str = ""
    options: dict = field(default_factory=dict)

    @classmethod
    def files(cls, folder: str, name: str = TOPIC_NAME) -> "TopicSpec":
        """A topic kept as Parquet records in ``folder``, which may be a path pattern."""
        return cls(name=name, kind="files", location=folder.rstrip("/"))

    @classmethod
    def kafka(cls, bootstrap_servers: str, name: str = TOPIC_NAME, **options: str) -> "TopicSpec":
        """A Kafka topic; extra options are passed to Spark's Kafka source and sink."""
        return cls(name=name, kind="kafka", location=bootstrap_servers, options=dict(options))

    def kafka_options(self, starting: str = "earliest") -> dict:
        """Options for Spark's Kafka reader, starting at the earliest offset by default."""
        opts = {
            "kafka.bootstrap.servers": self.location,
            "subscribe": self.name,
            "startingOffsets": starting,
        }
        opts.update(self.options)
        return opts


def read_topic(spark: SparkSession, spec: TopicSpec) -> DataFrame:
    """Every record of the topic, from the earliest offset to the current end, as a batch."""
    if spec.kind == "kafka":
        opts = spec.kafka_options()
        opts.setdefault("endingOffsets", "latest")
        return spark.read.format("kafka").options(**opts).load()
    if spec.kind != "files":
        raise ValueError(f"unknown topic kind {spec.kind!r}")
    records = spark.read.schema(TOPIC_RECORD).parquet(spec.location)
    return records.where(F.col("topic") == F.lit(spec.name))


def subscribe(
    spark: SparkSession,
    spec: TopicSpec,
    max_files_per_trigger: int = FILES_PER_BATCH,
    max_offsets_per_trigger: int = OFFSETS_PER_BATCH,
) -> DataFrame:
    """The topic as an unbounded stream, from the earliest offset when no position is saved.

    The read position lives in the streaming query's checkpoint, so a restarted
    query continues where it stopped and a new checkpoint replays everything.
    A backlog is read in bounded micro-batches, to its end.
    """
    if spec.kind == "kafka":
        reader = spark.readStream.format("kafka").options(**spec.kafka_options())
        return reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger)).load()
    if spec.kind != "files":
        raise ValueError(f"unknown topic kind {spec.kind!r}")
    reader = spark.readStream.schema(TOPIC_RECORD).option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(spec.location).where(F.col("topic") == F.lit(spec.name))


def _end_offsets(spark: SparkSession, spec: TopicSpec) -> DataFrame | None:
    try:
        existing = read_topic(spark, spec)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return existing.groupBy("partition").agg((F.max("offset") + 1).alias("_base"))


def publish(messages: DataFrame, spec: TopicSpec) -> None:
    """Append messages (a binary ``value`` and optional ``key``) to the topic.

    Kafka: Spark's Kafka sink sends every row and fails the job when a send
    fails.  Files: each Spark partition becomes a topic partition, and offsets
    continue without gaps from the partition's current end.
    """
    if "key" not in messages.columns:
        messages = messages.withColumn("key", F.lit(None).cast("binary"))
    if spec.kind == "kafka":
        writer = messages.select("key", "value").write.format("kafka")
        opts = {"kafka.bootstrap.servers": spec.location, "topic": spec.name}
        opts.update(spec.options)
        writer.options(**opts).save()
        return
    if spec.kind != "files":
        raise ValueError(f"unknown topic kind {spec.kind!r}")

    spark = messages.sparkSession
    part = F.spark_partition_id()
    numbered = messages.select(
        "key",
        "value",
        part.alias("partition"),
        (F.monotonically_increasing_id() - F.shiftleft(part.cast("bigint"), _ROW_INDEX_BITS)).alias("_index"),
    )
    ends = _end_offsets(spark, spec)
    if ends is not None:
        # One row per topic partition: bounded by the partitions the topic was written with.
        numbered = numbered.join(F.broadcast(ends), "partition", "left")
        offset = F.coalesce(F.col("_base"), F.lit(0)) + F.col("_index")
    else:
        offset = F.col("_index")
    records = numbered.select(
        "key",
        "value",
        F.lit(spec.name).alias("topic"),
        F.col("partition").cast("int").alias("partition"),
        offset.cast("bigint").alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    records.write.mode("append").parquet(spec.location)
