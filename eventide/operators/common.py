"""Helpers shared by operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.codec import parse_payload, payload_fields


def decoded(records: DataFrame) -> DataFrame:
    """Topic records with their payload decoded into typed event columns.

    The parse is produced by a one-element ``explode``: the optimizer cannot push
    a filter on a generated column below the generator, so a later filter on
    ``is_corrupt`` or any decoded field does not inline (and re-run) the JSON
    parse.  Each payload is parsed exactly once; the type checks and fields are
    derived from that parse.
    """
    fields = ["user_id", "event_type", "timestamp", "event_time", "is_corrupt"]
    kept = [c for c in records.columns if c not in fields or c == "timestamp"]
    parsed = records.select(*kept, F.explode(F.array(parse_payload("value"))).alias("_parsed"))
    out = parsed.withColumn("_decoded", payload_fields(F.col("_parsed"), F.col("value")))
    return out.select(
        *kept,
        *[F.col(f"_decoded.{f}").alias("payload_timestamp" if f == "timestamp" else f) for f in fields],
    )


def valid_events(records: DataFrame) -> DataFrame:
    """Decoded records whose payload is not corrupt."""
    return decoded(records).where(~F.col("is_corrupt"))


def cluster_for_write(df: DataFrame, partition_col: str, order_cols: list[str]) -> DataFrame:
    """Range-partition rows on (``partition_col``, ``order_cols``) before a partitioned write.

    Each task receives a contiguous key range, so small partition values share
    a task and become one file each, while a large one is split over several
    tasks by ``order_cols``: about one file per task plus one per value,
    instead of one per (task, value).  Adaptive execution merges small ranges.
    """
    return df.repartitionByRange(F.col(partition_col), *[F.col(c) for c in order_cols])
