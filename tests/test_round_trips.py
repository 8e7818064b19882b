"""Producer-side jobs checked by exact round trips over whole tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventide import entrypoints as ep
from eventide.functions import decode_payload
from tests.frames import bag


def test_json_encode_decodes_back_to_the_envelope(spark, tables):
    encoded = ep.json_encode(spark, tables)
    back = encoded.select("event_id", decode_payload("value").alias("d")).select(
        "event_id", "d.user_id", "d.event_type", F.col("d.timestamp").alias("timestamp"), "d.is_corrupt"
    )
    assert back.where("is_corrupt").count() == 0
    assert bag(back.drop("is_corrupt")) == bag(ep.event_envelope(spark, tables))


def test_json_encode_writes_nulls_and_field_order(spark, tables):
    text = ep.json_encode(spark, tables).select(F.col("value").cast("string").alias("t"))
    assert text.where(~F.col("t").startswith('{"user_id":')).count() == 0
    assert text.where(F.col("t").contains('"timestamp":null')).count() == ep.bronze(spark, tables).where(
        F.col("event_ts").isNull()
    ).count()


def test_strict_consume_lands_every_published_event(spark, small_tables):
    landed = ep.strict_consume(spark, small_tables).select(
        "user_id", "event_type", (F.unix_micros("event_time") / 1e6).alias("timestamp")
    )
    expected = ep.event_envelope(spark, small_tables).drop("event_id")
    assert bag(landed) == bag(expected)
