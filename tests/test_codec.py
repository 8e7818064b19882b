"""Decoding and encoding of the JSON user event."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventide.functions import decode_payload, encode_event
from eventide.operators import decoded
from tests.frames import bag

# Payloads made up for the test: well-formed, odd-but-valid, and corrupt ones.
VALID = {
    b'{"user_id": 7, "event_type": "click", "timestamp": 1704067207.179575}': (7, "click", 1704067207179575),
    b'{"user_id": 7, "event_type": "click", "timestamp": 1704067207, "session": "s-1"}': (7, "click", 1704067207000000),
    b'{"user_id": 7}': (7, None, None),
    b'{"user_id": 1, "user_id": 2}': (2, None, None),
    b'{"user_id": "x", "user_id": 5}': (5, None, None),
    b'{"timestamp": "x", "timestamp": 1.5}': (None, None, 1500000),
    b'{"timestamp": 1.5e9}': (None, None, 1500000000000000),
    b'{"timestamp": NaN}': (None, None, None),
    b'{"user_id": 7} x': (7, None, None),
    b'{"user_id": null, "event_type": "click\xc2\xa0", "timestamp": null}': (None, "click ", None),
    b'{"event_type": "Click", "user_id": 5, "context": {"note": "a}b", "n": [1, {"x": 2}]}}': (5, "Click", None),
    b'{}': (None, None, None),
}
CORRUPT = [
    b'{"user_id": "abc", "event_type": "click", "timestamp": 1.0}',
    b'{"user_id": 7.5}',
    b'{"user_id": 5, "user_id": "x"}',
    b'{"timestamp": 1.5, "timestamp": "x"}',
    b'{"user_id": 99999999999999999999}',
    b'{"event_type": 5}',
    b'{"event_type": {"a": 1}}',
    b'{"timestamp": "12"}',
    b'{"timestamp": "NaN"}',
    b'{"user_id": 7,',
    b"{'user_id': 7}",
    b"[1, 2]",
    b"null",
    b'{"event_type": "cl\xffick"}',
    b"",
    None,
]


def _decode(spark, payloads):
    df = spark.createDataFrame([(p,) for p in payloads], "value binary")
    return {r["value"] and bytes(r["value"]): r for r in df.select("value", decode_payload("value").alias("d")).select("value", "d.*").collect()}


def _micros(ts: dt.datetime | None):
    if ts is None:
        return None
    d = ts.astimezone(dt.timezone.utc) - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (d.days * 86_400 + d.seconds) * 1_000_000 + d.microseconds


def test_valid_payloads_decode_to_typed_fields(spark):
    rows = _decode(spark, list(VALID))
    for payload, (user_id, event_type, micros) in VALID.items():
        r = rows[payload]
        assert not r["is_corrupt"], payload
        assert r["user_id"] == user_id, payload
        assert r["event_type"] == event_type, payload
        assert _micros(r["event_time"]) == micros, payload


def test_corrupt_payloads_are_flagged_with_null_fields(spark):
    rows = _decode(spark, CORRUPT)
    for payload in CORRUPT:
        r = rows[payload]
        assert r["is_corrupt"], payload
        assert (r["user_id"], r["event_type"], r["event_time"]) == (None, None, None), payload


def test_decoded_operator_matches_single_expression(spark):
    payloads = list(VALID) + CORRUPT
    df = spark.createDataFrame([(p, i) for i, p in enumerate(payloads)], "value binary, offset bigint")
    one = df.select("offset", decode_payload("value").alias("d")).select("offset", "d.user_id", "d.event_type", "d.event_time", "d.is_corrupt")
    two = decoded(df).select("offset", "user_id", "event_type", "event_time", "is_corrupt")
    assert bag(one) == bag(two)


def test_event_time_is_the_same_in_any_session_time_zone(spark):
    payload = b'{"user_id": 1, "event_type": "click", "timestamp": 1705363199.999999}'
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = set()
        for tz in ("UTC", "Asia/Seoul", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            df = spark.createDataFrame([(payload,)], "value binary")
            results.add(df.select(F.unix_micros(decode_payload("value")["event_time"])).first()[0])
        assert results == {1705363199999999}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_encode_round_trips_every_field(spark):
    rows = [(1, "click", 1704067207.179575), (None, None, None), (2, "café \"q\" ​", 0.5), (3, "", 1e9)]
    df = spark.createDataFrame(rows, "u bigint, t string, s double")
    enc = df.select("u", "t", "s", encode_event(F.col("u"), F.col("t"), F.col("s")).alias("value"))
    back = enc.select("u", "t", "s", decode_payload("value").alias("d")).collect()
    for r in back:
        assert not r["d"]["is_corrupt"]
        assert (r["d"]["user_id"], r["d"]["event_type"], r["d"]["timestamp"]) == (r["u"], r["t"], r["s"])


def test_encoded_nulls_are_written_as_json_null(spark):
    df = spark.createDataFrame([(None, None, None)], "u bigint, t string, s double")
    text = df.select(encode_event(F.col("u"), F.col("t"), F.col("s")).cast("string")).first()[0]
    assert text == '{"user_id":null,"event_type":null,"timestamp":null}'


@pytest.mark.parametrize("field", ["user_id", "event_type", "timestamp"])
def test_field_order_on_the_wire(spark, field):
    df = spark.createDataFrame([(1, "a", 1.0)], "u bigint, t string, s double")
    text = df.select(encode_event(F.col("u"), F.col("t"), F.col("s")).cast("string")).first()[0]
    assert text.index('"user_id"') < text.index('"event_type"') < text.index('"timestamp"')
    assert f'"{field}"' in text
