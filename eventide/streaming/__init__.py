"""Structured Streaming jobs over a topic: consume, land, quarantine, aggregate, watch."""

from eventide.streaming.aggregates import (
    approx_hourly_users_stream,
    hourly_event_counts_stream,
    read_final,
    user_day_counts_stream,
    write_updates,
)
from eventide.streaming.console import read_tap_log, tap
from eventide.streaming.consumer import (
    consume_group,
    decode_events,
    decode_json,
    decode_stream,
    drain,
    group_paths,
    land,
    publish_stream,
    read_landed,
    read_quarantine,
    strict_decode,
)
from eventide.streaming.dedup import decoded_deliveries, first_deliveries_stream
from eventide.streaming.enrich import enrich_events, read_enriched, write_user_days
from eventide.streaming.latest import keep_latest, read_latest

__all__ = [
    "approx_hourly_users_stream",
    "consume_group",
    "decode_events",
    "decode_json",
    "decode_stream",
    "decoded_deliveries",
    "drain",
    "first_deliveries_stream",
    "enrich_events",
    "group_paths",
    "hourly_event_counts_stream",
    "keep_latest",
    "land",
    "publish_stream",
    "read_enriched",
    "read_final",
    "read_landed",
    "read_latest",
    "read_quarantine",
    "read_tap_log",
    "strict_decode",
    "tap",
    "user_day_counts_stream",
    "write_updates",
    "write_user_days",
]
