"""Column expressions shared by the operators: time, money and the JSON codec."""

from eventide.functions.codec import (
    decode_payload,
    encode_event,
    event_payload,
    parse_payload,
    payload_fields,
)
from eventide.functions.time import (
    epoch_seconds,
    folder_date,
    micros_between,
    utc_date,
    utc_hour,
    whole_seconds,
)

__all__ = [
    "decode_payload",
    "encode_event",
    "epoch_seconds",
    "event_payload",
    "folder_date",
    "micros_between",
    "parse_payload",
    "payload_fields",
    "utc_date",
    "utc_hour",
    "whole_seconds",
]
