"""Keyed pseudonyms that can be joined on but not read."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK = 64  #: bytes that SHA-256 takes in at once


def pseudonym(value: str | Column, secret: str) -> Column:
    """HMAC-SHA-256 of a value's text under ``secret``, as lower-case hex; NULL for NULL.

    The construction is two nested digests of the key, padded and masked, before the text, so it runs as
    plain column expressions.  The masked key is part of the query's plan: keep plans and event logs as
    private as the secret.
    """
    text = (F.col(value) if isinstance(value, str) else value).cast("string").cast("binary")
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > _BLOCK else key).ljust(_BLOCK, b"\0")
    inner, outer = (F.lit(bytearray(b ^ mask for b in key)) for mask in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text), 256))), 256)
