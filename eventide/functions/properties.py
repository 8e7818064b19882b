"""Single values out of the free-form JSON properties of bronze rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_property(props: str | Column, key: str) -> Column:
    """The string under a top-level ``key``; NULL where there is none, or another JSON type.

    Text that is not one JSON object has no properties, and the last of repeated keys wins.
    """
    return text_of(parse_property(props, key), key)


def parse_property(props: str | Column, key: str) -> Column:
    """The parse behind :func:`text_property`, for callers that keep it in a column so that it runs once per row."""
    text = F.col(props) if isinstance(props, str) else props
    options = {"columnNameOfCorruptRecord": "_corrupt_record", "mode": "PERMISSIVE"}
    return F.from_json(text, f"`{key}` VARIANT, _corrupt_record STRING", options)


def text_of(parsed: Column, key: str) -> Column:
    """The string under ``key`` in what :func:`parse_property` returned."""
    is_text = parsed["_corrupt_record"].isNull() & (F.schema_of_variant(parsed[key]) == "STRING")
    return F.when(is_text, F.try_variant_get(parsed[key], "$", "string"))
