"""Masked copies of both flows."""

from __future__ import annotations

import hashlib
import hmac

import pytest
from pyspark.sql import functions as F

from eventide import entrypoints as ep
from eventide.functions.masking import pseudonym
from eventide.plans.masking import MASK_EVENTS_SQL
from tests.frames import assert_same_rows, bag


@pytest.mark.parametrize("secret", ["example", "", "é" * 90])
def test_pseudonyms_are_hmacs_of_the_digits(spark, secret):
    ids = [1000, -7, 0, 2**62, None]
    found = spark.createDataFrame([(k,) for k in ids], "user_id long").select("user_id", pseudonym("user_id", secret)).collect()
    expected = {k: None if k is None else hmac.new(secret.encode(), str(k).encode(), hashlib.sha256).hexdigest() for k in ids}
    assert dict(map(tuple, found)) == expected


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_all_but_the_keys_is_copied_and_another_secret_changes_only_them(spark, data_root, name):
    tables = f"{data_root}/{name}"
    masked, other = ep.mask_events(spark, tables), ep.mask_events(spark, tables, "made up for the test")
    keyless = masked.select("source", F.col("user_key").isNotNull().alias("has_key"), "event_type", "event_time", "day", "amount")
    assert_same_rows(keyless, MASK_EVENTS_SQL, tables)
    assert bag(masked.drop("user_key")) == bag(other.drop("user_key"))
    assert not {r[0] for r in masked.select("user_key").distinct().collect()} & {r[0] for r in other.select("user_key").distinct().collect()} - {None}
