"""Reading and writing day folders, and the rollup jobs' laws."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from eventide import entrypoints as ep
from eventide.functions import utc_date
from eventide.schemas import BRONZE
from eventide.sources import day_slice, read_bronze, read_day, write_day
from tests.frames import bag


def _bronze(spark, tables):
    return ep.bronze(spark, tables)


def test_missing_bronze_path_fails(spark, scratch):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_bronze(spark, f"{scratch}/nothing-here")


def test_declared_schema_is_applied(spark, tables):
    df = read_bronze(spark, ep.table_path(tables, "bronze_events"))
    assert df.schema.fields[:-1] == BRONZE.fields
    assert df.schema["event_date"].dataType.typeName() == "date"


def test_folders_layout_reads_day_from_path(spark, tables, scratch):
    events = _bronze(spark, tables)
    for day in ("2024-01-05", "2024-01-06"):
        write_day(day_slice(events, day).drop("day_folder"), scratch, day)
    back = read_bronze(spark, scratch, layout="folders")
    expected = day_slice(events, "2024-01-05").union(day_slice(events, "2024-01-06"))
    assert bag(back.drop("event_date")) == bag(expected)


def test_day_slice_uses_the_folder_not_the_event_time(spark, tables):
    rows = day_slice(_bronze(spark, tables), "2024-03-15")
    assert rows.where(F.col("day_folder") != "2024-03-15").count() == 0
    # some rows in the folder happened on another UTC day
    other_day = rows.where(utc_date("event_ts") != F.lit(dt.date(2024, 3, 15)))
    assert other_day.count() > 0


def test_write_day_fails_twice_and_overwrite_replaces_only_that_day(spark, tables, scratch):
    events = _bronze(spark, tables)
    write_day(day_slice(events, "2024-03-14"), scratch, "2024-03-14")
    write_day(day_slice(events, "2024-03-15"), scratch, "2024-03-15")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_day(day_slice(events, "2024-03-15"), scratch, "2024-03-15")
    write_day(day_slice(events, "2099-01-01"), scratch, "2024-03-15", mode="overwrite")
    assert read_day(spark, scratch, "2024-03-15", BRONZE).count() == 0
    assert read_day(spark, scratch, "2024-03-14", BRONZE).count() == day_slice(events, "2024-03-14").count()


def test_folders_layout_reads_only_named_days(spark, tables, scratch):
    events = _bronze(spark, tables)
    for day in ("2024-01-05", "2024-01-06", "2024-01-07"):
        write_day(day_slice(events, day).drop("day_folder"), scratch, day)
    back = read_bronze(spark, scratch, layout="folders", days=["2024-01-05", "2024-01-07", "2024-01-08"])
    assert {r[0] for r in back.select("day_folder").distinct().collect()} == {"2024-01-05", "2024-01-07"}
    assert back.count() == day_slice(events, "2024-01-05").count() + day_slice(events, "2024-01-07").count()
    listed = back._jdf.queryExecution().executedPlan().toString()
    assert "2024-01-06" not in listed


def test_empty_day_folder_gives_no_rows_with_a_declared_schema(spark, scratch):
    folder = os.path.join(scratch, "2024-03-15")
    os.makedirs(folder)
    day = read_day(spark, scratch, "2024-03-15", schema=BRONZE)
    assert day.count() == 0 and day.schema == BRONZE
    with pytest.raises(AnalysisException, match="UNABLE_TO_INFER_SCHEMA"):
        read_day(spark, scratch, "2024-03-15")
