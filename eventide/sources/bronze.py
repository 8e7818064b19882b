"""The bronze lake: raw events stored one folder per day.

Two layouts are read.  A *table* layout is one Parquet dataset whose
``day_folder`` column names each row's folder.  A *folders* layout is the
plain one, ``<root>/YYYY-MM-DD/*.parquet``, where the day lives only in the
path; it is read recursively and the day is taken from each file's path.
Either way the folder, not the event timestamp, decides which day a row
belongs to.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.time import folder_date
from eventide.schemas import BRONZE

_DAY_IN_PATH = r"/(\d{4}-\d{2}-\d{2})/[^/]+$"


def _day_text(day: dt.date | str) -> str:
    return day.isoformat() if isinstance(day, dt.date) else dt.date.fromisoformat(day).isoformat()


def read_bronze(
    spark: SparkSession,
    path: str,
    schema: T.StructType = BRONZE,
    layout: str = "table",
    days: list[dt.date | str] | None = None,
) -> DataFrame:
    """Read bronze events with a declared schema and add ``event_date``.

    The schema is applied, never inferred, and values are neither cast nor
    cleaned.  ``event_date`` is the date named by ``day_folder``.  A missing
    path raises ``PATH_NOT_FOUND``.  With the folders layout, ``days`` limits
    the read to those day folders: they are named in one path pattern, so only
    they are listed and read (days without a folder are skipped, but at least
    one must exist).
    """
    if layout == "table":
        df = spark.read.schema(schema).parquet(path)
        if days is not None:
            df = df.where(F.col("day_folder").isin([_day_text(d) for d in days]))
    elif layout == "folders":
        file_schema = T.StructType([f for f in schema.fields if f.name != "day_folder"])
        source = path
        if days is not None:
            source = f"{path.rstrip('/')}/{{{','.join(_day_text(d) for d in days)}}}"
        df = (
            spark.read.schema(file_schema)
            .option("recursiveFileLookup", "true")
            .parquet(source)
            .withColumn(
                "day_folder", F.regexp_extract(F.col("_metadata.file_path"), _DAY_IN_PATH, 1)
            )
            .select(*schema.fieldNames())
        )
    else:
        raise ValueError(f"unknown bronze layout {layout!r}")
    return df.withColumn("event_date", folder_date("day_folder"))


def day_slice(bronze: DataFrame, day: dt.date | str) -> DataFrame:
    """The rows stored in one day's folder, all columns unchanged.

    The comparison is on the folder name itself, so Parquet pushes it down as a
    row-group filter, and a folder-partitioned table prunes whole folders.
    """
    return bronze.where(F.col("day_folder") == F.lit(_day_text(day)))


def read_day(spark: SparkSession, root: str, day: dt.date | str, schema: T.StructType | None = None) -> DataFrame:
    """Read the single folder ``<root>/YYYY-MM-DD``."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{root.rstrip('/')}/{_day_text(day)}")


def write_day(df: DataFrame, root: str, day: dt.date | str, mode: str = "errorifexists") -> str:
    """Write ``df`` to the folder of one day and return that folder.

    By default an existing folder is an error (``PATH_ALREADY_EXISTS``), so a
    day is never written twice by accident.  ``mode="overwrite"`` replaces that
    folder only, even with an empty result, and leaves every other day alone.
    """
    if mode not in ("errorifexists", "error", "overwrite"):
        raise ValueError(f"unsupported mode {mode!r}")
    target = f"{root.rstrip('/')}/{_day_text(day)}"
    df.write.mode(mode).parquet(target)
    return target


# Reference SQL (DuckDB) for reading and slicing bronze, over tables registered as views.
READ_BRONZE_SQL = """
SELECT *, CAST(day_folder AS DATE) AS event_date FROM bronze_events
"""

DAY_SLICE_SQL = """
SELECT * FROM bronze_events WHERE day_folder = '2024-03-15'
"""
