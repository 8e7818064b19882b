"""Day folders with bare names (``<root>/2024-03-15``), many of them written by one job.

``partitionBy`` can only name folders ``column=value``.  Days are therefore written that way under a new
folder beside the table, and each finished day is then renamed into place, which costs no Spark job.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.money import money_sum_sql
from eventide.operators.common import cluster_for_write
from eventide.operators.rollup import sum_by_day_and_user
from eventide.schemas import SILVER
from eventide.sources.bronze import read_bronze

TOTAL = "sum(amount)"
_FILES = T.StructType([SILVER["user_id"], T.StructField(TOTAL, T.DoubleType())])


def write_day_folders(rows: DataFrame, root: str, order: list[str]) -> list[str]:
    """Write each ``day_folder`` of ``rows`` to a folder of that name, without the column; return the days.

    A day that already has a folder is an error, before any folder appears.  ``order`` names columns by which
    a large day is spread over files.
    """
    spark, root = rows.sparkSession, root.rstrip("/")
    staging = f"{root}/_staging-{uuid.uuid4().hex}"  # names that start with _ are never read as data
    cluster_for_write(rows, "day_folder", order).write.partitionBy("day_folder").parquet(staging)
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(root).getFileSystem(spark._jsc.hadoopConfiguration())
    days = sorted(
        s.getPath().getName().removeprefix("day_folder=") for s in files.listStatus(path(staging)) if s.isDirectory()
    )  # one for each calendar day
    existing = [day for day in days if files.exists(path(f"{root}/{day}"))]
    if not existing:
        for day in days:
            if not files.rename(path(f"{staging}/day_folder={day}"), path(f"{root}/{day}")):
                raise RuntimeError(f"could not move day {day} into {root}")
    files.delete(path(staging), True)
    if existing:
        raise FileExistsError(f"{root} already holds {', '.join(existing[:5])}" + " and more" * (len(existing) > 5))
    return days


def rollup_folders(spark: SparkSession, bronze_root: str, silver_root: str) -> list[str]:
    """Roll up every bare day folder into a silver folder of the same name, in one job; return the days.

    Silver files hold exactly ``user_id`` and ``sum(amount)``.  Which day a row belongs to is only told by its
    folder, and days don't affect each other.
    """
    bronze = read_bronze(spark, bronze_root, layout="folders")
    return write_day_folders(sum_by_day_and_user(bronze, TOTAL), silver_root, ["user_id"])


def read_silver_folders(spark: SparkSession, root: str) -> DataFrame:
    """All silver folders with the day of their name as ``event_date``."""
    rows = read_bronze(spark, root, T.StructType([*_FILES, T.StructField("day_folder", T.StringType())]), layout="folders")
    return rows.select("event_date", "user_id", F.col(f"`{TOTAL}`").alias("total_amount"))


# Reference SQL (DuckDB).
FOLDER_ROLLUP_SQL = f"""
SELECT CAST(day_folder AS DATE) AS event_date, user_id, {money_sum_sql("amount")} AS total_amount
FROM bronze_events GROUP BY day_folder, user_id
"""
