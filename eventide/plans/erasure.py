"""Erasing users from the bronze day folders and from silver.

Only folders that hold rows of the users are written again.  Their remaining rows are first staged in
full, next to a report, and the folders are then replaced from there.  If a run fails, starting it again
with the same staging folder replaces what was staged, so no other row is lost at any point.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.operators.common import cluster_for_write
from eventide.schemas import BRONZE, SILVER

_REPORT = T.StructType([T.StructField("table", T.StringType()), T.StructField("day", T.StringType()), T.StructField("erased", T.LongType())])


def _read(spark: SparkSession, path: str, schema: T.StructType, day: str) -> DataFrame:
    """A table partitioned by the column ``day``."""
    files = T.StructType([*(f for f in schema if f.name != day), schema[day]])
    return spark.read.schema(files).parquet(path).select(*schema.fieldNames())


def read_bronze_days(spark: SparkSession, root: str) -> DataFrame:
    """Bronze stored with one ``day_folder=`` partition for each day."""
    return _read(spark, root, BRONZE, "day_folder")


def write_bronze_days(rows: DataFrame, root: str) -> None:
    """Write bronze rows to their days' partitions, replacing the days that occur in ``rows``."""
    _replace(rows.select(*BRONZE.fieldNames()), root, "day_folder", "event_id")


def _replace(rows: DataFrame, root: str, day: str, order: str) -> None:
    writer = cluster_for_write(rows, day, [order]).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(day).parquet(root)


def _report(spark: SparkSession, path: str) -> DataFrame | None:
    """Rows erased for each table and day, if the report has been written."""
    try:
        report = spark.read.schema(_REPORT).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return report


def erase_users(spark: SparkSession, bronze_root: str, silver_root: str, users: list[int], staging: str) -> DataFrame:
    """Remove all rows of ``users`` from both tables and report how many each day lost.

    ``staging`` names a folder for this erasure alone.  Rows without a user stay.  Users that don't occur
    change nothing, nor does a second erasure of the same ones.
    """
    staging = staging.rstrip("/")
    tables = (("bronze", bronze_root, BRONZE, "day_folder", "event_id"), ("silver", silver_root, SILVER, "event_date", "user_id"))
    listed = F.coalesce(F.col("user_id").isin(users), F.lit(False))
    finished = _report(spark, f"{staging}/finished")
    if finished is not None:
        return finished
    if _report(spark, f"{staging}/report") is None:  # written last: with it, what is staged is complete
        counts = []
        for name, root, schema, day, _ in tables:
            rows = _read(spark, root, schema, day)
            found = rows.where(listed).groupBy(day).agg(F.count("*").alias("erased")).collect()  # one row a day at most
            counts += [(name, None if r[day] is None else str(r[day]), r["erased"]) for r in found]
            touched = rows.where(F.col(day).isin([r[day] for r in found]))
            touched.where(~listed).write.mode("overwrite").parquet(f"{staging}/{name}")
        spark.createDataFrame(counts, _REPORT).coalesce(1).write.mode("overwrite").parquet(f"{staging}/report")
    report = spark.read.schema(_REPORT).parquet(f"{staging}/report")
    for name, root, schema, day, order in tables:
        left = spark.read.schema(schema).parquet(f"{staging}/{name}")
        _replace(left, root, day, order)
        kept = {str(r[day]) for r in left.select(day).distinct().collect()}
        empty = spark.createDataFrame([], T.StructType([f for f in schema if f.name != day]))
        for r in report.where(F.col("table") == name).collect():
            if r["day"] not in kept:  # only listed users had rows there, so nothing was staged to replace it
                empty.write.mode("overwrite").parquet(f"{root.rstrip('/')}/{day}={r['day']}")
    report.write.parquet(f"{staging}/finished")
    return report
