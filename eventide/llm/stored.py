"""Intermediate results as tables in the folder that driver and executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from eventide.session import run_folder


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write `frame` as Parquet under a new folder of spark.checkpoint.dir and read it back.

    The table survives lost executors and ends the lineage, so nothing above it runs twice.
    """
    spark = frame.sparkSession
    path = run_folder(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def shuffle_width(frame: DataFrame) -> int:
    """The session's number of shuffle partitions."""
    return int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))
