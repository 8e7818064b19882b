"""Readers for the operational tables: consumer commits and scheduler runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from eventide.schemas import CONSUMER_COMMITS, DAG_RUNS


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet table, with a declared schema when one is given."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def read_commits(spark: SparkSession, path: str) -> DataFrame:
    """Committed positions of consumer groups."""
    return read_table(spark, path, CONSUMER_COMMITS)


def read_dag_runs(spark: SparkSession, path: str) -> DataFrame:
    """The scheduler's run log."""
    return read_table(spark, path, DAG_RUNS)
