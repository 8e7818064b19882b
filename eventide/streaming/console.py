"""Watching a stream on the console.

Spark's console sink ships every row of a batch to the driver before printing a few.  This tap
prints every row where it is processed, in the executors' output, and records how many per batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

DRAIN = {"availableNow": True}


def _print_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        print("\n".join(batch["line"].to_pylist()), flush=True)
        yield pa.RecordBatch.from_pydict({"printed": pa.array([batch.num_rows], pa.int64())})


def tap(stream: DataFrame, checkpoint: str, log_path: str, trigger: dict | None = None) -> StreamingQuery:
    """Print each micro-batch's rows as JSON lines and log how many there were to ``log_path``."""

    def show_batch(batch: DataFrame, batch_id: int) -> None:
        lines = batch.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("line"))
        printed = lines.mapInArrow(_print_lines, "printed long")
        summary = printed.agg(F.coalesce(F.sum("printed"), F.lit(0)).alias("printed"))
        summary.write.mode("overwrite").parquet(f"{log_path.rstrip('/')}/batch_id={batch_id}")

    return (
        stream.writeStream.foreachBatch(show_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DRAIN))
        .start()
    )


def read_tap_log(spark: SparkSession, log_path: str) -> DataFrame:
    """Per micro-batch, how many rows were printed."""
    schema = T.StructType([T.StructField("printed", T.LongType()), T.StructField("batch_id", T.LongType())])
    return spark.read.schema(schema).parquet(log_path).select("batch_id", "printed")
