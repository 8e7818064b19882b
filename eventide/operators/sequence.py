"""The previous row of an ordered sequence, without sorting a whole key in one task.

``lag`` over ``Window.partitionBy(key)`` sends every row of a key to one task,
and one key (a busy consumer group's partition, say) can hold a large share of
all rows.  Here rows are sorted per (key, time bucket) instead; the first row
of a bucket takes its predecessor from a per-bucket summary (the last row of
each non-empty bucket), which has at most one row per key and bucket and is
scanned per key.  Bucket width changes how the work is spread, not the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.time import MICROS_PER_HOUR


def with_previous(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    value: str,
    out: str,
    bucket_micros: int = MICROS_PER_HOUR,
) -> DataFrame:
    """``df`` with column ``out``: ``value`` of the row just before, within ``keys``.

    Rows are ordered by ``order`` ascending, NULLs first, as ``lag`` over
    ``Window.partitionBy(*keys).orderBy(*order)`` would order them; ``order[0]``
    is a timestamp and decides the bucket.  The first row of a key gets NULL.
    Rows tied on every ``order`` column should carry equal ``value`` for the
    result to be deterministic, as with ``lag``.  NULL keys form their own group.
    """
    micros = F.unix_micros(F.col(order[0]))
    rows = df.withColumn("_b", micros - F.pmod(micros, F.lit(bucket_micros)))

    in_bucket = Window.partitionBy(*keys, "_b").orderBy(*order)
    # A struct is NULL only where there is no earlier row in the bucket, even when the value is NULL.
    rows = rows.withColumn("_p", F.lag(F.struct(F.col(value).alias("v"))).over(in_bucket))

    last = rows.groupBy(*keys, "_b").agg(
        F.max(F.struct(*[F.col(c) for c in order], F.col(value).alias("_v"))).alias("_l")
    )
    per_key = Window.partitionBy(*keys).orderBy("_b")
    carry = last.select(
        *[F.col(k).alias(f"_c_{k}") for k in keys],
        F.col("_b").alias("_c_b"),
        F.lag("_l._v").over(per_key).alias("_carry"),
    )
    same = [F.col(k).eqNullSafe(F.col(f"_c_{k}")) for k in keys] + [F.col("_b").eqNullSafe(F.col("_c_b"))]
    cond = same[0]
    for c in same[1:]:
        cond = cond & c

    previous = F.when(F.col("_p").isNull(), F.col("_carry")).otherwise(F.col("_p.v"))
    return rows.join(carry, cond, "left").select(*df.columns, previous.alias(out))
