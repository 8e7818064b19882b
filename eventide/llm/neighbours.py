"""Each document beside the next one in descending order of id, without sorting all in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventide.llm.stored import shuffle_width


def in_order(docs: DataFrame) -> DataFrame:
    """Cut `docs` (doc_id, text) into ranges of ids, each with a copy of the document that follows it.

    Returns doc_id, text, span (the range), place (from 1, by descending doc_id; nulls last, ties by
    text), guest (the copy, which comes last) and next_text.  After the last document comes the first.
    """
    spans = 4 * shuffle_width(docs)
    quantiles = F.percentile_approx("doc_id", [k / spans for k in range(1, spans)], 100 * spans)
    bounds = sorted(set(docs.agg(quantiles).first()[0] or []))
    span = F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: b <= F.col("doc_id"))) if bounds else F.lit(0)
    span = F.when(F.col("doc_id").isNull(), 0).otherwise(span)
    largest = {r["span"]: r["top"] for r in docs.groupBy(span.alias("span")).agg(F.max("doc_id").alias("top")).collect()}
    used = sorted(largest)  # at most `spans` of them
    above = dict(zip(used, used[1:] + used[:1]))
    tops = F.array(*(F.lit(largest.get(k)).cast("long") for k in range(len(bounds) + 1)))
    hosts = F.array(*(F.lit(above.get(k, 0)) for k in range(len(bounds) + 1)))
    own = F.struct(F.col("own").alias("span"), F.lit(False).alias("guest"))
    copy = F.struct(hosts[F.col("own")].alias("span"), F.lit(True).alias("guest"))
    first = F.col("doc_id").eqNullSafe(tops[F.col("own")])
    dealt = docs.withColumn("own", span).select(
        "doc_id", "text", F.explode(F.when(first, F.array(own, copy)).otherwise(F.array(own))).alias("at")
    )
    order = Window.partitionBy("span").orderBy("guest", F.desc_nulls_last("doc_id"), "text")
    return dealt.select("doc_id", "text", "at.span", "at.guest").select(
        "*", F.row_number().over(order).alias("place"), F.lead("text").over(order).alias("next_text")
    )
