"""Connected components of a graph whose links are rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.stored import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest reachable node (root) for every node of `links` (a, b).

    Each round sends every node to the smallest of its neighbours and itself, and replaces the links
    by those between the nodes sent to, which are fewer.  A star takes one round.
    """
    links = stored(links.where("a <> b").distinct(), "links")
    found = None
    while True:
        both = links.select("a", "b").union(links.select("b", "a"))
        sent = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("root")), "sent")
        if found is None:
            found = sent
        else:
            further = sent.select(F.col("node").alias("root"), F.col("root").alias("new_root"))
            found = stored(
                found.join(further, "root", "left").select("node", F.coalesce("new_root", "root").alias("root")), "roots"
            )
        first = sent.select(F.col("node").alias("a"), F.col("root").alias("to_a"))
        second = sent.select(F.col("node").alias("b"), F.col("root").alias("to_b"))
        links = links.join(first, "a").join(second, "b").select(F.col("to_a").alias("a"), F.col("to_b").alias("b"))
        links = stored(links.where("a <> b").distinct(), "links")
        if links.isEmpty():
            return found
