"""Pages that the same visitors open on the same day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.properties import parse_property, text_of

VISIT = ["user_id", "day_folder"]
FEW_PAGES = 64  # a visitor day with more is compared in blocks
LEAST_BLOCKS = 16


def page_visits(bronze: DataFrame) -> DataFrame:
    """Each page once for every user and folder day that opened it; rows without a user or a page are left out."""
    # No filter is pushed below an explode, so each row is parsed once and not again for every use of its page.
    parsed = F.explode(F.array(parse_property("props", "page"))).alias("parsed")
    rows = bronze.where(F.col("user_id").isNotNull() & F.col("props").isNotNull()).select(*VISIT, parsed)
    pages = rows.select(*VISIT, F.explode(F.array(text_of(F.col("parsed"), "page"))).alias("page"))
    return pages.where(F.col("page").isNotNull()).distinct()


def shared_visits(visits: DataFrame, block: int) -> DataFrame:
    """For every two pages opened together, ``page`` < ``related_page``, on how many visitor days that was.

    Visitor days with few pages give their pairs directly.  Those with many would give most of all pairs, so
    their pages are dealt into blocks, the same for all days, and each two blocks are compared in one place:
    there the pairs of all those days are counted before anything is shuffled.  Blocks double in number as a
    day outgrows them, so none holds much more than ``block`` pages of one day.
    """
    blocks = F.greatest(F.lit(LEAST_BLOCKS), F.pow(F.lit(2), F.ceil(F.log2(F.col("pages") / F.lit(block))))).cast("int")
    large = visits.groupBy(*VISIT).agg(F.count("*").alias("pages")).where(F.col("pages") > min(block, FEW_PAGES))
    large = large.select(F.struct(*VISIT).alias("large_day"), blocks.alias("blocks"))
    dealt = visits.join(large, F.struct(*VISIT).eqNullSafe(F.col("large_day")), "left").drop("large_day")
    counted = _pairs_of_small_days(dealt.where("blocks IS NULL")).unionByName(
        _pairs_of_large_days(dealt.where("blocks IS NOT NULL"))
    )
    return counted.groupBy("page", "related_page").agg(F.sum("shared").alias("shared"))


def _pairs_of_small_days(visits: DataFrame) -> DataFrame:
    days = visits.groupBy(*VISIT).agg(F.collect_list("page").alias("pages")).where(F.size("pages") > 1)
    pairs = days.select(F.explode("pages").alias("page"), "pages").select("page", F.explode("pages").alias("related_page"))
    return pairs.where("page < related_page").select("page", "related_page", F.lit(1).cast("long").alias("shared"))


def _pairs_of_large_days(visits: DataFrame) -> DataFrame:
    # A cell is two blocks of a division into so many; as these numbers are powers of two, no two cells share a number.
    placed = (
        visits.withColumn("own", F.pmod(F.xxhash64("page"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("cell", F.expr("(blocks + least(own, other)) * CAST(blocks AS BIGINT) + greatest(own, other)"))
        .repartition("cell")
    )
    together = placed.groupBy("cell", *VISIT).agg(
        F.collect_list(F.when(F.col("own") <= F.col("other"), F.col("page"))).alias("first"),
        F.collect_list(F.when(F.col("own") >= F.col("other"), F.col("page"))).alias("second"),
        F.first(F.col("own") == F.col("other")).alias("same_block"),
    )
    pairs = (
        together.select("cell", "same_block", F.explode("first").alias("one"), "second")
        .select("cell", "same_block", "one", F.explode("second").alias("two"))
        .where("NOT same_block OR one < two")
    )
    return pairs.groupBy("cell", "one", "two").agg(F.count("*").alias("shared")).select(
        F.least("one", "two").alias("page"), F.greatest("one", "two").alias("related_page"), "shared"
    )


def related_pages(bronze: DataFrame, keep: int = 10, block: int = 1000) -> DataFrame:
    """For every page, the ``keep`` pages most similar by who opened them, to recommend them to its visitors.

    The similarity of two pages is the share of visitor days with both among those with either.  Equal ones
    are ranked by name.
    """
    visits = page_visits(bronze)
    days = visits.groupBy("page").agg(F.count("*").alias("days"))
    either = F.col("days") + F.col("related_days") - F.col("shared")
    similar = (
        shared_visits(visits, block)
        .join(days, "page")
        .join(days.select(F.col("page").alias("related_page"), F.col("days").alias("related_days")), "related_page")
        .select("page", "related_page", "shared", (F.col("shared") / either).alias("similarity"))
    )
    both_ways = similar.unionByName(
        similar.select(F.col("related_page").alias("page"), F.col("page").alias("related_page"), "shared", "similarity")
    )
    best = Window.partitionBy("page").orderBy(F.desc("similarity"), "related_page")
    ranked = both_ways.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= keep)
    return ranked.select("page", "rank", "related_page", "shared", "similarity")


# Reference SQL (DuckDB).
RELATED_PAGES_SQL = """
WITH visits AS (
  SELECT DISTINCT user_id, day_folder, json_extract_string(props, '$.page') AS page
  FROM bronze_events WHERE user_id IS NOT NULL AND json_type(props, '$.page') = 'VARCHAR'
), days AS (SELECT page, count(*) AS days FROM visits GROUP BY page
), pairs AS (
  SELECT a.page, b.page AS related_page, count(*) AS shared
  FROM visits a JOIN visits b ON a.user_id = b.user_id AND a.day_folder = b.day_folder AND a.page <> b.page GROUP BY 1, 2
), scored AS (
  SELECT p.page, related_page, shared, shared / (d.days + r.days - shared) AS similarity
  FROM pairs p JOIN days d ON d.page = p.page JOIN days r ON r.page = related_page
)
SELECT page, CAST(row_number() OVER (PARTITION BY page ORDER BY similarity DESC, related_page) AS INTEGER) AS rank,
       related_page, shared, similarity
FROM scored QUALIFY rank <= 10
"""
