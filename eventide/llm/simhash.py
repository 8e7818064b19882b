"""SimHash fingerprints of texts, and a search for all fingerprints within a Hamming radius.

The terms of a text are its runs of five words, lower-cased, each weighted by how often it occurs.
Every term's 128 hash bits vote on the bits of the fingerprint, so texts that share most terms
agree in most bits and unrelated texts in about half.  Everything is a column expression; the votes
are ordinary sums, in which one 64-bit sum counts two bits.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TERM_WORDS = 5
BITS = 128
_HALF = 32
_BOTH_LANES = (1 << 32) | 1
_DIGITS = BITS // 4


def terms(text: Column) -> Column:
    """64-bit hashes of all runs of TERM_WORDS words; a shorter text is one run, an empty one has none."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), "")
    return F.transform(
        F.array(words),
        lambda w: F.when(F.size(w) == 0, F.array().cast("array<bigint>"))
        .when(F.size(w) <= TERM_WORDS, F.array(F.xxhash64(w)))
        .otherwise(
            F.transform(
                F.sequence(F.lit(1), F.greatest(F.size(w) - TERM_WORDS + 1, F.lit(1))),
                lambda i: F.xxhash64(F.slice(w, i, TERM_WORDS)),
            )
        ),
    )[0]


def fingerprints(texts: DataFrame, text: str, by: list[str]) -> DataFrame:
    """Fingerprint `text` of each row of `texts`, which the columns `by` tell apart.

    Returns `by`, high and low (the fingerprint's two 64-bit halves).  A text without words has only
    zero bits.  Equal texts have equal fingerprints.
    """
    voting = texts.select(*by, F.explode_outer(terms(F.col(text))).alias("high")).withColumn("low", F.xxhash64("high"))
    votes = [
        F.sum(F.shiftright(half, k).bitwiseAND(F.lit(_BOTH_LANES))).alias(f"{half}_{k}")
        for half in ("high", "low")
        for k in range(_HALF)
    ]
    counted = voting.groupBy(*by).agg(F.count("high").alias("n_terms"), *votes)

    def decided(half: str) -> Column:
        bits = []
        for k in range(_HALF):
            vote = F.col(f"{half}_{k}")
            for lane, count in ((0, vote.bitwiseAND(F.lit((1 << 32) - 1))), (_HALF, F.shiftrightunsigned(vote, 32))):
                bits.append(F.when(2 * count > F.col("n_terms"), F.shiftleft(F.lit(1).cast("long"), k + lane)).otherwise(F.lit(0)))
        return reduce(Column.bitwiseOR, bits)

    return counted.select(*by, decided("high").alias("high"), decided("low").alias("low"))


def as_text(high: Column, low: Column) -> Column:
    """A fingerprint as 32 hexadecimal digits."""
    return F.lower(F.concat(F.lpad(F.hex(high), 16, "0"), F.lpad(F.hex(low), 16, "0")))


def distance(high: Column, low: Column, other_high: Column, other_low: Column) -> Column:
    """In how many bits two fingerprints differ."""
    return F.bit_count(high.bitwiseXOR(other_high)) + F.bit_count(low.bitwiseXOR(other_low))


def _meetings(queries: DataFrame, corpus: DataFrame, radius: int) -> DataFrame:
    """Pairs of fingerprints up to `radius` bits apart, once for each table in which they meet.

    The digits are cut into radius + 2 blocks.  At most `radius` of them differ, so two agree: for every
    pair of blocks there is a table keyed by their digits, and only fingerprints that meet in one are
    compared.
    """
    edges = [round(k * _DIGITS / (radius + 2)) for k in range(radius + 3)]

    def keyed(frame: DataFrame, names: tuple[str, str]) -> DataFrame:
        digits = as_text(F.col("high"), F.col("low"))
        blocks = [F.substring(digits, a + 1, b - a) for a, b in zip(edges, edges[1:])]
        keys = [F.concat(F.lit(f"{a},{b}:"), blocks[a], blocks[b]) for a, b in combinations(range(radius + 2), 2)]
        distinct = frame.select("high", "low").distinct()
        return distinct.select(F.col("high").alias(names[0]), F.col("low").alias(names[1]), F.explode(F.array(*keys)).alias("key"))

    met = keyed(queries, ("high", "low")).join(keyed(corpus, ("near_high", "near_low")), "key")
    apart = distance(F.col("high"), F.col("low"), F.col("near_high"), F.col("near_low"))
    return met.select("high", "low", "near_high", "near_low", apart.alias("distance")).where(
        (F.col("distance") > 0) & (F.col("distance") <= radius)
    )


def near_fingerprints(queries: DataFrame, corpus: DataFrame, radius: int) -> DataFrame:
    """All pairs of different fingerprints (high, low) of `queries` and `corpus` up to `radius` bits apart.

    Returns high, low, near_high, near_low and distance, each pair once.
    """
    return _meetings(queries, corpus, radius).distinct()


def nearest_fingerprints(prints: DataFrame, radius: int) -> DataFrame:
    """For each fingerprint with another one up to `radius` bits apart, the nearest; ties go to the smallest.

    Pairs are folded where they are found, so a group of many near fingerprints isn't listed.
    """
    best = F.min(F.struct("distance", "near_high", "near_low")).alias("best")
    return _meetings(prints, prints, radius).groupBy("high", "low").agg(best).select("high", "low", "best.*")
