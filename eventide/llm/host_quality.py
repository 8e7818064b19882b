"""Quality rules with a second, stricter look at documents from hosts that fail them often.

Every document is measured with column expressions.  Clear failures are rejected wherever they come
from.  Borderline failures are rejected only on suspect hosts: those whose share of failing documents,
shrunk towards the share of all hosts, is above a limit.  Shrinking keeps a host with few documents
near the others until it has shown enough.  A document without any failure stays, whatever its host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.stored import stored

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
SUSPECT_RATE = 0.25
SHORT_TEXT = 1 << 16

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals")
#: Rule -> (measure, measure that it is a share of, borderline share, clear share)
LIMITS = {
    "symbols": ("n_symbols", "n_words", 0.1, 0.3),
    "repeated lines": ("n_dup_lines", "n_lines", 0.3, 0.6),
    "repeated words": ("n_repeat_words", "n_words", 0.3, 0.5),
    "capitals": ("n_capitals", "word_chars", 0.3, 0.6),
}


def repeated_words(words: str) -> str:
    """SQL: how many of the words in array `words` lie in a three-word window that occurs twice or more.

    Windows are hashed and sorted together with their positions, so equal ones are neighbours.  In texts of up to
    SHORT_TEXT words the position takes the low bits of the hash, which sorts faster than a pair of both.
    """
    hashes = f"transform({words}, w -> xxhash64(w))"
    windows = (
        f"transform(array({hashes}), h -> IF(size(h) < 3, array(), "
        "transform(sequence(0, size(h) - 3), i -> xxhash64(h[i], h[i + 1], h[i + 2]))))[0]"
    )

    def covered(ordered: str, place: str) -> str:
        """Words in windows that equal the one before or behind them in `ordered`; `place` is a window's position."""
        window = "v[" + place + "]"
        before, own, behind = (window.format(x=x) for x in ("o[greatest(k - 1, 0)]", "x", "o[least(k + 1, size(o) - 1)]"))
        repeats = f"filter(o, (x, k) -> (k > 0 AND {before} = {own}) OR (k < size(o) - 1 AND {own} = {behind}))"
        at = place.format(x="x")
        places = f"flatten(transform({repeats}, x -> array({at}, {at} + 1, {at} + 2)))"
        return f"transform(array({ordered}), o -> size(array_distinct({places})))[0]"

    short = covered(f"sort_array(transform(v, (x, i) -> (x & ~{SHORT_TEXT - 1}L) | i))", f"cast({{x}} & {SHORT_TEXT - 1}L AS int)")
    long = covered("array_sort(transform(v, (x, i) -> struct(x AS hash, i AS place)))", "{x}.place")
    return (
        f"transform(array({windows}), v -> CASE WHEN size(array_distinct(v)) = size(v) THEN 0 "
        f"WHEN size(v) <= {SHORT_TEXT} THEN {short} ELSE {long} END)[0]"
    )


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add MEASURES (long) of the column `text` to `docs`; a null text has no words."""
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    measured = docs.select(
        "*",
        F.transform(
            F.array(F.struct(F.array_remove(F.split(body, SPACES), "").alias("words"), lines.alias("lines"))),
            lambda t: F.struct(
                F.size(t["words"]).alias("n_words"),
                F.length(F.array_join(t["words"], "")).alias("word_chars"),
                F.size(t["lines"]).alias("n_lines"),
                (F.size(t["lines"]) - F.size(F.array_distinct(t["lines"]))).alias("n_dup_lines"),
                t["words"].alias("words"),
            ),
        )[0].alias("_t"),
        F.regexp_count(body, F.lit(SYMBOLS)).alias("_symbols"),
        F.regexp_count(body, F.lit(r"\p{Lu}")).alias("_capitals"),
    )
    values = {name: F.col(f"_t.{name}") for name in ("n_words", "word_chars", "n_dup_lines", "n_lines")}
    values |= {"n_symbols": F.col("_symbols"), "n_capitals": F.col("_capitals"), "n_repeat_words": F.expr(repeated_words("_t.words"))}
    return measured.select(*docs.columns, *(values[name].cast("long").alias(name) for name in MEASURES))


def _host_rates(judged: DataFrame) -> DataFrame:
    """Per host (_host) the share of failing documents, shrunk with a beta prior fitted to all hosts."""
    hosts = stored(
        judged.where(F.col("host").isNotNull())
        .groupBy(F.col("host").alias("_host"))
        .agg(F.count("*").alias("n"), F.sum(F.col("borderline").cast("long")).alias("failed")),
        "host-failures",
    )
    whole = hosts.agg(F.sum("n").alias("n"), F.sum("failed").alias("failed"), F.count("*").alias("hosts")).first()
    mean = (whole["failed"] or 0) / max(whole["n"] or 0, 1)
    spread = hosts.agg(F.sum(F.col("n") * F.pow(F.col("failed") / F.col("n") - mean, 2)) / F.sum("n")).first()[0] or 0.0
    noise = mean * (1 - mean) * (whole["hosts"] or 0) / max(whole["n"] or 0, 1)
    between = max(spread - noise, 1e-6)  # variance of the hosts' own rates, by the method of moments
    strength = max(mean * (1 - mean) / between - 1, 1.0)
    return hosts.select("_host", ((F.col("failed") + mean * strength) / (F.col("n") + strength)).alias("host_rate"))


def judge(docs: DataFrame, text: str = "text", host: str = "source", keep: list[str] | None = None) -> DataFrame:
    """Measure `docs` and decide which to keep.

    Returns `row` (a struct of the columns in `keep`, all by default), MEASURES, base_failed, host_rate
    and kept.  A document without a host is judged by itself.  Repeated rows stay repeated.
    """
    narrow = docs.select(
        F.struct(*(keep or docs.columns)).alias("row"), F.col(host).cast("string").alias("host"), F.col(text).alias("_text")
    )
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))

    def over(level: int) -> Column:
        failed = F.lit(False)
        for limit in LIMITS.values():
            failed = failed | (F.col(limit[0]) > limit[level] * F.greatest(F.col(limit[1]), F.lit(1)))
        return failed

    judged = stored(
        measure(narrow, "_text")
        .drop("_text")
        .select("*", base_failed.alias("base_failed"), (base_failed | over(2)).alias("borderline"), over(3).alias("clear")),
        "measured-documents",
    )
    suspect = F.coalesce(F.col("host_rate") > SUSPECT_RATE, F.lit(False))
    rejected = F.col("base_failed") | F.col("clear") | (F.col("borderline") & suspect)
    return judged.join(_host_rates(judged), F.col("host") == F.col("_host"), "left").select(
        "row", *MEASURES, "base_failed", "host_rate", (~rejected).alias("kept")
    )
