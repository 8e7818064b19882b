"""Draws documents that resemble a target text collection, by importance resampling.

A document's features are its runs of one to three words, hashed into buckets.  A bucket's gain is how
much likelier it is in the target than in the corpus, and the gains of all features add up to the
document's weight.  With a random number of its own each document gets a score, and the highest scores
win, which draws without replacement in proportion to the weights.

The lowest winning score is found without sorting the corpus.  Every task names the median of the scores
that are still open, and the median of those, weighted by how many they stand for, has at least a
quarter of all open scores on each side.  One side goes, until few are left.  Only winners are sorted.
"""

from __future__ import annotations

import math
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventide.llm.stored import shuffle_width, stored
from eventide.llm.terms import terms

BUCKETS = 10_000
LEAST_WORDS = 20
KEPT_WORDS = 1_000_000
FEW_KEYS = 1 << 16
_RUN_WORDS = 1 << 18

Key = tuple[int, int]


def _moved_on(length: int) -> np.ndarray:
    """Tables that give a CRC-32's part in the CRC-32 of the same bytes with `length` more behind them.

    A checksum is linear in its bits: the parts of its four bytes are looked up and combined by XOR.
    """
    more = bytes(length)
    rest = zlib.crc32(more)
    table = np.zeros((4, 256), np.uint32)
    for bit in range(32):
        byte, place = divmod(bit, 8)
        table[byte, 1 << place : 2 << place] = table[byte, : 1 << place] ^ np.uint32(zlib.crc32(more, 1 << bit) ^ rest)
    return table


class _Words(dict):
    """Numbers for words, with what is needed to continue a checksum by a space and the word."""

    def __init__(self):
        self.alone, self.behind, self.table = array("I"), array("I"), array("q")
        self.lengths: dict[int, int] = {}
        self.tables = np.zeros((0, 4, 256), np.uint32)

    def __missing__(self, word: bytes) -> int:
        length = len(word) + 1
        if length not in self.lengths:
            self.lengths[length] = len(self.lengths)
            self.tables = np.concatenate([self.tables, _moved_on(length)[None]])
        self.alone.append(zlib.crc32(word))
        self.behind.append(zlib.crc32(b" " + word))
        self.table.append(1024 * self.lengths[length])
        self[word] = number = len(self)
        return number

    def continued(self, before: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Checksums of what `before` are the checksums of, a space and a word."""
        tables, at = self.tables.ravel(), np.frombuffer(self.table, np.int64)[words]
        out = np.frombuffer(self.behind, np.uint32)[words]
        for byte in range(4):
            out = out ^ tables[at + (256 * byte) + ((before >> np.uint32(8 * byte)) & np.uint32(255))]
        return out


class FeatureHasher:
    """Hashes all runs of one to three words of texts."""

    def __init__(self):
        self.words = _Words()

    def features(self, texts: list[bytes | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """In parts: the row of every feature, its bucket, and the row of every word."""
        if len(self.words) > KEPT_WORDS:
            self.words = _Words()
        rows, runs, known, size = [], [], [], 0
        for row, text in enumerate(texts):
            before = np.zeros(0, np.int64)
            for run in terms(text):
                own = np.fromiter(map(self.words.__getitem__, run), np.int64, len(run))
                rows.append(row)
                runs.append(np.concatenate([before, own]))
                known.append(len(before))  # words that were in the run before
                before, size = runs[-1][-2:], size + len(run)
                if size >= _RUN_WORDS:
                    yield self._hashed(rows, runs, known)
                    rows, runs, known, size = [], [], [], 0
        if runs:
            yield self._hashed(rows, runs, known)

    def _hashed(self, rows: list[int], runs: list[np.ndarray], known: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sizes, words = np.array([len(r) for r in runs]), np.concatenate(runs)
        row, old = np.repeat(rows, sizes), np.repeat(known, sizes)
        place = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        one = np.frombuffer(self.words.alone, np.uint32)[words]
        two = self.words.continued(one[:-1], words[1:])
        three = self.words.continued(two[:-1], words[2:])
        new = [place >= np.maximum(old, k) for k in range(3)]
        found = [hashes[new[k][k:]] for k, hashes in enumerate((one, two, three))]
        owner = [row[k:][new[k][k:]] for k in range(3)]
        return np.concatenate(owner), (np.concatenate(found) % np.uint32(BUCKETS)).astype(np.int64), owner[0]


@lru_cache(maxsize=1)
def hasher() -> FeatureHasher:
    """This worker's hasher; it outlives the task."""
    return FeatureHasher()


def _bucket_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for _, bucket, _ in hasher().features(batch["text"].to_pylist()):
            total += np.bincount(bucket, minlength=BUCKETS)
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all `texts` (text) fall in each bucket."""
    counts = texts.select(F.col("text").cast("binary").alias("text")).mapInArrow(_bucket_counts, "bucket long, n long")
    total = np.zeros(BUCKETS, np.int64)
    for row in counts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # BUCKETS rows at most
        total[row["bucket"]] = row["n"]
    return total


def gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """What a feature of each bucket adds to a document's weight, in thousandths."""
    t, s = int(target.sum()) + BUCKETS, int(corpus.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((a + 1) * s / ((b + 1) * t))) for a, b in zip(target.tolist(), corpus.tolist())])


def weigh(docs: DataFrame, gain: np.ndarray) -> DataFrame:
    """doc_id, n_words, n_features and weight of every row of `docs` (doc_id, text)."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, features, weight = (np.zeros(batch.num_rows) for _ in range(3))  # whole numbers, exact in doubles
            for row, bucket, word in hasher().features(batch["text"].to_pylist()):
                words += np.bincount(word, minlength=len(words))
                features += np.bincount(row, minlength=len(words))
                weight += np.bincount(row, gain[bucket], len(words))
            counts = [pa.array(x.astype(np.int64)) for x in (words, features, weight)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *counts], ["doc_id", "n_words", "n_features", "weight"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(apply, "doc_id long, n_words long, n_features long, weight long")


def _middle(score: np.ndarray, tie: np.ndarray) -> Key:
    """The median of some keys."""
    half = len(score) // 2
    middle = np.partition(score, half)[half]
    ties = tie[score == middle]
    at = half - int((score < middle).sum())
    return int(middle), int(np.partition(ties, at)[at])


def _beyond(score: np.ndarray, tie: np.ndarray, key: Key) -> np.ndarray:
    return (score > key[0]) | ((score == key[0]) & (tie > key[1]))


def _sides(low: Key | None, pivot: Key | None, high: Key | None):
    """Of a partition's keys between low and high: how many lie above, at and below the pivot, with medians."""

    def sides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores, ties = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for batch in batches:
            score, tie = batch["score"].to_numpy(), batch["tie"].to_numpy()
            open_ = np.ones(len(score), bool) if low is None else _beyond(score, tie, low)
            if high is not None:
                open_ &= ~_beyond(score, tie, high) & ~((score == high[0]) & (tie == high[1]))
            scores.append(score[open_])
            ties.append(tie[open_])
        score, tie = np.concatenate(scores), np.concatenate(ties)
        above = np.zeros(len(score), bool) if pivot is None else _beyond(score, tie, pivot)
        equal = np.zeros(len(score), bool) if pivot is None else (score == pivot[0]) & (tie == pivot[1])
        rows = []
        for side, mine in ((1, above), (0, equal), (-1, ~above & ~equal)):
            if mine.any():
                rows.append((side, int(mine.sum()), *_middle(score[mine], tie[mine])))
        columns = zip(*rows) if rows else ([], [], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["side", "n", "score", "tie"])

    return sides


def cutoff(keys: DataFrame, k: int, few: int = FEW_KEYS) -> Key:
    """The k-th largest of `keys` (score, tie), two whole numbers of which the second decides ties."""
    low = high = pivot = None
    while True:
        parts = keys.mapInArrow(_sides(low, pivot, high), "side long, n long, score long, tie long").collect()  # 3 for each task
        above, equal = (sum(r["n"] for r in parts if r["side"] == side) for side in (1, 0))
        if k <= above:
            low, side = pivot, 1
        elif k <= above + equal:
            return pivot
        else:
            high, side, k = pivot if pivot else high, -1, k - above - equal
        medians = sorted(((r["score"], r["tie"]), r["n"]) for r in parts if r["side"] == side)
        left = sum(n for _, n in medians)
        if left <= few:
            break
        weights = np.cumsum([n for _, n in medians])
        pivot = medians[int(np.searchsorted(weights, left / 2))][0]
    key = F.struct("score", "tie")
    rest = keys
    if low:
        rest = rest.where(key > _literal(low))
    if high:
        rest = rest.where(key < _literal(high))
    return sorted(((r["score"], r["tie"]) for r in rest.collect()), reverse=True)[k - 1]  # `few` rows at most


def _literal(key: Key) -> Column:
    return F.struct(F.lit(key[0]).cast("long").alias("score"), F.lit(key[1]).cast("long").alias("tie"))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, seed: int = 42) -> DataFrame:
    """Draw `percent` of the documents with LEAST_WORDS words or more, favouring those like `target` (text).

    Returns doc_id, n_features, weight, score and rank for every row of `docs` (doc_id, text); rank counts
    the drawn ones from 1, highest score first, equal scores by doc_id, and is null for all others.  A text
    that is null or has no words has weight 0.  A row without an id has no score and isn't drawn.  Repeated
    rows count one by one, and other columns are left out.
    """
    weighed = weigh(docs, gains(bucket_counts(target), bucket_counts(docs)))
    digest = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8)
    chance = (F.conv(digest, 16, 10).cast("long") + 0.5) / float(1 << 32)
    scored = stored(weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))), "scored-documents")
    open_ = scored.where((F.col("n_words") >= LEAST_WORDS) & F.col("score").isNotNull())
    drawn = percent * scored.where(F.col("n_words") >= LEAST_WORDS).count() // 100
    drawn = min(drawn, open_.count())
    columns = ["doc_id", "n_features", "weight", "score"]
    if not drawn:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    tie = F.bitwise_not("doc_id")  # larger for smaller ids
    last = _literal(cutoff(open_.select("score", tie.alias("tie")), drawn))
    wins = F.coalesce((F.col("n_words") >= LEAST_WORDS) & (F.struct("score", tie.alias("tie")) >= last), F.lit(False))
    order = [F.desc("score"), F.asc("doc_id")]
    winners = scored.where(wins).select(*columns).repartitionByRange(shuffle_width(docs), *order).sortWithinPartitions(*order)
    placed = stored(winners.withColumn("place", F.monotonically_increasing_id()), "drawn-documents")
    task = F.shiftright("place", 33)
    sizes = placed.groupBy(task.alias("task")).agg(F.count("*").alias("n"))  # one row for each task
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    rank = F.col("start") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    ranked = placed.withColumn("task", task).join(F.broadcast(starts), "task").select(
        *columns, F.when(rank <= drawn, rank).alias("rank")  # rows that equal the last one may be more than are drawn
    )
    return ranked.union(scored.where(~wins).select(*columns, F.lit(None).cast("long").alias("rank")))
