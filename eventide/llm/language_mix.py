"""Languages of a text as a mixture, from the likelihoods of its character sequences.

For each language the model holds the frequencies of all runs of three bytes, hashed into NGRAMS
buckets.  A word's likelihood in a language is the product over its runs.  Expectation-maximisation
then estimates which share of a text's words each language explains, for the best one, two, three
languages, and so on; a further language is accepted only if it raises the likelihood by more than a
penalty that grows with the length of the text.  No text has a part in the result of another.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.words import utf8

NGRAMS = 1 << 16
SMOOTHING = 0.5
WORD_BYTES = 8
ROUNDS = 8
_RUN_BYTES = 1 << 19
_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[ord("A") : ord("Z") + 1] += 32
_FOLD[[*range(0x09, 0x0E)]] = 0x20


def _runs(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For runs of rows: first row, bucket of the three bytes up to each byte, and row bounds."""
    body, bounds = utf8(texts)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + _RUN_BYTES, "right")) - 1)
        span = bounds[row : stop + 1]
        last = _FOLD[body[span[0] : span[-1]]]
        first = (span[:-1] - span[0])[np.diff(span) > 0]  # before a text's first byte stand two spaces
        middle = np.concatenate([[0x20], last])[:-1].astype(np.uint32)
        middle[first] = 0x20
        front = np.concatenate([[0x20], middle])[:-1].astype(np.uint32)
        front[first] = 0x20
        code = (front * np.uint32(0x9E3779B1)) ^ (middle * np.uint32(0x85EBCA6B)) ^ (last * np.uint32(0xC2B2AE35))
        yield row, (code * np.uint32(0x27D4EB2F)) >> np.uint32(16), span - span[0]
        row = stop


@dataclass(frozen=True)
class Model:
    """Languages and the log-probability of each bucket in each of them."""

    languages: list[str]
    likelihood: np.ndarray

    def predict(self, texts: pa.Array) -> Iterator[tuple[str | None, float]]:
        """The language of most words of each text and its share; None for a text without words."""
        for _, code, bounds in _runs(texts):
            yield from self._mixtures(code, bounds)

    def _mixtures(self, code: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[str | None, float]]:
        rows = len(bounds) - 1
        n = -(-np.diff(bounds) // WORD_BYTES)
        starts = np.repeat(bounds[:-1] - WORD_BYTES * (np.cumsum(n) - n), n) + WORD_BYTES * np.arange(n.sum())
        if not len(starts) or not self.languages:
            yield from ((None, 0.0) for _ in range(rows))
            return
        row = np.repeat(np.arange(rows), n)
        word = np.stack([np.add.reduceat(of[code], starts) for of in self.likelihood])
        peak = word.max(axis=0)
        odds = np.exp(word - peak)
        share = np.full((len(self.languages), rows), 1 / len(self.languages))
        best, best_cost = share, np.full(rows, np.inf)
        for size in range(0, len(self.languages) + 1):
            if size:
                open_ = size * np.log(n + 1) - most_fit < best_cost  # for the others the penalty alone is too high
                if not open_.any():
                    break
            if size:  # the languages that explain most of the text when all are allowed
                weight = np.where(rank < size, full + 1e-9, 0)
                share = weight / weight.sum(axis=0)
            for _ in range(ROUNDS if size != 1 else 1):
                joint = odds * share[:, row]
                total = joint.sum(axis=0)
                joint /= np.maximum(total, 1e-300)
                share = np.stack([np.bincount(row, j, rows) for j in joint]) / np.maximum(n, 1)
            if not size:
                full = share
                most_fit = np.bincount(row, np.log(np.maximum(total, 1e-300)) + peak, rows)
                rank = np.argsort(np.argsort(-full, axis=0, kind="stable"), axis=0)
                continue
            fit = np.bincount(row, np.log(np.maximum(total, 1e-300)) + peak, rows)
            cost = size * np.log(n + 1) - fit
            better = open_ & (cost < best_cost)
            best, best_cost = np.where(better, share, best), np.where(better, cost, best_cost)
        for k in range(rows):
            top = int(best[:, k].argmax())
            yield (self.languages[top], float(min(best[top, k], 1.0))) if n[k] else (None, 0.0)


def learn(docs: DataFrame) -> Model:
    """Count the character sequences of every row of `docs` (text, lang) whose text and lang aren't null.

    Empty texts add nothing, and repeated rows count each time.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            languages = np.array(batch["lang"].to_pylist(), dtype=object)
            for first, code, bounds in _runs(batch["text"]):
                lengths, own = np.diff(bounds), languages[first : first + len(bounds) - 1]
                for language in set(own.tolist()):
                    mine = code[np.repeat(own == language, lengths)]
                    totals[language] = totals.get(language, 0) + np.bincount(mine, minlength=NGRAMS)
        for language, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(used), pa.string()), pa.array(used, pa.int32()), pa.array(total[used], pa.int64())],
                ["lang", "bucket", "n"],
            )

    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("text", "lang")
    counts = known.mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    rows = counts.toPandas()  # NGRAMS for each language at most
    languages = sorted(rows["lang"].unique())
    table = np.full((len(languages), NGRAMS), SMOOTHING)
    table[np.searchsorted(languages, rows["lang"]) if languages else [], rows["bucket"].astype(int)] += rows["n"]
    return Model(languages, np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32))


def identify(docs: DataFrame, model: Model, keep: list[str]) -> DataFrame:
    """The columns `keep` of `docs`, lang_pred and score.  A text without letters is `und`, score 0."""
    shipped = docs.sparkSession.sparkContext.broadcast(model)
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    narrow = docs.select(F.struct(*keep).alias("row"), F.when(lettered, F.col("text")).alias("text"))
    schema = narrow.select("row").schema.add("lang_pred", "string").add("score", "double")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(shipped.value.predict(batch["text"]))
            known = [language is not None and text for (language, _), text in zip(found, batch["text"].is_valid().to_pylist())]
            names = [language if ok else "und" for (language, _), ok in zip(found, known)]
            scores = [score if ok else 0.0 for (_, score), ok in zip(found, known)]
            yield pa.RecordBatch.from_arrays(
                [batch["row"], pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["row", "lang_pred", "score"]
            )

    return narrow.mapInArrow(apply, schema).select("row.*", "lang_pred", "score")
