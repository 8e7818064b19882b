"""Classifiers learned from confirmed examples of one class and from text without labels.

A linear model is fitted by minimising the non-negative unbiased risk: the unlabelled text counts as
negative, and the share of it that is positive by the class prior is taken out again, estimated from
the confirmed examples.  Where that estimate of the negatives' risk falls below zero, the model has
begun to learn the sample by heart, and the step is reversed.

Features are counted, and the telling ones chosen, where the texts are.  The driver gets one bit for each
kept feature of a sampled text, however long it is.  How strongly weights are held back is chosen by
cross-validation on the same risk, within the sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.features import FEATURES, WORD_FEATURES, features
from eventide.llm.stored import stored

KEPT_FEATURES = 1024
LEAST_CONTRAST = 4.0  #: in standard errors
STEPS = 400
RATE = 0.05
DECAYS = (1e-4, 3e-4, 1e-3, 3e-3)  #: choices of how strongly weights are held back
FOLDS = 3
TRIAL_TEXTS = 1500  #: of either sample that cross-validation takes part with
TRIAL_STEPS = 200


@dataclass(frozen=True)
class Model:
    """Weights of the kept features (sorted by number) and the bias."""

    kept: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of the learned class for every text."""
        weight = np.zeros(FEATURES, np.float32)
        weight[self.kept] = self.weights
        total = np.zeros(len(texts))
        for first, n, row, feature in features(texts):
            total[first : first + n] = np.bincount(row, weight[feature], n)
        return 1 / (1 + np.exp(-np.clip(total + self.bias, -30, 30)))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def risk(positive: np.ndarray, unlabelled: np.ndarray, prior: float) -> tuple[float, float]:
    """The two parts of the risk for both samples' scores: of missed positives, and of the negatives (may be below 0)."""
    missed = prior * np.logaddexp(0, -positive).mean()
    return missed, np.logaddexp(0, unlabelled).mean() - prior * np.logaddexp(0, positive).mean()


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, decay: float, steps: int = STEPS) -> np.ndarray:
    """Weights, the bias last, for samples given as rows of 0 and 1; `prior` is the share of positives in the second."""
    weights = np.zeros(positive.shape[1] + 1)
    weights[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)

    def gradient(x: np.ndarray, slope: np.ndarray) -> np.ndarray:
        return np.append(slope.astype(np.float32) @ x, slope.sum()) / len(x)

    for step in range(1, steps + 1):
        zp, zu = (x @ weights[:-1].astype(np.float32) + weights[-1] for x in (positive, unlabelled))
        as_negative = gradient(unlabelled, _sigmoid(zu)) - prior * gradient(positive, _sigmoid(zp))
        if risk(zp, zu, prior)[1] < 0:
            slope = -as_negative
        else:
            slope = as_negative - prior * gradient(positive, _sigmoid(-zp))
        slope[:-1] += decay * weights[:-1]
        mean = 0.9 * mean + 0.1 * slope
        square = 0.999 * square + 0.001 * slope**2
        weights -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return weights


def choose_decay(positive: np.ndarray, unlabelled: np.ndarray, prior: float) -> float:
    """The decay with the least risk on texts that weights weren't fitted to, all from the sample."""
    positive, unlabelled = positive[:TRIAL_TEXTS], unlabelled[:TRIAL_TEXTS]
    if min(len(positive), len(unlabelled)) < 2 * FOLDS:
        return DECAYS[1]
    total = dict.fromkeys(DECAYS, 0.0)
    for fold in range(FOLDS):
        out = [np.arange(len(x)) % FOLDS == fold for x in (positive, unlabelled)]
        for decay in DECAYS:
            weights = fit(positive[~out[0]], unlabelled[~out[1]], prior, decay, TRIAL_STEPS)
            scores = (x[rows] @ weights[:-1].astype(np.float32) + weights[-1] for x, rows in zip((positive, unlabelled), out))
            missed, negative = risk(*scores, prior)
            total[decay] += missed + max(negative, 0.0)
    return min(total, key=total.get)


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [b""] * batch.num_rows
        for first, n, row, feature in features(batch["text"]):
            order = np.argsort(row, kind="stable")
            for k, part in enumerate(np.split(feature[order].astype("<i4"), np.cumsum(np.bincount(row, minlength=n))[:-1])):
                found[first + k] = part.tobytes()
        yield pa.RecordBatch.from_arrays([batch["positive"], pa.array(found, pa.binary())], ["positive", "features"])


def _feature_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of either sample each feature occurs."""
    total = np.zeros((2, FEATURES), np.int64)
    for batch in batches:
        for positive, found in zip(batch["positive"].to_pylist(), batch["features"].to_pylist()):
            total[int(positive), np.frombuffer(found, "<i4")] += 1
    used = np.flatnonzero(total.any(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (used, total[1, used], total[0, used])], ["feature", "p", "u"])


def _kept_bits(kept: np.ndarray):
    """Which of the kept features each text has."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [np.packbits(np.isin(kept, np.frombuffer(f, "<i4"))).tobytes() for f in batch["features"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["positive"], pa.array(bits, pa.binary())], ["positive", "bits"])

    return pack


def telling_features(found: DataFrame, positive: int, unlabelled: int) -> np.ndarray:
    """The features whose frequency differs most between the samples, beyond chance; KEPT_FEATURES at most."""
    counts = found.mapInArrow(_feature_counts, "feature long, p long, u long").groupBy("feature").agg(F.sum("p").alias("p"), F.sum("u").alias("u"))
    p, u = F.col("p") / positive, F.col("u") / unlabelled
    contrast = F.abs(p - u) / F.sqrt((p + u) / 2 * (1 / positive + 1 / unlabelled) + 1e-12)
    # A text has few shapes to choose from but very many words, more of which differ by chance.
    least = F.when(F.col("feature") < WORD_FEATURES, LEAST_CONTRAST).otherwise(LEAST_CONTRAST / 2)
    best = counts.select("feature", (contrast - least).alias("beyond")).where("beyond >= 0")
    rows = best.orderBy(F.desc("beyond"), "feature").limit(KEPT_FEATURES).collect()
    return np.array(sorted(r["feature"] for r in rows), np.int64)


def learn(docs: DataFrame, labels: DataFrame, label: str, usable: Column, sample: int) -> Model:
    """Learn to tell texts with `label` = 1 from all others.

    Draws about `sample` confirmed examples and as many documents without regard to their labels, both
    only from rows where `usable` (a condition on doc_id) holds.  The class prior is the share of 1
    among the usable labels.  Null and empty texts count like others, repeated rows each time.  With an
    empty sample the model gives every text the prior.
    """
    known = labels.where(usable & F.col(label).isNotNull()).select("doc_id", F.col(label).cast("int").alias("is_positive"))
    counted = known.agg(F.count("*").alias("n"), F.sum("is_positive").alias("positive")).first()
    total = docs.count()

    def drawn(n: int | None, seed: int) -> Column:
        """Holds for `sample` of n documents, chosen by a hash of their id."""
        return F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1_000_000)) < 1_000_000 * sample / max(n or 0, sample)

    examples = known.where((F.col("is_positive") == 1) & drawn(counted["positive"], 1)).select("doc_id")
    texts = docs.where(usable).select("doc_id", "text")
    confirmed = texts.join(F.broadcast(examples), "doc_id", "left_semi")  # about `sample` ids at most
    unlabelled = texts.where(drawn(total, 2))
    sampled = confirmed.select("text", F.lit(True).alias("positive")).union(unlabelled.select("text", F.lit(False).alias("positive")))
    found = stored(sampled.mapInArrow(_feature_rows, "positive boolean, features binary"), "training-features")
    sizes = {r["positive"]: r["count"] for r in found.groupBy("positive").count().collect()}
    prior = min(max((counted["positive"] or 0) / max(counted["n"], 1), 1e-3), 1 - 1e-3)
    if len(sizes) < 2:
        return Model(np.zeros(0, np.int64), np.zeros(0, np.float32), float(np.log(prior / (1 - prior))))
    kept = telling_features(found, sizes[True], sizes[False])
    rows = found.mapInArrow(_kept_bits(kept), "positive boolean, bits binary").collect()  # KEPT_FEATURES / 8 bytes each
    samples = []
    for side in (True, False):
        bits = sorted(bytes(r["bits"]) for r in rows if r["positive"] == side)  # in whatever order tasks have ended
        packed = np.frombuffer(b"".join(bits), np.uint8).reshape(len(bits), -(-len(kept) // 8))[np.random.default_rng(1).permutation(len(bits))]
        samples.append(np.unpackbits(packed, axis=1, count=len(kept)).astype(np.float32))
    weights = fit(*samples, prior, choose_decay(*samples, prior))
    return Model(kept, weights[:-1].astype(np.float32), float(weights[-1]))


def score(docs: DataFrame, model: Model, keep: list[str] | None = None) -> DataFrame:
    """`row` (a struct of the columns in `keep`, all by default) and the score of each document's text.

    Null and empty texts have a score too, and repeated rows stay repeated.
    """
    shipped, keep = docs.sparkSession.sparkContext.broadcast(model), keep or docs.columns
    inside = "text" in keep and docs.schema["text"].dataType.simpleString() == "string"  # the text is sent once
    narrow = docs.select(F.struct(*keep).alias("row"), *([] if inside else [F.col("text").cast("string").alias("text")]))
    schema = narrow.select("row").schema.add("score", "double")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = pc.struct_field(batch["row"], "text") if inside else batch["text"]
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(shipped.value.score(text))], ["row", "score"])

    return narrow.mapInArrow(apply, schema)
