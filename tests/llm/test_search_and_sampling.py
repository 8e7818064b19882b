"""Search, resampling and token counts against brute-force versions.  All texts are made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from eventide.llm import jobs, lexical_search, resampling
from eventide.llm.token_counts import TokenCounter

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ODD = [None, "", " ,; ", "One", "one two", "É é 中文 x_y-z", "<s> a </s>", "same words " * 40, "same words " * 40, "w" * 5000, "a ▁ b▁ c"]


def texts(seed: int, n: int) -> list[str | None]:
    rng = random.Random(seed)
    words = [f"{rng.choice('abcdefgh')}{k}" for k in range(150)] + ["The", "é", "中"]
    return ODD + [" ".join(rng.choices(words, weights=[1 / (k + 1) for k in range(len(words))], k=rng.randrange(1, 120))) for _ in range(n)]


def split(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


@pytest.fixture(scope="module")
def corpus(spark):
    """Rows whose ids have gaps, one row twice and one without an id, and columns with clashing names."""
    rows = [(3 * k, t, k, "x") for k, t in enumerate(texts(1, 400))]
    rows += [rows[30], (None, rows[40][1], 0, "x")]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, score long, rank string")


def ranked(rows: list[tuple], queries: list[tuple], most: int) -> collections.Counter:
    docs = [(r[0], collections.Counter(split(r[1]))) for r in rows]
    docs = [(d, c, sum(c.values())) for d, c in docs if c]
    n, length = len(docs), sum(size for _, _, size in docs)
    having = collections.Counter(t for _, c, _ in docs for t in c)
    found = collections.Counter()
    for item, text in queries:
        scored = []
        for doc, counts, size in docs:
            m = 25 + (75 * size * n) // length
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * having[t] + 1))) * ((10**9 * counts[t]) // (1000 * counts[t] + 8 * m))
                for t in split(text)
                if counts[t]
            )
            if score > 0:
                scored.append((-score, doc is None, doc))
        for rank, (score, _, doc) in enumerate(sorted(scored, key=lambda s: (s[0], s[1], s[2] or 0))[:most], 1):
            found[item, rank, doc, -score] += 1
    return found


@pytest.mark.parametrize("shard_bytes", [1 << 12, 48 << 20])
def test_search_equals_scoring_every_document(spark, corpus, monkeypatch, shard_bytes):
    monkeypatch.setattr(lexical_search, "SHARD_BYTES", shard_bytes)
    rows, docs = corpus
    queries = [(k, t) for k, t in enumerate(texts(2, 25))] + [(5, "one two one"), (None, "The é")]
    asked = spark.createDataFrame(queries, "item_id long, text string")
    found = collections.Counter(map(tuple, lexical_search.search(docs, asked, 10).collect()))
    assert found == ranked(rows, queries, 10)


def test_search_in_several_passes_and_over_nothing(spark, corpus, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERIES_AT_ONCE", 4)
    rows, docs = corpus
    queries = list(enumerate(texts(4, 3)))
    asked = spark.createDataFrame(queries, "item_id long, text string")
    assert collections.Counter(map(tuple, lexical_search.search(docs, asked, 3).collect())) == ranked(rows, queries, 3)
    assert lexical_search.search(docs.limit(0), asked).count() == 0
    assert lexical_search.search(docs, asked.limit(0)).count() == 0


def features(text: str | None) -> list[int]:
    words = split(text)
    return [zlib.crc32(" ".join(words[k : k + n]).encode()) % 10_000 for n in (1, 2, 3) for k in range(len(words) - n + 1)]


def test_resampling_equals_scoring_and_sorting_all(spark, corpus):
    rows, docs = corpus
    target = [("a1 b2 The a1",), (None,), ("é 中 The same words",)]
    s, t = (collections.Counter(b for r in of for b in features(r[k])) for of, k in ((rows, 1), (target, 0)))
    everything, aimed = sum(s.values()) + 10_000, sum(t.values()) + 10_000
    gain = [math.floor(1000 * math.log((t[b] + 1) * everything / ((s[b] + 1) * aimed))) for b in range(10_000)]
    expected, pool = [], []
    for doc, text, *_ in rows:
        own = features(text)
        weight, score = sum(gain[b] for b in own), None
        if doc is not None:
            h = int(hashlib.sha256(f"42:{doc}".encode()).hexdigest()[:8], 16)
            score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        expected.append([doc, len(own), weight, score, None])
        if len(split(text)) >= 20:
            pool.append(expected[-1])
    best = sorted((r for r in pool if r[3] is not None), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(best[: 5 * len(pool) // 100], 1):
        row[4] = rank
    found = resampling.resample(docs, spark.createDataFrame(target, "text string")).collect()
    assert collections.Counter(map(tuple, found)) == collections.Counter(map(tuple, expected))
    assert resampling.resample(docs.limit(0), docs.select("text")).count() == 0


def test_words_of_any_length_and_runs_hash_alike(monkeypatch):
    found = resampling.FeatureHasher()
    body = ["x" * 700 + " y " + "z" * 90_000, None, "a b c d e f g"]
    for run_bytes in (1, 1 << 20):
        monkeypatch.setattr("eventide.llm.terms.RUN_BYTES", run_bytes)
        rows = collections.Counter()
        for row, bucket, _ in found.features([b and b.encode() for b in body]):
            rows.update(zip(row.tolist(), bucket.tolist()))
        assert rows == collections.Counter((k, b) for k, text in enumerate(body) for b in features(text))


@pytest.mark.parametrize("few", [1, 50])
def test_cutoff_is_the_kth_largest_key(spark, few):
    rng = np.random.default_rng(few)
    keys = [(int(a), int(b)) for a, b in zip(rng.integers(0, 40, 500), rng.integers(-9, 9, 500))]
    frame = spark.createDataFrame(keys, "score long, tie long").repartition(7)
    for k in (1, 77, 500):
        assert resampling.cutoff(frame, k, few) == sorted(keys, reverse=True)[k - 1]


def test_token_counts_equal_the_library(spark, corpus):
    with open(jobs.vocabulary("piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    library = SentencePieceProcessor(model_proto=model)
    rng = random.Random(5)
    parts = ["a", "bc", " ", " ", "  ", "\n", "\t", "▁", "é", "中", "<s>", "word", ".", "\x00"]
    mixed = ODD + ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(2000)]
    assert TokenCounter(model, part=3).count(mixed).tolist() == [len(library.encode(t or "")) for t in mixed]
    rows, docs = corpus
    found = jobs.token_counts.count_tokens(docs, jobs.vocabulary("piece_bpe_32k.model")).collect()
    expected = [(r[0], len((r[1] or "").encode()), len(library.encode(r[1] or ""))) for r in rows]
    assert collections.Counter(map(tuple, found)) == collections.Counter(expected)
