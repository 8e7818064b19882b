"""The corpus pipeline and all corpus jobs over odd tables, and cases that once went wrong.

All texts, labels and damaged archives are made up for the tests.
"""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from eventide.llm import host_quality, jaccard_join, jobs, language_mix, positive_unlabelled, simhash, warc
from eventide.llm.byte_bpe import ByteBpe
from eventide.llm.words import span_hashes

JOBS = [
    jobs.archive_pages, jobs.judge_corpus, jobs.fingerprint_corpus, jobs.score_toxicity, jobs.score_quality, jobs.identify_languages,
    jobs.encode_and_decode, jobs.link_corpus, jobs.pack_corpus, jobs.write_corpus_tokens, jobs.search_benchmark,
    jobs.draw_like_benchmark, jobs.count_tokens,
]


def prose(seed: int, n: int, words: str = "w") -> str:
    rng = random.Random(seed)
    return " ".join(f"{words}{rng.randrange(4000)}" for _ in range(n))


def write(spark, folder: str, docs: list[tuple], labels: list[tuple]) -> str:
    tables = {
        "documents": (docs, "doc_id long, text string, lang string, source string, n_chars int"),
        "labels": (labels, "doc_id long, quality int, toxic int"),
        "benchmark": ([(1, docs[0][1]), (2, None)] if docs else [], "item_id long, text string"),
        "pages": ([(d[0], f"u{d[0]}", d[1]) for d in docs], "page_id long, url string, html string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def odd(spark, tmp_path_factory):
    """Good and toxic documents, near copies, a repeated row, rows without text, host or id."""
    base = prose(0, 200)
    docs = [(k, prose(k, 150) + (" vile" * 3 if k % 4 == 0 else ""), "en", f"host{k % 3}", 1) for k in range(10, 210)]
    docs += [(1, base, "en", "a", 1), (1, base, "en", "a", 1), (2, base + " more", "en", "b", 1), (3, base, None, None, None)]
    docs += [(4, None, "en", "a", 0), (5, "", None, "a", 0), (None, prose(999, 90), "en", "a", 1), (6, "### " * 80, "en", "a", 1)]
    labels = [(k, int(k % 3 == 0), int(k % 4 == 0)) for k in range(10, 210)]
    return write(spark, str(tmp_path_factory.mktemp("odd")), docs, labels), docs


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    return write(spark, str(tmp_path_factory.mktemp("empty")), [], [])


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_jobs_over_odd_and_empty_tables(spark, odd, empty, job):
    folder, docs = odd
    rows = job(spark, folder).collect()
    names = {"search_benchmark": 10}
    assert len(rows) == names.get(job.__name__, len(docs))
    assert job(spark, empty).count() == 0


def test_pipeline_drops_toxic_poor_and_duplicate_documents(spark, odd, empty):
    folder, docs = odd
    packed = corpus_pipeline.run(spark, folder).collect()
    kept = [r["doc_id"] for r in packed]
    assert len(kept) == len(set(kept)) and {1, None} <= set(kept) and not {2, 3, 4, 5, 6} & set(kept)
    toxic = {k for k in range(10, 210) if k % 4 == 0}
    assert len(toxic & set(kept)) < 4 and len(set(range(10, 210)) - toxic - set(kept)) < 4
    assert corpus_pipeline.run(spark, empty).count() == 0


def test_one_row_of_each_group_stays(spark):
    base = prose(1, 60)
    rows = [(2, base, "a"), (2, base, "a"), (2, base + " x", "a"), (3, base, "b"), (None, base, "c"), (7, None, "d"), (7, None, "d"), (8, "two words", "e")]
    kept = jaccard_join.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string, key string"))
    assert kept.columns == ["doc_id", "text", "key"]
    found = sorted((r["doc_id"], r["key"]) for r in kept.collect())
    assert found == [(2, "a"), (7, "d"), (7, "d"), (8, "e")]


def test_different_words_of_equal_hash_keep_their_own_ids():
    letters = "a"
    while len(letters) < 2048:
        letters += letters.translate(str.maketrans("ab", "ba"))
    other = letters.translate(str.maketrans("ab", "ba"))
    body = np.frombuffer((letters + other).encode(), np.uint8)
    assert len(set(span_hashes(body, np.array([0, 2048]), np.array([2048, 4096])).tolist())) == 1
    with open(jobs.vocabulary("byte_bpe_50k.json"), encoding="utf-8") as file:
        model = file.read()
    text = f"x {letters} {other} {letters}"
    right = Tokenizer.from_str(model).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(next(ByteBpe(model).encode(pa.array([text]))), "<u4").tolist() == right


def test_languages_do_not_depend_on_other_rows(spark):
    speech = {"aa": "tiki tako tuku", "bb": "gron brag drog", "cc": "eeli oola iina", "dd": "zvark shtum krelb"}
    learnt = [(" ".join(random.Random(k).choices(s.split(), k=40)), lang) for k in range(40) for lang, s in speech.items()]
    model = language_mix.learn(spark.createDataFrame(learnt, "text string, lang string"))
    rng = random.Random(4)
    texts = [" ".join(rng.choices(" ".join(rng.choices(list(speech.values()), k=3)).split(), k=rng.randrange(30))) for _ in range(400)]
    alone = [next(iter(model.predict(pa.array([t])))) for t in texts]
    assert list(model.predict(pa.array(texts))) == alone
    assert list(model.predict(pa.array(texts[::-1]))) == alone[::-1]


def test_damaged_archives_fail_or_are_reported(spark, tmp_path):
    records = [warc.record(k, f"u{k}", prose(k, 300).encode(), "d", None) for k in range(5)]
    whole = b"".join(records)
    damaged = bytearray(whole)
    damaged[len(records[0]) + 400] ^= 255
    for data in (bytes(damaged), whole[:-20]):
        path = tmp_path / f"{len(data)}.warc.gz"
        path.write_bytes(data)
        files = spark.createDataFrame([(str(path), len(data))], "path string, bytes long")
        kinds = [r["record_type"] for r in warc.read_warc(files, 700, report_damage=True).collect()]
        assert sorted(kinds) == ["damaged"] + 4 * ["response"]
        with pytest.raises(Exception, match="damaged or cut short"):
            warc.read_warc(files).collect()


def test_borderline_documents_go_only_with_suspect_hosts(spark):
    noisy = [(k, prose(k, 95) + " #" * 15, "bad") for k in range(40)]
    fine = [(100 + k, prose(k, 110), "good") for k in range(60)]
    rows = [*noisy, *fine, (900, noisy[0][1] + " own", "good"), (901, noisy[1][1] + " own", None), (902, fine[0][1] + " own", "bad")]
    judged = host_quality.judge(spark.createDataFrame(rows, "doc_id long, text string, source string"), keep=["doc_id"]).collect()
    assert {r["row"]["doc_id"] for r in judged if not r["kept"]} == set(range(40))


@pytest.mark.parametrize("short_text", [4, 1 << 16])
def test_repeated_words_of_short_and_long_texts(spark, monkeypatch, short_text):
    monkeypatch.setattr(host_quality, "SHORT_TEXT", short_text)
    texts = ["a b c a b c", "a b c d e f g a b c", "x " * 30, "a b", ""]
    found = host_quality.measure(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert [r["n_repeat_words"] for r in found] == [6, 6, 30, 0, 0]


def test_held_out_labels_change_no_score(spark):
    docs = spark.createDataFrame([(k, prose(k, 40) + " vile" * (k % 5 == 0)) for k in range(600)], "doc_id long, text string")
    scores = []
    for flipped in (0, 1):
        labels = [(k, int(k % 5 == 0) ^ (flipped if k % 7 == 3 else 0)) for k in range(600)]
        model = positive_unlabelled.learn(docs, spark.createDataFrame(labels, "doc_id long, toxic int"), "toxic", F.col("doc_id") % 7 != 3, 400)
        scores.append(model.score(pa.array([prose(1, 30), "vile " + prose(2, 30), None])).tolist())
    assert scores[0] == scores[1] and scores[0][1] > 0.5 > scores[0][0]


def test_risk_counts_negatives_without_the_positives_among_them():
    positive, unlabelled, prior = np.array([1.0, -2.0]), np.array([0.5, 3.0, -1.0]), 0.3
    loss = lambda z: np.log1p(np.exp(-z))
    missed, negative = positive_unlabelled.risk(positive, unlabelled, prior)
    assert missed == pytest.approx(0.3 * loss(positive).mean())
    assert negative == pytest.approx(loss(-unlabelled).mean() - 0.3 * loss(-positive).mean())


def test_fingerprint_bits_are_the_majority_of_term_hashes(spark):
    text = "one two three four five six seven one two three four five six"
    frame = spark.createDataFrame([(1, text)], "doc_id long, text string")
    hashes = frame.select(F.explode(simhash.terms(F.col("text"))).alias("h")).select("h", F.xxhash64("h").alias("l")).collect()
    row = simhash.fingerprints(frame, "text", ["doc_id"]).first()
    for half, name in ((0, "high"), (1, "low")):
        votes = [sum((r[half] >> bit) & 1 for r in hashes) for bit in range(64)]
        assert row[name] & (2**64 - 1) == sum(1 << bit for bit, n in enumerate(votes) if 2 * n > len(hashes))


def test_the_nearest_fingerprint_is_found_without_listing_pairs(spark):
    prints = spark.range(200).selectExpr("xxhash64(id % 50) ^ shiftleft(1L, cast(id % 64 as int)) high", "xxhash64(id % 50, 1) low")
    near: dict = {}
    for r in simhash.near_fingerprints(prints, prints, 3).collect():
        near.setdefault((r[0], r[1]), []).append((r[4], r[2], r[3]))
    found = {(r[0], r[1]): tuple(r)[2:] for r in simhash.nearest_fingerprints(prints, 3).collect()}
    assert found == {key: min(others) for key, others in near.items()}
