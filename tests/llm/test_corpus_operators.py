"""Corpus operators against brute-force versions and exact round trips.  All texts are made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventide.llm import host_quality, jaccard_join, jobs, language_mix, packing, positive_unlabelled, simhash, warc
from eventide.llm.byte_bpe import ByteBpe
from eventide.llm.simple8b import pack, unpack
from eventide.llm.word_bpe import TreeBpe

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, n_words string, row string"
BASE = " ".join(f"w{k}" for k in range(200))
ODD_TEXTS = [
    None, "", " \n\t ", "one", "One two", "a b c d e", "A b  c\nd e", "x " * 400, "line one\nline one\n\nline one", "é" * 3000,
    "### $$$ " * 60, "LOUD WORDS " * 60, BASE, BASE, BASE + " more", BASE.replace("w50 ", "v "), BASE.replace("w150", "u"),
    "a <|endoftext|> b", "one two  three four", "word " * 30_000,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "en" if k % 3 else None, None if k % 5 == 0 else f"s{k % 2}", "x", "y") for k, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def folder(spark, docs, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    docs.write.parquet(f"{path}/documents.parquet")
    return path


def vocabulary(name: str) -> str:
    with open(jobs.vocabulary(name), encoding="utf-8") as file:
        return file.read()


def test_archives_round_trip_over_small_ranges(spark):
    long = "<p>same</p>" * 20
    pages = [(5, "http://a/ b", long), (2, None, long), (9, "u", long), (3, "u", None), (4, "u", "short"), (6, "u", "short"), (7, "u", "é" * 9000)]
    found = {r["page_id"]: r for r in warc.read_warc(warc.write_warc(spark.createDataFrame(pages, "page_id long, url string, html string")), 100).collect()}
    assert len(found) == len(pages)
    for page_id, _, html in pages:
        body, row = (html or "").encode(), found[page_id]
        revisit = html == long and page_id != 2
        assert (row["record_type"], row["refers_to"]) == (("revisit", 2) if revisit else ("response", None))
        assert row["payload_digest"] == hashlib.sha256(body).hexdigest() and row["payload_bytes"] == len(body)
        assert (row["payload"] is None) if revisit else bytes(row["payload"]) == body


def measured(text: str | None) -> tuple:
    text = text or ""
    words, windows = WORD.findall(text), collections.defaultdict(list)
    for k in range(len(words) - 2):
        windows[tuple(words[k : k + 3])].append(k)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    repeated = {k + j for at in windows.values() if len(at) > 1 for k in at for j in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_quality_rules_measure_whole_texts_and_keep_all_columns(docs):
    judged = host_quality.judge(docs)
    assert judged.select("row.*").columns == docs.columns
    for r in judged.collect():
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == measured(r["row"]["text"])
    kept = {r["row"]["doc_id"] for r in judged.where("kept").collect()}
    assert kept == {k for k, t in enumerate(ODD_TEXTS) if t and t.startswith("w0 ")}


def test_fingerprints_of_equal_texts_are_equal_and_all_near_ones_are_found(spark, folder):
    rows = {r["doc_id"]: r for r in jobs.fingerprint_corpus(spark, folder).collect()}
    assert len(rows) == len(ODD_TEXTS) and rows[12]["fingerprint"] == rows[13]["fingerprint"] and rows[13]["near_next"] == 1
    text, after = ODD_TEXTS[14], ODD_TEXTS[13]
    half = len(text) // 2
    assert rows[14]["edited_sha256"] == hashlib.sha256((text[: len(text) - half] + after[:half]).encode()).hexdigest()
    prints = spark.range(300).selectExpr("xxhash64(id % 90) ^ shiftleft(1L, cast(id % 64 as int)) high", "xxhash64(id % 90, 1) low")
    all_ = {(r["high"], r["low"]) for r in prints.collect()}
    apart = lambda a, b: sum(((x ^ y) & (2**64 - 1)).bit_count() for x, y in zip(a, b))
    near = {(r[0], r[1], r[2], r[3]) for r in simhash.near_fingerprints(prints, prints, 3).collect()}
    assert near == {(*a, *b) for a in all_ for b in all_ if a != b and apart(a, b) <= 3}


def components(texts: list[str | None]) -> dict[int, tuple[int, int]]:
    sets, root = [], list(range(len(texts)))
    for text in texts:
        words = WORD.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    for _ in texts:
        for a, left in enumerate(sets):
            for b, right in enumerate(sets):
                if left and right and 100 * len(left & right) >= 80 * len(left | right):
                    root[a] = root[b] = min(root[a], root[b])
    return {k: (len(s), root[k]) for k, s in enumerate(sets)}


def test_jaccard_join_loses_no_link(spark, docs):
    rng = random.Random(3)
    texts = list(ODD_TEXTS)
    for size in (6, 12, 30, 300):
        base = [f"{size}t{rng.randrange(500)}" for _ in range(size)]
        for _ in range(15):
            copy = base.copy()
            copy[rng.randrange(size)] = f"e{rng.randrange(3)}"
            texts.append(" ".join(copy))
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.link_documents(frame).collect()}
    assert found == components(texts)
    assert jaccard_join.link_documents(docs.limit(0)).count() == 0


def test_encoders_equal_the_library():
    words, pieces = vocabulary("word_bpe_49k.json"), vocabulary("byte_bpe_50k.json")
    rng = random.Random(1)
    parts = [" ", "  ", "\n", "'s", "1", "a", "Word", "!", "é", "\x1c", "\xa0", "中", "🙂", "<|endoftext|>", " ", "́", "xyz" * 9]
    texts = [t or "" for t in ODD_TEXTS] + ["".join(rng.choices(parts, k=rng.randrange(20))) for _ in range(2000)]
    library = Tokenizer.from_str(pieces)
    for text, ids in zip(texts, ByteBpe(pieces).encode(pa.array(texts)), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    library = Tokenizer.from_str(words)
    for text, (ids, decoded) in zip(texts, TreeBpe(words, leaf=8).encode_decode(texts), strict=True):
        right = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == right and decoded == library.decode(right, skip_special_tokens=False)


@pytest.mark.parametrize("top", [1, 2, 50_000, 2**60, 2**64 - 1])
@pytest.mark.parametrize("n", [0, 1, 61, 1024, 3000])
def test_simple8b_round_trip(n, top):
    ids = np.random.default_rng(n).integers(0, top, n, dtype=np.uint64)
    assert (unpack(*pack(ids), n) == ids).all()


def test_token_files_and_sequences_hold_every_id(spark, folder):
    library = Tokenizer.from_str(vocabulary("byte_bpe_50k.json"))
    ids = [np.array(library.encode(t or "", add_special_tokens=False).ids + [jobs.END_ID], "<u4") for t in ODD_TEXTS]
    starts = np.cumsum([0, *map(len, ids)])
    read = {r["doc_id"]: tuple(r)[1:] for r in jobs.write_corpus_tokens(spark, folder).collect()}
    assert read == {k: (starts[k], len(x), zlib.crc32(x.tobytes())) for k, x in enumerate(ids)}
    sequences, documents = collections.defaultdict(list), collections.Counter()
    for r in jobs.pack_corpus(spark, folder).collect():
        part = ids[r["doc_id"]][r["start"] : r["start"] + r["length"]]
        assert zlib.crc32(part.tobytes()) == r["ids_crc32"]
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        documents[r["doc_id"]] += r["length"]
    assert documents == {k: len(x) for k, x in enumerate(ids)}
    for placed in sequences.values():
        placed.sort()
        assert [o for o, _ in placed] == np.cumsum([0, *(n for _, n in placed)])[:-1].tolist() and sum(n for _, n in placed) <= 1024


def test_local_search_empties_a_sequence():
    lengths = np.array([6, 3, 4, 6, 1])
    bins = packing.improve([[0, 1], [2], [3, 4]], lengths, 10)
    assert len(bins) == 2 and sorted(p for b in bins for p in b) == [0, 1, 2, 3, 4]


def test_classifier_learns_from_positives_and_unlabelled_text(spark):
    rng = random.Random(2)
    rows = [(k, " ".join(rng.choices([f"w{j}" for j in range(300)], k=60)) + (" badword" if k % 5 == 0 else "")) for k in range(1500)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(k, int(k % 5 == 0)) for k, _ in rows if k % 2], "doc_id long, toxic int")
    model = positive_unlabelled.learn(docs, labels, "toxic", F.lit(True), 1000)
    scored = positive_unlabelled.score(docs, model).collect()
    assert sum((r["score"] >= 0.5) == (r["row"]["doc_id"] % 5 == 0) for r in scored) > 0.97 * len(rows)
    assert positive_unlabelled.learn(docs.limit(0), labels.limit(0), "toxic", F.lit(True), 10).score(pa.array([None, ""])).tolist() == pytest.approx([0.001] * 2)


def test_language_mixture(spark):
    speech = {"aa": "tiki tako tuku", "bb": "gron brag drog"}
    rows = [(k, " ".join(random.Random(k).choices(speech[lang].split(), k=40)), lang) for k in range(60) for lang in speech]
    model = language_mix.learn(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = [(1, "tiki tuku tako", "aa"), (2, "gron drog " * 9 + "tiki tako " * 4, "bb"), (3, None, "und"), (4, "12 !", "und"), (5, "", "und")]
    found = language_mix.identify(spark.createDataFrame(asked, "doc_id long, text string, lang string"), model, ["doc_id", "lang"])
    for r in found.collect():
        assert r["lang_pred"] == r["lang"] and 0 <= r["score"] <= 1
