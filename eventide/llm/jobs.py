"""Corpus jobs: each takes a session and the folder of the corpus tables and returns its result.

The folder holds `documents` (doc_id, text, lang, source), `pages` (page_id, url, html), `labels`
(doc_id, quality, toxic) and `benchmark` (item_id, text).  Vocabulary files lie in the folder that TOKENIZER_DIR names, unless one is
given.
"""

from __future__ import annotations

import hashlib
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventide.llm import (
    host_quality,
    jaccard_join,
    language_mix,
    lexical_search,
    packing,
    positive_unlabelled,
    resampling,
    simhash,
    token_counts,
    token_files,
    warc,
    word_bpe,
)
from eventide.llm.byte_bpe import broadcast_model, encoder
from eventide.llm.neighbours import in_order
from eventide.llm.stored import stored

END_ID = 2
SEQUENCE_TOKENS = 1024
TRAINING_DOCUMENTS = 8000  #: confirmed examples, and unlabelled documents, that a classifier learns from
TOXIC_SCORE = 0.5
NEAR_BITS = 3
GOOD_SCORE = 0.7
TOKEN_LIMIT = 4096


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A whole table of the corpus folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def vocabulary(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives and describe every record read back from them."""
    records = warc.read_warc(warc.write_warc(table(spark, folder, "pages")))
    response = F.col("payload").isNotNull()
    return records.select(
        "page_id",
        F.when(response, F.octet_length("payload")).otherwise(F.col("payload_bytes")).cast("long").alias("payload_bytes"),
        F.when(response, F.sha2("payload", 256)).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        "refers_to",
        "url",
    )


def encode_and_decode(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every text with the lower-casing word vocabulary, decode it, and digest both results."""
    model = broadcast_model(spark, vocabulary("word_bpe_49k.json", tokenizers))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = word_bpe.coder(model)
        for batch in batches:
            rows = [
                (len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(text.encode()).hexdigest())
                for ids, text in coder.encode_decode(batch["text"].to_pylist())
            ]
            counts, ids, texts = zip(*rows) if rows else ([], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(ids, pa.string()), pa.array(texts, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    docs = table(spark, folder, "documents").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return docs.mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def pack_documents(docs: DataFrame, model_path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize `docs` (doc_id, text), end each with END_ID, and pack their pieces into sequences.

    Only documents longer than `capacity` are cut.  Returns doc_id, piece, start, length, ids_crc32,
    sequence_id and offset.
    """
    model = broadcast_model(docs.sparkSession, model_path)
    end = np.array([END_ID], "<u4").tobytes()
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(model)
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), bpe.encode(batch["text"])):
                ids += end
                for piece, (start, length) in enumerate(packing.cut_pieces(len(ids) // 4, capacity)):
                    rows.append((doc_id, piece, start, length, zlib.crc32(ids[4 * start : 4 * (start + length)])))
            columns = zip(*rows) if rows else [[]] * 5
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    pieces = docs.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")
    return packing.pack_pieces(pieces, capacity)


def pack_corpus(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents as pieces in sequences of at most SEQUENCE_TOKENS tokens."""
    return pack_documents(table(spark, folder, "documents"), vocabulary("byte_bpe_50k.json", tokenizers))


def write_corpus_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write the corpus' token ids to packed files, and describe every document read back from them."""
    frames = token_files.write_token_files(
        table(spark, folder, "documents"), vocabulary("byte_bpe_50k.json", tokenizers), END_ID
    )
    return token_files.read_token_files(frames).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def judge_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it; `source` is its host."""
    judged = host_quality.judge(table(spark, folder, "documents"), keep=["doc_id"])
    return judged.select("row.doc_id", *(c for c in judged.columns if c != "row"))


def fingerprint_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and an edited copy, to show how fingerprints follow the texts.

    The copy's second half is replaced by as much of the next document, by descending doc_id.
    near_edited and near_next are the shares of bits in which the document's fingerprint agrees with
    the copy's and with the next document's.  nearest_fingerprint is the most similar other one in the
    corpus within NEAR_BITS bits, if there is any, and nearest_bits how many bits it differs in.
    """
    docs = table(spark, folder, "documents").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")
    )
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half))
    rows = ["span", "place", "guest", "doc_id", "n_chars", "edited_sha256"]
    both = (
        in_order(docs)
        .select("span", "place", "guest", "doc_id", "text", F.coalesce(edited, F.lit("")).alias("edited"))
        .select(
            *rows[:4],
            F.length("text").cast("long").alias("n_chars"),
            F.sha2("edited", 256).alias("edited_sha256"),
            F.posexplode(F.array("text", "edited")).alias("version", "body"),
        )
    )
    halves = {
        f"{prefix}{half}": F.max(F.when(F.col("version") == version, F.col(half)))
        for version, prefix in enumerate(("", "edited_"))
        for half in ("high", "low")
    }
    printed = simhash.fingerprints(both, "body", [*rows, "version"]).groupBy(*rows).agg(
        *(value.alias(f"{name}_") for name, value in halves.items())
    )
    order = Window.partitionBy("span").orderBy("place")
    high, low = F.col("high_"), F.col("low_")

    def likeness(other_high: Column, other_low: Column) -> Column:
        return 1 - simhash.distance(high, low, other_high, other_low) / simhash.BITS

    compared = stored(
        printed.withColumns({"next_high": F.lead(high).over(order), "next_low": F.lead(low).over(order)})
        .where(~F.col("guest"))
        .select(
            "doc_id",
            "n_chars",
            "edited_sha256",
            high.alias("high"),
            low.alias("low"),
            simhash.as_text(F.col("edited_high_"), F.col("edited_low_")).alias("edited_fingerprint"),
            likeness(F.col("edited_high_"), F.col("edited_low_")).alias("near_edited"),
            likeness(F.col("next_high"), F.col("next_low")).alias("near_next"),
        ),
        "fingerprints",
    )
    nearest = stored(simhash.nearest_fingerprints(compared, NEAR_BITS), "nearest-fingerprints")
    return compared.join(nearest, ["high", "low"], "left").select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        simhash.as_text(F.col("high"), F.col("low")).alias("fingerprint"),
        "edited_fingerprint",
        "near_edited",
        "near_next",
        F.when(F.col("distance").isNotNull(), simhash.as_text(F.col("near_high"), F.col("near_low"))).alias("nearest_fingerprint"),
        F.col("distance").alias("nearest_bits"),
    )


def held_out(parts: int, part: int) -> Column:
    """Whether a document is kept back from learning: the checksum of its id leaves `part`."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def _classify(spark: SparkSession, folder: str, label: str, kept_back: Column, threshold: float) -> DataFrame:
    docs = table(spark, folder, "documents")
    model = positive_unlabelled.learn(docs, table(spark, folder, "labels"), label, ~kept_back, TRAINING_DOCUMENTS)
    scored = positive_unlabelled.score(docs, model, ["doc_id"]).select("row.doc_id", "score")
    return scored.select("doc_id", kept_back.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learned from confirmed toxic documents and unlabelled text."""
    return _classify(spark, folder, "toxic", held_out(5, 0), TOXIC_SCORE)


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality, learned from trusted documents and unlabelled text."""
    return _classify(spark, folder, "quality", held_out(4, 2), GOOD_SCORE)


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of every document, learned from the text and lang of three quarters of them."""
    docs, kept_back = table(spark, folder, "documents"), held_out(4, 2)
    found = language_mix.identify(docs, language_mix.learn(docs.where(~kept_back)), ["doc_id"])
    return found.select("doc_id", kept_back.alias("held_out"), "lang_pred", "score")


def link_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return jaccard_join.link_documents(table(spark, folder, "documents"))


def search_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to find where test material has leaked in."""
    return lexical_search.search(table(spark, folder, "documents"), table(spark, folder, "benchmark"), 10)


def draw_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a twentieth of the documents, favouring those whose word runs resemble the benchmark's."""
    return resampling.resample(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def count_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than TOKEN_LIMIT tokens."""
    counted = token_counts.count_tokens(table(spark, folder, "documents"), vocabulary("piece_bpe_32k.model", tokenizers))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
