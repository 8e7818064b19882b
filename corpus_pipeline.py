"""Turns raw documents into packed training sequences.

STAGES run in order, each on what the one before kept.  A stage takes the session, the documents and
the folder of the corpus tables.  All but the last return documents with their columns unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import host_quality, jaccard_join, jobs, positive_unlabelled
from eventide.llm.stored import stored


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep; `source` is a document's host."""
    return host_quality.judge(docs).where("kept").select("row.*")


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier learned from the table `labels` doesn't find toxic.

    Null and empty texts are scored like others, and repeated rows stay or go together.
    """
    labels = jobs.table(spark, sf_dir, "labels")
    model = positive_unlabelled.learn(docs, labels, "toxic", ~jobs.held_out(5, 0), jobs.TRAINING_DOCUMENTS)
    return positive_unlabelled.score(docs, model).where(F.col("score") < jobs.TOXIC_SCORE).select("row.*")


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of every group of near-duplicates the document with the smallest doc_id."""
    return jaccard_join.keep_one_of_each(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token pieces, placed in sequences of equal length; null and empty texts are an end token only."""
    return jobs.pack_documents(docs, jobs.vocabulary("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("toxicity", toxicity),
    ("n-gram Jaccard join", near_duplicates),
    ("best-fit packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table `documents`, with each one's result written as Parquet."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
