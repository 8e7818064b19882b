"""Ranked lexical search of a whole corpus for a set of queries, exact although it skips most documents.

1.  Every document is read once.  What is kept are its length and how often it has each query term.
2.  Corpus statistics give every term its weight, and every (document, term) its impact.
3.  Documents are searched in shards.  The posting list of a term is cut into blocks of similar
    documents, and each block keeps the highest impact that any of them has for each term.  A query's
    weights times that summary bound the scores of the whole block.  A block is skipped only if its bound
    is below the score of the last result so far, and a list only if all that is left can't reach it.
4.  The best documents of all tasks are ranked for each query.

Scores are whole numbers, so no result depends on the order of additions.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventide.llm.stored import stored
from eventide.llm.terms import terms

QUERIES_AT_ONCE = 10_000
QUERY_BYTES_AT_ONCE = 16 << 20
SHARD_BYTES = 48 << 20
BLOCK_DOCUMENTS = 32
SKETCH = 16
LENGTH_SHARE = 75  #: per cent of a term's damping that depends on the document's length


@dataclass(frozen=True)
class Query:
    """The terms of one query (columns of the vocabulary) with their weights times their repeats."""

    columns: np.ndarray
    weights: np.ndarray


class Results:
    """The best documents of one query so far: higher scores first, then smaller ids, then null ids."""

    def __init__(self, most: int):
        self.most, self.least = most, 1  #: least: the score that a further document needs
        self.scores, self.ids, self.missing = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)

    def add(self, scores: np.ndarray, ids: np.ndarray, missing: np.ndarray) -> None:
        """Take in documents with their scores."""
        enough = scores >= self.least
        scores = np.concatenate([self.scores, scores[enough]])
        ids, missing = np.concatenate([self.ids, ids[enough]]), np.concatenate([self.missing, missing[enough]])
        best = np.lexsort((ids, missing, -scores))[: self.most]
        self.scores, self.ids, self.missing = scores[best], ids[best], missing[best]
        if len(best) == self.most:
            self.least = max(1, int(self.scores[-1]))


def _spans(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size."""
    return np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())


class Shard:
    """Some documents with the impacts of all query terms, and blocks of their posting lists."""

    def __init__(self, ids: np.ndarray, missing: np.ndarray, row: np.ndarray, term: np.ndarray, impact: np.ndarray, width: int):
        self.ids, self.missing = ids, missing
        self.impacts = np.zeros((len(ids), width), np.int32)
        self.impacts[row, term] = impact
        self.highest = self.impacts.max(axis=0, initial=0).astype(np.int64)
        signs = np.random.default_rng(7).choice(np.array([-1, 1], np.float32), (width, SKETCH))
        self.sketch = np.zeros((len(ids), SKETCH), np.float32)  # similar documents have similar sketches
        for k in range(SKETCH):
            self.sketch[:, k] = np.bincount(row, signs[term, k], len(ids))
        self.term, self.impact = term, impact.astype(np.int32)  # by document
        self.size = np.bincount(row, minlength=len(ids))
        self.start = np.cumsum(self.size) - self.size
        order = np.argsort(term, kind="stable")
        self.postings = np.split(row[order], np.cumsum(np.bincount(term, minlength=width))[:-1])
        self.kept: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}

    def blocks(self, term: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A term's documents block by block, where each block begins, and the blocks' highest impacts."""
        if term not in self.kept:
            members = self.postings[term]
            centres = self.sketch[members[::BLOCK_DOCUMENTS]]
            nearest = np.argmax(self.sketch[members] @ centres.T - (centres**2).sum(axis=1) / 2, axis=1)
            order = np.argsort(nearest, kind="stable")
            members, nearest = members[order], nearest[order]
            first = np.concatenate([[True], nearest[1:] != nearest[:-1]])
            summaries = np.zeros((int(first.sum()), self.impacts.shape[1]), np.int32)
            own = _spans(self.start[members], self.size[members])
            block = np.repeat(np.cumsum(first) - 1, self.size[members])
            np.maximum.at(summaries.reshape(-1), block * summaries.shape[1] + self.term[own], self.impact[own])
            self.kept[term] = members, np.flatnonzero(first), summaries
        return self.kept[term]

    def search(self, query: Query, results: Results) -> None:
        """Add this shard's best documents to a query's results."""
        most = self.highest[query.columns] * query.weights
        order = np.argsort(-most, kind="stable")
        left = np.cumsum(most[order][::-1])[::-1]
        seen = np.zeros(len(self.ids), bool)
        for k, reach in zip(order.tolist(), left.tolist()):
            if reach < results.least:  # nor can documents that have only the terms from here on
                return
            members, begins, summaries = self.blocks(int(query.columns[k]))
            bounds = (summaries[:, query.columns] * query.weights).sum(axis=1)
            size = np.diff(begins, append=len(members))
            waiting, at_once = np.argsort(-bounds, kind="stable"), 2
            while len(waiting) and bounds[waiting[0]] >= results.least:
                now, waiting, at_once = waiting[:at_once], waiting[at_once:], 2 * at_once
                now = now[bounds[now] >= results.least]
                found = members[_spans(begins[now], size[now])]
                found = found[~seen[found]]
                seen[found] = True
                scores = (self.impacts[found[:, None], query.columns] * query.weights).sum(axis=1)
                results.add(scores, self.ids[found], self.missing[found])


def _count(vocabulary: dict[bytes, int]):
    """For every document with a term its length in terms, and how often it has each term of the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, rows = [], []
            for text in batch["text"].to_pylist():
                length, found = 0, np.zeros(0, np.int64)
                for run in terms(text):
                    length += len(run)
                    own = np.fromiter(map(vocabulary.get, run, repeat(-1)), np.int64, len(run))
                    found = np.concatenate([found, own[own >= 0]])
                lengths.append(length)
                rows.append(found)
            row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
            flat, times = np.unique(row * len(vocabulary) + np.concatenate([*rows, np.zeros(0, np.int64)]), return_counts=True)
            offsets = pa.array(np.searchsorted(flat, np.arange(len(rows) + 1) * len(vocabulary)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array(lengths, pa.int64()),
                    pa.ListArray.from_arrays(offsets, pa.array(flat % max(len(vocabulary), 1), pa.int32())),
                    pa.ListArray.from_arrays(offsets, pa.array(times, pa.int32())),
                ],
                ["doc_id", "length", "terms", "times"],
            )

    return count


def _documents_with(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents of a partition have each term."""
    total = np.zeros(0, np.int64)
    for batch in batches:
        own = np.bincount(batch["terms"].flatten().to_numpy())
        total, own = (np.pad(x, (0, max(len(total), len(own)) - len(x))) for x in (total, own))
        total = total + own
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())], ["term", "documents"])


def _best(queries: list[Query], width: int, documents: int, all_terms: int, most: int):
    """The best documents of a partition for each query."""

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = [Results(most) for _ in queries] or [Results(most)]
        rows = max(1, SHARD_BYTES // (4 * max(width, 1)))
        for batch in chain.from_iterable((b.slice(k, rows) for k in range(0, b.num_rows, rows)) for b in batches):
            length = batch["length"].to_numpy()
            damping = 100 - LENGTH_SHARE + (LENGTH_SHARE * length * documents) // all_terms
            row = np.repeat(np.arange(len(length)), np.diff(batch["terms"].offsets.to_numpy()))
            times = batch["times"].flatten().to_numpy().astype(np.int64)
            impact = (1_000_000_000 * times) // (1000 * times + 8 * damping[row])
            ids, missing = batch["doc_id"].fill_null(0).to_numpy(), np.asarray(batch["doc_id"].is_null())
            shard = Shard(ids, missing, row, batch["terms"].flatten().to_numpy(), impact, width)
            for query, found in zip(queries, results):
                shard.search(query, found)
        columns = (
            pa.array(np.repeat(np.arange(len(results)), [len(r.ids) for r in results]), pa.int64()),
            pa.array(np.concatenate([r.ids for r in results]), mask=np.concatenate([r.missing for r in results])),
            pa.array(np.concatenate([r.scores for r in results])),
        )
        yield pa.RecordBatch.from_arrays(list(columns), ["query", "doc_id", "score"])

    return best


def _search(docs: DataFrame, rows: list, most: int) -> DataFrame:
    """Search for a bounded number of queries (item_id, text)."""
    spark = docs.sparkSession
    wanted = [Counter(chain.from_iterable(terms(bytes(r["text"] or b"")))) for r in rows]
    vocabulary = {term: k for k, term in enumerate(sorted(set().union(*wanted)))}
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    counted = texts.mapInArrow(_count(vocabulary), "doc_id long, length long, terms array<int>, times array<int>")
    counted = stored(counted.where("length > 0"), "counted-terms")
    whole = counted.agg(F.count("*").alias("documents"), F.sum("length").alias("terms")).first()
    having = counted.mapInArrow(_documents_with, "term long, documents long").groupBy("term").agg(F.sum("documents").alias("documents"))
    documents = {r["term"]: r["documents"] for r in having.collect()}  # at most one row for each query term
    weight = {t: math.floor(1000 * math.log((2 * whole["documents"] + 2) / (2 * n + 1))) for t, n in documents.items()}
    queries = []
    for want in wanted:
        own = [(vocabulary[t], n * weight[vocabulary[t]]) for t, n in want.items() if weight.get(vocabulary[t])]
        columns, weights = zip(*own) if own else ((), ())
        queries.append(Query(np.array(columns, np.int64), np.array(weights, np.int64)))
    found = counted.mapInArrow(
        _best(queries, len(vocabulary), whole["documents"], whole["terms"] or 1, most), "query long, doc_id long, score long"
    )
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    names = spark.createDataFrame([(k, r["item_id"]) for k, r in enumerate(rows)], "query long, item_id long")
    return ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")  # QUERIES_AT_ONCE rows at most


def search(docs: DataFrame, queries: DataFrame, most: int = 10) -> DataFrame:
    """The `most` best documents of `docs` (doc_id, text) for every row of `queries` (item_id, text).

    Returns item_id, rank (from 1), doc_id and score (above 0).  Equal scores are ranked by doc_id, null
    ids last.  Texts that are null or have no terms match nothing, repeated rows count one by one, and
    other columns are left out.  More queries than fit in memory are searched for in several passes.
    """
    asked = queries.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("binary").alias("text"))
    size = asked.agg(F.count("*").alias("n"), F.sum(F.octet_length("text")).alias("bytes")).first()
    passes = max(1, -(-size["n"] // QUERIES_AT_ONCE), -(-(size["bytes"] or 0) // QUERY_BYTES_AT_ONCE))
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    found = [_search(docs, asked.where(part == k).collect(), most) for k in range(passes)]
    whole = found[0]
    for more in found[1:]:
        whole = whole.union(more)
    return whole
