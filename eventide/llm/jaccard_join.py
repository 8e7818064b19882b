"""Self-join of documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

1.  Copies of a text are represented by one of them.
2.  Shingles are counted over all documents.  Most occur once and can't be shared, so from here on a
    document has only its shared shingles, rarest first, and the size of its whole set.
3.  Candidates meet by a size-aware rule.  Two similar sets share most shingles, hence at least k
    among the rarest few of each.  Small sets list all pairs (k = 2) of those few; large sets are looked
    up by single shingles (k = 1) in inverted lists, in which small sets near the boundary are entered
    too.  The boundary is the size at which both kinds of lists together cost least.
4.  Every document of a list is compared exactly with the list's first one.  Only real links hang
    documents together, and near copies of a text soon form one component.
5.  Lists in which several components still meet are scanned for links between those.  There documents
    carry an outline of 1024 bits that tells most unlike sets apart but never parts similar ones.  What
    it leaves together is compared exactly, in one task or, when it is large, block by block.

Tables in between grow with the number of shared shingles, not with the pairs of a group of copies.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.components import components
from eventide.llm.stored import stored
from eventide.llm.words import shingles, word_hashes

CHUNK_SHINGLES = 1 << 19
RANGE_BYTES = 8 << 20  #: of text for each range of shingles
BLOCK_DOCUMENTS = 256  #: that are compared with each other, or with those of another block, in one task
SCANNED_PER_ROW = 256  #: documents that a scan passes in the time that one row of a list takes
OUTLINE_BITS = 1024
BROADCAST_ROWS = 1 << 20  #: of a document's id and digest; more are joined by a shuffle
_KEY = "S16"


def least_overlap(n: np.ndarray) -> np.ndarray:
    """How many of its n shingles a set shares at least with a similar one."""
    return (4 * n + 4) // 5


def _index(ranges: int):
    """Deal the shingles of a partition's documents to ranges of shingles, in packed chunks."""

    def rows(keys: list[bytes], sets: list[np.ndarray], number: int) -> pa.RecordBatch:
        chunk = int.from_bytes(hashlib.md5(b"".join(keys) + number.to_bytes(8)).digest()[:8], signed=True)
        flat = np.concatenate(sets)
        row = np.repeat(np.arange(len(sets), dtype="<u4"), [len(s) for s in sets])
        part = (flat >> np.uint64(32)) % np.uint64(ranges)
        order = np.argsort(part, kind="stable")
        stops = np.cumsum(np.bincount(part.astype(np.int64), minlength=ranges))[:-1]
        flat, row = np.split(flat[order], stops), np.split(row[order], stops)
        used = [k for k in range(ranges) if len(flat[k])]
        sizes = np.array([len(s) for s in sets], "<u4")
        return pa.RecordBatch.from_arrays(
            [
                pa.array([*used, chunk % ranges], pa.int32()),
                pa.array([chunk] * (len(used) + 1), pa.int64()),
                pa.array([*(flat[k].astype("<u8").tobytes() for k in used), b"".join(keys)], pa.binary()),
                pa.array([*(np.diff(row[k], prepend=row[k][:1] * 0).tobytes() for k in used), sizes.tobytes()], pa.binary()),
                pa.array([False] * len(used) + [True], pa.bool_()),
            ],
            ["range", "chunk", "shingles", "rows", "documents"],
        )

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, sets, size, number = {}, [], 0, TaskContext.get().partitionId() << 32
        for batch in batches:
            names = batch["key"].to_pylist()
            for first, words, at, _ in word_hashes(batch["text"], fold_case=True):
                for k in range(len(at) - 1):
                    if names[first + k] in keys:
                        continue
                    keys[names[first + k]] = None
                    sets.append(np.unique(shingles(words[at[k] : at[k + 1]])))
                    size += len(sets[-1])
                if size >= CHUNK_SHINGLES:
                    yield rows(list(keys), sets, number)
                    keys, sets, size, number = {}, [], 0, number + 1
        if keys:
            yield rows(list(keys), sets, number)

    return index


def _shared(group: pa.Table) -> pa.Table:
    """Of one range, the shingles that several documents have, with how many, back by chunk."""
    own = group.filter(group["documents"])
    rest = group.filter(pa.compute.invert(group["documents"]))
    parts = [np.frombuffer(b, "<u8") for b in rest["shingles"].to_pylist()]
    flat = np.concatenate([*parts, np.zeros(0, "<u8")])
    order = np.argsort(flat, kind="stable")
    ordered = flat[order]
    begins = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(flat) else np.zeros(0, np.int64)
    sizes = np.diff(begins, append=len(flat))
    count = np.zeros(len(flat), "<u4")
    count[order] = np.repeat(sizes, sizes)
    columns: list[list] = [[], [], []]
    counts = np.split(count, np.cumsum([len(p) for p in parts])[:-1]) if parts else []
    for part, steps, n in zip(parts, rest["rows"].to_pylist(), counts):
        several = n > 1
        columns[0].append(part[several].tobytes())
        columns[1].append(np.cumsum(np.frombuffer(steps, "<u4"), dtype="<u4")[several].tobytes())
        columns[2].append(n[several].tobytes())
    return pa.table(
        {
            "chunk": pa.chunked_array([*rest["chunk"].chunks, *own["chunk"].chunks], pa.int64()),
            "shingles": pa.array([*columns[0], *own["shingles"].to_pylist()], pa.binary()),
            "rows": pa.array([*columns[1], *own["rows"].to_pylist()], pa.binary()),
            "counts": pa.array([*columns[2], *([None] * len(own))], pa.binary()),
        }
    )


_FOUND = "key binary, chunk long, n long, shared array<long>, counts array<int>"
_SETS = "key binary, n long, shared array<long>, outline binary, singles int, pairs long, scanned long"


def outlines(shared: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """OUTLINE_BITS for each row's shingles: whether an even or odd number of them falls on each bit.

    Every shingle that only one of two sets has changes one bit, so outlines differ in at most as many bits
    as there are such shingles.
    """
    bits = np.zeros((rows, OUTLINE_BITS // 8), np.uint8)
    for start in range(0, rows, 256):
        mine = slice(*np.searchsorted(row, [start, start + 256]))
        n = min(256, rows - start)
        place = (row[mine].astype(np.int64) - start) * OUTLINE_BITS + (shared[mine] % np.uint64(OUTLINE_BITS)).astype(np.int64)
        odd = np.bincount(place, minlength=n * OUTLINE_BITS).astype(np.uint8) & 1
        bits[start : start + n] = np.packbits(odd.reshape(n, OUTLINE_BITS), axis=1)
    return bits


def _lists_of(flat: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(flat))


def _assemble(group: pa.Table) -> pa.Table:
    """Of one chunk, every document with its shared shingles, if they are enough for a similar set to exist."""
    own = group.filter(pa.compute.is_null(group["counts"]))
    if len(own) != 1:
        raise RuntimeError("the documents of a chunk of shingles are missing: a part of the index was computed anew")
    keys = np.frombuffer(own["shingles"][0].as_py(), _KEY)
    sizes = np.frombuffer(own["rows"][0].as_py(), "<u4").astype(np.int64)
    rest = group.filter(pa.compute.is_valid(group["counts"]))
    shared, row, count = (
        np.concatenate([*(np.frombuffer(b, kind) for b in rest[name].to_pylist()), np.zeros(0, kind)])
        for name, kind in (("shingles", "<u8"), ("rows", "<u4"), ("counts", "<u4"))
    )
    several = np.bincount(row, minlength=len(keys))
    enough = several >= np.maximum(least_overlap(sizes), 1)
    met = enough[row]
    shared, row, count = shared[met], row[met], count[met]
    order = np.argsort(row, kind="stable")
    several = np.where(enough, several, 0)
    return pa.table(
        {
            "key": pa.array([k.ljust(16, b"\0") for k in keys.tolist()], pa.binary()),
            "chunk": pa.array([group["chunk"][0].as_py()] * len(keys), pa.int64()),
            "n": pa.array(sizes),
            "shared": _lists_of(shared[order].view("<i8"), several),
            "counts": _lists_of(count[order].view("<i4"), several),
        }
    )


def _weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Order each document's shared shingles, rarest first, without those that only its `copies` have.

    singles is how many of them are among the rarest that a similar set must meet; pairs and scanned are
    the lengths of both kinds of lists that the document could be entered in.
    """
    for batch in batches:
        sizes, copies = batch["n"].to_numpy(), batch["copies"].to_numpy()
        shared, count = batch["shared"].flatten().to_numpy(), batch["counts"].flatten().to_numpy().astype(np.int64)
        row = np.repeat(np.arange(len(sizes)), np.diff(batch["shared"].offsets.to_numpy()))
        others = count > copies[row]
        shared, count, row = shared[others], count[others], row[others]
        order = np.lexsort((shared, count, row))
        shared, count, row = shared[order], count[order], row[order]
        several = np.bincount(row, minlength=len(sizes))
        begins = np.cumsum(several) - several
        first = np.clip(several - least_overlap(sizes) + 1, 0, several) * (sizes > 0)
        second = np.minimum(np.where(first > 0, first + 1, 0), several)
        total = np.concatenate([[0], np.cumsum(count)])
        met = first[row] > 0
        columns = {
            "key": batch["key"],
            "n": batch["n"],
            "shared": _lists_of(shared[met], np.where(first > 0, several, 0)),
            "outline": pa.array([b.tobytes() for b in outlines(shared.view("<u8"), row, len(sizes))], pa.binary()),
            "singles": pa.array(first, pa.int32()),
            "pairs": pa.array(second * (second - 1) // 2),
            "scanned": pa.array(total[begins + first] - total[begins]),
        }
        yield pa.RecordBatch.from_pydict(columns)


def boundary(sets: DataFrame) -> int:
    """The largest set size that is cheaper to enter by pairs than by single shingles.

    An entry costs a row of a table.  Single shingles are less telling than pairs, so the lists that a
    document is entered in cost the scan of their documents too.
    """
    level = F.ceil(4 * F.log2(F.greatest("n", F.lit(1)))).cast("int")
    costs = sets.where("singles > 0").groupBy(level.alias("level")).agg(
        F.max("n").alias("n"),
        F.sum("pairs").alias("pairs"),
        F.sum(F.col("singles") + F.col("scanned") / SCANNED_PER_ROW).alias("singles"),
    )
    best, total, size = 0, 0, 0
    for row in sorted(costs.collect(), key=lambda r: r["level"]):  # one row for each quarter of a power of two
        total += row["pairs"] - row["singles"]
        if total < best:
            best, size = total, row["n"]
    return size


def _lists(largest_small: int):
    """The lists that each document is entered in: (entry, key)."""

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries, keys = [], []
            flat, bounds = batch["shared"].flatten().to_numpy().view("<u8"), batch["shared"].offsets.to_numpy()
            bounds = bounds - bounds[0]
            for k, (key, n, singles) in enumerate(zip(*(batch[c].to_pylist() for c in ("key", "n", "singles")))):
                rarest = flat[bounds[k] : min(bounds[k + 1], bounds[k] + singles + 1)]
                own = []
                if n <= largest_small and n > 1:
                    a, b = np.triu_indices(len(rarest), 1)
                    low, high = np.minimum(rarest[a], rarest[b]), np.maximum(rarest[a], rarest[b])
                    own.append((low * np.uint64(0x9E3779B97F4A7C15)) ^ (high + np.uint64(0x632BE59BD9B4E019)))
                if n > largest_small or n == 1 or 5 * n >= 4 * largest_small:
                    own.append(rarest[:singles])
                own = np.concatenate(own).view("<i8")
                entries.append(own)
                keys.extend([key] * len(own))
            flat = np.concatenate([*entries, np.zeros(0, "<i8")])
            yield pa.RecordBatch.from_arrays([pa.array(flat, pa.int64()), pa.array(keys, pa.binary())], ["entry", "key"])

    return enter


def _similar(pairs: DataFrame, sets: DataFrame, name: str) -> DataFrame:
    """Those of `pairs` (a, b) whose sets are linked."""
    one = sets.select(F.col("key").alias("a"), F.col("n").alias("n_a"), F.col("shared").alias("of_a"))
    other = sets.select(F.col("key").alias("b"), F.col("n").alias("n_b"), F.col("shared").alias("of_b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    linked = 100 * common >= 80 * (F.col("n_a") + F.col("n_b") - common)
    return stored(pairs.join(one, "a").join(other, "b").where(linked).select("a", "b"), name)


def _scan(group: pa.Table) -> pa.Table:
    """Documents of one list and of different components whose sizes and outlines don't tell them apart.

    Returns links (a, b) that hold together what belongs together: no more than there are documents.
    """
    group = group.sort_by("entry")
    entry, n, alone = (group[c].to_numpy() for c in ("entry", "n", "alone"))
    root = group["root"].combine_chunks().dictionary_encode().indices.to_numpy()
    outline = np.frombuffer(b"".join(group["outline"].to_pylist()), "<u8").reshape(len(group), -1)
    head = np.arange(len(entry))
    begins = np.flatnonzero(np.concatenate([[True], entry[1:] != entry[:-1]]))
    for begin, end in zip(begins.tolist(), [*begins[1:].tolist(), len(entry)]):
        mine = slice(begin, end)
        apart = np.add.outer(alone[mine], alone[mine])
        for word in outline[mine].T:
            apart += np.bitwise_count(np.bitwise_xor.outer(word, word))
        # Sets of n and m shingles are linked when at most (n + m) / 9 of those belong to one of them only.
        near = (9 * apart <= np.add.outer(n[mine], n[mine])) & (root[mine][:, None] != root[mine])
        if near.any():
            np.fill_diagonal(near, True)
            lowest, before = head[mine], None
            while before is None or (lowest != before).any():
                before, lowest = lowest, np.where(near, lowest, end).min(axis=1)
            head[mine] = lowest
    linked, key = np.flatnonzero(head != np.arange(len(head))), group["key"].combine_chunks()
    return pa.table({"a": key.take(pa.array(linked)), "b": key.take(pa.array(head[linked]))})


def _compare(group: pa.Table) -> pa.Table:
    """Links between the documents of a group, as many as hold each set of linked ones together."""
    sizes, key = group["n"].to_numpy(), group["key"].combine_chunks()
    sets = group["shared"].combine_chunks()
    several = np.diff(sets.offsets.to_numpy())
    _, flat = np.unique(sets.flatten().to_numpy(), return_inverse=True)
    order = np.argsort(flat, kind="stable")
    lists = np.split(np.repeat(np.arange(len(sizes)), several)[order], np.cumsum(np.bincount(flat))[:-1])
    root = np.arange(len(sizes))
    for k, codes in enumerate(np.split(flat, np.cumsum(several)[:-1])):
        common = np.bincount(np.concatenate([lists[c] for c in codes]), minlength=len(sizes))
        linked = root[(100 * common >= 80 * (sizes[k] + sizes - common)) & (common > 0)]
        if (linked != root[k]).any():
            root[np.isin(root, linked)] = linked.min()
    linked = np.flatnonzero(root != np.arange(len(root)))
    return pa.table({"a": key.take(pa.array(linked)), "b": key.take(pa.array(root[linked]))})


def _blocks(name: str, groups: int) -> Column:
    """Tasks of a row of group `name`: small groups share tasks, the `blocks` of a large one meet two by two."""
    block = F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: k != block)
    return F.when(F.col("blocks") == 1, F.array(F.pmod(F.xxhash64(name), F.lit(groups)))).otherwise(
        F.transform(others, lambda k: F.xxhash64(name, F.least(k, block), F.greatest(k, block)))
    )


def _links(sets: DataFrame) -> DataFrame:
    """The component (node, root) of every key of `sets` that is linked with another."""
    met = sets.where("singles > 0")
    lists = stored(met.select("key", "n", "shared", "singles").mapInArrow(_lists(boundary(sets)), "entry long, key binary"), "lists")
    heads = lists.groupBy("entry").agg(F.min("key").alias("b"), F.max("key").alias("last")).where("b <> last").drop("last")
    pairs = lists.join(heads, "entry").where("key <> b").select(F.col("key").alias("a"), "b").distinct()
    roots = components(_similar(pairs, met, "links"))

    known = lists.join(roots, F.col("key") == F.col("node"), "left").select("entry", "key", F.coalesce("root", "key").alias("root"))
    known = stored(known, "lists-of-components")
    blocks = F.ceil(F.count("*") / BLOCK_DOCUMENTS).cast("int")
    mixed = known.groupBy("entry").agg(F.min("root").alias("one"), F.max("root").alias("other"), blocks.alias("blocks"))
    mixed = stored(mixed.where("one <> other").select("entry", "blocks"), "mixed-lists")
    outlined = met.select("key", "n", (F.col("n") - F.size("shared")).alias("alone"), "outline")
    dealt = known.join(mixed, "entry").join(outlined, "key").select(
        "entry", "key", "root", "n", "alone", "outline", F.explode(_blocks("entry", mixed.count() // 64 + 1)).alias("task")
    )
    near = components(dealt.groupBy("task").applyInArrow(_scan, "a binary, b binary")).select(F.col("node").alias("key"), "root")
    sizes = near.groupBy("root").agg(blocks.alias("blocks"))
    tasks = F.explode(_blocks("root", near.count() // BLOCK_DOCUMENTS + 1)).alias("task")
    together = near.join(sizes, "root").join(met.select("key", "n", "shared"), "key").select("key", "n", "shared", tasks)
    further = together.groupBy("task").applyInArrow(_compare, "a binary, b binary")
    return components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).union(further))


def _digest() -> Column:
    return F.unhex(F.md5(F.coalesce("text", F.lit(""))))


def _grouped_texts(docs: DataFrame) -> DataFrame:
    """For every different text of `docs`: key (its digest), first (its smallest doc_id), n (shingles) and root (its group)."""
    texts = docs.select("doc_id", "text", _digest().alias("key"))
    copies = stored(
        texts.groupBy("key").agg(F.min("doc_id").alias("first"), F.max(F.octet_length("text")).alias("bytes")), "distinct-texts"
    )
    ranges = max(256, int((copies.agg(F.sum("bytes")).first()[0] or 0) / RANGE_BYTES))
    indexed = texts.select("key", "text").mapInArrow(_index(ranges), "range int, chunk long, shingles binary, rows binary, documents boolean")
    shared = indexed.groupBy("range").applyInArrow(_shared, "chunk long, shingles binary, rows binary, counts binary")
    found = stored(shared.groupBy("chunk").applyInArrow(_assemble, _FOUND), "shared-shingles")
    # A text that lies in several chunks was counted in each of them, and is taken from one.
    copied = found.groupBy("key").agg(F.count("*").alias("copies"), F.min("chunk").alias("one")).where("copies > 1")
    once = found.join(stored(copied, "copied-texts"), "key", "left").where("one is null or one = chunk")
    sets = once.select("key", "n", "shared", "counts", F.coalesce("copies", F.lit(1)).alias("copies")).mapInArrow(_weigh, _SETS)
    sets = stored(sets, "shingle-sets")
    roots = _links(sets).withColumnRenamed("node", "key")
    known = copies.select("key", "first").join(sets.select("key", "n"), "key").join(roots, "key", "left")
    return stored(known.select("key", "first", "n", F.coalesce("root", "key").alias("root")), "linked-texts")


def link_documents(docs: DataFrame) -> DataFrame:
    """Find near-duplicates among `docs` (doc_id, text).

    Returns for every row doc_id, n_shingles and component_id, the smallest doc_id that links lead to.
    Words are runs of characters other than space and the control characters 9 to 13, A-Z as a-z.  A
    text of fewer than five words is one shingle.  Texts without words, and null ones, are linked with
    nothing.  Null ids count as larger than all others.
    """
    known = _grouped_texts(docs)
    lowest = known.groupBy("root").agg(F.min("first").alias("component_id"))
    nodes = stored(known.join(lowest, "root").select("key", F.col("n").alias("n_shingles"), "component_id"), "components")
    return docs.select("doc_id", _digest().alias("key")).join(nodes, "key").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """`docs` (doc_id, text, others) without near-duplicates: of each group the row with the smallest doc_id stays.

    Rows that are equal in doc_id and text are one document, of which one row stays.  Texts without words,
    and null ones, are no duplicates of anything and stay.
    """
    known = _grouped_texts(docs.select("doc_id", "text")).where("n > 0")
    chosen = known.groupBy("root").agg(F.min(F.struct(F.col("first").isNull(), "first", "key")).alias("one"))
    rows = docs.select(F.col("doc_id").alias("_id"), _digest().alias("_key")).groupBy("_id", "_key").agg(F.count("*").alias("copies"))
    placed = rows.join(known.join(chosen, "root").select(F.col("key").alias("_key"), "one"), "_key")
    stays = F.col("_id").eqNullSafe(F.col("one.first")) & (F.col("_key") == F.col("one.key"))
    changed = placed.select("_id", "_key", "copies", stays.alias("stays")).where("not stays or copies > 1")
    changed = stored(changed, "near-duplicates")
    if changed.count() <= BROADCAST_ROWS:  # texts then stay where they are
        changed = F.broadcast(changed)
    same = F.col("_id").eqNullSafe(F.col("doc_id")) & (F.col("_key") == _digest())
    kept = docs.join(changed.drop("stays", "copies"), same, "left_anti")
    repeated = changed.where("stays").drop("stays", "copies")
    if repeated.isEmpty():
        return kept
    once = docs.join(repeated, same, "left_semi").withColumn("_key", _digest())
    return kept.unionByName(once.dropDuplicates(["doc_id", "_key"]).drop("_key"))
