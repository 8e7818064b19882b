"""Token-id files: the ids of a corpus in ascending document order, packed with Simple-8b.

Every task writes one file of a contiguous range of document ids.  A file is a series of frames of
whole documents; the returned table of frames says where each lies, so frames are read back in
parallel and files left by failed task attempts are never read.

Frame layout (little-endian): four int64 counts (documents, ids, words, blocks), then document ids
(int64), a null flag for each (uint8), ids per document (int64), words before each block (uint32)
and the words (uint64).
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventide.llm.byte_bpe import broadcast_model, encoder
from eventide.llm.files import new_file, open_file, shared_folder
from eventide.llm.simple8b import pack, unpack
from eventide.llm.stored import shuffle_width, stored

FRAME_IDS = 1 << 20
FRAMES = "path string, file int, frame int, at long, bytes long, ids long"


def frame_bytes(doc_ids: list[int | None], ids: list[np.ndarray]) -> bytes:
    """One frame of whole documents."""
    flat = np.concatenate([*ids, np.zeros(0, np.uint32)]).astype(np.uint32)
    words, before = pack(flat)
    parts = (
        np.array([len(ids), len(flat), len(words), len(before)], "<i8"),
        np.array([d or 0 for d in doc_ids], "<i8"),
        np.array([d is None for d in doc_ids], np.uint8),
        np.array([len(x) for x in ids], "<i8"),
        before.astype("<u4"),
        words.astype("<u8"),
    )
    return b"".join(x.tobytes() for x in parts)


def read_frame(data: bytes) -> tuple[list[int | None], list[np.ndarray]]:
    """The document ids of a frame and each one's token ids."""
    source = io.BytesIO(data)

    def take(kind: str, n: int) -> np.ndarray:
        return np.frombuffer(source.read(n * np.dtype(kind).itemsize), kind)

    docs, n, words, blocks = take("<i8", 4).tolist()
    doc_ids, missing, sizes = take("<i8", docs), take("u1", docs), take("<i8", docs)
    before = take("<u4", blocks)
    ids = unpack(take("<u8", words), before, n).astype(np.uint32)
    return [None if gone else d for d, gone in zip(doc_ids.tolist(), missing)], np.split(ids, np.cumsum(sizes)[:-1])


def write_token_files(docs: DataFrame, model_path: str, end_id: int) -> DataFrame:
    """Write the ids of `docs` (doc_id, text) and `end_id` after each document; return the frames.

    Documents are ordered by doc_id, nulls first and ties by text.  A null text has only `end_id`.
    """
    spark = docs.sparkSession
    folder, model = shared_folder(spark, "token-files"), broadcast_model(spark, model_path)
    end = np.array([end_id], np.uint32)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, number = encoder(model), TaskContext.get().partitionId()
        path, out = new_file(folder, number, ".s8b")
        rows, doc_ids, ids, size = [], [], [], 0

        def flush() -> None:
            nonlocal doc_ids, ids, size
            if doc_ids:
                data = frame_bytes(doc_ids, ids)
                rows.append((path, number, len(rows), out.tell(), len(data), size))
                out.write(data)
            doc_ids, ids, size = [], [], 0

        with out:
            for batch in batches:
                for doc_id, encoded in zip(batch["doc_id"].to_pylist(), bpe.encode(batch["text"])):
                    doc_ids.append(doc_id)
                    ids.append(np.append(np.frombuffer(encoded, "<u4"), end))
                    size += len(ids[-1])
                    if size >= FRAME_IDS:
                        flush()
            flush()
        names = [c.split()[0] for c in FRAMES.split(", ")]
        yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema=_FRAME_SCHEMA)

    ordered = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .repartitionByRange(shuffle_width(docs), "doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    return stored(ordered.mapInArrow(write, FRAMES), "token-frames")


_FRAME_SCHEMA = pa.schema(
    [("path", pa.string()), ("file", pa.int32()), ("frame", pa.int32())]
    + [(name, pa.int64()) for name in ("at", "bytes", "ids")]
)


def read_token_files(frames: DataFrame) -> DataFrame:
    """Read the files back: doc_id, start (ids of all documents before it), and ids as int32 in bytes."""
    totals = {r["file"]: r["ids"] for r in frames.groupBy("file").agg(F.sum("ids").alias("ids")).collect()}
    starts, total = {}, 0  # one entry for each file
    for number in sorted(totals):
        starts[number], total = total, total + totals[number]
    earlier = Window.partitionBy("file").orderBy("frame").rowsBetween(Window.unboundedPreceding, -1)
    placed = frames.withColumn("start", F.coalesce(F.sum("ids").over(earlier), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for frame in batch.to_pylist():
                with open_file(frame["path"]) as source:
                    source.seek(frame["at"])
                    doc_ids, ids = read_frame(source.read(frame["bytes"]))
                before = starts[frame["file"]] + frame["start"]
                begin = before + np.cumsum([0, *map(len, ids)])[:-1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), pa.array(begin, pa.int64()), pa.array([x.tobytes() for x in ids], pa.binary())],
                    ["doc_id", "start", "ids"],
                )

    return placed.repartition(shuffle_width(frames), "file", "frame").mapInArrow(
        read, "doc_id long, start long, ids binary"
    )
