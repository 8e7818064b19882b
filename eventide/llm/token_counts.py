"""How many tokens texts have, for length limits and budgets.

Texts are encoded in batches of about equal bytes, and only the lengths are kept.  A long text is cut
at single spaces first.  A vocabulary without a piece that goes on behind a space gives both sides of
such a space the same pieces apart as together, so their lengths add up.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

PART_CHARACTERS = 1 << 12
BATCH_BYTES = 1 << 19
_SPACE = "▁"  #: how vocabularies write a space


class TokenCounter:
    """Counts tokens with a sentencepiece model."""

    def __init__(self, model: bytes, part: int = PART_CHARACTERS):
        self.library = SentencePieceProcessor(model_proto=model)
        pieces = (self.library.id_to_piece(k) for k in range(self.library.get_piece_size()))
        spanning = any(_SPACE in piece.lstrip(_SPACE) for piece in pieces)
        apart = self.library.encode("a") + self.library.encode("b") == self.library.encode("a b")
        self.part = part if apart and not spanning else None

    def cut(self, text: str) -> Iterator[str]:
        """Parts whose tokens together are as many as those of the text."""
        start = 0
        while self.part and len(text) - start > self.part:
            at = text.find(" ", start + self.part)
            while at >= 0 and (text[at - 1] in (" ", _SPACE) or text[at + 1 : at + 2] in ("", " ", _SPACE)):
                at = text.find(" ", at + 1)
            if at < 0:
                break
            yield text[start:at]
            start = at + 1
        yield text[start:]

    def count(self, texts: list[str | None]) -> np.ndarray:
        """The number of tokens of each text; none for null."""
        total = np.zeros(len(texts), np.int64)
        rows, parts, size = [], [], 0

        def add() -> None:
            nonlocal rows, parts, size
            np.add.at(total, rows, [len(ids) for ids in self.library.encode(parts, num_threads=1)])
            rows, parts, size = [], [], 0

        for row, text in enumerate(texts):
            for part in self.cut(text or ""):
                rows.append(row)
                parts.append(part)
                size += len(part)
                if size >= BATCH_BYTES:
                    add()
        if parts:
            add()
        return total


@lru_cache(maxsize=1)
def _counter(model: bytes) -> TokenCounter:
    return TokenCounter(model)


def counter(model: Broadcast) -> TokenCounter:
    """This worker's counter for a broadcast model; it outlives the task."""
    return _counter(model.value)


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """doc_id, n_bytes (of UTF-8) and n_tokens of every row of `docs` (doc_id, text).

    A null or empty text has neither.  Repeated rows stay repeated, and other columns are left out.
    """
    model = docs.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())  # a file of less than a MB

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = counter(model)
        for batch in batches:
            counts = pa.array(library.count(batch["text"].to_pylist()), pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_bytes"], counts], ["doc_id", "n_bytes", "n_tokens"])

    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", size).mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long"
    )
