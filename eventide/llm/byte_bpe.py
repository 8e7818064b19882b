"""Byte-level BPE ids of whole texts, as the tokenizers library gives them.

The split pattern of these vocabularies starts a new match at every single space between two
characters that aren't white space.  Texts are cut there, and of all equal pieces in a run of texts
one is encoded.  Hashes find pieces that may be equal, and their bytes decide.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from eventide.llm.words import span_hashes, utf8

SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
TOGETHER_BYTES = 1 << 19

#: Below this character both libraries agree on what a letter or a number is, whatever their Unicode version.
_SETTLED = "\u0250"
_SETTLED_BYTE = _SETTLED.encode()[0]


def _bytes_in(*values: int) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(values)] = True
    return table


_WHITE = _bytes_in(*range(0x09, 0x0E), *range(0x1C, 0x21))
#: First bytes of the characters among which white space beyond ASCII lies.
_MAYBE_WHITE = _bytes_in(0xC2, 0xE1, 0xE2, 0xE3)


def byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves, others from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + k): b for k, b in enumerate(others)}


class ByteBpe:
    """Encodes texts to ids, given as little-endian unsigned 32-bit integers in bytes."""

    def __init__(self, model: str):
        self.library = Tokenizer.from_str(model)
        self.library.no_truncation()
        self.library.no_padding()
        self.specials = [t.content for t in self.library.get_added_tokens_decoder().values()]
        to_byte = byte_of_character()
        ranks = {
            bytes(to_byte[c] for c in token): rank
            for token, rank in json.loads(model)["model"]["vocab"].items()
            if token not in self.specials
        }
        self.fast = tiktoken.Encoding("vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.token_bytes[list(ranks.values())] = [len(token) for token in ranks]

    def _whole(self, text: str) -> np.ndarray:
        if max(text, default="") < _SETTLED and not any(s in text for s in self.specials):
            return self.fast.encode_to_numpy(text).astype("<u4")
        return np.asarray(self.library.encode(text, add_special_tokens=False).ids, "<u4")

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Ids of each whole text; none for null.  Special tokens' strings in a text become their ids."""
        body, bounds = utf8(texts)
        row = 0
        while row < len(texts):
            stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + TOGETHER_BYTES, "right")) - 1)
            span = bounds[row : stop + 1]
            yield from self._run(body[span[0] : span[-1]], span - span[0])
            row = stop

    def _run(self, body: np.ndarray, bounds: np.ndarray) -> Iterator[bytes]:
        starts = _cuts(body, bounds)
        data = body.tobytes()
        special = np.zeros(len(bounds) - 1, bool)
        if any(s.encode() in data for s in self.specials):
            special = np.array([any(s.encode() in data[a:b] for s in self.specials) for a, b in zip(bounds, bounds[1:])])
            starts = starts[~special[np.searchsorted(bounds, starts, "right") - 1]]
        at = np.searchsorted(starts, bounds)
        heads = np.append(starts, len(body))[at[:-1]]  # a text's first piece has no space before it
        heads = np.minimum(heads, bounds[1:])
        ends = np.append(starts[1:], len(body))[: len(starts)]
        ends = np.minimum(ends, bounds[np.searchsorted(bounds, starts, "right")]) if len(starts) else ends
        ids, first, size = self._pieces(body, starts, ends)
        stops = np.concatenate([[0], np.cumsum(size)])
        flat = ids[np.repeat(first - stops[:-1], size) + np.arange(stops[-1])].tobytes()
        for a, head, begin, end in zip(bounds.tolist(), heads.tolist(), (4 * stops[at[:-1]]).tolist(), (4 * stops[at[1:]]).tolist()):
            yield self._whole(data[a:head].decode()).tobytes() + flat[begin:end]

    def _pieces(self, body: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, and for each piece where its ids begin and how many they are."""
        if not len(starts):
            return np.zeros(0, "<u4"), starts, starts
        coded = pa.array(span_hashes(body, starts, ends)).dictionary_encode()
        which = coded.indices.to_numpy().astype(np.int64)
        one = np.zeros(len(coded.dictionary), np.int64)
        one[which[::-1]] = np.arange(len(which))[::-1]
        alone = np.flatnonzero(_unlike(body, starts, ends, one[which]))  # equal hashes of different pieces
        which[alone] = len(one) + np.arange(len(alone))
        one = np.concatenate([one, alone])
        begin, size = starts[one], ends[one] - starts[one]
        stops = np.cumsum(size)
        joined = body[np.repeat(begin - stops + size, size) + np.arange(stops[-1])]
        unsettled = np.maximum.reduceat(joined, stops - size) >= _SETTLED_BYTE
        plain = joined[np.repeat(~unsettled, size)].tobytes().decode()
        ids = [self.fast.encode_to_numpy(plain).astype("<u4")]
        reach = np.cumsum(self.token_bytes[ids[0]])
        upto = np.zeros(len(one), np.int64)
        upto[~unsettled] = np.searchsorted(reach, np.cumsum(size[~unsettled])) + 1
        count = np.zeros(len(one), np.int64)
        count[~unsettled] = np.diff(upto[~unsettled], prepend=0)
        first, total = upto - count, len(ids[0])
        for k in np.flatnonzero(unsettled).tolist():
            ids.append(self._whole(joined[stops[k] - size[k] : stops[k]].tobytes().decode()))
            first[k], count[k] = total, len(ids[-1])
            total += len(ids[-1])
        return np.concatenate(ids), first[which], count[which]


def _unlike(body: np.ndarray, starts: np.ndarray, ends: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Whether each piece's bytes differ from those of the piece that `other` names for it."""
    size = ends - starts
    unlike = size != size[other]
    same = np.flatnonzero(~unlike & (other != np.arange(len(other))))
    if len(same):
        size = size[same]
        before = np.cumsum(size) - size
        place = np.arange(size.sum())
        own, others = (body[np.repeat(first[same] - before, size) + place] for first in (starts, starts[other]))
        unlike[same] = np.logical_or.reduceat(own != others, before)
    return unlike


def _cuts(body: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where a single space stands between two characters of a text that certainly aren't white space."""
    padded = np.concatenate([np.full(3, 0x20, np.uint8), body, np.full(1, 0x20, np.uint8)])
    spaces = np.flatnonzero(body == 0x20)
    edge = np.zeros(len(body) + 2, bool)
    edge[bounds] = True
    before, after = padded[spaces + 2], padded[spaces + 4]
    wide = ((padded[spaces + 1] == 0xC2) & ((before == 0x85) | (before == 0xA0))) | _MAYBE_WHITE[padded[spaces]]
    return spaces[~(_WHITE[before] | wide | _WHITE[after] | _MAYBE_WHITE[after] | edge[spaces] | edge[spaces + 1])]


@lru_cache(maxsize=1)
def _encoder(model: str) -> ByteBpe:
    return ByteBpe(model)


def encoder(model: Broadcast) -> ByteBpe:
    """This worker's encoder for a broadcast vocabulary; it outlives the task."""
    return _encoder(model.value)


def broadcast_model(spark: SparkSession, path: str) -> Broadcast:
    """The vocabulary file (a few MB) at `path` on the driver, for all executors."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))
