"""Binary text features for linear classifiers: hashed words, their stems, and bins of a text's shape."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from eventide.llm.words import utf8, word_hashes

WORD_FEATURES = 1 << 20
STEM_BYTES = (4, 5, 6)
_BINS = 16
SHAPES = ("symbols", "capitals", "repeats", "word length", "words")
FEATURES = WORD_FEATURES + len(SHAPES) * _BINS

_SYMBOL = np.zeros(256, np.uint8)
_SYMBOL[list(b"#*$%&|<>{}[]\\^~=+_@!")] = 1
_CAPITAL = np.zeros(256, np.uint8)
_CAPITAL[ord("A") : ord("Z") + 1] = 1


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Bins of a share from 0 to 1, finer near 0."""
    return np.minimum(np.sqrt(part / np.maximum(whole, 1)) * _BINS, _BINS - 1).astype(np.int64)


def features(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For runs of rows: first row, number of rows, and the (row in the run, feature) pairs, each once.

    Every text has one feature for each of SHAPES, so empty and null texts have features too.
    """
    body, bounds = utf8(texts)
    for first, words, at, stems in word_hashes(texts, fold_case=True, prefixes=STEM_BYTES):
        n = len(at) - 1
        row = np.repeat(np.arange(n), np.diff(at))
        span = bounds[first : first + n + 1]
        part = body[span[0] : span[-1]]
        again = np.zeros(len(words) + 1, np.int64)
        np.cumsum((words[1:] == words[:-1]) & (row[1:] == row[:-1]), out=again[2:]) if len(words) > 1 else None

        def count(table: np.ndarray) -> np.ndarray:
            total = np.concatenate([[0], np.cumsum(table[part], dtype=np.int64)])
            return np.diff(total[span - span[0]])

        size, n_words = np.diff(span), np.diff(at)
        bins = (
            _share(count(_SYMBOL), size),
            _share(count(_CAPITAL), size),
            _share(np.diff(again[at]), n_words),
            np.minimum(size / np.maximum(n_words, 1), _BINS - 1).astype(np.int64),
            np.minimum(np.log2(n_words + 1), _BINS - 1).astype(np.int64),
        )
        shapes = [WORD_FEATURES + k * _BINS + b for k, b in enumerate(bins)]
        hashed = [row * FEATURES + (h % np.uint64(WORD_FEATURES)).astype(np.int64) for h in (words, *stems)]
        pairs = np.unique(np.concatenate(hashed))
        pairs = np.concatenate([pairs, *(np.arange(n) * FEATURES + s for s in shapes)])
        yield first, n, pairs // FEATURES, pairs % FEATURES
