"""Word and shingle hashes of whole Arrow string columns, computed with numpy.

Words are runs of characters other than space and the control characters 9 to 13.  A batch is
hashed at once from its UTF-8 buffer, so no Python object is made for a word.  Hashes have 64 bits
and stand for the words they were made from.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
CHUNK_BYTES = 1 << 19

_BASE = np.uint64(0x9E3779B97F4A7C13)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE = np.random.default_rng(20240101).integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED_BYTE = _BYTE.copy()
_FOLDED_BYTE[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits, one to one."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_1
    x = (x ^ (x >> np.uint64(27))) * _MIX_2
    return x ^ (x >> np.uint64(31))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its rows; nulls are empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    body = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return body[bounds[0] : bounds[-1]] if len(bounds) else body[:0], bounds - bounds[:1]


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64; kept for the next call."""
    if len(_KEPT_POWERS.get(base, ())) < n:
        powers = np.full(max(n, CHUNK_BYTES), base, np.uint64)
        powers[0] = 1
        _KEPT_POWERS[base] = np.multiply.accumulate(powers)
    return _KEPT_POWERS[base][:n]


_KEPT_POWERS: dict[np.uint64, np.ndarray] = {}


def span_hashes(body: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the bytes from each start to before its end."""
    total = np.zeros(len(body) + 1, np.uint64)
    np.cumsum(_BYTE[body] * _powers(_BASE, len(body)), out=total[1:])
    return mix((total[ends] - total[starts]) * _powers(_BASE_INVERSE, len(body))[starts])


def _hash_span(
    body: np.ndarray, bounds: np.ndarray, table: np.ndarray, prefixes: tuple[int, ...]
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    if not len(body):
        none = np.zeros(0, np.uint64)
        return none, np.zeros(len(bounds), np.int64), [none for _ in prefixes]
    inside = ~_SPACE[body]
    edge = np.zeros(len(body) + 1, dtype=bool)
    edge[bounds] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | edge[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    first, last = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    total = np.zeros(len(body) + 1, np.uint64)
    np.cumsum(table[body] * _powers(_BASE, len(body)), out=total[1:])
    shift = _powers(_BASE_INVERSE, len(body))[first]
    cut = [mix((total[np.minimum(last, first + n)] - total[first]) * shift) for n in prefixes]
    return mix((total[last] - total[first]) * shift), np.searchsorted(first, bounds), cut


def word_hashes(
    texts: pa.Array, fold_case: bool = False, prefixes: tuple[int, ...] = ()
) -> Iterator[tuple[int, np.ndarray, np.ndarray, list[np.ndarray]]]:
    """Yield, for runs of whole rows, the first row, all words' hashes, row offsets into them, and stems.

    A run takes rows up to CHUNK_BYTES of text, or one longer row.  With fold_case A-Z count as a-z.
    Stems are the hashes of each word's first bytes, for every length in `prefixes`.
    """
    body, bounds = utf8(texts)
    table = _FOLDED_BYTE if fold_case else _BYTE
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + CHUNK_BYTES, "right")) - 1)
        span = bounds[row : stop + 1]
        yield row, *_hash_span(body[span[0] : span[-1]], span - span[0], table, prefixes)
        row = stop


def shingles(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of the text's runs of `size` words; the whole text is one run if it is shorter."""
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        total = (total + words[k : k + len(total)]) * _BASE
    return mix(total + np.uint64(size))
