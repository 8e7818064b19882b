"""Simple-8b: ids packed into 64-bit words whose top four bits tell how many they hold.

A selector s packs COUNTS[s] ids of 60 // COUNTS[s] bits each; an id of more than 60 bits takes the
escape selector and the word after it.  Ids are cut into blocks, and the number of words before
each block is kept, so all blocks are packed and unpacked side by side.
"""

from __future__ import annotations

import numpy as np

COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1], np.int64)
WIDTHS = 60 // COUNTS
ESCAPE = len(COUNTS)
BLOCK_IDS = 1024
_ROW = BLOCK_IDS + 60  # a block with room for what its last word holds beyond it

_BITS_16 = np.array([k.bit_length() for k in range(1 << 16)], np.uint8)


def _bit_lengths(ids: np.ndarray) -> np.ndarray:
    if not len(ids) or int(ids.max()) < 1 << 16:
        return _BITS_16[ids]
    bits = _BITS_16[ids & np.uint64(0xFFFF)]
    for shift in (16, 32, 48):
        high = _BITS_16[(ids >> np.uint64(shift)) & np.uint64(0xFFFF)]
        bits = np.where(high > 0, high + np.uint8(shift), bits)
    return bits


def _selectors(ids: np.ndarray) -> np.ndarray:
    """For a word that starts at each id, the selector that packs the most ids."""
    widest = np.concatenate([_bit_lengths(ids), np.zeros(60, np.uint8)])  # over the ids at i .. i + reach - 1
    best = np.full(len(ids), ESCAPE, np.uint8)
    reach = 1
    for selector in range(ESCAPE - 1, -1, -1):
        while reach < COUNTS[selector]:
            step = min(reach, int(COUNTS[selector]) - reach)
            widest = np.maximum(widest[:-step], widest[step:])
            widest = np.concatenate([widest, np.zeros(step, np.uint8)])
            reach += step
        np.putmask(best, widest[: len(ids)] <= WIDTHS[selector], selector)
    return best


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pack ids (unsigned integers) into words; also return the number of words before each block."""
    n = len(ids)
    blocks = -(-n // BLOCK_IDS)
    rows = np.zeros((blocks, _ROW), ids.dtype)
    rows[: n // BLOCK_IDS, :BLOCK_IDS] = ids[: n // BLOCK_IDS * BLOCK_IDS].reshape(-1, BLOCK_IDS)
    if n % BLOCK_IDS:
        rows[-1, : n % BLOCK_IDS] = ids[n // BLOCK_IDS * BLOCK_IDS :]
    padded = rows.ravel()
    best = _selectors(padded)
    taken = np.append(COUNTS, 1)
    cursor = np.arange(blocks) * _ROW
    ends = cursor + np.minimum(BLOCK_IDS, n - np.arange(blocks) * BLOCK_IDS)
    begins = np.zeros(len(padded), bool)
    while len(cursor):
        begins[cursor] = True
        cursor = cursor + taken[best[cursor]]
        going = cursor < ends
        cursor, ends = cursor[going], ends[going]
    start = np.flatnonzero(begins)
    selector = best[start]
    size = 1 + (selector == ESCAPE)
    place = np.cumsum(size) - size
    words = np.zeros(int(size.sum()), np.uint64)
    for s in np.unique(selector):
        mine = np.flatnonzero(selector == s)
        first, word = start[mine], np.full(len(mine), int(s) << 60, np.uint64)
        if s == ESCAPE:
            words[place[mine] + 1] = padded[first]
        else:
            for k in range(COUNTS[s]):
                word |= padded[first + k].astype(np.uint64) << np.uint64(k * WIDTHS[s])
        words[place[mine]] = word
    before = place[np.searchsorted(start, np.arange(blocks) * _ROW)]
    return words, before.astype(np.uint32)


def unpack(words: np.ndarray, before: np.ndarray, n: int) -> np.ndarray:
    """The n ids that `pack` put into words."""
    rows = np.zeros((len(before), _ROW), np.uint64)
    padded = rows.ravel()
    selector = (words >> np.uint64(60)).astype(np.uint8)
    raw = -1
    for at in np.flatnonzero(selector == ESCAPE).tolist():  # the word after an escape may look like one itself
        if at != raw:
            raw = at + 1
            selector[raw] = ESCAPE + 1
    taken = np.append(COUNTS, [1, 0])[selector]
    position = np.cumsum(taken) - taken
    # Within a block words follow each other; each block starts at its own row.
    position += np.repeat(np.arange(len(before)) * _ROW - position[before], np.diff(before, append=len(words)))
    for s in np.unique(selector):
        mine = np.flatnonzero(selector == s)
        first = position[mine]
        if s < ESCAPE:
            word, mask = words[mine], np.uint64((1 << int(WIDTHS[s])) - 1)
            for k in range(COUNTS[s]):
                padded[first + k] = (word >> np.uint64(k * WIDTHS[s])) & mask
        elif s == ESCAPE:
            padded[first] = words[mine + 1]
    return rows[:, :BLOCK_IDS].ravel()[:n]
