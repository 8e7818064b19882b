"""Packing of token pieces into as few fixed-length sequences as possible.

Pieces are first placed best fit, longest first.  A local search then moves pieces between sequences
that aren't full: one piece alone, one against one, or two against one, always so that the fuller
sequence gets fuller.  The sum of squared fills grows with each step, and emptied sequences go.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.stored import stored

GROUP_PIECES = 1 << 16
PATIENCE = 64


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Place pieces longest first, each into the fullest sequence that has room."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms = 0  # bit r: a sequence with room r exists
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        fitting = open_rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            bin_ = by_room[room].pop()
            if not by_room[room]:
                open_rooms ^= 1 << room
            bins[bin_].append(piece)
        else:
            room, bin_ = capacity, len(bins)
            bins.append([piece])
        left = room - length
        if not by_room[left]:
            open_rooms |= 1 << left
        by_room[left].append(bin_)
    return bins


def _gain(giver: list[int], taker: list[int], room: int, lengths: list[int]) -> tuple[tuple[int, ...], tuple[int, ...]] | None:
    """The exchange that fills `taker` most: pieces of `giver` for at most one piece of `taker`."""
    best, choice = 0, None
    ordered = sorted((lengths[p], p) for p in giver)
    for out in (None, *taker):
        limit = room + (lengths[out] if out is not None else 0)
        floor = limit - room
        at = bisect_left(ordered, (limit + 1,)) - 1
        if at >= 0 and ordered[at][0] - floor > best:
            best, choice = ordered[at][0] - floor, ((ordered[at][1],), () if out is None else (out,))
        low, high = 0, len(ordered) - 1
        while out is not None and low < high and best < room:  # two for one
            both = ordered[low][0] + ordered[high][0]
            if both > limit:
                high -= 1
            else:
                if both - floor > best:
                    best, choice = both - floor, ((ordered[low][1], ordered[high][1]), (out,))
                low += 1
        if best == room:
            break
    return choice


def improve(bins: list[list[int]], lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Local search that empties one sequence after another, the emptiest first.

    It ends when the room left over is less than a sequence, or after
    PATIENCE sequences that couldn't be emptied.
    """
    size = lengths.tolist()
    fill = [sum(size[p] for p in b) for b in bins]
    slack = sorted((k for k in range(len(bins)) if fill[k] < capacity), key=lambda k: fill[k])
    spare = sum(capacity - fill[k] for k in slack)
    stuck = 0
    while spare >= capacity and stuck < PATIENCE and slack:
        giver = slack.pop(0)
        moving = True
        while moving and bins[giver]:
            moving = False
            for taker in slack:
                if fill[taker] == capacity or fill[taker] < fill[giver]:
                    continue
                exchange = _gain(bins[giver], bins[taker], capacity - fill[taker], size)
                if exchange is None:
                    continue
                given, taken = exchange
                bins[giver] = [p for p in bins[giver] if p not in given] + list(taken)
                bins[taker] = [p for p in bins[taker] if p not in taken] + list(given)
                moved = sum(size[p] for p in given) - sum(size[p] for p in taken)
                fill[giver] -= moved
                fill[taker] += moved
                moving = True
                if not bins[giver]:
                    break
        if bins[giver]:
            stuck += 1
            spare -= capacity - fill[giver]
        else:
            spare -= capacity
        slack = [k for k in slack if fill[k] < capacity]
    return [b for b in bins if b]


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add sequence_id and offset to every row of `pieces`, whose `length` is at most `capacity`.

    Rows are dealt evenly over groups of about GROUP_PIECES, each packed by one task; a group leaves
    at most a few sequences unfilled.  Offsets follow each other without gaps from 0.  Lengths of
    null or 0 take no room.
    """
    table = stored(pieces, "pieces")
    groups = max(1, round(table.count() / GROUP_PIECES))
    schema = table.schema.add("sequence_id", "long").add("offset", "long")

    def pack(group: pa.Table) -> pa.Table:
        number = group["_group"][0].as_py()
        lengths = np.asarray(group["length"].fill_null(0).combine_chunks(), np.int64)
        sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        for k, members in enumerate(improve(best_fit(lengths, capacity), lengths, capacity)):
            sequence[members] = (number << 32) + k
            offset[members] = np.cumsum([0, *lengths[members[:-1]]])
        kept = group.drop_columns(["_group"])
        return kept.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    dealt = table.withColumn("_group", F.monotonically_increasing_id() % groups)
    return dealt.groupBy("_group").applyInArrow(pack, schema)


def cut_pieces(n: int, capacity: int) -> Iterator[tuple[int, int]]:
    """Starts and lengths of a document's pieces: all full but the first."""
    start, stop = 0, n % capacity or min(n, capacity)
    while True:
        yield start, stop - start
        if stop >= n:
            return
        start, stop = stop, stop + capacity
