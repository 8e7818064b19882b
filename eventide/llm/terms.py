"""Search terms of a text: runs of ASCII letters, digits and characters beyond ASCII, with A-Z as a-z."""

from __future__ import annotations

from collections.abc import Iterator

RUN_BYTES = 4 << 20


def _fold() -> bytes:
    kept = {*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)}
    return bytes(b if b in kept else ord(chr(b).lower()) if ord("A") <= b <= ord("Z") else 0x20 for b in range(256))


_FOLD = _fold()


def terms(text: bytes | None) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text in order, in runs that stay small however long the text is."""
    body, start = (text or b"").translate(_FOLD), 0
    while start < len(body):
        stop = body.find(b" ", start + RUN_BYTES)
        stop = len(body) if stop < 0 else stop
        yield body[start:stop].split()
        start = stop
