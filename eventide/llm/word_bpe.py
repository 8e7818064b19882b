"""BPE encoding and decoding of whole texts, with tree concatenation for long unsplit text.

The vocabulary's own rules split a text into words, and no split rule reaches across white space, so
every run between white space is encoded by itself and kept for when it recurs.  A run that the
rules leave as one long piece is cut into leaves.  The leaves are encoded in parallel, and each pair
of neighbours is joined: a window around the join is encoded again and grows until its outer ids
agree with both sides.  Byte-pair encodings are right exactly when every two neighbouring tokens
are, so the joined ids are those of the whole piece.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache

import numpy as np
from pyspark import Broadcast
from tokenizers import Tokenizer

from eventide.llm.byte_bpe import byte_of_character

KEPT_RUNS = 500_000
LEAF_CHARACTERS = 256
FIRST_WINDOW = 16
#: White space to Python but not to the vocabularies' split rules.
_SEPARATORS = "\x1c\x1d\x1e\x1f"

_CHARACTER_OF_BYTE = {byte: character for character, byte in byte_of_character().items()}

Token = tuple[int, int, int]  # id, first character, character after the last


class TreeBpe:
    """Encodes and decodes with a vocabulary whose decoder joins tokens by spaces."""

    def __init__(self, model: str, leaf: int = LEAF_CHARACTERS):
        self.library = Tokenizer.from_str(model)
        self.library.no_truncation()
        self.library.no_padding()
        self.specials = [t.content for t in self.library.get_added_tokens_decoder().values()]
        self.leaf = leaf
        self.kept: dict[str, tuple[bytes, str]] = {}

    def _tokens(self, piece: str, start: int = 0) -> list[Token]:
        tokens, at = [], start
        for token in self.library.model.tokenize(piece):
            stop = min(at + len(token.value), start + len(piece))  # the last one carries an end-of-word mark
            tokens.append((token.id, at, stop))
            at = stop
        return tokens

    def _join(self, piece: str, left: list[Token], right: list[Token]) -> list[Token]:
        """The tokens of two neighbouring parts of `piece` as one."""
        first, middle, last = left[0][1], right[0][1], right[-1][2]
        width = FIRST_WINDOW
        while True:
            keep = next((k for k in range(len(left) - 1, 0, -1) if left[k][1] <= middle - width), 0)
            start, stop = left[keep][1], min(last, middle + width)
            window = self._tokens(piece[start:stop], start)
            if keep == 0 or window[0] == left[keep]:
                if stop == last:
                    return left[:keep] + window
                # The window's last token may differ as it ends the window, so an earlier one must agree.
                at = {token: k for k, token in enumerate(right)}
                for k in range(len(window) - 2, 0, -1):
                    if window[k] in at and window[k][1] >= middle:
                        return left[:keep] + window[:k] + right[at[window[k]] :]
            if start == first and stop == last:
                return window
            width *= 2

    def encode_unsplit(self, piece: str) -> list[int]:
        """Ids of one piece that the split rules leave whole."""
        if len(piece) <= self.leaf:
            return [t.id for t in self.library.model.tokenize(piece)]
        starts = range(0, len(piece), self.leaf)
        with ThreadPoolExecutor(2) as pool:
            parts = list(pool.map(lambda s: self._tokens(piece[s : s + self.leaf], s), starts))
            while len(parts) > 1:
                odd = parts[len(parts) // 2 * 2 :]
                parts = list(pool.map(lambda pair: self._join(piece, *pair), zip(parts[::2], parts[1::2]))) + odd
        return [token[0] for token in parts[0]]

    def _run(self, run: str) -> tuple[bytes, str]:
        """Ids (little-endian unsigned 32-bit) and decoded text of what stands between white space."""
        letters = run[:-1] if run[-1] in ".," else run
        if len(run) <= self.leaf and letters.isalpha() and max(letters) < "\u0100":
            # Latin letters are one piece, which only has to be lower-cased and written in the vocabulary's alphabet.
            piece = letters.lower().encode().decode("latin-1").translate(_CHARACTER_OF_BYTE)
            ids = [t.id for t in self.library.model.tokenize(piece)]
            if letters != run:
                ids += [t.id for t in self.library.model.tokenize(run[-1])]
        elif len(run) <= self.leaf or any(s in run for s in self.specials):
            ids = self.library.encode(run, add_special_tokens=False).ids
        else:
            pieces = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(run))
            ids = [k for piece, _ in pieces for k in self.encode_unsplit(piece)]
        return np.asarray(ids, "<u4").tobytes(), self.library.decode(ids, skip_special_tokens=False)

    def encode_decode(self, texts: list[str | None]) -> Iterator[tuple[bytes, str]]:
        """For each text (null: empty) its ids and the text decoded from them."""
        for text in texts:
            text = text or ""
            runs = [text] if any(c in text for c in _SEPARATORS) else text.split()
            found = list(map(self.kept.get, runs))
            if None in found:
                if len(self.kept) > KEPT_RUNS:
                    self.kept.clear()
                for k, run in enumerate(runs):
                    if found[k] is None:
                        found[k] = self.kept.get(run) or self._run(run)
                        if len(run) <= self.leaf:
                            self.kept[run] = found[k]
            yield b"".join([ids for ids, _ in found]), " ".join([words for ids, words in found if ids])


@lru_cache(maxsize=1)
def _coder(model: str) -> TreeBpe:
    return TreeBpe(model)


def coder(model: Broadcast) -> TreeBpe:
    """This worker's coder for a broadcast vocabulary; it outlives the task."""
    return _coder(model.value)
