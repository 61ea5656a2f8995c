"""Hashed word shingles of whole texts, with numpy over blocks of bytes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

WIDTH = 5
BLOCK_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_BLANK = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits (splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_BYTE[65:91] = _BYTE[97:123]  # A-Z hash like a-z
_PLACE = mix(np.arange(1001, 1001 + WIDTH, dtype=np.uint64))


class Shingler:
    """Turns texts into sorted arrays of distinct 64-bit shingle hashes.

    Words are runs of bytes other than space and 0x09-0x0D, with A-Z
    lower-cased.  A text of fewer than five words has its whole word sequence
    as its one shingle; a text without words has none.
    """

    def __init__(self):
        self._up = self._down = np.zeros(0, np.uint64)

    def _word_hashes(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of each word of ``data``, a polynomial in the word's bytes."""
        if len(data) > len(self._up):
            self._up, self._down = _powers(_BASE, len(data) + 1), _powers(_INVERSE, len(data) + 1)
        inside = np.r_[False, ~_BLANK[data], False]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        sums = np.r_[np.uint64(0), np.cumsum(_BYTE[data] * self._up[:len(data)], dtype=np.uint64)]
        return starts, mix((sums[ends] - sums[starts]) * self._down[starts])

    def _shingles(self, words: np.ndarray) -> np.ndarray:
        if len(words) == 0:
            return words
        if len(words) < WIDTH:
            return mix(np.sum(words * _PLACE[:len(words)], dtype=np.uint64, keepdims=True) + np.uint64(len(words)))
        n = len(words) - WIDTH + 1
        total = words[:n] * _PLACE[0]
        for j in range(1, WIDTH):
            total += words[j:n + j] * _PLACE[j]
        total = np.sort(mix(total))
        return total[np.r_[True, total[1:] != total[:-1]]]

    def _long(self, text: bytes) -> np.ndarray:
        """Shingles of one text that is longer than a block."""
        parts, at = [], 0
        while at < len(text):
            end = at + BLOCK_BYTES
            while end < len(text) and not _BLANK[text[end]]:
                end += 1
            parts.append(self._word_hashes(np.frombuffer(text, np.uint8, min(end, len(text)) - at, at))[1])
            at = end
        return self._shingles(np.concatenate(parts))

    def sets(self, texts: Iterable[bytes | None]) -> Iterator[np.ndarray]:
        """One sorted array per text, in order."""
        held, size = [], 0
        for text in texts:
            text = text or b""
            if len(text) > BLOCK_BYTES:
                yield from self._block(held)
                held, size = [], 0
                yield self._long(text)
                continue
            held.append(text)
            size += len(text) + 1
            if size > BLOCK_BYTES:
                yield from self._block(held)
                held, size = [], 0
        yield from self._block(held)

    def _block(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        if not texts:
            return
        starts, words = self._word_hashes(np.frombuffer(b" ".join(texts) + b" ", np.uint8))
        ends = np.cumsum([len(t) + 1 for t in texts])
        at = 0
        for to in np.searchsorted(starts, ends):
            yield self._shingles(words[at:to])
            at = to
