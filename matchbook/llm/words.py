"""Words of text batches and their 64-bit hashes, computed with numpy.

A word is a run of ASCII letters, ASCII digits and non-ASCII characters;
A-Z count as a-z.  In UTF-8 this can be decided byte by byte, so a whole
batch is scanned at once without making a Python string for each word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from matchbook.llm.batches import text_buffers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finaliser of splitmix64)."""
    x = np.atleast_1d(np.asarray(x, np.uint64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
LOWER = np.where(_UPPER, _BYTES + 32, _BYTES).astype(np.uint8)
IS_WORD = (_BYTES >= 128) | ((_BYTES >= 48) & (_BYTES <= 57)) | _UPPER | ((_BYTES >= 97) & (_BYTES <= 122))
_CODE = mix(LOWER.astype(np.uint64) + np.uint64(1))
_BASE = 0x9E3779B97F4A7C15
_GRAM_BASE = np.uint64(0xD6E8FEB86659FD93)
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n of the hash base and of its inverse, modulo 2**64."""
    if len(_powers[0]) <= n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(n + 1, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


@dataclass
class Words:
    """The words of a batch: byte ranges, hashes, and where each row's words begin (rows + 1)."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    def text(self, i: int, n: int) -> bytes:
        """``n`` lower-case words from word ``i`` on, joined by spaces."""
        return b" ".join(LOWER[self.data[a:b]].tobytes() for a, b in zip(self.start[i:i + n], self.end[i:i + n]))


def scan_words(column: pa.Array, ideographs: bool = False) -> Words:
    """All words of a string column; null has none.

    With ``ideographs``, each Chinese character or kana begins a new word.
    """
    data, offsets = text_buffers(column)
    n = len(data)
    inside = IS_WORD[data]
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:n]
    ends[:-1] &= ~inside[1:] | edge[1:n]
    if ideographs:
        wide = (data >= 0xE3) & (data <= 0xE9)
        begins |= wide
        ends[:-1] |= wide[1:] & inside[:-1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    up, down = _powers_to(n)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_CODE[data] * up[:n], out=total[1:])
    return Words(data, start, end, mix((total[end] - total[start]) * down[start]), np.searchsorted(start, offsets))


def span_hashes(hashes: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """One hash for each half-open range of a sequence of hashes."""
    up, down = _powers_to(len(hashes))
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * up[:len(hashes)], out=total[1:])
    return mix((total[last] - total[first]) * down[first])


def gram_hashes(words: Words, n: int) -> np.ndarray:
    """The hash of the ``n`` words from each word on; only meaningful where ``fits`` holds."""
    h = words.hash
    out = np.zeros(len(h), np.uint64)
    for k in range(min(n, len(h))):
        out *= _GRAM_BASE
        out[:len(h) - k] += h[k:]
    return mix(out)


def fits(words: Words, n: int) -> np.ndarray:
    """True for each word from which ``n`` words of the same row follow, itself included."""
    counts = np.diff(words.first)
    last = np.repeat(words.first[1:], counts)
    return np.arange(len(words.hash)) + n <= last
