"""Weighted minwise signatures of multisets of word sequences, after BagMinHash (Ertl, 2018).

Every element owns random points in time, spread over the signature's places
and over a weight axis.  The axis is cut into cells whose widths double; a
cell's points arrive as a Poisson process with the cell's width as its rate.  A
multiset sees the points below its count of the element, and each place keeps
the earliest.  Two multisets agree at a place with the probability of their
weighted Jaccard similarity.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from matchbook.llm.words import fits, gram_hashes, mix, scan_words

#: Words in a sequence; bands of a signature and the places in each.
SHINGLE, BANDS, DEPTH = 5, 36, 7
PLACES = BANDS * DEPTH
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles(column: pa.Array, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every sequence of ``size`` words; a shorter text is one sequence, if it has words."""
    words = scan_words(column)
    counts = np.diff(words.first)
    at = np.flatnonzero(fits(words, size))
    rows = np.searchsorted(words.first, at, "right") - 1
    hashes = gram_hashes(words, size)[at]
    short = np.flatnonzero((counts > 0) & (counts < size))
    for n in np.unique(counts[short]):
        those = short[counts[short] == n]
        rows = np.r_[rows, those]
        hashes = np.r_[hashes, gram_hashes(words, int(n))[words.first[those]]]
    return rows, hashes


def count_equal(rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each different (row, hash) with its count, sorted."""
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    new = np.flatnonzero(np.r_[True, (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])][:len(rows)])
    return rows[new], hashes[new], np.diff(np.r_[new, len(rows)])


def bag_signatures(rows: np.ndarray, hashes: np.ndarray, counts: np.ndarray, n_rows: int,
                   places: int = PLACES) -> np.ndarray:
    """Signatures (rows, places) of multisets; rows without elements stay infinite."""
    signature = np.full((n_rows, places), np.inf)
    weight = np.bincount(rows, counts, n_rows)
    until = places * (np.log(places) + 3) / np.maximum(weight, 1)
    todo = weight > 0
    while todo.any():
        pick = todo[rows]
        _earliest_points(rows[pick], hashes[pick], counts[pick], until, signature)
        todo &= ~np.isfinite(signature).all(1)
        until *= 2
    return signature


def _earliest_points(rows: np.ndarray, hashes: np.ndarray, counts: np.ndarray, until: np.ndarray,
                     signature: np.ndarray) -> None:
    """Lower ``signature`` to the earliest points that come before ``until``."""
    places, low = signature.shape[1], 0
    flat = signature.reshape(-1)
    while len(rows):
        width = max(1, low)
        stream, row, count = mix(hashes ^ mix(np.uint64(low))), rows, counts
        time, drawn, block = np.zeros(len(row)), 0, 4
        while len(row):
            draws = mix(stream[:, None] + np.arange(drawn + 1, drawn + block + 1, dtype=np.uint64) * _STEP)
            waits = -np.log(((draws >> np.uint64(11)) + 1.0) * 2.0 ** -53) / width
            waits[:, 0] += time
            times = np.cumsum(waits, axis=1)
            where = mix(draws)
            seen = times < until[row][:, None]
            if width > 1:
                seen &= low + (where & np.uint64(width - 1)).astype(np.int64) < count[:, None]
            place = ((where >> np.uint64(32)) * np.uint64(places)) >> np.uint64(32)
            np.minimum.at(flat, (row[:, None] * places + place.astype(np.int64))[seen], times[seen])
            on = times[:, -1] < until[row]
            stream, row, count, time = stream[on], row[on], count[on], times[on, -1]
            drawn, block = drawn + block, min(64, 2 * block)
        low = max(1, 2 * low)
        more = counts > low
        rows, hashes, counts = rows[more], hashes[more], counts[more]


def describe(column: pa.Array) -> list[pa.Array]:
    """For each text: two sums that identify its multiset, its band hashes, a byte for each place, and the multiset."""
    found, n = shingles(column), len(column)
    rows, hashes, counts = count_equal(*found)
    sums = []
    for seed in (0, 1):
        total = np.zeros(n, np.uint64)
        np.add.at(total, rows, mix(hashes ^ mix(counts * 2 + seed)))
        sums.append(pa.array(total.view(np.int64), mask=np.bincount(rows, minlength=n) == 0))
    points = mix(bag_signatures(rows, hashes, counts, n).view(np.uint64))
    bands = points.reshape(n, BANDS, DEPTH)
    hashed = np.zeros((n, BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
    for k in range(DEPTH):
        hashed = mix(hashed * _STEP + bands[:, :, k])
    ends = pa.array(np.arange(0, (n + 1) * BANDS, BANDS, dtype=np.int32))
    sketch = (points & np.uint64(255)).astype(np.uint8)
    return [*sums, pa.ListArray.from_arrays(ends, pa.array(hashed.view(np.int64).reshape(-1))),
            pa.array([s.tobytes() for s in sketch], pa.binary()), _pack_bags(*found, n)]


def _pack_bags(rows: np.ndarray, hashes: np.ndarray, n: int) -> pa.Array:
    """Each of ``n`` texts' sequences as sorted 32-bit hashes, repeated ones as often as they occur."""
    short = (hashes >> np.uint64(32)).astype("<u4")
    order = np.lexsort((short, rows))
    cuts = np.searchsorted(rows[order], np.arange(1, n))
    return pa.array([x.tobytes() for x in np.split(short[order], cuts)][:n], pa.binary())


def list_elements(bags: pa.Array) -> list[pa.Array]:
    """The elements of packed multisets, made different by counting equal ones."""
    lists = [number_equal(x).view(np.int64) if len(x) else np.zeros(0, np.int64)
             for x in (np.frombuffer(b, "<u4") for b in bags.to_pylist())]
    ends = np.r_[0, np.cumsum([len(x) for x in lists])].astype(np.int32)
    return [pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*lists, np.zeros(0, np.int64)])))]


def bag_similarity(a: bytes, b: bytes) -> float:
    """Weighted Jaccard similarity of two packed multisets."""
    x, y = np.frombuffer(a, "<u4"), np.frombuffer(b, "<u4")
    if not len(x) or not len(y):
        return 0.0
    both = np.sort(np.concatenate([number_equal(x), number_equal(y)]))
    shared = int((both[1:] == both[:-1]).sum())
    return shared / (len(x) + len(y) - shared)


def number_equal(x: np.ndarray) -> np.ndarray:
    """Sorted hashes made different by counting equal ones."""
    new = np.r_[True, x[1:] != x[:-1]]
    start = np.maximum.accumulate(np.where(new, np.arange(len(x)), 0))
    return (x.astype(np.uint64) << np.uint64(32)) + (np.arange(len(x)) - start).astype(np.uint64)
