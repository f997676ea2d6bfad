"""A flat proximity graph over unit vectors, and range search in it (numpy)."""

from __future__ import annotations

import numpy as np

#: Nearest vectors considered as neighbours, how much nearer to a chosen neighbour a dropped one must be, beam width.
CANDIDATES, SLACK, BEAM = 48, 1.2, 24


def robust_prune(vectors: np.ndarray, near: np.ndarray) -> np.ndarray:
    """Which candidates stay neighbours: from near to far, each one that no chosen neighbour stands in for.

    ``near`` (vector, candidate, dimension) is sorted from near to far.  A
    neighbour stands in for the candidates that are ``SLACK`` times nearer to
    it than to the vector itself.
    """
    apart = np.maximum(0, 2 - 2 * np.einsum("nd,ncd->nc", vectors, near))
    between = np.maximum(0, 2 - 2 * near @ near.transpose(0, 2, 1))
    chosen = np.ones(apart.shape, bool)
    for k in range(apart.shape[1] - 1):
        covered = SLACK ** 2 * between[:, k, k + 1:] <= apart[:, k + 1:]
        chosen[:, k + 1:] &= ~(chosen[:, k, None] & covered)
    return chosen


def build_graph(vectors: np.ndarray) -> np.ndarray:
    """Links (2, n) between the rows of ``vectors``, each in both directions."""
    n, links = len(vectors), [np.zeros((2, 0), np.int64)]
    width = min(CANDIDATES, n - 1)
    for a in range(0, n if width > 0 else 0, 256):
        part = np.arange(a, min(n, a + 256))
        likeness = vectors[part] @ vectors.T
        likeness[np.arange(len(part)), part] = -2
        top = np.argpartition(-likeness, width - 1, axis=1)[:, :width]
        top = np.take_along_axis(top, np.argsort(-np.take_along_axis(likeness, top, 1), 1, kind="stable"), 1)
        rows, columns = np.nonzero(robust_prune(vectors[part], vectors[top]))
        links.append(np.stack([part[rows], top[rows, columns]]))
    one_way = np.concatenate(links, 1)
    return np.unique(np.concatenate([one_way, one_way[::-1]], 1), axis=1)


def find_medoids(vectors: np.ndarray, count: int = 8) -> np.ndarray:
    """Rows to begin searches from: the one nearest to the mean, then those farthest from all before."""
    chosen = [int(np.argmax(vectors @ vectors.mean(0)))]
    nearest = vectors @ vectors[chosen[0]]
    while len(chosen) < min(count, len(vectors)):
        chosen.append(int(np.argmin(nearest)))
        nearest = np.maximum(nearest, vectors @ vectors[chosen[-1]])
    return np.unique(chosen)


def lowest_linked(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` nodes the lowest one that the links (a, b) connect it with."""
    root = np.arange(n)
    while True:
        low = root.copy()
        np.minimum.at(low, a, root[b])
        np.minimum.at(low, b, root[a])
        low = low[low]
        if (low == root).all():
            return root
        root = low


def _nearest(beam: np.ndarray, value: np.ndarray, query: np.ndarray, node: np.ndarray, likeness: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ``BEAM`` nearest vectors of each query, from those in its beam and new (query, node) pairs sorted by query."""
    sizes = np.bincount(query, minlength=len(beam))
    column = beam.shape[1] + np.arange(len(query)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    grown = ((0, 0), (0, sizes.max()))
    beam, value = np.pad(beam, grown), np.pad(value, grown, constant_values=-np.inf)
    beam[query, column], value[query, column] = node, likeness
    if beam.shape[1] <= BEAM:
        return beam, value
    best = np.argpartition(-value, BEAM - 1, axis=1)[:, :BEAM]
    return np.take_along_axis(beam, best, 1), np.take_along_axis(value, best, 1)


def search_range(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, least: float, known: np.ndarray,
                 batch: int = 256) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, vector) with a cosine of ``least`` or more that the graph leads to.

    Each query walks greedily towards its nearest vectors, from the medoids,
    from one vector of every connected part of the graph, and from those that
    ``known`` (2, n) pairs it with.
    From there the search widens through every neighbour in or just outside
    the range until it finds no new one.
    """
    order = np.argsort(links[0], kind="stable")
    targets, begin = links[1][order], np.searchsorted(links[0][order], np.arange(len(vectors) + 1))
    known = known[:, np.argsort(known[0], kind="stable")]
    medoids, outer = np.union1d(find_medoids(vectors), lowest_linked(*links, len(vectors))), 1 - 1.7 * (1 - least)
    found = [np.zeros((2, 0), np.int64)]

    def step(query: np.ndarray, node: np.ndarray, part: np.ndarray, likeness: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Visit the unseen neighbours of (query, node) pairs; returns the new pairs."""
        sizes = begin[node + 1] - begin[node]
        at = np.repeat(begin[node] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        query, node = np.repeat(query, sizes), targets[at]
        new = np.isneginf(likeness[query, node])
        query, node = np.divmod(np.unique(query[new] * len(vectors) + node[new]), len(vectors))
        for a in range(0, len(query), 1 << 15):
            q, v = query[a:a + (1 << 15)], node[a:a + (1 << 15)]
            likeness[q, v] = np.einsum("nd,nd->n", part[q], vectors[v])
        return query, node

    for a in range(0, len(queries), batch):
        part = queries[a:a + batch]
        likeness = np.full((len(part), len(vectors)), -np.inf, np.float32)
        likeness[:, medoids] = part @ vectors[medoids].T
        query, node = known[:, slice(*np.searchsorted(known[0], [a, a + batch]))]
        likeness[query - a, node] = np.einsum("nd,nd->n", queries[query], vectors[node])
        done = np.zeros(likeness.shape, bool)
        rows = np.arange(len(part))
        query, node = np.nonzero(~np.isneginf(likeness))
        beam, value = np.zeros((len(part), 0), np.int64), np.zeros((len(part), 0), np.float32)
        while True:
            beam, value = _nearest(beam, value, query, node, likeness[query, node])
            ahead = np.where(done[rows[:, None], beam], -np.inf, value)
            query, place = np.nonzero(ahead >= np.sort(ahead, axis=1)[:, -min(4, ahead.shape[1]), None])
            live = ~np.isneginf(ahead[query, place])
            query, node = query[live], beam[query[live], place[live]]
            if not len(query):
                break
            done[query, node] = True
            query, node = step(query, node, part, likeness)
        query, node = np.nonzero((likeness >= outer) & ~done)
        while len(query):
            query, node = step(query, node, part, likeness)
            near = likeness[query, node] >= outer
            query, node = query[near], node[near]
        query, node = np.nonzero(likeness >= least - 1e-4)
        found.append(np.stack([rows[query] + a, node]))
    query, node = np.concatenate(found, 1)
    return query, node
