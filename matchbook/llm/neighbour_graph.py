"""A directed proximity graph over points, built and searched by greedy walks (numpy).

Points are inserted in batches that double.  Each new point walks the graph
built so far towards itself; the points it meets are its candidates, of which
pruning keeps the near ones that lie in different directions.  A search
keeps a beam of the nearest points found and opens them from near to far.
Nearness is the squared distance.
"""

from __future__ import annotations

import numpy as np

#: Neighbours that a point keeps, and how much nearer to a chosen neighbour a dropped one must be (squared).
DEGREE, SLACK = 32, 1.44
#: Points whose walks go on side by side, and places of the beam opened at once.
WALKS, OPENED = 256, 4


def prune(points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, degree: int = DEGREE) -> np.ndarray:
    """For each node up to ``degree`` of its ``candidates`` (-1: none), padded with -1.

    From near to far, a candidate stays unless a neighbour chosen before is
    ``SLACK`` times nearer to it than the node is.
    """
    own, others = points[nodes], points[candidates]
    apart = ((others - own[:, None]) ** 2).sum(2)
    repeated = np.sort(candidates, 1)
    order = np.argsort(candidates, 1, kind="stable")
    bad = np.zeros(candidates.shape, bool)
    np.put_along_axis(bad, order[:, 1:], repeated[:, 1:] == repeated[:, :-1], 1)
    apart[bad | (candidates < 0) | (candidates == nodes[:, None])] = np.inf
    order = np.argsort(apart, 1, kind="stable")
    apart, candidates = np.take_along_axis(apart, order, 1), np.take_along_axis(candidates, order, 1)
    others = np.take_along_axis(others, order[:, :, None], 1)
    length = (others ** 2).sum(2)
    between = length[:, :, None] + length[:, None] - 2 * others @ others.transpose(0, 2, 1)
    stays, count = np.isfinite(apart), np.zeros(len(nodes), np.int64)
    for k in range(candidates.shape[1]):
        stays[:, k] &= count < degree
        count += stays[:, k]
        stays[:, k + 1:] &= ~(stays[:, k, None] & (SLACK * between[:, k, k + 1:] < apart[:, k + 1:]))
    kept = np.full((len(nodes), degree), -1)
    row, column = np.nonzero(stays)
    kept[row, np.arange(len(row)) - np.searchsorted(row, row)] = candidates[row, column]
    return kept


def walk(points: np.ndarray, near: np.ndarray, start: np.ndarray, targets: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """For each target the ``beam`` nearest points found (-1: none) and their squared distances, near ones first.

    ``start`` has the points from which every walk begins, or those of each target in a row of its own.
    """
    found, distance = np.full((len(targets), beam), -1), np.full((len(targets), beam), np.inf, np.float32)
    length = (points ** 2).sum(1)
    for a in range(0, len(targets), WALKS):
        part = targets[a:a + WALKS]
        rows = np.arange(len(part))[:, None]
        seen = np.zeros((len(part), len(points) + 1), bool)
        seen[:, -1] = True
        fresh = np.broadcast_to(start[a:a + WALKS] if start.ndim > 1 else start, (len(part), start.shape[-1]))
        nodes, apart = np.full((len(part), beam), -1), np.full((len(part), beam), np.inf, np.float32)
        opened = np.ones((len(part), beam), bool)
        while True:
            fresh = np.sort(fresh, 1)
            new = ~seen[rows, fresh]
            new[:, 1:] &= fresh[:, 1:] != fresh[:, :-1]
            seen[rows, fresh] = True
            row, column = np.nonzero(new)
            node = fresh[row, column]
            gap = np.full(fresh.shape, np.inf, np.float32)
            gap[row, column] = length[node] - 2 * np.einsum("nd,nd->n", points[node], part[row])
            nodes, apart = np.concatenate([nodes, fresh], 1), np.concatenate([apart, gap], 1)
            opened = np.concatenate([opened, ~new], 1)
            best = np.argpartition(apart, beam - 1, 1)[:, :beam]
            nodes, apart, opened = (np.take_along_axis(x, best, 1) for x in (nodes, apart, opened))
            wait = np.where(opened, np.inf, apart)
            next_ones = np.argpartition(wait, min(OPENED, beam) - 1, 1)[:, :OPENED]
            live = np.isfinite(np.take_along_axis(wait, next_ones, 1))
            busy = live.any(1)
            if not busy.any():
                break
            np.put_along_axis(opened, next_ones, True, 1)
            chosen = np.where(live, np.take_along_axis(nodes, next_ones, 1), -1)
            fresh = np.where(chosen[:, :, None] >= 0, near[chosen], -1).reshape(len(part), -1)
        order = np.argsort(apart, 1, kind="stable")
        known = np.take_along_axis(apart, order, 1)
        found[a:a + WALKS] = np.where(np.isfinite(known), np.take_along_axis(nodes, order, 1), -1)
        distance[a:a + WALKS] = known + (part ** 2).sum(1)[:, None]
    return found, distance


def medoid(points: np.ndarray) -> np.ndarray:
    """The point nearest to the mean."""
    return np.argmin(((points - points.mean(0)) ** 2).sum(1))[None]


def build(points: np.ndarray, degree: int = DEGREE, beam: int = 64, seed: int = 7) -> np.ndarray:
    """The neighbours (points, degree) of each point, padded with -1."""
    near, order = np.full((len(points), degree), -1), np.random.default_rng(seed).permutation(len(points))
    start = medoid(points) if len(points) else np.zeros(0, np.int64)
    order = np.r_[start, order[order != start]] if len(points) else order
    done = min(1, len(points))
    while done < len(points):
        batch = order[done:done + max(1, min(done, 2048))]
        candidates, _ = walk(points, near, start, points[batch], beam)
        near[batch] = prune(points, batch, candidates, degree)
        _link_back(points, near, batch)
        done += len(batch)
    return near


def _link_back(points: np.ndarray, near: np.ndarray, batch: np.ndarray) -> None:
    """Make the new points neighbours of their neighbours, pruning those that then have too many."""
    row, column = np.nonzero(near[batch] >= 0)
    end, begin = near[batch][row, column], batch[row]
    order = np.argsort(end, kind="stable")
    end, begin = end[order], begin[order]
    nodes, first, count = np.unique(end, return_index=True, return_counts=True)
    degree = near.shape[1]
    free = degree - (near[nodes] >= 0).sum(1)
    fits = (count <= free)[np.repeat(np.arange(len(nodes)), count)]
    place = np.arange(len(end)) - np.repeat(first, count) + np.repeat(degree - free, count)
    near[end[fits], place[fits]] = begin[fits]
    crowded = np.flatnonzero(count > free)
    width = 1 << np.ceil(np.log2(np.maximum(count, 1))).astype(np.int64)
    for size in np.unique(width[crowded]):
        group = crowded[width[crowded] == size]
        step = max(1, 2_000_000 // (degree + size) ** 2)
        for some in (group[a:a + step] for a in range(0, len(group), step)):
            offer = first[some, None] + np.arange(size)
            offer = np.where(np.arange(size) < count[some, None], begin[np.minimum(offer, len(begin) - 1)], -1)
            near[nodes[some]] = prune(points, nodes[some], np.concatenate([near[nodes[some]], offer], 1), degree)
