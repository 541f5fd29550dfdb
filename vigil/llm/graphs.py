"""Neighbour graphs over unit vectors, built and searched many points at a time.

A graph is one flat array: row ``i`` lists the neighbours of vector ``i``, -1
where there are fewer. Nearness is the dot product.
"""

from __future__ import annotations

import numpy as np

BATCH = 512


def search(vectors: np.ndarray, graph: np.ndarray, queries: np.ndarray, entry: np.ndarray, width: int
           ) -> tuple[np.ndarray, np.ndarray]:
    """Greedy search for each query from its entry: the ``width`` nearest seen (-1: none) and their nearness."""
    n, rows = len(queries), np.arange(len(queries))
    found, near = np.full((n, width), -1), np.full((n, width), -np.inf, np.float32)
    found[:, 0], near[:, 0] = entry, np.einsum("qd,qd->q", vectors[entry], queries)
    fresh, seen = np.zeros((n, width), bool), np.zeros((n, len(vectors) + 1), bool)
    fresh[:, 0], seen[rows, entry], seen[:, -1] = True, True, True
    while len(live := np.flatnonzero(fresh.any(1))):
        best = np.where(fresh[live], near[live], -np.inf).argmax(1)
        fresh[live, best] = False
        new = graph[found[live, best]]
        score = np.einsum("qnd,qd->qn", vectors[new], queries[live])
        score[seen[live[:, None], new]] = -np.inf
        seen[live[:, None], new] = True
        every = np.concatenate([near[live], score], 1)
        keep = np.argpartition(-every, width - 1, 1)[:, :width]
        near[live] = np.take_along_axis(every, keep, 1)
        found[live] = np.take_along_axis(np.concatenate([found[live], new], 1), keep, 1)
        fresh[live] = np.take_along_axis(np.concatenate([fresh[live], score > -np.inf], 1), keep, 1)
    order = np.argsort(-near, 1, kind="stable")
    near = np.take_along_axis(near, order, 1)
    return np.where(near > -np.inf, np.take_along_axis(found, order, 1), -1), near


def prune(vectors: np.ndarray, own: np.ndarray, candidates: np.ndarray, degree: int, alpha: float) -> np.ndarray:
    """Per point, up to ``degree`` near candidates that point in different directions.

    A candidate is passed over if a chosen one is ``alpha`` times nearer to it
    than the point is. Places left over go to the nearest of those.
    """
    out = np.full((len(own), degree), -1)
    for i in range(0, len(own), 512):
        point, some = own[i:i + 512], np.sort(candidates[i:i + 512], 1)
        some[:, 1:][some[:, 1:] == some[:, :-1]] = -1
        some[some == point[:, None]] = -1
        far = np.where(some < 0, np.inf, 1 - np.einsum("pcd,pd->pc", vectors[some], vectors[point]))
        order = np.argsort(far, 1, kind="stable")[:, :2 * degree + 8]
        some, far = np.take_along_axis(some, order, 1), np.take_along_axis(far, order, 1)
        between = 1 - vectors[some] @ vectors[some].transpose(0, 2, 1)
        rows, open_, chosen = np.arange(len(point)), far < np.inf, np.zeros(some.shape, bool)
        for _ in range(degree):
            pick = open_.argmax(1)
            live = open_[rows, pick]
            if not live.any():
                break
            chosen[rows[live], pick[live]] = True
            open_ &= ~(live[:, None] & (alpha * between[rows, pick] <= far))
            open_[rows, pick] = False
        rank = np.argsort(np.where(chosen, 0, np.where(far < np.inf, 1, 2)), 1, kind="stable")[:, :degree]
        out[i:i + 512, :rank.shape[1]] = np.take_along_axis(some, rank, 1)
    return out


def build(vectors: np.ndarray, degree: int, width: int, alpha: float, entries: np.ndarray | None = None) -> np.ndarray:
    """Graph over all vectors, inserted in their order; each search starts at the point's entry, or at 0."""
    graph = np.full((len(vectors), degree), -1)
    done = 1
    while done < len(vectors):
        new = np.arange(done, min(len(vectors), done + min(BATCH, done)))
        start = np.zeros(len(new), np.int64) if entries is None else np.where(entries[new] < done, entries[new], 0)
        found, _ = search(vectors, graph, vectors[new], start, min(width, done))
        inner = vectors[new] @ vectors[new].T
        np.fill_diagonal(inner, -np.inf)
        close = np.argsort(-inner, 1)[:, :min(degree, len(new) - 1)]
        graph[new] = prune(vectors, new, np.concatenate([found, new[close]], 1), degree, alpha)
        source, target = np.repeat(new, degree), graph[new].ravel()
        order = np.argsort(target, kind="stable")
        source, target = source[order][target[order] >= 0], target[order][target[order] >= 0]
        hit, first, count = np.unique(target, return_index=True, return_counts=True)
        back = np.full((len(hit), min(int(count.max(initial=0)), 4 * degree)), -1)
        rank = np.arange(len(target)) - np.repeat(first, count)
        fits = rank < back.shape[1]
        back[np.repeat(np.arange(len(hit)), count)[fits], rank[fits]] = source[fits]
        graph[hit] = prune(vectors, hit, np.concatenate([graph[hit], back], 1), degree, alpha)
        done = int(new[-1]) + 1
    return graph


def unit(vectors: np.ndarray) -> np.ndarray:
    exact = vectors.astype(np.float64)
    exact = exact / np.abs(exact).max(1, keepdims=True)
    return (exact / np.linalg.norm(exact, axis=1, keepdims=True))


def within(vectors: np.ndarray, graph: np.ndarray, queries: np.ndarray, own: np.ndarray, entry: int, width: int,
           least: float) -> tuple[np.ndarray, np.ndarray]:
    """(query, vector) pairs at least ``least`` near: a greedy search that goes on from every such vector it meets.

    ``own`` is each query's place in the graph, or -1; the search also goes on from there.
    """
    found, near = search(vectors, graph, queries, np.full(len(queries), entry), width)
    query, rank = np.nonzero(near >= least)
    vector, size = found[query, rank], len(vectors)
    placed = np.flatnonzero(own >= 0)
    start = np.unique(np.concatenate([query * size + vector, placed * size + own[placed]]))
    query, vector = start // size, start % size
    seen = np.zeros(len(queries) * size, bool)
    seen[query * size + vector] = True
    pairs, fresh = [(query, vector)], (query, vector)
    while len(fresh[0]):
        step, following = 1 << 16, []
        for i in range(0, len(fresh[0]), step):
            new = graph[fresh[1][i:i + step]]
            at = np.unique((fresh[0][i:i + step, None] * size + new)[new >= 0])
            at = at[~seen[at]]
            seen[at] = True
            near = np.einsum("pd,pd->p", queries[at // size], vectors[at % size])
            following.append(at[near >= least])
        at = np.concatenate(following)
        fresh = at // size, at % size
        pairs.append(fresh)
    return np.concatenate([q for q, _ in pairs]), np.concatenate([v for _, v in pairs])
