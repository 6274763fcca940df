"""A hierarchical navigable small-world graph over one shard of vectors, searched for many queries at once.

Each level is a graph over a random quarter of the level below it. A search walks
down from the top: on every level it keeps a beam of the nearest vectors seen,
opens the nearest one not yet opened, and adds its neighbours. All queries take
each step together, so a step is a few array operations.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

NEAR, FAR = 12, 12  # links to near vectors, and links back from vectors that chose this one
_BUILD_BEAM = 24
_TOP = 128  # vectors of the top level, which is searched in full
_ROWS = 2048


@dataclass
class Graph:
    """Unit vectors in search order and, from the bottom up, the neighbours of each level's first vectors (-1: none)."""
    units: np.ndarray
    levels: list[np.ndarray]


def _search(graph: Graph, levels: list[np.ndarray], queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """(ids, cosines) of the ``beam`` nearest vectors found for each query, nearest first; id -1 where there are fewer."""
    parts = [_search_rows(graph, levels, queries[at:at + _ROWS], beam) for at in range(0, len(queries), _ROWS)]
    return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])


def _search_rows(graph: Graph, levels: list[np.ndarray], queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    top = min(_TOP, len(levels[-1]))
    near = queries @ graph.units[:top].T
    width = min(top, 4)
    ids = np.argpartition(-near, width - 1, axis=1)[:, :width]
    sims = np.take_along_axis(near, ids, axis=1)
    for height in range(len(levels) - 1, -1, -1):
        ids, sims = _walk(graph.units, levels[height], queries, ids, sims, beam if height == 0 else 4)
    order = np.argsort(-sims, axis=1, kind="stable")
    return np.take_along_axis(ids, order, axis=1), np.take_along_axis(sims, order, axis=1)


def _walk(units: np.ndarray, links: np.ndarray, queries: np.ndarray, ids: np.ndarray, sims: np.ndarray,
          beam: int) -> tuple[np.ndarray, np.ndarray]:
    count = len(queries)
    pad = max(0, beam - ids.shape[1])
    ids = np.pad(ids, ((0, 0), (0, pad)), constant_values=-1)
    sims = np.pad(sims, ((0, 0), (0, pad)), constant_values=-np.inf)
    opened = ids < 0
    live = np.arange(count)
    while len(live):
        waiting = np.where(opened[live], -np.inf, sims[live])
        best = waiting.argmax(axis=1)
        more = waiting[np.arange(len(live)), best] > -np.inf
        live, best = live[more], best[more]
        if not len(live):
            break
        opened[live, best] = True
        near = links[ids[live, best]]
        known = (near[:, :, None] == ids[live][:, None, :]).any(axis=2) | (near < 0)
        cosines = np.einsum("qnd,qd->qn", units[near], queries[live])
        cosines[known] = -np.inf
        both_ids, both = np.c_[ids[live], near], np.c_[sims[live], cosines]
        both_opened = np.c_[opened[live], known]
        keep = np.argpartition(-both, ids.shape[1] - 1, axis=1)[:, :ids.shape[1]]
        ids[live] = np.take_along_axis(both_ids, keep, axis=1)
        sims[live] = np.take_along_axis(both, keep, axis=1)
        opened[live] = np.take_along_axis(both_opened, keep, axis=1)
        ids[live] = np.where(np.isneginf(sims[live]), -1, ids[live])
    return ids, sims


def _spread(units: np.ndarray, ids: np.ndarray, sims: np.ndarray) -> np.ndarray:
    """NEAR links of each row: nearest first, those nearer to an already chosen link than to the row only as a fill."""
    among = np.einsum("nid,njd->nij", units[ids], units[ids])
    chosen = np.zeros(ids.shape, dtype=bool)
    for k in range(ids.shape[1]):
        hidden = ((among[:, k] > sims[:, k, None]) & chosen).any(axis=1)
        chosen[:, k] = ~hidden & (ids[:, k] >= 0) & (chosen.sum(axis=1) < NEAR)
    order = np.argsort(np.where(chosen, 0, np.where(ids >= 0, 1, 2)), axis=1, kind="stable")[:, :NEAR]
    found = np.take_along_axis(ids, order, axis=1)
    return np.pad(found, ((0, 0), (0, NEAR - found.shape[1])), constant_values=-1)


def _link(links: np.ndarray, rows: np.ndarray, near: np.ndarray, rng: np.random.Generator) -> None:
    """Set the near links of ``rows`` and let their targets link back, up to FAR links chosen at random."""
    links[rows, :NEAR] = near
    source, target = np.repeat(rows, near.shape[1]), near.ravel()
    source, target = source[target >= 0], target[target >= 0]
    touched = np.unique(target)
    old = links[touched, NEAR:]
    target = np.r_[target, np.repeat(touched, FAR)[old.ravel() >= 0]]
    source = np.r_[source, old.ravel()[old.ravel() >= 0]]
    pairs = np.unique(np.c_[target, source], axis=0)
    pairs = pairs[np.lexsort((rng.random(len(pairs)), pairs[:, 0]))]
    starts = np.searchsorted(pairs[:, 0], pairs[:, 0])
    place = np.arange(len(pairs)) - starts
    pairs, place = pairs[place < FAR], place[place < FAR]
    links[touched, NEAR:] = -1
    links[pairs[:, 0], NEAR + place] = pairs[:, 1]


def build(units: np.ndarray, seed: int = 5) -> Graph:
    """Link ``units`` (rows of length one, in random order). Each batch may be as large as what is linked already."""
    rng = np.random.default_rng(seed)
    graph, sizes = Graph(units, []), [len(units)]
    while sizes[-1] > _TOP:
        sizes.append(max(_TOP, sizes[-1] // 4))
    upper: list[np.ndarray] = []
    for size in reversed(sizes):
        links = np.full((size, NEAR + FAR), -1, dtype=np.int32)
        done = 0
        while done < size:
            rows = np.arange(done, min(size, max(_TOP, 2 * done)))
            if done:
                ids, sims = _search(graph, [links, *upper], units[rows], _BUILD_BEAM)
            else:
                near = units[rows] @ units[rows].T
                np.fill_diagonal(near, -np.inf)
                width = min(_BUILD_BEAM, len(rows))
                ids = np.argsort(-near, axis=1, kind="stable")[:, :width]
                sims = np.take_along_axis(near, ids, axis=1)
                ids = np.where(np.isneginf(sims), -1, ids)
            _link(links, rows, _spread(units, ids, sims), rng)
            done = len(rows) + done
        if size > _TOP:  # vectors of one batch have not seen each other yet
            ids, sims = _search(graph, [links, *upper], units[:size], _BUILD_BEAM)
            self_found = ids == np.arange(size)[:, None]
            ids, sims = np.where(self_found, -1, ids), np.where(self_found, -np.inf, sims)
            order = np.argsort(-sims, axis=1, kind="stable")
            ids, sims = np.take_along_axis(ids, order, axis=1), np.take_along_axis(sims, order, axis=1)
            _link(links, np.arange(size), _spread(units, ids, sims), rng)
        upper = [links, *upper]
    graph.levels = upper
    return graph


def nearest(graph: Graph, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    return _search(graph, graph.levels, queries, min(beam, len(graph.units)))
