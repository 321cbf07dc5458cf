"""A directed neighbour graph with robust pruning, searched by beam, in numpy.

Vectors enter the graph in growing batches. For each, a greedy search through
the graph so far proposes neighbours; pruning then keeps the nearest one, drops
all that are much nearer to it than to the new vector, and goes on with the
next, so that the edges that stay lead in different directions. Edges back are
added and pruned alike. All searches of a batch advance together.

Vectors in tight clusters find their neighbours at home, so that no edge leads
from one cluster to another. Searches therefore start from nodes that are far
apart from each other, of which every cluster has one, and from a node of every
part of the graph that edges don't lead to from there.
"""

from __future__ import annotations

import numpy as np

EDGES = 32
# How much nearer to a kept neighbour a candidate must be to be dropped.
RELAX = 1.2
BUILD_BEAM = 64
BATCH = 512
# Nodes far apart from which searches start.
STARTS = 256
# Nodes of each search that are opened at a time.
OPEN = 4


class PrunedGraph:
    """Nearest vectors by Euclidean distance.

    `edges` has the node's own number where it has none; `starts` are the nodes
    where searches start. Both are built unless they are given.
    """

    def __init__(self, vectors: np.ndarray, edges: np.ndarray | None = None, starts: np.ndarray | None = None):
        self.vectors = np.ascontiguousarray(vectors, np.float64)
        self.squares = np.einsum("id,id->i", self.vectors, self.vectors)
        if edges is not None:
            self.edges, self.starts = edges, starts
            return
        self.edges = np.repeat(np.arange(len(vectors))[:, None], EDGES, axis=1)
        self.starts = self._spread_out()
        queue = np.concatenate((self.starts, np.setdiff1d(np.arange(len(vectors)), self.starts)))
        done, size = 0, len(self.starts)
        while done < len(vectors):
            self._insert(queue[done : done + size], done)
            done, size = done + size, min(BATCH, 2 * size)
        self._reach_all()

    def _spread_out(self) -> np.ndarray:
        """Up to STARTS nodes, each the farthest from all before it."""
        starts, far = [0], np.full(len(self.vectors), np.inf)
        while len(starts) < min(STARTS, len(self.vectors)):
            far = np.minimum(far, self.squares - 2 * self.vectors @ self.vectors[starts[-1]] + self.squares[starts[-1]])
            far[starts[-1]] = -np.inf
            starts.append(int(far.argmax()))
        return np.array(starts)

    def _reach_all(self) -> None:
        """Start from a node of each part of the graph that no search would reach, too."""
        reached, more, new = np.zeros(len(self.vectors), bool), [], self.starts
        while True:
            while len(new):
                reached[new] = True
                new = np.unique(self.edges[new])
                new = new[~reached[new]]
            if reached.all():
                break
            new = np.array([reached.argmin()])
            more.append(new)
        self.starts = np.concatenate((self.starts, *more))

    def _far(self, nodes: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Squared distances of each row's nodes to its point, less the square of the point."""
        return self.squares[nodes] - 2 * np.einsum("bkd,bd->bk", self.vectors[nodes], points)

    def search(self, points: np.ndarray, beam: int) -> np.ndarray:
        """The `beam` nearest nodes found for each point, nearest first; -1 where there are fewer."""
        points, rows = np.asarray(points, np.float64), np.arange(len(points))[:, None]
        seen = np.zeros((len(points), len(self.vectors) + 1), bool)  # the last column stands for no node
        nodes = np.full((len(points), beam), -1)
        far = np.full((len(points), beam), np.inf)
        opened = np.ones((len(points), beam), bool)
        seen[:, [*self.starts, -1]] = True
        first = self.squares[self.starts] - 2 * points @ self.vectors[self.starts].T
        nearest = np.argsort(first, axis=1, kind="stable")[:, :beam]
        n = nearest.shape[1]
        nodes[:, :n], far[:, :n], opened[:, :n] = self.starts[nearest], first[rows, nearest], False
        while not opened.all():
            turn = ~opened & (np.cumsum(~opened, axis=1) <= OPEN)
            opened |= turn
            row, at = np.nonzero(turn)
            place = np.concatenate([np.arange(n) for n in np.bincount(row, minlength=len(points))])
            new = np.full((len(points), OPEN, EDGES), -1)
            new[row, place] = self.edges[nodes[row, at]]
            new = np.sort(new.reshape(len(points), -1), axis=1)
            fresh = ~seen[rows, new]
            fresh[:, 1:] &= new[:, 1:] != new[:, :-1]
            row, at = np.nonzero(fresh)
            node = new[row, at]
            seen[row, node] = True
            new_far = np.full(new.shape, np.inf)
            new_far[row, at] = self.squares[node] - 2 * np.einsum("id,id->i", self.vectors[node], points[row])
            all_far = np.hstack((far, new_far))
            nearest = np.argsort(all_far, axis=1, kind="stable")[:, :beam]
            far = all_far[rows, nearest]
            nodes = np.where(np.isfinite(far), np.hstack((nodes, new))[rows, nearest], -1)
            opened = np.hstack((opened, ~fresh))[rows, nearest] | (nodes < 0)
        return nodes

    def _insert(self, batch: np.ndarray, done: int) -> None:
        own = np.repeat(batch[None], len(batch), axis=0)  # a batch also links within itself
        found = own if not done else np.hstack((self.search(self.vectors[batch], BUILD_BEAM), own))
        self.edges[batch] = self._prune(batch, found, BUILD_BEAM + EDGES)
        source, target = np.repeat(batch, EDGES), self.edges[batch].ravel()
        linked = source != target
        order = np.argsort(target[linked], kind="stable")
        source, target = source[linked][order], target[linked][order]
        nodes, first, n = np.unique(target, return_index=True, return_counts=True)
        back = np.full((len(nodes), n.max(initial=0)), -1)
        back[np.repeat(np.arange(len(nodes)), n), np.arange(len(target)) - np.repeat(first, n)] = source
        for i in range(0, len(nodes), BATCH):
            part = nodes[i : i + BATCH]
            self.edges[part] = self._prune(part, np.hstack((self.edges[part], back[i : i + BATCH])), 2 * EDGES)

    def _prune(self, nodes: np.ndarray, found: np.ndarray, most: int) -> np.ndarray:
        """Up to EDGES diverse neighbours of each node out of the `most` nearest found."""
        found = np.sort(found, axis=1)
        none = (found < 0) | (found == nodes[:, None])
        none[:, 1:] |= found[:, 1:] == found[:, :-1]
        far = np.where(none, np.inf, self._far(found, self.vectors[nodes]) + self.squares[nodes][:, None])
        rows = np.arange(len(nodes))[:, None]
        order = np.argsort(far, axis=1, kind="stable")[:, :most]
        found, far = found[rows, order], far[rows, order]
        near = self.vectors[found]
        between = self.squares[found][:, :, None] + self.squares[found][:, None] - 2 * near @ near.transpose(0, 2, 1)
        left, row = np.isfinite(far), rows[:, 0]
        out = np.repeat(nodes[:, None], EDGES, axis=1)
        for i in range(EDGES):
            best = left.argmax(axis=1)
            some = left[row, best]
            if not some.any():
                break
            out[some, i] = found[row, best][some]
            left &= RELAX**2 * between[row, best] > far
            left[row, best] = False
        return out
