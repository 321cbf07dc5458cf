"""Link 64-bit codes that differ in few bits, with a Gray-ordered hierarchical index.

Codes that are neighbours in Gray order share most of their leading bits. The
index sorts codes by Gray rank, groups runs of them under nodes, and moves the
bits that a whole group shares up into its node, so that a node holds only
what its parent does not. A search adds up differences on the way down and
leaves a group as soon as they exceed the allowed distance.

The aim is groups of linked codes, not pairs: groups that are wholly linked to
the searching code already are left out as well, so a dense cloud of thousands
of similar codes costs about one comparison a code.
"""

from __future__ import annotations

import numpy as np

FAN_OUT = 16
# Comparisons held in memory at a time, and codes that search between two
# updates of what is linked.
FRONTIER = 1 << 20
BATCH = 1 << 12


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class _Level:
    """Nodes of one height: children [first, last), the last code below, and the bits they share."""

    def __init__(self, first, last, end, ones, some):
        self.first, self.last, self.end = first, last, end
        self.ones, self.some = ones, some
        self.mask = ~(ones ^ some)
        self.own = self.mask
        self.label = np.full(len(first), -1)


class GrayIndex:
    """Index of codes in buckets; codes are compared within their bucket only."""

    def __init__(self, buckets: np.ndarray, codes: np.ndarray, max_bits: int):
        """`buckets` and `codes` are sorted by bucket, then by Gray rank."""
        self.codes, self.max_bits = codes, max_bits
        self.links = np.arange(len(codes))  # the first code of the group that each code is linked into
        rows = np.arange(len(codes))
        self.levels = [_Level(rows, rows + 1, rows + 1, codes, codes)]
        starts = np.flatnonzero(np.concatenate(([True], buckets[1:] != buckets[:-1])))
        bucket = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(codes))))
        self.place = rows - starts[bucket]
        self.root = bucket
        while len(bucket) > len(starts):
            heads = np.searchsorted(bucket, np.arange(len(starts)))
            first = np.flatnonzero((np.arange(len(bucket)) - heads[bucket]) % FAN_OUT == 0)
            below = self.levels[-1]
            last = np.append(first[1:], len(bucket))
            level = _Level(
                first, last, below.end[last - 1],
                np.bitwise_and.reduceat(below.ones, first), np.bitwise_or.reduceat(below.some, first),
            )
            below.own = below.mask & ~np.repeat(level.mask, last - first)
            self.levels.append(level)
            bucket = bucket[first]

    def groups(self) -> np.ndarray:
        """For each code, the first code of the group that links of at most `max_bits` bits put it into."""
        size = 1
        while True:
            turn = np.flatnonzero((self.place >= size - 1) & (self.place < 2 * size - 1))
            if not len(turn):
                return self.links
            for i in range(0, len(turn), BATCH):
                self._mark_linked()
                asking = turn[i : i + BATCH]
                self._descend(len(self.levels) - 1, asking, self.root[asking], np.zeros(len(asking), np.int64))
            size *= 2

    def _mark_linked(self) -> None:
        """Label the nodes whose codes are all in one group."""
        low = high = self.links
        self.levels[0].label = low
        for level in self.levels[1:]:
            low, high = np.minimum.reduceat(low, level.first), np.maximum.reduceat(high, level.first)
            level.label = np.where(low == high, low, -1)

    def _descend(self, height: int, asking: np.ndarray, node: np.ndarray, far: np.ndarray) -> None:
        level = self.levels[height]
        far = far + np.bitwise_count((self.codes[asking] ^ level.ones[node]) & level.own[node])
        # Earlier codes have asked already.
        near = (far <= self.max_bits) & (level.end[node] > asking + 1) & (level.label[node] != self.links[asking])
        asking, node, far = asking[near], node[near], far[near]
        if height == 0:
            self._link(asking, node)
            return
        children = level.last[node] - level.first[node]
        upto = np.cumsum(children)
        start = 0
        while start < len(node):
            done = upto[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(upto, done + FRONTIER, side="right")))
            n = children[start:stop]
            child = np.repeat(level.first[node[start:stop]] - (upto[start:stop] - n - done), n) + np.arange(n.sum())
            self._descend(height - 1, np.repeat(asking[start:stop], n), child, np.repeat(far[start:stop], n))
            start = stop

    def _link(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            x, y = self.links[a], self.links[b]
            apart = x != y
            if not apart.any():
                return
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            to = np.arange(len(self.links))
            np.minimum.at(to, np.maximum(x, y), np.minimum(x, y))
            while not np.array_equal(to, further := to[to]):
                to = further
            self.links = to[self.links]


def linked(buckets: np.ndarray, codes: np.ndarray, ids: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join each bucket's groups: ids, and the smallest id of the group of each.

    Equal codes in a bucket link too. Codes that are alone in their group give no link.
    """
    order = np.lexsort((gray_rank(codes), buckets))
    buckets, codes, ids = buckets[order], codes[order], ids[order]
    same = buckets[1:] == buckets[:-1]
    shared = np.append(same, False) | np.append(False, same)
    buckets, codes, ids = buckets[shared], codes[shared], ids[shared]
    if not len(ids):
        return ids, ids
    groups = GrayIndex(buckets, codes, max_bits).groups()
    smallest = ids.copy()
    np.minimum.at(smallest, groups, ids)
    smallest = smallest[groups]
    return ids[ids != smallest], smallest[ids != smallest]
