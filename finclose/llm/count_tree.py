"""A packed R-tree over count vectors, for joining sets by their overlap.

A set's items are hashed into groups, and the counts of its groups are a point.
Two sets share at most ``sum(min(a[g], b[g]))`` items. A tree node keeps the
largest count of each group below it, so that the same sum against the node
bounds the overlap with everything below.
"""

from __future__ import annotations

import numpy as np

FANOUT = 16
_PAIRS_AT_ONCE = 1 << 16


class _Level:
    """Nodes of one height: ranges of slot, size and label, largest counts, most items left, last row."""

    def __init__(self, slots, sizes, labels, tops, left, last):
        self.slots, self.sizes, self.labels, self.tops, self.left, self.last = slots, sizes, labels, tops, left, last

    def above(self) -> _Level:
        starts = np.arange(0, len(self.last), FANOUT)

        def ranges(pair):
            return np.minimum.reduceat(pair[0], starts), np.maximum.reduceat(pair[1], starts)

        ends = np.minimum(starts + FANOUT, len(self.last)) - 1
        return _Level(ranges(self.slots), ranges(self.sizes), ranges(self.labels),
                      np.maximum.reduceat(self.tops, starts, axis=0), np.maximum.reduceat(self.left, starts), self.last[ends])


def overlap_pairs(slots: np.ndarray, sizes: np.ndarray, labels: np.ndarray, points: np.ndarray,
                  left: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs of rows that share a slot, differ in label, and whose bound allows
    ``100 * intersection >= percent * union``: both positions, and the bound.

    Rows must be sorted by slot. ``slots`` is the tree's first dimension, an exact
    one; the other dimensions are the counts. ``left`` is how many of its items a
    row can share with others in its slot. Rows of one label are best kept
    together within a slot, since a query skips nodes that hold its own label only.
    """
    nothing = np.zeros(0, np.int64)
    found = [(nothing, nothing, nothing)]
    count = len(slots)
    levels = [_Level((slots, slots), (sizes, sizes), (labels, labels), points, left, np.arange(count))]
    while len(levels[-1].last) > FANOUT:
        levels.append(levels[-1].above())
    width = len(levels[-1].last)
    todo = [(len(levels) - 1, np.repeat(np.arange(count), width), np.tile(np.arange(width), count))]
    while todo:
        depth, query, node = todo.pop()
        if len(query) > _PAIRS_AT_ONCE:
            half = len(query) // 2
            todo += [(depth, query[:half], node[:half]), (depth, query[half:], node[half:])]
            continue
        level = levels[depth]
        keep = (level.last[node] > query) & (level.slots[0][node] <= slots[query]) & (level.slots[1][node] >= slots[query])
        query, node = query[keep], node[keep]
        keep = ((level.labels[0][node] != labels[query]) | (level.labels[1][node] != labels[query])) & (
            percent * level.sizes[0][node] <= 100 * sizes[query]) & (percent * sizes[query] <= 100 * level.sizes[1][node])
        query, node = query[keep], node[keep]
        most = np.minimum(left[query], level.left[node])
        keep = (100 + percent) * most >= percent * (sizes[query] + level.sizes[0][node])
        query, node, most = query[keep], node[keep], most[keep]
        bound = np.minimum(most, np.minimum(points[query], level.tops[node]).sum(axis=1, dtype=np.int64))
        keep = (100 + percent) * bound >= percent * (sizes[query] + level.sizes[0][node])
        query, node = query[keep], node[keep]
        if depth == 0:
            found.append((query, node, bound[keep]))
        elif len(query):
            children = node[:, None] * FANOUT + np.arange(FANOUT)
            inside = children < len(levels[depth - 1].last)
            todo.append((depth - 1, np.repeat(query, FANOUT)[inside.ravel()], children[inside]))
    return tuple(np.concatenate(column) for column in zip(*found))
