"""Dual traversal of signature trees: which sets of one group may be nearly equal.

A set is described by its size and a bitmap with one bit per hashed element.
Four neighbouring nodes form a node of the next level, which holds their
combined bitmap and range of sizes.  Two nodes are compared from the top; a
pair is dropped with everything below it as soon as no two sets under it can
have enough elements in common.  Trees of many groups are walked at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

FANOUT = 4
WORDS = 8
PAIRS_AT_ONCE = 1 << 14


def bitmaps(owner: np.ndarray, element: np.ndarray, n: int) -> np.ndarray:
    """A bitmap of 512 bits for each of ``n`` sets."""
    out = np.zeros((n, WORDS), np.uint64)
    np.bitwise_or.at(out, (owner, (element >> np.uint64(55)).astype(np.int64) % WORDS),
                     np.uint64(1) << (element >> np.uint64(58)))
    return out


@dataclass
class Level:
    """Nodes of one level, group by group.

    ``spare`` is the largest number of elements that share a bit with others
    of their set, and ``lo_part`` to ``hi_part`` the range of known parts.
    """

    group: np.ndarray
    bits: np.ndarray
    least: np.ndarray
    most: np.ndarray
    spare: np.ndarray
    lo_part: np.ndarray
    hi_part: np.ndarray
    first_child: np.ndarray
    end_child: np.ndarray

    def parent(self) -> Level:
        n = len(self.group)
        begins = np.flatnonzero(np.diff(self.group, prepend=-1))
        at = np.arange(n) - np.repeat(begins, np.diff(begins, append=n))
        first = np.flatnonzero(at % FANOUT == 0)
        return Level(
            self.group[first], np.bitwise_or.reduceat(self.bits, first), np.minimum.reduceat(self.least, first),
            np.maximum.reduceat(self.most, first), np.maximum.reduceat(self.spare, first), np.minimum.reduceat(self.lo_part, first),
            np.maximum.reduceat(self.hi_part, first), first, np.append(first[1:], n))

    def may_match(self, x: np.ndarray, y: np.ndarray, percent: int) -> np.ndarray:
        """Whether nodes ``x`` and ``y`` may hold two sets of at least that Jaccard similarity and of different parts."""
        shared = np.bitwise_count(self.bits[x] & self.bits[y]).sum(axis=1, dtype=np.int64) + np.minimum(self.spare[x], self.spare[y])
        shared = np.minimum(shared, np.minimum(self.most[x], self.most[y]))
        near = 100 * shared >= percent * (np.maximum(self.least[x], self.least[y]))
        near &= (100 + percent) * shared >= percent * (self.least[x] + self.least[y])
        return near & ((self.lo_part[x] != self.hi_part[y]) | (self.lo_part[y] != self.hi_part[x]))


def close_pairs(group: np.ndarray, size: np.ndarray, bits: np.ndarray, part: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of positions, within groups, whose sets may have a Jaccard similarity of ``percent`` or more.

    Rows of a group are neighbours, best in the order of part and size.  Pairs
    within one part are left out.
    """
    n = np.arange(len(group))
    spare = size - np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
    levels = [Level(group, bits, size, size, spare, part, part, n, n)]
    while len(levels[-1].group) > len(np.unique(levels[-1].group)):
        levels.append(levels[-1].parent())
    roots = np.arange(len(levels[-1].group))
    waiting = [(len(levels) - 1, roots, roots)]
    while waiting:
        depth, x, y = waiting.pop()
        if len(x) > PAIRS_AT_ONCE:
            half = len(x) // 2
            waiting += [(depth, x[half:], y[half:]), (depth, x[:half], y[:half])]
            continue
        keep = levels[depth].may_match(x, y, percent)
        x, y = x[keep], y[keep]
        if depth == 0:
            yield x[x < y], y[x < y]
        elif len(x):
            node = levels[depth]
            width = node.end_child[y] - node.first_child[y]
            many = (node.end_child[x] - node.first_child[x]) * width
            pair = np.repeat(np.arange(len(x)), many)
            step = np.arange(len(pair)) - np.repeat(np.cumsum(many) - many, many)
            left, right = node.first_child[x][pair] + step // width[pair], node.first_child[y][pair] + step % width[pair]
            once = left <= right
            waiting.append((depth - 1, left[once], right[once]))
