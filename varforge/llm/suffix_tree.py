"""Longest common extensions of a sequence in constant time, by its suffix tree."""

from __future__ import annotations

import numpy as np


def grow_tree(text: list[int]) -> tuple[dict[int, int], list[int], list[int], list[int], int]:
    """Ukkonen's suffix tree of ``text``, whose last symbol, 0, occurs nowhere else.

    Gives the edges ``node * width + symbol -> child``, the first and last position of each node's
    label, the suffix that each leaf stands for (-1 for inner nodes) and ``width``. Node 0 is the root.
    """
    n, width = len(text), max(text) + 1
    edges: dict[int, int] = {}
    first, last, link, suffix = [0], [0], [0], [-1]
    node = at = length = waiting = 0
    for i, symbol in enumerate(text):
        waiting += 1
        made = 0  # the inner node whose suffix link is still open
        while waiting:
            if not length:
                at = i
            key = node * width + text[at]
            child = edges.get(key)
            if child is None:
                edges[key] = len(first)
                first.append(i)
                last.append(n)
                link.append(0)
                suffix.append(i - waiting + 1)
                if made:
                    link[made] = node
                    made = 0
            else:
                begin = first[child]
                span = last[child] - begin
                if length >= span:
                    node, at, length = child, at + span, length - span
                    continue
                if text[begin + length] == symbol:
                    if made:
                        link[made] = node
                    length += 1
                    break
                split = len(first)
                edges[key] = split
                middle = begin + length
                edges[split * width + text[middle]] = child
                edges[split * width + symbol] = split + 1
                first[child] = middle
                first += begin, i
                last += middle, n
                link += 0, 0
                suffix += -1, i - waiting + 1
                if made:
                    link[made] = split
                made = split
            waiting -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                at = i - waiting + 1
    return edges, first, last, suffix, width


def tour_leaves(text: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of ``text`` in the order of an Euler tour through its tree, which is their sorted order.

    The second array has, for each suffix but the first, the depth at which the tour turns between
    it and the one before: that of their lowest common ancestor.
    """
    edges, first, last, suffix, width = grow_tree(text)
    keys = np.fromiter(edges.keys(), np.int64, len(edges))
    sort = np.argsort(keys)
    children = np.fromiter(edges.values(), np.int64, len(edges))[sort].tolist()
    ends = np.searchsorted(keys[sort], np.arange(1, len(first) + 1, dtype=np.int64) * width).tolist()
    order, turns, stack, node, depth, turn = [], [], [], 0, 0, 0
    while True:
        if suffix[node] < 0:
            depth += last[node] - first[node]
            own = children[ends[node - 1] if node else 0:ends[node]]
            stack += [(child, depth) for child in own[:0:-1]]
            node = own[0]
            continue
        order.append(suffix[node])
        turns.append(turn)
        if not stack:
            return np.array(order), np.array(turns, np.int32)
        node, depth = stack.pop()
        turn = depth


class Extensions:
    """How far the suffixes of a sequence of positive numbers agree, for many pairs at a time.

    Minima over the tour are looked up in a table with one row per power of two, so a pair costs two
    reads. Takes about 500 bytes a symbol while the tree grows, and ``4 * log2(n)`` afterwards.
    """

    def __init__(self, symbols: np.ndarray):
        order, turns = tour_leaves([*symbols.tolist(), 0])
        self.rank = np.empty(len(order), np.int64)
        self.rank[order] = np.arange(len(order))
        self.table = [turns]
        while 2 ** len(self.table) <= len(turns):
            half, row = 2 ** (len(self.table) - 1), self.table[-1]
            self.table.append(np.minimum(row[:-half], row[half:]))

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Length of the longest common prefix of the suffixes from ``i`` and ``j`` on, which differ."""
        a, b = self.rank[i], self.rank[j]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp((high - low).astype(float))[1] - 1
        found = np.empty(len(low), np.int64)
        for k in np.unique(level):
            own = level == k
            found[own] = np.minimum(self.table[k][low[own]], self.table[k][high[own] - 2 ** int(k)])
        return found
