"""Suffix trees in linear time, and longest common extensions of any two positions in constant time.

The tree is built left to right by Ukkonen's method: a suffix link leads from
the end of each suffix to that of the next shorter one, so no part of the text
is walked twice. An Euler tour of the tree passes the deepest common node of
two leaves on the way from one to the other, as the shallowest node between
them; a table of minima over runs of doubling length looks it up at once.
"""

from __future__ import annotations

import numpy as np


class SuffixTree:
    """The suffixes of a sequence of non-negative numbers below 2**31.

    A mark that is smaller than every number ends the sequence, so a suffix
    comes before those that it begins.
    """

    def __init__(self, symbols: list[int]):
        self.size = len(symbols)
        self._text = [s + 1 for s in symbols] + [0]
        self._build()
        self.rank, between = self._tour(falling=False)
        self._minima = [between]
        width = 1
        while 2 * width <= len(between):
            last = self._minima[-1]
            self._minima.append(np.minimum(last[:-width], last[width:]))
            width *= 2

    def _build(self) -> None:
        """Edges as (node, first symbol) -> node below; leaves are numbered apart, by where their suffix starts."""
        text, leaf = self._text, 1 << 31
        edges: dict[int, int] = {}
        start, stop, link = [0], [0], [0]  # of inner nodes; a leaf's edge runs to the end of the text
        leaf_start: list[int] = []
        node = edge = length = 0
        for i, symbol in enumerate(text):
            waiting = 0
            while len(leaf_start) <= i:
                if not length:
                    edge = i
                key = node << 31 | text[edge]
                below = edges.get(key)
                if below is None:
                    edges[key] = leaf + len(leaf_start)
                    leaf_start.append(i)
                    if waiting:
                        link[waiting], waiting = node, 0
                else:
                    if below < leaf:
                        begin = start[below]
                        reach = stop[below] - begin
                        if length >= reach:
                            edge, length, node = edge + reach, length - reach, below
                            continue
                    else:
                        begin = leaf_start[below - leaf]
                    middle = text[begin + length]
                    if middle == symbol:
                        length += 1
                        if waiting:
                            link[waiting] = node
                        break
                    new = len(start)  # the edge splits where the next symbol differs
                    start.append(begin)
                    stop.append(begin + length)
                    link.append(0)
                    edges[key] = new
                    edges[new << 31 | symbol] = leaf + len(leaf_start)
                    edges[new << 31 | middle] = below
                    if below < leaf:
                        start[below] = begin + length
                    else:
                        leaf_start[below - leaf] = begin + length
                    leaf_start.append(i)
                    if waiting:
                        link[waiting] = new
                    waiting = new
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = len(leaf_start)
        keys = np.fromiter(edges, np.int64, len(edges))
        below = np.fromiter(edges.values(), np.int64, len(edges))
        order = np.argsort(keys)
        self._below = below[order].tolist()
        self._cuts = np.searchsorted(keys[order] >> 31, np.arange(len(start) + 1)).tolist()
        self._ends_here = (keys[order] & (1 << 31) - 1 == 0).tolist()
        self._edge_length = [b - a for a, b in zip(start, stop)]

    def _tour(self, falling: bool) -> tuple[np.ndarray, np.ndarray]:
        """Rank of every suffix among all, and the common prefix of each one with the next in that order.

        ``falling`` turns the order of the numbers around; a suffix still comes
        before those that it begins.
        """
        leaf, below, cuts, lengths = 1 << 31, self._below, self._cuts, self._edge_length
        suffixes, between = [], []
        todo = [(0, 0, 0)]  # node, symbols down to it, symbols down to the node above
        while todo:
            node, depth, shared = todo.pop()
            if len(between) < len(suffixes):  # the way on from the last leaf turned at the node above
                between.append(shared)
            if node >= leaf:
                suffixes.append(node - leaf)
                continue
            first, last = cuts[node], cuts[node + 1]
            own = below[first:last]
            if not falling:
                own.reverse()
            elif self._ends_here[first]:
                own = own[1:] + own[:1]
            for child in own:
                todo.append((child, depth + lengths[child] if child < leaf else 0, depth))
        rank = np.empty(len(suffixes), np.int64)
        rank[suffixes] = np.arange(len(suffixes))
        return rank, np.array(between, np.int64)

    def falling_rank(self) -> np.ndarray:
        """Rank of every suffix if greater numbers come first."""
        return self._tour(falling=True)[0]

    def common_extension(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """How many symbols from each pair of different positions on are equal."""
        a, b = self.rank[one], self.rank[two]
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp(high - low)[1] - 1
        out = np.empty(len(low), np.int64)
        for k in np.unique(level).tolist():
            at = np.flatnonzero(level == k)
            out[at] = np.minimum(self._minima[k][low[at]], self._minima[k][high[at] - (1 << k)])
        return out
