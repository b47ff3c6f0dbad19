"""Enhanced suffix arrays over many texts at once, for repeated passages.

A suffix array lists the positions of a text in the order of what follows them,
so positions that start with the same passage stand side by side; the longest
common prefix (LCP) of neighbours tells how long that passage is. An *LCP
interval* is a run of neighbours that all share a prefix longer than any they
share with the positions around the run. Only positions that take part in a
repeat are sorted beyond the first step, so texts without repeats cost one sort.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def repeated_suffixes(symbols: np.ndarray, owner: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions whose first ``least`` symbols occur again under the same owner.

    ``owner`` splits the array into texts, as consecutive runs of one number.
    Matches stay between positions of one owner and never run past its end, so
    give every text its own number, or all of them the same one with a unique
    symbol after each text. Returns the positions in suffix order and each
    one's LCP with the position before it (0 for the first).
    """
    size = len(symbols)
    none = np.zeros(0, np.int64)
    if size < 2:
        return none, none
    ends = np.flatnonzero(np.r_[owner[1:] != owner[:-1], True]) + 1
    room = np.repeat(ends, np.diff(np.r_[0, ends])) - np.arange(size)
    bits = int(symbols.max() + 1).bit_length()
    unit = max(1, min(least, size, (62 - int(owner.max()).bit_length()) // bits))
    key = owner.astype(np.int64)
    for step in range(unit):  # 0 stands for the end of a text
        ahead = np.zeros(size, np.int64)
        ahead[:size - step] = symbols[step:] + 1
        key = key << bits | np.where(room > step, ahead, 0)
    order = np.argsort(key)
    ordered = key[order]
    rank = np.empty(size, np.int64)
    new = np.r_[True, ordered[1:] != ordered[:-1]]
    head = np.flatnonzero(new)
    rank[order] = np.repeat(head, np.diff(np.r_[head, size]))
    tied = order[~(new & np.r_[new[1:], True])]
    levels = [(unit, rank.copy())]
    window, candidates = unit, None
    while len(tied):
        if window * 2 > least and candidates is None:
            candidates = tied
        # Only one suffix of a text can end right after the window; it sorts first.
        after = np.minimum(tied + window, size - 1)
        key = rank[tied] << 32 | np.where(room[tied] > window, rank[after] + 1, 0)
        order = np.argsort(key)
        tied, key = tied[order], key[order]
        first = key >> 32
        old = np.r_[True, first[1:] != first[:-1]]
        new = np.r_[True, key[1:] != key[:-1]]
        place = np.arange(len(tied))
        group_of = np.maximum.accumulate(np.where(old, place, 0))
        start_of = np.maximum.accumulate(np.where(new, place, 0))
        rank[tied] = first + start_of - group_of
        tied = tied[~(new & np.r_[new[1:], True])]
        window *= 2
        levels.append((window, rank.copy()))
    if candidates is None:
        return none, none
    found = candidates[np.argsort(rank[candidates], kind="stable")]
    one, two = found[:-1].copy(), found[1:].copy()
    common = np.zeros(len(one), np.int64)
    for window, ranks in reversed(levels):
        a, b = np.minimum(one, size - 1), np.minimum(two, size - 1)
        step = np.where((np.maximum(one, two) < size) & (ranks[a] == ranks[b]), window, 0)
        one, two, common = one + step, two + step, common + step
    same = np.ones(len(one), bool)
    for _ in range(unit - 1):  # what is left is shorter than the first window
        a, b = np.minimum(one, size - 1), np.minimum(two, size - 1)
        same &= (np.maximum(one, two) < size) & (owner[a] == owner[b]) & (symbols[a] == symbols[b])
        one, two, common = one + same, two + same, common + same
    common = np.r_[0, common]
    keep = np.maximum(common, np.r_[common[1:], 0]) >= least
    found, common = found[keep], common[keep]
    # A neighbour that was left out shared less than the least length.
    common[common < least] = 0
    return found, common


def longest_repeats(common: np.ndarray) -> np.ndarray:
    """Length of the longest repeat that starts at each suffix of the array."""
    return np.maximum(common, np.r_[common[1:], 0])


def intervals(common: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """LCP intervals of at least ``least`` symbols as (length, first, last), children first.

    One scan with a stack of open intervals: an interval opens where the LCP
    rises and closes where it falls below the interval's length.
    """
    stack: list[tuple[int, int]] = []
    for at, length in enumerate([*common.tolist(), 0]):
        first = at - 1
        while stack and stack[-1][0] > length:
            closed, first = stack.pop()
            yield closed, first, at - 1
        if length >= least and (not stack or stack[-1][0] < length):
            stack.append((length, first))
