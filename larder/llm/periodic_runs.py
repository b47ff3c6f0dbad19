"""Periodic runs in texts: stretches of words that repeat with a fixed period.

Every run holds a *Lyndon root*: one period of it that comes before all of its
own endings, in the order of the words or in the opposite one, and that is the
longest such stretch from its first word on. So each word gives two candidates.
How far a candidate's period holds to the right and to the left is a longest
common extension, looked up in suffix trees of the words and of their reversal.

Trees are only built over passages that can hold a run: its words lie in
windows that the text repeats, without a gap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.documents import attach
from larder.llm.suffix_tree import SuffixTree

#: Words looked at together for repeated windows; a longer text is looked at by itself. Only bounds memory.
MAX_WORDS = 400_000
_MIX = np.uint64(0x9E3779B97F4A7C15)


def lyndon_lengths(rank: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word from each position on: up to the next smaller suffix."""
    ranks = rank.tolist()
    end, open_ = np.empty(len(ranks), np.int64), []
    for i, own in enumerate(ranks):
        while open_ and ranks[open_[-1]] > own:
            end[open_.pop()] = i
        open_.append(i)
    end[open_] = len(ranks)
    return (end - np.arange(len(ranks)))[:-1]


def runs(symbols: np.ndarray, shortest: int = 24, repeats: int = 3) -> np.ndarray:
    """Rows (start, length, period) of all runs, by start and period."""
    size = len(symbols)
    forward, backward = SuffixTree(symbols.tolist()), SuffixTree(symbols[::-1].tolist())
    roots = [lyndon_lengths(rank) for rank in (forward.rank, forward.falling_rank())]
    start = np.tile(np.arange(size), 2)
    period = np.concatenate(roots)
    after = start + period
    right = forward.common_extension(start, after)
    left = backward.common_extension(size - start, size - after)
    found = np.stack([start - left, period + left + right, period], axis=1)
    return np.unique(found[found[:, 1] >= np.maximum(shortest, repeats * period)], axis=0)[:, [0, 1, 2]]


def repeated_passages(symbols: np.ndarray, owner: np.ndarray, width: int) -> Iterator[tuple[int, int]]:
    """(begin, end) of the stretches covered by windows that their text holds twice or more."""
    if len(symbols) < width:
        return
    last = len(symbols) - width + 1
    code = owner[:last].astype(np.uint64)
    for step in range(width):
        code = (code ^ symbols[step:step + last].astype(np.uint64)) * _MIX
        code ^= code >> np.uint64(29)
    inside = np.flatnonzero(owner[:last] == owner[width - 1:])
    order = inside[np.argsort(code[inside])]
    same = code[order[1:]] == code[order[:-1]]
    again = np.sort(order[np.r_[same, False] | np.r_[False, same]])
    if len(again):
        # A window may touch the last one of the text before; they stay apart.
        gap = np.flatnonzero((np.diff(again) > width) | np.diff(owner[again]).astype(bool))
        yield from zip(again[np.r_[0, gap + 1]].tolist(), (again[np.r_[gap, len(again) - 1]] + width).tolist())


def _blocks(words: list[list[bytes]]) -> Iterator[range]:
    """Texts to look at together, as ranges of their numbers."""
    first = held = 0
    for i, own in enumerate(words):
        if held and held + len(own) > MAX_WORDS:
            yield range(first, i)
            first, held = i, 0
        held += len(own)
    yield range(first, len(words))


def runs_of_texts(words: list[list[bytes]], shortest: int, repeats: int) -> list[np.ndarray]:
    """Runs of each text, as rows (start, length, period)."""
    found: list[list[np.ndarray]] = [[] for _ in words]
    width = -(-shortest * (repeats - 1) // repeats)
    for block in _blocks(words):
        sizes = np.array([len(words[i]) for i in block], np.int64)
        codes: dict[bytes, int] = {}
        symbols = np.fromiter((codes.setdefault(w, len(codes)) for i in block for w in words[i]), np.int64, sizes.sum())
        ends = np.cumsum(sizes)
        owner = np.repeat(np.arange(len(block)), sizes)
        for begin, end in repeated_passages(symbols, owner, width):
            if end - begin < shortest:
                continue
            own = runs(np.unique(symbols[begin:end], return_inverse=True)[1], shortest, repeats)
            text = int(owner[begin])
            found[block[text]].append(own + [begin - int(ends[text] - sizes[text]), 0, 0])
    none = np.zeros((0, 3), np.int64)
    return [np.concatenate(own) if own else none for own in found]


def _collapsed(words: list[bytes], found: np.ndarray) -> str:
    """The words that no run repeats, with single spaces."""
    if len(found):
        edge = np.zeros(len(words) + 1, np.int64)
        np.add.at(edge, found[:, 0] + found[:, 2], 1)
        np.add.at(edge, found[:, 0] + found[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(edge[:-1]) == 0).tolist()]
    return b" ".join(words).decode()


def find_runs(docs: DataFrame, shortest: int = 24, repeats: int = 3, text: str = "text") -> DataFrame:
    """Find the periodic runs of every text and what is left when each is cut to its first period.

    Words are runs of characters other than ASCII white space, numbered from 0.
    A run is a stretch of words in which words ``period`` apart are equal, for no
    smaller period; it has at least ``shortest`` words and ``repeats`` periods,
    and no neighbouring word extends it. ``repeats`` is 2 or more. Adds ``runs``,
    an array of (start, length, period) by start and period, and
    ``collapsed_text``, the words outside the later periods of all runs, joined
    by single spaces. Input columns of these names are replaced. A null text has
    no words.
    """

    @F.pandas_udf("runs array<struct<start: long, length: long, period: long>>, collapsed_text string")
    def find(texts: pd.Series) -> pd.DataFrame:
        words = [t.encode().split() for t in texts.fillna("")]
        found = runs_of_texts(words, shortest, repeats)
        return pd.DataFrame({
            "runs": [[dict(zip(("start", "length", "period"), r)) for r in own.tolist()] for own in found],
            "collapsed_text": [_collapsed(w, own) for w, own in zip(words, found)]})

    return attach(docs, find(F.col(text)), {"runs": "runs", "collapsed_text": "collapsed_text"})
