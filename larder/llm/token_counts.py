"""Token counts by merging many words at once in ragged arrays.

A piece vocabulary joins two neighbouring symbols whenever their joined text is
a piece, best-ranked piece first. Words are merged together, as one flat array
of symbols cut into sequences: each step finds every sequence's lowest-ranked
pair, joins it in all sequences at the same time, and closes the gaps. When no
sequence has a pair left, the surviving symbols are the tokens.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.documents import attach
from larder.llm.word_split import LETTER, UNUSUAL

SPACE_MARK = "▁"
#: No pair. Larger than any rank.
NONE = np.iinfo(np.int64).max
#: Words a Python worker remembers, and symbols merged in one go; both only bound memory.
MAX_WORDS = 400_000
MAX_SYMBOLS = 2_000_000


class PieceCounter:
    """Counts tokens as a sentencepiece byte-pair model with byte fallback gives them.

    The model must leave texts as they are apart from one leading space mark,
    and its pieces may hold a space mark only in front, never mixing letters
    with other characters; the constructor checks both.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        if model.encode("", out_type=str) or "".join(
                model.encode("A  é ", out_type=str)) != SPACE_MARK + "A" + 2 * SPACE_MARK + "é" + SPACE_MARK:
            raise ValueError("the model rewrites texts before encoding them")
        pieces = {model.id_to_piece(i): -model.get_score(i) for i in range(model.get_piece_size())
                  if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
        for piece in pieces:
            body = piece.lstrip(SPACE_MARK)
            if SPACE_MARK in body or any(c.isalpha() for c in body) and not body.isalpha():
                raise ValueError(f"the piece {piece!r} crosses a word boundary")
        self._symbols = {text: i for i, text in enumerate(
            dict.fromkeys([*pieces, *(c for piece in pieces for c in piece)]))}
        self._pieces = pieces
        # Every way to make a piece out of two symbols, sorted for binary search.
        rank = {piece: r for r, piece in enumerate(sorted(pieces, key=pieces.get))}
        ways = sorted((self._symbols[p[:i]] << 32 | self._symbols[p[i:]], rank[p], self._symbols[p])
                      for p in pieces for i in range(1, len(p))
                      if p[:i] in self._symbols and p[i:] in self._symbols)
        self._pairs, self._pair_rank, self._pair_makes = (np.array(x, np.int64) for x in zip(*ways))
        # A joined symbol that opens no better pair than itself lets all equal
        # pairs of a sequence be joined in one step, with the same outcome.
        best = np.full(len(self._symbols), NONE)
        for side in (self._pairs >> 32, self._pairs & 0xFFFFFFFF):
            np.minimum.at(best, side, self._pair_rank)
        own = np.full(len(self._symbols), -1)
        own[[self._symbols[p] for p in pieces]] = [rank[p] for p in pieces]
        self._settled = best > own
        self._made_by_rank = np.full(len(rank), -1)
        self._made_by_rank[[rank[p] for p in pieces]] = [self._symbols[p] for p in pieces]
        self._known: dict[str, int] = {}

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = np.where((left < 0) | (right < 0), -1, left << 32 | right)
        at = np.minimum(np.searchsorted(self._pairs, keys), len(self._pairs) - 1)
        return np.where(self._pairs[at] == keys, self._pair_rank[at], NONE)

    def merge_counts(self, words: list[str]) -> np.ndarray:
        """Tokens of each non-empty word."""
        find = self._symbols.get
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        symbol = np.fromiter((find(c, -1) for w in words for c in w), np.int64, lengths.sum())
        # A character without a piece of its own is spelled out in bytes if nothing takes it up.
        cost = np.ones(len(symbol), np.int64)
        single = np.fromiter((c in self._pieces for w in words for c in w), bool, len(symbol))
        cost[~single] = [len(c.encode()) for w in words for c in w if c not in self._pieces]
        owner = np.repeat(np.arange(len(words)), lengths)
        counts = np.zeros(len(words), np.int64)

        def pair_ranks(at: np.ndarray) -> np.ndarray:
            """Rank of each symbol with the one after it; none across two sequences."""
            after = np.minimum(at + 1, len(symbol) - 1)
            joined = (after > at) & (owner[after] == owner[at])
            return np.where(joined, self._ranks(symbol[at], symbol[after]), NONE)

        rank = pair_ranks(np.arange(len(symbol)))
        while len(symbol):
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            sizes = np.diff(np.r_[starts, len(symbol)])
            lowest = np.minimum.reduceat(rank, starts)
            done = np.repeat(lowest == NONE, sizes)
            if done.any():
                counts += np.bincount(owner[done], cost[done], len(words)).astype(np.int64)
                symbol, cost, owner, rank = (x[~done] for x in (symbol, cost, owner, rank))
                continue
            lowest = np.repeat(lowest, sizes)
            found = np.flatnonzero(rank == lowest)
            first = np.r_[True, owner[found[1:]] != owner[found[:-1]]]
            # In a run of overlapping pairs every other one is joined, from the left.
            run = np.flatnonzero(first | np.r_[True, found[1:] != found[:-1] + 1])
            place = np.arange(len(found)) - np.repeat(run, np.diff(np.r_[run, len(found)]))
            made = self._made_by_rank[rank[found]]
            take = found[first | self._settled[made] & (place % 2 == 0)]
            symbol[take], cost[take] = self._made_by_rank[rank[take]], 1
            keep = np.ones(len(symbol), bool)
            keep[take + 1] = False
            moved = (np.cumsum(keep) - 1)[take]
            symbol, cost, owner, rank = (x[keep] for x in (symbol, cost, owner, rank))
            rank[moved] = pair_ranks(moved)
            left = moved[moved > 0] - 1
            rank[left] = pair_ranks(left)
        return counts

    def count_batch(self, texts: list[str]) -> list[int]:
        """Tokens of each text."""
        cut = [(_ANY_WORDS if UNUSUAL.search(t) else _LATIN_WORDS).findall(
            SPACE_MARK + t.replace(" ", SPACE_MARK)) if t else [] for t in texts]
        if len(self._known) > MAX_WORDS:
            self._known = {}
        known = self._known
        fresh, held = [], 0
        for word in {w for words in cut for w in words if w not in known}:
            fresh.append(word)
            held += len(word)
            if held > MAX_SYMBOLS:
                known.update(zip(fresh, self.merge_counts(fresh).tolist()))
                fresh, held = [], 0
        if fresh:
            known.update(zip(fresh, self.merge_counts(fresh).tolist()))
        return [sum(map(known.__getitem__, words)) for words in cut]


#: Letters with the space marks before them, or a run of anything else.
_LATIN_WORDS = re.compile(f"{SPACE_MARK}*[{LETTER}]+|{SPACE_MARK}*[^{LETTER}{SPACE_MARK}]+|{SPACE_MARK}+")
_ANY_WORDS = regex.compile(f"{SPACE_MARK}*\\p{{L}}+|{SPACE_MARK}*[^\\p{{L}}{SPACE_MARK}]+|{SPACE_MARK}+")


@lru_cache(maxsize=2)
def counter(path: str) -> PieceCounter:
    return PieceCounter(path)


def count_tokens(docs: DataFrame, path: str, limit: int = 4096, text: str = "text") -> DataFrame:
    """Add the size of every text in bytes and tokens, and whether it exceeds a token limit.

    Adds ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``, replacing input
    columns of those names. A null text counts as empty: zero bytes and tokens.
    """

    @F.pandas_udf("n_bytes long, n_tokens long")
    def sizes(texts: pd.Series) -> pd.DataFrame:
        texts = texts.fillna("").tolist()
        return pd.DataFrame({"n_bytes": [len(t.encode()) for t in texts],
                             "n_tokens": counter(path).count_batch(texts)})

    out = attach(docs, sizes(F.col(text)), {"n_bytes": "n_bytes", "n_tokens": "n_tokens"})
    return out.withColumn("over_limit", F.col("n_tokens") > limit)
