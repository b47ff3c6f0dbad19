"""Quality rules for single texts: size, repeated word windows and long repeated passages."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.documents import attach
from larder.llm.suffixes import longest_repeats, repeated_suffixes

SPACES = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
WINDOW = 3
#: Words sorted together; a longer text is sorted by itself. Only bounds memory.
MAX_WORDS = 400_000

_FIELDS = {"n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long",
           "n_repeat_words": "long", "covered_fraction": "double", "longest_repeat": "long"}


def _blocks(words: list[list[bytes]]) -> Iterator[list[int]]:
    """Texts to sort together, as runs of their numbers."""
    block, held = [], 0
    for i, own in enumerate(words):
        if block and held + len(own) > MAX_WORDS:
            yield block
            block, held = [], 0
        block.append(i)
        held += len(own)
    if block:
        yield block


def repeats(words: list[list[bytes]], passage: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per text: words in repeated 3-word windows, words in repeated passages, longest repeat.

    A word counts once, however many repeats cover it. ``passage`` is the
    length from which a repeated run of words is a passage.
    """
    in_windows, in_passages, longest = np.zeros((3, len(words)), np.int64)
    for block in _blocks(words):
        sizes = np.array([len(words[i]) for i in block])
        codes: dict[bytes, int] = {}
        symbols = np.fromiter((codes.setdefault(w, len(codes)) for i in block for w in words[i]),
                              np.int64, sizes.sum())
        owner = np.repeat(np.arange(len(block)), sizes)
        starts, common = repeated_suffixes(symbols, owner, WINDOW)
        length = longest_repeats(common)
        for least, out in ((WINDOW, in_windows), (passage, in_passages)):
            chosen = length >= least
            edge = np.zeros(len(symbols) + 1, np.int64)
            np.add.at(edge, starts[chosen], 1)
            np.add.at(edge, (starts + length)[chosen], -1)
            out[block] = np.bincount(owner[np.cumsum(edge[:-1]) > 0], minlength=len(block))
        top = np.zeros(len(block), np.int64)
        np.maximum.at(top, owner[starts], length)
        longest[block] = top
    return in_windows, in_passages, longest


def judge_repetition(docs: DataFrame, passage: int = 10, max_covered: float = 0.3,
                     max_longest: int = 200, text: str = "text") -> DataFrame:
    """Measure every text and decide whether to keep it.

    Words are runs of characters other than ASCII white space. Adds ``n_words``;
    ``word_chars``, the characters in words; ``n_symbols``, the characters of
    ``#*$%&|<>``; ``n_dup_lines``, lines with a word that equal an earlier line;
    ``n_repeat_words``, words in 3-word windows that the text holds twice or
    more; ``base_failed``, true under 50 words or with over half the words in
    such windows; ``covered_fraction`` and ``longest_repeat``, the share of
    words in repeated passages of at least ``passage`` words and the longest
    repeat in words; and ``kept``. A text is kept if it passes the base rules,
    no more than ``max_covered`` of it is repeated passages, and no repeat is
    longer than ``max_longest`` words. Input columns of these names are
    replaced. A null or empty text has no words and is not kept.
    """

    @F.pandas_udf(", ".join(f"{name} {kind}" for name, kind in _FIELDS.items()))
    def measure(texts: pd.Series) -> pd.DataFrame:
        texts = texts.fillna("").tolist()
        raw = [t.encode() for t in texts]
        words = [r.split() for r in raw]
        n_words = np.array([len(w) for w in words], np.int64)
        in_windows, in_passages, longest = repeats(words, passage)
        lines = [[line for line in r.split(b"\n") if line.strip()] for r in raw]
        return pd.DataFrame({
            "n_words": n_words,
            "word_chars": [len(t) - len(r) + len(r.translate(None, SPACES)) for t, r in zip(texts, raw)],
            "n_symbols": [len(r) - len(r.translate(None, SYMBOLS)) for r in raw],
            "n_dup_lines": [len(own) - len(set(own)) for own in lines],
            "n_repeat_words": in_windows,
            "covered_fraction": in_passages / np.maximum(n_words, 1),
            "longest_repeat": longest,
        })

    out = attach(docs, measure(F.col(text)), {name: name for name in _FIELDS})
    out = out.withColumn("base_failed", (F.col("n_words") < 50)
                         | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
    return out.withColumn("kept", ~F.col("base_failed") & (F.col("covered_fraction") <= max_covered)
                          & (F.col("longest_repeat") <= max_longest))
