"""Enhanced suffix arrays against a direct comparison of all positions."""

from __future__ import annotations

import random

import numpy as np

from larder.llm.suffixes import intervals, longest_repeats, repeated_suffixes


def plain_repeats(texts: list[list[int]], least: int) -> dict[int, int]:
    """Longest repeat within its text at every position where it reaches the least length."""
    out, base = {}, 0
    for text in texts:
        for i in range(len(text)):
            best = 0
            for j in range(len(text)):
                n = 0
                while i != j and max(i, j) + n < len(text) and text[i + n] == text[j + n]:
                    n += 1
                best = max(best, n)
            if best >= least:
                out[base + i] = best
        base += len(text)
    return out


def test_repeats_and_intervals():
    draw = random.Random(5)
    for _ in range(300):
        letters, least, scale = draw.choice([1, 2, 3, 5]), draw.choice([1, 2, 3, 5, 8]), draw.choice([1, 1 << 18])
        texts = [[draw.randrange(letters) for _ in range(draw.randint(1, 40))] for _ in range(draw.randint(1, 4))]
        symbols = np.array([x for t in texts for x in t])
        owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        starts, common = repeated_suffixes(symbols * scale, owner, least)
        assert dict(zip(starts.tolist(), longest_repeats(common).tolist())) == plain_repeats(texts, least)
        for length, first, last in intervals(common, least):
            found = starts[first:last + 1]
            passage, text = tuple(symbols[found[0]:found[0] + length]), owner[found[0]]
            every = [i for i in range(len(symbols) - length + 1)
                     if owner[i] == owner[i + length - 1] == text and tuple(symbols[i:i + length]) == passage]
            assert sorted(found.tolist()) == every
