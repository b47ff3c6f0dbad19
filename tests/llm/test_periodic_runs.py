"""Suffix trees and periodic runs against plain versions."""

from __future__ import annotations

import random

import numpy as np
import pytest

from larder.llm.periodic_runs import find_runs, runs
from larder.llm.suffix_tree import SuffixTree
from document_rows import by_id, odd_texts, table


def plain_runs(words: list, shortest: int, repeats: int) -> list[tuple[int, int, int]]:
    """Every period at every place, smallest periods first."""
    found, size = {}, len(words)
    for q in range(1, size // repeats + 1):
        start = 0
        while start + q < size:
            end = start + q
            while end < size and words[end] == words[end - q]:
                end += 1
            if end - start >= max(shortest, repeats * q):
                found.setdefault((start, end), q)
            start = end - q + 1
    return sorted((a, b - a, q) for (a, b), q in found.items())


def periodic(draw: random.Random, size: int, letters: int) -> list[int]:
    out: list[int] = []
    while len(out) < size:
        if out and draw.random() < 0.6:
            at, n = draw.randrange(len(out)), draw.randint(1, 12)
            out += (out[at:at + n]) * draw.randint(1, 5)
        else:
            out.append(draw.randrange(letters))
    return out[:size]


@pytest.mark.parametrize("seed", range(40))
def test_tree_orders_suffixes_and_finds_common_extensions(seed):
    draw = random.Random(seed)
    text = periodic(draw, draw.randint(1, 70), 1 + seed % 4)
    tree = SuffixTree(text)
    order = sorted(range(len(text) + 1), key=lambda i: text[i:])
    assert np.argsort(tree.rank).tolist() == order
    falling = sorted(range(len(text) + 1), key=lambda i: [-s for s in text[i:]])
    assert np.argsort(tree.falling_rank()).tolist() == falling
    pairs = [(a, b) for a in range(len(text) + 1) for b in range(len(text) + 1) if a != b]
    got = tree.common_extension(*(np.array(x) for x in zip(*pairs)))
    for (a, b), common in zip(pairs, got.tolist()):
        assert text[a:a + common] == text[b:b + common]
        assert text[a + common:a + common + 1] != text[b + common:b + common + 1] or max(a, b) + common == len(text)


@pytest.mark.parametrize("seed", range(60))
def test_runs_match_trying_every_period(seed):
    draw = random.Random(seed)
    text = periodic(draw, draw.randint(2, 150), 1 + seed % 5)
    for shortest, repeats in ((2, 2), (6, 2), (24, 3)):
        assert [tuple(r) for r in runs(np.array(text), shortest, repeats).tolist()] == plain_runs(text, shortest, repeats)


def test_texts_match_trying_every_period(spark):
    draw = random.Random(8)
    texts = odd_texts() + [" ".join(f"w{s}" for s in periodic(draw, n, 6)) for n in (24, 25, 90, 300, 700) * 6]
    texts += ["same " * 23, "same " * 24, "a b " * 12 + "x", "q " + "one two three\n" * 9 + "end", "ä ö " * 5000]
    got = by_id(find_runs(table(spark, texts)))
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        want = plain_runs(words, 24, 3) if len(words) < 3000 else [(0, len(words), 2)]
        assert [tuple(r) for r in got[i + 1]["runs"]] == want, text
        gone = {at for start, length, period in want for at in range(start + period, start + length)}
        assert got[i + 1]["collapsed_text"] == b" ".join(w for at, w in enumerate(words) if at not in gone).decode()


def test_clashing_columns_and_no_rows(spark):
    docs = spark.createDataFrame([("a " * 30, 1, "x")], "text string, runs int, collapsed_text string")
    row = find_runs(docs).first()
    assert [tuple(r) for r in row["runs"]] == [(0, 30, 1)] and row["collapsed_text"] == "a"
    assert find_runs(docs.limit(0)).collect() == []
