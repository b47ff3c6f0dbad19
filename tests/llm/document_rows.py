"""Small document tables with odd rows, made up for the tests."""

from __future__ import annotations

import random

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def odd_texts() -> list[str | None]:
    """Nulls, empty and blank texts, repeats, long words, other scripts and edited copies."""
    draw = random.Random(11)
    words = ["the", "river", "Stone", "walks", "über", "día", "of", "a", "night", "x1", "don't", "--", "42"]
    base = [" ".join(draw.choices(words, k=n)) for n in (1, 2, 3, 8, 30, 60, 120, 400)]
    line = " ".join(draw.choices(words, k=20))
    long = base[-1]
    return [None, "", " ", "\n\t ", "a", *base, base[4], base[6], line + "\n" + line + "\n" + base[5],
            long[:900] + " changed here " + long[900:], base[5] + " " + long[200:700], "z" * 3000,
            "日本語 のテキスト Σας İx", "same " * 200, "<|endoftext|> tail <|startoftext|>", "é" * 40 + base[3]]


def table(spark, texts=None, first: int = 1):
    """A documents table, ids counting up, with nulls in other columns."""
    texts = odd_texts() if texts is None else texts
    rows = [(first + i, t, None if i % 5 == 0 else "en", "s", None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def by_id(df) -> dict[int, object]:
    return {r["doc_id"]: r for r in df.collect()}
