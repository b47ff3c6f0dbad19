"""Licence phrases against a plain word search, and licence expressions with known values.

All texts are made up for the tests.
"""

from __future__ import annotations

import random
import re

import pytest

from larder.llm.license_scan import BASE_PHRASES, evaluate, scan_licenses
from document_rows import by_id, odd_texts, table


def plain_scan(text: str | None) -> tuple:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    places = sorted((i, label) for phrase, label in BASE_PHRASES.items() for i in range(len(words))
                    if words[i:i + phrase.count(" ") + 1] == phrase.split())
    starts = [i for i, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})))


def test_base_phrases_match_a_word_search(spark):
    draw = random.Random(2)
    parts = ["cc", "by", "CC BY", "cc-by", "general", "General Public License", "public", "license", "all",
             "rights", "reserved.", "All Rights\nReserved", "é", "x1", " ", "_", "ccby", "\x85"]
    texts = odd_texts() + ["".join(draw.choice(parts) + draw.choice([" ", " ", "-", "\n", ""])
                                   for _ in range(draw.randint(1, 60))) for _ in range(300)]
    got = by_id(scan_licenses(table(spark, texts)))
    for i, text in enumerate(texts):
        row = got[i + 1]
        assert (row["n_words"], row["n_base"], row["first_word"], row["last_word"], row["base_labels"]) == plain_scan(text)
        assert set(row["base_labels"].split(",")) <= set(row["labels"].split(",")) | {""}
        assert 0 <= row["score"] <= 1


@pytest.mark.parametrize("expression, names, demand", [
    ("MIT", ["mit"], 0.2),
    ("MIT OR GPL-3.0-or-later", ["mit", "gpl"], 0.2),
    ("MIT AND GPL-2.0-only", ["mit", "gpl"], 0.7),
    ("MIT OR GPL-3.0 AND MPL-2.0", ["mit", "gpl", "mpl"], 0.2),
    ("(MIT OR GPL-3.0) AND MPL-2.0", ["mit", "gpl", "mpl"], 0.5),
    ("GPL-2.0-only WITH Classpath-exception-2.0 OR AGPL-3.0", ["gpl", "agpl"], 0.5),
    ("BSD-3-Clause. This file and more", ["bsd"], 0.2),
    ("(MIT AND (GPL-3.0", ["mit", "gpl"], 0.7),
    ("MIT AND", ["mit"], 0.2),
    ("MIT AND (", ["mit"], 0.2),
    ("MIT) OR GPL-3.0", ["mit"], 0.2),
    ("CC0-1.0 */", ["cc0"], 0.1),
])
def test_expressions(expression, names, demand):
    found, value = evaluate(expression)
    assert (found, round(value, 9)) == (names, demand)


def test_no_expression():
    assert evaluate("") is None and evaluate("OR MIT") is None and evaluate("((") is None


def test_tags_and_notices(spark):
    texts = ["# SPDX-License-Identifier: (Apache-2.0 OR MIT) AND LGPL-2.1+\ncode", "Released under the MIT License.",
             "The river is reserved for all.", "CC BY-NC 4.0", "spdx license identifier"]
    got = by_id(scan_licenses(table(spark, texts)))
    assert [got[i + 1]["labels"] for i in range(5)] == ["apache,lgpl,mit", "mit", "", "cc-by,cc-by-nc", ""]
    assert [got[i + 1]["score"] for i in range(5)] == [0.5, 0.2, 0.0, 0.9, 0.0]


def test_clashing_columns_and_no_rows(spark):
    docs = spark.createDataFrame([("All rights reserved", 7, "old")], "text string, score int, labels string")
    row = scan_licenses(docs).first()
    assert (row["score"], row["labels"]) == (1.0, "reserved")
    assert scan_licenses(docs.limit(0)).collect() == []
