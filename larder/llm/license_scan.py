"""Licence terms in texts: identifier tags, notice phrases and licence expressions.

One Aho-Corasick automaton finds all phrases in a single pass over a text's
words. Where an identifier tag stands, the expression after it (such as
``(MIT OR Apache-2.0) AND GPL-2.0-only WITH Classpath-exception-2.0``) is read
from the text as it came and evaluated by a shunting-yard parser.
"""

from __future__ import annotations

import re
from functools import cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.documents import attach

#: Phrases that every scan counts, with their labels.
BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

#: Further notice phrases, with the licence that each names.
NOTICE_PHRASES = {
    "apache license": "apache",
    "apache software license": "apache",
    "mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "lesser general public license": "lgpl",
    "library general public license": "lgpl",
    "affero general public license": "agpl",
    "creative commons attribution": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nc nd": "cc-by-nc-nd",
    "cc0": "cc0",
    "released into the public domain": "public-domain",
    "dedicated to the public domain": "public-domain",
    "no part of this publication may be reproduced": "reserved",
}

#: How much the terms of a licence ask of those who reuse the text, from 0 to 1.
DEMANDS = {
    "public-domain": 0.1, "cc0": 0.1, "unlicense": 0.1, "0bsd": 0.1,
    "mit": 0.2, "bsd": 0.2, "isc": 0.2, "apache": 0.2, "zlib": 0.2, "cc-by": 0.2,
    "mpl": 0.5, "epl": 0.5, "lgpl": 0.5, "cc-by-sa": 0.5,
    "gpl": 0.7, "agpl": 0.8,
    "cc-by-nd": 0.8, "cc-by-nc": 0.9, "cc-by-nc-sa": 0.9, "cc-by-nc-nd": 0.9,
    "reserved": 1.0,
}
UNKNOWN_DEMAND = 0.6
#: An exception loosens the licence that it is attached to by this much, down to the least demand.
EXCEPTION_RELIEF = 0.2
LEAST_DEMAND = 0.1

TAG = "spdx license identifier"
_TAG_TEXT = re.compile(r"spdx-license-identifier:[ \t]*", re.IGNORECASE | re.ASCII)
_TOKEN = re.compile(r"[ \t]*(\(|\)|[A-Za-z0-9][A-Za-z0-9.:+-]*)")
_BINDING = {"OR": 1, "AND": 2, "WITH": 3}
#: Parts of an identifier that give its version or variant.
_VERSION = re.compile(r"(-v?|v)[0-9]+(\.[0-9]+)*$|-only$|-or-later$|-clause$|\+$", re.ASCII)

#: Letters in lower case, digits and all bytes above ASCII stay; everything else separates words.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def family(identifier: str) -> str:
    """The licence that an identifier names, without version and variant: ``gpl`` for ``GPL-3.0-or-later``."""
    name = identifier.lower()
    while (short := _VERSION.sub("", name)) != name and short:
        name = short
    return name


def evaluate(text: str, begin: int = 0) -> tuple[list[str], float] | None:
    """Licences and demand of the expression that starts at a place in the text, or None if there is none.

    ``AND`` asks for both sides, so the greater demand counts; ``OR`` leaves the
    choice, so the lesser does; ``WITH`` loosens a licence by an exception. The
    expression ends where it cannot go on; what breaks off counts as far as it
    is whole. Operators are in capitals, as prose may follow a tag.
    """
    names: list[str] = []
    demands: list[float] = []
    operators: list[str] = []

    def apply() -> None:
        operator, right, left = operators.pop(), demands.pop(), demands.pop()
        demands.append({"AND": max(left, right), "OR": min(left, right),
                        "WITH": max(LEAST_DEMAND, left - right)}[operator])

    operand_next, at = True, begin
    while token := _TOKEN.match(text, at):
        word = token.group(1)
        if operand_next and word == "(":
            operators.append(word)
        elif operand_next and word != ")" and word not in _BINDING:
            if operators and operators[-1] == "WITH":
                demands.append(EXCEPTION_RELIEF)
            else:
                names.append(family(word.rstrip(".:")))
                demands.append(DEMANDS.get(names[-1], UNKNOWN_DEMAND))
            operand_next = False
        elif not operand_next and word in _BINDING:
            while operators and _BINDING.get(operators[-1], 0) >= _BINDING[word]:
                apply()
            operators.append(word)
            operand_next = True
        elif not operand_next and word == ")" and "(" in operators:
            while operators[-1] != "(":
                apply()
            operators.pop()
        else:
            break
        at = token.end()
    if operand_next:  # nothing followed the last operator
        while operators and operators[-1] == "(":
            operators.pop()
        operators = operators[:-1]
    operators = [o for o in operators if o != "("]
    while operators:
        apply()
    return (names, demands[0]) if demands else None


@cache
def _automaton() -> ahocorasick.Automaton:
    """Finds each phrase between single spaces; the value is (label, words, whether it is a base phrase)."""
    found = ahocorasick.Automaton()
    phrases = NOTICE_PHRASES | BASE_PHRASES | {TAG: None}
    for phrase, label in phrases.items():
        found.add_word(f" {phrase} ", (label, phrase.count(" ") + 1, phrase in BASE_PHRASES))
    found.make_automaton()
    return found


def scan(text: str) -> tuple[int, int, int | None, int | None, str, str, float]:
    """n_words, n_base, first_word, last_word, base_labels, labels and score of one text."""
    words = text.encode().translate(_WORD_BYTES).split()
    line = " " + b" ".join(words).decode("latin-1") + " "
    base, places, labels, tagged = set(), [], set(), False
    seen, counted = 0, 0
    for end, (label, size, is_base) in _automaton().iter(line):
        if label is None:
            tagged = True
            continue
        labels.add(label)
        if is_base:
            base.add(label)
            counted, seen = counted + line.count(" ", seen, end), end
            places.append(counted - size)
    demand = max((DEMANDS[label] for label in labels), default=0.0)
    if tagged:
        for tag in _TAG_TEXT.finditer(text):
            if found := evaluate(text, tag.end()):
                labels.update(found[0])
                demand = max(demand, found[1])
    return (len(words), len(places), min(places, default=None), max(places, default=None),
            ",".join(sorted(base)), ",".join(sorted(labels)), demand)


def scan_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """Find the licence terms of every text.

    Words are runs of letters, digits and characters beyond ASCII, with A-Z in
    lower case. Adds ``n_words``; ``n_base``, the places where a phrase of
    ``BASE_PHRASES`` stands; ``first_word`` and ``last_word``, the smallest and
    largest of these places in words from 0, or null; ``base_labels``; ``labels``,
    which also has the licences that ``NOTICE_PHRASES`` and identifier tags name;
    both distinct, sorted and joined by commas; and ``score``, how much the terms
    ask of those who reuse the text: 0 without any, 1 if all rights are reserved.
    Input columns of these names are replaced. A null text is empty.
    """
    fields = {"n_words": "long", "n_base": "long", "first_word": "long", "last_word": "long",
              "base_labels": "string", "labels": "string", "score": "double"}

    @F.pandas_udf(", ".join(f"{name} {kind}" for name, kind in fields.items()))
    def find(texts: pd.Series) -> pd.DataFrame:
        found = pd.DataFrame([scan(t) for t in texts.fillna("")], columns=list(fields))
        return found.astype({"first_word": "Int64", "last_word": "Int64"})

    return attach(docs, find(F.col(text)), {name: name for name in fields})
