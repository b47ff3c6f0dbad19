"""Cutting texts into the words that a tokenizer encodes one by one.

The tokenizers cut a text with a pattern over Unicode classes before merging.
Texts in Latin letters, which are most of a corpus, are cut here with the same
pattern written out as plain character ranges, which Python's own ``re`` runs
several times faster than class lookups. Every other text is left to the
tokenizer library, so the words are the library's own in either case.
"""

from __future__ import annotations

import re
import unicodedata

_LIMIT = 0x300
#: Characters outside the ranges below: their text goes to the library. The
#: dotted capital I grows when lower-cased, so it is left out as well.
UNUSUAL = re.compile("[^\x00-įı-˿‐-‧€]")


def _ranges(wanted) -> str:
    """The characters below the limit that ``wanted`` accepts, as a regex class body."""
    out, start = [], None
    for code in range(_LIMIT + 1):
        inside = code < _LIMIT and wanted(chr(code))
        if inside and start is None:
            start = code
        elif not inside and start is not None:
            out.append(f"\\u{start:04x}-\\u{code - 1:04x}")
            start = None
    return "".join(out)


LETTER = _ranges(lambda c: unicodedata.category(c)[0] == "L")
NUMBER = _ranges(lambda c: unicodedata.category(c)[0] == "N")
SPACE = r"\t-\r \x85\xa0"
_ENDINGS = "'s|'t|'re|'ve|'m|'ll|'d"

#: A leading space belongs to the word after it.
SPACED_WORDS = re.compile(
    f"{_ENDINGS}| ?[{LETTER}]+| ?[{NUMBER}]+| ?[^{SPACE}{LETTER}{NUMBER}]+"
    f"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
#: White space is dropped and each digit stands alone.
BARE_WORDS = re.compile(f"{_ENDINGS}|[{LETTER}]+|[{NUMBER}]|[^{SPACE}{LETTER}{NUMBER}]+")
