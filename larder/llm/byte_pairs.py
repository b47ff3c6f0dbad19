"""Byte-pair encoding and decoding over a trie of distinct words.

A byte-pair encoding has two properties that make a trie enough. Cutting an
encoding after any of its tokens leaves the encoding of the text up to there,
and two tokens may stand next to each other only if encoding their joined bytes
gives the same two tokens back. So the state of a prefix is its *last token*:
the one token ending there that may follow the last token of what precedes it.
Words are inserted into a trie in sorted order, which visits it depth first;
each new node works out its last token from the nodes above it, and a prefix
that many words share is worked out once. A word's tokens are then read off by
stepping back from its node, last token by last token.
"""

from __future__ import annotations

import hashlib
import json
import struct
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.documents import attach
from larder.llm.word_split import SPACED_WORDS, UNUSUAL

#: Nodes, words and token pairs a Python worker remembers before it starts
#: afresh. Results do not depend on them; they only bound its memory.
MAX_NODES = 1_500_000
MAX_WORDS = 600_000
MAX_PAIRS = 400_000


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class TrieEncoder:
    """Encodes and decodes with one byte-level vocabulary file."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        letters = byte_letters()

        def to_bytes(piece: str) -> bytes:
            return bytes(letters[c] for c in piece)

        self._library = Tokenizer.from_file(path)
        self.ids = {to_bytes(piece): i for piece, i in spec["model"]["vocab"].items()}
        self._ranks: dict[tuple[bytes, bytes], int] = {}
        self._halves: dict[bytes, tuple[bytes, bytes]] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            pair = tuple(map(to_bytes, merge.split(" ") if isinstance(merge, str) else merge))
            self._ranks[pair] = rank
            if self._halves.setdefault(pair[0] + pair[1], pair) != pair:
                raise ValueError(f"two merges make the token {pair[0] + pair[1]!r}")
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = 1 + max([*self.ids.values(), *self.special.values()])
        self.pieces = [b""] * size
        for piece, i in [*self.ids.items(), *((s.encode(), i) for s, i in self.special.items())]:
            self.pieces[i] = piece
        self._longest = max(map(len, self.ids))
        self._reached = {t for t in self.ids if self._merge(t) == [t]}
        self._sides: tuple[dict, dict] = ({}, {})
        self._beside: dict[tuple[bytes, bytes], bool] = {}
        self._forget()

    def _forget(self) -> None:
        self._edges: dict[int, int] = {}
        self._last: list[bytes] = [b""]
        self._words: dict[str, bytes] = {}

    def _merge(self, text: bytes) -> list[bytes]:
        """Plain merging, lowest rank first; used once for each token of the vocabulary."""
        parts = [text[i:i + 1] for i in range(len(text))]
        while len(parts) > 1:
            rank, at = min((self._ranks.get(pair, len(self._ranks)), i)
                           for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == len(self._ranks):
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _side(self, token: bytes, right: bool) -> list[tuple[bytes, int]]:
        """Tokens that stand at one end of a token while it is built, each with the rank that ends it."""
        known = self._sides[right]
        if token not in known:
            out, part, ends = [], token, len(self._ranks)
            while True:
                out.append((part, ends))
                if part not in self._halves:
                    break
                halves = self._halves[part]
                part, ends = halves[right], self._ranks[halves]
            known[token] = out
        return known[token]

    def _may_follow(self, before: bytes, token: bytes) -> bool:
        """Whether no merge reaches across the border while the two tokens are built.

        A merge across needs both its parts to stand at the border when its rank
        has its turn. Of two merges of one rank the left one comes first.
        """
        if not before:
            return True
        key = (before, token)
        if key not in self._beside:
            if len(self._beside) > MAX_PAIRS:
                self._beside.clear()
            rank = self._ranks.get
            self._beside[key] = not any(
                left_ends > r <= right_ends
                for left, left_ends in self._side(before, True)
                for right, right_ends in self._side(token, False)
                if (r := rank((left, right))) is not None)
        return self._beside[key]

    def _insert(self, word: bytes) -> bytes:
        """Walk the word into the trie and return its ids as little-endian 32-bit integers."""
        edges, last, path, node = self._edges, self._last, [0], 0
        for depth, byte in enumerate(word, start=1):
            edge = node << 8 | byte
            node = edges.get(edge)
            if node is None:
                for start in range(max(0, depth - self._longest), depth):
                    token = word[start:depth]
                    if token in self._reached and self._may_follow(last[path[start]], token):
                        break
                node = edges[edge] = len(last)
                last.append(token)
            path.append(node)
        out, depth = [], len(word)
        while depth:
            token = self._last[path[depth]]
            out.append(self.ids[token])
            depth -= len(token)
        return struct.pack(f"<{len(out)}I", *reversed(out))

    def _split(self, text: str) -> list[str]:
        if UNUSUAL.search(text):
            cut = self._library.pre_tokenizer.pre_tokenize_str(text)
            return [text[begin:end] for _, (begin, end) in cut]
        return SPACED_WORDS.findall(text)

    def _sections(self, text: str) -> list[tuple[str, bytes]]:
        """Text cut at special tokens: (ordinary text, ids of the special token after it)."""
        cuts = [(text.find(s), s) for s in self.special if s in text]
        if not cuts:
            return [(text, b"")]
        at, special = min(cuts)
        ids = np.array([self.special[special]], "<u4").tobytes()
        out = [(text[:at], ids)]
        rest = text[at + len(special):]
        while special in rest and len(self.special) == 1:
            head, rest = rest.split(special, 1)
            out.append((head, ids))
        return out + (self._sections(rest) if rest else [])

    def encode_batch(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, as little-endian unsigned 32-bit integers."""
        cut = [[(self._split(part), after) for part, after in self._sections(text)]
               for text in texts]
        if len(self._last) > MAX_NODES or len(self._words) > MAX_WORDS:
            self._forget()
        known = self._words
        met = set().union(*(words for sections in cut for words, _ in sections))
        for word in sorted(met.difference(known)):
            known[word] = self._insert(word.encode())
        return [b"".join(b"".join(map(known.__getitem__, words)) + after
                         for words, after in sections) for sections in cut]

    def decode(self, ids: bytes) -> str:
        """Text of little-endian unsigned 32-bit ids, special tokens included."""
        pieces = map(self.pieces.__getitem__, np.frombuffer(ids, "<u4").tolist())
        return b"".join(pieces).decode("utf-8", errors="replace")


@lru_cache(maxsize=2)
def encoder(path: str) -> TrieEncoder:
    return TrieEncoder(path)


def encoded(text: Column, path: str) -> Column:
    """Token ids of a text column, as binary little-endian unsigned 32-bit integers."""

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        return pd.Series(encoder(path).encode_batch(texts.fillna("").tolist()), dtype=object)

    return encode(text)


def decoded(ids: Column, path: str) -> Column:
    """Text of a column of encoded ids."""

    @F.pandas_udf("string")
    def decode(values: pd.Series) -> pd.Series:
        return pd.Series([encoder(path).decode(v or b"") for v in values], dtype=object)

    return decode(ids)


def round_trip(docs: DataFrame, path: str, text: str = "text") -> DataFrame:
    """Add the token count of every text and digests of its ids and of its decoded text.

    Adds ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` (a column of that
    name in the input is replaced). A null text counts as empty: no tokens.
    Repeated rows give repeated rows.
    """

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pd.Series) -> pd.DataFrame:
        own, rows = encoder(path), []
        for ids in own.encode_batch(texts.fillna("").tolist()):
            rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(),
                         hashlib.sha256(own.decode(ids).encode()).hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    names = ("n_tokens", "ids_sha256", "decoded_sha256")
    return attach(docs, digests(F.col(text)), {n: n for n in names})
