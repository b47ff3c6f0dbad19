"""Packing tokenized documents into sequences of a fixed length.

Only the lengths decide how pieces fit, and there are no more different lengths
than tokens in a sequence. So the packing is planned on the counts by length: a
*pattern* of lengths that fill one sequence is used for as many sequences as
the counts allow. The plan is small at any corpus size, and each piece finds
its place from its number among the pieces of its length.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections import Counter
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.byte_pairs import byte_letters
from larder.llm.components import saved
from larder.llm.word_split import BARE_WORDS, UNUSUAL

#: Stands for the end of a word while its bytes are merged.
END = b"\x01"
#: Pieces of one length numbered by one task, on average.
ROWS_PER_SHARE = 200_000


class WordEncoder:
    """Ids of a byte-level tokenizer that lower-cases and marks the ends of words.

    Merging whole corpora is left to tiktoken, which is several times faster
    than the library the vocabulary file is for and gives the same ids once the
    file is put in its terms: an end mark is a byte after each word, and
    attaching it to the last byte comes before every merge. Texts outside the
    Latin range or with special tokens go to the file's own library.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        import tiktoken
        from tokenizers import Tokenizer

        self._library = Tokenizer.from_file(path)
        self._library.no_truncation()
        self._library.no_padding()
        self._special = [t.content for t in self._library.get_added_tokens_decoder().values()]
        with open(path, encoding="utf-8") as f:
            model = json.load(f)["model"]
        suffix, letters = model["end_of_word_suffix"], byte_letters()

        def to_bytes(piece: str) -> bytes:
            ended = piece.endswith(suffix)
            return bytes(letters[c] for c in piece.removesuffix(suffix)) + END * ended

        ranks = {bytes([b]): b for b in range(256)}
        ranks |= {bytes([b]) + END: 256 + b for b in range(256)}
        for merge in model["merges"]:
            ranks[b"".join(map(to_bytes, merge.split(" ") if isinstance(merge, str) else merge))] = len(ranks)
        self._ids = np.zeros(len(ranks), "<u4")
        for piece, i in model["vocab"].items():
            self._ids[ranks[to_bytes(piece)]] = i
        end = re.escape(END.decode())
        self._merger = tiktoken.Encoding("words", pat_str=f"[^{end}]+{end}", mergeable_ranks=ranks,
                                         special_tokens={})

    def _encode(self, text: str) -> bytes:
        if UNUSUAL.search(text) or END.decode() in text or any(s in text for s in self._special):
            ids = np.array(self._library.encode(text, add_special_tokens=False).ids, "<u4")
        else:
            words = BARE_WORDS.findall(text.lower())
            ids = self._ids[self._merger.encode_to_numpy(END.decode().join([*words, ""]))]
        return ids.tobytes()

    def encode_batch(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        return [self._encode(t) for t in texts]


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def token_pieces(docs: DataFrame, path: str, capacity: int, end_id: int,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece of at most ``capacity`` tokens: (key, piece, start, length, ids_crc32).

    A document is its token ids followed by ``end_id``; a null text is empty.
    """

    @F.pandas_udf("array<struct<piece:int,start:long,length:long,ids_crc32:long>>")
    def cut(texts: pd.Series) -> pd.Series:
        end, out = np.array([end_id], "<u4").tobytes(), []
        for ids in encoder(path).encode_batch(texts.fillna("").tolist()):
            ids += end
            out.append([{"piece": i, "start": i * capacity, "length": len(part) // 4, "ids_crc32": zlib.crc32(part)}
                        for i in range(-(-len(ids) // (4 * capacity)))
                        if (part := ids[4 * capacity * i:4 * capacity * (i + 1)])])
        return pd.Series(out, dtype=object)

    return docs.select(F.col(key), F.explode(cut(F.col(text))).alias("cut")).select(key, "cut.*")


def plan_patterns(counts: np.ndarray, capacity: int) -> list[tuple[int, Counter]]:
    """(sequences, {length: pieces}) patterns that use up ``counts[length]`` pieces.

    A sequence takes the longest piece left and then, again and again, the
    longest that fits. Then its smallest piece is exchanged for the two left
    pieces that fill the gap it leaves most tightly, while that gains anything.
    """
    left, out = counts.astype(np.int64).copy(), []
    lengths = np.arange(capacity + 1)

    def fitting() -> np.ndarray:
        """For each gap, the longest piece left that fits it; 0 if none."""
        return np.maximum.accumulate(np.where(left > 0, lengths, 0))

    while left.any():
        start, gap, bin_ = left.copy(), capacity, Counter()
        while gap and (length := int(fitting()[gap])):
            taken = min(int(left[length]), gap // length)
            bin_[length] += taken
            left[length] -= taken
            gap -= taken * length
        while gap:
            small = min(bin_)
            room, best = gap + small, fitting()
            first = np.flatnonzero(left[:room + 1])
            first = first[first < room]
            second = best[room - first]
            twice = (second == first) & (left[first] < 2)  # the only one of its length is taken
            second = np.where(twice, best[np.maximum(first - 1, 0)], second)
            total = np.where(second > 0, first + second, 0)
            if not len(total) or total.max() <= small:
                break
            at = int(total.argmax())
            bin_ -= Counter([small])
            left[small] += 1
            for length in (int(first[at]), int(second[at])):
                bin_[length] += 1
                left[length] -= 1
            gap = room - int(total[at])
        times = min(int(start[length]) // n for length, n in bin_.items())
        left = start
        for length, n in bin_.items():
            left[length] -= times * n
        out.append((times, bin_))
    return out


def _places(patterns: list[tuple[int, Counter]]) -> pd.DataFrame:
    """Where the pieces of each length go: runs of piece numbers and their sequences."""
    used, rows, sequence = Counter(), [], 0
    for times, bin_ in patterns:
        offset = 0
        for length, n in sorted(bin_.items(), reverse=True):
            rows.append((length, used[length], used[length] + n * times, n, sequence, offset))
            used[length] += n * times
            offset += n * length
        sequence += times
    return pd.DataFrame(rows, columns=["length", "begin", "end", "each", "sequence", "at"], dtype="int64")


def pack(pieces: DataFrame, capacity: int, order: tuple[str, ...]) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``capacity``.

    Pieces of one length are interchangeable; ``order`` says which goes first.
    Sequences are filled from offset 0 without gaps.
    """
    pieces = saved(pieces)
    counts = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():  # at most one row per length
        counts[row["length"]] = row["count"]
    spark = pieces.sparkSession
    places = spark.createDataFrame(_places(plan_patterns(counts, capacity)),
                                   "length long, begin long, end long, each long, sequence long, at long")
    # Number the pieces of a length share by share, so a common length is not one task's work.
    shares = int(counts.max()) // ROWS_PER_SHARE + 8
    pieces = pieces.withColumn("share", F.pmod(F.xxhash64(*order), F.lit(shares)))
    before = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (pieces.groupBy("length", "share").count()
             .select("length", "share", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before")))
    within = Window.partitionBy("length", "share").orderBy(*order)
    numbered = (pieces.withColumn("number", F.row_number().over(within) - 1)
                .join(sizes, ["length", "share"])
                .withColumn("number", F.col("number") + F.col("before")))
    place = F.col("number") - F.col("begin")
    return (numbered.join(F.broadcast(places), "length")
            .where((F.col("number") >= F.col("begin")) & (F.col("number") < F.col("end")))
            .withColumn("sequence_id", F.col("sequence") + F.floor(place / F.col("each")))
            .withColumn("offset", F.col("at") + F.pmod(place, F.col("each")) * F.col("length"))
            .drop("share", "number", "before", "begin", "end", "each", "sequence", "at"))


def pack_documents(docs: DataFrame, path: str, capacity: int = 4096, end_id: int = 1,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenize whole documents and pack them into sequences of at most ``capacity`` tokens.

    Returns (key, piece, start, length, ids_crc32, sequence_id, offset), one row
    per piece. Only documents longer than a sequence are cut. A null or empty
    text is its end id alone. Other input columns are not carried along.
    """
    pieces = token_pieces(docs, path, capacity, end_id, key, text)
    return pack(pieces, capacity, (key, "piece", "ids_crc32"))
