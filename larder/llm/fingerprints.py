"""Fingerprints of texts that stay similar when part of a text changes.

Context-triggered piecewise hashing: a rolling hash over the last few bytes
decides where a chunk ends, so an edit moves only the borders next to it, and
each chunk becomes one letter. Doubling the block size keeps every other border
on average, so a text gets the smallest block size whose letters fit, together
with the letters at twice that size. Two fingerprints are compared by edit
distance wherever they have letters for the same block size.
"""

from __future__ import annotations

import hashlib
import zlib
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.documents import attach

LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
_CODES = np.zeros(128, np.int64)
_CODES[[ord(c) for c in LETTERS]] = range(64)
#: Letters of a fingerprint at one block size: as many as a machine word has bits.
MAX_LETTERS = 64
CONTEXT = 7
#: Doubling the block size must keep this share of the borders; half of them stay on average.
LEAST_KEPT = 0.3


@lru_cache(maxsize=64)
def fingerprint(text: str) -> str:
    """``block size:letters:letters at twice the size`` of a text; ``1::`` if it is empty."""
    raw = text.encode()
    data = np.frombuffer(raw, np.uint8).astype(np.uint32)
    rolling = data.copy()
    for back in range(1, CONTEXT):
        rolling[back:] += data[:-back] * np.uint32(pow(0x01000193, back, 1 << 32))
    rolling ^= rolling >> np.uint32(15)
    rolling *= np.uint32(0x2C1B3C6D)
    rolling ^= rolling >> np.uint32(13)
    rolling[rolling == 0] = 0xFFFFFFFF  # a run of NUL characters would be borders at every size
    # A border of block size 2**k is a hash below 2**(32 - k).
    step, ends = 0, np.arange(len(raw))
    wider = ends[rolling < np.uint32(1 << 31)]
    # Borders in a repeated passage vanish all at once; the size before that still tells the text's parts.
    while len(ends) >= MAX_LETTERS + (len(ends) > 0 and ends[-1] == len(raw) - 1) and len(wider) >= LEAST_KEPT * len(ends):
        step += 1
        ends, wider = wider, wider[rolling[wider] < np.uint32(1 << (31 - step))]
    return f"{1 << step}:{_letters(raw, ends)}:{_letters(raw, wider)}"


def _letters(raw: bytes, ends: np.ndarray) -> str:
    cuts = [0, *(ends + 1).tolist()]
    if cuts[-1] < len(raw):
        cuts.append(len(raw))
    if len(cuts) > MAX_LETTERS + 1:  # the last letter stands for all that is left
        cuts[MAX_LETTERS:] = [len(raw)]
    return "".join(LETTERS[zlib.crc32(raw[a:b]) & 63] for a, b in zip(cuts, cuts[1:]))


def edit_distances(left: list[str], right: list[str]) -> np.ndarray:
    """Levenshtein distance of each pair of at most 64 letters, all pairs at once.

    A column of the distance table is held as two bit masks (where it rises
    and where it falls), so one step handles a whole column of every pair.
    """
    n = len(left)
    one = np.uint64(1)
    sizes = np.array([len(s) for s in left])
    lengths = np.array([len(s) for s in right])
    where = np.zeros((n, 64), np.uint64)
    for i, s in enumerate(left):
        for j, c in enumerate(_CODES[np.frombuffer(s.encode(), np.uint8)].tolist()):
            where[i, c] |= one << np.uint64(j)
    other = np.zeros((n, MAX_LETTERS), np.int64)
    for i, s in enumerate(right):
        other[i, :len(s)] = _CODES[np.frombuffer(s.encode(), np.uint8)]
    last = one << np.maximum(sizes - 1, 0).astype(np.uint64)
    up, down, score = np.full(n, ~np.uint64(0)), np.zeros(n, np.uint64), sizes.copy()
    rows = np.arange(n)
    for j in range(int(lengths.max(initial=0))):
        same = where[rows, other[:, j]]
        across = (((same & up) + up) ^ up) | same
        rise, fall = down | ~(across | up), up & across
        score += np.where(j < lengths, ((rise & last) != 0).astype(np.int64) - ((fall & last) != 0), 0)
        rise, fall = rise << one | one, fall << one
        vertical = same | down
        up, down = fall | ~(vertical | rise), rise & vertical
    return np.where(sizes == 0, lengths, score)


def likeness(left: list[str], right: list[str]) -> np.ndarray:
    """How alike pairs of fingerprints are, from 0 to 1.

    The best agreement over the block sizes both have: one less the edit
    distance over the longer signature. Without a common block size it is 0.
    """
    out = np.zeros(len(left))
    pairs: list[tuple[int, str, str]] = []
    for i, (a, b) in enumerate(zip(left, right)):
        if a == b:
            out[i] = 1
            continue
        (size_a, *signs_a), (size_b, *signs_b) = a.split(":"), b.split(":")
        signs = {int(size_b) << k: s for k, s in enumerate(signs_b)}
        pairs += [(i, s, signs[size]) for k, s in enumerate(signs_a)
                  if (size := int(size_a) << k) in signs]
    if pairs:
        at, one, two = zip(*pairs)
        longer = np.maximum(1, [max(len(a), len(b)) for a, b in zip(one, two)])
        np.maximum.at(out, list(at), 1 - edit_distances(one, two) / longer)
    return out


def with_next_text(docs: DataFrame, order: str = "doc_id", text: str = "text",
                   into: str = "next_text") -> DataFrame:
    """Add the text of the next document in descending order; after the last comes the first.

    Rows are cut into ranges of the order column at its own quantiles and each
    range is sorted by itself, so no task sees the whole table. The first text
    of each range (one row per range) follows the last row of the range before.
    Equal ids are ordered by text, null ids come last, a null text is empty.
    """
    spark = docs.sparkSession
    ranges = max(2, int(spark.conf.get("spark.sql.shuffle.partitions")))
    cuts = sorted(set(docs.approxQuantile(order, [i / ranges for i in range(1, ranges)], 0.25 / ranges)))
    held = docs.withColumns({
        "__text": F.coalesce(F.col(text), F.lit("")),
        "__range": F.when(F.col(order).isNull(), -1).otherwise(
            F.size(F.filter(F.array(*map(F.lit, cuts)).cast("array<double>"),
                            lambda cut: cut <= F.col(order)))),
    })
    down = (F.col(order).desc_nulls_last(), F.col("__text").desc())
    firsts = held.groupBy("__range").agg(F.max(F.struct(order, "__text"))["__text"].alias("__first"))
    ordered = Window.orderBy(F.col("__range").desc())  # one row per range
    firsts = firsts.select("__range", F.coalesce(
        F.lead("__first").over(ordered),
        F.first("__first").over(ordered)).alias("__after"))
    return (held.withColumn(into, F.lead("__text").over(Window.partitionBy("__range").orderBy(*down)))
            .join(firsts, "__range")
            .withColumn(into, F.coalesce(into, "__after"))
            .drop("__range", "__text", "__after"))


def fingerprint_edits(docs: DataFrame, text: str = "text", next_text: str = "next_text") -> DataFrame:
    """Fingerprint every text and a version of it whose last third comes from another text.

    The edited text swaps the last ``floor(n / 3)`` characters for the first as
    many of ``next_text``, or for all of it if it is shorter. Adds ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint`` and the likeness
    of the text's fingerprint to the edited text's (``near_edited``) and to the
    other text's (``near_next``). Null texts count as empty.
    """
    kinds = {"n_chars": "long", "edited_sha256": "string", "fingerprint": "string",
             "edited_fingerprint": "string", "near_edited": "double", "near_next": "double"}

    @F.pandas_udf(", ".join(f"{name} {kind}" for name, kind in kinds.items()))
    def compare(texts: pd.Series, others: pd.Series) -> pd.DataFrame:
        rows, nexts = [], []
        for own, other in zip(texts.fillna(""), others.fillna("")):
            third = len(own) // 3
            edited = own[:len(own) - third] + other[:third]
            rows.append((len(own), hashlib.sha256(edited.encode()).hexdigest(),
                         fingerprint(own), fingerprint(edited)))
            nexts.append(fingerprint(other))
        out = pd.DataFrame(rows, columns=list(kinds)[:4])
        out["near_edited"] = likeness(out["fingerprint"].tolist(), out["edited_fingerprint"].tolist())
        out["near_next"] = likeness(out["fingerprint"].tolist(), nexts)
        return out

    return attach(docs, compare(F.col(text), F.col(next_text)), {name: name for name in kinds})
