"""Near-duplicate documents by SimHash fingerprints, searched in BK-trees.

Fingerprints that differ in at most *r* of 64 bits agree on at least three of
*r + 3* blocks of bits. Each distinct fingerprint is therefore sent to one
shard for every choice of three blocks, with those bits as the shard's key, and
every close pair meets in some shard. A shard's fingerprints form a BK-tree,
whose children are keyed by their distance to the parent: a search within the
radius follows only the edges that the triangle inequality allows. Copies of a
text share a fingerprint, so a group of copies is one node however large it is.
Texts made from one template can crowd a shard with different fingerprints. Such
a shard is split by further bits and searched in several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.components import connected_components, saved

BITS = 64
SEED = 42
SHARED_BLOCKS = 3
#: Fingerprints in one tree; a search visits more of a fuller tree.
TREE_SIZE = 4096


def _simhash(text: str, shingle: int) -> int:
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    width = min(shingle, len(words))
    stops = (ends[width - 1:] - 1).tolist()
    starts = [0, *ends[:len(words) - width].tolist()]
    hashed = xxhash.xxh64_intdigest
    h = np.array([hashed(joined[a:b], SEED) for a, b in zip(starts, stops)], ">u8")
    ones = np.unpackbits(h.view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(h)).tobytes(), signed=True)


def simhash(text: Column, shingle: int = 3) -> Column:
    """64-bit fingerprint of a text's word shingles, as a signed long.

    Words are runs of characters other than ASCII white space, with A-Z in
    lower case. A bit is set if it is set in over half of the XXH64 hashes of
    the shingles, repeats included. A text shorter than a shingle is one
    shingle; a null text or one without words gives 0.
    """

    @F.pandas_udf("long")
    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series([_simhash(t, shingle) for t in texts.fillna("")], dtype="int64")

    return compute(text)


class BkTree:
    """Fingerprints as a tree whose edges are distances."""

    def __init__(self) -> None:
        self._values: list[int] = []
        self._children: list[dict[int, int]] = []

    def near(self, value: int, radius: int) -> Iterator[int]:
        """Numbers of the nodes within the radius, in no particular order."""
        todo = [0] if self._values else []
        while todo:
            node = todo.pop()
            distance = (self._values[node] ^ value).bit_count()
            if distance <= radius:
                yield node
            children = self._children[node]
            todo += [child for edge in range(distance - radius, distance + radius + 1)
                     if (child := children.get(edge)) is not None]

    def add(self, value: int) -> None:
        """Insert a value that the tree does not hold yet."""
        node, new = 0, len(self._values)
        while new:
            edge = (self._values[node] ^ value).bit_count()
            if edge not in self._children[node]:
                self._children[node][edge] = new
                break
            node = self._children[node][edge]
        self._values.append(value)
        self._children.append({})


def _forest(values: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that connect the values as all links within the radius would, one fewer than a group's size."""
    tree, group, links = BkTree(), list(range(len(values))), []

    def top(i: int) -> int:
        while group[i] != i:
            group[i] = i = group[group[i]]
        return i

    for i, value in enumerate(values):
        plain = value % (1 << BITS)  # a negative number's own bits are not those of the fingerprint
        for j in tree.near(plain, radius):
            if (a := top(i)) != (b := top(j)):
                group[max(a, b)] = min(a, b)
                links.append((value, values[j]))
        tree.add(plain)
    return links


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _finer(mask: int, radius: int) -> list[int]:
    """Masks with further bits, so that close values equal under ``mask`` are equal under one of them."""
    free = [b for b in range(BITS) if not mask >> b & 1]
    return [_signed(mask % (1 << BITS) | sum(1 << int(b) for b in part))
            for part in np.array_split(free, radius + 1) if len(part)]


def _trees(values: np.ndarray, mask: int, radius: int, size: int) -> Iterator[list[int]]:
    """Cut the values of a shard into sets of at most ``size`` that together hold every close pair."""
    if len(values) <= max(size, 1 << radius + 1):
        yield values.tolist()
        return
    for finer in _finer(mask, radius):
        bits = values & finer
        order = np.argsort(bits, kind="stable")
        for part in np.split(values[order], np.flatnonzero(np.diff(bits[order])) + 1):
            if len(part) > 1:
                yield from _trees(part, finer, radius, size)


def _search(shards: DataFrame, radius: int, size: int) -> DataFrame:
    """Links within each shard of (mask, bits, fp), whose rows lie together in one partition."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = pd.DataFrame({"mask": [], "bits": [], "fp": []}, dtype="int64")

        def links(rows: pd.DataFrame) -> pd.DataFrame:
            key = rows[["mask", "bits"]].to_numpy()
            cuts = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]).any(axis=1), True]) if len(rows) else np.zeros(1, int)
            values, found = rows["fp"].to_numpy(), []
            for at in np.flatnonzero(np.diff(cuts) > 1):
                for tree in _trees(values[cuts[at]:cuts[at + 1]], int(key[cuts[at], 0]), radius, size):
                    found += _forest(tree, radius)
            return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

        for batch in batches:  # a shard may run on into the next batch
            rows = pd.concat([rest, batch], ignore_index=True)
            last = (rows["mask"] == rows["mask"].iloc[-1]) & (rows["bits"] == rows["bits"].iloc[-1])
            rest = rows[last]
            yield links(rows[~last])
        yield links(rest)

    return shards.select("mask", "bits", "fp").sortWithinPartitions("mask", "bits").mapInPandas(search, "a long, b long")


def close_links(fingerprints: DataFrame, radius: int, size: int = TREE_SIZE) -> DataFrame:
    """Links (a, b) that join the distinct fingerprints of column ``fp`` as all close pairs would.

    Shards of more than ``size`` fingerprints are shuffled once more by further bits.
    """
    blocks = np.array_split(np.arange(BITS), radius + SHARED_BLOCKS)
    masks = [_signed(sum(1 << int(b) for i in chosen for b in blocks[i]))
             for chosen in combinations(range(len(blocks)), SHARED_BLOCKS)]
    finer = F.create_map(*[c for m in masks for c in (F.lit(m), F.array(*map(F.lit, _finer(m, radius))))])
    parts = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def sharded(rows: DataFrame, by: Column) -> DataFrame:
        rows = rows.select("fp", F.explode(by).alias("mask"))
        return rows.withColumn("bits", F.col("fp").bitwiseAND(F.col("mask"))).repartition(parts, "mask", "bits")

    counted = sharded(fingerprints, F.array(*map(F.lit, masks))).withColumn(
        "n", F.count("*").over(Window.partitionBy("mask", "bits")))
    crowded = sharded(counted.where(F.col("n") > size), finer[F.col("mask")])
    return (_search(counted.where(F.col("n").between(2, size)), radius, size)
            .unionByName(_search(crowded, radius, size)))


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, radius: int = 2,
                          key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, text_hash, fp, component, component_id) of every document.

    Documents whose fingerprints differ in at most ``radius`` bits are linked.
    ``component`` numbers their groups and ``component_id`` is the smallest key
    of the group. Null keys never name a group; a group of them alone has a
    null id. Repeated rows give repeated rows.
    """
    marked = saved(docs.select(F.col(key), F.xxhash64(text).alias("text_hash"),
                               simhash(F.col(text), shingle).alias("fp")))
    distinct = marked.groupBy("fp").agg(F.min(key).alias("first"))
    groups = connected_components(close_links(distinct, radius)).withColumnRenamed("node", "fp")
    placed = distinct.join(groups, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    names = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    named = placed.join(names, "component").select("fp", "component", "component_id")
    return marked.join(named, "fp").select(key, "text_hash", "fp", "component", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2,
                         key: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest key.

    A null key comes after all others, and one of several equal rows stays.
    """
    found = near_duplicate_groups(docs, shingle, radius, key, text)
    first = F.min(F.struct(F.col(key).isNull().alias("last"), F.col(key).alias("key"), "text_hash")).alias("first")
    stay = found.groupBy("component").agg(first).select("first.key", F.col("first.text_hash").alias("__hash"))
    own = docs.withColumn("__own", F.xxhash64(text))
    kept = own.join(stay, own[key].eqNullSafe(stay["key"]) & (own["__own"] == stay["__hash"]), "left_semi")
    return kept.dropDuplicates([key, "__own"]).drop("__own")
