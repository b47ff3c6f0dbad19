"""Removing passages that earlier documents already hold, by enhanced suffix arrays.

A suffix array of the whole corpus would not fit anywhere, and few of its
suffixes take part in a repeat across documents. So it is built in pieces, over
the places that may repeat:

1. Distinct texts are shelved: a few megabytes of them per row.
2. *Anchors* are picked in every text: the byte strings with the lowest hash in
   some window. The pick depends on the window alone, so equal passages have
   equal anchors. Anchors that only one text holds are dropped.
3. Around each remaining anchor a snippet is cut that holds every passage of
   the least length around the anchor. Snippets with the same anchor meet in
   one bucket; equal snippets of a shelf go as one.
4. Each bucket's snippets get an enhanced suffix array. A stack scan over its
   longest common prefixes walks the tree of LCP intervals; an interval whose
   occurrences have different bytes before them cannot be extended to the left,
   which makes it a *maximal repeat* with all its occurrences.
5. Every occurrence outside the earliest document of its repeat is removed. A
   repeat longer than a snippet comes as overlapping ones with the same union.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.components import saved
from larder.llm.suffixes import intervals, repeated_suffixes

#: Bytes of text on a shelf, and of all texts for each bucket of anchors.
SHELF_BYTES = 8 << 20
BUCKET_BYTES = 16 << 20
#: Bytes hashed together, and snippets sorted together; they only bound memory.
CHUNK = 1 << 20
MAX_SNIPPETS = 8000
#: Stands for a missing document id, which comes after all others.
NO_ID = np.iinfo(np.int64).max

_U64 = np.uint64


def _rolling(data: np.ndarray, width: int) -> np.ndarray:
    """64-bit hash of the ``width`` bytes from each position on; the array is shorter by the rest."""
    power, have = 0x9E3779B97F4A7C15, 1
    part = data.astype(_U64) + _U64(1)
    out, used, scale = None, 0, 1
    while True:  # join doubled widths by the binary digits of the width
        if width & have:
            shifted = part[used:]
            out = shifted if out is None else out[:len(shifted)] + shifted * _U64(scale)
            used, scale = used + have, scale * power % (1 << 64)
        if have * 2 > width:
            break
        part = part[:-have] + part[have:] * _U64(power)
        power, have = power * power % (1 << 64), have * 2
    out = out[:len(data) - width + 1].copy()
    out ^= out >> _U64(32)
    out *= _U64(0xD6E8FEB86659FD93)
    out ^= out >> _U64(32)
    return out


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over each run of ``width`` values."""
    out, have = values, 1
    while have * 2 <= width:
        out, have = pick(out[:-have], out[have:]), have * 2
    return pick(out[:len(values) - width + 1], out[width - have:]) if have < width else out


def anchors(data: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """(positions, hashes) of anchors: every run of ``least`` bytes holds one, picked by the run alone."""
    width = least // 2 + 1
    window = least - width + 1
    places, hashes = [], []
    for begin in range(0, max(1, len(data) - least + 1), CHUNK):
        # The overlap lets every position see all windows that it is in.
        low = max(0, begin - window + 1)
        part = data[low:begin + CHUNK + least - 1]
        if len(part) < least:
            continue
        hashed = _rolling(part, width)
        order = (hashed >> _U64(32)).astype(np.uint32)
        lowest = _sliding(order, window, np.minimum)
        edge = np.zeros(window - 1, np.uint32)
        chosen = np.flatnonzero(order == _sliding(np.concatenate([edge, lowest, edge]), window, np.maximum))
        places.append(chosen + low)
        hashes.append(hashed[chosen])
    if not places:
        return np.zeros(0, np.int64), np.zeros(0, _U64)
    place, first = np.unique(np.concatenate(places), return_index=True)
    return place, np.concatenate(hashes)[first]


class Shelf:
    """Texts of one row, as bytes behind each other."""

    def __init__(self, row: pd.Series):
        self.name = int(row["shelf"])
        self.sizes = np.frombuffer(row["sizes"], "<i8")
        self.ids = np.frombuffer(row["ids"], "<i8")
        self.keys = np.frombuffer(row["keys"], "<i8").reshape(-1, 2)
        self.data = np.frombuffer(zstandard.ZstdDecompressor().decompress(row["data"]), np.uint8)
        self.ends = np.cumsum(self.sizes)

    def by_bucket(self, least: int, buckets: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """(bucket, places, texts, marks) of the anchors, sorted by mark within each bucket."""
        place, hashed = anchors(self.data, least)
        hashed *= _U64(0x9FB21C651E98DF25)  # anchors were picked for their low hashes
        hashed ^= hashed >> _U64(32)
        hashed *= _U64(0xD6E8FEB86659FD93)
        bucket = ((hashed >> _U64(32)) * _U64(buckets) >> _U64(32)).astype(np.int64)
        mark = (hashed & _U64(0xFFFFFFFF)).astype(np.int64)
        order = np.argsort(bucket << 32 | mark, kind="stable")
        place, mark, bucket = place[order], mark[order], bucket[order]
        text = np.searchsorted(self.ends, place, side="right")
        cuts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1], True]) if len(bucket) else np.zeros(1, int)
        for a, b in zip(cuts, cuts[1:]):
            yield int(bucket[a]), place[a:b], text[a:b], mark[a:b]


def _heads(values: np.ndarray) -> np.ndarray:
    return np.r_[True, values[1:] != values[:-1]] if len(values) else np.zeros(0, bool)


def _shelve(texts: DataFrame) -> DataFrame:
    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names, held, size = np.random.default_rng(), [], 0

        def shelf() -> pd.DataFrame:
            raw, ids, keys = zip(*held)
            return pd.DataFrame({
                "shelf": [int(names.integers(1 << 62))],
                "ids": [np.array(ids, "<i8").tobytes()], "keys": [np.array(keys, "<i8").tobytes()],
                "sizes": [np.array([len(r) for r in raw], "<i8").tobytes()],
                "data": [zstandard.ZstdCompressor(level=1).compress(b"".join(raw))]})

        for batch in batches:
            for text, first, *keys in zip(batch["text"], batch["first"], batch["k1"], batch["k2"]):
                raw = text.encode()
                held.append((raw, first, keys))
                size += len(raw)
                if size >= SHELF_BYTES:
                    yield shelf()
                    held, size = [], 0
        if held:
            yield shelf()

    return texts.mapInPandas(fill, "shelf long, ids binary, keys binary, sizes binary, data binary")


def _shared_marks(shelves: DataFrame, least: int, buckets: int) -> DataFrame:
    """(shelf, bucket, shared): which of a shelf's distinct anchors another text holds too, as bits."""

    def offer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, row in batch.iterrows():
                shelf, rows = Shelf(row), []
                for bucket, _, text, mark in shelf.by_bucket(least, buckets):
                    head = np.flatnonzero(_heads(mark))
                    several = np.maximum.reduceat(text, head) != np.minimum.reduceat(text, head)
                    rows.append((bucket, shelf.name, mark[head].astype("<u4").tobytes(), np.packbits(several).tobytes()))
                yield pd.DataFrame(rows, columns=["bucket", "shelf", "marks", "several"])

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        marks = [np.frombuffer(m, "<u4") for m in rows["marks"]]
        joined = np.concatenate(marks)
        several = np.concatenate([np.unpackbits(np.frombuffer(s, np.uint8), count=len(m)).astype(bool)
                                  for s, m in zip(rows["several"], marks)])
        ordered = np.sort(joined)
        twice = np.unique(np.r_[ordered[1:][ordered[1:] == ordered[:-1]], joined[several]])
        shared = np.isin(joined, twice)
        parts = np.split(shared, np.cumsum([len(m) for m in marks])[:-1])
        return pd.DataFrame({"shelf": rows["shelf"], "bucket": rows["bucket"],
                             "shared": [np.packbits(p).tobytes() for p in parts]})

    return (shelves.mapInPandas(offer, "bucket long, shelf long, marks binary, several binary")
            .groupBy("bucket").applyInPandas(compare, "shelf long, bucket long, shared binary"))


def _snippets(shelf: Shelf, shared: dict[int, bytes], least: int, buckets: int) -> Iterator[tuple]:
    """Snippets around shared anchors by bucket, and spans that the shelf itself shows to be repeats.

    Yields (bucket, columns): the anchors' marks, a table of bytes with the
    anchor at the same place in every row, where the row's own text begins and
    ends in it, where its first column lies on the shelf, and the document ids.
    Spans come last, under a negative bucket, as (begins, sizes).
    """
    window = least - least // 2
    width = window - 1 + least
    own_begin, own_size = [], []
    for bucket, place, text, mark in shelf.by_bucket(least, buckets):
        head = _heads(mark)
        bits = np.unpackbits(np.frombuffer(shared[bucket], np.uint8), count=int(head.sum())).astype(bool)
        chosen = bits[np.cumsum(head) - 1]
        place, text, mark = place[chosen], text[chosen], mark[chosen]
        origin = place - window + 1
        lead = np.maximum(shelf.ends[text] - shelf.sizes[text] - origin, 0)
        end = np.minimum(shelf.ends[text] - origin, width)
        fits = end - lead >= least
        origin, lead, end, mark, ids = origin[fits], lead[fits], end[fits], mark[fits], shelf.ids[text[fits]]
        if not len(origin):
            continue
        column = np.arange(width)
        at = np.clip(origin[:, None] + column, 0, len(shelf.data) - 1)
        table = np.where((column >= lead[:, None]) & (column < end[:, None]), shelf.data[at], 0).astype(np.uint8)
        (mark, table, lead, end, origin, ids), later = _copies_last(mark, table, lead, end, origin, ids)
        own_begin.append((origin + lead)[later])
        own_size.append((end - lead)[later])
        yield bucket, [x[~later] for x in (mark, table, lead, end, origin, ids)]
    if own_begin:
        yield -1 - shelf.name % buckets, [np.concatenate(own_begin), np.concatenate(own_size)]


def _copies_last(mark: np.ndarray, table: np.ndarray, lead: np.ndarray, end: np.ndarray, origin: np.ndarray,
                 ids: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Snippets in an order that puts equal ones together, and which of them an earlier document has too."""
    order = np.lexsort((ids, lead << 32 | end, _row_codes(table), mark))
    out = [x[order] for x in (mark, table, lead, end, origin, ids)]
    new = (out[1][1:] != out[1][:-1]).any(axis=1)
    for x in (out[0], out[2], out[3]):
        new |= x[1:] != x[:-1]
    first = np.maximum.accumulate(np.where(np.r_[True, new], np.arange(len(order)), 0))
    return out, out[5] > out[5][first]


def _row_codes(table: np.ndarray) -> np.ndarray:
    """A hash of each row of bytes."""
    code = np.zeros(len(table), _U64)
    for i in range(0, table.shape[1], 8):
        eight = np.zeros((len(table), 8), np.uint8)
        eight[:, :table[:, i:i + 8].shape[1]] = table[:, i:i + 8]
        code = (code ^ eight.view(_U64)[:, 0]) * _U64(0x9FB21C651E98DF25)
        code ^= code >> _U64(29)
    return code


def _groups(values: np.ndarray) -> list[np.ndarray]:
    """Places of each distinct value."""
    order = np.argsort(values, kind="stable")
    return np.split(order, np.flatnonzero(_heads(values[order]))[1:])


def _portions(mark: np.ndarray, table: np.ndarray, lead: np.ndarray, end: np.ndarray,
              least: int) -> Iterator[tuple[np.ndarray, int, int]]:
    """(rows, low, high): snippets to compare with each other, for repeats that begin in columns low to high.

    Anchors are taken together up to a number of snippets. If one anchor alone
    has more, the columns are halved: all repeats that begin in one half share
    the bytes in their middle, so only snippets with equal middles belong together.
    """
    columns = table.shape[1] - least + 1
    todo, batch, held = [], [], 0
    for rows in _groups(mark):
        if len(rows) > MAX_SNIPPETS:
            todo.append((rows, 0, columns))
        elif len(rows) > 1:
            if held + len(rows) > MAX_SNIPPETS:
                yield np.concatenate(batch), 0, columns
                batch, held = [], 0
            batch.append(rows)
            held += len(rows)
    if batch:
        yield np.concatenate(batch), 0, columns
    while todo:
        rows, low, high = todo.pop()
        if len(rows) <= MAX_SNIPPETS or high - low == 1:
            yield rows, low, high
            continue
        for a, b in ((low, (low + high) // 2), ((low + high) // 2, high)):
            own = rows[(lead[rows] < b) & (end[rows] >= a + least)]
            todo += [(own[g], a, b) for g in _groups(_row_codes(table[own, b - 1:a + least])) if len(g) > 1]


def maximal_repeats(table: np.ndarray, lead: np.ndarray, end: np.ndarray,
                    least: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(length, rows, columns) of every maximal repeat of ``least`` bytes or more, with all occurrences.

    Each row of the table of bytes holds a text in the columns from ``lead`` to before ``end``.
    """
    rows, width = table.shape
    column = np.arange(width + 1)
    inside = (column >= lead[:, None]) & (column <= end[:, None])  # one more place: a unique mark after each text
    symbols = np.zeros((rows, width + 1), np.int64)
    symbols[:, :width] = table
    symbols[np.arange(rows), end] = 256 + np.arange(rows)
    symbols = symbols[inside]
    row, offset = np.nonzero(inside)
    starts, common = repeated_suffixes(symbols, np.zeros(len(symbols), np.int64), least)
    if not len(starts):
        return
    # What stands before each occurrence; the start of a text differs from everything.
    before = np.where(offset[starts] > lead[row[starts]], symbols[starts - 1], -1 - starts)
    changes = np.r_[0, np.cumsum(before[1:] != before[:-1])]
    run = np.flatnonzero(common < least)
    ends = np.r_[run[1:], len(starts)]
    for a, b in zip(run.tolist(), ends.tolist()):
        if changes[a] == changes[b - 1]:
            continue  # every interval in this run extends to the left
        for length, first, last in intervals(common[a + 1:b], least):
            first, last = a + first + 1, a + last + 1
            if changes[first] != changes[last]:
                found = starts[first:last + 1]
                yield length, row[found], offset[found]


def _spans(shelves: DataFrame, marks: DataFrame, least: int, buckets: int) -> DataFrame:
    """(shelf, begins, sizes): spans to remove from each shelf."""

    column = "u1" if 2 * least < 256 else "<i4"  # snippets are shorter than two passages
    kinds = {"marks": "<u4", "snippets": "u1", "leads": column, "ends": column, "origins": "<i4", "ids": "<i8"}

    def cut(shelf_rows: pd.DataFrame, mark_rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, row in shelf_rows.iterrows():
            shelf = Shelf(row)
            shared = dict(zip(mark_rows["bucket"], mark_rows["shared"]))
            for bucket, columns in _snippets(shelf, shared, least, buckets):
                names = kinds if bucket >= 0 else {"begins": "<i4", "sizes": "<i4"}
                parts = {name: x.astype(kind).tobytes() for x, (name, kind) in zip(columns, names.items())}
                if "snippets" in parts:
                    parts["snippets"] = zstandard.compress(parts["snippets"], 1)
                out.append({"bucket": bucket, "shelf": shelf.name} | parts)
        return pd.DataFrame(out, columns=["bucket", "shelf", *kinds, "begins", "sizes"])

    def match(rows: pd.DataFrame) -> pd.DataFrame:
        if rows["bucket"].iloc[0] < 0:
            return rows[["shelf", "begins", "sizes"]]
        owner = np.repeat(np.arange(len(rows)), [len(m) // 4 for m in rows["marks"]])
        rows["snippets"] = rows["snippets"].map(zstandard.decompress)
        mark, table, lead, end, origin, ids = (
            np.frombuffer(b"".join(rows[name]), kind) for name, kind in kinds.items())
        table, lead, end = table.reshape(len(mark), -1), lead.astype(np.int64), end.astype(np.int64)
        place = np.arange(len(mark))
        (mark, table, lead, end, place, ids), later = _copies_last(mark, table, lead, end, place, ids)
        found = [np.stack([place, lead, end - lead])[:, later]]
        mark, table, lead, end, place, ids = (x[~later] for x in (mark, table, lead, end, place, ids))
        for own, low, high in _portions(mark, table, lead, end, least):
            top = high - 1 + least
            first, last = np.maximum(lead[own] - low, 0), np.minimum(end[own], top) - low
            repeats = maximal_repeats(table[own, low:top], first, last, least) if len(own) <= MAX_SNIPPETS \
                else [(least, np.arange(len(own)), first)]  # halved down to one column: all hold one passage
            for length, at, column in repeats:
                later = ids[own[at]] > ids[own[at]].min()
                found.append(np.stack([place[own[at]], column + low, np.full(len(at), length)])[:, later])
        at, column, length = np.unique(np.concatenate(found, axis=1), axis=1)
        start, owner = origin[at] + column, owner[at]
        return pd.DataFrame([
            (int(rows["shelf"].iloc[i]), start[owner == i].astype("<i4").tobytes(), length[owner == i].astype("<i4").tobytes())
            for i in np.unique(owner)], columns=["shelf", "begins", "sizes"])

    snippets = shelves.groupBy("shelf").cogroup(marks.groupBy("shelf")).applyInPandas(
        cut, "bucket long, shelf long, " + ", ".join(f"{name} binary" for name in (*kinds, "begins", "sizes")))
    return snippets.groupBy("bucket").applyInPandas(match, "shelf long, begins binary, sizes binary")


def _kept(shelves: DataFrame, spans: DataFrame, with_text: bool) -> DataFrame:
    """What is left of every text: (k1, k2, first, removed, runs, sha[, kept]); ``first`` is its smallest id."""

    def apply(shelf_rows: pd.DataFrame, span_rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, row in shelf_rows.iterrows():
            shelf = Shelf(row)
            edge = np.zeros(len(shelf.data) + 1, np.int32)
            for begins, sizes in zip(span_rows["begins"], span_rows["sizes"]):
                begin = np.frombuffer(begins, "<i4")
                np.add.at(edge, begin, 1)
                np.add.at(edge, begin + np.frombuffer(sizes, "<i4"), -1)
            gone = np.cumsum(edge[:-1]) > 0
            for (k1, k2), first, end, size in zip(
                    *(x.tolist() for x in (shelf.keys, shelf.ids, shelf.ends, shelf.sizes))):
                own = gone[end - size:end]
                kept = shelf.data[end - size:end][~own].tobytes()
                runs = int(own[:1].sum() + (own[1:] & ~own[:-1]).sum())
                out.append((k1, k2, first, size - len(kept), runs, hashlib.sha256(kept).hexdigest(),
                            *([kept.decode("utf-8", errors="ignore")] if with_text else [])))
        return pd.DataFrame(out, columns=["k1", "k2", "first", "removed", "runs", "sha", *["kept"] * with_text])

    schema = "k1 long, k2 long, first long, removed long, runs long, sha string" + ", kept string" * with_text
    return shelves.groupBy("shelf").cogroup(spans.groupBy("shelf")).applyInPandas(apply, schema)


def remove_shared_passages(docs: DataFrame, least: int = 50, with_text: bool = True,
                           key: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove from every text what documents with smaller ids hold too.

    A byte goes if it is covered by a string of ``least`` bytes that also starts
    in a document with a smaller id, judged on the texts as they came. Adds
    ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes) and
    ``kept_sha256``, and ``kept_text`` if asked for; bytes of a character that
    was cut in two are left out of the latter. Input columns of these names are
    replaced. A null text is empty. A null id comes after all others, and rows
    with equal ids do not affect each other.
    """
    order = F.coalesce(F.col(key).cast("long"), F.lit(int(NO_ID)))
    keys = {"k1": F.xxhash64("text"), "k2": F.xxhash64(F.lit(1), "text")}  # 128 bits name a text
    texts = (docs.select(F.col(text).alias("text"), order.alias("first"))
             .where(F.octet_length("text") >= least).groupBy("text").agg(F.min("first").alias("first"))
             .withColumns(keys))
    shelves = saved(_shelve(texts))
    stored = shelves.agg(F.sum(F.length("data"))).first()[0] or 0
    buckets = 1 + 3 * stored // BUCKET_BYTES
    marks = _shared_marks(shelves, least, buckets)
    left = _kept(shelves, _spans(shelves, marks, least, buckets), with_text)
    left = left.select(F.struct("k1", "k2").alias("__key"), F.struct(*left.columns[2:]).alias("__left"))

    own = F.coalesce(F.col(text), F.lit(""))
    short = F.octet_length(own) < least
    out = docs.withColumns({
        "__key": F.struct(F.xxhash64(own).alias("k1"), F.xxhash64(F.lit(1), own).alias("k2")),
        "__order": order, "__short_sha": F.when(short, F.sha2(own, 256)), "__short": F.when(short, own),
        "n_bytes": F.octet_length(own).cast("long"),
    }).join(left, "__key", "left")
    copy, found = F.col("__order") > F.col("__left.first"), F.col("__left")
    out = out.withColumns({
        "n_removed": F.when(copy, F.col("n_bytes")).otherwise(F.coalesce(found["removed"], F.lit(0))).cast("long"),
        "n_spans": F.when(copy, 1).otherwise(F.coalesce(found["runs"], F.lit(0))).cast("long"),
        "kept_sha256": F.when(copy, F.sha2(F.lit(""), 256)).otherwise(F.coalesce(found["sha"], "__short_sha")),
    })
    if with_text:
        out = out.withColumn("kept_text", F.when(copy, "").otherwise(F.coalesce(found["kept"], "__short")))
    return out.drop("__key", "__order", "__short_sha", "__short", "__left")


def strip_shared_passages(docs: DataFrame, least: int = 50, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Put what is left in place of every text; a text that earlier documents hold whole goes with its row.

    What is left stands for unchanged texts as well, so each text is moved once.
    Null and empty texts stay as they are.
    """
    marked = docs.withColumn("__null", F.col(text).isNull())
    out = remove_shared_passages(marked, least, with_text=True, key=key, text=text)
    left = out.where((F.col("n_removed") == 0) | F.col("kept_text").rlike(r"\S"))
    return left.select(*[F.when(~F.col("__null"), F.col("kept_text")).alias(c) if c == text else F.col(c)
                         for c in docs.columns])
