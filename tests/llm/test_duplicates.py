"""Near duplicates, shared passages and fingerprints against plain versions."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from larder.llm import components, fingerprints, shared_passages, simhash
from document_rows import by_id, odd_texts, table


def plain_removal(docs: list[tuple[int | None, str | None]], least: int) -> list[tuple[int, int, str]]:
    """Removed bytes, runs and digest of what is left, by looking every window up."""
    first: dict[bytes, float] = {}
    order = [float("inf") if i is None else i for i, _ in docs]
    raw = [(t or "").encode() for _, t in docs]
    for own, text in zip(order, raw):
        for i in range(len(text) - least + 1):
            window = text[i:i + least]
            first[window] = min(own, first.get(window, own))
    out = []
    for own, text in zip(order, raw):
        gone = bytearray(len(text))
        for i in range(len(text) - least + 1):
            if first[text[i:i + least]] < own:
                gone[i:i + least] = b"\1" * least
        left = bytes(b for b, g in zip(text, gone) if not g)
        runs = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        out.append((sum(gone), runs, hashlib.sha256(left).hexdigest()))
    return out


def passages(seed: int) -> list[str]:
    """Texts that share passages of many lengths, some right at their ends."""
    draw = random.Random(seed)
    pool = ["".join(draw.choices("abcé ", k=draw.randint(30, 160))) for _ in range(12)]
    return ["".join(draw.choice(pool)[draw.randint(0, 40):] if draw.random() < 0.6
                    else "".join(draw.choices("xyz ", k=draw.randint(1, 80)))
                    for _ in range(draw.randint(1, 9))) for _ in range(60)]


def test_portions_leave_no_repeat_out():
    """Splitting a crowded anchor finds the same removals as comparing all snippets at once."""
    draw, least = random.Random(6), 10
    core = "ABCDEF"
    rows = ["".join(draw.choices("ab", k=4)) + core + "".join(draw.choices("ab", k=4)) for _ in range(300)]
    table = np.frombuffer("".join(rows).encode(), np.uint8).reshape(300, -1)
    lead, end = np.array([i % 3 for i in range(300)]), np.array([14 - i % 2 for i in range(300)])
    ids, found = np.arange(300), {}
    for limit in (1000, 20, 2):
        shared_passages.MAX_SNIPPETS, before = limit, shared_passages.MAX_SNIPPETS
        gone = set()
        for own, low, high in shared_passages._portions(np.zeros(300, int), table, lead, end, least):
            top = high - 1 + least
            for length, at, column in shared_passages.maximal_repeats(
                    table[own, low:top], np.maximum(lead[own] - low, 0), np.minimum(end[own], top) - low, least):
                gone |= {(int(own[r]), int(c) + low + i) for r, c in zip(at, column)
                         if ids[own[r]] > ids[own[at]].min() for i in range(length)}
        shared_passages.MAX_SNIPPETS, found[limit] = before, gone
    assert found[1000] == found[20] == found[2] and found[20]


@pytest.mark.parametrize("seed", [1, 2])
def test_shared_passages(spark, monkeypatch, seed):
    monkeypatch.setattr(shared_passages, "SHELF_BYTES", 2000)
    texts = odd_texts() + passages(seed)
    docs = [(i, t) for i, t in enumerate(texts, start=1)] + [(None, texts[12]), (3, texts[9]), (3, texts[10])]
    rows = spark.createDataFrame([(i, t, "kept") for i, t in docs], "doc_id long, text string, kept_text string")
    out = shared_passages.remove_shared_passages(rows.repartition(4))
    got = sorted((r["doc_id"] or 0, r["text"] or "", r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in out.collect())
    want = sorted((i or 0, t or "", *found) for (i, t), found in zip(docs, plain_removal(docs, 50)))
    assert got == want


def test_long_shared_passages(spark):
    draw = random.Random(8)
    passage = "".join(draw.choices("abcdefgh ", k=300))
    texts = [passage, "before " + passage + " after", passage[:199], passage[50:] * 2]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = shared_passages.remove_shared_passages(docs, least=200).orderBy("doc_id").collect()
    found = [(r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in out]
    assert found == plain_removal(list(enumerate(texts)), 200)
    assert [removed for removed, *_ in found] == [0, 300, 0, 500]


def test_shared_passages_of_a_few_rows(spark):
    text = "0123456789" * 5
    out = by_id(shared_passages.remove_shared_passages(table(spark, [text, "x" + text, text[1:]])))
    assert [(out[i]["n_removed"], out[i]["kept_text"]) for i in (1, 2, 3)] == [(0, text), (50, "x"), (0, text[1:])]
    assert shared_passages.remove_shared_passages(table(spark).where("doc_id < 0")).count() == 0


def plain_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    width = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + width]), 42) for i in range(len(words) - width + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups(spark, data_dir):
    real = [r["text"] for r in spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").collect()]
    texts = odd_texts() + real
    got = by_id(simhash.near_duplicate_groups(table(spark, texts)))
    prints = [plain_simhash(t) for t in texts]
    assert [got[i]["fp"] % (1 << 64) for i in range(1, len(texts) + 1)] == prints
    group = list(range(len(texts)))

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= 2:
                a_, b_ = sorted((top(i), top(j)))
                group[b_] = a_
    assert [got[i + 1]["component_id"] for i in range(len(texts))] == [top(i) + 1 for i in range(len(texts))]


def test_tree_finds_all_within_radius():
    draw = random.Random(4)
    centre = draw.getrandbits(64)
    values = list({centre ^ sum(1 << draw.randrange(64) for _ in range(draw.randint(0, 5))) & (1 << 64) - 1 for _ in range(300)})
    tree = simhash.BkTree()
    for v in values:
        tree.add(v)
    for v in values[:50]:
        assert {values[i] for i in tree.near(v, 2)} == {w for w in values if (v ^ w).bit_count() <= 2}


@pytest.mark.parametrize("radius", [0, 2, 3])
def test_crowded_shards_are_split_without_losing_links(spark, radius):
    """Fingerprints of texts from one template differ in few places and share all other bits."""
    draw = random.Random(radius)
    centre, places = draw.getrandbits(64), [63, *draw.sample(range(40, 63), 19)]
    values = {centre ^ sum(1 << b for b in places if draw.random() < 0.5) for _ in range(900)}
    values = [v - (1 << 64) if v >> 63 else v for v in values]
    links = simhash.close_links(spark.createDataFrame([(v,) for v in values], "fp long"), radius, size=20)
    found = links.withColumn("task", F.spark_partition_id()).collect()

    def differing(a, b):
        return ((a ^ b) % (1 << 64)).bit_count()

    assert all(differing(r["a"], r["b"]) <= radius for r in found)

    def groups(pairs):
        group = {v: v for v in values}

        def top(v):
            while group[v] != v:
                v = group[v]
            return v

        for a, b in pairs:
            low, high = sorted((top(a), top(b)))
            group[high] = low
        return {v: top(v) for v in values}

    close = [(a, b) for i, a in enumerate(values) for b in values[:i] if differing(a, b) <= radius]
    assert groups((r["a"], r["b"]) for r in found) == groups(close)
    assert radius == 0 or len({r["task"] for r in found}) > 2


def test_components_of_long_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(5, 5), (-3, 9)]
    got = {r["node"]: r["component"] for r in components.connected_components(
        spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {i: 7 for i in (7, *range(200, 260))} | {-3: -3, 9: -3}


def test_next_text_and_fingerprints(spark):
    texts = odd_texts()
    docs = table(spark, texts)
    ordered = [t or "" for t in reversed(texts)]
    follow = dict(zip(range(len(texts), 0, -1), ordered[1:] + ordered[:1]))
    got = by_id(fingerprints.fingerprint_edits(fingerprints.with_next_text(docs)))
    for i, text in enumerate(texts, start=1):
        text, other = text or "", follow[i]
        third = len(text) // 3
        edited = text[:len(text) - third] + other[:third]
        assert got[i]["next_text"] == other
        assert got[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert got[i]["fingerprint"] == fingerprints.fingerprint(text)
        assert 0 <= got[i]["near_next"] <= 1 and (edited != text or got[i]["near_edited"] == 1)


def test_fingerprints_of_repeated_passages():
    draw = random.Random(4)
    passage, other = ("".join(draw.choices("abcdefghij klmnop", k=n)) for n in (60, 2000))
    text = passage * 100
    assert fingerprints.likeness([fingerprints.fingerprint(text)],
                                 [fingerprints.fingerprint(text[:4000] + other)])[0] > 0.5
    for run in ("\0" * 70, "x" + "\0" * 500 + passage, "z" * 3000):
        assert all(len(letters) <= 64 for letters in fingerprints.fingerprint(run).split(":")[1:])


def test_edit_distance_over_pairs():
    draw = random.Random(8)
    left, right = (["".join(draw.choices("ABC/", k=draw.choice([0, 1, 5, 63, 64]))) for _ in range(200)] for _ in "ab")

    def plain(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        return row[-1]

    assert fingerprints.edit_distances(left, right).tolist() == [plain(a, b) for a, b in zip(left, right)]


def test_null_ids(spark):
    docs = table(spark).withColumn("doc_id", F.lit(None).cast("long"))
    assert simhash.near_duplicate_groups(docs).where("component_id is not null").count() == 0
    assert fingerprints.with_next_text(docs).count() == len(odd_texts())


def test_one_document_of_each_group_stays(spark):
    texts = odd_texts() + odd_texts()
    docs = table(spark, texts)
    docs = docs.unionByName(docs)
    groups = {r["component_id"] for r in simhash.near_duplicate_groups(docs).collect()}
    left = simhash.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] for r in left.collect()) == sorted(groups)


def test_stripped_texts_replace_the_originals(spark):
    text = "0123456789" * 5
    out = shared_passages.strip_shared_passages(table(spark, [text, "x" + text, text, None, ""]))
    assert {i: r["text"] for i, r in by_id(out).items()} == {1: text, 2: "x", 4: None, 5: ""}
