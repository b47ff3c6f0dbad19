"""Token operators give what the vocabulary files' own libraries give."""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from larder.llm import byte_pairs, packing, token_counts
from document_rows import by_id, odd_texts, table


def file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts(spark, data_dir):
    real = [r["text"] for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()]
    return odd_texts() + real


def test_byte_pair_round_trip(spark, texts):
    library = Tokenizer.from_file(file("byte_bpe_50k.json"))
    got = by_id(byte_pairs.round_trip(table(spark, texts), file("byte_bpe_50k.json")))
    for i, text in enumerate(texts, start=1):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[i]["n_tokens"] == len(ids)
        assert got[i]["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert got[i]["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()


def test_encode_then_decode_columns(spark):
    path = file("byte_bpe_50k.json")
    docs = table(spark)
    out = docs.select("text", byte_pairs.decoded(byte_pairs.encoded(docs["text"], path), path).alias("back"))
    assert all((r["text"] or "") == r["back"] for r in out.collect())


def test_piece_counts(spark, texts):
    library = SentencePieceProcessor(model_file=file("piece_bpe_32k.model"))
    got = by_id(token_counts.count_tokens(table(spark, texts), file("piece_bpe_32k.model"), limit=100))
    for i, text in enumerate(texts, start=1):
        n = len(library.encode(text or ""))
        assert (got[i]["n_tokens"], got[i]["over_limit"]) == (n, n > 100)
        assert got[i]["n_bytes"] == len((text or "").encode())


def test_packed_pieces(spark, texts):
    capacity, library = 256, Tokenizer.from_file(file("word_bpe_49k.json"))
    rows = packing.pack_documents(table(spark, texts), file("word_bpe_49k.json"), capacity).collect()
    got = {(r["doc_id"], r["piece"]): r for r in rows}
    assert len(got) == len(rows)
    total = 0
    for i, text in enumerate(texts, start=1):
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        total += len(ids)
        for piece, start in enumerate(range(0, len(ids), capacity)):
            part = ids[start:start + capacity]
            row = got.pop((i, piece))
            assert (row["start"], row["length"]) == (start, len(part))
            assert row["ids_crc32"] == zlib.crc32(np.array(part, "<u4").tobytes())
    assert not got
    sequences: dict[int, list] = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [at for at, _ in sorted(places)] == [0, *ends[:-1].tolist()] and ends[-1] <= capacity
    assert len(sequences) <= 1.02 * total / capacity + 1


def test_empty_tables(spark):
    empty = table(spark, ["x"]).where("doc_id < 0")
    assert byte_pairs.round_trip(empty, file("byte_bpe_50k.json")).count() == 0
    assert packing.pack_documents(empty, file("word_bpe_49k.json")).count() == 0


def test_two_pieces_fill_the_gap_of_the_smallest():
    counts = np.zeros(11, np.int64)
    counts[[6, 3, 2]] = [1, 1, 2]  # 6 + 3 leaves 1; 6 + 2 + 2 leaves none
    patterns = packing.plan_patterns(counts, 10)
    assert dict(patterns[0][1]) == {6: 1, 2: 2}
    assert sum(times * bin_[n] for times, bin_ in patterns for n in bin_) == counts.sum()
