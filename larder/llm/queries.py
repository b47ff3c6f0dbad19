"""Named queries over the document and page tables; each takes (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import (byte_pairs, fingerprints, html_text, license_scan, packing, periodic_runs, repetition,
                        secret_scan, shared_passages, simhash, token_counts, toxicity)
from larder.llm.documents import read_table


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Visible text of every web page: (page_id, url, text)."""
    pages = read_table(spark, folder, "pages")
    return html_text.extract_text(pages).select("page_id", "url", "text")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from labels outside a held-out quarter of the ids."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    labels = read_table(spark, folder, "labels").where(~held_out).select("doc_id", "toxic")
    scored = toxicity.score_toxicity(docs, docs.join(labels, "doc_id"))
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")


def repetition_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Size and repetition measures of every document, and whether it is worth keeping."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return repetition.judge_repetition(docs).drop("text")


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return byte_pairs.round_trip(docs, tokenizer_file("byte_bpe_50k.json")).drop("text")


def piece_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 4096 tokens."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, tokenizer_file("piece_bpe_32k.model")).drop("text")


def shared_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without 50-byte strings that earlier documents hold."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return shared_passages.remove_shared_passages(docs, with_text=False).drop("text")


def fingerprint_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, and how alike they are."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return fingerprints.fingerprint_edits(fingerprints.with_next_text(docs)).drop("text", "next_text")


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Every secret candidate in the documents with its probability of being a secret."""
    return secret_scan.find_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = simhash.near_duplicate_groups(docs)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 4096 tokens."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


def license_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases, labels and demands of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return license_scan.scan_licenses(docs).drop("text")


def run_digests(docs: DataFrame) -> DataFrame:
    """Number of periodic runs of every document, the most repeated one, and digests of all and of the collapsed text."""
    found = periodic_runs.find_runs(docs)
    runs = F.col("runs")
    # Runs come by start and period, so the first of equal ones stays.
    best = F.aggregate(F.slice(runs, 2, F.greatest(F.size(runs), F.lit(1))), F.get(runs, F.lit(0)), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    lines = F.array_join(F.transform(runs, lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.when(F.size(runs) > 0, F.concat(lines, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("collapsed_text", 256).alias("collapsed_sha256"))
