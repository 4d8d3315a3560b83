"""One function per corpus job: each reads its table under a folder and returns the job's whole result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstar.llm import bit_sliced, html_text, language_id, licenses, near_duplicates, packing, pii, quality_rules, repeated_text, sentencepiece_fst, warc_archive
from feedstar.session import scratch_folder


def read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The document table: doc_id, text, lang, source and n_chars."""
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def judge_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's quality measurements, whether it fails the base rules, and whether the current policy keeps it."""
    ledger = quality_rules.build_ledger(read_documents(spark, sf_dir))
    return ledger.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        quality_rules.fails_policy("base").alias("base_failed"),
        (~quality_rules.fails_policy("v2")).alias("kept"),
        "failed_rules",
    )


def find_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's personal data: plain identifiers counted and digested, and all spans, disguised ones included."""
    found = pii.find_personal_data(read_documents(spark, sf_dir))
    counts = [pii.count_kind("plain", i).alias(f"n_{kind}") for i, kind in enumerate(pii.KINDS)]
    return found.select(
        "doc_id", *counts, F.sha2(pii.describe_spans("plain"), 256).alias("base_sha256"), pii.describe_spans("found").alias("spans")
    )


def pack_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into training sequences, in the tokens of a byte-level model: UTF-8 bytes and an end mark."""
    docs = read_documents(spark, sf_dir).select("doc_id", packing.byte_tokens("text").alias("n_tokens"))
    return packing.pack_documents(docs)


def scan_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's licence notices, with their place and how much of the known notice they cover."""
    return licenses.scan_licenses(read_documents(spark, sf_dir))


def extract_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every web page's main text and its length in characters."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html")
    return html_text.extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def tokenize_documents(spark: SparkSession, sf_dir: str, model_file: str | None = None) -> DataFrame:
    """Every document as SentencePiece ids, and whether decoding them restores its text.

    The model file defaults to ``piece_bpe_32k.model`` in the folder that the
    environment variable TOKENIZER_DIR names; only Spark's driver reads it.
    """
    with open(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return sentencepiece_fst.encode_documents(read_documents(spark, sf_dir), file.read())


def identify_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's predicted language, learned from labelled documents outside a held-out quarter."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    docs = read_documents(spark, sf_dir)
    predict = language_id.predictor(language_id.fit_languages(docs.where(~held_out)))
    return docs.select("doc_id", held_out.alias("held_out"), predict("text").alias("p")).select("doc_id", "held_out", "p.lang_pred", "p.score")


def search_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every fiftieth embedding, the five others of highest inner product, in components of 1/256."""
    rows = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", bit_sliced.quantised("embedding").alias("vector"))
    return bit_sliced.search_top_k(rows, F.col("vec_id") % 50 == 0)


def group_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's group of near duplicates, on pairs of words, and whether it is the one of its group to keep."""
    groups = near_duplicates.group_near_duplicates(read_documents(spark, sf_dir), shingle_words=2)
    return groups.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def remove_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without byte strings of 400 that occur elsewhere too, as counts and a digest."""
    kept = repeated_text.remove_repeats(read_documents(spark, sf_dir), length=400)
    return kept.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"), "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def archive_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive every web page as a WARC record, payloads once, and describe the records as read back from the archive."""
    folder = scratch_folder(spark, "warc-archive")
    warc_archive.store_pages(spark.read.parquet(f"{sf_dir}/pages.parquet"), folder)
    return warc_archive.restore_records(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
