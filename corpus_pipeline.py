"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents its predecessor kept, with whatever columns they
have, and works on all of them. Needed are ``doc_id`` and ``text``; ``lang`` and
``n_chars`` are kept up to date where they exist. An empty table passes through
every stage.

Run it with ``run(spark, folder)``, where the folder holds documents.parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstar.llm import language_id, near_duplicates, packing, pii, repeated_text
from feedstar.session import materialize


def _with_text(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The named columns, ``n_chars`` counted anew from a changed text."""
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return docs.select(*columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language: without a text, or without a single letter.

    A missing ``lang`` is filled with the predicted one, learned from the
    documents that have one; if none has, letters alone decide.
    """
    labels = docs if "lang" in docs.columns else docs.withColumn("lang", F.lit(None).cast("string"))
    model = language_id.fit_languages(labels)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    predicted = docs.select(F.struct(*docs.columns).alias("d"), language_id.predictor(model)("text").alias("p"))
    kept = predicted.where(F.col("p.lang_pred") != language_id.UNKNOWN)
    return kept.select(*[F.coalesce("d.lang", "p.lang_pred").alias(c) if c == "lang" else F.col(f"d.{c}") for c in docs.columns])


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of smallest id in each group whose five-word shingles are 80 per cent alike or more.

    Rows that repeat an id count as one document, of which one row stays; rows
    without an id are in no group and stay.
    """
    groups = near_duplicates.group_near_duplicates(docs, shingle_words=5, min_percent=80)
    first = groups.where(F.col("doc_id") == F.col("component_id")).select("doc_id").distinct()
    kept = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(docs.where("doc_id is null")).select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut strings of 50 words that occur more than once out of the texts, every copy of them."""
    left = repeated_text.remove_repeats(docs.where("doc_id is not null"), length=50, by_word=True).where("n_spans > 0")
    changed = docs.join(left.select("doc_id", F.col("kept").cast("string").alias("_kept")), "doc_id", "left")
    return _with_text(changed.withColumn("text", F.coalesce("_kept", "text")), docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put markers such as [EMAIL] in place of personal data, disguised or not."""
    return _with_text(docs.withColumn("text", pii.redacted("text")), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the texts, as the tokens of a byte-level model, into sequences of the permitted lengths."""
    return packing.pack_documents(docs.select("doc_id", packing.byte_tokens("text").alias("n_tokens")))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the document table; each stage's result is written to the shared scratch folder and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
