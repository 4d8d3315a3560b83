"""Groups of near-duplicate texts, by MinHash with tensored banding.

Each text gets a few small collections of minhashes. A table's key joins two of
them, so c collections give c(c-1)/2 tables and far fewer minhashes are computed
than with keys of their own for every table. Texts that share a key are
candidates; each link is confirmed on the full shingle sets.

A key that many texts share is not expanded into pairs. Its members are first
compared with its most central one, the text that shares most keys with others,
which is usually what the others were copied from. Only members that are then
still in different groups are compared with each other.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedstar.llm.components import connect
from feedstar.llm.shingles import mix, shingle_set
from feedstar.session import materialize

#: With 16 collections of 3, two texts at similarity 0.8 share no key in about 2 of 10,000 cases.
COLLECTIONS = 16
COLLECTION_SIZE = 3
#: 64-bit words of a parity sketch.
PARITY_WORDS = 16


def minhash_collections(shingles: np.ndarray, collections: int, size: int) -> np.ndarray:
    """One number for each collection of ``size`` minhashes."""
    rng = np.random.Generator(np.random.PCG64(7))
    factors = rng.integers(1, 2**62, collections * size, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    lowest = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 4096):  # bounds memory for very long texts
        part = shingles[at : at + 4096]
        np.minimum(lowest, (part[None, :] * factors[:, None]).min(axis=1), out=lowest)
    rows = lowest.reshape(collections, size)
    total = np.arange(collections, dtype=np.uint64)
    for column in range(size):
        total = mix(total + rows[:, column])
    return total


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """Bits that tell whether an odd number of the set's shingles falls on each of them."""
    counts = np.bincount((shingles >> np.uint64(20)).astype(np.int64) % (64 * PARITY_WORDS), minlength=64 * PARITY_WORDS)
    return np.packbits(counts & 1).view(np.int64)


def may_link(a: str, b: str, min_percent: int) -> Column:
    """False only for two sets, given as structs of ``n`` and ``parity``, that cannot be alike enough.

    A shingle that only one set has flips one bit between their sketches, so
    the bits that differ are never more than the shingles that differ.
    """
    differ = reduce(Column.__add__, [F.bit_count(F.get(f"{a}.parity", F.lit(i)).bitwiseXOR(F.get(f"{b}.parity", F.lit(i)))) for i in range(PARITY_WORDS)])
    return (100 + min_percent) * differ <= (100 - min_percent) * (F.col(f"{a}.n") + F.col(f"{b}.n"))


def profile_texts(docs: DataFrame, shingle_words: int, collections: int, size: int) -> DataFrame:
    """For each document: the number of its shingles, two numbers that identify the set, its minhash collections and its parity sketch."""
    names = ["n_shingles", "set_a", "set_b"], ["minhashes", "parity"]
    fields = [T.StructField(n, T.LongType()) for n in names[0]] + [T.StructField(n, T.ArrayType(T.LongType())) for n in names[1]]

    @F.pandas_udf(T.StructType(fields))
    def profile(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            shingles = shingle_set(text, shingle_words)
            identity = np.array([shingles.sum(), mix(shingles).sum()], np.uint64).view(np.int64)
            hashes = minhash_collections(shingles, collections, size).view(np.int64) if len(shingles) else None
            rows.append((len(shingles), *identity.tolist(), hashes, parity_sketch(shingles)))
        return pd.DataFrame(rows, columns=[*names[0], *names[1]])

    return docs.select("id", profile("text").alias("p")).select("id", "p.*")


def confirm_links(pairs: DataFrame, docs: DataFrame, shingle_words: int, min_percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are at least ``min_percent`` per cent alike."""

    @F.pandas_udf(T.BooleanType())
    def alike(left: pd.Series, right: pd.Series) -> pd.Series:
        known: dict[str, np.ndarray] = {}
        answers = []
        for a, b in zip(left, right):
            if b not in known:  # one text is often compared with many in a row
                known = {b: shingle_set(b, shingle_words)}
            a, b = shingle_set(a, shingle_words), known[b]
            total = len(np.union1d(a, b))
            answers.append(100 * (len(a) + len(b) - total) >= min_percent * total)
        return pd.Series(answers, dtype="bool")

    texts = docs.select("id", "text")
    with_texts = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return with_texts.where(alike("text_a", "text_b")).select("a", "b")


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    id_column: str = "doc_id",
    text_column: str = "text",
    collections: int = COLLECTIONS,
    collection_size: int = COLLECTION_SIZE,
) -> DataFrame:
    """One row per document: its id, ``n_shingles``, and ``component_id``, the smallest id among its near duplicates.

    Two texts are linked if they have at least ``min_percent`` per cent of
    their distinct shingles in common; links carry on, so a group may hold
    texts that are less alike. A text with fewer words than a shingle is one
    shingle; a null text or one without words is linked with nothing. Rows with
    a null id keep a null component. Repeated ids belong to one group if their
    texts do.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    profiles = materialize(profile_texts(docs, shingle_words, collections, collection_size))
    # Texts with equal sets are linked at once; the first of them stands for all.
    sets = materialize(
        profiles.where("n_shingles > 0 and id is not null")
        .groupBy("set_a", "set_b", "n_shingles")
        .agg(F.min(F.struct("id", "minhashes", "parity")).alias("m"))
        .select("set_a", "set_b", "n_shingles", "m.*")
    )
    slots = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i, j in combinations(range(collections), 2)])
    keys = sets.select("id", "minhashes", F.explode(slots).alias("s")).select(
        "id", F.xxhash64("s.i", "s.j", F.get("minhashes", F.col("s.i")), F.get("minhashes", F.col("s.j"))).alias("key")
    )
    shared = materialize(keys.join(keys.groupBy("key").agg(F.count("*").alias("members")).where("members > 1"), "key"))
    sketches = sets.select("id", F.struct(F.col("n_shingles").alias("n"), "parity").alias("set"))

    weights = shared.groupBy("id").agg(F.sum("members").alias("weight"))
    centres = shared.join(weights, "id").groupBy("key").agg(F.max_by("id", F.struct("weight", -F.col("id"))).alias("b"))
    to_centre = shared.join(centres, "key").where("id != b").select(F.col("id").alias("a"), "b").distinct()
    near_centre = to_centre.join(sketches.toDF("a", "set_a"), "a").join(sketches.toDF("b", "set_b"), "b").where(may_link("set_a", "set_b", min_percent))
    links = materialize(confirm_links(near_centre.select("a", "b"), docs, shingle_words, min_percent))
    labels = connect(links)

    placed = shared.select("key", "id").join(labels, "id", "left").withColumn("label", F.coalesce("label", "id"))
    mixed = placed.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low != high").select("key")
    left = materialize(placed.join(mixed, "key").join(sketches, "id")).toDF("a", "key", "label_a", "set_a")
    right = left.toDF("b", "key", "label_b", "set_b")
    apart = left.join(right, (left["key"] == right["key"]) & (F.col("label_a") < F.col("label_b")) & may_link("set_a", "set_b", min_percent))
    more = materialize(confirm_links(apart.select("a", "b").distinct(), docs, shingle_words, min_percent))
    if more.limit(1).count():
        labels = connect(links.unionByName(more))

    leaders = sets.join(labels, "id", "left").select("set_a", "set_b", "n_shingles", F.coalesce("label", "id").alias("label"))
    return profiles.join(leaders, ["set_a", "set_b", "n_shingles"], "left").select(
        F.col("id").alias(id_column), "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("label", "id")).alias("component_id")
    )
