"""Spelling variants: words one inserted, deleted or replaced letter apart, led back to their usual form.

The vocabulary is far smaller than the texts, but comparing it with itself is
not feasible. Instead every word's edits are generated and looked up in a Bloom
filter of the vocabulary, sharded by word length, which every task holds. An
edit of one word can reach another only from one side that matters: letters are
deleted, never inserted, and replaced only by later ones, and each pair counts
both ways. Only edits that the filter knows are then shuffled, to an exact join
with the vocabulary that removes its false positives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedstar.llm.shingles import mix
from feedstar.session import materialize

#: Runs of Latin letters, accented ones included.
LETTERS = r"[A-Za-zÀ-ÿ]+"
#: The filter has so many bits for a word, in 64-bit blocks, and never more blocks than this (32 MB); beyond that
#: it lets more false positives through to the exact join.
BITS_PER_WORD, MAX_BLOCKS = 24, 1 << 22
_BASE = np.uint64(0x9E3779B97F4A7C15)


def word_occurrences(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_length: int = 1) -> DataFrame:
    """One row per word in the texts: the document's id and ``word``, with A to Z in lower case; a null text has none."""
    runs = docs.select(id_column, F.explode(F.regexp_extract_all(text_column, F.lit(LETTERS), F.lit(0))).alias("run"))
    upper = "".join(map(chr, range(65, 91)))
    return runs.where(F.char_length("run") >= min_length).select(id_column, F.translate("run", upper, upper.lower()).alias("word"))


def _powers(length: int) -> np.ndarray:
    return np.multiply.accumulate(np.full(length, _BASE))


def _by_length(words: pd.Series) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The words of each length: their places in the series and their letters' code points, one row each."""
    lengths = words.str.len().to_numpy()
    for length in np.unique(lengths):
        places = np.flatnonzero(lengths == length)
        text = "".join(words.iloc[places]).encode("utf-32-le", "surrogatepass")
        yield int(length), places, np.frombuffer(text, np.uint32).reshape(len(places), length)


def _letter_hash(codes: np.ndarray) -> np.ndarray:
    return mix(codes.astype(np.uint64) + np.uint64(1))


class LengthShards:
    """Where the filter keeps words of each length: a run of blocks in proportion to their number."""

    def __init__(self, words_by_length: dict[int, int], max_blocks: int = MAX_BLOCKS):
        total = sum(words_by_length.values())
        share = min(BITS_PER_WORD / 64, max(0, max_blocks - len(words_by_length)) / max(1, total))
        self.blocks = {length: 1 + int(count * share) for length, count in words_by_length.items()}
        self.start = dict(zip(self.blocks, np.cumsum([0, *self.blocks.values()]).tolist()))

    def place(self, length: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The block of each hashed word of that length, and its six bits there."""
        spread = mix(hashes)
        block = (spread >> np.uint64(36)) % np.uint64(self.blocks[length]) + np.uint64(self.start[length])
        bits = np.zeros(spread.shape, np.uint64)
        for turn in range(6):
            bits |= np.uint64(1) << ((spread >> np.uint64(6 * turn)) & np.uint64(63))
        return block.astype(np.int64), bits


def build_filter(vocabulary: DataFrame, shards: LengthShards) -> np.ndarray:
    """The vocabulary's Bloom filter; only its blocks, whose number is bounded, reach Spark's driver."""

    def bits_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, _, codes in _by_length(batch["word"]):
                block, bits = shards.place(length, (_letter_hash(codes) * _powers(length)).sum(axis=1, dtype=np.uint64))
                yield pd.DataFrame({"block": block, "bits": bits.view(np.int64)})

    filled = vocabulary.select("word").mapInPandas(bits_of, "block long, bits long").groupBy("block").agg(F.bit_or("bits").alias("bits")).toPandas()
    blocks = np.zeros(sum(shards.blocks.values()), np.uint64)
    blocks[filled["block"].to_numpy(np.int64)] = filled["bits"].to_numpy(np.int64).view(np.uint64)
    return blocks


def probed_edits(codes: np.ndarray, alphabet: np.ndarray, known) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Edits that ``known(length, hashes)`` accepts, as the places of their words in ``codes`` and the edited letters."""
    length = codes.shape[1]
    powers = _powers(length)
    terms = _letter_hash(codes) * powers
    whole = terms.sum(axis=1, dtype=np.uint64)
    letters = _letter_hash(alphabet)
    moved = _letter_hash(codes[:, 1:]) * powers[:-1]  # each letter but the first, one place further left
    after = moved.sum(axis=1, dtype=np.uint64)
    before = np.zeros(len(codes), np.uint64)
    for at in range(length):
        fresh = codes[:, at] != codes[:, at - 1] if at else np.full(len(codes), True)  # of equal neighbours, one is deleted
        rows = np.flatnonzero(fresh & known(length - 1, before + after))
        if len(rows):
            yield rows, np.delete(codes[rows], at, axis=1)
        replaced = (whole - terms[:, at])[:, None] + (letters * powers[at])[None, :]
        rows, which = np.nonzero((alphabet[None, :] > codes[:, at][:, None]) & known(length, replaced))
        if len(rows):
            edited = codes[rows]
            edited[:, at] = alphabet[which]
            yield rows, edited
        before = before + terms[:, at]
        if at + 1 < length:
            after = after - moved[:, at]


def near_words(vocabulary: DataFrame, max_blocks: int = MAX_BLOCKS) -> DataFrame:
    """Every pair of words one edit apart, both ways: ``word``, ``near`` and ``near_n``, the near word's count."""
    spark = vocabulary.sparkSession
    shards = LengthShards({r["length"]: r["count"] for r in vocabulary.groupBy(F.char_length("word").alias("length")).count().collect()}, max_blocks)
    # One row per letter in use.
    used = vocabulary.select(F.explode(F.split("word", "")).alias("letter")).where("letter != ''").distinct().collect()
    alphabet = np.array(sorted(ord(r["letter"]) for r in used), np.uint32)
    held = spark.sparkContext.broadcast(build_filter(vocabulary, shards))

    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        blocks = held.value

        def known(length: int, hashes: np.ndarray) -> np.ndarray:
            if length not in shards.blocks:
                return np.zeros(hashes.shape, bool)
            block, bits = shards.place(length, hashes)
            return blocks[block] & bits == bits

        for batch in batches:
            for length, places, codes in _by_length(batch["word"]):
                for start in range(0, len(places), 2_000):
                    for rows, edited in probed_edits(codes[start : start + 2_000], alphabet, known):
                        near = [letters.tobytes().decode("utf-32-le", "surrogatepass") for letters in edited]
                        yield batch.iloc[places[rows + start]].assign(near=near)

    # The scan may be one small file; the work on each word is large.
    dealt = vocabulary.select("word", "n").repartition(4 * spark.sparkContext.defaultParallelism, "word")
    likely = dealt.mapInPandas(probe, "word string, n long, near string")
    pairs = likely.join(vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    both = F.array(F.struct("word", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.explode(both).alias("p")).select("p.*")


def follow_forms(forms: DataFrame) -> DataFrame:
    """For each ``word`` with a ``form``, the last word that forms lead to, as ``root``; every round doubles the steps taken."""
    roots = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = materialize(roots.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def group_variants(words: DataFrame, min_length: int = 7, min_count: int = 2, times: int = 10, max_blocks: int = MAX_BLOCKS) -> DataFrame:
    """Each word of a corpus with the usual spelling it is a variant of.

    ``words`` has a row per occurrence, in column ``word``; nulls do not count.
    Words of at least ``min_length`` letters and ``min_count`` occurrences take
    part. A word's ``form`` is its commonest near word (of equally common ones
    the first in code-point order), if that occurs at least ``times`` as often;
    ``root`` is where forms lead in the end, the word itself if it has none.
    Further columns: ``n``, ``n_near`` and ``form_n``, the counts of the word,
    of its near words and of its form's occurrences.
    """
    if times < 2:
        raise ValueError("a form must be commoner than its variants, or forms may lead in a circle")
    counted = words.where(F.char_length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = materialize(counted.where(F.col("n") >= min_count))
    commonest = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(vocabulary, max_blocks).groupBy("word").agg(F.count("*").alias("n_near"), commonest.alias("best"))
    is_form = -F.col("best.less") >= times * F.col("n")
    judged = materialize(
        vocabulary.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.less")).alias("form_n")
        )
    )
    roots = follow_forms(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
