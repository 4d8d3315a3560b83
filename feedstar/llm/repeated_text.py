"""Removal of long strings, of bytes or of words, that occur more than once in a corpus.

A byte goes if it lies in a string of ``length`` bytes that also starts at some
other place, in the same document or another; counted in words, a word goes by
the same rule. Sorting every suffix of the
corpus would settle this, but moves hundreds of times the corpus. Here each
string of that length is represented by an anchor that its own content chooses:
the shorter string inside it with the smallest hash. Equal strings choose equal
anchors, so

1. texts are cut into zones, the runs of strings that share an anchor;
2. a zone whose whole text occurs elsewhere repeats as a whole;
3. where one anchor has zones with different texts, at the edges of passages,
   each distinct zone is cut into blocks of strings, placed by their distance
   from the anchor, and the same two steps settle most blocks;
4. only the blocks left over are compared string by string.

Strings are compared by 64-bit hashes of their whole content. A passage found in
very many texts has an anchor that as many rows share; the joins on anchors
deal such rows to all tasks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedstar.llm.shingles import RollingHash, word_edges, word_hashes
from feedstar.operators.joins import join_lookup, most_frequent
from feedstar.session import materialize

#: String starts in a block.
BLOCK = 16
#: Texts are read in stretches of this many string starts; a place then fits the low bits of a key.
STRETCH = 1 << 22
PLACE_BITS = np.uint64(23)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(after[:count], before[width - 1 : width - 1 + count])


def cut_zones(data: np.ndarray, length: int, anchor_length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Zones of a text in order: anchor hash, hash of the zone's text, first and last string start, and the anchor's place."""
    for begin in range(0, max(0, len(data) - length + 1), STRETCH):
        part = data[begin : begin + STRETCH + length - 1]
        rolling = RollingHash(part)
        grams = rolling.of_length(anchor_length)
        places = np.arange(len(grams), dtype=np.uint64)
        keys = (grams >> PLACE_BITS << PLACE_BITS) | places  # of equal hashes, the first is chosen
        chosen = (sliding_minimum(keys, length - anchor_length + 1) & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))).astype(np.int64)
        first = np.flatnonzero(np.diff(chosen, prepend=-1))
        last = np.append(first[1:], len(chosen)) - 1
        anchors = chosen[first]
        texts = rolling.between(first, last + length, salt=(anchors - first).astype(np.uint64))
        yield grams[anchors], texts, first + begin, last + begin, anchors + begin


def cut_blocks(data: np.ndarray, first: int, anchor: int, length: int, size: int) -> tuple[np.ndarray, ...]:
    """Blocks of the strings in a zone's text: hash of what its strings share, of its whole text, first and last start.

    ``first`` and ``anchor`` are the places of the text and of the zone's
    anchor in the document. A block of one string has two equal hashes.
    """
    rolling = RollingHash(data)
    away = anchor - first - np.arange(len(data) - length + 1)
    starts = np.flatnonzero(np.diff(away // size, prepend=away[0] // size + 1))
    lasts = np.append(starts[1:], len(away)) - 1
    whole = rolling.between(starts, lasts + length)
    if size == 1:
        return whole, whole, starts + first, lasts + first
    number = away[starts] // size
    low = anchor - first - size * number
    return rolling.between(low, low - size + 1 + length, number.astype(np.uint64)), whole, starts + first, lasts + first


def covered_units(count: int, starts: list[int], lasts: list[int], length: int) -> np.ndarray:
    """Which of a text's units repeated strings cover; ranges hold the first and last string starts."""
    edges = np.zeros(count + 1, np.int64)
    np.add.at(edges, np.asarray(starts), 1)
    np.add.at(edges, np.asarray(lasts) + length, -1)
    return np.cumsum(edges[:-1]) > 0


def covered_bytes(data: bytes, words: np.ndarray) -> np.ndarray:
    """The bytes of the words marked, each with the white space behind it."""
    starts, _ = word_edges(data)
    inside = np.repeat(words, np.diff(starts, append=len(data)))
    return np.concatenate([np.zeros(len(data) - len(inside), bool), inside])


#: Strings that may repeat: those of a document from start ``first`` to ``last``, with the hash of what they share
#: (``core``) and of their whole text; ``zone`` and ``anchor`` are places, ``times`` how often the piece is known to occur.
PIECES = T.StructType([T.StructField(n, T.LongType()) for n in ("id", "core", "whole", "first", "last", "anchor", "zone", "times")])


def _frame(pieces: list[tuple]) -> pd.DataFrame:
    """One DataFrame from tuples in the order of ``PIECES``, each of arrays and single numbers."""
    columns = [[np.broadcast_to(part, np.shape(piece[1])) for part in piece] for piece in pieces]
    joined = [np.concatenate(parts) for parts in zip(*columns)]
    return pd.DataFrame({f.name: (c.view(np.int64) if c.dtype == np.uint64 else c) for f, c in zip(PIECES, joined)})


def among(rows: DataFrame, table: DataFrame, keys: list[str], frequent: DataFrame) -> DataFrame:
    """The rows whose keys ``table``, which holds each once, contains; frequent keys do not burden one task."""
    marked = join_lookup(rows, table.select(*keys, F.lit(True).alias("_among")), keys, [c for c in rows.columns if c != "times"], frequent)
    return marked.where("_among").select(*rows.columns)


def settle(pieces: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ranges whose whole text occurs more than once, and one piece of each text that shares only its core with another."""
    pieces = materialize(pieces)
    cores = pieces.groupBy("core").agg(F.sum("times").alias("n"), F.count("*").alias("rows")).where("n > 1")
    shared = materialize(cores)
    frequent = most_frequent(shared, ["core"], "rows")
    pieces = materialize(among(pieces, shared, ["core"], frequent))
    one = F.min(F.struct("id", "first", "last", "anchor", "zone")).alias("one")
    kinds = materialize(pieces.groupBy("core", "whole").agg(F.sum("times").alias("times"), F.count("*").alias("rows"), one))
    repeated = among(pieces, kinds.where("times > 1"), ["core", "whole"], most_frequent(kinds, ["core", "whole"], "rows")).select("id", "first", "last")
    several = kinds.groupBy("core").agg(F.count("*").alias("n")).where("n > 1")
    edges = among(kinds.select("core", "whole", "one", F.least("times", F.lit(2)).alias("times")), several, ["core"], frequent)
    return repeated, edges.select("core", "whole", "one.*", "times").select("id", "first", "last", "anchor", "zone", "times")


@F.pandas_udf(T.BinaryType())
def _squeezed(texts: pd.Series) -> pd.Series:
    """Texts compressed, so that moving them to their ranges costs less."""
    return texts.map(lambda t: zlib.compress(t.encode("utf-8", "surrogatepass"), 1), na_action="ignore")


def find_repeats(texts: DataFrame, packed: DataFrame, length: int, by_word: bool = False) -> DataFrame:
    """Ranges of string starts (``id``, ``first``, ``last``) whose strings occur elsewhere too.

    ``texts`` has ``id`` and ``text``; ``packed`` has the same texts compressed.
    Places count bytes, or words.
    """
    anchor_length = max(1, length // 6)
    unit = np.dtype(np.uint64 if by_word else np.uint8)

    def units(data: bytes) -> np.ndarray:
        return word_hashes(data) if by_word else np.frombuffer(data, np.uint8)

    def zones_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                found = [
                    (id_, anchor, whole, first, last, place, first, 1)
                    for id_, text in zip(batch["id"][at : at + 500], batch["text"][at : at + 500])
                    for anchor, whole, first, last, place in cut_zones(units(text.encode("utf-8", "surrogatepass")), length, anchor_length)
                ]
                if found:
                    yield _frame(found)

    def zone_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for id_, text, zones in zip(batch["id"], batch["text"], batch["zones"]):
                data = units(zlib.decompress(text))
                rows += [(id_, z["zone"], z["anchor"], z["times"], data[z["zone"] : z["last"] + length].tobytes()) for z in zones]
            yield pd.DataFrame(rows, columns=["id", "zone", "anchor", "times", "data"])

    def pieces_of(size: int):
        def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                found = []
                for id_, zone, anchor, times, data, first, last in batch.itertuples(index=False):
                    data = np.frombuffer(data, unit)[first - zone : last - zone + length]
                    found.append((id_, *cut_blocks(data, first, anchor, length, size), anchor, zone, times))
                if found:
                    yield _frame(found)

        return cut

    whole_zones, edges = settle(texts.mapInPandas(zones_of, PIECES))
    zones = edges.groupBy("id").agg(F.collect_list(F.struct("zone", "last", "anchor", "times")).alias("zones"))
    held = materialize(packed.join(zones, "id").mapInPandas(zone_texts, "id long, zone long, anchor long, times long, data binary"))
    size = F.call_function("div", F.octet_length("data"), F.lit(unit.itemsize))
    every = held.select("id", "zone", "anchor", "times", "data", F.col("zone").alias("first"), (F.col("zone") + size - length).alias("last"))
    whole_blocks, edges = settle(every.mapInPandas(pieces_of(BLOCK), PIECES))
    open_blocks = edges.join(held.select("id", "zone", "data"), ["id", "zone"]).select("id", "zone", "anchor", "times", "data", "first", "last")
    strings, _ = settle(open_blocks.mapInPandas(pieces_of(1), PIECES))
    return whole_zones.unionByName(whole_blocks).unionByName(strings)


def remove_repeats(docs: DataFrame, length: int = 400, id_column: str = "doc_id", text_column: str = "text", by_word: bool = False) -> DataFrame:
    """One row per document: its id, ``n_bytes``, ``kept``, the UTF-8 bytes that stay, and ``n_spans``, the runs removed.

    ``length`` counts bytes, or with ``by_word`` words, runs without ASCII
    white space in which the case of A to Z does not matter; a word goes with
    the white space behind it. Every string is judged on the texts as given,
    not on what is left of them, and never spans two documents. A null text
    counts as empty. Ids must be unique integers; rows with a null id are
    returned whole.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    packed = texts.select("id", _squeezed("text").alias("text"))
    # A word and the space behind it take two bytes at least.
    long_enough = F.col("id").isNotNull() & (F.octet_length("text") >= (2 * length - 1 if by_word else length))
    ranges = find_repeats(texts.where(long_enough), packed, length, by_word)
    ranges = ranges.groupBy("id").agg(F.collect_list("first").alias("starts"), F.collect_list("last").alias("lasts"))

    @F.pandas_udf(T.StructType([T.StructField("n_bytes", T.LongType()), T.StructField("kept", T.BinaryType()), T.StructField("n_spans", T.LongType())]))
    def cut(texts: pd.Series, starts: pd.Series, lasts: pd.Series) -> pd.DataFrame:
        rows = []
        for text, first, last in zip(texts, starts, lasts):
            data = b"" if text is None else zlib.decompress(text)
            kept, spans = data, 0
            if first is not None:
                gone = covered_bytes(data, covered_units(len(word_edges(data)[0]), first, last, length)) if by_word else covered_units(len(data), first, last, length)
                kept, spans = np.frombuffer(data, np.uint8)[~gone].tobytes(), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())
            rows.append((len(data), kept, spans))
        return pd.DataFrame(rows, columns=["n_bytes", "kept", "n_spans"])

    return packed.join(ranges, "id", "left").select(F.col("id").alias(id_column), cut("text", "starts", "lasts").alias("c")).select(id_column, "c.*")
