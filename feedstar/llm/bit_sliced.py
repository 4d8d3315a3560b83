"""Exact top-k search by inner product over a bit-sliced index.

A block of vectors is stored as bitmaps: one for each bit of each component,
with a position for every vector. A query's scores are then computed for all
vectors at once, by adding the bitmaps of its components with bitwise full
adders, and the best rows are found by walking the bitmaps of the sums from the
most significant one down. Rows that are still tied at the last bitmap have
equal scores; the smallest ids among them are taken.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 16_384
BLOCK_QUERIES = 4_096


def quantised(vector_column: str, scale: int = 256) -> Column:
    """Components times ``scale``, rounded down; null for a null vector or one with a null or non-finite component."""
    vector = F.col(vector_column)
    fine = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.when(F.forall(vector, fine), F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def add_in_threes(numbers: np.ndarray) -> np.ndarray:
    """Reduce bit-sliced numbers (number, bit, word) to two with the same sum; the top bits must have room for it."""
    while len(numbers) > 2:
        third = len(numbers) // 3
        a, b, c = numbers[:third], numbers[third : 2 * third], numbers[2 * third : 3 * third]
        either = a ^ b
        reduced = np.zeros((2 * third + len(numbers) - 3 * third, *numbers.shape[1:]), np.uint64)
        np.bitwise_xor(either, c, out=reduced[:third])
        either &= c
        either |= a & b
        reduced[third : 2 * third, 1:] = either[:, :-1]
        reduced[2 * third :] = numbers[3 * third :]
        numbers = reduced
    return numbers


class BitSlicedBlock:
    """The index of one block of integer vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        count, dims = vectors.shape
        self.words = -(-count // 64)
        shifted = self.vectors - (self.vectors.min() if dims else 0)
        self.bits = max(1, int(shifted.max()).bit_length() if dims else 1)
        rows = np.zeros((2, dims, self.bits, self.words * 8), np.uint8)
        for bit in range(self.bits):
            packed = np.packbits((shifted >> bit).astype(np.uint8) & 1, axis=0, bitorder="little")
            rows[0, :, bit, : len(packed)] = packed.T
        rows[1] = ~rows[0]
        #: The slices of each component and, in the second half, of its complement.
        self.slices = rows.view(np.uint64)
        self.all_rows = self._bitmap(np.ones(count, bool))

    def _bitmap(self, chosen: np.ndarray) -> np.ndarray:
        packed = np.zeros(self.words * 8, np.uint8)
        part = np.packbits(chosen, bitorder="little")
        packed[: len(part)] = part
        return packed.view(np.uint64)

    def sum_slices(self, query: np.ndarray) -> np.ndarray:
        """Bitmaps of every row's inner product with the query, plus a number that is the same for all rows.

        A component's factor is written with as few digits 1 and -1 as can be;
        for -1 the complement is added, which differs by a constant.
        """
        size = np.abs(query)
        triple = 3 * size
        plus, minus = (triple & ~size) >> 1, (size & ~triple) >> 1
        plus, minus = np.where(query < 0, minus, plus), np.where(query < 0, plus, minus)
        width = int(size.max(initial=0)).bit_length() + 1
        top = self.bits + width + (2 * len(query)).bit_length() + 1
        sums = []
        for digit in range(width):
            ones, others = np.flatnonzero(plus >> digit & 1), np.flatnonzero(minus >> digit & 1)
            count = len(ones) + len(others)
            if count:
                part = np.zeros((count, self.bits + count.bit_length(), self.words), np.uint64)
                part[: len(ones), : self.bits] = self.slices[0, ones]
                part[len(ones) :, : self.bits] = self.slices[1, others]
                for number in add_in_threes(part):
                    sums.append(np.zeros((top, self.words), np.uint64))
                    sums[-1][digit : digit + len(number)] = number
        if not sums:
            return np.zeros((1, self.words), np.uint64)
        first, *second = add_in_threes(np.array(sums))
        carry = np.zeros(self.words, np.uint64)
        for a, b in zip(first, second[0] if second else ()):
            both = a & b
            a ^= b
            both |= a & carry
            a ^= carry
            carry = both
        return first

    def search(self, query_id: int, query: np.ndarray, k: int) -> list[tuple[int, int]]:
        """The k best (id, score) of the block, without rows that have the query's id."""
        sure, open_rows = np.zeros(self.words, np.uint64), self.all_rows
        low, high = np.searchsorted(self.ids, [query_id, query_id + 1])
        if low < high:
            own = np.zeros(len(self.ids), bool)
            own[low:high] = True
            open_rows = open_rows & ~self._bitmap(own)
        for slice_ in self.sum_slices(query)[::-1]:
            with_bit = open_rows & slice_
            found = int(np.bitwise_count(sure | with_bit).sum())
            if found >= k:
                open_rows = with_bit
                if found == k:
                    break
            else:
                sure, open_rows = sure | with_bit, open_rows & ~slice_
        places = lambda bitmap: np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))
        best = places(sure)
        best = np.concatenate([best, places(open_rows)[: k - len(best)]])
        return list(zip(self.ids[best].tolist(), (self.vectors[best] @ query).tolist()))


def search_top_k(rows: DataFrame, is_query: Column, k: int = 5, id_column: str = "vec_id", vector_column: str = "vector") -> DataFrame:
    """For each query row, the k other rows of highest inner product: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``vector_column`` holds arrays of integers. Rows with a null vector or id
    take no part. Ties go to the smaller id; a query with fewer than k other
    rows gets them all, and rows that share a query's id count as the query's
    own. Only vectors of one length are compared with each other.

    Every query meets every row, in blocks of bounded size: queries are copied
    to each block of rows, and each pair of blocks is one group of its own.
    Only the k best of a block are kept for the final ranking.
    """
    spark = rows.sparkSession
    usable = rows.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("v"), is_query.alias("asks")).where("id is not null and v is not null")
    queries = usable.where("asks")
    blocks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows.count() // BLOCK_ROWS))
    query_blocks = max(1, -(-rows.where(is_query).count() // BLOCK_QUERIES))
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    block_of = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    keys = ["block", "query_block", "dims"]
    left = usable.select("id", "v", F.size("v").alias("dims"), block_of(blocks).alias("block"), each(query_blocks).alias("query_block"))
    right = queries.select("id", "v", F.size("v").alias("dims"), block_of(query_blocks).alias("query_block"), each(blocks).alias("block"))

    def search(candidates: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple[int, int, int]] = []
        if len(candidates) and len(asked):
            index = BitSlicedBlock(candidates["id"].to_numpy(), np.array(candidates["v"].tolist(), np.int64).reshape(len(candidates), -1))
            for query_id, vector in zip(asked["id"].tolist(), asked["v"]):
                found += [(query_id, *hit) for hit in index.search(query_id, np.asarray(vector, np.int64), k)]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"], dtype="int64")

    hits = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score long")
    ranked = hits.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
