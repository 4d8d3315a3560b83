"""Packing of documents into training sequences of several permitted lengths.

Best-fit packing puts each document, longest first, into the open sequence it
fills most tightly. Where none has room, a new one is opened in the permitted
length that costs least for the tokens it can hold; when all documents are
placed, every sequence is cut down to the shortest permitted length that holds
its contents.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Sequence
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

Piece = tuple[int | None, int, int]  # document, first token, tokens

#: Documents that one task packs together; sequences never span two such groups.
GROUP_ROWS = 200_000
#: Sequence length at which attention costs as much as the rest of a mid-sized transformer.
ATTENTION_SCALE = 24_576

PACKED = T.StructType(
    [
        T.StructField("sequence_id", T.StringType()),
        T.StructField("capacity", T.IntegerType()),
        T.StructField("n_tokens", T.IntegerType()),
        T.StructField("pieces", T.ArrayType(T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("start", T.LongType()), T.StructField("n_tokens", T.IntegerType())]))),
    ]
)


def byte_tokens(text_column: str) -> Column:
    """A text's length for a byte-level model: its UTF-8 bytes and one end mark; 0 if it is null or empty."""
    size = F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long")
    return F.when(size > 0, size + 1).otherwise(0)


def cost_of(capacity: int, attention_scale: int) -> float:
    """What a sequence costs to train on: a part that grows with its length and, for attention, one that grows with its square."""
    return capacity * (1 + capacity / attention_scale)


def pack_pieces(pieces: Sequence[Piece], capacities: Sequence[int], attention_scale: int = ATTENTION_SCALE) -> list[tuple[int, list[Piece]]]:
    """Pack pieces, given longest first and none over the largest capacity; returns (capacity, pieces) for each sequence."""
    capacities = sorted(capacities)
    sizes = [n for _, _, n in reversed(pieces)]
    tokens_up_to = [0, *accumulate(sizes)]
    bins: list[tuple[int, list[Piece]]] = []
    rooms: list[int] = []  # distinct free lengths of open sequences, in order
    by_room: dict[int, list[int]] = {}
    free = 0  # tokens that open sequences can still take

    def cost_per_token(capacity: int, size: int, waiting: int) -> float:
        """Cost over what the sequence will hold: this piece, and shorter ones that no open sequence has room for."""
        room = capacity - size
        shorter = tokens_up_to[min(waiting, bisect_right(sizes, room))]
        return cost_of(capacity, attention_scale) / (size + min(room, max(0, shorter - free)))

    for placed, piece in enumerate(pieces, start=1):
        size = piece[2]
        at = bisect_left(rooms, size)
        if at < len(rooms):
            room = rooms[at]
            number = by_room[room].pop()
            if not by_room[room]:
                del by_room[room], rooms[at]
            bins[number][1].append(piece)
            free -= size
        else:
            fitting = [c for c in capacities if c >= size]
            room = min(fitting, key=lambda c: (cost_per_token(c, size, len(pieces) - placed), c))
            number = len(bins)
            bins.append((room, [piece]))
            free += room - size
        if room := room - size:
            if room not in by_room:
                insort(rooms, room)
                by_room[room] = []
            by_room[room].append(number)
    return [(capacities[bisect_left(capacities, sum(n for _, _, n in held))], held) for _, held in bins]


def pack_documents(
    docs: DataFrame,
    capacities: Sequence[int] = (2048, 4096, 8192),
    attention_scale: int = ATTENTION_SCALE,
    id_column: str = "doc_id",
    length_column: str = "n_tokens",
    group_rows: int = GROUP_ROWS,
) -> DataFrame:
    """Sequences that hold every token of every document exactly once.

    ``length_column`` tells how many tokens a document has. A document longer
    than the largest capacity is cut: full sequences of its own, and a rest
    that is packed with others. Documents of no or null length are in no
    sequence; a null id stays null; a repeated row is packed as often as it
    occurs. Returns ``sequence_id``, ``capacity``, ``n_tokens`` and ``pieces``,
    each the document, its first token there and how many tokens follow.

    Only ids and lengths are shuffled, into groups of about ``group_rows``
    documents drawn evenly from the whole table, each packed by one task in
    bounded memory. The sort makes a task that runs again give the same
    sequences.
    """
    largest = max(capacities)
    lengths = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(length_column).cast("long").alias("n")).where("n > 0")
    groups = max(1, -(-docs.count() // group_rows))
    rest = F.col("n") % largest
    dealt = lengths.repartition(groups, F.xxhash64("doc_id", "n")).sortWithinPartitions(rest.desc(), "doc_id", "n")

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        group, made = TaskContext.get().partitionId(), 0

        def rows(bins: list[tuple[int, list[Piece]]]) -> pd.DataFrame:
            nonlocal made
            ids = [f"{group}-{made + i}" for i in range(len(bins))]
            made += len(bins)
            held = [[{"doc_id": d, "start": s, "n_tokens": n} for d, s, n in pieces] for _, pieces in bins]
            return pd.DataFrame({"sequence_id": ids, "capacity": [c for c, _ in bins], "n_tokens": [sum(p[2] for p in pieces) for _, pieces in bins], "pieces": held})

        waiting: list[Piece] = []

        def emit() -> Iterator[pd.DataFrame]:
            bins = pack_pieces(waiting, capacities, attention_scale)
            waiting.clear()
            for at in range(0, len(bins), 5000):
                yield rows(bins[at : at + 5000])

        for batch in batches:
            full: list[tuple[int, list[Piece]]] = []
            for doc, n in zip(batch["doc_id"].astype("object").where(batch["doc_id"].notna(), None), batch["n"].tolist()):
                doc = None if doc is None else int(doc)
                for start in range(0, n - largest + 1, largest):
                    full.append((largest, [(doc, start, largest)]))
                    if len(full) == 5000:
                        yield rows(full)
                        full = []
                if n % largest:
                    waiting.append((doc, n - n % largest, n % largest))
            if full:
                yield rows(full)
            if len(waiting) >= 2 * group_rows:  # a group that many equal rows made larger
                yield from emit()
        yield from emit()

    return dealt.mapInPandas(pack, PACKED)
