"""SentencePiece encoding and decoding as shortest paths through a weighted transducer.

The model file is compiled into three transducers: the normaliser (spaces
become the mark ``▁``, one is put in front), the pieces with their weights, and
the byte fallback for characters without a piece. Composed with an input, they
form a lattice whose cheapest path, in the tropical semiring, is the encoding.

For a unigram model, weights are the pieces' negated scores. A BPE model does
not choose the cheapest pieces but the outcome of its merges; there the
composition only keeps arcs between two pieces that the merges would leave side
by side, which leaves one path.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MARK = "▁"
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
#: Parts of a text that end before a mark, after Latin letters or at a line's end.
WORDS = re.compile(f"\n|{MARK}+[^{LATIN}{MARK}\n]*[{LATIN}]*|[^{LATIN}{MARK}\n]+[{LATIN}]*|[{LATIN}]+")
#: Texts whose pieces a worker holds at a time.
SLICE = 500
#: Encodings of words that one worker remembers, twice: the latest and those before.
MEMORY = 500_000


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Numbers and values of a protocol buffer message's fields."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            if byte < 128:
                return value
            shift += 7

    while at < len(data):
        field, kind = divmod(number(), 8)
        if kind == 0:
            yield field, number()
        else:
            size = number() if kind == 2 else 8 if kind == 1 else 4
            yield field, data[at : at + size]
            at += size


class PieceTransducer:
    """A compiled SentencePiece model."""

    def __init__(self, model: bytes):
        self.kind, self.unknown_id = UNIGRAM, 0
        self.add_mark, self.squeeze, self.charsmap = True, True, b""
        self.pieces: list[str] = []
        self.scores: list[float] = []
        self.types: list[int] = []
        for field, value in _fields(model):
            if field == 1:
                piece = {1: b"", 2: bytes(4), 3: NORMAL} | dict(_fields(value))
                self.pieces.append(piece[1].decode())
                self.scores.append(float(np.frombuffer(piece[2], "<f4")[0]))
                self.types.append(piece[3])
            elif field == 2:
                self.kind = dict(_fields(value)).get(3, UNIGRAM)
            elif field == 3:
                spec = dict(_fields(value))
                self.add_mark, self.squeeze, self.charsmap = bool(spec.get(3, 1)), bool(spec.get(4, 1)), spec.get(2, b"")
        if self.charsmap or self.kind not in (UNIGRAM, BPE) or USER_DEFINED in self.types:
            raise ValueError("only unigram and BPE models with the identity normaliser and no user-defined pieces are supported")
        self.unknown_id = self.types.index(UNKNOWN) if UNKNOWN in self.types else 0
        self.ids = {p: i for i, (p, t) in enumerate(zip(self.pieces, self.types)) if t == NORMAL}
        self.byte_ids = {int(p[3:5], 16): i for i, (p, t) in enumerate(zip(self.pieces, self.types)) if t == BYTE}
        self.longest = max(map(len, self.ids), default=1)
        self.known: dict[str, tuple[int, ...]] = {}
        self.known_before: dict[str, tuple[int, ...]] = {}
        self.side_by_side: dict[tuple[str, str], bool] = {}
        #: Words are encoded one by one if no piece crosses their borders; else the text is one part.
        crosses = re.compile(f"[^{MARK}]{MARK}|[{LATIN}][^{LATIN}]|\n")
        self.parts = re.compile(".+", re.S) if any(map(crosses.search, self.ids)) else WORDS

    def normalise(self, text: str) -> str:
        """The text as the pieces spell it."""
        if self.squeeze:
            text = re.sub(" +", " ", text).strip(" ")
        text = text.replace(" ", MARK)
        return MARK + text if self.add_mark and text else text

    @cached_property
    def halves(self) -> dict[str, tuple[str, str]]:
        """For each piece that merging can make, the two parts that its last merge joins."""
        made: dict[str, tuple[str, str]] = {}
        for piece in self.ids:
            parts = list(piece)
            while len(parts) > 2:
                scores = [self._score(a + b) for a, b in zip(parts, parts[1:])]
                best = max(scores)
                if best == -np.inf:
                    break
                at = scores.index(best)
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            if len(parts) == 2:
                made[piece] = parts[0], parts[1]
        return made

    @cached_property
    def lengths(self) -> dict[str, list[int]]:
        """For the first two or three characters of a text, the lengths of the pieces that may start it, longest first."""
        found: dict[str, set[int]] = {}
        for piece in self.halves:
            found.setdefault(piece[:2], {1}).add(len(piece))
        for piece in self.halves:
            if len(piece) > 2:
                found.setdefault(piece[:3], {1, 2}).add(len(piece))
        return {start: sorted(sizes, reverse=True) for start, sizes in found.items()}

    def _score(self, piece: str) -> float:
        number = self.ids.get(piece)
        return -np.inf if number is None else self.scores[number]

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether merging leaves these two pieces as they are when they meet.

        Merges go from the best score down. Walking back through the merges of
        both pieces, the parts that faced each other at any time are compared:
        had their joint piece come before the merges that took them in, the
        two would have joined across the border.
        """
        known = self.side_by_side.get((left, right))
        if known is None:
            known, a, b = True, left, right
            taken_a = taken_b = -np.inf  # scores of the merges that took in a and b
            while True:
                joint = self._score(a + b)
                if joint > -np.inf and joint > taken_a and joint >= taken_b:
                    known = False
                    break
                made_a = self._score(a) if len(a) > 1 else np.inf
                made_b = self._score(b) if len(b) > 1 else np.inf
                if made_a == made_b == np.inf:
                    break
                if made_a < made_b:  # equal scores merge from the left, so the right piece came last
                    taken_a, a = made_a, self.halves[a][1]
                else:
                    taken_b, b = made_b, self.halves[b][0]
            if len(self.side_by_side) > 4 * MEMORY:
                self.side_by_side.clear()
            self.side_by_side[left, right] = known
        return known

    def _path_bpe(self, text: str) -> list[str]:
        """The one path whose neighbours all stay apart, longest pieces tried first.

        A prefix has only one such path, so a place that led nowhere once is
        not tried again and the search stays linear.
        """
        lengths, apart, made, end = self.lengths, self.side_by_side, self.halves, len(text)
        path: list[str] = []
        dead: set[int] = set()
        at, before, limit = 0, "", self.longest + 1
        while at < end:
            for size in lengths.get(text[at : at + 3]) or lengths.get(text[at : at + 2]) or (1,):
                piece = text[at : at + size]
                if size < limit and (size == 1 or piece in made) and at + size <= end and at + size not in dead:
                    if not before:
                        break
                    fits = apart.get((before, piece))
                    if self.stay_apart(before, piece) if fits is None else fits:
                        break
            else:
                dead.add(at)
                limit = len(path.pop())
                at -= limit
                before = path[-1] if path else ""
                continue
            path.append(piece)
            at, before, limit = at + size, piece, self.longest + 1
        return path

    def _path_unigram(self, text: str) -> list[str]:
        """The cheapest path; a character without a piece costs more than any piece."""
        penalty = 10 - min((self.scores[i] for i in self.ids.values()), default=0)
        cost, last = [0.0] + [np.inf] * len(text), [""] * (len(text) + 1)
        for end in range(1, len(text) + 1):
            for start in range(max(0, end - self.longest), end):
                piece = text[start:end]
                number = self.ids.get(piece)
                if number is None and start < end - 1:
                    continue
                total = cost[start] + (penalty if number is None else -self.scores[number])
                if total < cost[end]:
                    cost[end], last[end] = total, piece
        path, end = [], len(text)
        while end:
            path.append(last[end])
            end -= len(last[end])
        return path[::-1]

    def _encode_part(self, part: str) -> list[int]:
        path = self._path_bpe(part) if self.kind == BPE else self._path_unigram(part)
        out: list[int] = []
        for piece in path:
            number = self.ids.get(piece)
            if number is not None:
                out.append(number)
            elif self.byte_ids:
                out += [self.byte_ids[b] for b in piece.encode("utf-8", "surrogatepass")]
            elif out[-1:] != [self.unknown_id]:
                out.append(self.unknown_id)
        return out

    def encode(self, text: str) -> list[int]:
        """Piece ids of a text."""
        out: list[int] = []
        known = self.known
        for part in self.parts.findall(self.normalise(text)):
            ids = known.get(part)
            if ids is None:
                ids = self.known_before.get(part) or tuple(self._encode_part(part))
                if len(known) >= MEMORY:
                    self.known_before, self.known = known, (known := {})
                if len(part) < 64:
                    known[part] = ids
            out += ids
        return out

    @cached_property
    def outputs(self) -> list[bytes]:
        """What each piece writes when decoded."""
        write = {BYTE: lambda p: bytes([int(p[3:5], 16)]), CONTROL: lambda p: b"", UNKNOWN: lambda p: " ⁇ ".encode()}
        return [write.get(t, lambda p: p.replace(MARK, " ").encode())(p) for p, t in zip(self.pieces, self.types)]

    def decode(self, ids: list[int]) -> str:
        """The text of piece ids; bytes that form no character become U+FFFD."""
        text = b"".join(map(self.outputs.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if self.add_mark and text.startswith(" ") else text


def compiled_once(shared: dict) -> PieceTransducer:
    """The transducer of a broadcast model, kept with it.

    A broadcast value stays in a worker between tasks, so later tasks find the
    model compiled and remember the words that earlier ones encoded.
    """
    if "compiled" not in shared:
        shared["compiled"] = PieceTransducer(shared["model"])
    return shared["compiled"]


def encode_documents(docs: DataFrame, model: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``piece_ids``, ``n_pieces``, and ``restored``, whether decoding gives the text back.

    ``model`` is the content of a SentencePiece model file. A null text has
    null ids, no pieces and counts as restored; an empty one has an empty
    array. Other columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast({"model": model})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = compiled_once(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                part = batch.slice(at, SLICE)
                values, offsets, missing, restored = array("i"), [0], [], []
                for text in part.column(1).to_pylist():
                    if text is not None:
                        ids = compiled.encode(text)
                        values.extend(ids)
                    missing.append(text is None)
                    restored.append(text is None or compiled.decode(ids) == text)
                    offsets.append(len(values))
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(values, np.int32)), mask=pa.array(missing))
                sizes = pa.array(np.diff(offsets), pa.int64())
                yield pa.RecordBatch.from_arrays([part.column(0), lists, sizes, pa.array(restored)], [id_column, "piece_ids", "n_pieces", "restored"])

    chosen = docs.select(id_column, text_column)
    added = [("piece_ids", T.ArrayType(T.IntegerType())), ("n_pieces", T.LongType()), ("restored", T.BooleanType())]
    return chosen.mapInArrow(encode, T.StructType([chosen.schema[id_column], *[T.StructField(n, t) for n, t in added]]))


def decode_documents(encoded: DataFrame, model: bytes, ids_column: str = "piece_ids", text_column: str = "text") -> DataFrame:
    """The rows with the text that their piece ids stand for in ``text_column``; null ids give a null text."""
    shared = encoded.sparkSession.sparkContext.broadcast({"model": model})

    @F.pandas_udf(T.StringType())
    def decode(ids: pd.Series) -> pd.Series:
        compiled = compiled_once(shared.value)
        return pd.Series([None if i is None else compiled.decode(i.tolist()) for i in ids], dtype="object")

    return encoded.withColumn(text_column, decode(ids_column))
