"""Licence notices in texts, found by patience alignment with known notices.

A notice and a text are aligned on the words that occur exactly once in each.
The longest run of such anchors in the same order is kept, and the gaps between
them are aligned the same way, where more words have become unique. The share
of the notice's words that are matched is its coverage. Some phrases tell a
licence from others that are worded alike (its name, version or terms); they
are marked in the notice and must be matched without a gap.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedstar.llm.license_notices import known_notices

MIN_COVERAGE = 0.8
#: The v of "v2" is a word of its own.
WORD = re.compile(r"v(?=[0-9])|[^\W_]+(?:\.[^\W_]+)*")

#: Spellings that count as the same word.
SAME_WORDS = {"licence": "license", "1.0": "1", "2.0": "2", "3.0": "3", "4.0": "4"}


def plain_words(text: str) -> list[str]:
    """A notice's words in lower case, each in one spelling."""
    return [SAME_WORDS.get(w, w) for w in WORD.findall(text.lower())]


def longest_increasing(values: list[int]) -> list[int]:
    """Places of a longest strictly increasing subsequence, by patience sorting."""
    tops: list[int] = []
    top_places: list[int] = []
    before = [-1] * len(values)
    for place, value in enumerate(values):
        pile = bisect_left(tops, value)
        if pile == len(tops):
            tops.append(value)
            top_places.append(place)
        else:
            tops[pile], top_places[pile] = value, place
        before[place] = top_places[pile - 1] if pile else -1
    chain, place = [], top_places[-1] if top_places else -1
    while place >= 0:
        chain.append(place)
        place = before[place]
    return chain[::-1]


def align(template: list[str], words: list[str]) -> list[tuple[int, int]]:
    """Matched places (template, words), increasing in both.

    Equal words at either end of a gap match; between them, anchors unique to
    both sides are chained and the gaps between anchors are aligned in turn.
    """
    matches: list[tuple[int, int]] = []
    todo = [(0, len(template), 0, len(words))]
    while todo:
        a, a_end, b, b_end = todo.pop()
        while a < a_end and b < b_end and template[a] == words[b]:
            matches.append((a, b))
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and template[a_end - 1] == words[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            matches.append((a_end, b_end))
        if a == a_end or b == b_end:
            continue
        here, there = Counter(template[a:a_end]), Counter(words[b:b_end])
        place = {w: i for i, w in enumerate(words[b:b_end], b) if there[w] == 1 and here[w] == 1}
        anchors = [(i, place[w]) for i, w in enumerate(template[a:a_end], a) if w in place]
        chain = [anchors[i] for i in longest_increasing([p for _, p in anchors])]
        if not chain:
            continue
        matches += chain
        edges = [(a - 1, b - 1), *chain, (a_end, b_end)]
        todo += [(p + 1, r, q + 1, s) for (p, q), (r, s) in zip(edges, edges[1:])]
    return sorted(matches)


@dataclass
class Notice:
    """A notice's words, and the places (start, end) of its marks among them."""

    name: str
    words: list[str]
    marks: list[tuple[int, int]]
    needed: frozenset[str]


def read_notice(name: str, text: str, marks: Sequence[str] = ()) -> Notice:
    """Split a notice into words and find where its marks stand first."""
    words, places = plain_words(text), []
    for mark in map(plain_words, marks):
        start = next((i for i in range(len(words)) if words[i : i + len(mark)] == mark), None)
        if start is None:
            raise ValueError(f"The notice of {name} does not hold its mark {' '.join(mark)!r}")
        places.append((start, start + len(mark)))
    return Notice(name, words, places, frozenset(w for a, b in places for w in words[a:b]))


class NoticeScanner:
    """Looks for a fixed list of notices in texts."""

    def __init__(self, notices: Sequence[tuple], min_coverage: float):
        self.min_coverage = min_coverage
        self.notices = [read_notice(*n) for n in notices]
        vocabulary = {w for n in self.notices for w in n.words}
        self.vocabulary = vocabulary | {spelling for spelling, word in SAME_WORDS.items() if word in vocabulary}

    def scan(self, text: str) -> list[tuple[int, int, str, float]]:
        """Notices as (start, end, licence, coverage), in code points; of overlapping ones that with most matched words stays."""
        lower = text.lower()
        if len(lower) != len(text):  # a few letters change length; their spans must not
            lower = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
        present = {SAME_WORDS.get(w, w) for w in self.vocabulary.intersection(WORD.findall(lower))}
        # No alignment can cover more than the words that the text has at all.
        likely = [n for n in self.notices if n.needed <= present and sum(w in present for w in n.words) >= self.min_coverage * len(n.words)]
        if not likely:
            return []
        tokens = [(SAME_WORDS.get(m[0], m[0]), *m.span()) for m in WORD.finditer(lower)]
        words = [w for w, _, _ in tokens]
        places: dict[str, list[int]] = {}
        for i, word in enumerate(words):
            if word in present:
                places.setdefault(word, []).append(i)
        found = []
        for notice in likely:
            size = len(notice.words)
            for low, high in self._regions(notice, places, words):
                pairs = align(notice.words, words[low:high])
                if len(pairs) >= self.min_coverage * size and self._holds_marks(notice, pairs):
                    first, last = low + pairs[0][1], low + pairs[-1][1]
                    if last - first < 2 * size:
                        found.append((len(pairs), len(pairs) / size, tokens[first][1], tokens[last][2], notice.name))
        kept: list[tuple[int, int, str, float]] = []
        for _, coverage, start, end, name in sorted(found, key=lambda f: (-f[0], -f[1], f[2], f[4])):
            if all(end <= s or e <= start for s, e, _, _ in kept):
                kept.append((start, end, name, coverage))
        return sorted(kept)

    @staticmethod
    def _holds_marks(notice: Notice, pairs: list[tuple[int, int]]) -> bool:
        """Whether every mark is matched word by word, with nothing in between."""
        matched = dict(pairs)
        return all(start in matched and all(matched.get(i) == matched[start] + i - start for i in range(start, end)) for start, end in notice.marks)

    def _regions(self, notice: Notice, places: dict[str, list[int]], words: list[str]) -> set[tuple[int, int]]:
        """Stretches of the text where the notice would have to lie.

        They lie around the rarest of its marks. Without marks, a match may lack
        some words of the notice, so one word more than can be missing is looked
        at, the rarest first; one of them is in every sufficient match.
        """
        template = notice.words
        if notice.marks:
            found = [[(a, at) for at in places[template[a]] if words[at : at + b - a] == template[a:b]] for a, b in notice.marks]
            around = min(found, key=len) if all(found) else []
        else:
            spare = len(template) - int(-(-self.min_coverage * len(template) // 1)) + 1
            rarest = sorted({w: i for i, w in enumerate(template)}.items(), key=lambda x: (len(places.get(x[0], ())), x[1]))[:spare]
            around = [(i, at) for word, _ in rarest for i in (j for j, w in enumerate(template) if w == word) for at in places.get(word, ())]
        slack = 1 + len(template) // 5
        return {(max(0, at - i - slack), min(len(words), at - i + len(template) + slack)) for i, at in around}


_FOUND = T.ArrayType(
    T.StructType(
        [T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()), T.StructField("license", T.StringType()), T.StructField("coverage", T.DoubleType())]
    )
)


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[tuple] | None = None,
    min_coverage: float = MIN_COVERAGE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per document: its id and ``notices``, each with start, end, licence and coverage.

    Spans are in code points, the end exclusive. Case and punctuation do not
    matter. A notice may be printed several times and is reported each time. A
    null or empty text has no notices; other columns are left out. ``notices``
    are tuples of a licence id, a text and, if need be, a list of its marks.
    """
    scanner = NoticeScanner(known_notices() if notices is None else notices, min_coverage)

    @F.pandas_udf(_FOUND)
    def scan(texts: pd.Series) -> pd.Series:
        fields = ("start", "end", "license", "coverage")
        return pd.Series([[dict(zip(fields, f)) for f in scanner.scan(t)] if t else [] for t in texts], dtype="object")

    return docs.select(F.col(id_column), scan(text_column).alias("notices"))
