"""Spelling variants, against a comparison of every word with every other."""

import random
from collections import Counter

import pytest

from feedstar.llm import spelling_variants


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(words, min_length, min_count, times):
    counts = {w: n for w, n in Counter(words).items() if w is not None and len(w) >= min_length and n >= min_count}
    near = {w: [v for v in counts if one_edit_apart(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: b if b and counts[b] >= times * counts[w] else None for w, b in best.items()}
    rows = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return rows


def made_up_words():
    """Words with misspellings, misspellings of those, ties, doubled letters and letters beyond ASCII."""
    rng = random.Random(5)
    words = ["committee"] * 300 + ["comittee"] * 25 + ["comitee"] * 2 + ["balloon"] * 40 + ["baloon"] * 4 + ["éclaire"] * 30 + ["Éclaire"] * 3 + ["eclaire"] * 2
    words += ["sameone"] * 20 + ["sametwo"] * 20 + ["samettne"] * 2 + [None, "", "abc", "abc", "onlyonce"]
    for _ in range(60):
        base = "".join(rng.choices("abé", k=rng.randint(6, 9)))
        words += [base] * rng.choice([2, 3, 20, 45])
    return words


@pytest.mark.parametrize("max_blocks", [1 << 22, 4])
def test_variants_equal_a_plain_comparison(spark, max_blocks):
    words = made_up_words()
    table = spark.createDataFrame([(w, "x") for w in words], "word string, n string")
    got = spelling_variants.group_variants(table, max_blocks=max_blocks)
    assert {tuple(r) for r in got.select("word", "form", "root", "n", "n_near", "form_n").collect()} == plain_variants(words, 7, 2, 10)
    assert ("comitee", "comittee", "committee", 2, 1, 25) in {tuple(r) for r in got.collect()}


def test_words_are_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Don't STOP, Émile2x"), (2, None), (3, ""), (4, "12 +"), (None, "end")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.word) for r in spelling_variants.word_occurrences(docs).collect())
    assert got == [(0, "end"), (1, "don"), (1, "stop"), (1, "t"), (1, "x"), (1, "Émile")]


def test_odd_vocabularies(spark):
    empty = spark.createDataFrame([], "word string")
    assert spelling_variants.group_variants(empty).count() == 0
    long = "ab" * 5_000
    table = spark.createDataFrame([(w,) for w in [long, long, long[1:]] * 20 + [long[1:], "b" + long[1:]] * 2], "word string")
    got = {(len(r.word), r.word[0]): r.n_near for r in spelling_variants.group_variants(table).collect()}
    assert got == {(10_000, "a"): 2, (9_999, "b"): 2, (10_000, "b"): 2}
