"""Operators that compare documents with each other, against plain versions of their rules."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from feedstar.llm import bit_sliced, near_duplicates, packing, repeated_text

DOCS = "doc_id long, text string, lang string, label string"


def made_up_texts(seed=1, words=150):
    """A text, copies with more and more words changed, unrelated texts, and odd ones."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randint(2, 6)))
    first = [word() for _ in range(words)]
    texts = [" ".join(first)]
    for changed in (1, 3, 6, 9, 12, 20):
        copy = list(first)
        for i in rng.sample(range(words), changed):
            copy[i] = word()
        texts.append(" ".join(copy))
    passage = " ".join(first[20:100])
    return [*texts, texts[0].upper(), f"{word()} {passage} {word()}", *(" ".join(word() for _ in range(words)) for _ in range(5)), "one", "One", "", None]


def smallest_linked(texts, percent=80):
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append(set(zip(words, words[1:])) or {tuple(words)} - {()})
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    return group


def test_near_duplicates_equal_all_pairs(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)] + [(None, None, None, None)], DOCS)
    got = {r.doc_id: r.component_id for r in near_duplicates.group_near_duplicates(docs, shingle_words=2).collect()}
    assert got.pop(None) is None
    assert [got[i] for i in range(len(texts))] == smallest_linked(texts)
    assert near_duplicates.group_near_duplicates(docs.where("false")).count() == 0


def plain_removal(units, length):
    """For each list of units, which of them lie in a string of that length that starts elsewhere too."""
    counts = Counter(tuple(u[i : i + length]) for u in units for i in range(len(u) - length + 1))
    return [{i + k for i in range(len(u) - length + 1) if counts[tuple(u[i : i + length])] > 1 for k in range(length)} for u in units]


@pytest.mark.parametrize("length", [30, 64, 400])
def test_repeated_strings_equal_a_plain_count(spark, length):
    texts = [*made_up_texts(2), "ab" * 100, "é" * 270, "x" * (length + 1)]
    data = [(t or "").encode() for t in texts]
    kept = [bytes(b for i, b in enumerate(d) if i not in gone) for d, gone in zip(data, plain_removal(data, length))]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], DOCS)
    got = {r.doc_id: (r.n_bytes, bytes(r.kept)) for r in repeated_text.remove_repeats(docs, length).collect()}
    assert [got[i] for i in range(len(texts))] == [(len(d), k) for d, k in zip(data, kept)]


@pytest.mark.parametrize("frequent_rows", [2, 100_000])
def test_repeated_words_equal_a_plain_count(spark, monkeypatch, frequent_rows):
    monkeypatch.setattr(repeated_text.most_frequent, "__defaults__", (frequent_rows,))
    texts = [*made_up_texts(3), "one " * 90, " é\n" * 50 + "end", " lead " + "a b\t" * 9]
    words = [(t or "").lower().split() for t in texts]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], DOCS)
    got = {r.doc_id: bytes(r.kept).decode().lower().split() for r in repeated_text.remove_repeats(docs, 20, by_word=True).collect()}
    assert [got[i] for i in range(len(texts))] == [[w for i, w in enumerate(ws) if i not in gone] for ws, gone in zip(words, plain_removal(words, 20))]
    assert repeated_text.remove_repeats(docs.where("false"), 20, by_word=True).count() == 0


def test_search_equals_sorted_products(spark):
    rng = random.Random(3)
    vectors = {i: [rng.randint(-9, 9) / 16 for _ in range(6)] for i in range(80)}
    vectors[7] = vectors[8] = vectors[9]
    rows = [*vectors.items(), (100, None), (101, [None] * 6), (102, [float("nan")] * 6), (None, vectors[1])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").select("vec_id", bit_sliced.quantised("embedding").alias("vector"))
    got = bit_sliced.search_top_k(table, table["vec_id"] % 10 == 0, k=5).orderBy("query_id", "rank").collect()
    expected = []
    for q in range(0, 80, 10):
        score = lambda i: int(sum(256 * a * 256 * b for a, b in zip(vectors[q], vectors[i])))
        best = sorted((i for i in vectors if i != q), key=lambda i: (-score(i), i))[:5]
        expected += [(q, n, i, score(i)) for n, i in enumerate(best, 1)]
    assert [tuple(r) for r in got] == expected


def test_packing_holds_every_token_once(spark):
    rows = [(i, n) for i, n in enumerate([5, 90, 250, 64, 33, 31, 0, None, 100, 7, 7])] + [(1, 90), (None, 12)]
    packed = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, n_tokens long"), capacities=(32, 64, 100)).collect()
    tokens = Counter((p.doc_id, p.start + k) for r in packed for p in r.pieces for k in range(p.n_tokens))
    assert tokens == Counter((d, k) for d, n in rows for k in range(n or 0))
    for r in packed:
        assert r.n_tokens == sum(p.n_tokens for p in r.pieces) and r.capacity == min(c for c in (32, 64, 100) if c >= r.n_tokens)


def test_pipeline_stages_on_odd_rows(spark):
    texts = [*made_up_texts(4), "12 + 34"]
    docs = spark.createDataFrame([(i, t, "xx" if i % 2 else None, "clash") for i, t in enumerate(texts)], DOCS)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.where("false"), "").count() == 0
        docs = corpus_pipeline.materialize(stage(spark, docs, ""))
        assert docs.columns == ["doc_id", "text", "lang", "label"]
    kept = {r.doc_id for r in docs.collect()}
    assert 0 in kept and 7 not in kept and len(texts) - 1 not in kept
    assert corpus_pipeline.STAGES[-1][1](spark, docs, "").count() > 0


def test_pipeline_cuts_short_worded_passages_of_over_50_words(spark):
    rng = random.Random(6)
    words = lambda count: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 5))) for _ in range(count))
    passage = words(55)
    assert len(passage) < 300
    ends = [(words(60), words(60)) for _ in range(3)]
    texts = [f"{a} {passage}\n{b}" for a, b in ends] + [words(80)]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], DOCS)
    got = {r.doc_id: r.text for r in corpus_pipeline.drop_repeated_passages(spark, docs, "").collect()}
    assert got == dict(enumerate([f"{a} {b}" for a, b in ends] + texts[3:]))
